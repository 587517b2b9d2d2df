"""Entry point for ``python -m threadtone`` and for ``spark-submit``."""

from threadtone.cli import main

if __name__ == "__main__":
    main()
