"""Replace outputs at fixed paths, where any tool can read them.

New outputs are staged in a history folder, and swapped with the old ones by renaming only once
all are complete. A job that fails before the swap leaves the old outputs unchanged, and a swap
interrupted between two renames is completed by the next job. Nothing is deleted: replaced outputs
remain in the history folder, subject to the owner's retention policy. Concurrent writers to the
same path are not supported.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from threadtone.folders import StoragePath

HISTORY_FOLDER = "_history"
MANIFEST_FILE = "_outputs.json"
REPLACED_FOLDER = "_replaced"


def get_history_folder(output: StoragePath) -> StoragePath:
    """Return a table's history folder, located outside the table so readers do not scan it."""
    return output.parent / HISTORY_FOLDER / output.name


class OutputStore:
    """Manage the outputs under ``folder``. ``history`` defaults to a hidden subfolder."""

    def __init__(self, folder: StoragePath, history: StoragePath | None = None):
        self.folder = folder
        self.history = history or folder / HISTORY_FOLDER
        self._ready = self.history / "ready"

    @contextmanager
    def replacing(self, *patterns: str) -> Iterator[StoragePath]:
        """Yield an empty staging folder for the new outputs.

        If the block succeeds, each staged path matching one of ``patterns`` replaces the same
        path under the output folder. A pattern's last path segment may be a glob.
        """
        self.finish_replacing()
        staging_dir = self._new_folder("unfinished")
        yield staging_dir
        paths = []
        for pattern in patterns:
            parent, separator, basename = pattern.rpartition("/")
            names = (
                (staging_dir / parent).names(basename)
                if "*" in basename
                else [basename]
            )
            paths += (parent + separator + name for name in names)
        (staging_dir / MANIFEST_FILE).write_text(json.dumps(paths))
        staging_dir.move_to(self._ready)
        self.finish_replacing()

    @contextmanager
    def adding(self, name: str) -> Iterator[StoragePath]:
        """Yield a staging path that is published as ``name`` if the block succeeds."""
        staging_dir = self._new_folder("unfinished")
        yield staging_dir
        staging_dir.move_to(self.folder / name)

    def finish_replacing(self) -> None:
        """Publish any fully staged outputs, including those left by an interrupted job."""
        if not self._ready.exists():
            return
        for path in json.loads((self._ready / MANIFEST_FILE).read_text()):
            staged_path = self._ready / path
            target_path = self.folder / path
            if staged_path.exists():
                if target_path.exists():
                    target_path.move_to(self._ready / REPLACED_FOLDER / path)
                staged_path.move_to(target_path)
        self._ready.move_to(self._new_folder("replaced"))

    def _new_folder(self, state: str) -> StoragePath:
        now = datetime.now(timezone.utc)
        return self.history / f"{state}-{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
