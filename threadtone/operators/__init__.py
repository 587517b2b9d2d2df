"""DataFrame operators: pairing, training, scoring, evaluation and reports."""
