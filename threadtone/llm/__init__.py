"""Prepare text corpora for training language models: filter, deduplicate, redact, pack, shard.

See ``README.md`` in this directory for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
