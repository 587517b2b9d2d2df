"""Track the latest version of each comment and emit a changelog for every batch."""

import json
import sys
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, left, length
from pyspark.sql.streaming.state import GroupState

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Primary sort columns for versions. Versions that tie contribute equally to a story's counts.
RANKING_COLUMNS = ("retrieved_on", "body", "link_id")
FETCHES_SCHEMA = "id string, retrieved_on string, body string, link_id string"
VERSIONS_SCHEMA = "body string, link_id string, sign int"
# Each state entry holds up to 36 ** 2 base-36 ids.
ID_SUFFIX_LENGTH = 2


def track_version_changes(comments: DataFrame) -> DataFrame:
    """Return a changelog stream of ``body`` and ``link_id``, with ``sign`` 1 when a version becomes
    its comment's latest and -1 when it is superseded.

    A batch accesses only the state for its own ids. Ids with the same prefix share a state entry:
    forums assign comment ids sequentially, so this greatly reduces lookups. The state must store
    each latest body (compressed) because it is the tiebreaker for equal timestamps.
    """
    # Cast timestamps to strings because pandas converts integer columns with nulls to floats.
    versions = comments.where(isnotnull("id")).select(
        "id", *(col(name).cast("string") for name in RANKING_COLUMNS)
    )
    return (
        versions.mapInPandas(_deduplicate_batches, FETCHES_SCHEMA)
        .withColumn("neighbours", left("id", length("id") - ID_SUFFIX_LENGTH))
        .groupBy("neighbours")
        .applyInPandasWithState(
            _update, VERSIONS_SCHEMA, "best binary", "update", "NoTimeout"
        )
    )


def _get_sort_key(version: list) -> tuple:
    retrieved_on, body, link_id = version
    return tuple(
        (value is not None, value)
        for value in (retrieved_on and int(retrieved_on), body, link_id)
    )


def _find_newer_versions(
    batches: Iterable[pd.DataFrame], stored_versions: dict[str, list]
) -> dict[str, list]:
    """Return each id's latest version in ``batches``, if it is new or supersedes the stored one."""
    newer_versions = {}
    for batch in batches:
        columns = (
            batch[name].to_numpy(object, na_value=None)
            for name in ("id", *RANKING_COLUMNS)
        )
        for comment_id, *version in zip(*columns):
            current_version = newer_versions.get(comment_id) or stored_versions.get(
                comment_id
            )
            if current_version is None or _get_sort_key(version) > _get_sort_key(
                current_version
            ):
                newer_versions[comment_id] = version
    return newer_versions


def _deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate by id before the shuffle, so a hot key sends only one row per pandas batch."""
    for batch in batches:
        rows = [
            (comment_id, *version)
            for comment_id, version in _find_newer_versions([batch], {}).items()
        ]
        yield pd.DataFrame(rows, columns=["id", *RANKING_COLUMNS], dtype=object)


def _update(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    stored_versions = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
    newer_versions = _find_newer_versions(batches, stored_versions)
    if newer_versions:
        additions = [(*version[1:], 1) for version in newer_versions.values()]
        retractions = [
            (*stored_versions[key][1:], -1)
            for key in newer_versions
            if key in stored_versions
        ]
        state.update(
            (zlib.compress(json.dumps(stored_versions | newer_versions).encode(), 1),)
        )
        yield pd.DataFrame(additions + retractions, columns=["body", "link_id", "sign"])
