"""Upsert a new crawl into a stored table, keeping the latest fetch of each id.

Rows are ranked by fetch time, with ties broken by the greatest values in column order and nulls
ranked lowest. This is a total ordering, so the result does not depend on row order. A stored row
takes precedence over a crawled row with the same fetch time, which makes the merge idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from threadtone.plans.key_filter import prefilter_by_keys, split_by_keys, anti_join_keys
from threadtone.plans.scratch import materialize
from threadtone.plans.sizing import fits_broadcast

KEY = "id"
FETCH_TIME = "retrieved_on"


def get_latest_fetches(df: DataFrame, all_contested: bool = False) -> DataFrame:
    """Return the latest fetch of each non-null id.

    For a large table, full rows are shuffled only for duplicate ids; rows with a unique id bypass
    the shuffle. Set ``all_contested`` to skip duplicate detection when the caller has already
    split off the unique ids. It never changes the result.
    """
    df = df.where(isnotnull(KEY))
    if all_contested or fits_broadcast(df):
        return _deduplicate_by_id(df)
    duplicate_ids = df.groupBy(KEY).count().where(col("count") > 1)
    duplicate_rows, unique_rows = split_by_keys(df, duplicate_ids, KEY)
    return _deduplicate_by_id(duplicate_rows).unionByName(unique_rows)


def find_changes(
    stored: DataFrame,
    crawl: DataFrame,
    tracked: Sequence[str] = (),
    all_contested: bool = False,
) -> DataFrame:
    """Return the crawl rows to upsert, with ``change`` set to ``inserted`` or ``updated``.

    ``stored`` must have one row per id. Only ids and fetch times are compared, so its text is not
    read. For each column in ``tracked``, ``old_<name>`` holds the replaced row's value.
    ``all_contested`` is forwarded to :func:`get_latest_fetches`.
    """
    old_columns = [f"old_{name}" for name in tracked]
    # Wrapping the time in a struct ranks nulls lowest; the struct itself is null only for new ids.
    fetch_time = struct(FETCH_TIME)
    existing = stored.select(KEY, fetch_time, *tracked).toDF(
        KEY, "stored_time", *old_columns
    )
    is_new = isnull("stored_time")
    change_type = when(is_new, "inserted").otherwise("updated")
    return (
        get_latest_fetches(crawl, all_contested)
        .join(prefilter_by_keys(existing, crawl, KEY), KEY, "left")
        .where(is_new | (fetch_time > col("stored_time")))
        .select(*crawl.columns, change_type.alias("change"), *old_columns)
    )


def merge_fetches(stored: DataFrame, crawl: DataFrame) -> DataFrame:
    """Merge two tables, keeping the latest fetch of each non-null id.

    Either table may contain duplicate ids. One job first finds the duplicate ids across both
    tables, without reading any text. Only rows with those ids are shuffled.
    """
    stored, crawl = (df.where(isnotnull(KEY)) for df in (stored, crawl))
    duplicate_ids = materialize(_find_duplicate_ids(stored, crawl), "repeated-ids")
    stored_dups, unchanged = split_by_keys(stored, duplicate_ids, KEY)
    crawl_dups, inserts = split_by_keys(crawl, duplicate_ids, KEY)
    changes = find_changes(
        duplicate_ids.where("is_stored"), crawl_dups, all_contested=True
    )
    # Each remaining crawl row is newer than every stored row with the same id.
    latest = get_latest_fetches(
        stored_dups.unionByName(changes.drop("change")), all_contested=True
    )
    return latest.unionByName(unchanged).unionByName(inserts)


def with_changes(merged: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the :func:`find_changes` columns to a merged table, marking unchanged rows ``kept``."""
    old = {f"old_{name}": col(name) for name in merged.columns}
    unchanged = anti_join_keys(merged, changes, KEY).withColumns(
        {"change": lit("kept"), **old}
    )
    return changes.union(unchanged.select(*changes.columns))


def _find_duplicate_ids(stored: DataFrame, crawl: DataFrame) -> DataFrame:
    """Find duplicate ids in the union of both tables, with any latest stored fetch time."""
    return (
        stored.select(KEY, FETCH_TIME, lit(True).alias("is_stored"))
        .unionByName(crawl.select(KEY), allowMissingColumns=True)
        .groupBy(KEY)
        .agg(
            count("*").alias("n_rows"),
            F.max(FETCH_TIME).alias(FETCH_TIME),
            bool_or("is_stored").alias("is_stored"),
        )
        .where(col("n_rows") > 1)
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the latest row per id, using ``max`` over a struct for map-side partial aggregation."""
    value_columns = (name for name in df.columns if name not in (KEY, FETCH_TIME))
    latest = df.groupBy(KEY).agg(
        F.max(struct(FETCH_TIME, *value_columns)).alias("best")
    )
    return latest.select(KEY, "best.*").select(*df.columns)
