"""Shared helpers for document operators: input columns, word splitting and document keys.

An operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. All other columns
pass through unchanged, except that a result column replaces an input column of the same name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from threadtone.plans.key_filter import anti_join_keys
from threadtone.plans.sizing import repartition_if_small

DOCUMENT_COLUMNS = ("doc_id", "text")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Non-null composite key that identifies and orders documents; see :func:`with_document_key`.
DOCUMENT_KEY = ["order_id", "version"]
DOCUMENT_KEY_SCHEMA = "order_id bigint, version int"
MAX_ID = (1 << 63) - 1


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def make_working_copy(
    df: DataFrame, used_columns: Sequence[str] = DOCUMENT_COLUMNS
) -> DataFrame:
    """Give all columns except ``used_columns`` positional aliases to avoid name collisions.

    A small input is also repartitioned across the cores. :func:`restore_columns_with_results`
    restores the original names.
    """
    names = (
        name if name in used_columns else _set_aside(i)
        for i, name in enumerate(df.columns)
    )
    return repartition_if_small(df.toDF(*names))


def restore_columns_with_results(
    original_df: DataFrame, working_df: DataFrame, result_columns: Sequence[str]
) -> DataFrame:
    """Restore the original columns after :func:`make_working_copy` and append the results."""
    replaced_names = {name.lower() for name in result_columns}
    original_columns = (
        col(_set_aside(i) if _set_aside(i) in working_df.columns else name).alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in replaced_names
    )
    return working_df.select(*original_columns, *result_columns)


def with_document_key(df: DataFrame) -> DataFrame:
    """Add the :data:`DOCUMENT_KEY` columns.

    Rows with the same id and text are the same document. Different texts with the same id are
    different documents, ordered by a hash of the text. Documents with a null id sort last.
    """
    fallback_id = lit(MAX_ID) - shiftrightunsigned(xxhash64("text"), 32)
    order_id = coalesce(col("doc_id").cast("bigint"), fallback_id)
    return df.withColumns({"order_id": order_id, "version": F.hash("text")})


def exclude_documents(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` with ``excluded_df`` on :data:`DOCUMENT_KEY`, shuffling very little text."""
    key = F.struct(*DOCUMENT_KEY).alias("key")
    return anti_join_keys(df.select("*", key), excluded_df.select(key), "key").drop(
        "key"
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a costly ``struct``, computed once even if a later filter reads them."""
    # Spark inlines a projected expression into each filter on it, but never inlines a generator.
    return df.select("*", inline_outer(array(struct)))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if an array lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _set_aside(position: int) -> str:
    return f"_input_{position}"
