"""Schemas of the input tables. All columns are nullable and keys may have duplicates."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


COMMENTS_SCHEMA = build_schema(
    id=STRING,
    body=STRING,
    link_id=STRING,
    created_utc=BIGINT,
    author_flair_text=STRING,
    score=BIGINT,
    author=STRING,
    parent_id=STRING,
    retrieved_on=BIGINT,
)
STORIES_SCHEMA = build_schema(
    id=STRING, title=STRING, score=BIGINT, created_utc=BIGINT, retrieved_on=BIGINT
)
LABELS_SCHEMA = build_schema(
    input_id=STRING, labeldem=STRING, labelgop=STRING, labeldjt=STRING
)
LINES_SCHEMA = build_schema(line_id=BIGINT, file_name=STRING, line_text=STRING)
REGIONS_SCHEMA = build_schema(shape_id=BIGINT, region_name=STRING)

WEIGHTS_SCHEMA = build_schema(term=STRING, pos_weight=DOUBLE, neg_weight=DOUBLE)
CATALOG_MODELS_SCHEMA = build_schema(
    model_name=STRING, pos_intercept=DOUBLE, neg_intercept=DOUBLE
)
CATALOG_WEIGHTS_SCHEMA = build_schema(
    term=STRING, model_name=STRING, pos_weight=DOUBLE, neg_weight=DOUBLE
)
