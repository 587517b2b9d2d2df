"""Cumulative sums over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from threadtone.plans.scratch import materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_total`` for each column in ``value_cols``.

    These are the sums over the group's preceding rows, sorted by ``order_by``, and over the whole
    group. ``order_by`` must be unique within a group, and the group columns must not be null.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned and
    summed in parallel, and only one subtotal per range is combined across the group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_over(window, suffix: str) -> list[Column]:
        return [
            zeroifnull(F.sum(name).over(window)).alias(name + suffix)
            for name in value_cols
        ]

    offsets = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *group_cols,
            "_range",
            *sum_over(preceding_ranges, "_offset"),
            *sum_over(group_window, "_total"),
        )
    )
    running_totals = {
        f"{c}_before": col(f"{c}_before") + col(f"{c}_offset") for c in value_cols
    }
    return (
        partitioned_df.select("*", *sum_over(preceding_rows, "_before"))
        .join(offsets, [*group_cols, "_range"])
        .withColumns(running_totals)
        .drop("_range", *(f"{name}_offset" for name in value_cols))
    )
