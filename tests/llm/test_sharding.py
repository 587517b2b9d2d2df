from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, collect_list, lit, spark_partition_id

from tests.comparison import assert_rows_equal, get_executed_plan
from tests.llm.builders import (
    documents,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from threadtone.llm.sharding import assign_shards, rendezvous_shard, write_shards


def count_shard_moves(spark, old_weights, new_weights) -> Counter:
    shard_columns = (
        rendezvous_shard(col("id"), weights) for weights in (old_weights, new_weights)
    )
    return Counter(map(tuple, spark.range(20_000).select(*shard_columns).collect()))


def test_shard_sizes_are_proportional_to_weights(spark):
    fractions = {
        shard: n / 20_000
        for (shard, _), n in count_shard_moves(spark, [1, 3, 0, 4], 1).items()
    }
    assert fractions == pytest.approx({0: 1 / 8, 1: 3 / 8, 3: 4 / 8}, abs=0.01)


@pytest.mark.parametrize(
    ("after", "changed", "share"),
    [(5, 4, 1 / 5), ([1, 0, 1, 1], 1, 1 / 4), ([1, 1, 3, 1], 2, 1 / 4)],
    ids=["added", "retired", "grown"],
)
def test_resharding_moves_records_only_to_or_from_changed_shard(
    spark, after, changed, share
):
    move_counts = {
        pair: n
        for pair, n in count_shard_moves(spark, 4, after).items()
        if pair[0] != pair[1]
    }
    assert all(changed in pair for pair in move_counts)
    assert sum(move_counts.values()) / 20_000 == pytest.approx(share, abs=0.01)


def test_slots_are_contiguous_on_edge_cases(spark, no_broadcast):
    rows = [(n, "text") for n in range(300)] + [(None, str(n)) for n in range(150)]
    rows += [(7, "text"), (8, None), (9, ""), (10, "long " * 200_000)]
    docs_df = add_conflicting_columns(documents(spark, rows), "shard")
    sharded_df = assign_shards(docs_df, 3, tie_breakers=["text"])
    actual = check_and_drop_conflicting_columns(sharded_df)
    slots_by_shard = defaultdict(list)
    for row in actual:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row["doc_id"], row["shard"]) for row in actual}) == 301
    assert_rows_equal([(row["doc_id"], row["text"]) for row in actual], rows)
    assert "Python" not in get_executed_plan(sharded_df)


def test_slot_assignment_spreads_skewed_key_across_tasks(spark, no_broadcast):
    sharded_df = assign_shards(
        spark.range(60_000).select(lit(None).cast("int").alias("doc_id")), 4
    )
    partitions = (
        sharded_df.groupBy(spark_partition_id()).agg(collect_list("slot")).collect()
    )
    assert sorted(slot for _, slots in partitions for slot in slots) == list(
        range(60_000)
    )
    assert max(len(slots) for _, slots in partitions) < 15_000


def test_assignment_is_independent_of_partitioning_and_key_type(spark, configure):
    expected = assign_shards(spark.range(0, 500, numPartitions=1), 4, "id").collect()
    configure("spark.sql.shuffle.partitions", "37")
    assert_rows_equal(
        assign_shards(spark.range(500).select(col("id").cast("int")), 4, "id"), expected
    )


def test_shards_are_written_in_blocks_of_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100), 1, "id"),
        str(tmp_path / "out"),
        rows_per_file=40,
    )
    files = sorted(tmp_path.glob("out/shard=0/block=*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [list(range(start, min(start + 40, 100))) for start in (0, 40, 80)]


@pytest.mark.parametrize("shards", [0, [], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_shard_weights(spark, shards):
    with pytest.raises(ValueError):
        rendezvous_shard(col("id"), shards)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(assign_shards(documents(spark, {}), 8), [])
