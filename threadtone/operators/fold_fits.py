"""Fit and evaluate all cross-validation regressions in one batch, entirely on the executors.

MLlib sends a vocabulary-sized gradient to the driver at every step of every fit. Here all fits
share one pass over blocks of examples per step. The blocks' partial sums are grouped by fit, and
each group's task runs the next solver step. The driver only checks whether any fit is still active,
and at the end collects coefficients only for the fits trained on all folds.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    unwrap_udt,
    when,
)

from threadtone.functions.descent import minimize_lbfgs
from threadtone.operators.evaluation import auc_by_group
from threadtone.plans.literals import create_literal_table
from threadtone.plans.scratch import cached, new_scratch_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task holds its whole block compressed, and decompresses about this many examples at a time.
EXAMPLES_AT_ONCE = 1 << 16
# Approximate limit on non-zero term counts per block. Each block adds a coefficient vector and a
# gradient to the data shuffled in every step.
BLOCK_ENTRIES = 1 << 26

PACKS = "block int, pack binary"
# Vectors are packed doubles. A point is a coefficient vector: the weights, then the intercept.
SUMS = "fit bigint, step bigint, sums binary"
STEPS = f"{SUMS}, point binary, is_done boolean"
OUTCOMES = "fit bigint, margin double, label int, copies bigint"


class FoldFit(NamedTuple):
    """Specification of a regression trained on all non-negative folds except ``held_out``.

    The training folds must contain both classes. They have ``n_examples`` examples, ``n_ones`` of
    them with label 1. A term's variance is its sum of squared deviations divided by ``divisor``.
    """

    label_column: str
    fold_column: str
    held_out: int
    penalty: float
    n_examples: int
    n_ones: int
    divisor: float


class FitResults(NamedTuple):
    """Results keyed by fit index.

    ``areas`` holds the exact ROC AUC on the held-out fold for fits that have one. ``points`` holds
    the coefficients of fits with a negative ``held_out``: raw-count weights, then the intercept.
    """

    areas: dict[int, float]
    points: dict[int, np.ndarray]


def fit_batched(
    examples: DataFrame,
    fits: Sequence[FoldFit],
    size: int,
    max_iterations: int,
    n_partitions: int,
) -> FitResults:
    """Solve all ``fits`` in shared passes over ``examples``.

    ``examples`` needs sparse ``features`` of length ``size``, ``copies``, and each fit's label and
    fold columns.
    """
    if not fits:
        return FitResults({}, {})
    spark = examples.sparkSession
    tasks = list(dict.fromkeys(fit[:2] for fit in fits))
    blocks_per_task = math.ceil(
        max(
            n_partitions / len(tasks),
            _max_training_entries(examples, tasks) / BLOCK_ENTRIES,
        )
    )
    n_blocks = blocks_per_task * len(tasks)
    first_block = lit([tasks.index(fit[:2]) * blocks_per_task for fit in fits])[
        col("fit").cast("int")
    ]
    block_id = explode(sequence(first_block, first_block + blocks_per_task - 1)).alias(
        "block"
    )
    n_solvers = min(len(fits), spark.sparkContext.defaultParallelism)

    def read_steps(*paths: str) -> DataFrame:
        return spark.read.schema(STEPS).parquet(*paths)

    def compute_sums(serialized: pa.Table, points: pa.Table) -> pa.Table:
        return _block_sums(serialized, points, fits, size)

    def advance_solver(history: pa.Table) -> pa.Table:
        return _next_step(history, fits, size, max_iterations)

    def score_held_out(serialized: pa.Table, points: pa.Table) -> pa.Table:
        return _held_out_margins(serialized, points, fits)

    serialized_blocks = _partition_into_blocks(
        examples, tasks, blocks_per_task
    ).mapInArrow(_serialize_blocks, PACKS)
    partitioned = serialized_blocks.repartitionById(n_blocks, "block")
    with cached(partitioned.sortWithinPartitions("block")) as blocks:
        # Materialise the cache so that the planner knows the examples need no further shuffle.
        blocks.count()

        def cogroup_with_blocks(points: DataFrame) -> PandasCogroupedOps:
            replicated = points.select("fit", "point", block_id).repartitionById(
                n_blocks, "block"
            )
            return blocks.groupBy("block").cogroup(replicated.groupBy("block"))

        active_fits = create_literal_table(
            spark, [(n, None) for n in range(len(fits))], "fit long, point binary"
        )
        step_paths: list[str] = []
        while not active_fits.isEmpty():
            history = cogroup_with_blocks(active_fits).applyInArrow(compute_sums, SUMS)
            if step_paths:
                history = history.union(
                    read_steps(*step_paths).select(*history.columns)
                )
            by_fit = history.repartition(n_solvers, "fit").groupBy("fit")
            step_paths.append(new_scratch_path(spark, "solver-step"))
            by_fit.applyInArrow(advance_solver, STEPS).write.parquet(step_paths[-1])
            active_fits = read_steps(step_paths[-1]).where(~col("is_done"))
        completed_fits = read_steps(*step_paths).where("is_done")
        is_refit = col("fit").isin(
            [n for n, fit in enumerate(fits) if fit.held_out < 0]
        )
        margins = cogroup_with_blocks(completed_fits.where(~is_refit)).applyInArrow(
            score_held_out, OUTCOMES
        )
        auc_by_fit = dict(auc_by_group(margins, ["fit"]).collect())
    refits = completed_fits.where(is_refit).select("fit", "point").collect()
    return FitResults(
        auc_by_fit, {fit_index: np.frombuffer(point) for fit_index, point in refits}
    )


def _max_training_entries(examples: DataFrame, tasks: Sequence[tuple[str, str]]) -> int:
    """Return the number of non-zero term counts in the largest training split."""
    n_entries = F.size(unwrap_udt("features")["indices"])
    split_totals = (F.sum(when(col(fold) >= 0, n_entries)) for _, fold in tasks)
    return max(examples.agg(*split_totals).first())


def _partition_into_blocks(
    examples: DataFrame, tasks: Sequence[tuple[str, str]], blocks_per_task: int
) -> DataFrame:
    """Hash the training split of each (label, fold) column pair into ``blocks_per_task`` blocks."""
    vector = unwrap_udt("features")
    block_offset = pmod(
        F.hash(spark_partition_id(), vector["indices"]), lit(blocks_per_task)
    )
    assignments = (
        struct(
            (col("_part") + task_index * blocks_per_task).alias("block"),
            col(label).alias("label"),
            col(fold).alias("fold"),
        )
        for task_index, (label, fold) in enumerate(tasks)
    )
    entries = vector["indices"].alias("terms"), vector["values"].alias("counts")
    exploded = examples.withColumn("_part", block_offset).select(
        "copies", *entries, inline(array(*assignments))
    )
    return exploded.where(col("fold") >= 0)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by block and write each part as a compressed Arrow IPC stream."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for block in batch["block"].unique():
            block_rows = batch.filter(pc.equal(batch["block"], block))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block_rows.schema, options=options) as stream:
                stream.write_batch(block_rows)
            yield pa.record_batch(
                {"block": [block], "pack": [sink.getvalue().to_pybytes()]}
            )


def _deserialize_blocks(serialized: pa.Table) -> Iterator[pa.Table]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = []
    n_examples = 0
    for payload in serialized["pack"]:
        tables.append(
            pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        )
        n_examples += len(tables[-1])
        if n_examples >= EXAMPLES_AT_ONCE:
            yield pa.concat_tables(tables)
            tables, n_examples = [], 0
    if tables:
        yield pa.concat_tables(tables)


class _SparseBatch:
    """A batch of examples from one fold, stored as a sparse matrix in coordinate (COO) format."""

    def __init__(self, batch: pa.RecordBatch):
        self.fold = batch["fold"][0].as_py()
        self.labels = batch["label"].to_numpy()
        self.copies = batch["copies"].to_numpy()
        self.rows = pc.list_parent_indices(batch["terms"]).to_numpy().astype(np.intp)
        self.terms = batch["terms"].flatten().to_numpy().astype(np.intp)
        self.counts = batch["counts"].flatten().to_numpy()

    def margins(self, point: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.rows, point[self.terms] * self.counts, len(self.labels))
            + point[-1]
        )

    def sums(self, point: np.ndarray, with_moments: bool) -> np.ndarray:
        """Sum the gradient, the loss and, optionally, each term's counts and squared counts."""
        sum_by_term = partial(np.bincount, self.terms, minlength=len(point) - 1)
        margins = self.margins(point)
        neg_log_prob = np.logaddexp(0, -margins)
        residuals = self.copies * (np.exp(-neg_log_prob) - self.labels)
        loss = np.sum(self.copies * (neg_log_prob + (1 - self.labels) * margins))
        parts = [
            sum_by_term(residuals[self.rows] * self.counts),
            [residuals.sum(), loss],
        ]
        if with_moments:
            parts += (
                sum_by_term(self.copies[self.rows] * self.counts**power)
                for power in (1, 2)
            )
        return np.concatenate(parts)


def _split_by_fold(serialized: pa.Table) -> Iterator[_SparseBatch]:
    for examples in _deserialize_blocks(serialized):
        for fold in examples["fold"].unique():
            fold_examples = examples.filter(pc.equal(examples["fold"], fold))
            yield from map(_SparseBatch, fold_examples.combine_chunks().to_batches())


def _initial_coefficients(fit: FoldFit, size: int) -> np.ndarray:
    return np.append(
        np.zeros(size), math.log(fit.n_ones / (fit.n_examples - fit.n_ones))
    )


def _block_sums(
    serialized: pa.Table, points: pa.Table, fits: Sequence[FoldFit], size: int
) -> pa.Table:
    """Compute a block's partial sums at each fit's coefficients, leaving ``step`` null.

    A null ``point`` selects the initial coefficients.
    """
    active_fits, totals = points.to_pylist(), {}
    for batch in _split_by_fold(serialized):
        for row in active_fits:
            fit = fits[row["fit"]]
            is_first_step = row["point"] is None
            if batch.fold != fit.held_out:
                point = (
                    _initial_coefficients(fit, size)
                    if is_first_step
                    else np.frombuffer(row["point"])
                )
                totals[row["fit"]] = totals.get(row["fit"], 0) + batch.sums(
                    point, is_first_step
                )
    schema = pa.schema({"fit": pa.int64(), "step": pa.int64(), "sums": pa.binary()})
    records = [
        {"fit": fit_index, "sums": total.tobytes()}
        for fit_index, total in totals.items()
    ]
    return pa.Table.from_pylist(records, schema)


def _next_step(
    history: pa.Table, fits: Sequence[FoldFit], size: int, max_iterations: int
) -> pa.Table:
    """Aggregate one fit's new partial sums and compute its next coefficients.

    A completed fit has no new sums and produces no row.
    """
    is_new = history["step"].is_null()
    partial_sums = sorted(history["sums"].filter(is_new).to_pylist())
    if not partial_sums:
        return pa.table({})
    previous_sums = (
        history.filter(pc.invert(is_new)).sort_by("step")["sums"].to_pylist()
    )
    fit_index = history["fit"][0].as_py()
    total = sum(map(np.frombuffer, partial_sums))
    sums = [*map(np.frombuffer, previous_sums), total]
    point, is_done = _replay_solver(fits[fit_index], sums, size, max_iterations)
    step = {"fit": fit_index, "step": len(previous_sums), "sums": total.tobytes()}
    return pa.Table.from_pylist([step | {"point": point.tobytes(), "is_done": is_done}])


def _replay_solver(
    fit: FoldFit, sums: Sequence[np.ndarray], size: int, max_iterations: int
) -> tuple[np.ndarray, bool]:
    """Replay L-BFGS over ``sums`` and return the next coefficients and whether it has finished.

    As in MLlib, the solver works on centred and standardised counts. Its state is rebuilt rather
    than stored, because it is larger than the sums it is derived from.
    """
    term_sums, term_sum_squares = sums[0][size + 2 :].reshape(2, size)
    means = term_sums / fit.n_examples
    stddev = np.sqrt(np.maximum(term_sum_squares - means * term_sums, 0) / fit.divisor)
    scale = np.divide(1, stddev, out=np.zeros(size), where=stddev > 0)

    def to_original_scale(point: np.ndarray) -> np.ndarray:
        weights = point[:-1] * scale
        return np.append(weights, point[-1] - weights @ means)

    solver = minimize_lbfgs(_initial_coefficients(fit, size), max_iterations)
    point = next(solver)
    for step_sums in sums:
        weight_grad, (intercept_grad, loss) = np.split(
            step_sums[: size + 2] / fit.n_examples, [size]
        )
        l2_grad = fit.penalty * point[:-1]
        gradient = np.append(
            (weight_grad - intercept_grad * means) * scale + l2_grad, intercept_grad
        )
        try:
            point = solver.send((loss + l2_grad @ point[:-1] / 2, gradient))
        except StopIteration as stop:
            return to_original_scale(stop.value), True
    return to_original_scale(point), False


def _held_out_margins(
    serialized: pa.Table, points: pa.Table, fits: Sequence[FoldFit]
) -> pa.Table:
    completed_fits = points.to_pylist()
    tables = [
        pa.table(
            {
                "fit": np.full(len(batch.labels), row["fit"], np.int64),
                "margin": batch.margins(np.frombuffer(row["point"])),
                "label": batch.labels,
                "copies": batch.copies,
            }
        )
        for batch in _split_by_fold(serialized)
        for row in completed_fits
        if batch.fold == fits[row["fit"]].held_out
    ]
    return pa.concat_tables(tables) if tables else pa.table({})
