"""Train the PII span classifier with weak supervision, and use it to detect and redact PII."""

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    isnotnull,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from threadtone.llm.batches import iter_texts
from threadtone.llm.documents import (
    expand_struct,
    restore_columns_with_results,
    make_working_copy,
)
from threadtone.llm.pii.label_model import (
    SpanClassifier,
    estimate_reliabilities,
    train_classifier,
)
from threadtone.llm.pii.labelers import (
    LABELERS,
    N_FEATURES,
    extract_features,
    build_candidate,
    apply_labelers,
)
from threadtone.llm.pii.patterns import KINDS, Span, find_spans
from threadtone.llm.sharing import broadcast_model
from threadtone.plans.scratch import materialize

MAX_EXAMPLES = 50_000
MIN_PROBABILITY = 0.5
EXAMPLES_PER_BATCH = 10_000

EXAMPLES_SCHEMA = pa.schema(
    {"votes": pa.list_(pa.int8()), "features": pa.list_(pa.int32())}
)
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
        }
    )
)


def fit_classifier(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> SpanClassifier:
    """Apply the labelers to every span in ``docs`` and train a classifier on the weighted votes.

    Labeler reliabilities are estimated from vote pattern counts. Spans are first deduplicated by
    their votes and features, so duplicate documents add no weight. There are at most
    ``3 ** len(LABELERS)`` vote patterns. The classifier is trained on at most ``max_examples``
    spans, sampled evenly across vote patterns so that rare ones are represented. Only votes and
    hashed features are stored, never the span text.
    """
    texts = make_working_copy(docs).select("text")
    examples = texts.mapInArrow(
        _extract_examples, from_arrow_schema(EXAMPLES_SCHEMA)
    ).distinct()
    examples = materialize(examples, "span-examples")
    vote_counts = examples.groupBy("votes").count().toArrow()
    reliabilities = estimate_reliabilities(
        _to_vote_matrix(vote_counts), vote_counts["count"].to_numpy()
    )

    vote_counts_df = broadcast(docs.sparkSession.createDataFrame(vote_counts))
    sample_bucket = pmod(xxhash64("features"), col("count"))
    sample = (
        examples.join(vote_counts_df, "votes")
        .where(sample_bucket < max(max_examples // max(len(vote_counts), 1), 1))
        .orderBy(sample_bucket, "features", "votes")
        .limit(max_examples)
        .toArrow()
    )
    features = sample["features"].combine_chunks()
    row_indices = pc.list_parent_indices(features).to_numpy()
    feature_indices = features.flatten().to_numpy()
    return train_classifier(
        reliabilities, _to_vote_matrix(sample), row_indices, feature_indices, N_FEATURES
    )


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add a ``spans`` column with each PII span's ``kind``, ``start``, ``end`` and ``probability``.

    Email addresses, IPv4 addresses, card numbers and international phone numbers that pass
    validation are always reported, with probability 1. The classifier detects the other
    :data:`~threadtone.llm.pii.patterns.KINDS`; by default it is trained on ``docs``. Offsets are in
    code points, end exclusive, and spans are sorted by start and then by kind.

    Null and empty texts have no spans. Texts are not truncated. Document IDs are ignored, and
    identical texts get identical spans. An existing ``spans`` column is replaced, and other columns
    pass through. Empty input produces an empty result.
    """
    broadcast_classifier = broadcast_model(
        docs.sparkSession, classifier or fit_classifier(docs)
    )

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def detect(texts: pa.Array) -> pa.Array:
        spans_per_text = [
            _detect(text, broadcast_classifier.value, min_probability)
            for text in iter_texts(texts)
        ]
        return pa.array(spans_per_text, SPANS_TYPE)

    working_df = expand_struct(
        make_working_copy(docs), struct(detect("text").alias("spans"))
    )
    return restore_columns_with_results(docs, working_df, ["spans"])


def redact_personal_data(annotated_docs: DataFrame) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder, and null text stays null. The offsets in ``spans``
    still refer to the original text.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(_redact, iter_texts(texts), spans.to_pylist()), pa.string())

    redacted = when(isnotnull("text"), redact("text", "spans"))
    working_df = make_working_copy(annotated_docs, ["text", "spans"])
    return restore_columns_with_results(
        annotated_docs, working_df.withColumn("text", redacted), []
    )


def _extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = (text for batch in batches for text in iter_texts(batch["text"]))
    examples = (
        _featurize_span(text, span)
        for text in texts
        for span in chain(*find_spans(text))
    )
    while chunk := list(islice(examples, EXAMPLES_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), EXAMPLES_SCHEMA)


def _featurize_span(text: str, span: Span) -> tuple[list[int], list[int]]:
    candidate = build_candidate(text, span)
    return apply_labelers(candidate), extract_features(candidate)


def _to_vote_matrix(examples: pa.Table) -> np.ndarray:
    return (
        examples["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(LABELERS))
    )


def _detect(
    text: str, classifier: SpanClassifier, min_probability: float
) -> list[tuple]:
    high_confidence, candidates = find_spans(text)
    predicted = []
    for span in sorted(candidates):
        probability = classifier.probability(*_featurize_span(text, span))
        if probability <= min_probability:
            continue
        kind, start, end = span
        if predicted and predicted[-1][0] == kind and start < predicted[-1][2]:
            _, start, prev_end, prev_probability = predicted.pop()
            end = max(end, prev_end)
            probability = max(probability, prev_probability)
        predicted.append((kind, start, end, probability))
    spans = [(*span, 1.0) for span in high_confidence] + predicted
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _redact(text: str, spans: list[dict] | None) -> str:
    parts, offset = [], 0
    for span in spans or []:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
