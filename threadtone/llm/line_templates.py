"""Remove boilerplate lines using log-style template mining.

Lines are grouped by a fixed-depth parse tree: first by token count, then by their leading tokens.
Within a leaf, tokens that vary between lines are replaced with wildcards to form the template.
Lines whose template recurs across documents are dropped. The tree comes from Drain (He et al.,
2017). Drain compares each line with earlier lines in its leaf; this module counts tokens by
position instead, so the result is order-independent and no leaf has to fit in a single task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from threadtone.llm.batches import concat_ranges, iter_batch_slices
from threadtone.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    bind,
    with_document_key,
    restore_columns_with_results,
    make_working_copy,
)
from threadtone.plans.key_filter import build_bloom_counter, split_by_keys
from threadtone.plans.scratch import materialize
from threadtone.plans.skew import lookup_join

WILDCARD = "<*>"
# Tokens whose format marks them as variable: numbers, dates, ids, email addresses and URLs.
VARIABLE_TOKEN = r"[^ ]*(?:[0-9@]|://)[^ ]*"
VARIABLE_HINT = r"[0-9@]|://"
UNEVEN_SPACE = r"[ \t\v\f\r]{2,}|[\t\v\f\r]"

LINES_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, text_hash bigint, line int, n_tokens int, pattern string"
)


@dataclass(frozen=True)
class TemplateRules:
    """Settings for mining line templates and classifying them as boilerplate."""

    # Minimum number of distinct texts that must contain a template. Exact duplicates count once,
    # and small clusters of near-duplicates are left to document deduplication.
    min_documents: int = 5
    # Depth of the parse tree below the token count level.
    leading_tokens: int = 2
    # Minimum fraction and number of a line's tokens that stay fixed, capped at the line's length.
    similarity: float = 0.6
    min_fixed_tokens: int = 4


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each ``template`` that :func:`drop_template_lines` removes and its ``n_documents``."""
    _, templates = _mine_templates(with_document_key(make_working_copy(docs)), rules)
    return templates.select("template", "n_documents").distinct()


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), keep_first: bool = False
) -> DataFrame:
    """Remove lines matching recurring templates from each ``text``, and add ``n_removed_lines``.

    With ``keep_first``, each template's lines are kept in the text with the smallest id, so that
    a passage shared by many documents is not removed from the corpus entirely.

    Texts are split on line feeds. Blank lines are kept, and kept lines are unchanged. A null text
    stays null, and a text with all its lines removed becomes empty. Texts and lines are not
    truncated. Identical texts count once and get the same result regardless of id; null ids sort
    last. Other columns pass through unless an output column has the same name. Empty input
    produces an empty result.
    """
    work = with_document_key(make_working_copy(docs))
    lines, templates = _mine_templates(work, rules)
    matched_lines = lookup_join(
        lines, templates.select("pattern_id", "first_text"), "pattern_id"
    )
    if keep_first:
        matched_lines = matched_lines.where(col("text_hash") != col("first_text"))
    lines_to_drop = matched_lines.groupBy(*DOCUMENT_KEY).agg(
        collect_set("line").alias("dropped")
    )

    def join_remaining_lines(text_lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(text_lines) - 1), "dropped"
        )
        return array_join(transform(remaining_indices, lambda i: text_lines[i]), "\n")

    cleaned = when(
        isnotnull("dropped"), bind(split("text", "\n"), join_remaining_lines)
    )
    # Use a sort-merge join, not a broadcast: most pages have boilerplate, so this table grows
    # with the corpus.
    work = work.join(lines_to_drop.hint("merge"), DOCUMENT_KEY, "left").withColumns(
        {
            "text": coalesce(cleaned, "text"),
            "n_removed_lines": zeroifnull(array_size("dropped")).cast("bigint"),
        }
    )
    return restore_columns_with_results(docs, work, ["n_removed_lines"])


def _mine_templates(
    work: DataFrame, rules: TemplateRules
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate boilerplate lines and the recurring templates by ``pattern_id``."""
    leaf = xxhash64("n_tokens", substring_index("pattern", " ", rules.leading_tokens))
    parsed = (
        work.select(*DOCUMENT_KEY, xxhash64("text").alias("text_hash"), "text")
        .mapInArrow(_parse_lines, LINES_SCHEMA)
        .withColumn("leaf", leaf)
    )
    # Most prose falls in single-line leaves; filter it out before materialising or shuffling lines.
    frequent_leaves = (
        parsed.groupBy("leaf").count().where(col("count") >= rules.min_documents)
    )
    lines, _ = split_by_keys(parsed, frequent_leaves, "leaf")
    pattern_id = struct("leaf", xxhash64("pattern").alias("digest")).alias("pattern_id")
    lines = materialize(
        lines.select(*DOCUMENT_KEY, "text_hash", "line", pattern_id, "pattern"), "lines"
    )

    templates = materialize(_generalise(lines, rules), "templates")
    lines = lines.drop("pattern")
    recurring = (
        lookup_join(lines, templates.drop("template"), "pattern_id")
        .groupBy("template_id", "text_hash")
        .agg(F.min("order_id").alias("order_id"))
        .groupBy("template_id")
        .agg(
            count("*").alias("n_documents"),
            F.min(struct("order_id", "text_hash"))["text_hash"].alias("first_text"),
        )
        .where(col("n_documents") >= rules.min_documents)
    )
    return lines, materialize(
        lookup_join(templates, recurring, "template_id"), "recurring"
    )


def _parse_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per non-blank line, with whitespace normalised and variable tokens masked."""
    for batch in (
        input_batch[rows]
        for input_batch in batches
        for rows in iter_batch_slices(input_batch["text"])
    ):
        doc_lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        normalized = pc.ascii_trim(
            pc.replace_substring_regex(doc_lines.flatten(), UNEVEN_SPACE, " "), " "
        )
        n_tokens = pc.count_substring_regex(normalized, " ").to_numpy() + 1
        # A line of mostly variable tokens is data. Leave it unmasked to match only exact duplicates.
        should_mask = pc.match_substring_regex(normalized, VARIABLE_HINT).to_numpy(
            zero_copy_only=False
        )
        n_variable = pc.count_substring_regex(
            normalized.filter(should_mask), VARIABLE_TOKEN
        ).to_numpy()
        should_mask[should_mask] = 2 * n_variable <= n_tokens[should_mask]
        masked = pc.replace_substring_regex(
            normalized.filter(should_mask), VARIABLE_TOKEN, WILDCARD
        )
        line_numbers = concat_ranges(pc.list_value_length(doc_lines).to_numpy())
        yield (
            batch.drop_columns(["text"])
            .take(pc.list_parent_indices(doc_lines))
            .append_column("line", pa.array(line_numbers, pa.int32()))
            .append_column("n_tokens", pa.array(n_tokens.astype(np.int32)))
            .append_column(
                "pattern", pc.replace_with_mask(normalized, should_mask, masked)
            )
            .filter(pc.not_equal(normalized, ""))
        )


def _generalise(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Derive ``template`` and ``template_id`` for each pattern with enough support in its leaf.

    A token's support is its frequency at that position within the leaf. The cutoff is the lowest
    support among the top-ranked tokens that a template must keep, and tokens with at most half
    that support become wildcards. Because the cutoff is relative, a field stays variable no matter
    how often each of its values recurs.
    """
    patterns = lines.groupBy("pattern_id", "pattern").agg(
        count_distinct("text_hash").alias("n_texts")
    )
    patterns = materialize(patterns, "patterns")
    field_hashes = transform(
        split("pattern", " "),
        lambda token, pos: xxhash64("pattern_id.leaf", pos, token),
    )
    frequent_fields = (
        patterns.select("n_texts", explode(field_hashes).alias("field"))
        .groupBy("field")
        .agg(F.sum("n_texts").alias("support"))
        .where(col("support") >= rules.min_documents)
    )
    frequent_fields = materialize(frequent_fields, "common-fields")
    # In larger leaves, more prose lines share a few tokens by chance. Use a Bloom filter to prune
    # patterns with too few frequent tokens for a template before the token-level join.
    n_frequent = build_bloom_counter(frequent_fields, "field")(field_hashes)
    patterns = patterns.where(
        n_frequent >= _min_fixed_tokens(F.size(split("pattern", " ")), rules)
    )
    patterns = materialize(patterns.drop("n_texts"), "likely-patterns")
    candidate_fields = patterns.select(
        "pattern_id", posexplode(field_hashes).alias("pos", "field")
    )
    pattern_support = (
        lookup_join(candidate_fields, frequent_fields, "field")
        .groupBy("pattern_id")
        .agg(
            sort_array(collect_list(struct("support", "pos")), asc=False).alias(
                "ranked"
            )
        )
    )
    template = bind(
        split("pattern", " "), lambda tokens: _build_template(tokens, rules)
    )
    return (
        patterns.join(pattern_support, "pattern_id")
        .select("pattern_id", explode(array_compact(array(template))).alias("template"))
        .withColumn("template_id", unhex(md5("template")))
    )


def _min_fixed_tokens(size: Column, rules: TemplateRules) -> Column:
    """Return the minimum number of fixed tokens in the template of a line with ``size`` tokens."""
    n_required = greatest(ceil(size * rules.similarity), lit(rules.min_fixed_tokens))
    return least(n_required, size).cast("int")


def _build_template(tokens: Column, rules: TemplateRules) -> Column:
    size, ranked = F.size(tokens), col("ranked")
    support_cutoff = get(ranked, _min_fixed_tokens(size, rules) - 1)["support"]
    fixed_positions = F.filter(
        ranked, lambda field: 2 * field["support"] > support_cutoff
    )["pos"]
    variable_positions = array_except(sequence(lit(0), size - 1), fixed_positions)

    def index_tokens(
        positions: Column, get_token: Callable[[Column], Column]
    ) -> Column:
        return transform(
            positions,
            lambda pos: struct(pos.alias("pos"), get_token(pos).alias("token")),
        )

    indexed_tokens = concat(
        index_tokens(fixed_positions, lambda pos: tokens[pos]),
        index_tokens(variable_positions, lambda _: lit(WILDCARD)),
    )
    return when(
        support_cutoff.isNotNull(), array_join(sort_array(indexed_tokens)["token"], " ")
    )
