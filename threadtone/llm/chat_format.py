"""Convert conversations to token ids with a loss mask over the assistant's messages.

Each conversation is rendered as one string and encoded once, with offsets. The character spans of
the assistant's messages are then mapped to token spans by binary search, so the mask aligns with
the exact tokens that a model will see.
"""

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from threadtone.llm.batches import iter_batch_slices
from threadtone.llm.documents import make_working_copy
from threadtone.llm.sharing import broadcast_model
from threadtone.llm.tokenizing import Encoder, load_tokenizer, read_definition
from threadtone.plans.running_totals import with_running_totals
from threadtone.plans.scratch import materialize
from threadtone.plans.skew import lookup_join, get_shuffle_partitions

TURN_COLUMNS = ("conv_id", "turn", "role", "text")
PART_BYTES = 1 << 20
# Per-turn marker overhead counted towards the size of a part.
MARKER_BYTES = 32
ROWS_PER_BATCH = 64

# Control strings of common chat formats, also escaped so that a message cannot inject them.
COMMON_CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "n_loss_tokens": pa.int64(),
    }
)
AUDIT_COUNTS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "n_loss_tokens")
AUDIT_DIGESTS = ("turns", "loss")
PART_AUDIT_SCHEMA = pa.schema(
    [
        *AUDIT_SCHEMA,
        ("part", pa.int64()),
        *((name, pa.binary()) for name in AUDIT_DIGESTS),
    ]
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    If a role or text contains a marker or a ``reserved`` string, ``escape_mark`` is inserted after
    that string's first character; a literal ``escape_mark`` is doubled. This prevents any text
    from opening or closing a turn, and :meth:`unescape` restores the original exactly.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = COMMON_CONTROL_STRINGS
    escape_mark: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        if len(self.escape_mark) != 1:
            raise ValueError("the escape mark must be one character")
        for control in (*self.markers, *self.reserved):
            if len(control) < 2 or self.escape_mark in control:
                raise ValueError(f"the control string {control!r} cannot be escaped")

    @property
    def markers(self) -> tuple[str, str, str]:
        """The strings that delimit a turn. Each is encoded as a single token."""
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        """Escape every control string in ``text``."""
        return self._needs_escape.sub(lambda match: match[0] + self.escape_mark, text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of :meth:`escape`."""
        return re.sub(f"(?s){re.escape(self.escape_mark)}(.)", r"\1", text)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Render ``(role, text)`` turns, returning the string and each text's character span."""
        segments = []
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            segments += [header, self.escape(text), self.turn_end]
        end_offsets = np.cumsum([len(segment) for segment in segments], dtype=np.int64)
        return "".join(segments), end_offsets.reshape(-1, 3)[:, :2]

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a string produced by :meth:`render` into ``(role, text)`` turns."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in rendered.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        controls = (*self.markers, *self.reserved)
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        return re.compile("|".join([re.escape(self.escape_mark), *patterns]))


def build_chat_tokenizer(definition: str, template: ChatTemplate) -> Tokenizer:
    """Load the tokenizer and add the template's markers as special tokens if they are missing."""
    tokenizer = load_tokenizer(definition)
    tokenizer.add_special_tokens(list(template.markers))
    return tokenizer


def mask_spans(token_spans: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens inside ``spans``. Both inputs are sorted (start, end) rows."""
    starts = np.searchsorted(token_spans[:, 0], spans[:, 0], "left")
    ends = np.searchsorted(token_spans[:, 1], spans[:, 1], "right")
    mask = np.zeros(len(token_spans), bool)
    for start, end in zip(starts, ends):
        mask[start:end] = True
    return mask


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    learn_turn_end: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Build one example per conversation from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Returns ``conv_id``, ``part``, ``is_whole``, the rendered ``text``, ``token_ids`` and
    ``loss_mask``. The mask covers the messages of ``loss_roles``, and their closing marker if
    ``learn_turn_end`` is set. The tokenizer's own special tokens are escaped like the markers.

    A conversation larger than ``part_bytes`` is split into several rows at turn boundaries, so that
    no task holds all of it. Markers are single tokens, so concatenating its rows in ``part`` order
    reproduces the unsplit example exactly.

    A null role or text is treated as empty. Rows are ordered by turn, nulls last, then by role and
    text; duplicates are kept. Rows with a null ``conv_id`` form one conversation. Text is never
    truncated. Other columns are ignored, and an empty input gives an empty result.
    """
    tokenizer = build_chat_tokenizer(read_definition(tokenizer_path), template)
    special_tokens = (
        t.content for t in tokenizer.get_added_tokens_decoder().values() if t.special
    )
    renderer = replace(template, reserved=(*template.reserved, *special_tokens))
    encoder_bc = broadcast_model(turns_df.sparkSession, Encoder(tokenizer.to_str()))

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _rows(batches):
            messages = [(turn["role"], turn["text"]) for turn in row.pop("turns")]
            text, spans = renderer.render(messages)
            spans = spans[[role in loss_roles for role, _ in messages]]
            spans[:, 1] += len(template.turn_end) if learn_turn_end else 0
            ids, token_spans = encoder_bc.value.ids_and_spans(text)
            mask = mask_spans(token_spans, spans)
            yield {
                **row,
                "text": text,
                "token_ids": ids.astype(np.int32),
                "loss_mask": mask,
            }

    # Encoding costs far more per byte than Spark assumes when it coalesces small partitions.
    return (
        _assign_parts(turns_df, part_bytes)
        .withColumn("example", xxhash64("conv_id", "part"))
        .repartition(get_shuffle_partitions(turns_df), "example")
        .groupBy("example", "conv_id", "part", "is_whole")
        .agg(sort_array(collect_list("said")).alias("turns"))
        .mapInArrow(
            lambda batches: _to_record_batches(
                build_examples(batches), FORMATTED_SCHEMA
            ),
            from_arrow_schema(FORMATTED_SCHEMA),
        )
    )


def audit_conversations(
    formatted_df: DataFrame,
    tokenizer_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode the output of :func:`format_conversations` and checksum each conversation.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn parsed from the
    rendered text. ``loss_sha256`` and ``loss_chars`` cover the decoded, unescaped tokens under the
    mask. Digests that match the source prove that formatting was lossless and the mask is correct.
    """
    definition = read_definition(tokenizer_path)
    tokenizer_bc = broadcast_model(
        formatted_df.sparkSession, build_chat_tokenizer(definition, template)
    )

    def audit_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _rows(_extract_loss_ids(batches)):
            messages = template.parse(row["text"])
            decoded = tokenizer_bc.value.decode(
                row["loss_ids"], skip_special_tokens=False
            )
            loss_text = template.unescape(decoded)
            texts = ("".join(f"{role}\n{text}\n" for role, text in messages), loss_text)
            counts = (
                len(messages),
                len(loss_text),
                len(row["text"]),
                row["n_tokens"],
                len(row["loss_ids"]),
            )
            audit = dict(
                zip(AUDIT_COUNTS, counts), conv_id=row["conv_id"], part=row["part"]
            )
            # Only the parts of a split conversation need their text shuffled.
            for name, text in zip(AUDIT_DIGESTS, texts):
                if row["is_whole"]:
                    audit[f"{name}_sha256"] = hashlib.sha256(text.encode()).hexdigest()
                else:
                    audit[name] = text.encode()
            yield audit

    return (
        formatted_df.select(*FORMATTED_SCHEMA.names)
        .mapInArrow(
            lambda batches: _to_record_batches(audit_parts(batches), PART_AUDIT_SCHEMA),
            from_arrow_schema(PART_AUDIT_SCHEMA),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(
            lambda batches: _to_record_batches(
                _merge_part_audits(batches), AUDIT_SCHEMA
            ),
            from_arrow_schema(AUDIT_SCHEMA),
        )
    )


def _assign_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Return ``conv_id``, ``part``, ``is_whole`` and a sortable ``said`` struct for each turn."""
    role, text = (make_valid_utf8(coalesce(name, lit(""))) for name in ("role", "text"))
    message = struct(
        isnull("turn").alias("last"), "turn", role.alias("role"), text.alias("text")
    )
    messages_df = make_working_copy(turns_df, TURN_COLUMNS).select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        message.alias("said"),
        (octet_length(role) + octet_length(text) + MARKER_BYTES).alias("bytes"),
    )
    sizes_df = messages_df.groupBy("conversation").agg(F.sum("bytes").alias("size"))
    oversized_df = materialize(
        sizes_df.where(col("size") > part_bytes), "long-conversations"
    )
    unsplit_columns = {"part": lit(0).cast("bigint"), "is_whole": lit(True)}
    columns = ["conversation.conv_id", *unsplit_columns, "said"]
    if oversized_df.isEmpty():
        return messages_df.withColumns(unsplit_columns).select(*columns)
    joined_df = lookup_join(messages_df, oversized_df, "conversation", "left")
    split_df = with_running_totals(
        joined_df.where(isnotnull("size")), ["conversation"], col("said"), ["bytes"]
    ).withColumns(
        {"part": floor(col("bytes_before") / part_bytes), "is_whole": lit(False)}
    )
    unsplit_df = joined_df.where(isnull("size")).withColumns(unsplit_columns)
    return unsplit_df.select(*columns).union(split_df.select(*columns))


def _extract_loss_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the token ids and mask with ``n_tokens`` and the ``loss_ids`` under the mask."""
    for batch in (
        full_batch[rows]
        for full_batch in batches
        for rows in iter_batch_slices(full_batch["text"])
    ):
        token_counts = pc.list_value_length(batch["token_ids"])
        mask = batch["loss_mask"].flatten()
        mask_prefix_sums = np.append(0, np.cumsum(mask.to_numpy(zero_copy_only=False)))
        offsets = mask_prefix_sums[np.append(0, np.cumsum(token_counts))]
        loss_ids = pa.LargeListArray.from_arrays(
            offsets, batch["token_ids"].flatten().filter(mask)
        )
        passthrough = batch.drop_columns(["token_ids", "loss_mask"])
        yield passthrough.append_column("n_tokens", token_counts).append_column(
            "loss_ids", loss_ids
        )


def _merge_part_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, parts in groupby(_rows(batches), itemgetter("conv_id")):
        totals = dict.fromkeys(AUDIT_COUNTS, 0)
        hashers = {name: hashlib.sha256() for name in AUDIT_DIGESTS}
        for part in parts:
            totals |= {name: totals[name] + part[name] for name in AUDIT_COUNTS}
            for name, hasher in hashers.items():
                hasher.update(part[name] or b"")
                totals[f"{name}_sha256"] = part[f"{name}_sha256"] or hasher.hexdigest()
        yield {"conv_id": conv_id, **totals}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
