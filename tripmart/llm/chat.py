"""Format conversations for fine-tuning, with a loss mask aligned by token offsets.

Each conversation is rendered as one string and tokenized once. The character spans of the turns to train on are then
intersected with the token offsets by binary search. Template markers are special tokens, so no token crosses a turn
boundary, and control strings in the content are escaped, so the content cannot inject a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from tripmart.llm.tasks import (
    Columns,
    list_array,
    map_partitions,
    map_texts,
    objects,
    sanitize_text,
)
from tripmart.llm.tokenizing import load_tokenizer, broadcast_tokenizer
from tripmart.operators.skew import LookupTable
from tripmart.session import materialize

PART_CHARS = 256 * 1024

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as ``start role separator text end``.

    ``reserved`` lists the control strings of other common templates. A control string in a role or text is escaped
    by inserting a backslash after its first character. If backslashes are already there, one more is added, which
    makes the escaping reversible and leaves all other text unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.start, self.separator, self.end

    @cached_property
    def _control(self) -> re.Pattern[str]:
        controls = (*self.markers, *self.reserved)
        return re.compile(
            "|".join(
                rf"{re.escape(control[0])}\\*(?={re.escape(control[1:])})"
                for control in controls
            )
        )

    def escape(self, text: str) -> str:
        return self._control.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._control.sub(lambda match: match[0].removesuffix("\\"), text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, np.ndarray]:
        """Return the formatted conversation and the start and end offsets of each turn's text."""
        escaped = (map(self.escape, turn) for turn in turns)
        segments = [
            (f"{self.start}{role}{self.separator}", text, self.end)
            for role, text in escaped
        ]
        end_offsets = np.cumsum(
            [len(segment) for segment in chain.from_iterable(segments)]
        ).reshape(-1, 3)
        return "".join(chain.from_iterable(segments)), end_offsets[:, :2]

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a formatted conversation into turns. This is the inverse of :meth:`render`."""
        turns = (
            turn.removeprefix(self.start).split(self.separator)
            for turn in formatted.split(self.end)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def overlap_mask(tokens: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the ``tokens`` that overlap the sorted, disjoint ``spans``. Both hold (start, end) rows."""
    next_span_idx = np.searchsorted(spans[:, 1], tokens[:, 0], "right")
    return np.append(spans[:, 0], np.iinfo(np.int64).max)[next_span_idx] < tokens[:, 1]


class _ConversationPart(NamedTuple):
    conv_id: int | None
    section: int | None
    part: int
    turns: list[Turn]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _split_into_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[_ConversationPart]:
    for (conv_id, section), rows in groupby(
        _iter_rows(batches), key=lambda row: row[:2]
    ):
        part = _ConversationPart(conv_id, section, 0, [])
        num_chars = 0
        for *_, role, text in rows:
            if num_chars >= PART_CHARS:
                yield part
                part = _ConversationPart(conv_id, section, part.part + 1, [])
                num_chars = 0
            part.turns.append((role, text))
            num_chars += len(role) + len(text) + 1
        yield part


def _batch_parts(
    parts: Iterator[_ConversationPart],
) -> Iterator[list[_ConversationPart]]:
    batch, num_chars = [], 0
    for part in parts:
        batch.append(part)
        num_chars += sum(len(role) + len(text) + 1 for role, text in part.turns)
        if num_chars >= PART_CHARS:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch


def _with_sections(turns: DataFrame) -> DataFrame:
    """Add a ``section`` column that buckets turns by turn number, or is null if the conversation fits in one part."""
    sizes = turns.groupBy(expr("struct(conv_id) AS conversation")).agg(
        expr(f"ceil(sum(length(role) + length(text) + 1L) / {PART_CHARS}) AS sections"),
        expr("double(min(turn)) AS first"),
        expr("double(max(turn)) AS last"),
    )
    long_convs = LookupTable(
        materialize(sizes.filter("sections > 1"), "long-conversations")
    )
    joined = long_convs.join(
        turns.selectExpr("*", "struct(conv_id) AS conversation"),
        "conversation",
        sizes.columns[1:],
    )
    section_expr = "least(floor(sections * (turn - first) / (last - first + 1)), sections - 1) AS section"
    return joined.selectExpr("conv_id", section_expr, "turn", "role", "text")


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    learned_roles: Collection[str] = ("assistant",),
    learn_end: bool = True,
) -> DataFrame:
    """Render and tokenize ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``section``, ``part``, the formatted ``text``, ``input_ids``, ``loss_mask`` and ``is_whole``.
    The loss mask covers the text of turns from ``learned_roles`` and, if ``learn_end`` is set, their end markers.

    A conversation of up to ``PART_CHARS`` characters produces a single row, regardless of its turn numbering. Longer
    ones are distributed across tasks by section and split at turn boundaries into parts of about that size.
    Concatenating those rows in order gives exactly the text, token ids and mask of the full conversation.

    Null roles and texts are treated as empty strings. Rows with duplicate turn numbers are all kept, ordered by role
    and text; null turn numbers sort last. Rows with a null ``conv_id`` form one conversation. Extra columns are
    ignored regardless of name, and empty input returns no rows.
    """
    tokenizer_broadcast = broadcast_tokenizer(turns.sparkSession, tokenizer_file)

    def encode(parts: list[_ConversationPart]) -> Columns:
        tokenizer = load_tokenizer(tokenizer_broadcast.value, template.markers)
        texts, spans = zip(*(template.render(part.turns) for part in parts))
        input_ids, masks = [], []
        for part, turn_spans, encoding in zip(
            parts, spans, tokenizer.encode_batch(texts, add_special_tokens=False)
        ):
            loss_spans = turn_spans[
                [role in learned_roles for role, _ in part.turns]
            ] + [0, len(template.end) * learn_end]
            offsets = np.fromiter(
                chain.from_iterable(encoding.offsets), np.int64
            ).reshape(-1, 2)
            input_ids.append(np.array(encoding.ids, np.int32))
            masks.append(overlap_mask(offsets, loss_spans))
        lengths = np.array([len(ids) for ids in input_ids])
        return {
            **dict(zip(("conv_id", "section", "part"), zip(*parts))),
            "text": texts,
            "input_ids": list_array(np.concatenate(input_ids), lengths),
            "loss_mask": list_array(pa.array(np.concatenate(masks)), lengths),
        }

    text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    sectioned = _with_sections(
        turns.select(col("conv_id").cast("long"), "turn", *text_cols)
    )
    num_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = sectioned.repartition(
        num_partitions, "conv_id", "section"
    ).sortWithinPartitions("conv_id", "section", asc_nulls_last("turn"), "role", "text")
    schema = "conv_id long, section long, part int, text string, input_ids array<int>, loss_mask array<boolean>"
    formatted = map_partitions(
        ordered,
        lambda batches: map(encode, _batch_parts(_split_into_parts(batches))),
        schema,
    )
    return formatted.selectExpr("*", "section IS NULL AS is_whole")


def audit_conversations(
    formatted: DataFrame,
    tokenizer_file: str | None = None,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Compute counts and checksums to verify that formatting is lossless and the loss mask covers the right text.

    Returns, per conversation: ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each parsed
    turn), ``loss_chars`` and ``loss_sha256`` (over the decoded tokens in the loss mask, unescaped and without markers),
    ``formatted_chars``, ``n_tokens`` and ``loss_tokens``. Partial SHA-256 digests cannot be merged, so the decoded
    parts of each conversation are streamed through a single task in constant memory.
    """
    tokenizer_broadcast = broadcast_tokenizer(formatted.sparkSession, tokenizer_file)
    count_cols = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens")

    def decode(batch: pa.RecordBatch) -> Columns:
        tokenizer = load_tokenizer(tokenizer_broadcast.value, template.markers)
        rows = []
        for text, ids, mask in zip(
            objects(batch["text"]),
            objects(batch["input_ids"]),
            objects(batch["loss_mask"]),
        ):
            turns = template.parse(text)
            loss_runs = np.split(ids, np.flatnonzero(np.diff(mask, prepend=False)))[
                1::2
            ]
            loss_text = "".join(
                template.unescape(tokenizer.decode(run.tolist())) for run in loss_runs
            )
            transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
            rows.append(
                (
                    transcript,
                    loss_text,
                    len(turns),
                    len(loss_text),
                    len(text),
                    len(ids),
                    int(mask.sum()),
                )
            )
        key_columns = {name: batch[name] for name in ("conv_id", "section", "part")}
        return key_columns | dict(
            zip(("transcript", "learned", *count_cols), zip(*rows))
        )

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for conv_id, parts in groupby(_iter_rows(batches), key=lambda row: row[0]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            totals = np.zeros(len(count_cols), np.int64)
            for _, _, _, transcript, loss_text, *part_counts in parts:
                turns_hash.update(transcript.encode())
                loss_hash.update(loss_text.encode())
                totals += part_counts
            buffer.append(
                (
                    conv_id,
                    turns_hash.hexdigest(),
                    loss_hash.hexdigest(),
                    *totals.tolist(),
                )
            )
            if len(buffer) == 10_000:
                yield dict(
                    zip(
                        ("conv_id", "turns_sha256", "loss_sha256", *count_cols),
                        zip(*buffer),
                    )
                )
                buffer = []
        if buffer:
            yield dict(
                zip(
                    ("conv_id", "turns_sha256", "loss_sha256", *count_cols),
                    zip(*buffer),
                )
            )

    counts_ddl = ", ".join(f"{name} long" for name in count_cols)
    schema = f"conv_id long, section long, part int, transcript string, learned string, {counts_ddl}"
    decoded = map_texts(formatted, decode, schema)
    ordered = decoded.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "part"
    )
    digests = map_partitions(
        ordered,
        compute_digests,
        f"conv_id long, turns_sha256 string, loss_sha256 string, {counts_ddl}",
    )
    return digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        *count_cols[2:],
    )
