"""Render conversations as training text with a loss mask, and parse that text back into turns.

Rendering is columnar. The lengths of a batch's headers, texts and footers determine their offsets in
one preallocated Arrow buffer, and each column's bytes are scattered into it in a single assignment.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    greatest,
    isnull,
    lag,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barcast.llm.arrays import lengths_to_offsets, expand_ranges
from barcast.llm.tables import join_lookup, checkpoint_table
from barcast.llm.words import from_utf8_buffers, to_utf8_buffers, row_chunks

SECTION_TURNS = 1024
RECORD_BYTES = 1 << 20

RECORD_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
DIGEST_OR_RECORD_SCHEMA = pa.schema(
    {"digest": pa.struct(DIGEST_SCHEMA), "record": pa.struct(RECORD_SCHEMA)}
)
DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings for a chat format: the record prefix and each role's header and footer.

    An unlisted role's name is written between the first two strings of ``other_role``. To prevent turn
    injection, text is escaped by doubling backslashes and inserting one after the first character of
    each control string.
    """

    opening: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_ambiguous = sum(other.startswith(control) for other in self.controls) > 1
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_ambiguous
            ):
                raise ValueError(
                    f"the control string {control!r} cannot be told apart from the others or from text"
                )

    @property
    def controls(self) -> list[str]:
        return [
            self.opening,
            *(marker for markers in self.roles.values() for marker in markers),
            *self.other_role,
        ]

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for control in self.controls:
            texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
        return texts

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def marks(self, roles: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the header and footer for each turn."""
        role_indices = pc.index_in(roles, pa.array(list(self.roles)))
        headers, footers = (
            pa.array(markers).take(role_indices)
            for markers in zip(*self.roles.values(), strict=True)
        )
        prefix, suffix, footer = self.other_role
        fallback_headers = pc.binary_join_element_wise(
            prefix, self.escape(roles.cast(pa.string())), suffix, ""
        )
        return pc.coalesce(headers, fallback_headers), footers.fill_null(footer)

    def parse(self, record: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a rendered record."""
        _, *segments = self._control_pattern.split(record)
        role_by_header = {header: role for role, (header, _) in self.roles.items()}
        for control, text in zip(
            segments[::2], map(self.unescape, segments[1::2]), strict=True
        ):
            if control == self.other_role[0]:
                role_by_header[self.other_role[1]] = text
            elif control in role_by_header:
                yield role_by_header[control], text

    @cached_property
    def _control_pattern(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.controls))})")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = SECTION_TURNS,
    record_bytes: int = RECORD_BYTES,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as records of ``text`` and ``loss_spans`` (code point offsets).

    Each conversation becomes one record, flagged ``whole``, unless it is very long. Long conversations are
    split at turn boundaries into a new ``section`` every ``section_turns`` turn numbers from 0, which
    distributes them across tasks, and a new ``part`` every ``record_bytes``. A single turn is never split.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and an empty input returns an empty result.
    """
    normalized_df = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "xxhash64(bigint(conv_id)) AS key",
        f"turn div {section_turns} AS section",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    long_chats_df = (
        normalized_df.where("section != 0")
        .groupBy("key")
        .agg(F.max("section").alias("last_section"))
    )
    window = Window.partitionBy("conv_id", "section").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    turn_bytes = octet_length("role") + octet_length("text") + 1
    byte_offset = (
        F.sum(turn_bytes).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_bytes
    )
    last_part = F.max("part").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    sorted_df = (
        join_lookup(
            normalized_df, checkpoint_table(long_chats_df, "long-chats"), "key", "left"
        )
        # Assign unnumbered turns to the last section, which is section 0 except in very long conversations.
        .withColumn("section", coalesce("section", greatest("last_section", lit(0))))
        .withColumn("part", floor(byte_offset / record_bytes))
        .withColumn("opens", ~lag("part").over(window).eqNullSafe(col("part")))
        .withColumn("whole", isnull("last_section") & (last_part == 0))
        .drop("key", "last_section")
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
    )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _render_records(batch, template) for batch in _rebatch_by_record(batches)
        )

    return sorted_df.mapInArrow(render_partition, from_arrow_schema(RECORD_SCHEMA))


def digest_chats(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_chats`` and hash each conversation, to verify that rendering is lossless.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline, and ``loss_sha256`` the
    unescaped text in the loss spans. Single-record conversations are hashed without a shuffle. SHA-256 is
    sequential, so a split conversation's records are shuffled to one task and hashed one at a time, in order.
    """

    def digest_unsplit_chats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in row_chunks(batches):
            results = [
                (
                    {
                        "digest": _digest_conversation(
                            record["conv_id"], [record], template
                        )
                    }
                    if record["whole"]
                    else {"record": record}
                )
                for record in chunk.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, DIGEST_OR_RECORD_SCHEMA)

    def digest_split_chats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_iter = (
            record for chunk in row_chunks(batches) for record in chunk.to_pylist()
        )
        digests = (
            _digest_conversation(conv_id, group, template)
            for conv_id, group in groupby(record_iter, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(batch, DIGEST_SCHEMA)
            for batch in batched(digests, DIGESTS_PER_BATCH)
        )

    first_pass_df = checkpoint_table(
        records.mapInArrow(
            digest_unsplit_chats, from_arrow_schema(DIGEST_OR_RECORD_SCHEMA)
        ),
        "chat-digests",
    )
    split_records_df = first_pass_df.where("NOT record.whole").select("record.*")
    sorted_df = split_records_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    unsplit_digests_df = first_pass_df.where("digest IS NOT NULL").select("digest.*")
    return unsplit_digests_df.union(
        sorted_df.mapInArrow(digest_split_chats, from_arrow_schema(DIGEST_SCHEMA))
    )


def _rebatch_by_record(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup turns into small batches aligned to record boundaries."""
    pending: list[pa.RecordBatch] = []
    for chunk in row_chunks(batches):
        chunk = pa.concat_batches([*pending, chunk])
        last_record_start = pc.indices_nonzero(chunk["opens"])[-1].as_py()
        if last_record_start:
            yield chunk[:last_record_start]
        pending = [chunk[last_record_start:]]
    yield from pending


def _render_records(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    headers, footers = template.marks(turns["role"])
    segments = [
        pc.if_else(turns["opens"], template.opening, ""),
        headers,
        template.escape(turns["text"]),
        footers,
    ]
    stride, text_index = len(segments), 2
    first_turns = np.flatnonzero(turns["opens"].to_numpy(zero_copy_only=False))
    bounds = np.append(first_turns, len(turns))

    segment_buffers = [to_utf8_buffers(segment) for segment in segments]
    lengths = np.stack([np.diff(offsets) for _, offsets in segment_buffers], axis=1)
    byte_offsets = lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    buffer_view = np.frombuffer(buffer, np.uint8)
    for column, (data, _) in enumerate(segment_buffers):
        buffer_view[
            expand_ranges(byte_offsets[column:-1:stride], lengths[:, column])
        ] = data

    char_offsets = lengths_to_offsets(
        np.stack(
            [pc.utf8_length(segment).to_numpy() for segment in segments], axis=1
        ).ravel()
    )
    loss_mask = pc.is_in(turns["role"], pa.array(template.trained_roles, pa.string()))
    loss_turns = np.flatnonzero(loss_mask.to_numpy(zero_copy_only=False))
    record_start = char_offsets[
        stride * np.repeat(first_turns, np.diff(bounds))[loss_turns]
    ]
    start, end = (
        char_offsets[stride * loss_turns + text_index + step] - record_start
        for step in (0, 1)
    )
    spans = pa.StructArray.from_arrays([start, end], ["start", "end"])

    keys = (
        turns.select(["conv_id", "section", "part", "whole"]).take(first_turns).columns
    )
    texts = from_utf8_buffers(buffer, byte_offsets[stride * bounds])
    return pa.record_batch(
        [
            *keys,
            texts,
            pa.ListArray.from_arrays(loss_turns.searchsorted(bounds), spans),
        ],
        RECORD_SCHEMA,
    )


def _digest_conversation(
    conv_id: int | None, records: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for record in records:
        formatted_chars += len(record["text"])
        for role, text in template.parse(record["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in record["loss_spans"]:
            loss_text = template.unescape(record["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(DIGEST_SCHEMA.names, values, strict=True))
