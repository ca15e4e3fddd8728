"""Pack tokenized documents into as few fixed-length training sequences as possible.

``tokenize_and_split`` tokenizes documents into pieces, ``pack_pieces`` assigns each piece to a sequence,
and ``assemble_sequences`` concatenates their token ids. Pieces are hash-partitioned into shards of bounded
size, so every shard has the length distribution of the corpus, and each shard is packed by bin completion.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from barcast.llm.arrays import lengths_to_offsets, pack_binary, expand_ranges
from barcast.llm.bin_completion import complete_bins
from barcast.llm.encoder import Encoder
from barcast.llm.tables import group_in_tasks, cache_per_worker, checkpoint_table
from barcast.llm.words import row_chunks

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 8192
SHARDS_PER_TASK = 32
STEPS_PER_PIECE = 30


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split the result only if it exceeds ``capacity``.

    Each piece has ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and its token ``ids`` as
    little-endian uint32 values. The file at ``tokenizer_path`` uses the tokenizers library format and is
    only needed on the driver. A null or empty text yields just the EOS token. Every row is processed,
    including duplicates and rows with a null id. Other columns are ignored, and empty input yields no pieces.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, Encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_chunks(batches):
            ids, token_counts = get_encoder().encode(batch["text"])
            ids = np.insert(ids, token_counts.cumsum(), eos_id)
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            columns = (
                batch["doc_id"].take(row_indices),
                piece_indices.astype(np.int32),
                piece_indices * capacity,
                lengths,
            )
            names = ["doc_id", "piece", "start", "length", "ids"]
            yield pa.record_batch(
                [*columns, pack_binary(ids, lengths_to_offsets(lengths))], names
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = SHARD_PIECES,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other columns pass
    through unless they share a name with an output column. Duplicate rows are all packed and are numbered
    from 0 in ``copy``. Ties in length are broken by id. Every piece is packed regardless of the settings:
    a shard that exhausts its step budget uses the best packing found, which is never worse than best-fit
    decreasing.
    """
    pieces = pieces.drop("sequence_id", "offset", "copy")
    row_counts = pieces.select(struct("*").alias("row")).groupBy("row").count()
    numbered = checkpoint_table(
        row_counts.selectExpr("row.*", "explode(sequence(0L, count - 1)) AS copy"),
        "pieces",
    )
    num_shards = max(1, ceil(numbered.count() / shard_pieces))
    added_fields = StructType.fromDDL("sequence_id long, offset long, copy long")
    schema = StructType([*numbered.drop("copy").schema, *added_fields])

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece", "copy")]
        )
        lengths = shard["length"].to_pylist()
        if None in lengths or not 1 <= lengths[0] <= lengths[-1] <= capacity:
            raise ValueError(f"pieces must be 1 to {capacity} tokens long")
        bins = complete_bins(
            lengths, capacity, steps_per_piece * max(len(lengths), 1000)
        )
        packed_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        bin_indices = np.repeat(np.arange(len(bins)), [len(items) for items in bins])
        offsets = (
            lengths_to_offsets(packed_lengths)[:-1]
            - lengths_to_offsets(np.array([sum(items) for items in bins]))[bin_indices]
        )
        length_order = packed_lengths.argsort(kind="stable")
        shard = shard.drop_columns("sequence_id").append_column(
            "offset", [offsets[length_order]]
        )
        return shard.append_column(
            "sequence_id", [bin_indices[length_order] * num_shards + key[0].as_py()]
        ).select(schema.names)

    # The shard id is also the id of the shard's first sequence.
    sharded = numbered.withColumn(
        "sequence_id", pmod(xxhash64(*numbered), lit(num_shards))
    )
    return group_in_tasks(
        sharded, "sequence_id", tasks=num_shards / SHARDS_PER_TASK
    ).applyInArrow(pack_shard, schema)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: concatenated ``ids``, plus ``doc_ids`` and ``offsets``."""
    pieces_expr = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    ids_expr = "aggregate(pieces.ids, binary(''), (joined, more) -> concat(joined, more)) AS ids"
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces_expr)
    return sequences.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )
