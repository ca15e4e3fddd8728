"""Hashed word shingle sets for documents, and the corpus-wide passes that use them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode

from barcast.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    expand_ranges,
    run_start_mask,
    unpack_binary,
)
from barcast.llm.tables import group_in_tasks
from barcast.llm.words import HASH_MULTIPLIER, row_chunks, split_words

# Shingles have 32-bit keys within a bucket, so at this bucket size only about 1 in 4,000 collides.
BUCKET_SHINGLES = 1_000_000
BUCKETS_PER_TASK = 8


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, ignoring ASCII case.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    words = split_words(texts, fold_case=True)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        window_hashes += padded[i : i + len(window_hashes)]
        window_hashes *= HASH_MULTIPLIER
        window_hashes ^= window_hashes >> 29
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = window_hashes[
        expand_ranges(words.bounds[:-1] + (width - 1) * np.arange(len(texts)), counts)
    ].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_first)[offsets], shingles[is_first]
    )


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and the ``shingles`` array for each row."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": shingle_sets(batch["text"], width),
                }
            )

    return docs.mapInArrow(compute_shingles, "doc_id long, shingles array<long>")


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, the shingle set ``size`` and a 128-bit ``fingerprint`` shared by identical sets."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in row_chunks(batches):
            sets = shingle_sets(batch["text"], width).to_numpy(zero_copy_only=False)
            digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": list(map(len, sets)),
                    "fingerprint": digests,
                }
            )

    return docs.mapInArrow(
        compute_fingerprints, "doc_id long, size long, fingerprint binary"
    )


def count_private_shingles(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Count the shingles unique to each ``doc_id`` as ``private``, omitting documents that have none.

    Shingles are packed and shuffled into buckets of bounded size. Each chunk emits a shingle at most
    twice, which is enough to mark it as shared, so repeated passages and duplicate documents cannot
    skew a bucket. Hash collisions can only lower a count.
    """
    num_buckets = max(1, ceil(total_shingles / BUCKET_SHINGLES))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_chunks(batches):
            sets = shingle_sets(batch["text"], width)
            shingles = sets.values.to_numpy().view(np.uint64)
            order = shingles.argsort()
            among_first_two = np.ones(len(order), bool)
            among_first_two[2:] = shingles[order[2:]] != shingles[order[:-2]]
            order = order[among_first_two]
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), sets.value_lengths().to_numpy()
            )[order]
            bucket_ids = ((shingles[order] >> 32) * np.uint64(num_buckets) >> 32).view(
                np.int64
            )
            keys = shingles[order]
            offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(order))
            columns = {
                "keys": pack_binary(keys.astype(np.uint32), offsets),
                "owners": pack_binary(doc_ids, offsets),
            }
            yield pa.record_batch({"bucket": bucket_ids[offsets[:-1]], **columns})

    def find_private_shingle_docs(bucket: pa.Table) -> pa.Table:
        keys = unpack_binary(bucket["keys"], np.uint32)
        doc_ids = unpack_binary(bucket["owners"], np.int64)
        order = keys.argsort()
        is_run_start = run_start_mask(keys[order])
        private_doc_ids = np.sort(
            doc_ids[order[is_run_start & np.append(is_run_start[1:], True)]]
        )
        return pa.table(
            {
                "owners": pa.ListArray.from_arrays(
                    [0, len(private_doc_ids)], private_doc_ids
                )
            }
        )

    postings = docs.mapInArrow(emit_postings, "bucket long, keys binary, owners binary")
    by_bucket = group_in_tasks(postings, "bucket", tasks=num_buckets / BUCKETS_PER_TASK)
    doc_ids_df = by_bucket.applyInArrow(find_private_shingle_docs, "owners array<long>")
    return (
        doc_ids_df.select(explode("owners").alias("doc_id"))
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
