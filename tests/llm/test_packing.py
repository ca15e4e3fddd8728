import zlib
from collections import defaultdict
from random import Random
from string import printable

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barcast.llm import queries
from barcast.llm.bin_completion import best_fit_decreasing, complete_bins, lower_bound
from barcast.llm.encoder import LETTERS, TOKEN_DTYPE, Encoder
from barcast.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def compute_min_bins(sizes, capacity):
    """Return the minimum bin count by dynamic programming over subsets, breaking ties by lowest last-bin load."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        candidates = (
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        best.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for n, used, size in candidates
            )
        )
    return best[-1][0]


def get_sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    return list(end_offsets.values())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(1, 40), min_size=1, max_size=10)
    | st.lists(st.integers(7, 19), min_size=6, max_size=10)
)
def test_bin_completion_is_optimal(sizes):
    bins = complete_bins(sizes, 40, max_steps=10**7)
    assert (
        sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
        and max(map(sum, bins)) <= 40
    )
    assert lower_bound(sizes, 40) <= len(bins) == compute_min_bins(sizes, 40)


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [51, 27, 26, 23, 23] * 60
    assert (
        len(best_fit_decreasing(sizes, 100)),
        len(complete_bins(sizes, 100, 10**6)),
    ) == (110, 90)
    assert complete_bins(sizes, 100, max_steps=0) == best_fit_decreasing(sizes, 100)


def test_plain_word_fast_path_preserves_token_ids():
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    rng = Random(0)
    alphabets = (
        LETTERS,
        "asTre'. ,",
        printable,
        [*LETTERS[:60], *"\u0301\u00a0\u2028Σς😀 .!"],
    )
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 9)))
        for alphabet in alphabets
        for _ in range(3000)
    ]
    texts += [letter + punctuation for letter in LETTERS for punctuation in ".'"]
    encoder = Encoder(tokenizer.to_str())
    assert encoder.by_word and encoder.has_shortcut and encoder.plain.fullmatch("Été,")
    ids, sizes = encoder.encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, sizes.cumsum()[:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_sequence_packing_keeps_all_tokens_and_is_near_optimal(spark, corpus_folder):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    expected = []
    for doc in queries.read_table(spark, corpus_folder, "documents").collect():
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected.append(
                (doc.doc_id, piece_idx, start, len(piece), zlib.crc32(piece))
            )
    packed_rows = queries.sequence_packing(spark, corpus_folder).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    lengths = get_sequence_lengths(packed_rows)
    assert max(lengths) <= 2048 and len(lengths) < sum(lengths) / 2048 + 2


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "é ́e ΑΣ ΑΣΑ it's 's x<|endoftext|>y\x1c\x85 z",
        "a " * 63,
        "a " * 64,
    ]
    docs = documents(spark, texts)
    tokenizer_path = queries.resolve_tokenizer_path(name)
    pieces_df = tokenize_and_split(
        with_conflicting_columns(docs.union(docs)), tokenizer_path, capacity=64
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df), capacity=64, shard_pieces=500
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.orderBy("piece").collect()
    restored = defaultdict(list)
    for row in rows:
        restored[row.doc_id, row["copy"]] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert restored == {
        (doc_id, copy): ids for doc_id, ids in enumerate(expected) for copy in (0, 1)
    }
    assert max(get_sequence_lengths(rows)) == 64


def test_handles_empty_table_and_null_doc_id(spark):
    assert queries.packing_plan(documents(spark, [])).collect() == []
    null_id_df = documents(spark, ["a", "a"]).selectExpr(
        "nullif(doc_id, 0) AS doc_id", "text"
    )
    assert get_sequence_lengths(queries.packing_plan(null_id_df).collect()) == [4]
