"""Count a unigram tokenizer's tokens without materializing them.

Aho-Corasick finds every vocabulary piece in a word, and a Viterbi pass keeps only the best score and
its piece count at each position, with no backpointers, ids or offsets. Pieces never cross word
boundaries, so each distinct word is processed once and the counts are summed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from heapq import merge
from math import inf
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit, nullif
from sentencepiece import SentencePieceProcessor

from barcast.llm.tables import cache_per_worker
from barcast.llm.words import (
    WordCache,
    EncodedWords,
    split_byte_runs,
    to_utf8_buffers,
    text_chunks,
)

# SentencePiece conventions: the space marker, and the unknown-character penalty subtracted from the lowest score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece scores. Unknown characters count as one token per byte with ``byte_fallback``, otherwise one per run."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    def __post_init__(self) -> None:
        if not self.scores or any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.scores
        ):
            raise ValueError(
                "a vocabulary needs pieces, and none of them may span two words"
            )

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> UnigramVocabulary:
        """Load a SentencePiece model's text pieces, skipping control and byte pieces, which never match text."""
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        return cls(scores, any(map(model.is_byte, ids)))


def with_token_counts(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the length of the best-scoring segmentation of each full ``text``, without a shuffle.

    A space is prepended, as in SentencePiece, and no other normalization is applied. Ties at each
    position are broken in favor of the longest final piece, matching both SentencePiece and the
    tokenizers library. Null and empty texts have 0 tokens. All rows are preserved, including duplicates.
    An existing ``n_tokens`` column is replaced, and empty input produces empty output.
    """
    get_cache = cache_per_worker(
        docs.sparkSession,
        _build_token_count_cache,
        dict(vocabulary.scores),
        vocabulary.byte_fallback,
    )

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        chunks = (
            _split_with_leading_spaces(texts[chunk]) for chunk in text_chunks(texts)
        )
        totals = [
            words.total(get_cache()(words.distinct).to_numpy()) for words in chunks
        ]
        return pa.array(np.concatenate(totals))

    return docs.withColumn(
        "n_tokens", count_tokens(concat(lit(" "), nullif("text", lit(""))))
    )


def _split_with_leading_spaces(texts: pa.Array) -> EncodedWords:
    """Split texts into words, keeping each word's leading spaces."""
    data, offsets = to_utf8_buffers(pc.replace_substring(texts, SPACE_MARK, " "))
    is_space = data == ord(" ")
    words, starts = split_byte_runs(data, offsets, is_space[1:] & ~is_space[:-1])
    return EncodedWords.of(words, starts.searchsorted(offsets))


def _build_token_count_cache(
    scores: dict[str, float], byte_fallback: bool
) -> WordCache:
    return WordCache(_PieceCounter(scores, byte_fallback).count, pa.int64())


class _PieceCounter:
    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        pieces = {
            piece.replace(SPACE_MARK, " "): score
            for piece, score in scores.items()
            if " " not in piece
        }
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.alphabet = {piece for piece in pieces if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score, True))
        self.automaton.make_automaton()

    def count(self, word: str) -> int:
        """Count a word's tokens. Matches are ordered by end position, longest first, so ties keep the longest."""
        matches = self.automaton.iter(word)
        if not self.alphabet.issuperset(word):
            unknown = (
                (i, (1, self.unknown_score, False))
                for i, char in enumerate(word)
                if char not in self.alphabet
            )
            matches = merge(matches, unknown, key=itemgetter(0))
        best_scores = [0.0] + [-inf] * len(word)
        piece_counts = [0] * len(best_scores)
        unknown_end = None
        for last_index, (length, score, is_known) in matches:
            end = last_index + 1
            start = end - length
            score += best_scores[start]
            if score > best_scores[end]:
                best_scores[end] = score
                if is_known:
                    piece_counts[end] = piece_counts[start] + 1
                else:
                    increment = (
                        len(word[last_index].encode())
                        if self.byte_fallback
                        else int(unknown_end != start)
                    )
                    piece_counts[end], unknown_end = (
                        piece_counts[start] + increment,
                        end,
                    )
        return piece_counts[-1]
