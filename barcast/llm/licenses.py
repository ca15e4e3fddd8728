"""Detect licence names and notices in documents in a single pass, without a shuffle.

Each text is streamed through a suffix automaton built from all templates, which gives the longest
template match ending at each word. Long matches that are collinear in the text and the template are
chained, so detection tolerates rewrapped lines, comment markers and a few changed words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    lit,
    sort_array,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from barcast.llm.license_templates import TEMPLATES, LicenseTemplate
from barcast.llm.suffix_automaton import SuffixAutomaton
from barcast.llm.words import EncodedWords, split_words, text_chunks

LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

MIN_MATCH_WORDS = 3
MAX_GAP_WORDS = 12

# A notice is reported if it matches in full or meets both of these thresholds.
MIN_COVERAGE = 0.5
MIN_COVERED_WORDS = 12

# A licence name alone is weaker evidence than a full notice, which scores 1.
NAME_SCORE = 0.5

SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        "is_name": pa.bool_(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "template_first": pa.int64(),
        "template_end": pa.int64(),
        "coverage": pa.float64(),
    }
)
SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "spans": pa.list_(SPAN_TYPE)})


def license_spans(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the template-matching word ``spans``, in text order, for each row.

    Words are runs of digits, letters and non-ASCII characters, indexed from 0, with A-Z lowercased. Every
    occurrence of a licence name yields a span. Among overlapping notices, only the one with the highest
    coverage is kept; ties are broken by longer match, then by template order. Null and empty texts have
    no words or spans, and long texts are never truncated. Duplicate rows and null ids are scanned like
    any other row, other columns are ignored, and empty input returns an empty result.
    """
    scanner = _LicenseScanner(templates)

    @arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [scanner.scan(texts[chunk]) for chunk in text_chunks(texts)]
        )

    return docs.select("doc_id", scan("text").alias("found")).select(
        "doc_id", "found.*"
    )


def summarize_licenses(spans_df: DataFrame) -> DataFrame:
    """Summarize each ``license_spans`` row: name match count, positions and labels, plus all labels and a score."""

    def concat_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    name_spans = F.filter("spans", lambda span: span.is_name)
    scores = transform(
        "spans", lambda span: when(span.is_name, NAME_SCORE).otherwise(span.coverage)
    )
    return spans_df.select(
        "doc_id",
        "n_words",
        F.size(name_spans).cast("long").alias("n_base"),
        array_min(name_spans["first_word"]).alias("first_word"),
        array_max(name_spans["first_word"]).alias("last_word"),
        concat_labels(name_spans).alias("base_labels"),
        concat_labels(col("spans")).alias("labels"),
        coalesce(array_max(scores), lit(0.0)).alias("score"),
    )


class _MatchChain(NamedTuple):
    """A chain of matches covering ``covered`` template words, with its word ranges in the text and the template."""

    first: int
    end: int
    template: int
    template_first: int
    template_end: int
    covered: int

    def followed_by(self, match: _MatchChain) -> _MatchChain | None:
        gaps = match.first - self.end, match.template_first - self.template_end
        added_words = match.covered + min(0, *gaps)
        if added_words <= 0 or max(gaps) > MAX_GAP_WORDS:
            return None
        return self._replace(
            end=match.end,
            template_end=match.template_end,
            covered=self.covered + added_words,
        )


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate]):
        words = split_words(
            pa.array([template.text for template in templates]),
            LICENSE_WORD_PATTERN,
            fold_case=True,
        )
        if not templates or not words.counts.all():
            raise ValueError("there must be a template, and each needs a word")
        self.templates = templates
        self.sizes = words.counts.tolist()
        self.vocabulary = words.distinct
        self.shortest_match = min(MIN_MATCH_WORDS, *self.sizes)
        self.automaton = SuffixAutomaton(
            [codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])]
        )
        self.pairs = self._pair_numbers(words.codes)[np.diff(words.owners) == 0]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, LICENSE_WORD_PATTERN, fold_case=True)
        matches = defaultdict(list)
        for text_index, start, tokens in self._stretches(words):
            matches[text_index] += self._maximal_matches(tokens, start)
        spans = [
            self._spans(matches[text_index]) if matches.get(text_index) else []
            for text_index in range(len(texts))
        ]
        return pa.StructArray.from_arrays(
            [words.counts, pa.array(spans, pa.list_(SPAN_TYPE))],
            fields=list(SCAN_RESULT_TYPE),
        )

    def _pair_numbers(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1].astype(np.int64) * len(self.vocabulary) + tokens[1:]

    def _stretches(self, words: EncodedWords) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the text index, first word index and tokens of each segment that could contain a match.

        A match cannot span a bigram that occurs in no template, so the automaton can skip everything
        outside these segments.
        """
        tokens = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        positions = np.flatnonzero(tokens >= 0)
        text_indices = words.bounds.searchsorted(positions, side="right") - 1
        bigram_mask = (
            (np.diff(positions) == 1)
            & (np.diff(text_indices) == 0)
            & np.isin(self._pair_numbers(tokens[positions]), self.pairs)
        )
        bounds = np.concatenate(
            [[0], np.flatnonzero(~bigram_mask) + 1, [len(positions)]]
        )
        for i in np.flatnonzero(np.diff(bounds) >= self.shortest_match).tolist():
            segment = positions[bounds[i] : bounds[i + 1]]
            text_index = int(text_indices[bounds[i]])
            yield text_index, int(segment[0] - words.bounds[text_index]), tokens[
                segment
            ].tolist()

    def _maximal_matches(self, tokens: list[int], offset: int) -> list[_MatchChain]:
        matches_by_start = {}
        for end, (state, max_length) in enumerate(
            self.automaton.matching_statistics(tokens), start=offset + 1
        ):
            for (template, template_end), length in self.automaton.suffix_places(
                state, max_length, self.shortest_match
            ).items():
                size = self.sizes[template]
                if length >= (
                    size
                    if self.templates[template].is_name
                    else min(size, MIN_MATCH_WORDS)
                ):
                    match = _MatchChain(
                        end - length,
                        end,
                        template,
                        template_end - length,
                        template_end,
                        length,
                    )
                    matches_by_start[match.first, template, match.template_first] = (
                        match
                    )
        return list(matches_by_start.values())

    def _spans(self, matches: list[_MatchChain]) -> list[tuple]:
        names = [match for match in matches if self.templates[match.template].is_name]
        chains = _chain_matches(
            [match for match in matches if not self.templates[match.template].is_name]
        )
        notices, used_positions = [], set()
        for chain in sorted(
            chains, key=lambda c: (-self._coverage(c), -c.covered, c.template, c.first)
        ):
            coverage = self._coverage(chain)
            word_range = range(chain.first, chain.end)
            meets_threshold = coverage == 1 or (
                coverage >= MIN_COVERAGE and chain.covered >= MIN_COVERED_WORDS
            )
            if meets_threshold and used_positions.isdisjoint(word_range):
                notices.append(chain)
                used_positions.update(word_range)
        return [self._as_span(chain) for chain in sorted(names + notices)]

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.covered / self.sizes[chain.template]

    def _as_span(self, chain: _MatchChain) -> tuple:
        label, _, is_name = self.templates[chain.template]
        return (
            label,
            is_name,
            chain.first,
            chain.end,
            chain.template_first,
            chain.template_end,
            self._coverage(chain),
        )


def _chain_matches(matches: list[_MatchChain]) -> Iterator[_MatchChain]:
    """For each match, yield the chain with the highest template coverage that ends in that match."""
    active_chains: dict[int, list[_MatchChain]] = defaultdict(list)
    for match in sorted(matches):
        predecessors = [
            chain
            for chain in active_chains[match.template]
            if match.first - chain.end <= MAX_GAP_WORDS
        ]
        extended = filter(None, (chain.followed_by(match) for chain in predecessors))
        best = max([match, *extended], key=lambda chain: chain.covered)
        active_chains[match.template] = [*predecessors, best]
        yield best
