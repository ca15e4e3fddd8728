"""Dense feature extraction and lexicon learning for the toxicity classifier."""

from __future__ import annotations

from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, arrow_udf, expr, octet_length

from barcast.llm.words import (
    from_utf8_buffers,
    to_utf8_buffers,
    row_chunks,
    split_words,
    text_chunks,
)

# Common English insults and obscenities. Other words and languages are learned from the labels.
INSULTS = (
    "asshole bastard bitch cretin cunt dickhead dumb dumbass fuck fucker fucking idiot idiots imbecile jackass "
    "jerk loser losers moron morons motherfucker pathetic prick scum scumbag shit slut stupid twat whore worthless"
).split()

# Second-person pronouns in English, German, French and Spanish, with apostrophes removed.
SECOND_PERSON = (
    "you your yours youre yourself yourselves u ur du dich dir dein deine euch tu toi ton vous votre tú usted ustedes"
).split()

# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")

TRAILING_PUNCTUATION = punctuation + "«»“”„‘’…¡¿"
LEADING_PUNCTUATION = TRAILING_PUNCTUATION.replace("@", "").replace("$", "")
OBFUSCATION_PATTERN = r"\pL[0-9@$!*#._]+\pL"

STEM_CHARS = 5
MAX_TERM_BYTES = 64
PROXIMITY_WINDOW_WORDS = 4

# Labelled texts are split into folds. Lexicon n excludes fold n, and the last lexicon uses all folds.
FOLDS = 5

# A term's weight is the fraction of its mentions that come from toxic texts. Mentions are capped per text,
# and the clean count is smoothed with a prior.
MAX_MENTIONS = 5
PRIOR_MENTIONS = 2
MIN_WEIGHT = 0.55

# Trees pick the first feature when splits tie, so features that padding cannot dilute are listed first.
FEATURES = (
    "strongest_term",
    "strongest_word",
    "term_evidence",
    "word_evidence",
    "term_density",
    "word_density",
    "insult_density",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_insult_rate",
    "log_words",
)


def learn_lexicon(examples: DataFrame, max_terms: int) -> pa.Table:
    """Return the ``max_terms`` most toxic words and stems as ``term``, with ``weights`` for each lexicon."""

    def count_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_chunks(batches):
            words = split_words(batch["text"])
            for forms in _normalize_and_stem(_strip_punctuation(words.distinct)):
                terms = forms.dictionary_encode()
                pairs = (
                    terms.indices.to_numpy()[words.codes] * np.int64(len(batch))
                    + words.owners
                )
                pairs, mentions = np.unique(pairs, return_counts=True)
                term_indices, text_indices = np.divmod(pairs, len(batch))
                counts = {
                    "term": term_indices,
                    "mentions": np.minimum(mentions, MAX_MENTIONS),
                }
                counts = pa.table(
                    counts
                    | {
                        name: batch[name].take(text_indices)
                        for name in ("fold", "label")
                    }
                )
                stats = counts.group_by(["term", "fold", "label"], use_threads=False)
                stats = stats.aggregate([("mentions", "sum"), ("mentions", "max")])
                yield from stats.set_column(
                    0, "term", terms.dictionary.take(stats["term"])
                ).to_batches()

    def compute_weight(excluded_fold: int) -> Column:
        is_toxic, is_clean = (
            f"int(fold != {excluded_fold} AND label = {label})" for label in (1, 0)
        )
        # The toxic text with the most mentions contributes only one, so a single text cannot add a lexicon entry.
        evidence = expr(
            f"sum({is_toxic} * mentions_sum) - max({is_toxic} * (mentions_max - 1))"
        )
        return evidence / (
            evidence + expr(f"sum({is_clean} * mentions_sum)") + PRIOR_MENTIONS
        )

    weights_df = (
        examples.mapInArrow(
            count_mentions,
            "term string, fold long, label int, mentions_sum long, mentions_max long",
        )
        .filter(octet_length("term").between(2, MAX_TERM_BYTES))
        .groupBy("term")
        .agg(array(*map(compute_weight, range(FOLDS + 1))).alias("weights"))
    )
    max_weight = array_max("weights")
    return (
        weights_df.filter(max_weight >= MIN_WEIGHT)
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )


def toxicity_features(lexicon: pa.Table, fold: Column) -> Column:
    """Compute the ``FEATURES`` array from each row's full ``text``, using the lexicon that excludes ``fold``."""
    terms = lexicon["term"].combine_chunks()
    weights = (
        lexicon["weights"].combine_chunks().flatten().to_numpy().reshape(-1, FOLDS + 1)
    )
    # Append a row of zeros for unknown terms, which map to index -1.
    weights = np.vstack(
        [np.where(weights >= MIN_WEIGHT, weights, 0), np.zeros(FOLDS + 1)]
    )

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        parts = [
            _compute_features(texts[chunk], folds[chunk].to_numpy(), terms, weights)
            for chunk in text_chunks(texts)
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), np.concatenate(parts).ravel()
        )

    return extract_features("text", fold)


def _compute_features(
    texts: pa.Array, folds: np.ndarray, terms: pa.Array, weights: np.ndarray
) -> np.ndarray:
    words = split_words(texts)
    text_indices = words.owners
    word_counts = np.maximum(words.counts, 1)
    stripped = _strip_punctuation(words.distinct)
    normalized, stems = _normalize_and_stem(stripped)

    def gather(distinct_values: pa.Array) -> np.ndarray:
        return distinct_values.to_numpy(zero_copy_only=False)[words.codes]

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(values)
        return np.bincount(text_indices[nonzero], values[nonzero], len(texts))

    is_insult = gather(pc.is_in(normalized, pa.array(INSULTS)))
    is_second_person = gather(pc.is_in(normalized, pa.array(SECOND_PERSON)))
    is_obfuscated = gather(pc.match_substring_regex(stripped, OBFUSCATION_PATTERN))
    features = {"insult_density": sum_by_text(is_insult) / word_counts}
    word_weights, stem_weights = (
        weights[gather(pc.index_in(forms, terms).fill_null(-1)), folds[text_indices]]
        for forms in (normalized, stems)
    )
    term_weights = np.maximum(word_weights, stem_weights)
    for kind, weight in (("word", word_weights), ("term", term_weights)):
        hits = np.flatnonzero(weight)
        features[f"strongest_{kind}"] = np.zeros(len(texts))
        np.maximum.at(features[f"strongest_{kind}"], text_indices[hits], weight[hits])
        # Sum log-odds so that a term seen in many toxic texts outweighs spurious lexicon entries.
        features[f"{kind}_evidence"] = np.bincount(
            text_indices[hits], np.log(weight[hits] / (1 - weight[hits])), len(texts)
        )
        features[f"{kind}_density"] = features[f"{kind}_evidence"] / word_counts

    toxicity = np.maximum(term_weights, is_insult)
    features["second_person_density"] = sum_by_text(is_second_person) / word_counts
    features["second_person_proximity"] = (
        sum_by_text(toxicity * _proximity_scores(is_second_person, text_indices))
        / word_counts
    )
    features["capitals_rate"] = (
        sum_by_text(
            gather(pc.utf8_is_upper(stripped)) & (gather(pc.utf8_length(stripped)) > 1)
        )
        / word_counts
    )
    features["exclamation_rate"] = (
        sum_by_text(gather(pc.count_substring(words.distinct, "!"))) / word_counts
    )
    features["punctuation_rate"] = (
        sum_by_text(gather(pc.not_equal(words.distinct, stripped))) / word_counts
    )
    features["obfuscation_rate"] = sum_by_text(is_obfuscated) / word_counts
    features["obfuscated_insult_rate"] = (
        sum_by_text(toxicity * is_obfuscated) / word_counts
    )
    features["log_words"] = np.log1p(words.counts)
    return np.stack([features[name] for name in FEATURES], axis=1)


def _proximity_scores(is_anchor: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return each word's inverse distance to the nearest other anchor in its text, or 0 if none is in the window."""
    scores = np.zeros(len(is_anchor))
    anchors = np.flatnonzero(is_anchor)
    for distance in range(PROXIMITY_WINDOW_WORDS, 0, -1):
        for step in (-distance, distance):
            origins = anchors[(anchors + step >= 0) & (anchors + step < len(is_anchor))]
            scores[
                origins[text_indices[origins] == text_indices[origins + step]] + step
            ] = (1 / distance)
    return scores


def _strip_punctuation(words: pa.Array) -> pa.Array:
    return pc.utf8_ltrim(
        pc.utf8_rtrim(words, TRAILING_PUNCTUATION), LEADING_PUNCTUATION
    )


def _normalize_and_stem(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the lowercased, deobfuscated words and their stems, which are marked with a trailing hyphen."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(words))
    normalized = pc.replace_substring_regex(
        from_utf8_buffers(data.tobytes().translate(LEETSPEAK_TABLE), offsets),
        "[[:punct:]’]+",
        "",
    )
    normalized = normalized.cast(pa.string())
    return normalized, pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized, 0, STEM_CHARS), "-", ""
    )
