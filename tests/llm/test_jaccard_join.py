import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm import divide_skip, jaccard_join, queries, queries_sql, shingles
from barcast.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    link_counts,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    index_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

SMALL_BLOCK_CONFIG = SimilarityConfig(block_shingles=600)
SET_STRATEGY = st.sets(st.integers(-6, 6), min_size=1)


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], [f"new{rng.random()}"], [words[i], "and"]])
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled_texts():
    """Return near duplicates around the threshold, a chain of edits, exact duplicates and texts sharing boilerplate."""
    rng = random.Random(0)
    cluster = [
        apply_random_edits(generate_text(1, 90), rng, rng.randint(0, 4))
        for _ in range(120)
    ]
    chain = [generate_text(2, 70)]
    while len(chain) < 40:
        chain.append(apply_random_edits(chain[-1], rng, 1))
    templated = [
        f"{generate_text(3, 80)} {generate_text(seed, seed % 30)}"
        for seed in range(100, 160)
    ]
    texts = (
        cluster
        + chain
        + templated
        + [generate_text(4, 30)] * 30
        + [generate_text(seed, 50) for seed in range(200, 240)]
    )
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("probe_cost", [divide_skip.PROBE_COST, 0.5, 100])
@settings(deadline=None)
@given(
    st.lists(SET_STRATEGY, min_size=1, max_size=25),
    SET_STRATEGY,
    st.integers(1, 8),
    st.sets(st.integers(0, 24)),
)
def test_divide_skip_matches_brute_force(
    probe_cost, sets, query, min_overlap, excluded_ids
):
    candidate_ids = [
        set_id for set_id in range(len(sets)) if set_id not in excluded_ids
    ]
    index = divide_skip.InvertedIndex([np.array(sorted(tokens)) for tokens in sets])

    def get_next_candidate(start):
        return min(
            (set_id for set_id in candidate_ids if set_id >= start), default=len(sets)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(divide_skip, "PROBE_COST", probe_cost)
        actual = list(
            index.search(np.array(sorted(query)), min_overlap, get_next_candidate)
        )
    assert actual == [
        (set_id, len(sets[set_id] & query))
        for set_id in candidate_ids
        if len(sets[set_id] & query) >= min_overlap
    ]


def test_near_duplicates_match_reference_sql(spark, corpus_folder):
    docs = queries.read_table(spark, corpus_folder, "documents")
    assert_matches_sql(
        queries.near_duplicates(spark, corpus_folder),
        queries_sql.NEAR_DUPLICATES,
        documents=docs,
    )


def test_groups_spanning_multiple_blocks_match_reference_sql(
    spark, tangled_texts, monkeypatch
):
    monkeypatch.setattr(shingles, "BUCKET_SHINGLES", 1000)
    monkeypatch.setattr(shingles, "BUCKETS_PER_TASK", 1)
    monkeypatch.setattr(jaccard_join, "BLOCKS_PER_TASK", 1)
    docs = documents(spark, tangled_texts)
    assert_matches_sql(
        near_duplicate_groups(docs, SMALL_BLOCK_CONFIG),
        queries_sql.NEAR_DUPLICATES,
        documents=docs,
    )


def test_similar_pairs_of_distinct_shingle_sets_are_listed_once(spark, tangled_texts):
    representative_ids = {}
    for doc_id, words in enumerate(map(str.split, tangled_texts)):
        representative_ids.setdefault(
            frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4)), doc_id
        )
    expected = [
        (
            representative_ids[left],
            representative_ids[right],
            len(left & right),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(representative_ids, 2)
        if 100 * len(left & right) >= 75 * len(left | right)
    ]
    pairs_df, membership_df = similar_pairs(
        documents(spark, tangled_texts), SMALL_BLOCK_CONFIG
    )
    assert sorted(map(tuple, pairs_df.collect())) == expected
    assert {row.representative_id for row in membership_df.collect()} == set(
        representative_ids.values()
    )


def test_link_counts_match_brute_force(spark, tangled_texts):
    texts = [*tangled_texts, *tangled_texts[:40], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in word_lists
    ]
    expected = dict.fromkeys(range(len(texts)), 0)
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and 100 * overlap >= 75 * (
            len(left) + len(right) - overlap
        ):
            expected[left_id] += 1
            expected[right_id] += 1
    docs = with_conflicting_columns(documents(spark, texts))
    actual = index_by_id(link_counts(docs.union(docs.limit(8)), SMALL_BLOCK_CONFIG))
    assert {doc_id: row.n_links for doc_id, row in actual.items()} == expected


def test_grouping_handles_edge_case_rows(spark):
    boundary_texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
        "ONE",
        "one one",
        "ünï çödé",
        "Ünï çödé",
        *boundary_texts,
    ]
    docs = documents(spark, texts)
    duplicated_df = docs.union(docs.limit(8)).union(
        docs.limit(5).selectExpr("null", *docs.columns[1:])
    )
    groups_df = near_duplicate_groups(with_conflicting_columns(duplicated_df))
    assert_matches_sql(groups_df, queries_sql.NEAR_DUPLICATES, documents=docs)
    rows = index_by_id(groups_df)
    assert [rows[doc_id].component_id for doc_id in range(7, 23)] == [
        7,
        8,
        9,
        3,
        4,
        5,
        6,
        6,
        3,
        16,
        17,
        18,
        19,
        19,
        21,
        22,
    ]


def test_empty_input_preserves_columns_and_returns_no_rows(spark):
    docs = with_conflicting_columns(documents(spark, []))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and deduplicated_df.collect() == []
    assert link_counts(docs).collect() == []
