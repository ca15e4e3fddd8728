from math import cos, inf, nan, sin

import numpy as np
import pytest

from barcast.llm import queries, queries_sql
from barcast.llm.embedding_dedup import (
    VectorSearchConfig,
    tune_beam_width,
    embedding_groups,
)
from barcast.llm.hnsw import NO_NODE, HnswGraph
from barcast.runtime.literals import create_local_df
from tests.llm.corpus import assert_matches_sql, index_by_id, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_unit_vectors(count, dim, seed=0):
    vectors = np.random.default_rng(seed).standard_normal((count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_embedding_duplicates_match_reference_sql(spark, corpus_folder):
    embeddings_df = queries.read_table(spark, corpus_folder, "embeddings")
    groups_df = queries.embedding_duplicates(spark, corpus_folder)
    assert_matches_sql(
        groups_df, queries_sql.EMBEDDING_DUPLICATES, embeddings=embeddings_df
    )


@pytest.mark.parametrize("shard_vectors", [60, 150, 20_000])
def test_groups_clusters_pairs_exact_duplicates_and_chains(spark, shard_vectors):
    rng = np.random.default_rng(1)
    base_vectors = make_unit_vectors(600, 24)
    cluster = base_vectors[0] + 0.03 * rng.standard_normal((200, 24))
    pairs = base_vectors[1:80] + 0.04 * rng.standard_normal((79, 24))
    chain = [
        np.cos(0.12 * step) * base_vectors[100]
        + np.sin(0.12 * step) * base_vectors[101]
        for step in range(20)
    ]
    vectors = rng.permutation(
        np.vstack([base_vectors, cluster, pairs, chain, [pairs[0]] * 100])
    )
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 10 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    embeddings_df = create_local_df(spark, rows, EMBEDDINGS_SCHEMA)
    groups_df = embedding_groups(
        embeddings_df, VectorSearchConfig(shard_vectors=shard_vectors)
    )
    assert_matches_sql(
        groups_df, queries_sql.EMBEDDING_DUPLICATES, embeddings=embeddings_df
    )


@pytest.mark.parametrize(
    "shard_vectors", [1, 20_000], ids=["some shards empty", "one shard"]
)
def test_grouping_handles_edge_case_rows(spark, shard_vectors):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    rows = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 1.0], None)] * 2
        + [([1.0, 1.0], 2), ([1.0, 1.0, 0.0], 1)]
    )
    rows += [
        ([1.0, 1.0], 1),
        ([1e30, 1e30], 1),
        ([1e-30, 1e-30], 1),
        ([2.0], 1),
        ([3.0], 1),
        ([-3.0], 1),
    ]
    rows_with_ids = [(vec_id, *row) for vec_id, row in enumerate(rows)]
    embeddings_df = create_local_df(
        spark,
        [*rows_with_ids, rows_with_ids[16], (None, [1.0, 1.0], 1)],
        EMBEDDINGS_SCHEMA,
    )
    actual = index_by_id(
        embedding_groups(
            with_conflicting_columns(embeddings_df),
            VectorSearchConfig(shard_vectors=shard_vectors),
        )
    )
    expected_duplicates = {
        16: (2, 16),
        17: (2, 16),
        18: (2, 16),
        19: (1, 19),
        20: (1, 19),
    }
    assert {vec_id: row[1:3] for vec_id, row in actual.items()} == {
        vec_id: expected_duplicates.get(vec_id, (0, vec_id))
        for vec_id in range(len(rows))
    }


def test_double_precision_vectors_are_not_rounded(spark):
    # In single precision, the two rotated vectors would be mirror images with the same cosine similarity.
    inside_angle, outside_angle = np.arccos([0.98 + 1e-12, 0.98 - 1e-12]).tolist()
    rows = [
        (vec_id, [cos(angle), sin(angle)], "topic")
        for vec_id, angle in enumerate([0.0, inside_angle, -outside_angle])
    ]
    groups_df = embedding_groups(
        create_local_df(
            spark, rows, "vec_id long, embedding array<double>, label string"
        )
    )
    assert sorted(groups_df.collect()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_groups(create_local_df(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )


def test_tuned_beam_width_reaches_high_recall_on_unseen_queries():
    vectors = make_unit_vectors(3000, 48)
    config = VectorSearchConfig(first_beam=1)
    graph = HnswGraph.build(vectors, degree=6, beam=24)
    assert [len(layer) for layer in graph.layers] == [3000, 500, 83, 13, 2]
    beam_width = tune_beam_width(
        graph,
        graph.pockets(config.pocket_cosine),
        make_unit_vectors(50, 48, seed=1),
        config,
    )
    assert 1 < beam_width < 500
    query_ids, match_ids = graph.search(
        0.985 * vectors + 0.17 * make_unit_vectors(3000, 48, seed=2), beam_width, 0.8
    )
    assert np.count_nonzero(query_ids == match_ids) / 3000 > 0.97


def test_tune_beam_width_returns_none_for_graph_without_edges():
    vectors = make_unit_vectors(100, 8)
    graph = HnswGraph(vectors, [np.full((100, 4), NO_NODE)])
    assert tune_beam_width(graph, np.arange(100), vectors, VectorSearchConfig()) is None
