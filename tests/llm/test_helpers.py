import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm import tables
from barcast.llm.components import connected_components, merge_labels
from barcast.llm.labelled import labelled_sample
from barcast.llm.words import (
    CHUNK_BYTES,
    WORD_PATTERN,
    WordCache,
    split_words,
    text_chunks,
)
from barcast.runtime.literals import create_local_df
from tests.llm.corpus import documents, labels, generate_text


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text(" \t\n\x0b abÄZ😀\x00"), min_size=1), st.integers(0, 2)
)
def test_split_words_matches_regex_including_sliced_arrays(texts, offset):
    words = split_words(pa.array(["skipped"] * offset + texts, pa.string())[offset:])
    decoded_words = words.distinct.take(words.codes).to_pylist()
    actual = [
        decoded_words[start:stop]
        for start, stop in zip(words.bounds, words.bounds[1:], strict=False)
    ]
    assert actual == [re.findall(WORD_PATTERN, text or "") for text in texts]


def test_chunks_cover_every_text_once():
    texts = pa.array(["x" * (CHUNK_BYTES // 2), None, "y" * 3 * CHUNK_BYTES, "", "z"])
    assert [(chunk.start, chunk.stop) for chunk in text_chunks(texts)] == [
        (0, 3),
        (3, 5),
    ]


def test_word_cache_stays_bounded_and_retains_recently_used_words():
    cache_misses = []
    cache = WordCache(
        lambda word: cache_misses.append(word) or len(word), pa.int64(), max_bytes=200
    )
    for batch in range(50):
        assert cache(pa.array([f"rare{batch}", "the"])).to_pylist() == [
            len(f"rare{batch}"),
            3,
        ]
    assert cache_misses.count("the") == 1
    assert len(cache.known) <= 12


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((199, leaf) for leaf in range(100, 199)),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] + [
        (7, 7),
        edges[0],
    ]
    expected = merge_labels(np.arange(300), *np.array(edges).T)
    assert set(expected[:60]) == {0} and set(expected[100:200]) == {100}
    actual = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    assert [actual.get(node, node) for node in range(300)] == expected.tolist()


def test_join_lookup_returns_same_rows_without_broadcast(
    spark, monkeypatch, as_if_large
):
    df = spark.range(6000).selectExpr("if(id % 3 = 0, 1, id) AS key", "id")
    lookup_df = spark.range(1, 50).selectExpr("id AS key")
    expected = sorted(tables.join_lookup(df, lookup_df, "key", "left_anti").collect())
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    assert (
        sorted(tables.join_lookup(df, lookup_df, "key", "left_anti").collect())
        == expected
    )


@pytest.mark.parametrize("tasks, expected", [(0, 8), (8, 8), (19.5, 20)])
def test_task_count_can_exceed_shuffle_partitions_with_single_shuffle(
    spark, as_if_large, tasks, expected
):
    grouped = tables.group_in_tasks(
        spark.range(300).selectExpr("id % 100 AS key"), "key", tasks=tasks
    )
    sizes_df = grouped.applyInArrow(
        lambda group: pa.table({"size": [len(group)]}), "size long"
    )
    assert (
        sizes_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert sizes_df.rdd.getNumPartitions() == expected
    assert [row.size for row in sizes_df.collect()] == [3] * 100


def test_labelled_sample_is_bounded_and_ignores_partitioning_and_duplicates(spark):
    docs = documents(spark, [generate_text(seed, 5) for seed in range(400)])
    labels_df = labels(spark, "quality", [None, 0, 1, 7] * 200)
    sample = sorted(labelled_sample(docs, labels_df, "quality", 20).collect())
    assert len(sample) == 20 and {row.label for row in sample} == {0, 1}
    assert (
        sorted(
            labelled_sample(
                docs.union(docs).repartition(7), labels_df, "quality", 20
            ).collect()
        )
        == sample
    )
