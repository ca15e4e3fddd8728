"""Operators must return the same rows on a large corpus, where no lookup table is small enough to broadcast."""

import pytest

from barcast.llm import queries, tables
from barcast.llm.chat import digest_chats, format_chats
from barcast.llm.jaccard_join import drop_near_duplicates
from barcast.llm.mixing import mix_sources
from barcast.llm.quality_rules import apply_quality_rules
from barcast.operators import hot_keys

OPERATORS = {
    "quality rules": lambda read: apply_quality_rules(
        read("documents"), read("labels")
    ),
    "near duplicates": lambda read: drop_near_duplicates(read("documents")),
    "mixing": lambda read: mix_sources(read("documents")).drop("weight", "position"),
    "chats": lambda read: digest_chats(
        format_chats(read("conversations"), section_turns=4)
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_match_with_and_without_broadcast(
    spark, corpus_folder, monkeypatch, request, name
):
    def run():
        return sorted(
            OPERATORS[name](
                lambda table: queries.read_table(spark, corpus_folder, table)
            ).collect()
        )

    expected = run()
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 100)
    assert expected and run() == expected
