from hypothesis import given
from hypothesis import strategies as st

from barcast.llm import queries, queries_sql
from barcast.llm.license_templates import NOTICE_TEMPLATES
from barcast.llm.licenses import license_spans, summarize_licenses
from barcast.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    index_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

TOKEN_LIST_STRATEGY = st.lists(st.integers(0, 2), min_size=1, max_size=12)


@given(
    st.lists(TOKEN_LIST_STRATEGY, min_size=1, max_size=3),
    st.lists(st.integers(-1, 3), max_size=20),
)
def test_matching_statistics_against_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), start=1):
        expected = {
            (sequence_idx, stop): size
            for sequence_idx, sequence in enumerate(sequences)
            for stop in range(1, len(sequence) + 1)
            for size in range(1, min(stop, end) + 1)
            if sequence[stop - size : stop] == text[end - size : end]
        }
        assert length == max(expected.values(), default=0)
        assert automaton.suffix_places(state, length, 1) == expected


def test_license_scan_names_match_sql(spark, corpus_folder):
    docs = queries.read_table(spark, corpus_folder, "documents")
    assert_matches_sql(
        queries.license_scan(spark, corpus_folder),
        queries_sql.LICENSE_NAMES,
        documents=docs,
    )


def test_handles_edge_case_rows(spark):
    name_variants = ["MIT-License;mit\nLICENSE", "mit", "license", "mit licenses"]
    name_variants += ["mité license", "general public mit license"]
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *name_variants,
            EDGE_CASE_TEXTS[-1] + " Apache License",
            "mit license " * 3000,
        ],
    )
    summary_df = summarize_licenses(
        license_spans(with_conflicting_columns(docs.union(docs)).coalesce(1))
    )
    assert summary_df.count() == 2 * docs.count()
    assert_matches_sql(summary_df.distinct(), queries_sql.LICENSE_NAMES, documents=docs)
    assert {(row.n_base > 0, row.score) for row in summary_df.collect()} == {
        (False, 0.0),
        (True, 0.5),
    }
    assert license_spans(documents(spark, [])).count() == 0


def test_detects_every_notice_embedded_in_text(spark):
    docs = documents(
        spark,
        [
            f"{generate_text(1, 30)}\n{notice.text}\n{generate_text(2, 30)}"
            for notice in NOTICE_TEMPLATES
        ],
    )
    for doc_id, row in index_by_id(license_spans(docs)).items():
        notices = [
            (span.label, span.first_word, span.coverage)
            for span in row.spans
            if not span.is_name
        ]
        assert notices == [(NOTICE_TEMPLATES[doc_id].label, 30, 1.0)]


def test_chains_edited_notice_but_not_scattered_fragments(spark):
    words = next(
        notice.text for notice in NOTICE_TEMPLATES if notice.label == "bsd"
    ).split()
    edited_words = [*words[:15], "by", "Example", "Ltd", *words[15:40], *words[43:]]
    fragments = [
        " ".join(words[start : start + 6]) for start in range(0, len(words), 6)
    ]
    texts = [
        "\n * ".join(edited_words).upper(),
        f" {generate_text(3, 20)} ".join(fragments),
        " ".join(reversed(fragments)),
    ]
    rows = index_by_id(license_spans(documents(spark, texts)))
    [span] = rows[0].spans
    assert (span.label, span.first_word, span.end_word, span.template_first) == (
        "bsd",
        0,
        rows[0].n_words,
        0,
    )
    assert span.coverage == (span.template_end - 3) / span.template_end
    assert rows[1].spans == rows[2].spans == []
