import random
from itertools import product

import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from barcast.llm import queries
from barcast.llm.token_counts import SPACE_MARK, UnigramVocabulary, with_token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_conflicting_columns,
)


def make_reference_token_counter(vocabulary):
    """Return a function that counts tokens by encoding the whole text with the tokenizers library."""
    min_score = min(vocabulary.scores.values())
    reserved = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256 * vocabulary.byte_fallback)),
    ]
    pieces = [*((piece, min_score) for piece in reserved), *vocabulary.scores.items()]
    tokenizer = Tokenizer(Unigram(pieces, 0, vocabulary.byte_fallback))
    return lambda text: (
        len(tokenizer.encode(f" {text}".replace(" ", SPACE_MARK))) if text else 0
    )


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        queries.resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    )


def test_token_counts_match_reference_tokenizer(spark, corpus_folder, vocabulary):
    count_tokens = make_reference_token_counter(vocabulary)
    docs = queries.read_table(spark, corpus_folder, "documents").collect()
    assert dict(queries.token_counts(spark, corpus_folder).collect()) == {
        doc.doc_id: count_tokens(doc.text) for doc in docs
    }


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_ties_and_unknown_characters_match_reference_tokenizer(spark, byte_fallback):
    # Score each piece at or near its negated length so that most segmentations tie.
    rng = random.Random(0)
    candidates = [
        "".join(letters)
        for length in range(5)
        for letters in product("abé", repeat=length)
    ]
    candidates += [SPACE_MARK + candidate for candidate in candidates]
    pieces = {"a", "b", SPACE_MARK, 2 * SPACE_MARK, *rng.sample(candidates[4:], 60)}
    scores = {piece: -len(piece) - (rng.random() < 0.2) for piece in sorted(pieces)}
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    texts = [
        "".join(rng.choices("aaabbbé😀 " + SPACE_MARK, k=rng.randint(1, 30)))
        for _ in range(1500)
    ]
    rows = index_by_id(with_token_counts(documents(spark, texts), vocabulary))
    count_tokens = make_reference_token_counter(vocabulary)
    assert [rows[doc_id].n_tokens for doc_id in range(len(texts))] == list(
        map(count_tokens, texts)
    )


def test_handles_edge_case_rows(spark, vocabulary):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "<s>  two   spaces "])
    )
    rows = with_token_counts(docs.union(docs), vocabulary).collect()
    count_tokens = make_reference_token_counter(vocabulary)
    assert len(rows) == 16 and all(
        row.n_tokens == count_tokens(row.text) and row.tokens == "extra" for row in rows
    )
    assert with_token_counts(documents(spark, []), vocabulary).collect() == []


def test_rejects_pieces_that_span_words():
    with pytest.raises(ValueError):
        UnigramVocabulary({f"of{SPACE_MARK}the": -1.0})
