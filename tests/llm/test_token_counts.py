import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from kerbline.llm import queries
from kerbline.llm.corpus import resolve_tokenizer_path
from kerbline.llm.token_counts import (
    SPACE_MARKER,
    UnigramVocabulary,
    count_tokens,
    make_piece_counter,
    read_pieces,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents_df,
    read_stored_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_pieces(resolve_tokenizer_path(queries.SCORED_PIECES))


def build_reference_model(vocabulary):
    min_score = min(vocabulary.scores.values())
    fallback_pieces = (
        [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
        if vocabulary.byte_fallback
        else []
    )
    return Unigram(
        [("<unk>", min_score), *fallback_pieces, *vocabulary.scores.items()],
        0,
        vocabulary.byte_fallback,
    )


def reference_token_counts(vocabulary, rows):
    model = build_reference_model(vocabulary)
    return row_multiset(
        (
            doc_id,
            (
                len(model.tokenize(SPACE_MARKER + text.replace(" ", SPACE_MARKER)))
                if text
                else 0
            ),
            len((text or "").encode()),
        )
        for doc_id, text in rows
    )


def test_breaks_ties_by_longest_last_piece_regardless_of_piece_count():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "cd": -2.0, "abc": -3.0}
    assert make_piece_counter(UnigramVocabulary(scores))("abcd") == 3
    assert make_piece_counter(UnigramVocabulary(scores | {"abc": -2.5}))("abcd") == 2


def test_unknown_characters_use_byte_fallback_or_one_token_per_run():
    assert (
        make_piece_counter(UnigramVocabulary({"a": -1.0}, byte_fallback=True))("aé😀a")
        == 8
    )
    assert make_piece_counter(UnigramVocabulary({"a": -1.0}))("aé😀aé") == 4


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.text("abé😀", max_size=30),
    st.booleans(),
)
def test_counts_match_reference_tokenizer_with_tied_scores(scores, text, byte_fallback):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert make_piece_counter(vocabulary)(text) == len(
        build_reference_model(vocabulary).tokenize(text)
    )


def test_counts_match_reference_tokenizer_on_edge_case_rows(spark, vocabulary):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "x" * 50_000),
        (2, "  two  spaces \n\n and\ttabs" + " " * 40),
    ]
    counts_df = count_tokens(
        with_clashing_columns(make_documents_df(spark, rows)), vocabulary
    )
    assert row_multiset(counts_df) == reference_token_counts(vocabulary, rows)


def test_pieces_may_span_words(spark):
    multiword_vocab = UnigramVocabulary(
        {SPACE_MARKER: -1.0, "a": -1.0, "b": -1.0, f"a{SPACE_MARKER}b": -1.0}
    )
    rows = [(1, "a b a\n\nb")]
    assert row_multiset(
        count_tokens(make_documents_df(spark, rows), multiword_vocab)
    ) == reference_token_counts(multiword_vocab, rows)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert count_tokens(make_documents_df(spark, []), vocabulary).collect() == []


def test_job_matches_reference_tokenizer_on_every_document(
    spark, sample_corpus, vocabulary
):
    rows = read_stored_rows(sample_corpus, "documents", "doc_id", "text")
    assert row_multiset(
        queries.unigram_token_counts(spark, sample_corpus)
    ) == reference_token_counts(vocabulary, rows)
