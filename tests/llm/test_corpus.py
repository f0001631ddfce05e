import pyarrow as pa
import pytest

from kerbline.llm import corpus
from kerbline.llm.tasks import BoundedCache, compute_slice_bounds
from tests.llm.support import row_multiset, make_documents_df

ROWS = [(n, f"text {n}") for n in range(300)]


@pytest.mark.parametrize("sieve_words", [1, corpus.SIEVE_WORDS])
def test_row_filtering_is_correct_even_with_saturated_prefilter(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(corpus, "SIEVE_WORDS", sieve_words)
    docs = make_documents_df(spark, ROWS + ROWS[:10])
    decisions = docs.select(corpus.row_key(), (docs.doc_id % 2 == 0).alias("kept"))
    assert row_multiset(corpus.select_kept_rows(docs, decisions)) == row_multiset(
        ROWS[::2]
    )
    assert row_multiset(
        corpus.drop_rows_by_key(docs, decisions.filter("kept"))
    ) == row_multiset(ROWS[1::2] + ROWS[1:10:2])


def test_prefilter_separates_candidates_from_unmatched_rows(spark):
    keyed_df = make_documents_df(spark, ROWS).select("doc_id", corpus.row_key())
    candidates_df, unmatched_df = corpus.split_by_candidate_keys(
        keyed_df, keyed_df.filter("doc_id < 5")
    )
    assert (candidates_df.count(), unmatched_df.count()) == (5, 295)


def test_slices_cover_all_values_without_splitting_long_values():
    texts = pa.array(["ab", None, "x" * 50, "", "abcd", "abcd", "abcd"])
    assert compute_slice_bounds(texts, 10) == [slice(0, 3), slice(3, 5), slice(5, 7)]
    assert compute_slice_bounds(texts[:0], 10) == []


def test_cache_respects_entry_and_key_length_limits():
    cache = BoundedCache(len, entries=3, key_length=4)
    assert [cache["x" * n] for n in range(9)] == list(range(9))
    assert set(cache) == {"xxx", "xxxx"}
