import hashlib
import random
import struct

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from kerbline.llm import bpe, queries
from kerbline.llm.bpe_merging import BpeMerger, RankQueue
from kerbline.llm.corpus import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents_df,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import make_df

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_ranks(resolve_tokenizer_path(queries.BPE_RANKS))


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def reference_bpe_encode(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1999), st.integers(0, 50))))
def test_queue_drains_buckets_in_rank_order(entries):
    queue = RankQueue(2000)
    queue.push(*np.array(entries, np.int64).reshape(-1, 2).T)
    assert [
        (rank, position) for rank, positions in queue.drain() for position in positions
    ] == sorted(entries)
    assert not queue.root and not any(queue.leaves)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=40), max_size=4),
)
def test_merger_matches_reference_even_if_token_ranks_before_its_parts(tokens, pieces):
    ranks = SINGLE_BYTES | {
        token.encode(): 256 + 100 * i for i, token in enumerate(tokens)
    }
    merged = (
        BpeMerger(ranks).packed_ids([piece.encode() for piece in pieces]).to_pylist()
    )
    expected = [reference_bpe_encode(piece.encode(), ranks) for piece in pieces]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in merged] == expected


@pytest.mark.parametrize("packed", [False, True])
def test_edge_cases_and_long_pre_tokens_match_tiktoken_and_round_trip(
    spark, vocabulary, library_ids, packed
):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=150_000))
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_word),
        (2, "a" * 100_001),
        (3, " " * 5000 + "x\n\n"),
        (4, "It's <|endoftext|> 12345'LL"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    expected = row_multiset(
        (n, tuple(library_ids(text)), len(library_ids(text)), (text or "").encode())
        for n, text in rows
    )

    def to_id_tuple(ids):
        return tuple(np.frombuffer(ids, "<u4").tolist() if packed else ids)

    decoded_df = bpe.decode(bpe.encode(docs, vocabulary, packed), vocabulary)
    for result in (decoded_df, bpe.round_trip(docs, vocabulary, packed)):
        assert (
            row_multiset(
                (r.doc_id, to_id_tuple(r.token_ids), r.n_tokens, bytes(r.decoded))
                for r in result.collect()
            )
            == expected
        )


def test_pre_tokenization_matches_tiktoken_across_code_points(
    spark, vocabulary, library_ids
):
    # A contraction stays one pre-token after a letter or digit, but its apostrophe is grouped with a preceding symbol.
    samples = [
        f"{chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    rows = [
        (start, "".join(samples[start : start + 256]))
        for start in range(0, len(samples), 256)
    ]
    encoded = {
        row.doc_id: row.token_ids
        for row in bpe.encode(make_documents_df(spark, rows), vocabulary).collect()
    }
    assert [start for start, text in rows if encoded[start] != library_ids(text)] == []


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_id(spark):
    sparse_vocabulary = bpe.BpeVocabulary(SINGLE_BYTES | {b"ab": 300})
    assert (
        bpe.decode(make_df(spark, [(None,)], "token_ids array<int>"), sparse_vocabulary)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(
            make_df(spark, [([299],)], "token_ids array<int>"), sparse_vocabulary
        ).collect()


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError):
        bpe.BpeVocabulary({b"a": 0})


def test_round_trip_query_digests_match_tiktoken(spark, sample_corpus, library_ids):
    def make_expected_row(doc_id, text):
        ids = library_ids(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        return doc_id, len(ids), *digests

    rows = read_stored_rows(sample_corpus, "documents", "doc_id", "text")
    assert row_multiset(queries.bpe_round_trip(spark, sample_corpus)) == row_multiset(
        make_expected_row(*row) for row in rows
    )
