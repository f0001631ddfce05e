"""Byte-level BPE encoding and decoding.

A regex splits each text into pre-tokens, and `bpe_merging` converts each pre-token to tokens. Each task caches
encoded pre-tokens, so only the cache misses in a batch need to be merged.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.bpe_merging import BpeMerger
from kerbline.llm.corpus import text_or_empty
from kerbline.llm.tasks import ArrayFunction, make_arrow_udf

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The `regex` package recognises them, but tiktoken treats them as symbols.
NEWER_UNICODE_PATTERN = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3\U00016ff4-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)

# A task clears its pre-token cache once the packed ids exceed this size.
MAX_CACHE_BYTES = 5 << 20


@dataclass(frozen=True)
class BpeVocabulary:
    """A mapping from token bytes to rank (also the token id), plus the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )


def read_ranks(path: str | Path, pattern: str = SPLIT_PATTERN) -> BpeVocabulary:
    """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
    lines = [
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    return BpeVocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(
    docs: DataFrame, vocabulary: BpeVocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize each row and return `doc_id`, `token_ids` and `n_tokens`. No special tokens are used.

    `token_ids` is an integer array or, if `packed`, a binary value of little-endian uint32 ids. Null and empty
    texts produce no tokens, and long texts are not truncated. Rows are encoded independently, so null ids and
    duplicate rows are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    merger = BpeMerger(vocabulary.ranks)
    encode_udf = make_arrow_udf(
        lambda: _Encoder(merger, vocabulary.pattern, packed), _ids_type(packed)
    )
    return _with_token_count(
        docs.select(
            "doc_id", encode_udf(F.make_valid_utf8(text_or_empty())).alias("token_ids")
        ),
        packed,
    )


def decode(encoded: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Decode packed or array `token_ids` into a binary `decoded` column. Null gives empty bytes; unknown ids raise."""
    return encoded.withColumn(
        "decoded",
        make_arrow_udf(lambda: _make_decoder(vocabulary), "binary")(F.col("token_ids")),
    )


def round_trip(
    docs: DataFrame, vocabulary: BpeVocabulary, packed: bool = False
) -> DataFrame:
    """Return the result of `encode` followed by `decode`, using one Python worker per task instead of two."""
    merger = BpeMerger(vocabulary.ranks)

    def make_round_trip_fn() -> ArrayFunction:
        encoder = _Encoder(merger, vocabulary.pattern, packed)
        decoder = _make_decoder(vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder(ids)], ["token_ids", "decoded"]
            )

        return encode_and_decode

    round_trip_udf = make_arrow_udf(
        make_round_trip_fn, f"struct<token_ids {_ids_type(packed)}, decoded binary>"
    )
    result = docs.select(
        "doc_id", round_trip_udf(F.make_valid_utf8(text_or_empty())).alias("both")
    ).select("doc_id", "both.*")
    return _with_token_count(result, packed).select(
        "doc_id", "token_ids", "n_tokens", "decoded"
    )


def _ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _with_token_count(encoded: DataFrame, packed: bool) -> DataFrame:
    return encoded.withColumn(
        "n_tokens",
        F.expr("length(token_ids) div 4" if packed else "bigint(size(token_ids))"),
    )


class _Encoder:
    def __init__(self, merger: BpeMerger, pattern: str, packed: bool):
        self.merger = merger
        self.pattern = regex.compile(pattern)
        self.packed = packed
        self.forget()

    def pre_tokens(self, text: str, has_newer_unicode: bool) -> list[str]:
        if not has_newer_unicode:
            return self.pattern.findall(text, concurrent=False)
        masked_text = regex.sub(NEWER_UNICODE_PATTERN, "\ufffd", text)
        return [
            text[match.start() : match.end()]
            for match in self.pattern.finditer(masked_text)
        ]

    def forget(self) -> None:
        self.numbers, self.packed_ids = defaultdict(count().__next__), pa.array(
            [], pa.binary()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.packed_ids.nbytes > MAX_CACHE_BYTES:
            self.forget()
        split_texts = map(
            self.pre_tokens,
            texts.to_pylist(),
            pc.match_substring_regex(texts, NEWER_UNICODE_PATTERN).to_pylist(),
        )
        cache_indices = pa.array(
            [
                np.fromiter(map(self.numbers.__getitem__, pre_tokens), np.int32)
                for pre_tokens in split_texts
            ]
        )
        cache_misses = [
            pre_token.encode()
            for pre_token in islice(self.numbers, len(self.packed_ids), None)
        ]
        self.packed_ids = pa.concat_arrays(
            [self.packed_ids, self.merger.packed_ids(cache_misses)]
        )
        encoded = _concat_entries(self.packed_ids, cache_indices)
        return encoded if self.packed else _unpack_ids(encoded)


def _make_decoder(vocabulary: BpeVocabulary) -> ArrayFunction:
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)], pa.binary()
    )
    return lambda ids: _concat_entries(
        tokens, ids if pa.types.is_list(ids.type) else _unpack_ids(ids)
    )


def _concat_entries(
    entries: pa.BinaryArray, index_lists: pa.ListArray
) -> pa.BinaryArray:
    """Look up each list of indices in `entries` and concatenate the bytes into one value per list."""
    values = entries.take(index_lists.flatten())
    if values.null_count:
        raise ValueError("a token id is not in the vocabulary")
    # The values are already contiguous, so reuse the data buffer and select only the row offsets.
    _, offsets, data = values.buffers()
    row_starts = np.concatenate(
        [[0], np.cumsum(index_lists.value_lengths().fill_null(0).to_numpy())]
    )
    row_offsets = np.frombuffer(offsets, np.int32)[row_starts]
    return pa.Array.from_buffers(
        pa.binary(), len(index_lists), [None, pa.py_buffer(row_offsets), data]
    )


def _unpack_ids(packed: pa.BinaryArray) -> pa.ListArray:
    rows = packed.fill_null(b"").to_pylist()
    offsets = np.cumsum([0, *(len(ids) // 4 for ids in rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), "<i4"))
