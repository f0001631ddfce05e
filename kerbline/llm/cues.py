"""Lexical features (cues): lowercased words, plus prefix stems that generalise to unseen word forms."""

from __future__ import annotations

import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.tasks import find_run_starts

STEM_LENGTHS = (4, 5, 6, 7)

# Rates are counts per RATE_BASIS_WORDS words, smoothed by adding half that to the passage length, and capped.
RATE_BASIS_WORDS = 200
MAX_RATE = 3.0

_WORD_PATTERN = re.compile(r"\w+")


class CueRates(NamedTuple):
    """Cue frequencies per passage, as parallel arrays sorted by passage. `cue` is an index into `cues`."""

    passage: np.ndarray
    cue: np.ndarray
    rate: np.ndarray
    cues: pa.Array
    passages_per_text: np.ndarray


def compute_cue_rates(
    texts: pa.Array, cues: pa.Array | None = None, passage_words: int | None = None
) -> CueRates:
    """Compute per-passage rates for `cues`, or for all observed cues by default. Stems have a trailing hyphen.

    Each text is one passage, unless it exceeds `passage_words` and is split evenly into passages within that limit.
    """
    words = [_WORD_PATTERN.findall(text.lower()) for text in texts.to_pylist()]
    encoded = pa.array(
        list(chain.from_iterable(words)), pa.string()
    ).dictionary_encode()
    terms = pa.concat_arrays(
        [
            encoded.dictionary,
            *(_extract_stems(encoded.dictionary, length) for length in STEM_LENGTHS),
        ]
    )
    if cues is None:
        cues = terms.unique().drop_null()
    cues_by_word = (
        pc.index_in(terms, cues)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)
        .T
    )

    n_words = np.array([len(text_words) for text_words in words], np.int64)
    n_passages = (
        np.maximum(-(-n_words // passage_words), 1)
        if passage_words
        else np.ones_like(n_words)
    )
    index_in_text = np.arange(n_passages.sum()) - np.repeat(
        np.cumsum(n_passages) - n_passages, n_passages
    )
    lengths = (np.repeat(n_words, n_passages) + index_in_text) // np.repeat(
        n_passages, n_passages
    )

    word_ids = encoded.indices.to_numpy()
    passage_ids = np.repeat(np.arange(len(lengths)), lengths)
    has_cue = (cues_by_word >= 0).any(axis=1)[word_ids]
    matched_cues = cues_by_word[word_ids[has_cue]]
    stride = max(len(cues), 1)
    pair_keys = np.sort(
        (passage_ids[has_cue, None] * stride + matched_cues)[matched_cues >= 0]
    )
    starts = find_run_starts(pair_keys)
    passage_ids, cue_ids = np.divmod(pair_keys[starts], stride)
    rates = (
        RATE_BASIS_WORDS
        * np.diff(starts, append=len(pair_keys))
        / (lengths[passage_ids] + RATE_BASIS_WORDS / 2)
    )
    return CueRates(passage_ids, cue_ids, np.minimum(rates, MAX_RATE), cues, n_passages)


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "-", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)
