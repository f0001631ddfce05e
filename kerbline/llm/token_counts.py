"""Count the tokens a unigram tokenizer would produce, without materializing them.

An Aho-Corasick automaton yields every vocabulary match in order of end position. The Viterbi recurrence keeps only
the best score and its piece count at each position, so no lattice or backtracking is needed.
It follows the rules of the SentencePiece and Hugging Face unigram tokenizers:

- ties are broken in favour of the path whose last piece starts earliest;
- an out-of-vocabulary character may be consumed as unknown, scoring 10 below the lowest piece score;
- with byte fallback, an unknown character counts as one piece per UTF-8 byte; otherwise a run of them counts once.

Scores are summed in double precision, as in Hugging Face. Sums of a model's single-precision scores are then
exact, so a word's segmentation does not depend on its position and its count can be cached.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kerbline.llm.corpus import text_or_empty
from kerbline.llm.tasks import ArrayFunction, BoundedCache, make_arrow_udf

SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece scores for a unigram tokenizer. `model` is a serialised SentencePiece model used to normalise text.

    Without a model, normalisation only prepends a space and replaces spaces with `SPACE_MARKER`.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    model: bytes | None = None


def read_pieces(path: str | Path) -> UnigramVocabulary:
    """Load the non-reserved pieces and their scores from a SentencePiece model of any type."""
    model = Path(path).read_bytes()
    sp = SentencePieceProcessor(model_proto=model)
    reserved_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
    ids = range(sp.get_piece_size())
    scores = {
        sp.id_to_piece(i): sp.get_score(i)
        for i in ids
        if not any(check(i) for check in reserved_checks)
    }
    return UnigramVocabulary(scores, any(map(sp.is_byte, ids)), model)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens` and `n_bytes`, the UTF-8 byte length of its text.

    Null or empty texts have no tokens, and long texts are not truncated. Rows are processed independently, so null
    ids and duplicate rows are preserved. Other columns are ignored, and empty input produces empty output.
    """
    count_udf = make_arrow_udf(lambda: _make_text_counter(vocabulary), "long")
    return docs.select(
        "doc_id",
        count_udf(F.make_valid_utf8(text_or_empty())).alias("n_tokens"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    )


def make_piece_counter(vocabulary: UnigramVocabulary) -> Callable[[str], int]:
    """Return a function that counts the pieces on the Viterbi path through a normalised string."""
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.scores.items():
        automaton.add_word(piece, (len(piece), score, 1))
    automaton.make_automaton()
    known_chars = {piece for piece in vocabulary.scores if len(piece) == 1}
    unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY

    def iter_unknown_matches(text: str) -> Iterator[tuple]:
        for end, character in enumerate(text):
            if character not in known_chars:
                yield end, (
                    1,
                    unknown_score,
                    len(character.encode()) if vocabulary.byte_fallback else None,
                )

    def count_pieces(text: str) -> int:
        matches = automaton.iter(text)
        if not known_chars.issuperset(text):
            matches = heapq.merge(
                matches, iter_unknown_matches(text), key=itemgetter(0)
            )
        # Indexed by inclusive end position. The sentinel at index -1 represents the start of the text.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown = None
        # Matches with the same end arrive longest first, so only a strictly better score replaces an earlier start.
        for end, (length, score, n_pieces) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if n_pieces is None:
                    n_pieces = int(last_unknown != end - 1)
                    last_unknown = end
                best_scores[end], counts[end] = score, counts[end - length] + n_pieces
        return counts[len(text) - 1]

    return count_pieces


def _compile_segment_pattern(vocabulary: UnigramVocabulary) -> re.Pattern:
    """Compile a regex matching segments whose boundaries no piece or run of unknown characters can cross."""
    pieces = vocabulary.scores
    if SPACE_MARKER not in pieces or any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
    ):
        return re.compile(".+", re.DOTALL)
    if vocabulary.byte_fallback and not any("\n" in piece for piece in pieces):
        return re.compile(
            f"{SPACE_MARKER}++[^{SPACE_MARKER}\n]*|[^{SPACE_MARKER}\n]+|\n"
        )
    return re.compile(f"{SPACE_MARKER}++[^{SPACE_MARKER}]*|[^{SPACE_MARKER}]+")


def _make_text_counter(vocabulary: UnigramVocabulary) -> ArrayFunction:
    def mark_spaces(text: str) -> str:
        return text and SPACE_MARKER + text.replace(" ", SPACE_MARKER)

    normalise = (
        SentencePieceProcessor(model_proto=vocabulary.model).normalize
        if vocabulary.model
        else mark_spaces
    )
    split_segments = _compile_segment_pattern(vocabulary).findall
    count = BoundedCache(make_piece_counter(vocabulary)).__getitem__

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                sum(map(count, split_segments(normalise(text))))
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    return count_batch
