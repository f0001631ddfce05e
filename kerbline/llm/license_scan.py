"""Detect licence notices by diagonal voting, using only DataFrame functions.

Each document's word trigrams are joined to the notices' trigrams by hash. Each hit votes for a diagonal, defined
as its position in the document minus its position in the notice. An unmodified notice puts all its votes on one
diagonal. Each inserted or deleted word shifts subsequent votes to an adjacent one, so nearby diagonals are merged.
The span covered by the merged votes is then verified against the notice.

Only hits are shuffled, and they are partitioned by document, so a notice present in every document causes no skew.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.literals import create_literal_df
from kerbline.llm.corpus import row_key, text_or_empty
from kerbline.llm.license_notices import DEFAULT_NOTICES, Notice

NGRAM_SIZE = 3

# Digits, ASCII letters and all non-ASCII characters.
WORD_PATTERN = "[0-9A-Za-z\x80-\U0010ffff]+"

# Maximum gap, in words, between merged diagonals. Also capped per notice by the missing words `min_score` allows.
MAX_SHIFT = 8


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = DEFAULT_NOTICES
) -> DataFrame:
    """Scan each row for licence notices and return `doc_id`, `n_words` and a `matches` array sorted by position.

    Each match has zero-based `first_word` and `last_word` positions, the `notice` index, its `label` and a `score`:
    the number of matched notice words divided by the greater of the notice length and the span length. Matching
    ignores ASCII case and punctuation. Exact-match notices are reported at every occurrence, including overlaps.

    Null and empty texts have no words or matches, and long texts are not truncated. Duplicate rows and rows with
    null ids each get the result for their own text. Other columns are ignored, and empty input produces empty output.
    """
    match = F.struct("first_word", "last_word", "notice", "label", "score")
    doc_matches = (
        _find_verified_spans(docs, notices)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )
    word_counts = docs.select(
        "doc_id",
        row_key(),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
    )
    matches = F.coalesce("matches", F.array()).alias("matches")
    return word_counts.join(doc_matches, "row_key", "left").select(
        "doc_id", "n_words", matches
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def _notice_to_row(index: int, notice: Notice) -> dict:
    """Convert a notice to a row. Each list in `marks` holds n-gram positions, at least one of which must match."""
    words = _tokenize(notice.text)
    phrase = _tokenize(notice.mark)
    if len(words) < NGRAM_SIZE:
        raise ValueError(
            f"the notice {notice.text!r} has fewer than {NGRAM_SIZE} words"
        )
    phrase_start = next(
        (pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase),
        None,
    )
    if phrase_start is None:
        raise ValueError(f"{notice.mark!r} is not part of its notice")
    last_pos = phrase_start + len(phrase) - NGRAM_SIZE
    required_positions = [[pos] for pos in range(phrase_start, last_pos + 1)] or [
        list(range(last_pos, phrase_start + 1))
    ]
    return {
        "notice": index,
        "label": notice.label,
        "words": words,
        "length": len(words),
        "min_score": notice.min_score,
        "max_shift": min(MAX_SHIFT, int(len(words) * (1 - notice.min_score))),
        "marks": required_positions if phrase else [],
    }


def _explode_ngrams(
    df: DataFrame, key_col: str, pos_col: str, ngram_col: str
) -> DataFrame:
    """Explode the `words` array into one row per n-gram of `NGRAM_SIZE` words, with its position and hash."""
    ngram_count = F.greatest(F.size("words") - (NGRAM_SIZE - 1), F.lit(0))
    positions = df.select(
        key_col,
        "words",
        F.posexplode(F.array_repeat(F.lit(True), ngram_count)).alias(pos_col, "_"),
    )
    words: list[Column] = [
        F.get("words", F.col(pos_col) + offset) for offset in range(NGRAM_SIZE)
    ]
    return positions.select(
        key_col,
        pos_col,
        F.xxhash64(*words).alias("gram_hash"),
        F.concat_ws(" ", *words).alias(ngram_col),
    )


def _find_verified_spans(docs: DataFrame, notices: Sequence[Notice]) -> DataFrame:
    # The notices are passed as an argument and do not grow with the corpus, so they are safe to broadcast.
    templates = create_literal_df(
        docs.sparkSession,
        (_notice_to_row(index, notice) for index, notice in enumerate(notices)),
        "notice int, label string, words array<string>, length int, min_score double, max_shift int,"
        " marks array<array<int>>",
    )
    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    doc_tokens = docs.select(
        row_key(),
        F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    notice_ngrams = F.broadcast(
        _explode_ngrams(templates, "notice", "notice_place", "expected")
    )
    # Use startswith because an equality filter would become part of the join key, building every n-gram's string.
    hits = _explode_ngrams(doc_tokens, "row_key", "place", "found").join(
        notice_ngrams, "gram_hash"
    )
    hits = hits.filter("startswith(found, expected) AND startswith(expected, found)")

    diagonal = (F.col("place") - F.col("notice_place")).alias("diagonal")
    votes = hits.groupBy("row_key", "notice", diagonal).agg(
        F.collect_set("notice_place").alias("places")
    )
    votes = votes.join(F.broadcast(templates.drop("words")), "notice")

    window = Window.partitionBy("row_key", "notice").orderBy("diagonal")
    is_new_group = F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(window) > F.col("max_shift"),
        F.lit(True),
    )
    vote_groups = votes.withColumn("is_apart", is_new_group).withColumn(
        "bundle", F.count_if("is_apart").over(window)
    )
    spans = vote_groups.groupBy(
        "row_key", "notice", "bundle", "label", "length", "min_score", "marks"
    ).agg(
        F.expr("bigint(min(diagonal + array_min(places))) AS first_word"),
        F.expr(
            f"bigint(max(diagonal + array_max(places)) + {NGRAM_SIZE - 1}) AS last_word"
        ),
        F.expr("array_distinct(flatten(collect_set(sort_array(places)))) AS places"),
    )
    n_matched = F.expr(
        f"size(array_distinct(flatten(transform(places, at -> sequence(at, at + {NGRAM_SIZE - 1})))))"
    )
    scored = spans.withColumn(
        "score", n_matched / F.expr("greatest(length, last_word - first_word + 1)")
    )
    return scored.filter(
        "score >= min_score AND forall(marks, mark -> arrays_overlap(mark, places))"
    )
