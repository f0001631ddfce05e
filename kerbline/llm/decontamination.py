"""Detect benchmark items in training text, even with changed numbers, names or units, using only DataFrame functions.

Texts and items are normalised to `templates` and joined on their window hashes (see `template_windows`). Matches
for one item at one offset in a text form an alignment, which maps each item slot to its value in the text.
A reparameterised question has a consistent mapping: equal values stay equal, and distinct names stay distinct.
Alignments that match the wording but are inconsistent are discarded, and the rest are aggregated.

A substitution that changes the word count, such as "Mary Jane" for "Tom", ends one alignment and starts another.
Values are therefore compared by their last words, and separately by the prefixes at which alignments end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.corpus import drop_rows_by_key, row_key
from kerbline.llm.template_windows import (
    ITEM_COLUMNS,
    build_item_windows,
    find_window_matches,
)
from kerbline.llm.templates import NAME, PLACEHOLDERS

_ALIGNMENT_KEY = ("row_key", *ITEM_COLUMNS, "offset")
_OPENING_MARKER = "<opening>"


@dataclass(frozen=True)
class LeakRules:
    """Contamination thresholds. A text leaks an item if one alignment covers `passage_words` words, or if all
    alignments together reach both `min_coverage` and `min_words`. Items shorter than `min_words` must match in full.
    """

    window: int = 5
    passage_words: int = 13
    min_coverage: float = 0.6
    min_words: int = 10
    min_consistency: float = 0.9
    # Broadcast up to this many benchmark windows; above that, use a salted shuffle join.
    max_broadcast_windows: int = 1_000_000

    def is_leak(self) -> Column:
        """Build the leak predicate from the total `words` and `terms` covered and the `longest` alignment's length."""
        meets_min_words = F.col("words") >= F.least("item_words", F.lit(self.min_words))
        meets_min_coverage = F.col("terms") / F.col("item_terms") >= self.min_coverage
        return (meets_min_words & meets_min_coverage) | (
            F.col("longest") >= self.passage_words
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per distinct document and leaked item of `benchmark` (item_id, text).

    The columns are `row_key`, `item_id`, `coverage` (the fraction of the item's literal words and slots matched),
    `first_word` and `last_word` (zero-based positions in the text), and `changed_slots` (0 for a verbatim copy).
    """
    mappings = _check_mapping_consistency(_align_words(docs, benchmark, rules))
    is_slot = F.col("kind").isin(*PLACEHOLDERS, _OPENING_MARKER)

    def count_positions(condition: Column) -> Column:
        return F.sum(F.when(condition, F.size("places")).otherwise(0))

    alignments = mappings.groupBy(*_ALIGNMENT_KEY).agg(
        F.flatten(F.collect_list("places")).alias("places"),
        F.flatten(F.collect_list("terms")).alias("terms"),
        count_positions(is_slot).alias("slots"),
        count_positions(is_slot & F.col("agrees")).alias("agreeing"),
        count_positions(F.col("original") != F.col("value")).alias("changed"),
    )
    consistent = alignments.filter(
        F.col("agreeing") >= rules.min_consistency * F.col("slots")
    )
    totals = consistent.groupBy("row_key", *ITEM_COLUMNS).agg(
        F.expr(
            "size(array_distinct(flatten(collect_set(sort_array(places))))) AS words"
        ),
        F.expr(
            "size(array_distinct(flatten(collect_set(sort_array(terms))))) AS terms"
        ),
        F.expr("max(size(places)) AS longest"),
        F.expr("bigint(min(offset + array_min(places))) AS first_word"),
        F.expr("bigint(max(offset + array_max(places))) AS last_word"),
        F.max("changed").alias("changed_slots"),
    )
    return totals.filter(rules.is_leak()).selectExpr(
        "row_key",
        "item_id",
        "terms / item_terms AS coverage",
        "first_word",
        "last_word",
        "changed_slots",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `leaks` (the `find_leaks` results, sorted by item) for every row.

    Null and empty texts are never flagged, and long texts are searched in full. Items that are null or shorter than
    a window never match, and duplicate items count once. Rows with null ids and duplicate rows are each evaluated on
    their own text. Other columns are ignored, empty input gives an empty result, and an empty benchmark flags nothing.
    """
    leak = F.struct("item_id", "coverage", "first_word", "last_word", "changed_slots")
    leaks = (
        find_leaks(docs, benchmark, rules)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(leak)).alias("leaks"))
    )
    return (
        docs.select("doc_id", row_key())
        .join(leaks, "row_key", "left")
        .select(
            "doc_id",
            F.isnotnull("leaks").alias("contaminated"),
            F.coalesce("leaks", F.array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` flags, preserving all columns and any uncontaminated duplicates."""
    return drop_rows_by_key(docs, find_leaks(docs, benchmark, rules))


def _align_words(docs: DataFrame, benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Explode matching windows into words, pairing `kind` and `original` at each `item_place` with the text's `value`."""
    item_windows = build_item_windows(benchmark, rules.window, rules.is_leak())
    matches = find_window_matches(
        docs, item_windows, rules.window, rules.max_broadcast_windows
    )
    words = F.posexplode(
        F.arrays_zip("kinds", "originals", "found", "term_numbers")
    ).alias("step", "word")
    kind_sql = f"""CASE
        WHEN step = {rules.window - 1} AND runs_on != item_runs_on AND word.originals != word.found THEN '{_OPENING_MARKER}'
        WHEN coalesce(get(term_numbers, step + 1) = word.term_numbers, item_runs_on) THEN word.originals
        ELSE word.kinds END"""
    # All downstream steps group within one (text, item) pair, so this is the only shuffle they need.
    return (
        matches.repartition("row_key", "item_key")
        .select("*", words)
        .selectExpr(
            "row_key",
            *ITEM_COLUMNS,
            "place - item_start AS offset",
            "item_start + step AS item_place",
            "word.term_numbers AS term",
            f"{kind_sql} AS kind",
            "word.originals AS original",
            "word.found AS value",
        )
    )


def _check_mapping_consistency(aligned: DataFrame) -> DataFrame:
    """Collect `places` and `terms` per alignment and `original`-to-`value` mapping, and flag consistency in `agrees`.

    Alignments less than half an item apart count as one occurrence. Within an occurrence, a slot agrees if it has
    the most frequent value for its original in the longest alignment. Names must also pass the reverse check.
    """
    mappings = aligned.groupBy(*_ALIGNMENT_KEY, "kind", "original", "value").agg(
        F.collect_set("item_place").alias("places"),
        F.collect_set("term").alias("terms"),
    )
    offset_window = Window.partitionBy("row_key", "item_key").orderBy("offset")
    annotated = mappings.withColumns(
        {
            "length": F.sum(F.size("places")).over(offset_window.rangeBetween(0, 0)),
            "is_apart": F.col("offset") - F.lag("offset").over(offset_window)
            >= F.col("item_terms") / 2,
        }
    )

    def matches_expected(column: str, group_column: str) -> Column:
        group_window = Window.partitionBy(
            "row_key", "item_key", "occurrence", "kind", group_column
        )
        rank_window = group_window.orderBy(
            F.desc("length"), "offset", F.desc(F.size("places")), column
        )
        return F.col(column) == F.first(column).over(rank_window)

    agrees = matches_expected("value", "original") & (
        (F.col("kind") != NAME) | matches_expected("original", "value")
    )
    return annotated.withColumn(
        "occurrence", F.count_if("is_apart").over(offset_window)
    ).withColumn("agrees", agrees)
