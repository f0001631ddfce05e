"""Hash join between the template windows of documents and of benchmark items.

The corpus is scanned once without a shuffle: a fixed-size bitset filters out nearly all windows that occur in no
item, regardless of benchmark size. Boilerplate such as "which of the following is" would pair every document that
contains it with every item that does, so it is only looked up for candidate pairs produced by another window.

Names are detected by capitalisation, which may differ in a copy. A window with slots is therefore also hashed
with its literal values filled in, and each item is also hashed as if it were lowercase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.corpus import row_key, split_by_candidate_keys, text_or_empty
from kerbline.llm.templates import NAME, PLACEHOLDERS, template_word, extract_tokens
from kerbline.operators import skew
from kerbline.sources.scratch import materialize

# A window that occurs more often than this in the benchmark is treated as boilerplate.
BOILERPLATE_WINDOWS = 16

# Item-level columns carried on each window. A term is a literal word or an entire slot, which may span several words.
ITEM_COLUMNS = ("item_key", "item_id", "item_words", "item_terms")


def build_item_windows(benchmark: DataFrame, size: int, is_leak: Column) -> DataFrame:
    """Materialize a table with one row per item, window and hash variant.

    Every leak includes a window with `is_anchor` set. All non-boilerplate windows are anchors. An item's boilerplate
    windows are too if the `words` and `terms` they cover, all counted in the `longest` alignment, satisfy `is_leak`.
    """
    windows = materialize(_hash_item_windows(benchmark, size))
    boilerplate = (
        windows.groupBy("window_hash")
        .agg((F.count("*") > BOILERPLATE_WINDOWS).alias("is_stock"))
        .filter("is_stock")
    )
    boilerplate_words = windows.join(boilerplate, "window_hash").select(
        "*", F.posexplode("term_numbers").alias("step", "term")
    )
    coverage = boilerplate_words.groupBy(*ITEM_COLUMNS).agg(
        F.expr("size(collect_set(item_start + step)) AS words"),
        F.expr("size(collect_set(term)) AS terms"),
    )
    leak_flags = coverage.withColumn("longest", F.col("words")).select(
        "item_key", is_leak.alias("stock_suffices")
    )
    flagged = windows.join(boilerplate, "window_hash", "left").join(
        leak_flags, "item_key", "left"
    )
    return materialize(
        flagged.selectExpr(
            *windows.columns, "is_stock IS NULL OR stock_suffices AS is_anchor"
        )
    )


def find_window_matches(
    docs: DataFrame, items: DataFrame, size: int, max_broadcast: int
) -> DataFrame:
    """Return all matching windows of document-item pairs sharing an anchor, with their `place` and `found` words."""
    candidates, _ = split_by_candidate_keys(
        _hash_text_windows(docs, size), items, "window_hash"
    )
    candidates = materialize(candidates)
    anchor_matches = _join_items(
        candidates, items.filter("is_anchor"), "window_hash", max_broadcast
    )
    boilerplate = items.filter("NOT is_anchor")
    if boilerplate.isEmpty():
        return anchor_matches
    pair_boilerplate = _join_items(
        anchor_matches.select("row_key", "item_key").distinct(),
        boilerplate,
        "item_key",
        max_broadcast,
    )
    return anchor_matches.unionByName(
        pair_boilerplate.join(candidates, ["row_key", "window_hash"])
    )


def _join_items(
    rows: DataFrame, items: DataFrame, key: str, max_broadcast: int
) -> DataFrame:
    """Inner join `rows` with `items`, broadcasting `items` if small enough and salting hot keys otherwise."""
    if items.count() <= max_broadcast:
        return rows.join(F.broadcast(items), key)
    salt_counts = (
        rows.groupBy(key)
        .agg(F.ceil(F.count("*") / skew.HOT_KEY_ROWS).alias("n_salts"))
        .filter("n_salts > 1")
    )
    hot_keys = F.broadcast(
        materialize(
            salt_counts.orderBy(F.desc("n_salts"), key).limit(skew.MAX_HOT_KEYS)
        )
    )
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted_rows = rows.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64("row_key"), n_salts)
    )
    salted_items = items.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(salted_items, [key, "salt"]).drop("salt", "n_salts")


def _hash_text_windows(docs: DataFrame, size: int) -> DataFrame:
    windows = _explode_windows(
        _to_templates(docs.select(row_key(), text_or_empty().alias("text"))), size
    )
    windows = windows.withColumns(
        {"open": _window_hash("template", size), "filled": _window_hash("values", size)}
    )
    hashes = F.when(F.col("open") == F.col("filled"), F.array("open")).otherwise(
        F.array("open", "filled")
    )
    return windows.withColumn("window_hash", F.explode(hashes)).select(
        "row_key",
        "place",
        "window_hash",
        _window_words("values", size).alias("found"),
        _continues_past_window(size).alias("runs_on"),
    )


def _hash_item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Hash the variants of each item window, skipping those that are mostly slots as they would match anything."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    windows = _explode_windows(
        _with_terms(
            _to_templates(items.withColumn("item_key", F.xxhash64("item_id", "text")))
        ),
        size,
    )
    windows = windows.withColumn("item_words", F.size("values")).select(
        *ITEM_COLUMNS,
        F.col("place").alias("item_start"),
        _window_words("term_numbers", size).alias("term_numbers"),
        _window_words("values", size).alias("originals"),
        _window_words("template", size).alias("kinds"),
        _continues_past_window(size).alias("item_runs_on"),
    )
    names_filled = F.zip_with(
        "kinds",
        "originals",
        lambda kind, value: F.when(kind == NAME, value).otherwise(kind),
    )
    variants = F.filter(
        F.array_distinct(F.array("kinds", names_filled, "originals")),
        lambda words: F.size(F.filter(words, lambda word: ~word.isin(*PLACEHOLDERS)))
        >= size // 2,
    )
    window_hash = F.xxhash64(*(F.get("reading", offset) for offset in range(size)))
    return (
        windows.withColumn("reading", F.explode(variants))
        .withColumn("window_hash", window_hash)
        .drop("reading")
    )


def _to_templates(texts: DataFrame) -> DataFrame:
    """Replace `text` with its lowercased tokens (`values`) and its `template`."""
    other_columns = [name for name in texts.columns if name != "text"]
    tokenized = texts.select(
        *other_columns, extract_tokens(F.col("text")).alias("tokens")
    )
    lowered = tokenized.withColumn(
        "values", F.transform("tokens", lambda token: F.lower(token))
    )
    return lowered.select(
        *other_columns,
        "values",
        F.zip_with("tokens", "values", template_word).alias("template"),
    )


def _with_terms(templates: DataFrame) -> DataFrame:
    """Add each word's term index (`term_numbers`, shared within a slot) and the term count (`item_terms`)."""

    def term_end(kind: Column, position: Column) -> Column:
        return F.when(
            ~(
                kind.isin(*PLACEHOLDERS)
                & kind.eqNullSafe(F.get("template", position + 1))
            ),
            position + 1,
        )

    def repeat_term_index(end: Column, term_index: Column) -> Column:
        return F.array_repeat(
            term_index, end - F.coalesce(F.get("ends", term_index - 1), F.lit(0))
        )

    return templates.withColumn(
        "ends", F.array_compact(F.transform("template", term_end))
    ).withColumns(
        {
            "term_numbers": F.flatten(F.transform("ends", repeat_term_index)),
            "item_terms": F.size("ends"),
        }
    )


def _explode_windows(templates: DataFrame, size: int) -> DataFrame:
    """Explode to one row per window, with its start position in `place`."""
    n_windows = F.greatest(F.size("values") - (size - 1), F.lit(0))
    return templates.select(
        "*", F.posexplode(F.array_repeat(F.lit(True), n_windows)).alias("place", "_")
    ).drop("_")


def _window_hash(array_column: str, size: int) -> Column:
    return F.xxhash64(
        *(F.get(array_column, F.col("place") + offset) for offset in range(size))
    )


def _window_words(array_column: str, size: int) -> Column:
    return F.array(
        *(F.get(array_column, F.col("place") + offset) for offset in range(size))
    )


def _continues_past_window(size: int) -> Column:
    """Check whether the word after a window has the same kind as its last word, as in a multi-word name."""
    last_kind, next_kind = (
        F.get("template", F.col("place") + offset) for offset in (size - 1, size)
    )
    return last_kind.eqNullSafe(next_kind)
