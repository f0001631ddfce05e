"""Predefined corpus queries. Each takes a session and a data directory, and returns a result per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm import bpe
from kerbline.llm.corpus import read_corpus_table, resolve_tokenizer_path
from kerbline.llm.decontamination import flag_contaminated
from kerbline.llm.exact_dedup import find_exact_duplicates
from kerbline.llm.html_extraction import extract_main_text
from kerbline.llm.jaccard_join import find_near_duplicates
from kerbline.llm.license_notices import COUNTED_PHRASES, DEFAULT_NOTICES
from kerbline.llm.license_scan import scan_licenses
from kerbline.llm.secret_scan import RULE_KINDS, find_secrets
from kerbline.llm.sharding import assign_shards
from kerbline.llm.token_counts import count_tokens, read_pieces
from kerbline.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_to_labels,
    score_toxicity,
)

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
SCORED_PIECES = "piece_bpe_32k.model"

# Selects the third of the documents that is held out from training to evaluate the classifier.
HOLDOUT_PREDICATE = "crc32(cast(cast(doc_id AS string) AS binary)) % 3 <=> 1"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests for verifying the token ids and the decoded bytes."""
    vocabulary = bpe.read_ranks(resolve_tokenizer_path(BPE_RANKS, tokenizer_dir))
    return bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, packed=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.9 on three-word shingles) and count each document's links."""
    components = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), n_words=3, similarity=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign every document to one of `n_shards` shards of nearly equal byte size.

    `law` names the balancing metric. `grown_shard` is null because changing the shard count moves every boundary.
    """
    assignments = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), n_shards
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell for every document whether it holds benchmark items, how much of one, and whether with new parameters."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.coverage), 0D) AS coverage",
        "exists(leaks, leak -> leak.changed_slots > 0) AS reparameterised",
        "array_join(cast(leaks.item_id AS array<string>), ',') AS items",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's licences. The `base` columns and the word positions cover `COUNTED_PHRASES` only."""
    base_ids = [DEFAULT_NOTICES.index(phrase) for phrase in COUNTED_PHRASES]
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.notice.isin(base_ids))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on `docs` with the labels in `data_dir`, excluding the holdout set."""
    return fit_to_labels(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
            f"NOT ({HOLDOUT_PREDICATE})"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(docs, data_dir)).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate every document's secrets without exposing them. `base_sha256` hashes the rule-based spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in the highest-scoring unigram segmentation of every document."""
    vocabulary = read_pieces(resolve_tokenizer_path(SCORED_PIECES, tokenizer_dir))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and identify the canonical document of each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )
