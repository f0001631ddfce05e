"""Pipeline that filters, deduplicates and tokenizes raw documents into a training corpus.

Every stage takes a SparkSession, the previous stage's output, and the data directory. All but the last only
filter rows and preserve every input column, including extra ones. Null text is treated as empty, long text is
not truncated, ids may be null or duplicated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py --data tables --out published
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm import bpe
from kerbline.llm.corpus import read_corpus_table, resolve_tokenizer_path
from kerbline.llm.decontamination import drop_contaminated
from kerbline.llm.exact_dedup import drop_exact_duplicates
from kerbline.llm.jaccard_join import drop_near_duplicates
from kerbline.llm.queries import BPE_RANKS, toxicity_model
from kerbline.llm.toxicity import drop_toxic
from kerbline.session import start_session
from kerbline.sources.files import Folder
from kerbline.sources.outputs import Outputs
from kerbline.sources.scratch import materialize, scratch_path

log = logging.getLogger(__name__)

ENCODED_CORPUS = "encoded_corpus.parquet"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the `labels` table. Keep all if no label is toxic."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, n_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the `benchmark` table, even with different numbers, names or units."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, BPE `token_ids`, `n_tokens`, and the SHA-256 of the decoded bytes."""
    encoded = bpe.round_trip(docs, bpe.read_ranks(resolve_tokenizer_path(BPE_RANKS)))
    return encoded.selectExpr(
        "doc_id", "token_ids", "n_tokens", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the `documents` table.

    Each stage's output is materialized in the cluster's shared directory and deleted once the next one is written.
    """
    scratch_dir = Folder(spark, scratch_path(spark))
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_stage = None
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), scratch_dir.path_of(name))
        if log.isEnabledFor(logging.INFO):
            log.info("%d documents are left after %s", docs.count(), name)
        if previous_stage:
            scratch_dir.discard(previous_stage)
        previous_stage = name
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the stages, report how many documents each leaves, and publish the token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--out", required=True, help=f"folder in which to publish {ENCODED_CORPUS}"
    )
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session()
    Outputs(spark, args.out).publish(
        ENCODED_CORPUS, run(spark, args.data).write.parquet
    )


if __name__ == "__main__":
    main()
