"""Tests for the corpus pipeline. The toxic term and the benchmark item are synthetic nonsense text."""

import pytest

import corpus_pipeline
from kerbline.llm import bpe
from kerbline.llm.corpus import read_corpus_table, resolve_tokenizer_path
from kerbline.llm.queries import BPE_RANKS
from kerbline.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import make_df

BENCHMARK_ITEM = prose(30, -1)
CLEAN = [(n, prose(100, n)) for n in range(2, 200)]
TOXIC = [(n, f"{prose(100, n)} grumbok grumbok") for n in range(200, 230)]
WHITESPACE_DUPLICATE = (300, CLEAN[0][1].replace(" ", "  "))
NEAR_DUPLICATE = (301, f"{CLEAN[1][1]} with a new ending")
CONTAMINATED = (302, f"{prose(100, 302)} {BENCHMARK_ITEM}")


def write_data_folder(spark, path, rows):
    labels = [(doc_id, int((doc_id, text) in TOXIC)) for doc_id, text in rows]
    with_clashing_columns(make_documents_df(spark, rows)).write.parquet(
        f"{path}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    make_df(
        spark, [(1, BENCHMARK_ITEM)] if rows else [], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_only_expected_rows_and_output_round_trips(spark, tmp_path):
    rows = [
        *CLEAN,
        *TOXIC,
        WHITESPACE_DUPLICATE,
        NEAR_DUPLICATE,
        CONTAMINATED,
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_data_folder(spark, tmp_path, rows)
    dropped_by_stage = {
        "toxicity": TOXIC,
        "exact_dedup": [
            CLEAN[0],
            (900, None),
            (901, ""),
            (None, None),
            (904, "a row that comes twice"),
        ],
        "jaccard_join": [NEAR_DUPLICATE],
        "decontamination": [CONTAMINATED],
    }
    docs = read_corpus_table(spark, data_dir, "documents")
    expected = row_multiset(rows)
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = materialize(stage(spark, docs, data_dir))
        expected -= row_multiset(dropped_by_stage[name])
        assert filtered_df.dtypes == docs.dtypes
        assert row_multiset(filtered_df.select("doc_id", "text")) == expected, name
        docs = filtered_df
    decoded_df = bpe.decode(
        tokenize(spark, docs, data_dir),
        bpe.read_ranks(resolve_tokenizer_path(BPE_RANKS)),
    )
    assert row_multiset(decoded_df.selectExpr("doc_id", "string(decoded)")) == expected
    assert decoded_df.filter("decoded_sha256 != sha2(decoded, 256)").isEmpty()


@pytest.mark.parametrize(
    "rows, left", [([], []), ([*CLEAN[:3], NEAR_DUPLICATE, CONTAMINATED], [2, 3, 4])]
)
def test_run_applies_every_stage(spark, tmp_path, rows, left):
    result = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, rows))
    assert result.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
    assert sorted(row.doc_id for row in result.collect()) == left


def test_cli_writes_token_ids_and_logs_row_count_per_stage(spark, tmp_path, caplog):
    data_dir = write_data_folder(
        spark,
        tmp_path,
        [*CLEAN[:3], WHITESPACE_DUPLICATE, NEAR_DUPLICATE, CONTAMINATED],
    )
    corpus_pipeline.main(["--data", data_dir, "--out", str(tmp_path / "out")])
    output_df = spark.read.parquet(
        str(tmp_path / "out" / corpus_pipeline.ENCODED_CORPUS)
    )
    assert sorted(row.doc_id for row in output_df.collect()) == [3, 4, 300]
    assert [
        record.args[0] for record in caplog.records if record.name == "corpus_pipeline"
    ] == [6, 5, 4, 3, 3]
