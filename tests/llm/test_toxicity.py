"""These tests use made-up words as placeholders for insults."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbline.llm import queries
from kerbline.llm.corpus import read_corpus_table
from kerbline.llm.cues import compute_cue_rates
from kerbline.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_to_labels,
    fit_toxicity,
    compute_risk_gradients,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents_df,
    random_words,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import collect_by_key, make_df

EVERYDAY_WORDS = random_words(300, 0)
INSULTS = ["grumbok", "snarvle", "zibwit", "zibwitted"]


def make_comment(seed, insults=(), length=80):
    rng = random.Random(seed)
    return " ".join(
        rng.choices(EVERYDAY_WORDS, k=length)
        + (rng.choices(insults, k=3) if insults else [])
    )


@pytest.fixture(scope="module")
def remarks(spark):
    return make_documents_df(
        spark, [(n, make_comment(n, INSULTS * (n % 10 == 0))) for n in range(1000)]
    )


@pytest.fixture(scope="module")
def model(remarks):
    return fit_toxicity(remarks, remarks.filter("doc_id % 30 = 0"), prior=0.1)


def test_extracts_word_and_stem_cues_and_splits_long_texts_evenly():
    rates = compute_cue_rates(pa.array(["Zibwit, ZIBWITS ok", ""]))
    rate_by_cue = {
        rates.cues[cue].as_py(): rate for cue, rate in zip(rates.cue, rates.rate)
    }
    assert set(rate_by_cue) == {
        "zibwit",
        "zibwits",
        "ok",
        "zibw-",
        "zibwi-",
        "zibwit-",
        "zibwits-",
    }
    assert rate_by_cue["ok"] == pytest.approx(200 / 103)
    passage_rates = compute_cue_rates(
        pa.array(["", "a a a a a a b"]), pa.array(["b"]), passage_words=3
    )
    assert (
        passage_rates.passages_per_text.tolist(),
        passage_rates.passage.tolist(),
    ) == ([1, 3], [3])


@pytest.mark.parametrize(
    "logits, overfitted", [([0.5, -1, 0.2, -0.3, 1], False), ([8, 9, -6, -7, -5], True)]
)
def test_non_negative_pu_risk_gradients_match_finite_differences(logits, overfitted):
    logits, is_positive = np.array(logits, float), np.array(
        [True, True, False, False, False]
    )

    def objective(x):
        negative_class_risk = (
            np.logaddexp(0, x[~is_positive]).mean()
            - 0.3 * np.logaddexp(0, x[is_positive]).mean()
        )
        assert (negative_class_risk < 0) == overfitted
        return (
            -negative_class_risk
            if overfitted
            else negative_class_risk + 0.3 * np.logaddexp(0, -x[is_positive]).mean()
        )

    numerical_gradients = [
        (objective(logits + step) - objective(logits - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert compute_risk_gradients(
        logits, is_positive, ~is_positive, 0.3
    ) == pytest.approx(numerical_gradients, abs=1e-7)


def test_detects_unlabelled_toxic_texts(remarks, model):
    scores = collect_by_key(score_toxicity(remarks, model), "doc_id", "score")
    assert {doc_id for doc_id, score in scores.items() if score >= 0.7} == set(
        range(0, 1000, 10)
    )


def test_fit_on_bounded_sample_is_accurate_and_independent_of_partitioning(remarks):
    config = TrainingConfig(max_positives=30, max_unlabelled=400)
    model_a, model_b = (
        fit_toxicity(
            remarks.repartition(n), remarks.filter("doc_id % 10 = 0"), 0.1, config
        )
        for n in (2, 5)
    )
    assert model_a == model_b
    misclassified_df = score_toxicity(remarks, model_a).filter(
        "(score >= 0.7) != (doc_id % 10 = 0)"
    )
    assert misclassified_df.count() <= 10


def test_handles_edge_case_rows_unseen_word_forms_and_long_text_with_toxic_suffix(
    spark, model
):
    toxic_suffix = " ".join(make_comment(n, INSULTS) for n in range(25))
    toxic_rows = [
        (1, make_comment(1, ["ZIBWITTERY!", "Grumboks"])),
        (None, f"{make_comment(2, length=50_000)} {toxic_suffix}"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS + toxic_rows))
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 < row.score <= 1 for row in scores
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert row_multiset(filtered_df.select("doc_id", "text")) == row_multiset(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
@pytest.mark.parametrize(
    "labels",
    [[], [(900, 1), (904, 1), (904, 1), (None, 1), (5, 1), (901, None), (902, 0)]],
)
def test_keeps_all_rows_without_usable_training_data(spark, rows, labels):
    docs = with_clashing_columns(make_documents_df(spark, rows))
    model = fit_to_labels(docs, make_df(spark, labels, "doc_id long, toxic int"))
    assert row_multiset(
        drop_toxic(docs, model).select("doc_id", "text")
    ) == row_multiset(rows)


def test_job_has_high_precision_and_recall_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored.values())
    labels = read_stored_rows(data_dir, "labels", "doc_id", "toxic")
    confusion_matrix = row_multiset(
        (toxic, scored[doc_id].predicted)
        for doc_id, toxic in labels
        if scored[doc_id].held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )


def test_holdout_labels_do_not_leak_into_training(spark, sample_corpus, tmp_path):
    docs, labels = (
        read_corpus_table(spark, sample_corpus, name)
        for name in ("documents", "labels")
    )
    flipped_df = labels.withColumn(
        "toxic", F.expr(f"if({queries.HOLDOUT_PREDICATE}, 1 - toxic, toxic)")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.toxicity_model(docs, str(tmp_path)) == queries.toxicity_model(
        docs, sample_corpus
    )
