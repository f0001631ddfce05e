"""A toxicity classifier trained with positive-unlabelled (PU) learning, without any confirmed non-toxic text.

Unlabelled text is a mixture in which a fraction `prior` is toxic. The risk on negatives can therefore be estimated
as the loss of classifying unlabelled texts as negative, minus `prior` times that loss on positives. A flexible model
would overfit by driving this estimate below zero; the non-negative estimator (Kiryo et al., 2017) prevents that.

The model is a logistic regression on cue rates (see `cues`). Its weights are non-negative, so no word can offset
an insult, and a long text gets the maximum score of its passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.corpus import text_or_empty
from kerbline.llm.cues import compute_cue_rates
from kerbline.llm.shingles import compute_shingle_set
from kerbline.llm.tasks import Batches, make_arrow_udf, slice_batches
from kerbline.operators.ordering import top_k_per_group
from kerbline.sources.scratch import materialize, temporary_folder

TOXICITY_THRESHOLD = 0.7
PASSAGE_WORDS = 1000

# Bytes of text per cue extraction batch. The cues and their stems take about 50 times as much memory as the text.
CUE_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample size limits and hyperparameters."""

    max_positives: int = 5_000
    max_unlabelled: int = 20_000
    max_cues: int = 5_000
    # Cue selection thresholds: minimum log-likelihood ratio against chance, and minimum estimated precision.
    min_evidence: float = 3.5
    min_precision: float = 0.35
    ridge: float = 0.05
    steps: int = 300
    learning_rate: float = 0.15


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with one weight per cue. The bias is the log-odds of a text with no cues."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is toxic. The text must not be null."""

        def make_scorer():
            cues = pa.array(list(self.weights), pa.string())
            weights = np.array(list(self.weights.values()))

            def score_texts(texts: pa.Array) -> pa.Array:
                rates = compute_cue_rates(texts, cues, PASSAGE_WORDS)
                ends = np.cumsum(rates.passages_per_text)
                raw_scores = np.bincount(
                    rates.passage, rates.rate * weights[rates.cue], ends[-1]
                )
                return pa.array(
                    _sigmoid(
                        np.maximum.reduceat(raw_scores, ends - rates.passages_per_text)
                        + self.bias
                    )
                )

            return score_texts

        return make_arrow_udf(make_scorer, "double", CUE_SLICE_BYTES)(
            F.make_valid_utf8(text)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for each row.

    Null or empty texts get the model's minimum score, and long texts are not truncated. Rows are scored
    independently, so null ids and duplicate rows are preserved. Other columns are ignored, and empty input
    gives empty output.
    """
    return docs.select("doc_id", model.score(text_or_empty()).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score below `threshold`, preserving all columns."""
    return docs.filter(model.score(text_or_empty()) < threshold)


def fit_to_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model using `labels` (doc_id, toxic) for a random sample of `docs`.

    A label of 1 marks a positive example. Other labels are only used to estimate the prior, and nulls are ignored.
    """
    n_toxic, n_labelled = labels.agg(
        F.expr("count_if(toxic = 1)"), F.count("toxic")
    ).first()
    return fit_toxicity(
        docs,
        labels.filter("toxic = 1"),
        min((n_toxic + 1) / (n_labelled + 2), 0.5),
        config,
    )


def fit_toxicity(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model, treating documents whose `doc_id` is in `positive_ids` as toxic and all `docs` as unlabelled.

    `prior` is the fraction of toxic texts in `docs`. If no cue is selected, every text is scored as `prior`.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    with temporary_folder(docs.sparkSession) as folder:
        sample = _sample_training_data(docs, positive_ids, config, folder)
        cues = _select_predictive_cues(sample, prior, config)
        if not cues:
            return ToxicityModel({}, float(np.log(prior / (1 - prior))))

        def extract_features(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "text", CUE_SLICE_BYTES):
                rates = compute_cue_rates(batch["text"], pa.array(cues))
                offsets = np.searchsorted(
                    rates.passage, np.arange(len(batch) + 1)
                ).astype(np.int32)
                cue, rate = (
                    pa.ListArray.from_arrays(offsets, values)
                    for values in (rates.cue, rates.rate)
                )
                yield batch.drop_columns("text").append_column(
                    "cue", cue
                ).append_column("rate", rate)

        schema = "text_hash long, positive boolean, unlabelled boolean, cue array<long>, rate array<double>"
        examples = (
            sample.mapInArrow(extract_features, schema).toArrow().sort_by("text_hash")
        )
    weights, bias = minimise_risk(examples, len(cues), prior, config)
    return ToxicityModel(
        {cue: weight for cue, weight in zip(cues, weights.tolist()) if weight}, bias
    )


def compute_risk_gradients(
    logits: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk with respect to each logit, using the logistic loss.

    If the estimated risk on negatives is below zero, return the gradient of its negation to correct the overfitting.
    """
    positive_weights = prior * positive / positive.sum()
    negative_weights = unlabelled / unlabelled.sum() - positive_weights
    probability = _sigmoid(logits)
    if (negative_weights * np.logaddexp(0, logits)).sum() < 0:
        return -negative_weights * probability
    return positive_weights * (probability - 1) + negative_weights * probability


def minimise_risk(
    examples: pa.Table, n_cues: int, prior: float, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with full-batch projected Adam."""
    cue_lists, rate_lists = (
        examples[name].combine_chunks() for name in ("cue", "rate")
    )
    example_idx = cue_lists.value_parent_indices().to_numpy()
    cue_idx = cue_lists.flatten().to_numpy()
    rate = rate_lists.flatten().to_numpy()
    positive = examples["positive"].to_numpy()
    unlabelled = examples["unlabelled"].to_numpy()
    ridge = config.ridge * prior / positive.sum()

    parameters = np.append(np.zeros(n_cues), np.log(prior / (1 - prior)))
    weights = parameters[:-1]
    moment1 = np.zeros(n_cues + 1)
    moment2 = np.zeros(n_cues + 1)
    for step in range(1, config.steps + 1):
        logits = (
            np.bincount(example_idx, rate * weights[cue_idx], len(examples))
            + parameters[-1]
        )
        dlogits = compute_risk_gradients(logits, positive, unlabelled, prior)
        gradient = np.append(
            np.bincount(cue_idx, rate * dlogits[example_idx], n_cues) + ridge * weights,
            dlogits.sum(),
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= config.learning_rate * (1 - step / config.steps) * direction
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _sample_training_data(
    docs: DataFrame, positive_ids: DataFrame, config: TrainingConfig, folder: str
) -> DataFrame:
    """Sample distinct texts by hash and flag each as `positive`, `unlabelled` or both."""
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sampled_ids = (
        positive_ids.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_positives)
    )

    def get_min_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_shingle_set(text.encode(), 5)[:1].tobytes()
                for text in batch.to_pylist()
            ],
            pa.binary(),
        )

    # Near-duplicates of a toxic text would make all its words look like cues. Most share the same minimum shingle.
    dedup_key = make_arrow_udf(lambda: get_min_shingles, "binary")(F.col("text")).alias(
        "family"
    )
    toxic = texts.join(F.broadcast(sampled_ids), "doc_id", "left_semi").select(
        "text_hash", dedup_key
    )
    positives = (
        top_k_per_group(toxic, ["family"], ["text_hash"])
        .orderBy("text_hash")
        .limit(config.max_positives)
    )
    unlabelled = (
        texts.select("text_hash")
        .distinct()
        .orderBy("text_hash")
        .limit(config.max_unlabelled)
    )
    combined = positives.selectExpr("text_hash", "true AS toxic").union(
        unlabelled.selectExpr("text_hash", "false")
    )
    flags = combined.groupBy("text_hash").agg(
        F.expr("any(toxic) AS positive"), F.expr("any(NOT toxic) AS unlabelled")
    )
    sample = texts.join(
        F.broadcast(materialize(flags, f"{folder}/roles")), "text_hash"
    ).dropDuplicates(["text_hash"])
    return materialize(
        sample.select("text_hash", "positive", "unlabelled", "text"), f"{folder}/sample"
    )


def _select_predictive_cues(
    sample: DataFrame, prior: float, config: TrainingConfig
) -> list[str]:
    """Return the cues that are significantly overrepresented in positive texts, strongest first."""
    sizes = sample.agg(F.count_if("positive"), F.count_if("unlabelled"), F.count("*"))
    n_positive, n_unlabelled, n_texts = sizes.first()
    if not n_positive:
        return []

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            rates = compute_cue_rates(batch["text"])
            masks = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in ("positive", "unlabelled")
            }
            cue_indices = {
                name: rates.cue[mask[rates.passage]] for name, mask in masks.items()
            } | {"texts": rates.cue}
            doc_freqs = {
                name: np.bincount(cue_idx, minlength=len(rates.cues))
                for name, cue_idx in cue_indices.items()
            }
            yield pa.record_batch({"cue": rates.cues, **doc_freqs})

    counts = sample.mapInArrow(
        count_doc_frequencies, "cue string, positive long, unlabelled long, texts long"
    )
    totals = counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in ("positive", "unlabelled", "texts"))
    )
    # Even a cue exclusive to toxic texts has a lift of only 1 / prior, so anything higher is sampling noise.
    observed = F.col("positive")
    expected = F.greatest(F.col("texts") * (n_positive / n_texts), observed * prior)
    evidence = observed * F.log(F.try_divide(observed, expected)) - (
        observed - expected
    )
    is_precise = (
        prior * observed / n_positive
        >= config.min_precision * F.col("unlabelled") / n_unlabelled
    )
    ranked = totals.filter(is_precise & (evidence >= config.min_evidence)).orderBy(
        evidence.desc(), "cue"
    )
    return [row.cue for row in ranked.limit(config.max_cues).collect()]
