"""Toxicity scoring by the log-likelihood ratio of a toxic and a non-toxic language model."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.llm.arrays import to_struct_array, lengths_to_bounds
from tillwise.llm.kneser_ney import KneserNeyPair, Ngrams, ngram_keys
from tillwise.llm.sampling import sample_training_texts
from tillwise.llm.tasks import apply_in_slices, select_doc_fields, iter_slices
from tillwise.llm.words import tokenize_normalized

_NUM_FOLDS = 4
_RESULT_SCHEMA = "struct<score: double, toxic_log_likelihood: double, ordinary_log_likelihood: double>"


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing mapping from the log-likelihood ratio (the margin) to a probability."""

    scale: float
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, margins: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
    ) -> "Calibration":
        """Fit a logistic regression on asinh-scaled margins, as short texts produce outliers."""
        if len(set(targets)) < 2:
            return cls(1, 0, np.inf if targets.any() else -np.inf)
        scale = max(np.median(np.abs(margins)), 1e-6)
        features = np.stack((np.arcsinh(margins / scale), np.ones(len(margins))))
        sample_weights = sample_weights / sample_weights.mean()
        l2_penalty = np.diag([0.1, 0.01])
        # Use a global upper bound on the Hessian so that no step can overshoot.
        hessian_bound = features * sample_weights @ features.T / 4 + l2_penalty
        coefs = np.zeros(2)
        for _ in range(1000):
            gradient = (
                features @ (sample_weights * (targets - _sigmoid(coefs @ features)))
                - l2_penalty @ coefs
            )
            coefs += np.linalg.solve(hessian_bound, gradient)
        if coefs[0] <= 0:
            return cls(
                1,
                0,
                np.log((sample_weights @ targets) / (sample_weights @ (1 - targets))),
            )
        return cls(scale, *coefs)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * np.arcsinh(margins / self.scale) + self.intercept)


@dataclass(frozen=True)
class ToxicityModel:
    """The context and n-gram indexes for each order, both language models, and the calibration."""

    keys: list[tuple[pd.Index, pd.Index]]
    models: KneserNeyPair
    calibration: Calibration

    def score(self, texts: pa.Array) -> pa.Array:
        words = tokenize_normalized(texts)
        text_keys = ngram_keys(words.hashes, words.bounds, len(self.keys))
        indices = [
            (context_index.get_indexer(contexts), ngram_index.get_indexer(ngrams))
            for (context_index, ngram_index), (contexts, ngrams) in zip(
                self.keys, text_keys
            )
        ]
        ordinary_log_likelihood, toxic_log_likelihood = (
            self.models.mean_log_likelihoods(indices, words.bounds)
        )
        return to_struct_array(
            score=self.calibration(toxic_log_likelihood - ordinary_log_likelihood),
            toxic_log_likelihood=toxic_log_likelihood,
            ordinary_log_likelihood=ordinary_log_likelihood,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_texts: int = 8000,
    max_bytes: int = 10 << 20,
    order: int = 2,
    discount: float = 0.75,
    evidence: Sequence[float] = (7.0, 15.0),
) -> ToxicityModel:
    """Fit a toxicity model to the 0/1 column ``label`` of ``labels``.

    ``max_texts`` and ``max_bytes`` limit the training sample and therefore the model size, which
    is at most one entry per word and order. Cross-validation selects the ``evidence`` threshold
    an n-gram needs to use class-specific rather than pooled counts: lower when labels are scarce,
    and higher when near duplicates create spurious patterns. It also calibrates the scores to the
    true prevalence of toxic texts. Null labels are ignored. Every score is 0 if there are no
    toxic training texts, and 1 if there are only toxic ones.
    """
    labels_df = labels.select("doc_id", (col(label).cast("int") == 1).alias("toxic"))
    sample = sample_training_texts(docs, "toxic", labels_df, max_texts, max_bytes)
    targets = np.array(sample.classes, np.int64)[sample.labels]
    tokenized_slices = (
        tokenize_normalized(sample.texts[rows]) for rows in iter_slices(sample.texts)
    )
    hashes, counts = map(
        np.concatenate,
        zip(*((words.hashes, words.counts) for words in tokenized_slices)),
    )
    ngrams = Ngrams(hashes, lengths_to_bounds(counts), order)

    sample_weights = sample.class_weights[sample.labels]

    def cross_validate(min_evidence: float) -> tuple[float, float, Calibration]:
        margins = _held_out_margins(ngrams, targets, discount, min_evidence)
        calibration = Calibration.fit(margins, targets, sample_weights)
        return (
            sample_weights @ (calibration(margins) - targets) ** 2,
            min_evidence,
            calibration,
        )

    _, best_evidence, calibration = min(map(cross_validate, set(evidence)))
    return ToxicityModel(
        ngrams.keys, ngrams.fit(targets, discount, best_evidence), calibration
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row's full text without a shuffle, returning ``doc_id, score, predicted``.

    ``score`` is the probability that the text is toxic, and ``predicted`` is 1 if it is at least
    ``threshold``. These are followed by ``toxic_log_likelihood`` and ``ordinary_log_likelihood``,
    in nats per word. Both are 0 for a text that is null or has no words, favoring neither class.
    """
    scored_df = select_doc_fields(
        docs, apply_in_slices(docs.sparkSession, model.score, _RESULT_SCHEMA)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(*scored_df.columns[:2], predicted, *scored_df.columns[2:])


def _held_out_margins(
    ngrams: Ngrams, targets: np.ndarray, discount: float, evidence: float
) -> np.ndarray:
    """Return each text's out-of-fold margin: its toxic minus its non-toxic log-likelihood."""
    folds = np.argsort(np.argsort(targets, kind="stable")) % _NUM_FOLDS
    margins = np.zeros(len(targets))
    for fold in range(_NUM_FOLDS):
        models = ngrams.fit(np.where(folds == fold, -1, targets), discount, evidence)
        log_likelihoods = models.mean_log_likelihoods(ngrams.places, ngrams.bounds)
        np.copyto(margins, log_likelihoods[1] - log_likelihoods[0], where=folds == fold)
    return margins


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
