"""Interpolated Kneser-Ney models for two text classes with shared backoff counts.

Independently trained models differ on every rare n-gram by chance, and over a whole document that
noise outweighs the few discriminative n-grams. Here an n-gram's per-class count is weighted by how
strongly its document frequencies indicate a real class difference. The remaining weight goes to
the pooled count of both classes, scaled by the class-to-pooled ratio of its lower-order suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    first_occurrence_mask,
    list_sums,
    mix64,
    factorize,
)

_NUM_CLASSES = 2
_START_OF_TEXT = 1


@dataclass(frozen=True)
class KneserNeyPair:
    """For each order and class, P(word | context) = direct[n-gram] + backoff[context] * lower P.

    The last column of every table is reserved for unseen n-grams and contexts.
    """

    direct: list[np.ndarray]
    backoff: list[np.ndarray]
    vocabulary: int

    def probabilities(
        self, ids_by_order: list[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Return each word's per-class probability, given its context and n-gram ids per order."""
        probs = np.float32(1 / self.vocabulary)
        for direct, backoff, (context_ids, ngram_ids) in zip(
            self.direct, self.backoff, ids_by_order
        ):
            probs = (
                direct.take(ngram_ids, axis=1)
                + backoff.take(context_ids, axis=1) * probs
            )
        return probs

    def mean_log_likelihoods(
        self, ids_by_order: list, bounds: np.ndarray
    ) -> np.ndarray:
        """Return each text's mean log-likelihood per word in each class, or 0 with no words."""
        totals = list_sums(np.log(self.probabilities(ids_by_order)), bounds, np.float64)
        return totals / np.diff(bounds).clip(1)


class Ngrams:
    """The n-grams of a training corpus, indexed once and reused by every model fitted on it."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, order: int):
        self.bounds = bounds
        self.keys, self.places = [], []
        self._firsts, self._new_to_text = [], []
        for contexts, ngrams in ngram_keys(hashes, bounds, order):
            context_ids, context_first_indices = factorize(contexts)
            ngram_ids, first_indices = factorize(ngrams)
            self.keys.append(
                (
                    pd.Index(contexts[context_first_indices]),
                    pd.Index(ngrams[first_indices]),
                )
            )
            self.places.append(
                (context_ids.astype(np.int32), ngram_ids.astype(np.int32))
            )
            self._firsts.append(first_indices)
            self._new_to_text.append(first_occurrence_mask(ngrams, bounds))

    def fit(
        self, labels: np.ndarray, discount: float, evidence_threshold: float
    ) -> KneserNeyPair:
        """Fit models on the texts with ``labels`` 0 and 1, ignoring all other texts.

        An n-gram's per-class count gets weight 0.5 when the log-likelihood ratio for a difference
        between the classes equals ``evidence_threshold``.
        """
        class_masks = [
            np.repeat(labels == label, np.diff(self.bounds))
            for label in range(_NUM_CLASSES)
        ]
        class_sizes = np.array([[mask.sum()] for mask in class_masks], np.float32).clip(
            1
        )
        direct, backoff = [], []
        for level, (context_ids, _) in enumerate(self.places):
            class_counts, pooled_counts = self._counts(level, class_masks)
            if level == 0:
                vocab_size = np.count_nonzero(pooled_counts) + 1
                class_ratios = np.ones_like(class_counts)
            else:
                class_ratios = class_ratios.take(self._suffixes(level), axis=1)
            doc_freqs = self._tally(
                level, [mask & self._new_to_text[level] for mask in class_masks]
            )
            confidence = _class_difference_confidence(
                doc_freqs, class_sizes * class_ratios, evidence_threshold
            )
            class_counts *= pooled_counts.sum() / class_counts.sum(
                axis=1, keepdims=True
            ).clip(1)
            counts = (
                confidence * class_counts
                + (1 - confidence) * pooled_counts * class_ratios
            )
            class_ratios = counts / pooled_counts.clip(1)
            tables = _interpolate(counts, context_ids[self._firsts[level]], discount)
            direct.append(tables[0])
            backoff.append(tables[1])
        return KneserNeyPair(direct, backoff, vocab_size)

    def _counts(
        self, level: int, class_masks: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-class and pooled counts: raw at the top order, continuation counts below."""
        if level == len(self.places) - 1:
            class_counts = self._tally(level, class_masks)
            return class_counts, class_counts.sum(axis=0)
        seen = self._tally(level + 1, class_masks) > 0
        suffix_ids = self._suffixes(level + 1)
        num_ngrams = len(self._firsts[level])
        counts = [
            np.bincount(suffix_ids[mask], minlength=num_ngrams)
            for mask in (*seen, seen.any(axis=0))
        ]
        return np.array(counts[:-1], np.float32), counts[-1].astype(np.float32)

    def _tally(self, level: int, masks: list[np.ndarray]) -> np.ndarray:
        ngram_ids = self.places[level][1]
        num_ngrams = len(self._firsts[level])
        return np.array(
            [np.bincount(ngram_ids[mask], minlength=num_ngrams) for mask in masks], "f4"
        )

    def _suffixes(self, level: int) -> np.ndarray:
        return self.places[level - 1][1][self._firsts[level]]


def ngram_keys(
    hashes: np.ndarray, bounds: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes of each word's context and of the n-gram it ends, for each order from 1."""
    ngrams = hashes
    yield np.zeros_like(hashes), ngrams
    for _ in range(1, order):
        contexts = np.append(np.uint64(_START_OF_TEXT), ngrams)
        contexts[bounds] = _START_OF_TEXT
        ngrams = mix64(contexts[:-1] * GOLDEN_GAMMA + hashes)
        yield contexts[:-1], ngrams


def _class_difference_confidence(
    doc_freqs: np.ndarray, expected: np.ndarray, evidence_threshold: float
) -> np.ndarray:
    """Return the confidence (0 to 1) that class document frequencies differ from ``expected``."""
    eps = np.float32(1e-9)
    expected = (expected + eps) * (doc_freqs.sum(axis=0) / (expected + eps).sum(axis=0))
    log_ratio = (doc_freqs * np.log((doc_freqs + eps) / (expected + eps))).sum(axis=0)
    return (1 + np.tanh((log_ratio - evidence_threshold) / 2)) / 2


def _interpolate(
    counts: np.ndarray, context_ids: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's discounted probability and each context's backoff weight."""
    # The floor keeps every word's probability nonzero even if a context's counts shrink to zero.
    floor = 1e-6
    discounted = (counts - discount).clip(0)
    backoff_mass = (
        np.array([np.bincount(context_ids, row) for row in counts - discounted]) + floor
    )
    totals = np.array([np.bincount(context_ids, row) for row in counts]) + floor
    direct = discounted / totals.astype(np.float32).take(context_ids, axis=1)
    unseen_pad = ((0, 0), (0, 1))
    return np.pad(direct, unseen_pad), np.pad(
        backoff_mass / totals, unseen_pad, constant_values=1
    ).astype("f4")
