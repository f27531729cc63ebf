"""A text classifier on averaged subword embeddings, for telling good documents from junk.

After Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). The features are
words, their character n-grams and pairs of adjacent words. Words keep their case and punctuation,
since shouting and stray symbols are what marks much junk.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    first_occurrence_mask,
    list_sums,
    mix64,
    factorize,
)
from tillwise.llm.sampling import sample_training_texts
from tillwise.llm.tasks import apply_in_slices, iter_slices
from tillwise.llm.words import HashedFeatures, classify_by_whitespace, tokenize_words

_NGRAM_SIZES = (2, 3, 4)
_FEATURE_BITS = 18

# Every text pulls at the output layer, which at the embeddings' pace would only follow the last.
_OUTPUT_LR_SCALE = 0.05

# Every text has this feature once, so its share of the average tells how short the text is.
_END_OF_TEXT = 0
# All word pairs that a text has had before are this one feature, so that repetition is learned
# as such and not word by word.
_REPEATED_PAIR = 1


@dataclass(frozen=True)
class SubwordClassifier:
    """An embedding for each hashed feature, and a softmax layer over ``classes``."""

    classes: list
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scorer(self, label) -> "_Scorer":
        """What tasks need to compute one class's probability.

        The output layer is linear, so it can be applied before averaging: a feature then costs
        one number for each class, whatever the size of the embeddings.
        """
        wanted = np.array([name == label for name in self.classes], float)
        return _Scorer(self.output @ self.embeddings.T, self.bias, wanted)


@dataclass(frozen=True)
class _Scorer:
    logits: np.ndarray
    bias: np.ndarray
    wanted: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        features, numbers, pairs, bounds = _extract_features(texts)
        by_word = features.sums(self.logits).take(numbers, axis=1) + self.logits.take(
            pairs, axis=1
        )
        totals = list_sums(by_word, bounds, np.float64) + self.logits[:, [_END_OF_TEXT]]
        means = totals / (list_sums(features.counts()[numbers] + 1, bounds) + 1)
        return pa.array(self.wanted @ _softmax(means + self.bias[:, None]))


def fit_subword_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_texts: int = 4000,
    max_bytes: int = 8 << 20,
    dimensions: int = 16,
    steps: int = 12000,
    learning_rate: float = 0.5,
    seed: int = 42,
) -> SubwordClassifier:
    """Learn the column ``label`` of ``labels``, on at most ``max_texts`` texts of ``max_bytes``.

    Stochastic gradient descent takes one text at each of ``steps``, at a rate that falls to zero.
    The sample favours rare classes, so the bias is finally shifted back to their true frequency.
    Null labels, and labels of unknown documents, are ignored.
    """
    sample = sample_training_texts(docs, label, labels, max_texts, max_bytes)
    random = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _FEATURE_BITS, dimensions), np.float32)
    output = random.normal(0, dimensions**-0.5, (len(sample.classes), dimensions))
    output = output.astype(np.float32)
    bias = np.zeros(len(sample.classes), np.float32)
    if not sample.classes:
        return SubwordClassifier([], embeddings, output, bias)

    bags = list(feature_bags(sample.texts))
    for step, drawn in enumerate(random.permutation(steps) % len(bags)):
        features, shares = bags[drawn]
        vectors = embeddings.take(features, axis=0)
        mean = shares @ vectors
        error = _softmax(output @ mean + bias)
        error[sample.labels[drawn]] -= 1
        error *= learning_rate * (1 - step / steps)
        # Scaled like this, the mean of a long text moves as far as that of a short one.
        vectors -= np.outer(shares / (shares @ shares), error @ output)
        embeddings[features] = vectors
        output -= _OUTPUT_LR_SCALE * np.outer(error, mean)
        bias -= _OUTPUT_LR_SCALE * error
    return SubwordClassifier(
        sample.classes, embeddings, output, bias + np.log(sample.class_weights)
    )


def score_quality(
    docs: DataFrame, classifier: SubwordClassifier, good=1, threshold: float = 0.5
) -> DataFrame:
    """``doc_id, score, predicted`` for every row, from its whole text, without a shuffle.

    ``score`` is the probability of the class ``good``, and ``predicted`` is 1 from ``threshold``
    up. A null text is scored as an empty one. If the classifier never saw that class, every
    score is 0; if it saw no labels at all, 0.5.
    """
    if classifier.classes:
        score = apply_in_slices(docs.sparkSession, classifier.scorer(good), "double")
    else:
        score = lit(0.5)
    scored = docs.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct features, and their shares of its average."""
    for rows in iter_slices(texts):
        features, numbers, pairs, bounds = _extract_features(texts[rows])
        for words in map(slice, bounds, bounds[1:]):
            found = np.concatenate(
                (features.of(numbers[words])[0], pairs[words], [_END_OF_TEXT])
            )
            distinct, counts = np.unique(found.astype(np.int32), return_counts=True)
            yield distinct, (counts / len(found)).astype(np.float32)


def _extract_features(
    texts: pa.Array,
) -> tuple[HashedFeatures, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words' features; which of them each word is; the pair that it ends; bounds."""
    words = tokenize_words(texts, classify_by_whitespace)
    numbers, firsts = factorize(words.hashes)
    whole_words = (mix64(words.hashes[firsts]), np.arange(len(firsts) + 1))
    groups = [whole_words, *words.spell(firsts).ngrams(_NGRAM_SIZES)]
    before = np.append(np.uint64(0), words.hashes)
    before[words.bounds] = 0
    pairs = mix64(before[:-1] * GOLDEN_GAMMA + words.hashes)
    places = (pairs >> (64 - _FEATURE_BITS)).view(np.int64)
    places[~first_occurrence_mask(pairs, words.bounds)] = _REPEATED_PAIR
    return HashedFeatures(groups, _FEATURE_BITS), numbers, places, words.bounds


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=0))
    return odds / odds.sum(axis=0)
