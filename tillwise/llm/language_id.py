"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, its character n-grams and its lexicon entry. Learned transition
weights resolve ambiguous words from their neighbours, while still allowing code-switching in
mid-sentence.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillwise.llm import arrays
from tillwise.llm.chains import LinearChainPosterior
from tillwise.llm.sampling import sample_training_texts
from tillwise.llm.tasks import (
    SLICE_BYTES,
    apply_in_slices,
    select_doc_fields,
    sanitized_text,
)
from tillwise.llm.words import (
    HashedFeatures,
    TokenizedTexts,
    byte_to_char_offsets,
    tokenize_normalized,
)

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (3, 4)
_FEATURE_BITS = 17
_LEXICON_BINS = 8

_SEQUENCE_WORDS = 64
_SEQUENCES_PER_STEP = 32
_LEARNING_RATE = 0.2
_TRANSITION_RATE = 1.0

_LETTER_PATTERN = r"\p{L}"
_RESULT_SCHEMA = (
    "struct<lang_pred: string, score: double,"
    " spans: array<struct<start: long, end: long, lang: string>>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Maps each known word to its dominant language and a binned measure of that dominance."""

    words: pd.Index
    entries: np.ndarray

    @classmethod
    def learn(
        cls, hashes: np.ndarray, labels: np.ndarray, num_languages: int
    ) -> "Lexicon":
        word_ids, first_indices = arrays.factorize(hashes)
        counts = np.zeros((num_languages, len(first_indices)), np.float32)
        np.add.at(counts, (labels, word_ids), 1)
        # Exclude words seen only once, so that training also covers out-of-vocabulary words.
        in_vocab = counts.sum(axis=0) > 1
        rates = counts[:, in_vocab] / counts.sum(axis=1, keepdims=True)
        bins = np.round((_LEXICON_BINS - 1) * rates.max(axis=0) / rates.sum(axis=0))
        entries = 1 + rates.argmax(axis=0) * _LEXICON_BINS + bins.astype(np.int64)
        return cls(pd.Index(hashes[first_indices][in_vocab]), np.append(entries, 0))

    def features(self, words: TokenizedTexts) -> tuple[HashedFeatures, np.ndarray]:
        """Return the features of the distinct words, and each word's index into them."""
        word_ids, first_indices = arrays.factorize(words.hashes)
        spellings = words.spell(first_indices)
        entries = self.entries[self.words.get_indexer(words.hashes[first_indices])]
        feature_groups = [
            *spellings.affixes(_AFFIX_SIZES),
            *spellings.ngrams(_NGRAM_SIZES),
            (arrays.mix64(entries), np.arange(len(first_indices) + 1)),
        ]
        return HashedFeatures(feature_groups, _FEATURE_BITS), word_ids


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF. It has no languages or weights if there was no usable training data."""

    languages: list[str]
    lexicon: Lexicon | None = None
    weights: np.ndarray | None = None
    transitions: np.ndarray | None = None

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability of each language for each word."""
        if not self.languages:
            return np.zeros((1, len(words.hashes)))
        features, word_ids = self.lexicon.features(words)
        scores = features.sums(self.weights).take(word_ids, axis=1)
        return LinearChainPosterior(scores, self.transitions, words.bounds).marginals()

    def tag(self, texts: pa.Array) -> pa.Array:
        """Return each text's dominant language, that language's share, and monolingual spans."""
        is_taggable = pc.and_(
            pc.match_substring_regex(texts, _LETTER_PATTERN), bool(self.languages)
        )
        words = tokenize_normalized(arrays.null_where_not(is_taggable, texts))
        marginals = self.marginals(words)
        shares = arrays.list_sums(
            marginals, words.bounds, np.float64
        ) / words.counts.clip(1)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        text_labels = np.where(
            words.counts > 0, shares.argmax(axis=0), len(self.languages)
        )

        word_labels = marginals.argmax(axis=0)
        run_bounds = np.flatnonzero(
            np.append(arrays.run_start_mask(word_labels, words.bounds), True)
        )
        first_words = run_bounds[:-1]
        last_words = run_bounds[1:] - 1
        bounds = np.searchsorted(first_words, words.bounds)
        byte_offsets = (
            words.offsets[arrays.parent_indices(bounds)],
            words.starts[first_words],
            words.ends[last_words],
        )
        text_start, start, end = byte_to_char_offsets(
            words.data, np.array(byte_offsets)
        )
        spans = arrays.to_struct_array(
            start=start - text_start,
            end=end - text_start,
            lang=lang_codes.take(word_labels[first_words]),
        )
        return arrays.to_struct_array(
            lang_pred=lang_codes.take(text_labels),
            score=shares.max(axis=0).clip(0, 1),
            spans=arrays.to_list_array(spans, bounds),
        )


def fit_language_tagger(
    docs: DataFrame,
    max_texts: int = 4000,
    max_bytes: int = 4 << 20,
    switch_rate: float = 0.04,
    steps: int = 200,
    seed: int = 42,
) -> LanguageTagger:
    """Fit a tagger on a sample of ``text`` and ``lang`` bounded by ``max_texts`` and ``max_bytes``.

    Labels are per document, so code-switched training sequences are synthesized: before each
    word, with probability ``switch_rate``, a sequence jumps to a random position in a random
    language. Adagrad maximizes the conditional likelihood of the word labels. Rows with a null
    ``lang`` or no words are ignored.
    """
    sample = sample_training_texts(docs, "lang", None, max_texts, max_bytes)
    words = tokenize_normalized(sample.texts)
    present_classes, labels = np.unique(
        np.repeat(sample.labels, words.counts), return_inverse=True
    )
    languages = [str(sample.classes[index]) for index in present_classes]
    if not languages:
        return LanguageTagger([])
    num_languages = len(languages)
    lexicon = Lexicon.learn(words.hashes, labels, num_languages)
    features, word_ids = lexicon.features(words)

    weights = _Adagrad((num_languages, 1 << _FEATURE_BITS), _LEARNING_RATE)
    transitions = _Adagrad((num_languages, num_languages), _TRANSITION_RATE)
    bounds = _SEQUENCE_WORDS * np.arange(_SEQUENCES_PER_STEP + 1)
    non_initial = np.flatnonzero(np.arange(bounds[-1]) % _SEQUENCE_WORDS)
    sampler = _CodeSwitchSampler(labels, switch_rate, seed)
    for _ in range(steps):
        positions = sampler.draw(bounds)
        targets = np.eye(num_languages)[:, labels[positions]]
        feature_ids, word_indices = features.of(word_ids[positions])
        scores = np.array(
            [np.bincount(word_indices, row[feature_ids]) for row in weights.values]
        )
        posterior = LinearChainPosterior(scores, transitions.values, bounds)
        feature_codes, unique_features = pd.factorize(feature_ids)
        errors = targets - posterior.marginals()
        weights.climb(
            np.array([np.bincount(feature_codes, row[word_indices]) for row in errors]),
            unique_features,
        )
        transitions.climb(
            targets[:, non_initial - 1] @ targets[:, non_initial].T
            - posterior.expected_transitions()
        )
    return LanguageTagger(languages, lexicon, weights.values, transitions.values)


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return ``doc_id, lang_pred, score, spans`` from each row's full text, without a shuffle.

    ``lang_pred`` is the language with the largest expected share of the words, with ties broken
    alphabetically, and ``score`` is that share. ``spans`` are the runs of words in one language,
    as end-exclusive code point offsets. A text that is null or has no letters is ``und``, with
    score 0 and no spans; so is every text if the tagger has no languages.
    """
    return select_doc_fields(docs, _predict_language_tags(docs, tagger))


def filter_identified_languages(
    docs: DataFrame, tagger: LanguageTagger, min_share: float = 0.5
) -> DataFrame:
    """Keep the rows in which one language accounts for at least ``min_share`` of the words.

    Texts with no letters are always dropped. If the tagger has no languages, all others are kept.
    """
    docs_with_letters = docs.where(sanitized_text().rlike(_LETTER_PATTERN))
    return (
        docs_with_letters.where(_predict_language_tags(docs, tagger).score >= min_share)
        if tagger.languages
        else docs_with_letters
    )


def _predict_language_tags(docs: DataFrame, tagger: LanguageTagger) -> Column:
    slice_bytes = 4 * SLICE_BYTES // max(len(tagger.languages), 4)
    return apply_in_slices(
        docs.sparkSession, tagger.tag, _RESULT_SCHEMA, slice_bytes=slice_bytes
    )


class _CodeSwitchSampler:
    """Samples code-switched sequences from words whose languages are given by ``labels``."""

    def __init__(self, labels: np.ndarray, switch_rate: float, seed: int):
        self._by_language = np.argsort(labels, kind="stable")
        self._sizes = np.bincount(labels)
        self._switch_rate = switch_rate
        self._random = np.random.default_rng(seed)

    def draw(self, bounds: np.ndarray) -> np.ndarray:
        """Sample word positions for the sequences delimited by ``bounds``."""
        is_switch = self._random.random(bounds[-1] + 1) < self._switch_rate
        is_switch[bounds] = True
        run_lengths = np.diff(np.flatnonzero(is_switch))
        run_labels = self._random.integers(len(self._sizes), size=len(run_lengths))
        offsets = arrays.ranges(
            self._random.integers(self._sizes[run_labels]), run_lengths
        )
        word_labels = np.repeat(run_labels, run_lengths)
        language_starts = arrays.lengths_to_bounds(self._sizes)[word_labels]
        return self._by_language[language_starts + offsets % self._sizes[word_labels]]


class _Adagrad:
    """A weight matrix whose per-weight learning rates decay with accumulated squared gradients."""

    def __init__(self, shape: tuple[int, int], learning_rate: float):
        self.values = np.zeros(shape, np.float32)
        self._squares = np.ones(shape, np.float32)
        self._rate = learning_rate

    def climb(
        self, gradient: np.ndarray, columns: np.ndarray | slice = slice(None)
    ) -> None:
        self._squares[:, columns] += gradient**2
        self.values[:, columns] += (
            self._rate * gradient / np.sqrt(self._squares[:, columns])
        )
