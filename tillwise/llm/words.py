"""Vectorized extraction of words, shingles and character n-grams as 64-bit hashes."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    hash_ranges,
    list_sums,
    mix64,
    parent_indices,
    ranges,
    run_start_mask,
    unpack,
)

# Character classes. Digits and combining marks count as letters.
GAP, LETTER, SIGN = range(3)


def _classify_code_point(code_point: int) -> int:
    if chr(code_point).isspace():
        return GAP
    return LETTER if unicodedata.category(chr(code_point))[0] in "LMN" else SIGN


_ASCII_BYTE_CLASSES = bytes(_classify_code_point(byte) for byte in range(128)).ljust(
    256, b"\0"
)
_WHITESPACE_BYTE_CLASSES = bytes(
    GAP if bytes([byte]).isspace() else LETTER for byte in range(256)
)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def classify_by_whitespace(data: np.ndarray) -> np.ndarray:
    """Classify bytes so that words are delimited only by ASCII whitespace."""
    return translate(data, _WHITESPACE_BYTE_CLASSES)


def classify_letters_and_symbols(data: np.ndarray) -> np.ndarray:
    """Classify bytes so that a word is a run of letters or a run of punctuation and symbols."""
    byte_classes = translate(data, _ASCII_BYTE_CLASSES)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points, inverse = np.unique(
        _decode_code_points(data[non_ascii]), return_inverse=True
    )
    char_indices = np.cumsum(data[non_ascii] >= 0xC0) - 1
    byte_classes[non_ascii] = np.array(
        [_classify_code_point(code_point) for code_point in code_points], np.uint8
    )[inverse][char_indices]
    return byte_classes


def classify_letters_only(data: np.ndarray) -> np.ndarray:
    """Classify bytes so that a word is a run of letters and everything else is a delimiter."""
    return (classify_letters_and_symbols(data) == LETTER).view(np.uint8)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. ``offsets`` delimit each text's bytes, ``bounds`` its words."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``width``-word shingles, in order.

        A shorter text yields one shingle, or none if it has no words.
        """
        text_starts = self.bounds + (width - 1) * np.arange(len(self.bounds))
        padded_hashes = np.zeros(text_starts[-1] + width, np.uint64)
        padded_hashes[ranges(text_starts[:-1], self.counts)] = self.hashes
        rolling_hashes = padded_hashes[: text_starts[-1]].copy()
        for offset in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded_hashes[offset : offset + text_starts[-1]]
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return mix64(
            rolling_hashes[ranges(text_starts[:-1], counts)]
        ), lengths_to_bounds(counts)

    def spell(self, word_indices: np.ndarray) -> "Spellings":
        """Return the code points of the words at ``word_indices``."""
        lengths = self.ends[word_indices] - self.starts[word_indices] + 2
        bounds = lengths_to_bounds(lengths)
        padded_bytes = self.data.take(
            ranges(self.starts[word_indices] - 1, lengths), mode="clip"
        )
        padded_bytes[bounds[:-1]], padded_bytes[bounds[1:] - 1] = ord(" "), ord("\n")
        code_points = _decode_code_points(padded_bytes)
        return Spellings(
            code_points,
            np.append(np.flatnonzero(code_points == ord(" ")), len(code_points)),
        )


@dataclass(frozen=True)
class Spellings:
    """Words as lists of code points, each wrapped in start-of-word and end-of-word markers."""

    points: np.ndarray
    bounds: np.ndarray

    def ngrams(self, sizes: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size, yield the character n-gram hashes of every word."""
        for size, hashes in self._rolled(sizes):
            counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
            yield hashes[ranges(self.bounds[:-1], counts)], lengths_to_bounds(counts)

    def affixes(self, sizes: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size, yield the prefix and suffix hashes of every word that is long enough."""
        for size, hashes in self._rolled([size + 1 for size in sizes]):
            is_long_enough = np.diff(self.bounds) > size
            affix_starts = np.stack((self.bounds[:-1], self.bounds[1:] - size), axis=1)[
                is_long_enough
            ]
            yield hashes[affix_starts.ravel()], lengths_to_bounds(2 * is_long_enough)

    def _rolled(self, sizes: Sequence[int]) -> Iterator[tuple[int, np.ndarray]]:
        hashes = np.ones(len(self.points) + 1, np.uint64)
        for size in range(1, max(sizes) + 1):
            hashes = (hashes[:-1] + self.points[size - 1 :]) * GOLDEN_GAMMA
            if size in sizes:
                yield size, hashes


class HashedFeatures:
    """Groups of per-word features, hashed to indices in a table of size ``2**num_bits``."""

    def __init__(self, groups: Sequence[tuple[np.ndarray, np.ndarray]], num_bits: int):
        self._groups = [
            ((hashes >> (64 - num_bits)).view(np.int64), bounds)
            for hashes, bounds in groups
        ]

    def counts(self) -> np.ndarray:
        """Return the number of features for each word."""
        return sum(np.diff(bounds) for _, bounds in self._groups)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum each word's feature weights, for every row of ``weights``."""
        return np.array(
            [
                sum(
                    list_sums(row.take(indices), bounds)
                    for indices, bounds in self._groups
                )
                for row in weights
            ]
        )

    def of(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given words' features and, for each, its word's index in ``word_indices``."""
        features, word_positions = [], []
        for indices, bounds in self._groups:
            counts = bounds[word_indices + 1] - bounds[word_indices]
            features.append(indices[ranges(bounds[word_indices], counts)])
            word_positions.append(parent_indices(lengths_to_bounds(counts)))
        return np.concatenate(features), np.concatenate(word_positions)


def find_token_spans(
    byte_classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of one non-``GAP`` class, split at ``offsets``."""
    is_boundary = np.append(run_start_mask(byte_classes, offsets), True)
    in_token = byte_classes != GAP
    return (
        np.flatnonzero(is_boundary[:-1] & in_token),
        np.flatnonzero(is_boundary[1:] & in_token) + 1,
    )


def tokenize_words(
    texts: pa.Array, classify_bytes: Callable[[np.ndarray], np.ndarray]
) -> TokenizedTexts:
    """Split texts into words using one of this module's byte classifiers."""
    data, offsets = unpack(texts, np.uint8)
    starts, ends = find_token_spans(classify_bytes(data), offsets)
    bounds = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        data, offsets, starts, ends, bounds, hash_ranges(data, starts, ends)
    )


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, dropping punctuation."""
    return tokenize_words(pc.utf8_lower(texts), classify_letters_only)


def byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )


def _decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
