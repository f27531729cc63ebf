"""Batch tokenization with a word-level cache, so each distinct word is encoded only once."""

import json
import re
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwise.llm import arrays
from tillwise.llm.words import GAP, classify_letters_and_symbols, translate

_WORDS_PER_CALL = 256
_IDS_PER_SLOT = 4

# Splitting these off gives a word a single cache entry, regardless of its position in a sentence.
_PUNCTUATION = ".,!?"
_IS_STOP, _IS_LETTER = (
    bytes(chr(byte) in chars for byte in range(256))
    for chars in (_PUNCTUATION, string.ascii_letters)
)


class TextEncoder:
    """Encodes texts as packed token ids terminated by ``end_id``, using a ``tokenizers`` file.

    The file is read on construction and serialized with the encoder, so executors need no copy.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        with open(tokenizer_path, encoding="utf-8") as file:
            self._definition = file.read()
        self._end_id = end_id
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def __call__(self, texts: pa.Array) -> pa.Array:
        ids, bounds = _get_shared_tokenizer(self._definition).encode(texts)
        terminated_ids = np.insert(ids.astype(self.id_type), bounds[1:], self._end_id)
        return arrays.pack(terminated_ids, bounds + np.arange(len(bounds)))


class CachingTokenizer:
    """A tokenizer that caches the token ids of up to ``slots`` words, keyed by 64-bit hash.

    In plain byte-level BPE, a token never spans a word and the whitespace or punctuation after
    it, so a text can be encoded word by word, each with its leading whitespace. Other tokenizer
    types do not guarantee this, so they encode whole texts without caching.
    """

    def __init__(self, definition: str, slots: int = 1 << 21):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _splits_at_white_space(config)
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )
        self._slots = np.zeros(
            slots, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._ids = np.empty(
            _IDS_PER_SLOT * slots, np.min_scalar_type(max(byte_lengths))
        )
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text bounds, without adding special tokens."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
            )
            return ids, arrays.lengths_to_bounds(
                [len(encoding) for encoding in encodings]
            )

        data, offsets = arrays.unpack(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_separator = (data == ord(" ")) | (data == ord("\n"))
        is_boundary[1:-1] = is_separator[1:] & (
            classify_letters_and_symbols(data)[:-1] != GAP
        )
        is_boundary[1:-1] |= (
            translate(data, _IS_STOP)[1:] & translate(data, _IS_LETTER)[:-1]
        ).view(bool)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        hashes = arrays.hash_ranges(data, word_offsets[:-1], word_offsets[1:])

        self._make_room(len(data))
        slots = (hashes % len(self._slots)).view(np.int64)
        entries = self._slots.take(slots)
        cache_misses = np.flatnonzero(entries["hash"] != hashes)
        codes, first_indices = arrays.factorize(hashes[cache_misses])
        distinct_misses = cache_misses[first_indices]
        new_entries = self._learn(
            arrays.pack(data, word_offsets).take(distinct_misses),
            hashes[distinct_misses],
        )
        entries[cache_misses], self._slots[slots[distinct_misses]] = (
            new_entries[codes],
            new_entries,
        )

        ids = self._ids.take(arrays.ranges(entries["start"], entries["count"]))
        return (
            ids,
            arrays.lengths_to_bounds(entries["count"])[
                np.searchsorted(word_offsets, offsets)
            ],
        )

    def _make_room(self, num_ids: int) -> None:
        """Clear the cache if ``num_ids`` more token ids would not fit."""
        if self._used + num_ids > len(self._ids):
            self._slots["hash"], self._used = 0, 0
            self._ids = np.empty(
                max(num_ids, _IDS_PER_SLOT * len(self._slots)), self._ids.dtype
            )

    def _learn(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Encode uncached words in batches, recovering word boundaries from token byte lengths."""
        word_strings = words.cast(pa.string()).to_pylist()
        batches = [
            word_strings[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        encode = self._tokenizer.encode_batch_fast
        results = (
            encode([batch], is_pretokenized=True, add_special_tokens=False)
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encodings[0].ids for encodings in results), np.uint32
        )
        word_offsets = arrays.unpack(words, np.uint8)[1]
        bounds = np.searchsorted(
            arrays.lengths_to_bounds(self._token_bytes[ids]), word_offsets
        )

        entries = np.empty(len(words), self._slots.dtype)
        entries["hash"], entries["count"] = hashes, np.diff(bounds)
        entries["start"] = self._used + bounds[:-1]
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return entries


@lru_cache(maxsize=1)
def _get_shared_tokenizer(definition: str) -> CachingTokenizer:
    """Return the caching tokenizer shared by all tasks on this Python worker."""
    tokenizer = CachingTokenizer(definition)
    # Release memory left over from earlier tasks and file parsing before the cache adds to it.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return tokenizer


def _splits_at_white_space(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["rstrip"] or re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            for token in config["added_tokens"]
        )
    )
