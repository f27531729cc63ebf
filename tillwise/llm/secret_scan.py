"""Detect credentials in text using regex patterns and formats inferred from labelled examples.

The patterns match easily identified secrets, such as the value after ``password =``. Automata
learned from those values then recognize the same formats where there is no such context.
"""

import re
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, length

from tillwise.llm import arrays
from tillwise.llm.automata import (
    ALPHABET,
    END_SYMBOL,
    NUM_SYMBOLS,
    Automaton,
    infer_automaton,
    to_symbols,
)
from tillwise.llm.sampling import sample_training_texts
from tillwise.llm.tasks import (
    apply_in_slices,
    prepare_workers,
    sanitized_text,
    iter_slices,
    store,
)
from tillwise.llm.words import byte_to_char_offsets, find_token_spans

_KEYWORD = "(?i:password|passwd|secret|token|api_?key)"

# Maps each kind to a regex that captures the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (_KEYWORD + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}
LEARNED_KIND = "learned"

# Automaton inference takes cubic time in the length of a format.
MAX_EXAMPLE_LENGTH = 200

_ANY_PATTERN = "|".join(pattern for pattern, _ in PATTERNS.values())
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, format: string, log_odds: double,"
    " secret_start: long>>"
)


class Span(NamedTuple):
    """A full match. The secret runs from ``secret_start``, after any keyword, to ``end``."""

    kind: str
    start: int
    end: int
    secret_start: int

    def secret(self, text: str) -> str:
        return text[self.secret_start : self.end]


@dataclass(frozen=True)
class SecretScanner:
    """A scanner with one automaton per secret format and a background model, ``ordinary``, of
    symbol transition log-probabilities in non-secret candidates."""

    formats: dict[str, Automaton]
    ordinary: np.ndarray
    min_length: int
    min_log_odds: float

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans, with the best-matching format and log-odds of each span."""
        findings = self._spans(texts)
        spans = [span for _, spans in findings.values() for span in spans]
        values = [
            span.secret(text) for text, spans in findings.values() for span in spans
        ]
        data, offsets = arrays.unpack(pa.array(values, pa.string()), np.uint8)
        format_indices, log_odds = self._best_formats(
            to_symbols(data), offsets[:-1], offsets[1:]
        )
        is_unmatched = log_odds == -np.inf
        records = arrays.to_struct_array(
            kind=pa.array([span.kind for span in spans], pa.string()),
            start=pa.array([span.start for span in spans], pa.int64()),
            end=pa.array([span.end for span in spans], pa.int64()),
            format=pa.array(list(self.formats), pa.string()).take(
                pa.array(format_indices, mask=is_unmatched)
            ),
            log_odds=pa.array(log_odds, mask=is_unmatched),
            secret_start=pa.array([span.secret_start for span in spans], pa.int64()),
        )
        counts = [
            len(findings[row][1]) if row in findings else 0 for row in range(len(texts))
        ]
        return arrays.to_list_array(records, arrays.lengths_to_bounds(counts))

    def redact(self, texts: pa.Array, mask: str = "[SECRET]") -> pa.Array:
        """Replace each run of overlapping secrets with ``mask``. Texts with none return null."""
        redacted = [None] * len(texts)
        for row, (text, spans) in self._spans(texts).items():
            parts, cursor = [], 0
            for span in sorted(spans, key=lambda span: span.secret_start):
                if span.secret_start >= cursor:
                    parts += [text[cursor : span.secret_start], mask]
                cursor = max(cursor, span.end)
            redacted[row] = "".join(parts) + text[cursor:]
        return pa.array(redacted, pa.string())

    def _spans(self, texts: pa.Array) -> dict[int, tuple[str, list[Span]]]:
        """Return the text and sorted spans of each row that contains secrets, in row order."""
        findings = _find_pattern_spans(texts)
        data, offsets = arrays.unpack(texts, np.uint8)
        symbols, starts, ends = _find_candidates(data, offsets, self.min_length)
        is_secret = self._best_formats(symbols, starts, ends)[1] >= self.min_log_odds
        starts, ends = starts[is_secret], ends[is_secret]
        rows = np.searchsorted(offsets, starts, "right") - 1
        text_starts, starts, ends = byte_to_char_offsets(
            data, np.array((offsets[rows], starts, ends))
        )
        matches = zip(
            rows.tolist(),
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
        )
        for row, row_matches in groupby(matches, key=lambda match: match[0]):
            text, spans = findings.setdefault(row, (texts[row].as_py(), []))
            covered = np.zeros(len(text), bool)
            for span in spans:
                covered[span.secret_start : span.end] = True
            spans += [
                Span(LEARNED_KIND, start, end, start)
                for _, start, end in row_matches
                if not covered[start:end].all()
            ]
        return {
            row: (text, sorted(spans, key=lambda span: span.start))
            for row, (text, spans) in sorted(findings.items())
        }

    def _best_formats(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each range's most likely format and its log-odds against the background model."""
        best_indices = np.zeros(len(starts), np.int64)
        best_scores = np.full(len(starts), -np.inf)
        for format_index, automaton in enumerate(self.formats.values()):
            scores = automaton.log_likelihoods(symbols, starts, ends)
            best_indices[scores > best_scores] = format_index
            best_scores = np.maximum(best_scores, scores)
        pairs, bounds = _symbol_pairs(symbols, starts, ends)
        return best_indices, best_scores - arrays.list_sums(
            self.ordinary.take(pairs), bounds
        )


def extract_credentials(docs: DataFrame) -> DataFrame:
    """Return ``kind, text`` for each regex-matched secret, as automatically labelled examples."""
    secrets = apply_in_slices(
        docs.sparkSession,
        _extract_pattern_secrets,
        "array<struct<kind: string, text: string>>",
    )
    return store(docs.select(inline(secrets)), "credentials")


def fit_secret_scanner(
    docs: DataFrame,
    credentials: DataFrame,
    max_examples: int = 3000,
    significance: float = 0.05,
    min_length: int = 12,
    min_log_odds: float = 16.0,
) -> SecretScanner:
    """Infer a format for each ``kind`` in ``credentials``, using at most ``max_examples`` in total.

    Examples are distinct ``text`` values of up to ``MAX_EXAMPLE_LENGTH`` characters from the
    credential alphabet; nulls and other values are ignored. With no examples, the scanner uses only
    the regex patterns. Candidates are runs of at least ``min_length`` characters from that
    alphabet, and the background model is fitted on candidates across ``docs``. A candidate is a
    secret if a format's log-odds against the background model are at least ``min_log_odds`` nats.
    """
    is_valid = col("text").rlike(rf"\A[{ALPHABET}]{{1,{MAX_EXAMPLE_LENGTH}}}\z")
    max_bytes = 4 * max_examples * MAX_EXAMPLE_LENGTH
    sample = sample_training_texts(
        credentials.filter(is_valid), "kind", None, max_examples, max_bytes
    )
    formats = {
        str(kind): infer_automaton(
            sample.texts.filter(sample.labels == index).tolist(), significance
        )
        for index, kind in enumerate(sample.classes)
    }
    counts = _count_symbol_pairs(docs, min_length) + 0.5
    background_log_probs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return SecretScanner(formats, background_log_probs, min_length, min_log_odds)


def scan_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Scan each row's full text without a shuffle, returning ``doc_id, spans``.

    Each span has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive). Each
    pattern's matches are leftmost and non-overlapping. A span covers the full match, so an
    assignment starts at its keyword and the secret itself at ``secret_start``. A ``learned`` span
    is added unless regex-matched secrets fully cover it. Spans are sorted by start, then kind.
    ``format`` and ``log_odds`` give the best-matching format and its score, and are null if no
    format matches. A null text has no spans.
    """
    return docs.select(
        "doc_id",
        apply_in_slices(docs.sparkSession, scanner.scan, _SPANS_SCHEMA).alias("spans"),
    )


def redact_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return all rows, replacing each secret that :func:`scan_secrets` finds with ``[SECRET]``.

    ``n_chars``, if present, is updated for redacted rows. All other columns are unchanged.
    """
    redacted = apply_in_slices(docs.sparkSession, scanner.redact, "string")
    updates = {"text": redacted, "n_chars": length(redacted)}
    return docs.withColumns(
        {
            name: coalesce(updates[name].cast(dtype), name)
            for name, dtype in docs.dtypes
            if name in updates
        }
    )


def _find_pattern_spans(texts: pa.Array) -> dict[int, tuple[str, list[Span]]]:
    """Return the text and spans of each matching row, prefiltering with Arrow's faster matcher."""
    findings = {}
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _ANY_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        spans = [
            Span(kind, *match.span(), match.start(1))
            for kind, (pattern, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        if spans:
            findings[row] = text, spans
    return findings


def _extract_pattern_secrets(texts: pa.Array) -> pa.Array:
    secrets = [[] for _ in range(len(texts))]
    for row, (text, spans) in _find_pattern_spans(texts).items():
        secrets[row] = [
            (span.kind, span.secret(text).removesuffix(".")) for span in spans
        ]
    return pa.array(
        secrets, pa.list_(pa.struct({"kind": pa.string(), "text": pa.string()}))
    )


def _find_candidates(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' symbols and the start and end offsets of candidate secrets.

    Candidates exclude a trailing full stop, and include equals signs only as padding.
    """
    symbols = to_symbols(data)
    lookahead = np.append(symbols, np.uint8(END_SYMBOL))
    lookahead[offsets] = END_SYMBOL
    is_last = lookahead[1:] == END_SYMBOL
    next_is_equals = lookahead[1:] == ALPHABET.index("=") + 1
    is_separator = (data == ord(".")) & is_last | (
        data == ord("=")
    ) & ~is_last & ~next_is_equals
    starts, ends = find_token_spans((symbols != END_SYMBOL) & ~is_separator, offsets)
    is_long_enough = ends - starts >= min_length
    return symbols, starts[is_long_enough], ends[is_long_enough]


def _symbol_pairs(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbol bigrams as flat indices into the transition matrix, and each range's bounds.

    Each range is padded with ``END_SYMBOL`` at both ends.
    """
    bounds = arrays.lengths_to_bounds(ends - starts + 1)
    next_symbols = symbols.take(
        arrays.ranges(starts, np.diff(bounds)), mode="clip"
    ).astype(np.int64)
    next_symbols[bounds[1:] - 1] = END_SYMBOL
    return np.roll(next_symbols, 1) * NUM_SYMBOLS + next_symbols, bounds


def _count_symbol_pairs(docs: DataFrame, min_length: int) -> np.ndarray:
    """Count symbol bigrams in the candidates of texts that match no regex pattern."""

    def count_partition(batches):
        totals = np.zeros(NUM_SYMBOLS**2, np.int64)
        for batch in batches:
            texts = batch["text"]
            texts = texts.filter(
                pc.invert(pc.match_substring_regex(texts, _ANY_PATTERN))
            )
            for rows in iter_slices(texts):
                candidates = _find_candidates(
                    *arrays.unpack(texts[rows], np.uint8), min_length
                )
                totals += np.bincount(
                    _symbol_pairs(*candidates)[0], minlength=len(totals)
                )
        yield pa.record_batch(
            {"pair": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_partition, "pair long, count long"
    )
    totals = np.zeros((NUM_SYMBOLS, NUM_SYMBOLS))
    for pair, total in partial_counts.groupBy("pair").sum("count").collect():
        totals.flat[pair] = total
    return totals
