"""Test secret detection with learned formats and fixed patterns. All credentials here are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import sorted_rows
from tillwise.llm import secret_scan
from tillwise.llm.arrays import unpack
from tillwise.llm.automata import infer_automaton, to_symbols
from tillwise.llm.queries import secret_findings
from tillwise.sources.literals import create_literal_df

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
FRAGMENTS = (
    "Token|toKen|api_key|paſſword|=|:|'| |\n|😀|AKIA|ABCD1234|0a1b2c3d4e5f|x.y".split(
        "|"
    )
)


def reference_pattern_spans(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_key(rng):
    digits = rng.choices(string.digits, k=4)
    body = rng.choices(string.ascii_uppercase, k=16)
    return f"tw_{''.join(digits)}-{''.join(body)}"


def compute_log_likelihoods(automaton, texts):
    data, bounds = unpack(pa.array(texts), np.uint8)
    return automaton.log_likelihoods(to_symbols(data), bounds[:-1], bounds[1:])


@pytest.fixture(scope="module")
def scanner(spark):
    generator = TextGenerator()
    texts = [
        generator.text(80) + f" {'-'.join(generator.words(3))}" for _ in range(200)
    ]
    texts += [
        f"{generator.text(9)} api_key = {make_key(generator.random)}."
        for _ in range(300)
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    return secret_scan.fit_secret_scanner(docs, secret_scan.extract_credentials(docs))


def test_state_merging_recovers_loop_and_its_probability():
    rng = np.random.default_rng(1)
    automaton = infer_automaton(
        "-".join("a" * count) for count in rng.geometric(0.25, 3000)
    )
    assert len(automaton.moves) == 2
    assert np.exp(automaton.log_chances).sum(axis=1) == pytest.approx([1, 1])
    unseen_length_score, invalid_score = compute_log_likelihoods(
        automaton, ["-".join("a" * 60), "a_a"]
    )
    assert unseen_length_score == pytest.approx(math.log(0.75**59 * 0.25), rel=0.1)
    assert invalid_score == -math.inf


def test_held_out_key_likelihood_approximates_true_probability():
    rng = random.Random(1)
    automaton = infer_automaton(make_key(rng) for _ in range(1000))
    held_out = [make_key(rng) for _ in range(50)]
    batch_scores = compute_log_likelihoods(automaton, held_out)
    assert batch_scores.mean() == pytest.approx(-math.log(10**4 * 26**16), abs=1)
    assert batch_scores == pytest.approx(
        [compute_log_likelihoods(automaton, [key])[0] for key in held_out]
    )
    malformed_scores = compute_log_likelihoods(
        automaton, [held_out[0][:-3], held_out[0] + "A", held_out[0].swapcase()]
    )
    assert (malformed_scores < batch_scores.min() - 20).all()


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
@settings(deadline=None, max_examples=300)
def test_pattern_spans_match_regex_reference(scanner, texts):
    for text, spans in zip(
        texts, scanner.scan(pa.array(texts, pa.string())).to_pylist()
    ):
        actual = [(span["kind"], span["start"], span["end"]) for span in spans]
        assert [
            span for span in actual if span[0] != "learned"
        ] == reference_pattern_spans(text)


def test_detects_learned_format_without_keyword(spark, scanner):
    generator = TextGenerator(seed=2)
    keys = [make_key(generator.random) for _ in range(30)]
    templates = ["😀 use {}.", "({})", "setting={} é"]
    texts = [templates[n % 3].format(key) for n, key in enumerate(keys)]
    texts += [
        f"{generator.text(50)} {'-'.join(generator.words(4))} tw_is-no-key-at-all"
        for _ in keys
    ]
    findings = collect_by_doc_id(
        secret_scan.scan_secrets(documents(spark, texts), scanner)
    )
    spans = [
        [(s.kind, texts[n][s.start : s.end]) for s in findings[n].spans]
        for n in sorted(findings)
    ]
    assert spans == [[("learned", key)] for key in keys] + [[]] * len(keys)


def test_redaction_changes_only_secrets_in_edge_case_rows(spark, scanner):
    long_text = TextGenerator().text(300_000)
    digest = "0123456789abcdef" * 2
    before = [
        *EDGE_CASE_TEXTS,
        f"{long_text} é {digest}",
        "Q" * 200_000,
        f"token: X{digest}Y, {digest}!",
    ]
    after = [
        *EDGE_CASE_TEXTS,
        f"{long_text} é [SECRET]",
        "Q" * 200_000,
        "token: [SECRET], [SECRET]!",
    ]

    def make_docs_df(texts):
        docs = documents(spark, [*texts, (None, texts[-1]), (8, texts[-1])])
        return with_conflicting_columns(docs).selectExpr("*", "length(text) AS n_chars")

    assert sorted_rows(
        secret_scan.redact_secrets(make_docs_df(before), scanner)
    ) == sorted_rows(make_docs_df(after))
    assert (
        secret_scan.scan_secrets(make_docs_df(after), scanner)
        .filter("size(spans) <> 0")
        .isEmpty()
    )


def test_patterns_match_without_training_examples(spark):
    empty_df = documents(spark, [])
    invalid_examples = [
        ("a", None),
        (None, "abcdef"),
        ("a", "not a key"),
        ("a", "x" * 999),
    ]
    untrained_scanner = secret_scan.fit_secret_scanner(
        empty_df, create_literal_df(spark, invalid_examples, "kind string, text string")
    )
    [row] = secret_scan.scan_secrets(
        documents(spark, ["PASSWD='abcdef'"]), untrained_scanner
    ).collect()
    assert row.spans == [("assign", 0, 14, None, None, 8)]
    assert secret_scan.scan_secrets(empty_df, untrained_scanner).collect() == []


def test_query_counts_and_hashes_pattern_spans(spark, medium_dir):
    findings = collect_by_doc_id(secret_findings(spark, medium_dir))
    docs = read_parquet_rows(medium_dir)
    assert len(findings) == len(docs) and any(row.spans for row in findings.values())
    for doc in docs:
        row, spans = findings[doc["doc_id"]], reference_pattern_spans(doc["text"])
        counts = Counter(s[0] for s in spans)
        serialized = [":".join(map(str, s)) for s in spans]
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == serialized


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are fake credentials used only for testing.
    digest = "0123456789abcdef" * 2
    access_key = "AKIA" + "ABCD1234" * 2
    expected = {
        f'😀 Token = "{digest}"': "assign:2:43,hex:11:43",
        f"{{'API_KEY': '{access_key}'}}": "assign:2:33,access:13:33",
        f"{digest}api_key=abcdef": "hex:0:33,assign:32:46",
        "password=abcde secret:abcdef": "assign:15:28",
        None: "",
    }
    documents(spark, list(expected)).write.parquet(f"{tmp_path}/documents.parquet")
    findings = collect_by_doc_id(secret_findings(spark, str(tmp_path)))
    for doc_id, serialized in enumerate(expected.values()):
        counts = [serialized.count(kind) for kind in ("assign", "access", "hex")]
        assert findings[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
