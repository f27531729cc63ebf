"""Test the masked language model against its mathematical definition and on held-out text."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillwise.llm.pseudo_likelihood import TrainingConfig, pseudo_log_likelihood
from tillwise.llm.queries import masked_likelihoods
from tillwise.llm.window_network import Architecture, WindowNetwork

TINY_ARCHITECTURE = Architecture(reach=2, embedding=3, hidden=4, branching=3, depth=2)
SHORT_TRAINING = TrainingConfig(rounds=1)


@pytest.fixture
def network():
    num_weights = len(
        WindowNetwork.untrained(
            TINY_ARCHITECTURE, np.ones(TINY_ARCHITECTURE.tokens), seed=1
        ).weights
    )
    return WindowNetwork(
        TINY_ARCHITECTURE, np.random.default_rng(1).normal(0, 0.3, num_weights)
    )


def log_probabilities(network, *sequences):
    bounds = np.cumsum([0, *map(len, sequences)])
    return network.log_probabilities(np.array(sum(sequences, []), np.uint16), bounds)


def test_masked_token_probabilities_sum_to_one(network):
    log_probs = [
        log_probabilities(network, [1, 5, token, 2, 7])[2]
        for token in range(TINY_ARCHITECTURE.tokens)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_prediction_uses_bidirectional_context_within_document(network):
    tokens = [1, 2, 3, 4, 5, 6, 7]
    baseline = log_probabilities(network, tokens)[3]
    perturbed = [
        log_probabilities(network, [*tokens[:n], 0, *tokens[n + 1 :]])[3]
        for n in range(7)
    ]
    assert [abs(value - baseline) > 1e-5 for value in perturbed] == [
        False,
        *[True] * 5,
        False,
    ]
    batched = log_probabilities(network, [8, 8], [], tokens, [0])[2:-1]
    assert batched == pytest.approx(log_probabilities(network, tokens), abs=1e-6)


def test_gradient_matches_finite_differences(network):
    tokens = [1, 5, 3, 3, 0, 8, 2, 7]
    gradient = network.gradient(
        *network.lay_out(np.array(tokens), np.array([0, len(tokens)]))
    )

    def loss(delta):
        return -log_probabilities(
            WindowNetwork(TINY_ARCHITECTURE, network.weights + delta), tokens
        ).sum()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 0.01 for step in 0.005 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=2e-3)


def test_ordered_text_has_lower_perplexity_than_shuffled_or_foreign_text(spark):
    rng = random.Random(1)
    words = sorted(set(TextGenerator().vocabulary))[:40]

    def make_sentence():
        start = rng.randrange(40)
        return [words[(start + step) % 40] for step in range(30)]

    corpus = documents(spark, [" ".join(make_sentence()) for _ in range(800)])
    sentence = make_sentence()
    variants = [
        sentence,
        rng.sample(sentence, len(sentence)),
        TextGenerator("east").words(30),
    ]
    docs = documents(spark, [" ".join(variant) for variant in variants])
    config = TrainingConfig(rounds=2, shard_tokens=8000, batch_size=128)
    scores = collect_by_doc_id(pseudo_log_likelihood(docs, corpus, training=config))
    ordered, shuffled, foreign = (scores[n].pseudo_perplexity for n in range(3))
    assert ordered < 5 and shuffled > 30 and foreign > 1000


def test_untrained_model_matches_unigram_likelihood(spark):
    generator = TextGenerator()
    texts = [generator.words(4000) for _ in range(10)]
    words, counts = np.unique(texts, return_counts=True)
    unigram_probs = dict(zip(words, counts / counts.sum()))
    docs = documents(spark, map(" ".join, texts))
    scores = collect_by_doc_id(
        pseudo_log_likelihood(docs, training=TrainingConfig(epochs=0))
    )
    for doc_id, text in enumerate(texts):
        expected = sum(math.log(unigram_probs[word]) for word in text)
        assert scores[doc_id].pseudo_log_likelihood == pytest.approx(
            expected, rel=0.002
        )


def test_joined_and_broadcast_word_counts_produce_same_scores(spark):
    generator = TextGenerator()
    docs = documents(spark, [generator.text(300) for _ in range(30)])
    broadcast, joined = (
        collect_by_doc_id(
            pseudo_log_likelihood(docs, training=SHORT_TRAINING, broadcast_words=limit)
        )
        for limit in (10_000, 0)
    )
    assert all(
        joined[doc_id] == pytest.approx(row, rel=1e-5)
        for doc_id, row in broadcast.items()
    )


def test_scores_all_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        TextGenerator().text(300_000),
        (None, "One, two."),
        *[(9, "one , TWO .")] * 2,
    ]
    scores = pseudo_log_likelihood(
        with_conflicting_columns(documents(spark, rows)), training=SHORT_TRAINING
    )
    null_id_row, *actual = scores.orderBy("doc_id").collect()
    assert [row.n_tokens for row in actual] == [0, 0, 0, 4, 1, 5, 300_000, 4, 4]
    assert [row[2:] for row in actual[:3]] == [(0, None)] * 3
    assert all(-math.inf < row.pseudo_log_likelihood < 0 for row in actual[3:])
    assert [actual[-1][1:], actual[-2][1:]] == [
        pytest.approx(null_id_row[1:], rel=1e-5)
    ] * 2


def test_empty_corpus_produces_usable_model(spark):
    empty_df = documents(spark, [])
    assert pseudo_log_likelihood(empty_df, training=SHORT_TRAINING).collect() == []
    [row] = pseudo_log_likelihood(
        documents(spark, ["a b"]), empty_df, training=SHORT_TRAINING
    ).collect()
    assert 1 < row.pseudo_perplexity < math.inf


def test_query_scores_every_document(spark, small_dir):
    scores = collect_by_doc_id(masked_likelihoods(spark, small_dir))
    assert set(scores) == {row["doc_id"] for row in read_parquet_rows(small_dir)}
    for _, num_tokens, log_likelihood, perplexity in scores.values():
        assert perplexity == pytest.approx(math.exp(-log_likelihood / num_tokens))
