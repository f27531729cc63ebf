"""Test the quality and toxicity classifiers against reference formulas and held-out documents."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    fold,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import pairwise_auc, sorted_rows
from tillwise.llm import quality, queries, toxicity
from tillwise.llm.arrays import lengths_to_bounds, mix64
from tillwise.llm.kneser_ney import Ngrams, ngram_keys
from tillwise.sources.literals import create_literal_df

# Synthetic placeholders for real insults.
INSULTS = ["grobnik", "zurf", "blatch", "snorv"]

CLASSIFIERS = {
    "quality": (
        quality.fit_subword_classifier,
        quality.score_quality,
        queries.quality_scores,
    ),
    "toxic": (
        toxicity.fit_toxicity_model,
        toxicity.score_toxicity,
        queries.toxicity_scores,
    ),
}


def make_toxic_text(generator, num_words):
    words = generator.words(num_words)
    words[::10] = generator.random.choices(INSULTS, k=len(words[::10]))
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    """Every fourth text is positive for both labels. Includes null, duplicate and orphan labels."""
    generator = TextGenerator()
    texts = [
        generator.text(60) if n % 4 else make_toxic_text(generator, 60)
        for n in range(400)
    ]
    label_rows = [(n, int(n % 4 == 0), int(n % 4 == 0)) for n in range(400)]
    label_rows += [label_rows[0], (400, None, None), (999, 1, 1), (None, 0, 0)]
    labels = create_literal_df(spark, label_rows, "doc_id long, quality int, toxic int")
    return [
        with_conflicting_columns(df)
        for df in (documents(spark, [*texts, None]), labels)
    ]


@pytest.fixture(scope="module")
def models(labelled):
    return {label: fit(*labelled) for label, (fit, *_) in CLASSIFIERS.items()}


def word_probabilities(ngrams, class_models, tokens):
    """Return each word's probability under both class models."""
    keys = ngram_keys(
        mix64(np.array(tokens)), np.array([0, len(tokens)]), len(ngrams.keys)
    )
    levels = zip(ngrams.keys, keys)
    indices = [
        [key_index.get_indexer(query_keys) for key_index, query_keys in zip(*level)]
        for level in levels
    ]
    return class_models.probabilities(indices)


def count_ngrams(texts, order):
    return Ngrams(
        mix64(np.concatenate(texts)),
        lengths_to_bounds([len(text) for text in texts]),
        order,
    )


def test_identical_classes_match_reference_kneser_ney_on_full_corpus():
    texts = np.random.default_rng(1).integers(1, 9, (6, 12)).tolist() * 2
    bigram_counts = Counter(
        bigram for text in texts for bigram in pairwise([None, *text])
    )
    continuation_counts = Counter(word for _, word in bigram_counts)

    def smoothed_prob(counts, word, lower_order_prob):
        return (
            max(counts[word] - 0.75, 0) + 0.75 * len(counts) * lower_order_prob
        ) / counts.total()

    def expected_prob(prev_word, word):
        lower_order_prob = smoothed_prob(
            continuation_counts, word, 1 / (len(continuation_counts) + 1)
        )
        next_word_counts = Counter(
            {b: n for (a, b), n in bigram_counts.items() if a == prev_word}
        )
        return (
            smoothed_prob(next_word_counts, word, lower_order_prob)
            if next_word_counts
            else lower_order_prob
        )

    ngrams = count_ngrams(texts, order=2)
    text = [3, 3, 8, 99, 1, 5, 2]
    actual = word_probabilities(ngrams, ngrams.fit(np.repeat([0, 1], 6), 0.75, 7), text)
    for row in actual:
        assert row == pytest.approx(
            [expected_prob(*bigram) for bigram in pairwise([None, *text])], rel=1e-4
        )


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize("context", [[], [2], [4, 2], [77, 78]])
def test_word_probabilities_sum_to_one_per_class_in_any_context(order, context):
    rng = np.random.default_rng(1)
    ngrams = count_ngrams(
        [*rng.integers(1, 7, (30, 9)), *rng.integers(3, 9, (20, 9))], order
    )
    class_models = ngrams.fit(np.repeat([0, 1], [30, 20]), 0.75, 7)
    next_word_probs = np.array(
        [
            word_probabilities(ngrams, class_models, [*context, word])[:, -1]
            for word in range(1, 10)
        ]
    )
    assert (
        next_word_probs.sum(axis=0) == pytest.approx([1, 1], abs=1e-4)
        and (next_word_probs > 0).all()
    )


def test_word_needs_multiple_occurrences_to_score_as_toxic():
    rare_word, frequent_word = 100, 101
    texts = [[1, 2, 3]] * 40 + [[1, 2, frequent_word]] * 39 + [[1, 2, rare_word]]
    ngrams = count_ngrams(texts, order=1)
    benign_probs, toxic_probs = word_probabilities(
        ngrams, ngrams.fit(np.repeat([0, 1], 40), 0.75, 7), [rare_word, frequent_word]
    )
    assert (
        toxic_probs[0] / benign_probs[0] < 1.1 and toxic_probs[1] / benign_probs[1] > 20
    )


def test_quality_score_is_softmax_of_mean_embeddings(models):
    classifier = models["quality"]
    texts = pa.array(["", "ab ab ab é", make_toxic_text(TextGenerator(seed=2), 40)])
    mean_embeddings = [
        weights @ classifier.embeddings[indices]
        for indices, weights in quality.feature_bags(texts)
    ]
    exp_logits = np.exp(
        np.array(mean_embeddings) @ classifier.output.T + classifier.bias
    )
    expected = exp_logits[:, 1] / exp_logits.sum(axis=1)
    assert classifier.scorer(1)(texts).to_numpy() == pytest.approx(expected, abs=1e-5)


def test_subword_features_generalize_to_unseen_words(spark, models):
    text = make_toxic_text(TextGenerator(seed=2), 60)
    inflected = " ".join(
        f"{word}ish" if word in INSULTS else word for word in text.split()
    )
    docs = documents(spark, [inflected, TextGenerator(seed=2).text(60)])
    scores = collect_by_doc_id(quality.score_quality(docs, models["quality"]))
    assert scores[0].score > 5 * scores[1].score


def test_evidence_threshold_prevents_false_positives_from_toxic_near_duplicates(spark):
    generator = TextGenerator()
    base_text = make_toxic_text(generator, 50)
    benign_phrase = "violet lantern meadow"
    toxic_texts = [
        f"{generator.edited(base_text, 1)} {benign_phrase}" for _ in range(6)
    ]
    toxic_texts += [make_toxic_text(generator, 60) for _ in range(94)]
    docs = documents(spark, toxic_texts + [generator.text(60) for _ in range(300)])
    labels = docs.selectExpr("doc_id", "doc_id < 100 AS toxic")
    benign_df = documents(spark, [f"{generator.text(12)} {benign_phrase}"])
    lenient_model, strict_model = (
        toxicity.fit_toxicity_model(docs, labels, evidence=[n]) for n in (4, 15)
    )
    predictions = [
        toxicity.score_toxicity(benign_df, model).first().predicted
        for model in (lenient_model, strict_model)
    ]
    assert predictions == [1, 0]


def test_cross_validation_rejects_unreachable_evidence_threshold(spark, labelled):
    model = toxicity.fit_toxicity_model(*labelled, evidence=[1e6, 7])
    scores = toxicity.score_toxicity(
        documents(spark, [make_toxic_text(TextGenerator(seed=2), 50)]), model
    )
    assert scores.first().predicted == 1


def test_toxicity_does_not_depend_on_length(spark, models):
    text = make_toxic_text(TextGenerator(seed=2), 100)
    docs = documents(spark, [text, f"{text} " * 50])
    scores = collect_by_doc_id(toxicity.score_toxicity(docs, models["toxic"]))
    assert scores[0][1:] == pytest.approx(scores[1][1:], rel=0.02)


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_scores_all_edge_case_rows_without_truncation(spark, models, label):
    score = CLASSIFIERS[label][1]
    generator = TextGenerator(seed=2)
    prefix = generator.text(50_000)
    short_text = make_toxic_text(generator, 40)
    rows = [
        *EDGE_CASE_TEXTS,
        prefix,
        f"{prefix} {make_toxic_text(generator, 250_000)}",
        (None, short_text),
        *[(9, short_text)] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    null_id_row, *actual = score(docs, models[label]).orderBy("doc_id").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert actual[0][1:] == actual[1][1:]
    assert [row.predicted for row in actual[6:]] == [0, 1, 1, 1]
    assert null_id_row[1:] == actual[8][1:] == actual[9][1:]
    assert score(docs.limit(0), models[label]).collect() == []


@pytest.mark.parametrize("label, without_labels", [("quality", 0.5), ("toxic", 0)])
def test_single_class_or_empty_labels_give_constant_score(
    spark, labelled, label, without_labels
):
    (fit, score, _), (docs, labels) = CLASSIFIERS[label], labelled
    for condition, expected in [
        ("false", without_labels),
        ("doc_id = 1", 0),
        ("doc_id = 0", 1),
    ]:
        scores = score(
            documents(spark, EDGE_CASE_TEXTS), fit(docs, labels.where(condition))
        )
        assert {row.score for row in scores.collect()} == {expected}


@pytest.mark.parametrize("label, threshold", [("quality", 0.3), ("toxic", 0.5)])
def test_beats_majority_baseline_on_held_out_documents(
    spark, medium_dir, label, threshold
):
    scores = CLASSIFIERS[label][2](spark, medium_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(
        row["doc_id"] for row in read_parquet_rows(medium_dir)
    )
    assert scores.held_out.tolist() == [
        fold(doc_id, 5) == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= threshold)).all()
    held_out = scores[scores.held_out].merge(
        pd.DataFrame(read_parquet_rows(medium_dir, "labels"))
    )
    majority_baseline = held_out[label].value_counts(normalize=True).max()
    assert (held_out.predicted == held_out[label]).mean() > majority_baseline
    assert pairwise_auc(held_out.score, held_out[label]) > 0.8


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores, queries.document_languages],
)
def test_held_out_labels_and_sources_do_not_leak_into_scores(
    spark, small_dir, tmp_path, query
):
    docs, labels = (
        pd.DataFrame(read_parquet_rows(small_dir, name))
        for name in ("documents", "labels")
    )
    docs.loc[[fold(doc_id, 3) == 1 for doc_id in docs.doc_id], "lang"] = "hidden"
    labels.loc[
        [fold(doc_id, 5) == 0 for doc_id in labels.doc_id], list(CLASSIFIERS)
    ] ^= 1
    docs.assign(source="other").to_parquet(tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    assert sorted_rows(query(spark, str(tmp_path))) == sorted_rows(
        query(spark, small_dir)
    )
