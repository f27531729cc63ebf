"""Test the language ID CRF against brute-force enumeration, held-out and code-switched text."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TextGenerator,
    collect_by_doc_id,
    documents,
    fold,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import sorted_rows
from tillwise.llm.chains import LinearChainPosterior
from tillwise.llm.language_id import (
    fit_language_tagger,
    identify_languages,
    filter_identified_languages,
)
from tillwise.llm.queries import document_languages
from tillwise.sources.literals import create_literal_df


@pytest.fixture(scope="module")
def tagger(spark):
    generators = {lang: TextGenerator(lang) for lang in SYLLABLES}
    rows = [
        (f"{gen.text(30)} ok {gen.text(30)}", lang)
        for lang, gen in generators.items()
        for _ in range(60)
    ]
    rows += [(None, "north"), ("...", "mute"), ("no label", None)]
    train_df = create_literal_df(spark, rows, "text string, lang string")
    return fit_language_tagger(with_conflicting_columns(train_df))


def make_unseen_text(language, num_words):
    return TextGenerator(language, seed=2).text(num_words)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 1, 1, 6, 9])
    scores = rng.normal(0, 1.5, (3, 9))
    transitions = rng.normal(0, 1.5, (3, 3))
    marginals = np.zeros((3, 9))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(np.unique(bounds)):
        positions, paths = np.arange(start, end), np.array(
            list(product(range(3), repeat=end - start))
        )
        path_weights = np.exp(
            [
                scores[p, positions].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = LinearChainPosterior(scores, transitions, bounds)
    assert posterior.marginals() == pytest.approx(marginals, abs=1e-5)
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts, abs=1e-5
    )


def test_evidence_propagates_across_entire_sequence():
    scores, stay_prob = np.zeros((2, 1000)), 0.9995
    scores[1, 0] = 30
    posterior = LinearChainPosterior(
        scores,
        np.log([[stay_prob, 1 - stay_prob], [1 - stay_prob, stay_prob]]),
        np.array([0, 1000]),
    )
    expected = (1 + (2 * stay_prob - 1) ** np.arange(1000)) / 2
    assert posterior.marginals()[1] == pytest.approx(expected, abs=1e-3)


def test_code_switched_spans_have_exact_character_offsets(spark, tagger):
    segments = [
        (lang, make_unseen_text(lang, n))
        for lang, n in (("south", 6), ("east", 20), ("north", 4))
    ]
    text = "😀 " + ", ".join(segment for _, segment in segments)
    [row] = identify_languages(documents(spark, [text]), tagger).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert (row.lang_pred, row.score) == ("east", pytest.approx(20 / 30, abs=0.02))


def test_ambiguous_word_is_labelled_from_context(spark, tagger):
    texts = [
        f"{make_unseen_text(lang, 3)} ok {make_unseen_text(lang, 3)}"
        for lang in SYLLABLES
    ]
    actual = collect_by_doc_id(identify_languages(documents(spark, texts), tagger))
    assert [[span.lang for span in actual[n].spans] for n in range(3)] == [
        [lang] for lang in SYLLABLES
    ]


def test_labels_all_edge_case_rows(spark, tagger):
    long_text = (
        f"{make_unseen_text('north', 100_000)} {make_unseen_text('south', 200_000)}"
    )
    rows = [
        *EDGE_CASE_TEXTS,
        long_text,
        (None, make_unseen_text("east", 5)),
        *[(9, make_unseen_text("east", 5))] * 2,
    ]
    actual = identify_languages(
        with_conflicting_columns(documents(spark, rows)), tagger
    )
    null_id_row, *actual = actual.orderBy("doc_id").collect()
    assert [row[1:] for row in actual[:4]] == [("und", 0, [])] * 4
    assert all(row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in actual[4:])
    assert actual[6][1:3] == ("south", pytest.approx(2 / 3, abs=0.01))
    assert [row.lang_pred for row in (null_id_row, *actual[7:])] == ["east"] * 3


def test_filter_keeps_texts_with_majority_language(spark, tagger):
    mixed_text = " ".join(make_unseen_text(lang, 10) for lang in SYLLABLES)
    docs = with_conflicting_columns(
        documents(
            spark, [make_unseen_text("north", 9), mixed_text, *EDGE_CASE_TEXTS[:4]]
        )
    )
    assert sorted_rows(filter_identified_languages(docs, tagger)) == sorted_rows(
        docs.filter("doc_id = 0")
    )
    assert filter_identified_languages(docs.limit(0), tagger).collect() == []


def test_untrained_tagger_predicts_undetermined_and_keeps_texts_with_words(spark):
    untrained_tagger = fit_language_tagger(
        create_literal_df(spark, [], "text string, lang string")
    )
    docs = documents(spark, ["some words", "42"])
    assert sorted_rows(identify_languages(docs, untrained_tagger)) == [
        (0, "und", 0, []),
        (1, "und", 0, []),
    ]
    assert sorted_rows(filter_identified_languages(docs, untrained_tagger)) == [
        (0, "some words")
    ]


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = collect_by_doc_id(document_languages(spark, medium_dir))
    ground_truth = read_parquet_rows(medium_dir)
    assert len(predictions) == len(ground_truth)
    assert all(
        row.held_out == (fold(doc_id, 3) == 1) for doc_id, row in predictions.items()
    )
    held_out = [row for row in ground_truth if predictions[row["doc_id"]].held_out]
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.95
    )
