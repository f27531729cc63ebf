"""End-to-end pipeline tests on a corpus that exercises each of the five stages."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TextGenerator,
    with_conflicting_columns,
)
from tests.support import sorted_rows
from tillwise.llm.queries import default_tokenizer
from tillwise.sources.literals import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = TextGenerator(seed=9).text(30)


def make_document(doc_id, text, lang=None, source=None):
    return doc_id, text, lang, source, None if text is None else len(text)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark = create_literal_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def decode_documents(pieces):
    ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for piece in pieces.orderBy("start").collect():
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    return {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in ids_by_doc.items()
    }


@pytest.mark.usefixtures("loss_after_every_write")
def test_packed_output_reflects_all_stages_despite_executor_loss(spark, data_dir):
    generators = {name: TextGenerator(name) for name in SYLLABLES}
    north = generators["north"]
    languages = list(SYLLABLES) * 30
    clean_rows = [
        make_document(n, generators[lang].text(90), lang, lang)
        for n, lang in enumerate(languages)
    ]
    # This is a fake password used only for testing.
    prefix = north.text(50)
    password = "hunter2hunter2"
    texts_to_drop = [
        " ".join(generator.text(30) for generator in generators.values()),
        "12 34",
        None,
        clean_rows[0][1],
        north.edited(clean_rows[3][1], 1),
        f"{north.text(400)} {BENCHMARK_ITEM} {north.text(400)}",
    ]
    rows = [
        *clean_rows,
        *(make_document(100 + n, text) for n, text in enumerate(texts_to_drop)),
        clean_rows[5],
    ]
    rows.append(make_document(200, f"{prefix} password={password}"))
    create_literal_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    expected = {row[0]: row[1] for row in clean_rows} | {
        200: f"{prefix} password=[SECRET]"
    }
    assert decode_documents(corpus_pipeline.run(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [4, 5, 6, 7, 7, None]),
        ("near_duplicates", [0, 1, 2, 3, 4, 5, 6, 7]),
        ("decontamination", [0, 1, 2, 3, 4, 5, 6, 7, 7, None]),
        ("secret_scan", [0, 1, 2, 3, 4, 5, 6, 7, 7, None]),
    ],
)
def test_stage_returns_retained_edge_case_rows_unchanged(spark, data_dir, name, kept):
    rows = {
        n: make_document(n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, TextGenerator().text(200_000)])
    }
    rows |= {
        7: make_document(7, TextGenerator(seed=2).text(40), "north"),
        None: make_document(None, "no id"),
    }
    docs = with_conflicting_columns(
        create_literal_df(spark, [*rows.values(), rows[7]], DOCUMENT_SCHEMA)
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    assert [row[:5] for row in sorted_rows(result)] == [rows[doc_id] for doc_id in kept]


def test_empty_corpus_produces_no_windows(spark, data_dir):
    create_literal_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
