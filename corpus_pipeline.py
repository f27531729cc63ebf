"""From raw documents to packed training windows, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``, and all return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import (
    decontamination,
    jaccard_join,
    language_id,
    packing,
    secret_scan,
)
from tillwise.llm.queries import default_tokenizer, read_corpus_table
from tillwise.session import start_session
from tillwise.sources.workspace import RollingMaterializer


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has no majority language.

    The tagger is trained on rows with a ``lang`` label and applied to all rows, labelled or not.
    """
    return language_id.filter_identified_languages(
        docs, language_id.fit_language_tagger(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the lowest ``doc_id``.

    Duplicate rows are kept once and rows with a null id are dropped. Texts with no words are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and strings matching their formats. Keep all rows, even null texts."""
    scanner = secret_scan.fit_secret_scanner(
        docs, secret_scan.extract_credentials(docs)
    )
    return secret_scan.redact_secrets(docs, scanner)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every document into segments of 2,048-token windows, mixing sources by size."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory, replacing the last one.
    """
    docs = read_corpus_table(spark, sf_dir)
    materializer = RollingMaterializer("stage")
    for _, stage in STAGES:
        docs = materializer.replace(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the windows")
    args = parser.parse_args()
    packing.assemble_sequences(run(start_session(), args.data_dir)).write.parquet(
        args.output
    )
