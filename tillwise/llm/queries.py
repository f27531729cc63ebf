"""Queries that run the corpus operators on a data directory. Each takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillwise.llm import (
    chunk_dedup,
    decontamination,
    jaccard_join,
    language_id,
    neighbours,
    packing,
    pseudo_likelihood,
    quality,
    secret_scan,
    toxicity,
)
from tillwise.llm.shingle_census import SimilarityRule
from tillwise.sources.tables import get_table_path

# DuckDB SQL equivalent of near_duplicate_groups, comparing all pairs that share a shingle.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY 1, 2
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def masked_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the same corpus."""
    return pseudo_likelihood.pseudo_log_likelihood(read_corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and language spans, holding out a third from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(1, 3)
    tagger = language_id.fit_language_tagger(docs.filter(~held_out))
    return _with_held_out_flag(language_id.identify_languages(docs, tagger), held_out)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which documents contain which benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_corpus_table(spark, data_dir), benchmark
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality.

    The decision threshold is 0.3. A fifth of the labels is held out.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    classifier = quality.fit_subword_classifier(docs, labels)
    return _with_held_out_flag(
        quality.score_quality(docs, classifier, threshold=0.3), held_out
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose ID is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % 20 == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors), query_vectors, k=20
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    rule = SimilarityRule(width=4, threshold=0.85)
    return jaccard_join.near_duplicate_groups(read_corpus_table(spark, data_dir), rule)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that occur earlier in the corpus."""
    return chunk_dedup.remove_repeated_passages(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic. A fifth of the labels is held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity_model(docs, labels)
    return _with_held_out_flag(toxicity.score_toxicity(docs, model), held_out)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return each piece's position and checksum."""
    pieces = packing.pack_documents(
        read_corpus_table(spark, data_dir), default_tokenizer()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a hash of regex spans."""
    docs = read_corpus_table(spark, data_dir)
    scanner = secret_scan.fit_secret_scanner(
        docs, secret_scan.extract_credentials(docs)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return secret_scan.scan_secrets(docs, scanner).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(secret_scan.LEARNED_KIND)).cast("long").alias("n_learned"),
        array_max("spans.log_odds").alias("max_log_odds"),
    )


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _with_held_out_flag(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select("doc_id", held_out.alias("held_out"), *results.columns[1:])
