"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tillwise.llm.tasks import sanitized_text, store
from tillwise.sources.literals import create_literal_df

MAX_CLASSES = 256


@dataclass(frozen=True)
class TrainingSample:
    """Untruncated sampled texts, with each text's class index in ``labels``.

    ``population`` holds the number of distinct texts per class that were eligible for sampling.
    """

    texts: pa.Array
    labels: np.ndarray
    classes: list
    population: np.ndarray

    @property
    def class_weights(self) -> np.ndarray:
        """The inverse sampling rate of each class: population size divided by sample size."""
        return self.population / np.bincount(self.labels, minlength=len(self.classes))


def sample_training_texts(
    docs: DataFrame,
    label: str,
    labels: DataFrame | None,
    max_texts: int,
    max_bytes: int,
) -> TrainingSample:
    """Draw a class-balanced sample of at most ``max_texts`` distinct texts and ``max_bytes`` bytes.

    The ``label`` column comes from ``labels``, joined on ``doc_id``, or from ``docs`` if ``labels``
    is None. Unlabelled rows are skipped, as are classes beyond the ``MAX_CLASSES`` largest and
    texts larger than a quarter of ``max_bytes``. A text with two labels is an example of both.
    Texts are sampled by hash, so IDs, duplicates and partitioning do not affect the result, and
    only the sampled texts are ever shuffled.
    """
    spark = docs.sparkSession
    text = sanitized_text()
    keys = [xxhash64(text).alias("digest"), octet_length(text).alias("size")]
    label_col = col(label).alias("label")
    if labels is None:
        candidates = docs.select(*keys, label_col)
    else:
        candidates = docs.select("doc_id", *keys).distinct()
        candidates = candidates.join(
            labels.select("doc_id", label_col).distinct(), "doc_id"
        ).drop("doc_id")
    candidates = store(
        candidates.dropna().filter(col("size") <= max_bytes // 4).distinct(), "labelled"
    )

    class_counts = (
        candidates.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(MAX_CLASSES)
    )
    population = dict(class_counts.collect())
    class_counts = create_literal_df(
        spark, list(population.items()), class_counts.schema.toDDL()
    )
    approx_rank = shiftrightunsigned("digest", 1) / 2.0**63 * col("count")
    sampled = (
        candidates.join(broadcast(class_counts), "label")
        .filter(approx_rank < max_texts)
        .orderBy(approx_rank, "digest", "label")
        .limit(max_texts)
        .collect()
    )
    sampled = sampled[
        : np.searchsorted(np.cumsum([row.size for row in sampled]), max_bytes, "right")
    ]

    sampled_digests = create_literal_df(
        spark, [(row.digest,) for row in sampled], "digest long"
    )
    sampled_texts = (
        docs.select(keys[0], text)
        .join(broadcast(sampled_digests), "digest", "semi")
        .distinct()
    )
    text_by_digest = dict(sampled_texts.collect())
    classes = sorted({row.label for row in sampled})
    return TrainingSample(
        pa.array([text_by_digest[row.digest] for row in sampled], pa.string()),
        np.array([classes.index(row.label) for row in sampled], np.int64),
        classes,
        np.array([population[name] for name in classes], np.int64),
    )
