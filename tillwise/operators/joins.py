"""Joins that handle data skew caused by a hot key, such as the guest card."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from tillwise.sources.workspace import RollingMaterializer

# Use several salt values per task so that they are distributed evenly across tasks.
_SALTS_PER_TASK = 16


def skew_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle and nothing downstream reuses its partitioning. This fails when
    ``lookup_df`` was just aggregated on ``keys``, or when the result is. Adding a hash of the keys
    as an extra join key leaves the matches unchanged but forces dedicated shuffles, so the split
    always applies. A small ``lookup_df`` is still broadcast.
    """
    key_hash = xxhash64(*keys)
    hashed_df, hashed_lookup_df = (
        side.withColumn("_route", key_hash) for side in (df, lookup_df)
    )
    return hashed_df.join(hashed_lookup_df, [*keys, "_route"], how).drop("_route")


class SaltedLookup:
    """Salted :func:`skew_safe_lookup` for stateful streaming micro-batches, where AQE is disabled.

    Rows are salted by a hash of ``id_col``, which spreads hot and null keys across all tasks. Only
    lookup rows whose key appears in the batch are kept, replicated once per salt seen for that key.
    """

    def __init__(self, lookup_df: DataFrame, key: str, id_col: str):
        self._facts = lookup_df
        self._key = key
        self._identity = id_col
        self._batch = RollingMaterializer("salted")

    def __call__(self, batch_df: DataFrame) -> DataFrame:
        """Left-join the batch to the lookup table. The result is valid until the next call."""
        num_partitions = int(
            batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salt = pmod(xxhash64(self._identity), num_partitions * _SALTS_PER_TASK)
        # Materialize the batch so its size is known. If small, the lookup table is not shuffled.
        salted_df = self._batch.replace(batch_df.withColumn("_salt", salt))
        salted_lookup_df = (
            salted_df.select(self._key, "_salt").distinct().join(self._facts, self._key)
        )
        return salted_df.join(salted_lookup_df, [self._key, "_salt"], "left").drop(
            "_salt"
        )
