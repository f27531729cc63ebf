"""Nearest-neighbour search by inner product, using one vantage-point tree per shard of vectors."""

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.tasks import prepare_workers, store
from tillwise.llm.vantage_tree import VantagePointTree

_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Large enough to amortize numpy overhead, and small enough to bound the candidates from one leaf.
_QUERY_BATCH_SIZE = 1024


def build_index(
    vectors: DataFrame, shard_values: int = 1 << 20, leaf_size: int = 64
) -> DataFrame:
    """Build and store one ``tree`` row per ``shard`` of about ``shard_values`` vector elements.

    ``vectors`` has ``vec_id`` and ``embedding``. Rows with a null id are dropped, as are vectors
    that are null, empty, all zero, or contain a null or non-finite value. Rows are deduplicated by
    id, keeping the minimum vector. Shards are hash-partitioned by id, so duplicate vectors cause
    no skew, and all vectors in a shard have the same length, its ``dimensions``.
    """
    prepare_workers(vectors.sparkSession)

    def build_tree(key: tuple, shard: pa.Table) -> pa.Table:
        tree = VantagePointTree(
            shard["vec_id"].to_numpy(), _to_matrix(shard), leaf_size
        )
        return pa.table(
            {"dimensions": key[:1], "shard": key[1:], "tree": [pickle.dumps(tree)]}
        )

    shards = _partition_vectors(vectors, shard_values, "shard").groupBy(
        "dimensions", "shard"
    )
    return store(
        shards.applyInArrow(build_tree, "dimensions int, shard long, tree binary"),
        "trees",
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = 2.0,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` inner products found per query.

    The search is exact when ``relaxation`` is 1. Larger values scale up the lower bound on each
    branch's angular distance from the query, so more branches are pruned. Scores are always
    exact, in double precision, and ties go to the smaller ``vec_id``.

    ``queries`` is filtered and deduplicated as in :func:`build_index`. Each query searches all
    vectors of the same length, except the one with its own id. Each query block of about
    ``block_values`` elements is paired with each shard once, so replication is lowest when blocks
    and shards are the same size. Only the top ``k`` from each shard are shuffled.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("Both k and the relaxation must be at least 1")
    partitioned_queries = _partition_vectors(queries, block_values, "block")
    group_keys = ["dimensions", "shard", "block"]
    blocks = _replicate_across_partitions(partitioned_queries, index, "shard").groupBy(
        group_keys
    )
    trees = _replicate_across_partitions(index, partitioned_queries, "block").groupBy(
        group_keys
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [_CANDIDATE_SCHEMA.empty_table()]
        for tree in map(pickle.loads, shard["tree"].to_pylist()):
            for start in range(0, len(block), _QUERY_BATCH_SIZE):
                batch = block.slice(start, _QUERY_BATCH_SIZE)
                query_indices, vec_ids, scores, _ = tree.search(
                    _to_matrix(batch), k + 1, relaxation
                )
                query_ids = batch["vec_id"].to_numpy()[query_indices]
                matches = pa.table(
                    [query_ids, vec_ids, scores], schema=_CANDIDATE_SCHEMA
                )
                results.append(matches.filter(query_ids != vec_ids))
        return pa.concat_tables(results)

    candidates = blocks.cogroup(trees).applyInArrow(
        search_shard, from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.select(join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _partition_vectors(
    vectors: DataFrame, partition_values: int, partition_col: str
) -> DataFrame:
    """Hash valid vectors into partitions of about ``partition_values`` elements.

    The partition id goes in ``partition_col``. The broadcast table has one row per distinct vector
    length, so its row count is at most the length of the longest vector.
    """
    valid_vectors = (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .where(col("vec_id").isNotNull() & _is_valid_vector(col("embedding")))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    valid_vectors = store(
        valid_vectors.withColumn("dimensions", size("embedding")), "vectors"
    )
    partition_counts = valid_vectors.groupBy("dimensions").agg(
        ceil(F.sum("dimensions") / partition_values).alias(partition_col)
    )
    partition_id = pmod(xxhash64("vec_id"), partition_col)
    return valid_vectors.join(broadcast(partition_counts), "dimensions").withColumn(
        partition_col, partition_id
    )


def _replicate_across_partitions(
    df: DataFrame, other: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row to every partition that ``other`` has for the same ``dimensions``."""
    max_partition_ids = other.groupBy("dimensions").agg(
        F.max(partition_col).alias(partition_col)
    )
    replicated = df.join(broadcast(max_partition_ids), "dimensions")
    replicated = replicated.withColumn(
        partition_col, explode(sequence(lit(0), partition_col))
    )
    # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
    return replicated.toDF(*replicated.columns)


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), -1).astype(np.float64)
