"""A histogram-based random forest for binary labels, trained with one data scan per tree level.

MLlib caches every row with a bootstrap weight and node ID per tree, which exceeds executor capacity
on large tables. Here the weights are derived from the row key, so only histogram counts are cached,
sorted or shuffled, and their number is bounded by the forest size. The algorithm is standard: a
Poisson bootstrap, up to 32 bins per feature, and the best Gini split among a random subset of
features per node.
"""

import json
import math
import sys
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tillwise.operators.ordering import compute_ntile_edges
from tillwise.sources.workspace import materialize, create_scratch_folder, write_file

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 32

# Blocks are large enough to amortize NumPy call overhead, but still fit in the CPU cache.
_ROWS_PER_PACKET = 100
_PACKETS_PER_BLOCK = 200

# Lookup table from a 16-bit random number to a Poisson(1) bootstrap weight.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
_BOOTSTRAP_WEIGHT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


class Forest(NamedTuple):
    """A forest stored as arrays indexed by tree and node. Node n has children 2n + 1 and 2n + 2.

    A row goes right if its bin for ``feature`` is greater than ``cut``. A leaf has ``cut`` set to
    ``MAX_BINS`` and propagates its rows and per-class ``counts`` to its left child.
    """

    edges: dict[str, np.ndarray]
    feature: np.ndarray
    cut: np.ndarray
    counts: np.ndarray


def train_forest(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    key_col: str,
    size: tuple[int, int],
    seed: int,
) -> Forest:
    """Train a forest of ``size`` (number of trees, maximum depth) on all ``examples``.

    The examples must be materialized and contain no nulls. Counts are integers, so the result is
    independent of row order, partitioning and task retries.
    """
    num_trees, max_depth = size
    rng = np.random.default_rng(seed % 2**64)
    hash_multipliers = rng.integers(
        2**64, size=num_trees, dtype=np.uint64
    ) | np.uint64(1)
    shape = num_trees, 2 ** (max_depth + 1) - 1
    forest = Forest(
        _compute_bin_edges(examples, features),
        np.zeros(shape, np.int64),
        np.full(shape, MAX_BINS, np.uint8),
        np.zeros((*shape, 2)),
    )
    packed_df = _pack_examples(examples, forest, label_col, key_col)
    num_candidates = math.ceil(math.sqrt(len(features)))
    for level in range(max_depth):
        candidates = rng.random((num_trees, 2**level, len(features))).argsort()[
            ..., :num_candidates
        ]
        histograms = _compute_level_histograms(
            packed_df, forest, level, candidates, hash_multipliers
        )
        for tree in range(num_trees):
            _split_level(forest, tree, candidates[tree], histograms[tree])
    return forest


def score_subforests(
    forest: Forest, df: DataFrame, label_col: str, sizes: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return the label, ``num_trees``, ``max_depth`` and ``score`` per input row and forest size.

    Truncating the trees in number and depth gives a smaller forest, so one traversal scores all sizes.
    """
    probabilities = forest.counts[..., 1] / np.maximum(forest.counts.sum(axis=-1), 1)
    max_trees, max_depth = map(max, zip(*sizes))
    size_to_index = {
        (num_trees, depth): idx
        for idx, (num_trees, depth) in enumerate(dict.fromkeys(sizes))
    }

    def score_batches(batches):
        for batch in batches:
            bins = _bin_features(batch, forest)
            scores, row_indices = np.zeros((len(size_to_index), len(batch))), np.arange(
                len(batch)
            )
            for tree in range(max_trees):
                nodes = np.zeros_like(row_indices)
                for level in range(1, max_depth + 1):
                    nodes = _route_to_children(forest, tree, bins, row_indices, nodes)
                    for (num_trees, depth), idx in size_to_index.items():
                        if tree < num_trees and level == depth:
                            scores[idx] += (probabilities[tree] / num_trees).take(nodes)
            score_cols = {f"score_{idx}": scores[idx] for idx in size_to_index.values()}
            yield pa.record_batch(
                {label_col: batch[label_col].to_numpy().astype(np.int32), **score_cols}
            )

    schema = ", ".join(
        [f"{label_col} int", *(f"score_{idx} double" for idx in size_to_index.values())]
    )
    score_structs = [
        struct(
            lit(num_trees).alias("num_trees"),
            lit(depth).alias("max_depth"),
            col(f"score_{idx}").alias("score"),
        )
        for (num_trees, depth), idx in size_to_index.items()
    ]
    scored = df.select(*forest.edges, label_col).mapInArrow(score_batches, schema)
    return scored.select(label_col, inline(F.array(*score_structs)))


def to_mllib_model(
    spark: SparkSession, forest: Forest, seed: int
) -> RandomForestClassificationModel:
    """Convert the forest to an MLlib model via its save format, the only way to import trees."""
    num_trees, num_nodes = forest.cut.shape
    params = {
        "impurity": "gini",
        "maxBins": MAX_BINS,
        "maxDepth": num_nodes.bit_length() - 1,
        "seed": seed,
    }

    def build_metadata(model_type: str, **extra_params) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": f"{model_type}Classifier_{uuid.uuid4().hex[:12]}",
                "paramMap": params | extra_params,
                "defaultParamMap": {},
                "numFeatures": len(forest.edges),
                "numClasses": 2,
                "numTrees": num_trees,
            }
        )

    tree_ids = np.arange(num_trees, dtype=np.int32)
    node_data = [_serialize_nodes(forest, tree) for tree in tree_ids]
    tables = {
        "treesMetadata": {
            "treeID": tree_ids,
            "metadata": [build_metadata("DecisionTree") for _ in tree_ids],
            "weights": np.ones(num_trees),
        },
        "data": {
            "treeID": tree_ids.repeat([*map(len, node_data)]),
            "nodeData": pa.concat_arrays(node_data),
        },
    }
    model_dir = create_scratch_folder(spark, "forest")
    for name, columns in tables.items():
        spark.createDataFrame(pa.table(columns)).write.parquet(f"{model_dir}/{name}")
    forest_metadata = build_metadata(
        "RandomForest", numTrees=num_trees, featureSubsetStrategy="sqrt"
    )
    write_file(spark, f"{model_dir}/metadata/part-00000", forest_metadata.encode())
    return RandomForestClassificationModel.load(model_dir)


def _compute_bin_edges(
    examples: DataFrame, features: Sequence[str]
) -> dict[str, np.ndarray]:
    """Return the lower edge of every bin except the first, per feature.

    Low-cardinality features get one bin per value; the rest get equal-frequency bins.
    """
    numeric_df = examples.select(*(col(name).cast("double") for name in features))
    distinct_values = (
        numeric_df.unpivot([], list(features), "name", "value").dropna().distinct()
    )
    rank = row_number().over(Window.partitionBy("name").orderBy("value"))
    smallest_values = distinct_values.withColumn("place", rank).filter(
        col("place") <= MAX_BINS + 1
    )
    values_by_feature = dict(
        smallest_values.groupBy("name").agg(sort_array(collect_list("value"))).collect()
    )
    edges = {name: values_by_feature.get(name, [])[1:] for name in features}
    if high_cardinality_cols := [
        name for name in features if len(edges[name]) >= MAX_BINS
    ]:
        edges |= compute_ntile_edges(numeric_df, high_cardinality_cols, MAX_BINS)
    return {name: np.unique(edges[name]) for name in features}


def _bin_features(batch: pa.RecordBatch, forest: Forest) -> np.ndarray:
    """Return the batch's bin indices as an array of shape (features, rows)."""
    bins = [
        edges.searchsorted(batch[name], "right") for name, edges in forest.edges.items()
    ]
    return np.array(bins, np.uint8)


def _record_dtype(forest: Forest) -> np.dtype:
    return np.dtype(
        [("key", "<u8"), ("label", "u1"), ("bins", "u1", (len(forest.edges),))]
    )


def _pack_examples(
    examples: DataFrame, forest: Forest, label_col: str, key_col: str
) -> DataFrame:
    """Materialize binned examples as binary packets to minimize deserialization on each scan."""

    def pack_batches(batches):
        for batch in batches:
            records = np.empty(len(batch), _record_dtype(forest))
            records["key"] = batch["_key"].to_numpy().view(np.uint64)
            records["label"] = batch[label_col].to_numpy()
            records["bins"] = _bin_features(batch, forest).T
            chunks = np.split(
                records, range(_ROWS_PER_PACKET, len(records), _ROWS_PER_PACKET)
            )
            yield pa.record_batch({"packet": [chunk.tobytes() for chunk in chunks]})

    keyed_df = examples.select(
        *forest.edges, label_col, xxhash64(key_col).alias("_key")
    )
    return materialize(keyed_df.mapInArrow(pack_batches, "packet binary"), "binned")


def _unpack_examples(
    batches: Iterator[pa.RecordBatch], forest: Forest
) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), _PACKETS_PER_BLOCK):
            packets = batch["packet"].slice(start, _PACKETS_PER_BLOCK).to_pylist()
            yield np.frombuffer(b"".join(packets), _record_dtype(forest))


def _get_split_feature_bins(
    bins: np.ndarray, row_indices: np.ndarray, features: np.ndarray, nodes: np.ndarray
):
    """Return each row's bin index for the split feature of its current node."""
    return bins.take((features * bins.shape[1]).take(nodes) + row_indices)


def _route_to_children(
    forest: Forest,
    tree: int,
    bins: np.ndarray,
    row_indices: np.ndarray,
    nodes: np.ndarray,
) -> np.ndarray:
    goes_right = _get_split_feature_bins(
        bins, row_indices, forest.feature[tree], nodes
    ) > forest.cut[tree].take(nodes)
    return nodes + nodes + (goes_right + np.uint8(1))


def _compute_level_histograms(
    packed_df: DataFrame,
    forest: Forest,
    level: int,
    candidates: np.ndarray,
    hash_multipliers: np.ndarray,
) -> np.ndarray:
    """Sum bootstrap weights for one level by tree, candidate feature, node, label and bin."""
    num_trees, num_nodes, num_candidates = candidates.shape
    histogram_size = num_nodes * 2 * MAX_BINS

    def aggregate_partition(batches):
        histograms = np.zeros((num_trees, num_candidates, histogram_size))
        for block in _unpack_examples(batches, forest):
            keys = block["key"].copy()
            bins = block["bins"].T.copy()
            label_offsets = block["label"].astype(np.int64) * MAX_BINS
            for tree, multiplier in enumerate(hash_multipliers):
                sample_counts = _BOOTSTRAP_WEIGHT_LOOKUP.take(
                    (keys * multiplier >> np.uint64(48)).view(np.int64)
                )
                sampled_indices = np.flatnonzero(sample_counts > 0)
                weights = sample_counts.take(sampled_indices).astype(np.float64)
                nodes = np.zeros_like(sampled_indices)
                for _ in range(level):
                    nodes = _route_to_children(
                        forest, tree, bins, sampled_indices, nodes
                    )
                nodes -= num_nodes - 1
                offsets = nodes * (2 * MAX_BINS) + label_offsets.take(sampled_indices)
                for idx in range(num_candidates):
                    feature_bins = _get_split_feature_bins(
                        bins, sampled_indices, candidates[tree, :, idx], nodes
                    )
                    histograms[tree, idx] += np.bincount(
                        offsets + feature_bins, weights, histogram_size
                    )
        yield pa.record_batch(
            {"cell": np.flatnonzero(histograms), "count": histograms[histograms > 0]}
        )

    merged_counts = (
        packed_df.mapInArrow(aggregate_partition, "cell long, count double")
        .groupBy("cell")
        .sum("count")
    )
    histograms = np.zeros((num_trees, num_candidates, num_nodes, 2, MAX_BINS))
    histograms.put(*(column.to_numpy() for column in merged_counts.toArrow().columns))
    return histograms


def _split_level(
    forest: Forest, tree: int, candidates: np.ndarray, histograms: np.ndarray
) -> None:
    """Apply the split with the highest Gini gain to each node in a level, if the gain is positive."""
    num_nodes = len(candidates)
    left_counts = (
        histograms.cumsum(axis=-1).transpose(1, 0, 3, 2).reshape(num_nodes, -1, 2)
    )
    parent_counts = left_counts[:, -1]
    gains = (
        _weighted_gini_impurity(parent_counts)[:, None]
        - _weighted_gini_impurity(left_counts)
        - _weighted_gini_impurity(parent_counts[:, None] - left_counts)
    )
    node_offsets = np.arange(num_nodes)
    best_split = gains.argmax(axis=1)
    should_split = gains.max(axis=1) > 0
    nodes = node_offsets + num_nodes - 1
    best_left_counts = np.where(
        should_split[:, None], left_counts[node_offsets, best_split], parent_counts
    )
    forest.feature[tree, nodes] = candidates[node_offsets, best_split // MAX_BINS]
    forest.cut[tree, nodes] = np.where(should_split, best_split % MAX_BINS, MAX_BINS)
    forest.counts[tree, nodes] = parent_counts
    forest.counts[tree, 2 * nodes + 1] = best_left_counts
    forest.counts[tree, 2 * nodes + 2] = parent_counts - best_left_counts


def _weighted_gini_impurity(counts: np.ndarray) -> np.ndarray:
    """Return the Gini impurity of each pair of class counts, multiplied by its sample count."""
    negatives = counts[..., 0]
    positives = counts[..., 1]
    return 2 * negatives * positives / np.maximum(negatives + positives, 1)


def _serialize_nodes(forest: Forest, tree: int) -> pa.StructArray:
    """Serialize a tree's root and each split's children in MLlib's format, with -1 for none."""
    parents = np.flatnonzero(forest.cut[tree] < MAX_BINS)
    nodes = np.sort(np.concatenate([[0], 2 * parents + 1, 2 * parents + 2]))
    split_features, split_bins, counts = (array[tree, nodes] for array in forest[1:])
    is_split = split_bins < MAX_BINS
    sample_counts = counts.sum(axis=1)
    impurity = _weighted_gini_impurity(counts)
    left, right = (
        np.where(is_split, nodes.searchsorted(2 * nodes + offset), -1)
        for offset in (1, 2)
    )
    gain = (impurity - impurity[left] - impurity[right]) / np.maximum(sample_counts, 1)
    # MLlib routes values equal to the threshold left, but bin edges go right, so use the next lower float.
    bin_thresholds = [np.nextafter(edges, -np.inf) for edges in forest.edges.values()]
    node_thresholds = [
        [bin_thresholds[feature_idx][bin_idx]] if bin_idx < MAX_BINS else []
        for feature_idx, bin_idx in zip(split_features, split_bins)
    ]
    split = {
        "featureIndex": pa.array(np.where(is_split, split_features, -1), pa.int32()),
        "leftCategoriesOrThreshold": pa.array(node_thresholds, pa.list_(pa.float64())),
        "numCategories": np.full(len(nodes), -1, np.int32),
    }
    columns = {
        "id": np.arange(len(nodes), dtype=np.int32),
        "prediction": counts.argmax(axis=1).astype(np.float64),
        "impurity": impurity / np.maximum(sample_counts, 1),
        "impurityStats": counts.tolist(),
        "rawCount": sample_counts.astype(np.int64),
        "gain": np.where(is_split, gain, -1),
        "leftChild": left.astype(np.int32),
        "rightChild": right.astype(np.int32),
        "split": pa.record_batch(split).to_struct_array(),
    }
    return pa.record_batch(columns).to_struct_array()
