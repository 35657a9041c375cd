"""Random forest training for large datasets.

The algorithm matches Spark's: Poisson bootstrap sampling, quantile binning, the best Gini gain over a feature subset
per node, and pruning of sibling leaves with the same prediction. Spark passes each row through all trees in turn and
stores a weight per row and tree. Here a block of rows passes through one tree at a time, which keeps the tree in the
CPU cache, and bootstrap weights are recomputed from a per-row hash (``lot``). Each level takes one pass: tasks build
class histograms by node, feature and bin, the histograms are shuffled by tree, and only the best splits are collected.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.scratch import (
    ScratchFolder,
    checkpoint_to_scratch,
    eager_shuffle_cleanup,
)
from tablemill.session import changed_settings, compute_balanced_task_count
from tablemill.sources.tables import table_from_rows

_QUANTILE_ROWS = 10_000
_BLOCK_ROWS, _BLOCK_CELLS = 1 << 15, 1 << 22
_PASS_CELLS = 1 << 24
_DRAW_BITS = 16
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_SPLIT_SCHEMA = "node bigint, feature bigint, cut bigint, gain double, left array<bigint>, right array<bigint>"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass
class _Node:
    """A tree node. Rows whose ``feature`` bin is at most ``cut`` go to node ``left``, the rest to ``left + 1``."""

    tree: int
    sizes: Sequence[int]
    left: int | None = None
    feature: int = 0
    cut: int = 255
    gain: float = -1.0


class _SplitPlan(NamedTuple):
    """The current trees and the nodes to split in one pass.

    The nodes start at index ``first`` and are grouped by tree. ``tried`` holds each node's candidate features.
    """

    left: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    depth: int
    first: int
    spans: dict[int, slice]
    tried: np.ndarray
    bins: int
    classes: int

    def zeros(self, tree: int) -> np.ndarray:
        """Allocate an empty histogram for a tree, indexed by candidate feature, node, class and bin."""
        return np.zeros(
            (*self.tried[:, self.spans[tree]].shape, self.classes, self.bins), np.int64
        )


def train_random_forest(
    examples: DataFrame, count: int, settings: RandomForestClassifier
) -> RandomForestClassificationModel:
    """Train a random forest on the continuous ``features`` and the ``label`` of all ``count`` examples.

    Each split considers ``sqrt(num_features)`` candidate features. ``settings`` provides the number of trees, maximum
    depth, maximum bins and seed. Sampling depends on each row's partition and its position in it.
    """
    spark = examples.sparkSession
    seed = settings.getSeed()
    row_hash = F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)).alias("lot")
    train_df = examples.select(
        vector_to_array("features").alias("values"),
        F.col("label").cast("double"),
        row_hash,
    )
    thresholds = _compute_bin_thresholds(train_df, count, settings.getMaxBins())
    num_classes = _get_num_classes(examples)
    with changed_settings(
        spark,
        {_BATCH_SETTING: str(min(_BLOCK_ROWS, _BLOCK_CELLS // len(thresholds) + 1))},
    ):
        binned_df = train_df.mapInArrow(
            partial(_bin_batches, thresholds, num_classes),
            "bins binary, labels binary, lots binary",
        )
        blocks_df = checkpoint_to_scratch(
            binned_df.repartition(compute_balanced_task_count(spark, count))
        )
    with changed_settings(spark, {_BATCH_SETTING: "4"}), eager_shuffle_cleanup(spark):
        nodes = _grow_trees(blocks_df, len(thresholds), num_classes, settings)
    _prune_redundant_splits(nodes)
    return _to_spark_model(spark, nodes, thresholds, settings)


def has_only_continuous_features(examples: DataFrame) -> bool:
    """Return whether no feature is marked as nominal. Nominal features need category-set splits, not thresholds."""
    return "nominal" not in examples.schema["features"].metadata.get("ml_attr", {}).get(
        "attrs", {}
    )


def _get_num_classes(examples: DataFrame) -> int:
    label_attr = examples.schema["label"].metadata.get("ml_attr", {})
    declared_classes = (
        2
        if label_attr.get("type") == "binary"
        else label_attr.get("num_vals") or len(label_attr.get("vals", ()))
    )
    return declared_classes or int(examples.agg(F.max("label")).first()[0]) + 1


def _compute_bin_thresholds(rows: DataFrame, count: int, bins: int) -> list[np.ndarray]:
    """Compute each feature's bin edges. As in Spark, they are quantiles of about ``_QUANTILE_ROWS`` sampled rows."""
    sample_df = rows.filter(F.pmod("lot", F.lit(count)) < _QUANTILE_ROWS)
    counts_df = (
        sample_df.select(F.posexplode("values").alias("feature", "value"))
        .groupBy("feature", "value")
        .count()
    )
    value_counts = (
        counts_df.groupBy("feature")
        .agg(F.sort_array(F.collect_list(F.array("value", "count"))))
        .collect()
    )
    return [
        _compute_bin_edges(*np.array(pairs).T, bins)
        for _, pairs in sorted(value_counts)
    ]


def _compute_bin_edges(values: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    edges, cumulative_counts = [], np.cumsum(counts)
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(edges) + 1) * cumulative_counts[-1] / bins
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
    return np.array(edges)


def _bin_batches(
    thresholds: Sequence[np.ndarray], classes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch["values"].flatten().to_numpy()
        labels = batch["label"].to_numpy(zero_copy_only=False)
        if not np.isfinite(values).all():
            raise ValueError("Features must not be NaN or infinite")
        if not np.isin(labels, np.arange(classes)).all():
            raise ValueError(f"Labels must be whole numbers from 0 to {classes - 1}")
        columns = values.reshape(len(labels), len(thresholds)).T
        bins = np.column_stack(
            [
                np.searchsorted(*pair).astype(np.uint8)
                for pair in zip(thresholds, columns)
            ]
        )
        block = {
            "bins": bins,
            "labels": labels.astype(np.int32),
            "lots": batch["lot"].to_numpy(),
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in block.items()}
        )


def _grow_trees(
    blocks_df: DataFrame, width: int, classes: int, settings: RandomForestClassifier
) -> list[_Node]:
    """Grow the trees breadth-first and return all nodes, ordered by level and then by tree.

    A level whose histograms exceed ``_PASS_CELLS`` cells takes several passes.
    """
    num_trees = settings.getNumTrees()
    num_bins = settings.getMaxBins()
    features_per_node = math.ceil(math.sqrt(width))
    rng = np.random.default_rng(settings.getSeed() % 2**64)
    multipliers = rng.integers(2**64, size=num_trees, dtype=np.uint64) | 1
    nodes_per_pass = max(_PASS_CELLS // (features_per_node * num_bins * classes), 1)
    num_partitions = min(
        num_trees, blocks_df.sparkSession.sparkContext.defaultParallelism
    )
    nodes = [_Node(tree, [0] * classes) for tree in range(num_trees)]
    level = range(num_trees)
    for depth in range(settings.getMaxDepth()):
        for start in level[::nodes_per_pass]:
            active_nodes = nodes[start : min(start + nodes_per_pass, level.stop)]
            candidate_features = np.column_stack(
                [
                    rng.choice(width, features_per_node, replace=False)
                    for _ in active_nodes
                ]
            )
            plan = _SplitPlan(
                *_build_routing_arrays(nodes),
                depth,
                start,
                _get_tree_spans(active_nodes),
                candidate_features,
                num_bins,
                classes,
            )
            histograms_df = blocks_df.mapInArrow(
                partial(_count, plan, multipliers),
                "tree bigint, cells binary, counts binary",
            )
            by_tree_df = histograms_df.repartitionById(
                num_partitions, F.col("tree").cast("int")
            )
            for split in sorted(
                by_tree_df.mapInArrow(
                    partial(_find_best_splits, plan), _SPLIT_SCHEMA
                ).collect()
            ):
                node = nodes[split.node]
                node.sizes = [
                    left + right for left, right in zip(split.left, split.right)
                ]
                if split.gain > 0:
                    node.left, node.feature, node.cut, node.gain = (
                        len(nodes),
                        split.feature,
                        split.cut,
                        split.gain,
                    )
                    nodes += [
                        _Node(node.tree, split.left),
                        _Node(node.tree, split.right),
                    ]
        level = range(level.stop, len(nodes))
    return nodes


def _build_routing_arrays(
    nodes: Sequence[_Node],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of each node's left child, split feature and split bin. A leaf points to itself."""
    left = np.array([node.left or index for index, node in enumerate(nodes)])
    return (
        left,
        np.array([node.feature for node in nodes]),
        np.array([node.cut for node in nodes], np.uint8),
    )


def _get_tree_spans(nodes: Sequence[_Node]) -> dict[int, slice]:
    spans, end = {}, 0
    for tree, group in groupby(node.tree for node in nodes):
        start, end = end, end + len(list(group))
        spans[tree] = slice(start, end)
    return spans


def _poisson_quantiles() -> np.ndarray:
    """Build a lookup table from a uniform ``_DRAW_BITS``-bit integer to a Poisson(1) bootstrap weight."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
    return np.searchsorted(
        cdf, (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
    ).astype(np.uint8)


def _bootstrap(
    lots: np.ndarray, multiplier: np.uint64, quantiles: np.ndarray
) -> np.ndarray:
    return quantiles.take((lots * multiplier >> 64 - _DRAW_BITS).view(np.int64))


def _count(
    plan: _SplitPlan, multipliers: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    histograms = {tree: plan.zeros(tree) for tree in plan.spans}
    quantiles = _poisson_quantiles()
    for block in (block for batch in batches for block in batch.to_pylist()):
        bins = np.frombuffer(block["bins"], np.uint8)
        row_hashes = np.frombuffer(block["lots"], np.uint64)
        labels = np.frombuffer(block["labels"], np.int32).astype(np.int64)
        for tree, span in plan.spans.items():
            bootstrap_weights = _bootstrap(row_hashes, multipliers[tree], quantiles)
            rows = np.flatnonzero(bootstrap_weights > 0)
            offsets = rows * (len(bins) // len(row_hashes))
            node_ids = np.full(len(rows), tree)
            for _ in range(plan.depth):
                node_ids = plan.left.take(node_ids) + (
                    bins.take(offsets + plan.feature.take(node_ids))
                    > plan.cut.take(node_ids)
                )
            node_ids -= plan.first + span.start
            if not (
                is_active := (node_ids >= 0) & (node_ids < span.stop - span.start)
            ).all():
                rows = rows[is_active]
                offsets = offsets[is_active]
                node_ids = node_ids[is_active]
            flat_indices = (node_ids * plan.classes + labels.take(rows)) * plan.bins
            weights = bootstrap_weights.take(rows).astype(np.int64)
            for counts, features in zip(histograms[tree], plan.tried[:, span]):
                np.add.at(
                    counts.ravel(),
                    flat_indices + bins.take(offsets + features.take(node_ids)),
                    weights,
                )
    for tree, counts in histograms.items():
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "tree": [tree],
                "cells": [flat_indices.tobytes()],
                "counts": [counts.take(flat_indices).tobytes()],
            }
        )


def _find_best_splits(
    plan: _SplitPlan, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    histograms = {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        if (tree := row["tree"]) not in histograms:
            histograms[tree] = plan.zeros(tree)
        histograms[tree].ravel()[
            np.frombuffer(row["cells"], np.int64)
        ] += np.frombuffer(row["counts"], np.int64)
    for tree, counts in histograms.items():
        span = plan.spans[tree]
        node_ids = np.arange(counts.shape[1])
        left = (
            counts.cumsum(axis=3)
            .transpose(1, 0, 3, 2)
            .reshape(len(node_ids), -1, plan.classes)
        )
        right = left[:, -1:] - left
        left_total = left.sum(axis=2)
        right_total = right.sum(axis=2)
        child_impurity = (
            left_total * _gini_impurity(left) + right_total * _gini_impurity(right)
        ) / np.maximum(left_total + right_total, 1)
        gains = np.where(
            (left_total > 0) & (right_total > 0),
            _gini_impurity(left[:, -1:]) - child_impurity,
            -1.0,
        )
        best = gains.argmax(axis=1)
        yield pa.record_batch(
            {
                "node": plan.first + span.start + node_ids,
                "feature": plan.tried[best // plan.bins, span.start + node_ids],
                "cut": best % plan.bins,
                "gain": gains[node_ids, best],
                "left": left[node_ids, best].tolist(),
                "right": right[node_ids, best].tolist(),
            }
        )


def _gini_impurity(sizes: np.ndarray) -> np.ndarray:
    proportions = sizes / np.maximum(sizes.sum(axis=-1, keepdims=True), 1)
    return (proportions * (1 - proportions)).sum(axis=-1)


def _majority_class(node: _Node) -> int:
    return node.sizes.index(max(node.sizes))


def _prune_redundant_splits(nodes: Sequence[_Node]) -> None:
    for node in reversed(nodes):
        if node.left:
            left, right = nodes[node.left : node.left + 2]
            if (
                not left.left
                and not right.left
                and _majority_class(left) == _majority_class(right)
            ):
                node.left = None


def _serialize_nodes(
    nodes: Sequence[_Node], trees: int, thresholds: Sequence[np.ndarray]
) -> Iterator[tuple]:
    """Yield the nodes in Spark's saved model format: IDs start at 0 in each tree, and parents precede children."""
    impurities = _gini_impurity(np.array([node.sizes for node in nodes])).tolist()
    for tree in range(trees):
        queue = [tree]
        for node_id, index in enumerate(queue):
            node, split_fields = nodes[index], (-1.0, -1, -1, (-1, [], -1))
            if node.left:
                split = node.feature, [thresholds[node.feature][node.cut]], -1
                split_fields = node.gain, len(queue), len(queue) + 1, split
                queue += [node.left, node.left + 1]
            yield tree, (
                node_id,
                _majority_class(node),
                impurities[index],
                node.sizes,
                sum(node.sizes),
                *split_fields,
            )


def _to_spark_model(
    spark: SparkSession,
    nodes: Sequence[_Node],
    thresholds: Sequence[np.ndarray],
    settings: RandomForestClassifier,
) -> RandomForestClassificationModel:
    """Build a Spark model by saving the trees in its format and loading them, as it has no public constructor."""
    num_trees = settings.getNumTrees()
    package = "org.apache.spark.ml.classification"
    dimensions = {
        "numFeatures": len(thresholds),
        "numClasses": len(nodes[0].sizes),
        "numTrees": num_trees,
    }
    forest_metadata = {
        "class": f"{package}.RandomForestClassificationModel",
        **dimensions,
    }
    tree_metadata = {
        "class": f"{package}.DecisionTreeClassificationModel",
        "sparkVersion": spark.version,
        "timestamp": 0,
    }
    tree_metadata |= {
        "paramMap": {"maxDepth": settings.getMaxDepth()},
        "defaultParamMap": {},
    }
    tree_rows = (
        (tree, json.dumps({**tree_metadata, "uid": f"{settings.uid}_{tree}"}), 1.0)
        for tree in range(num_trees)
    )
    tables = {
        "treesMetadata": table_from_rows(
            spark, tree_rows, "treeID int, metadata string, weights double"
        ),
        "data": table_from_rows(
            spark, _serialize_nodes(nodes, num_trees, thresholds), _NODE_SCHEMA
        ),
    }
    with ScratchFolder(spark, "forest") as folder:
        DefaultParamsWriter.saveMetadata(settings, folder.path, spark, forest_metadata)
        for name, table in tables.items():
            table.write.parquet(f"{folder.path}/{name}")
        return RandomForestClassificationModel.load(folder.path)
