"""A bagged regression forest, trained level by level from histograms aggregated in Spark.

The algorithm follows MLlib: Poisson bootstrap weights, 32 bins per feature, and splits that
minimise squared error. MLlib's trainer stores a weight and a node id per row and tree (about 1 KB
per row) and rewrites the node ids on every pass. Here each row stores only one byte per feature,
its target and a hash of its id. Bootstrap weights are derived from that hash, so they do not depend
on partitioning.

Trees become more similar as the dataset grows. Nodes with identical bounds contain the same rows,
even across trees, so those rows are filtered once and reweighted for each tree.

The weight and the weighted target are stored as the real and imaginary parts of a complex number,
so both are summed in a single operation.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import NotEnoughDataError
from shelfcast.scaling.scratch import materialize
from shelfcast.scaling.tasks import ship_module_by_value, compute_task_count

BINS = 32

# A tree is an array of nodes in level order. Bins above `cut` go to the right child, at `left + 1`.
# Leaf nodes have `left` set to 0.
NODE = np.dtype(
    [("depth", "i4"), ("total", "c16"), ("left", "i4")]
    + [("feature", "i4"), ("cut", "i4"), ("gain", "f8")]
)

# Sample size for computing bin edges, as in MLlib. The histograms still include every row.
_EDGE_ROWS = 10_000

# Sized for about 1 MB of rows per block and about 130 MB per task.
_BATCHES_PER_BLOCK = 5
_TASK_ROWS = 4_000_000

# Histograms for this many nodes use about 50 MB of memory.
_NODES_AT_ONCE = 2**13

# Rows are aggregated in chunks. Joint histograms of feature pairs are faster above a few hundred rows.
_CACHED_ROWS = 2**13
_PAIRED_FROM = 500
_ONES = np.ones(BINS, complex)

# Lookup table from a 16-bit random draw to a Poisson(1) bootstrap weight.
_POISSON_STEPS = np.cumsum([exp(-1) / factorial(k) for k in range(12)]) * 2**16
_WEIGHTS = np.searchsorted(_POISSON_STEPS, np.arange(2**16) + 0.5).astype(np.uint8)
_LOWEST_IN_BAG = int(np.flatnonzero(_WEIGHTS)[0])

_BLOCKS = "bins binary, targets binary, hashes binary"
_HISTOGRAMS = "tree bigint, cells binary, totals binary"


def train_forest(
    rows: DataFrame,
    inputs: Sequence[str],
    target: str,
    *,
    trees: int,
    max_depth: int,
    seed: int,
    partitions: int,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Train a forest and return its trees and the upper bin edges of each feature.

    `rows` must have an `id` column and is scanned three times. Each tree level then takes one pass
    over the binned rows, using at least `partitions` tasks. Partial histograms are shuffled by
    tree, and only the selected splits are collected to the driver.
    """
    spark, row_count = rows.sparkSession, rows.count()
    if not row_count:
        raise NotEnoughDataError("There are no rows to train on.")
    ship_module_by_value(__name__)
    numeric_cols = [F.col(name).cast("double") for name in (*inputs, target)]
    rows = rows.select(*numeric_cols, F.xxhash64("id", F.lit(seed)).alias("_hash"))
    sample = rows.orderBy("_hash").limit(_EDGE_ROWS).toArrow()
    edges = np.array([_compute_bin_edges(sample[name].to_numpy()) for name in inputs])
    blocks_df = rows.mapInArrow(partial(_bin_batches, edges), _BLOCKS)
    blocks_df = materialize(
        blocks_df.repartition(
            max(partitions, compute_task_count(spark, row_count, _TASK_ROWS))
        )
    )

    multipliers = (
        np.random.default_rng(seed % 2**64).integers(2**64, size=trees, dtype="u8") | 1
    )
    forest = {tree: np.zeros(1, NODE) for tree in range(trees)}
    num_tasks = min(trees, blocks_df.rdd.getNumPartitions())
    level_df = None
    for depth in range(max(max_depth, 1)):
        active_trees = {
            tree: nodes for tree, nodes in forest.items() if nodes["depth"][-1] == depth
        }
        if not active_trees:
            break
        broadcast_trees = spark.sparkContext.broadcast(active_trees)
        histograms_df = blocks_df.mapInArrow(
            partial(_build_histograms, broadcast_trees, multipliers, len(inputs)),
            _HISTOGRAMS,
        )
        if level_df is not None:
            histograms_df = histograms_df.union(level_df.drop("nodes"))
        level_df = materialize(
            _grow_level(
                histograms_df, num_tasks, broadcast_trees, len(inputs), max_depth
            )
        )
        for tree, nodes in level_df.select("tree", "nodes").collect():
            forest[tree] = np.frombuffer(nodes, NODE)
        broadcast_trees.unpersist()
    return list(forest.values()), edges


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute quantile bin edges at midpoints between `values`, padding unused bins with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) > BINS:
        selected = []
        cumulative_counts = np.cumsum(counts)
        for i in range(len(edges)):
            target_count = (len(selected) + 1) * len(values) / BINS
            if abs(cumulative_counts[i] - target_count) < abs(
                cumulative_counts[i + 1] - target_count
            ):
                selected.append(i)
        edges = edges[selected]
    return np.pad(edges, (0, BINS - len(edges)), constant_values=np.inf)


def _bin_batches(
    edges: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_BLOCK):
        *features, targets, hashes = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        if not all(np.isfinite(values).all() for values in (*features, targets)):
            raise ValueError(
                "A training row has a value that is missing or not finite."
            )
        bins = np.array(list(map(np.searchsorted, edges, features)), np.uint8)
        block = {
            "bins": _compress_array(bins),
            "targets": _compress_array(targets),
            "hashes": hashes.tobytes(),
        }
        yield pa.record_batch({name: [data] for name, data in block.items()})


def _build_histograms(
    forest: Broadcast,
    multipliers: np.ndarray,
    width: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's histograms for each tree, indexed by feature, node and bin.

    Only the smaller node of each sibling pair in the deepest level is aggregated.
    """
    rows = _decode_blocks(width, batches)
    if not len(rows):
        return
    is_smaller = {
        tree: _is_smaller_sibling(nodes) for tree, nodes in forest.value.items()
    }
    bounds = {
        tree: _node_bounds(nodes, width)[is_smaller[tree]]
        for tree, nodes in forest.value.items()
    }
    max_nodes = max(map(len, bounds.values()))
    trees_per_batch = min(max(_NODES_AT_ONCE // max_nodes, 1), len(bounds))
    buffer = np.empty((trees_per_batch * max_nodes, width, BINS), complex)
    for trees in batched(bounds, trees_per_batch):
        node_tree_ids = np.repeat(trees, [len(bounds[tree]) for tree in trees])
        histograms = buffer[: len(node_tree_ids)]
        histograms.fill(0)
        conditions = _build_condition_tree(
            np.concatenate([bounds[tree] for tree in trees])
        )
        for nodes, region_rows in _iter_regions(rows, conditions):
            histograms[nodes] = _histograms(
                region_rows, multipliers[node_tree_ids[nodes]]
            )[:, :width]
        for tree in trees:
            totals = np.zeros((width, len(is_smaller[tree]), BINS), complex)
            totals[:, is_smaller[tree]] = histograms[node_tree_ids == tree].swapaxes(
                0, 1
            )
            yield pa.record_batch(_filled_cells(tree, totals))


def _decode_blocks(width: int, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Decode a partition's blocks into one structured array, padded to an even feature count."""
    fields = [("hash", "u8"), ("target", "f8"), ("bins", "u1", width + width % 2)]
    blocks = [block for batch in batches for block in batch.to_pylist()]
    offsets = np.cumsum([0, *(len(block["hashes"]) // 8 for block in blocks)])
    rows = np.zeros(offsets[-1], np.dtype(fields, align=True))
    for block, block_rows in zip(blocks, np.split(rows, offsets[1:])):
        block_rows["bins"][:, :width] = (
            _decompress_array(block["bins"], "u1").reshape(width, -1).T
        )
        block_rows["target"] = _decompress_array(block["targets"], "f8")
        block_rows["hash"] = np.frombuffer(block["hashes"], "u8")
    return rows


def _node_bounds(nodes: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum and maximum bin of each feature for every node in the deepest level."""
    bounds = np.tile(np.uint8([0, BINS - 1]), (len(nodes), width, 1))
    for depth in range(nodes["depth"][-1]):
        parents = np.flatnonzero((nodes["depth"] == depth) & (nodes["left"] > 0))
        left, feature, split_bin = (
            nodes[name][parents] for name in ("left", "feature", "cut")
        )
        bounds[left] = bounds[left + 1] = bounds[parents]
        bounds[left, feature, 1], bounds[left + 1, feature, 0] = (
            split_bin,
            split_bin + 1,
        )
    return bounds[nodes["depth"] == nodes["depth"][-1]]


def _build_condition_tree(bounds: np.ndarray) -> dict:
    """Build a trie of `(feature, min_bin, max_bin)` range predicates.

    The None key lists the nodes that need no further filtering. The most selective features come
    first, so that nodes share the expensive filters.
    """
    spans = bounds[:, :, 1] - bounds[:, :, 0]
    feature_order = np.argsort(spans.sum(axis=0))
    root = {}
    for node, node_bounds in enumerate(bounds[:, feature_order]):
        subtree = root
        for feature, (min_bin, max_bin) in zip(
            feature_order.tolist(), node_bounds.tolist()
        ):
            if max_bin - min_bin < BINS - 1:
                subtree = subtree.setdefault((feature, min_bin, max_bin), {})
        subtree.setdefault(None, []).append(node)
    return root


def _iter_regions(
    rows: np.ndarray, conditions: dict
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield each group of nodes with identical bounds and its rows, skipping empty regions."""
    column_cache = {}
    for predicate, subtree in conditions.items():
        if predicate is None:
            yield subtree, rows
            continue
        feature, min_bin, max_bin = predicate
        if feature not in column_cache:
            column_cache[feature] = rows["bins"][:, feature].copy()
        # Bins are unsigned, so values below `min_bin` wrap around and also fail the comparison.
        (matching_indices,) = (
            column_cache[feature] - min_bin <= max_bin - min_bin
        ).nonzero()
        if len(matching_indices):
            yield from _iter_regions(_take_unchecked(rows, matching_indices), subtree)


def _histograms(rows: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Aggregate `rows` by tree, feature and bin, given one hash multiplier per tree.

    Large inputs are aggregated two features at a time into joint histograms, whose marginals give
    the per-feature totals.
    """
    width = rows["bins"].shape[1]
    use_pairs = len(rows) >= _PAIRED_FROM
    num_histograms, num_cells = (width // 2, BINS**2) if use_pairs else (width, BINS)
    totals = np.zeros((len(multipliers), num_histograms, num_cells), complex)
    for start in range(0, len(rows), _CACHED_ROWS):
        chunk = rows[start : start + _CACHED_ROWS]
        bins = chunk["bins"].T.copy()
        hashes = chunk["hash"].copy()
        row_stats = 1 + 1j * chunk["target"]
        cell_indices = (
            bins[::2] * np.uint16(BINS) + bins[1::2] if use_pairs else bins
        ).astype(np.intp)
        for tree_totals, multiplier in zip(totals, multipliers):
            draws = ((hashes * multiplier) >> np.uint64(48)).view(np.int64)
            weighted_stats = row_stats * _take_unchecked(_WEIGHTS, draws)
            for histogram, indices in zip(tree_totals, cell_indices):
                np.add.at(histogram, indices, weighted_stats)
    if not use_pairs:
        return totals
    totals = totals.reshape(-1, num_histograms, BINS, BINS)
    return np.stack([totals @ _ONES, _ONES @ totals], axis=2).reshape(-1, width, BINS)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]` using NumPy's fastest path. The indices must be in range."""
    return values.take(indices, mode="wrap")


def _grow_level(
    parts: DataFrame, num_tasks: int, forest: Broadcast, width: int, max_depth: int
) -> DataFrame:
    """Grow each tree by one level and return it with the parent histograms for sibling subtraction."""

    def merge_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals_by_tree = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            tree = row["tree"]
            index_deltas = _decompress_array(row["cells"], "u4")
            if tree not in totals_by_tree:
                totals_by_tree[tree] = np.zeros(
                    (width, len(_is_smaller_sibling(forest.value[tree])), BINS), complex
                )
            np.add.at(
                totals_by_tree[tree].ravel(),
                np.cumsum(index_deltas),
                _decompress_array(row["totals"], "c16"),
            )
        for tree, totals in totals_by_tree.items():
            nodes, parent_histograms = _split_nodes(
                forest.value[tree], totals, max_depth
            )
            yield pa.record_batch(
                {**_filled_cells(tree, parent_histograms), "nodes": [nodes.tobytes()]}
            )

    partitioned_df = parts.repartitionById(num_tasks, F.col("tree").cast("int"))
    return partitioned_df.mapInArrow(merge_and_split, f"{_HISTOGRAMS}, nodes binary")


def _split_nodes(
    nodes: np.ndarray, totals: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each node in the deepest level that has a positive gain. Ties go to the first feature."""
    larger_siblings = np.flatnonzero(~_is_smaller_sibling(nodes))
    totals[:, larger_siblings] -= totals[:, larger_siblings ^ 1]
    left = totals.cumsum(axis=2).swapaxes(0, 1).reshape(totals.shape[1], -1)
    node_totals = left[:, -1:]
    right = node_totals - left
    with np.errstate(invalid="ignore", divide="ignore"):
        mean_diff = left.imag / left.real - right.imag / right.real
        split_balance = left.real * right.real / node_totals.real**2
        gains = np.where(split_balance > 0, split_balance * mean_diff**2, 0)

    nodes = nodes.copy()
    level = nodes[-len(gains) :]
    level["total"] = node_totals[:, 0]
    parents = np.flatnonzero((gains.max(axis=1) > 0) & (level["depth"] < max_depth))
    best_splits = gains[parents].argmax(axis=1)
    level["feature"][parents], level["cut"][parents] = divmod(best_splits, BINS)
    level["gain"][parents] = gains[parents, best_splits]
    level["left"][parents] = len(nodes) + 2 * np.arange(len(parents))

    children = np.zeros(2 * len(parents), NODE)
    children["depth"] = level["depth"][0] + 1
    children["total"] = np.column_stack(
        [left[parents, best_splits], right[parents, best_splits]]
    ).ravel()
    parent_histograms = np.zeros((len(totals), len(children), BINS), complex)
    if (children["depth"] < max_depth).any():
        parent_histograms[:, ~_is_smaller_sibling(children)] = totals[:, parents]
    return np.concatenate([nodes, children]), parent_histograms


def _is_smaller_sibling(nodes: np.ndarray) -> np.ndarray:
    """Return a mask selecting the lower-weight node of each sibling pair in the deepest level.

    The other sibling's histogram is derived by subtraction from the parent's.
    """
    weights = nodes["total"][nodes["depth"] == nodes["depth"][-1]].real
    if len(weights) == 1:
        return np.array([True])
    is_left_smaller = weights[::2] <= weights[1::2]
    return np.column_stack([is_left_smaller, ~is_left_smaller]).ravel()


def _filled_cells(tree: int, totals: np.ndarray) -> dict[str, list]:
    """Serialise the non-empty histogram cells, delta-encoding their indices for better compression."""
    indices = np.flatnonzero(totals.real > 0)
    index_deltas = np.diff(indices, prepend=0).astype(np.uint32)
    return {
        "tree": [tree],
        "cells": [_compress_array(index_deltas)],
        "totals": [_compress_array(totals.take(indices))],
    }


def _compress_array(values: np.ndarray) -> bytes:
    """Compress `values` losslessly with zstd, byte-shuffling first because most bytes are zero."""
    byte_planes = values.view("u1").reshape(-1, values.itemsize).T.copy().ravel()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress_array(data: bytes, kind: str) -> np.ndarray:
    """Decompress the output of `_compress_array` into a flat array of dtype `kind`."""
    byte_planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), "u1"
    )
    return (
        np.column_stack(byte_planes.reshape(np.dtype(kind).itemsize, -1))
        .ravel()
        .view(kind)
    )
