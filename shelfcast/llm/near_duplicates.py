"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification on shingle sets.

Texts with identical shingle sets are deduplicated first. The rest are assigned to one bucket per
band and linked in two passes, neither of which materializes all pairs in a bucket:

1. Each text selects its two best candidates by sketch distance. This is linear in the number of
   texts and connects nearly all of a duplicate cluster, regardless of its size.
2. Buckets that still span multiple components are searched exhaustively in tiles of bounded size.
   Pairs within one component are skipped, and tiles containing only such pairs are never generated.

Sketches are only used to select candidates. Every edge is verified against the full texts, which are
fetched only for candidate documents. Sketch comparison is still quadratic in a bucket with many
similar but unlinked texts; that work is distributed across tasks by tile.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.minhash import (
    SIGNATURE_SCHEMA,
    SimilaritySettings,
    hamming_distances,
)
from shelfcast.llm.texts import TextArray, apply_text_udf, sanitize_text
from shelfcast.scaling.joins import broadcast_if_small
from shelfcast.scaling.scratch import materialize


class BlockSize(NamedTuple):
    """Approximate number of texts and shingles per block of a bucket. A tile is a pair of blocks."""

    texts: int = 256
    shingles: int = 2**19


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept`.

    Words are split on whitespace, with A-Z lowercased. A text that is null or has no words has no
    shingles and is never linked. A row with a null id is not linked either: it is kept, with a null
    component. Rows that share an id are treated as one document with the edges of all their texts.

    Returns one row per input row, including duplicates, regardless of text length. Other columns
    are ignored. The similarity threshold is inclusive, and empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    signature = apply_text_udf(similarity.signatures, SIGNATURE_SCHEMA).alias("of")
    signatures = materialize(texts.select("node", signature).select("node", "of.*"))
    eligible = signatures.filter(F.col("node").isNotNull() & (F.col("n_shingles") > 0))
    first_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    ]
    canonical = materialize(
        eligible.groupBy("digest").agg(F.min("node").alias("node"), *first_aggs)
    )
    exact_matches = eligible.join(
        canonical.select("digest", F.col("node").alias("root")), "digest"
    )

    members = materialize(_bucket_members(canonical, block))
    candidate_pairs = _best_candidate_pairs(members, similarity)
    initial_components = connected_components(
        _verify_candidates(candidate_pairs, texts, similarity)
    )
    unresolved = _unresolved_groups(members, initial_components, similarity)
    edges = initial_components.union(_verify_candidates(unresolved, texts, similarity))
    components = connected_components(edges.union(exact_matches.select("node", "root")))

    return signatures.join(components, "node", "left").select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.coalesce("root", "node").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Remove near-duplicate rows from `docs`, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    doc_counts = (
        find_near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize(
        doc_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select(F.col("doc_id").alias("listed")))
        return docs.join(ids, docs["doc_id"] == ids["listed"], how)

    deduped = filter_by_ids(duplicate_ids.filter("kept"), "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return filter_by_ids(duplicate_ids, "left_anti").union(deduped)


def _bucket_members(canonical: DataFrame, block: BlockSize) -> DataFrame:
    """Return one row per text and non-singleton bucket. `load` is the fraction of a block it fills."""
    load = F.greatest(F.lit(1 / block.texts), F.col("n_shingles") / block.shingles)
    with_load = canonical.withColumn("load", F.least(load, F.lit(1.0)))
    entries = with_load.select("node", "load", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("load").alias("total")
    )
    shared_buckets = buckets.filter(F.col("n") > 1).select(
        "bucket", F.ceil("total").alias("blocks")
    )
    sketches = canonical.select("node", "n_shingles", "sketch")
    # Checkpoint because Spark cannot split a skewed bucket in a join that follows an aggregation.
    return entries.join(materialize(shared_buckets), "bucket").join(sketches, "node")


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), num_blocks)


class _Tile(NamedTuple):
    """Sorted node ids, their pairwise sketch distances and a mask of cross-component candidate pairs."""

    nodes: np.ndarray
    distances: np.ndarray
    plausible: np.ndarray


def _group_by_tile(members: DataFrame, *tile_keys: Column) -> DataFrame:
    """Collect the `members` of each tile. Hashing the tile key spreads a bucket's tiles across tasks."""
    member = F.struct("node", "component", "n_shingles", "sketch")
    grouped = members.groupBy(F.xxhash64("bucket", *tile_keys))
    tiles = grouped.agg(F.collect_list(member).alias("members"))
    return tiles.filter(F.size("members") > 1).select(
        F.sort_array("members").alias("members")
    )


def _iter_candidate_tiles(
    batch: pa.RecordBatch, similarity: SimilaritySettings
) -> Iterator[_Tile]:
    """Yield the tiles in a batch of `_group_by_tile` rows that contain a candidate pair."""
    node, component, size, sketch = batch["members"].flatten().flatten()
    nodes = node.to_numpy()
    components = component.to_numpy()
    sizes = size.to_numpy()
    sketches = (
        TextArray.of(sketch)
        .data.view(np.uint64)
        .reshape(-1, similarity.sketch_bits // 64)
    )
    for start, end in pairwise(batch["members"].offsets.to_pylist()):
        distances = hamming_distances(sketches[start:end])
        cross_component = components[start:end, None] != components[start:end]
        is_candidate = cross_component & similarity.plausible(
            distances, sizes[start:end]
        )
        if is_candidate.any():
            yield _Tile(nodes[start:end], distances, is_candidate)


def _best_candidate_pairs(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Pair each text with its nearest neighbour and its lowest-id high-confidence candidate."""
    likely_threshold = similarity.odd_bits(-1.0)

    def select_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = []
            for nodes, distances, is_candidate in _iter_candidate_tiles(
                batch, similarity
            ):
                distances = np.where(
                    is_candidate, distances, similarity.sketch_bits + 1
                )
                likely_match = (distances <= likely_threshold) | np.eye(
                    len(nodes), dtype=bool
                )
                closest = nodes[distances.argmin(axis=1)]
                lowest = nodes[likely_match.argmax(axis=1)]
                selected = np.array((nodes, distances.min(axis=1), closest, lowest))
                candidates.append(selected[:, is_candidate.any(axis=1)])
            if candidates:
                columns = list(np.concatenate(candidates, axis=1))
                yield pa.record_batch(
                    columns, names=["node", "distance", "closest", "lowest"]
                )

    blocks = _group_by_tile(
        members.withColumn("component", F.col("node")), _assign_block(F.col("blocks"))
    )
    candidates = blocks.mapInArrow(
        select_candidates, "node long, distance long, closest long, lowest long"
    )
    partners = F.array(F.min(F.struct("distance", "closest")).closest, F.min("lowest"))
    selected = candidates.groupBy("node").agg(partners.alias("partners"))
    pairs = selected.select("node", F.explode("partners").alias("partner")).filter(
        "node != partner"
    )
    return pairs.select(F.sort_array(F.array("node", "partner")).alias("nodes"))


def _unresolved_groups(
    members: DataFrame, components: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the nodes in each tile that have a candidate match in another component.

    A bucket's largest component gets dedicated blocks, numbered after those of all other texts.
    These are paired only with the other texts' blocks, never with each other.
    """
    labelled = members.join(components, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("root", "node")).drop(
        "root", "blocks"
    )
    # Sum as decimals so that block counts do not depend on row order.
    load = F.sum(F.col("load").cast("decimal(8,7)")).alias("load")
    component_loads = labelled.groupBy("bucket", "component").agg(load)
    buckets = component_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "component")).component.alias("largest"),
        F.ceil(F.max("load")).cast("long").alias("own"),
        F.ceil(F.sum("load") - F.max("load")).cast("long").alias("others"),
    )
    n_largest = F.col("own")
    n_other = F.col("others")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(in_largest, n_other + _assign_block(n_largest)).otherwise(
        _assign_block(n_other)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_other).otherwise(n_other + n_largest) - 1
    )
    replicated = labelled.join(
        materialize(buckets.filter(n_other > 0)), "bucket"
    ).select("*", block.alias("block"), F.explode(partner_blocks).alias("partner"))

    def find_unresolved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = [
                t.nodes[t.plausible.any(axis=1)]
                for t in _iter_candidate_tiles(batch, similarity)
            ]
            yield pa.record_batch({"nodes": pa.array(groups, pa.list_(pa.int64()))})

    tiles = _group_by_tile(
        replicated, F.least("block", "partner"), F.greatest("block", "partner")
    )
    return tiles.mapInArrow(find_unresolved, "nodes array<long>")


def _verify_candidates(
    groups: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compare full shingle sets in each group of `nodes` and return node-to-root edges for the matches."""
    group_id = F.unhex(F.md5(F.col("nodes").cast("string"))).alias("group")
    group_nodes = materialize(
        groups.distinct().select(group_id, F.explode("nodes").alias("node"))
    )
    candidate_texts = texts.join(broadcast_if_small(group_nodes), "node")
    member = F.struct("node", sanitize_text().alias("text"))

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for group in batch["members"]:
                node, text = group.values.flatten()
                nodes = node.to_numpy()
                roots = nodes[_component_roots(similarity.confirmed(text))]
                edges.append(np.array((nodes, roots))[:, nodes != roots])
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), names=["node", "root"]
            )

    grouped = candidate_texts.groupBy("group").agg(
        F.sort_array(F.collect_set(member)).alias("members")
    )
    return grouped.select("members").mapInArrow(build_edges, "node long, root long")


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's component, given a symmetric boolean adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        min_labels = np.minimum(min_labels, labels)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
