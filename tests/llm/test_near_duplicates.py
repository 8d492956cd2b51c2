"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.components import connected_components
from shelfcast.llm.minhash import SimilaritySettings, hamming_distances
from shelfcast.llm.near_duplicates import (
    BlockSize,
    drop_near_duplicates,
    find_near_duplicates,
)
from shelfcast.scaling.frames import create_small_df
from tests.llm.corpus import (
    ascii_lower,
    blank_split,
    documents,
    collect_sorted_by_id,
    prose,
    table,
)
from tests.support import assert_same_rows, values


def reference_connected_components(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def reference_duplicate_groups(texts, shingle_size):
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + bool(words))
        }
        for words in map(blank_split, map(ascii_lower, texts))
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= 80 * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(len(shingles), edges)
    return [(n, len(shingles[n]), root, n == root) for n, root in enumerate(roots)]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = str(rng.random())
    return " ".join(words)


def test_query_matches_pairwise_reference(spark, corpus_dir, corpus_texts):
    actual = collect_sorted_by_id(queries.near_duplicate_groups(spark, corpus_dir))
    assert list(map(tuple, actual)) == reference_duplicate_groups(corpus_texts, 4)


@pytest.mark.parametrize("block", [BlockSize(), BlockSize(texts=12, shingles=1000)])
def test_large_clusters_near_threshold_match_reference(spark, as_if_huge, block):
    rng = Random(0)
    texts = [
        apply_random_edits(prose(0, 120), rng.randint(1, 4), rng) for _ in range(120)
    ]
    texts += [f"{prose(1, 100)} {prose(n + 10, rng.randint(9, 20))}" for n in range(60)]
    texts += [prose(2, 120)] * 30
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rng.shuffle(texts)
    actual = collect_sorted_by_id(
        find_near_duplicates(documents(spark, texts), block=block)
    )
    assert list(map(tuple, actual)) == reference_duplicate_groups(texts, 5)


def test_jaccard_threshold_is_inclusive_and_short_texts_must_be_equal(spark):
    words = prose(0, 104).split()
    texts = [" ".join(part) for part in (words, words[:84], words[21:])] + [
        "A  b",
        "a b",
        "a b c",
    ]
    actual = collect_sorted_by_id(find_near_duplicates(documents(spark, texts)))
    assert [row[1:3] for row in actual] == [
        (100, 0),
        (80, 0),
        (79, 2),
        (1, 3),
        (1, 3),
        (1, 5),
    ]


def test_sketch_distances_at_threshold_match_predicted_mean_and_std():
    similarity = SimilaritySettings(shingle_words=1)
    distances = []
    for pair_id in range(400):
        texts = [
            " ".join(f"{pair_id}-{n}" for n in range(start, start + 90))
            for start in (0, 10)
        ]
        sketches = b"".join(
            similarity.signatures(pa.array(texts)).field("sketch").to_pylist()
        )
        distances.append(
            hamming_distances(np.frombuffer(sketches, np.uint64).reshape(2, -1))[0, 1]
        )
    assert np.mean(distances) == pytest.approx(similarity.odd_bits(0), rel=0.03)
    expected_std = similarity.odd_bits(1) - similarity.odd_bits(0)
    assert np.std(distances) == pytest.approx(expected_std, rel=0.15)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    expected_rows = [
        (-5, prose(0)),
        (3, prose(1)),
        (4, ""),
        (5, ""),
        (6, None),
        (None, prose(0)),
    ]
    docs = table(
        spark,
        "documents",
        [*expected_rows, (1, prose(0) + " more"), (3, prose(1)), (6, None)],
    )
    assert_same_rows(
        drop_near_duplicates(docs), table(spark, "documents", expected_rows)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(0)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((399, n) for n in range(200, 399)), (7, 7)]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)]
    components_df = connected_components(
        create_small_df(spark, edges, "node long, root long")
    )
    roots = reference_connected_components(700, edges)
    assert sorted(values(components_df)) == [
        (n, root) for n, root in enumerate(roots) if n != root
    ]
