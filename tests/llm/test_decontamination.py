"""Test phrase and proximity search against a brute-force reference implementation."""

from random import Random

import pytest

from shelfcast.llm import queries
from shelfcast.llm.decontamination import measure_contamination, drop_contaminated
from shelfcast.llm.positional_index import PositionalIndex
from tests.llm.corpus import run_corpus_sql, documents, collect_sorted_by_id, table
from tests.support import assert_same_rows


def reference_hits(doc_words, item_words, window, slop):
    hit_positions = set()
    for phrase_start in range(max(len(item_words) - window, 0) + bool(item_words)):
        phrase = item_words[phrase_start : phrase_start + window]
        for start in (pos for pos, word in enumerate(doc_words) if word == phrase[0]):
            matched = 0
            for pos in range(start, min(start + len(phrase) + slop, len(doc_words))):
                matched += doc_words[pos] == phrase[matched]
                if matched == len(phrase):
                    hit_positions.update(range(start, pos + 1))
                    break
    return hit_positions


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_corpus_sql(corpus_dir, queries.BENCHMARK_OVERLAP_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, corpus_dir), expected)


@pytest.mark.parametrize(("window", "slop"), [(5, 0), (1, 0), (5, 1), (6, 3)])
def test_search_matches_reference_across_segments_and_query_blocks(
    spark, tmp_path, window, slop
):
    rng = Random(slop)
    texts = [rng.choices("aaabbcd", k=rng.randrange(30)) for _ in range(150)]
    items = [
        rng.choices("aabbcde", k=length)
        for length in (0, 3, 4, 5, 5, 6, 7, 9, 9, 12, 14)
    ]
    docs = documents(spark, map(" ".join, texts))
    index = PositionalIndex.build(docs, str(tmp_path / "index"), segment_bytes=300)
    benchmark_df = table(spark, "benchmark", list(enumerate(map(" ".join, items))))
    expected_hits = [
        [reference_hits(words, item, window, slop) for item in items] for words in texts
    ]

    spans = index.search(
        benchmark_df, window=window, slop=slop, block_bytes=100
    ).collect()
    actual_hits = [
        (s.doc_id, int(s.item_id), pos) for s in spans for pos in range(s.start, s.end)
    ]
    assert sorted(actual_hits) == [
        (doc, item, pos)
        for doc, by_item in enumerate(expected_hits)
        for item, positions in enumerate(by_item)
        for pos in sorted(positions)
    ]
    report = collect_sorted_by_id(
        measure_contamination(index, benchmark_df, window=window, slop=slop)
    )
    assert [(row.n_hit, row.item_ids) for row in report] == [
        (
            len(set().union(*by_item)),
            sorted(str(n) for n, positions in enumerate(by_item) if positions),
        )
        for by_item in expected_hits
    ]


def test_drops_contaminated_rows_by_text_regardless_of_id(spark, tmp_path):
    clean_rows = [(1, "red"), (None, "fox"), (2, None), (3, "RÉD fox"), (3, "RÉD fox")]
    docs = table(
        spark, "documents", [(1, "a Red, FOX!"), (None, "réd-fox"), *clean_rows]
    )
    index = PositionalIndex.build(docs, str(tmp_path / "index"))
    benchmark_df = table(
        spark, "benchmark", [(1, "red fox"), (None, "réd fox"), (2, "...")]
    )
    assert_same_rows(
        drop_contaminated(docs, index, benchmark_df),
        table(spark, "documents", clean_rows),
    )
    assert_same_rows(drop_contaminated(docs, index, benchmark_df.limit(0)), docs)
