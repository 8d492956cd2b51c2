"""Detect and remove training documents that overlap with a benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.positional_index import PositionalIndex, text_hash
from shelfcast.scaling.joins import broadcast_if_small


def measure_contamination(
    index: PositionalIndex, benchmark: DataFrame, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed row's overlap with `benchmark`, as defined by `PositionalIndex.search`.

    Returns `doc_id`, `n_words`, `n_hit` (the number of words in any match), `item_ids` (the
    distinct matching items, sorted as strings) and `contaminated`. A null text has no words. An
    item with a null id counts towards `n_hit` but is omitted from `item_ids`.

    Rows with a duplicate or null id are each evaluated on their own text, whatever its length.
    Other columns are ignored. An empty index returns no rows, and an empty benchmark has no hits.
    """
    matches = index.search(benchmark, window=window, slop=slop)
    match_stats = matches.groupBy(F.struct("doc_id", "text_hash").alias("row")).agg(
        _span_union_length(F.sort_array(F.collect_set(F.struct("start", "end")))).alias(
            "n_hit"
        ),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    docs = index.documents().withColumn("row", F.struct("doc_id", "text_hash"))
    return docs.join(match_stats, "row", "left").select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    index: PositionalIndex,
    benchmark: DataFrame,
    *,
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that match `benchmark`, keeping all columns. `index` must be built from `docs`."""
    matches = index.search(benchmark, window=window, slop=slop)
    hit_keys = matches.select(F.col("doc_id").alias("hit_id"), "text_hash").distinct()
    hit_keys = broadcast_if_small(hit_keys)
    join_condition = docs["doc_id"].eqNullSafe(hit_keys["hit_id"]) & (
        text_hash() == hit_keys["text_hash"]
    )
    return docs.join(hit_keys, join_condition, "left_anti")


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of `spans`, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        added_words = max_end - F.greatest(acc.reach, span.start)
        return F.struct(
            (acc.words + added_words).alias("words"), max_end.alias("reach")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("words"), zero.alias("reach")), merge_span
    ).words
