"""Skew-tolerant joins that measure a table's size before broadcasting it."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BROADCAST_LIMIT = "spark.shelfcast.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20

# A hot key accounts for more than this fraction of the rows, so there are at most 1,000 of them.
_FREQUENT_SHARE = 0.001

# The Bloom filter has at most 2**20 64-bit words, and each key sets three bits in one word.
_FILTER_WORD_BITS = 20
_BITS_PER_KEY = 3


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` fits within `spark.shelfcast.broadcastBytes`. Assumes a flat schema."""
    limit = int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_BYTES))
    )
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    fixed_bytes = F.lit(16 * (len(rows.columns) + 1))
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in string_cols), fixed_bytes
    )
    return rows.select(F.zeroifnull(F.sum(row_bytes))).first()[0] <= limit


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to `rows` if it fits the limit. Otherwise the join shuffles as usual."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def look_up(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join `rows` to `lookup_df`, which must be unique on `key`.

    A small lookup table is broadcast. A larger one uses a shuffle join, except for hot keys: their
    few lookup rows are broadcast, so a best seller's rows are never shuffled to a single task.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, "left")
    hot_keys = rows.stat.freqItems([key], _FREQUENT_SHARE).first()[0]
    is_hot_key = F.col(key).isNull() | F.col(key).isin(
        [k for k in hot_keys if k is not None]
    )
    hot_df = rows.filter(is_hot_key).join(
        F.broadcast(lookup_df.filter(is_hot_key)), key, "left"
    )
    return hot_df.unionByName(rows.filter(~is_hot_key).join(lookup_df, key, "left"))


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `rows` with a Bloom filter built from `keys_df`, without shuffling `rows`.

    The key columns must have the same types on both sides. Rows with the same key are all kept or
    all dropped. Every match is kept; false positives are rare below ten million keys.
    """
    return _join_bloom_filter(rows, keys_df, "left_semi")


def listed(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys_df`, shuffling only the rows that pass `prefilter_by_keys`."""
    if fits_broadcast(keys_df):
        return rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    # Equal values of different types hash differently, so prefilter only when the types match.
    if set(keys_df.dtypes) <= set(rows.dtypes):
        rows = prefilter_by_keys(rows, keys_df)
    return rows.join(keys_df, keys_df.columns, "left_semi")


def unlisted(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join `rows` to `keys_df`, shuffling only the rows that pass `prefilter_by_keys`."""
    if fits_broadcast(keys_df):
        return rows.join(F.broadcast(keys_df), keys_df.columns, "left_anti")
    false_positives = prefilter_by_keys(rows, keys_df).join(
        keys_df, keys_df.columns, "left_anti"
    )
    return false_positives.unionByName(_join_bloom_filter(rows, keys_df, "left_anti"))


def _join_bloom_filter(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    key_hash = F.xxhash64(*keys_df.columns)
    one = F.lit(1).cast("bigint")
    word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    offsets = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bit_masks = [F.call_function("shiftleft", one, offset) for offset in offsets]
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        key_mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(F.broadcast(bloom_df), may_match, how)
