"""Helpers to read and sample corpus tables and materialize intermediates in shared storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.scaling.scratch import new_scratch_path
from shelfcast.sources.files import require


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`. Raises `MissingInputError` if it does not exist."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    require(spark, path, f"the table {name}")
    return spark.read.parquet(path)


def sample_by_id(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample up to `size` rows, ordered by a hash of `doc_id` and independent of partitioning.

    Pre-filters to about `2 * size` rows, since each task would otherwise send its own top `size`.
    """
    sample_key = F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5
    candidates_df = df.filter(sample_key * df.count() <= 2 * size + 100)
    return candidates_df.orderBy(sample_key, *df.columns).limit(size)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch storage as Parquet and read it back so Spark knows its size."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
