"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ConfigurationError


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/shelfcast-{uuid4().hex}"


def create_temporary_folder(spark: SparkSession) -> str:
    """Create a directory at a `new_scratch_path` that is deleted when the application exits."""
    temp_dir = new_scratch_path(spark)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def stored_compactly(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as temporary Parquet files, which are far smaller than a checkpoint."""
    path = f"{create_temporary_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, freezing its contents and partitioning."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
