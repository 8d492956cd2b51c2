"""Convert trained trees to an MLlib model, which scores in the JVM and can be saved and loaded."""

import json

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfcast.scaling.frames import create_small_df
from shelfcast.scaling.scratch import create_temporary_folder


def to_mllib_model(
    spark: SparkSession, trees: list[np.ndarray], edges: np.ndarray, **params: object
) -> RandomForestRegressionModel:
    """Write the output of `train_forest` in MLlib's format and load it as a model with `params`.

    Node variance is stored as NaN, since predictions and feature importances need only means and
    gains.
    """

    def build_metadata_json(class_name: str, **extra_params: object) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "uid": class_name,
                "timestamp": 0,
                "sparkVersion": spark.version,
                "paramMap": {"impurity": "variance", **params, **extra_params},
                "defaultParamMap": {},
                "numFeatures": len(edges),
                "numTrees": len(trees),
            }
        )

    model_dir = create_temporary_folder(spark)
    nodes = np.concatenate(trees)
    forest_params = {"numTrees": len(trees), "featureSubsetStrategy": "all"}
    forest_metadata = [
        (build_metadata_json("RandomForestRegressionModel", **forest_params),)
    ]
    create_small_df(spark, forest_metadata, "value string").coalesce(1).write.text(
        f"{model_dir}/metadata"
    )
    tree_metadata = [
        (tree, build_metadata_json("DecisionTreeRegressionModel"), 1.0)
        for tree in range(len(trees))
    ]
    tree_metadata_df = create_small_df(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.coalesce(1).write.parquet(f"{model_dir}/treesMetadata")

    columns = {
        "tree": np.repeat(np.arange(len(trees), dtype="i4"), list(map(len, trees))),
        "id": np.concatenate([np.arange(len(tree), dtype="i4") for tree in trees]),
        "weight": nodes["total"].real,
        "amount": nodes["total"].imag,
        "edge": edges[nodes["feature"], nodes["cut"]],
        **{name: nodes[name] for name in ("left", "feature", "gain")},
    }
    table = pa.table(
        {name: np.ascontiguousarray(values) for name, values in columns.items()}
    )
    is_internal = F.col("left") > 0
    nan = F.lit(float("nan"))
    node_data = F.struct(
        "id",
        F.zeroifnull(F.try_divide("amount", "weight")).alias("prediction"),
        nan.alias("impurity"),
        F.array("weight", "amount", nan).alias("impurityStats"),
        F.col("weight").cast("bigint").alias("rawCount"),
        F.when(is_internal, F.col("gain")).otherwise(-1.0).alias("gain"),
        F.when(is_internal, F.col("left")).otherwise(-1).alias("leftChild"),
        F.when(is_internal, F.col("left") + 1).otherwise(-1).alias("rightChild"),
        F.struct(
            F.when(is_internal, F.col("feature")).otherwise(-1).alias("featureIndex"),
            F.when(is_internal, F.array("edge"))
            .otherwise(F.array())
            .alias("leftCategoriesOrThreshold"),
            F.lit(-1).alias("numCategories"),
        ).alias("split"),
    )
    nodes_df = spark.createDataFrame(table).repartition("tree")
    nodes_df.select(
        F.col("tree").alias("treeID"), node_data.alias("nodeData")
    ).write.parquet(f"{model_dir}/data")
    return RandomForestRegressionModel.load(model_dir)
