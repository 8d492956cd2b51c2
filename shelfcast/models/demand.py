"""Train, save and load the linear regression and random forest models of units sold."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import MissingInputError
from shelfcast.functions.rounding import clip_at_zero
from shelfcast.models.forest import train_forest
from shelfcast.models.forest_model import to_mllib_model
from shelfcast.models.linear import LinearModel
from shelfcast.operators import features
from shelfcast.operators.features import FEATURES, SEED, TARGET
from shelfcast.scaling.frames import create_small_df
from shelfcast.scaling.scratch import materialize, stored_compactly
from shelfcast.session import run_concurrently
from shelfcast.sources import files

LINEAR = "LinearRegression"
FOREST = "RandomForest"
PREDICTION_COLUMNS = {LINEAR: "lr_predicted", FOREST: "rf_predicted"}

_CODES = "label_codes"
_VECTOR = "features"
_DEEPEST = 30
_SORTED_FEATURES = 2


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Every split considers all features.

    The same rows and settings give the same forest on any cluster. `partitions` is the minimum
    number of tasks. More are used as the row or core count grows, without affecting the trees.
    """

    trees: int = 100
    max_depth: int = 10
    seed: int = SEED
    partitions: int = 8


STANDARD_FOREST = ForestSettings()


@dataclass(frozen=True)
class TrainingData:
    """A fact table's model rows with all twelve features, and the label codes used to encode them."""

    rows: DataFrame
    codes: DataFrame

    @classmethod
    def derive(cls, sales: DataFrame, *, include_current: bool = True) -> TrainingData:
        """Build features from `sales` lazily, so they are recomputed on every read."""
        codes = materialize(features.build_label_codes(sales))
        rows = features.build_model_rows(sales, include_current=include_current).drop(
            "product_id"
        )
        rows = rows.withColumn("held_out", features.is_held_out())
        return cls(features.with_all_features(rows, codes), codes)

    def for_fitting(self) -> TrainingData:
        """Select only the rows and columns needed for training, leaving `test` empty."""
        return TrainingData(
            self.train.select("id", *FEATURES, TARGET, "held_out"), self.codes
        )

    def checkpointed(self) -> TrainingData:
        """Return a checkpointed copy for callers that read the data more than once."""
        return TrainingData(stored_compactly(self.rows), self.codes)

    @property
    def train(self) -> DataFrame:
        """The training split: all rows that are not held out."""
        return self.rows.filter("NOT held_out")

    @property
    def test(self) -> DataFrame:
        """The test split: the held-out 20% of rows."""
        return self.rows.filter("held_out")


@dataclass(frozen=True)
class DemandModels:
    """One or both fitted models, with the label codes used in training.

    `settings` holds the forest's hyperparameters, and `sales_version` is the version of the stored
    fact table at training time.
    """

    codes: DataFrame
    linear: LinearModel | None = None
    forest: RandomForestRegressionModel | None = None
    settings: ForestSettings | None = None
    sales_version: int = 0

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        codes: DataFrame,
        forest: ForestSettings = STANDARD_FOREST,
    ) -> DemandModels:
        """Fit both models concurrently on `train`, a subset of `TrainingData.rows`."""
        fit_tasks = [partial(fit_linear, train), partial(fit_forest, train, forest)]
        return cls(codes, *run_concurrently(train.sparkSession, fit_tasks), forest)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add each model's prediction, clipped at 0, to rows that have the twelve features."""
        if self.linear:
            predicted = clip_at_zero(self.linear.prediction())
            rows = rows.withColumn(PREDICTION_COLUMNS[LINEAR], predicted)
        if self.forest:
            scored = self.forest.transform(
                _assemble_features(_sort_for_cache_locality(rows, self.forest))
            )
            predicted = clip_at_zero("prediction").alias(PREDICTION_COLUMNS[FOREST])
            rows = scored.select(*rows.columns, predicted)
        return rows

    def save(self, path: str) -> None:
        """Replace the models at `path`. Readers see the old version until the new one commits."""
        spark = self.codes.sparkSession
        commit_log = files.CommitLog(spark, f"{path}/journal")
        version, _ = commit_log.latest()
        dir_name = f"v{version + 1:08d}-{uuid4().hex[:12]}"
        version_dir = f"{path}/data/{dir_name}"
        artifacts = [_CODES]
        self.codes.write.parquet(f"{version_dir}/{_CODES}")
        if self.linear:
            self.linear.terms(spark).coalesce(1).write.parquet(
                f"{version_dir}/{LINEAR}"
            )
            artifacts.append(LINEAR)
        if self.forest:
            self.forest.save(f"{version_dir}/{FOREST}")
            artifacts.append(FOREST)
        entry = {
            "paths": [dir_name],
            "parts": artifacts,
            "settings": self.settings and asdict(self.settings),
            "sales_version": self.sales_version,
        }
        commit_log.add(entry, after=version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DemandModels:
        """Load the latest models at `path`. Raises `MissingInputError` if an artifact is missing."""
        version, entry = files.CommitLog(spark, f"{path}/journal").latest()
        if not version:
            raise MissingInputError(f"There are no models at {path}. Train them first.")
        paths = {
            name: f"{path}/data/{entry['paths'][0]}/{name}" for name in entry["parts"]
        }
        for name, artifact_path in paths.items():
            files.require(spark, artifact_path, f"the saved {name}")
        return cls(
            spark.read.parquet(paths[_CODES]),
            (
                LinearModel.from_terms(spark.read.parquet(paths[LINEAR]))
                if LINEAR in paths
                else None
            ),
            (
                RandomForestRegressionModel.load(paths[FOREST])
                if FOREST in paths
                else None
            ),
            entry["settings"] and ForestSettings(**entry["settings"]),
            entry["sales_version"],
        )


def fit_linear(train: DataFrame) -> LinearModel:
    """Fit least squares on the twelve features, with an intercept and no regularisation."""
    return LinearModel.fit(train, FEATURES, TARGET)


def fit_forest(
    train: DataFrame, settings: ForestSettings = STANDARD_FOREST
) -> RandomForestRegressionModel:
    """Fit a bagged regression forest on the twelve features.

    Each tree draws bootstrap weights for all rows based on their ids, so the result does not
    depend on the input's ordering or partitioning.
    """
    if settings.trees < 1 or not 0 <= settings.max_depth <= _DEEPEST:
        raise ValueError(
            f"A forest needs a tree or more, and a depth from 0 to {_DEEPEST}."
        )
    trees, edges = train_forest(train, FEATURES, TARGET, **asdict(settings))
    params = {"labelCol": TARGET, "maxDepth": settings.max_depth, "seed": settings.seed}
    return to_mllib_model(train.sparkSession, trees, edges, **params)


def feature_importance(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> DataFrame:
    """Return each feature's share of the forest's squared error reduction, in ascending order."""
    scores = zip(FEATURES, forest.featureImportances.toArray())
    return create_small_df(spark, scores, "feature string, importance double").orderBy(
        "importance"
    )


def _sort_for_cache_locality(
    rows: DataFrame, forest: RandomForestRegressionModel
) -> DataFrame:
    """Sort each partition by the most important features. Streaming input cannot be sorted.

    Adjacent rows then follow the same tree branches, which stay in the CPU cache. The whole forest
    would not fit in it.
    """
    if rows.isStreaming:
        return rows
    ranked = sorted(zip(forest.featureImportances.toArray(), FEATURES), reverse=True)
    return rows.sortWithinPartitions(*(name for _, name in ranked[:_SORTED_FEATURES]))


def _assemble_features(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol=_VECTOR).transform(rows)
