"""Score planners' what-if scenarios with the demand models."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.rounding import round_to_units
from shelfcast.models.demand import FOREST, LINEAR, PREDICTION_COLUMNS, DemandModels
from shelfcast.operators.features import (
    FEATURES,
    HISTORY_FEATURES,
    LABEL_FEATURES,
    with_all_features,
)

# Valid range (inclusive) for a scenario's lag and rolling features.
HISTORY_RANGE = (0, 500)


def score_scenarios(models: DemandModels, scenarios: DataFrame) -> DataFrame:
    """Return each scenario's `status` and both models' predictions, rounded to whole units.

    The status is 'invalid' if a value is null or out of range, and 'unknown_label' if the branch or
    category was not seen in training. Predictions are null in both cases.
    """
    input_checks = [
        F.col(name).isNotNull() for name in (*LABEL_FEATURES, "scenario_date")
    ]
    input_checks += [F.col(name).between(*HISTORY_RANGE) for name in HISTORY_FEATURES]
    label_checks = [F.col(name).isNotNull() for name in LABEL_FEATURES.values()]
    is_valid = reduce(operator.and_, input_checks)
    has_known_labels = reduce(operator.and_, label_checks)
    status = (
        F.when(is_valid & has_known_labels, "scored")
        .when(is_valid, "unknown_label")
        .otherwise("invalid")
    )
    features_df = with_all_features(scenarios, models.codes, "scenario_date")

    # Zero-fill the features of rejected scenarios so that all rows are processed in a single pass.
    is_scored = F.col("status") == "scored"
    inputs_df = features_df.withColumn("status", status).withColumns(
        {name: F.when(is_scored, F.col(name)).otherwise(0) for name in FEATURES}
    )
    return models.predict(inputs_df).select(
        "scenario_id",
        "status",
        F.when(is_scored, round_to_units(PREDICTION_COLUMNS[LINEAR])).alias("lr_units"),
        F.when(is_scored, round_to_units(PREDICTION_COLUMNS[FOREST])).alias("rf_units"),
    )
