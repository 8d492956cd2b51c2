"""Streaming job that scores what-if scenario requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.models.demand import DemandModels
from shelfcast.models.scenarios import score_scenarios
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import runner


def answer_scenarios(
    warehouse: Warehouse, requests: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Score each request and append its result to `scenario_answers` exactly once.

    The saved models are loaded before the stream starts. Restart it to pick up newer ones.
    """
    models = DemandModels.load(warehouse.spark, warehouse.demand_models_path)
    results_table = warehouse.scenario_answers

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Repartition because a micro-batch is often a single file and would be scored by one task.
        num_partitions = warehouse.spark.sparkContext.defaultParallelism
        unscored_df = results_table.unseen(batch_df, "scenario_id").repartition(
            num_partitions, "scenario_id"
        )
        results_table.append(score_scenarios(models, unscored_df))

    return runner.start(warehouse, "scenario_answers", requests, process_batch, every)
