"""Resumable nightly pipeline: ingest, aggregation, training and export.

A stage records its input version and settings once all its outputs are written. It is skipped while
those are unchanged, so a restart reruns only unfinished stages and a new feed reruns all of them.
"""

import logging
from collections.abc import Callable, Collection
from typing import Any

from shelfcast.models.demand import STANDARD_FOREST, ForestSettings
from shelfcast.plans import aggregation, ingest, reporting, training
from shelfcast.sources import inputs
from shelfcast.sources.exports import Export
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INGEST = "load_branch_feed"
AGGREGATE = "refresh_summaries"
TRAIN = "train_demand_models"
EXPORT = "export_report_tables"
STAGES = (INGEST, AGGREGATE, TRAIN, EXPORT)


def run_stages(
    warehouse: Warehouse,
    data_dir: str,
    stages: Collection[str] = STAGES,
    *,
    forest: ForestSettings = STANDARD_FOREST,
    export_format: str = "csv",
    force: bool = False,
) -> list[str]:
    """Run the requested `stages` that are out of date, in pipeline order, and return their names.

    Only the ingest stage reads `data_dir`. Downstream stages read the fact table it writes.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"Unknown stages {sorted(unknown)}. Choose from {STAGES}.")
    spark, executed_stages = warehouse.spark, []

    def run_stage(
        stage: str,
        source_version: str,
        job: Callable[..., None],
        df: Any,
        *settings: Any,
    ) -> None:
        journal = warehouse.stage_journal(stage)
        journal_version, last_entry = journal.latest()
        expected_entry = {"source": source_version, "settings": repr(settings)}
        if last_entry == expected_entry and not force:
            log.info("Stage %s is up to date.", stage)
            return
        log.info("Running stage %s.", stage)
        journal.add({}, after=journal_version)
        job(warehouse, df, *settings)
        journal.add(expected_entry, after=journal_version + 1)
        executed_stages.append(stage)

    if INGEST in stages:
        feed_fingerprint = inputs.compute_fingerprint(spark, data_dir, "branch_feed")
        run_stage(
            INGEST,
            feed_fingerprint,
            ingest.load_feed,
            inputs.read_table(spark, data_dir, "branch_feed"),
        )
    downstream_jobs = {
        AGGREGATE: (aggregation.refresh_summaries,),
        TRAIN: (training.train_demand_models, forest),
        EXPORT: (reporting.export_chart_tables, export_format),
    }
    for stage, (job, *settings) in downstream_jobs.items():
        if stage in stages:
            fact_version = f"branch_sales version {warehouse.sales.version()}"
            run_stage(stage, fact_version, job, warehouse.sales.read(), *settings)
    return executed_stages


def stage_outputs(warehouse: Warehouse) -> dict[str, list[StoredTable | Export]]:
    """Return the main output tables of each stage."""
    return {
        INGEST: [warehouse.sales],
        AGGREGATE: [warehouse.inventory, warehouse.weekly, warehouse.monthly],
        TRAIN: [
            warehouse.report("feature_importance"),
            warehouse.report("actual_vs_predicted"),
        ],
        EXPORT: [warehouse.export(name) for name in reporting.CHART_TABLES],
    }
