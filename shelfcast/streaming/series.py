"""Streaming jobs that maintain stock alerts and next-sale features for each series.

Per-series state is small, so it is stored in a warehouse table and unioned with each micro-batch.
Unlike a Python state function, which processes all rows for a key in one task, this stays in the
JVM and distributes a skewed series across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.risk import stock_level
from shelfcast.operators import features
from shelfcast.operators.totals import last_sale_value
from shelfcast.scaling.frames import cached
from shelfcast.scaling.joins import broadcast_if_small
from shelfcast.scaling.ordered_groups import OrderedGroups, running_max
from shelfcast.scaling.scratch import materialize
from shelfcast.schemas import SERIES_KEYS, SERIES_ORDER
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import runner

ALERT_LEVELS = ("CRITICAL", "HIGH")


def raise_stock_alerts(
    warehouse: Warehouse, sales: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Log an alert whenever a series' stock risk level changes to one of `ALERT_LEVELS`.

    Rows are processed in id order, and a row dated before an earlier row of its series is ignored
    as stale. A series normally resumes from its latest stock reading. If an id arrives out of
    order, the series' alerts are recomputed from `shelf_counts`, which may also retract alerts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.series_stock.has_batch(batch_id):
            return
        if not warehouse.shelf_counts.has_batch(batch_id):
            warehouse.shelf_counts.append(batch_df, batch_id=batch_id)
        with (
            cached(_summarise_batch(batch_df)) as summary_df,
            cached(
                warehouse.series_stock.matching(summary_df.select(*SERIES_KEYS))
            ) as state_df,
        ):
            if not warehouse.alert_log.has_batch(batch_id):
                _log_alerts(warehouse, batch_df, batch_id, state_df, summary_df)
            max_exprs = [F.max(name).alias(name) for name in ("highest_id", "latest")]
            new_state_df = (
                state_df.unionByName(summary_df.drop("lowest_id"))
                .groupBy(*SERIES_KEYS)
                .agg(*max_exprs)
            )
            warehouse.series_stock.change(upserted=new_state_df, batch_id=batch_id)

    input_df = sales.select(*SERIES_KEYS, *SERIES_ORDER, "stock_remaining")
    return runner.start(warehouse, "stock_alerts", input_df, process_batch, every)


def keep_series_features(
    warehouse: Warehouse, sales: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain each series' latest 14 rows and their derived features in `series_features`.

    Late-arriving rows are merged in date and id order. Read the table with `get_scorable_series`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = warehouse.series_features
        if table.has_batch(batch_id):
            return
        with (
            cached(
                batch_df.groupBy(*SERIES_KEYS).agg(F.count("*").alias("row_count"))
            ) as batch_counts_df,
            cached(table.matching(batch_counts_df.select(*SERIES_KEYS))) as state_df,
        ):
            table.change(
                upserted=_compute_updated_features(state_df, batch_df, batch_counts_df),
                batch_id=batch_id,
            )

    input_df = sales.select(*SERIES_KEYS, *SERIES_ORDER, "units_sold")
    return runner.start(warehouse, "series_features", input_df, process_batch, every)


def get_scorable_series(warehouse: Warehouse) -> DataFrame:
    """Return the stored features of series with enough history to compute every feature."""
    features_df = warehouse.series_features.read()
    return features_df.filter(F.col("row_count") >= features.HISTORY_ROWS).drop(
        "recent"
    )


def _stock_reading() -> Column:
    return F.struct(*SERIES_ORDER, "stock_remaining")


def _summarise_batch(batch_df: DataFrame) -> DataFrame:
    """Return each series' id range and latest `_stock_reading` without sorting the batch."""
    latest_fields = [
        last_sale_value(name).alias(name) for name in ("id", "stock_remaining")
    ]
    return batch_df.groupBy(*SERIES_KEYS).agg(
        F.min("id").alias("lowest_id"),
        F.max("id").alias("highest_id"),
        F.struct(F.max("sale_date").alias("sale_date"), *latest_fields).alias("latest"),
    )


def _log_alerts(
    warehouse: Warehouse,
    batch_df: DataFrame,
    batch_id: int,
    state_df: DataFrame,
    summary_df: DataFrame,
) -> None:
    alert_log = warehouse.alert_log
    join_keys = list(SERIES_KEYS)
    joined_df = state_df.join(summary_df.select(*join_keys, "lowest_id"), join_keys)
    out_of_order_df = joined_df.filter(F.col("lowest_id") < F.col("highest_id")).select(
        *join_keys
    )
    if out_of_order_df.isEmpty():
        alert_log.append(_find_level_changes(state_df, batch_df), batch_id=batch_id)
        return

    out_of_order_df = broadcast_if_small(materialize(out_of_order_df))
    history_df = materialize(warehouse.shelf_counts.matching(out_of_order_df))
    logged_df = alert_log.matching(out_of_order_df)
    recomputed_df = materialize(
        _find_level_changes(state_df.limit(0), history_df).select(logged_df.columns)
    )
    alert_log.change(
        added=_find_level_changes(
            state_df,
            materialize(batch_df.join(out_of_order_df, join_keys, "left_anti")),
        ),
        upserted=recomputed_df.subtract(logged_df),
        removed=logged_df.subtract(recomputed_df),
        batch_id=batch_id,
    )


def _find_level_changes(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return a batch's alerts. The maximum preceding `_stock_reading` is the last non-stale row."""
    previous_df = state_df.select(
        *SERIES_KEYS, "latest.*", F.lit(False).alias("is_new")
    )
    readings_df = previous_df.unionByName(batch_df.withColumn("is_new", F.lit(True)))
    is_stale = F.coalesce(
        F.col("sale_date") < F.col("previous.sale_date"), F.lit(False)
    )
    level = F.col("risk_level")
    previous_level = F.col("previous_level")
    return (
        OrderedGroups(readings_df, SERIES_KEYS, ["id"])
        .with_earlier(previous=running_max(_stock_reading()))
        .filter(F.col("is_new") & ~is_stale)
        .withColumn("risk_level", stock_level(F.col("stock_remaining")))
        .withColumn("previous_level", stock_level(F.col("previous.stock_remaining")))
        .filter(level.isin(*ALERT_LEVELS) & ~level.eqNullSafe(previous_level))
    )


def _compute_updated_features(
    state_df: DataFrame, batch_df: DataFrame, batch_counts_df: DataFrame
) -> DataFrame:
    candidates_df = state_df.select(*SERIES_KEYS, F.inline("recent")).unionByName(
        batch_df
    )
    counts_df = state_df.select(batch_counts_df.columns).unionByName(batch_counts_df)
    return (
        features.get_recent_sales(candidates_df, "units_sold")
        .join(
            counts_df.groupBy(*SERIES_KEYS).agg(F.sum("row_count").alias("row_count")),
            list(SERIES_KEYS),
        )
        .withColumn("last_sale_date", F.element_at("recent", -1)["sale_date"])
        .withColumns(features.build_next_sale_features(F.col("recent.units_sold")))
    )
