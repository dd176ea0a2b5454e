"""Data profiles, traffic metrics and forecasts for sizing a sync and choosing table layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.functions.times import DAY_MS, epoch_ms
from lakemirror.operators import forecasts, sizing, traffic
from lakemirror.operators.changes import CHANGE_POSITION
from lakemirror.operators.envelopes import LOGICAL_TABLE, data_messages
from lakemirror.plans.common import read_all_changes, read_order_changes
from lakemirror.scratch import materialize
from lakemirror.sources.capture import Capture


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and max byte length of every synced column."""
    return sizing.profile_columns(read_all_changes(spark, data_dir))


def daily_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's daily inserts, updates and deletes, and its end-of-day live rows."""
    return traffic.compute_daily_growth(read_all_changes(spark, data_dir))


def update_strategy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stored orders that delete-then-insert would rewrite, to choose a strategy."""
    capture = Capture(spark, data_dir)
    return sizing.estimate_rewrite_cost(
        capture.stored_orders(), read_order_changes(capture, "msg_time")
    )


def hot_keys_top(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the most frequently changed keys of each table."""
    return traffic.get_top_changed_keys(read_all_changes(spark, data_dir), top)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's distinct changed keys, per day and overall, to size merges."""
    return traffic.estimate_distinct_keys(read_all_changes(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail lag from source commit to arrival, per table and day."""
    return traffic.compute_lag_quantiles(
        data_messages(Capture(spark, data_dir).messages())
    )


def auto_partition_bounds(
    spark: SparkSession, data_dir: str, keys_per_range: int = 100, max_ranges: int = 64
) -> DataFrame:
    """Compute evenly sized key ranges for each table from its primary keys and row count."""
    return sizing.compute_balanced_key_ranges(
        read_all_changes(spark, data_dir), keys_per_range, max_ranges
    )


def change_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly changes per table and op, flagging hours far above the median."""
    return traffic.detect_hourly_bursts(read_all_changes(spark, data_dir))


def change_volume_forecast(
    spark: SparkSession, data_dir: str, day: str = "2024-04-03", history_days: int = 6
) -> DataFrame:
    """Forecast each table's hourly message count on ``day`` from prior days, alongside actuals."""
    messages = data_messages(Capture(spark, data_dir).messages())
    return forecasts.forecast_hourly_volume(messages, epoch_ms(day), history_days)


def row_rewrite_prediction(
    spark: SparkSession, data_dir: str, day: str = "2024-04-02"
) -> DataFrame:
    """Predict the probability that each row written on ``day`` changes again within a day.

    To avoid label leakage, the model is trained on changes that were at least a day old at the
    start of ``day``, because only their labels were known by then.
    """
    day_ms = epoch_ms(day)
    examples = materialize(
        forecasts.build_rewrite_examples(read_all_changes(spark, data_dir))
    )
    model = forecasts.RewriteModel.fit(examples.filter(F.col("ts") < day_ms - DAY_MS))
    predictions = model.predict(
        examples.filter(F.col("ts").between(day_ms, day_ms + DAY_MS - 1))
    )
    return predictions.select(
        *CHANGE_POSITION, *LOGICAL_TABLE, "rewritten", "probability"
    )
