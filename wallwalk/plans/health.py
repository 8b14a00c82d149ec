"""Data quality checks for fleet data."""

from pyspark.sql import DataFrame, SparkSession

from wallwalk.functions.clock import MAX_DELAY_S
from wallwalk.reports import health
from wallwalk.sources.tables import read_records, read_table


def log_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect logging stalls and counter resets in each run, and compute reset-adjusted totals."""
    return health.compute_log_health(read_records(spark, data_dir, "telemetry"))


def delivery_report(
    spark: SparkSession, data_dir: str, max_delay_s: float = MAX_DELAY_S
) -> DataFrame:
    """Count duplicate, missing, out-of-order and late records per run, to help tune the watermark delay."""
    return health.compute_delivery_stats(
        read_table(spark, data_dir, "readings"), max_delay_s
    )


def stuck_channel_stretches(
    spark: SparkSession, data_dir: str, min_length: int = 20
) -> DataFrame:
    """Find IR channels stuck at a constant value, which causes the jump detector to miss doors."""
    return health.find_stuck_ir_streaks(
        read_records(spark, data_dir, "readings"), min_length
    )


def ir_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate IR percentiles per robot and channel, to validate class boundaries and detect sensor drift."""
    return health.estimate_ir_quantiles(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "runs")
    )
