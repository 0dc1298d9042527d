"""Queries on cycle schedules and the time series of their readings."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import release, schedule, series
from heatledger.operators.series import SLICE_US
from heatledger.sources.dataset import Dataset


def stale_open_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open cycles with no readings for a day, or with a later cycle on the same autoclave."""
    dataset = Dataset(spark, data_dir)
    return schedule.find_stale_open_cycles(dataset.cycles, dataset.readings)


def overlapping_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of cycles whose intervals overlap on the same autoclave."""
    return schedule.overlapping_cycles(Dataset(spark, data_dir).cycles)


def autoclave_daily_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily busy time per autoclave, counting overlapping intervals once."""
    return schedule.compute_daily_usage(Dataset(spark, data_dir).cycles)


def reassign_stray_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the likely cycle for feed messages that a logger tagged with a stale cycle id."""
    dataset = Dataset(spark, data_dir)
    return schedule.reassign_out_of_cycle_messages(
        dataset.table("reading_feed"), dataset.cycles
    )


def alert_episodes(
    spark: SparkSession, data_dir: str, slice_us: int = SLICE_US
) -> DataFrame:
    """Group consecutive out-of-range readings into episodes with their extent and recovery time."""
    dataset = Dataset(spark, data_dir)
    return series.alert_episodes(dataset.readings, dataset.cycles, slice_us)


def time_out_of_range(
    spark: SparkSession, data_dir: str, slice_us: int = SLICE_US
) -> DataFrame:
    """Compute each cycle's time below or above temperature limits, or outside pressure limits."""
    dataset = Dataset(spark, data_dir)
    return series.time_out_of_range(dataset.readings, dataset.cycles, slice_us)


def cycle_lethality(
    spark: SparkSession, data_dir: str, slice_us: int = SLICE_US
) -> DataFrame:
    """Compute each cycle's accumulated lethality (F0) from its irregularly sampled readings."""
    dataset = Dataset(spark, data_dir)
    return series.cycle_lethality(dataset.readings, dataset.cycles, slice_us)


def sensor_health(
    spark: SparkSession, data_dir: str, slice_us: int = SLICE_US
) -> DataFrame:
    """Identify cycles with unreliable data caused by logger dropouts or a stuck probe."""
    return series.sensor_health(Dataset(spark, data_dir).readings, slice_us=slice_us)


def release_holds(
    spark: SparkSession,
    data_dir: str,
    minimum_f0: float = release.MINIMUM_F0,
    slice_us: int = SLICE_US,
) -> DataFrame:
    """Find approved lots to put on hold for insufficient verified F0 or unreliable sensor data."""
    return release.release_holds(Dataset(spark, data_dir).store, minimum_f0, slice_us)
