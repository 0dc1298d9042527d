"""Reports on lots, products and autoclaves."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import fleet
from heatledger.operators.skew import number_rows
from heatledger.session import frees_scratch
from heatledger.sources.dataset import Dataset


def alerted_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lots with out-of-range readings, worst first, with their max temperature deviation."""
    return fleet.rank_alerted_lots(fleet.alerted_lots(Dataset(spark, data_dir).store))


def cycle_metrics(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Compute additive totals for each cycle with readings, for rolling up to any period."""
    return fleet.cycle_metrics(Dataset(spark, data_dir).store, zone).selectExpr(
        "ciclo_id",
        "autoclave_id",
        "mes",
        "temperatura_sum AS suma_temperatura",
        "readings AS cantidad_lecturas",
        "alerts AS cantidad_fuera_rango",
    )


def monthly_autoclave_metrics(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Compute lot count, mean temperature, alerts and approval rate per autoclave and month."""
    store = Dataset(spark, data_dir).store
    monthly_metrics = fleet.monthly_metrics(
        fleet.cycle_metrics(store, zone), store.autoclaves
    )
    return number_rows(monthly_metrics, "row_pos", "codigo", "mes")


@frees_scratch
def autoclave_readings_in_range(
    spark: SparkSession,
    data_dir: str,
    autoclave: str = "RT-000001",
    start: str = "2026-07-01T00:00:00-05:00",
    end: str = "2026-08-01T00:00:00-05:00",
) -> DataFrame:
    """Return one autoclave's readings in the range ``[start, end)``, ranked by timestamp."""
    bounds = datetime.fromisoformat(start), datetime.fromisoformat(end)
    store = Dataset(spark, data_dir).store_between(*bounds)
    return fleet.readings_in_range(store, autoclave, *bounds)


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored reading with its lot, product, autoclave, alert flag and deviation."""
    return fleet.enrich_readings(Dataset(spark, data_dir).store)


def stored_lot_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cycle's verdict and summary over all loaded readings, using current limits."""
    return fleet.stored_lot_reports(Dataset(spark, data_dir).store)


def verdict_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lots per verdict by product and month, with subtotals and a grand total."""
    return fleet.verdict_rollup(Dataset(spark, data_dir).store)


def worst_lots_per_autoclave(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return each autoclave's top lots by alert count, for review."""
    return fleet.worst_lots(fleet.alerted_lots(Dataset(spark, data_dir).store), top_n)


def autoclave_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each autoclave's latest verdict and its streaks of non-approved lots."""
    return fleet.autoclave_status(Dataset(spark, data_dir).store)


def rolling_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each autoclave's rate of out-of-range readings over a trailing seven-day window."""
    return fleet.rolling_alert_rate(Dataset(spark, data_dir).store)


def limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each product's verdicts would change under tighter or wider temperature limits."""
    return fleet.limit_sensitivity(Dataset(spark, data_dir).store)


def audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 20, seed: str = "audit"
) -> DataFrame:
    """Draw a reproducible sample of lots for manual audit, stratified by month and verdict."""
    return fleet.audit_sample(Dataset(spark, data_dir).store, per_stratum, seed)
