"""Statistics and models of products, autoclaves and cycles."""

import uuid
from datetime import datetime

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.models import diagnosis, drift, levels, profiles, risk
from heatledger.operators import distributions
from heatledger.session import checkpoint
from heatledger.sources.dataset import Dataset
from heatledger.sources.table_set import TableSet, publish

HISTORY_ENDS = "2026-07-01T00:00:00Z"


def product_temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's typical temperature curve over a cycle and where alerts occur."""
    return distributions.temperature_profile(Dataset(spark, data_dir).store)


def process_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the process capability index (Cpk) per autoclave and temperature band."""
    return distributions.process_capability(Dataset(spark, data_dir).store)


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and pressure percentiles per product, as a basis for setting limits."""
    return distributions.measurement_quantiles(Dataset(spark, data_dir).store)


def approx_alerted_lot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of lots with alerts per day and over the trailing 30 days."""
    return distributions.alerted_lot_counts(Dataset(spark, data_dir).store)


def runaway_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter cycles with at least 0.1% of all readings, a sign of excessive logging."""
    return distributions.heavy_hitter_cycles(Dataset(spark, data_dir).readings)


def pressure_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit pressure against temperature per autoclave to expose leaks and faulty gauges."""
    return distributions.pressure_temperature_fit(Dataset(spark, data_dir).store)


def trimmed_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature control limits per product, iteratively trimming outlier cycles."""
    return levels.trimmed_control_limits(
        levels.cycle_means(Dataset(spark, data_dir).store)
    )


def autoclave_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each autoclave's temperature bias, controlling for product mix."""
    return levels.autoclave_bias(levels.cycle_means(Dataset(spark, data_dir).store))


def calibration_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each autoclave's largest temperature level shift, such as after a recalibration."""
    return levels.calibration_shifts(Dataset(spark, data_dir).store)


def drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gradual temperature drift using a cumulative sum (CUSUM) chart per autoclave."""
    dataset = Dataset(spark, data_dir)
    return drift.drift_alarms(drift.cycle_offsets(dataset.readings, dataset.cycles))


def similar_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five cycles with the most similar temperature curve for each rejected lot."""
    return profiles.similar_cycles(_load_cycle_profiles(spark, data_dir))


def unusual_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each cycle's curve is for the fleet, even if it stays within limits."""
    return profiles.unusual_cycles(_load_cycle_profiles(spark, data_dir))


def cluster_cycle_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write five temperature curve clusters, and return each cycle's assignment."""
    clustering = profiles.cluster_profiles(_load_cycle_profiles(spark, data_dir))
    publish(spark, output_dir, clusters=clustering.clusters)
    return clustering.assignments


def predict_lot_rejection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = HISTORY_ENDS,
) -> DataFrame:
    """Train on cycles before the cutoff and score later ones from their first twenty minutes."""
    dataset = Dataset(spark, data_dir)
    features = checkpoint(risk.early_features(dataset.readings, dataset.cycles))
    is_training = F.col("inicio") < datetime.fromisoformat(cutoff)
    model = None
    if not features.filter(is_training).isEmpty():
        output = TableSet(spark, output_dir)
        name = f"model-{uuid.uuid4().hex[:8]}"
        risk.train_risk_model(features.filter(is_training)).save(
            f"{output.folder.path}/{name}"
        )
        output.commit(notes={"model": name})
        model = RandomForestRegressionModel.load(f"{output.folder.path}/{name}")
    return risk.score_risk(features.filter(~is_training), model)


def forecast_approval_rates(
    spark: SparkSession, data_dir: str, cutoff: str = HISTORY_ENDS
) -> DataFrame:
    """Forecast each autoclave's lot approval rate after the cutoff, for maintenance planning."""
    store = Dataset(spark, data_dir).store
    return risk.forecast_approval_rates(store, datetime.fromisoformat(cutoff))


def diagnose_rejection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the likely causes of each lot rejection by the share of its alerts they explain."""
    return diagnosis.diagnose_rejections(Dataset(spark, data_dir).store)


def _load_cycle_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return profiles.cycle_profiles(dataset.readings, dataset.cycles)
