"""Queries that validate and report on staged batches, or compare them with the store."""

from pyspark.sql import DataFrame, SparkSession
from heatledger.operators import previews, repeats, staging
from heatledger.session import frees_scratch, stash
from heatledger.sources.dataset import Dataset
from heatledger.sources.table_set import publish


@frees_scratch
def quarantine_staged_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List invalid values and unmatched rows, and quarantine the batches that contain them."""
    staged = Dataset(spark, data_dir).staged
    errors = stash(staging.find_value_errors(staged))
    invalid_batch_ids = errors.select("batch_id").distinct()
    outputs = {
        f"{status}_{name}": by_batch.join(df, invalid_batch_ids, how)
        for status, how in (("quarantined", "left_semi"), ("clean", "left_anti"))
        for name, df, by_batch in (
            ("lots", staged.lots, staging.LOTS_BY_BATCH),
            ("readings", staged.readings, staging.READINGS_BY_BATCH),
        )
    }
    return publish(spark, output_dir, faults=errors, **outputs).read("faults")


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every business rule violation, so that senders can fix them all at once."""
    return staging.find_domain_violations(Dataset(spark, data_dir).staged)


def store_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged value that violates the store's column types or row constraints."""
    return staging.find_store_violations(Dataset(spark, data_dir).staged)


def classify_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged reading against its lot's temperature and pressure limits."""
    return staging.classify_readings(Dataset(spark, data_dir).staged)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lot codes and timestamps, and conflicting values a merge would overwrite."""
    return repeats.repeated_keys(Dataset(spark, data_dir).staged)


def lot_header_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each lot's product, autoclave, interval and limits."""
    return repeats.build_header_history(Dataset(spark, data_dir).table("batch_lots"))


@frees_scratch
def linked_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group batches that share lots and must therefore be replayed or rolled back together."""
    return repeats.group_linked_batches(Dataset(spark, data_dir).table("batch_lots"))


def cycles_for_lot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored cycle for each staged lot code."""
    dataset = Dataset(spark, data_dir)
    return previews.lookup_cycles_by_code(dataset.table("batch_lots"), dataset.store)


@frees_scratch
def interval_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged intervals that would leave stored readings outside their cycle."""
    dataset = Dataset(spark, data_dir)
    return previews.find_interval_conflicts(dataset.table("batch_lots"), dataset.store)


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, counting new, changed and unchanged lots and readings per valid batch."""
    dataset = Dataset(spark, data_dir)
    return previews.preview_load(
        staging.validate_batches(dataset.staged).valid, dataset.store
    )


def report_store_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots whose alert count changes when the store rounds and deduplicates by timestamp."""
    validated = staging.validate_batches(Dataset(spark, data_dir).staged)
    return previews.find_alert_count_mismatches(validated.valid)


def rejudge_under_new_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored lots whose verdict would change because a reload replaces their limits."""
    dataset = Dataset(spark, data_dir)
    return previews.find_verdict_changes(dataset.table("batch_lots"), dataset.store)
