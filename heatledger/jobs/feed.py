"""Jobs that apply batches of sensor feed messages. Updates are idempotent and order-independent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.functions.instants import (
    DAY_US,
    in_time_buckets,
    month_start,
    time_bucket,
)
from heatledger.functions.limits import is_alert, verdict
from heatledger.operators import feed, fleet
from heatledger.operators.skew import generate_surrogate_id
from heatledger.operators.sparse import sparse_join
from heatledger.schemas import (
    INTERVAL,
    MEASURES,
    STORED_NUMBER,
    STORED_READING_KEY,
    StoreTables,
)
from heatledger.session import run_concurrently, frees_scratch, stash
from heatledger.sources.store import Store
from heatledger.sources.table_set import (
    CommitMetadata,
    Partitioning,
    Table,
    TableSet,
    by_month,
)

BY_CYCLE_MONTH = Partitioning("month", lambda: F.col("mes"))
LIVE_LAYOUTS = {
    "corrections": Table(
        f"ciclo_id bigint, fecha_hora timestamp, temperatura {STORED_NUMBER}, "
        f"presion {STORED_NUMBER}, message_id bigint",
        STORED_READING_KEY,
        by_month("fecha_hora"),
    ),
    "cycle_verdicts": Table(key=("ciclo_id",), partitioning=BY_CYCLE_MONTH),
    "monthly_metrics": Table(key=("codigo", "mes"), partitioning=BY_CYCLE_MONTH),
}


@frees_scratch
def merge_delivery(
    store: Store, messages: DataFrame, notes: CommitMetadata | None = None
) -> None:
    """Upsert a message batch into the store's readings, rewriting only changed month partitions.

    Rejected messages are written to ``refused_messages`` with the rejection reason.
    """
    cycles_df = store.read("ciclo_esterilizacion")
    accepted_df = feed.get_latest_accepted_messages(
        messages, cycles_df.select("ciclo_id", *INTERVAL)
    )
    latest_df, rejected_df, last_ids = run_concurrently(
        store.spark,
        lambda: stash(accepted_df.drop(*INTERVAL)),
        lambda: stash(feed.refused_messages(messages, cycles_df)),
        store.last_ids,
    )
    new_id = generate_surrogate_id(last_ids["lectura_id"], *STORED_READING_KEY)
    changes_df = stash(
        feed.compute_reading_changes(latest_df, store.matching("lectura", latest_df))
        .withColumn("lectura_id", F.coalesce("previous.lectura_id", new_id))
        .drop("previous")
    )
    store.merge({"lectura": changes_df, "refused_messages": rejected_df}, notes=notes)


class LiveVerdicts(TableSet):
    """Incrementally maintains the ``cycle_verdicts`` table from the sensor feed.

    Stored readings are aggregated once and never rewritten. Each message that inserts or updates a
    reading is appended to ``corrections``, and its delta is applied to the cycle's totals.
    """

    def __init__(self, spark: SparkSession, root: str | None, stored: StoreTables):
        super().__init__(spark, root, LIVE_LAYOUTS)
        self._stored = stored
        if not self.has("cycle_verdicts"):
            totals_df = stash(
                fleet.cycle_metrics(stored).withColumn("fed", F.lit(False))
            )
            self.commit(replace=self._derived(totals_df))

    @frees_scratch
    def apply(self, messages: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Apply a message batch, recomputing only autoclaves and months with changed readings."""
        cycles_df = self._stored.cycles.withColumn("mes", month_start("inicio"))
        latest_df = stash(feed.get_latest_accepted_messages(messages, cycles_df))
        changes_df = stash(
            feed.compute_reading_changes(latest_df, self._current_readings(latest_df))
        )
        affected_df = self.matching(
            "cycle_verdicts", changes_df, ["autoclave_id", "mes"]
        )
        totals_df = stash(_apply_deltas(affected_df, changes_df))
        self.commit(
            append={"corrections": changes_df},
            upsert=self._derived(totals_df),
            notes=notes,
        )

    def _current_readings(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest correction for each key, falling back to the stored reading."""
        days = [
            day
            for (day,) in keys_df.select(time_bucket("fecha_hora", DAY_US))
            .distinct()
            .collect()
        ]
        corrections_df = self.read(
            "corrections", self.partitions_of("corrections", keys_df)
        )
        versions_df = (
            self._stored.readings.select(*STORED_READING_KEY, *MEASURES)
            .unionByName(corrections_df, allowMissingColumns=True)
            .filter(in_time_buckets("fecha_hora", sorted(days), DAY_US))
        )
        matched_df = sparse_join(
            versions_df, keys_df, list(STORED_READING_KEY), "left_semi"
        )
        return feed.get_latest_values(matched_df)

    def _derived(self, totals_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "cycle_verdicts": totals_df.withColumn("estado", verdict(F.col("alerts")))
        }


class LiveMetrics(LiveVerdicts):
    """Extends ``LiveVerdicts`` to maintain ``monthly_metrics`` per autoclave and month."""

    def _derived(self, totals_df: DataFrame) -> dict[str, DataFrame]:
        metrics_df = fleet.monthly_metrics(totals_df, self._stored.autoclaves)
        return super()._derived(totals_df) | {"monthly_metrics": metrics_df}


def _apply_deltas(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    previous = F.col("previous")
    deltas_df = changes_df.select(
        "ciclo_id",
        "autoclave_id",
        "mes",
        previous.isNull().cast("int").alias("readings"),
        (is_alert().cast("int") - F.zeroifnull(is_alert(previous).cast("int"))).alias(
            "alerts"
        ),
        F.expr("temperatura - zeroifnull(previous.temperatura) AS temperatura_sum"),
        F.col("fecha_hora").alias("last_reading"),
        F.lit(True).alias("fed"),
    )
    return (
        totals_df.select(deltas_df.columns)
        .union(deltas_df)
        .groupBy("ciclo_id", "autoclave_id", "mes")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("alerts").alias("alerts"),
            F.sum("temperatura_sum").cast("decimal(20,3)").alias("temperatura_sum"),
            F.max("last_reading").alias("last_reading"),
            F.bool_or("fed").alias("fed"),
        )
    )
