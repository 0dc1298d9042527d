"""Jobs for resubmitted lots, handled as corrections to a stored cycle or as reprocessing runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.jobs.loading import normalized
from heatledger.jobs.maintenance import archive_months
from heatledger.operators import normalize, reloads, reprocessing
from heatledger.operators.staging import validate_batches
from heatledger.schemas import (
    LOT_KEY,
    MEASURES,
    STORED_READING_KEY,
    Batches,
    StoreTables,
)
from heatledger.session import run_concurrently, frees_scratch, stash
from heatledger.sources.store import Store
from heatledger.sources.table_set import TableSet, publish


@frees_scratch
def reload_lots(
    live: Store, archive: Store, staged: Batches, cutoff_month: str
) -> DataFrame:
    """Reload lots that have a stored cycle from valid batches, and return outcomes and verdicts.

    A reload replaces the header and upserts readings by timestamp. It fails if a value doesn't fit
    the store's schema or its interval excludes a live or archived reading. Only the month
    partitions spanned by the lots' readings are read, and only those with changed readings are
    written. Existing rows keep their ids.

    All changes are written to ``live`` in one commit, then months before ``cutoff_month``
    (``YYYY-MM``) are archived. If archiving is interrupted, the next call completes it first.
    """
    archive_months(live, archive, cutoff_month)
    valid_batches = validate_batches(staged).valid
    validated_df = stash(
        reloads.validate_reloads(valid_batches.lots, live.tables, live.spans)
    )
    reloaded = Batches(
        validated_df.filter(F.col("outcome") == reloads.RELOADED),
        valid_batches.readings,
    )
    spanned_months_df = normalize.monthly_instants(
        reloaded.lots, "held_first", "held_last"
    )
    months = live.partitions_of("lectura", spanned_months_df)
    existing_df = live.read("lectura", months).union(archive.read("lectura", months))
    verdicts_df, tables = run_concurrently(
        live.spark,
        lambda: stash(reloads.compute_reload_verdicts(reloaded, existing_df)),
        lambda: normalized(live, reloaded, archive),
    )
    changed_df = stash(
        tables.readings.join(existing_df, [*STORED_READING_KEY, *MEASURES], "left_anti")
    )
    live.merge(tables.by_name() | {"lectura": changed_df})
    archive_months(live, archive, cutoff_month)
    outcomes_df = validated_df.select("turn", *LOT_KEY, "lote", "outcome")
    return outcomes_df.join(verdicts_df, "turn", "left").drop("turn")


@frees_scratch
def number_cycles(
    store: StoreTables, staged: Batches, output_dir: str | None
) -> TableSet:
    """Write the stored and staged lots as numbered ``cycles`` with their ``readings``.

    Excluded rows go to ``invalid_batches`` and ``orphans``. A rerun replaces all four tables.
    """
    validation = validate_batches(staged)
    numbered_df = stash(reprocessing.assign_cycle_numbers(store, validation.valid.lots))
    return publish(
        numbered_df.sparkSession,
        output_dir,
        cycles=reprocessing.aggregate_runs(numbered_df),
        readings=reprocessing.deduplicate_run_readings(
            numbered_df, store.readings, staged.readings
        ),
        invalid_batches=validation.rejected,
        orphans=reprocessing.orphans(store),
    )
