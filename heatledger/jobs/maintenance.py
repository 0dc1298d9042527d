"""Store maintenance jobs: closing cycles, purging lots, archiving and restoring."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.operators import integrity
from heatledger.operators.closing import CLOSED, apply_closings, evaluate_close_requests
from heatledger.schemas import StoreTables
from heatledger.session import stash
from heatledger.sources.store import SPANS_TABLE, Store
from heatledger.sources.table_set import CommitMetadata


def close_cycles(
    store: Store, requests_df: DataFrame, metadata: CommitMetadata | None = None
) -> DataFrame:
    """Apply close requests and return them with their outcome.

    Accepted requests are appended to ``closings`` with the lot's verdict at closing time. All
    other requests are appended to ``refused_closings``.
    """
    tables = store.tables
    outcomes_df = stash(
        evaluate_close_requests(requests_df, tables.cycles, tables.readings)
    )
    is_closing = F.col("outcome") == CLOSED
    closings_df = outcomes_df.filter(is_closing).drop("outcome", "final_fin")
    closed_cycles_df = apply_closings(
        tables.cycles.join(closings_df, "ciclo_id", "left_semi"), closings_df
    )
    rejected_df = outcomes_df.filter(~is_closing).select(
        "request_id", "ciclo_id", "fin", "outcome"
    )
    store.commit(
        upsert={"ciclo_esterilizacion": closed_cycles_df},
        append={"closings": closings_df, "refused_closings": rejected_df},
        notes=metadata,
    )
    return outcomes_df


def purge_lots(store: Store, requests_df: DataFrame) -> DataFrame:
    """Delete the lots selected for purging and return a summary of what was deleted per lot.

    Readings, cycles and lots are deleted in a single commit, so readers never see orphaned rows.
    Only the affected partitions are rewritten.
    """
    purged_df = stash(integrity.find_lots_to_purge(requests_df, store.tables))
    cycle_tables = [
        "lectura",
        "ciclo_esterilizacion",
        *filter(store.has, [SPANS_TABLE]),
    ]
    cycle_deletes = dict.fromkeys(cycle_tables, purged_df.select("ciclo_id"))
    store.commit(delete=cycle_deletes | {"lote": purged_df.select("lote_id")})
    return purged_df


def archive_months(live: Store, archive: Store, cutoff_month: str) -> list[str]:
    """Archive readings before ``cutoff_month`` (``YYYY-MM``) and return the archived months.

    A partition is removed from the live table only after it is committed to the archive. The
    archive upserts by key, so retrying an interrupted run creates no duplicates, and late-arriving
    readings are merged into previously archived months.
    """
    cutoff = date.fromisoformat(f"{cutoff_month}-01").isoformat()
    live.create("lectura")
    months = [month for month in live.partitions("lectura") if month < cutoff]
    if months:
        archive.commit(upsert={"lectura": live.read("lectura", months)})
        live.detach_months(months)
    return sorted(months)


def restore_store(exported: StoreTables, store: Store) -> DataFrame:
    """Restore the exported rows that satisfy all constraints and return row counts per table.

    Invalid rows are written to ``quarantined_<name>`` with the constraint they violate.
    """
    result = integrity.restore_integrity(exported)
    quarantine = {
        f"quarantined_{name}": df for name, df in result.quarantined.by_name().items()
    }
    store.fill(result.kept.by_name() | quarantine)

    def count_rows(table_name: str, input_df: DataFrame) -> DataFrame:
        dfs_by_metric = {
            "rows_in": input_df,
            "rows_kept": store.read(table_name),
            "rows_quarantined": store.read(f"quarantined_{table_name}"),
        }
        tagged_dfs = (
            df.select(F.lit(metric).alias("part"))
            for metric, df in dfs_by_metric.items()
        )
        counts = (
            F.count_if(F.col("part") == metric).alias(metric)
            for metric in dfs_by_metric
        )
        return reduce(DataFrame.union, tagged_dfs).agg(
            F.lit(table_name).alias("table_name"), *counts
        )

    return reduce(
        DataFrame.union, (count_rows(*table) for table in exported.by_name().items())
    )
