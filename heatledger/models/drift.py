"""A two-sided cumulative sum (CUSUM) control chart of each machine's temperature offset.

The sums reset after every alarm, so no window function can express them, and one machine may have
too many cycles for one task. The sorted cycles are therefore processed in parallel blocks, each
from an estimated initial state. Every block's final state is then propagated to the next block
until the states converge. The effect of the initial state fades quickly, so this usually takes two
iterations, and at worst one per block that a single machine spans. The result always matches a
sequential computation.
"""

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.numbers import exact_ratio
from heatledger.operators.cycles import closed, cycle_totals, total_offset
from heatledger.operators.skew import BLOCK, sort_into_blocks

CHART_SCHEMA = (
    f"{BLOCK} int, ciclo_id bigint, autoclave_id bigint, "
    "offset_c bigint, high_sum bigint, low_sum bigint, alarm boolean"
)

# The current machine id, and its high and low sums in thousandths of a degree.
CusumState = tuple[int | None, int, int]


def cycle_offsets(readings: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return ``offset_c``, each closed cycle's mean offset from mid-band, to three decimals."""
    offset = exact_ratio(total_offset(), F.col("readings"), 3).alias("offset_c")
    totals = cycle_totals(readings, closed(cycles))
    return totals.select("autoclave_id", "inicio", "ciclo_id", offset)


def drift_alarms(
    offsets: DataFrame, slack: Decimal = Decimal("0.5"), threshold: Decimal = Decimal(4)
) -> DataFrame:
    """Compute the CUSUM of ``cycle_offsets`` and flag cycles where a sum exceeds the threshold."""
    scaled_offsets = offsets.withColumn("offset_c", F.expr("bigint(offset_c * 1000)"))
    blocks = sort_into_blocks(scaled_offsets, "autoclave_id", "inicio", "ciclo_id")
    blocks = blocks.select(BLOCK, "ciclo_id", "autoclave_id", "offset_c")
    params = (int(slack * 1000), int(threshold * 1000))

    states: dict[int, CusumState] = {}
    while True:
        last_rows = sorted(
            _compute_cusum(blocks, states, *params, ends_only=True).collect()
        )
        updated_states = {
            next_row[BLOCK]: (row.autoclave_id, row.high_sum, row.low_sum)
            for row, next_row in zip(last_rows, last_rows[1:])
            if not row.alarm and (row.high_sum or row.low_sum)
        }
        if updated_states == states:
            break
        states = updated_states

    degree_cols = {
        name: F.expr(f"cast({name} * 0.001 AS decimal(9,3))")
        for name in ("offset_c", "high_sum", "low_sum")
    }
    return (
        _compute_cusum(blocks, states, *params, ends_only=False)
        .withColumns(degree_cols)
        .drop(BLOCK)
    )


def _compute_cusum(
    blocks: DataFrame,
    states: dict[int, CusumState],
    slack: int,
    threshold: int,
    ends_only: bool,
) -> DataFrame:
    """Compute the CUSUM of each block (one sorted partition), starting from its ``states`` entry.

    If ``ends_only`` is set, return only the last row of each block.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        result = None
        for batch in batches:
            if result is None:
                current_machine, high, low = states.get(
                    batch[BLOCK].iloc[0], (None, 0, 0)
                )
            rows = []
            for machine, offset in zip(
                batch["autoclave_id"].tolist(), batch["offset_c"].tolist()
            ):
                if machine != current_machine or max(high, low) > threshold:
                    current_machine, high, low = machine, 0, 0
                high = max(0, high + offset - slack)
                low = max(0, low - offset - slack)
                rows.append((high, low, max(high, low) > threshold))
            result = batch.join(
                pd.DataFrame(rows, batch.index, ["high_sum", "low_sum", "alarm"])
            )
            if not ends_only:
                yield result
        if ends_only and result is not None:
            yield result.tail(1)

    return blocks.mapInPandas(process_partition, CHART_SCHEMA)
