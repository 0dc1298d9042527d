"""Validate sketches and models against brute-force results or by accuracy on held-out cycles."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from heatledger.models import drift, levels, profiles, risk
from heatledger.operators.neighbors import nearest_neighbors
from heatledger.plans.fleet.queries import audit_sample
from heatledger.plans.models import queries
from heatledger.plans.statements import statement
from heatledger.sources.dataset import Dataset
from heatledger.sources.table_set import TableSet
from tests.support.tables import (
    assert_same_rows,
    at_minute,
    collect_rows,
    run_sql,
    write_tables,
)

CUTOFF = datetime(2026, 7, 1, tzinfo=UTC)
READINGS_SQL = f"({statement('judged_readings')})"
CYCLES_SQL = f"({statement('judged_cycles')})"


def query_to_pandas(data_dir, sql):
    return pd.DataFrame(run_sql(data_dir, sql))


def load_closed_cycles(data_dir):
    """Return closed cycles ordered by autoclave, with their exact mean temperature and offset."""
    cycles = query_to_pandas(
        data_dir,
        f"""FROM {CYCLES_SQL} LEFT JOIN lote USING (lote_id)
            WHERE fin IS NOT NULL ORDER BY autoclave_id, inicio, ciclo_id""",
    )
    cycles["value"] = [
        Fraction(total, 1000 * n) for total, n in zip(cycles.heat, cycles.readings)
    ]
    midpoint = (cycles.temperatura_minima + cycles.temperatura_maxima).map(Fraction) / 2
    return cycles.assign(offset=cycles.value - midpoint)


def reference_profiles(data_dir):
    phases = query_to_pandas(
        data_dir,
        f"""SELECT ciclo_id,
                   avg(temperatura - (temperatura_minima + temperatura_maxima) / 2) AS gap,
                   least(4, 5 * epoch_us(fecha_hora - inicio) // epoch_us(fin - inicio)) AS phase
            FROM {READINGS_SQL} WHERE inside AND fin > inicio GROUP BY ALL""",
    )
    return phases.pivot(index="ciclo_id", columns="phase", values="gap").dropna()


def make_profile_df(spark, points):
    rows = [(i, *map(float, point), True) for i, point in enumerate(points)]
    phase_schema = ", ".join(f"{name} double" for name in profiles.PHASES)
    return spark.createDataFrame(
        rows, f"ciclo_id bigint, {phase_schema}, rejected boolean"
    )


def test_quantile_rank_error_is_within_half_a_percentile(spark, data_dir):
    readings = query_to_pandas(
        data_dir, f"FROM {READINGS_SQL} JOIN lote USING (lote_id)"
    )
    readings_by_product = dict(list(readings.groupby("producto")))
    estimates = collect_rows(queries.approx_measurement_quantiles(spark, data_dir))
    assert len(estimates) == 10 * len(readings_by_product)
    for row in estimates:
        values = readings_by_product[row["producto"]][row["measure"]]
        assert row["readings"] == len(values)
        assert values.min() <= row["estimate"] <= values.max()
        assert 100 * (values < row["estimate"]).mean() <= row["pct"] + 0.5
        assert 100 * (values > row["estimate"]).mean() <= 100 - row["pct"] + 0.5


def test_approx_alerted_lot_counts_are_within_tolerance(spark, data_dir):
    alerts = query_to_pandas(data_dir, f"FROM {READINGS_SQL} WHERE alert")
    days = pd.to_datetime(alerts.fecha_hora, utc=True).dt.date
    estimates = collect_rows(queries.approx_alerted_lot_counts(spark, data_dir))
    assert {
        row["day"]: row["alerts"] for row in estimates
    } == days.value_counts().to_dict()
    for row in estimates:
        for column, lookback_days in (("lots_day", 0), ("lots_30d", 29)):
            in_window = days.between(row["day"] - timedelta(lookback_days), row["day"])
            exact_count = alerts.ciclo_id[in_window].nunique()
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)


def test_audit_sample_is_stratified_and_deterministic(spark, data_dir, settings):
    cycles = load_closed_cycles(data_dir).set_index("ciclo_id")
    cycles["mes"] = [
        start.astimezone(UTC).date().replace(day=1) for start in cycles.inicio
    ]
    sizes = cycles.groupby(["mes", "estado"]).size()
    rows = collect_rows(audit_sample(spark, data_dir))
    sampled = pd.DataFrame(rows).groupby(["mes", "estado"]).ciclo_id.nunique()
    assert sampled.to_dict() == sizes.clip(upper=20).to_dict()
    for row in rows:
        stratum = (row["mes"], row["estado"])
        assert tuple(cycles.loc[row["ciclo_id"], ["mes", "estado"]]) == stratum
        assert (row["stratum_size"], row["weight"]) == (
            sizes[stratum],
            (sizes / sampled)[stratum],
        )

    settings({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(audit_sample(spark, data_dir), rows)
    samples = [
        audit_sample(spark, data_dir, per_stratum=3, seed=seed).collect()
        for seed in "ab"
    ]
    assert sorted(samples[0]) != sorted(samples[1])


def test_trimmed_control_limits(spark, data_dir):
    expected = []
    for product, cycles in load_closed_cycles(data_dir).groupby("producto"):
        history = [list(cycles.value)]
        while len(history) == 1 or history[-1] != history[-2]:
            inliers = history[-1]
            center = sum(inliers) / len(inliers)
            variance = sum((value - center) ** 2 for value in inliers) / len(inliers)
            history.append(
                [value for value in inliers if (value - center) ** 2 <= 9 * variance]
            )
        three_sigma = 3 * variance**0.5
        if len(cycles) >= 10:
            expected.append(
                {"producto": product, "cycles": len(cycles), "kept": len(history[-1])}
                | {"rounds": len(history) - 2, "center": float(center)}
                | {
                    "lower_limit": center - three_sigma,
                    "upper_limit": center + three_sigma,
                }
            )
    assert_same_rows(queries.trimmed_control_limits(spark, data_dir), expected, 1e-9)


def test_trimming_keeps_boundary_values_and_runs_to_convergence(spark):
    values = {
        "on the limit": [120.1] * 9 + [123.7],
        "constant": [119.9] * 13,
        "staircase": [0.0] * 30 + [3.0**power for power in range(8)],
    }
    rows = [(product, value) for product in values for value in values[product]]
    means = spark.createDataFrame(rows, "producto string, value double")
    limits = levels.trimmed_control_limits(means)
    actual = {
        row["producto"]: (row["kept"], row["rounds"]) for row in collect_rows(limits)
    }
    assert actual == {
        "on the limit": (10, 0),
        "constant": (13, 0),
        "staircase": (30, 8),
    }


def test_autoclave_bias(spark, data_dir):
    cycles = (
        load_closed_cycles(data_dir).dropna(subset="producto").astype({"value": float})
    )
    cycles["bias"] = 0.0
    for _ in range(10):
        baseline = (
            (cycles.value - cycles.bias).groupby(cycles.producto).transform("mean")
        )
        cycles["bias"] = (
            (cycles.value - baseline).groupby(cycles.autoclave_id).transform("mean")
        )
    expected = (
        cycles.groupby("autoclave_id")
        .bias.agg(cycles="size", bias="first")
        .reset_index()
    )
    assert_same_rows(
        queries.autoclave_bias(spark, data_dir), expected.to_dict("records"), 1e-9
    )


def test_calibration_shifts(spark, data_dir):
    def sse(segment):
        return sum(value * value for value in segment) - sum(segment) ** 2 / len(
            segment
        )

    expected = []
    for autoclave_id, cycles in load_closed_cycles(data_dir).groupby("autoclave_id"):
        offsets, size = list(cycles.offset), len(cycles)
        if size >= 20:
            _, split = min(
                (sse(offsets[:i]) + sse(offsets[i:]), i) for i in range(5, size - 4)
            )
            expected.append(
                {
                    "autoclave_id": autoclave_id,
                    "cycles": size,
                    "shift_ciclo_id": cycles.ciclo_id.iloc[split],
                    "shift_at": cycles.inicio.iloc[split],
                    "mean_before": float(sum(offsets[:split]) / split),
                    "mean_after": float(sum(offsets[split:]) / (size - split)),
                }
            )
    assert_same_rows(queries.calibration_shifts(spark, data_dir), expected, 1e-9)


def test_drift_alarms(spark, data_dir):
    expected = []
    for autoclave_id, cycles in load_closed_cycles(data_dir).groupby("autoclave_id"):
        high_sum = low_sum = 0
        for cycle_id, exact_offset in zip(cycles.ciclo_id, cycles.offset):
            quotient = Decimal(exact_offset.numerator) / exact_offset.denominator
            offset = quotient.quantize(Decimal("0.001"), ROUND_HALF_UP)
            high_sum = max(0, high_sum + offset - Decimal("0.5"))
            low_sum = max(0, low_sum - offset - Decimal("0.5"))
            expected.append(
                {"ciclo_id": cycle_id, "autoclave_id": autoclave_id, "offset_c": offset}
                | {
                    "high_sum": high_sum,
                    "low_sum": low_sum,
                    "alarm": max(high_sum, low_sum) > 4,
                }
            )
            if expected[-1]["alarm"]:
                high_sum = low_sum = 0
    assert_same_rows(queries.drift_alarms(spark, data_dir), expected)


def test_cusum_state_propagates_across_all_blocks_under_constant_offset(
    spark, many_partitions
):
    constant_offsets = spark.range(200).selectExpr(
        "1L AS autoclave_id",
        "timestamp_seconds(id) AS inicio",
        "id AS ciclo_id",
        "0.6 AS offset_c",
    )
    alarms = drift.drift_alarms(constant_offsets).filter("alarm")
    assert sorted(row["ciclo_id"] for row in collect_rows(alarms)) == [40, 81, 122, 163]


def test_similar_cycles_are_exact_nearest_neighbors(spark, data_dir):
    vectors = reference_profiles(data_dir)
    rejected = set(load_closed_cycles(data_dir).query("alerts >= 3").ciclo_id) & set(
        vectors.index
    )
    actual = pd.DataFrame(collect_rows(queries.similar_cycles(spark, data_dir)))
    assert set(actual.ciclo_id) == rejected
    for cycle_id, neighbors in actual.sort_values("place").groupby("ciclo_id"):
        distances = (
            (vectors.drop(cycle_id) - vectors.loc[cycle_id]).pow(2).sum(axis=1).pow(0.5)
        )
        assert (
            list(neighbors.place) == [1, 2, 3, 4, 5]
            and neighbors.similar_ciclo_id.is_unique
        )
        assert list(neighbors.distance) == pytest.approx(list(distances.nsmallest(5)))
        assert list(neighbors.distance) == pytest.approx(
            list(distances[neighbors.similar_ciclo_id])
        )


def test_nearest_neighbors_handles_ties_outliers_and_many_duplicates(
    spark, many_partitions
):
    points = np.random.default_rng(3).integers(0, 9, (2400, 3)).astype(float)
    points[::3], points[1] = 4.0, 900.0
    rows = [(i, *point) for i, point in enumerate(points.tolist())]
    points_df = spark.createDataFrame(rows, "id bigint, x double, y double, z double")
    expected = []
    for i, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        nearest = [j for j in np.argsort(distances, kind="stable")[:5] if j != i][:4]
        expected += [
            {"id": i, "place": rank, "neighbor_id": j, "distance": distances[j]}
            for rank, j in enumerate(nearest, start=1)
        ]
    assert_same_rows(nearest_neighbors(points_df, points_df, "xyz", 4), expected, 1e-12)


def test_unusual_cycles(spark, data_dir):
    vectors = reference_profiles(data_dir)
    centered = (vectors - vectors.mean()).to_numpy()
    scores = (centered @ np.linalg.inv(vectors.cov()) * centered).sum(axis=1)
    expected = [
        {"ciclo_id": cycle_id, "score": score, "unusual": score > 20.515}
        for cycle_id, score in zip(vectors.index, scores)
    ]
    assert_same_rows(queries.unusual_cycles(spark, data_dir), expected, 1e-8)


def test_clusters_are_compact_deterministic_and_persisted(spark, data_dir, tmp_path):
    vectors = reference_profiles(data_dir)
    rows = collect_rows(queries.cluster_cycle_profiles(spark, data_dir, str(tmp_path)))
    actual = pd.DataFrame(rows).set_index("ciclo_id").sort_index()
    assert list(actual.index) == list(vectors.index) and set(actual.cluster) == set(
        range(5)
    )

    centroids = vectors.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(actual.distance) == pytest.approx(
        distances[range(len(actual)), actual.cluster]
    )
    assert (actual.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (
        actual.distance.pow(2).sum()
        <= 0.7 * (vectors - vectors.mean()).pow(2).to_numpy().sum()
    )

    for row in collect_rows(TableSet(spark, str(tmp_path)).read("clusters")):
        assert row["size"] == (actual.cluster == row["cluster"]).sum()
        assert row["mean_profile"] == pytest.approx(list(centroids.loc[row["cluster"]]))
    assert_same_rows(queries.cluster_cycle_profiles(spark, data_dir), rows, 1e-9)


def test_too_few_distinct_profiles(spark):
    profile_df = make_profile_df(spark, [[0.1] * 5, [0.7] * 5, [1, 2, 3, 4, 5]] * 4)
    assignments = collect_rows(profiles.cluster_profiles(profile_df).assignments)
    assert {row["cluster"] for row in assignments} == {0, 1, 2}
    scores = {
        (row.score, row.unusual)
        for row in profiles.unusual_cycles(profile_df).collect()
    }
    assert scores == {(None, None)}
    assert profiles.similar_cycles(profile_df.filter("ciclo_id < 3")).count() == 3 * 2


def test_risk_model_meets_holdout_auc_and_is_deterministic(spark, sample_dir):
    rows = collect_rows(queries.predict_lot_rejection(spark, sample_dir))
    expected = run_sql(
        sample_dir,
        f"""SELECT ciclo_id, count(*) FILTER (alert) >= 3 AS rejected
            FROM {READINGS_SQL}
            WHERE fin IS NOT NULL AND inicio >= TIMESTAMPTZ '{CUTOFF}' GROUP BY ciclo_id
            HAVING bool_or(fecha_hora <= inicio + INTERVAL 20 MINUTE)""",
    )
    scored = pd.DataFrame(rows)
    assert_same_rows(scored.drop(columns="risk").to_dict("records"), expected)
    assert scored.risk.between(0, 1).all()
    risks = scored.risk.to_numpy()
    margins = np.subtract.outer(risks[scored.rejected], risks[~scored.rejected])
    assert (np.sign(margins).mean() + 1) / 2 >= 0.85
    assert_same_rows(queries.predict_lot_rejection(spark, sample_dir), rows)


def test_risks_and_forecasts_are_probabilities_on_edge_case_data(spark, awkward_dir):
    risks = [
        row.risk for row in queries.predict_lot_rejection(spark, awkward_dir).collect()
    ]
    rates = [
        row.forecast
        for row in queries.forecast_approval_rates(spark, awkward_dir).collect()
    ]
    assert risks and rates and all(0 <= value <= 1 for value in risks + rates)
    untrained = queries.predict_lot_rejection(
        spark, awkward_dir, cutoff="2020-01-01T00:00:00Z"
    )
    assert {row.risk for row in untrained.collect()} == {risk.DEFAULT_PROBABILITY}


def test_features_do_not_leak_future_readings(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    late = F.expr("fecha_hora > inicio + INTERVAL 20 MINUTES")
    early = (
        data.readings.join(data.cycles, "ciclo_id")
        .filter(~late)
        .select(data.readings.columns)
    )
    features = [
        risk.early_features(readings, data.cycles)
        for readings in (data.readings, early)
    ]
    assert_same_rows(
        features[0].drop("rejected"), collect_rows(features[1].drop("rejected"))
    )


def test_forecast_does_not_leak_future_cycles(spark, sample_dir):
    store = Dataset(spark, sample_dir).store
    cutoff = pd.Timestamp(CUTOFF).to_pydatetime()
    history = replace(store, cycles=store.cycles.filter(F.col("inicio") < cutoff))
    full_data_forecast, history_only_forecast = (
        risk.forecast_approval_rates(tables, cutoff).select("codigo", "forecast")
        for tables in (store, history)
    )
    assert_same_rows(full_data_forecast, collect_rows(history_only_forecast))


def test_forecast_outperforms_fleet_rate_baseline(spark, sample_dir):
    cycles = query_to_pandas(
        sample_dir, f"FROM {CYCLES_SQL} JOIN autoclave USING (autoclave_id)"
    )
    history = cycles[cycles.inicio < CUTOFF]
    holdout = cycles[cycles.inicio >= CUTOFF]
    actual = pd.DataFrame(
        collect_rows(queries.forecast_approval_rates(spark, sample_dir))
    )
    actual = actual.set_index("codigo")
    assert len(actual) == len(run_sql(sample_dir, "FROM autoclave"))
    approved = holdout[holdout.alerts == 0]
    subsets = {
        "history_lots": history,
        "later_lots": holdout,
        "later_approved": approved,
    }
    for column, df in subsets.items():
        assert actual[column].equals(
            df.codigo.value_counts().reindex(actual.index, fill_value=0)
        )

    def mse(forecast):
        return ((holdout.alerts == 0) - forecast).pow(2).mean()

    assert actual.forecast.between(0, 1).all()
    assert mse(holdout.codigo.map(actual.forecast)) <= 0.98 * mse(
        (history.alerts == 0).mean()
    )


def test_diagnosis_identifies_injected_faults(spark, tmp_path):
    normal = (120, 1.5)
    cold = (116, 1.26)
    hot = (124, 1.74)
    curves = {
        "steam_leak": [normal] * 6 + [(120, 1.1)] * 3,
        "faulty_probe": [normal] * 6 + [(-40, 1.5)] * 3,
        "slow_heating": [cold] * 3 + [normal] * 6,
        "heat_loss": [normal] * 6 + [cold] * 3,
        "overheating": [normal] * 6 + [hot] * 3,
        "unstable_control": [cold, hot] * 3,
        "limits_too_tight": [(120.5, 1.53)] * 6,
        "machine_wear": [(122.2, 1.5)] * 2 + [(122.2, 1.6)] * 2,
        "sound on the worn machine": [(121.7, 1.5)] * 6,
    }
    lots, cycles, readings = [], [], []
    for i, (cause, curve) in enumerate(curves.items()):
        temperature_limits = (120, 120) if cause == "limits_too_tight" else (118, 122)
        lots.append((i, cause, "Atún"))
        cycles.append(
            (
                i,
                i,
                min(i, 7),
                at_minute(0),
                at_minute(60),
                *temperature_limits,
                1.2,
                1.8,
            )
        )
        readings += [
            (i * 10 + j, i, at_minute(6 * j), *values) for j, values in enumerate(curve)
        ]
    folder = write_tables(
        tmp_path, lote=lots, ciclo_esterilizacion=cycles, lectura=readings
    )
    top_causes = collect_rows(
        queries.diagnose_rejection_causes(spark, folder).filter("place = 1")
    )
    injected = list(curves)[:-1]
    assert {row["lote"]: row["cause"] for row in top_causes} == dict(
        zip(injected, injected)
    )
