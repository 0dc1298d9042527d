"""Predictive models for a running cycle's rejection risk and each machine's approval rate."""

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.functions.instants import DAY_US, MINUTE_US, micros_between
from heatledger.functions.limits import REJECTION_ALERT_THRESHOLD, midpoint
from heatledger.functions.nested import alias_columns
from heatledger.functions.numbers import stored_sum
from heatledger.operators.cycles import closed, cycle_totals, aggregate_by_cycle
from heatledger.operators.skew import repartition_deterministically
from heatledger.schemas import MEASURES, StoreTables
from heatledger.session import stash

EARLY_WINDOW_US = 20 * MINUTE_US
# Near sterilizing temperatures, saturated steam pressure rises by about this many bar per degree.
STEAM_BAR_PER_DEGREE = 0.06
# Forecast hyperparameter grid, searched by backtesting on the most recent history.
HALF_LIVES_DAYS = [15.0, 30.0, 60.0, 120.0, 240.0, 480.0]
PRIOR_LOTS = [1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0]
BACKTEST_WINDOW = timedelta(days=60)
# Fallback estimate when there is no history.
DEFAULT_PROBABILITY = 0.5


def early_features(
    readings: DataFrame, cycles: DataFrame, window_us: int = EARLY_WINDOW_US
) -> DataFrame:
    """Return ``features`` and the ``rejected`` label for each closed cycle with an early reading.
    Features depend only on the cycle's limits and early readings, and not on row order.
    """
    is_early = micros_between("inicio", "fecha_hora") <= window_us
    agg_funcs = {"sum": stored_sum, "low": F.min, "high": F.max}
    totals = aggregate_by_cycle(
        readings,
        closed(cycles),
        (F.count_if("tiene_alerta") >= REJECTION_ALERT_THRESHOLD).alias("rejected"),
        F.count_if(is_early).alias("readings"),
        F.count_if(is_early & F.col("tiene_alerta")).alias("alerts"),
        *(
            F.max_by(m, F.when(is_early, F.col("fecha_hora"))).alias(f"{m}_last")
            for m in MEASURES
        ),
        *(
            func(F.when(is_early, F.col(measure))).alias(f"{measure}_{name}")
            for measure in MEASURES
            for name, func in agg_funcs.items()
        ),
    )

    def mean_offset(measure: str) -> Column:
        return F.expr(f"double({measure}_sum) / readings") - midpoint(measure)

    features = [
        F.col("readings"),
        F.col("alerts"),
        mean_offset("presion") - STEAM_BAR_PER_DEGREE * mean_offset("temperatura"),
    ]
    for name in MEASURES:
        features += [
            mean_offset(name),
            F.col(f"{name}_last") - midpoint(name),
            F.expr(f"{name}_maxima - {name}_minima"),
            F.expr(f"{name}_high - {name}_low"),
            F.expr(f"{name}_low - {name}_minima"),
            F.expr(f"{name}_maxima - {name}_high"),
        ]
    vector = F.array(*(feature.cast("double") for feature in features)).alias(
        "features"
    )
    return totals.filter("readings > 0").select(
        "ciclo_id", "inicio", "rejected", vector
    )


def train_risk_model(examples: DataFrame, seed: int = 1) -> RandomForestRegressionModel:
    """Fit a random forest regressor to ``early_features``; each leaf predicts a rejection rate."""
    train_df = repartition_deterministically(examples, "ciclo_id").select(
        array_to_vector("features").alias("features"),
        F.expr("double(rejected) AS label"),
    )
    regressor = RandomForestRegressor(
        numTrees=24, maxDepth=7, minInstancesPerNode=5, seed=seed
    )
    return regressor.fit(train_df)


def score_risk(
    examples: DataFrame, model: RandomForestRegressionModel | None
) -> DataFrame:
    """Predict each cycle's rejection probability, or ``DEFAULT_PROBABILITY`` without a model."""
    if model is None:
        return examples.select(
            "ciclo_id", "rejected", F.lit(DEFAULT_PROBABILITY).alias("risk")
        )
    scored = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return scored.selectExpr("ciclo_id", "rejected", "prediction AS risk")


def forecast_approval_rates(store: StoreTables, cutoff: datetime) -> DataFrame:
    """Forecast each machine's lot approval rate after ``cutoff``, alongside the actual outcomes.

    Lot weights decay exponentially with age, and a prior of pseudo-counts shrinks machines with a
    short history toward the fleet rate. The half-life and prior strength are tuned by backtesting
    on the data before ``cutoff``.
    """
    totals = cycle_totals(store.readings, store.cycles).withColumn(
        "approved", F.expr("alerts = 0")
    )
    lots = store.autoclaves.join(totals, "autoclave_id", "left")
    lots = stash(lots.select("codigo", "inicio", "approved"))
    backtests = _compute_forecasts(
        lots.filter(F.col("inicio") < cutoff), cutoff - BACKTEST_WINDOW
    )
    squared_error = "later_approved * pow(1 - forecast, 2) + (later_lots - later_approved) * pow(forecast, 2)"
    errors = backtests.groupBy("half_life", "prior_lots").agg(
        F.expr(f"round(sum({squared_error}), 6) AS error")
    )
    best_params = errors.orderBy("error", F.desc("half_life"), "prior_lots").first()
    half_life, prior_lots = (
        best_params[:2] if best_params else (HALF_LIVES_DAYS[-1], PRIOR_LOTS[0])
    )
    return _compute_forecasts(lots, cutoff, [half_life], [prior_lots]).select(
        "codigo", "history_lots", "later_lots", "later_approved", "forecast"
    )


def _compute_forecasts(
    lots: DataFrame,
    cutoff: datetime,
    half_lives: list[float] = HALF_LIVES_DAYS,
    prior_lots: list[float] = PRIOR_LOTS,
) -> DataFrame:
    """Return one forecast per machine and hyperparameter combination.

    Weights are decimals so that their sums do not depend on row order.
    """
    age_days = micros_between("inicio", F.lit(cutoff)) / DAY_US
    before_cutoff = age_days > 0
    is_approved = F.col("approved")
    weight = F.when(
        before_cutoff, F.pow(0.5, age_days / F.col("half_life")).cast("decimal(10,9)")
    )
    aggregates = {
        "history_lots": F.count_if(before_cutoff),
        "later_lots": F.count_if(~before_cutoff),
        "later_approved": F.count_if(~before_cutoff & is_approved),
        "weight": F.zeroifnull(F.sum(weight)),
        "approved_weight": F.zeroifnull(F.sum(F.when(is_approved, weight))),
    }
    with_half_life = lots.withColumn("half_life", F.explode(F.lit(half_lives)))
    machine_totals = with_half_life.groupBy("codigo", "half_life").agg(
        *alias_columns(aggregates)
    )
    approval_rate = F.expr("double(try_divide(sum(approved_weight), sum(weight)))")
    fleet_rates = dict(
        machine_totals.groupBy("half_life").agg(approval_rate).dropna().collect()
    )
    rate_map = F.map_from_arrays(
        F.lit(half_lives),
        F.lit([fleet_rates.get(h, DEFAULT_PROBABILITY) for h in half_lives]),
    )
    prior = F.col("prior_lots") * rate_map[F.col("half_life")]
    return machine_totals.withColumn(
        "prior_lots", F.explode(F.lit(prior_lots))
    ).withColumn(
        "forecast", (F.col("approved_weight") + prior) / F.expr("weight + prior_lots")
    )
