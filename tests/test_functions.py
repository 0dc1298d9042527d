"""Test column functions against Python's built-in arithmetic, parsing and formatting."""

import json
import math
import random
import sys
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from heatledger.functions import instants, limits, numbers
from heatledger.functions.text import WHITE_SPACE, strip_text
from tests.support import plain


def apply_to_values(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def parse(spark, parser, json_strings):
    return apply_to_values(
        spark, lambda json_col: parser(F.parse_json(json_col)), json_strings
    )


@pytest.mark.parametrize("places", [2, 3])
def test_round_measurement_matches_python_float_rounding(spark, places):
    rng = random.Random(places)
    tie_prefixes = [*range(-500, 500), *(rng.randrange(10**9) for _ in range(5000))]
    values = [float(f"{prefix}5e-{places + 1}") for prefix in tie_prefixes]
    values += [rng.uniform(-200, 200) for _ in range(1000)] + [
        0.0625,
        0.125,
        1e300,
        5e-324,
    ]
    rounded = apply_to_values(
        spark, lambda value: numbers.round_measurement(value, places), values
    )
    assert rounded == [round(value, places) for value in values]


def test_stored_numbers_round_half_up_on_decimal_representation(spark):
    values = [
        2.0035,
        -2.0035,
        122.5004,
        -0.0004,
        9999.9994,
        9999.9995,
        math.nan,
        math.inf,
    ]
    expected = [
        *map(Decimal, ["2.004", "-2.004", "122.5", "0", "9999.999"]),
        None,
        None,
        None,
    ]
    assert apply_to_values(spark, numbers.to_stored, values) == expected

    rng = random.Random(4)
    base_values = [
        n / 10_000
        for n in [*range(-99, 99), *rng.sample(range(0, 99_990_000, 5), 9000)]
    ]
    values = [
        math.nextafter(value, direction)
        for value in base_values
        for direction in (-1e9, value, 1e9)
    ]
    expected = list(map(plain.stored, values))
    assert apply_to_values(spark, numbers.to_stored, values) == expected
    assert apply_to_values(spark, numbers.round_as_written, values) == list(
        map(float, expected)
    )


def test_compensated_sum_matches_fsum_regardless_of_order(spark):
    rng = random.Random(5)
    groups = [
        [round(rng.uniform(0, 130), 4) for _ in range(size)] for size in range(1, 150)
    ]
    groups += [
        [1e15, 0.001, -1e15],
        [0.1] * 20_000,
        [1e16, 1.0, 1.0],
        [-3.5, 32767.0, 1e-4],
    ]
    groups += [[1.7e308, 120.5], [5e-324], [-(2.0**25) - 0.3, 0.7]]
    rows = [
        {"group": n, "value": value}
        for n, group in enumerate(groups)
        for value in group
    ]
    partial_sums = F.array(*map(F.sum, numbers.split_for_exact_sum(F.col("value"))))
    df = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(5)
    sums_df = df.groupBy("group").agg(numbers.compensated_sum(partial_sums))
    assert dict(sums_df.collect()) == dict(enumerate(map(math.fsum, groups)))


def test_exact_ratio_rounds_ties_away_from_zero_and_handles_division_by_zero(spark):
    numerator = F.lit(Decimal("0.001"))
    ratios = apply_to_values(
        spark, lambda n: numbers.exact_ratio(numerator, n, 3), [2, -2, 3, 0]
    )
    assert ratios == [Decimal("0.001"), Decimal("-0.001"), Decimal(0), None]


def test_strip_text_trims_exactly_unicode_whitespace(spark):
    whitespace_chars = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    assert set(WHITE_SPACE) == whitespace_chars - set("\x1c\x1d\x1e\x1f")
    trimmed = "\N{ZERO WIDTH SPACE}a \t ñ🥫"
    texts = [
        WHITE_SPACE + trimmed + WHITE_SPACE,
        WHITE_SPACE,
        "a ",
        "\xa0a",
        "a",
        "",
        None,
    ]
    assert apply_to_values(spark, strip_text, texts) == [
        trimmed,
        "",
        "a",
        "a",
        "a",
        "",
        None,
    ]


def test_maps_alert_counts_to_verdicts(spark):
    expected = ["APROBADO", "OBSERVADO", "OBSERVADO", "RECHAZADO", "RECHAZADO", None]
    assert apply_to_values(spark, limits.verdict, [0, 1, 2, 3, 40, None]) == expected


def test_month_start_uses_given_time_zone(spark):
    boundary = datetime(2026, 8, 1, 5, tzinfo=UTC)
    timestamps = [
        boundary - timedelta(microseconds=1),
        boundary,
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    for zone in ("-05:00", "America/Lima"):
        months = apply_to_values(
            spark, partial(instants.month_start, zone=zone), timestamps
        )
        assert months == [date(2026, 7, 1), date(2026, 8, 1), date(1969, 12, 1)]
    assert apply_to_values(spark, instants.utc_day, timestamps) == [
        date(2026, 8, 1)
    ] * 2 + [date(1969, 12, 31)]
