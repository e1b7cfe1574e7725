from math import inf, log, nan

import pytest
from pyspark.sql.functions import array, col, lit, transform

from shelfcast.functions import days, numeric, quantiles, text


@pytest.fixture
def value(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def literal_array(*values):
    return array(*map(lit, values))


def test_day_arrays_are_one_based_and_null_out_of_bounds(value):
    assert value(
        *(days.value_on_day(literal_array(5, 6), day) for day in (0, 1, 2, 3))
    ) == [None, 5, 6, None]
    assert value(
        days.slice_days(literal_array(5, 6, 7), 2, 9),
        days.slice_days(literal_array(5, 6, 7), 3, 1),
    ) == [[6, 7], []]


def test_day_range_is_null_when_start_exceeds_end(value):
    assert value(days.day_range(3, 5), days.day_range(5, 3)) == [[3, 4, 5], None]


def test_selling_period_and_scale(value):
    units = literal_array(0, -1, 3, 0, 1, 2, 0, 4, 1, 0)
    assert value(
        days.first_sale_day(units), days.last_sale_day(units), days.total(units)
    ) == [3, 9, 10]
    assert value(days.mean_abs_change(units, 10), days.mean_abs_change(units, 3)) == [
        20 / 9,
        2.5,
    ]
    assert value(
        days.first_sale_day(literal_array(0, None, -2)),
        days.last_sale_day(literal_array(0, 0)),
    ) == [None, None]


def test_runs_expand_in_order_with_nulls_in_gaps(spark):
    runs_df = spark.createDataFrame(
        [(6, 1, 9.0), (2, 2, 1.5), (4, 1, 2.5)], "start int, length int, value double"
    )
    encoded_df = runs_df.agg(
        days.collect_runs("start", "value", col("length")).alias("runs")
    )
    assert encoded_df.select(days.expand_runs("runs")).first()[0] == [
        None,
        1.5,
        1.5,
        2.5,
        None,
        9.0,
    ]


def test_non_finite_values_become_null(value):
    assert value(
        transform(literal_array(1.0, nan, inf, -inf, None), numeric.finite_or_null)
    ) == [[1.0, None, None, None, None]]


def test_clipping_preserves_nulls(value):
    assert value(transform(literal_array(-1.5, None, 2.0), numeric.clip_negative)) == [
        [0.0, None, 2.0]
    ]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("default", [0.110312, 0.330936, 0.992809, 3.6403]), ("inverse", [0, 0.25, 1, 4])],
)
def test_variance_modes(value, mode, expected):
    targets = [lit(log(residual**2 + 0.125)) for residual in (0, 0.5, -1, 2)]
    actual = value(
        *(numeric.variance_from_log(target, lit(0.125), mode) for target in targets)
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_normal_quantiles_are_clipped_at_zero(value):
    (actual,) = value(quantiles.gaussian_quantiles(lit(2.0), lit(1.5)))
    assert actual == pytest.approx(
        [0, 0, 0.538829, 0.988265, 2, 3.011735, 3.461171, 4.939946, 5.863744], abs=1e-6
    )


def test_mean_pinball_loss(value):
    assert value(
        quantiles.mean_pinball_loss(lit(3), literal_array(0, 0, 1, 1, 2, 3, 3, 5, 6))
    ) == pytest.approx([0.165])


def test_state_of_store_strips_numeric_suffix(value):
    stores = ("KE_1", "KE_13", "KE_1_2", "KE", "KE_", "KE_1\n")
    assert value(*(text.state_of_store(lit(store)) for store in stores)) == [
        "KE",
        "KE",
        "KE_1",
        *stores[3:],
    ]


def test_token_codes_ignore_case_and_reserve_zero_for_padding(value):
    tokens = (lit(token).cast("string") for token in ("Total", "TOTAL", "X", None))
    assert value(
        *(text.token_code(text.token_digest(token), 836) for token in tokens)
    ) == [530, 530, 465, 0]
