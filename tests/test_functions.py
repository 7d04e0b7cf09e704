import math
from datetime import UTC, date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglantern.functions import clock
from loglantern.functions.statistics import chi_square_tail
from loglantern.functions.values import format_decimal, round_half_up
from tests.support import NOW, evaluate


def test_bins_and_dates_use_utc_including_before_epoch(spark):
    timestamps = [
        datetime(2025, 3, 9, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
    ]
    expected_bins = [
        timestamp.replace(minute=55, second=0, microsecond=0)
        for timestamp in timestamps
    ]
    assert evaluate(spark, clock.bin_start("x"), x=timestamps) == expected_bins
    assert evaluate(spark, clock.utc_date("x"), x=timestamps) == [
        date(2025, 3, 9),
        date(1969, 12, 31),
    ]


def test_day_is_24_hours_across_dst_transition(spark):
    before_dst = datetime(2025, 3, 8, 12, tzinfo=UTC)
    assert evaluate(spark, clock.add_duration("x", clock.DAY), x=[before_dst]) == [
        before_dst + timedelta(hours=24)
    ]


def test_timestamp_literal_accepts_aware_and_naive_datetimes(spark):
    for timestamp in (
        NOW.astimezone(timezone(timedelta(hours=9))),
        NOW.replace(tzinfo=None),
    ):
        assert evaluate(spark, clock.timestamp_literal(timestamp), x=[0]) == [NOW]


def test_formats_timestamps_as_utc_and_iso_strings(spark):
    timestamps = [NOW, NOW + timedelta(milliseconds=600), None]
    assert evaluate(spark, clock.format_utc_timestamp("x"), x=timestamps) == [
        "2025-03-31 22:30:00",
        "2025-03-31 22:30:00.6",
        None,
    ]
    expected_iso = ["2025-03-31T22:30:00Z", "2025-03-31T22:30:00.600000Z", None]
    assert (
        evaluate(spark, clock.format_iso_timestamp("x"), x=timestamps) == expected_iso
    )


@pytest.mark.parametrize("text", ["", "0 days", "1 month", "five minutes"])
def test_parse_duration_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        clock.parse_duration(text)


def test_format_decimal_avoids_scientific_notation(spark):
    numbers = [80.0, -37.5, 0.0, 1e7, 12345678.9, -1.25e21, 0.001, 1e-4, -2.5e-7]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert evaluate(spark, format_decimal("x"), x=[*numbers, None]) == [*expected, None]


def test_round_half_up_tolerates_floating_point_error(spark):
    assert evaluate(
        spark, round_half_up("x", 2), x=[1.005, math.nextafter(1.005, 0), 1.00499]
    ) == [1.01, 1.01, 1.0]


def test_chi_square_tail_matches_closed_form(spark):
    def closed_form_tail(statistic, dof):
        x, is_odd = statistic / 2, dof % 2
        exponents = (i + is_odd / 2 for i in range(dof // 2))
        return is_odd * math.erfc(math.sqrt(x)) + sum(
            math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in exponents
        )

    cases = [
        (dof * factor, dof)
        for dof in (1, 2, 7, 60, 5001)
        for factor in (1e-3, 0.9, 1.05, 3.84, 1e6)
    ]
    statistics, degrees_of_freedom = zip(*cases, strict=True)
    actual = evaluate(
        spark,
        chi_square_tail(F.col("x"), F.col("k")),
        x=statistics,
        k=degrees_of_freedom,
    )
    assert actual == pytest.approx(
        [closed_form_tail(*case) for case in cases], abs=1e-7
    )
