from datetime import date

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from coursemill.functions import numbers, text, times
from tests.comparison import to_tuples
from tests.tables import parse_timestamp


def values(spark: SparkSession, *columns: Column) -> tuple:
    aliased_columns = [column.alias(f"value{i}") for i, column in enumerate(columns)]
    return to_tuples(spark.range(1).select(*aliased_columns).toArrow())[0]


def timestamp_ntz(literal: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{literal}'")


def test_floor_div_is_exact_and_rounds_down(spark):
    dividends = [7, -7, -6, 0, 2**62 + 1]
    assert values(spark, *[numbers.floor_div(F.lit(n), 3) for n in dividends]) == tuple(
        n // 3 for n in dividends
    )


def test_division_rounds_half_even_or_half_up(spark):
    dividends = [F.lit(n) for n in (4, 5, 6, 15, 25)]
    assert values(spark, *[numbers.divide_half_even(n, 10) for n in dividends]) == (
        0,
        0,
        1,
        2,
        2,
    )
    assert values(
        spark, *[numbers.divide_half_up(n, F.lit(10)) for n in dividends]
    ) == (0, 1, 1, 2, 3)


def test_space_only_string_has_text_but_is_blank(spark):
    samples = [F.lit(sample).cast("string") for sample in (None, "", "  ", "\t", " a")]
    assert values(spark, *map(text.has_text, samples)) == (
        False,
        False,
        True,
        True,
        True,
    )
    assert values(spark, *map(text.is_not_blank, samples)) == (
        False,
        False,
        False,
        True,
        True,
    )


def test_names_are_normalized(spark):
    samples = [
        F.lit(sample).cast("string")
        for sample in ("Zoë ", "ＺＯË", "李　雷", "a \tb", None)
    ]
    assert values(spark, *map(text.tidy_name, samples)) == (
        "zoë",
        "zoë",
        "李雷",
        "ab",
        None,
    )


@pytest.mark.parametrize("day", ["2021-1-1", "2021-01-01"])
def test_date_to_epoch_ms_returns_midnight_utc(day):
    assert times.date_to_epoch_ms(day) == 1_609_459_200_000


@pytest.mark.parametrize(
    "day",
    ["", "2021", "21-1-1", "2021-2-30", "2021/1/1", "2021-1-1 08:00", "2021-1-1\n"],
)
def test_date_to_epoch_ms_rejects_malformed_dates(day):
    with pytest.raises(ValueError):
        times.date_to_epoch_ms(day)


def test_format_local_iso_truncates_to_seconds_and_ignores_session_time_zone(spark):
    assert values(
        spark,
        times.format_local_iso(F.lit(1_617_118_219_999)),
        times.format_local_iso(F.lit(1_615_660_200_000)),
        times.format_local_iso(F.lit(-1), "UTC"),
        times.format_local_iso(F.lit(1_625_097_600_000), "Europe/Berlin"),
    ) == (
        "2021-03-30T23:30:19",
        "2021-03-14T02:30:00",
        "1969-12-31T23:59:59",
        "2021-07-01T02:00:00",
    )


def test_timestamp_ntz_in_dst_gap_is_not_shifted(spark):
    timestamp = timestamp_ntz("2021-03-14 02:30:00.999999")
    assert values(
        spark,
        times.truncate_to_seconds(timestamp),
        times.timestamp_ntz_to_epoch_ms(timestamp),
    ) == (
        parse_timestamp("2021-03-14 02:30:00"),
        1_615_660_200_999,
    )


def test_new_years_day_can_belong_to_previous_iso_year(spark):
    new_year = timestamp_ntz("2021-01-01 00:00:00")
    assert values(spark, *times.iso_week(new_year), times.week_start(new_year)) == (
        2020,
        53,
        date(2020, 12, 28),
    )


def test_local_date_rolls_over_at_local_midnight(spark):
    instants = [F.lit(1_609_430_400_000 + offset) for offset in (-1, 0)]
    assert values(spark, *map(times.local_date, instants)) == (
        date(2020, 12, 31),
        date(2021, 1, 1),
    )
