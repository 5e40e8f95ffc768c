from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode

from loanlake.functions.dates import month_starts
from loanlake.months import DEFAULT_CALENDAR, Calendar, parse_date, shift_months
from tests.frames import column, frame


def test_default_calendar_has_24_month_starts():
    assert len(DEFAULT_CALENDAR) == 24
    assert (DEFAULT_CALENDAR.first, DEFAULT_CALENDAR.last) == (
        date(2023, 1, 1),
        date(2024, 12, 1),
    )


@pytest.mark.parametrize(
    ("start", "end", "months"),
    [
        (
            "2023-01-15",
            "2023-03-01",
            [date(2023, 1, 1), date(2023, 2, 1), date(2023, 3, 1)],
        ),
        ("2023-12-31", "2024-01-30", [date(2023, 12, 1), date(2024, 1, 1)]),
        ("2023-03-20", "2023-03-05", [date(2023, 3, 1)]),
        ("2023-03-01", "2023-01-01", []),
    ],
)
def test_range_start_is_truncated_to_month(spark, start, end, months):
    assert list(Calendar.between(start, end)) == months
    assert column(Calendar.between(start, end).frame(spark), "snapshot_date") == months
    bounds_df = frame(
        spark, "first date, last date", [(parse_date(start), parse_date(end))]
    )
    assert (
        column(
            bounds_df.select(
                explode(month_starts(col("first"), col("last"))).alias("day")
            ),
            "day",
        )
        == months
    )


@pytest.mark.parametrize(
    "text",
    [
        "2023-02-30",
        "2023-1-1",
        "20230101",
        "01/03/2023",
        "",
        None,
        datetime(2023, 1, 1),
    ],
)
def test_malformed_dates_are_rejected(text):
    with pytest.raises(ValueError):
        parse_date(text)


def test_shift_months_crosses_year_boundaries_in_both_directions():
    assert shift_months(date(2023, 1, 31), -1) == date(2022, 12, 1)
    assert shift_months(date(2023, 11, 1), 14) == date(2025, 1, 1)


def test_chunks_cover_the_calendar_in_order():
    chunks = DEFAULT_CALENDAR.chunks(10)
    assert [len(chunk) for chunk in chunks] == [10, 10, 4]
    assert [month for chunk in chunks for month in chunk] == list(DEFAULT_CALENDAR)
    assert DEFAULT_CALENDAR.chunks(None) == [DEFAULT_CALENDAR]
    with pytest.raises(ValueError):
        DEFAULT_CALENDAR.chunks(0)


def test_calendar_matches_only_exact_dates(spark):
    df = frame(
        spark,
        "snapshot_date date",
        [(date(2023, 1, 1),), (date(2023, 1, 15),), (date(2025, 1, 1),), (None,)],
    )
    assert list(DEFAULT_CALENDAR.present_in(df)) == [date(2023, 1, 1)]
    assert df.filter(Calendar.of([]).contains()).isEmpty()
