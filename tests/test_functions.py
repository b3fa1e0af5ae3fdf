"""Edge case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starmart.functions import dates, measures, text
from starmart.model.period import Period
from starmart.model.spec import Field, TableSpec
from tests.shops import make_dataframe


def evaluate(spark, schema, rows, column):
    return [
        row[0] for row in make_dataframe(spark, schema, rows).select(column).collect()
    ]


@pytest.mark.parametrize(
    ("moment", "keys"),
    [
        ("2024-05-06 10:15:30.499", (20240506, 36930)),
        ("2024-05-06 10:15:30.500", (20240506, 36931)),
        ("2024-02-29 23:59:59.750", (20240229, 0)),
        ("1900-01-01 00:00:00.600", (19000101, 1)),
        ("2024-03-10 02:30:00", (20240310, 9000)),
        (None, (None, None)),
    ],
)
def test_time_key_rounds_without_changing_date_key(spark, moment, keys):
    timestamps_df = make_dataframe(spark, "t timestamp_ntz", [(moment,)])
    assert (
        timestamps_df.select(dates.date_key("t"), dates.time_key("t")).first() == keys
    )
    packed_df = timestamps_df.select(dates.datetime_key("t").alias("moment"))
    assert packed_df.select(*dates.split_datetime_key("moment")).first() == keys


def test_datetime_key_preserves_order_when_time_key_wraps_to_zero(spark):
    rows = [
        ("2024-02-29 23:59:59.499",),
        ("2024-02-29 23:59:59.750",),
        ("2024-03-01 00:00:00",),
    ]
    first, second, third = evaluate(
        spark, "t timestamp_ntz", rows, dates.datetime_key("t")
    )
    assert first < second < third


def test_keys_to_timestamp_handles_dst_gap(spark):
    timestamp = dates.keys_to_timestamp("d", "t")
    actual = evaluate(
        spark, "d int, t int", [(20240310, 9000), (None, None)], timestamp
    )
    assert actual == [datetime(2024, 3, 10, 2, 30), None]


def test_truncate_to_hour_does_not_round(spark):
    rows = [("2024-03-10 02:59:59.999",)]
    actual = evaluate(spark, "t timestamp_ntz", rows, dates.truncate_to_hour("t"))
    assert actual == [datetime(2024, 3, 10, 2)]


def test_months_between_keys_crosses_years(spark):
    months = dates.months_between_keys("a", "b")
    assert evaluate(
        spark, "a int, b int", [(202212, 202301), (202203, 202403)], months
    ) == [1, 24]


def test_default_time_key_is_null_for_null_date(spark):
    key = dates.default_time_key("d", 43200)
    assert evaluate(spark, "d date", [("2020-01-01",), (None,)], key) == [43200, None]


def test_equal_weight_rounds_twice(spark):
    def expected_weight(group_size):
        share = (Decimal(1) / group_size).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return share.quantize(Decimal("0.01"), ROUND_HALF_UP)

    actual = dict(spark.range(3001).select("id", measures.equal_weight("id")).collect())
    assert actual == {
        0: None,
        **{group_size: expected_weight(group_size) for group_size in range(1, 3001)},
    }
    assert [str(actual[n]) for n in (3, 8, 202, 203)] == [
        "0.33",
        "0.13",
        "0.01",
        "0.00",
    ]


def test_line_total_is_null_on_decimal_overflow(spark):
    rows = [
        ("10", 2, "5.9"),
        ("99999999.99", 1, "0"),
        ("99999999.99", 1, "0.01"),
        (None, 1, "1"),
    ]
    total = measures.line_total("p", "q", "c")
    actual = evaluate(
        spark, "p decimal(10,2), q smallint, c decimal(10,2)", rows, total
    )
    assert actual == [Decimal("25.90"), Decimal("99999999.99"), None, None]


def test_ratio_is_null_for_zero_denominator(spark):
    ratio = measures.ratio("a", "b")
    assert evaluate(spark, "a int, b int", [(1, 4), (1, 0)], ratio) == [0.25, None]


def test_pad_code_does_not_truncate(spark):
    actual = evaluate(
        spark, "s string", [("eng",), ("ninechars",), (None,)], text.pad_code("s", 8)
    )
    assert actual == ["eng     ", "ninechars", None]


def test_length_counts_code_points_and_spaces(spark):
    rows = [("\U0001f4d6" * 2,), ("éx",), ("ab ",), (None,)]
    assert evaluate(spark, "s string", rows, text.longer_than("s", 2)) == [
        False,
        True,
        True,
        False,
    ]


def test_period_bounds_are_inclusive():
    period = Period(date(2023, 12, 31), date(2024, 3, 1))
    assert (period.days, period.month_keys) == (62, (202312, 202403))
    with pytest.raises(ValueError, match="before it starts"):
        Period(period.last, period.first)


def test_table_spec_rejects_unknown_grain_column():
    with pytest.raises(ValueError, match="no column missing"):
        TableSpec("t", (Field("key"),), grain=("missing",))
