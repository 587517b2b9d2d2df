from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal
from threadtone.functions import dates, fields
from threadtone.plans.literals import create_literal_table
from threadtone.sources.report_files import parse_short_date


def assert_column_mapping(
    spark, transform: Callable[[Column], Column], data_type: str, expected: dict
) -> None:
    df = create_literal_table(
        spark, [(value,) for value in expected], f"value {data_type}"
    ).repartition(2)
    assert_rows_equal(df.select("value", transform(col("value"))), expected.items())


def test_label_class_accepts_only_plain_decimal_plus_or_minus_one(spark):
    positive = ["1", "+1", "1.0", "1.", "01", " 1", "\t1\n"]
    negative = ["-1", "-1.00", " -1 "]
    neutral_or_invalid = [
        None,
        "",
        "0",
        "x",
        "1d",
        "11",
        "1.5",
        "−1",
        "١",
        "\xa01",
        "+-1",
        f"1.{1:021}",
    ]
    classes = {**dict.fromkeys(positive, 1), **dict.fromkeys(negative, -1)}
    assert_column_mapping(
        spark,
        fields.label_class,
        "string",
        classes | dict.fromkeys(neutral_or_invalid, 0),
    )


def test_strip_prefix_removes_first_three_characters(spark):
    expected = {
        "t3_ab": "ab",
        "t1_ab ": "ab ",
        "😀😀😀x": "x",
        "t3_": "",
        "t": "",
        None: None,
    }
    assert_column_mapping(spark, fields.strip_prefix, "string", expected)


def test_state_lookup_requires_exact_match(spark):
    assert len(set(fields.STATES)) == 51
    non_states = dict.fromkeys(
        [None, "", "texas", "Ohio ", "TX", "Puerto Rico"], "not_state"
    )
    assert_column_mapping(
        spark,
        fields.state_of,
        "string",
        {name: name for name in fields.STATES} | non_states,
    )


def test_eligibility_filter_uses_raw_body(spark):
    eligible = dict.fromkeys(
        ["", "> quoted", " &gt; quoted", "sure /S", "a &gt;"], True
    )
    ineligible = dict.fromkeys(
        [None, "&gt; quoted", "sure /s", "see /r/science"], False
    )
    assert_column_mapping(spark, fields.is_eligible, "string", eligible | ineligible)


def test_binarize_threshold_is_exclusive(spark):
    expected = {0.2: 0, 0.2000001: 1, 0.0: 0, None: None}
    assert_column_mapping(spark, lambda p: fields.binarize(p, 0.2), "double", expected)


def test_sigmoid_saturates_at_extreme_margins(spark):
    expected = {0.0: 0.5, 1e6: 1.0, -1e6: 0.0, float("inf"): 1.0, float("-inf"): 0.0}
    assert_column_mapping(spark, fields.sigmoid, "double", expected)


def test_utc_day_supports_years_1_to_9999(spark):
    expected = {
        1_546_214_399: date(2018, 12, 30),
        1_546_214_400: date(2018, 12, 31),
        -1: date(1969, 12, 31),
        dates.MIN_EPOCH_SECONDS: date.min,
        dates.MAX_EPOCH_SECONDS: date.max,
    }
    invalid = [
        None,
        dates.MIN_EPOCH_SECONDS - 1,
        dates.MAX_EPOCH_SECONDS + 1,
        2**63 - 1,
        -(2**63),
    ]
    assert_column_mapping(
        spark, dates.utc_day, "bigint", expected | dict.fromkeys(invalid)
    )


def test_local_day_handles_daylight_saving(spark):
    dst_day_start = 1_552_194_000
    expected = {
        dst_day_start - 1: date(2019, 3, 9),
        dst_day_start: date(2019, 3, 10),
        dst_day_start + 23 * dates.SECONDS_PER_HOUR - 1: date(2019, 3, 10),
        dst_day_start + 23 * dates.SECONDS_PER_HOUR: date(2019, 3, 11),
        dates.MAX_EPOCH_SECONDS + 1: date.max,
        dates.MIN_EPOCH_SECONDS: None,
        2**63 - 1: None,
    }
    assert_column_mapping(
        spark,
        lambda timestamp: dates.local_day(timestamp, "America/New_York"),
        "bigint",
        expected,
    )


def test_two_digit_years_pivot_at_69(spark):
    expected = {
        "1/5/19": date(2019, 1, 5),
        "12/31/68": date(2068, 12, 31),
        "1/1/69": date(1969, 1, 1),
    }
    invalid = [None, "", "2/30/19", "13/1/19", "0/1/19", "1/5/2019", "2019-01-05"]
    assert_column_mapping(
        spark, parse_short_date, "string", expected | dict.fromkeys(invalid)
    )
