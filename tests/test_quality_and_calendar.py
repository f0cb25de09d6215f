"""Quality checks (each passing and failing), profiles, and the calendar."""

import datetime as dt

import pytest

from platewise.operators import dates, quality
from platewise.operators.quality import Expectation, ValidationError
from platewise.plans import jobs
from tests.conftest import data_dir

GOOD = [(100.0, 10.0, 110.0), (200.0, 20.0, 220.0), (150.0, 5.0, 155.0)]
SCHEMA = "revenue_gross double, option_net double, revenue_net double"


def suite():
    return [
        Expectation(1, "expect_table_columns_to_match_set", {"column_set": ["revenue_gross", "option_net", "revenue_net"]}),
        Expectation(2, "expect_table_row_count_to_equal", {"value": 3}),
        Expectation(3, "expect_column_values_to_not_be_null", {"column": "revenue_gross"}),
        Expectation(4, "expect_column_values_to_be_between", {"column": "revenue_gross", "min_value": 100, "max_value": 200}),
        Expectation(5, "expect_column_proportion_of_nulls_to_be_between", {"column": "option_net", "min_value": 0, "max_value": 0}),
    ]


def results(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["step"]: r for r in quality.evaluate(df, suite(), revenue_rule=True).collect()}


def test_sample_frame_passes_every_check(spark):
    got = results(spark, GOOD)
    assert all(r["success"] for r in got.values()) and len(got) == 6
    assert got[6]["expectation"] == quality.REVENUE_RULE


@pytest.mark.parametrize(
    "rows, failing",
    [
        (GOOD + [(120.0, 1.0, 121.0)], {2}),
        ([(None, 10.0, 110.0)] + GOOD[1:], {3, 6}),
        ([(201.0, 10.0, 211.0)] + GOOD[1:], {4}),
        ([(100.0, 10.0, 111.0)] + GOOD[1:], {6}),
        ([(100.0, None, 110.0)] + GOOD[1:], {5, 6}),
    ],
)
def test_each_check_fails_on_its_bad_row(spark, rows, failing):
    got = results(spark, rows)
    assert {s for s, r in got.items() if not r["success"]} == failing


def test_pair_rule_is_exact_for_cents(spark):
    df = spark.createDataFrame([(0.1, 0.2, 0.1 + 0.2)], SCHEMA)
    assert quality.evaluate(df, [], revenue_rule=True).first()["success"]


def test_unknown_expectation_fails_and_raise_names_it(spark):
    df = spark.createDataFrame(GOOD, SCHEMA)
    exp = [Expectation(1, "expect_column_values_to_be_unique", {"column": "revenue_gross"})]
    row = quality.evaluate(df, exp).first()
    assert (row["success"], row["unexpected_count"], row["column"]) == (False, None, "revenue_gross")
    with pytest.raises(ValidationError, match="expect_column_values_to_be_unique"):
        quality.evaluate(df, exp, raise_on_failure=True)


def test_stored_suite_on_fact(spark):
    res = jobs.validate_fct_order_suite(spark, data_dir("sf0.001")).orderBy("step").collect()
    assert [r["step"] for r in res] == list(range(1, len(res) + 1))
    assert res[-1]["expectation"] == quality.REVENUE_RULE and res[-1]["success"]
    assert res[0]["success"]


def test_profile_shape(spark):
    prof = {r["column_name"]: r for r in jobs.profile_fct_order(spark, data_dir("sf0.001")).collect()}
    assert prof["revenue_gross"]["min_value"] is not None and prof["has_discount"]["min_value"] is None
    assert prof["has_discount"]["null_share"] == 0.0


def test_typed_calendar_rows(spark):
    cal = {r["date_key"]: r for r in jobs.typed_calendar(spark, data_dir("sf0.001")).collect()}
    assert len(cal) == 365
    assert sum(r["is_weekend"] for r in cal.values()) == 105
    assert tuple(cal[dt.date(2023, 1, 1)])[3:7] == (52, "Sunday", True, True)
    assert tuple(cal[dt.date(2023, 1, 2)])[3:7] == (1, "Monday", False, True)
    assert tuple(cal[dt.date(2023, 12, 31)])[3:7] == (52, "Sunday", True, False)


def test_generated_calendar_matches_shipped_parts(spark):
    source = data_dir("sf0.001")
    generated = {r["date_key"]: r for r in jobs.date_dim(spark, source).collect()}
    shipped = {r["date_key"]: r for r in jobs.typed_calendar(spark, source).collect()}
    assert len(generated) == 731
    for day, row in shipped.items():
        assert tuple(generated[day])[:6] == tuple(row)[:6]
    assert generated[dt.date(2024, 9, 16)]["holiday_name"] == "Harvest Day Observed"
    holidays = jobs.OrderTables(spark, source).holiday_dates
    small = dates.date_dim(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 3), holidays).collect()
    assert [r["is_holiday"] for r in small] == [True, False, False]
