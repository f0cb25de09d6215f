"""Past versions of the order fact against facts built from the batches of their time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from platewise.operators.orders import FCT_ORDER_COLUMNS
from platewise.plans import jobs
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tests.rawdata import RawFolder

D = dt.date
ITEMS = "order_id,lineitem_id,restaurant_id,user_id,creation_time_utc,item_price,item_quantity,is_loyalty_member\n"
OPTIONS = "order_id,lineitem_id,option_price,option_quantity\n"


def fact_as_of(spark, source, date):
    tables = jobs.OrderTables(spark, source)
    known = F.col("ingest_dt") <= F.lit(date)
    return jobs.OrderTables(spark, source, item_rows=tables.item_rows.where(known), option_rows=tables.option_rows.where(known)).fct_order


@pytest.fixture(scope="module")
def source():
    # Made-up batches: late lines and options, a repeated option of no effect, an undated line.
    raw = RawFolder()
    raw.deliver("order_item_options", D(2023, 1, 30), OPTIONS + "o1,l1,-2.0,1")
    raw.deliver("order_items", D(2023, 1, 31), ITEMS + "o1,l1,r1,c1,2023-01-30T10:00:00.000Z,10.0,1,true\no2,l1,r1,,2023-01-30T10:00:00Z,x,1,true")
    raw.deliver("order_items", D(2023, 2, 2), ITEMS + "o1,l2,r1,c1,2023-01-30T11:00:00.000Z,5.0,1,true\no3,l1,r2,c1,never,5.0,2,true")
    raw.deliver("order_item_options", D(2023, 2, 2), OPTIONS + "o1,l1,0.0,1\no3,l1,1.5,1")
    raw.deliver("order_item_options", D(2023, 3, 5), OPTIONS + "o1,l1,0.0,1\no2,l1,1.0,1")
    raw.deliver("order_items", D(2023, 4, 1), ITEMS + "o4,l1,r1,c1,2023-01-30T10:00:00.000Z,3.0,1,true\no5,l1,r1,c1,2023-03-30T10:00:00.000Z,3.0,1,true")
    return raw.write()


def test_history_holds_every_past_fact(spark, source):
    for folder, dates in ((source, [D(2023, 1, d) for d in (30, 31)] + [D(2023, 2, 2), D(2023, 3, 5), D(2023, 4, 1)]), (data_dir("odd"), [D(2023, 5, 1), D(2024, 2, 29), D(2025, 12, 1)])):
        history = jobs.fct_order_history(spark, folder).cache()
        for date in dates:
            valid = history.where((F.col("valid_from") <= F.lit(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date))))
            assert_same_rows(spark_rows(valid.select(*FCT_ORDER_COLUMNS)), spark_rows(fact_as_of(spark, folder, date)))
        history.unpersist()
    versions = jobs.fct_order_history(spark, source).where("order_id = 'o1'").collect()
    assert [v["valid_from"] for v in versions] == [D(2023, 1, 31), D(2023, 2, 2)]


def test_months_are_restated_as_batches_arrive(spark, source):
    expected = []
    ends = [D(2023, 1, 31), D(2023, 2, 28), D(2023, 3, 31), D(2023, 4, 30)]
    facts = {end: [r for r in fact_as_of(spark, source, end).collect() if r["order_date"]] for end in ends}
    for month in (1, 3):
        of_month = {end: [r["revenue_net"] for r in rows if r["order_date"].month == month] for end, rows in facts.items()}
        total = {end: (len(v), sum(x for x in v if x is not None) if any(x is not None for x in v) else None) for end, v in of_month.items()}
        for end in ends[month - 1 :]:
            (n, revenue), (final_n, final) = total[end], total[ends[-1]]
            expected.append((D(2023, month, 1), end, n, revenue, final_n, final, None if revenue is None else revenue / final))
    got = jobs.monthly_revenue_restatements(spark, source)
    assert_same_rows(spark_rows(got), (got.columns, expected))


def test_release_check_runs_suite_then_baseline(spark):
    folder = data_dir("sf0.001")
    got = jobs.release_check_fct_order(spark, folder).collect()
    baseline = jobs.validate_batch_against_baseline(spark, folder).collect()
    assert [r["step"] for r in got] == list(range(1, len(got) + 1)) and [r["stage"] for r in got][-1] == "rule"
    later = [r for r in got if r["stage"] != "suite"]
    assert [tuple(r)[2:] for r in later] == [tuple(r)[1:] for r in baseline]
    suite = jobs.OrderTables(spark, folder).quality_suites.where("suite_name = 'gold_fct_order'").distinct().orderBy("step").collect()
    assert [r["expectation"] for r in got if r["stage"] == "suite"] == [r["expectation_type"] for r in suite]
    with pytest.raises(AssertionError, match="failed checks"):
        jobs.release_check_fct_order(spark, folder, raise_on_failure=True)
