"""Numbers, feeds, re-runs and publishing keep every value. All rows are made up for the tests."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from platewise.functions import parsing
from platewise.plans import build, jobs, stored
from platewise.schemas import FCT_ORDER
from platewise.sources import catalog, csv_feed
from tests.rawdata import RawFolder

D = dt.date
ITEMS = "order_id,lineitem_id,restaurant_id,user_id,creation_time_utc,item_price,item_quantity,is_loyalty_member\n"
OPTIONS = "order_id,lineitem_id,option_price,option_quantity\n"


def test_numbers_of_any_size_are_read(spark):
    rows = spark.createDataFrame([("2000000000000.00", "2.9999999"), ("12,50", "-.5"), (" 9.99 ", "99999999999")], "p string, q string")
    got = rows.select(parsing.parse_decimal("p"), parsing.parse_quantity("q")).collect()
    assert [tuple(r) for r in got] == [(2e12, 2), (None, 0), (9.99, None)]


def test_time_with_trailing_line_break_is_refused(spark):
    rows = spark.createDataFrame([("2023-03-01T10:00:00.000Z\n",), ("2023-03-01T10:00:00.000Z",)], "t string")
    got = rows.select(parsing.parse_timestamp("t").isNull(), parsing.parse_timestamp_strict("t").isNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]


def test_one_missing_or_colliding_file_does_not_empty_the_feed(spark, tmp_path):
    folder = tmp_path / "order_items" / "ingest_dt=2023-03-02"
    folder.mkdir(parents=True)
    (folder / "good.csv").write_text("order_id,item_price\no1,1.5\n")
    (folder / "twice.csv").write_text("order_id,Order_ID\no2,o3\n")
    base = "order_items/ingest_dt=2023-03-02/"
    files = [(base + "good.csv", "order_items", D(2023, 3, 2), "order_id,item_price"), (base + "twice.csv", "order_items", D(2023, 3, 2), "order_id,Order_ID")]
    schema = "file_path string, feed string, ingest_dt date, header string"
    rows = csv_feed.read_optional_batch(spark, str(tmp_path), "order_items", spark.createDataFrame(files, schema))
    assert [r["order_id"] for r in rows.collect()] == ["o1"]
    files.append((base + "gone.csv", "order_items", D(2023, 3, 2), "order_id,item_price"))
    with pytest.raises(AnalysisException):
        csv_feed.read_optional_batch(spark, str(tmp_path), "order_items", spark.createDataFrame(files, schema)).collect()


def test_table_follows_its_path(spark, tmp_path):
    day = next(f for f in FCT_ORDER.fields if f.name == "order_date")
    fields = FCT_ORDER.__class__([FCT_ORDER["order_id"]])
    for path, ids in (("a", ["x"]), ("b", ["y", "z"]), ("b", ["y", "z"])):
        rows = spark.createDataFrame([(i,) for i in ids], "order_id string").withColumn("order_date", F.lit(D(2023, 3, 1)))
        rows.write.mode("overwrite").partitionBy("order_date").parquet(str(tmp_path / path))
        catalog.register_table(spark, "follow_path", "fact", str(tmp_path / path), fields, [day])
        catalog.recover_partitions(spark, "follow_path.fact")
        assert sorted(r["order_id"] for r in spark.table("follow_path.fact").collect()) == ids


def test_reports_share_a_stored_fact_that_is_never_stale(spark):
    first, second = ITEMS + "o1,l1,r1,c1,2023-03-01T10:00:00.000Z,3.0,1,true", ITEMS + "o1,l1,r1,c1,2023-03-01T10:00:00.000Z,4.0,1,true"
    source = RawFolder().deliver("order_items", D(2023, 3, 2), first).write()
    jobs.sales_trends_monthly(spark, source).collect()
    report = jobs.location_performance(spark, source)
    assert "order_item_rows" not in report._jdf.queryExecution().toString()
    assert report.first()["revenue_net"] == 3.0
    changed = RawFolder().deliver("order_items", D(2023, 3, 2), second).write()
    for name in os.listdir(changed):
        shutil.copy(os.path.join(changed, name), source)
    assert jobs.location_performance(spark, source).first()["revenue_net"] == 4.0


def test_facts_are_stored_without_moving_rows(spark, monkeypatch):
    source = RawFolder().deliver("order_items", D(2023, 3, 2), ITEMS + "o1,l1,r1,c1,2023-03-01T10:00:00.000Z,3.0,1,true").write()
    columns = [F.col("id").cast("string").alias(f.name) if f.name == "order_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in FCT_ORDER.fields]
    monkeypatch.setattr(build.OrderTables, "fct_order", spark.range(0, 300, 1, 3).select(*columns))
    files = stored.stored_fact(spark, source).groupBy(F.input_file_name()).agg(F.min(F.col("order_id").cast("int")), F.max(F.col("order_id").cast("int"))).collect()
    assert sorted(r[1:] for r in files) == [(0, 99), (100, 199), (200, 299)]
