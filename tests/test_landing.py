"""Jobs on landing folders of CSV files. All files and orders are made up for the tests."""

import datetime as dt

import pytest

from platewise.plans import jobs, landing
from platewise.sources import csv_feed
from tests.compare import assert_same_rows, spark_rows
from tests.rawdata import RawFolder

HEADER = "order_id,lineitem_id,restaurant_id,user_id,creation_time_utc,item_price,item_quantity,item_name"
OPTIONS = "order_id,lineitem_id,option_price,option_quantity"


def line(order, price="1.5", name="tea", day=1):
    return f"{order},l1,r1,c1,2024-03-0{day}T10:00:00.000Z,{price},1,{name}"


def place(root, feed, day, name, text):
    path = root / feed / f"ingest_dt=2024-03-0{day}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return f"{feed}/ingest_dt=2024-03-0{day}/{name}"


def test_records_of_every_shape_are_read(spark, tmp_path):
    header = '"Order ID", LINEITEM_ID ,option_price,unknown,OPTION_NAME\r\n'
    records = [
        ('1,"a\nb",,x,"say ""hi"""\r\n', ("1", "a\nb", None, 'say "hi"')),
        ('2,"a\r\nb","",x, two \n', ("2", "a\r\nb", "", " two ")),
        ("\r\n\n", None),
        (",,,,\r\n", (None, None, None, None)),
        ("3\n", ("3", None, None, None)),
        ('4,back\\slash,1,x,"q\\",more,5\r\n', ("4", "back\\slash", "1", "q\\")),
        ("5,é漢,1,x,\r\n", ("5", "é漢", "1", None)),
        ('6,l,1,x,""', ("6", "l", "1", "")),
    ]
    place(tmp_path, "order_item_options", 1, "all + some.csv", header + "".join(text for text, _ in records))
    manifest = csv_feed.delivered_files(spark, str(tmp_path))
    assert manifest.first()["header"] == "Order ID, LINEITEM_ID ,option_price,unknown,OPTION_NAME"
    rows = csv_feed.read_batch(spark, str(tmp_path), "order_item_options", manifest)
    got = [tuple(r) for r in rows.select("order_id", "lineitem_id", "option_price", "option_name").collect()]
    assert sorted(got, key=str) == sorted((row for _, row in records if row), key=str)
    assert {(r["ingest_dt"], r["option_quantity"]) for r in rows.collect()} == {(dt.date(2024, 3, 1), None)}


@pytest.fixture
def loaded(tmp_path):
    """Three loaded batches, and a landing folder whose files differ from them."""
    raw = RawFolder()
    raw.deliver("order_items", dt.date(2024, 3, 1), "\n".join([HEADER, line("o1"), line("o1"), line("o2")]), "a.csv")
    raw.deliver("order_items", dt.date(2024, 3, 2), "\n".join([HEADER, line("o3", day=2)]), "b.csv")
    raw.deliver("order_items", dt.date(2024, 3, 3), "\n".join([HEADER, line("o4", day=3)]), "c.csv")
    place(tmp_path, "order_items", 1, "a.csv", "\r\n".join([HEADER.upper(), line("o1"), line("o1"), line("o1"), line("o2", price="9")]))
    place(tmp_path, "order_items", 2, "b.csv", "\n".join([HEADER, line("o3", price="7", day=2)]))
    place(tmp_path, "order_items", 2, "twice.csv", f"{HEADER},Order ID\n" + line("o8"))
    place(tmp_path, "order_item_options", 1, "new.csv", f"{OPTIONS}\no2,l1,-1,1\n")
    place(tmp_path, "order_item_options", 1, "short.csv", "order_id,lineitem_id\no1,l1\n")
    return raw.write(), str(tmp_path)


def test_files_are_compared_row_by_row(spark, loaded):
    source, folder = loaded
    got = {r["file_path"].split("/")[-1]: tuple(r)[3:] for r in landing.csv_feed_roundtrip(spark, folder, source).collect()}
    assert got == {
        "a.csv": (True, 4, 2, 2, 1),
        "b.csv": (True, 1, 0, 1, 1),
        "twice.csv": (False, None, None, None, None),
        "new.csv": (True, 1, 0, 1, 0),
        "short.csv": (True, 1, 0, 1, 0),
    }


def test_fact_is_built_from_files_alone(spark, loaded):
    rows = landing.fct_order_from_csv(spark, loaded[1]).collect()
    assert sorted((r["order_id"], r["revenue_net"], r["has_discount"]) for r in rows) == [("o1", 4.5, False), ("o2", 8.0, True)]
    rejected = landing.LandedFiles(spark, loaded[1]).rejected().collect()
    assert {(r["file_path"].split("/")[-1], *r["missing_columns"], *r["duplicate_columns"]) for r in rejected} == {
        ("twice.csv", "order_id"), ("short.csv", "option_price", "option_quantity")
    }


def test_restatement_takes_good_files_only(spark, loaded):
    source, folder = loaded
    first = spark_rows(landing.restate_fct_order_from_landing(spark, folder, source))
    got = {r["order_id"]: r["revenue_net"] for r in landing.restate_fct_order_from_landing(spark, folder, source).collect()}
    assert got == {"o1": 4.5, "o2": 8.0, "o3": 1.5, "o4": 1.5}
    assert_same_rows(spark_rows(landing.restate_fct_order_from_landing(spark, folder, source)), first)
    decisions = landing.landing_decisions(landing.LandedFiles(spark, folder), source).collect()
    assert {r["file_path"].split("/")[-1]: r["decision"] for r in decisions} == {
        "a.csv": "replaced", "b.csv": "refused", "twice.csv": "refused", "new.csv": "added", "short.csv": "refused"
    }


def test_unchanged_files_change_nothing(spark, loaded, tmp_path):
    source, _ = loaded
    folder = tmp_path / "same"
    place(folder, "order_items", 3, "c.csv", "\r\n".join([",".join(f'"{n}"' for n in HEADER.split(",")), line("o4", name='"tea"', day=3)]))
    got = landing.restate_fct_order_from_landing(spark, str(folder), source)
    assert_same_rows(spark_rows(got), spark_rows(jobs.OrderTables(spark, source).fct_order))
