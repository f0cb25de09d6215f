"""Reports on returning customers and comparable locations against plain restatements."""

import datetime as dt
from collections import defaultdict

import pytest

from platewise.plans import jobs
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def orders(spark, request):
    folder = data_dir(request.param)
    return folder, jobs.OrderTables(spark, folder).fct_order.collect()


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def test_return_curve(spark, orders):
    folder, fct = orders
    visits = defaultdict(set)
    for r in fct:
        if r["customer_id"] is not None and r["order_date"]:
            visits[r["customer_id"]].add(r["order_date"])
    latest, waits = max(max(v) for v in visits.values()), {True: [], False: []}
    for days in map(sorted, visits.values()):
        for i, day in enumerate(days):
            last = i + 1 == len(days)
            waits[i == 0].append((((latest if last else days[i + 1]) - day).days, not last))
    expected = []
    for first, group in waits.items():
        away = 1.0
        for gap in sorted({g for g, ended in group if ended}):
            waiting, returned = sum(g >= gap for g, _ in group), sum(g == gap and ended for g, ended in group)
            away *= 1 - returned / waiting
            expected.append((first, gap, waiting, returned, away))
    got = jobs.customer_return_curve(spark, folder)
    assert_same_rows(spark_rows(got), (got.columns, expected))


def test_discount_return_effect(spark, orders):
    folder, fct = orders
    latest = max(r["order_date"] for r in fct if r["order_date"])
    names, own = defaultdict(set), defaultdict(list)
    for r in jobs.OrderTables(spark, folder).usable_options.where("option_price < 0 and order_id is not null").collect():
        names[r["order_id"]].add(r["option_name"])
    for r in fct:
        if r["order_date"]:
            own[r["customer_id"]].append((r["order_date"], r["revenue_net"]))
    groups = defaultdict(list)
    for r in fct:
        if r["customer_id"] is None or not r["order_date"] or r["order_date"] + dt.timedelta(30) > latest:
            continue
        later = [v for d, v in own[r["customer_id"]] if 1 <= (d - r["order_date"]).days <= 30]
        for name in names[r["order_id"]] if r["has_discount"] else [None]:
            groups[r["has_discount"], name].append((r["customer_id"], r["revenue_net"], bool(later), total(later) or 0.0))
    expected = []
    for (discounted, name), rows in groups.items():
        n, revenue, back = len(rows), total(r[1] for r in rows), sum(r[2] for r in rows)
        expected.append((discounted, name, n, len({r[0] for r in rows}), None if revenue is None else revenue / n, back, back / n, sum(r[3] for r in rows) / n))
    got = jobs.discount_return_effect(spark, folder)
    assert_same_rows(spark_rows(got), (got.columns, expected))


def test_same_store_growth(spark, orders):
    folder, fct = orders
    by_month, opened = defaultdict(list), {}
    for r in fct:
        if r["restaurant_id"] is not None and r["order_date"]:
            by_month[r["restaurant_id"], r["order_date"].replace(day=1)].append(r["revenue_net"])
            opened[r["restaurant_id"]] = min(r["order_date"], opened.get(r["restaurant_id"], r["order_date"]))
    months = defaultdict(list)
    for (place, month), values in by_month.items():
        base = month.replace(year=month.year - 1)
        if (place, base) in by_month and opened[place] < base:
            months[month].append((len(values), total(values), len(by_month[place, base]), total(by_month[place, base])))

    def growth(now, before):
        return None if now is None or not before else (now - before) / before

    expected = []
    for month, rows in months.items():
        n, revenue, n_base, base = sum(r[0] for r in rows), total(r[1] for r in rows), sum(r[2] for r in rows), total(r[3] for r in rows)
        expected.append((month, len(rows), n, revenue, n_base, base, growth(revenue, base), growth(n, n_base), growth(revenue / n, base / n_base)))
    got = jobs.same_store_sales_growth(spark, folder)
    assert expected
    assert_same_rows(spark_rows(got), (got.columns, expected))
