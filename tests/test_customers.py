"""Revenue changes by customers, the forecast of purchases and recommendations."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.fixtures import write_export
from tillroll import jobs
from tillroll.plans import customers
from tillroll.plans.load import prepare
from tillroll.plans.reports import product_lines
from tillroll.sources.export import read_export


def line(invoice, customer, date, price="1.00", code="A1", quantity="1"):
    return (invoice, code, "THING", quantity, date, price, customer, "France")


def test_changes_by_hand(spark, tmp_path):
    rows = [
        line("1", "7", "01/10/2023 10:00", "10.00"), line("2", "8", "01/11/2023 10:00", "5.00"), line("3", "", "01/12/2023 10:00", "2.00"),
        # February has no data.  In March 7 stays, 8 leaves, 9 is new, and guests are away.
        line("4", "7", "03/10/2023 10:00", "4.00"), line("5", "9", "03/11/2023 10:00", "1.00"),
        # In April 8 is back, and 7 only returns something, which keeps them active.
        line("6", "8", "04/10/2023 10:00", "3.00"), line("C7", "7", "04/11/2023 10:00", "4.00", quantity="-1"),
        line("8", "", "04/12/2023 10:00", "6.00"), line("9", "9", "04/12/2023 10:00", "9.00", "POST"),
    ]
    got = {r["month"]: [int(v) for v in r[1:]] for r in jobs.revenue_change_drivers(spark, write_export(str(tmp_path / "e"), rows)).collect()}
    assert got == {
        "2023-01": [17, 15, 0, 0, 0, 2, 2, 0, 0, 0],
        "2023-03": [-12, 1, 0, -5, -6, -2, 1, 0, 1, 1],
        "2023-04": [0, 0, 3, -1, -8, 6, 0, 1, 1, 1],
    }


def test_parts_add_up_to_the_growth_of_revenue(spark, sf_small):
    t = prepare(read_export(spark, sf_small)).tables
    rows = sorted(customers.revenue_change_drivers(t).collect())
    revenue = {r["month"]: r["monthly_revenue"] for r in jobs.monthly_revenue(spark, sf_small).collect()}
    before = Decimal(0)
    for r in rows:
        assert r["revenue_change"] == revenue[r["month"]] - before == sum(r[2:7])
        before = revenue[r["month"]]
    assert sum(r["new_customers"] for r in rows) == product_lines(t).where("customer_id != -1").select("customer_id").distinct().count()


def test_purchase_forecast_beats_one_share_for_all(spark, data_root):
    t = prepare(read_export(spark, f"{data_root}/sf0.01")).tables
    rows = customers.customer_purchase_forecast(t).collect()
    tested = [r for r in rows if r["bought"] is not None]
    bought = defaultdict(set)
    for r in t.invoices.where("is_cancelled = 0 and customer_id != -1").collect():
        bought[r["customer_id"]].add(r["invoice_date"].year * 12 + r["invoice_date"].month)
    start = max(map(max, bought.values())) - 2
    assert {r["customer_id"]: r["bought"] for r in tested} == {c: max(m) >= start for c, m in bought.items() if min(m) < start}
    past = [any(start - 12 <= m < start - 9 for m in months) for months in bought.values() if min(months) < start - 12]
    share = sum(past) / len(past)
    error = sum((r["test_probability"] - r["bought"]) ** 2 for r in tested)
    assert error <= sum((share - r["bought"]) ** 2 for r in tested)
    assert len(rows) == len(bought) and all(0 <= r["next_probability"] <= 1 for r in rows)


def test_forecast_of_a_short_history(spark, tmp_path):
    folder = write_export(str(tmp_path / "e"), [line("1", "7", "01/10/2023 10:00"), line("C2", "8", "01/10/2023 10:00")])
    assert [tuple(r) for r in jobs.customer_purchase_forecast(spark, folder).collect()] == [(7, None, None, 0.5)]


def test_recommendations_equal_going_through_the_ranking(spark, sf_small):
    t = prepare(read_export(spark, sf_small)).tables
    sold = {
        (r["customer_id"], r["stock_code"], r["invoice_date"].strftime("%Y-%m"))
        for r in product_lines(t).where("is_cancelled = 0 and customer_id != -1").collect()
    }
    target = max(month for _, _, month in sold)
    want = set()
    for name, known in (("test", {s[:2] for s in sold if s[2] < target}), ("next", {s[:2] for s in sold})):
        buyers = Counter(code for _, code in known)
        ranking = sorted(buyers, key=lambda code: (-buyers[code], code))
        for customer in {c for c, _ in known}:
            offers = [code for code in ranking if (customer, code) not in known][:5]
            want |= {(name, customer, n, code, (customer, code, target) in sold if name == "test" else None) for n, code in enumerate(offers, 1)}
    got = [tuple(r) for r in customers.product_recommendations(t).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("taken, gaps", [([1, 2, 3], [4, 5]), ([2, 4], [1, 3, 5]), ([5], [1, 2, 3]), ([1, 2, 3, 4, 5], [])])
def test_first_gaps(spark, taken, gaps):
    rows = customers.first_gaps(spark.createDataFrame([(1, p) for p in taken], "customer_id bigint, place bigint"), 5, 3)
    assert sorted(tuple(r)[1:] for r in rows.collect()) == list(enumerate(gaps, 1))


def test_tables_without_lines(spark, tmp_path):
    folder = write_export(str(tmp_path / "e"), [])
    for job in (jobs.revenue_change_drivers, jobs.customer_purchase_forecast, jobs.product_recommendations):
        assert job(spark, folder).collect() == []
