"""Returns matched to sales, products bought together and the demand forecast."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from tests.fixtures import write_export
from tillroll import jobs
from tillroll.plans.merchandising import products_bought_together
from tillroll.sources.export import read_export
from tillroll.plans.load import prepare


def line(invoice, code, quantity, date, customer="7", price="1.00"):
    return (invoice, code, "THING", str(quantity), date, price, customer, "France")


def test_returns_take_the_latest_earlier_sale(spark, tmp_path):
    rows = [
        line("1", "A1", 5, "01/10/2023 10:00"),
        line("2", "A1", 3, "02/10/2023 10:00"),
        line("3", "A1", 2, "02/10/2023 10:00"),  # same time, later in the file
        line("4", "A1", 9, "02/10/2023 10:00", "8"),  # another customer
        line("5", "B1", 4, "02/10/2023 10:00"),
        line("C6", "A1", -1, "02/10/2023 10:00"),  # at the time of the sale
        line("C7", "A1", -1, "02/12/2023 09:59"),  # a minute short of two days
        line("C8", "A1", -1, "01/01/2023 00:00"),  # before any sale
        line("C9", "A1", 1, "12/31/2023 10:00"),  # months later, with the sign missing
        line("C10", "A1", -2, "02/09/2023 10:00"),  # only the sale of the month before is earlier
        line("C11", "A1", -1, "02/12/2023 10:00", ""),  # a guest
        line("C12", "POST", -1, "02/12/2023 10:00"),  # a charge
        line("C13", "Z9", -1, "02/12/2023 10:00"),  # never bought
    ]
    got = {r["invoice_no"]: r for r in jobs.match_returns_to_sales(spark, write_export(str(tmp_path / "e"), rows)).collect()}
    found = {k: (r["sale_invoice_no"], r["sale_quantity"], r["days_since_sale"]) for k, r in got.items()}
    assert found == {
        "C6": ("3", 2, 0), "C7": ("3", 2, 1), "C8": (None, None, None), "C9": ("3", 2, 324), "C10": ("1", 5, 30),
        "C13": (None, None, None),
    }
    assert got["C6"]["invoice_line_id"] == 6 and str(got["C10"]["line_revenue"]) == "-2.00"


@pytest.mark.parametrize("share", [1, 3, 200])
def test_pairs_equal_counting_every_basket(spark, sf_small, share):
    t = prepare(read_export(spark, sf_small)).tables
    got = {tuple(r)[:5]: r["lift"] for r in products_bought_together(t, 3, share).collect()}
    kinds = {r["stock_code"] for r in t.products.where("is_product = 1").collect()}
    sold = t.lines.join(t.invoices.where("is_cancelled = 0"), "invoice_no").select("invoice_no", "stock_code").collect()
    baskets: dict[str, set] = {}
    for r in sold:
        if r["stock_code"] in kinds:
            baskets.setdefault(r["invoice_no"], set()).add(r["stock_code"])
    single = Counter(c for b in baskets.values() for c in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    want = {
        (a, b, n, single[a], single[b]): pytest.approx(n * len(baskets) / (single[a] * single[b]))
        for (a, b), n in pairs.items() if n >= 3
    }
    assert len(want) > 20 and got == want


def test_forecast_follows_the_season_and_keeps_the_latest_month_out(spark, tmp_path):
    # Made up for the test: A1 sells three times as much as B1, and everything doubles in December.
    sold = [(y, m, 2 if m == 12 else 1) for y in (2022, 2023) for m in range(1, 13)]
    rows = []
    for i, (year, month, factor) in enumerate(sold):
        rows += [line(f"{i}1", "A1", 30 * factor, f"{month}/05/{year} 10:00"), line(f"{i}2", "B1", 10 * factor, f"{month}/06/{year} 10:00")]
    rows += [line("900", "NEW", 50, "12/07/2023 10:00"), line("C901", "A1", -30, "12/08/2023 10:00"), line("902", "POST", 9, "1/1/2024 10:00")]
    out = {r["stock_code"]: r for r in jobs.product_demand_forecast(spark, write_export(str(tmp_path / "e"), rows)).collect()}
    assert set(out) == {"A1", "B1"}, "a product first sold in the latest month has no forecast"
    assert {tuple(r)[1:4] for r in out.values()} == {("2023-12", 60, 30), ("2023-12", 20, 10)}
    assert out["A1"]["forecast_units"] == pytest.approx(60) and out["B1"]["forecast_units"] == pytest.approx(20)


def test_forecast_beats_repeating_the_month_before(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        rows = jobs.product_demand_forecast(spark, f"{data_root}/{folder}").collect()
        error = sum(abs(r["forecast_units"] - r["actual_units"]) for r in rows)
        assert error < sum(abs(r["previous_units"] - r["actual_units"]) for r in rows)
        assert all(r["next_units"] >= 0 and r["forecast_units"] >= 0 for r in rows)


def test_tables_without_lines(spark, tmp_path):
    folder = write_export(str(tmp_path / "e"), [])
    for job in (jobs.match_returns_to_sales, jobs.products_bought_together, jobs.product_demand_forecast):
        assert job(spark, folder).collect() == []
