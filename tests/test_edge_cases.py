"""Hand-checked results on a nine-row export that pins each cleaning rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.fixtures import ALIASES, EDGE_ROWS, write_export
from tillroll import jobs
from tillroll.plans import diagnostics, reports
from tillroll.plans.load import Tables, prepare
from tillroll.sources.export import read_export


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory):
    return write_export(str(tmp_path_factory.mktemp("edge")), EDGE_ROWS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_counts(spark, edge_dir):
    audit = dict(rows(jobs.load_audit(spark, edge_dir)))
    assert audit["raw_rows"] == 9
    assert audit["duplicate_rows_dropped"] == 1
    assert audit["quarantined_rows"] == 0
    assert audit["invoice_lines"] == 8
    assert audit["invoices"] == 6
    assert audit["raw_rows"] == audit["duplicate_rows_dropped"] + audit["quarantined_rows"] + audit["invoice_lines"]


def test_customers_first_seen_country(spark, edge_dir):
    # Guests share one row with the first guest row's country; aliases map
    # any case of "uk"; unmapped spellings keep their case.
    assert rows(jobs.customers_dim(spark, edge_dir)) == [(-1, "France"), (7, "United Kingdom"), (8, "france")]


def test_products_votes_and_exact_half_rounding(spark, edge_dir):
    got = {r[0]: r[1:] for r in rows(jobs.products_dim(spark, edge_dir))}
    assert got["A1"] == ("RED MUG", 1, D("2.50"))
    assert got["POST"] == ("POSTAGE", 0, D("18.00"))
    # Tie of one vote each goes to the first seen; mean 4.005 rounds up.
    assert got["B2"] == ("TEA TIN", 1, D("4.01"))
    assert got["C3"] == ("SAMPLE", 1, None)


def test_data_quality(spark, edge_dir):
    got = dict(rows(jobs.data_quality(spark, edge_dir)))
    assert got["Guest checkout invoices (%)"] == D("33.33")
    assert got["Cancelled invoices (%)"] == D("16.67")
    assert got["Line items with unit_price <= 0"] == D("1.00")
    assert got["Non-product lines (postage/fees) as % of all lines"] == D("25.00")


def test_monthly_revenue_and_growth(spark, edge_dir):
    assert rows(jobs.monthly_revenue(spark, edge_dir)) == [
        ("2023-01", D("10.00"), D("10.00")),
        ("2023-03", D("16.03"), D("26.03")),
        ("2023-11", D("-2.50"), D("23.53")),
    ]
    growth = [r[3] for r in rows(jobs.mom_growth(spark, edge_dir))]
    assert growth == [None, D("60.3"), D("-115.6")]


def test_top_products_credit_guests_to_guest_country(spark, edge_dir):
    assert rows(jobs.top_products_by_country(spark, edge_dir)) == [
        ("France", 1, "B2", "TEA TIN", D("16.03")),
        ("United Kingdom", 1, "A1", "RED MUG", D("10.00")),
        ("United Kingdom", 2, "C3", "SAMPLE", D("0.00")),
    ]


def test_rfm_counts_whole_24_hour_periods(spark, edge_dir):
    # From 2023-03-21 19:00 to 2023-11-02 08:00 is 225 whole days (not 226).
    assert rows(jobs.rfm_segmentation(spark, edge_dir)) == [
        (7, "United Kingdom", 225, 2, D("10.00"), 1, 1, 1, "Lost / Inactive")
    ]


def test_customer_segments_are_stored(spark, edge_dir):
    stored = jobs.customer_segment_table(spark, edge_dir)
    assert "customer-segments" in stored.inputFiles()[0]
    assert [tuple(r) for r in stored.orderBy("customer_id").collect()] == [
        (7, "United Kingdom", dt.datetime(2023, 1, 5, 9), dt.datetime(2023, 11, 2, 8), 3, D("25.50"), "2023-01", "Lost / Inactive"),
        (8, "france", dt.datetime(2023, 10, 1), dt.datetime(2023, 10, 1), 1, D("18.00"), "2023-10", None),
    ]


def test_cohorts(spark, edge_dir):
    assert rows(jobs.cohort_retention(spark, edge_dir)) == [
        ("2023-01", 1, 0, 1, 0, D("0.0")),
        ("2023-10", 1, 0, 0, 0, D("0.0")),
    ]


def test_lapsed_includes_cancellations_in_last_date(spark, edge_dir):
    assert rows(jobs.lapsed_customers(spark, edge_dir)) == [
        (7, "United Kingdom", dt.datetime(2023, 11, 2, 8, 0), D("25.50"))
    ]


def test_large_orders_comparison_is_strict(spark, edge_dir):
    # 28.00 is exactly twice the customer's mean order of 14.00.
    assert rows(jobs.large_orders(spark, edge_dir)) == []


def test_large_orders_lists_orders_above_twice_the_mean(spark, tmp_path):
    # Made-up orders of one buyer worth 1, 1, 1 and 30 (mean 8.25), and another's of 5 and 7.
    lines = [(f"{i}", "A1", "MUG", str(n), "01/01/2023 10:00", "1.00", c, "UK")
             for i, (n, c) in enumerate([(1, "1"), (1, "1"), (1, "1"), (30, "1"), (5, "2"), (7, "2")])]
    folder = write_export(str(tmp_path / "large"), lines)
    assert rows(jobs.large_orders(spark, folder)) == [("3", 1, dt.datetime(2023, 1, 1, 10, 0), D("30.00"))]


def test_values_beyond_their_types_are_quarantined_and_the_load_goes_on(spark, tmp_path):
    # Made-up rows: revenue, quantity and price too large, and extra decimals that are rounded.
    lines = [("1", "A1", "X", "100000000000000000", "01/01/2023 10:00", "1.00", "1", "UK"),
             ("2", "A1", "X", "9" * 30, "01/01/2023 10:00", "1.00", "1", "UK"),
             ("3", "A1", "X", "1", "01/01/2023 10:00", "123456789012345678", "1", "UK"),
             ("4", "A1", "X", "1", "01/01/2023 10:00", "1.23456", "1", "UK")]
    folder = write_export(str(tmp_path / "large"), lines)
    audit = dict(rows(jobs.load_tables(spark, folder)))
    assert (audit["raw_rows"], audit["quarantined_rows"], audit["invoice_lines"]) == (4, 3, 1)
    assert [r[2] for r in rows(jobs.quarantine_bad_rows(spark, folder))] == ["quantity", "quantity", "unit_price"]


def test_load_without_any_clean_row(spark, tmp_path):
    folder = write_export(str(tmp_path / "none"), [("1", "A1", "X", "N/A", "01/01/2023 10:00", "1.00", "1", "UK")])
    audit = dict(rows(jobs.load_tables(spark, folder)))
    assert (audit["raw_rows"], audit["quarantined_rows"], audit["invoice_lines"], audit["invoices"]) == (1, 1, 0, 0)


def test_long_rule_tables_are_joined(spark, tmp_path):
    aliases = [*ALIASES, *[(f"land {i}", f"Land {i}") for i in range(12_000)]]
    folder = write_export(str(tmp_path / "rules"), [("1", "A1", "X", "1", "01/01/2023 10:00", "1.00", "1", " LAND 11999")], aliases=aliases)
    assert rows(jobs.customers_dim(spark, folder)) == [(1, "Land 11999")]


def test_previews_keep_report_order(spark, edge_dir):
    got = [(r["report"][:2], r["position"], r["cells"]) for r in jobs.report_previews(spark, edge_dir).collect()]
    assert [c for r, _, c in got if r == "01"] == [
        ["2023-01", "10.00", "10.00"], ["2023-03", "16.03", "26.03"], ["2023-11", "-2.50", "23.53"]]
    assert [c[0] for r, _, c in got if r == "00"][0] == "Guest checkout invoices (%)"
    assert [c for r, _, c in got if r == "06"] == [["7", "United Kingdom", "2023-11-02 08:00", "25.50"]]


def test_customer_country_history_and_charge_share(spark, edge_dir):
    moved = [r for r in rows(jobs.customer_country_history(spark, edge_dir)) if r[0] == 7]
    assert [(r[1], r[3], r[6]) for r in moved] == [("Germany", 7, 7), ("United Kingdom", 1, 8)]
    assert rows(jobs.charge_share_by_country(spark, edge_dir)) == [
        ("2023-01", "United Kingdom", 1, D("18.00"), D("10.00"), D("180.00")),
        ("2023-03", "France", 0, D("0.00"), D("16.03"), D("0.00")),
        ("2023-03", "United Kingdom", 0, D("0.00"), D("0.00"), None),
        ("2023-10", "france", 1, D("18.00"), D("0.00"), None),
        ("2023-11", "United Kingdom", 0, D("0.00"), D("-2.50"), D("0.00")),
    ]


def test_drop_lag_and_loss(spark, tmp_path):
    lines = [(1, 1, *EDGE_ROWS[0]), (1, 2, *EDGE_ROWS[2]), (3, 1, *EDGE_ROWS[4])]
    drops = [(1, "a", "2023-01-20 00:00:00", "2023-01-20 01:20:00", 4), (1, "a", "2023-01-20 00:00:00", "2023-01-21 00:00:00", 4),
             (2, "b", None, "2023-02-01 00:00:00", None)]
    folder = write_export(str(tmp_path / "lag"), lines, drop_rows=drops)
    at = dt.datetime
    assert sorted(map(tuple, jobs.drop_arrival_lag(spark, folder).collect())) == [
        (1, at(2023, 1, 20), at(2023, 1, 20, 1, 20), D("1.33"), 1, 1),
        (2, None, at(2023, 2, 1), None, 0, None), (3, None, None, None, 1, None)]
    export = read_export(spark, folder)
    sent = spark.createDataFrame([(1, 3), (1, None), (4, 2)], "drop_id bigint, sent_rows bigint")
    assert sorted(map(tuple, diagnostics.drop_loss_sources(export.lines, export.drops, sent).collect())) == [
        (1, 4, 3, 2, 1, 1), (2, None, None, 0, None, None), (3, None, None, 1, None, None), (4, None, 2, 0, None, 2)]


def test_cancellation_rate_all_countries(spark, edge_dir):
    t = prepare(read_export(spark, edge_dir)).tables
    assert rows(reports.cancellation_rate(t, min_invoices=1)) == [
        ("France", 2, 0, D("0.0"), D("16.7")),
        ("United Kingdom", 3, 1, D("33.3"), D("16.7")),
        ("france", 1, 0, D("0.0"), D("16.7")),
    ]


def test_recent_is_high_flips_recency(spark, tmp_path):
    # Ten made-up buyers with distinct last purchase days.
    base = []
    for i in range(10):
        base.append((f"{2000 + i}", "A1", "MUG", "1", f"01/{i + 1:02d}/2023 10:00", "1.00", str(100 + i), "UK"))
    folder = write_export(str(tmp_path / "ten"), base)
    t = prepare(read_export(spark, folder)).tables
    low = {r["customer_id"]: r["recency_score"] for r in reports.rfm_segments_all(t).collect()}
    high = {r["customer_id"]: r["recency_score"] for r in reports.rfm_segments_all(t, recent_is_high=True).collect()}
    assert low[109] == 1 and high[109] == 5
    assert low[100] == 5 and high[100] == 1


def test_unparseable_rows_are_quarantined(spark, tmp_path):
    # Made-up malformed rows, one per failing field, plus a good row.
    bad = [
        ("1", "A1", "X", "N/A", "01/01/2023 10:00", "1.00", "1", "UK"),
        ("2", "A1", "X", "12.0", "01/01/2023 10:00", "1.00", "1", "UK"),
        ("3", "A1", "X", "1", "01/01/2023 10:00", "1,25", "1", "UK"),
        ("4", "A1", "X", "1", "02/30/2023 10:00", "1.00", "1", "UK"),
        ("5", "A1", "X", "1", "13/01/2023 10:00", "1.00", "1", "UK"),
        ("6", "A1", "X", "1", "01/01/2023 10:00", "1.00", "101421.0", "UK"),
        ("7", "A1", "X", "\t+3 ", "1/1/2023 9:05", " .5", "  12 ", "UK"),
    ]
    folder = write_export(str(tmp_path / "bad"), bad)
    q = rows(jobs.quarantine_bad_rows(spark, folder))
    assert [(r[1], r[2], r[3]) for r in q] == [
        (1, "quantity", "N/A"),
        (2, "quantity", "12.0"),
        (3, "unit_price", "1,25"),
        (4, "invoice_date", "02/30/2023 10:00"),
        (5, "invoice_date", "13/01/2023 10:00"),
        (6, "customer_id", "101421.0"),
    ]
    clean = jobs.clean_export(spark, folder).collect()
    assert len(clean) == 1
    r = clean[0]
    assert (r.quantity, r.unit_price, r.customer_id) == (3, D("0.5000"), 12)
    assert r.invoice_date == dt.datetime(2023, 1, 1, 9, 5)
    assert r.line_revenue == D("1.50")


def test_unicode_white_space_and_full_upper_case(spark, tmp_path):
    text = [(" 1\t", " p1　", "straße\t\tvase ", "1", "01/01/2023 10:00", "1.00", "1 ", " Eire\t")]
    folder = write_export(str(tmp_path / "ws"), text)
    r = jobs.clean_export(spark, folder).collect()[0]
    assert (r.invoice_no, r.stock_code, r.description, r.country, r.customer_id) == (
        "1", "P1", "STRASSE VASE", "Ireland", 1
    )


def test_near_copies_survive_dedupe(spark, tmp_path):
    rows_ = [
        (1, 1, "1", "A1", "MUG", "1", "01/01/2023 10:00", "1.00", "1", "UK"),
        (1, 1, "1", "A1", "MUG", "1", "01/01/2023 10:00", "1.00", "1", "UK"),
        (2, 5, "1", "A1", "MUG", "1", "01/01/2023 10:00", "1.00", "1", "UK"),
        (2, 6, "1", "A1", "MUG ", "1", "01/01/2023 10:00", "1.00", "1", "UK"),
        (2, 7, "1", "A1", None, "1", "01/01/2023 10:00", "1.00", "1", "UK"),
        (2, 8, "1", "A1", "", "1", "01/01/2023 10:00", "1.00", "1", "UK"),
    ]
    folder = write_export(str(tmp_path / "dups"), rows_)
    got = rows(jobs.dedupe_export(spark, folder).select("drop_id", "row_no", "description", "copies"))
    assert got == [(1, 1, "MUG", 3), (2, 6, "MUG ", 1), (2, 7, "", 2)]
    groups = rows(jobs.duplicate_raw_lines(spark, folder))
    assert groups == [(1, 1, 3, 2), (2, 7, 2, 2)]
