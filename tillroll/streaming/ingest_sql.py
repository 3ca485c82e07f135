"""Reference SQL (DuckDB dialect) for the incremental load."""

from tillroll.plans.load_sql import load_ctes

INCREMENTAL_LOAD_SQL = (
    "WITH rows_a AS (SELECT * FROM export_lines WHERE drop_id IN (SELECT drop_id FROM export_drops)),\n"
    + load_ctes("rows_a", "_a").strip()
    + "\nSELECT invoice_no, customer_id, invoice_date, is_cancelled FROM invoices_a"
)
