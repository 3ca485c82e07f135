"""Reference SQL (DuckDB dialect) for reports without hand-worked tests."""

from tillroll.plans.load_sql import LOAD_CTES, load_ctes, with_load

CUSTOMERS_PER_COUNTRY_SQL = with_load("""
SELECT country, count(*)::BIGINT AS customers FROM customers GROUP BY country
""")

LATE_DROP_RESTATEMENT_SQL = (
    "WITH rows_a AS (SELECT * FROM export_lines WHERE drop_id IN (SELECT drop_id FROM export_drops "
    "WHERE received_at <= TIMESTAMP '2024-12-31 23:59:59')),\n"
    + load_ctes("rows_a", "_a").strip()
    + ",\n"
    + LOAD_CTES.strip()
    + """,
monthly_a AS (
    SELECT strftime(i.invoice_date, '%Y-%m') AS month, CAST(sum(l.line_revenue) AS DECIMAL(18,2)) AS monthly_revenue
    FROM invoice_lines_a l JOIN invoices_a i ON i.invoice_no = l.invoice_no
    JOIN products_a p ON p.stock_code = l.stock_code AND p.is_product = 1
    GROUP BY 1
),
monthly_b AS (
    SELECT strftime(i.invoice_date, '%Y-%m') AS month, CAST(sum(l.line_revenue) AS DECIMAL(18,2)) AS monthly_revenue
    FROM invoice_lines l JOIN invoices i ON i.invoice_no = l.invoice_no
    JOIN products p ON p.stock_code = l.stock_code AND p.is_product = 1
    GROUP BY 1
)
SELECT coalesce(a.month, b.month) AS month, a.monthly_revenue AS revenue_at_cutoff, b.monthly_revenue AS revenue_final,
       CAST(coalesce(b.monthly_revenue, 0) - coalesce(a.monthly_revenue, 0) AS DECIMAL(18,2)) AS revenue_change
FROM monthly_a a FULL OUTER JOIN monthly_b b ON a.month = b.month
WHERE a.monthly_revenue IS DISTINCT FROM b.monthly_revenue
"""
)
