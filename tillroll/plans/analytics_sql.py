"""Reference SQL (DuckDB dialect) for the further reports."""

from tillroll.plans.load_sql import ratio_sql, with_load

_LIFE = """
life AS (
    SELECT c.customer_id, c.country,
           min(i.invoice_date) AS first_order_date, max(i.invoice_date) AS last_order_date,
           count(i.invoice_no)::BIGINT AS invoices,
           count(i.invoice_no) FILTER (WHERE i.is_cancelled = 1)::BIGINT AS cancelled_invoices,
           (SELECT CAST(sum(l.line_revenue) AS DECIMAL(18,2))
              FROM invoice_lines l JOIN invoices x ON x.invoice_no = l.invoice_no
             WHERE x.customer_id = c.customer_id) AS lifetime_revenue
    FROM customers c LEFT JOIN invoices i ON i.customer_id = c.customer_id
    WHERE c.customer_id <> -1
    GROUP BY c.customer_id, c.country
)
"""

CUSTOMER_LIFETIME_SQL = with_load(f",{_LIFE.strip()}\nSELECT * FROM life")

CUSTOMER_ORDER_STATS_SQL = with_load("""
SELECT i.customer_id, c.country, max(i.invoice_date) AS last_order_date,
       count(DISTINCT i.invoice_no)::BIGINT AS frequency, CAST(sum(l.line_revenue) AS DECIMAL(18,2)) AS monetary
FROM invoice_lines l
JOIN invoices i ON i.invoice_no = l.invoice_no
JOIN products p ON p.stock_code = l.stock_code
JOIN customers c ON c.customer_id = i.customer_id
WHERE i.is_cancelled = 0 AND i.customer_id <> -1 AND p.is_product = 1
GROUP BY i.customer_id, c.country
""")

_TOTALS = """
totals AS (
    SELECT i.invoice_no, i.customer_id, i.invoice_date, i.is_cancelled, count(*)::BIGINT AS lines,
           sum(l.line_revenue) AS total,
           coalesce(sum(l.line_revenue) FILTER (WHERE p.is_product = 1), 0) AS ptotal
    FROM invoices i JOIN invoice_lines l ON l.invoice_no = i.invoice_no
    JOIN products p ON p.stock_code = l.stock_code
    GROUP BY i.invoice_no, i.customer_id, i.invoice_date, i.is_cancelled
)
"""

INVOICE_TOTALS_SQL = with_load(f""",{_TOTALS.strip()}
SELECT invoice_no, customer_id, invoice_date, is_cancelled, lines,
       CAST(total AS DECIMAL(18,2)) AS order_total, CAST(ptotal AS DECIMAL(18,2)) AS product_total
FROM totals
""")

MONTHLY_ACTIVE_CUSTOMERS_SQL = with_load("""
SELECT strftime(invoice_date, '%Y-%m') AS month, count(DISTINCT customer_id)::BIGINT AS active_customers,
       count(*)::BIGINT AS invoices
FROM invoices WHERE is_cancelled = 0 AND customer_id <> -1
GROUP BY 1
""")

CUSTOMER_COHORTS_SQL = with_load("""
SELECT customer_id, min(invoice_date) AS first_purchase_at, strftime(min(invoice_date), '%Y-%m') AS cohort_month,
       count(*)::BIGINT AS purchases
FROM invoices WHERE is_cancelled = 0 AND customer_id <> -1
GROUP BY customer_id
""")

INVOICES_IN_PERIOD_SQL = with_load("""
SELECT invoice_no, customer_id, invoice_date, is_cancelled FROM invoices
WHERE invoice_date >= TIMESTAMP '2023-10-01 00:00:00' AND invoice_date < TIMESTAMP '2024-01-01 00:00:00'
""")

MONTHLY_REVENUE_BY_COUNTRY_SQL = with_load("""
SELECT strftime(i.invoice_date, '%Y-%m') AS month, c.country, CAST(sum(l.line_revenue) AS DECIMAL(18,2)) AS revenue
FROM invoice_lines l
JOIN invoices i ON i.invoice_no = l.invoice_no
JOIN products p ON p.stock_code = l.stock_code AND p.is_product = 1
JOIN customers c ON c.customer_id = i.customer_id
GROUP BY 1, 2
""")

_SALES = """
sales AS (
    SELECT p.stock_code, p.description, p.is_product,
           coalesce((SELECT sum(l.quantity) FROM invoice_lines l JOIN invoices i USING (invoice_no)
                      WHERE l.stock_code = p.stock_code AND i.is_cancelled = 0), 0)::BIGINT AS units_sold,
           (-coalesce((SELECT sum(l.quantity) FROM invoice_lines l JOIN invoices i USING (invoice_no)
                        WHERE l.stock_code = p.stock_code AND i.is_cancelled = 1), 0))::BIGINT AS units_returned,
           CAST(coalesce((SELECT sum(l.line_revenue) FROM invoice_lines l WHERE l.stock_code = p.stock_code), 0)
                AS DECIMAL(18,2)) AS net_revenue,
           (SELECT count(DISTINCT l.invoice_no) FROM invoice_lines l JOIN invoices i USING (invoice_no)
             WHERE l.stock_code = p.stock_code AND i.is_cancelled = 0)::BIGINT AS invoices,
           (SELECT count(DISTINCT i.customer_id) FROM invoice_lines l JOIN invoices i USING (invoice_no)
             WHERE l.stock_code = p.stock_code AND i.is_cancelled = 0 AND i.customer_id <> -1)::BIGINT AS buyers
    FROM products p
)
"""

PRODUCT_SALES_SUMMARY_SQL = with_load(f",{_SALES.strip()}\nSELECT * FROM sales")

PRODUCT_RETURN_RATES_SQL = with_load(f""",{_SALES.strip()}
SELECT stock_code, description, units_sold, units_returned,
       {ratio_sql("100 * units_returned", "units_sold", 1, "DECIMAL(12,1)")} AS return_rate_pct
FROM sales WHERE is_product = 1 AND units_sold > 0
""")

FEE_REVENUE_BY_MONTH_SQL = with_load("""
SELECT strftime(i.invoice_date, '%Y-%m') AS month, l.stock_code, count(*)::BIGINT AS lines,
       CAST(sum(l.line_revenue) AS DECIMAL(18,2)) AS revenue
FROM invoice_lines l
JOIN invoices i ON i.invoice_no = l.invoice_no
JOIN products p ON p.stock_code = l.stock_code AND p.is_product = 0
GROUP BY 1, 2
""")

MONTHLY_QUALITY_TREND_SQL = with_load(f""",
inv AS (
    SELECT strftime(invoice_date, '%Y-%m') AS month, count(*) AS invoices,
           count(*) FILTER (WHERE customer_id = -1) AS g, count(*) FILTER (WHERE is_cancelled = 1) AS c
    FROM invoices GROUP BY 1
),
lin AS (
    SELECT strftime(i.invoice_date, '%Y-%m') AS month, count(*) AS lines,
           count(*) FILTER (WHERE l.unit_price <= 0) AS bad, count(*) FILTER (WHERE p.is_product = 0) AS fee
    FROM invoice_lines l JOIN invoices i USING (invoice_no) JOIN products p USING (stock_code)
    GROUP BY 1
)
SELECT inv.month, inv.invoices::BIGINT AS invoices,
       {ratio_sql("100 * inv.g", "inv.invoices", 2, "DECIMAL(6,2)")} AS guest_invoice_pct,
       {ratio_sql("100 * inv.c", "inv.invoices", 2, "DECIMAL(6,2)")} AS cancelled_invoice_pct,
       coalesce(lin.lines, 0)::BIGINT AS lines, coalesce(lin.bad, 0)::BIGINT AS nonpositive_price_lines,
       {ratio_sql("100 * coalesce(lin.fee, 0)", "coalesce(lin.lines, 0)", 2, "DECIMAL(6,2)")} AS charge_line_pct
FROM inv LEFT JOIN lin USING (month)
""")

MONTHLY_ORDER_STATS_SQL = with_load(f""",{_TOTALS.strip()}
SELECT strftime(invoice_date, '%Y-%m') AS month, count(*)::BIGINT AS orders,
       {ratio_sql("sum(lines)", "count(*)", 2, "DECIMAL(10,2)")} AS avg_lines,
       {ratio_sql("sum(total) * 100", "count(*) * 100", 2, "DECIMAL(18,2)")} AS avg_order_value
FROM totals WHERE is_cancelled = 0
GROUP BY 1
""")

SALES_LINES_WIDE_SQL = with_load("""
SELECT l.invoice_line_id::BIGINT AS invoice_line_id, l.invoice_no, i.invoice_date,
       strftime(i.invoice_date, '%Y-%m') AS month, i.is_cancelled, i.customer_id, c.country,
       l.stock_code, p.description, p.is_product, l.quantity, l.unit_price, l.line_revenue
FROM invoice_lines l
JOIN invoices i ON i.invoice_no = l.invoice_no
JOIN customers c ON c.customer_id = i.customer_id
JOIN products p ON p.stock_code = l.stock_code
""")

