"""Reference SQL (DuckDB dialect) for the diagnostics and table checks."""

from tillroll.plans.load_sql import with_load

DESCRIPTION_VOTES_SQL = with_load("""
SELECT v.stock_code, v.description, v.votes::BIGINT AS votes, v.first_drop_id, v.first_row_no,
       (v.description = c.description) AS chosen
FROM votes v JOIN chosen c USING (stock_code)
""")

HEADER_CONFLICTS_SQL = with_load("""
SELECT invoice_no, count(*)::BIGINT AS row_count, count(DISTINCT customer_id)::BIGINT AS customers,
       count(DISTINCT invoice_date)::BIGINT AS dates,
       first(customer_id ORDER BY drop_id, row_no) AS chosen_customer_id,
       first(invoice_date ORDER BY drop_id, row_no) AS chosen_invoice_date
FROM clean GROUP BY invoice_no
HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT invoice_date) > 1
""")

CUSTOMER_COUNTRY_CONFLICTS_SQL = with_load("""
SELECT customer_id, count(DISTINCT country)::BIGINT AS countries,
       first(country ORDER BY drop_id, row_no) AS first_country,
       last(country ORDER BY drop_id, row_no) AS last_country
FROM clean GROUP BY customer_id
HAVING count(DISTINCT country) > 1
""")

DROP_RECONCILIATION_SQL = """
WITH d AS (
    SELECT drop_id, count(*) AS deliveries, min(received_at) AS first_received_at, max(declared_rows) AS declared_rows
    FROM export_drops GROUP BY drop_id
),
l AS (
    SELECT drop_id, count(DISTINCT row_no) AS received_rows, count(*) AS delivered_rows
    FROM export_lines GROUP BY drop_id
)
SELECT coalesce(d.drop_id, l.drop_id) AS drop_id, coalesce(d.deliveries, 0)::BIGINT AS deliveries,
       d.first_received_at, d.declared_rows::BIGINT AS declared_rows,
       coalesce(l.received_rows, 0)::BIGINT AS received_rows, coalesce(l.delivered_rows, 0)::BIGINT AS delivered_rows,
       CASE WHEN coalesce(d.deliveries, 0) = 0 THEN 'unlisted'
            WHEN d.declared_rows IS NULL THEN 'undeclared'
            WHEN coalesce(l.received_rows, 0) < d.declared_rows THEN 'short'
            WHEN coalesce(l.received_rows, 0) > d.declared_rows THEN 'over'
            ELSE 'ok' END AS status
FROM d FULL OUTER JOIN l ON d.drop_id = l.drop_id
"""

DUPLICATE_RAW_LINES_SQL = with_load("""
SELECT first(drop_id ORDER BY drop_id, row_no) AS drop_id, first(row_no ORDER BY drop_id, row_no) AS row_no,
       count(*)::BIGINT AS copies, count(DISTINCT (drop_id, row_no))::BIGINT AS positions
FROM raw
GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
HAVING count(*) > 1
""")

NONPOSITIVE_PRICE_LINES_SQL = with_load("""
SELECT drop_id, row_no, invoice_no, stock_code, quantity, unit_price, line_revenue, is_product
FROM clean WHERE unit_price <= 0
""")

LATE_ARRIVALS_SQL = with_load(""",
drop_max AS (SELECT drop_id, max(invoice_date) AS mx FROM clean GROUP BY drop_id),
late AS (
    SELECT c.* FROM clean c
    WHERE EXISTS (SELECT 1 FROM drop_max d WHERE d.drop_id < c.drop_id AND d.mx > c.invoice_date)
)
SELECT strftime(invoice_date, '%Y-%m') AS month, count(*)::BIGINT AS late_lines,
       count(DISTINCT invoice_no)::BIGINT AS late_invoices, CAST(sum(line_revenue) AS DECIMAL(18,2)) AS late_revenue
FROM late GROUP BY 1
""")

QUARANTINE_SUMMARY_SQL = with_load(""",
files AS (SELECT drop_id, arg_min(file_name, received_at) AS file_name FROM export_drops GROUP BY drop_id)
SELECT b.drop_id, b.field, count(*)::BIGINT AS bad_rows, f.file_name
FROM bad b LEFT JOIN files f USING (drop_id)
GROUP BY b.drop_id, b.field, f.file_name
""")

_TABLES = """
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*)::BIGINT AS n
FROM customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'products', stock_code, count(*)::BIGINT FROM products GROUP BY stock_code
HAVING count(*) > 1 OR stock_code IS NULL
UNION ALL
SELECT 'invoices', invoice_no, count(*)::BIGINT FROM invoices GROUP BY invoice_no
HAVING count(*) > 1 OR invoice_no IS NULL
UNION ALL
SELECT 'invoice_lines', CAST(invoice_line_id AS VARCHAR), count(*)::BIGINT FROM invoice_lines
GROUP BY invoice_line_id HAVING count(*) > 1 OR invoice_line_id IS NULL
"""

CHECK_TABLE_KEYS_SQL = with_load(_TABLES)


def _nulls(table: str, cols: list[str], nullable: set[str] = frozenset()) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"(count(*) - count({c}))::BIGINT AS null_count, {'false' if c in nullable else 'true'} AS required "
        f"FROM {table}"
        for c in cols
    )


CHECK_TABLE_NULLS_SQL = with_load("\nUNION ALL\n".join([
    _nulls("customers", ["customer_id", "country"]),
    _nulls("products", ["stock_code", "description", "is_product", "unit_price_avg"], {"unit_price_avg"}),
    _nulls("invoices", ["invoice_no", "customer_id", "invoice_date", "is_cancelled"]),
    _nulls("invoice_lines", ["invoice_line_id", "invoice_no", "stock_code", "quantity", "unit_price", "line_revenue"]),
]))

CHECK_TABLE_REFERENCES_SQL = with_load("""
SELECT 'invoices.customer_id' AS relation, CAST(customer_id AS VARCHAR) AS key_value, count(*)::BIGINT AS n
FROM invoices WHERE customer_id NOT IN (SELECT customer_id FROM customers) OR customer_id IS NULL
GROUP BY customer_id
UNION ALL
SELECT 'invoice_lines.invoice_no', invoice_no, count(*)::BIGINT
FROM invoice_lines WHERE invoice_no NOT IN (SELECT invoice_no FROM invoices) OR invoice_no IS NULL
GROUP BY invoice_no
UNION ALL
SELECT 'invoice_lines.stock_code', stock_code, count(*)::BIGINT
FROM invoice_lines WHERE stock_code NOT IN (SELECT stock_code FROM products) OR stock_code IS NULL
GROUP BY stock_code
""")
