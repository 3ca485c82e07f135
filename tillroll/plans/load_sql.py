"""Reference SQL (DuckDB dialect) for the load, used to test the Spark plan.

The SQL states the load rules directly over the export tables, in a
different shape from the Spark plan: window functions pick first rows and
ordered aggregates pick first values.  ``LOAD_CTES`` defines the named
intermediate results; each constant below selects from them.
"""

# Unicode White_Space as an RE2 class.
_WS = r"[\pZ\t\n\v\f\r\x{85}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def ratio_sql(n: str, d: str, scale: int, type_: str) -> str:
    """``n / d`` of integers rounded half away from zero, NULL for ``d = 0``."""
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    q = f"((2 * abs(({n})::HUGEINT) * {10**scale} + abs(({d})::HUGEINT)) // (2 * abs(({d})::HUGEINT)))"
    return (
        f"CASE WHEN ({d}) = 0 OR ({d}) IS NULL THEN NULL ELSE CAST(CAST(sign(({n})::HUGEINT) * sign(({d})::HUGEINT) * {q} "
        f"AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL(20,{scale})) AS {type_}) END"
    )


LOAD_CTES = f"""
raw AS (
    SELECT drop_id, row_no,
           coalesce(invoice_no, '') AS invoice_no, coalesce(stock_code, '') AS stock_code,
           coalesce(description, '') AS description, coalesce(quantity, '') AS quantity,
           coalesce(invoice_date, '') AS invoice_date, coalesce(unit_price, '') AS unit_price,
           coalesce(customer_id, '') AS customer_id, coalesce(country, '') AS country
    FROM export_lines
),
ranked_raw AS (
    SELECT *,
           row_number() OVER (PARTITION BY invoice_no, stock_code, description, quantity, invoice_date,
                                           unit_price, customer_id, country ORDER BY drop_id, row_no) AS rn,
           count(*) OVER (PARTITION BY invoice_no, stock_code, description, quantity, invoice_date,
                                       unit_price, customer_id, country) AS copies
    FROM raw
),
deduped AS (
    SELECT drop_id, row_no, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
           customer_id, country, copies
    FROM ranked_raw WHERE rn = 1
),
stripped AS (
    SELECT *, {_strip('quantity')} AS s_qty, {_strip('unit_price')} AS s_price,
           {_strip('invoice_date')} AS s_date, {_strip('customer_id')} AS s_cust
    FROM deduped
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_qty, '[+-]?[0-9]+') THEN TRY_CAST(s_qty AS BIGINT) END AS q,
           CASE WHEN regexp_full_match(s_price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(s_price AS DECIMAL(18,4)) END AS p,
           CASE WHEN regexp_full_match(s_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}')
                THEN try_strptime(s_date, '%m/%d/%Y %H:%M') END AS ts,
           CASE WHEN s_cust = '' THEN -1
                WHEN regexp_full_match(s_cust, '[0-9]+') THEN TRY_CAST(s_cust AS BIGINT) END AS cust
    FROM stripped
),
bad AS (
    SELECT drop_id, row_no,
           CASE WHEN q IS NULL THEN 'quantity' WHEN p IS NULL THEN 'unit_price'
                WHEN ts IS NULL THEN 'invoice_date' ELSE 'customer_id' END AS field,
           CASE WHEN q IS NULL THEN quantity WHEN p IS NULL THEN unit_price
                WHEN ts IS NULL THEN invoice_date ELSE customer_id END AS raw_value
    FROM typed
    WHERE q IS NULL OR p IS NULL OR ts IS NULL OR cust IS NULL
),
good AS (
    SELECT drop_id, row_no,
           {_strip('invoice_no')} AS invoice_no,
           upper({_strip('stock_code')}) AS stock_code,
           replace(upper(regexp_replace({_strip('description')}, '{_WS}+', ' ', 'g')), 'ẞ', 'SS') AS description,
           q AS quantity, p AS unit_price, ts AS invoice_date, cust AS customer_id,
           {_strip('country')} AS s_country
    FROM typed
    WHERE q IS NOT NULL AND p IS NOT NULL AND ts IS NOT NULL AND cust IS NOT NULL
),
clean AS (
    SELECT g.drop_id, g.row_no, g.invoice_no, g.stock_code, g.description, g.quantity, g.unit_price,
           g.invoice_date, g.customer_id,
           coalesce(a.country, g.s_country) AS country,
           CASE WHEN upper(left(g.invoice_no, 1)) = 'C' THEN 1 ELSE 0 END::INTEGER AS is_cancelled,
           CASE WHEN g.stock_code IN (SELECT stock_code FROM charge_codes) THEN 0 ELSE 1 END::INTEGER AS is_product,
           CAST(round(g.quantity * g.unit_price, 2) AS DECIMAL(18,2)) AS line_revenue
    FROM good g LEFT JOIN country_aliases a ON a.alias = lower(g.s_country)
),
customers AS (
    SELECT customer_id, first(country ORDER BY drop_id, row_no) AS country
    FROM clean GROUP BY customer_id
),
votes AS (
    SELECT stock_code, description, count(*) AS votes,
           min(drop_id::HUGEINT * 4294967296 + row_no) AS first_pos,
           arg_min(drop_id, drop_id::HUGEINT * 4294967296 + row_no) AS first_drop_id,
           arg_min(row_no, drop_id::HUGEINT * 4294967296 + row_no) AS first_row_no
    FROM clean GROUP BY stock_code, description
),
chosen AS (
    SELECT stock_code, first(description ORDER BY votes DESC, first_pos) AS description
    FROM votes GROUP BY stock_code
),
prices AS (
    SELECT stock_code, min(is_product) AS is_product,
           sum(CASE WHEN unit_price > 0 THEN CAST(unit_price * 10000 AS HUGEINT) END) AS s4,
           count(*) FILTER (WHERE unit_price > 0) AS n
    FROM clean GROUP BY stock_code
),
products AS (
    SELECT c.stock_code, c.description, p.is_product::INTEGER AS is_product,
           {ratio_sql('p.s4', 'p.n * 10000', 2, 'DECIMAL(18,2)')} AS unit_price_avg
    FROM chosen c JOIN prices p USING (stock_code)
),
invoices AS (
    SELECT invoice_no,
           first(customer_id ORDER BY drop_id, row_no) AS customer_id,
           first(invoice_date ORDER BY drop_id, row_no) AS invoice_date,
           CASE WHEN upper(left(invoice_no, 1)) = 'C' THEN 1 ELSE 0 END::INTEGER AS is_cancelled
    FROM clean GROUP BY invoice_no
),
invoice_lines AS (
    SELECT row_number() OVER (ORDER BY drop_id, row_no) AS invoice_line_id,
           invoice_no, stock_code, quantity, unit_price, line_revenue
    FROM clean
)
"""


def with_load(select: str) -> str:
    """A full query: the load CTEs followed by ``select``."""
    return "WITH " + LOAD_CTES.strip() + "\n" + select.strip()


DEDUPE_EXPORT_SQL = with_load("""
SELECT drop_id, row_no, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country, copies::BIGINT AS copies
FROM deduped
""")

QUARANTINE_BAD_ROWS_SQL = with_load("SELECT drop_id, row_no, field, raw_value FROM bad")

CLEAN_EXPORT_SQL = with_load("""
SELECT drop_id, row_no, invoice_no, stock_code, description, quantity, unit_price, invoice_date,
       customer_id, country, is_cancelled, is_product, line_revenue
FROM clean
""")

CUSTOMERS_DIM_SQL = with_load("SELECT customer_id, country FROM customers")

PRODUCTS_DIM_SQL = with_load("SELECT stock_code, description, is_product, unit_price_avg FROM products")

INVOICES_HEADER_SQL = with_load("SELECT invoice_no, customer_id, invoice_date, is_cancelled FROM invoices")

INVOICE_LINES_FACT_SQL = with_load("""
SELECT invoice_line_id::BIGINT AS invoice_line_id, invoice_no, stock_code, quantity, unit_price, line_revenue
FROM invoice_lines
""")

LOAD_AUDIT_SQL = with_load("""
SELECT 'raw_rows' AS metric, (SELECT count(*) FROM export_lines)::BIGINT AS value
UNION ALL SELECT 'duplicate_rows_dropped', ((SELECT count(*) FROM export_lines) - (SELECT count(*) FROM deduped))::BIGINT
UNION ALL SELECT 'quarantined_rows', (SELECT count(*) FROM bad)::BIGINT
UNION ALL SELECT 'nonpositive_price_rows', (SELECT count(*) FROM clean WHERE unit_price <= 0)::BIGINT
UNION ALL SELECT 'customers', (SELECT count(*) FROM customers)::BIGINT
UNION ALL SELECT 'products', (SELECT count(*) FROM products)::BIGINT
UNION ALL SELECT 'invoices', (SELECT count(*) FROM invoices)::BIGINT
UNION ALL SELECT 'invoice_lines', (SELECT count(*) FROM invoice_lines)::BIGINT
""")


_CTE_NAMES = (
    "raw", "ranked_raw", "deduped", "stripped", "typed", "bad", "good", "clean", "customers",
    "votes", "chosen", "prices", "products", "invoices", "invoice_lines",
)


def load_ctes(source: str, suffix: str) -> str:
    """``LOAD_CTES`` over another source relation, every CTE name suffixed."""
    import re

    text = LOAD_CTES.replace("FROM export_lines", f"FROM {source}")
    pattern = re.compile(r"\b(" + "|".join(_CTE_NAMES) + r")\b(?=\s+(AS\s*\(|[a-z]\b|GROUP|WHERE|\)|USING|ON|$))")
    return pattern.sub(lambda m: m.group(1) + suffix, text)
