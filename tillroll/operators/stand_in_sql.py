"""Reference SQL (DuckDB dialect) for the stand-in export operators."""

_FLAT = """
flat AS (
    SELECT CAST(500000 + o.o_orderkey AS VARCHAR) AS InvoiceNo,
           'P' || CAST(l.l_partkey AS VARCHAR) AS StockCode,
           upper(p.p_name) AS Description,
           CAST(trunc(l.l_quantity)::BIGINT AS VARCHAR) AS Quantity,
           strftime(o.o_orderdate + to_hours(8 + o.o_orderkey % 12) + to_minutes(o.o_orderkey % 60), '%m/%d/%Y %H:%M')
               AS InvoiceDate,
           CAST(CAST(floor(l.l_extendedprice / 100) AS DECIMAL(12,0)) / 100 AS DECIMAL(12,2))::VARCHAR AS UnitPrice,
           CAST(10000 + o.o_custkey AS VARCHAR) AS CustomerID,
           n.n_name AS Country,
           o.o_orderkey AS o,
           (l.l_orderkey + 7 * l.l_partkey + 13 * l.l_suppkey + 31 * l.l_linenumber)::BIGINT AS k,
           c.c_nationkey::INTEGER AS nation_key,
           (((((o.o_orderkey * 8 + l.l_linenumber) * 100000 + l.l_partkey) * 10000 + l.l_suppkey) * 64
              + trunc(l.l_quantity)::BIGINT) * 2)::BIGINT AS row_ord,
           l.l_partkey AS partkey, p.p_name AS pname
    FROM lineitem l
    JOIN orders o ON l.l_orderkey = o.o_orderkey
    JOIN customer c ON o.o_custkey = c.c_custkey
    JOIN nation n ON c.c_nationkey = n.n_nationkey
    JOIN part p ON l.l_partkey = p.p_partkey
)
"""

_COUNTRY = """CASE WHEN {nk} < 10 THEN CASE {o} % 20 WHEN 0 THEN 'UK' WHEN 1 THEN 'U.K.'
                      WHEN 2 THEN '  united kingdom' ELSE 'United Kingdom' END ELSE {name} END"""

_DIRTY = f"""
dirty AS (
    SELECT CASE WHEN k % 41 = 0 THEN ' ' || inv || ' ' ELSE inv END AS InvoiceNo,
           CASE WHEN k % 33 = 0 THEN ' P' || CAST(partkey AS VARCHAR) || ' '
                WHEN k % 43 = 0 THEN 'p' || CAST(partkey AS VARCHAR) ELSE StockCode END AS StockCode,
           CASE WHEN k % 100 < 8 THEN lower(pname)
                WHEN k % 100 < 14 THEN '  ' || replace(pname, ' ', '  ') || '  '
                WHEN k % 100 < 34 THEN upper(pname) || ' OLD' ELSE Description END AS Description,
           CASE WHEN o % 25 = 7 THEN CAST(-CAST(Quantity AS BIGINT) AS VARCHAR) ELSE Quantity END AS Quantity,
           InvoiceDate,
           CASE WHEN k % 101 = 0 THEN '0.00' ELSE UnitPrice END AS UnitPrice,
           CASE WHEN o % 17 = 3 THEN '' ELSE CustomerID END AS CustomerID,
           {_COUNTRY.format(nk='nation_key', o='o', name='Country')} AS Country,
           row_ord, k
    FROM (SELECT *, CASE WHEN o % 250 = 7 THEN 'c' || InvoiceNo WHEN o % 25 = 7 THEN 'C' || InvoiceNo
                         ELSE InvoiceNo END AS inv FROM flat)
)
"""

_FEES = f"""
fees AS (
    SELECT CAST(500000 + o.o_orderkey AS VARCHAR) AS InvoiceNo,
           CASE o.o_orderkey % 5 WHEN 0 THEN 'POST' WHEN 1 THEN 'DOT' WHEN 2 THEN 'M'
                WHEN 3 THEN 'BANK CHARGES' ELSE 'AMAZONFEE' END AS StockCode,
           CASE o.o_orderkey % 5 WHEN 0 THEN 'POSTAGE' WHEN 1 THEN 'DOTCOM POSTAGE' WHEN 2 THEN 'MANUAL'
                WHEN 3 THEN 'BANK CHARGES' ELSE 'AMAZON FEE' END AS Description,
           '1' AS Quantity,
           strftime(o.o_orderdate + to_hours(8 + o.o_orderkey % 12) + to_minutes(o.o_orderkey % 60), '%m/%d/%Y %H:%M')
               AS InvoiceDate,
           CASE o.o_orderkey % 5 WHEN 0 THEN '18.00' WHEN 1 THEN '15.00' WHEN 2 THEN '5.00'
                WHEN 3 THEN '15.00' ELSE '12.50' END AS UnitPrice,
           CASE WHEN o.o_orderkey % 17 = 3 THEN '' ELSE CAST(10000 + o.o_custkey AS VARCHAR) END AS CustomerID,
           {_COUNTRY.format(nk='c.c_nationkey', o='o.o_orderkey', name='n.n_name')} AS Country,
           (o.o_orderkey * 8 * 100000 * 10000 * 64 * 2)::BIGINT AS row_ord
    FROM orders o
    JOIN customer c ON o.o_custkey = c.c_custkey
    JOIN nation n ON c.c_nationkey = n.n_nationkey
    WHERE o.o_orderkey % 3 = 0 AND o.o_orderkey % 25 <> 7
)
"""

_DUPS = """
dups AS (
    SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, row_ord FROM dirty
    UNION ALL
    SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, row_ord + 1
    FROM dirty WHERE k % 307 = 0
)
"""

FLATTEN_ORDERS_EXPORT_SQL = f"""WITH {_FLAT.strip()}
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, o, k,
       nation_key, row_ord FROM flat"""

INJECT_EXPORT_DEFECTS_SQL = f"""WITH {_FLAT.strip()}, {_DIRTY.strip()}
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, row_ord FROM dirty"""

APPEND_FEE_LINES_SQL = f"WITH {_FEES.strip()}\nSELECT * FROM fees"

INJECT_DUPLICATE_LINES_SQL = f"WITH {_FLAT.strip()}, {_DIRTY.strip()}, {_DUPS.strip()}\nSELECT * FROM dups"

DERIVE_EXPORT_SQL = f"""WITH {_FLAT.strip()}, {_DIRTY.strip()}, {_DUPS.strip()}, {_FEES.strip()}
SELECT * FROM dups UNION ALL SELECT * FROM fees"""
