"""Reference SQL (DuckDB dialect) for the CSV export sink."""

WRITE_EXPORT_CSV_SQL = """
SELECT coalesce(invoice_no, '') AS InvoiceNo, coalesce(stock_code, '') AS StockCode,
       coalesce(description, '') AS Description, coalesce(quantity, '') AS Quantity,
       coalesce(invoice_date, '') AS InvoiceDate, coalesce(unit_price, '') AS UnitPrice,
       coalesce(customer_id, '') AS CustomerID, coalesce(country, '') AS Country
FROM export_lines
"""
