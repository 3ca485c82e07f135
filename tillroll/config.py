"""Constants and rules shared by the load and the reports."""

from __future__ import annotations

# The eight text fields of an export line, in export order.
EXPORT_FIELDS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# CSV header of the flat export file, in the same order as EXPORT_FIELDS.
CSV_HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

# Customer id shared by every guest checkout.
GUEST_ID = -1

# Data-quality metric labels, exactly as the quality report prints them.
DQ_GUEST_LABEL = "Guest checkout invoices (%)"
DQ_CANCELLED_LABEL = "Cancelled invoices (%)"
DQ_NONPOSITIVE_LABEL = "Line items with unit_price <= 0"
DQ_CHARGE_LABEL = "Non-product lines (postage/fees) as % of all lines"

# RFM segment labels, in the order their rules are tried.
SEG_CHAMPION = "Champion"
SEG_NEW = "New / Promising"
SEG_AT_RISK = "At Risk (was loyal)"
SEG_LOST = "Lost / Inactive"
SEG_REGULAR = "Regular"

# The period in which lapsed customers made no purchase, end excluded.
LAPSED_START = "2023-10-01 00:00:00"
LAPSED_END = "2024-01-01 00:00:00"

# Reporting cutoff for restatement and incremental jobs when none is given:
# the end of the 2024 reporting year.
DEFAULT_CUTOFF = "2024-12-31 23:59:59"

# A cutoff after every delivery.
END_OF_TIME = "9999-12-31 23:59:59"
