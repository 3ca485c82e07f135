"""Small hand-made export tables written as Parquet for tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

# Canonical country names for known spellings (alias is lower case, unpadded).
ALIASES = [
    ("uk", "United Kingdom"),
    ("u.k.", "United Kingdom"),
    ("united kingdom", "United Kingdom"),
    ("eire", "Ireland"),
    ("holland", "Netherlands"),
    ("the netherlands", "Netherlands"),
    ("deutschland", "Germany"),
    ("schweiz", "Switzerland"),
]

# Postage, fee and adjustment codes.
CHARGES = [
    ("POST", "POSTAGE"),
    ("DOT", "DOTCOM POSTAGE"),
    ("M", "MANUAL"),
    ("BANK CHARGES", "BANK CHARGES"),
    ("AMAZONFEE", "AMAZON FEE"),
]

FIELDS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"]

# Nine made-up export rows in file order, each pinning one cleaning rule.
EDGE_ROWS = [
    ("1001", "A1", "red mug", "2", "01/05/2023 09:00", "2.50", "7", "UK"),
    ("1001", "A1", "red mug", "2", "01/05/2023 09:00", "2.50", "7", "UK"),
    ("1001", " a1 ", " Red  Mug ", "2", "01/05/2023 09:00", "2.50", "7", "UK"),
    ("1001", "POST", "POSTAGE", "1", "01/05/2023 09:00", "18.00", "7", "UK"),
    (" 1002 ", "B2", "TEA TIN", "1", "3/1/2023 8:05", "4.00", "", "France"),
    ("1003", "B2", "CADDY", "3", "03/20/2023 10:00", "4.01", "", "U.K."),
    ("1004", "C3", "SAMPLE", "5", "03/21/2023 19:00", "0.0", "7", "Germany"),
    ("c1005", "A1", "RED MUG", "-1", "11/02/2023 08:00", "2.50", "7", "  united kingdom"),
    ("1006", "POST", "POSTAGE", "1", "10/01/2023 00:00", "18.00", "8", " france "),
]


def write_export(folder: str, rows, drop_rows=None, aliases=ALIASES, charges=CHARGES) -> str:
    """Write export tables; ``rows`` are (drop_id, row_no, *fields) or bare
    field tuples (then all in drop 1, numbered in order)."""
    os.makedirs(folder, exist_ok=True)
    full = []
    for i, r in enumerate(rows, start=1):
        full.append(r if len(r) == 10 else (1, i, *r))
    cols = {"drop_id": pa.array([r[0] for r in full], pa.int64()), "row_no": pa.array([r[1] for r in full], pa.int32())}
    for j, f in enumerate(FIELDS):
        cols[f] = pa.array([r[2 + j] for r in full], pa.string())
    pq.write_table(pa.table(cols), f"{folder}/export_lines.parquet")
    pq.write_table(
        pa.table({"alias": [a for a, _ in aliases], "country": [c for _, c in aliases]}),
        f"{folder}/country_aliases.parquet",
    )
    pq.write_table(
        pa.table({"stock_code": [s for s, _ in charges], "description": [d for _, d in charges]}),
        f"{folder}/charge_codes.parquet",
    )
    drops = drop_rows if drop_rows is not None else [(1, "export_1.csv", None, "2023-12-01 00:00:00", len(full))]
    pq.write_table(
        pa.table({
            "drop_id": pa.array([d[0] for d in drops], pa.int64()),
            "file_name": pa.array([d[1] for d in drops], pa.string()),
            "exported_at": pa.array([d[2] for d in drops], pa.string()).cast(pa.timestamp("us")),
            "received_at": pa.array([d[3] for d in drops], pa.string()).cast(pa.timestamp("us")),
            "declared_rows": pa.array([d[4] for d in drops], pa.int64()),
        }),
        f"{folder}/export_drops.parquet",
    )
    return folder
