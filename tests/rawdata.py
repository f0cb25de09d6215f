"""Build small raw-table folders for tests from CSV text.

Each test writes the rows it needs as the raw tables the jobs read
(``order_item_rows``, ``order_option_rows``, ``feed_files``, ...), so the whole
lineage from header check to report runs on them. All rows are made up.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq


ITEM_COLUMNS = [
    "order_id", "lineitem_id", "restaurant_id", "user_id", "creation_time_utc", "item_price",
    "item_quantity", "is_loyalty_member", "is_loyalty", "item_category", "item_name", "app_name",
    "currency",
]
OPTION_COLUMNS = ["order_id", "lineitem_id", "option_price", "option_quantity", "option_name", "option_group_name"]


def _norm(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def _rows(text: str):
    reader = csv.reader(io.StringIO(text.strip()))
    header = next(reader)
    rows = [[None if v == "" else v for v in r] for r in reader]
    return header, rows


class RawFolder:
    """Accumulates delivered files and writes the raw tables into a fresh folder."""

    def __init__(self):
        self.items, self.options, self.files = [], [], []

    def deliver(self, feed: str, ingest_dt: dt.date, text: str, name: str = "part-0.csv"):
        header, rows = _rows(text)
        path = f"{feed}/ingest_dt={ingest_dt.isoformat()}/{name}"
        self.files.append({"file_path": path, "feed": feed, "ingest_dt": ingest_dt, "header": ",".join(header)})
        names = [_norm(h) for h in header]
        columns = ITEM_COLUMNS if feed == "order_items" else OPTION_COLUMNS
        target = self.items if feed == "order_items" else self.options
        for r in rows:
            record = {c: None for c in columns}
            record.update({n: v for n, v in zip(names, r) if n in record})
            record.update({"ingest_dt": ingest_dt, "file_path": path})
            target.append(record)
        return self

    def write(self) -> str:
        folder = tempfile.mkdtemp(prefix="run-raw-")
        tables = {
            "order_item_rows": (self.items, ["ingest_dt", "file_path", *ITEM_COLUMNS]),
            "order_option_rows": (self.options, ["ingest_dt", "file_path", *OPTION_COLUMNS]),
            "feed_files": (self.files, ["file_path", "feed", "ingest_dt", "header"]),
        }
        for name, (rows, cols) in tables.items():
            schema = pa.schema([(c, pa.date32() if c == "ingest_dt" else pa.string()) for c in cols])
            table = pa.Table.from_pylist([{c: r.get(c) for c in cols} for r in rows], schema=schema)
            pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
        return folder
