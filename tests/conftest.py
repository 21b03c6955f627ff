"""Shared fixtures: one local session for the whole run and the folders of test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table folders (and the
small odd copy with nulls and repeated keys)."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tillroll.session import build_session

TABLES = [
    "retail_lines",
    "retail_csv_text",
    "shop_customer",
    "shop_invoice",
    "shop_product",
    "shop_invoice_line",
    "rec_requests",
    "delete_requests",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.ui.showConsoleProgress": "false"}
    session = build_session("local[4]", "tillroll-tests", shuffle_partitions=8, extra_conf=extra)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tillroll-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(tables_dir: str, sql: str):
    """Run reference SQL over the tables of one folder, registered under their own names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _plain(v):
    import math

    import numpy as np
    import pandas as pd

    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if v is None or v is pd.NaT or (v is pd.NA):
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.generic):
        return v.item()
    if hasattr(v, "is_nan") and hasattr(v, "quantize"):
        return round(float(v), 9)
    return v


def canonical(df, columns=None):
    """Rows of a pandas frame as sorted tuples with floats rounded, for order-free comparison."""
    columns = columns or list(df.columns)
    rows = [tuple(_plain(v) for v in rec) for rec in df[columns].itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))
