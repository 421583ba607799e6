import datetime as dt
import decimal
import os

import duckdb
import pandas as pd
import pytest

from settleflow import jobs
from settleflow.sql_files import read_sql, sql_names

TABLES = ["order_log", "reply_log", "topic_records", "customer_accounts", "product_stock",
          "account_edits", "stock_edits", "order_requests"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dt.datetime):
        ts = pd.Timestamp(v)
        return (ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")).value
    return v


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


@pytest.mark.parametrize("name", sql_names())
def test_query_equals_its_sql(spark, folder, name):
    cols, expected = duck_rows(folder, read_sql(name))
    actual = getattr(jobs, name)(spark, folder).select(*cols).collect()
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=key)
    act = sorted((tuple(_norm(v) for v in r) for r in actual), key=key)
    assert len(act) == len(exp)
    assert act == exp
