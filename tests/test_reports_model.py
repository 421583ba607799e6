"""Balances, counts and answers of whole settlements against the sequential model."""

from collections import Counter

import pandas as pd
import pytest

from settleflow import jobs
from tests import model
from tests.conftest import read_pandas, spark_rows


@pytest.fixture(scope="module")
def tables(folder):
    return [model.rows(read_pandas(folder, name)) for name in ("order_log", "customer_accounts", "product_stock")]


@pytest.fixture(scope="module")
def folder(request):
    from tests.conftest import data_folder

    return data_folder("sf0.001")


def balances(rows):
    found = {(r["ledger"], r["entity_id"]): (r["available"], r["reserved"]) for r in rows}
    assert len(found) == len(rows)
    return found


def both(customers, products):
    return {(side, k): tuple(b) for side, bal in (("PAYMENT", customers), ("STOCK", products)) for k, b in bal.items()}


def test_serial_balances(spark, folder, tables):
    _, customers, products = model.serial(*tables)
    assert balances(spark_rows(jobs.saga_serial_balances(spark, folder))) == both(customers, products)


def test_closing_tables_of_every_day_with_hot_entities(spark, folder, tables, monkeypatch):
    monkeypatch.setattr("settleflow.operators.hot_keys.hot_threshold", lambda spark, total: max(total // 20, 5))
    log, customers, products = tables
    by_day = {}
    for e in log:
        by_day.setdefault(pd.Timestamp(e["ts"]).tz_convert("UTC").date(), []).append(e)
    rows = spark_rows(jobs.daily_closing_tables(spark, folder))
    assert {r["day"] for r in rows} == set(by_day)
    for day in sorted(by_day):
        _, _, _, cbal, pbal = model.burst(by_day[day], customers, products)
        assert balances([r for r in rows if r["day"] == day]) == both(cbal, pbal)
        customers = [dict(c, amount_available=cbal[c["id"]][0], amount_reserved=cbal[c["id"]][1]) for c in customers]
        products = [dict(p, available_items=pbal[p["id"]][0], reserved_items=pbal[p["id"]][1]) for p in products]


def test_flow_counts(spark, folder, tables):
    pay, stock, verdicts, _, _ = model.burst(*tables)
    expected = Counter(("submitted", e["status"]) for e in model.distinct(tables[0]))
    expected += Counter(("payment_reply", r["reply"]) for r in pay if r["reply"])
    expected += Counter(("stock_reply", r["reply"]) for r in stock if r["reply"])
    expected += Counter(("dead_letter", r["error"]) for r in pay + stock if r["error"])
    expected += Counter(("verdict", v["status"]) for v in verdicts)
    rows = spark_rows(jobs.flow_counts(spark, folder))
    assert {(r["stage"], r["status"]): r["records"] for r in rows} == dict(expected) and len(rows) == len(expected)


def test_new_orders_are_decided_on_what_the_log_left(spark, folder, tables, tmp_path):
    _, _, _, cbal, pbal = model.burst(*tables)
    orders = spark_rows(jobs.submit_orders(spark, folder, str(tmp_path)))
    replies = []
    for side, table, bal in ((model.PAY, tables[1], cbal), (model.STK, tables[2], pbal)):
        opening = [{"id": e["id"], side.available: bal[e["id"]][0], side.reserved: bal[e["id"]][1]} for e in table]
        replies.append({r["seq"]: r["reply"] for r in model.ledger(orders, opening, side)})
    expected = {}
    for o in orders:
        p, s = (r.get(o["seq"]) for r in replies)
        expected[o["key"]] = (p, s, *(model.verdict(p, s) if p and s else (None, None)))
    rows = spark_rows(jobs.settle_new_orders(spark, folder, str(tmp_path)))
    assert {r["id"]: (r["payment_reply"], r["stock_reply"], r["status"], r["source"]) for r in rows} == expected
    log = spark_rows(jobs.order_log_union(spark, folder))
    assert len(log) == len(read_pandas(folder, "order_log")) + len(orders)
