"""Hand-worked cases on small tables built here; all rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from settleflow.functions.verdict import verdict_source, verdict_status
from settleflow.operators import views
from settleflow.operators.ledger import LEDGER_PASSTHROUGH, PAYMENT, STOCK, fold, ledger_rows
from settleflow.plans.serial import serial_settlement
from settleflow.plans.settlement import burst_settlement
from settleflow.schemas import CUSTOMERS, ORDER_LOG, PRODUCTS, REPLY_LOG, TOPIC_RECORDS
from settleflow.sources.topics import decode_records

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(ms=0, s=0.0):
    return T0 + dt.timedelta(milliseconds=ms, seconds=s)


def customers(spark, rows):
    return spark.createDataFrame([(i, "f", "l", "a", av, rv) for i, av, rv in rows], CUSTOMERS)


def products(spark, rows):
    return spark.createDataFrame([(i, "c", "n", "k", av, rv) for i, av, rv in rows], PRODUCTS)


def orders(spark, rows):
    return spark.createDataFrame(
        [(i, i, at(ms=i), i, c, p, n, q, "NEW", None) for i, c, p, n, q in rows], ORDER_LOG
    )


SAGA_ORDERS = [
    (1, 1, 1, 2, 60),
    (2, 1, 1, 1, 50),
    (3, 1, 2, 2, 40),
    (4, 1, 2, 1, 30),
    (5, 2, 2, 9, 999),
    (6, 2, 1, 2, 10),
    (7, 9, 3, 4, 5),
    (8, 3, 9, 1, 20),
]
OPEN_CUSTOMERS = [(1, 100, 0), (2, 10, 0), (3, 50, 0), (4, 7, 0)]
OPEN_PRODUCTS = [(1, 5, 0), (2, 1, 0), (3, 4, 0)]


def _verdicts(df):
    return {r["id"]: (r["status"], r["source"]) for r in df.collect()}


def _balances(df, a, r):
    return {row["id"]: (row[a], row[r]) for row in df.collect()}


def test_whole_saga_burst(spark):
    settled = burst_settlement(
        orders(spark, SAGA_ORDERS), customers(spark, OPEN_CUSTOMERS), products(spark, OPEN_PRODUCTS)
    )
    assert _verdicts(settled.verdicts) == {
        1: ("CONFIRMED", None),
        2: ("ROLLBACK", "PAYMENT"),
        3: ("ROLLBACK", "STOCK"),
        4: ("ROLLBACK", "PAYMENT"),
        5: ("REJECTED", None),
        6: ("CONFIRMED", None),
    }
    assert _balances(settled.customers, "amount_available", "amount_reserved") == {
        1: (40, 0), 2: (0, 0), 3: (30, 20), 4: (7, 0)
    }
    assert _balances(settled.products, "available_items", "reserved_items") == {1: (1, 0), 2: (1, 0), 3: (0, 4)}


def test_whole_saga_serial(spark):
    result = serial_settlement(
        orders(spark, SAGA_ORDERS), customers(spark, OPEN_CUSTOMERS), products(spark, OPEN_PRODUCTS)
    )
    got = _verdicts(result.verdicts)
    assert got[4] == ("CONFIRMED", None)
    assert {k: v for k, v in got.items() if k != 4} == {
        1: ("CONFIRMED", None),
        2: ("ROLLBACK", "PAYMENT"),
        3: ("ROLLBACK", "STOCK"),
        5: ("REJECTED", None),
        6: ("CONFIRMED", None),
    }
    assert _balances(result.customers, "amount_available", "amount_reserved") == {
        1: (10, 0), 2: (0, 0), 3: (30, 20), 4: (7, 0)
    }
    assert _balances(result.products, "available_items", "reserved_items") == {1: (1, 0), 2: (0, 0), 3: (0, 4)}


EDGE_EVENTS = [
    # seq, status, source, quantity, reply, available, reserved, error
    (1, "NEW", None, 100, "ACCEPT", 0, 100, None),
    (2, "NEW", None, 1, "REJECT", 0, 100, None),
    (3, "NEW", None, 0, "ACCEPT", 0, 100, None),
    (4, "ROLLBACK", "OWN", 1, None, 0, 100, None),
    (5, "ROLLBACK", None, 100, None, 0, 100, "null_source"),
    (6, "ROLLBACK", "OTHERSIDE", 100, None, 100, 0, None),
    (7, "REJECTED", None, 10, None, 100, 0, None),
    (8, "new", None, 10, None, 100, 0, None),
    (9, None, None, 10, None, 100, 0, "null_status"),
    (10, "CONFIRMED", None, 10, None, 100, -10, None),
    (11, "NEW", None, -5, "ACCEPT", 105, -15, None),
    (12, "ROLLBACK", "OTHER", 5, None, 110, -20, None),
]


@pytest.mark.parametrize("side", [PAYMENT, STOCK], ids=lambda s: s.name)
def test_ledger_edge_cases(spark, side):
    own, other = side.name, ("STOCK" if side is PAYMENT else "PAYMENT")
    rows = []
    for seq, status, source, q, *_ in EDGE_EVENTS:
        source = {"OWN": own, "OTHERSIDE": other}.get(source, source)
        price, count = (q, 1) if side is PAYMENT else (1, q)
        rows.append((seq, seq, at(ms=seq), seq, 1, 1, count, price, status, source))
    log = spark.createDataFrame(rows, ORDER_LOG)
    table = customers(spark, [(1, 100, 0)]) if side is PAYMENT else products(spark, [(1, 100, 0)])
    got = {r["seq"]: r for r in ledger_rows(fold(log, table, side, LEDGER_PASSTHROUGH), side).collect()}
    for seq, _, _, _, reply, a, r, error in EDGE_EVENTS:
        assert (got[seq]["reply"], got[seq][side.available], got[seq][side.reserved], got[seq]["error"]) == (
            reply, a, r, error), seq


def test_unknown_entity_and_copies(spark):
    log = spark.createDataFrame(
        [(1, 1, at(), 1, 5, 1, 1, 10, "NEW", None), (1, 1, at(), 1, 5, 1, 1, 10, "NEW", None),
         (2, 2, at(ms=1), 2, 1, 1, 1, 10, "NEW", None), (2, 2, at(ms=1), 2, 1, 1, 1, 10, "NEW", None)],
        ORDER_LOG,
    )
    rows = ledger_rows(fold(log, customers(spark, [(1, 15, 0)]), PAYMENT, LEDGER_PASSTHROUGH), PAYMENT).collect()
    got = {r["seq"]: (r["reply"], r["amount_available"], r["error"]) for r in rows}
    assert len(rows) == 2
    assert got == {1: (None, None, "unknown_entity"), 2: ("ACCEPT", 5, None)}


def _replies(spark, rows):
    return spark.createDataFrame(
        [(seq, topic, key, ts, key, 1, 1, 1, 1, status, None) for seq, topic, key, ts, status in rows], REPLY_LOG
    )


def test_verdict_truth_table(spark):
    values = ["ACCEPT", "REJECT", "accept", None]
    df = spark.createDataFrame([(p, s) for p in values for s in values], "p string, s string")
    got = {
        (r["p"], r["s"]): (r["status"], r["source"])
        for r in df.select(
            "p", "s", verdict_status(F.col("p"), F.col("s")).alias("status"),
            verdict_source(F.col("p"), F.col("s")).alias("source"),
        ).collect()
    }

    def expected(p, s):
        if p == "ACCEPT" and s == "ACCEPT":
            return "CONFIRMED", None
        if p == "REJECT" and s == "REJECT":
            return "REJECTED", None
        if p == "REJECT":
            return "ROLLBACK", "PAYMENT"
        if s == "REJECT":
            return "ROLLBACK", "STOCK"
        return None, None

    assert got == {(p, s): expected(p, s) for p in values for s in values}


def test_latest_order_state_cases(spark):
    rows = [
        (1, 10, at(), 10, 1, 1, 1, 1, "NEW", None), (2, 10, at(), 99, 1, 1, 1, 1, "CONFIRMED", None),
        (3, 11, at(), 11, 1, 1, 1, 1, "NEW", None),
        (4, 12, at(), 12, 1, 1, 1, 1, "NEW", None), (5, 12, at(), None, None, None, None, None, None, None),
        (6, None, at(), None, 1, 1, 1, 1, "NEW", None),
        (7, 13, at(), None, None, None, None, None, None, None), (8, 13, at(), 13, 1, 1, 1, 1, "NEW", None),
    ]
    got = {r["key"]: r["status"] for r in views.latest_order_state(spark.createDataFrame(rows, ORDER_LOG)).collect()}
    assert got == {10: "CONFIRMED", 11: "NEW", 13: "NEW"}


def _record(topic, offset, key, value):
    raw_key = None if key is None else (key if isinstance(key, bytes) else key.to_bytes(8, "big", signed=True))
    raw_value = None if value is None else (value if isinstance(value, bytes) else value.encode("utf-8"))
    return (topic, 0, offset, at(), raw_key, raw_value)


def test_ingest_cases(spark):
    body = {"id": 7, "customerId": 1, "productId": 2, "productCount": 3, "price": 4, "status": "NEW", "source": None}
    records = [
        _record("orders", 0, 7, json.dumps({**body, "name": "made up", "note": "x" * 5000})),
        _record("orders", 1, 7, json.dumps({k: v for k, v in body.items() if k != "price"})),
        _record("orders", 2, 7, '{"id": 7, "price": '),
        _record("orders", 3, 7, json.dumps({**body, "price": "10"})),
        _record("orders", 4, 7, json.dumps({**body, "price": 10.7})),
        _record("orders", 5, b"\x00\x01", json.dumps(body)),
        _record("orders", 6, None, None),
        _record("orders", 7, -2, json.dumps(body) + " trailing"),
        _record("orders", 8, -2, json.dumps({**body, "status": "café"}, ensure_ascii=False)),
        _record("orders", 8, -2, json.dumps({**body, "status": "café"}, ensure_ascii=False)),
        _record("orders", 9, 1, json.dumps({**body, "status": 5})),
        _record("orders", 10, 1, "[1, 2]"),
        _record("orders", 11, 1, '{"id": 1, "note": "a", "note": "b"}'),
        _record("orders", 12, 1, b'{"id": 1, "status": "\xff"}'),  # deliberately not UTF-8
    ]
    typed, rejects = decode_records(spark.createDataFrame(records, TOPIC_RECORDS))
    got = {r["offset"]: r for r in typed.collect()}
    assert sorted(got) == [0, 1, 6, 8, 11]
    assert got[0]["price"] == 4 and got[0]["key"] == 7
    assert got[1]["price"] == 0
    assert got[6]["key"] is None and got[6]["price"] is None and got[6]["product_count"] is None
    assert got[8]["key"] == -2 and got[8]["status"] == "café"
    assert sorted(r["offset"] for r in rejects.collect()) == [2, 3, 4, 5, 7, 9, 10, 12]


def _edit(seq, method, target, body_id, texts, amounts):
    return (seq, at(s=seq), method, target, body_id, *texts, *amounts)
