import datetime as dt
import random

import pytest

from settleflow import jobs
from tests import model
from tests.conftest import assert_same_rows, read_pandas, spark_rows


@pytest.fixture(scope="module")
def inputs(folder):
    return (
        model.rows(read_pandas(folder, "order_log")),
        model.rows(read_pandas(folder, "customer_accounts")),
        model.rows(read_pandas(folder, "product_stock")),
    )


@pytest.mark.parametrize("side", [model.PAY, model.STK])
def test_ledger_matches_model(spark, folder, inputs, side):
    log, customers, products = inputs
    entities = customers if side is model.PAY else products
    job = jobs.payment_ledger if side is model.PAY else jobs.stock_ledger
    actual = spark_rows(job(spark, folder))
    expected = [
        {
            "seq": r["seq"],
            "id": r["id"],
            side.key: r[side.key],
            "status": r["status"],
            "source": r["source"],
            "reply": r["reply"],
            side.available: r["a"],
            side.reserved: r["r"],
            "error": r["error"],
        }
        for r in model.ledger(log, entities, side)
    ]
    cols = ["id", side.key, "status", "source", "reply", side.available, side.reserved, "error"]
    assert_same_rows(actual, expected, ["seq"], cols)


@pytest.mark.parametrize("side", [model.PAY, model.STK])
def test_reserve_is_fold_over_new_events(spark, folder, inputs, side):
    log, customers, products = inputs
    entities = customers if side is model.PAY else products
    known = {e["id"] for e in entities}
    new = [e for e in log if e["status"] == "NEW" and e[side.key] in known]
    expected = [
        {"seq": r["seq"], "reply": r["reply"], side.available: r["a"], side.reserved: r["r"],
         side.qty: r[side.qty] or 0}
        for r in model.ledger(new, entities, side)
    ]
    job = jobs.payment_reserve if side is model.PAY else jobs.stock_reserve
    actual = spark_rows(job(spark, folder))
    assert_same_rows(actual, expected, ["seq"], ["reply", side.available, side.reserved, side.qty])


def test_burst_saga_matches_model(spark, folder, inputs):
    log, customers, products = inputs
    _, _, verdicts, cbal, pbal = model.burst(log, customers, products)
    actual = spark_rows(jobs.order_saga(spark, folder))
    cols = ["id", "customer_id", "product_id", "product_count", "price", "status", "source", "ts"]
    assert_same_rows(actual, verdicts, ["payment_seq", "stock_seq"], cols)
    got_c = {r["id"]: [r["amount_available"], r["amount_reserved"]]
             for r in spark_rows(jobs.saga_customer_balances(spark, folder))}
    got_p = {r["id"]: [r["available_items"], r["reserved_items"]]
             for r in spark_rows(jobs.saga_product_stock(spark, folder))}
    assert got_c == cbal
    assert got_p == pbal


def test_reconciliation_law_holds(spark, folder):
    rows = spark_rows(jobs.ledger_reconciliation(spark, folder))
    assert rows
    for r in rows:
        assert r["closing_total"] == r["opening_total"] - r["consumed"], r


def test_outcome_counts_sum_to_verdicts(spark, folder):
    counts = spark_rows(jobs.saga_outcome_counts(spark, folder))
    total = jobs.order_saga(spark, folder).count()
    assert sum(r["verdicts"] for r in counts) == total


def test_serial_saga_matches_one_at_a_time_model(spark, folder, inputs):
    from settleflow.plans.serial import serial_settlement
    from settleflow.sources.tables import Tables

    log, customers, products = inputs
    verdicts, cbal, pbal = model.serial(log, customers, products)
    t = Tables(spark, folder)
    result = serial_settlement(t.order_log, t.customer_accounts, t.product_stock)
    cols = ["id", "customer_id", "product_id", "product_count", "price", "status", "source", "ts"]
    assert_same_rows(spark_rows(result.verdicts), verdicts, ["payment_seq", "stock_seq"], cols)
    got_c = {r["id"]: [r["amount_available"], r["amount_reserved"]] for r in spark_rows(result.customers)}
    got_p = {r["id"]: [r["available_items"], r["reserved_items"]] for r in spark_rows(result.products)}
    assert got_c == cbal
    assert got_p == pbal


def test_daily_settlement_matches_model_and_reruns_cleanly(spark, folder, inputs, tmp_path):
    from settleflow.plans.daily import daily_settlement
    from settleflow.sources.tables import Tables

    log, customers, products = inputs
    expected = model.daily(log, customers, products)
    t = Tables(spark, folder)
    out = str(tmp_path / "daily")
    got = spark_rows(daily_settlement(spark, t.order_log, t.customer_accounts, t.product_stock, out))
    cols = ["day", "id", "status", "source", "price", "product_count", "ts"]
    assert_same_rows(got, expected, ["payment_seq", "stock_seq"], cols)
    again = spark_rows(daily_settlement(spark, t.order_log, t.customer_accounts, t.product_stock, out))
    assert len(again) == len(got)


@pytest.fixture
def many_partitions(spark, monkeypatch):
    """Every busy entity counts as hot, as on a large cluster, and spans several chunks."""
    monkeypatch.setattr("settleflow.operators.hot_keys.hot_threshold", lambda spark, total: total // 40)
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("side", [model.PAY, model.STK])
def test_hot_entities_settle_exactly(spark, folder, inputs, many_partitions, side):
    log, customers, products = inputs
    entities = customers if side is model.PAY else products
    job = jobs.payment_ledger if side is model.PAY else jobs.stock_ledger
    expected = [
        {"seq": r["seq"], "reply": r["reply"], side.available: r["a"], side.reserved: r["r"], "error": r["error"]}
        for r in model.ledger(log, entities, side)
    ]
    assert_same_rows(spark_rows(job(spark, folder)), expected, ["seq"],
                     ["reply", side.available, side.reserved, "error"])


def test_hot_entities_close_on_exact_balances(spark, folder, inputs, many_partitions):
    _, _, _, cbal, _ = model.burst(*inputs)
    balances = spark_rows(jobs.saga_customer_balances(spark, folder))
    assert {r["id"]: [r["amount_available"], r["amount_reserved"]] for r in balances} == cbal


@pytest.mark.parametrize("largest", [3, 60, 5000])
def test_contested_balance_of_one_hot_customer(spark, many_partitions, largest):
    """Made-up orders around an exhausted balance, negative and repeated ones included."""
    from settleflow.operators.ledger import PAYMENT, run_ledger
    from settleflow.schemas import CUSTOMERS, ORDER_LOG

    draw = random.Random(largest)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    log = []
    for seq in range(1, 601):
        status = draw.choices(["NEW", "CONFIRMED", "ROLLBACK", None], [8, 1, 2, 1])[0]
        log.append({
            "seq": seq, "key": seq, "id": seq, "customer_id": draw.choices([1, 2, 99], [20, 1, 2])[0],
            "product_id": 1, "product_count": 1, "price": draw.choice([None, -2, 0, *range(1, largest)]),
            "status": status, "source": "STOCK" if status == "ROLLBACK" else None, "ts": start,
        })
    customers = [{"id": 1, "amount_available": 100, "amount_reserved": 0},
                 {"id": 2, "amount_available": 5, "amount_reserved": 1}]

    def frame(rows, schema):
        return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)

    got = run_ledger(frame(log + log[::7], ORDER_LOG), frame(customers, CUSTOMERS), PAYMENT)
    expected = [{"seq": r["seq"], "_a": r["a"], "_r": r["r"]} for r in model.ledger(log, customers, model.PAY)]
    assert_same_rows(spark_rows(got.where("_o = 1")), expected, ["seq"], ["_a", "_r"])


def test_stranded_holds_match_model(spark, folder, inputs):
    log, customers, products = inputs
    pay_rows, stk_rows, _, _, _ = model.burst(log, customers, products)
    pay, stk = model.replies_of(pay_rows), model.replies_of(stk_rows)
    paired = model.pairs(pay, stk)
    paired_p = {p["seq"] for p, _ in paired}
    paired_s = {s["seq"] for _, s in paired}
    p_by_seq = {r["seq"]: r for r in pay}
    s_by_seq = {r["seq"]: r for r in stk}
    expected = {}
    for seq in set(p_by_seq) | set(s_by_seq):
        p, s = p_by_seq.get(seq), s_by_seq.get(seq)
        p_stranded = p is not None and p["reply"] == "ACCEPT" and seq not in paired_p
        s_stranded = s is not None and s["reply"] == "ACCEPT" and seq not in paired_s
        if p_stranded or s_stranded:
            row = p or s
            expected[seq] = (
                p["reply"] if p else None,
                s["reply"] if s else None,
                (row["price"] or 0) if p_stranded else 0,
                (row["product_count"] or 0) if s_stranded else 0,
            )
    got = {
        r["seq"]: (r["payment_reply"], r["stock_reply"], r["held_price"], r["held_count"])
        for r in spark_rows(jobs.stranded_holds(spark, folder))
    }
    assert got == expected
