import pandas as pd
import pytest

from settleflow import jobs
from tests.conftest import data_folder, read_pandas, spark_rows


@pytest.fixture(scope="module")
def small():
    return data_folder("sf0.001")


def test_released_holds_keep_totals(spark, small, tmp_path):
    totals = {(r["ledger"], r["entity_id"]): r["closing_total"] for r in spark_rows(jobs.ledger_reconciliation(spark, small))}
    holds = spark_rows(jobs.stranded_holds(spark, small))
    rows = spark_rows(jobs.release_stranded_holds(spark, small, str(tmp_path)))
    assert {(r["ledger"], r["entity_id"]): r["available"] + r["reserved"] for r in rows} == totals
    known = set(read_pandas(small, "customer_accounts")["id"])
    assert sum(r["released"] for r in rows if r["ledger"] == "PAYMENT") == sum(
        h["held_price"] for h in holds if h["customer_id"] in known)
    written = spark.read.parquet(str(tmp_path / "releases")).count()
    jobs.release_stranded_holds(spark, small, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "releases")).count() == written > 0


def test_verdict_audit_against_pandas(spark, small):
    verdicts = pd.DataFrame(spark_rows(jobs.reply_verdicts(spark, small)))
    last = verdicts.sort_values(["ts", "payment_seq", "stock_seq"]).groupby("id").tail(1)
    expected = {r.id: (r.status, r.source) for r in last.itertuples()}
    log = read_pandas(small, "order_log")
    log = log[log["key"].notna() & log["status"].isin(["CONFIRMED", "REJECTED", "ROLLBACK"])]
    recorded = {int(r.key): (r.status, r.source) for r in log.sort_values("seq").groupby("key").tail(1).itertuples()}
    rows = spark_rows(jobs.verdict_audit(spark, small))
    assert {r["key"] for r in rows} == set(expected) | set(recorded) and len(rows) == len({r["key"] for r in rows})
    for r in rows:
        a, b = expected.get(r["key"]), recorded.get(r["key"])
        same = a and b and all(x == y or (pd.isna(x) and pd.isna(y)) for x, y in zip(a, b, strict=True))
        assert r["outcome"] == ("no_replies" if a is None else "not_recorded" if b is None else "same" if same else "different")


def test_daily_sales_add_up_to_the_verdicts(spark, small, tmp_path):
    sales = spark_rows(jobs.daily_product_sales(spark, small))
    orders = spark_rows(jobs.persist_verdicts(spark, small, str(tmp_path)))
    sold = [o for o in orders if o["status"] == "CONFIRMED"]
    assert sum(s["orders_sold"] for s in sales) == len(sold)
    assert sum(s["revenue"] for s in sales) == sum(o["price"] for o in sold)
    assert sum(s["units_sold"] for s in sales) == sum(o["product_count"] for o in sold)


def test_new_orders_keep_their_answers(spark, small, tmp_path):
    first = spark_rows(jobs.settle_new_orders(spark, small, str(tmp_path)))
    again = spark_rows(jobs.settle_new_orders(spark, small, str(tmp_path)))
    by_id = lambda rows: sorted(rows, key=lambda r: r["id"])
    assert by_id(first) == by_id(again)
    assert {r["request_id"] for r in first} == set(read_pandas(small, "order_requests")["request_id"])


def test_topic_settlement_pairs_each_record_in_reach(spark, small):
    rows = spark_rows(jobs.settle_order_topic(spark, small))
    events = {(r["partition"], r["offset"]): r for r in spark_rows(jobs.ingest_orders(spark, small))}
    for r in rows:
        pay, stock = (events[r[f"{side}_partition"], r[f"{side}_offset"]] for side in ("payment", "stock"))
        assert pay["id"] == stock["id"] == r["id"] and abs(pay["ts"] - stock["ts"]) <= pd.Timedelta(seconds=10)
        assert r["price"] == pay["price"] and r["ts"] == max(pay["ts"], stock["ts"])
