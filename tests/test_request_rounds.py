import pandas as pd
import pytest

from settleflow import jobs
from settleflow.plans.request_rounds import closing_tables, finished_rounds, settle_requests
from settleflow.sources.tables import Tables
from tests import model
from tests.conftest import read_pandas, spark_rows


def _numbered(folder):
    """The requests as order events, in arrival order after the log."""
    log = model.distinct(model.rows(read_pandas(folder, "order_log")))
    key, seq = max(e["key"] or 0 for e in log), max(e["seq"] for e in log)
    requests = {r["request_id"]: r for r in model.rows(read_pandas(folder, "order_requests"))}
    ordered = sorted(requests.values(), key=lambda r: (r["received_at"], r["request_id"]))
    return log, [dict(r, id=key + i, seq=seq + i, ts=r["received_at"]) for i, r in enumerate(ordered, 1)]


def _expected(folder, by_day):
    """Answers and closing balances by the sequential model."""
    log, orders = _numbered(folder)
    customers, products = (model.rows(read_pandas(folder, n)) for n in ("customer_accounts", "product_stock"))
    parts = {}
    for o in orders:
        parts.setdefault(pd.Timestamp(o["ts"]).date() if by_day else None, []).append(o)
    answers = {}
    for day, events in [(None, log), *sorted(parts.items(), key=lambda p: str(p[0]))]:
        paid, stocked, verdicts, cbal, pbal = model.burst(events, customers, products)
        if events is not log:
            replies = [{r["seq"]: r["reply"] for r in side} for side in (paid, stocked)]
            decided = {v["id"]: (v["status"], v["source"]) for v in verdicts}
            for o in events:
                answers[o["request_id"]] = (day, o["id"], replies[0].get(o["seq"]), replies[1].get(o["seq"]),
                                            *decided.get(o["id"], (None, None)))
        customers = [dict(c, amount_available=cbal[c["id"]][0], amount_reserved=cbal[c["id"]][1]) for c in customers]
        products = [dict(p, available_items=pbal[p["id"]][0], reserved_items=pbal[p["id"]][1]) for p in products]
    return answers, customers, products


def _answers(df):
    rows = spark_rows(df)
    found = {r["request_id"]: (r.get("day"), r["id"], r["payment_reply"], r["stock_reply"], r["status"], r["source"])
             for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("by_day", [False, True], ids=["at once", "by day"])
def test_answers_and_tables_match_the_model(spark, folder, tmp_path, by_day):
    job = jobs.settle_requests_daily if by_day else jobs.settle_new_orders
    answers, customers, products = _expected(folder, by_day)
    assert _answers(job(spark, folder, str(tmp_path))) == answers
    rounds = finished_rounds(spark, str(tmp_path))
    for table, expected in zip(closing_tables(spark, rounds[-1]), (customers, products), strict=True):
        assert {r["id"]: r for r in spark_rows(table)} == {r["id"]: r for r in expected}
    assert _answers(job(spark, folder, str(tmp_path))) == answers
    assert finished_rounds(spark, str(tmp_path)) == rounds
    stored = {r["id"]: r["status"] for r in spark_rows(spark.read.parquet(str(tmp_path / "orders")))}
    assert stored == {a[1]: a[4] for a in answers.values() if a[2] and a[3]}


def test_further_requests_build_on_earlier_ones(spark, folder, tmp_path):
    t = Tables(spark, folder)
    last = max(o["ts"] for o in _numbered(folder)[1]).date()
    early = t.order_requests.where(f"received_at < timestamp'{last} 00:00:00'")
    settle = lambda requests: _answers(settle_requests(
        spark, requests, t.order_log, t.customer_accounts, t.product_stock, str(tmp_path), by_day=True))
    first = settle(early)
    both = settle(t.order_requests)
    assert first and first.items() < both.items()
    assert both == _expected(folder, True)[0]
