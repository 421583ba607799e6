import datetime as dt

from settleflow import jobs
from settleflow.operators import generate, intake
from settleflow.operators.conform import edit_violations, table_violations
from settleflow.schemas import  ORDER_LOG, ORDER_REQUESTS
from tests.conftest import read_pandas


def test_assign_ids_are_consecutive_in_arrival_order(spark, folder):
    got = {r["request_id"]: r["id"] for r in jobs.assign_ids(spark, folder).collect()}
    req = read_pandas(folder, "order_requests").drop_duplicates("request_id")
    ordered = sorted(req.to_dict("records"), key=lambda r: (r["received_at"], r["request_id"].encode()))
    assert got == {r["request_id"]: i + 1 for i, r in enumerate(ordered)}


def test_submit_continues_numbering_and_is_idempotent(spark, tmp_path):
    # log rows and requests below are made up for the test
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [(5, 40, t0, 40, 1, 1, 1, 1, "NEW", None), (9, None, t0, None, 1, 1, 1, 1, "NEW", None)], ORDER_LOG
    )
    # two requests with tied arrival times, one repeated row, one without price
    reqs = spark.createDataFrame(
        [
            ("b", t0, 77, 1, 2, 3, None, None, None),
            ("a", t0, None, 4, 5, None, 10, "NEW", None),
            ("a", t0, None, 4, 5, None, 10, "NEW", None),
            ("c", t0 + dt.timedelta(seconds=1), None, 6, 7, 1, 1, "NEW", None),
        ],
        ORDER_REQUESTS,
    )
    state = str(tmp_path / "intake")
    first = {r["key"]: r.asDict() for r in intake.submit(spark, reqs, log, state).collect()}
    assert sorted(first) == [41, 42, 43]
    assert first[41]["customer_id"] == 4 and first[41]["seq"] == 10 and first[41]["product_count"] == 0
    assert first[42]["customer_id"] == 1 and first[42]["status"] is None and first[42]["price"] == 0
    assert first[43]["seq"] == 12
    assert intake.submit(spark, reqs, log, state).count() == 0
    more = reqs.union(spark.createDataFrame([("d", t0, None, 8, 8, 1, 1, "NEW", None)], ORDER_REQUESTS))
    again = intake.submit(spark, more, log, state).collect()
    assert [(r["key"], r["seq"]) for r in again] == [(44, 13)]


def test_generators_do_not_depend_on_partitioning(spark):
    a = generate.generate_customers(spark, 50, 7, 100).collect()
    b = generate.generate_customers(spark, 50, 7, 100).repartition(7).orderBy("id").collect()
    assert a == b
    assert [r["id"] for r in a] == list(range(101, 151))
    for r in a:
        assert 0 <= r["amount_available"] <= 999 and r["amount_reserved"] == 0
        assert 0 < len(r["first_name"]) <= 255 and 0 < len(r["address"]) <= 255
    orders = generate.generate_orders(spark, 200, 3, 10, 20).collect()
    assert [r["key"] for r in orders] == list(range(11, 211))
    for r in orders:
        assert 1 <= r["customer_id"] <= 100 and 1 <= r["product_id"] <= 100
        assert 1 <= r["product_count"] <= 5 and r["price"] == 100 * r["product_count"]
    products = generate.generate_products(spark, 30, 1, 0).collect()
    assert len({r["id"] for r in products}) == 30


def test_publish_records_decode_back_to_replies(spark, folder):
    import json

    recs = jobs.publish_payment_replies(spark, folder).collect()
    ledger = {r["seq"]: r for r in jobs.payment_ledger(spark, folder).collect() if r["reply"] is not None}
    assert len(recs) == len(ledger)
    for r in recs[:200]:
        value = json.loads(r["value"])
        assert set(value) == {"id", "customerId", "productId", "productCount", "price", "status", "source"}
        assert value["status"] in ("ACCEPT", "REJECT")
        if value["id"] is None:
            assert r["key"] is None
        else:
            assert int.from_bytes(r["key"], "big", signed=True) == value["id"]
