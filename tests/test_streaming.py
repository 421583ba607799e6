import datetime as dt
import os
import time

from pyspark.sql import functions as F

from settleflow import jobs
from settleflow.operators.ledger import STOCK
from settleflow.sources.tables import Tables, read_table
from tests.conftest import assert_same_rows, data_folder, spark_rows


def _split_log(spark, folder, dest, parts):
    """Copy the order log into ``parts`` files in seq order, one write per file."""
    log = Tables(spark, folder).order_log
    bounds = log.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    os.makedirs(dest, exist_ok=True)
    chunks = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("seq") <= edges[i + 1])
        chunk = os.path.join(dest, f"chunk{i:03d}")
        log.where(cond).coalesce(1).write.parquet(chunk)
        chunks.append(chunk)
    return chunks


def test_stream_stock_ledger_job_equals_batch(spark, folder):
    got = spark_rows(jobs.stream_stock_ledger(spark, folder))
    expected = spark_rows(jobs.stock_ledger(spark, folder))
    cols = ["id", "product_id", "status", "reply", "available_items", "reserved_items", "error"]
    assert_same_rows(got, expected, ["seq"], cols)
    assert STOCK.name == "STOCK"


def _by(rows, key):
    return sorted(rows, key=lambda r: tuple((r[k] is None, r[k]) for k in key))


def test_stream_reply_join_equals_batch_verdicts(spark, folder):
    got = spark_rows(jobs.stream_reply_join(spark, folder))
    expected = spark_rows(jobs.reply_verdicts(spark, folder))
    cols = ["id", "customer_id", "product_id", "product_count", "price", "status", "source", "ts"]
    assert_same_rows(got, expected, ["payment_seq", "stock_seq"], cols)


def test_late_replies_never_duplicate_or_alter(spark, folder):
    got = spark_rows(jobs.stream_late_replies(spark, folder))
    expected = {(r["payment_seq"], r["stock_seq"]): r for r in spark_rows(jobs.reply_verdicts(spark, folder))}
    keys = [(r["payment_seq"], r["stock_seq"]) for r in got]
    assert len(keys) == len(set(keys))
    for r in got:
        assert r == expected[(r["payment_seq"], r["stock_seq"])]


def test_stream_order_state_equals_batch_view(spark, folder):
    got = spark_rows(jobs.stream_latest_order_state(spark, folder))
    expected = spark_rows(jobs.latest_order_state(spark, folder))
    cols = ["seq", "ts", "id", "customer_id", "product_id", "product_count", "price", "status", "source"]
    assert_same_rows(got, expected, ["key"], cols)
    assert jobs.scan_order_state(spark, folder).count() == len(expected)


def test_stream_ingest_equals_batch_decode(spark, folder):
    got = spark_rows(jobs.stream_ingest_orders(spark, folder))
    expected = []
    for topic, job in (("orders", jobs.ingest_orders), ("payment-orders", jobs.ingest_payment_replies),
                       ("stock-orders", jobs.ingest_stock_replies)):
        expected += [dict(r, topic=topic) for r in spark_rows(job(spark, folder))]
    cols = ["key", "ts", "id", "customer_id", "product_id", "product_count", "price", "status", "source"]
    assert_same_rows(got, expected, ["topic", "partition", "offset"], cols)


def _replay_in_two_steps(spark, table, order_col, tmp_path, parts=4):
    """Write ``table`` as seq-ordered parts; return (source folder, move-in function)."""
    from settleflow.sources.sinks import write_in_order

    staged = write_in_order(table, order_col, parts, str(tmp_path / "staged"))
    src = tmp_path / "src"
    src.mkdir()

    def move(paths):
        for p in paths:
            os.rename(p, str(src / os.path.basename(p)))

    return str(src), staged, move


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    single = data_folder("sf0.001")
    for name in ("order_log", "reply_log", "topic_records", "customer_accounts"):
        read_table(spark, single, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.stream_payment_ledger, jobs.stream_reply_join, jobs.stream_latest_order_state, jobs.stream_ingest_orders):
        assert job(spark, str(tmp_path)).count() == job(spark, single).count() > 0


def test_rerun_writes_nothing_twice(spark, tmp_path):
    folder, out = data_folder("sf0.001"), str(tmp_path)
    for job in (jobs.publish_payment_replies, jobs.publish_stock_replies, jobs.publish_verdicts, jobs.persist_verdicts):
        first = job(spark, folder, out).count()
        assert job(spark, folder, out).count() == first > 0
    assert jobs.scan_orders(spark, folder, out).count() == first
    assert jobs.submit_orders(spark, folder, out).count() > 0
    assert jobs.submit_orders(spark, folder, out).count() == 0
    generated = {r.id for r in jobs.generate_orders(spark, folder, out=out).select("key").withColumnRenamed("key", "id").collect()}
    issued = {r.id for r in spark.read.parquet(os.path.join(out, "batches")).where("request_id IS NOT NULL").select("id").collect()}
    assert generated and not generated & issued
