"""Ready-to-run jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``order_log``, ``reply_log``, ``topic_records``, ``customer_accounts``,
``product_stock``, ``account_edits``, ``stock_edits``, ``order_requests``)
and returns its result as a DataFrame. Jobs that also write outputs (new
table snapshots, the orders table, logs, reject and dead-letter tables) put
them in a fresh folder under the session's checkpoint folder and return the
result as read back from what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.operators import conform, edits, generate, intake, replies, views
from settleflow.operators.ledger import PAYMENT, STOCK, closing_balances, ledger_rows, run_ledger
from settleflow.operators.numbering import number_rows
from settleflow.plans import daily, delays, edited_ledgers, followups, recovery, reports, request_rounds, serial, settlement
from settleflow.sources import sinks, topics
from settleflow.sources.tables import Tables
from settleflow.sources.workspace import new_folder
from settleflow.schemas import CUSTOMERS, PRODUCTS, REPLY_LOG, TOPIC_RECORDS
from settleflow.streaming import expired_replies, ledger_stream, live_settlement as live, reply_stream, saga_loop

CUSTOMER_TEXT = ["first_name", "last_name", "address"]
PRODUCT_TEXT = ["code", "name", "color"]


# ---------------------------------------------------------------- settlement


def order_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which orders are confirmed, rejected or rolled back, and which side refused."""
    t = Tables(spark, folder)
    return settlement.order_verdicts(t.order_log, t.customer_accounts, t.product_stock)


def _burst(spark: SparkSession, folder: str, materialize: bool = True) -> settlement.Settlement:
    """The burst settlement of the folder's tables."""
    t = Tables(spark, folder)
    return settlement.burst_settlement(
        t.order_log, t.customer_accounts, t.product_stock, materialize=materialize
    )


def order_saga(spark: SparkSession, folder: str) -> DataFrame:
    """Burst settlement of the whole log; writes every output and returns the new verdicts.

    Outputs, each in its own folder under one run folder: the orders table
    (one verdict per order id), the new customer and product snapshots, the
    dead letters, and the verdicts appended to an order-log folder of their own.
    """
    settled = _burst(spark, folder)
    run = new_folder(spark, "order_saga")
    verdicts = sinks.write_snapshot(settled.verdicts, os.path.join(run, "verdicts"), sort_by=None)
    sinks.append_new_keys(_orders_rows(verdicts), os.path.join(run, "orders"), "id")
    sinks.write_snapshot(settled.customers, os.path.join(run, "customer_accounts"))
    sinks.write_snapshot(settled.products, os.path.join(run, "product_stock"))
    sinks.write_snapshot(reports.dead_letters(settled), os.path.join(run, "dead_letters"), sort_by=None)
    sinks.append_log(
        topics.verdict_records(verdicts, with_origin=True),
        os.path.join(run, "verdict_log"),
        ["payment_seq", "stock_seq"],
    )
    settled.release()
    return verdicts


def _orders_rows(verdicts: DataFrame) -> DataFrame:
    """One row per verdict id: the verdict with the greatest ts, payment_seq, stock_seq."""
    order = F.struct("ts", "payment_seq", "stock_seq")
    body = F.struct("customer_id", "product_id", "product_count", "price", "status", "source")
    return (
        verdicts.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(body, order).alias("_v"))
        .select("id", "_v.*")
    )


def persist_verdicts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the burst verdicts in the orders table below ``out``, skipping ids already stored."""
    settled = _burst(spark, folder)
    path = os.path.join(out or new_folder(spark, "orders"), "orders")
    stored = sinks.append_new_keys(_orders_rows(settled.verdicts), path, "id")
    settled.release()
    return stored


def scan_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every verdict of the orders table below ``out``; without one, of a table that the burst settlement fills."""
    path = os.path.join(out, "orders") if out else None
    if path and sinks.folder_exists(spark, path):
        return spark.read.parquet(path)
    return persist_verdicts(spark, folder, out)


def saga_customer_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Customer table after the burst settlement (the payment fold feeds both closing balances and pairs)."""
    return _burst(spark, folder).customers


def saga_product_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Product table after the burst settlement."""
    return _burst(spark, folder).products


def saga_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of burst verdicts per status and refusing side."""
    return reports.outcome_counts(_burst(spark, folder, materialize=False).verdicts)


def stranded_holds(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose accepted hold takes part in no verdict pair, with the amounts left held."""
    return reports.stranded_holds(_burst(spark, folder))


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Opening and closing totals per entity and what was consumed, for audit."""
    t = Tables(spark, folder)
    settled = settlement.burst_settlement(t.order_log, t.customer_accounts, t.product_stock, materialize=True)
    return reports.reconciliation(t.order_log, t.customer_accounts, t.product_stock, settled)


def flow_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Record counts per stage of one burst settlement."""
    t = Tables(spark, folder)
    settled = settlement.burst_settlement(t.order_log, t.customer_accounts, t.product_stock, materialize=True)
    return reports.flow_counts(t.order_log, settled)


# ---------------------------------------------------------------- ledgers


def payment_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The customer ledger: reply and balances after every event, in log order per customer."""
    t = Tables(spark, folder)
    return ledger_rows(run_ledger(t.order_log, t.customer_accounts, PAYMENT), PAYMENT)


def stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The product ledger: reply and stock counts after every event, in log order per product."""
    t = Tables(spark, folder)
    return ledger_rows(run_ledger(t.order_log, t.product_stock, STOCK), STOCK)


def payment_reserve(spark: SparkSession, folder: str) -> DataFrame:
    """Reservation decisions of NEW events against customers' free money."""
    t = Tables(spark, folder)
    return settlement.reservations(t.order_log, t.customer_accounts, PAYMENT)


def stock_reserve(spark: SparkSession, folder: str) -> DataFrame:
    """Reservation decisions of NEW events against products' free units."""
    t = Tables(spark, folder)
    return settlement.reservations(t.order_log, t.product_stock, STOCK)


def payment_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Customer table with the logged CONFIRMED verdicts spent."""
    t = Tables(spark, folder)
    return views.apply_log_verdicts(t.customer_accounts, t.order_log, PAYMENT, "commit")


def payment_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Customer table with the logged rollbacks not caused by payment released."""
    t = Tables(spark, folder)
    return views.apply_log_verdicts(t.customer_accounts, t.order_log, PAYMENT, "rollback")


def stock_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Product table with the logged CONFIRMED verdicts consumed."""
    t = Tables(spark, folder)
    return views.apply_log_verdicts(t.product_stock, t.order_log, STOCK, "commit")


def stock_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Product table with the logged rollbacks not caused by stock restocked."""
    t = Tables(spark, folder)
    return views.apply_log_verdicts(t.product_stock, t.order_log, STOCK, "rollback")


def ledger_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Events either ledger skipped, with the reason."""
    return reports.dead_letters(_burst(spark, folder, materialize=False))


def customer_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Customer balances after every event the payment ledger applied."""
    rows = payment_ledger(spark, folder)
    return rows.where(F.col("error").isNull()).select("seq", "customer_id", "amount_available", "amount_reserved")


def product_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Product counts after every event the stock ledger applied."""
    rows = stock_ledger(spark, folder)
    return rows.where(F.col("error").isNull()).select("seq", "product_id", "available_items", "reserved_items")


def persist_customer_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer table with the payment ledger's latest balances as a new snapshot."""
    t = Tables(spark, folder)
    folded = run_ledger(t.order_log, t.customer_accounts, PAYMENT, emit_closing=True)
    table = settlement.with_closing(t.customer_accounts, closing_balances(folded, PAYMENT), PAYMENT)
    return sinks.write_snapshot(table, os.path.join(new_folder(spark, "customers"), "customer_accounts"))


def persist_product_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product table with the stock ledger's latest counts as a new snapshot."""
    t = Tables(spark, folder)
    folded = run_ledger(t.order_log, t.product_stock, STOCK, emit_closing=True)
    table = settlement.with_closing(t.product_stock, closing_balances(folded, STOCK), STOCK)
    return sinks.write_snapshot(table, os.path.join(new_folder(spark, "products"), "product_stock"))


# ---------------------------------------------------------------- replies


def reply_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Payment and stock reply pairs of one order sent within ten seconds."""
    return replies.reply_interval_join(Tables(spark, folder).reply_log)


def reply_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of captured reply pairs; pairs with a null status go to a reject folder."""
    verdicts, rejects = replies.reply_verdicts_with_rejects(Tables(spark, folder).reply_log)
    sinks.write_snapshot(rejects, os.path.join(new_folder(spark, "reply_rejects"), "rejects"), sort_by=None)
    return verdicts


def unmatched_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Replies with no reply of the other side within ten seconds."""
    return replies.unmatched_replies(Tables(spark, folder).reply_log)


# ---------------------------------------------------------------- views and lookups


def customer_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with its customer's stored row and a found flag."""
    t = Tables(spark, folder)
    cols = [*CUSTOMER_TEXT, "amount_available", "amount_reserved"]
    return views.lookup_join(t.order_log, t.customer_accounts, PAYMENT, cols)


def product_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with its product's stored row and a found flag."""
    t = Tables(spark, folder)
    cols = [*PRODUCT_TEXT, "available_items", "reserved_items"]
    return views.lookup_join(t.order_log, t.product_stock, STOCK, cols)


def latest_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Last record per order key; deleted keys left out."""
    return views.latest_order_state(Tables(spark, folder).order_log)


def open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose latest record is a plain NEW submission."""
    return views.open_orders(Tables(spark, folder).order_log)


def customer_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Customers named as targets by the edit requests."""
    t = Tables(spark, folder)
    return views.rows_by_id(t.customer_accounts, t.account_edits.select(F.col("target_id").alias("id")))


def product_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Products named as targets by the edit requests."""
    t = Tables(spark, folder)
    return views.rows_by_id(t.product_stock, t.stock_edits.select(F.col("target_id").alias("id")))


def scan_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table as stored."""
    return Tables(spark, folder).customer_accounts


def scan_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product table as stored."""
    return Tables(spark, folder).product_stock


# ---------------------------------------------------------------- topics


def _ingest(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Typed rows of one topic; unreadable records of that topic go to a reject folder."""
    records = Tables(spark, folder).topic_records.where(F.col("topic") == topic)
    typed, rejects = topics.decode_records(records)
    sinks.write_snapshot(rejects, os.path.join(new_folder(spark, "ingest_rejects"), topic), sort_by=None)
    return typed.drop("topic")


def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the order topic; unreadable records go to a reject folder."""
    return _ingest(spark, folder, topics.ORDERS_TOPIC)


def ingest_payment_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the payment reply topic."""
    return _ingest(spark, folder, topics.PAYMENT_TOPIC)


def ingest_stock_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the stock reply topic."""
    return _ingest(spark, folder, topics.STOCK_TOPIC)


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records of any topic that cannot be read as an order, kept as received."""
    return topics.ingest_rejects(Tables(spark, folder).topic_records)


def _publish_replies(spark: SparkSession, folder: str, side, out: str | None) -> DataFrame:
    """Append one side's replies as keyed records to the reply log below ``out``; returns the log."""
    t = Tables(spark, folder)
    entities = t.customer_accounts if side is PAYMENT else t.product_stock
    folded = run_ledger(t.order_log, entities, side)
    records = topics.reply_records(settlement.replies_of(folded), side.topic, with_origin=True)
    path = os.path.join(out or new_folder(spark, "reply_log"), side.topic)
    return sinks.append_log(records, path, ["topic", "origin_seq"]).drop("origin_seq")


def publish_payment_replies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every payment reply as a keyed record, appended once to the reply log below ``out``."""
    return _publish_replies(spark, folder, PAYMENT, out)


def publish_stock_replies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every stock reply as a keyed record, appended once to the reply log below ``out``."""
    return _publish_replies(spark, folder, STOCK, out)


def publish_verdicts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every burst verdict as a record of the order topic, appended once to the verdict log below ``out``."""
    settled = _burst(spark, folder)
    records = topics.verdict_records(settled.verdicts, with_origin=True)
    path = os.path.join(out or new_folder(spark, "verdict_log"), "orders")
    log = sinks.append_log(records, path, ["payment_seq", "stock_seq"]).drop("payment_seq", "stock_seq")
    settled.release()
    return log


# ---------------------------------------------------------------- table maintenance


def _edit_job(spark: SparkSession, folder: str, kind: str, methods: tuple[str, ...]) -> DataFrame:
    """Apply edit requests of ``methods`` and write the next snapshot plus a report of refused edits."""
    t = Tables(spark, folder)
    if kind == "customers":
        table, edit_rows, spec = t.customer_accounts, t.account_edits, edits.CUSTOMER_TABLE
    else:
        table, edit_rows, spec = t.product_stock, t.stock_edits, edits.PRODUCT_TABLE
    run = new_folder(spark, f"{spec.name}_edits")
    if methods == ("DELETE",):
        result = edits.delete_rows(table, edit_rows)
    else:
        result = edits.apply_edits(table, edit_rows, spec, methods=methods)
        refused = edits.refused_edits(edit_rows.where(F.col("method").isin(*methods)), spec)
        sinks.write_snapshot(refused, os.path.join(run, "refused"), sort_by=None)
    return sinks.write_snapshot(result, os.path.join(run, spec.name))


def save_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer table after the save requests, as a new snapshot."""
    return _edit_job(spark, folder, "customers", ("POST",))


def save_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product table after the save requests, as a new snapshot."""
    return _edit_job(spark, folder, "products", ("POST",))


def replace_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer table after the replace requests, as a new snapshot."""
    return _edit_job(spark, folder, "customers", ("PUT",))


def replace_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product table after the replace requests, as a new snapshot."""
    return _edit_job(spark, folder, "products", ("PUT",))


def delete_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer table after the delete requests, as a new snapshot."""
    return _edit_job(spark, folder, "customers", ("DELETE",))


def delete_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product table after the delete requests, as a new snapshot."""
    return _edit_job(spark, folder, "products", ("DELETE",))


def apply_account_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Customer table after every save, replace and delete in arrival order."""
    return _edit_job(spark, folder, "customers", ("POST", "PUT", "DELETE"))


def apply_stock_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Product table after every save, replace and delete in arrival order."""
    return _edit_job(spark, folder, "products", ("POST", "PUT", "DELETE"))


def conform_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Check both tables and the edit bodies; write valid rows and the violation report."""
    t = Tables(spark, folder)
    parts = [
        conform.table_violations(t.customer_accounts, "customer_accounts", edits.CUSTOMER_TABLE),
        conform.table_violations(t.product_stock, "product_stock", edits.PRODUCT_TABLE),
        conform.edit_violations(t.account_edits, "account_edits", edits.CUSTOMER_TABLE),
        conform.edit_violations(t.stock_edits, "stock_edits", edits.PRODUCT_TABLE),
    ]
    violations = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).distinct()
    run = new_folder(spark, "conform")
    for name, table, spec in (
        ("customer_accounts", t.customer_accounts, edits.CUSTOMER_TABLE),
        ("product_stock", t.product_stock, edits.PRODUCT_TABLE),
    ):
        conform.valid_rows(table, spec).write.mode("ignore").parquet(os.path.join(run, name))
    return sinks.write_snapshot(violations, os.path.join(run, "violations"), sort_by=None)


# ---------------------------------------------------------------- intake and generators


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive ids from 1 for the waiting requests in arrival order."""
    return intake.assign_ids(Tables(spark, folder).order_requests)


def submit_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Number the waiting requests after the log and append them to the intake folder ``out``."""
    t = Tables(spark, folder)
    return intake.submit(spark, t.order_requests, t.order_log, out or new_folder(spark, "intake"))


def order_log_union(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log followed by the newly submitted orders, nothing removed."""
    t = Tables(spark, folder)
    return t.order_log.unionByName(submit_orders(spark, folder))


SAMPLE_ORDERS, SAMPLE_CUSTOMERS, SAMPLE_PRODUCTS, SEED = 50, 20, 100, 42


def generate_orders(
    spark: SparkSession, folder: str, n: int = SAMPLE_ORDERS, seed: int = SEED, out: str | None = None
) -> DataFrame:
    """``n`` generated orders, appended to the intake folder ``out`` under ids that no submission shares."""
    return intake.append_generated(
        spark, lambda key, seq: generate.generate_orders(spark, n, seed, key, seq), Tables(spark, folder).order_log,
        out or new_folder(spark, "intake"))


def _generate_entities(spark, folder, name, make, n, seed) -> DataFrame:
    """Generate new rows after the table's greatest id and write the grown table."""
    table = getattr(Tables(spark, folder), name)
    mark = int(table.agg(F.max("id")).collect()[0][0] or 0)
    rows = make(spark, n, seed, mark)
    run = new_folder(spark, f"generated_{name}")
    written = sinks.write_snapshot(rows, os.path.join(run, "new_rows"))
    sinks.write_snapshot(table.unionByName(written), os.path.join(run, name))
    return written


def generate_customers(spark: SparkSession, folder: str, n: int = SAMPLE_CUSTOMERS, seed: int = SEED) -> DataFrame:
    """``n`` generated customers after the greatest id, also appended to a new table snapshot."""
    return _generate_entities(spark, folder, "customer_accounts", generate.generate_customers, n, seed)


def generate_products(spark: SparkSession, folder: str, n: int = SAMPLE_PRODUCTS, seed: int = SEED) -> DataFrame:
    """``n`` generated products after the greatest id, also appended to a new table snapshot."""
    return _generate_entities(spark, folder, "product_stock", generate.generate_products, n, seed)


# ---------------------------------------------------------------- other schedules


def order_saga_serial(spark: SparkSession, folder: str) -> DataFrame:
    """Serial settlement: verdicts, with the final customer and product snapshots written."""
    t = Tables(spark, folder)
    result = serial.serial_settlement(t.order_log, t.customer_accounts, t.product_stock)
    run = new_folder(spark, "order_saga_serial")
    sinks.write_snapshot(result.customers, os.path.join(run, "customer_accounts"))
    sinks.write_snapshot(result.products, os.path.join(run, "product_stock"))
    return sinks.write_snapshot(result.verdicts, os.path.join(run, "verdicts"), sort_by=None)


def daily_settlement(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Burst settlement once per UTC day below ``out``, each day starting from the previous day's tables.

    All days' verdicts also go to the orders table there, one row for each order id.
    """
    t = Tables(spark, folder)
    out = out or new_folder(spark, "daily")
    verdicts = daily.daily_settlement(spark, t.order_log, t.customer_accounts, t.product_stock, out)
    sinks.append_new_keys(_orders_rows(verdicts), os.path.join(out, "orders"), "id")
    return verdicts


# ---------------------------------------------------------------- streaming


def _stream_ledger(spark: SparkSession, folder: str, side) -> DataFrame:
    """Run one side's streaming ledger over the order log until it has caught up."""
    t = Tables(spark, folder)
    entities = t.customer_accounts if side is PAYMENT else t.product_stock
    run = new_folder(spark, f"stream_{side.name.lower()}_ledger")
    events = ledger_stream.read_log_in_parts(spark, folder, run)
    return ledger_stream.run_ledger_stream(
        spark, events, entities, side, os.path.join(run, "out"), os.path.join(run, "checkpoint")
    )


def stream_payment_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The payment ledger as a streaming query over the order log, run until caught up."""
    return _stream_ledger(spark, folder, PAYMENT)


def stream_stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The product ledger as a streaming query over the order log, run until caught up."""
    return _stream_ledger(spark, folder, STOCK)


def stream_reply_join(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts emitted by the continuous reply join over the reply log."""
    run = new_folder(spark, "stream_reply_join")
    replies = reply_stream.read_table_stream(spark, folder, "reply_log", REPLY_LOG)
    return reply_stream.run_reply_join_stream(
        spark, replies, os.path.join(run, "out"), os.path.join(run, "checkpoint")
    )


def stream_late_replies(spark: SparkSession, folder: str, parts: int = 4) -> DataFrame:
    """The reply join fed in log order over many micro-batches, so late pairs past the allowance drop."""
    run = new_folder(spark, "stream_late_replies")
    source = os.path.join(run, "source")
    sinks.write_in_order(Tables(spark, folder).reply_log, "seq", parts, source)
    replies = spark.readStream.schema(REPLY_LOG).option("maxFilesPerTrigger", 1).parquet(source + "/*")
    return reply_stream.run_reply_join_stream(
        spark, replies, os.path.join(run, "out"), os.path.join(run, "checkpoint")
    )


def _order_state_run(spark: SparkSession, folder: str) -> str:
    """Run the streaming order-state view over the order log; returns its checkpoint."""
    run = new_folder(spark, "stream_latest_order_state")
    checkpoint = os.path.join(run, "checkpoint")
    log = ledger_stream.read_log_stream(spark, folder)
    reply_stream.run_order_state_stream(spark, log, os.path.join(run, "out"), checkpoint)
    return checkpoint


def stream_latest_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """The continuously maintained latest-state view after reading the whole log."""
    return reply_stream.read_order_state(spark, _order_state_run(spark, folder))


def scan_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Values held in the view's state store, without their keys, from every partition."""
    state = reply_stream.read_order_state(spark, _order_state_run(spark, folder))
    return state.select("id", "customer_id", "product_id", "product_count", "price", "status", "source")


def stream_ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of all three topics decoded by the continuous ingest, tagged with their topic."""
    run = new_folder(spark, "stream_ingest")
    records = reply_stream.read_table_stream(spark, folder, "topic_records", TOPIC_RECORDS)
    typed, _ = reply_stream.run_ingest_stream(
        spark, records, os.path.join(run, "out"), os.path.join(run, "checkpoint")
    )
    return typed


def stream_order_saga(spark: SparkSession, folder: str) -> DataFrame:
    """The settlement loop as three linked streaming queries, drained once; returns its verdicts."""
    t = Tables(spark, folder)
    loop = saga_loop.SagaLoop(
        spark, new_folder(spark, "stream_order_saga"), folder, t.customer_accounts, t.product_stock
    )
    return loop.drain()


def ledger_with_table_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Both ledgers while customers and products are edited; each edit reaches later events."""
    t = Tables(spark, folder)
    return edited_ledgers.ledgers_with_table_edits(
        t.order_log, t.customer_accounts, t.account_edits, t.product_stock, t.stock_edits
    )


def hot_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Events per customer and product, their share, and whether the fold treats them as hot."""
    return reports.hot_entities(Tables(spark, folder).order_log)


def order_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions repeated under a new seq with the same key and body, next to their original."""
    return views.order_retries(Tables(spark, folder).order_log)


# ---------------------------------------------------------------- after a settlement


def daily_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """What each product sold and earned per day, and the demand that its stock could not meet."""
    return followups.daily_product_sales(_burst(spark, folder, materialize=False).verdicts, Tables(spark, folder).product_stock)


def verdict_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded verdicts compared with those that the captured replies call for."""
    t = Tables(spark, folder)
    verdicts, _ = replies.reply_verdicts_with_rejects(t.reply_log)
    return followups.verdict_audit(t.order_log, verdicts)


def saga_serial_balances(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Customer and product balances after the serial settlement, whose tables are written below ``out``."""
    t = Tables(spark, folder)
    result = serial.serial_settlement(t.order_log, t.customer_accounts, t.product_stock)
    run = out or new_folder(spark, "serial_tables")
    return followups.balance_rows(
        sinks.write_snapshot(result.customers, os.path.join(run, "customer_accounts")),
        sinks.write_snapshot(result.products, os.path.join(run, "product_stock")),
    )


def daily_closing_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The balances of every customer and product at the end of each day of the nightly settlement."""
    t = Tables(spark, folder)
    out = out or new_folder(spark, "daily")
    daily.daily_settlement(spark, t.order_log, t.customer_accounts, t.product_stock, out)
    day = F.regexp_extract(F.col("_metadata.file_path"), r"/day=([0-9-]+)/", 1).cast("date").alias("day")
    return followups.balance_rows(
        spark.read.schema(CUSTOMERS).parquet(os.path.join(out, "day=*", "customer_accounts")),
        spark.read.schema(PRODUCTS).parquet(os.path.join(out, "day=*", "product_stock")), day)


def release_stranded_holds(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Give back holds of orders that can never get a verdict: new tables, and a release record for each hold.

    Holds, records and tables go below ``out``; a repeated run reads them and releases nothing twice.
    """
    run = out or new_folder(spark, "released")
    settled = _burst(spark, folder)
    holds = sinks.snapshot_once(reports.stranded_holds(settled), os.path.join(run, "holds"), sort_by=None)
    sinks.append_log(followups.release_records(holds), os.path.join(run, "releases"), ["origin_seq", "source"])
    parts = []
    for table, side in ((settled.customers, PAYMENT), (settled.products, STOCK)):
        name = "customer_accounts" if side is PAYMENT else "product_stock"
        rows = sinks.snapshot_once(followups.released_table(table, holds, side), os.path.join(run, name))
        parts.append(rows.select(F.lit(side.name).alias("ledger"), F.col("id").alias("entity_id"), "released",
                                 F.col(side.available).alias("available"), F.col(side.reserved).alias("reserved")))
    settled.release()
    return parts[0].unionByName(parts[1])


def settle_order_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the raw order topic, run both ledgers over it in topic order, and return the verdicts.

    Topic order is time, then partition, then offset. Writes the same outputs as the settlement of a stored log.
    """
    t = Tables(spark, folder)
    events = number_rows(ingest_orders(spark, folder), ["ts", "partition", "offset"], name="seq")
    settled = settlement.burst_settlement(events, t.customer_accounts, t.product_stock, materialize=True)
    run = new_folder(spark, "order_topic")
    verdicts = sinks.write_snapshot(settled.verdicts, os.path.join(run, "verdicts"), sort_by=None)
    sinks.append_new_keys(_orders_rows(verdicts), os.path.join(run, "orders"), "id")
    sinks.write_snapshot(settled.customers, os.path.join(run, "customer_accounts"))
    sinks.write_snapshot(settled.products, os.path.join(run, "product_stock"))
    sinks.write_snapshot(reports.dead_letters(settled), os.path.join(run, "dead_letters"), sort_by=None)
    topics.verdict_records(verdicts).write.parquet(os.path.join(run, "verdict_log"))
    settled.release()
    for side in ("payment", "stock"):
        place = events.select(F.col("seq").alias(f"{side}_seq"), F.col("partition").alias(f"{side}_partition"),
                              F.col("offset").alias(f"{side}_offset"))
        verdicts = verdicts.join(place, f"{side}_seq")
    return verdicts.select("id", "payment_partition", "payment_offset", "stock_partition", "stock_offset", "customer_id",
                           "product_id", "product_count", "price", "status", "source", "ts")


def settle_new_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Number the waiting requests and decide each on what the settled log left; one answer for every request.

    All outputs go below ``out``. A repeated run changes nothing there, and further requests are settled on top of
    the earlier ones.
    """
    return _settled_requests(spark, folder, out or new_folder(spark, "new_orders"), by_day=False).drop("day")


def settle_requests_daily(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Answers to all waiting requests, settled day by day, each day on the balances that the day before left.

    Outputs below ``out`` are those of ``settle_new_orders``, with closing tables for every day.
    """
    return _settled_requests(spark, folder, out or new_folder(spark, "request_days"), by_day=True)


def _settled_requests(spark: SparkSession, folder: str, out: str, *, by_day: bool) -> DataFrame:
    t = Tables(spark, folder)
    return request_rounds.settle_requests(
        spark, t.order_requests, t.order_log, t.customer_accounts, t.product_stock, out, by_day=by_day)


def live_settlement(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Balances after the running settlement of the whole log, with every table edit reaching the orders after it.

    Below ``out`` are the orders table, the verdict log, each side's ledger rows, replies, changed balances and dead
    letters, and the closing tables. A repeated run with the same ``out`` continues where the last one stopped.
    """
    t = Tables(spark, folder)
    run = out or new_folder(spark, "live_settlement")
    tables = {PAYMENT.name: (t.customer_accounts, t.account_edits), STOCK.name: (t.product_stock, t.stock_edits)}
    loop = live.edited_settlement(spark, t.order_log, tables, run)
    sinks.append_new_keys(_orders_rows(loop.verdicts()), os.path.join(run, "orders"), "id")
    closing = []
    for side, name in ((PAYMENT, "customer_accounts"), (STOCK, "product_stock")):
        path = os.path.join(run, "closing", name)
        if not sinks.folder_exists(spark, os.path.join(path, "_SUCCESS")):
            sinks.write_snapshot(live.closing_table(loop, *tables[side.name], side), path)
        closing.append(spark.read.parquet(path))
    return followups.balance_rows(*closing)


def settlement_delays(spark: SparkSession, folder: str) -> DataFrame:
    """For every hour, how long orders waited for each reply and for their verdict, and how many never got one."""
    t = Tables(spark, folder)
    return delays.settlement_delays(t.order_log, t.reply_log)


def recover_settlement(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Balances after a crash, rebuilt from the tables' backup, the captured replies and the order log.

    Below ``out`` go both tables, the verdicts that nobody had recorded, as log records, and their rows of the orders table.
    """
    t = Tables(spark, folder)
    run = out or new_folder(spark, "recovery")
    verdicts, _ = replies.reply_verdicts_with_rejects(t.reply_log)
    missing = recovery.unrecorded_verdicts(t.order_log, verdicts).select(
        "id", "customer_id", "product_id", "product_count", "price", "status", "source", "ts")
    sinks.append_new_keys(missing.select(F.col("id").alias("key"), "*"), os.path.join(run, "verdict_log"), "key")
    missing = spark.read.parquet(os.path.join(run, "verdict_log")).drop("key")
    sinks.append_new_keys(missing.drop("ts"), os.path.join(run, "orders"), "id")
    tables = []
    for name, side in (("customer_accounts", PAYMENT), ("product_stock", STOCK)):
        path = os.path.join(run, name)
        if not sinks.folder_exists(spark, os.path.join(path, "_SUCCESS")):
            rows = recovery.recovered_table(getattr(t, name), t.reply_log, t.order_log, missing, side)
            sinks.write_snapshot(rows, path)
        tables.append(spark.read.parquet(path))
    return followups.balance_rows(*tables)


def stream_expired_replies(spark: SparkSession, folder: str, parts: int = 4) -> DataFrame:
    """Replies that expired without a partner, reported by a stream that reads the reply log in its order."""
    run = new_folder(spark, "stream_expired_replies")
    source = os.path.join(run, "source")
    sinks.write_in_order(Tables(spark, folder).reply_log, "seq", parts, source)
    rows = spark.readStream.schema(REPLY_LOG).option("maxFilesPerTrigger", 1).parquet(source + "/*")
    expired_replies.start_expired_replies(rows, os.path.join(run, "out"), os.path.join(run, "checkpoint")).awaitTermination()
    return expired_replies.read_expired(spark, os.path.join(run, "out"))
