"""Checks on physical plans: no cartesian products, pushdown to the scan, Python only where intended."""

from settleflow import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_products_or_nested_loops(spark, folder):
    for job in (jobs.order_verdicts, jobs.reply_verdicts, jobs.unmatched_replies, jobs.saga_customer_balances,
                jobs.stranded_holds, jobs.customer_lookup_join, jobs.latest_order_state):
        plan = _plan(job(spark, folder))
        assert "CartesianProduct" not in plan, job.__name__
        assert "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_filters_and_columns_reach_the_scan(spark, folder):
    plan = _plan(jobs.payment_reserve(spark, folder))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,NEW)" in plan
    scan = _plan(jobs.customer_by_id(spark, folder))
    assert "ReadSchema: struct<target_id:bigint>" in scan


def test_python_runs_only_in_the_fold(spark, folder):
    plan = _plan(jobs.order_verdicts(spark, folder))
    assert plan.count("MapInArrow") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for job in (jobs.reply_verdicts, jobs.latest_order_state, jobs.ingest_rejects, jobs.payment_commit):
        plan = _plan(job(spark, folder))
        assert "Python" not in plan and "MapInArrow" not in plan, job.__name__


def test_results_do_not_depend_on_the_session_time_zone(spark, folder):
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    def digest(df):
        cols = [
            F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
            for f in df.schema.fields
        ]
        d = df.select(*cols)
        return tuple(d.select(F.bit_xor(F.xxhash64(*d.columns)), F.count(F.lit(1))).collect()[0])

    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([digest(job(spark, folder)) for job in (jobs.order_verdicts, jobs.daily_settlement)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
