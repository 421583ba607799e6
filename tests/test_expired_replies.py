"""Expired replies against a walk through the reply log, one reply at a time."""

import pytest

from settleflow import jobs
from tests import model
from tests.conftest import read_pandas, spark_rows

WINDOW = (24 * 3600 + 10) * 1_000_000


def expired_one_by_one(log):
    log = sorted({r["seq"]: r for r in log}.values(), key=lambda r: r["seq"])
    newest, waiting, paired = 0, {}, set()
    for r in log:
        ts = model.micros(r["ts"])
        newest = max(newest, ts)
        if r["key"] is None or ts < newest - WINDOW:
            continue
        for topic, other_ts, seq in waiting.get(r["key"], []):
            if topic != r["topic"] and abs(ts - other_ts) <= 10_000_000 and other_ts >= newest - WINDOW:
                paired |= {r["seq"], seq}
        waiting.setdefault(r["key"], []).append((r["topic"], ts, r["seq"]))
    return {r["seq"]: r for r in log if r["seq"] not in paired and model.micros(r["ts"]) < newest - WINDOW}


@pytest.mark.parametrize("parts", [1, 4])
def test_every_cut_of_the_log_gives_the_same_report(spark, folder, parts):
    expected = expired_one_by_one(model.rows(read_pandas(folder, "reply_log")))
    got = spark_rows(jobs.stream_expired_replies(spark, folder, parts))
    assert len(got) == len(expected) > 0
    for r in got:
        e = expected[r["seq"]]
        assert (r["topic"], r["key"], r["status"], model.micros(r["ts"])) == (e["topic"], e["key"], e["status"], model.micros(e["ts"]))


def test_recovery_repeats_nothing(spark, folder, tmp_path):
    rows = [sorted(map(tuple, jobs.recover_settlement(spark, folder, str(tmp_path)).collect())) for _ in range(2)]
    assert rows[0] == rows[1]
    stored = spark.read.parquet(str(tmp_path / "verdict_log"))
    missing = jobs.verdict_audit(spark, folder).where("outcome = 'not_recorded'")
    assert sorted(r.key for r in stored.collect()) == sorted(r.key for r in missing.collect())
