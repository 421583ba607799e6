import datetime as dt
import random

import pytest

from settleflow import jobs
from tests import model
from tests.conftest import read_pandas, spark_rows

CASES = [
    ("customers", "customer_accounts", "account_edits", ("first_name", "last_name", "address"),
     ("amount_available", "amount_reserved"), ()),
    ("products", "product_stock", "stock_edits", ("code", "name", "color"),
     ("available_items", "reserved_items"), ("code", "color")),
]
METHODS = {
    "save": ("POST",),
    "replace": ("PUT",),
    "delete": ("DELETE",),
    "apply": ("POST", "PUT", "DELETE"),
}
JOBS = {
    ("customers", "save"): jobs.save_customers,
    ("customers", "replace"): jobs.replace_customers,
    ("customers", "delete"): jobs.delete_customers,
    ("customers", "apply"): jobs.apply_account_edits,
    ("products", "save"): jobs.save_products,
    ("products", "replace"): jobs.replace_products,
    ("products", "delete"): jobs.delete_products,
    ("products", "apply"): jobs.apply_stock_edits,
}


@pytest.mark.parametrize("case", CASES, ids=lambda c: c[0])
@pytest.mark.parametrize("kind", list(METHODS))
def test_edits_match_sequential_model(spark, folder, case, kind):
    who, table_name, edits_name, text, amounts, kept = case
    table = model.rows(read_pandas(folder, table_name))
    edit_rows = model.rows(read_pandas(folder, edits_name))
    expected = model.apply_edits(table, edit_rows, text, amounts, kept, METHODS[kind])
    actual = {r["id"]: r for r in spark_rows(JOBS[(who, kind)](spark, folder))}
    assert set(actual) == set(expected)
    for k, row in expected.items():
        for c in [*text, *amounts]:
            assert actual[k][c] == row[c], (k, c, actual[k][c], row[c])


def test_ledger_with_table_edits_matches_model(spark, folder):
    log = model.rows(read_pandas(folder, "order_log"))
    rows = spark_rows(jobs.ledger_with_table_edits(spark, folder))
    for (who, table_name, edits_name, text, amounts, kept), side in zip(CASES, (model.PAY, model.STK)):
        table = model.rows(read_pandas(folder, table_name))
        edit_rows = model.rows(read_pandas(folder, edits_name))
        expected = model.edited_ledger(log, table, edit_rows, side, text, amounts, kept)
        got = {r["seq"]: r for r in rows if r["ledger"] == side.name}
        assert len(got) == len(expected)
        for e in expected:
            g = got[e["seq"]]
            assert (g["reply"], g["available"], g["reserved"], g["error"]) == (e["reply"], e["a"], e["r"], e["error"]), (
                side.name, e["seq"], g, e)


def _edit_rows(seed: int, count: int, deletes: float) -> list[dict]:
    """Requests made up for the test: most name an id that an earlier one may just have issued."""
    rng = random.Random(seed)
    rows = []
    for k in range(count):
        method = "DELETE" if rng.random() < deletes else rng.choice(["POST", "PUT"])
        near = lambda: None if rng.random() < 0.2 else max(1, 3 + k // 2 + rng.randint(-4, 4))
        rows.append({"edit_seq": k + 1, "ts": dt.datetime(2024, 1, 1, tzinfo=dt.UTC) + dt.timedelta(seconds=k),
                     "method": method, "target_id": near(), "id": near(), "first_name": f"n{k}", "last_name": None,
                     "address": "a" * (256 if rng.random() < 0.05 else 3), "amount_available": k, "amount_reserved": None})
    return rows
