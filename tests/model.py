"""A small sequential model of the settlement rules, used only by the tests.

It walks events one at a time with plain dictionaries, the way the rules are
stated, so the Spark operators can be compared with it on small tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd


@dataclass(frozen=True)
class SideSpec:
    name: str
    key: str
    qty: str
    available: str
    reserved: str


PAY = SideSpec("PAYMENT", "customer_id", "price", "amount_available", "amount_reserved")
STK = SideSpec("STOCK", "product_id", "product_count", "available_items", "reserved_items")

BOUND_US = 10_000_000


def rows(df: pd.DataFrame) -> list[dict]:
    out = []
    for rec in df.to_dict("records"):
        clean = {}
        for k, v in rec.items():
            if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is pd.NA:
                clean[k] = None
            elif isinstance(v, float) and v.is_integer():
                clean[k] = int(v)
            else:
                clean[k] = v
        out.append(clean)
    return out


def distinct(records: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in records:
        sig = tuple(sorted((k, str(v)) for k, v in r.items()))
        if sig not in seen:
            seen.add(sig)
            out.append(r)
    return out


def micros(ts) -> int:
    ts = pd.Timestamp(ts)
    if ts.tzinfo is None:
        ts = ts.tz_localize("UTC")
    return int(ts.value // 1000)


def step(bal, side: SideSpec, ev):
    """Apply one event to ``bal`` (dict id -> [a, r]); return (reply, a, r, error)."""
    k = ev[side.key]
    q = ev[side.qty] or 0
    status, source = ev["status"], ev["source"]
    if k not in bal:
        return None, None, None, "unknown_entity"
    a, r = bal[k]
    reply = err = None
    if status is None:
        err = "null_status"
    elif status == "ROLLBACK" and source is None:
        err = "null_source"
    elif status == "NEW":
        if q <= a:
            a, r, reply = a - q, r + q, "ACCEPT"
        else:
            reply = "REJECT"
    elif status == "CONFIRMED":
        r -= q
    elif status == "ROLLBACK" and source != side.name:
        a, r = a + q, r - q
    bal[k] = [a, r]
    return reply, a, r, err


def opening(entities: list[dict], side: SideSpec) -> dict:
    return {e["id"]: [e[side.available], e[side.reserved]] for e in entities}


def ledger(events: list[dict], entities: list[dict], side: SideSpec) -> list[dict]:
    bal = opening(entities, side)
    out = []
    for ev in sorted(distinct(events), key=lambda e: e["seq"]):
        if ev[side.key] is None:
            continue
        reply, a, r, err = step(bal, side, ev)
        out.append(dict(ev, reply=reply, a=a, r=r, error=err))
    return out


def verdict(p, s):
    if p == "ACCEPT" and s == "ACCEPT":
        return "CONFIRMED", None
    if p == "REJECT" and s == "REJECT":
        return "REJECTED", None
    if p == "REJECT":
        return "ROLLBACK", "PAYMENT"
    if s == "REJECT":
        return "ROLLBACK", "STOCK"
    return None, None


def make_verdict(p, s):
    status, source = verdict(p["reply"], s["reply"])
    return {
        "id": p["id"],
        "payment_seq": p["seq"],
        "stock_seq": s["seq"],
        "customer_id": p["customer_id"],
        "product_id": p["product_id"],
        "product_count": p["product_count"] or 0,
        "price": p["price"] or 0,
        "status": status,
        "source": source,
        "ts": max(p["ts"], s["ts"]),
    }


def pairs(pay: list[dict], stock: list[dict], key: str = "id") -> list[tuple[dict, dict]]:
    by_key: dict = {}
    for s in stock:
        if s[key] is not None:
            by_key.setdefault(s[key], []).append(s)
    out = []
    for p in pay:
        if p[key] is None:
            continue
        for s in by_key.get(p[key], []):
            if abs(micros(p["ts"]) - micros(s["ts"])) <= BOUND_US:
                out.append((p, s))
    return out


def replies_of(ledger_rows: list[dict]) -> list[dict]:
    return [r for r in ledger_rows if r["reply"] is not None]


def order_verdicts(log, customers, products):
    new = [e for e in log if e["status"] == "NEW"]
    pay = replies_of(ledger(new, customers, PAY))
    stk = replies_of(ledger(new, products, STK))
    return [make_verdict(p, s) for p, s in pairs(pay, stk)]


def apply_verdict(cbal, pbal, v):
    c, p = v["customer_id"], v["product_id"]
    if c in cbal:
        a, r = cbal[c]
        if v["status"] == "CONFIRMED":
            r -= v["price"]
        elif v["status"] == "ROLLBACK" and v["source"] == "STOCK":
            a, r = a + v["price"], r - v["price"]
        cbal[c] = [a, r]
    if p in pbal:
        a, r = pbal[p]
        if v["status"] == "CONFIRMED":
            r -= v["product_count"]
        elif v["status"] == "ROLLBACK" and v["source"] == "PAYMENT":
            a, r = a + v["product_count"], r - v["product_count"]
        pbal[p] = [a, r]


def burst(log, customers, products):
    pay_rows = ledger(log, customers, PAY)
    stk_rows = ledger(log, products, STK)
    verdicts = [make_verdict(p, s) for p, s in pairs(replies_of(pay_rows), replies_of(stk_rows))]
    cbal = opening(customers, PAY)
    pbal = opening(products, STK)
    for r in pay_rows:
        if r["error"] is None:
            cbal[r["customer_id"]] = [r["a"], r["r"]]
    for r in stk_rows:
        if r["error"] is None:
            pbal[r["product_id"]] = [r["a"], r["r"]]
    for v in verdicts:
        apply_verdict(cbal, pbal, v)
    return pay_rows, stk_rows, verdicts, cbal, pbal


def serial(log, customers, products):
    cbal = opening(customers, PAY)
    pbal = opening(products, STK)
    pay_by_id: dict = {}
    stk_by_id: dict = {}
    verdicts = []
    for ev in sorted(distinct(log), key=lambda e: e["seq"]):
        p_reply = s_reply = None
        if ev["customer_id"] is not None:
            p_reply = step(cbal, PAY, ev)[0]
        if ev["product_id"] is not None:
            s_reply = step(pbal, STK, ev)[0]
        if ev["status"] != "NEW" or ev["id"] is None:
            continue
        new_pairs = []
        p_row = dict(ev, reply=p_reply) if p_reply else None
        s_row = dict(ev, reply=s_reply) if s_reply else None
        t = micros(ev["ts"])
        if p_row:
            for s in stk_by_id.get(ev["id"], []):
                if abs(t - micros(s["ts"])) <= BOUND_US:
                    new_pairs.append((p_row, s))
        if s_row:
            for p in pay_by_id.get(ev["id"], []):
                if abs(t - micros(p["ts"])) <= BOUND_US:
                    new_pairs.append((p, s_row))
        if p_row and s_row:
            new_pairs.append((p_row, s_row))
        if p_row:
            pay_by_id.setdefault(ev["id"], []).append(p_row)
        if s_row:
            stk_by_id.setdefault(ev["id"], []).append(s_row)
        for p, s in new_pairs:
            v = make_verdict(p, s)
            verdicts.append(v)
            apply_verdict(cbal, pbal, v)
    return verdicts, cbal, pbal


def apply_edits(table: list[dict], edits: list[dict], text: tuple, amounts: tuple, kept: tuple, methods: tuple,
                effects: list | None = None):
    """Apply edits one at a time in edit_seq order; returns {id: row}.

    When ``effects`` is a list, each applied write or delete is appended to it
    as (id, edit) with the row after the edit, or None for a delete.
    """
    rows = {r["id"]: dict(r) for r in table}
    high = max(rows) if rows else 0
    fields = [*text, *amounts]

    def body(e):
        return {c: (e[c] if e[c] is not None else 0) if c in amounts else e[c] for c in fields}

    def save(e):
        nonlocal high
        b = e["id"]
        if b is not None and b in rows:
            rows[b].update(body(e))
            target = b
        else:
            high += 1
            rows[high] = {"id": high, **body(e)}
            target = high
        if effects is not None:
            effects.append((target, e, dict(rows[target])))

    for e in sorted(distinct(edits), key=lambda x: x["edit_seq"]):
        m = e["method"]
        if m not in methods:
            continue
        if m in ("POST", "PUT") and any(e[c] is not None and len(e[c]) > 255 for c in text):
            continue
        if m == "POST":
            save(e)
        elif m == "PUT":
            t = e["target_id"]
            if t is not None and t in rows:
                rows[t].update({c: v for c, v in body(e).items() if c not in kept})
                if effects is not None:
                    effects.append((t, e, dict(rows[t])))
            else:
                save(e)
        elif m == "DELETE":
            if effects is not None and e["target_id"] in rows:
                effects.append((e["target_id"], e, None))
            rows.pop(e["target_id"], None)
    return rows


def daily(log, customers, products):
    """Burst settlement per UTC day, carrying the tables forward."""
    by_day: dict = {}
    for e in distinct(log):
        by_day.setdefault(pd.Timestamp(e["ts"]).tz_convert("UTC").date(), []).append(e)
    cust = [dict(c) for c in customers]
    prod = [dict(p) for p in products]
    out = []
    for day in sorted(by_day):
        _, _, verdicts, cbal, pbal = burst(by_day[day], cust, prod)
        out += [dict(v, day=day) for v in verdicts]
        cust = [dict(c, amount_available=cbal[c["id"]][0], amount_reserved=cbal[c["id"]][1]) for c in cust]
        prod = [dict(p, available_items=pbal[p["id"]][0], reserved_items=pbal[p["id"]][1]) for p in prod]
    return out


def edited_ledger(log, table, edits, side: SideSpec, text, amounts, kept):
    """The ledger in log order; an edit comes right before its entity's first event sent at or after it."""
    effects: list = []
    apply_edits(table, edits, text, amounts, kept, ("POST", "PUT", "DELETE"), effects)
    events: dict = {}
    for e in distinct(log):
        if e[side.key] is not None:
            events.setdefault(e[side.key], []).append(e)
    line = [(e["seq"], 1, e["seq"], "event", e) for own in events.values() for e in own]
    for k, e, row in effects:
        later = [x["seq"] for x in events.get(k, []) if micros(x["ts"]) >= micros(e["ts"])]
        line.append((min(later, default=float("inf")), 0, e["edit_seq"], "edit", (k, row)))
    line.sort(key=lambda x: (x[0], x[1], x[2]))
    bal = opening(table, side)
    out = []
    for _, _, _, kind, item in line:
        if kind == "edit":
            k, row = item
            if row is None:
                bal.pop(k, None)
            else:
                bal[k] = [row[side.available], row[side.reserved]]
            continue
        reply, a, r, err = step(bal, side, item)
        out.append(dict(item, reply=reply, a=a, r=r, error=err))
    return out
