"""Merges of medical record numbers against a replay, one event after the other."""

import datetime as dt
import random

from labwise.plans.orders import follow_merges

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def replay(events):
    """Events in order: (id, clinic, order's MRN and patient) or (id, clinic, merged, survivor, refused)."""
    on, owner, outcomes = {}, {}, {}
    for kind, k, clinic, a, b, refused in events:
        if kind == "order":
            on[k], owner[k] = (clinic, a), b
            continue
        hit = [o for o, mrn in on.items() if mrn == (clinic, a)]
        if refused or not hit:
            outcomes[k] = ("refused" if refused else "no_orders", 0, None)
            continue
        on.update(dict.fromkeys(hit, (clinic, b)))
        outcomes[k] = ("moved", len(hit), len({owner[o] for o, mrn in on.items() if mrn == (clinic, b)}) > 1)
    return outcomes, {o: mrn for o, (_, mrn) in on.items()}


def both(spark, events):
    at = {e[1]: START + dt.timedelta(minutes=n // 3) for n, e in enumerate(events)}  # some at the same time: then the id decides
    orders = [(k, c, at[k], a, b) for kind, k, c, a, b, _ in events if kind == "order"]
    merges = [(k, c, at[k], a, b, refused) for kind, k, c, a, b, refused in events if kind == "merge"]
    outcomes, final = follow_merges(
        spark.createDataFrame(orders, "bundle_id long, clinic string, received_at timestamp, mrn string, patient string").repartition(3),
        spark.createDataFrame(merges, "bundle_id long, clinic string, received_at timestamp, merged string, survivor string, refused boolean"))
    return {r.bundle_id: tuple(r)[1:] for r in outcomes.collect()}, {r.bundle_id: r.mrn for r in final.collect()}


def test_merges_equal_a_replay(spark):
    draw = random.Random(8)
    events = []
    for k in range(900):
        clinic, a, b = draw.choice("xy"), f"m{draw.randrange(40)}", f"m{draw.randrange(40)}"
        events.append(("order", k, clinic, a, f"p{draw.randrange(30)}", None) if draw.random() < 0.4 else ("merge", k, clinic, a, b, a == b))
    expected = replay(events)
    assert both(spark, events) == expected
    assert {o[0] for o in expected[0].values()} == {"refused", "no_orders", "moved"}


def test_a_long_chain(spark):
    events = [("order", 0, "x", "m0", "p", None), *[("merge", k + 1, "x", f"m{k}", f"m{k + 1}", False) for k in range(100)]]
    outcomes, final = both(spark, events)
    assert set(outcomes.values()) == {("moved", 1, False)} and final == {0: "m100"}
