import datetime as dt
import random

from shelfwise.operators.quality import check_history_intervals

START = dt.datetime(2026, 1, 1)


def stretches(versions):
    """Count the valid versions hour by hour; None stands for times without end."""
    last = 1 + max(b if b is not None else a for a, b in versions)
    counts = [sum(a <= t and (b is None or t < b) for a, b in versions) for t in range(last + 1)]
    valid, found = [t for t, n in enumerate(counts) if n], []
    for t in range(valid[0], last + 1) if valid else ():
        issue = "overlap" if counts[t] > 1 else "gap" if not counts[t] and t < valid[-1] else None
        if found and found[-1][0] == issue:
            found[-1] = (issue, found[-1][1], t + 1, max(found[-1][3], counts[t]))
        else:
            found.append((issue, t, t + 1, counts[t]))
    return {(i, a, None if b == last + 1 else b, n) for i, a, b, n in found if i}


def test_overlaps_and_gaps_equal_a_count_by_the_hour(spark):
    random.seed(9)
    customers = {"chain": [(0, 4), (4, 9), (9, None)], "never": [(3, 3), (5, 2)], "twice": [(1, 6), (1, 6), (8, None), (8, None)]}
    for k in range(200):
        customers[f"C{k}"] = [(random.randrange(12), random.choice([None, *range(12)])) for _ in range(random.randrange(1, 6))]
    hour = lambda t: None if t is None else START + dt.timedelta(hours=t)
    rows = [(c, hour(a), hour(b)) for c, v in customers.items() for a, b in v]
    found = {}
    for r in check_history_intervals(spark.createDataFrame(rows, "customer_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")).collect():
        found.setdefault(r.customer_id, set()).add((r.issue, r.from_time, r.to_time, r.versions))
    expected = {c: {(i, hour(a), hour(b), n) for i, a, b, n in stretches(v)} for c, v in customers.items()}
    assert found == {c: s for c, s in expected.items() if s}
    assert "chain" not in found and "never" not in found
