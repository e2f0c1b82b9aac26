"""Common opponents recomputed bout by bout, on stored tables and with dates and sides changed."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ringside import jobs
from ringside.plans.common_opponents import common_opponents, pair_records


def brute_force(requests, labels):
    bouts = defaultdict(list)
    for b in labels:
        if b.fighter1 and b.fighter2 and b.fighter1 != b.fighter2:
            bouts[b.fighter1].append((b.event_date, b.fighter2, b.win == 1))
            bouts[b.fighter2].append((b.event_date, b.fighter1, b.win == 0))

    def record(name, day):
        found = defaultdict(list)
        for date, opponent, won in bouts[" ".join(name.split())] if name and day else []:
            if date < day:
                found[opponent].append(won)
        return found

    rows = {}
    for r in requests:
        one, two = record(r.fighter1, r.date1), record(r.fighter2, r.date2)
        names = [" ".join((n or "").split()) for n in (r.fighter1, r.fighter2)]
        until = min(r.date1, r.date2) if r.date1 and r.date2 else None
        met = record(r.fighter1, until)[names[1]]
        shared = (one.keys() & two.keys()) - set(names)
        share = lambda found: sum(sum(found[o]) / len(found[o]) for o in shared) / len(shared) if shared else None
        rows[r.request_id] = (len(met), sum(met), len(met) - sum(met), len(shared), share(one), share(two))
    return rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equal_to_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r[0]: tuple(r)[1:] for r in jobs.common_opponents(spark, root).collect()}
    want = brute_force(jobs._requests(spark, root).collect(), jobs.balanced_bout_labels(spark, root).collect())
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert folder == "odd_dir" or sum(r[3] > 0 for r in got.values()) > 20


def test_rematches_dates_and_swapped_sides(spark):
    bouts = [(1, "2001-01-01", "A", "B", 1), (2, "2002-01-01", "B", "A", 1), (3, "2003-01-01", "A", "B", 1), (4, "2001-05-01", "A", "C", 1),
             (5, "2002-05-01", "C", "A", 1), (6, "2001-06-01", "C", "B", 1), (7, "2001-07-01", "A", "A", 1), (8, "2001-08-01", "D", "A", 1)]
    labels = spark.createDataFrame(bouts, "bout_id long, event_date string, fighter1 string, fighter2 string, win int")
    asked = [(1, "A", " B ", "2003-01-01", "2004-01-01"), (2, "B", "A", "2004-01-01", "2003-01-01"), (3, "A", "a", "2004-01-01", "2004-01-01"),
             (4, "A", "A", "2004-01-01", "2002-01-01"), (5, "A", None, "2004-01-01", "2004-01-01"), (6, "A", "B", "2004-01-01", None)]
    requests = spark.createDataFrame(asked, "request_id long, fighter1 string, fighter2 string, date1 string, date2 string")
    got = {r[0]: tuple(r)[1:] for r in common_opponents(requests, pair_records(labels)).collect()}
    nothing = (0, 0, 0, 0, None, None)
    assert got == {1: (2, 1, 1, 1, 0.5, 0.0), 2: (2, 1, 1, 1, 0.0, 0.5), 3: nothing, 4: (0, 0, 0, 3, pytest.approx((2 / 3 + 0.5) / 3), pytest.approx(2 / 3)),
                   5: nothing, 6: nothing}
