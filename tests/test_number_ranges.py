"""Unused summons numbers, differing ranges and stored plate sketches against plain Python."""

import datetime as dt
import random

import pytest
from helpers import as_set, ticket, tickets

from ticketlens.plans.number_ranges import range_differences, summons_number_gaps
from ticketlens.plans.plate_sketches import daily_plate_sketches, distinct_plates


@pytest.mark.parametrize("width", [7, 1000, 1_000_000])
def test_gaps_match_a_sorted_loop(spark, width):
    rng = random.Random(5)
    numbers = [rng.randrange(3000) for _ in range(900)] + [9_999_999_999, 5, 5]
    ordered = sorted(set(numbers))
    expected = {(a + 1, b - 1, b - a - 1) for a, b in zip(ordered, ordered[1:]) if b > a + 1}
    found = summons_number_gaps(tickets(spark, [ticket(n) for n in numbers]), width).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert summons_number_gaps(tickets(spark, []), width).count() == 0


def test_differing_ranges_match_a_full_comparison(spark):
    rng = random.Random(6)
    old = {n: ticket(n, plate=rng.choice(("A", None)), code=rng.randrange(5)) for n in rng.sample(range(5000), 800)}
    new = dict(old)
    for n in rng.sample(sorted(old), 12):
        if n % 2:
            del new[n]
        else:
            new[n] = ticket(n, plate="B", time=None)
    new |= {n: ticket(n) for n in (6001, 6002, 7500)}
    expected = {}
    for n in old.keys() | new.keys():
        kind = 0 if n not in new else 1 if n not in old else 2
        if old.get(n) != new.get(n):
            expected.setdefault(n // 100 * 100, [0, 0, 0])[kind] += 1
    before, after = (tickets(spark, list(t.values())) for t in (old, new))
    assert as_set(range_differences(before, after, 100)) == {(n, n + 99, *counts) for n, counts in expected.items()}
    assert range_differences(before, before, 100).count() == 0
    assert as_set(range_differences(tickets(spark, []), tickets(spark, [ticket(1)]), 100)) == {(0, 99, 0, 1, 0)}


def test_sketches_of_days_merge_to_any_period(spark):
    rng = random.Random(7)
    day = lambda i: dt.date(2017, 1, 1) + dt.timedelta(i)
    rows = [ticket(i, plate=rng.choice((None, f"P{rng.randrange(6000)}")), date=rng.choice((None, day(rng.randrange(60))))) for i in range(20_000)]
    periods = [(day(0), day(59)), (day(3), day(3)), (day(10), day(40)), (day(90), day(99))]
    found = {(r.first_date, r.last_date): r.approx_plates for r in distinct_plates(daily_plate_sketches(tickets(spark, rows)), periods).collect()}
    exact = {p: len({r[1] for r in rows if r[1] and r[3] and p[0] <= r[3] <= p[1]}) for p in periods[:3]}
    assert found.keys() == exact.keys()
    assert all(abs(found[p] - n) <= 0.05 * n for p, n in exact.items())
