"""Misread plates, bursts and code combinations against plain Python on small made-up tables."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from helpers import as_set, ticket, tickets

from ticketlens.plans.bursts import burst_days, ticket_bursts
from ticketlens.plans.combinations import code_combinations, plate_codes
from ticketlens.plans.misread_plates import misread_plates


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_misread_plates_match_brute_force(spark):
    rng = random.Random(3)
    plates = {"".join(rng.choice("AB8é😀 ") for _ in range(rng.randrange(6))) for _ in range(120)} | {"BLANKPLATE", "BLANKPLATF", "a" * 300, "a" * 301, None}
    rows = [
        ticket(i, plate, rng.choice(("NY", "NJ", "99", None, " ", "nan")), make=rng.choice(("TOYOT", "FORD", "nan", "", None)))
        for i, plate in enumerate(rng.choices(sorted(plates, key=str), k=2500))
    ]
    count, looks = Counter(), defaultdict(set)
    for _, plate, state, _, _, _, make, *_ in rows:
        if plate not in (None, "BLANKPLATE"):
            count[plate] += 1
            if state in ("NY", "NJ") and make in ("TOYOT", "FORD"):
                looks[plate].add((state, make))
    expected = set()
    for a, b in combinations(count, 2):
        if looks[a] & looks[b] and _one_edit(a, b):
            likely, suspect = sorted((a, b), key=lambda plate: (-count[plate], plate.encode()))
            expected.add((suspect, likely, count[suspect], count[likely]))
    found = misread_plates(tickets(spark, rows)).collect()
    assert len(found) == len(expected) > 50 and set(map(tuple, found)) == expected
    assert misread_plates(tickets(spark, [])).count() == 0


def _best_days(gains, cost):
    """The best choice of days among all of them."""
    def value(days):
        return sum(g for g, inside in zip(gains, days) if inside) - cost * sum(inside and not before for before, inside in zip((False, *days), days))

    return max(product((False, True), repeat=len(gains)), key=lambda days: (round(value(days), 9), -sum(days)))


def test_burst_days_are_the_best_ones():
    gains = np.random.default_rng(2).integers(-4, 5, (60, 9)).astype(float)
    for row, found in zip(gains, burst_days(gains, 2.5)):
        assert tuple(found) == _best_days(row, 2.5)


def test_planted_bursts(spark):
    day = lambda n: dt.date(2017, 1, 1) + dt.timedelta(n)
    rows = [(day(n), 21, 14) for n in range(365) for _ in range(3)] + [(day(n), 36, 19) for n in range(0, 365, 30)]
    rows += [(day(n), 36, 19) for n in (200, 201, 203) for _ in range(12)] + [(day(364), 36, 19)] * 30 + [(day(5), 7, 0)] * 50 + [(day(5), None, 14), (day(5), 7, None)]
    df = tickets(spark, [ticket(i, date=d, code=code, iprec=precinct) for i, (d, code, precinct) in enumerate(rows)])
    found = {(r.violation_code, r.first_day): r for r in ticket_bursts(df).collect()}
    assert set(found) == {(36, day(200)), (36, day(364))}
    burst, city = found[36, day(200)], Counter(d for d, *_ in rows)
    share = sum(code == 36 for _, code, _ in rows) / len(rows)
    expected = share * sum(city[day(n)] for n in range(200, 204))
    assert (burst.last_day, burst.tickets) == (day(203), 36)
    assert burst.expected == pytest.approx(expected) and burst.score == pytest.approx(math.log(2) * 36 - expected - math.log(365))
    assert ticket_bursts(df.limit(0)).count() == 0


def test_pairs_without_any_burst(spark):
    even = [ticket(n, date=dt.date(2017, 1, 1) + dt.timedelta(n)) for n in range(365)]
    assert ticket_bursts(tickets(spark, even)).collect() == []


def test_code_combinations_match_brute_force(spark):
    rng = random.Random(8)
    owned = {f"P{i}": {code for code in range(1, 9) if rng.random() < code / 10} for i in range(200)} | {"ALL": set(range(1, 60))}
    rows = [(plate, code) for plate, codes in owned.items() for code in codes for _ in range(2)] + [("BLANKPLATE", 1), (None, 1), ("P0", None)]
    baskets = plate_codes(tickets(spark, [ticket(i, plate, code=code) for i, (plate, code) in enumerate(rows)]))
    plates = [codes for codes in owned.values() if codes]
    share = lambda codes: sum(codes <= own for own in plates) / len(plates)
    expected = {}
    for size in range(2, 9):
        for codes in combinations(range(1, 9), size):
            if share(set(codes)) >= 0.1:
                expected[codes] = share(set(codes)), share(set(codes)) / math.prod(share({code}) for code in codes)
    found = {tuple(r.codes): r for r in code_combinations(baskets, 10).collect()}
    assert set(found) == set(expected) and max(map(len, expected)) > 3
    for codes, (part, lift) in expected.items():
        assert found[codes].plates == round(part * len(plates)) and found[codes].lift == pytest.approx(lift)
    assert code_combinations(baskets.limit(0)).count() == 0


def test_sets_right_at_the_limit_count(spark):
    rows = [(f"P{i}", code) for i in range(700) for code in ((1, 2) if i < 7 else (3,))]
    baskets = plate_codes(tickets(spark, [ticket(i, plate, code=code) for i, (plate, code) in enumerate(rows)]))
    assert as_set(code_combinations(baskets).select("plates")) == {(7,)}
