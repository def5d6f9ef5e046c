"""Days on which a precinct issued unusually many tickets for one code, beside what the whole city issued.

A pair of precinct and code is expected to have the same share of every day's
tickets. A day scores ln 2 for each ticket and loses one for each expected one,
so a run of days gains from twice the usual number on. Every run costs the log
of the number of days. The best set of runs is found day by day, for many
pairs at once, by keeping the best score inside and outside a run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.schema import ERRONEOUS_PRECINCT, TARGET_YEAR

GAIN = np.log(2)
BURST_SCHEMA = "issuer_precinct int, violation_code int, first_day date, last_day date, tickets long, expected double, score double"


def burst_days(gains: np.ndarray, cost: float) -> np.ndarray:
    """For each row of daily ``gains``, which days lie in its best runs; on a tie, the fewest days."""
    rows, days = gains.shape
    outside, inside = np.zeros(rows), np.full(rows, -np.inf)
    outside_days, inside_days = np.zeros(rows, int), np.zeros(rows, int)
    begins, ends = np.zeros((2, days, rows), bool)
    for day in range(days):
        opened = outside - cost
        begins[day] = (opened > inside) | ((opened == inside) & (outside_days < inside_days))
        inside = np.where(begins[day], opened, inside) + gains[:, day]
        inside_days = np.where(begins[day], outside_days, inside_days) + 1
        ends[day] = (inside > outside) | ((inside == outside) & (inside_days < outside_days))
        outside = np.where(ends[day], inside, outside)
        outside_days = np.where(ends[day], inside_days, outside_days)
    found, within = np.zeros((days, rows), bool), np.zeros(rows, bool)
    for day in range(days - 1, -1, -1):
        found[day] = within = within | ends[day]
        within = within & ~begins[day]
    return found.T


def _bursts(first: dt.date):
    def bursts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            city = np.stack(batch["city"]).astype(float)
            tickets = np.zeros(city.shape, np.int64)
            for row, days, counts in zip(tickets, batch["days"], batch["tickets"]):
                row[days] = counts
            expected = city * (tickets.sum(axis=1) / city.sum(axis=1))[:, None]
            cost = np.log(city.shape[1])
            found = np.pad(burst_days(GAIN * tickets - expected, cost), ((0, 0), (1, 1))).astype(int)
            (pair, begin), (_, end) = np.nonzero(np.diff(found) == 1), np.nonzero(np.diff(found) == -1)
            if not len(pair):
                continue  # columns without values would have no type
            inside = [(int(tickets[p, a:b].sum()), expected[p, a:b].sum()) for p, a, b in zip(pair, begin, end)]
            yield pd.DataFrame(
                {
                    "issuer_precinct": batch["issuer_precinct"].to_numpy()[pair],
                    "violation_code": batch["violation_code"].to_numpy()[pair],
                    "first_day": [first + dt.timedelta(int(day)) for day in begin],
                    "last_day": [first + dt.timedelta(int(day) - 1) for day in end],
                    "tickets": [n for n, _ in inside],
                    "expected": [usual for _, usual in inside],
                    "score": [GAIN * n - usual - cost for n, usual in inside],
                }
            )

    return bursts


def ticket_bursts(timed: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """The bursts of every issuing precinct and violation code within ``year``, whose tickets ``timed`` holds.

    ``tickets`` and ``expected`` are those of the burst's days. Tickets without
    precinct or code count for the city only. What reaches Python is one row
    per pair, with a number for each day that has tickets.
    """
    first = dt.date(year, 1, 1)
    length = (dt.date(year + 1, 1, 1) - first).days
    day = F.datediff("issue_date", F.lit(first))
    counted = timed.groupBy("issuer_precinct", "violation_code", day.alias("day")).agg(F.count("*").alias("n"))
    per_day = counted.groupBy("day").agg(F.sum("n").alias("n")).agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("n"))
    city = per_day.select(F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda d: F.coalesce(F.try_element_at("n", d), F.lit(0).cast("long"))))
    pairs = counted.where((F.col("issuer_precinct") != ERRONEOUS_PRECINCT) & F.col("violation_code").isNotNull())
    pairs = pairs.groupBy("issuer_precinct", "violation_code").agg(F.collect_list(F.struct("day", "n")).alias("own"))
    rows = pairs.select("issuer_precinct", "violation_code", F.col("own.day").alias("days"), F.col("own.n").alias("tickets"), city.scalar().alias("city"))
    return rows.mapInPandas(_bursts(first), BURST_SCHEMA)
