"""Sides of joins are only broadcast once their size is known to be small."""

import pytest
from pyspark.sql import functions as F

from ticketlens.operators.joins import broadcast_if_small


@pytest.mark.parametrize(
    ("rows", "length", "small"),
    [(0, 0, True), (10, 10, True), (11, 10, False), (10, 1000, False)],
)
def test_broadcast_needs_few_rows_and_few_bytes(spark, rows, length, small):
    side = spark.range(rows).select("id", F.repeat(F.lit("x"), length).alias("a.b"), F.lit(None).cast("date").alias("none"))
    plan = broadcast_if_small(side, max_rows=10, max_bytes=2000)._jdf.queryExecution().logical().toString()
    assert ("ResolvedHint (strategy=broadcast)" in plan or "UnresolvedHint broadcast" in plan) == small
