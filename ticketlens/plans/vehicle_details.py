"""Missing states, body types and makes, filled from the other tickets of the same plate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.text import canonical_text
from ticketlens.schema import PLACEHOLDER_PLATES, STATE_SENTINEL

#: Columns to fill, with values that count as missing besides NULL and blank text.
MISSING = {"registration_state": ("nan", STATE_SENTINEL), "vehicle_body_type": ("nan",), "vehicle_make": ("nan",)}


def is_missing(column: str) -> Column:
    value = F.col(column)
    return value.isNull() | (F.trim(value) == "") | value.isin(*MISSING[column])


def fill_vehicle_details(deduped: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_PLATES) -> DataFrame:
    """``deduped`` with each missing detail replaced by the plate's commonest value, if it has one.

    Plates are compared trimmed and in upper case; tickets without a real plate
    stay as they are. Ties go to the smallest value. Values are counted only
    for plates with a ticket that lacks something, so counting needs memory
    for these alone, and only such tickets are joined with the values found.
    """
    plate = canonical_text("plate_id")
    real = F.coalesce((plate != "") & ~plate.isin([p.strip().upper() for p in placeholders]), F.lit(False))
    lacking = F.lit(False)
    for column in MISSING:
        lacking = lacking | is_missing(column)
    incomplete = deduped.where(real & lacking).withColumn("_plate", plate)
    known = F.array(*[F.struct(F.lit(c).alias("column"), F.when(~is_missing(c), F.col(c)).alias("value")) for c in MISSING])
    wanted = deduped.where(real).select(plate.alias("_plate"), *MISSING).join(incomplete.select("_plate").distinct(), "_plate", "left_semi")
    values = wanted.select("_plate", F.explode(F.filter(known, lambda v: v["value"].isNotNull())).alias("v"))
    counts = values.groupBy("_plate", "v.column", "v.value").agg(F.count(F.lit(1)).alias("n"))
    best = lambda c: F.min(F.when(F.col("column") == c, F.struct((-F.col("n")).alias("n"), "value")))["value"]
    fills = counts.groupBy("_plate").agg(*[best(c).alias(f"_{c}") for c in MISSING])
    filled = incomplete.join(fills, "_plate", "left").withColumns(
        {c: F.when(is_missing(c), F.coalesce(f"_{c}", c)).otherwise(F.col(c)) for c in MISSING}
    )
    return deduped.where(~(real & lacking)).unionByName(filled.select(deduped.columns))
