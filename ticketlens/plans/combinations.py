"""Violation codes that the same vehicles collect together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.schema import PLACEHOLDER_PLATES


def plate_codes(deduped: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_PLATES) -> DataFrame:
    """``codes``: the different codes of each plate that has any, without placeholder plates."""
    kept = deduped.where(F.col("plate_id").isNotNull() & ~F.col("plate_id").isin(list(placeholders)) & F.col("violation_code").isNotNull())
    return kept.groupBy("plate_id").agg(F.collect_set("violation_code").alias("codes")).select("codes")


def code_combinations(baskets: DataFrame, percent: int = 1) -> DataFrame:
    """Sets of two or more codes that at least ``percent`` of all plates have, given each plate's ``codes``.

    ``lift`` says how many times as many plates have all codes of the set as
    there would be if codes were spread by chance. ``baskets`` is read several
    times, so it should be a stored table.
    """
    total = baskets.count()
    if not total:
        return baskets.sparkSession.createDataFrame([], "codes array<int>, plates long, lift double")
    # A little less than the wanted share, since rounding must not lose sets right at the limit.
    found = FPGrowth(itemsCol="codes", minSupport=percent / 100 * (1 - 1e-9)).fit(baskets).freqItemsets
    found = found.where(F.col("freq") * 100 >= percent * total).select(F.array_sort("items").alias("codes"), F.col("freq").alias("plates"))
    # Every code of a frequent set is frequent itself, and only so many codes can be.
    alone = found.where(F.size("codes") == 1).agg(F.map_from_entries(F.collect_list(F.struct(F.col("codes")[0], F.col("plates") / total))))
    share = found.where(F.size("codes") > 1).withColumn("_alone", alone.scalar())
    chance = F.aggregate("codes", F.lit(1.0), lambda product, code: product * F.element_at("_alone", code))
    return share.select("codes", "plates", (F.col("plates") / total / chance).alias("lift"))
