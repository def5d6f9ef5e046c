"""Frequency, time-of-day, season and precinct reports over the cleaning stages.

Every report groups before it ranks: beyond the deduplication of its input,
the only wide data movement is a partial aggregate shuffle of (group, value,
count) rows, and windows run over those counted rows, never over ticket rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.calendar import iso_weekday, season
from ticketlens.functions.clock import hour_bin
from ticketlens.operators.joins import keep_matching
from ticketlens.operators.ranking import exclude_values, frequency, row_count, top_k, top_n_per_group
from ticketlens.schema import ERRONEOUS_PRECINCT


def top_values(df: DataFrame, column: str, k: int, exclude: tuple = ()) -> DataFrame:
    """The ``k`` most frequent values of ``column``; rows equal to ``exclude`` dropped first."""
    return top_k(exclude_values(df, column, exclude), column, k)


def top_violation_precincts(base: DataFrame, k: int = 5) -> DataFrame:
    """Busiest violation precincts, without the erroneous precinct 0."""
    return top_values(base, "violation_precinct", k, (ERRONEOUS_PRECINCT,))


def top_issuer_precincts(base: DataFrame, k: int = 5) -> DataFrame:
    """Busiest issuing precincts, without the erroneous precinct 0."""
    return top_values(base, "issuer_precinct", k, (ERRONEOUS_PRECINCT,))


def top_codes_by_precinct(base: DataFrame, precincts: int | Sequence[int] = 3, k: int = 10) -> DataFrame:
    """Top ``k`` codes within each of the ``precincts`` busiest issuing precincts, or within the given ones.

    Unless they are given, the precincts are computed, then kept with a broadcast semi-join whose
    small side is bounded by ``precincts`` rows; one grouped window ranks the
    codes of all chosen precincts at once.
    """
    if not isinstance(precincts, int):
        return top_n_per_group(base.where(F.col("issuer_precinct").isin(list(precincts))), "issuer_precinct", "violation_code", k)
    chosen = top_issuer_precincts(base, precincts)
    rows = keep_matching(base, "issuer_precinct", chosen, bounded=True)
    return top_n_per_group(rows, "issuer_precinct", "violation_code", k)


def named_precinct_report(base: DataFrame, precincts: Sequence[int]) -> DataFrame:
    """Every code of each named issuing precinct: its count, rank and share there, and its share everywhere else.

    Rows are counted by precinct and code once; all shares come from those
    counts. A precinct without tickets gives no rows.
    """
    n = F.count(F.lit(1))
    counts = base.groupBy("issuer_precinct", "violation_code").agg(n.alias("frequency"))
    all_rows = base.agg(n.alias("n")).scalar()
    by_code = counts.groupBy("violation_code").agg(F.sum("frequency").alias("code_rows"))
    named = counts.where(F.col("issuer_precinct").isin(list(precincts)))
    in_precinct = Window.partitionBy("issuer_precinct")
    order = in_precinct.orderBy(F.col("frequency").desc(), F.col("violation_code").asc_nulls_last())
    named = named.withColumns({"code_rank": F.row_number().over(order), "precinct_rows": F.sum("frequency").over(in_precinct)})
    codes = by_code.withColumnRenamed("violation_code", "code")
    joined = named.join(codes, F.col("violation_code").eqNullSafe(F.col("code")))
    elsewhere = all_rows - F.col("precinct_rows")
    return joined.select(
        "issuer_precinct", "violation_code", "frequency", "code_rank",
        (F.col("frequency") / F.col("precinct_rows")).alias("precinct_share"),
        F.when(elsewhere > 0, (F.col("code_rows") - F.col("frequency")) / elsewhere).alias("elsewhere_share"),
    )


def top_codes_every_precinct(base: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` codes within every issuing precinct (0 and NULL are groups)."""
    return top_n_per_group(base, "issuer_precinct", "violation_code", k)


def codes_common_to_precincts(top_codes: DataFrame) -> DataFrame:
    """Codes present for every precinct of ``top_codes``, with their summed counts.

    The number of precincts is taken from the input itself (a scalar
    subquery), so the result is right however many precincts were chosen.
    """
    n_groups = top_codes.select(
        (F.count_distinct("issuer_precinct")
         + F.coalesce(F.max(F.col("issuer_precinct").isNull().cast("int")), F.lit(0))).alias("n")
    )
    per_code = top_codes.groupBy("violation_code").agg(
        F.count(F.lit(1)).alias("precincts"), F.sum("frequency").alias("frequency")
    )
    return per_code.where(F.col("precincts") == n_groups.scalar()).select(
        "violation_code", F.col("frequency").cast("long").alias("frequency")
    )


def with_hour_bin(timed: DataFrame, fallback: str | None = None) -> DataFrame:
    return timed.withColumn("hour_bin", hour_bin("violation_hour", fallback))


def top_codes_by_hour_bin(timed: DataFrame, n: int = 3) -> DataFrame:
    """Flagship: the codes of the ``n`` highest count ranks in each four-hour bin.

    Dense rank over the counted (bin, code) pairs; ties share a rank, so a bin
    can return more than ``n`` rows. A NULL bin (negative or unknown hour) is
    a group of its own.
    """
    binned = with_hour_bin(timed)
    return top_n_per_group(binned, "hour_bin", "violation_code", n, with_ties=True).select(
        "hour_bin", "violation_code", "frequency"
    )


def tickets_by_hour_bin(timed: DataFrame, fallback: str | None = None) -> DataFrame:
    return frequency(with_hour_bin(timed, fallback), "hour_bin")


def code_hour_bin_share(timed: DataFrame) -> DataFrame:
    """Count per (bin, code) and its share of the bin's tickets.

    The bin totals come from a window over the counted pairs, which hold at
    most (bins x codes) rows.
    """
    pairs = frequency(with_hour_bin(timed), ["hour_bin", "violation_code"])
    total = F.sum("frequency").over(Window.partitionBy("hour_bin"))
    return pairs.withColumn("share", F.col("frequency") / total)


def tickets_by_hour(timed: DataFrame) -> DataFrame:
    return frequency(timed, "violation_hour")


def with_season(df: DataFrame) -> DataFrame:
    return df.withColumn("season", season(F.month("issue_date")))


def tickets_by_season(timed: DataFrame) -> DataFrame:
    return frequency(with_season(timed), "season")


def top_codes_by_season(timed: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` codes within each season, ties to the smaller code (NULL last)."""
    return top_n_per_group(with_season(timed), "season", "violation_code", k)


def top_codes_by_state(base: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` codes within each registration state."""
    return top_n_per_group(base, "registration_state", "violation_code", k)


def monthly_code_counts(timed: DataFrame) -> DataFrame:
    return frequency(timed.withColumn("issue_month", F.month("issue_date")), ["issue_month", "violation_code"])


def tickets_by_weekday(timed: DataFrame) -> DataFrame:
    return frequency(timed.withColumn("iso_weekday", iso_weekday("issue_date")), "iso_weekday")


def weekday_hour_heatmap(timed: DataFrame) -> DataFrame:
    return frequency(timed.withColumn("iso_weekday", iso_weekday("issue_date")),
                     ["iso_weekday", "violation_hour"])


def precinct_hour_heatmap(timed: DataFrame) -> DataFrame:
    """Cleaned tickets per issuing precinct and hour of the day, for patrol scheduling."""
    return frequency(timed, ["issuer_precinct", "violation_hour"])


def daily_ticket_counts(timed: DataFrame) -> DataFrame:
    """Tickets per issue date with a running total.

    The running total is a window over the daily counts; one partition is
    fine here because the input is a single calendar year, so at most 366 rows.
    """
    daily = timed.groupBy("issue_date").agg(row_count(timed).alias("tickets"))
    running = Window.orderBy("issue_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_tickets", F.sum("tickets").over(running))


def tickets_by_month(deduped: DataFrame) -> DataFrame:
    """Tickets per issue year and month over the whole deduplicated dump."""
    return frequency(
        deduped.select(F.year("issue_date").alias("issue_year"), F.month("issue_date").alias("issue_month")),
        ["issue_year", "issue_month"],
        "tickets",
    )


def chart_series(base: DataFrame, k: int = 5, precincts: int = 3, codes: int = 10) -> DataFrame:
    """The data behind the precinct bar charts as one long table.

    Charts: ``violation_precincts``, ``issuer_precincts`` and one
    ``codes_precinct_<p>`` per busiest issuing precinct. ``category`` is the
    precinct or code as text and ``label`` the bar's printed count.
    """
    def shape(df: DataFrame, chart, category: str) -> DataFrame:
        return df.select(
            chart.alias("chart"),
            F.col(category).cast("string").alias("category"),
            F.col("frequency"),
            F.col("frequency").cast("string").alias("label"),
        )

    vp = shape(top_violation_precincts(base, k), F.lit("violation_precincts"), "violation_precinct")
    ip = shape(top_issuer_precincts(base, k), F.lit("issuer_precincts"), "issuer_precinct")
    per_precinct = top_codes_by_precinct(base, precincts, codes)
    chart_name = F.concat(F.lit("codes_precinct_"),
                          F.coalesce(F.col("issuer_precinct").cast("string"), F.lit("null")))
    cp = shape(per_precinct, chart_name, "violation_code")
    return vp.unionByName(ip).unionByName(cp)
