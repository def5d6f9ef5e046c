"""Reports written as Spark SQL over published views.

Analysts often keep a report as SQL text. Publishing a stage as a temporary
view and running the text through ``spark.sql`` gives the same Catalyst plan
as the DataFrame version, so either form can be used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.functions.clock import HOUR_BINS

_BIN_CASES = "\n".join(
    f"      WHEN violation_hour BETWEEN {lo} AND {hi} THEN '{label}'" for label, lo, hi in HOUR_BINS
)

# Top three count ranks of codes per four-hour bin over the view of cleaned tickets.
TOP_CODES_BY_HOUR_BIN_SQL = f"""
SELECT hour_bin, violation_code, frequency
FROM (
  SELECT hour_bin, violation_code, frequency,
         dense_rank() OVER (PARTITION BY hour_bin ORDER BY frequency DESC) AS code_rank
  FROM (
    SELECT CASE
{_BIN_CASES}
      END AS hour_bin,
      violation_code,
      count(*) AS frequency
    FROM {{view}}
    GROUP BY 1, 2
  )
)
WHERE code_rank <= :ranks
"""


def publish(df: DataFrame, name: str) -> str:
    """Register ``df`` as a temporary view named ``name``; return the name."""
    df.createOrReplaceTempView(name)
    return name


def top_codes_by_hour_bin_sql(spark: SparkSession, timed: DataFrame, view: str = "clean_tickets",
                              ranks: int = 3) -> DataFrame:
    """The flagship report as SQL text over ``timed`` published under ``view``."""
    publish(timed, view)
    return spark.sql(TOP_CODES_BY_HOUR_BIN_SQL.format(view=view), args={"ranks": ranks})
