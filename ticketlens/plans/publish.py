"""Writing the cleaned ticket table and publishing it to SQL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ticketlens.plans import cleaning
from ticketlens.plans.audits import funnel_from_deduped
from ticketlens.schema import TARGET_YEAR


def publish_clean_tickets(spark: SparkSession, raw: DataFrame, out: str, view_name: str = "clean_tickets",
                          year: int = TARGET_YEAR) -> tuple[DataFrame, DataFrame]:
    """Clean ``raw``, write the table and its funnel under ``out``, and publish it as ``view_name``.

    The deduplicated rows are written once and feed both the cleaned table and
    the funnel counts, so the full-table shuffle runs once and a lost executor
    costs a re-read. Returns the published table (read back from storage) and
    the funnel.
    """
    snapshot = os.path.join(out, "deduplicated")
    cleaning.dedup_tickets(raw).write.parquet(snapshot)
    deduped = spark.read.parquet(snapshot)
    base = cleaning.repair_registration_state(cleaning.tickets_in_year(deduped, year))
    cleaning.timed_tickets(base).write.parquet(os.path.join(out, view_name))
    funnel_from_deduped(raw, deduped, year).write.parquet(os.path.join(out, "cleaning_funnel"))
    published = spark.read.parquet(os.path.join(out, view_name))
    published.createOrReplaceTempView(view_name)
    return spark.table(view_name), spark.read.parquet(os.path.join(out, "cleaning_funnel"))
