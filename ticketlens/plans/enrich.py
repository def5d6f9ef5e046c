"""The report-ready ticket table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.calendar import season
from ticketlens.functions.clock import hour_bin
from ticketlens.plans.cleaning import CLEAN_COLUMNS
from ticketlens.plans.revenue import with_fine

ENRICHED_COLUMNS: tuple[str, ...] = CLEAN_COLUMNS + (
    "hour_bin", "issue_year", "issue_month", "season", "fine",
)


def enrich_tickets(timed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Cleaned tickets plus hour bin, issue year and month, season and estimated fine."""
    month = F.month("issue_date")
    extended = timed.withColumns(
        {
            "hour_bin": hour_bin("violation_hour"),
            "issue_year": F.year("issue_date"),
            "issue_month": month,
            "season": season(month),
        }
    )
    return with_fine(extended, schedule).select(*ENRICHED_COLUMNS)
