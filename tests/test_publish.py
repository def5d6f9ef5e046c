"""Publishing the cleaned table: written, queryable by SQL, with a funnel equal to the audit's."""

import os

from helpers import bag

from ticketlens.plans import audits, cleaning
from ticketlens.plans.publish import publish_clean_tickets
from ticketlens.sources.tables import read_tickets


def test_publish_writes_table_view_and_funnel(spark, data_dir, scratch):
    raw = read_tickets(spark, os.path.join(data_dir, "sf0.001"))
    table, funnel = publish_clean_tickets(spark, raw, os.path.join(scratch, "published"), view_name="published_tickets")
    assert bag(table.collect()) == bag(cleaning.clean_tickets(raw).collect())
    assert spark.sql("SELECT count(*) FROM published_tickets").first()[0] == table.count()
    assert bag(funnel.collect()) == bag(audits.cleaning_funnel(raw).collect())
    r = funnel.first()
    assert r.raw_rows >= r.deduped_rows >= r.in_year_rows >= r.timed_rows == table.count()
