"""Clock text decoding, step by step, on hand-made texts."""

import pytest
from pyspark.sql import functions as F

from ticketlens.functions import clock
from ticketlens.plans import cleaning
from ticketlens.schema import TICKET_SCHEMA

# Text -> (hour, minute, bin, kept), worked out from the repair rules.
CASES = {
    "0143A": (1, 43, "0_3", True),
    "1120A": (11, 20, "8_11", True),
    "0400P": (16, 0, "16_19", True),
    "1159P": (23, 59, "20_23", True),
    "1230A": (0, 30, "0_3", True),
    "1230P": (12, 30, "12_15", True),
    "0015A": (0, 15, "0_3", True),
    "0030P": (0, 30, "0_3", True),
    "1330P": (13, 30, "12_15", True),
    "6815P": (23, 15, "20_23", True),
    "2730A": (23, 30, "20_23", True),
    "0875A": (8, 75, "8_11", True),
    "0557": (5, 57, "4_7", True),
    "-130A": (-1, 30, None, True),
    ".933A": (None, 33, None, True),
    "0143p": (1, 43, "0_3", True),
    "": (None, None, None, True),
    "nan": (None, None, None, False),
    None: (None, None, None, False),
}


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame([(t,) for t in CASES], "violation_time string")
    out = clock.decode_clock(df).select(
        "violation_time", "_clock_hour", "_clock_minute",
        clock.hour_bin("_clock_hour").alias("bin"), clock.is_kept_time("violation_time").alias("kept"),
        "_clock_meridiem",
    )
    return {r[0]: tuple(r[1:]) for r in out.collect()}


def test_each_case(decoded):
    for text, expected in CASES.items():
        assert decoded[text][:4] == expected, text


def test_zero_pm_is_relabelled_am(decoded):
    assert decoded["0030P"][4] == "AM"
    assert decoded["0557"][4] == "M"


def test_staged_chain_equals_single_projection(spark):
    rows = [(i, None, None, None, None, None, None, None, None, t) for i, t in enumerate(CASES)]
    base = spark.createDataFrame(rows, TICKET_SCHEMA)
    staged = cleaning.clock_stages(base)["timed"].select("summons_number", "violation_hour", "violation_minute")
    direct = cleaning.timed_tickets(base).select("summons_number", "violation_hour", "violation_minute")
    assert sorted(staged.collect()) == sorted(direct.collect())
    assert direct.count() == sum(1 for v in CASES.values() if v[3])


def test_fallback_bin_label(spark):
    df = spark.createDataFrame([(-1,), (25,), (None,), (5,)], "h int")
    labels = [r[0] for r in df.select(clock.hour_bin("h", "24_29")).collect()]
    assert labels == ["24_29", "24_29", "24_29", "4_7"]


def test_no_error_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = spark.createDataFrame([("na",), ("xx12A",), ("1.5P",)], "violation_time string")
    assert clock.decode_clock(df).select(F.col("_clock_hour")).count() == 3
