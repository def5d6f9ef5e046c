"""Parsing of delivered ticket CSV files stored as one row per physical line.

A delivery is one ``(file_name, received_at)``. Its line 1 is the header,
whose names are normalised (trimmed, spaces to ``_``, lower case) and matched
to the ticket columns, so every file may order, pad or upper-case its columns
differently. Every other line is classified as

* ``skipped``: a blank line or a repeat of the header;
* ``quarantined`` with a reason: ``missing_header`` (the delivery has no
  line 1), ``header_collision`` (two header names normalise to the same
  column), ``field_count`` (the number of fields differs
  from the header's) or ``bad_summons`` (the summons number is empty or not
  plain digits);
* ``accepted``: mapped by its own file's header to typed ticket columns; an
  unparsable date or integer becomes NULL and text stays exactly as written.

Fields are split with a regular expression that honours double-quote quoting
(a quoted field may contain commas and doubled quotes), all with built-in
expressions. The header of each delivery reaches its lines through an
equi-join on the delivery key; the header side has one row per delivery and
is broadcast after a bounded size check, with a shuffle join (and adaptive
skew splitting of large deliveries) beyond the bound.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.joins import broadcast_if_small
from ticketlens.schema import INT_COLUMNS, LINE_ORIGIN_COLUMNS, TICKET_COLUMNS

DELIVERY_KEY: tuple[str, ...] = ("file_name", "received_at")

# One CSV field preceded by its comma: a quoted field (doubled quotes inside)
# that ends at a comma or the end of the line, or else everything up to the next comma.
# Repeats are possessive, so that a long field needs no deep recursion.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'

DIGITS = r"^[0-9]+\z"
SIGNED_INT = r"^-?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def csv_fields(text: Column) -> Column:
    """Split one CSV line into its raw fields (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def unquote_sql(field: str) -> str:
    """SQL for the value of a raw field: quotes removed, doubled quotes undone, empty as NULL.

    Kept as one SQL expression so that building it costs a single call into
    the JVM, however many fields a line maps.
    """
    f = field
    return (
        f"nullif(CASE WHEN length({f}) >= 2 AND startswith({f}, '\"') AND endswith({f}, '\"') "
        f"THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END, '')"
    )


def unquote(field: str) -> Column:
    """The unquoted value of the raw field in column ``field``."""
    return F.expr(unquote_sql(f"`{field}`"))


def parse_date(text: Column) -> Column:
    """A strict ``yyyy-mm-dd`` calendar date, else NULL."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_int(text: Column, type_name: str = "int") -> Column:
    """An optional minus sign then digits, else (or on overflow) NULL."""
    return F.when(text.rlike(SIGNED_INT), text.try_cast(type_name))


def _split_lines(lines: DataFrame) -> DataFrame:
    """Lines with their text without carriage return, and its raw fields."""
    text = strip_carriage_return(F.col("line"))
    return lines.select(*LINE_ORIGIN_COLUMNS, "line", text.alias("_text"), csv_fields(text).alias("_fields"))


def _headers(lines: DataFrame) -> DataFrame:
    """One row per delivery: header text, field count, collision flag and column positions."""
    names = F.expr(f"transform(_fields, f -> lower(replace(trim(coalesce({unquote_sql('f')}, '')), ' ', '_')))")
    first = lines.where(F.col("line_number") == 1).dropDuplicates(list(DELIVERY_KEY))
    head = first.select(*DELIVERY_KEY, F.col("_text").alias("_header_text"), names.alias("_names"))
    positions = {f"_pos_{c}": F.array_position(F.col("_names"), c).cast("int") for c in TICKET_COLUMNS}
    return head.select(
        *DELIVERY_KEY,
        "_header_text",
        F.size("_names").alias("_header_fields"),
        (F.size(F.array_distinct("_names")) < F.size("_names")).alias("_collision"),
        *[v.alias(k) for k, v in positions.items()],
    )


def classify_lines(lines: DataFrame, max_broadcast_deliveries: int = 200_000,
                   headers: DataFrame | None = None) -> DataFrame:
    """Every delivered line with ``status``, ``reason`` and its parsed ticket columns.

    Input columns: ``file_name, line_number, received_at, line``. Output: the
    four origin columns, ``status`` (accepted, quarantined or skipped),
    ``reason`` (NULL unless quarantined) and the ten typed ticket columns
    (meaningful on accepted lines). ``headers`` holds the deliveries' first
    lines if they are not all among ``lines``.

    The header table holds one row per delivery. Up to
    ``max_broadcast_deliveries`` deliveries (a few hundred bytes each) it is
    broadcast, so the lines are never shuffled; beyond that the lines are
    shuffled by delivery and adaptive execution splits oversized deliveries.
    """
    prepared = _split_lines(lines)
    headers = _headers(prepared if headers is None else _split_lines(headers))
    headers = broadcast_if_small(headers, max_broadcast_deliveries)
    joined = prepared.join(headers, list(DELIVERY_KEY), "left")

    # Pick each ticket column's field first, then unquote it in a second
    # projection, so every field is extracted once however often unquoting
    # refers to it.
    picked = {
        f"_field_{c}": F.when(F.col(f"_pos_{c}") > 0, F.try_element_at(F.col("_fields"), F.col(f"_pos_{c}")))
        for c in TICKET_COLUMNS
    }
    raw = {f"_raw_{c}": unquote(f"_field_{c}") for c in TICKET_COLUMNS}
    summons_text = F.col("_raw_summons_number")
    summons = F.when(summons_text.rlike(DIGITS), summons_text.try_cast("long"))

    skipped = (F.col("line_number") == 1) | (F.col("_text") == "") | F.col("_text").eqNullSafe(F.col("_header_text"))
    problem = (
        F.when(F.col("_collision").isNull(), F.lit("missing_header"))
        .when(F.col("_collision"), F.lit("header_collision"))
        .when(F.size("_fields") != F.col("_header_fields"), F.lit("field_count"))
        .when(summons.isNull(), F.lit("bad_summons"))
    )
    status = (
        F.when(skipped, F.lit("skipped"))
        .when(problem.isNotNull(), F.lit("quarantined"))
        .otherwise(F.lit("accepted"))
    )
    reason = F.when(~skipped, problem)

    typed = {
        "summons_number": summons,
        "issue_date": parse_date(F.col("_raw_issue_date")),
        **{c: parse_int(F.col(f"_raw_{c}")) for c in INT_COLUMNS},
    }
    return joined.withColumns(picked).withColumns(raw).select(
        *LINE_ORIGIN_COLUMNS,
        "line",
        status.alias("status"),
        reason.alias("reason"),
        *[typed.get(c, F.col(f"_raw_{c}")).alias(c) for c in TICKET_COLUMNS],
    )


def accepted_tickets(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed ticket rows with their origin, repeats included."""
    return classified.where(F.col("status") == "accepted").select(*TICKET_COLUMNS, *LINE_ORIGIN_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Quarantined lines with their origin, text as stored, and reason."""
    return classified.where(F.col("status") == "quarantined").select(*LINE_ORIGIN_COLUMNS, "line", "reason")


def write_ingest(lines: DataFrame, out: str) -> DataFrame:
    """Write accepted and quarantined lines under the new folder ``out`` in one pass; return the accepted tickets.

    The table ``lines`` there has one partition per status; quarantined rows
    keep their text and reason.
    """
    path = os.path.join(out, "lines")
    kept = classify_lines(lines).where(F.col("status") != "skipped")
    text = F.when(F.col("status") == "quarantined", F.col("line"))
    kept.withColumn("line", text).write.partitionBy("status").parquet(path)
    return accepted_tickets(lines.sparkSession.read.schema(kept.schema).parquet(path))


def ticket_csv_ingest(lines: DataFrame) -> DataFrame:
    """Typed ticket rows of every accepted delivered line."""
    return accepted_tickets(classify_lines(lines))


def malformed_line_report(lines: DataFrame) -> DataFrame:
    """Every quarantined delivered line with the reason."""
    return quarantined_lines(classify_lines(lines))
