"""Reading and writing ticket CSV files.

``read_ticket_csv`` is the plain scan of one CSV layout: Spark's CSV reader
with a header, names normalised to the ticket columns, and values typed with
the same lenient rules as the delivered-line ingest (a malformed date or
integer becomes NULL instead of failing the job under ANSI mode). Spark reads
every file of one scan with the column order of its first header, so files
whose layouts differ go through ``ticketlens.sources.delivered_lines``, which
maps each line by its own file's header; ``delivered_lines_from_files`` turns
landed files into that line layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.text import normalize_name_text
from ticketlens.operators.joins import broadcast_if_small
from ticketlens.schema import TICKET_SCHEMA
from ticketlens.sources.delivered_lines import DIGITS, parse_date, parse_int

# Column headers of the exported ticket CSV, in export order.
CSV_HEADERS: tuple[str, ...] = (
    "Summons Number",
    "Plate ID",
    "Registration State",
    "Issue Date",
    "Violation Code",
    "Vehicle Body Type",
    "Vehicle Make",
    "Violation Precinct",
    "Issuer Precinct",
    "Violation Time",
)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column: trim, spaces to ``_``, lower case. Two names colliding is an error."""
    names = [normalize_name_text(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return df.toDF(*names)


def _typed(df: DataFrame, field: T.StructField):
    if field.name not in df.columns:
        return F.lit(None).cast(field.dataType).alias(field.name)
    c = F.col(field.name)
    if isinstance(df.schema[field.name].dataType, T.StringType):
        # Spark's reader already turns an empty field into NULL.
        if isinstance(field.dataType, T.DateType):
            c = parse_date(c)
        elif field.name == "summons_number":
            c = F.when(c.rlike(DIGITS), c.try_cast("long"))
        elif isinstance(field.dataType, T.IntegerType):
            c = parse_int(c)
    return c.cast(field.dataType).alias(field.name)


def read_ticket_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Tickets from CSV file(s) sharing one header layout, typed to the ticket schema.

    With ``infer_schema`` Spark samples the files to guess types first (an
    extra pass over the data); by default every field is read as text and
    typed by the ticket schema, which is one pass and never fails on a bad
    value. Columns missing from the header are NULL.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", infer_schema)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .csv(path)
    )
    df = normalize_columns(raw)
    return df.select(*[_typed(df, f) for f in TICKET_SCHEMA.fields])


def write_ticket_csv(df: DataFrame, path: str) -> None:
    """Write tickets as CSV with the export's headers; text keeps its edge spaces, NULL is empty."""
    renamed = df.select(*[F.col(c).alias(h) for c, h in zip(TICKET_SCHEMA.fieldNames(), CSV_HEADERS)])
    (
        renamed.write.option("header", True)
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def text_line_columns(scanned: DataFrame) -> DataFrame:
    """From rows of Spark's text source, the file, block, arrival time and text of each line.

    Works on a batch or a streaming read; the file metadata comes from the
    source's hidden ``_metadata`` column.
    """
    return scanned.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame, max_broadcast_blocks: int = 1_000_000) -> DataFrame:
    """Give each line of ``text_line_columns`` its 1-based position in its file.

    ``lines`` must come straight from a scan, with no shuffle in between, so
    that each block's lines are still in file order within their task. A
    small table of blocks gives each block's first line number (a running sum
    of the line counts of the file's earlier blocks), and a join attaches it,
    so no line moves between tasks.
    """
    scanned = lines.withColumn("_seq", F.monotonically_increasing_id())
    blocks = scanned.groupBy("file_name", "_block").agg(
        F.min("_seq").alias("_first_seq"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = blocks.withColumn("_offset", F.sum("_lines").over(earlier) - F.col("_lines")).drop("_lines")
    numbered = scanned.join(broadcast_if_small(offsets, max_broadcast_blocks), ["file_name", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_seq") - F.col("_first_seq") + 1).alias("line_number"),
        "received_at",
        "line",
    )


def delivered_lines_from_files(spark: SparkSession, path: str, max_broadcast_blocks: int = 1_000_000) -> DataFrame:
    """Landed CSV files as one row per physical line: ``file_name, line_number, received_at, line``.

    This is the layout ``ticketlens.sources.delivered_lines`` parses, so files
    whose headers differ can be loaded together. Files are read with Spark's
    text source, subfolders included, and split into blocks like any large
    file; lines are numbered without moving them between tasks (see
    ``number_lines``). ``received_at`` is the file's modification time. Lines
    are split on line feeds only, so a carriage return stays at the end of its
    line.
    """
    scanned = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    return number_lines(text_line_columns(scanned), max_broadcast_blocks)


def relative_to(lines: DataFrame, folder: str) -> DataFrame:
    """Delivered lines with file names as seen from ``folder``, and arrival times in whole seconds."""
    name = F.substring_index("file_name", folder.rstrip("/") + "/", -1)
    return lines.withColumns({"file_name": F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), "received_at": F.date_trunc("second", "received_at")})
