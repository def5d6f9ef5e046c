"""A ticket table keyed by summons number where the first arrival wins.

Delivered lines are merged batch by batch. Each batch is parsed, reduced to
one candidate per summons number, compared with the rows already in the table,
and only candidates that arrived first are written. Every attempt at a batch
writes into fresh folders of its own, and the batch's delivery list is written
last as its commit mark; readers only see committed attempts, and a batch
that is already committed is not merged again. So a batch that dies half-way
and is re-run, a replayed streaming micro-batch, or a delivery that is loaded
twice never duplicates or loses a row, nothing is ever overwritten or
deleted, and the final table is the same however the deliveries were batched.

A line is read with the header of its own delivery. The log keeps the headers,
and holds back lines that arrive before theirs, so a delivery may be spread
over any number of batches in any order.

Layout under ``root`` (``<b>`` is the batch id, ``<a>`` the attempt)::

    tickets/batch=<b>/attempt=<a>/        rows that won in that batch
    retracted/batch=<b>/attempt=<a>/      stored rows that those winners replaced
    quarantine/batch=<b>/attempt=<a>/     malformed lines with their reason
    counts/batch=<b>/attempt=<a>/view=<v>/  signed count changes per view key
    headers/batch=<b>/attempt=<a>/        first lines of deliveries
    held/batch=<b>/attempt=<a>/           lines whose header had not arrived by then
    deliveries/batch=<b>/attempt=<a>/     deliveries merged by the batch (commit mark)
    compacted/upto=<b>/attempt=<a>/<k>/   all that readers need of kind <k> up to batch <b>, in fewer files
    compactions/upto=<b>/attempt=<a>/     commit mark of a compaction

A compaction merges every kind: replaced rows are taken out of the table for
good, count changes are summed up, and held lines whose header came are
dropped. Readers then open its files and those of later batches only. Files of
attempts that never committed stay behind unread, as do the small files that a
compaction replaces (``superseded`` lists them for removal).

Winners and their count changes are computed from the same candidates, so the
running counts always equal a count over the table: a count view never has to
rescan the table. A candidate replaces an existing row only if it sorts
earlier by (received_at, file_name, line_number), which happens only when
deliveries arrive out of order; the old row's count is then withdrawn.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.calendar import in_calendar_year
from ticketlens.functions.clock import decode_clock, hour_bin, is_kept_time
from ticketlens.operators.dedup import dedup_by_key
from ticketlens.operators.joins import broadcast_if_small
from ticketlens.schema import FILE_LINE_SCHEMA, KEY, LINE_ORIGIN_COLUMNS, TARGET_YEAR, TICKET_COLUMNS, TICKET_SCHEMA
from ticketlens.sources.delivered_lines import DELIVERY_KEY, accepted_tickets, classify_lines, quarantined_lines

ARRIVAL_ORDER: tuple[str, ...] = ("received_at", "file_name", "line_number")
# A stored row is identified by its summons number and where it came from.
RETRACTION_KEY: tuple[str, ...] = ("summons_number", "received_at", "file_name", "line_number")
# Replacements beyond this many rows are anti-joined with a shuffle instead of a broadcast.
MAX_BROADCAST_RETRACTIONS = 2_000_000
LOG_COLUMNS: tuple[str, ...] = TICKET_COLUMNS + LINE_ORIGIN_COLUMNS

LOG_SCHEMA = T.StructType(
    list(TICKET_SCHEMA.fields)
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("batch", T.LongType()),
        T.StructField("attempt", T.StringType()),
    ]
)

# What Spark reports for a folder that is missing or holds no files yet.
NOT_WRITTEN_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

# Columns that name the attempt a stored row was written by.
ATTEMPT_KEY: tuple[str, ...] = ("batch", "attempt")

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("batch", T.LongType()),
        T.StructField("attempt", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType([LOG_SCHEMA[c] for c in LINE_ORIGIN_COLUMNS] + [T.StructField(c, T.StringType()) for c in ("line", "reason")])
# Kinds that only batches of delivered lines write, not a dump.
LINE_KINDS: tuple[str, ...] = ("headers", "held", "quarantine")


def _code_key(rows: DataFrame) -> DataFrame:
    return rows.select("violation_code")


def _date_key(rows: DataFrame) -> DataFrame:
    return rows.select("issue_date")


def _hour_bin_code_key(rows: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Tickets of ``year`` with a kept clock text, keyed by (hour bin, code)."""
    kept = rows.where(in_calendar_year("issue_date", year) & is_kept_time("violation_time"))
    decoded = decode_clock(kept, "violation_time", "_clock_")
    return decoded.select(hour_bin("_clock_hour").alias("hour_bin"), "violation_code")


# Count views kept up to date by every merge: name -> rows to key columns.
COUNT_VIEWS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "violation_code": _code_key,
    "issue_date": _date_key,
    "hour_bin_code": _hour_bin_code_key,
}


class TicketLog:
    """The first-arrival ticket table stored under ``root``.

    One writer merges into a log at a time (one incremental loader or one
    streaming query); any number of readers may read it meanwhile, and they
    only ever see committed batches.
    """

    def __init__(self, spark: SparkSession, root: str, views: Mapping[str, Callable] = COUNT_VIEWS):
        self.spark = spark
        self.root = root
        self.views = dict(views)

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _read(self, path: str, schema: T.StructType | None = None) -> DataFrame | None:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(path)
        except AnalysisException as error:
            if error.getCondition() in NOT_WRITTEN_YET:
                return None
            raise

    def _attempt_path(self, kind: str, batch_id: int, attempt: str) -> str:
        return self._path(kind, f"batch={batch_id}", f"attempt={attempt}")

    def _compacted_path(self, kind: str, upto: int, attempt: str) -> str:
        return self._path("compacted", f"upto={upto}", f"attempt={attempt}", kind)

    def _schema(self, kind: str) -> T.StructType:
        """Columns of one kind of rows, without those that name the attempt."""
        if kind == "counts":
            empty = self.spark.createDataFrame([], LOG_SCHEMA)
            keys = {field.name: field for key_of in self.views.values() for field in key_of(empty).schema}
            return T.StructType([*keys.values(), T.StructField("delta", T.LongType()), T.StructField("view", T.StringType())])
        if kind == "retracted":
            return T.StructType([LOG_SCHEMA[c] for c in RETRACTION_KEY])
        if kind == "tickets":
            return T.StructType([LOG_SCHEMA[c] for c in LOG_COLUMNS])
        return QUARANTINE_SCHEMA if kind == "quarantine" else FILE_LINE_SCHEMA

    def deliveries(self) -> DataFrame:
        """Committed deliveries: ``file_name, received_at, lines, batch, attempt``."""
        last = self._last_compaction()
        newer = self._newer_deliveries(last)
        return newer if last is None else self.spark.read.schema(DELIVERY_SCHEMA).parquet(self._compacted_path("deliveries", *last)).unionByName(newer)

    def _newer_deliveries(self, last: tuple[int, str] | None) -> DataFrame:
        """Deliveries committed after the compaction ``last``."""
        df = self._read(self._path("deliveries"), DELIVERY_SCHEMA)
        if df is None:
            return self.spark.createDataFrame([], DELIVERY_SCHEMA)
        return df if last is None else df.where(F.col("batch") > last[0])

    def next_batch_id(self) -> int:
        """One past the last committed batch."""
        last = self.deliveries().agg(F.max("batch")).first()[0]
        return 0 if last is None else int(last) + 1

    def is_committed(self, batch_id: int) -> bool:
        """Whether some attempt at ``batch_id`` has written its commit mark."""
        return self.deliveries().where(F.col("batch") == batch_id).limit(1).count() > 0

    def _committed(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Rows of ``df`` written by committed attempts (of batches below ``before``)."""
        attempts = self.deliveries().select(*ATTEMPT_KEY).distinct()
        if before is not None:
            df = df.where(F.col("batch") < before)
            attempts = attempts.where(F.col("batch") < before)
        return df.join(attempts, list(ATTEMPT_KEY), "left_semi")

    def _rows(self, kind: str, before: int | None = None) -> DataFrame | None:
        """Committed rows of one kind: those of the latest compaction, and of the batches after it (below ``before``)."""
        last, schema = self._last_compaction(), self._schema(kind)
        if last is None:
            df = self._read(self._path(kind), T.StructType([*schema, *(LOG_SCHEMA[c] for c in ATTEMPT_KEY)]))
            return None if df is None else self._committed(df, before).select(*schema.names)
        compacted = self.spark.read.schema(schema).parquet(self._compacted_path(kind, *last))
        # Only the batches since then are opened, by their folders, so the small files before are not even listed.
        newer = self._newer_deliveries(last)
        newer = newer if before is None else newer.where(F.col("batch") < before)
        newer = newer.where(F.col("received_at").isNotNull()) if kind in LINE_KINDS else newer
        paths = [self._attempt_path(kind, r["batch"], r["attempt"]) for r in newer.select(*ATTEMPT_KEY).distinct().collect()]
        if not paths:
            return compacted
        # The base path makes folders within an attempt (count views) columns.
        rows = self.spark.read.schema(schema).option("basePath", self._path(kind)).parquet(*paths)
        return compacted.unionByName(rows.select(*schema.names))

    def _last_compaction(self) -> tuple[int, str] | None:
        marks = self._read(self._path("compactions"))
        last = None if marks is None else marks.select("upto", "attempt").orderBy(F.desc("upto"), "attempt").first()
        return None if last is None else (int(last["upto"]), last["attempt"])

    def compact(self, rows_per_file: int = 5_000_000) -> bool:
        """Write all that readers need anew in fewer, larger files; returns False if there is nothing new to compact.

        Readers see the table as before until the new files were compared with
        the old rows and marked as committed, and only the new files after.
        Rows are sorted by summons number, so lookups skip most of them.
        """
        upto = self.next_batch_id() - 1
        last = self._last_compaction()
        if upto < 0 or (last is not None and last[0] == upto):
            return False
        current, attempt = self.tickets(), _new_attempt()
        check = [F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*LOG_COLUMNS)).alias("digest")]
        before = current.agg(*check).first()
        files = max(1, -(-before["rows"] // rows_per_file))
        path = self._compacted_path("tickets", upto, attempt)
        current.repartitionByRange(files, KEY).sortWithinPartitions(KEY).write.parquet(path)
        after = self.spark.read.schema(self._schema("tickets")).parquet(path).agg(*check)
        if after.first() != before:
            raise RuntimeError(f"the compacted table in {path} differs from the one it was made from")
        rest = {
            "counts": self._summed_changes(),
            "headers": self._first_lines(),
            "held": self.waiting(),
            "quarantine": self.quarantine(),
            "deliveries": self.deliveries(),
            "retracted": None,  # the rows named there are gone from the new files
        }
        for kind, rows in rest.items():
            rows = self.spark.createDataFrame([], self._schema(kind)) if rows is None else rows
            rows.hint("rebalance").write.parquet(self._compacted_path(kind, upto, attempt))
        after.write.parquet(self._path("compactions", f"upto={upto}", f"attempt={attempt}"))
        return True

    def _summed_changes(self) -> DataFrame | None:
        """Count changes of all views, one row per key."""
        changes = self._rows("counts")
        if changes is None:
            return None
        other = changes.where(~F.col("view").isin(list(self.views))).select("view").first()
        if other is not None:
            raise ValueError(f"the log also keeps the count view {other['view']!r}; open it with that view to compact it")
        keys = [c for c in changes.columns if c != "delta"]
        return changes.groupBy(*keys).agg(F.sum("delta").alias("delta")).where(F.col("delta") != 0)

    def superseded(self) -> list[str]:
        """Folders of single batches that no new reader needs after the latest compaction."""
        last = self._last_compaction()
        if last is None:
            return []
        done = self.deliveries().where(F.col("batch") <= last[0])
        done = done.groupBy(*ATTEMPT_KEY).agg(F.count("received_at").alias("delivered")).collect()
        kinds = ("tickets", "retracted", "counts", "deliveries")
        return sorted(
            self._attempt_path(kind, r["batch"], r["attempt"]) for r in done for kind in kinds + (LINE_KINDS if r["delivered"] else ())
        )

    def tickets(self, before: int | None = None) -> DataFrame:
        """The current table: one row per summons number, the earliest arrival.

        With ``before``, the table as it was before that batch, unless a compaction has merged it since.

        Every stored row is current unless a later batch replaced it, and each
        batch records the rows it replaced. Replacements only follow
        out-of-order deliveries, and a compaction settles them, so that record
        is small: the table is read as a scan with a broadcast anti-join
        against it, not a shuffle of the whole table.
        """
        current = self._rows("tickets", before)
        if current is None:
            return self.spark.createDataFrame([], self._schema("tickets"))
        retracted = self._rows("retracted", before)
        if retracted is not None:
            gone = broadcast_if_small(retracted, MAX_BROADCAST_RETRACTIONS)
            current = current.join(gone, list(RETRACTION_KEY), "left_anti").select(*LOG_COLUMNS)
        return current

    def quarantine(self) -> DataFrame | None:
        """Malformed lines with their reason, each once however often its delivery was loaded."""
        df = self._rows("quarantine")
        return None if df is None else df.dropDuplicates(list(LINE_ORIGIN_COLUMNS))

    def _first_lines(self, before: int | None = None) -> DataFrame | None:
        return self._rows("headers", before)

    def waiting(self, before: int | None = None) -> DataFrame | None:
        """Lines of deliveries whose header has not arrived (before batch ``before``)."""
        held = self._rows("held", before)
        if held is None:
            return None
        known = self._first_lines(before).select(*DELIVERY_KEY)
        return held.join(known, list(DELIVERY_KEY), "left_anti").select(*FILE_LINE_SCHEMA.fieldNames())

    def _view_keys(self, view: str) -> list[str]:
        return self.views[view](self.spark.createDataFrame([], LOG_SCHEMA)).columns

    def changes(self, view: str, batch_id: int | None = None) -> DataFrame:
        """Keys of a count view with their signed changes (``delta``), of all committed batches or of one.

        Those of one batch come from its own files, even after a compaction.
        """
        if batch_id is None:
            df = self._rows("counts")
        else:
            df = self._read(self._path("counts"), T.StructType([*self._schema("counts"), *(LOG_SCHEMA[c] for c in ATTEMPT_KEY)]))
            df = None if df is None else df.where(F.col("batch") == batch_id).join(self.deliveries().select(*ATTEMPT_KEY), list(ATTEMPT_KEY), "left_semi")
        df = self.spark.createDataFrame([], self._schema("counts")) if df is None else df
        return df.where(F.col("view") == view).select(*self._view_keys(view), "delta")

    def counts(self, view: str, name: str = "tickets") -> DataFrame:
        """Current ticket count per key of a count view; keys with no tickets are absent."""
        keys = self._view_keys(view)
        summed = self.changes(view).groupBy(*keys).agg(F.sum("delta").cast("long").alias(name))
        return summed.where(F.col(name) != 0)

    def merge(self, lines: DataFrame, batch_id: int) -> bool:
        """Merge one batch of delivered lines; returns False when the batch was already committed.

        Safe to repeat with the same id: a committed batch is left as it is,
        and an attempt that died before its commit mark is ignored and done
        again in new folders. Lines without their delivery's header wait in
        the log until a later batch brings it.
        """
        if self.is_committed(batch_id):
            return False
        first_lines = lines.where(F.col("line_number") == 1)
        known, waiting = self._first_lines(batch_id), self.waiting(batch_id)
        headers = first_lines
        if known is not None:
            headers = headers.unionByName(known.join(lines.select(*DELIVERY_KEY).distinct(), list(DELIVERY_KEY), "left_semi"))
        released = lines
        if waiting is not None:
            released = lines.unionByName(waiting.join(first_lines.select(*DELIVERY_KEY), list(DELIVERY_KEY), "left_semi"))
        classified = classify_lines(released, headers=headers).persist()
        try:
            attempt = _new_attempt()
            no_header = F.coalesce(F.col("reason") == "missing_header", F.lit(False))
            held = classified.where(no_header).select(*FILE_LINE_SCHEMA.fieldNames())
            first_lines.write.parquet(self._attempt_path("headers", batch_id, attempt))
            held.write.parquet(self._attempt_path("held", batch_id, attempt))
            quarantined_lines(classified.where(~no_header)).write.parquet(self._attempt_path("quarantine", batch_id, attempt))
            self._store(accepted_tickets(classified), lines, batch_id, attempt)
        finally:
            classified.unpersist()
        return True

    def load_dump(self, tickets: DataFrame) -> bool:
        """Put the rows of an exported dump into the table, with no file, line or arrival time; returns False if one is there already.

        A dump counts as earlier than any delivery, so its rows keep their
        summons numbers whatever is delivered, before or after.
        """
        if not self.deliveries().where(F.col("received_at").isNull()).isEmpty():
            return False
        origin = {f.name: F.lit(None).cast(f.dataType) for f in LOG_SCHEMA.fields if f.name in LINE_ORIGIN_COLUMNS}
        rows = tickets.select(*TICKET_COLUMNS).withColumns(origin)
        self._store(rows, None, self.next_batch_id(), _new_attempt())
        return True

    def _store(self, rows: DataFrame, arrived: DataFrame | None, batch_id: int, attempt: str) -> None:
        """Write the winners among ``rows`` and what they change, then commit the batch with its deliveries.

        These are counted over the lines that ``arrived``, or over the candidates, which are at hand, if there were no lines.
        """
        def path(kind: str) -> str:
            return self._attempt_path(kind, batch_id, attempt)

        candidates = dedup_by_key(rows, KEY, order_by=ARRIVAL_ORDER)
        paired = self._pair_with_existing(candidates.select(*LOG_COLUMNS), rows, batch_id).persist()
        try:
            wins = paired.where(F.col("_wins"))
            winners = wins.select(*LOG_COLUMNS)
            replaced = wins.where(F.col(f"_old_{KEY}").isNotNull()).select(
                *[F.col(f"_old_{c}").alias(c) for c in LOG_COLUMNS]
            )
            winners.sortWithinPartitions(KEY).write.parquet(path("tickets"))
            replaced.select(*RETRACTION_KEY).write.parquet(path("retracted"))
            self._count_changes(winners, replaced).coalesce(1).write.partitionBy("view").parquet(path("counts"))
            delivered = (paired if arrived is None else arrived).groupBy(*DELIVERY_KEY).agg(F.count(F.lit(1)).alias("lines"))
            delivered.write.parquet(path("deliveries"))
        finally:
            paired.unpersist()

    def _count_changes(self, winners: DataFrame, replaced: DataFrame) -> DataFrame:
        """Signed count changes of every count view, as one table with a ``view`` column.

        Winners add one to their key and replaced rows take one away; the
        changes of all views are written by a single job.
        """
        changes = None
        for view, key_of in self.views.items():
            plus = key_of(winners).withColumn("delta", F.lit(1))
            minus = key_of(replaced).withColumn("delta", F.lit(-1))
            keys = [c for c in plus.columns if c != "delta"]
            change = (
                plus.unionByName(minus)
                .groupBy(*keys)
                .agg(F.sum("delta").cast("long").alias("delta"))
                .withColumn("view", F.lit(view))
            )
            changes = change if changes is None else changes.unionByName(change, allowMissingColumns=True)
        return changes

    def _pair_with_existing(self, candidates: DataFrame, rows: DataFrame, batch_id: int) -> DataFrame:
        """Each candidate with the row it would replace (``_old_*``) and whether it wins (``_wins``).

        A candidate wins when its summons number has no committed row yet, or
        when it arrived earlier than that row. ``rows`` are the rows that the
        candidates were chosen from.
        """
        old_columns = [F.lit(None).cast(f.dataType).alias(f"_old_{f.name}")
                       for f in LOG_SCHEMA.fields if f.name not in ATTEMPT_KEY]
        versions = self._rows("tickets", batch_id)
        lo, hi = (None, None) if versions is None else rows.agg(F.min(KEY), F.max(KEY)).first()
        if lo is None:
            return candidates.select("*", *old_columns, F.lit(True).alias("_wins"))
        # Literal key bounds reach the Parquet reader and skip row groups of
        # older batches whose summons numbers lie outside this batch's range.
        in_range = versions.where(F.col(KEY).between(lo, hi)).select(*LOG_COLUMNS)
        touched = in_range.join(candidates.select(KEY), KEY, "left_semi")
        current = dedup_by_key(touched, KEY, order_by=[F.col(c).asc_nulls_first() for c in ARRIVAL_ORDER])
        old = current.select(*[F.col(c).alias(f"_old_{c}") for c in LOG_COLUMNS])
        paired = candidates.join(old, candidates[KEY] == old[f"_old_{KEY}"], "left")
        earlier = _sorts_before([F.col(c) for c in ARRIVAL_ORDER], [F.col(f"_old_{c}") for c in ARRIVAL_ORDER])
        from_dump = F.col("received_at").isNull() & F.col("_old_received_at").isNotNull()
        return paired.withColumn("_wins", F.col(f"_old_{KEY}").isNull() | from_dump | earlier)


def _new_attempt() -> str:
    """A fresh name; its first letter keeps Spark from reading the folder's name as a number."""
    return f"a{uuid.uuid4().hex}"


def _sorts_before(a: list[Column], b: list[Column]) -> Column:
    """Lexicographic ``a < b`` over non-NULL columns."""
    result = F.lit(False)
    for x, y in reversed(list(zip(a, b))):
        result = (x < y) | ((x == y) & result)
    return F.coalesce(result, F.lit(False))
