"""Reference SQL (DuckDB dialect) for the reports, used to test the Spark plans.

Each statement runs over the stored tables registered as views under their
own names (``parking_tickets``, ``fine_schedule``) and states what a report
returns independently of the Spark code. The cleaning stages are spelled out
once as common table expressions and shared by the statements.

Dialect notes: ``||`` is used instead of ``concat`` because DuckDB's
``concat`` skips NULLs; sums and counts are cast to BIGINT and calendar parts
to INTEGER to match Spark's types.
"""

from __future__ import annotations

_ORDER_COLUMNS = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in (
        "plate_id", "registration_state", "issue_date", "violation_code", "vehicle_body_type",
        "vehicle_make", "violation_precinct", "issuer_precinct", "violation_time",
    )
)

_TICKET_COLUMNS = (
    "summons_number, plate_id, registration_state, issue_date, violation_code, "
    "vehicle_body_type, vehicle_make, violation_precinct, issuer_precinct, violation_time"
)

# Cleaning stages: dedup -> in_year -> base (state repaired) -> clock steps -> timed.
CLEANING_STAGES_SQL = f"""
WITH dedup AS (
  SELECT {_TICKET_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY summons_number ORDER BY {_ORDER_COLUMNS}) AS rn
    FROM parking_tickets
  ) WHERE rn = 1
),
in_year AS (
  SELECT * FROM dedup WHERE issue_date >= DATE '2017-01-01' AND issue_date < DATE '2018-01-01'
),
replacement AS (
  SELECT registration_state AS state FROM in_year
  WHERE registration_state IS NOT NULL AND registration_state <> '99'
  GROUP BY registration_state ORDER BY count(*) DESC, registration_state ASC LIMIT 1
),
base AS (
  SELECT summons_number, plate_id,
         CASE WHEN registration_state = '99'
              THEN coalesce((SELECT state FROM replacement), '99') ELSE registration_state END
           AS registration_state,
         issue_date, violation_code, vehicle_body_type, vehicle_make, violation_precinct,
         issuer_precinct, violation_time
  FROM in_year
),
parts AS (
  SELECT *, violation_time || 'M' AS vt,
         CASE WHEN regexp_matches(substring(violation_time || 'M', 1, 2), '^[-0-9][0-9]$')
              THEN CAST(substring(violation_time || 'M', 1, 2) AS INTEGER) END AS h0,
         CASE WHEN regexp_matches(substring(violation_time || 'M', 3, 2), '^[-0-9][0-9]$')
              THEN CAST(substring(violation_time || 'M', 3, 2) AS INTEGER) END AS m0,
         substring(violation_time || 'M', 5, 2) AS mer0
  FROM base
),
step1 AS (SELECT *, CASE WHEN mer0 = 'AM' AND h0 = 12 THEN 0 ELSE h0 END AS h1 FROM parts),
step2 AS (SELECT *, CASE WHEN mer0 = 'PM' AND h1 = 0 THEN 'AM' ELSE mer0 END AS mer2 FROM step1),
step3 AS (SELECT *, CASE WHEN mer2 = 'PM' AND h1 < 12 THEN h1 + 12 ELSE h1 END AS h3 FROM step2),
step4 AS (SELECT *, CASE WHEN h3 > 23 THEN 23 ELSE h3 END AS h4 FROM step3),
timed AS (
  SELECT summons_number, plate_id, registration_state, issue_date, violation_code,
         vehicle_body_type, vehicle_make, violation_precinct, issuer_precinct,
         vt AS violation_time, h4 AS violation_hour, m0 AS violation_minute
  FROM step4 WHERE vt IS NOT NULL AND vt NOT LIKE 'na%'
),
binned AS (
  SELECT *, CASE WHEN violation_hour BETWEEN 0 AND 3 THEN '0_3'
                 WHEN violation_hour BETWEEN 4 AND 7 THEN '4_7'
                 WHEN violation_hour BETWEEN 8 AND 11 THEN '8_11'
                 WHEN violation_hour BETWEEN 12 AND 15 THEN '12_15'
                 WHEN violation_hour BETWEEN 16 AND 19 THEN '16_19'
                 WHEN violation_hour BETWEEN 20 AND 23 THEN '20_23' END AS hour_bin,
         CASE WHEN month(issue_date) IN (12, 1, 2) THEN 'Winter'
              WHEN month(issue_date) IN (3, 4, 5) THEN 'Spring'
              WHEN month(issue_date) IN (6, 7, 8) THEN 'Summer'
              WHEN month(issue_date) IN (9, 10, 11) THEN 'Fall' END AS season
  FROM timed
),
fines AS (
  SELECT violation_code AS fine_code,
         CASE WHEN fine_central_zone IS NULL AND fine_other_areas IS NULL THEN NULL
              ELSE (coalesce(fine_central_zone, 0) + coalesce(fine_other_areas, 0))::DOUBLE
                   / ((fine_central_zone IS NOT NULL)::INTEGER + (fine_other_areas IS NOT NULL)::INTEGER)
         END AS fine
  FROM fine_schedule
)
"""


def _top(stage: str, column: str, k: int, exclude_zero: bool = False) -> str:
    where = f"WHERE {column} IS NULL OR {column} <> 0" if exclude_zero else ""
    return (
        CLEANING_STAGES_SQL
        + f"SELECT {column}, count(*) AS frequency FROM {stage} {where} GROUP BY {column} "
        f"ORDER BY frequency DESC, {column} ASC NULLS LAST LIMIT {k}"
    )


def _top_per_group(stage: str, group: str, k: int) -> str:
    return CLEANING_STAGES_SQL + f"""
SELECT {group}, violation_code, frequency FROM (
  SELECT {group}, violation_code, count(*) AS frequency,
         row_number() OVER (PARTITION BY {group}
                            ORDER BY count(*) DESC, violation_code ASC NULLS LAST) AS rn
  FROM {stage} GROUP BY {group}, violation_code
) WHERE rn <= {k}
"""


DEDUP_TICKETS_SQL = CLEANING_STAGES_SQL + "SELECT * FROM dedup"
TICKETS_IN_YEAR_SQL = CLEANING_STAGES_SQL + "SELECT * FROM in_year"
REPAIR_REGISTRATION_STATE_SQL = CLEANING_STAGES_SQL + "SELECT * FROM base"
CLEAN_TICKETS_SQL = CLEANING_STAGES_SQL + "SELECT * FROM timed"
TOTAL_TICKETS_SQL = CLEANING_STAGES_SQL + "SELECT count(*) AS tickets FROM in_year"

CLEANING_FUNNEL_SQL = CLEANING_STAGES_SQL + """
SELECT (SELECT count(*) FROM parking_tickets) AS raw_rows,
       (SELECT count(*) FROM dedup) AS deduped_rows,
       (SELECT count(*) FROM in_year) AS in_year_rows,
       (SELECT count(*) FROM timed) AS timed_rows
"""

PREVIEW_ROWS_SQL = CLEANING_STAGES_SQL + "SELECT * FROM base ORDER BY summons_number LIMIT 6"

TICKETS_BY_STATE_SQL = _top("in_year", "registration_state", 15)
TICKETS_BY_STATE_IMPUTED_SQL = _top("base", "registration_state", 15)
TOP_VIOLATION_CODES_SQL = _top("base", "violation_code", 5)
TOP_BODY_TYPES_SQL = _top("base", "vehicle_body_type", 5)
TOP_VEHICLE_MAKES_SQL = _top("base", "vehicle_make", 5)
TOP_VIOLATION_PRECINCTS_SQL = _top("base", "violation_precinct", 5, exclude_zero=True)
TOP_ISSUER_PRECINCTS_SQL = _top("base", "issuer_precinct", 5, exclude_zero=True)
TOP_CODES_TIMED_SQL = _top("timed", "violation_code", 3)

_CHOSEN_PRECINCTS = """
chosen AS (
  SELECT issuer_precinct AS p FROM base WHERE issuer_precinct IS NULL OR issuer_precinct <> 0
  GROUP BY issuer_precinct ORDER BY count(*) DESC, issuer_precinct ASC NULLS LAST LIMIT 3
),
per_precinct AS (
  SELECT issuer_precinct, violation_code, frequency FROM (
    SELECT issuer_precinct, violation_code, count(*) AS frequency,
           row_number() OVER (PARTITION BY issuer_precinct
                              ORDER BY count(*) DESC, violation_code ASC NULLS LAST) AS rn
    FROM base WHERE issuer_precinct IN (SELECT p FROM chosen)
       OR (issuer_precinct IS NULL AND EXISTS (SELECT 1 FROM chosen WHERE p IS NULL))
    GROUP BY issuer_precinct, violation_code
  ) WHERE rn <= 10
)
"""

TOP_CODES_BY_PRECINCT_SQL = (
    CLEANING_STAGES_SQL.rstrip() + "," + _CHOSEN_PRECINCTS + "SELECT * FROM per_precinct"
)

CODES_COMMON_TO_PRECINCTS_SQL = CLEANING_STAGES_SQL.rstrip() + "," + _CHOSEN_PRECINCTS + """
SELECT violation_code, CAST(sum(frequency) AS BIGINT) AS frequency FROM per_precinct
GROUP BY violation_code
HAVING count(*) = (SELECT count(DISTINCT issuer_precinct) + max(CASE WHEN issuer_precinct IS NULL THEN 1 ELSE 0 END)
                   FROM per_precinct)
"""

TOP_CODES_EVERY_PRECINCT_SQL = _top_per_group("base", "issuer_precinct", 10)
TOP_CODES_BY_STATE_SQL = _top_per_group("base", "registration_state", 3)
TOP_CODES_BY_SEASON_SQL = _top_per_group("binned", "season", 3)

CHART_SERIES_SQL = CLEANING_STAGES_SQL.rstrip() + "," + _CHOSEN_PRECINCTS + """,
vp AS (
  SELECT violation_precinct, count(*) AS frequency FROM base
  WHERE violation_precinct IS NULL OR violation_precinct <> 0
  GROUP BY violation_precinct ORDER BY frequency DESC, violation_precinct ASC NULLS LAST LIMIT 5
),
ip AS (
  SELECT issuer_precinct, count(*) AS frequency FROM base
  WHERE issuer_precinct IS NULL OR issuer_precinct <> 0
  GROUP BY issuer_precinct ORDER BY frequency DESC, issuer_precinct ASC NULLS LAST LIMIT 5
)
SELECT 'violation_precincts' AS chart, CAST(violation_precinct AS VARCHAR) AS category, frequency,
       CAST(frequency AS VARCHAR) AS label FROM vp
UNION ALL
SELECT 'issuer_precincts', CAST(issuer_precinct AS VARCHAR), frequency, CAST(frequency AS VARCHAR) FROM ip
UNION ALL
SELECT 'codes_precinct_' || coalesce(CAST(issuer_precinct AS VARCHAR), 'null'),
       CAST(violation_code AS VARCHAR), frequency, CAST(frequency AS VARCHAR) FROM per_precinct
"""

TOP_CODES_BY_HOUR_BIN_SQL = CLEANING_STAGES_SQL + """
SELECT hour_bin, violation_code, frequency FROM (
  SELECT hour_bin, violation_code, count(*) AS frequency,
         dense_rank() OVER (PARTITION BY hour_bin ORDER BY count(*) DESC) AS rnk
  FROM binned GROUP BY hour_bin, violation_code
) WHERE rnk <= 3
"""

TICKETS_BY_HOUR_BIN_SQL = CLEANING_STAGES_SQL + "SELECT hour_bin, count(*) AS frequency FROM binned GROUP BY hour_bin"

CODE_HOUR_BIN_SHARE_SQL = CLEANING_STAGES_SQL + """
SELECT hour_bin, violation_code, frequency,
       frequency / sum(frequency) OVER (PARTITION BY hour_bin) AS share
FROM (SELECT hour_bin, violation_code, count(*) AS frequency FROM binned GROUP BY hour_bin, violation_code)
"""

TICKETS_BY_HOUR_SQL = CLEANING_STAGES_SQL + "SELECT violation_hour, count(*) AS frequency FROM timed GROUP BY violation_hour"
HOUR_DOMAIN_AUDIT_SQL = CLEANING_STAGES_SQL + "SELECT DISTINCT violation_hour FROM timed"
TICKETS_BY_SEASON_SQL = CLEANING_STAGES_SQL + "SELECT season, count(*) AS frequency FROM binned GROUP BY season"

MONTHLY_CODE_COUNTS_SQL = CLEANING_STAGES_SQL + """
SELECT CAST(month(issue_date) AS INTEGER) AS issue_month, violation_code, count(*) AS frequency
FROM timed GROUP BY 1, 2
"""

TICKETS_BY_WEEKDAY_SQL = CLEANING_STAGES_SQL + """
SELECT CAST(isodow(issue_date) AS INTEGER) AS iso_weekday, count(*) AS frequency FROM timed GROUP BY 1
"""

WEEKDAY_HOUR_HEATMAP_SQL = CLEANING_STAGES_SQL + """
SELECT CAST(isodow(issue_date) AS INTEGER) AS iso_weekday, violation_hour, count(*) AS frequency
FROM timed GROUP BY 1, 2
"""

DAILY_TICKET_COUNTS_SQL = CLEANING_STAGES_SQL + """
SELECT issue_date, tickets, CAST(sum(tickets) OVER (ORDER BY issue_date) AS BIGINT) AS running_tickets
FROM (SELECT issue_date, count(*) AS tickets FROM timed GROUP BY issue_date)
"""

TICKETS_BY_MONTH_SQL = CLEANING_STAGES_SQL + """
SELECT CAST(year(issue_date) AS INTEGER) AS issue_year, CAST(month(issue_date) AS INTEGER) AS issue_month,
       count(*) AS tickets
FROM dedup GROUP BY 1, 2
"""

ISSUE_YEAR_AUDIT_SQL = CLEANING_STAGES_SQL + """
SELECT CAST(year(issue_date) AS INTEGER) AS issue_year, count(*) AS tickets,
       coalesce(year(issue_date) = 2017, false) AS in_target
FROM dedup GROUP BY 1, 3
"""

_NULL_COUNTS = ",\n".join(
    f"  count_if({c} IS NULL) AS {c}_null_count" for c in _TICKET_COLUMNS.split(", ")
)

MISSING_VALUE_AUDIT_SQL = CLEANING_STAGES_SQL + f"SELECT count(*) AS row_cnt,\n{_NULL_COUNTS}\nFROM base"

_TOKEN_COUNTS = ",\n".join(
    f"  count_if({c} IS NULL{' OR ' + c + ' = ' + chr(39) + 'nan' + chr(39) if c in ('plate_id', 'registration_state', 'vehicle_body_type', 'vehicle_make', 'violation_time') else ''}) AS {c}_null_count"
    for c in _TICKET_COLUMNS.split(", ")
)

MISSING_TOKEN_AUDIT_SQL = CLEANING_STAGES_SQL + f"SELECT count(*) AS row_cnt,\n{_TOKEN_COUNTS}\nFROM base"

AMBIGUOUS_HOUR_AUDIT_SQL = CLEANING_STAGES_SQL + """
SELECT h0 AS violation_hour, mer0 AS violation_ampm, count(*) AS frequency FROM parts
WHERE (h0 = 0 AND mer0 = 'PM') OR (h0 = 12 AND mer0 = 'AM') OR h0 < 0
GROUP BY 1, 2
"""

PM_HOUR_AUDIT_SQL = CLEANING_STAGES_SQL + """
SELECT h1 AS violation_hour, mer2 AS violation_ampm, count(*) AS frequency FROM step2
WHERE mer2 = 'PM' AND h1 < 12 GROUP BY 1, 2
"""

HOUR_OVERFLOW_AUDIT_SQL = CLEANING_STAGES_SQL + "SELECT count_if(h3 > 23 AND mer2 = 'PM') AS records FROM step3"

INVALID_CLOCK_AUDIT_SQL = CLEANING_STAGES_SQL + """
SELECT CASE WHEN violation_time IS NULL THEN 'null'
            WHEN violation_time LIKE 'na%' THEN 'missing_token'
            WHEN regexp_full_match(violation_time, '(0[1-9]|1[0-2])[0-5][0-9][AP]') THEN 'well_formed'
            WHEN regexp_full_match(violation_time, '00[0-5][0-9][AP]') THEN 'zero_hour'
            WHEN regexp_full_match(violation_time, '(1[3-9]|2[0-3])[0-5][0-9][AP]') THEN 'hour_13_23'
            WHEN regexp_full_match(violation_time, '(2[4-9]|[3-9][0-9])[0-9][0-9][AP]') THEN 'hour_over_23'
            WHEN regexp_full_match(violation_time, '[0-9][0-9][6-9][0-9][AP]') THEN 'minute_over_59'
            ELSE 'other' END AS clock_class,
       count(*) AS frequency
FROM base GROUP BY 1
"""

STATE_REPAIR_CHECK_SQL = CLEANING_STAGES_SQL + """,
r AS (SELECT coalesce((SELECT state FROM replacement), '99') AS rs)
SELECT (SELECT rs FROM r) AS replacement_state,
       (SELECT count_if(registration_state = '99') FROM in_year) AS sentinel_before,
       (SELECT count_if(registration_state = '99') FROM base) AS sentinel_after,
       (SELECT count_if(registration_state = (SELECT rs FROM r)) FROM in_year) AS replacement_before,
       (SELECT count_if(registration_state = (SELECT rs FROM r)) FROM base) AS replacement_after,
       (SELECT count(*) FROM in_year) AS rows_before,
       (SELECT count(*) FROM base) AS rows_after
""".replace("\n,\nr AS", ",\nr AS", 1)

DUPLICATE_SUMMONS_AUDIT_SQL = f"""
SELECT summons_number, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions FROM (
  SELECT {_TICKET_COLUMNS}, count(*) AS n FROM parking_tickets GROUP BY ALL
) GROUP BY summons_number HAVING sum(n) >= 2
"""

_CONFLICT_COLUMNS = _TICKET_COLUMNS.split(", ")[1:]

DUPLICATE_CONFLICT_COLUMNS_SQL = (
    "WITH per_key AS (SELECT summons_number,\n"
    + ",\n".join(
        f"  (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)) > 1 AS {c}"
        for c in _CONFLICT_COLUMNS
    )
    + "\nFROM parking_tickets GROUP BY summons_number),\n"
    + "conflicted AS (SELECT * FROM per_key WHERE "
    + " OR ".join(_CONFLICT_COLUMNS)
    + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count_if({c}) AS conflicting_summons FROM conflicted"
        for c in _CONFLICT_COLUMNS
    )
)

TEXT_VARIANT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, upper(trim({c}, ' ')) AS canonical, count(*) AS frequency "
    f"FROM parking_tickets WHERE {c} <> upper(trim({c}, ' ')) GROUP BY {c}"
    for c in ("plate_id", "registration_state", "vehicle_body_type", "vehicle_make", "violation_time")
)

CLOCK_TEXT_DECODE_SQL = """
WITH counted AS (SELECT violation_time, count(*) AS tickets FROM parking_tickets GROUP BY violation_time),
parts AS (
  SELECT *, violation_time || 'M' AS vt,
         CASE WHEN regexp_matches(substring(violation_time || 'M', 1, 2), '^[-0-9][0-9]$')
              THEN CAST(substring(violation_time || 'M', 1, 2) AS INTEGER) END AS h0,
         CASE WHEN regexp_matches(substring(violation_time || 'M', 3, 2), '^[-0-9][0-9]$')
              THEN CAST(substring(violation_time || 'M', 3, 2) AS INTEGER) END AS m0,
         substring(violation_time || 'M', 5, 2) AS mer0
  FROM counted
),
step1 AS (SELECT *, CASE WHEN mer0 = 'AM' AND h0 = 12 THEN 0 ELSE h0 END AS h1 FROM parts),
step2 AS (SELECT *, CASE WHEN mer0 = 'PM' AND h1 = 0 THEN 'AM' ELSE mer0 END AS mer2 FROM step1),
step3 AS (SELECT *, CASE WHEN mer2 = 'PM' AND h1 < 12 THEN h1 + 12 ELSE h1 END AS h3 FROM step2),
step4 AS (SELECT *, CASE WHEN h3 > 23 THEN 23 ELSE h3 END AS h4 FROM step3)
SELECT violation_time, h4 AS violation_hour, m0 AS violation_minute, mer2 AS meridiem,
       CASE WHEN h4 BETWEEN 0 AND 3 THEN '0_3' WHEN h4 BETWEEN 4 AND 7 THEN '4_7'
            WHEN h4 BETWEEN 8 AND 11 THEN '8_11' WHEN h4 BETWEEN 12 AND 15 THEN '12_15'
            WHEN h4 BETWEEN 16 AND 19 THEN '16_19' WHEN h4 BETWEEN 20 AND 23 THEN '20_23' END AS hour_bin,
       coalesce(vt IS NOT NULL AND vt NOT LIKE 'na%', false) AS kept,
       tickets
FROM step4
"""

TICKET_FINES_SQL = CLEANING_STAGES_SQL + """,
top_codes AS (
  SELECT violation_code AS c FROM timed GROUP BY violation_code
  ORDER BY count(*) DESC, violation_code ASC NULLS LAST LIMIT 3
)
SELECT t.summons_number, t.violation_code, f.fine
FROM timed t LEFT JOIN fines f ON t.violation_code = f.fine_code
WHERE EXISTS (SELECT 1 FROM top_codes WHERE c IS NOT DISTINCT FROM t.violation_code)
""".replace("\n,\ntop_codes", ",\ntop_codes", 1)

FINE_REVENUE_SQL = TICKET_FINES_SQL.replace(
    "SELECT t.summons_number, t.violation_code, f.fine\n",
    "SELECT t.violation_code, count(*) AS tickets, sum(f.fine) AS total_fine\n",
) + "GROUP BY t.violation_code\n"

FINE_REVENUE_ALL_CODES_SQL = CLEANING_STAGES_SQL + """
SELECT c.violation_code, c.tickets, f.fine, c.tickets * f.fine AS total_fine
FROM (SELECT violation_code, count(*) AS tickets FROM timed GROUP BY violation_code) c
LEFT JOIN fines f ON c.violation_code = f.fine_code
"""

_REVENUE_BY = CLEANING_STAGES_SQL + """
SELECT {group}, count(*) AS tickets, count(f.fine) AS priced_tickets, coalesce(sum(f.fine), 0.0) AS total_fine
FROM binned t LEFT JOIN fines f ON t.violation_code = f.fine_code
GROUP BY {group}
"""

REVENUE_BY_SEASON_SQL = _REVENUE_BY.format(group="season")
REVENUE_BY_ISSUER_PRECINCT_SQL = _REVENUE_BY.format(group="issuer_precinct")

UNPRICED_CODES_AUDIT_SQL = CLEANING_STAGES_SQL + """
SELECT c.violation_code,
       CASE WHEN s.violation_code IS NULL THEN 'no_schedule_row' ELSE 'no_amount' END AS reason,
       c.tickets
FROM (SELECT violation_code, count(*) AS tickets FROM timed GROUP BY violation_code) c
LEFT JOIN fine_schedule s ON c.violation_code = s.violation_code
WHERE s.violation_code IS NULL OR (s.fine_central_zone IS NULL AND s.fine_other_areas IS NULL)
"""

ENRICH_TICKETS_SQL = CLEANING_STAGES_SQL + """
SELECT t.summons_number, t.plate_id, t.registration_state, t.issue_date, t.violation_code,
       t.vehicle_body_type, t.vehicle_make, t.violation_precinct, t.issuer_precinct, t.violation_time,
       t.violation_hour, t.violation_minute, t.hour_bin, CAST(year(t.issue_date) AS INTEGER) AS issue_year,
       CAST(month(t.issue_date) AS INTEGER) AS issue_month, t.season, f.fine
FROM binned t LEFT JOIN fines f ON t.violation_code = f.fine_code
"""

_PLATE_AGGS = """count(*) AS tickets, count(DISTINCT violation_code) AS distinct_codes,
       min(issue_date) AS first_issue_date, max(issue_date) AS last_issue_date"""

PLATE_TICKET_HISTORY_SQL = CLEANING_STAGES_SQL + f"""
SELECT plate_id, {_PLATE_AGGS},
       coalesce(list_sort(list_distinct(list(registration_state) FILTER (WHERE registration_state IS NOT NULL))),
                []::VARCHAR[]) AS states
FROM dedup WHERE plate_id IS NOT NULL GROUP BY plate_id
"""

REPEAT_OFFENDER_PLATES_SQL = CLEANING_STAGES_SQL + f"""
SELECT plate_id, {_PLATE_AGGS}
FROM dedup WHERE plate_id IS NOT NULL AND plate_id <> 'BLANKPLATE'
GROUP BY plate_id ORDER BY tickets DESC, plate_id ASC LIMIT 20
"""

PRECINCT_HOUR_HEATMAP_SQL = CLEANING_STAGES_SQL + """
SELECT issuer_precinct, violation_hour, count(*) AS frequency FROM timed GROUP BY 1, 2
"""

PLATE_FINE_EXPOSURE_SQL = CLEANING_STAGES_SQL + """
SELECT d.plate_id, count(*) AS tickets, count(f.fine) AS priced_tickets, coalesce(sum(f.fine), 0.0) AS total_fine
FROM dedup d LEFT JOIN fines f ON d.violation_code = f.fine_code
WHERE d.plate_id IS NOT NULL AND d.plate_id <> 'BLANKPLATE'
GROUP BY d.plate_id ORDER BY total_fine DESC, d.plate_id ASC LIMIT 20
"""

TABLE_PROFILE_SQL = """
SELECT CAST(ordinal AS INTEGER) AS ordinal, column_name, data_type,
       (SELECT count(*) FROM parking_tickets) AS row_count, 10 AS column_count
FROM (VALUES (1, 'summons_number', 'bigint'), (2, 'plate_id', 'string'), (3, 'registration_state', 'string'),
             (4, 'issue_date', 'date'), (5, 'violation_code', 'int'), (6, 'vehicle_body_type', 'string'),
             (7, 'vehicle_make', 'string'), (8, 'violation_precinct', 'int'), (9, 'issuer_precinct', 'int'),
             (10, 'violation_time', 'string')) AS t(ordinal, column_name, data_type)
"""

NAMED_PRECINCT_REPORT_SQL = CLEANING_STAGES_SQL + """
SELECT issuer_precinct, violation_code, count(*) AS frequency,
       CAST(row_number() OVER (PARTITION BY issuer_precinct ORDER BY count(*) DESC, violation_code NULLS LAST) AS INTEGER) AS code_rank,
       count(*) / (SELECT count(*) FROM base p WHERE p.issuer_precinct = b.issuer_precinct) AS precinct_share,
       (SELECT count_if(o.violation_code IS NOT DISTINCT FROM b.violation_code) / nullif(count(*), 0)
        FROM base o WHERE o.issuer_precinct IS DISTINCT FROM b.issuer_precinct) AS elsewhere_share
FROM base b WHERE issuer_precinct IN (19, 14, 1) GROUP BY issuer_precinct, violation_code
"""


def _fill_sql(column: str, missing: str) -> str:
    """SQL for ``column``, taken from the plate's commonest value where it is missing."""
    lacks = f"({{t}}.{column} IS NULL OR trim({{t}}.{column}, ' ') = '' OR {{t}}.{column} IN ({missing}))"
    return (
        f"CASE WHEN {lacks.format(t='d')} AND coalesce(d.plate NOT IN ('', 'BLANKPLATE'), false) THEN coalesce("
        f"(SELECT v.{column} FROM plated v WHERE v.plate = d.plate AND NOT {lacks.format(t='v')} "
        f"GROUP BY v.{column} ORDER BY count(*) DESC, v.{column} LIMIT 1), d.{column}) ELSE d.{column} END AS {column}"
    )


FILL_VEHICLE_DETAILS_SQL = CLEANING_STAGES_SQL.rstrip() + f""",
plated AS (SELECT *, upper(trim(plate_id, ' ')) AS plate FROM dedup)
SELECT summons_number, plate_id, {_fill_sql("registration_state", "'nan', '99'")}, issue_date, violation_code,
       {_fill_sql("vehicle_body_type", "'nan'")}, {_fill_sql("vehicle_make", "'nan'")},
       violation_precinct, issuer_precinct, violation_time
FROM plated d
"""

# Pairs of plates one edit apart that share a state and make; fine for small tables, since it compares all plates that look alike.
MISREAD_PLATES_SQL = CLEANING_STAGES_SQL + """,
kept AS (SELECT * FROM dedup WHERE plate_id <> 'BLANKPLATE'),
counted AS (SELECT plate_id, count(*) AS tickets FROM kept GROUP BY plate_id),
looks AS (
  SELECT DISTINCT plate_id, registration_state AS state, vehicle_make AS make FROM kept
  WHERE trim(registration_state, ' ') NOT IN ('', 'nan', '99') AND registration_state NOT IN ('nan', '99')
    AND trim(vehicle_make, ' ') <> '' AND vehicle_make <> 'nan'
),
pairs AS (
  SELECT DISTINCT a.plate_id AS a, b.plate_id AS b FROM looks a JOIN looks b USING (state, make)
  WHERE a.plate_id <> b.plate_id AND abs(length(a.plate_id) - length(b.plate_id)) <= 1 AND levenshtein(a.plate_id, b.plate_id) = 1
)
SELECT s.plate_id, l.plate_id, s.tickets, l.tickets
FROM pairs JOIN counted s ON s.plate_id = a JOIN counted l ON l.plate_id = b
WHERE l.tickets > s.tickets OR (l.tickets = s.tickets AND l.plate_id < s.plate_id)
"""

CODE_COMBINATIONS_SQL = CLEANING_STAGES_SQL.replace("WITH", "WITH RECURSIVE", 1) + """,
owned AS (SELECT DISTINCT plate_id, violation_code AS code FROM dedup WHERE plate_id <> 'BLANKPLATE' AND violation_code IS NOT NULL),
baskets AS (SELECT plate_id, list(code) AS owned_codes FROM owned GROUP BY plate_id),
total AS (SELECT count(*) AS n FROM baskets),
single AS (SELECT code, count(*) AS plates FROM owned GROUP BY code HAVING count(*) * 100 >= (SELECT n FROM total)),
grown AS (
  SELECT [code] AS codes, plates, plates / n AS chance FROM single, total
  UNION ALL
  SELECT codes, plates, chance FROM (
    SELECT list_append(g.codes, s.code) AS codes, g.chance * s.plates / n AS chance, n,
           (SELECT count(*) FROM baskets WHERE list_has_all(owned_codes, list_append(g.codes, s.code))) AS plates
    FROM grown g JOIN single s ON s.code > g.codes[-1], total
  ) WHERE plates * 100 >= n
)
SELECT codes, plates, plates / n / chance AS lift FROM grown, total WHERE len(codes) > 1
"""

SUMMONS_NUMBER_GAPS_SQL = """
SELECT summons_number + 1 AS first_unused, following - 1 AS last_unused, following - summons_number - 1 AS numbers
FROM (
    SELECT summons_number, lead(summons_number) OVER (ORDER BY summons_number) AS following
    FROM (SELECT DISTINCT summons_number FROM parking_tickets)
)
WHERE following > summons_number + 1
"""

# Query name -> reference statement.
REFERENCE_SQL: dict[str, str] = {
    "named_precinct_report": NAMED_PRECINCT_REPORT_SQL,
    "fill_vehicle_details": FILL_VEHICLE_DETAILS_SQL,
    "dedup_tickets": DEDUP_TICKETS_SQL,
    "tickets_in_year": TICKETS_IN_YEAR_SQL,
    "repair_registration_state": REPAIR_REGISTRATION_STATE_SQL,
    "clean_tickets": CLEAN_TICKETS_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "total_tickets": TOTAL_TICKETS_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "tickets_by_state": TICKETS_BY_STATE_SQL,
    "tickets_by_state_imputed": TICKETS_BY_STATE_IMPUTED_SQL,
    "top_violation_codes": TOP_VIOLATION_CODES_SQL,
    "top_body_types": TOP_BODY_TYPES_SQL,
    "top_vehicle_makes": TOP_VEHICLE_MAKES_SQL,
    "top_violation_precincts": TOP_VIOLATION_PRECINCTS_SQL,
    "top_issuer_precincts": TOP_ISSUER_PRECINCTS_SQL,
    "top_codes_by_precinct": TOP_CODES_BY_PRECINCT_SQL,
    "top_codes_every_precinct": TOP_CODES_EVERY_PRECINCT_SQL,
    "codes_common_to_precincts": CODES_COMMON_TO_PRECINCTS_SQL,
    "top_codes_by_state": TOP_CODES_BY_STATE_SQL,
    "chart_series": CHART_SERIES_SQL,
    "top_codes_by_hour_bin": TOP_CODES_BY_HOUR_BIN_SQL,
    "sql_over_view": TOP_CODES_BY_HOUR_BIN_SQL,
    "tickets_by_hour_bin": TICKETS_BY_HOUR_BIN_SQL,
    "code_hour_bin_share": CODE_HOUR_BIN_SHARE_SQL,
    "tickets_by_hour": TICKETS_BY_HOUR_SQL,
    "top_codes_timed": TOP_CODES_TIMED_SQL,
    "tickets_by_season": TICKETS_BY_SEASON_SQL,
    "top_codes_by_season": TOP_CODES_BY_SEASON_SQL,
    "monthly_code_counts": MONTHLY_CODE_COUNTS_SQL,
    "tickets_by_weekday": TICKETS_BY_WEEKDAY_SQL,
    "weekday_hour_heatmap": WEEKDAY_HOUR_HEATMAP_SQL,
    "daily_ticket_counts": DAILY_TICKET_COUNTS_SQL,
    "tickets_by_month": TICKETS_BY_MONTH_SQL,
    "missing_value_audit": MISSING_VALUE_AUDIT_SQL,
    "missing_token_audit": MISSING_TOKEN_AUDIT_SQL,
    "ambiguous_hour_audit": AMBIGUOUS_HOUR_AUDIT_SQL,
    "pm_hour_audit": PM_HOUR_AUDIT_SQL,
    "hour_overflow_audit": HOUR_OVERFLOW_AUDIT_SQL,
    "hour_domain_audit": HOUR_DOMAIN_AUDIT_SQL,
    "invalid_clock_audit": INVALID_CLOCK_AUDIT_SQL,
    "clock_text_decode": CLOCK_TEXT_DECODE_SQL,
    "issue_year_audit": ISSUE_YEAR_AUDIT_SQL,
    "text_variant_audit": TEXT_VARIANT_AUDIT_SQL,
    "duplicate_summons_audit": DUPLICATE_SUMMONS_AUDIT_SQL,
    "duplicate_conflict_columns": DUPLICATE_CONFLICT_COLUMNS_SQL,
    "state_repair_check": STATE_REPAIR_CHECK_SQL,
    "ticket_fines": TICKET_FINES_SQL,
    "fine_revenue": FINE_REVENUE_SQL,
    "fine_revenue_all_codes": FINE_REVENUE_ALL_CODES_SQL,
    "revenue_by_season": REVENUE_BY_SEASON_SQL,
    "revenue_by_issuer_precinct": REVENUE_BY_ISSUER_PRECINCT_SQL,
    "unpriced_codes_audit": UNPRICED_CODES_AUDIT_SQL,
    "enrich_tickets": ENRICH_TICKETS_SQL,
    "plate_ticket_history": PLATE_TICKET_HISTORY_SQL,
    "repeat_offender_plates": REPEAT_OFFENDER_PLATES_SQL,
    "precinct_hour_heatmap": PRECINCT_HOUR_HEATMAP_SQL,
    "plate_fine_exposure": PLATE_FINE_EXPOSURE_SQL,
    "misread_plates": MISREAD_PLATES_SQL,
    "code_combinations": CODE_COMBINATIONS_SQL,
    "summons_number_gaps": SUMMONS_NUMBER_GAPS_SQL,
}
