"""Reference SQL (DuckDB dialect) for the delivered-file queries, used to test the Spark plans.

The statements parse ``ticket_file_lines`` the same way the ingest does:
strip one carriage return, split fields on commas outside double quotes,
map fields by each delivery's own normalised header, skip blank and
header lines, quarantine malformed ones, and type dates and integers
strictly. Timestamps are returned as UTC wall-clock times.
"""

from __future__ import annotations

from ticketlens.schema import TICKET_COLUMNS

_UNQUOTE = (
    "CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND suffix({f}, '\"') "
    "THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END"
)

_RAW_COLUMNS = ",\n         ".join(
    f"CASE WHEN coalesce(list_position(names, '{c}'), 0) > 0 "
    f"THEN nullif({_UNQUOTE.format(f=f'fields[list_position(names, {chr(39)}{c}{chr(39)})]')}, '') END AS raw_{c}"
    for c in TICKET_COLUMNS
)

# Every delivered line with its status, reason and typed ticket columns.
CLASSIFIED_LINES_SQL = f"""
WITH stripped AS (
  SELECT file_name, line_number, timezone('UTC', received_at) AS received_at, line,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS txt
  FROM ticket_file_lines
),
split AS (
  SELECT *, regexp_extract_all(',' || txt, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields FROM stripped
),
headers AS (
  SELECT file_name, received_at, txt AS header_txt,
         list_transform(fields, lambda f: lower(replace(trim({_UNQUOTE.format(f='f')}, ' '), ' ', '_'))) AS names
  FROM split WHERE line_number = 1
),
mapped AS (
  SELECT s.*, h.header_txt, h.names, len(h.names) AS header_fields,
         len(list_distinct(h.names)) < len(h.names) AS collision,
         {_RAW_COLUMNS}
  FROM split s LEFT JOIN headers h USING (file_name, received_at)
),
classified AS (
  SELECT file_name, line_number, received_at, line,
         CASE WHEN line_number = 1 OR txt = '' OR txt IS NOT DISTINCT FROM header_txt THEN NULL
              WHEN collision IS NULL THEN 'missing_header'
              WHEN collision THEN 'header_collision'
              WHEN len(fields) <> header_fields THEN 'field_count'
              WHEN raw_summons_number IS NULL OR NOT regexp_full_match(raw_summons_number, '[0-9]+')
                   OR TRY_CAST(raw_summons_number AS BIGINT) IS NULL THEN 'bad_summons'
         END AS reason,
         line_number = 1 OR txt = '' OR txt IS NOT DISTINCT FROM header_txt AS skipped,
         TRY_CAST(raw_summons_number AS BIGINT) AS summons_number,
         raw_plate_id AS plate_id,
         raw_registration_state AS registration_state,
         CASE WHEN regexp_full_match(raw_issue_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(TRY_STRPTIME(raw_issue_date, '%Y-%m-%d') AS DATE) END AS issue_date,
         CASE WHEN regexp_full_match(raw_violation_code, '-?[0-9]+')
              THEN TRY_CAST(raw_violation_code AS INTEGER) END AS violation_code,
         raw_vehicle_body_type AS vehicle_body_type,
         raw_vehicle_make AS vehicle_make,
         CASE WHEN regexp_full_match(raw_violation_precinct, '-?[0-9]+')
              THEN TRY_CAST(raw_violation_precinct AS INTEGER) END AS violation_precinct,
         CASE WHEN regexp_full_match(raw_issuer_precinct, '-?[0-9]+')
              THEN TRY_CAST(raw_issuer_precinct AS INTEGER) END AS issuer_precinct,
         raw_violation_time AS violation_time
  FROM mapped
),
accepted AS (
  SELECT {", ".join(TICKET_COLUMNS)}, file_name, line_number, received_at
  FROM classified WHERE NOT skipped AND reason IS NULL
),
first_arrival AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY summons_number
                                 ORDER BY received_at, file_name, line_number) AS rn
    FROM accepted
  ) WHERE rn = 1
)
"""

TICKET_CSV_INGEST_SQL = CLASSIFIED_LINES_SQL + "SELECT * FROM accepted"

MALFORMED_LINE_REPORT_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, line_number, received_at, line, reason FROM classified WHERE NOT skipped AND reason IS NOT NULL
"""

FILE_DELIVERY_AUDIT_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, received_at, count(*) AS total_lines,
       count_if(NOT skipped AND reason IS NULL) AS accepted_lines,
       count_if(NOT skipped AND reason IS NOT NULL) AS quarantined_lines,
       count_if(skipped) AS skipped_lines,
       received_at > min(received_at) OVER (PARTITION BY file_name) AS redelivery
FROM classified GROUP BY file_name, received_at
"""

LATE_TICKET_AUDIT_SQL = CLASSIFIED_LINES_SQL + """
SELECT CAST(received_at AS DATE) AS arrival_date, count(*) AS accepted_lines,
       count_if(CAST(received_at AS DATE) - issue_date > 30) AS late_lines,
       CAST(max(CAST(received_at AS DATE) - issue_date) AS INTEGER) AS max_lag_days
FROM accepted GROUP BY 1
"""

FIRST_ARRIVAL_TICKETS_SQL = CLASSIFIED_LINES_SQL + "SELECT * FROM first_arrival"

FIRST_ARRIVAL_CODE_COUNTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT violation_code, count(*) AS tickets FROM first_arrival GROUP BY violation_code
"""

FIRST_ARRIVAL_DAILY_COUNTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT issue_date, count(*) AS tickets FROM first_arrival GROUP BY issue_date
"""

FIRST_ARRIVAL_TOP_CODES_BY_HOUR_BIN_SQL = CLASSIFIED_LINES_SQL + """,
parts AS (
  SELECT violation_code,
         CASE WHEN regexp_matches(substring(violation_time || 'M', 1, 2), '^[-0-9][0-9]$')
              THEN CAST(substring(violation_time || 'M', 1, 2) AS INTEGER) END AS h0,
         substring(violation_time || 'M', 5, 2) AS mer0
  FROM first_arrival
  WHERE issue_date >= DATE '2017-01-01' AND issue_date < DATE '2018-01-01'
    AND violation_time IS NOT NULL AND NOT starts_with(violation_time || 'M', 'na')
),
step1 AS (SELECT *, CASE WHEN mer0 = 'AM' AND h0 = 12 THEN 0 ELSE h0 END AS h1 FROM parts),
step2 AS (SELECT *, CASE WHEN mer0 = 'PM' AND h1 = 0 THEN 'AM' ELSE mer0 END AS mer2 FROM step1),
step3 AS (SELECT *, CASE WHEN mer2 = 'PM' AND h1 < 12 THEN h1 + 12 ELSE h1 END AS h3 FROM step2),
binned AS (
  SELECT violation_code,
         CASE WHEN h4 BETWEEN 0 AND 3 THEN '0_3' WHEN h4 BETWEEN 4 AND 7 THEN '4_7'
              WHEN h4 BETWEEN 8 AND 11 THEN '8_11' WHEN h4 BETWEEN 12 AND 15 THEN '12_15'
              WHEN h4 BETWEEN 16 AND 19 THEN '16_19' WHEN h4 BETWEEN 20 AND 23 THEN '20_23' END AS hour_bin
  FROM (SELECT *, CASE WHEN h3 > 23 THEN 23 ELSE h3 END AS h4 FROM step3)
)
SELECT hour_bin, violation_code, frequency FROM (
  SELECT hour_bin, violation_code, count(*) AS frequency,
         dense_rank() OVER (PARTITION BY hour_bin ORDER BY count(*) DESC) AS rnk
  FROM binned GROUP BY hour_bin, violation_code
) WHERE rnk <= 3
"""

QUARANTINE_COUNTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT reason, count(*) AS lines FROM classified WHERE NOT skipped AND reason IS NOT NULL GROUP BY reason
"""

# Query name -> reference statement.
_PAYLOAD = ", ".join(TICKET_COLUMNS[1:])

VERSION_HISTORY_SQL = CLASSIFIED_LINES_SQL + f""",
kept AS (
  SELECT summons_number, {_PAYLOAD}, file_name, line_number, min(received_at) AS received_at
  FROM accepted GROUP BY summons_number, {_PAYLOAD}, file_name, line_number
),
compared AS (
  SELECT *, row({_PAYLOAD}) IS DISTINCT FROM lag(row({_PAYLOAD})) OVER w
            OR row_number() OVER w = 1 AS starts
  FROM kept WINDOW w AS (PARTITION BY summons_number ORDER BY received_at, file_name, line_number)
)
SELECT summons_number, CAST(row_number() OVER w AS INTEGER) AS version, {_PAYLOAD}, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, lead(received_at) OVER w IS NULL AS is_current
FROM compared WHERE starts WINDOW w AS (PARTITION BY summons_number ORDER BY received_at, file_name, line_number)
"""

TICKETS_AS_OF_SQL = f"""
SELECT as_of, summons_number, version, {_PAYLOAD}
FROM ({VERSION_HISTORY_SQL})
JOIN (VALUES (TIMESTAMP '2016-10-01'), (TIMESTAMP '2017-01-01'), (TIMESTAMP '2017-04-01'), (TIMESTAMP '2017-07-01')) AS moments(as_of)
  ON valid_from <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, summons_number ORDER BY version DESC) = 1
"""

REPEAT_TICKET_ALERTS_SQL = CLASSIFIED_LINES_SQL + """,
named AS (SELECT * FROM first_arrival WHERE plate_id <> 'BLANKPLATE' AND issue_date IS NOT NULL),
spans AS (  -- each span of seven dates that holds a ticket of the arrival
  SELECT DISTINCT plate_id, received_at, issue_date - CAST(back AS INTEGER) AS start FROM named, range(7) AS r(back)
),
filled AS (
  SELECT s.plate_id, s.received_at, s.start, count(*) AS tickets
  FROM spans s JOIN named t ON t.plate_id = s.plate_id AND t.received_at <= s.received_at AND t.issue_date BETWEEN s.start AND s.start + 6
  GROUP BY ALL
)
SELECT plate_id, received_at AS alerted_at, max(tickets) AS tickets FROM filled GROUP BY ALL HAVING max(tickets) >= 3
"""

HELD_LINE_REPORT_SQL = """
SELECT file_name, timezone('UTC', received_at), line_number, line, timezone('UTC', stored_at),
       CAST(floor((epoch_us((SELECT max(stored_at) FROM ticket_line_arrivals)) - epoch_us(stored_at)) / 1000000) AS BIGINT) AS waited_seconds
FROM ticket_line_arrivals AS held
WHERE NOT EXISTS (
  FROM ticket_line_arrivals AS first
  WHERE first.line_number = 1 AND first.file_name = held.file_name AND first.received_at = held.received_at
)
"""

DELIVERY_REFERENCE_SQL: dict[str, str] = {
    "ticket_csv_ingest": TICKET_CSV_INGEST_SQL,
    "malformed_line_report": MALFORMED_LINE_REPORT_SQL,
    "file_delivery_audit": FILE_DELIVERY_AUDIT_SQL,
    "late_ticket_audit": LATE_TICKET_AUDIT_SQL,
    "incremental_ticket_load": FIRST_ARRIVAL_TICKETS_SQL,
    "compact_ticket_table": FIRST_ARRIVAL_TICKETS_SQL,
    "ticket_version_history": VERSION_HISTORY_SQL,
    "tickets_as_of": TICKETS_AS_OF_SQL,
    "repeat_ticket_alerts": REPEAT_TICKET_ALERTS_SQL,
    "held_line_report": HELD_LINE_REPORT_SQL,
    "ticket_stream_ingest": FIRST_ARRIVAL_TICKETS_SQL,
    "streaming_code_counts": FIRST_ARRIVAL_CODE_COUNTS_SQL,
    "streaming_daily_ticket_counts": FIRST_ARRIVAL_DAILY_COUNTS_SQL,
    "streaming_top_codes_by_hour_bin": FIRST_ARRIVAL_TOP_CODES_BY_HOUR_BIN_SQL,
    "stream_quarantine_counts": QUARANTINE_COUNTS_SQL,
}
