"""Reference SQL (DuckDB dialect) stating what the sheet decoding returns.

Written from the decoding rules, independently of the Spark code: header row
by marker, header arrays by position, day-first and ISO time parsing with
explicit range checks, 24:00 repair from the nearest earlier non-24:00 row,
lowest row_no per (sheet, time). Tests compare the sheet jobs with it.
"""

from airgrid.plans.reference_sql import WS

SHEET_PRELUDE = f"""
WITH hdr AS (
  SELECT batch_id, any_value(file) AS file, any_value(sheet) AS sheet, any_value(sheet_no) AS sheet_no,
         min(CASE WHEN contains(cells[1], 'Fecha & Hora') THEN row_no END) AS hit
  FROM sheet_rows GROUP BY batch_id
),
located AS (
  SELECT batch_id, file, sheet, sheet_no, coalesce(hit, 0) AS h, hit IS NOT NULL AS found FROM hdr
),
heads AS (
  SELECT l.batch_id, l.h,
         any_value(CASE WHEN s.row_no = l.h THEN s.cells END) AS st,
         any_value(CASE WHEN s.row_no = l.h + 1 THEN s.cells END) AS po,
         any_value(CASE WHEN s.row_no = l.h + 2 THEN s.cells END) AS un
  FROM located l JOIN sheet_rows s ON s.batch_id = l.batch_id AND s.row_no BETWEEN l.h AND l.h + 2
  GROUP BY l.batch_id, l.h
),
cols AS (
  SELECT batch_id, p,
         nullif(trim(st[p + 1], {WS}), '') AS station,
         nullif(trim(po[p + 1], {WS}), '') AS pollutant,
         nullif(trim(un[p + 1], {WS}), '') AS unit
  FROM (SELECT batch_id, st, po, un, unnest(range(1, greatest(len(st), coalesce(len(po), 0),
                                                              coalesce(len(un), 0)))) AS p FROM heads)
),
data AS (
  SELECT s.batch_id, s.row_no, s.cells, trim(s.cells[1], {WS}) AS t
  FROM sheet_rows s JOIN located l USING (batch_id) WHERE s.row_no > l.h + 2
),
split AS (
  SELECT *, CASE WHEN strpos(t, ' ') > 0 THEN substr(t, 1, strpos(t, ' ') - 1) ELSE t END AS date_text,
            CASE WHEN strpos(t, ' ') > 0 THEN substr(t, strpos(t, ' ') + 1) END AS clock
  FROM data
),
marked AS (
  SELECT *, coalesce(clock = '24:00', false) AS is24,
         string_split(date_text, '/')[-1] AS own_year
  FROM split
),
prev AS (
  SELECT *, last_value(CASE WHEN NOT is24 THEN {{'y': own_year}} END IGNORE NULLS)
              OVER (PARTITION BY batch_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pv
  FROM marked
),
parsed AS (
  SELECT batch_id, row_no, cells, cells[1] AS time_text, is24 AS repaired,
    CASE
      WHEN is24 THEN
        CASE WHEN regexp_full_match(date_text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[^/]*')
                  AND regexp_full_match(CASE WHEN pv IS NULL THEN own_year ELSE pv.y END, '[0-9]{{4}}')
             THEN TRY(make_timestamp(CAST(CASE WHEN pv IS NULL THEN own_year ELSE pv.y END AS BIGINT),
                                     CAST(split_part(date_text, '/', 2) AS BIGINT),
                                     CAST(split_part(date_text, '/', 1) AS BIGINT), 0, 0, 0)) + INTERVAL 1 DAY END
      WHEN regexp_full_match(t, '([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})( ([0-9]{{1,2}}):([0-9]{{2}}))?') THEN
        CASE WHEN coalesce(CAST(nullif(regexp_extract(t, ' ([0-9]{{1,2}}):', 1), '') AS INTEGER), 0) < 24
                  AND coalesce(CAST(nullif(regexp_extract(t, ':([0-9]{{2}})$', 1), '') AS INTEGER), 0) < 60
             THEN TRY(make_timestamp(CAST(regexp_extract(t, '^[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{4}})', 1) AS BIGINT),
                                     CAST(regexp_extract(t, '^[0-9]{{1,2}}/([0-9]{{1,2}})/', 1) AS BIGINT),
                                     CAST(regexp_extract(t, '^([0-9]{{1,2}})/', 1) AS BIGINT),
                                     coalesce(CAST(nullif(regexp_extract(t, ' ([0-9]{{1,2}}):', 1), '') AS BIGINT), 0),
                                     coalesce(CAST(nullif(regexp_extract(t, ':([0-9]{{2}})$', 1), '') AS BIGINT), 0),
                                     0)) END
      WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?') THEN
        CASE WHEN CAST(substr(t, 12, 2) AS INTEGER) < 24 AND CAST(substr(t, 15, 2) AS INTEGER) < 60
                  AND coalesce(CAST(nullif(substr(t, 18, 2), '') AS INTEGER), 0) < 60
             THEN TRY(make_timestamp(CAST(substr(t, 1, 4) AS BIGINT), CAST(substr(t, 6, 2) AS BIGINT),
                                     CAST(substr(t, 9, 2) AS BIGINT), CAST(substr(t, 12, 2) AS BIGINT),
                                     CAST(substr(t, 15, 2) AS BIGINT),
                                     coalesce(CAST(nullif(substr(t, 18, 2), '') AS BIGINT), 0))) END
    END AS ts
  FROM prev
),
ranked AS (
  SELECT *, min(row_no) OVER (PARTITION BY batch_id, ts) AS kept_row_no FROM parsed
),
kept AS (SELECT * FROM ranked WHERE ts IS NOT NULL AND row_no = kept_row_no)
"""

TIMESTAMP_PARSE = SHEET_PRELUDE + "SELECT batch_id, row_no, time_text, ts FROM parsed"

MIDNIGHT_REPAIR = SHEET_PRELUDE + "SELECT batch_id, row_no, time_text, repaired, ts FROM parsed"

REJECT_BAD_DATES = SHEET_PRELUDE + "SELECT batch_id, row_no, time_text FROM parsed WHERE ts IS NULL"

HEADER_LOCATE = SHEET_PRELUDE + "SELECT batch_id, file, sheet, sheet_no, h AS header_row, found FROM located"

SHEET_DEDUP_FIRST = SHEET_PRELUDE + """
SELECT r.batch_id, r.row_no, r.ts, r.kept_row_no,
       coalesce(r.cells[2:] = k.cells[2:], false) AS identical
FROM ranked r JOIN ranked k ON k.batch_id = r.batch_id AND k.row_no = r.kept_row_no
WHERE r.ts IS NOT NULL AND r.row_no <> r.kept_row_no
"""

SHEET_UNPIVOT = SHEET_PRELUDE + """
SELECT d.batch_id, d.row_no, c.p AS pos, c.station, c.pollutant, c.unit, d.cells[1] AS time_text,
       d.cells[c.p + 1] AS cell, CASE WHEN c.p <> len(d.cells) - 1 THEN d.cells[c.p + 2] END AS status,
       c.p <> len(d.cells) - 1 AS has_status
FROM data d JOIN cols c ON c.batch_id = d.batch_id
WHERE c.station IS NOT NULL AND c.station <> 'Status'
"""

SHEET_INGEST = SHEET_PRELUDE + """
, series AS (
  SELECT c.* FROM cols c JOIN pollutant_rules r ON r.pollutant = c.pollutant AND r.unit = c.unit
  QUALIFY row_number() OVER (PARTITION BY c.batch_id, c.station, c.pollutant ORDER BY c.p DESC) = 1
)
SELECT k.batch_id, s.station, s.pollutant, s.unit, k.ts,
       CASE WHEN regexp_full_match(trim(k.cells[s.p + 1], {WS}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(k.cells[s.p + 1], {WS}) AS DOUBLE) END AS value,
       CASE WHEN s.p <> len(k.cells) - 1 THEN k.cells[s.p + 2] END AS status,
       s.p <> len(k.cells) - 1 AS has_status, k.row_no
FROM kept k JOIN series s ON s.batch_id = k.batch_id
""".replace("{WS}", WS)

NUMERIC_COERCE = SHEET_PRELUDE + """
, cells AS (
  SELECT d.batch_id, d.row_no, c.p AS pos, d.cells[c.p + 1] AS cell
  FROM data d JOIN cols c ON c.batch_id = d.batch_id
  WHERE c.station IS NOT NULL AND c.station <> 'Status'
)
SELECT batch_id, row_no, pos, cell,
       CASE WHEN regexp_full_match(trim(cell, {WS}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND NOT isinf(TRY_CAST(trim(cell, {WS}) AS DOUBLE))
            THEN TRY_CAST(trim(cell, {WS}) AS DOUBLE) END AS value
FROM cells
""".replace("{WS}", WS)

INGEST_PROFILE = SHEET_PRELUDE + """
, counts AS (
  SELECT batch_id, count(*) AS data_rows, count(*) FILTER (WHERE ts IS NULL) AS bad_dates,
         count(*) FILTER (WHERE ts IS NOT NULL AND row_no <> kept_row_no) AS duplicates,
         count(*) FILTER (WHERE ts IS NOT NULL AND row_no = kept_row_no) AS kept_rows,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM ranked GROUP BY batch_id
),
on_grid AS (
  SELECT k.batch_id, count(*) FILTER (WHERE date_diff('second', c.first_ts, k.ts) % 3600 = 0) AS n_on
  FROM kept k JOIN counts c USING (batch_id) GROUP BY k.batch_id
),
bad AS (
  SELECT batch_id, list(time_text ORDER BY first_row) AS examples FROM (
    SELECT batch_id, time_text, first_row,
           row_number() OVER (PARTITION BY batch_id ORDER BY first_row) AS n
    FROM (SELECT batch_id, time_text, min(row_no) AS first_row FROM parsed
          WHERE ts IS NULL AND time_text IS NOT NULL GROUP BY batch_id, time_text))
  WHERE n <= 10 GROUP BY batch_id
),
g AS (
  SELECT l.batch_id, l.found, c.*, b.examples, o.n_on,
         CASE WHEN c.first_ts IS NOT NULL THEN date_diff('second', c.first_ts, c.last_ts) // 3600 + 1 END AS gh
  FROM located l LEFT JOIN counts c USING (batch_id) LEFT JOIN on_grid o USING (batch_id)
  LEFT JOIN bad b USING (batch_id)
)
SELECT batch_id, found, coalesce(data_rows, 0) AS data_rows, coalesce(bad_dates, 0) AS bad_dates,
       coalesce(examples, []::VARCHAR[]) AS bad_examples, coalesce(duplicates, 0) AS duplicates,
       first_ts, last_ts, gh AS grid_hours, gh - coalesce(n_on, 0) AS filled_hours,
       coalesce(kept_rows, 0) AS kept_rows
FROM g
"""
