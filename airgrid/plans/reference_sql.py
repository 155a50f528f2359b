"""Reference SQL (DuckDB dialect) stating what the feed queries return.

Written independently of the Spark plans, straight from each query's
definition: row-number deduplication, a generated hourly series per batch,
ROWS frames, and band joins against the rule tables. Tests run these over the
same Parquet tables, registered as views under their table names, and compare
results with the Spark jobs. Sums for means are exact on millionths, the same
convention the jobs use, so results compare bit for bit.
"""

# Unicode white space, as a DuckDB string of characters to trim.
WS = ("chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)"
      "||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)"
      "||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)")

FEED_PRELUDE = f"""
WITH t AS (
  SELECT msg_id, batch_id, trim(station, {WS}) AS station, trim(pollutant, {WS}) AS pollutant,
         trim(unit, {WS}) AS unit, ts, value, status, has_status
  FROM readings WHERE ts IS NOT NULL
),
acc AS (
  SELECT t.* FROM t JOIN pollutant_rules r ON r.pollutant = t.pollutant AND r.unit = t.unit
),
clean AS (
  SELECT batch_id, station, pollutant, unit, ts,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         coalesce(NOT has_status OR lower(trim(status, {WS})) = 'ok', NOT has_status, false) AS valid,
         msg_id
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, station, pollutant, ts ORDER BY msg_id) AS rn
        FROM acc) WHERE rn = 1
),
masked AS (
  SELECT batch_id, station, pollutant, ts,
         CASE WHEN valid AND value > 0 THEN value END AS ica_value,
         CASE WHEN valid AND value >= 0 THEN value END AS nom_value
  FROM clean
),
bounds AS (SELECT batch_id, min(ts) AS lo, max(ts) AS hi FROM readings WHERE ts IS NOT NULL GROUP BY batch_id),
hours AS (
  SELECT batch_id, lo, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM bounds
),
series AS (SELECT DISTINCT batch_id, station, pollutant FROM clean),
grid AS (
  SELECT s.batch_id, s.station, s.pollutant, h.ts, h.lo, m.ica_value, m.nom_value, m.ts IS NULL AS filled,
         CAST(date_diff('hour', h.lo, h.ts) AS INTEGER) AS k
  FROM series s JOIN hours h USING (batch_id)
  LEFT JOIN masked m ON m.batch_id = s.batch_id AND m.station = s.station AND m.pollutant = s.pollutant
                    AND m.ts = h.ts
),
win AS (
  SELECT g.*, r.ica_window, r.divisor, r.decimals, r.report_unit, r.nowcast_factor,
    sum(CAST(ica_value AS DECIMAL(38, 6))) OVER w1 AS s1, count(ica_value) OVER w1 AS c1,
    sum(CAST(ica_value AS DECIMAL(38, 6))) OVER w8 AS s8, count(ica_value) OVER w8 AS c8,
    sum(CAST(ica_value AS DECIMAL(38, 6))) OVER w24 AS s24, count(ica_value) OVER w24 AS c24,
    sum(CAST(nom_value AS DECIMAL(38, 6))) OVER w8 AS n8, count(nom_value) OVER w8 AS nc8,
    max(nom_value) OVER w12 AS cmax, min(nom_value) OVER w12 AS cmin,
    lag(nom_value, 1) OVER w AS l1, lag(nom_value, 2) OVER w AS l2, lag(nom_value, 3) OVER w AS l3,
    lag(nom_value, 4) OVER w AS l4, lag(nom_value, 5) OVER w AS l5, lag(nom_value, 6) OVER w AS l6,
    lag(nom_value, 7) OVER w AS l7, lag(nom_value, 8) OVER w AS l8, lag(nom_value, 9) OVER w AS l9,
    lag(nom_value, 10) OVER w AS l10, lag(nom_value, 11) OVER w AS l11
  FROM grid g JOIN pollutant_rules r USING (pollutant)
  WINDOW w AS (PARTITION BY batch_id, station, pollutant ORDER BY ts),
         w1 AS (w ROWS BETWEEN CURRENT ROW AND CURRENT ROW),
         w8 AS (w ROWS BETWEEN 7 PRECEDING AND CURRENT ROW),
         w12 AS (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
         w24 AS (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
),
means AS (
  SELECT *,
    CASE ica_window WHEN 1 THEN CASE WHEN c1 >= 1 THEN s1::DOUBLE / c1 END
                    WHEN 8 THEN CASE WHEN c8 >= 6 THEN s8::DOUBLE / c8 END
                    WHEN 24 THEN CASE WHEN c24 >= 18 THEN s24::DOUBLE / c24 END END AS ica_mean,
    CASE ica_window WHEN 1 THEN c1 WHEN 8 THEN c8 WHEN 24 THEN c24 END AS ica_n,
    CASE WHEN nc8 >= 6 THEN n8::DOUBLE / nc8 END AS mean8,
    CASE WHEN nowcast_factor IS NOT NULL AND k >= 11
          AND (CASE WHEN nom_value IS NULL THEN 0 ELSE 1 END + CASE WHEN l1 IS NULL THEN 0 ELSE 1 END
               + CASE WHEN l2 IS NULL THEN 0 ELSE 1 END) >= 2
         THEN CASE WHEN cmax = 0 THEN 1.0
                   ELSE round_even(greatest(1.0 - (cmax - cmin) / cmax, 0.5) * 100.0, 0) / 100.0 END END AS wt
  FROM win
),
nowc AS (
  SELECT *,
    (coalesce(nom_value, 0) + wt * (coalesce(l1, 0) + wt * (coalesce(l2, 0) + wt * (coalesce(l3, 0)
      + wt * (coalesce(l4, 0) + wt * (coalesce(l5, 0) + wt * (coalesce(l6, 0) + wt * (coalesce(l7, 0)
      + wt * (coalesce(l8, 0) + wt * (coalesce(l9, 0) + wt * (coalesce(l10, 0) + wt * coalesce(l11, 0)))))))))))) /
    ((nom_value IS NOT NULL)::INT + wt * ((l1 IS NOT NULL)::INT + wt * ((l2 IS NOT NULL)::INT
      + wt * ((l3 IS NOT NULL)::INT + wt * ((l4 IS NOT NULL)::INT + wt * ((l5 IS NOT NULL)::INT
      + wt * ((l6 IS NOT NULL)::INT + wt * ((l7 IS NOT NULL)::INT + wt * ((l8 IS NOT NULL)::INT
      + wt * ((l9 IS NOT NULL)::INT + wt * ((l10 IS NOT NULL)::INT + wt * (l11 IS NOT NULL)::INT)))))))))))
    AS nowcast
  FROM means
)
"""

# Python's round(x, d) on the exact binary value: DuckDB's printf rounds the exact value.
ROUND_BY_DECIMALS = ("CASE decimals WHEN 0 THEN round_even(x, 0) "
                     "ELSE CAST(printf('%.' || decimals || 'f', x) AS DOUBLE) END")


def _rounded(expr: str) -> str:
    return ROUND_BY_DECIMALS.replace("x", f"({expr})")


ICA_HOURLY = FEED_PRELUDE + """
, c AS (SELECT batch_id, ts, station, pollutant, ica_mean / divisor AS c FROM nowc WHERE ica_mean IS NOT NULL)
SELECT batch_id, ts, station, pollutant, ica FROM (
  SELECT c.*, CAST(round_even(((b.i_hi - b.i_lo)::DOUBLE / (b.c_hi - b.c_lo)) * (c.c - b.c_lo) + b.i_lo, 0)
                   AS INTEGER) AS ica,
         row_number() OVER (PARTITION BY c.batch_id, c.station, c.pollutant, c.ts ORDER BY b.band_no) AS rn
  FROM c JOIN ica_bands b ON b.pollutant = c.pollutant AND c.c >= b.c_lo AND c.c <= b.c_hi
) WHERE rn = 1
"""

NOM_HOURLY = FEED_PRELUDE + f"""
, basis AS (
  SELECT batch_id, ts, station, pollutant, report_unit, decimals,
         CASE WHEN pollutant IN ('O3', 'NO2', 'SO2') THEN nom_value
              WHEN pollutant = 'CO' THEN mean8
              WHEN nowcast_factor IS NOT NULL THEN nowcast * nowcast_factor END / divisor AS c
  FROM nowc
),
conc AS (
  SELECT batch_id, ts, station, pollutant, report_unit AS unit,
         nullif({_rounded('c')}, 0) AS concentration
  FROM basis WHERE c IS NOT NULL
),
cat AS (
  SELECT c.*, (SELECT b.category FROM nom_bands b WHERE b.pollutant = c.pollutant
               AND ((c.concentration > b.lo AND c.concentration <= b.hi)
                    OR (b.band_no = (SELECT min(band_no) FROM nom_bands x WHERE x.pollutant = c.pollutant)
                        AND c.concentration = 0))
               ORDER BY b.band_no LIMIT 1) AS category
  FROM conc c WHERE concentration IS NOT NULL
)
SELECT cat.batch_id, cat.ts, cat.station, cat.pollutant, cat.unit, cat.concentration, cat.category,
       k.severity
FROM cat LEFT JOIN categories k ON k.category = cat.category
"""

DAILY_PRELUDE = FEED_PRELUDE + """
, daily AS (
  SELECT batch_id, station, pollutant, CAST(ts AS DATE) AS day,
         any_value(divisor) AS divisor, any_value(decimals) AS decimals, any_value(report_unit) AS report_unit,
         count(ica_value) AS ic, sum(CAST(ica_value AS DECIMAL(38, 6))) AS isum,
         count(nom_value) AS nc, sum(CAST(nom_value AS DECIMAL(38, 6))) AS nsum,
         max(nom_value) AS maxv, max(mean8) AS max8
  FROM nowc GROUP BY batch_id, station, pollutant, CAST(ts AS DATE)
)
"""

ICA_DAILY = DAILY_PRELUDE + """
, c AS (SELECT batch_id, day, station, pollutant, (isum::DOUBLE / ic) / divisor AS c
        FROM daily WHERE ic >= 18)
SELECT batch_id, day, station, pollutant, ica FROM (
  SELECT c.*, CAST(round_even(((b.i_hi - b.i_lo)::DOUBLE / (b.c_hi - b.c_lo)) * (c.c - b.c_lo) + b.i_lo, 0)
                   AS INTEGER) AS ica,
         row_number() OVER (PARTITION BY c.batch_id, c.station, c.pollutant, c.day ORDER BY b.band_no) AS rn
  FROM c JOIN ica_bands b ON b.pollutant = c.pollutant AND c.c >= b.c_lo AND c.c <= b.c_hi
) WHERE rn = 1 AND ica <> 0
"""

NOM_DAILY = DAILY_PRELUDE + f"""
, basis AS (
  SELECT batch_id, day, station, pollutant, report_unit, decimals,
         CASE WHEN pollutant IN ('O3', 'NO2', 'SO2') THEN maxv
              WHEN pollutant = 'CO' THEN max8
              WHEN pollutant IN ('PM10', 'PM2.5') AND nc >= 18 THEN nsum::DOUBLE / nc END
         / divisor AS c
  FROM daily
),
conc AS (
  SELECT batch_id, day, station, pollutant, report_unit AS unit, nullif({_rounded('c')}, 0) AS concentration
  FROM basis WHERE c IS NOT NULL
),
cat AS (
  SELECT c.*, (SELECT b.category FROM nom_bands b WHERE b.pollutant = c.pollutant
               AND ((c.concentration > b.lo AND c.concentration <= b.hi)
                    OR (b.band_no = (SELECT min(band_no) FROM nom_bands x WHERE x.pollutant = c.pollutant)
                        AND c.concentration = 0))
               ORDER BY b.band_no LIMIT 1) AS category
  FROM conc c WHERE concentration IS NOT NULL
)
SELECT cat.batch_id, cat.day, cat.station, cat.pollutant, cat.unit, cat.concentration, cat.category, k.severity
FROM cat LEFT JOIN categories k ON k.category = cat.category
"""

CLEAN_READINGS = FEED_PRELUDE + "SELECT batch_id, station, pollutant, unit, ts, value, valid, msg_id FROM clean"

MASKED_READINGS = FEED_PRELUDE + "SELECT batch_id, station, pollutant, ts, ica_value, nom_value FROM masked"

HOURLY_GRID = FEED_PRELUDE + """
SELECT batch_id, station, pollutant, ts, ica_value, nom_value, filled FROM grid
"""

ROLLING_MEAN = FEED_PRELUDE + """
SELECT batch_id, station, pollutant, ts, ica_mean AS mean, CAST(ica_n AS INTEGER) AS n_values
FROM nowc WHERE ica_mean IS NOT NULL
"""

NOWCAST = FEED_PRELUDE + """
SELECT batch_id, station, pollutant, ts, wt AS weight, nowcast FROM nowc WHERE nowcast IS NOT NULL
"""

DAILY_MEAN = DAILY_PRELUDE + """
SELECT batch_id, station, pollutant, day,
       CASE WHEN ic >= 18 THEN isum::DOUBLE / ic END AS ica_mean,
       CASE WHEN nc >= 18 THEN nsum::DOUBLE / nc END AS nom_mean
FROM daily WHERE ic >= 18 OR nc >= 18
"""

DAILY_MAX = DAILY_PRELUDE + """
SELECT batch_id, station, pollutant, day, maxv AS max_value FROM daily
WHERE pollutant IN ('O3', 'NO2', 'SO2') AND maxv IS NOT NULL
"""

DAILY_MAX_ROLLING = DAILY_PRELUDE + """
SELECT batch_id, station, pollutant, day, max8 AS max_mean FROM daily WHERE pollutant = 'CO' AND max8 IS NOT NULL
"""

SERIES_COVERAGE_DAILY = FEED_PRELUDE + """
SELECT batch_id, station, pollutant, CAST(ts AS DATE) AS day, CAST(count(*) AS INTEGER) AS grid_hours,
       CAST(count(ica_value) AS INTEGER) AS index_hours, CAST(count(nom_value) AS INTEGER) AS category_hours,
       count(ica_value) >= 18 AS index_ok, count(nom_value) >= 18 AS category_ok
FROM grid GROUP BY batch_id, station, pollutant, CAST(ts AS DATE)
"""

NETWORK_WORST = NOM_HOURLY.replace("SELECT cat.batch_id, cat.ts", ", rep AS (SELECT cat.batch_id, cat.ts", 1) + """
)
SELECT r.batch_id, r.ts, k.category, r.severity, r.n_series
FROM (SELECT batch_id, ts, max(severity) AS severity, count(*) AS n_series FROM rep
      WHERE category IS NOT NULL GROUP BY batch_id, ts) r
JOIN categories k ON k.severity = r.severity
"""

# ---- the four reports as named CTEs, for the queries built on them -------------

NOM_BAND_OF = """(SELECT b.category FROM nom_bands b WHERE b.pollutant = {t}.pollutant
               AND (({t}.{c} > b.lo AND {t}.{c} <= b.hi)
                    OR (b.band_no = (SELECT min(band_no) FROM nom_bands x WHERE x.pollutant = {t}.pollutant)
                        AND {t}.{c} = 0))
               ORDER BY b.band_no LIMIT 1)"""

REPORT_CTES = DAILY_PRELUDE + f"""
, ica_c AS (SELECT batch_id, ts, station, pollutant, ica_mean / divisor AS c FROM nowc WHERE ica_mean IS NOT NULL),
ica_rep AS (
  SELECT batch_id, ts, station, pollutant, ica FROM (
    SELECT c.*, CAST(round_even(((b.i_hi - b.i_lo)::DOUBLE / (b.c_hi - b.c_lo)) * (c.c - b.c_lo) + b.i_lo, 0)
                     AS INTEGER) AS ica,
           row_number() OVER (PARTITION BY c.batch_id, c.station, c.pollutant, c.ts ORDER BY b.band_no) AS rn
    FROM ica_c c JOIN ica_bands b ON b.pollutant = c.pollutant AND c.c >= b.c_lo AND c.c <= b.c_hi
  ) WHERE rn = 1
),
h_basis AS (
  SELECT batch_id, ts, station, pollutant, report_unit, decimals,
         CASE WHEN pollutant IN ('O3', 'NO2', 'SO2') THEN nom_value
              WHEN pollutant = 'CO' THEN mean8
              WHEN nowcast_factor IS NOT NULL THEN nowcast * nowcast_factor END / divisor AS c
  FROM nowc
),
h_conc AS (
  SELECT batch_id, ts, station, pollutant, report_unit AS unit, nullif({_rounded('c')}, 0) AS concentration
  FROM h_basis WHERE c IS NOT NULL
),
nom_rep AS (
  SELECT x.*, k.severity FROM (
    SELECT h.*, {NOM_BAND_OF.format(t='h', c='concentration')} AS category
    FROM h_conc h WHERE concentration IS NOT NULL) x
  LEFT JOIN categories k ON k.category = x.category
),
ica_day_c AS (SELECT batch_id, day, station, pollutant, (isum::DOUBLE / ic) / divisor AS c
              FROM daily WHERE ic >= 18),
ica_day AS (
  SELECT batch_id, day, station, pollutant, ica FROM (
    SELECT c.*, CAST(round_even(((b.i_hi - b.i_lo)::DOUBLE / (b.c_hi - b.c_lo)) * (c.c - b.c_lo) + b.i_lo, 0)
                     AS INTEGER) AS ica,
           row_number() OVER (PARTITION BY c.batch_id, c.station, c.pollutant, c.day ORDER BY b.band_no) AS rn
    FROM ica_day_c c JOIN ica_bands b ON b.pollutant = c.pollutant AND c.c >= b.c_lo AND c.c <= b.c_hi
  ) WHERE rn = 1 AND ica <> 0
),
d_basis AS (
  SELECT batch_id, day, station, pollutant, report_unit, decimals,
         CASE WHEN pollutant IN ('O3', 'NO2', 'SO2') THEN maxv
              WHEN pollutant = 'CO' THEN max8
              WHEN pollutant IN ('PM10', 'PM2.5') AND nc >= 18 THEN nsum::DOUBLE / nc END
         / divisor AS c
  FROM daily
),
d_conc AS (
  SELECT batch_id, day, station, pollutant, report_unit AS unit, nullif({_rounded('c')}, 0) AS concentration
  FROM d_basis WHERE c IS NOT NULL
),
nom_day AS (
  SELECT x.*, k.severity FROM (
    SELECT d.*, {NOM_BAND_OF.format(t='d', c='concentration')} AS category
    FROM d_conc d WHERE concentration IS NOT NULL) x
  LEFT JOIN categories k ON k.category = x.category
),
station_series AS (SELECT batch_id, station, count(DISTINCT pollutant) AS n FROM clean GROUP BY batch_id, station),
zone_members AS (SELECT DISTINCT zone, station FROM zones),
zone_series AS (
  SELECT s.batch_id, z.zone, count(*) AS n
  FROM (SELECT DISTINCT batch_id, station, pollutant FROM clean) s JOIN zone_members z USING (station)
  GROUP BY s.batch_id, z.zone
),
replay AS (
  SELECT DISTINCT report, period, station, pollutant, unit, concentration, ica, category, batch_id
  FROM (SELECT *, rank() OVER (PARTITION BY report, period ORDER BY written_at DESC, batch_id DESC) AS rk
        FROM report_history) WHERE rk = 1
)
"""


def _worst(rows: str, keys: str, counted: str, n_table: str = "", n_keys: str = "") -> str:
    """Worst category per `keys` over categorized `rows`; with `n_table`, the coverage rule."""
    inner = f"SELECT {keys}, max(severity) AS sev, count(*) AS m FROM {rows} WHERE category IS NOT NULL GROUP BY {keys}"
    cols = ", ".join(f"w.{k.strip()}" for k in keys.split(","))
    if not n_table:
        return (f"SELECT {cols}, k.category, w.sev AS severity, w.m AS {counted} "
                f"FROM ({inner}) w JOIN categories k ON k.severity = w.sev")
    return (f"SELECT {cols}, k.category, w.sev AS severity, CAST(n.n AS INTEGER) AS n_series, "
            f"CAST(w.m AS INTEGER) AS n_categorized FROM ({inner}) w JOIN {n_table} n USING ({n_keys}) "
            f"JOIN categories k ON k.severity = w.sev WHERE w.m >= ceil(n.n * 0.75)")


NETWORK_WORST_DAILY = REPORT_CTES + _worst("nom_day", "batch_id, day", "n_series")

STATION_WORST = REPORT_CTES + _worst("nom_rep", "batch_id, station, ts", "", "station_series", "batch_id, station")

STATION_WORST_DAILY = REPORT_CTES + _worst("nom_day", "batch_id, station, day", "", "station_series",
                                           "batch_id, station")

ZONE_WORST = REPORT_CTES + _worst("(SELECT r.*, z.zone FROM nom_rep r JOIN zone_members z USING (station))",
                                  "batch_id, zone, ts", "", "zone_series", "batch_id, zone")

ZONE_WORST_DAILY = REPORT_CTES + _worst("(SELECT r.*, z.zone FROM nom_day r JOIN zone_members z USING (station))",
                                        "batch_id, zone, day", "", "zone_series", "batch_id, zone")

ZONE_VIEW = REPORT_CTES + """
SELECT z.zone, r.batch_id, r.ts, r.station, r.pollutant, r.unit, r.concentration, r.category
FROM nom_rep r JOIN zone_members z USING (station)
"""

ZONE_VIEW_ICA = REPORT_CTES + """
SELECT z.zone, r.batch_id, r.ts, r.station, r.pollutant, r.ica FROM ica_rep r JOIN zone_members z USING (station)
"""

ICA_COLOR = REPORT_CTES + """
SELECT r.batch_id, r.ts, r.station, r.pollutant, r.ica,
       (SELECT c.fill FROM ica_colors c WHERE r.ica BETWEEN c.lo AND c.hi ORDER BY c.lo LIMIT 1) AS fill
FROM ica_rep r
"""

CATEGORY_STYLE = REPORT_CTES + """
SELECT r.batch_id, r.ts, r.station, r.pollutant, r.category, k.fill,
       CASE WHEN r.category IN ('Buena', 'Aceptable') THEN 'black' WHEN r.category IS NOT NULL THEN 'white' END
         AS text_color,
       CASE p.decimals WHEN 0 THEN '0' ELSE '0.' || repeat('0', p.decimals) END AS number_format,
       printf('%.' || p.decimals || 'f', r.concentration) AS shown
FROM nom_rep r JOIN pollutant_rules p USING (pollutant) LEFT JOIN categories k ON k.category = r.category
"""

EMPTY_PERIODS = REPORT_CTES + """
, grid_hours AS (SELECT DISTINCT batch_id, ts FROM grid)
SELECT h.batch_id, h.ts, 'ica_hourly' AS report FROM grid_hours h
WHERE NOT EXISTS (SELECT 1 FROM ica_rep r WHERE r.batch_id = h.batch_id AND r.ts = h.ts)
UNION ALL
SELECT h.batch_id, h.ts, 'nom_hourly' FROM grid_hours h
WHERE NOT EXISTS (SELECT 1 FROM nom_rep r WHERE r.batch_id = h.batch_id AND r.ts = h.ts)
"""

CATEGORY_HOURS_MONTHLY = REPORT_CTES + """
, latest AS (SELECT * FROM nom_rep WHERE category IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY station, pollutant, ts ORDER BY batch_id DESC) = 1)
SELECT station, pollutant, CAST(date_trunc('month', ts) AS DATE) AS month, category, count(*) AS hours
FROM latest GROUP BY station, pollutant, CAST(date_trunc('month', ts) AS DATE), category
"""

EXCEEDANCE_DAYS = REPORT_CTES + """
, latest AS (SELECT * FROM nom_day WHERE category IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY station, pollutant, day ORDER BY batch_id DESC) = 1),
y AS (SELECT station, pollutant, CAST(year(day) AS INTEGER) AS year, count(*) AS days,
             count(*) FILTER (WHERE severity >= 2) AS bad_days, max(severity) AS worst_sev
      FROM latest GROUP BY station, pollutant, year(day))
SELECT y.station, y.pollutant, y.year, y.days, y.bad_days, k.category AS worst
FROM y JOIN categories k ON k.severity = y.worst_sev
"""

STATION_VIEW_ICA = REPORT_CTES + """
, p AS (SELECT DISTINCT batch_id, ts FROM ica_rep), s AS (SELECT DISTINCT batch_id, station, pollutant FROM ica_rep)
SELECT s.batch_id, s.station, p.ts, s.pollutant, r.ica
FROM s JOIN p USING (batch_id)
LEFT JOIN ica_rep r ON r.batch_id = s.batch_id AND r.station = s.station AND r.pollutant = s.pollutant
                   AND r.ts = p.ts
"""

STATION_VIEW_NOM = REPORT_CTES + """
, p AS (SELECT DISTINCT batch_id, ts FROM nom_rep), s AS (SELECT DISTINCT batch_id, station, pollutant FROM nom_rep),
sw AS (""" + _worst("nom_rep", "batch_id, station, ts", "", "station_series", "batch_id, station") + """)
SELECT s.batch_id, s.station, p.ts, s.pollutant, r.concentration, r.category, sw.category AS station_category
FROM s JOIN p USING (batch_id)
LEFT JOIN nom_rep r ON r.batch_id = s.batch_id AND r.station = s.station AND r.pollutant = s.pollutant
                   AND r.ts = p.ts
LEFT JOIN sw ON sw.batch_id = s.batch_id AND sw.station = s.station AND sw.ts = p.ts
"""

UNIT_CONVERT = FEED_PRELUDE + """
SELECT m.batch_id, m.station, m.pollutant, m.ts, r.report_unit, m.nom_value / r.divisor AS concentration
FROM masked m JOIN pollutant_rules r USING (pollutant) WHERE m.nom_value IS NOT NULL
"""

REGULATORY_ROUND = FEED_PRELUDE + f"""
, u AS (SELECT m.batch_id, m.station, m.pollutant, m.ts, r.decimals, m.nom_value / r.divisor AS concentration
        FROM masked m JOIN pollutant_rules r USING (pollutant) WHERE m.nom_value IS NOT NULL)
SELECT batch_id, station, pollutant, ts, concentration, nullif({_rounded('concentration')}, 0) AS rounded,
       nullif({_rounded('concentration')}, 0) IS NULL AS suppressed
FROM u
"""

SERIES_SELECT = FEED_PRELUDE + """
SELECT t.batch_id, t.station, t.pollutant, t.unit,
       EXISTS (SELECT 1 FROM pollutant_rules r WHERE r.pollutant = t.pollutant AND r.unit = t.unit) AS accepted,
       count(*) AS rows, count(DISTINCT msg_id) AS messages
FROM t GROUP BY t.batch_id, t.station, t.pollutant, t.unit
"""

FEED_PROFILE = FEED_PRELUDE + """
, base AS (
  SELECT r.batch_id, count(*) AS rows, count(*) - count(DISTINCT r.msg_id) AS redelivered,
         count(*) FILTER (WHERE r.ts IS NULL) AS null_ts,
         count(*) FILTER (WHERE r.ts IS NOT NULL AND (epoch(r.ts) - epoch(b.lo)) % 3600 <> 0) AS off_grid,
         min(r.ts) AS first_ts, max(r.ts) AS last_ts
  FROM readings r LEFT JOIN bounds b USING (batch_id) GROUP BY r.batch_id
),
corr AS (SELECT batch_id, count(*) AS corrections FROM (
           SELECT batch_id FROM acc GROUP BY batch_id, station, pollutant, ts HAVING count(DISTINCT msg_id) > 1)
         GROUP BY batch_id),
inv AS (SELECT batch_id, count(*) FILTER (WHERE NOT valid) AS invalid FROM clean GROUP BY batch_id),
fil AS (SELECT batch_id, count(*) FILTER (WHERE filled) AS filled_hours FROM grid GROUP BY batch_id)
SELECT b.batch_id, b.rows, b.redelivered, b.null_ts, b.off_grid, coalesce(c.corrections, 0) AS corrections,
       coalesce(i.invalid, 0) AS invalid, b.first_ts, b.last_ts, coalesce(f.filled_hours, 0) AS filled_hours
FROM base b LEFT JOIN corr c USING (batch_id) LEFT JOIN inv i USING (batch_id) LEFT JOIN fil f USING (batch_id)
"""

# ---- stored history ------------------------------------------------------------

HISTORY_REPLAY = REPORT_CTES + "SELECT * FROM replay"

SERIES_CATALOG = REPORT_CTES + """
SELECT report, station, pollutant, min(period) AS first_period, max(period) AS last_period,
       count(*) FILTER (WHERE concentration IS NOT NULL OR ica IS NOT NULL) AS n_values
FROM replay GROUP BY report, station, pollutant
"""

REPORT_EXTENT = REPORT_CTES + """
SELECT report, min(period) AS first_period, max(period) AS last_period, count(DISTINCT period) AS periods,
       count(DISTINCT (station, pollutant)) AS series, count(*) AS rows
FROM replay GROUP BY report
"""

ZERO_AUDIT = """
SELECT report, batch_id, count(*) FILTER (WHERE concentration = 0) AS zeros, count(*) AS rows
FROM report_history WHERE report IN ('nom_hourly', 'nom_daily') GROUP BY report, batch_id
"""

HISTORY_RECLASSIFY = """
SELECT h.report, h.period, h.station, h.pollutant, h.batch_id, h.concentration, h.category, h.expected
FROM (SELECT r.*, """ + NOM_BAND_OF.format(t="r", c="concentration") + """ AS expected
      FROM report_history r WHERE r.report IN ('nom_hourly', 'nom_daily')) h
WHERE h.category IS DISTINCT FROM h.expected
"""

_NEW_HOURLY = """
new_nom AS (SELECT * FROM nom_rep QUALIFY batch_id = max(batch_id) OVER (PARTITION BY ts)),
stored_nom AS (SELECT * FROM replay WHERE report = 'nom_hourly')
"""

HISTORY_UPSERT = REPORT_CTES + ", " + _NEW_HOURLY + """
SELECT period, station, pollutant, unit, concentration, category, batch_id, 'history' AS origin
FROM stored_nom WHERE period NOT IN (SELECT ts FROM new_nom)
UNION ALL
SELECT ts, station, pollutant, unit, concentration, category, batch_id, 'new' FROM new_nom
"""

RERUN_DIFF = REPORT_CTES + ", " + _NEW_HOURLY + """
, common AS (SELECT DISTINCT period FROM stored_nom WHERE period IN (SELECT ts FROM new_nom)),
s AS (SELECT * FROM stored_nom WHERE period IN (SELECT period FROM common)),
n AS (SELECT * FROM new_nom WHERE ts IN (SELECT period FROM common)),
j AS (SELECT coalesce(s.period, n.ts) AS period, coalesce(s.station, n.station) AS station,
             coalesce(s.pollutant, n.pollutant) AS pollutant, s.concentration AS stored_concentration,
             s.category AS stored_category, n.concentration AS new_concentration, n.category AS new_category,
             s.period IS NOT NULL AS in_s, n.ts IS NOT NULL AS in_n
      FROM s FULL OUTER JOIN n ON s.period = n.ts AND s.station = n.station AND s.pollutant = n.pollutant)
SELECT period, station, pollutant, stored_concentration, stored_category, new_concentration, new_category,
       CASE WHEN NOT in_s THEN 'added' WHEN NOT in_n THEN 'removed' ELSE 'changed' END AS change
FROM j
WHERE NOT in_s OR NOT in_n OR stored_concentration IS DISTINCT FROM new_concentration
      OR stored_category IS DISTINCT FROM new_category
"""

HISTORY_UPSERT_ALL = REPORT_CTES + """
, new_all AS (
  SELECT 'ica_hourly' AS report, ts AS period, station, pollutant, NULL::VARCHAR AS unit,
         NULL::DOUBLE AS concentration, ica, NULL::VARCHAR AS category, batch_id FROM ica_rep
  UNION ALL SELECT 'nom_hourly', ts, station, pollutant, unit, concentration, NULL::INTEGER, category, batch_id
  FROM nom_rep
  UNION ALL SELECT 'ica_daily', CAST(day AS TIMESTAMP), station, pollutant, NULL, NULL, ica, NULL, batch_id
  FROM ica_day
  UNION ALL SELECT 'nom_daily', CAST(day AS TIMESTAMP), station, pollutant, unit, concentration, NULL, category,
                   batch_id FROM nom_day
),
winners AS (SELECT * FROM new_all QUALIFY batch_id = max(batch_id) OVER (PARTITION BY report, period))
SELECT r.*, 'history' AS origin FROM replay r
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.report = r.report AND w.period = r.period)
UNION ALL
SELECT *, 'new' FROM winners
"""

DATA_CAPTURE_MONTHLY = FEED_PRELUDE + """
, months AS (SELECT station, pollutant, CAST(date_trunc('month', ts) AS DATE) AS month,
                    count(DISTINCT CASE WHEN nom_value IS NOT NULL THEN ts END) AS valid_hours
             FROM grid GROUP BY station, pollutant, CAST(date_trunc('month', ts) AS DATE))
SELECT station, pollutant, month, CAST(day(last_day(month)) * 24 AS BIGINT) AS month_hours, valid_hours,
       valid_hours / (day(last_day(month)) * 24) AS capture, valid_hours / (day(last_day(month)) * 24) >= 0.75 AS complete
FROM months
"""

INDEX_HOURS_MONTHLY = REPORT_CTES + """
, latest AS (SELECT * FROM ica_rep
             QUALIFY row_number() OVER (PARTITION BY station, pollutant, ts ORDER BY batch_id DESC) = 1)
SELECT l.station, l.pollutant, CAST(date_trunc('month', l.ts) AS DATE) AS month, c.fill, count(*) AS hours
FROM latest l JOIN ica_colors c ON l.ica BETWEEN c.lo AND c.hi
GROUP BY l.station, l.pollutant, CAST(date_trunc('month', l.ts) AS DATE), c.fill
"""
