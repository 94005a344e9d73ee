"""Reference SQL (DuckDB dialect) for the exact grid-load jobs in :mod:`featurecraft.plans.grid`."""

from __future__ import annotations

_NUM = {
    "temperaturef": "temperature_f", "dewpointf": "dewpoint_f", "humidity": "humidity",
    "sealevelpressurein": "pressure_in", "visibilitymph": "visibility_mph", "windspeedkmh": "wind_speed_kmh",
    "gustspeedmph": "gust_mph", "precipitationmm": "precip_mm", "winddirdegrees": "wind_degrees",
}


def _num(c: str) -> str:
    v = f"try_cast(trim({c}) AS DOUBLE)"
    e = f"(CASE WHEN trim({c}) IN ('-', 'N/A', '') OR {v} = -9999 THEN NULL ELSE {v} END)"
    if c == "windspeedkmh":
        e = f"(CASE WHEN trim({c}) = 'Calm' THEN 0.0 ELSE {e} END)"
    return e


def _txt(c: str) -> str:
    return f"(CASE WHEN trim({c}) = '' THEN NULL ELSE trim({c}) END)"


_ORDER = ("temperature_f, humidity, dewpoint_f, pressure_in, visibility_mph, wind_direction, wind_speed_kmh, "
          "gust_mph, precip_mm, events, conditions, wind_degrees")

WEATHER_CLEAN_SQL = f"""
WITH w AS (SELECT DISTINCT * FROM weather WHERE try_strptime(dateutc, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
t AS (SELECT station, strptime(dateutc, '%Y-%m-%d %H:%M:%S') AS utc,
        {', '.join(f'{_num(k)} AS {v}' for k, v in _NUM.items())},
        {_txt('winddirection')} AS wind_direction, {_txt('events')} AS events, {_txt('conditions')} AS conditions
      FROM w),
r AS (SELECT *, row_number() OVER (PARTITION BY station, utc ORDER BY {_ORDER}) AS rn FROM t)
SELECT station,
  CASE WHEN utc < TIMESTAMP '2025-03-09 07:00:00' THEN utc - INTERVAL 5 HOUR ELSE utc - INTERVAL 4 HOUR END AS obs_time,
  temperature_f, dewpoint_f, humidity, pressure_in, visibility_mph, wind_direction, wind_speed_kmh, gust_mph,
  precip_mm, events, conditions, wind_degrees
FROM r WHERE rn = 1
"""

_MERGED = """ml AS (SELECT ptid, ts, first(name) AS name, avg(load) AS load
       FROM (SELECT DISTINCT ptid, ts, name, load FROM grid_load WHERE load IS NOT NULL) GROUP BY ptid, ts)"""
_MERGED_HOURLY = _MERGED.replace("ml AS", "mh AS").replace(
    "WHERE load IS NOT NULL", "WHERE load IS NOT NULL AND minute(ts) = 0 AND second(ts) = 0")

_NEAREST = f"""wc AS ({WEATHER_CLEAN_SQL}),
before AS (SELECT l.ptid, l.ts, w.obs_time AS bt FROM {{src}} l ASOF LEFT JOIN wc w
           ON l.name = w.station AND l.ts >= w.obs_time),
after AS (SELECT l.ptid, l.ts, w.obs_time AS aft FROM {{src}} l ASOF LEFT JOIN wc w
          ON l.name = w.station AND w.obs_time >= l.ts),
pick AS (SELECT b.ptid, b.ts, CASE WHEN bt IS NULL THEN aft WHEN aft IS NULL THEN bt
                 WHEN epoch_us(b.ts) - epoch_us(bt) <= epoch_us(aft) - epoch_us(b.ts) THEN bt ELSE aft END AS wt
         FROM before b JOIN after a USING (ptid, ts))"""

NEAREST_WEATHER_SQL = f"""
WITH {_MERGED}, {_NEAREST.format(src='ml')}
SELECT ml.ptid, ml.ts, ml.load, pick.wt AS weather_time, wc.temperature_f
FROM ml JOIN pick USING (ptid, ts) LEFT JOIN wc ON wc.station = ml.name AND wc.obs_time = pick.wt
"""

LAG_VALUES_SQL = f"""
WITH {_MERGED}
SELECT a.ptid, a.ts, a.load, b.load AS load_1h, c.load AS load_24h, d.load AS load_48h,
       a.load - b.load AS diff_1h, a.load - c.load AS diff_24h
FROM ml a
LEFT JOIN ml b ON b.ptid = a.ptid AND b.ts = a.ts - INTERVAL 1 HOUR
LEFT JOIN ml c ON c.ptid = a.ptid AND c.ts = a.ts - INTERVAL 24 HOUR
LEFT JOIN ml d ON d.ptid = a.ptid AND d.ts = a.ts - INTERVAL 48 HOUR
"""

DAILY_RESAMPLE_SQL = f"""
WITH {_MERGED}
SELECT ptid, 'daily_max' AS kind, ts::DATE AS period_start, max(load) AS value, count(*) AS readings FROM ml GROUP BY ALL
UNION ALL
SELECT ptid, 'median_4d', DATE '2025-01-01' + (floor((ts::DATE - DATE '2025-01-01') / 4) * 4)::INTEGER,
       median(load), count(*) FROM ml GROUP BY ALL
"""

CALENDAR_FEATURES_SQL = """
SELECT ts, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day,
  dayofyear(ts)::INTEGER AS doy, weekofyear(ts)::INTEGER AS iso_week, isodow(ts)::INTEGER - 1 AS dow,
  hour(ts)::INTEGER AS hour, (hour(ts) * 60 + minute(ts))::INTEGER AS minute_of_day,
  (ts::DATE - DATE '1970-01-01')::INTEGER AS epoch_day,
  (CASE WHEN isodow(ts) >= 6 OR ts::DATE IN (DATE '2025-01-01', DATE '2025-01-20', DATE '2025-02-17')
        THEN 1 ELSE 0 END)::INTEGER AS day_type
FROM (SELECT DISTINCT ts FROM grid_load)
"""

HOURLY_GRID_SQL = f"""
WITH {_MERGED_HOURLY},
g AS (SELECT ptid, unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-03-31 23:00:00',
                                          INTERVAL 1 HOUR)) AS ts FROM (SELECT DISTINCT ptid FROM grid_load))
SELECT g.ptid, g.ts, mh.load, mh.load IS NOT NULL AS present FROM g LEFT JOIN mh USING (ptid, ts)
"""

HISTOGRAM_SQL = f"""
WITH {_MERGED},
b AS (SELECT ptid, least(floor(load / 250), 11)::INTEGER AS bin FROM ml WHERE load >= 0 AND load <= 3000),
g AS (SELECT ptid, unnest(range(12)) AS bin FROM (SELECT DISTINCT ptid FROM ml))
SELECT g.ptid, g.bin * 250.0 AS bin_low, (g.bin + 1) * 250.0 AS bin_high, count(b.ptid) AS rows
FROM g LEFT JOIN b USING (ptid, bin) GROUP BY g.ptid, g.bin
"""

FORECAST_ACCURACY_SQL = f"""
WITH {_MERGED_HOURLY},
f AS (SELECT zone, ts, avg(forecast) AS forecast FROM (SELECT DISTINCT ts, zone, forecast FROM zone_forecast) GROUP BY ALL),
p AS (SELECT mh.name AS zone, mh.load AS a, f.forecast AS f FROM mh JOIN f ON f.zone = mh.name AND f.ts = mh.ts),
q AS (SELECT * FROM p UNION ALL SELECT 'all', a, f FROM p)
SELECT zone, count(*) AS rows, avg((a - f) ^ 2) AS mse, sqrt(avg((a - f) ^ 2)) AS rmse, avg(abs(a - f)) AS mae,
  100 * avg(CASE WHEN a <> 0 THEN abs(a - f) / abs(a) END) AS mape,
  CASE WHEN var_pop(a) = 0 THEN NULL ELSE 1 - sum((a - f) ^ 2) / (var_pop(a) * count(*)) END AS r2
FROM q GROUP BY zone
"""

TRAINING_SET_SQL = f"""
WITH {_MERGED_HOURLY}, {_NEAREST.format(src='mh')}
SELECT mh.ptid, mh.ts, mh.load, pick.wt AS weather_time, wc.temperature_f, wc.humidity, wc.wind_speed_kmh,
  isodow(mh.ts)::INTEGER - 1 AS dow, dayofyear(mh.ts)::INTEGER AS doy, day(mh.ts)::INTEGER AS day,
  month(mh.ts)::INTEGER AS month, hour(mh.ts)::INTEGER AS hour,
  b.load AS t_m1, c.load AS t_m24, d.load AS t_m48, mh.load - c.load AS tdif
FROM mh JOIN pick USING (ptid, ts) LEFT JOIN wc ON wc.station = mh.name AND wc.obs_time = pick.wt
LEFT JOIN mh b ON b.ptid = mh.ptid AND b.ts = mh.ts - INTERVAL 1 HOUR
LEFT JOIN mh c ON c.ptid = mh.ptid AND c.ts = mh.ts - INTERVAL 24 HOUR
LEFT JOIN mh d ON d.ptid = mh.ptid AND d.ts = mh.ts - INTERVAL 48 HOUR
"""

WEEKLY_PROFILE_SQL = """
WITH hours AS (
  SELECT ptid, ts, isodow(ts)::int - 1 AS dow, hour(ts)::int AS hour, avg(load) AS load
  FROM (SELECT DISTINCT ptid, ts, load FROM grid_load WHERE load IS NOT NULL AND ts = date_trunc('hour', ts)) GROUP BY ptid, ts),
profile AS (
  SELECT ptid, dow, hour, count(*) AS n, avg(load) AS m, stddev_samp(load) AS sd FROM hours WHERE ts < '2025-03-01' GROUP BY ALL)
SELECT h.ptid, h.dow, h.hour, coalesce(any_value(p.n), 0) AS hours, any_value(p.m) AS mean_load, any_value(p.sd) AS sd_load,
  count(*) FILTER (h.ts >= '2025-03-01') AS test_hours, sqrt(avg((h.load - p.m) ^ 2) FILTER (h.ts >= '2025-03-01')) AS test_rmse
FROM hours h LEFT JOIN profile p USING (ptid, dow, hour) GROUP BY h.ptid, h.dow, h.hour
"""

ROBUST_DEVIATION_SQL = """
WITH readings AS (SELECT DISTINCT ptid, ts, load FROM grid_load WHERE isfinite(load)),
middle AS (SELECT *, median(load) OVER (PARTITION BY ptid, isodow(ts), hour(ts)) AS median FROM readings),
spread AS (SELECT *, median(abs(load - median)) OVER (PARTITION BY ptid, isodow(ts), hour(ts)) AS mad FROM middle)
SELECT *, (load - median) / nullif(mad, 0) AS deviation FROM spread
"""
