"""Reference SQL (DuckDB dialect) for the exact credit-risk jobs in :mod:`featurecraft.plans.credit`.

NaN tests go through a text round trip because DuckDB's ``isnan`` misses some NaN payloads read
from Parquet.
"""

from __future__ import annotations

THIRD_PARTY = [f"third_party_{i}" for i in range(1, 17)]
WEB_INFO = ["web_info_1", "web_info_2", "web_info_3"]
NUMERIC = ["social_info"] + THIRD_PARTY + WEB_INFO + ["channel_flag"]


def _clean(expr: str, suffix: str = "市省") -> str:
    s = f"regexp_replace(trim({expr}), '[{suffix}]$', '')"
    return f"(CASE WHEN {s} IN ('', '不详') THEN NULL ELSE {s} END)"


def _miss(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR isnan({c}::DOUBLE::VARCHAR::DOUBLE) OR {c} = -1 THEN NULL ELSE {c}::DOUBLE END)"


def _long(cols, expr=lambda c: c, name="column"):
    items = ", ".join(f"{{'{name}': '{c}', 'value': {expr(c)}}}" for c in cols)
    return f"unnest([{items}]) AS u"


def _flag(a: str, b: str) -> str:
    x, y = _clean(a), _clean(b)
    return f"(CASE WHEN {x} IS NULL OR {y} IS NULL THEN NULL WHEN {x} = {y} THEN 1 ELSE 0 END)::INTEGER"


CITY_AGREEMENT_SQL = f"""
SELECT idx,
  {_flag('user_info_2', 'user_info_4')} AS city_2_4, {_flag('user_info_2', 'user_info_8')} AS city_2_8,
  {_flag('user_info_4', 'user_info_8')} AS city_4_8, {_flag('user_info_2', 'user_info_20')} AS city_2_20,
  {_flag('user_info_7', 'user_info_19')} AS province_7_19,
  (CASE WHEN user_info_19 IS NULL OR user_info_7 IS NULL THEN NULL
        WHEN contains(user_info_19, user_info_7) THEN 1 ELSE 0 END)::INTEGER AS contain_19_7
FROM loans
"""

_ALL_COLS = ["listing_info", "user_info_2", "user_info_4", "user_info_7", "user_info_8", "user_info_19",
             "user_info_20", "education_info"] + NUMERIC
_SENT = ["social_info"] + THIRD_PARTY + WEB_INFO


def _is_missing(c: str) -> str:
    if c in _SENT:
        return f"({c} IS NULL OR isnan({c}::DOUBLE::VARCHAR::DOUBLE) OR {c} = -1)"
    return f"({c} IS NULL)"


MISSING_PROFILE_SQL = "WITH m AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_is_missing(c)}) AS missing, count(*) AS n FROM loans"
    for c in _ALL_COLS
) + """)
SELECT "column", missing, missing / n AS rate,
       row_number() OVER (ORDER BY missing / n DESC, "column")::INTEGER AS rank FROM m
"""


def _band_term(c: str) -> str:
    if c in NUMERIC:
        return f"(CASE WHEN {c} IS NULL OR isnan({c}::DOUBLE::VARCHAR::DOUBLE) OR {c} < 0 THEN 1 ELSE 0 END)"
    return f"(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"


MISSING_BANDS_SQL = f"""
WITH n AS (SELECT idx, ({' + '.join(_band_term(c) for c in _ALL_COLS)})::INTEGER AS n_null FROM loans)
SELECT idx, n_null, (CASE WHEN n_null <= 24 THEN 1 WHEN n_null <= 34 THEN 2 WHEN n_null <= 46 THEN 3
                          WHEN n_null <= 51 THEN 4 ELSE 5 END)::INTEGER AS band FROM n
"""

_CLEAN_LOANS = "c AS (SELECT idx, target, " + ", ".join(f"{_miss(x)} AS {x}" for x in THIRD_PARTY + WEB_INFO) + " FROM loans)"

CLEAN_IMPUTE_SQL = f"""
WITH {_CLEAN_LOANS},
s AS (SELECT {', '.join(f'avg({x}) AS m_{x}' for x in THIRD_PARTY)},
             {', '.join(f'median({x}) AS m_{x}' for x in WEB_INFO)} FROM c WHERE target IS NOT NULL)
SELECT idx, {', '.join(f'coalesce({x}, m_{x}) AS {x}' for x in THIRD_PARTY + WEB_INFO)} FROM c, s
"""

CONSTANT_COLUMNS_SQL = "WITH d AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}::DOUBLE) FILTER (WHERE NOT isnan({c}::DOUBLE::VARCHAR::DOUBLE)) AS k "
    f"FROM loans WHERE target IS NOT NULL" for c in NUMERIC
) + """)
SELECT "column", k AS distinct_fit_values, k <= 1 AS constant FROM d
"""

DESCRIBE_SQL = "WITH l AS (SELECT u.\"column\" AS \"column\", u.value AS v FROM loans, " + _long(NUMERIC, _miss) + ")" + """
SELECT "column", count(v) AS count, avg(v) AS mean, CASE WHEN count(v) < 2 THEN NULL ELSE stddev_samp(v) END AS stddev,
  min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
  max(v) AS max
FROM l WHERE v IS NOT NULL GROUP BY "column"
"""

_TEXT = ["user_info_2", "user_info_4", "user_info_7", "user_info_8", "user_info_19", "user_info_20", "education_info"]

ONE_HOT_SQL = f"""
WITH l AS (SELECT idx, u."column" AS "column", u.value AS value FROM loans, {_long(_TEXT)}),
lv AS (SELECT DISTINCT "column", value AS level FROM l WHERE value IS NOT NULL),
kept AS (SELECT "column" FROM lv GROUP BY "column" HAVING count(*) < 100)
SELECT l.idx, l."column", lv.level, (CASE WHEN l.value = lv.level THEN 1 ELSE 0 END)::INTEGER AS indicator
FROM l JOIN lv USING ("column") WHERE l."column" IN (SELECT "column" FROM kept)
"""

SCALING_SQL = f"""
WITH l AS (SELECT idx, target, u."column" AS "column", u.value AS x FROM loans, {_long(THIRD_PARTY, _miss)}),
s AS (SELECT "column", avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx, max(abs(x)) AS ma
      FROM l WHERE target IS NOT NULL AND x IS NOT NULL GROUP BY "column")
SELECT idx, "column",
  CASE WHEN sd = 0 THEN NULL ELSE (x - mean) / sd END AS z,
  CASE WHEN x IS NULL THEN NULL WHEN mx = mn THEN 0.0 ELSE (x - mn) / (mx - mn) END AS min_max,
  CASE WHEN ma = 0 THEN NULL ELSE x / ma END AS max_abs,
  (CASE WHEN x IS NULL THEN NULL WHEN x > 100 THEN 1 ELSE 0 END)::INTEGER AS above_100
FROM l LEFT JOIN s USING ("column")
"""

POLYNOMIAL_FEATURES_SQL = f"""
WITH c AS (SELECT idx, {_miss('third_party_1')} AS a, {_miss('third_party_2')} AS b, {_miss('third_party_3')} AS d
           FROM loans)
SELECT idx, CASE WHEN a IS NULL OR b IS NULL OR d IS NULL THEN NULL
                 ELSE [a, b, d, a * a, a * b, a * d, b * b, b * d, d * d] END AS terms FROM c
"""

ROW_NORMALIZE_SQL = """
WITH v AS (SELECT idx, [CASE WHEN web_info_1 = -1 THEN 0.0 ELSE web_info_1::DOUBLE END,
                        CASE WHEN web_info_2 = -1 THEN 0.0 ELSE web_info_2::DOUBLE END,
                        CASE WHEN web_info_3 = -1 THEN 0.0 ELSE web_info_3::DOUBLE END] AS v FROM loans),
n AS (SELECT idx, v, list_sum(list_transform(v, lambda x: abs(x))) AS l1,
             sqrt(list_sum(list_transform(v, lambda x: x * x))) AS l2 FROM v)
SELECT idx, list_transform(v, lambda x: CASE WHEN l1 = 0 THEN 0.0 ELSE x / l1 END) AS l1,
       list_transform(v, lambda x: CASE WHEN l2 = 0 THEN 0.0 ELSE x / l2 END) AS l2 FROM n
"""

MONTH_DEFAULT_RATE_SQL = """
WITH l AS (SELECT idx, target, strftime(listing_info, '%Y-%m') AS month FROM loans),
m AS (SELECT month, count(target) AS labelled, sum(target) AS d FROM l GROUP BY month)
SELECT idx, month, labelled, CASE WHEN labelled = 0 THEN NULL ELSE d / labelled END AS month_rate
FROM l JOIN m USING (month)
"""

ROLLING_DEFAULT_RATE_SQL = "WITH d AS (SELECT listing_info, count(*) AS n, sum(target) AS s FROM loans " \
    "WHERE target IS NOT NULL GROUP BY listing_info), r AS (SELECT listing_info, " + ", ".join(
        f"sum(s) OVER (ORDER BY listing_info ROWS BETWEEN {(w - 1) // 2} PRECEDING AND {(w - 1) // 2} FOLLOWING) / "
        f"sum(n) OVER (ORDER BY listing_info ROWS BETWEEN {(w - 1) // 2} PRECEDING AND {(w - 1) // 2} FOLLOWING) AS rate_{w}"
        for w in (1, 3, 5, 7, 9, 11)) + " FROM d) SELECT idx, " + ", ".join(
        f"rate_{w}" for w in (1, 3, 5, 7, 9, 11)) + " FROM loans LEFT JOIN r USING (listing_info)"

RANK_FEATURES_SQL = f"""
WITH l AS (SELECT idx, u."column" AS "column", u.value AS x FROM loans, {_long(THIRD_PARTY, _miss)}),
r AS (SELECT idx, "column", x,
        cume_dist() OVER (PARTITION BY "column" ORDER BY x) AS cume_rank,
        (rank() OVER (PARTITION BY "column" ORDER BY x)
         + count(*) OVER (PARTITION BY "column" ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0
          AS avg_rank,
        count(*) OVER (PARTITION BY "column") AS n
      FROM l WHERE x IS NOT NULL)
SELECT l.idx, l."column", r.cume_rank, r.avg_rank,
       CASE WHEN r.n IS NULL THEN NULL WHEN r.n = 1 THEN 0.0 ELSE (r.avg_rank - 1) / (r.n - 1) END AS scaled_rank
FROM l LEFT JOIN r USING (idx, "column")
"""

_PAIRS8 = [(THIRD_PARTY[i], THIRD_PARTY[j]) for i in range(8) for j in range(i + 1, 8)]
_PAIR_ITEMS = ", ".join(f"{{'x_col': '{a}', 'y_col': '{b}', 'x': {_miss(a)}, 'y': {_miss(b)}}}" for a, b in _PAIRS8)

PAIR_FEATURES_SQL = f"""
WITH p AS (SELECT idx, target, unnest([{_PAIR_ITEMS}]) AS q FROM loans)
SELECT idx, q.x_col AS x_col, q.y_col AS y_col,
  CASE WHEN q.y = 0 THEN NULL ELSE q.x / q.y END AS ratio,
  CASE WHEN q.x * q.y > 0 THEN ln(q.x * q.y) END AS log_product,
  q.x * q.x + q.y * q.y AS square_sum, q.x - q.y AS difference
FROM p
"""


def _fin(e: str) -> str:
    return f"(CASE WHEN isnan({e}) OR isinf({e}) THEN NULL ELSE {e} END)"


def _inv(e: str) -> str:
    d = f"(({e}) + 0.01)"
    return _fin(f"(CASE WHEN {d} = 0 THEN NULL ELSE 1 / {d} END)")


NONLINEAR_FEATURES_SQL = f"""
WITH l AS (SELECT idx, u."column" AS "column", u.value AS x FROM loans, {_long(THIRD_PARTY, _miss)})
SELECT idx, "column", {_fin('1 / (1 + exp(-x))')} AS sigmoid, {_fin('tanh(x)')} AS tanh,
  CASE WHEN x > -1 THEN {_fin('ln(1 + x)')} END AS log1p, {_fin('sinh(x)')} AS sinh, {_fin('cosh(x)')} AS cosh,
  {_inv('tanh(x)')} AS inv_tanh, {_inv('sinh(x)')} AS inv_sinh, {_inv('cosh(x)')} AS inv_cosh
FROM l
"""

_GAIN = ["user_info_2", "user_info_4", "user_info_7", "user_info_8", "user_info_19", "user_info_20",
         "education_info", "social_info", "web_info_1", "web_info_2", "web_info_3", "channel_flag"]


def _h(p: str, n: str) -> str:
    return (f"(CASE WHEN {p} > 0 AND {p} < {n} THEN -({p} / {n}) * log2({p} / {n}) "
            f"- (1 - {p} / {n}) * log2(1 - {p} / {n}) ELSE 0 END)")


INFORMATION_GAIN_SQL = f"""
WITH l AS (SELECT target, u."column" AS "column", u.value AS value FROM loans,
           {_long(_GAIN, lambda c: f'{c}::VARCHAR')} WHERE target IS NOT NULL),
cells AS (SELECT "column", value, count(*) AS n, sum(target) AS p FROM l GROUP BY "column", value),
g AS (SELECT "column", sum(n) AS NN, sum(p) AS PP, sum(n * {_h('p', 'n')}) AS cond, count(*) AS k
      FROM cells GROUP BY "column")
SELECT "column", {_h('PP', 'NN')} - cond / NN AS gain, k AS "values" FROM g
"""

SELECT_BY_SCORE_SQL = f"""
WITH ig AS ({INFORMATION_GAIN_SQL})
SELECT "column", gain, gain >= 0.001 AS kept FROM ig
"""

PURITY_SCORE_SQL = f"""
WITH l AS (SELECT target, u."column" AS "column", u.value AS x FROM loans, {_long(THIRD_PARTY, _miss)}
           WHERE target IS NOT NULL),
v AS (SELECT * FROM l WHERE x IS NOT NULL),
e AS (SELECT "column", (max(x) - min(x)) / 20 AS w FROM v GROUP BY "column"),
b AS (SELECT v."column", target, CASE WHEN e.w = 0 THEN 0 ELSE trunc(x / e.w)::BIGINT END AS bin FROM v JOIN e USING ("column")),
c AS (SELECT "column", bin, count(*) AS n, avg(target) AS p FROM b GROUP BY ALL),
s AS (SELECT "column", sum(n) AS rows, sum(n * 2 * p * (1 - p)) / sum(n) AS imp FROM c GROUP BY "column")
SELECT "column", rows, CASE WHEN imp = 0 THEN NULL ELSE 1 / imp END AS score FROM s
"""

PAIR_SCREENING_SQL = f"""
WITH p AS (SELECT target, unnest([{_PAIR_ITEMS}]) AS q FROM loans WHERE target IS NOT NULL),
r AS (SELECT target, q.x_col AS x_col, q.y_col AS y_col, CASE WHEN q.y = 0 THEN NULL ELSE q.x / q.y END AS ratio FROM p),
e AS (SELECT x_col, y_col, (max(ratio) - min(ratio)) / 20 AS w FROM r GROUP BY ALL),
b AS (SELECT r.x_col, r.y_col, target,
        CASE WHEN ratio IS NULL THEN NULL WHEN e.w = 0 THEN 0 ELSE trunc(ratio / e.w)::BIGINT END AS bin
      FROM r JOIN e USING (x_col, y_col)),
cells AS (SELECT x_col, y_col, bin, count(*) AS n, sum(target) AS p FROM b GROUP BY ALL),
g AS (SELECT x_col, y_col, {_h('sum(p)', 'sum(n)')} - sum(n * {_h('p', 'n')}) / sum(n) AS gain FROM cells GROUP BY ALL)
SELECT * FROM (SELECT row_number() OVER (ORDER BY gain DESC, x_col, y_col)::INTEGER AS rank, x_col, y_col, gain FROM g)
WHERE rank <= 10
"""

_LOGINS = """logins AS (SELECT DISTINCT idx, listing_info, log_code, log_type, log_date FROM login_log),
vl AS (SELECT *, try_strptime(log_date, '%Y-%m-%d')::DATE AS d FROM logins WHERE try_strptime(log_date, '%Y-%m-%d') IS NOT NULL)"""

_UPDATES = """vu AS (SELECT DISTINCT idx, try_strptime(listing_info, '%Y/%m/%d')::DATE AS anchor,
                 lower(trim(user_update_info)) AS field, try_strptime(update_date, '%Y/%m/%d')::DATE AS d
          FROM update_log WHERE try_strptime(update_date, '%Y/%m/%d') IS NOT NULL)"""

LOGIN_PROFILE_SQL = f"""
WITH {_LOGINS}
SELECT idx, count(*) AS events, count(DISTINCT d) AS active_days, (max(d) - min(d))::INTEGER AS span_days,
       (max(d) - min(d)) / count(DISTINCT d) AS span_per_active_day, min(listing_info - d)::INTEGER AS recency_days
FROM vl GROUP BY idx
"""

UPDATE_PROFILE_SQL = f"""
WITH {_UPDATES}
SELECT idx, count(*) AS updates, count(DISTINCT d) AS active_days, count(DISTINCT field) AS distinct_fields,
       (max(d) - min(d))::INTEGER AS span_days, (max(d) - min(d)) / count(DISTINCT d) AS span_per_active_day,
       min(anchor - d)::INTEGER AS recency_days
FROM vu GROUP BY idx
"""

PROFILE_MERGE_SQL = f"""
WITH lp AS ({LOGIN_PROFILE_SQL}), up AS ({UPDATE_PROFILE_SQL})
SELECT coalesce(lp.idx, up.idx) AS idx, lp.events AS login_events, lp.active_days AS login_active_days,
  lp.recency_days AS login_recency_days, up.updates, up.active_days AS update_active_days,
  up.recency_days AS update_recency_days, lp.idx IS NOT NULL AS in_login, up.idx IS NOT NULL AS in_update
FROM lp FULL OUTER JOIN up ON lp.idx = up.idx
"""

_LOGIN_COUNTS = f"""{_LOGINS},
lc AS (SELECT idx, 'log_code' AS field, log_code AS value, count(*) AS count FROM vl GROUP BY ALL
       UNION ALL SELECT idx, 'log_type', log_type, count(*) FROM vl GROUP BY ALL)"""

LOGIN_CATEGORY_EXTREMES_SQL = f"""
WITH {_LOGIN_COUNTS},
e AS (SELECT idx, field, arg_min(value, (-count, value)) AS most, arg_min(value, (count, value)) AS least
      FROM lc GROUP BY idx, field)
SELECT idx, max(most) FILTER (WHERE field = 'log_code') AS most_code, max(least) FILTER (WHERE field = 'log_code') AS least_code,
       max(most) FILTER (WHERE field = 'log_type') AS most_type, max(least) FILTER (WHERE field = 'log_type') AS least_type
FROM e GROUP BY idx
"""

LOGIN_ENTROPY_SQL = f"""
WITH {_LOGIN_COUNTS},
p AS (SELECT *, count / sum(count) OVER (PARTITION BY idx, field) AS p FROM lc),
h AS (SELECT idx, field, sum(-p * log2(p)) AS h, sum(count * -p * log2(p)) AS he FROM p GROUP BY ALL)
SELECT idx, max(h) FILTER (WHERE field = 'log_code') AS code_entropy,
       max(he) FILTER (WHERE field = 'log_code') AS code_entropy_per_event,
       max(h) FILTER (WHERE field = 'log_type') AS type_entropy,
       max(he) FILTER (WHERE field = 'log_type') AS type_entropy_per_event
FROM h GROUP BY idx
"""

LOGIN_CATEGORY_COUNTS_SQL = f"""
WITH {_LOGIN_COUNTS},
s AS (SELECT field, value, sum(count) / (SELECT count(*) FROM vl) AS share FROM lc GROUP BY ALL)
SELECT idx, field, value, count, count * share AS weighted FROM lc JOIN s USING (field, value)
"""

DEPENDENCY_VIOLATIONS_SQL = """
WITH a AS (SELECT 'login_log' AS source, idx, listing_info AS anchor FROM login_log
           UNION ALL SELECT 'update_log', idx, try_strptime(listing_info, '%Y/%m/%d')::DATE FROM update_log)
SELECT source, idx, count(DISTINCT anchor) AS anchors, min(anchor)::DATE AS first_anchor,
       max(anchor)::DATE AS last_anchor
FROM a WHERE anchor IS NOT NULL GROUP BY source, idx HAVING count(DISTINCT anchor) > 1
"""

CITY_GEOCODE_SQL = f"""
WITH g AS (SELECT {_clean('city', '市')} AS city, {_clean('province', '省')} AS province, book, lat, lon
           FROM gazetteer WHERE lat IS NOT NULL AND lon IS NOT NULL),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY book <> 'primary', province) AS r
                     FROM g WHERE city IS NOT NULL) WHERE r = 1),
p AS (SELECT province, avg(lat) AS plat, avg(lon) AS plon
      FROM (SELECT DISTINCT province, city FROM g WHERE province IS NOT NULL) JOIN (SELECT city, lat, lon FROM c) USING (city)
      GROUP BY province),
l AS (SELECT idx, {_clean('user_info_2', '市')} AS city, {_clean('user_info_7', '省')} AS province FROM loans)
SELECT l.idx, coalesce(c.lat, p.plat) AS lat, coalesce(c.lon, p.plon) AS lon,
  CASE WHEN c.lat IS NOT NULL THEN c.book WHEN p.plat IS NOT NULL THEN 'province' END AS source
FROM l LEFT JOIN c ON c.city = l.city LEFT JOIN p ON p.province = l.province
"""

_CITY_FIELDS = {"2": "user_info_2", "4": "user_info_4", "8": "user_info_8", "20": "user_info_20"}

CITY_DEFAULT_RATE_SQL = f"""
WITH cleaned AS (
  SELECT idx, target, {", ".join(f"nullif(nullif(regexp_replace(trim({c}), '市$', ''), ''), '不详') AS c{i}" for i, c in _CITY_FIELDS.items())}
  FROM loans),
overall AS (SELECT avg(target) AS prior FROM loans)
SELECT idx, {", ".join(f"CASE WHEN c{i} IS NOT NULL THEN (coalesce(sum(target) OVER (PARTITION BY c{i}), 0) + 10 * prior) / (count(target) OVER (PARTITION BY c{i}) + 10) END AS rate_{i}" for i in _CITY_FIELDS)}
FROM cleaned, overall
"""
