"""Reference SQL (DuckDB dialect) for the exact click-log jobs, used by the tests as an independent oracle.

Each constant reads the tables as views named after them and states, in plain SQL, what the matching
job in :mod:`featurecraft.plans.clicks` or :mod:`featurecraft.plans.click_scores` returns.
"""

from __future__ import annotations

from featurecraft.sources.tables import IMPRESSION_FIELDS

_PROFILE_COLS = IMPRESSION_FIELDS + ["hour"]


def _md5_mod(expr: str, modulus: int) -> str:
    acc = "0"
    for i in range(4):
        limb = f"(('0x' || substr(md5({expr}), {8 * i + 1}, 8))::UBIGINT)::BIGINT"
        acc = f"((({acc}) * 4294967296 + {limb}) % {modulus})"
    return acc


def _hash_bucket(expr: str) -> str:
    return f"(({_md5_mod(expr, 999999)}) + 1)::INTEGER"


def _long(cols, null_as=None, name="column"):
    items = ", ".join(
        f"{{'{name}': '{c}', 'value': {c if null_as is None else f'coalesce({c}, {null_as!r})'}}}" for c in cols
    )
    return f"unnest([{items}]) AS u"


IMP = "imp AS (SELECT DISTINCT * FROM impressions)"
USER = ("CASE WHEN device_id = 'b6f2c8e1' THEN 'ip-' || device_ip || '-' || coalesce(device_model, '') "
        "ELSE 'id-' || device_id END")
RUNNING_HOUR = ("(date_diff('day', DATE '2026-02-02', strptime('20' || substr(hour, 1, 6), '%Y%m%d')::DATE) * 24 "
                "+ substr(hour, 7, 2)::INTEGER)")

VALUE_COUNTS_SQL = f"""
WITH {IMP},
long AS (SELECT u."column" AS "column", u.value AS value FROM imp, {_long(_PROFILE_COLS)}),
c AS (SELECT "column", value, count(*) AS rows FROM long GROUP BY ALL)
SELECT "column", value, rows, rows / (SELECT count(*) FROM imp) AS share FROM c
"""

FIELD_CARDINALITY_SQL = f"""
WITH {IMP},
long AS (SELECT u."column" AS "column", u.value AS value FROM imp, {_long(_PROFILE_COLS)})
SELECT "column", count(DISTINCT value) AS distinct_values, count(*) FILTER (WHERE value IS NULL) AS nulls
FROM long GROUP BY "column"
"""

FREQUENT_VALUES_SQL = f"""
WITH {IMP},
long AS (SELECT u."column" AS "column", u.value AS value FROM imp, {_long(_PROFILE_COLS)}),
c AS (SELECT "column", value, count(*) AS rows FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value, rows, rows / (SELECT count(*) FROM imp) AS share FROM c
WHERE rows / (SELECT count(*) FROM imp) >= 0.05
"""

RATE_BY_FIELD_SQL = f"""
WITH {IMP},
lab AS (SELECT *, substr(hour, 1, 6) AS day FROM imp WHERE click IS NOT NULL),
long AS (SELECT u.field AS field, u.value AS value, day, click FROM lab,
         {_long(["c1", "banner_pos", "site_category", "app_category", "device_type", "device_conn_type",
                 "c15", "c16", "c18"], name="field")}),
per AS (SELECT field, value, day, sum(click) AS positives, count(*) - sum(click) AS negatives FROM long GROUP BY ALL
        UNION ALL
        SELECT field, value, 'all', sum(click), count(*) - sum(click) FROM long GROUP BY field, value)
SELECT field, value, day, positives::BIGINT AS positives, negatives::BIGINT AS negatives,
       positives / (positives + negatives) AS rate FROM per
"""

TOKEN_SPECTRUM_SQL = f"""
WITH {IMP},
long AS (SELECT u."column" AS "column", u.value AS value FROM imp, {_long(IMPRESSION_FIELDS, null_as='')}),
c AS (SELECT "column", value, count(*) AS n FROM long GROUP BY ALL)
SELECT (CASE WHEN n = 1 THEN 1 ELSE 2 ** ceil(log2(n)) END)::BIGINT AS bucket, count(*) AS features
FROM c WHERE n <= 1024 GROUP BY 1
"""

NOVELTY_RATE_SQL = f"""
WITH {IMP},
long AS (SELECT u."column" AS "column", u.value AS value, hour LIKE '260212%' AS is_test
         FROM imp, {_long(IMPRESSION_FIELDS)}),
t AS (SELECT DISTINCT "column", value FROM long WHERE is_test AND value IS NOT NULL),
e AS (SELECT DISTINCT "column", value FROM long WHERE NOT is_test AND value IS NOT NULL)
SELECT t."column", count(*) AS test_values, count(*) FILTER (WHERE e.value IS NULL) AS new_values,
       count(*) FILTER (WHERE e.value IS NULL) / count(*) AS novelty_rate
FROM t LEFT JOIN e ON t."column" = e."column" AND t.value = e.value GROUP BY t."column"
"""

COUNT_FEATURES_SQL = f"""
WITH {IMP}, u AS (SELECT *, {USER} AS usr FROM imp)
SELECT id,
  count(*) OVER (PARTITION BY device_id) AS device_id_count,
  count(*) OVER (PARTITION BY device_ip) AS device_ip_count,
  count(*) OVER (PARTITION BY usr) AS user_count,
  count(*) OVER (PARTITION BY usr, hour) AS user_hour_count,
  least(count(*) OVER (PARTITION BY device_id), 300) AS device_id_count_capped,
  least(count(*) OVER (PARTITION BY device_ip), 300) AS device_ip_count_capped
FROM u
"""

DISTINCT_PER_GROUP_SQL = f"""
WITH {IMP},
g AS (SELECT device_ip, count(DISTINCT app_id) AS a, count(DISTINCT device_id) AS d FROM imp GROUP BY device_ip)
SELECT id, a AS ip_distinct_apps, d AS ip_distinct_devices FROM imp JOIN g USING (device_ip)
"""

SEQUENCE_INDEX_SQL = f"""
WITH {IMP}
SELECT id,
  row_number() OVER (PARTITION BY device_ip ORDER BY hour, id)::INTEGER AS ip_seq,
  row_number() OVER (PARTITION BY device_ip, substr(hour, 1, 6) ORDER BY hour, id)::INTEGER AS ip_day_seq,
  row_number() OVER (PARTITION BY device_ip, app_id ORDER BY hour, id)::INTEGER AS ip_app_seq
FROM imp
"""

PREVIOUS_GAP_SQL = f"""
WITH {IMP}, r AS (SELECT id, device_ip, hour, {RUNNING_HOUR} AS rh FROM imp)
SELECT id, coalesce(least(rh - lag(rh) OVER (PARTITION BY device_ip ORDER BY hour, id), 10000000),
                    10000000)::BIGINT AS ip_hour_gap FROM r
"""

ADJACENT_HOUR_COUNTS_SQL = f"""
WITH {IMP}, r AS (SELECT id, device_ip, {RUNNING_HOUR} AS rh FROM imp),
c AS (SELECT device_ip, rh, count(*) AS n FROM r GROUP BY ALL)
SELECT r.id, coalesce(p.n, 0) AS ip_prev_hour, c.n AS ip_hour, coalesce(x.n, 0) AS ip_next_hour,
       c.n - coalesce(p.n, 0) AS ip_diff_prev, coalesce(x.n, 0) - c.n AS ip_diff_next
FROM r JOIN c USING (device_ip, rh)
LEFT JOIN c p ON p.device_ip = r.device_ip AND p.rh = r.rh - 1
LEFT JOIN c x ON x.device_ip = r.device_ip AND x.rh = r.rh + 1
"""

RARE_COLLAPSE_SQL = f"""
WITH {IMP}, n AS (SELECT id, device_ip, device_id,
    count(*) OVER (PARTITION BY device_ip) AS ni, count(*) OVER (PARTITION BY device_id) AS nd FROM imp)
SELECT id,
  CASE WHEN ni > 1000 THEN device_ip ELSE 'less-' || ni END AS device_ip_token,
  CASE WHEN nd > 1000 THEN device_id ELSE 'less-' || nd END AS device_id_token,
  CASE WHEN ni = 1 THEN '___only1' ELSE device_ip END AS device_ip_two_plus,
  CASE WHEN nd = 1 THEN '___only1' ELSE device_id END AS device_id_two_plus
FROM n
"""

_HISTORY_CTE = """
known AS (SELECT id, hour, device_id, click FROM imp WHERE device_id <> 'b6f2c8e1'),
hist AS (
  SELECT k.id,
    coalesce(right(string_agg(e.click::VARCHAR, '' ORDER BY e.hour, e.id), 4), '') AS user_click_history
  FROM known k LEFT JOIN known e
    ON e.device_id = k.device_id AND e.hour < k.hour AND e.click IS NOT NULL
  GROUP BY k.id
  UNION ALL
  SELECT id, '' FROM imp WHERE device_id = 'b6f2c8e1')
"""

CLICK_HISTORY_SQL = f"""
WITH {IMP}, {_HISTORY_CTE}
SELECT id, user_click_history FROM hist
"""

DAY_PRIOR_ENCODING_SQL = f"""
WITH {IMP},
lab AS (SELECT id, click, substr(hour, 1, 6) AS day, {USER} AS usr FROM imp WHERE click IS NOT NULL),
ud AS (SELECT usr, day, count(*) AS n, sum(click) AS s FROM lab GROUP BY ALL),
days AS (SELECT day, count(*) AS n, sum(click) AS s FROM lab GROUP BY day),
pri AS (SELECT d.day, sum(e.s) / sum(e.n) AS prior FROM days d JOIN days e ON e.day < d.day GROUP BY d.day),
enc AS (SELECT l.id, l.day, l.click, p.prior,
          (coalesce(sum(u.s), 0) + 10 * p.prior) / (coalesce(sum(u.n), 0) + 10) AS e
        FROM lab l JOIN pri p USING (day) LEFT JOIN ud u ON u.usr = l.usr AND u.day < l.day
        GROUP BY l.id, l.day, l.click, p.prior)
SELECT day, count(*) AS rows, avg(click) AS observed_rate, avg(e) AS mean_encoding,
  avg(-(click * ln(greatest(least(e, 1 - 1e-7), 1e-7)) + (1 - click) * ln(1 - greatest(least(e, 1 - 1e-7), 1e-7))))
    AS log_loss_encoding,
  avg(-(click * ln(greatest(least(prior, 1 - 1e-7), 1e-7))
        + (1 - click) * ln(1 - greatest(least(prior, 1 - 1e-7), 1e-7)))) AS log_loss_prior
FROM enc GROUP BY day
"""

PREVIOUS_DAY_RATE_SQL = f"""
WITH {IMP},
r AS (SELECT id, device_ip, click, strptime('20' || substr(hour, 1, 6), '%Y%m%d')::DATE AS d FROM imp),
ipd AS (SELECT device_ip, d, count(*) AS rows_all, count(click) AS n, coalesce(sum(click), 0) AS s FROM r GROUP BY ALL),
days AS (SELECT d, count(click) AS n, sum(click) AS s FROM r GROUP BY d),
pri AS (SELECT x.d, (SELECT sum(s) / sum(n) FROM days y WHERE y.d < x.d) AS prior FROM days x)
SELECT r.id,
  (coalesce(p.s, 0) + 10 * pri.prior) / (coalesce(p.n, 0) + 10) AS ip_prev_day_rate,
  c.rows_all AS ip_day_count, coalesce(p.rows_all, 0) AS ip_prev_day_count,
  c.rows_all - coalesce(p.rows_all, 0) AS ip_day_count_diff
FROM r JOIN ipd c ON c.device_ip = r.device_ip AND c.d = r.d
LEFT JOIN ipd p ON p.device_ip = r.device_ip AND p.d = r.d - INTERVAL 1 DAY
JOIN pri ON pri.d = r.d
"""

LEAVE_ONE_OUT_SQL = f"""
WITH {IMP},
m AS (SELECT avg(click) AS m FROM imp WHERE click IS NOT NULL),
ip AS (SELECT device_ip, count(*) AS n, sum(click) AS s FROM imp WHERE click IS NOT NULL GROUP BY device_ip),
f AS (SELECT i.id, i.device_ip, i.click,
        CASE WHEN i.click IS NOT NULL
          THEN power(((ip.s - i.click + 10 * m.m) / (ip.n - 1 + 10)) / m.m, 0.25) END AS fac
      FROM imp i LEFT JOIN ip USING (device_ip), m),
ipm AS (SELECT device_ip, avg(fac) AS mf FROM f WHERE click IS NOT NULL GROUP BY device_ip),
fallback AS (SELECT avg(mf) AS fb FROM ipm)
SELECT f.id, coalesce(f.fac, ipm.mf, fallback.fb) AS ip_loo_factor
FROM f LEFT JOIN ipm USING (device_ip), fallback
"""

_TOKENS = """
  [ 'pub_id-' || coalesce(CASE WHEN site_id = 'e3d9a0f4' THEN app_id ELSE site_id END, ''),
    'pub_domain-' || coalesce(CASE WHEN site_id = 'e3d9a0f4' THEN app_domain ELSE site_domain END, ''),
    'pub_category-' || coalesce(CASE WHEN site_id = 'e3d9a0f4' THEN app_category ELSE site_category END, ''),
    'banner_pos-' || coalesce(banner_pos, ''), 'device_model-' || coalesce(device_model, ''),
    'device_conn_type-' || coalesce(device_conn_type, ''), 'c14-' || coalesce(c14, ''),
    'c17-' || coalesce(c17, ''), 'c20-' || coalesce(c20, ''), 'c21-' || coalesce(c21, ''),
    'hour-' || substr(hour, 7, 2),
    CASE WHEN ni > 1000 THEN 'device_ip-' || device_ip ELSE 'device_ip-less-' || ni END,
    CASE WHEN nd > 1000 THEN 'device_id-' || device_id ELSE 'device_id-less-' || nd END,
    'smooth_user_hour_count-' || CASE WHEN nuh > 30 THEN '0' ELSE nuh::VARCHAR END,
    CASE WHEN nu > 30 THEN 'user_click_histroy-' || nu
         ELSE 'user_click_histroy-' || nu || '-' || user_click_history END ]
"""

HASHED_FIELDS_SQL = f"""
WITH {IMP}, {_HISTORY_CTE},
c AS (SELECT imp.*, {USER} AS usr FROM imp),
n AS (SELECT c.*, count(*) OVER (PARTITION BY device_ip) AS ni, count(*) OVER (PARTITION BY device_id) AS nd,
        count(*) OVER (PARTITION BY usr) AS nu, count(*) OVER (PARTITION BY usr, hour) AS nuh FROM c),
t AS (SELECT n.id, n.click, n.site_id, {_TOKENS} AS tokens FROM n JOIN hist USING (id))
SELECT id, click AS label, CASE WHEN site_id = 'e3d9a0f4' THEN 'app' ELSE 'site' END AS segment,
       list_transform(tokens, lambda x: {_hash_bucket('x')}) AS features
FROM t
"""

FIELD_AWARE_ROWS_SQL = f"""
WITH h AS ({HASHED_FIELDS_SQL})
SELECT id, segment, id || ' ' || coalesce(label::VARCHAR, '0') || ' ' ||
  array_to_string(list_transform(features, lambda x, i: i || ':' || x || ':0.36514837167011077179'), ' ') AS line
FROM h
"""

GROUP_BAGS_SQL = f"""
WITH {IMP},
c AS (SELECT *, {USER} AS usr, CASE WHEN site_id = 'e3d9a0f4' THEN app_id ELSE site_id END AS pub,
        CASE WHEN site_id = 'e3d9a0f4' THEN 'app_id' ELSE 'site_id' END AS pname,
        count(*) OVER (PARTITION BY app_id) AS na, count(*) OVER (PARTITION BY site_id) AS ns,
        count(*) OVER (PARTITION BY c14) AS nc, count(*) OVER (PARTITION BY {USER}) AS ng FROM imp),
t AS (SELECT usr, ng,
        CASE WHEN (CASE WHEN site_id = 'e3d9a0f4' THEN na ELSE ns END) >= 100 THEN pname || '-' || pub
             ELSE pname || '-less-' || (CASE WHEN site_id = 'e3d9a0f4' THEN na ELSE ns END) END AS pt,
        CASE WHEN nc >= 100 THEN 'c14-' || c14 ELSE 'c14-less-' || nc END AS ct FROM c),
toks AS (SELECT usr, 16 AS field, pt AS tok FROM t WHERE ng < 100
         UNION ALL SELECT usr, 17, ct FROM t WHERE ng < 100),
cnt AS (SELECT usr, field, tok, count(*)::DOUBLE AS n FROM toks GROUP BY ALL),
w AS (SELECT usr, field, tok, n / sqrt(sum(n * n) OVER (PARTITION BY usr, field)) / 2 AS weight FROM cnt),
bags AS (SELECT usr, list_sort(list({{'field': field::INTEGER, 'index': {_hash_bucket("'group-' || tok")},
                                     'weight': weight}})) AS bag FROM w GROUP BY usr)
SELECT c.id, coalesce(bags.bag, []) AS bag FROM c LEFT JOIN bags USING (usr)
"""

SUBSET_FILTER_SQL = f"""
WITH {IMP}, n AS (SELECT *, count(*) OVER (PARTITION BY device_ip) AS ni FROM imp)
SELECT id, hour, click FROM n
WHERE starts_with(app_id, '7a41c0d2') AND NOT starts_with(device_id, 'b6f2c8e1')
  AND NOT ends_with(c14, '0') AND ni = 1
"""

SEEN_USERS_SQL = f"""
WITH {IMP}, u AS (SELECT id, hour, {USER} AS usr FROM imp),
t AS (SELECT DISTINCT usr FROM u WHERE hour < '260211')
SELECT id, usr IN (SELECT usr FROM t) AS seen FROM u WHERE hour LIKE '260211%'
"""

BASELINE_SQL = f"""
WITH {IMP},
tr AS (SELECT click FROM imp WHERE click IS NOT NULL AND hour < '260211'),
va AS (SELECT click FROM imp WHERE click IS NOT NULL AND hour LIKE '260211%'),
r AS (SELECT avg(click) AS p FROM tr)
SELECT (SELECT count(*) FROM tr) AS train_rows, r.p AS train_rate,
  (SELECT count(*) FROM va) AS validation_rows, (SELECT avg(click) FROM va) AS validation_rate,
  (SELECT avg(-(click * ln(r.p) + (1 - click) * ln(1 - r.p))) FROM tr) AS train_log_loss,
  (SELECT avg(-(click * ln(r.p) + (1 - click) * ln(1 - r.p))) FROM va) AS validation_log_loss
FROM r
"""

_PAIRS = ", ".join(f"{{'position': {i}, 'value': coalesce({c}, '')}}" for i, c in enumerate(IMPRESSION_FIELDS))

FEATURE_DICTIONARY_SQL = f"""
WITH {IMP},
pairs AS (SELECT id, hour, unnest([{_PAIRS}]) AS p FROM imp),
dict AS (SELECT position, value, (row_number() OVER (ORDER BY position, value) - 1)::INTEGER AS fid
         FROM (SELECT DISTINCT p.position AS position, p.value AS value FROM pairs WHERE hour < '260211')),
ids AS (SELECT id, list_sort(list(fid)) AS features FROM pairs JOIN dict
        ON dict.position = pairs.p.position AND dict.value = pairs.p.value GROUP BY id)
SELECT imp.id, imp.click AS label, coalesce(ids.features, []::INTEGER[]) AS features
FROM imp LEFT JOIN ids USING (id)
"""

CATEGORY_INDEX_SQL = f"""
WITH {IMP},
long AS (SELECT u."column" AS "column", u.value AS value FROM imp, {_long(IMPRESSION_FIELDS)} WHERE hour < '260211'),
c AS (SELECT "column", value, count(*) AS rows FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) - 1)::INTEGER AS code,
       rows FROM c
"""


def _vw_group(fields):
    return " || ' ' || ".join(f"'{f}_' || coalesce({f}, '')" for f in fields)


VW_EXPORT_SQL = f"""
WITH {IMP}
SELECT id, CASE WHEN click = 1 THEN '1' ELSE '-1' END
  || ' |a ' || {_vw_group(["site_id", "site_domain", "site_category"])}
  || ' |b ' || {_vw_group(["app_id", "app_domain", "app_category"])}
  || ' |d ' || {_vw_group(["device_model", "device_type", "device_conn_type"])}
  || ' |c ' || {_vw_group(["c1", "banner_pos", "c14", "c15", "c16", "c17", "c18", "c19", "c20", "c21"])}
  || ' h_' || substr(hour, 7, 2) AS line
FROM imp
"""

PARTITIONED_WRITE_SQL = f"""
WITH {IMP}, u AS (SELECT *, {USER} AS usr FROM imp)
SELECT id, CASE WHEN site_id = 'e3d9a0f4' THEN 'app' ELSE 'site' END AS segment, substr(hour, 1, 6) AS day, click,
  CASE WHEN site_id = 'e3d9a0f4' THEN app_id ELSE site_id END AS pub_id,
  CASE WHEN site_id = 'e3d9a0f4' THEN app_domain ELSE site_domain END AS pub_domain,
  CASE WHEN site_id = 'e3d9a0f4' THEN app_category ELSE site_category END AS pub_category,
  count(*) OVER (PARTITION BY device_id) AS device_id_count,
  count(*) OVER (PARTITION BY device_ip) AS device_ip_count,
  count(*) OVER (PARTITION BY usr) AS user_count,
  count(*) OVER (PARTITION BY usr, hour) AS user_hour_count
FROM u
"""

# ------------------------------------------------------------------------------------------------
# Jobs over stored predictions
# ------------------------------------------------------------------------------------------------

SCORED = """
imp AS (SELECT DISTINCT * FROM impressions),
ms AS (SELECT DISTINCT model, id, click AS score FROM model_scores),
sl AS (SELECT ms.model, ms.id, ms.score, imp.click,
         CASE WHEN imp.site_id = 'e3d9a0f4' THEN 'app' ELSE 'web' END AS segment
       FROM ms JOIN imp USING (id) WHERE imp.click IS NOT NULL)
"""
_LL = "-(click * ln(greatest(least({p}, 1 - 1e-7), 1e-7)) + (1 - click) * ln(1 - greatest(least({p}, 1 - 1e-7), 1e-7)))"

LOG_LOSS_SQL = f"""
WITH {SCORED}
SELECT model, segment, count(*) AS rows, avg({_LL.format(p='score')}) AS log_loss FROM sl GROUP BY ALL
UNION ALL
SELECT model, 'all', count(*), avg({_LL.format(p='score')}) FROM sl GROUP BY model
"""

CONFUSION_SQL = f"""
WITH {SCORED},
p AS (SELECT model, click AS label, (score > 0.5)::INTEGER AS prediction FROM sl),
cells AS (SELECT DISTINCT model, l AS label, q AS prediction FROM p, (VALUES (0), (1)) a(l), (VALUES (0), (1)) b(q)),
acc AS (SELECT model, avg((label = prediction)::INTEGER) AS accuracy FROM p GROUP BY model)
SELECT cells.model, cells.label, cells.prediction, count(p.model) AS rows, acc.accuracy
FROM cells LEFT JOIN p USING (model, label, prediction) JOIN acc USING (model)
GROUP BY cells.model, cells.label, cells.prediction, acc.accuracy
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {SCORED},
p AS (SELECT model, click AS label, (score > 0.5)::INTEGER AS prediction FROM sl),
k AS (SELECT model, c,
        count(*) FILTER (WHERE label = c) AS sup, count(*) FILTER (WHERE prediction = c) AS pred,
        count(*) FILTER (WHERE prediction = c AND label = c) AS hit, count(*) AS n
      FROM p, (VALUES (0), (1)) v(c) GROUP BY model, c),
m AS (SELECT model, c::VARCHAR AS class,
        CASE WHEN pred = 0 THEN 0.0 ELSE hit / pred END AS precision,
        CASE WHEN sup = 0 THEN 0.0 ELSE hit / sup END AS recall,
        CASE WHEN n - sup = 0 THEN 0.0 ELSE (pred - hit) / (n - sup) END AS fpr, sup AS support FROM k),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
      FROM m)
SELECT model, class, precision, recall, f1, fpr, support FROM f
UNION ALL
SELECT model, 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(fpr * support) / sum(support), sum(support) FROM f GROUP BY model
"""

AUC_SQL = f"""
WITH {SCORED},
pos AS (SELECT model, score FROM sl WHERE click = 1), neg AS (SELECT model, score FROM sl WHERE click = 0),
pn AS (SELECT model, (SELECT count(*) FROM pos WHERE pos.model = m.model) AS P,
              (SELECT count(*) FROM neg WHERE neg.model = m.model) AS N FROM (SELECT DISTINCT model FROM sl) m),
pairs AS (SELECT pos.model, sum(CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0 END) AS w
          FROM pos JOIN neg USING (model) GROUP BY pos.model)
SELECT pn.model, P AS positives, N AS negatives, CASE WHEN P = 0 OR N = 0 THEN NULL ELSE w / (P * N) END AS auc
FROM pn LEFT JOIN pairs USING (model)
"""

ROC_CURVE_SQL = f"""
WITH {SCORED},
t AS (SELECT DISTINCT model, score AS threshold FROM sl),
tot AS (SELECT model, sum(click) AS P, count(*) - sum(click) AS N FROM sl GROUP BY model),
c AS (SELECT t.model, t.threshold, sum(sl.click) AS tp, count(*) - sum(sl.click) AS fp
      FROM t JOIN sl ON sl.model = t.model AND sl.score >= t.threshold GROUP BY ALL)
SELECT c.model, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       CASE WHEN P = 0 THEN NULL ELSE tp / P END AS tpr, CASE WHEN N = 0 THEN NULL ELSE fp / N END AS fpr
FROM c JOIN tot USING (model)
"""

THRESHOLD_CURVE_SQL = f"""
WITH r AS ({ROC_CURVE_SQL.replace('SELECT c.model, threshold, tp::BIGINT AS tp', 'SELECT c.model, threshold, P, tp::BIGINT AS tp')}),
m AS (SELECT model, threshold, tp / (tp + fp) AS precision, tp / P AS recall FROM r WHERE P > 0),
ap AS (SELECT model, threshold, precision, recall,
          recall - coalesce(lag(recall) OVER (PARTITION BY model ORDER BY threshold DESC), 0) AS dr FROM m)
SELECT model, threshold, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  sum(dr * precision) OVER (PARTITION BY model) AS average_precision
FROM ap
"""

NORMALIZED_GINI_SQL = f"""
WITH {SCORED},
a AS (SELECT model, click, sum(click) OVER (PARTITION BY model ORDER BY score, id ROWS UNBOUNDED PRECEDING) AS cs,
             sum(click) OVER (PARTITION BY model ORDER BY click, id ROWS UNBOUNDED PRECEDING) AS cl FROM sl),
g AS (SELECT model, count(*) AS rows, sum(click) AS P,
        1 - 2 * sum(cs) / (sum(click) * count(*)) AS gs, 1 - 2 * sum(cl) / (sum(click) * count(*)) AS gl
      FROM a GROUP BY model)
SELECT model, rows, CASE WHEN P = 0 OR gl = 0 THEN NULL ELSE gs / gl END AS gini FROM g
"""

LIFT_TABLE_SQL = f"""
WITH {SCORED},
a AS (SELECT model, score, click, row_number() OVER (PARTITION BY model ORDER BY score, id) AS cw,
             count(*) OVER (PARTITION BY model) AS W FROM sl),
b AS (SELECT *, least(greatest(round(cw * 10 / W + 0.4999999), 1), 10)::INTEGER AS bin FROM a)
SELECT model, bin, count(*) AS rows, avg(score) AS mean_score, avg(click) AS mean_click FROM b GROUP BY ALL
"""

PREDICTION_COVERAGE_SQL = """
WITH imp AS (SELECT DISTINCT * FROM impressions),
ms AS (SELECT DISTINCT model, id FROM model_scores),
truth AS (SELECT DISTINCT id FROM imp WHERE hour LIKE '260211%' AND click IS NOT NULL),
s AS (SELECT model, count(*) AS scored, count(*) FILTER (WHERE id IN (SELECT id FROM truth)) AS hits
      FROM ms GROUP BY model)
SELECT model, scored, (SELECT count(*) FROM truth) AS truth, hits AS "both",
       (SELECT count(*) FROM truth) - hits AS unscored_truth, (SELECT count(*) FROM truth) - hits = 0 AS complete
FROM s
"""

MODEL_VS_BASELINE_SQL = f"""
WITH {SCORED},
b AS (SELECT id, score AS bs FROM sl WHERE model = 'ffm_base'),
p AS (SELECT sl.model, sl.click, sl.score, b.bs FROM sl JOIN b USING (id) WHERE sl.model <> 'ffm_base')
SELECT model, count(*) AS rows, avg({_LL.format(p='score')}) AS log_loss_model,
       avg({_LL.format(p='bs')}) AS log_loss_baseline,
       avg({_LL.format(p='score')}) - avg({_LL.format(p='bs')}) AS delta
FROM p GROUP BY model
"""

LOGIT_BLEND_SQL = """
WITH ms AS (SELECT DISTINCT model, id, greatest(least(click, 1 - 1e-5), 1e-5) AS p FROM model_scores)
SELECT id, 1 / (1 + exp(-avg(ln(p / (1 - p))))) AS click, count(*)::INTEGER AS models FROM ms GROUP BY id
"""

WEIGHTED_BLEND_SQL = """
WITH ms AS (SELECT DISTINCT model, id, click FROM model_scores),
w AS (SELECT * FROM (VALUES ('ffm_base', 0.525), ('ffm_bag', 0.225), ('boost', 0.175), ('forest', 0.075)) v(model, w))
SELECT id, sum(w * click) / sum(w) AS click, sum(w)::DOUBLE AS weight_sum FROM ms JOIN w USING (model) GROUP BY id
"""

RANK_BLEND_SQL = """
WITH ms AS (SELECT DISTINCT model, id, click AS score FROM model_scores
            WHERE model IN ('ffm_base', 'ffm_bag', 'forest', 'boost')),
full_ids AS (SELECT id FROM ms GROUP BY id HAVING count(*) = 4),
f AS (SELECT * FROM ms WHERE id IN (SELECT id FROM full_ids)),
r AS (SELECT id, cume_dist() OVER (PARTITION BY model ORDER BY score) AS rk FROM f),
s AS (SELECT id, sum(rk) AS rank_sum FROM r GROUP BY id)
SELECT id, rank_sum,
  CASE WHEN max(rank_sum) OVER () = min(rank_sum) OVER () THEN 0.0
       ELSE (rank_sum - min(rank_sum) OVER ()) / (max(rank_sum) OVER () - min(rank_sum) OVER ()) END AS score
FROM s
"""

MEAN_CALIBRATION_SQL = f"""
WITH b AS ({WEIGHTED_BLEND_SQL}),
imp AS (SELECT DISTINCT * FROM impressions),
t AS (SELECT b.id, b.click, imp.site_id = 'e3d9a0f4' AS app FROM b JOIN imp USING (id) WHERE imp.hour LIKE '260212%'),
s1 AS (SELECT id, CASE WHEN app THEN click * 0.13 / (SELECT avg(click) FROM t WHERE app) ELSE click END AS click FROM t)
SELECT id, click * 0.161 / (SELECT avg(click) FROM s1) AS click FROM s1
"""

PREDICTION_EXPORT_SQL = f"""
WITH c AS ({MEAN_CALIBRATION_SQL})
SELECT id, printf('%.4f', round(click, 4)) AS click_text FROM c
"""

STREAM_HOURLY_COUNTS_SQL = f"""
WITH {IMP}
SELECT {USER} AS "user", strptime('20' || hour, '%Y%m%d%H') AS window_start, count(DISTINCT id) AS rows
FROM imp GROUP BY ALL
"""


def _earlier_rates_sql(keys: dict[str, str]) -> str:
    """Every row's keys as rows of their own, counted per day and added up over the days before."""
    pairs = " UNION ALL ".join(f"SELECT id, day, click, enc_aw, '{name}' AS key, [{columns}] AS value FROM rated" for name, columns in keys.items())
    rates = ", ".join(f"max((s + 10 * enc_aw) / (n + 10)) FILTER (key = '{name}') AS enc_{name}" for name in keys)
    return f"""
WITH rows AS (
  SELECT DISTINCT id, click, substr(hour, 1, 6) AS day, app_id, site_id, app_domain, site_domain, device_id, device_ip,
    coalesce(device_model, '') AS device_model, c14, c17, c21, (app_id = '7a41c0d2')::text AS aw
  FROM impressions),
daily AS (SELECT day, aw, count(click) AS n, coalesce(sum(click), 0) AS s FROM rows GROUP BY ALL),
parents AS (
  SELECT d.day, d.aw, (coalesce(sum(e.s) FILTER (e.aw = d.aw), 0) + 10 * (sum(e.s) / sum(e.n)))
    / (coalesce(sum(e.n) FILTER (e.aw = d.aw), 0) + 10) AS enc_aw
  FROM daily d LEFT JOIN daily e ON e.day < d.day GROUP BY d.day, d.aw),
rated AS (SELECT * FROM rows JOIN parents USING (day, aw)),
pairs AS ({pairs}),
known AS (
  SELECT key, value, day, coalesce(sum(n) OVER before, 0) AS n, coalesce(sum(s) OVER before, 0) AS s
  FROM (SELECT key, value, day, count(click) AS n, coalesce(sum(click), 0) AS s FROM pairs GROUP BY ALL)
  WINDOW before AS (PARTITION BY key, value ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT id, max(enc_aw) AS enc_aw, {rates}, max(n) FILTER (key = 'app_site') AS app_site_count
FROM pairs JOIN known USING (key, value, day) GROUP BY id
"""


TARGET_ENCODINGS_SQL = _earlier_rates_sql({
    "c14": "c14", "c17": "c17", "c21": "c21", "device_model": "device_model", "device_ip": "device_ip", "device_id": "device_id",
    "app_site": "app_id, site_id", "domain": "app_domain, site_domain", "ip_aw": "device_ip, aw",
    "app_site_model": "app_id, site_id, device_model", "site_model": "site_id, device_model", "app_model": "app_id, device_model",
    "id_ip": "device_id, device_ip", "c14_aw": "c14, aw", "c17_aw": "c17, aw", "c21_aw": "c21, aw"})

HOUR_OF_DAY_RATE_SQL = """
SELECT CASE WHEN site_id = 'e3d9a0f4' THEN 'app' ELSE 'site' END AS segment, substr(hour, 7, 2) AS hour_of_day, count(*) AS rows,
  sum(click)::bigint AS clicks, sum(click) / count(*) AS rate
FROM (SELECT DISTINCT * FROM impressions) WHERE click IS NOT NULL AND hour < '260211' GROUP BY ALL
"""

_FIELDS = "c1 banner_pos site_id site_domain site_category app_id app_domain app_category device_id device_ip device_model device_type " \
          "device_conn_type c14 c15 c16 c17 c18 c19 c20 c21".split()

ENCODING_SPARSITY_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM impressions WHERE hour < '260211'),
pairs AS (
  SELECT id, unnest([{", ".join(f"coalesce({c}, '') || '{i}'" for i, c in enumerate(_FIELDS))}]) AS value,
    unnest(range({len(_FIELDS)})) AS position
  FROM rows),
sizes AS (
  SELECT 'one_hot' AS encoding, (SELECT count(*) FROM (SELECT DISTINCT position, value FROM pairs)) AS dimension, 21.0 AS mean_entries
  UNION ALL
  SELECT 'hashed', 32768, (SELECT count(*) FROM (SELECT DISTINCT id, {_md5_mod('value', 32768)} AS bucket FROM pairs)) / (SELECT count(*) FROM rows))
SELECT *, mean_entries / dimension AS sparsity FROM sizes
"""
