"""Reference SQL (DuckDB dialect) for the exact search-log and headline jobs."""

from __future__ import annotations

_STOPS = "['the', 'a', 'an', 'of', 'to', 'in', 'and', 'on', 'for', 'is', 'with', 'as', 'at', 'by', 'after', 'from']"


def _unwrap(c: str) -> str:
    t = f"trim({c})"
    t = f"regexp_replace({t}, '^b\"(.*)\"$', '\\1')"
    return f"regexp_replace({t}, '^b''(.*)''$', '\\1')"


_JOINED = "concat_ws(' ', " + ", ".join(_unwrap(f"top{i}") for i in range(1, 26)) + ")"

HEADLINE_TOKENS_SQL = f"""
WITH t AS (SELECT market, day, label, regexp_extract_all(lower({_JOINED}), '[\\p{{L}}\\p{{Nd}}]+') AS raw
           FROM headlines)
SELECT market, day, label,
  list_filter(raw, lambda x: NOT list_contains({_STOPS}, x) AND NOT regexp_matches(x, '\\p{{Nd}}')) AS tokens,
  array_to_string(list_filter(raw, lambda x: NOT list_contains({_STOPS}, x) AND NOT regexp_matches(x, '\\p{{Nd}}')), ' ')
    AS text
FROM t
"""

HEADLINE_TERM_COUNTS_SQL = f"""
WITH d AS ({HEADLINE_TOKENS_SQL}),
terms AS (SELECT market, day, unnest(tokens) AS term FROM d),
vocab AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index
          FROM (SELECT DISTINCT term FROM terms WHERE day < DATE '2025-01-01'))
SELECT market, day, term, term_index, count(*) AS count FROM terms JOIN vocab USING (term) GROUP BY ALL
"""

HEADLINE_TF_IDF_SQL = f"""
WITH c AS ({HEADLINE_TERM_COUNTS_SQL}),
n AS (SELECT count(*) AS n FROM headlines WHERE day < DATE '2025-01-01'),
df AS (SELECT term, count(*) AS df FROM c WHERE day < DATE '2025-01-01' GROUP BY term),
r AS (SELECT market, day, term, count * (ln((1 + n.n) / (1 + df.df)) + 1) AS raw FROM c JOIN df USING (term), n)
SELECT market, day, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY market, day)) AS weight FROM r
"""

_PAIRS = """list_transform(string_split(fields[24], ','), lambda p: string_split(p, ':'))"""
_PARSED = f"""list_transform({_PAIRS}, lambda a: {{'name': CASE WHEN len(a) = 2 THEN a[1] END,
                                                  'value': CASE WHEN len(a) = 2 THEN TRY_CAST(a[2] AS DOUBLE) END}})"""


def _good(keep_sentinel: bool) -> str:
    cond = ("p.name IS NOT NULL AND p.value IS NOT NULL AND NOT isnan(p.value) AND NOT isinf(p.value) "
            "AND abs(p.value) < 1.7976931348623157e308")
    if not keep_sentinel:
        cond += " AND p.value <> -70000"
    return f"list_filter({_PARSED}, lambda p: {cond})"


_LINES = """l AS (SELECT line, string_split(line, chr(9)) AS fields FROM search_log),
r AS (SELECT *, CASE WHEN len(fields) <> 24 THEN 'wrong_field_count' WHEN fields[1] NOT IN ('0', '1') THEN 'bad_label'
                     WHEN fields[1] = '1' THEN 'accepted_positive' ELSE 'accepted_negative' END AS reason FROM l)"""

SEARCH_INGEST_REPORT_SQL = f"""
WITH {_LINES},
reasons AS (SELECT * FROM (VALUES ('wrong_field_count'), ('bad_label'), ('accepted_positive'), ('accepted_negative')) v(reason))
SELECT reasons.reason, count(r.line) AS count FROM reasons LEFT JOIN r USING (reason) GROUP BY reasons.reason
UNION ALL
SELECT 'skipped_pairs', coalesce(sum(len(string_split(fields[24], ',')) - len({_good(False)})), 0)::BIGINT
FROM r WHERE reason LIKE 'accepted%'
"""


def _last(name: str, pairs: str) -> str:
    return f"list_filter({pairs}, lambda p: p.name = '{name}')[-1].value"


def search_training_rows_sql(names: list[str]) -> str:
    """Reference SQL for the sparse training rows, given the ordered feature list."""
    entries = []
    for i, n in enumerate(names):
        v = _last(n, "pairs")
        if n == "distance":
            v = f"CASE WHEN {v} > 3e6 THEN NULL ELSE {v} END"
        elif n not in ("ctr_7d", "cvr_7d"):
            v = f"coalesce({v}, 0.0)"
        entries.append(f"{{'index': {i}, 'value': {v}}}")
    return f"""
WITH {_LINES}, a AS (SELECT fields[1]::INTEGER AS label, {_good(False)} AS pairs FROM r WHERE reason LIKE 'accepted%')
SELECT label, list_filter([{', '.join(entries)}], lambda e: e.value IS NOT NULL) AS features FROM a
"""


def search_feature_projection_sql(names: list[str]) -> str:
    """Reference SQL for the dense sentinel-filled vectors, given the ordered feature list."""
    vals = []
    for n in names:
        v = _last(n, "pairs")
        if n == "distance":
            v = f"CASE WHEN {v} > 3e6 THEN -70000.0 ELSE {v} END"
        vals.append(f"coalesce({v}, {'-70000.0' if n in ('distance', 'ctr_7d', 'cvr_7d') else '-1.0'})")
    return f"""
WITH {_LINES}, a AS (SELECT fields[1]::INTEGER AS label, {_good(True)} AS pairs FROM r WHERE reason LIKE 'accepted%')
SELECT label, [{', '.join(vals)}] AS "values" FROM a
"""


SEARCH_FEATURES = ["price", "discount", "ctr_7d", "cvr_7d", "rating", "reviews", "distance", "shop_age_days",
                   "is_new", "query_match", "brand_match", "title_len", "img_count", "hist_clicks", "hist_orders",
                   "dwell_avg", "stock", "promo", "delivery_days", "returns_rate"]
SEARCH_TRAINING_ROWS_SQL = search_training_rows_sql(SEARCH_FEATURES)
SEARCH_FEATURE_PROJECTION_SQL = search_feature_projection_sql(SEARCH_FEATURES)

SEARCH_CAMPAIGN_REPORT_SQL = r"""
WITH lines AS (SELECT string_split(line, chr(9)) AS f FROM (SELECT DISTINCT line FROM search_log)),
kept AS (
  SELECT f FROM lines WHERE len(f) = 24 AND f[1] IN ('0', '1') AND f[2] IN ('0', '1')
    AND regexp_full_match(f[12], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(f[12] AS timestamp) IS NOT NULL)
SELECT f[12][:10]::date AS day, f[7] AS campaign, count(*) AS impressions, count(*) FILTER (f[1] = '1') AS clicks,
  count(*) FILTER (f[2] = '1') AS orders, clicks / impressions AS ctr, orders / nullif(clicks, 0) AS cvr
FROM kept GROUP BY ALL
"""
