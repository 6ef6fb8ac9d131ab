"""The jobs restated as plain SQL (DuckDB dialect) over the stored tables.

These are independent statements of what the DataFrame jobs compute, used to
cross-check them: tests run each statement with the tables registered as
views under their names and compare the rows. Years and load dates are the
jobs' defaults.
"""

from __future__ import annotations

from postledger.functions.parsing import LOOSE_FALSE, LOOSE_TRUE
from postledger.schema import MISSING_TOKENS, RAW_COLUMNS, TEXT_COLUMNS, WIDTH_LIMITS

YEAR = 2013
LOAD = "2021-01-12"
YEARS = (2012, 2013, 2014)

_CONTESTED = "ups > 5000 AND downs > 5000 AND abs(CAST(ups AS BIGINT) - downs) < 10000"
_PICK_DESC = "score DESC, ups DESC, downs DESC, created_utc DESC, permalink DESC, subreddit_id DESC"
_YEAR_COLS = "created_utc, score, ups, downs, permalink, id, subreddit_id"

TOP_CONTESTED_2013 = f"""
SELECT subreddit_id, max(score) AS score
FROM year_posts
WHERE year(created_utc) = {YEAR} AND {_CONTESTED}
GROUP BY subreddit_id
ORDER BY score DESC, subreddit_id
LIMIT 10
"""

CONTESTED_POSTS_2013 = f"""
SELECT {_YEAR_COLS} FROM year_posts WHERE year(created_utc) = {YEAR} AND {_CONTESTED}
"""

MAX_SCORE_BY_COMMUNITY_2013 = f"""
SELECT subreddit_id, max(score) AS score, count(*) AS n_posts
FROM year_posts WHERE year(created_utc) = {YEAR}
GROUP BY subreddit_id
"""

TOP_CONTESTED_ALL_YEARS = f"""
WITH best AS (
  SELECT CAST(year(created_utc) AS INTEGER) AS year, subreddit_id, max(score) AS score
  FROM year_posts WHERE {_CONTESTED}
  GROUP BY 1, 2
), ranked AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY score DESC, subreddit_id) AS INTEGER) AS rank,
         subreddit_id, score
  FROM best
)
SELECT * FROM ranked WHERE rank <= 10
"""

LOAD_ROW_COUNTS = """
SELECT load_date, count(*) AS n_rows FROM post_history GROUP BY load_date ORDER BY load_date
"""

DISTINCT_HISTORY = "SELECT DISTINCT * FROM post_history"

REPEATED_LOADS = """
WITH copies AS (SELECT *, count(*) AS n FROM post_history GROUP BY ALL)
SELECT load_date, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(n) - count(*) AS BIGINT) AS n_repeats, CAST(max(n) AS BIGINT) AS max_copies
FROM copies GROUP BY load_date
"""

_LATEST = f"""
latest AS (
  SELECT id, load_date, created_utc, score, ups, downs, permalink, subreddit_id
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_date DESC, {_PICK_DESC}) AS rn FROM post_history)
  WHERE rn = 1
)"""

LATEST_POST_STATE = f"WITH {_LATEST} SELECT * FROM latest"

TOP_CONTESTED_FROM_HISTORY_2013 = f"""
WITH {_LATEST}
SELECT subreddit_id, max(score) AS score
FROM latest
WHERE year(created_utc) = {YEAR} AND {_CONTESTED}
GROUP BY subreddit_id
ORDER BY score DESC, subreddit_id
LIMIT 10
"""

DUPLICATE_IDS_PER_YEAR = """
SELECT CAST(year(created_utc) AS INTEGER) AS year, id, count(*) AS n_rows
FROM year_posts GROUP BY 1, 2 HAVING count(*) > 1
"""

CROSS_YEAR_IDS = """
SELECT id,
       list_sort(list_distinct(list(CAST(year(created_utc) AS INTEGER)))) AS years,
       list_sort(list_distinct(list(subreddit_id))) AS subreddit_ids
FROM year_posts GROUP BY id HAVING count(DISTINCT year(created_utc)) > 1
"""


def _batch(day: str, year: int | None = None) -> str:
    """One row per id of a history load: its greatest row, optionally among rows created in `year`."""
    extra = f" AND year(created_utc) = {year}" if year is not None else ""
    return f"""(
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_PICK_DESC}) AS rn
    FROM post_history WHERE load_date = DATE '{day}'{extra}
  ) WHERE rn = 1
)"""


def _target(year: int) -> str:
    return f"(SELECT {_YEAR_COLS} FROM year_posts WHERE year(created_utc) = {year})"


def update_matched_sql(year: int = YEAR, day: str = LOAD) -> str:
    return f"""
SELECT t.created_utc,
       CASE WHEN b.id IS NOT NULL THEN b.score ELSE t.score END AS score,
       CASE WHEN b.id IS NOT NULL THEN b.ups ELSE t.ups END AS ups,
       CASE WHEN b.id IS NOT NULL THEN b.downs ELSE t.downs END AS downs,
       t.permalink, t.id, t.subreddit_id, b.id IS NOT NULL AS matched
FROM {_target(year)} t LEFT JOIN {_batch(day)} b ON t.id = b.id
"""


def new_posts_sql(year: int = YEAR, day: str = LOAD) -> str:
    return f"""
SELECT {_YEAR_COLS} FROM {_batch(day, year)} n
WHERE NOT EXISTS (SELECT 1 FROM {_target(year)} t WHERE t.id = n.id)
"""


def upsert_sql(year: int = YEAR, day: str = LOAD) -> str:
    updated = update_matched_sql(year, day).replace(", b.id IS NOT NULL AS matched", "")
    return f"{updated} UNION ALL {new_posts_sql(year, day)}"


UPDATE_MATCHED = update_matched_sql()
NEW_POSTS_FOR_YEAR = new_posts_sql()
INSERT_NEW = f"SELECT {_YEAR_COLS} FROM {_target(YEAR)} UNION ALL {NEW_POSTS_FOR_YEAR}"
UPSERT_YEAR = upsert_sql()
UPSERT_YEARS = " UNION ALL ".join(
    f"SELECT CAST({y} AS INTEGER) AS year, * FROM ({upsert_sql(y)})" for y in YEARS
)

UPSERT_AUDIT = " UNION ALL ".join(
    f"""
SELECT CAST({y} AS INTEGER) AS year,
       (SELECT count(*) FROM {_target(y)}) AS before,
       (SELECT count(*) FROM ({update_matched_sql(y)}) WHERE matched) AS matched,
       (SELECT count(*) FROM {_target(y)} t JOIN {_batch(LOAD)} b ON t.id = b.id
         WHERE t.score <> b.score OR t.ups <> b.ups OR t.downs <> b.downs) AS changed,
       (SELECT count(*) FROM ({new_posts_sql(y)})) AS inserted,
       (SELECT count(*) FROM ({update_matched_sql(y)}) WHERE NOT matched) AS untouched,
       (SELECT count(*) FROM ({upsert_sql(y)})) AS after
"""
    for y in YEARS
)

YEAR_TABLE_RECONCILIATION = f"""
WITH {_LATEST},
hist AS (SELECT id, CAST(year(created_utc) AS INTEGER) AS year, score, ups, downs FROM latest),
tab AS (SELECT id, CAST(year(created_utc) AS INTEGER) AS year, score, ups, downs FROM year_posts
        WHERE year(created_utc) IN {YEARS})
SELECT t.year, t.id,
       CASE WHEN h.id IS NOT NULL AND (t.score <> h.score OR t.ups <> h.ups OR t.downs <> h.downs) THEN 'stale'
            WHEN h.id IS NOT NULL THEN 'ok'
            WHEN EXISTS (SELECT 1 FROM hist x WHERE x.id = t.id) THEN 'moved'
            ELSE 'extra' END AS status,
       t.score AS table_score, h.score AS history_score
FROM tab t LEFT JOIN hist h ON t.id = h.id AND t.year = h.year
UNION ALL
SELECT h.year, h.id, 'missing', CAST(NULL AS INTEGER), h.score
FROM hist h
WHERE h.year IN {YEARS} AND NOT EXISTS (SELECT 1 FROM tab t WHERE t.id = h.id AND t.year = h.year)
"""


# Cleaning rules restated for DuckDB. `parsed` holds every raw dump row with
# typed columns (t_<name>) and its sorted reasons; `clean` the accepted rows.

_TOKENS = MISSING_TOKENS
_RAW = RAW_COLUMNS
_TEXT = TEXT_COLUMNS
_LIMITS = WIDTH_LIMITS
_WHOLE = r"^ *([+-]?[0-9]+)(\.0*)? *$"
_NUM = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
_LOOSE_T = LOOSE_TRUE
_LOOSE_F = LOOSE_FALSE


def _in(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_in(_TOKENS)}))"


def _micros(c: str) -> str:
    m = f"TRY_CAST(trunc(TRY_CAST({c} AS DECIMAL(38,9)) * 1000000) AS BIGINT)"
    return f"(CASE WHEN regexp_matches({c}, '{_NUM}') AND {m} BETWEEN -62135596800000000 AND 253402300799999999 THEN {m} END)"


def _whole(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '{_WHOLE}') THEN TRY_CAST(regexp_extract({c}, '{_WHOLE}', 1) AS INTEGER) END)"


def _vote(c: str, narrow_bits: int | None = None) -> str:
    x = _whole(c)
    if narrow_bits:
        half, full = 1 << (narrow_bits - 1), 1 << narrow_bits
        x = f"CAST((((CAST({x} AS BIGINT) + {half}) % {full}) + {full}) % {full} - {half} AS INTEGER)"
    return x


def _abs(x: str) -> str:
    return f"(CASE WHEN {x} <> -2147483648 THEN abs({x}) END)"


def _loose(c: str) -> str:
    low = f"lower(trim({c}))"
    return f"(CASE WHEN {low} IN ({_in(_LOOSE_T)}) THEN true WHEN {low} IN ({_in(_LOOSE_F)}) THEN false END)"


def _parsed(narrow: bool = False) -> str:
    bits = {"score": 16, "ups": 16, "downs": 16, "num_comments": 8} if narrow else {}
    cols = [f"{_missing(c)} AS m_{c}" for c in _RAW]
    cols += [f"{_micros('created_utc')} AS us_created", f"{_micros('edited')} AS us_edited"]
    for c in ("score", "num_comments"):
        cols.append(f"{_vote(c, bits.get(c))} AS n_{c}")
    for c in ("ups", "downs"):
        cols.append(f"{_abs(_vote(c, bits.get(c)))} AS n_{c}")
    cols.append(f"{_loose('is_self')} AS b_is_self")
    first = f"SELECT *, {', '.join(cols)} FROM post_dumps"
    typed = [
        "CASE WHEN NOT m_created_utc THEN make_timestamp(us_created) END AS t_created_utc",
        *[f"CASE WHEN NOT m_{c} THEN n_{c} END AS t_{c}" for c in ("score", "ups", "downs", "num_comments")],
        "CASE lower(over_18) WHEN 'true' THEN true WHEN 'false' THEN false END AS t_over_18",
        "CASE WHEN NOT m_is_self THEN b_is_self END AS t_is_self",
        "CASE WHEN m_edited THEN false WHEN lower(edited) IN ('true', 'false') THEN lower(edited) = 'true' "
        "ELSE us_edited > (CASE WHEN NOT m_created_utc THEN us_created END) END AS t_edited",
        "(m_edited OR lower(edited) IN ('true', 'false') OR us_edited IS NOT NULL) AS edited_ok",
    ]
    for c in _TEXT:
        if c in _LIMITS:
            n = _LIMITS[c]
            typed.append(f"CASE WHEN m_{c} THEN '' WHEN length({c}) > {n} THEN substring({c}, 1, {n}) ELSE {c} END AS t_{c}")
        else:
            typed.append(f"CASE WHEN m_{c} THEN '' ELSE {c} END AS t_{c}")
    second = f"SELECT *, {', '.join(typed)} FROM ({first})"
    checks = []
    for c in ("created_utc", "score", "ups", "downs", "num_comments", "over_18"):
        checks.append(f"CASE WHEN m_{c} THEN '{c}:missing' END")
        checks.append(f"CASE WHEN NOT m_{c} AND t_{c} IS NULL THEN '{c}:unparsable' END")
    checks.append("CASE WHEN NOT edited_ok THEN 'edited:unparsable' END")
    checks.append("CASE WHEN NOT m_is_self AND b_is_self IS NULL THEN 'is_self:unparsable' END")
    for c, n in _LIMITS.items():
        checks.append(f"CASE WHEN NOT m_{c} AND length(rtrim({c})) > {n} THEN '{c}:too_long' END")
    reasons = f"list_sort(list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL)) AS reasons"
    return f"SELECT *, {reasons} FROM ({second})"


_HIST = RAW_COLUMNS
CLEAN_COLUMNS = ", ".join(f"t_{c} AS {c}" for c in _HIST) + ", dump_date AS load_date"
PARSED = f"parsed AS ({_parsed()})"
CLEAN = f"{PARSED}, clean AS (SELECT {CLEAN_COLUMNS} FROM parsed WHERE len(reasons) = 0)"

CLEAN_DUMP_ROWS = f"WITH {CLEAN} SELECT * FROM clean"
REJECTED_DUMP_ROWS = f"WITH {PARSED} SELECT dump_date, {', '.join(_RAW)}, reasons FROM parsed WHERE len(reasons) > 0"

EDITED_FLAG = f"""WITH {PARSED}
SELECT dump_date, id, edited AS edited_raw, t_created_utc AS created, t_edited AS edited
FROM parsed WHERE t_created_utc IS NOT NULL"""

BOOLEAN_FLAGS = f"""WITH {PARSED}
SELECT dump_date, id, over_18 AS over_18_raw, is_self AS is_self_raw, t_over_18 AS over_18, t_is_self AS is_self,
       (NOT m_is_self AND b_is_self IS NULL) AS is_self_bad
FROM parsed"""

VOTE_COUNTERS = f"WITH {PARSED} SELECT dump_date, id, t_score AS score, t_ups AS ups, t_downs AS downs, t_num_comments AS num_comments FROM parsed"
NARROW_COUNTERS = (
    f"WITH parsed AS ({_parsed(narrow=True)}) "
    "SELECT dump_date, id, t_score AS score, t_ups AS ups, t_downs AS downs, t_num_comments AS num_comments FROM parsed"
)

EPOCH_TIMESTAMPS = f"""WITH {PARSED}
SELECT dump_date, id, created_utc AS created_raw, t_created_utc AS created, strftime(t_created_utc, '%Y-%m') AS created_month
FROM parsed"""

MISSING_TEXT_FILL = f"""SELECT dump_date, {', '.join(f"CASE WHEN {_missing(c)} THEN '' ELSE {c} END AS {c}" for c in _TEXT)}
FROM post_dumps"""

WIDTH_CHECK = " UNION ALL ".join(
    f"""SELECT dump_date, '{c}' AS col, {c} AS value, CAST(length({c}) AS INTEGER) AS length, {n} AS "limit",
       CASE WHEN length(rtrim({c})) <= {n} THEN 'cut' ELSE 'reject' END AS action
FROM post_dumps WHERE NOT {_missing(c)} AND length({c}) > {n}"""
    for c, n in _LIMITS.items()
)

COMMUNITY_DAILY_ACTIVITY = f"""WITH {CLEAN}
SELECT load_date, subreddit_id, count(*) AS n_rows, count(DISTINCT id) AS n_posts,
       CAST(sum(ups) AS BIGINT) AS sum_ups, CAST(sum(downs) AS BIGINT) AS sum_downs, max(score) AS max_score
FROM clean GROUP BY load_date, subreddit_id"""

MONTHLY_POST_COUNTS = f"""WITH {CLEAN}
SELECT strftime(created_utc, '%Y-%m') AS created_month, subreddit_id, count(DISTINCT id) AS n_posts
FROM clean GROUP BY 1, 2"""

YEARS_PRESENT = f"""WITH {CLEAN}
SELECT CAST(year(created_utc) AS INTEGER) AS year, count(*) AS n_rows, count(DISTINCT id) AS n_posts,
       min(load_date) AS first_load, max(load_date) AS last_load
FROM clean GROUP BY 1"""

DUPLICATE_IDS_PER_LOAD = f"""WITH {CLEAN}
SELECT load_date, id, count(*) AS n_rows,
       count(DISTINCT (score, ups, downs, created_utc, permalink, subreddit_id)) AS n_versions
FROM clean GROUP BY load_date, id HAVING count(*) > 1"""

REJECTED_SUMMARY = f"""WITH {PARSED},
reasons AS (SELECT dump_date, unnest(reasons) AS reason FROM parsed WHERE len(reasons) > 0),
inputs AS (SELECT dump_date, count(*) AS n_input FROM post_dumps GROUP BY dump_date)
SELECT r.dump_date, r.reason, count(*) AS n_rows, any_value(i.n_input) AS n_input
FROM reasons r JOIN inputs i USING (dump_date) GROUP BY r.dump_date, r.reason"""

_STATES = f"""states AS (
  SELECT id, load_date, score, ups, downs, created_utc, permalink, subreddit_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id, load_date ORDER BY {_PICK_DESC}) AS rn FROM loads
  ) WHERE rn = 1
)"""

VOTE_CHANGES = f"""WITH {CLEAN}, loads AS (SELECT * FROM clean), {_STATES},
lagged AS (
  SELECT *, lag(load_date) OVER w AS prev_load_date, lag(score) OVER w AS p_score,
         lag(ups) OVER w AS p_ups, lag(downs) OVER w AS p_downs
  FROM states WINDOW w AS (PARTITION BY id ORDER BY load_date)
)
SELECT id, load_date, prev_load_date, score, ups, downs,
       CAST(score AS BIGINT) - p_score AS d_score, CAST(ups AS BIGINT) - p_ups AS d_ups,
       CAST(downs AS BIGINT) - p_downs AS d_downs
FROM lagged WHERE prev_load_date IS NOT NULL"""

_ALL_LOADS = f"{CLEAN}, loads AS (SELECT {', '.join(_HIST)}, load_date FROM post_history UNION ALL SELECT * FROM clean)"

POST_FIRST_SEEN = f"""WITH {_ALL_LOADS}, {_STATES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_date) AS k, count(*) OVER (PARTITION BY id) AS n FROM states)
SELECT id, load_date AS first_load, created_utc, CAST(load_date - CAST(created_utc AS DATE) AS INTEGER) AS age_days,
       n AS n_loads
FROM ranked WHERE k = 1"""

LATE_ARRIVALS_PER_LOAD = f"""WITH first AS ({POST_FIRST_SEEN})
SELECT first_load AS load_date, count(*) AS n_new, count(*) FILTER (WHERE age_days > 365) AS n_late,
       count(*) FILTER (WHERE age_days < 0) AS n_future
FROM first GROUP BY first_load"""

VOTE_HISTORY_SCD2 = f"""WITH {_ALL_LOADS}, {_STATES},
flagged AS (
  SELECT *, CASE WHEN lag(score) OVER w = score AND lag(ups) OVER w = ups AND lag(downs) OVER w = downs
                 THEN 0 ELSE 1 END AS is_new
  FROM states WINDOW w AS (PARTITION BY id ORDER BY load_date)
),
numbered AS (SELECT *, sum(is_new) OVER (PARTITION BY id ORDER BY load_date ROWS UNBOUNDED PRECEDING) AS v FROM flagged),
versions AS (
  SELECT id, v, min(load_date) AS valid_from, any_value(score) AS score, any_value(ups) AS ups,
         any_value(downs) AS downs, count(*) AS n_loads
  FROM numbered GROUP BY id, v
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       score, ups, downs, n_loads
FROM versions"""

MOVED_POSTS = f"""WITH {CLEAN}
SELECT id, list_sort(list_distinct(list(created_utc))) AS created_values,
       list_sort(list_distinct(list(subreddit_id))) AS subreddit_ids,
       count(DISTINCT permalink) AS n_permalinks, min(load_date) AS first_date, max(load_date) AS last_date
FROM clean GROUP BY id
HAVING count(DISTINCT created_utc) > 1 OR count(DISTINCT subreddit_id) > 1 OR count(DISTINCT permalink) > 1"""

STREAM_DEDUPE_DUMP_ROWS = "SELECT DISTINCT * FROM post_dumps"

_WITH_MONTH = "*, strftime(created_utc, '%Y-%m') AS created_month"

DAILY_INGEST = f"WITH {CLEAN} SELECT {_WITH_MONTH} FROM clean WHERE load_date = DATE '2021-01-25'"
STREAM_INGEST_DUMPS = f"WITH {CLEAN} SELECT {_WITH_MONTH} FROM clean"
INGEST_ALL_DUMPS = f"""WITH {CLEAN}
SELECT {_WITH_MONTH} FROM (SELECT {', '.join(_HIST)}, load_date FROM post_history UNION ALL SELECT * FROM clean)"""
RECENT_HISTORY = f"""WITH every AS ({INGEST_ALL_DUMPS}),
lasting AS (SELECT *, max(load_date) OVER (PARTITION BY id) AS last_date, max(load_date) OVER () AS latest FROM every)
SELECT * EXCLUDE (last_date, latest) FROM lasting WHERE load_date > latest - 7 OR load_date = last_date"""
LINK_ID = "nullif(regexp_extract(permalink, '/comments/([^/]*)/', 1), '')"
MONTH_PARTITIONS = f"""WITH {CLEAN}
SELECT load_date, strftime(created_utc, '%Y-%m') AS created_month, count(*) AS n_rows FROM clean GROUP BY 1, 2"""
STREAM_COMMUNITY_COUNTS = f"""WITH {CLEAN}
SELECT subreddit_id, count(*) AS n_rows, count(DISTINCT id) AS n_posts, min(load_date) AS first_date,
       max(load_date) AS last_date
FROM clean GROUP BY subreddit_id"""
STREAM_REJECTED_COUNTS = REJECTED_SUMMARY
CSV_TYPED_SCAN = f"SELECT dump_date, {', '.join(f'nullif({c}, {chr(39)}{chr(39)}) AS {c}' for c in _RAW)} FROM post_dumps"


def _replayed(rows_cte: str, years=YEARS) -> str:
    """Year tables after applying every load of `loads` in date order, stated per id.

    A post already in a year table ends with the counters of its greatest row
    in the latest load holding it; a post not there enters at the first load
    holding a row of it created in that year and takes the latest load's
    counters when that load is later.
    """
    yrs = ", ".join(str(y) for y in years)
    return f"""WITH {rows_cte},
last AS (
  SELECT id, load_date, score, ups, downs FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_date DESC, {_PICK_DESC}) AS rn FROM loads
  ) WHERE rn = 1
),
entry AS (
  SELECT * FROM (
    SELECT CAST(year(created_utc) AS INTEGER) AS year, *,
           row_number() OVER (PARTITION BY id, year(created_utc) ORDER BY load_date, {_PICK_DESC}) AS rn
    FROM loads WHERE year(created_utc) IN ({yrs})
  ) WHERE rn = 1
),
tab AS (SELECT CAST(year(created_utc) AS INTEGER) AS year, * FROM year_posts WHERE year(created_utc) IN ({yrs})),
final AS (
  SELECT t.year, t.created_utc, coalesce(l.score, t.score) AS score, coalesce(l.ups, t.ups) AS ups,
         coalesce(l.downs, t.downs) AS downs, t.permalink, t.id, t.subreddit_id
  FROM tab t LEFT JOIN last l ON t.id = l.id
  UNION ALL
  SELECT e.year, e.created_utc,
         CASE WHEN l.load_date > e.load_date THEN l.score ELSE e.score END,
         CASE WHEN l.load_date > e.load_date THEN l.ups ELSE e.ups END,
         CASE WHEN l.load_date > e.load_date THEN l.downs ELSE e.downs END,
         e.permalink, e.id, e.subreddit_id
  FROM entry e LEFT JOIN last l ON e.id = l.id
  WHERE NOT EXISTS (SELECT 1 FROM tab t WHERE t.id = e.id AND t.year = e.year)
)"""


_DUMP_LOADS = f"{CLEAN}, loads AS (SELECT * FROM clean)"
_HISTORY_LOADS = f"loads AS (SELECT {', '.join(_HIST)}, load_date FROM post_history)"
_RANKED = f"""ranked AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY score DESC, subreddit_id) AS INTEGER) AS rank,
         subreddit_id, score
  FROM (SELECT year, subreddit_id, max(score) AS score FROM final WHERE {_CONTESTED} GROUP BY 1, 2)
)"""

BACKFILL_DUMPS = f"{_replayed(_DUMP_LOADS)} SELECT * FROM final"
YEAR_TABLES_BY_LINK_ID = f"""WITH post_dumps AS (SELECT * REPLACE (coalesce({LINK_ID}, id) AS id) FROM main.post_dumps),
year_posts AS (
  SELECT * FROM (SELECT * REPLACE (coalesce({LINK_ID}, id) AS id) FROM main.year_posts)
  QUALIFY row_number() OVER (PARTITION BY year(created_utc), id ORDER BY {_PICK_DESC}) = 1
), {BACKFILL_DUMPS.removeprefix('WITH ')}"""
REPLAY_HISTORY_UPSERTS = f"{_replayed(_HISTORY_LOADS)} SELECT * FROM final"
REPORT_AFTER_BACKFILL = f"{_replayed(_DUMP_LOADS)}, {_RANKED} SELECT * FROM ranked WHERE rank <= 10"
CONTESTED_REPORT_AFTER_BACKFILL_2013 = (
    f"{_replayed(_DUMP_LOADS)}, {_RANKED} SELECT subreddit_id, score FROM ranked WHERE rank <= 10 AND year = {YEAR}"
)

DAILY_RUN = (
    f"{_replayed(CLEAN + ', loads AS (SELECT * FROM clean WHERE load_date = DATE ' + chr(39) + '2021-01-18' + chr(39) + ')', (2013,))}, "
    f"{_RANKED} SELECT year, subreddit_id, score FROM ranked WHERE rank <= 10"
)

JDBC_EXPORT_YEAR_2013 = f"SELECT {_YEAR_COLS} FROM year_posts WHERE year(created_utc) = {YEAR}"

COLUMN_PROFILE = f"""WITH long AS (
  SELECT col, value, {_missing('value')} AS missing
  FROM (SELECT {', '.join(_RAW)} FROM post_dumps) UNPIVOT INCLUDE NULLS (value FOR col IN ({', '.join(_RAW)}))
)
SELECT col, count(*) AS n_rows, count(*) FILTER (WHERE missing) AS n_missing,
       count(DISTINCT value) FILTER (WHERE NOT missing) AS n_distinct,
       min(value) FILTER (WHERE NOT missing) AS min_value, max(value) FILTER (WHERE NOT missing) AS max_value,
       CAST(max(length(value)) FILTER (WHERE NOT missing) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE NOT missing AND {_whole('value')} IS NOT NULL) AS n_int,
       count(*) FILTER (WHERE NOT missing AND regexp_matches(value, '{_NUM}')) AS n_number,
       count(*) FILTER (WHERE NOT missing AND lower(value) IN ('true', 'false')) AS n_bool
FROM long GROUP BY col"""

YEAR_TABLE_CHANGE_FEED = f"""WITH {_DUMP_LOADS},
best AS (
  SELECT id, load_date, score, ups, downs FROM (
    SELECT *, row_number() OVER (PARTITION BY id, load_date ORDER BY {_PICK_DESC}) AS rn FROM loads
  ) WHERE rn = 1
),
best_y AS (
  SELECT CAST(year(created_utc) AS INTEGER) AS year, id, load_date, score, ups, downs FROM (
    SELECT *, row_number() OVER (PARTITION BY id, load_date, year(created_utc) ORDER BY {_PICK_DESC}) AS rn
    FROM loads WHERE year(created_utc) IN {YEARS}
  ) WHERE rn = 1
),
tab AS (SELECT CAST(year(created_utc) AS INTEGER) AS year, id, score, ups, downs FROM year_posts
        WHERE year(created_utc) IN {YEARS}),
entry AS (
  SELECT year, id, min(load_date) AS e FROM best_y b
  WHERE NOT EXISTS (SELECT 1 FROM tab t WHERE t.year = b.year AND t.id = b.id)
  GROUP BY year, id
),
events AS (
  SELECT year, id, DATE '0001-01-01' AS d, score, ups, downs, 'initial' AS kind FROM tab
  UNION ALL
  SELECT t.year, b.id, b.load_date, b.score, b.ups, b.downs, 'update' FROM tab t JOIN best b ON b.id = t.id
  UNION ALL
  SELECT e.year, e.id, e.e, y.score, y.ups, y.downs, 'insert'
  FROM entry e JOIN best_y y ON y.year = e.year AND y.id = e.id AND y.load_date = e.e
  UNION ALL
  SELECT e.year, b.id, b.load_date, b.score, b.ups, b.downs, 'update'
  FROM entry e JOIN best b ON b.id = e.id AND b.load_date > e.e
),
seq AS (
  SELECT *, lag(score) OVER w AS ps, lag(ups) OVER w AS pu, lag(downs) OVER w AS pd
  FROM events WINDOW w AS (PARTITION BY year, id ORDER BY d)
)
SELECT d AS load_date, year, id, kind AS action, score, ups, downs,
       CASE WHEN kind = 'insert' THEN CAST(NULL AS INTEGER) ELSE ps END AS prev_score
FROM seq
WHERE kind = 'insert' OR (kind = 'update' AND (score <> ps OR ups <> pu OR downs <> pd))"""

COMMUNITY_DIRECTORY = f"""WITH {CLEAN},
loads AS (SELECT subreddit_id, id, permalink, load_date FROM post_history
          UNION ALL SELECT subreddit_id, id, permalink, load_date FROM clean),
named AS (SELECT *, nullif(regexp_extract(permalink, '^/r/([^/]+)/', 1), '') AS name FROM loads),
votes AS (SELECT subreddit_id, name, count(DISTINCT id) AS n FROM named WHERE name IS NOT NULL GROUP BY 1, 2),
best AS (SELECT subreddit_id, name FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit_id ORDER BY n DESC, name) AS nth FROM votes) WHERE nth = 1)
SELECT subreddit_id, any_value(best.name) AS name, count(DISTINCT named.name) AS n_names, count(DISTINCT id) AS n_posts,
       min(load_date) AS first_date, max(load_date) AS last_date
FROM named LEFT JOIN best USING (subreddit_id) GROUP BY subreddit_id"""
RELATED_COMMUNITIES = f"""WITH {CLEAN},
links AS (
  SELECT DISTINCT subreddit_id, translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site
  FROM (SELECT subreddit_id, domain FROM post_history UNION ALL SELECT subreddit_id, domain FROM clean)
),
sites AS (SELECT * FROM links WHERE site <> '' AND NOT starts_with(site, 'self.')),
sizes AS (SELECT subreddit_id, count(*) AS n FROM sites GROUP BY 1),
shared AS (SELECT a.subreddit_id, b.subreddit_id AS other_id, count(*) AS n_shared
           FROM sites a JOIN sites b ON a.site = b.site AND a.subreddit_id <> b.subreddit_id GROUP BY 1, 2),
alike AS (SELECT s.subreddit_id, other_id, n_shared, n_shared / (a.n + b.n - n_shared) AS similarity
          FROM shared s JOIN sizes a ON a.subreddit_id = s.subreddit_id JOIN sizes b ON b.subreddit_id = other_id),
ranked AS (SELECT subreddit_id, CAST(row_number() OVER (PARTITION BY subreddit_id ORDER BY similarity DESC, other_id) AS INTEGER) AS rank,
                  other_id, n_shared, similarity FROM alike)
SELECT * FROM ranked WHERE rank <= 10"""
COMPACTED_HISTORY = f"SELECT {_WITH_MONTH} FROM post_history"
