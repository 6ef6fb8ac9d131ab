"""Column names, types and limits of the three post tables.

* raw dump rows: a receive date plus the 21 export columns, all as text;
* history rows: one typed row per accepted dump row per load (append-only);
* year rows: the current state of every post created in one calendar year.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 columns of a daily export, in export order.
RAW_COLUMNS: tuple[str, ...] = (
    "created_utc", "score", "domain", "id", "title", "ups", "downs",
    "num_comments", "permalink", "selftext", "link_flair_text", "over_18",
    "thumbnail", "subreddit_id", "edited", "link_flair_css_class",
    "author_flair_css_class", "is_self", "name", "url", "distinguished",
)

COUNTER_COLUMNS: tuple[str, ...] = ("score", "ups", "downs", "num_comments")
VOTE_COLUMNS: tuple[str, ...] = ("ups", "downs")
FLAG_COLUMNS: tuple[str, ...] = ("over_18", "edited", "is_self")

# Columns kept as text in history; a missing value is stored as ''.
TEXT_COLUMNS: tuple[str, ...] = (
    "domain", "id", "title", "permalink", "selftext", "link_flair_text",
    "thumbnail", "subreddit_id", "link_flair_css_class",
    "author_flair_css_class", "name", "url", "distinguished",
)

# Stored width limits in characters (code points) of the bounded text columns.
WIDTH_LIMITS: dict[str, int] = {
    "id": 16,
    "subreddit_id": 16,
    "name": 32,
    "distinguished": 32,
    "link_flair_css_class": 64,
    "domain": 128,
    "link_flair_text": 128,
    "thumbnail": 128,
    "author_flair_css_class": 128,
}

# Whole-field, case-sensitive spellings that a CSV export uses for "no value".
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

_HISTORY_TYPES: dict[str, T.DataType] = {
    "created_utc": T.TimestampNTZType(),
    "score": T.IntegerType(),
    "ups": T.IntegerType(),
    "downs": T.IntegerType(),
    "num_comments": T.IntegerType(),
    "over_18": T.BooleanType(),
    "edited": T.BooleanType(),
    "is_self": T.BooleanType(),
}

HISTORY_COLUMNS: tuple[str, ...] = RAW_COLUMNS + ("load_date",)

HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, _HISTORY_TYPES.get(c, T.StringType())) for c in RAW_COLUMNS]
    + [T.StructField("load_date", T.DateType())]
)

# History as stored: partitioned by load date and creation month.
STORED_HISTORY_SCHEMA = T.StructType(
    HISTORY_SCHEMA.fields + [T.StructField("created_month", T.StringType())]
)

RAW_SCHEMA = T.StructType(
    [T.StructField("dump_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)

YEAR_COLUMNS: tuple[str, ...] = (
    "created_utc", "score", "ups", "downs", "permalink", "id", "subreddit_id",
)

YEAR_SCHEMA = T.StructType([HISTORY_SCHEMA[c] for c in YEAR_COLUMNS])

# Order that picks one row when a load holds an id more than once: the
# greatest (score, ups, downs, created_utc, permalink, subreddit_id) wins.
PICK_ORDER: tuple[str, ...] = (
    "score", "ups", "downs", "created_utc", "permalink", "subreddit_id",
)

DEFAULT_YEARS: tuple[int, ...] = (2012, 2013, 2014)
