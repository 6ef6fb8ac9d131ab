"""Expressions that turn raw export text into typed values.

Every rule is written once as Spark SQL expression text (`*_sql` functions,
taking the SQL of the input, usually a quoted column name) and exposed as a
Column through `F.expr`. Building the text and parsing it once on the JVM
costs a single call per output column, where nesting Column objects would
cost one call per node; the resulting plan is the same built-in expressions,
all inside whole-stage codegen, with no Python per row. Parsers give NULL for
text they cannot read; validation turns those NULLs into rejection reasons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postledger.schema import MISSING_TOKENS

INT_MIN = -(2**31)
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Microseconds of 0001-01-01 and of 9999-12-31 23:59:59.999999, the timestamp range.
MIN_MICROS = -62135596800000000
MAX_MICROS = 253402300799999999

# Whole number: optional sign, digits, optionally a point followed only by zeros.
WHOLE_NUMBER = r"^ *([+-]?[0-9]+)(\.0*)? *$"
# Finite decimal number, optionally in exponent notation.
NUMBER = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"

# Spellings a boolean column of the stored table accepts, compared after
# lower-casing and trimming spaces: unique prefixes of true/false/yes/no/on/off.
LOOSE_TRUE: tuple[str, ...] = ("t", "tr", "tru", "true", "y", "ye", "yes", "on", "1")
LOOSE_FALSE: tuple[str, ...] = ("f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0")


def q(name: str) -> str:
    """SQL for a column name."""
    return "`" + name.replace("`", "``") + "`"


def lit_sql(value: str) -> str:
    """SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _list(values) -> str:
    return ", ".join(lit_sql(v) for v in values)


# SQL text builders; `x` is the SQL of the input value.

def is_missing_sql(x: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    return f"({x} IS NULL OR {x} IN ({_list(tokens)}))"


def fill_missing_sql(x: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    return f"(CASE WHEN {is_missing_sql(x, tokens)} THEN '' ELSE {x} END)"


def whole_number_sql(x: str) -> str:
    pattern = lit_sql(WHOLE_NUMBER)
    return f"(CASE WHEN {x} RLIKE {pattern} THEN try_cast(regexp_extract({x}, {pattern}, 1) AS INT) END)"


def is_number_sql(x: str) -> str:
    return f"({x} RLIKE {lit_sql(NUMBER)})"


def epoch_micros_sql(x: str) -> str:
    """Whole microseconds of epoch-second text (finer digits truncated), or NULL."""
    micros = f"try_cast(try_cast({x} AS DECIMAL(38,20)) * 1000000 AS BIGINT)"
    return f"(CASE WHEN {is_number_sql(x)} AND {micros} BETWEEN {MIN_MICROS} AND {MAX_MICROS} THEN {micros} END)"


def micros_to_timestamp_sql(m: str) -> str:
    return f"timestampadd(MICROSECOND, {m}, {EPOCH_NTZ})"


def epoch_to_timestamp_sql(x: str) -> str:
    return micros_to_timestamp_sql(epoch_micros_sql(x))


def strict_bool_sql(x: str) -> str:
    return f"(CASE lower({x}) WHEN 'true' THEN true WHEN 'false' THEN false END)"


def loose_bool_sql(x: str) -> str:
    low = f"lower(trim({x}))"
    return f"(CASE WHEN {low} IN ({_list(LOOSE_TRUE)}) THEN true WHEN {low} IN ({_list(LOOSE_FALSE)}) THEN false END)"


def abs_int_sql(x: str) -> str:
    return f"(CASE WHEN {x} <> {INT_MIN} THEN abs({x}) END)"


def wrap_signed_sql(x: str, bits: int) -> str:
    half, full = 1 << (bits - 1), 1 << bits
    return f"CAST(pmod(CAST({x} AS BIGINT) + {half}, {full}) - {half} AS INT)"


def month_key_sql(ts: str) -> str:
    return f"date_format({ts}, 'yyyy-MM')"


def edited_flag_sql(x: str, created: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    return (
        f"(CASE WHEN {is_missing_sql(x, tokens)} THEN false "
        f"WHEN lower({x}) IN ('true', 'false') THEN lower({x}) = 'true' "
        f"ELSE {epoch_to_timestamp_sql(x)} > {created} END)"
    )


# Column versions for use in DataFrame code; `c` is a column name.

def is_missing(c: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when the raw field is NULL or exactly one of the missing-value tokens."""
    return F.expr(is_missing_sql(q(c), tokens))


def present(c: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The raw value, or NULL when it is missing."""
    return F.expr(f"(CASE WHEN NOT {is_missing_sql(q(c), tokens)} THEN {q(c)} END)")


def fill_missing_text(c: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The raw value, or '' when it is missing; real text is never altered."""
    return F.expr(fill_missing_sql(q(c), tokens))


def parse_whole_number(c: str) -> Column:
    """Integer text ('5', '-7', '+3', '12.00') to INT; NULL when not whole or out of range."""
    return F.expr(whole_number_sql(q(c)))


def is_number(c: str) -> Column:
    """True when the text is a finite decimal number, plain or in exponent notation."""
    return F.expr(is_number_sql(q(c)))


def epoch_micros(c: str) -> Column:
    return F.expr(epoch_micros_sql(q(c)))


def epoch_to_timestamp(c: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Epoch-second text to a zoneless UTC timestamp, independent of the session time zone.

    Missing values, 'nan', infinities and non-numbers give NULL.
    """
    x = q(c)
    return F.expr(f"(CASE WHEN NOT {is_missing_sql(x, tokens)} THEN {epoch_to_timestamp_sql(x)} END)")


def month_key(ts: str) -> Column:
    """'yyyy-MM' of a zoneless timestamp."""
    return F.expr(month_key_sql(q(ts)))


def year_of(ts: str) -> Column:
    return F.year(F.col(ts))


def parse_strict_bool(c: str) -> Column:
    """'true' or 'false' in any letter case, whole field; anything else is NULL."""
    return F.expr(strict_bool_sql(q(c)))


def parse_loose_bool(c: str) -> Column:
    """Boolean text with the spellings a stored boolean column accepts; NULL otherwise."""
    return F.expr(loose_bool_sql(q(c)))


def is_self_flag(c: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """is_self: NULL when missing, otherwise a loose boolean (NULL for unknown spellings)."""
    return F.expr(f"(CASE WHEN NOT {is_missing_sql(q(c), tokens)} THEN {loose_bool_sql(q(c))} END)")


def is_self_bad(c: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when is_self holds text that is neither missing nor a known boolean spelling."""
    return F.expr(f"(NOT {is_missing_sql(q(c), tokens)} AND {loose_bool_sql(q(c))} IS NULL)")


def edited_flag(c: str, created: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Whether a post was edited after creation.

    Missing gives false; 'true'/'false' in any case gives that value; other text
    is the epoch of the edit and gives true only when strictly after `created`.
    Text that is none of these gives NULL.
    """
    return F.expr(edited_flag_sql(q(c), q(created), tokens))


def abs_int(c: str) -> Column:
    """Absolute value of an INT, NULL when it does not fit (the smallest INT)."""
    return F.expr(abs_int_sql(q(c)))


def wrap_signed(c: str, bits: int) -> Column:
    """Wrap an integer to a signed width the way a fixed-width store overflows."""
    return F.expr(wrap_signed_sql(q(c), bits))


def link_id(permalink: str = "permalink") -> Column:
    """The id in a post's own link (`/r/<community>/comments/<id>/...`), NULL if it holds none."""
    return F.nullif(F.regexp_extract(permalink, "/comments/([^/]*)/", 1), F.lit(""))
