"""Validate raw dump rows and split them into typed history rows and rejects.

`parse_dumps` is a narrow projection (no shuffle): every raw field is parsed
once into a typed shadow column and a `reasons` array lists the checks the
row fails. `accepted_rows` and `rejected_rows` are two filters over that same
projection, so together they hold every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postledger.functions import parsing as P
from postledger.functions.parsing import q
from postledger.schema import (
    COUNTER_COLUMNS,
    HISTORY_COLUMNS,
    MISSING_TOKENS,
    RAW_COLUMNS,
    TEXT_COLUMNS,
    VOTE_COLUMNS,
    WIDTH_LIMITS,
)

_T = "__t_"  # prefix of the typed shadow columns
REASONS = "reasons"
# Signed widths an older store kept the counters in.
COUNTER_BITS = {"score": 16, "ups": 16, "downs": 16, "num_comments": 8}


def counter_sql(x: str, name: str, narrow: bool = False) -> str:
    """SQL turning counter text into INT; votes become absolute values.

    With `narrow`, the value first wraps to the 16-bit (8-bit for comments)
    width an older store kept, reproducing its overflow.
    """
    v = P.whole_number_sql(x)
    if narrow:
        v = P.wrap_signed_sql(v, COUNTER_BITS[name])
    if name in VOTE_COLUMNS:
        v = P.abs_int_sql(v)
    return v


def parse_counter(c: str, narrow: bool = False, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Counter column as INT (NULL when missing or not a whole number within INT)."""
    return F.expr(f"(CASE WHEN NOT {P.is_missing_sql(q(c), tokens)} THEN {counter_sql(q(c), c, narrow)} END)")


def parse_dumps(
    raw: DataFrame,
    tokens: tuple[str, ...] = MISSING_TOKENS,
    narrow_counters: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Raw rows plus typed shadow columns and the list of failed checks.

    `raw` needs the 21 export columns as text and `dump_date`. Output keeps them
    unchanged and adds one `__t_<column>` per history column and `reasons`.
    Columns named in `carry` pass through unchanged.

    Built as three stacked projections (missing flags and parsed numbers,
    then typed values, then reasons) so each test is written once and later
    steps refer to it by name; the optimizer fuses them into one codegen stage.
    """
    m = {c: q("__m_" + c) for c in RAW_COLUMNS}
    first = ["dump_date", *[q(c) for c in RAW_COLUMNS], *[q(c) for c in carry]]
    first += [f"{P.is_missing_sql(q(c), tokens)} AS {m[c]}" for c in RAW_COLUMNS]
    first += [
        f"{P.epoch_micros_sql(q('created_utc'))} AS __us_created",
        f"{P.epoch_micros_sql(q('edited'))} AS __us_edited",
        f"{P.loose_bool_sql(q('is_self'))} AS __b_is_self",
    ]
    first += [f"{counter_sql(q(c), c, narrow_counters)} AS __n_{c}" for c in COUNTER_COLUMNS]
    first += [f"length({q(c)}) AS __len_{c}" for c in WIDTH_LIMITS]
    first += [f"length(rtrim({q(c)})) AS __rlen_{c}" for c in WIDTH_LIMITS]
    flags = raw.selectExpr(*first)

    typed: dict[str, str] = {}
    typed["created_utc"] = f"CASE WHEN NOT {m['created_utc']} THEN {P.micros_to_timestamp_sql('__us_created')} END"
    for c in COUNTER_COLUMNS:
        typed[c] = f"CASE WHEN NOT {m[c]} THEN __n_{c} END"
    typed["over_18"] = P.strict_bool_sql(q("over_18"))
    typed["is_self"] = f"CASE WHEN NOT {m['is_self']} THEN __b_is_self END"
    for c in TEXT_COLUMNS:
        if c in WIDTH_LIMITS:
            n = WIDTH_LIMITS[c]
            typed[c] = f"CASE WHEN {m[c]} THEN '' WHEN __len_{c} > {n} THEN substring({q(c)}, 1, {n}) ELSE {q(c)} END"
        else:
            typed[c] = f"CASE WHEN {m[c]} THEN '' ELSE {q(c)} END"
    typed["load_date"] = "dump_date"
    low = f"lower({q('edited')})"
    typed["edited"] = (
        f"CASE WHEN {m['edited']} THEN false WHEN {low} IN ('true', 'false') THEN {low} = 'true' "
        f"ELSE __us_edited > (CASE WHEN NOT {m['created_utc']} THEN __us_created END) END"
    )
    edited_ok = f"({m['edited']} OR {low} IN ('true', 'false') OR __us_edited IS NOT NULL)"
    second = ["*", *[f"{expr} AS {_T}{c}" for c, expr in typed.items()], f"{edited_ok} AS __edited_ok"]
    stage = flags.selectExpr(*second)

    checks: list[str] = []
    for c in ("created_utc",) + COUNTER_COLUMNS + ("over_18",):
        checks.append(f"CASE WHEN {m[c]} THEN '{c}:missing' END")
        checks.append(f"CASE WHEN NOT {m[c]} AND {_T}{c} IS NULL THEN '{c}:unparsable' END")
    checks.append("CASE WHEN NOT __edited_ok THEN 'edited:unparsable' END")
    checks.append(f"CASE WHEN NOT {m['is_self']} AND __b_is_self IS NULL THEN 'is_self:unparsable' END")
    for c, n in WIDTH_LIMITS.items():
        checks.append(f"CASE WHEN NOT {m[c]} AND __rlen_{c} > {n} THEN '{c}:too_long' END")
    reasons = f"array_sort(array_compact(array({', '.join(checks)}))) AS {REASONS}"
    keep = ["dump_date", *[q(c) for c in RAW_COLUMNS], *[q(c) for c in carry], *[f"{_T}{c}" for c in typed]]
    return stage.selectExpr(*keep, reasons)


def accepted_rows(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed history rows (22 columns) of the rows that pass every check, with the columns carried along."""
    return parsed.where(F.size(REASONS) == 0).selectExpr(*[f"{_T}{c} AS {c}" for c in HISTORY_COLUMNS], *map(q, carry))


def rejected_rows(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows that fail a check, unchanged, with their sorted reasons and the columns carried along."""
    return parsed.where(F.size(REASONS) > 0).select("dump_date", *RAW_COLUMNS, REASONS, *map(q, carry))


def clean_dumps(raw: DataFrame, **kw) -> DataFrame:
    return accepted_rows(parse_dumps(raw, **kw))


def reject_dumps(raw: DataFrame, **kw) -> DataFrame:
    return rejected_rows(parse_dumps(raw, **kw))


def width_violations(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """One row per (raw row, bounded column) whose value exceeds the column's limit.

    The bounded columns are unpivoted with `stack`, a narrow generator, so the
    check is one pass with no shuffle. action is 'cut' when only spaces pass
    the limit (the stored value keeps the first `limit` characters), else 'reject'.
    """
    pairs = ", ".join(f"'{c}', {q(c)}, {limit}" for c, limit in WIDTH_LIMITS.items())
    long_form = raw.selectExpr("dump_date", f"stack({len(WIDTH_LIMITS)}, {pairs}) AS (col, value, limit)")
    return long_form.where(
        f"NOT {P.is_missing_sql('value', tokens)} AND length(value) > limit"
    ).selectExpr(
        "dump_date", "col", "value",
        "length(value) AS length",
        "CAST(limit AS INT) AS limit",
        "CASE WHEN length(rtrim(value)) <= limit THEN 'cut' ELSE 'reject' END AS action",
    )
