"""Parsers from raw text to the stored types.

Each parser is a JVM-side column expression that returns both the typed
value and a status, so a caller can tell a missing value from a malformed
one while the raw text is still at hand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.functions.timefn import from_epoch_seconds
from cardflow.schema import AMOUNT_LIMIT, DEFAULT_DATE_FORMATS, NA_TOKENS

OK = "ok"
MISSING = "missing"
INVALID = "invalid"
OVERFLOW = "overflow"

_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_ISO_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col, tokens: Sequence[str] = NA_TOKENS) -> Column:
    """NULL, or a whole-cell missing-value token (case-sensitive)."""
    c = _c(col)
    return c.isNull() | c.isin(list(tokens))


def na_to_null(col, tokens: Sequence[str] = NA_TOKENS) -> Column:
    c = _c(col)
    return F.when(~is_missing(c, tokens), c)


# --- id -------------------------------------------------------------------


def parse_id(col, tokens: Sequence[str] = NA_TOKENS) -> tuple[Column, Column]:
    """(id int, status) from id text; a fraction is truncated toward zero."""
    c = _c(col)
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    # The whole part of a well-formed decimal, cast exactly; out of range is NULL.
    value = F.when(t.rlike(_DECIMAL_TEXT), F.substring_index(t, ".", 1).try_cast("int"))
    status = (
        F.when(is_missing(c, tokens), F.lit(MISSING))
        .when(value.isNull(), F.lit(INVALID))
        .otherwise(F.lit(OK))
    )
    return F.when(status == OK, value), status


# --- date -----------------------------------------------------------------


def _iso_time(c: Column) -> Column:
    """The stated day and time of text that matches ``_ISO_TIME``, whose places are fixed."""
    return F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8)).try_cast("timestamp_ntz")


def _parse_with_format(c: Column, fmt: str) -> Column:
    # Parse as if the text were UTC, take the instant's seconds, and rebuild the
    # wall-clock value from date parts: no step consults the session zone.
    instant = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(f"{fmt} Z"))
    return F.when(instant.isNotNull(), from_epoch_seconds(F.unix_seconds(instant)))


def parse_event_time(col, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """Wall-clock ``timestamp_ntz`` in whole seconds, or NULL.

    ISO text (``yyyy-MM-dd``, space or ``T``, ``HH:mm:ss``, optional fraction,
    optional ``Z`` or ``+HH:mm``) gives its stated wall-clock time, fraction
    cut and zone ignored; otherwise the first of ``formats`` that matches the
    whole text; otherwise NULL. Impossible dates give NULL.
    """
    c = _c(col)
    iso = F.when(c.rlike(_ISO_TIME), _iso_time(c))
    return F.coalesce(iso, *[_parse_with_format(c, f) for f in formats], F.lit(None).cast("timestamp_ntz"))


def format_event_time(col) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a whole-second wall-clock time."""
    return _c(col).cast("string")


# --- amount ---------------------------------------------------------------


def round_cents(dec: Column) -> tuple[Column, Column]:
    """(decimal(10,2), in_range) from an exact decimal, rounded half away from zero."""
    r = F.round(dec, 2)
    in_range = F.abs(r) <= F.lit(AMOUNT_LIMIT).cast("decimal(38,2)")
    return F.when(in_range, r.cast("decimal(10,2)")), in_range


def parse_amount(col, tokens: Sequence[str] = NA_TOKENS) -> tuple[Column, Column]:
    """(amount decimal(10,2), status) from money text such as ``$-6.55``.

    Every ``$`` is removed; the rest must be a plain signed decimal. It is
    read exactly as a decimal with 18 fraction digits (rounding at cents
    only depends on the third fraction digit, so longer fractions are cut,
    not rounded) and then rounded half away from zero.
    """
    c = _c(col)
    t = F.replace(c, F.lit("$"), F.lit(""))
    well_formed = t.rlike(_DECIMAL_TEXT)
    is_nan = F.lower(t).isin("nan", "+nan", "-nan")
    dot = F.instr(t, ".")
    cut = F.when((dot > 0) & (F.length(t) - dot > 18), F.substring(t, 1, dot + 18)).otherwise(t)
    exact = F.when(well_formed, cut.try_cast("decimal(38,18)"))
    amount, in_range = round_cents(exact)
    status = (
        F.when(is_missing(c, tokens) | is_nan, F.lit(MISSING))
        .when(~well_formed, F.lit(INVALID))
        .when(exact.isNull() | ~in_range, F.lit(OVERFLOW))
        .otherwise(F.lit(OK))
    )
    return F.when(status == OK, amount), status


def amount_from_double(col) -> tuple[Column, Column]:
    """(amount decimal(10,2), status) from a wire double; NaN and NULL are missing.

    The double's shortest decimal text is the value the sender wrote, so 1.005
    rounds to 1.01.
    """
    c = _c(col)
    missing = c.isNull() | F.isnan(c)
    exact = F.when(~missing, c.try_cast("decimal(38,18)"))
    amount, in_range = round_cents(exact)
    status = (
        F.when(missing, F.lit(MISSING))
        .when(exact.isNull() | ~in_range, F.lit(OVERFLOW))
        .otherwise(F.lit(OK))
    )
    return F.when(status == OK, amount), status


# --- use_chip ---------------------------------------------------------------


def parse_use_chip(
    col, true_values: Sequence[str] | None = None, tokens: Sequence[str] = NA_TOKENS
) -> Column:
    """Entry-mode text to boolean.

    By default, truthiness per value: false only for ``false`` in any case or a
    number equal to zero; anything else, missing included, is true. With
    ``true_values``, listed texts are true, other texts false, missing NULL.
    """
    c = _c(col)
    if true_values is not None:
        return F.when(~is_missing(c, tokens), c.isin(list(true_values)))
    # Every number has a digit. Other texts are not tried: each failure costs far more than the search.
    falsy = (F.lower(c) == "false") | F.when(c.rlike("[0-9]"), c.try_cast("double") == 0)
    return ~F.coalesce(falsy, F.lit(False))


# --- text -------------------------------------------------------------------


def fit_text(col, limit: int, tokens: Sequence[str] = NA_TOKENS) -> tuple[Column, Column]:
    """(text, too_long) for a text column with a length limit.

    Missing becomes NULL; other text is kept exactly, except that a value over
    the limit only because of trailing spaces is cut to the limit.
    """
    c = na_to_null(col, tokens)
    over = F.length(c) > limit
    too_long = over & (F.length(F.rtrim(c)) > limit)
    value = F.when(too_long, F.lit(None)).when(over, F.substring(c, 1, limit)).otherwise(c)
    return value, F.coalesce(too_long, F.lit(False))


# --- staged forms for wide projections ----------------------------------------
#
# The expression forms above repeat shared sub-expressions inside CASE
# branches, where subexpression elimination does not reach. Used for one
# column over a few distinct texts that is fine; for the row-level
# normaliser the same rules are laid out as stages of named columns, each
# stage reading only the previous stages' columns, so every regular
# expression runs once per row and Catalyst keeps the stages apart (it does
# not inline an expensive column referenced more than once).


def staged_id(src: str, p: str, tokens: Sequence[str] = NA_TOKENS) -> list[dict]:
    t, v = f"{p}_t", f"{p}_v"
    return [
        {t: F.regexp_replace(F.col(src), r"^\s+|\s+$", ""), f"{p}_miss": is_missing(src, tokens)},
        {v: F.when(F.col(t).rlike(_DECIMAL_TEXT), F.substring_index(F.col(t), ".", 1).try_cast("int"))},
        {f"{p}_status": F.when(F.col(f"{p}_miss"), F.lit(MISSING)).when(F.col(v).isNull(), F.lit(INVALID)).otherwise(F.lit(OK))},
    ]


def staged_amount(src: str, p: str, tokens: Sequence[str] = NA_TOKENS) -> list[dict]:
    t, dot, exact, r = f"{p}_t", f"{p}_dot", f"{p}_exact", f"{p}_r"
    cut = F.when((F.col(dot) > 0) & (F.length(t) - F.col(dot) > 18), F.substring(F.col(t), 1, F.col(dot) + 18)).otherwise(F.col(t))
    limit = F.lit(AMOUNT_LIMIT).cast("decimal(38,2)")
    return [
        {t: F.replace(F.col(src), F.lit("$"), F.lit("")), f"{p}_miss": is_missing(src, tokens)},
        {f"{p}_wf": F.col(t).rlike(_DECIMAL_TEXT), f"{p}_nan": F.lower(t).isin("nan", "+nan", "-nan"),
         dot: F.instr(F.col(t), ".")},
        {exact: F.when(F.col(f"{p}_wf"), cut.try_cast("decimal(38,18)"))},
        {r: F.round(F.col(exact), 2)},
        {f"{p}_status": F.when(F.col(f"{p}_miss") | F.col(f"{p}_nan"), F.lit(MISSING))
            .when(~F.col(f"{p}_wf"), F.lit(INVALID))
            .when(F.col(exact).isNull() | (F.abs(F.col(r)) > limit), F.lit(OVERFLOW))
            .otherwise(F.lit(OK))},
    ]


def staged_date(src: str, p: str, formats: Sequence[str] = DEFAULT_DATE_FORMATS,
                tokens: Sequence[str] = NA_TOKENS) -> list[dict]:
    c = F.col(src)
    parsed = F.coalesce(F.when(F.col(f"{p}_iso"), _iso_time(c)), *[_parse_with_format(c, f) for f in formats],
                        F.lit(None).cast("timestamp_ntz"))
    return [
        {f"{p}_miss": is_missing(src, tokens), f"{p}_iso": c.rlike(_ISO_TIME)},
        {f"{p}_v": F.when(~F.col(f"{p}_miss"), parsed)},
    ]


def apply_stages(df, stage_lists: list[list[dict]]):
    """Apply several fields' stages level by level (one projection per level)."""
    depth = max(len(s) for s in stage_lists)
    for i in range(depth):
        cols = {}
        for stages in stage_lists:
            if i < len(stages):
                cols.update(stages[i])
        df = df.withColumns(cols)
    return df
