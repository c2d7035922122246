"""Column functions that keep the catalogue's SQL meaning where Spark's differs.

Each function is a plain column expression, so it runs inside whole-stage
code generation on whole tables.  The differences they take care of:

* ``||`` returns NULL on any NULL piece, ``concat()`` skips NULL pieces;
* ``regexp_replace`` replaces the first match only (Spark replaces all);
* ``string_to_array('', d)`` is an empty array (Spark's split gives one '');
* integer division truncates, and decimal quotients keep a fixed scale;
* rounding is half away from zero on exact decimals, never on doubles;
* an array prints as ``{a,b}``;
* intervals given as text (``'35 days 3 hours'``) become interval values.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_strict(*cols: Column) -> Column:
    """``a || b || ...``: NULL as soon as one piece is NULL."""
    return F.concat(*[c.cast("string") for c in cols])


def concat_skip_null(*cols: Column) -> Column:
    """``concat(a, b, ...)``: NULL pieces are skipped; never NULL."""
    return F.concat_ws("", *[c.cast("string") for c in cols])


def replace_first(col: Column, pattern: str, replacement: str) -> Column:
    """Replace the first match of ``pattern`` only; ``\\1`` refers to a group.

    The pattern is extended by a last group that takes the rest of the text,
    so there is nothing left for a second match and look-ahead still works.
    """
    java_repl = re.sub(r"\\(\d)", r"$\1", replacement)
    rest = re.compile(pattern).groups + 1
    return F.regexp_replace(col, F.lit(f"(?:{pattern})([\\s\\S]*)"), F.lit(f"{java_repl}${rest}"))


def split_to_array(col: Column, delimiter: str) -> Column:
    """Split on a literal delimiter; the empty string gives an empty array."""
    parts = F.split(col, re.escape(delimiter), -1)
    return F.when(col == "", F.array().cast("array<string>")).otherwise(parts)


def int_divide(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (1984 / 10 = 198, -7 / 2 = -3)."""
    a, b = a.cast("bigint"), b.cast("bigint")
    return F.when(b == 0, F.raise_error(F.lit("division by zero"))).otherwise(F.call_function("div", a, b))


def decimal_divide(a: Column, b: Column, scale: int = 16) -> Column:
    """Decimal quotient to ``scale`` (at most 16) places, rounded half away from zero.

    Operands have six decimal places; ``a`` may have 16 and ``b`` nine digits
    before the point, which leaves the quotient 16 true places.
    """
    return F.round(a.cast("decimal(22,6)") / b.cast("decimal(15,6)"), scale).cast(f"decimal(38,{scale})")


def round_half_away(col: Column, places: int = 0) -> Column:
    """``round(x::numeric, n)``: exact decimal rounding, half away from zero."""
    return F.round(col.cast("decimal(38,15)"), places)


def array_text(xs: Column) -> Column:
    """``{a,b}``: the text form of an array.

    NULL elements print as ``NULL``; elements that could be misread are quoted.
    """

    def element(x: Column) -> Column:
        text = x.cast("string")
        unclear = (text == "") | (F.lower(text) == "null") | text.rlike(r'[{},"\\\s]')
        quoted = F.concat(F.lit('"'), F.regexp_replace(text, r'(["\\])', r"\\$1"), F.lit('"'))
        return F.when(text.isNull(), "NULL").when(unclear, quoted).otherwise(text)

    return F.concat(F.lit("{"), F.array_join(F.transform(xs, element), ","), F.lit("}"))


_INTERVAL_UNITS = {
    "years": r"(-?\d+)\s*(?:years?|y)\b",
    "months": r"(-?\d+)\s*(?:months?|mons?)\b",
    "weeks": r"(-?\d+)\s*(?:weeks?|w)\b",
    "days": r"(-?\d+)\s*(?:days?|d)\b",
    "hours": r"(-?\d+)\s*(?:hours?|h)\b",
    "mins": r"(-?\d+)\s*(?:minutes?|mins?|m)\b",
    "secs": r"(-?\d+(?:\.\d+)?)\s*(?:seconds?|secs?|s)\b",
}


_UNIT = "|".join(rf"\s*{p.replace('(', '(?:', 1)}\s*" for p in _INTERVAL_UNITS.values())
_CLOCK = r"\s*(\d+):(\d+)(?::(\d+(?:\.\d+)?))?\s*$"


def interval_from_text(text: Column) -> Column:
    """An interval from text such as ``'35 days 3 hours'`` or ``'2 days 03:04:05'``.

    NULL and text that is no interval give NULL.
    """
    lower = F.lower(text)
    clock = [F.regexp_extract(lower, _CLOCK, i) for i in (1, 2, 3)]
    readable = lower.rlike(f"^(?:{_UNIT})*(?:{_CLOCK})?$") & (F.trim(lower) != "")

    def part(pattern: str, kind: str) -> Column:
        found = F.regexp_extract(F.lower(text), pattern, 1)
        return F.coalesce(F.when(found != "", found.cast(kind)), F.lit(0).cast(kind))

    def at(i: int, kind: str) -> Column:
        return F.when(clock[i] != "", clock[i].cast(kind)).otherwise(F.lit(0).cast(kind))

    made = F.make_interval(
        part(_INTERVAL_UNITS["years"], "int"),
        part(_INTERVAL_UNITS["months"], "int"),
        part(_INTERVAL_UNITS["weeks"], "int"),
        part(_INTERVAL_UNITS["days"], "int"),
        part(_INTERVAL_UNITS["hours"], "int") + at(0, "int"),
        part(_INTERVAL_UNITS["mins"], "int") + at(1, "int"),
        (part(_INTERVAL_UNITS["secs"], "decimal(16,6)") + at(2, "decimal(16,6)")).cast("decimal(18,6)"),
    )
    return F.when(readable, made)


def date_part(field: str, d: Column) -> Column:
    """``extract(field FROM d)`` for year, month, day, dow, doy, week, quarter, hour, minute, second."""
    return F.extract(F.lit(field), d)


def shift_years(d: Column, years: int) -> Column:
    """``d + n years`` on dates; 29 February moves to the 28th when needed."""
    return F.add_months(d, 12 * years)


def micros_between(later: Column, earlier: Column) -> Column:
    """Time between two instants in microseconds (``t1 - t2`` as a number)."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def clock() -> dict[str, Column]:
    """Current date, time and timestamps, zoned and local, fixed for one query."""
    return {
        "current_date": F.current_date(),
        "current_timestamp": F.current_timestamp(),
        "local_timestamp": F.localtimestamp(),
        "local_time": F.date_format(F.localtimestamp(), "HH:mm:ss.SSSSSS"),
    }


def first_true(*branches: tuple[Column, Column], otherwise: Column | None = None) -> Column:
    """``CASE WHEN c1 THEN v1 ... [ELSE e] END``: first true branch wins, NULL without ELSE."""
    (cond, value), *rest = branches
    out = F.when(cond, value)
    for cond, value in rest:
        out = out.when(cond, value)
    return out.otherwise(otherwise) if otherwise is not None else out
