"""Date column functions: formatting, parsing by date style and calendar shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# French weekday names, Sunday first to match dayofweek() = 1 for Sunday.
FRENCH_WEEKDAYS = ("dimanche", "lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi")
# French month names, January to December.
FRENCH_MONTHS = (
    "janvier", "février", "mars", "avril", "mai", "juin",
    "juillet", "août", "septembre", "octobre", "novembre", "décembre",
)

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_SLASHED = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_STYLES = {"DMY": "d/M/yyyy", "MDY": "M/d/yyyy"}


def format_long_date(d: Column) -> Column:
    """``tuesday 05 august 1930``: weekday, two-digit day, month name, year, lower case."""
    return F.lower(F.date_format(d, "EEEE dd MMMM yyyy"))


def format_long_date_fr(d: Column) -> Column:
    """``mardi 05 août 1930``: the same with French names."""
    weekday = F.element_at(F.array(*[F.lit(n) for n in FRENCH_WEEKDAYS]), F.dayofweek(d))
    month = F.element_at(F.array(*[F.lit(n) for n in FRENCH_MONTHS]), F.month(d))
    return F.when(
        d.isNotNull(),
        F.concat_ws(" ", weekday, F.date_format(d, "dd"), month, F.date_format(d, "yyyy")),
    )


def parse_date_style(text: Column, style: str = "DMY") -> Column:
    """Parse ISO dates always, and slashed dates day- or month-first by ``style``.

    Non-NULL text that is not a valid date under the style raises an error
    for the whole job instead of silently becoming NULL.
    """
    if style not in _STYLES:
        raise ValueError(f"date style must be one of {sorted(_STYLES)}")
    parsed = (
        F.when(text.rlike(_ISO), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(_SLASHED), F.try_to_date(text, _STYLES[style]))
    )
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid date for style {style}: "), text)),
    ).otherwise(parsed).cast("date")


def years_before(as_of: dt.date, years: int) -> Column:
    """``as_of`` minus whole calendar years; 29 February falls back to the 28th."""
    return F.add_months(F.lit(as_of), -12 * years)


def age_in_days(birth: Column, as_of: dt.date) -> Column:
    """Whole days from ``birth`` to ``as_of`` (negative when born later)."""
    return F.datediff(F.lit(as_of), birth)


# English and French weekday and month names for to_char, Sunday and January first.
_NAMES = {
    "en": {
        "day": ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"),
        "month": (
            "january", "february", "march", "april", "may", "june",
            "july", "august", "september", "october", "november", "december",
        ),
    },
    "fr": {"day": FRENCH_WEEKDAYS, "month": FRENCH_MONTHS},
}
_TOKENS = ("HH24", "HH12", "YYYY", "MONTH", "Month", "month", "DAY", "Day", "day",
           "MON", "Mon", "mon", "DY", "Dy", "dy", "HH", "MI", "SS", "MM", "DD", "YY")


def _name(d: Column, kind: str, lang: str, style: str, width: int, pad: bool, short: bool) -> Column:
    names = _NAMES[lang][kind]
    index = F.dayofweek(d) if kind == "day" else F.month(d)
    text = F.element_at(F.array(*[F.lit(n[:3] if short else n) for n in names]), index)
    if style.isupper():
        text = F.upper(text)
    elif style[0].isupper():
        text = F.initcap(text)
    return F.rpad(text, width, " ") if pad else text


def to_char(d: Column, template: str, lang: str = "en") -> Column:
    """Format a date or timestamp with a ``to_char`` template.

    Supported tokens: YYYY YY MM DD HH24 HH12 HH MI SS, day/Day/DAY and
    month/Month/MONTH (blank-padded to 9 unless prefixed by FM), dy/mon and
    their capitalised forms.  ``TM`` before a name uses the names of
    ``lang`` (``en`` or ``fr``) and, like ``FM``, drops the padding; ``FM``
    applies to the next token only.  Spaces and punctuation are copied; any other letters are refused,
    so a template is never silently read as something else.
    """
    pieces: list[Column] = []
    i, fill_mode, translated = 0, False, False
    while i < len(template):
        if template.startswith("FM", i):
            fill_mode, i = True, i + 2
            continue
        if template.startswith("TM", i):
            translated, i = True, i + 2
            continue
        token = next((t for t in _TOKENS if template.startswith(t, i)), None)
        if token is None:
            ch = template[i]
            if ch.isalpha():
                raise ValueError(f"unsupported to_char pattern at {template[i:]!r}")
            pieces.append(F.lit(ch))
            i += 1
            continue
        language = lang if translated else "en"
        upper = token.upper()
        if upper in ("DAY", "MONTH"):
            col = _name(d, upper.lower(), language, token, 9, not (fill_mode or translated), False)
        elif upper in ("DY", "MON"):
            col = _name(d, "day" if upper == "DY" else "month", language, token, 3, False, True)
        else:
            fmt = {"YYYY": "yyyy", "YY": "yy", "MM": "MM", "DD": "dd", "HH24": "HH", "HH12": "hh",
                   "HH": "hh", "MI": "mm", "SS": "ss"}[token]
            col = F.date_format(d, fmt)
            if fill_mode:
                col = F.regexp_replace(col, "^0+(?=\\d)", "")
        pieces.append(col)
        i += len(token)
        fill_mode, translated = False, False
    return F.when(d.isNotNull(), F.concat(*pieces))
