"""Column expressions that read meaning out of the raw schedule text.

Every schedule field arrives as untyped, untrimmed text. These helpers turn that text into typed
values with Spark's built-in expressions only, so they stay inside whole-stage code generation
and never call into Python. Each helper returns a ``Column``; none of them touches data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names keyed by the meeting-day letters of the ``days`` field.
# H and R both mean Thursday; every other character is not a meeting.
WEEKDAY_LETTERS: dict[str, str] = {
    "M": "Monday",
    "T": "Tuesday",
    "W": "Wednesday",
    "H": "Thursday",
    "R": "Thursday",
    "F": "Friday",
    "S": "Saturday",
    "U": "Sunday",
}

# The seven weekdays in calendar order with the letters that count for each.
WEEKDAYS: list[tuple[str, str]] = [
    ("Monday", "M"),
    ("Tuesday", "T"),
    ("Wednesday", "W"),
    ("Thursday", "HR"),
    ("Friday", "F"),
    ("Saturday", "S"),
    ("Sunday", "U"),
]

MORNING, AFTERNOON, EVENING = "Morning", "AfterNoon", "Evening"

_DIGITS = r"\A[0-9]+\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nz(c: str | Column) -> Column:
    """The field with NULL read as the empty string."""
    return F.coalesce(col_of(c), F.lit(""))


def is_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else; false for NULL."""
    return F.coalesce(col_of(c).rlike(_DIGITS), F.lit(False))


def digits_as_long(c: str | Column) -> Column:
    """The value of an all-digit text as a 64-bit integer; NULL for anything else or overflow."""
    c = col_of(c)
    return F.when(is_digits(c), c.try_cast("bigint"))


def term_pieces(term: str | Column) -> Column:
    """The term split on every single space; a double space gives an empty piece."""
    return F.split(nz(term), " ", -1)


def term_season(term: str | Column) -> Column:
    """First space-separated piece of the term, e.g. ``Fall``."""
    return F.get(term_pieces(term), 0)


def term_year(term: str | Column) -> Column:
    """Year of a term: its second space-separated piece when that is ASCII digits, else NULL.

    ``Fall 2014`` gives 2014; ``Unknown``, ``Fall``, ``Summer II 2014``, ``Fall  2014`` and
    ``2014 Fall`` give NULL.
    """
    second = F.get(term_pieces(term), 1)
    return F.when(is_digits(second), second.try_cast("int"))


def building(location: str | Column) -> Column:
    """The location up to its first space, or all of it; a leading space gives ``''``."""
    return F.substring_index(nz(location), " ", 1)


def day_part(time_slot: str | Column) -> Column:
    """Part of the day named by a free-text time slot.

    On the lower-cased text, the first rule that holds wins: containing ``before`` or ``am`` is
    Morning; starting with ``12``, ``1:``, ``2:`` or ``3:`` is AfterNoon; anything else is
    Evening. The empty text and the single characters ``1``, ``2`` and ``3`` carry no day part
    and give NULL.
    """
    t = F.lower(nz(time_slot))
    return (
        F.when(t.contains("before") | t.contains("am"), F.lit(MORNING))
        .when(t.isin("", "1", "2", "3"), F.lit(None).cast("string"))
        .when(F.substring(t, 1, 2).isin("12", "1:", "2:", "3:"), F.lit(AFTERNOON))
        .otherwise(F.lit(EVENING))
    )


def letter_count(days: str | Column, letters: str) -> Column:
    """How many characters of ``days`` are among ``letters`` (case-sensitive)."""
    d = nz(days)
    return (F.length(d) - F.length(F.translate(d, letters, ""))).cast("bigint")


def weekday_letters(days: str | Column) -> Column:
    """Array of the meeting-day letters in ``days``, repeats kept, other characters dropped."""
    return F.regexp_extract_all(nz(days), F.lit("([MTWHRFSU])"), 1)


def weekday_of_letter(letter: str | Column) -> Column:
    """Weekday name of one meeting-day letter, via a literal map that Catalyst folds."""
    pairs = []
    for k, v in WEEKDAY_LETTERS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[col_of(letter)]


# A strict 12-hour slot, e.g. ``9:00AM - 10:15AM``: hours 1-12, minutes 00-59.
_SLOT = r"\A(1[0-2]|[1-9]):[0-5][0-9][AP]M - (1[0-2]|[1-9]):[0-5][0-9][AP]M\z"


def clock_minutes(text: Column) -> Column:
    """Minutes after midnight of an ``H:MMXM`` text already known to be well formed.

    12AM is midnight and 12PM noon. Only cheap string functions are used, so the expression
    stays small when Catalyst copies it into several operators.
    """
    hour = F.substring_index(text, ":", 1).try_cast("int")
    minute = F.substring(text, -4, 2).try_cast("int")
    pm = F.substring(text, -2, 2) == "PM"
    return ((hour % 12) + F.when(pm, 12).otherwise(0)) * 60 + minute


def slot_bounds(time_slot: str | Column) -> tuple[Column, Column]:
    """Start and end minutes of a ``H:MMXM - H:MMXM`` slot whose end is after its start.

    Both are NULL when the text is not exactly in that form or the end is not after the start.
    """
    t = nz(time_slot)
    start = clock_minutes(F.substring_index(t, " - ", 1))
    end = clock_minutes(F.substring_index(t, " - ", -1))
    ok = F.when(t.rlike(_SLOT), end > start).otherwise(F.lit(False))
    return F.when(ok, start), F.when(ok, end)
