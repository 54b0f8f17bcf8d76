"""Column functions that turn scraped text into typed values.

Every function takes and returns a ``Column`` and uses only built-in Spark
expressions, so it stays inside whole-stage code generation and is safe under
ANSI mode (bad input gives NULL, never an error).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional leading minus, after symbols and commas go.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# Currency symbols the finance feeds print in front of amounts.
CURRENCY_SYMBOLS = "[€£,]"
# A contract date such as "Jul 1, 2023": a three-letter English month, day, year.
CONTRACT_DATE_PATTERN = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: Column | str) -> Column:
    """Money text without currency symbols and thousands separators, trimmed."""
    return F.trim(F.regexp_replace(_c(c), CURRENCY_SYMBOLS, ""))


def is_blank(c: Column | str) -> Column:
    """True for NULL or for text that is empty once spaces are trimmed."""
    c = _c(c)
    return c.isNull() | (F.trim(c) == "")


def parse_money(c: Column | str) -> Column:
    """``"€ -2,000,000"`` -> -2000000.0; text that is not a number -> NULL."""
    t = money_text(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def money_or_zero_when_blank(c: Column | str) -> Column:
    """Blank or NULL -> 0.0, a number -> its value, anything else -> NULL."""
    return F.when(is_blank(c), F.lit(0.0)).otherwise(parse_money(c))


def money_or_zero(c: Column | str) -> Column:
    """A number -> its value; blank, NULL or unreadable -> 0.0."""
    return F.coalesce(parse_money(c), F.lit(0.0))


def currency_of(c: Column | str) -> Column:
    """The currency symbol found in a money text, else NULL."""
    c = _c(c)
    return F.when(c.contains("€"), F.lit("€")).when(c.contains("£"), F.lit("£"))


def money_outcome(c: Column | str) -> Column:
    """Why a money text does not read: ``null``, ``blank``, ``unreadable``; NULL if it reads."""
    c = _c(c)
    t = money_text(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.trim(c) == "", F.lit("blank"))
        .when(~t.rlike(NUMBER_PATTERN), F.lit("unreadable"))
    )


def grouped_int_text(c: Column | str) -> Column:
    """``"2,430"`` -> ``"2430"`` (commas removed, trimmed), still text."""
    return F.trim(F.regexp_replace(_c(c), ",", ""))


def nationality_code(c: Column | str) -> Column:
    """``"eng ENG"`` -> ``"ENG"``: characters 4 to 9, trimmed; a bare code gives ``""``."""
    return F.trim(F.substring(_c(c), 4, 6))


def age_years_text(c: Column | str) -> Column:
    """``"25-123"`` -> ``"25"``: the first two characters, trimmed."""
    return F.trim(F.substring(_c(c), 1, 2))


def contract_date(c: Column | str) -> Column:
    """``"Jul 1, 2023"`` -> date; any other text, ``"None"`` or NULL -> NULL."""
    c = _c(c)
    return F.when(c.rlike(CONTRACT_DATE_PATTERN), F.try_to_date(c, "MMM d, yyyy"))


def iso_date(c: Column | str) -> Column:
    """The calendar date in the first ten characters (``yyyy-MM-dd``), else NULL."""
    head = F.substring(_c(c), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def midnight(c: Column | str) -> Column:
    """A date widened to a timestamp at midnight (no time zone involved)."""
    return _c(c).cast("timestamp_ntz")


def published_midnight(c: Column | str) -> Column:
    """``"2025-06-07T22:51:35+0100"`` -> 2025-06-07 00:00; time and offset are dropped."""
    return midnight(iso_date(c))


def season_label(start: Column | str, end: Column | str) -> Column:
    """``("2024-08-18", "2025-05-18")`` -> ``"2024-2025"``; a NULL side is left out."""
    return F.concat_ws("-", F.substring(_c(start), 1, 4), F.substring(_c(end), 1, 4))


def label_from_folder(c: Column | str) -> Column:
    """Season folder ``"21_22"`` -> ``"2021-2022"``."""
    c = _c(c)
    return F.concat(F.lit("20"), F.substring(c, 1, 2), F.lit("-20"), F.substring(c, 4, 2))


def join_categories(c: Column | str) -> Column:
    """Array of topics -> comma-separated text; NULL items skipped, ``[]`` -> ``""``."""
    return F.array_join(_c(c), ",")


def row_fingerprint(*cols: str) -> Column:
    """A 128-bit fingerprint of the given columns, equal exactly when values are
    equal null-safely (NULL fields are marked, not dropped)."""
    parts = [F.when(F.col(c).isNull(), F.lit("\u0000N")).otherwise(F.concat(F.lit("\u0000V"), F.col(c).cast("string"))) for c in cols]
    return F.unhex(F.md5(F.concat(*parts)))


def json_fingerprint(*cols: str) -> Column:
    """MD5 of the chosen columns as JSON: depends on names, order and types; NULL
    fields are left out of the JSON."""
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in cols])))


def key_hash(c: Column | str) -> Column:
    """MD5 of a text key such as a URL, without normalisation."""
    return F.md5(_c(c))


def date_parts(d: Column | str) -> dict[str, Column]:
    """``year``, ``month``, ``day`` integer columns of a date (not zero-padded)."""
    d = _c(d)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def date_from_parts(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The date named by integer partition columns."""
    return F.make_date(F.col(year), F.col(month), F.col(day))
