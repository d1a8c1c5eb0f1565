"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  The one exception, Unicode decomposition for safe file
names, is an Arrow-batched pandas UDF in ``functions.names``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's \s under UNICODE_CHARACTER_CLASS).
_OUTER_WS = r"(?U)^\s+|\s+$"
_DIGITS = r"^[0-9]+\z"
# yyyy-M-d: four-digit year, month and day of one or two ASCII digits.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Markers the website stores in place of a missing date or limit.
NOT_PROVIDED = "Not Provided"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove outer Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col(c), _OUTER_WS, "")


def is_ascii_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits; NULL for NULL."""
    return col(c).rlike(_DIGITS)


def parse_count(c: str | Column, blank_is_zero: bool = True) -> Column:
    """A party count typed into a form: NULL or empty is 0, digits are the
    number, anything else (``two``, ``-1``, ``3.0``, full-width digits) is NULL.
    White space alone counts as empty unless ``blank_is_zero`` is off."""
    t = strip_ws(c)
    return (F.when(col(c).isNull() | ((t if blank_is_zero else col(c)) == ""), F.lit(0))
            .when(is_ascii_digits(t), t.try_cast("int")))


def guest_limit(c: str | Column) -> Column:
    """The event's guest limit as a number, or NULL when there is none.

    A limit exists only when the trimmed text is ASCII digits with a value
    above zero; NULL, blank, ``0`` and ``Not Provided`` all mean unlimited.
    """
    t = strip_ws(c)
    n = F.when(is_ascii_digits(t), t.try_cast("bigint"))
    return F.when(n > 0, n)


def valid_date(c: str | Column) -> Column:
    """The date named by yyyy-M-d text on a real calendar day, else NULL."""
    c = col(c)
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def date_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def member_code(user_id: str | Column, prefix: str = "M") -> Column:
    """The member code shown on rosters and profiles: prefix plus the unpadded id."""
    return F.concat(F.lit(prefix), col(user_id).cast("string"))


def with_default(c: str | Column, value, blank: bool = False) -> Column:
    """Replace NULL (and, with ``blank``, the empty string) by ``value``."""
    c = col(c)
    if blank:
        c = F.nullif(c, F.lit(""))
    return F.coalesce(c, F.lit(value))


def blank_to_null(c: str | Column, markers: tuple[str, ...] = ("",)) -> Column:
    """NULL for the empty string and any of ``markers``; other values unchanged."""
    c = col(c)
    return F.when(~c.isin(*markers), c)


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def split_list(c: str | Column) -> Column:
    """Comma-separated form text to a list: each piece stripped of outer white
    space, empty pieces and repeats kept; NULL or empty text gives ``[]``."""
    c = col(c)
    return (F.when(c.isNull() | (c == ""), empty_strings())
            .otherwise(F.transform(F.split(c, ",", -1), strip_ws)))


def split_raw(c: str | Column) -> Column:
    """Comma-separated stored text to a list, pieces untouched; NULL or empty gives ``[]``."""
    c = col(c)
    return F.when(c.isNull() | (c == ""), empty_strings()).otherwise(F.split(c, ",", -1))


def distinct_extras(images: str | Column, cover: str | Column) -> Column:
    """Distinct images in first-seen order, without the cover."""
    return F.array_except(col(images), F.array(col(cover)))


def join_list(a: str | Column) -> Column:
    return F.array_join(col(a), ",")


def teaser(c: str | Column, n: int = 50) -> Column:
    """The first ``n`` characters, with ``...`` only when the text is longer; NULL is ''."""
    c = col(c)
    return (F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit("...")))
            .otherwise(F.coalesce(c, F.lit(""))))


def relative_path(c: str | Column) -> Column:
    """The text after the last ``static/``, or the whole path when there is none."""
    return F.substring_index(col(c), "static/", -1)


def after_last_slash(c: str | Column) -> Column:
    return F.substring_index(col(c), "/", -1)


def upload_day(c: str | Column) -> Column:
    """The day part of an album's upload text: everything before the first space."""
    return F.substring_index(col(c), " ", 1)


def file_extension(c: str | Column) -> Column:
    """Lower-cased text after the last ``.``; NULL when there is no ``.``."""
    c = col(c)
    return F.when(c.contains("."), F.lower(F.substring_index(c, ".", -1)))


# Upload extensions the website accepts.
ALLOWED_EXTENSIONS = ("png", "jpg", "jpeg", "gif", "pdf", "docx")


def allowed_upload(c: str | Column) -> Column:
    ext = file_extension(c)
    return F.coalesce(ext.isin(*ALLOWED_EXTENSIONS), F.lit(False))


def clamp_party(total: Column, adults: Column, children: Column) -> Column:
    """The sign-up form's rule: adults cut to the total, then children cut to
    what is left.  Returns a struct of (adults, children)."""
    a = F.least(adults, total)
    return F.struct(a.alias("adults"), F.least(children, total - a).alias("children"))


def contains_ci(text: Column, term: str) -> Column:
    """Case-insensitive literal substring test (Unicode lower case)."""
    return F.lower(text).contains(F.lower(F.lit(term)))
