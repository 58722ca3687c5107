"""Scalar column functions used to clean spreadsheet and survey values.

Every function returns a ``Column`` built from Spark built-ins, so the work
stays inside whole-stage code generation.  ANSI mode is assumed to be on:
nothing here raises on dirty text, it yields NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number is an optional sign, digits, and an optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Trim whitespace of any kind (tabs and line breaks too) from both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def clean_text(c, fold: bool = False) -> Column:
    """Trimmed text; with ``fold`` also lower-cased with line breaks as spaces."""
    c = _col(c)
    if fold:
        c = F.lower(F.regexp_replace(c, r"\r\n|\r|\n", " "))
    return strip(c)


def header_key(c) -> Column:
    """Canonical header name: trimmed and upper-cased, with the spaced
    variants of three wage-sheet headers mapped to their underscored form."""
    h = F.upper(strip(c))
    return (F.when(h == "OCC CODE", F.lit("OCC_CODE"))
            .when(h == "OCC TITLE", F.lit("OCC_TITLE"))
            .when(h == "NAICS TITLE", F.lit("NAICS_TITLE"))
            .otherwise(h))


def to_number(c) -> Column:
    """The cell as a double when its trimmed text is a plain decimal number.

    Suppression marks (``*``, ``#``, ``N.A.``, ``-``), thousands separators,
    ``nan`` and ``1d`` are not numbers and give NULL.
    """
    t = strip(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_int(c, dtype: str = "bigint") -> Column:
    """A number (see ``to_number``) as an integer type, truncating a fraction;
    NULL where the type can't hold it."""
    return to_number(c).try_cast(dtype)


def pad_code(c, width: int) -> Column:
    """Zero-pad a code to at least ``width`` characters, never truncating.

    A trailing ``.0`` left by a float reading is removed first; NULL stays NULL.
    """
    t = F.regexp_replace(_col(c), r"(?U)^\s+|(\.0)?\s*$", "")
    t = F.when(t != "", t)
    return F.lpad(t, F.greatest(F.length(t), F.lit(width)), "0")


def county_key(state_fips, county_fips) -> Column:
    """Five-character county key: state code then county code."""
    return F.concat(_col(state_fips), _col(county_fips))


def year_from_name(path, pattern: str = r"_([0-9]+)[^_/]*$") -> Column:
    """An integer year taken from a file name by a regular expression."""
    return F.regexp_extract(_col(path), pattern, 1).try_cast("int")


def period_year(label) -> Column:
    """Year of a period label such as ``Qtr4\\n2018``: its first run of four digits."""
    return F.regexp_substr(_col(label), F.lit(r"[0-9]{4}")).try_cast("int")


def period_quarter(label) -> Column:
    """Quarter of a period label: ``Qtr`` followed by one digit, or NULL."""
    return F.regexp_substr(_col(label), F.lit(r"Qtr[0-9]"))


def major_group(occ_code) -> Column:
    """Major occupation group: the first two characters of the code."""
    return F.substring(_col(occ_code), 1, 2)


def survey_group(socp) -> Column:
    """Major occupation group of a survey occupation code: its two leading digits, else an empty text."""
    return F.regexp_extract(_col(socp), r"(?U)^\s*([0-9]{2})", 1)


def rate(numerator, denominator) -> Column:
    """``100 * numerator / denominator``; NULL when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * _col(numerator).cast("double"),
                        _col(denominator).cast("double"))


def real_growth(nominal, inflation) -> Column:
    """Real growth in percentage points: nominal growth minus inflation."""
    return _col(nominal) - _col(inflation)
