"""Text cleaning and parsing as native Spark column expressions.

All of these run inside whole-stage code generation; none needs a Python UDF.
Java's regex classes differ from Python's ``str`` methods, so white space and
word characters are spelled out as explicit Unicode classes that mean the same
in Java and in RE2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from replenish.config import UNKNOWN_LOCATION, UNKNOWN_PRODUCT

# Characters Python's str.isspace() accepts: ASCII tab to carriage return,
# the information separators, NEL, and the Unicode separator categories.
WHITESPACE_CLASS = r"\t-\r\x{1C}-\x{1F}\x{85}\p{Z}"

# Anything that is not a letter, digit, underscore, white space or hyphen.
NON_NAME_CHARS = r"[^\p{L}\p{N}_" + WHITESPACE_CLASS + r"-]"

OUTER_WHITESPACE = r"^[" + WHITESPACE_CLASS + r"]+|[" + WHITESPACE_CLASS + r"]+\z"

# Runs of letters and runs of anything else, for title-casing word by word.
LETTER_RUNS = r"(\p{L}+|\P{L}+)"

# Names that are clean as they stand: plain characters without outer blanks, upper-cased
# for a product and title-cased for a location. Most names of an export are, and this is
# far cheaper to see than the cleaning, which any other name goes through. The first class
# lists single characters, as Java looks these up at once and tries ranges in turn.
CLEAN_PRODUCT = r"^(?! )[ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 -]++(?<! )\z"
CLEAN_LOCATION = r"^(?! )(?:[A-Z][a-z]*+(?![A-Z])|[0-9 -]++)++(?<! )\z"

# First unsigned number: digits with an optional fraction, or a bare fraction.
UNSIGNED_NUMBER = r"([0-9]+\.?[0-9]*|\.[0-9]+)"

# The same number together with a minus sign written directly before it.
SIGNED_NUMBER = r"(-?)([0-9]+\.?[0-9]*|\.[0-9]+)"

# Closing-stock quantities: optional minus and digits, then an optional fraction.
STOCK_NUMBER = r"(-?[0-9]+\.?[0-9]*)"

# A comma between two digits, as in "1,200": read as 1, so worth reporting.
DIGIT_COMMA = r"[0-9],[0-9]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Removes leading and trailing white space, like Python's ``str.strip``."""
    return F.regexp_replace(_col(c), OUTER_WHITESPACE, "")


def title_runs(c: Column | str) -> Column:
    """Upper-cases the first letter of each run of letters and lower-cases the rest.

    ``initcap`` only starts words after spaces, so ``al-quoz 2b`` would become
    ``Al-quoz 2b``; splitting into letter runs gives ``Al-Quoz 2B``.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(LETTER_RUNS), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def product_text(c: Column | str) -> Column:
    """Product name reduced to letters, digits, white space and ``-``, with ``_``
    as a space, stripped and upper-cased; may be empty."""
    x = F.regexp_replace(_col(c), NON_NAME_CHARS, "")
    x = F.translate(x, "_", " ")
    return F.upper(strip_ws(x))


def _unless_clean(c: Column, clean: str, cleaned: Column) -> Column:
    return F.when(c.rlike(clean), c).otherwise(cleaned)


def _or_default(x: Column, default: str) -> Column:
    """``x``, or ``default`` when it is null or empty. The empty case is a regex
    replace rather than ``nullif`` so that ``x`` is computed once per row."""
    return F.coalesce(F.regexp_replace(x, r"^\z", default), F.lit(default))


def clean_product(c: Column | str) -> Column:
    """Canonical product name: :func:`product_text`, with ``Unknown_Product`` for
    null or empty. Inner runs of spaces are kept as they are."""
    return _unless_clean(_col(c), CLEAN_PRODUCT, _or_default(product_text(c), UNKNOWN_PRODUCT))


def clean_location(c: Column | str) -> Column:
    """Canonical location name: deletes ``.xml``, ``_`` becomes a space, strips,
    title-cases each run of letters. Null or empty gives ``Unknown_Godown``."""
    x = F.replace(_col(c), F.lit(".xml"), F.lit(""))
    x = F.translate(x, "_", " ")
    return _unless_clean(_col(c), CLEAN_LOCATION, _or_default(title_runs(strip_ws(x)), UNKNOWN_LOCATION))


def location_from_file_name(c: Column | str) -> Column:
    """Location of a stock export: the file name without its last ``.xml``, cleaned."""
    stem = F.regexp_replace(_col(c), r"(?s)^(.*)\.xml", "$1")
    return clean_location(stem)


def conform_product(c: Column | str) -> Column:
    """Key text of an external table: stripped and upper-cased, nothing deleted."""
    return F.upper(strip_ws(c))


def conform_location(c: Column | str) -> Column:
    """Key text of an external table: stripped and title-cased by letter runs."""
    return title_runs(strip_ws(c))


def is_blank(c: Column | str) -> Column:
    """True for null or white space only."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def sales_quantity(c: Column | str) -> Column:
    """First number in a sales quantity, without its sign; null when there is none.

    ``" 2 pcs"`` gives 2, ``"-3 pcs"`` 3, ``".5 kg"`` 0.5 and ``"1,200 pcs"`` 1.
    """
    return F.regexp_extract(_col(c), UNSIGNED_NUMBER, 1).try_cast("double")


def signed_sales_quantity(c: Column | str, negate: Column) -> Column:
    """First number in a sales quantity keeping a minus sign written directly
    before it; an unsigned number is negated where ``negate`` holds (returns)."""
    c = _col(c)
    sign = F.regexp_extract(c, SIGNED_NUMBER, 1)
    value = F.regexp_extract(c, SIGNED_NUMBER, 2).try_cast("double")
    signed = F.when((sign == "-") | negate, -value).otherwise(value)
    return F.when(c.rlike(SIGNED_NUMBER), signed)


def stock_quantity(c: Column | str) -> Column:
    """Closing stock: the first optionally signed number that starts with a digit,
    floored at 0; no number or null gives 0. ``"(-)5"`` and ``".5"`` read as 5."""
    c = _col(c)
    value = F.regexp_extract(c, STOCK_NUMBER, 1).try_cast("double")
    return F.when(c.rlike(STOCK_NUMBER), F.greatest(value, F.lit(0.0))).otherwise(F.lit(0.0))


def voucher_date(c: Column | str) -> Column:
    """Parses ``yyyyMMdd`` strictly: eight digits forming a real calendar date."""
    c = _col(c)
    parts = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(c.rlike(r"^[0-9]{8}\z"), parts.try_cast("date"))
