"""Column expressions that cleanse and standardise raw extract values.

Every function takes and returns a ``Column`` built from Spark built-ins, so
the expressions stay inside whole-stage code generation and never leave the
JVM.  Functions accept a column name or a Column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

UNKNOWN = "n/a"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: ColumnOrName) -> Column:
    """Remove outer U+0020 spaces; tabs, carriage returns and NULL are kept."""
    return F.trim(_col(c))


def fold_key(c: ColumnOrName) -> Column:
    """Comparison form of a text key: trailing spaces removed, upper-cased.

    Join keys and codes are matched in this form so that ``'cu1 '`` and
    ``'CU1'`` meet, while stored values stay as delivered.
    """
    return F.upper(F.rtrim(_col(c)))


def trim_upper(c: ColumnOrName) -> Column:
    """Outer spaces removed and upper-cased: the normal form of a short code."""
    return F.upper(F.trim(_col(c)))


def decode(c: ColumnOrName, mapping: Mapping[str, str | Sequence[str]],
           default: str = UNKNOWN, normalise=trim_upper) -> Column:
    """Map coded values to labels.

    ``mapping`` goes from label to one code or a list of codes, compared after
    ``normalise``.  Anything else, NULL included, becomes ``default``.
    """
    norm = normalise(_col(c))
    expr = None
    for label, codes in mapping.items():
        codes = [codes] if isinstance(codes, str) else list(codes)
        cond = norm == codes[0] if len(codes) == 1 else norm.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


# Code tables of the CRM and ERP sources: label -> accepted codes.
MARITAL_STATUS_CODES = {"Married": "M", "Single": "S"}
CRM_GENDER_CODES = {"Male": "M", "Female": "F"}
PRODUCT_LINE_CODES = {"Mountain": "M", "Road": "R", "Other Sales": "S", "Touring": "T"}
ERP_GENDER_CODES = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
COUNTRY_ALIASES = {"Germany": ["DE"], "United States": ["US", "USA"]}


def decode_marital_status(c: ColumnOrName) -> Column:
    """CRM marital status: ``M`` Married, ``S`` Single, else ``n/a``."""
    return decode(c, MARITAL_STATUS_CODES)


def decode_crm_gender(c: ColumnOrName) -> Column:
    """CRM gender: ``M`` Male, ``F`` Female, else ``n/a`` (the word ``Male`` too)."""
    return decode(c, CRM_GENDER_CODES)


def decode_product_line(c: ColumnOrName) -> Column:
    """Product line code to its name, else ``n/a``."""
    return decode(c, PRODUCT_LINE_CODES)


def decode_erp_gender(c: ColumnOrName) -> Column:
    """ERP gender synonyms in any case.

    Only trailing spaces are ignored: a leading space makes the value unknown,
    as in the source system's comparison.
    """
    return decode(c, ERP_GENDER_CODES, normalise=fold_key)


def normalise_country(c: ColumnOrName) -> Column:
    """Country codes to names; blank or NULL to ``n/a``; other names trimmed."""
    t = strip_spaces(c)
    u = F.upper(t)
    expr = None
    for label, codes in COUNTRY_ALIASES.items():
        cond = u.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(t.isNull() | (t == ""), F.lit(UNKNOWN)).otherwise(t)


def category_of_key(c: ColumnOrName) -> Column:
    """Category id held in a composite product key: characters 1 to 5, ``-`` made ``_``."""
    return F.translate(F.substring(_col(c), 1, 5), "-", "_")


def number_of_key(c: ColumnOrName) -> Column:
    """Product number held in a composite product key: character 7 onward."""
    return F.substr(_col(c), F.lit(7))


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix`` (matched in any case); other values unchanged."""
    col = _col(c)
    return F.when(F.upper(col).startswith(prefix.upper()),
                  F.substr(col, F.lit(len(prefix) + 1))).otherwise(col)


def remove_chars(c: ColumnOrName, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def default_to(c: ColumnOrName, value) -> Column:
    """Replace NULL with ``value``."""
    return F.coalesce(_col(c), F.lit(value))


def int_to_date(c: ColumnOrName, strict: bool = False) -> Column:
    """A ``yyyymmdd`` integer as a date.

    NULL unless the decimal text has exactly eight characters and is a real
    calendar date.  With ``strict`` an impossible eight-character date such as
    20130230 raises instead of giving NULL.
    """
    number = _col(c)
    if strict:
        text = number.cast("string")
        return F.when(F.length(text) == 8, F.to_date(text, "yyyyMMdd"))
    # Plain arithmetic takes a fraction of the time of parsing text.
    year, month, day = (F.call_function("div", number, F.lit(unit)).cast("int") for unit in (10000, 100, 1))
    month, day = month % 100, day % 100
    first = F.make_date(year, month, F.lit(1))
    possible = number.between(10000101, 99991231) & month.between(1, 12) & (day >= 1)
    return F.when(possible, F.when(day <= F.day(F.last_day(first)), F.date_add(first, day - 1)))


def null_after(c: ColumnOrName, as_of: date | datetime) -> Column:
    """NULL for dates after ``as_of``; earlier and equal dates unchanged."""
    day = as_of.date() if isinstance(as_of, datetime) else as_of
    col = _col(c)
    return F.when(col <= F.lit(day), col)


def _abs64(c: Column) -> Column:
    return F.abs(c.cast("bigint"))


def repair_sales(sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Sales amount, recomputed as quantity times absolute price when it is
    missing, not positive, or differs from that product.

    A comparison with a NULL quantity or price is no difference, so a positive
    amount is kept then.  Arithmetic is 64-bit; a result beyond INT is NULL.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    expected = q.cast("bigint") * _abs64(p)
    bad = s.isNull() | (s <= 0) | (s.cast("bigint") != expected)
    return F.when(F.coalesce(bad, F.lit(False)), expected.try_cast("int")).otherwise(s)


def derive_price(sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Unit price, derived as absolute sales divided by quantity (truncated
    toward zero) when the price is missing or not positive.

    NULL when the quantity is 0 or NULL or the sales amount is NULL.  Reads the
    raw sales amount, not the repaired one.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    derived = F.call_function("div", _abs64(s), F.nullif(q, F.lit(0)).cast("bigint"))
    return F.when(p.isNull() | (p <= 0), derived.try_cast("int")).otherwise(p)


def first_known(*cols: ColumnOrName, unknown: str = UNKNOWN) -> Column:
    """The first value that is neither NULL nor ``unknown``; ``unknown`` when none.

    The last column is taken as it is (only NULL is skipped), matching a
    precedence of a primary source over a fallback source.
    """
    parts = [F.nullif(_col(c), F.lit(unknown)) for c in cols[:-1]] + [_col(cols[-1])]
    return F.coalesce(*parts, F.lit(unknown))
