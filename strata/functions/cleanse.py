"""Cleansing rules applied to whole columns when raw extracts become silver tables.

Each rule is a native expression, so it runs inside whole-stage code generation
and never crosses into Python.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.keys import col

NOT_AVAILABLE = "n/a"

# Code tables of the silver rules (code after trim and upper-casing -> stored value).
# 'single' is lower case in the source rules and is kept that way.
MARITAL_STATUS_CODES = {"M": "Married", "S": "single"}
CRM_GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}

SOURCE_PREFIX = "NAS"


def normalize_code(c: Column | str) -> Column:
    """Codes are compared after removing outer spaces and upper-casing."""
    return F.upper(F.trim(col(c)))


def decode(c: Column | str, codes: dict[str, str], default: Column | str = NOT_AVAILABLE) -> Column:
    """Map a coded column through ``codes``; unknown codes and NULL give ``default``."""
    code = normalize_code(c)
    expr = None
    for raw, value in codes.items():
        expr = F.when(code == raw, value) if expr is None else expr.when(code == raw, value)
    fallback = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(fallback)


def trim_name(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; inner spaces and accents stay."""
    return F.trim(col(c))


def decode_marital_status(c: Column | str) -> Column:
    return decode(c, MARITAL_STATUS_CODES)


def decode_crm_gender(c: Column | str) -> Column:
    """Single-letter CRM gender codes; whole words such as 'Male' are not codes."""
    return decode(c, CRM_GENDER_CODES)


def decode_product_line(c: Column | str) -> Column:
    return decode(c, PRODUCT_LINE_CODES)


def decode_erp_gender(c: Column | str) -> Column:
    """Free-text ERP gender: letters or whole words, any case and padding."""
    return decode(c, ERP_GENDER_CODES)


def extract_category_id(c: Column | str) -> Column:
    """First five characters of the product key, '-' written as '_' (``CA-TE`` -> ``CA_TE``)."""
    return F.translate(F.substring(col(c), 1, 5), "-", "_")


def extract_product_number(c: Column | str) -> Column:
    """The product key from its 7th character on; '' when the key is shorter."""
    c = col(c)
    return c.substr(F.lit(7), F.greatest(F.length(c), F.lit(1)))


def default_cost(c: Column | str) -> Column:
    """Missing cost counts as 0; negative costs pass through."""
    return F.coalesce(col(c), F.lit(0))


def truncate_to_date(c: Column | str) -> Column:
    return col(c).cast("date")


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def int_date_parts(c: Column | str) -> tuple[Column, Column, Column, Column, Column]:
    """Split a ``yyyyMMdd`` integer arithmetically.

    Returns (eight_chars, is_date, year, month, day): ``eight_chars`` is true when
    the decimal text (sign included) has 8 characters, ``is_date`` when it also
    names a calendar day.  Integer arithmetic keeps the check inside generated
    code, with no string formatting or parsing per row.
    """
    v = col(c)
    eight_chars = v.between(10_000_000, 99_999_999) | v.between(-9_999_999, -1_000_000)
    year, month, day = F.floor(v / 10_000), F.floor(v / 100) % 100, v % 100
    is_date = (
        (v >= 10_000_000)
        & (v <= 99_999_999)
        & month.between(1, 12)
        & (day >= 1)
        & (day <= _days_in_month(year, month))
    )
    return eight_chars, is_date, year.cast("int"), month.cast("int"), day.cast("int")


def parse_int_date(c: Column | str, strict: bool = True) -> Column:
    """Read a ``yyyyMMdd`` integer as a date.

    NULL, 0 and values whose decimal text is not 8 characters long become NULL.
    An 8-character value that is no calendar date fails the job when ``strict``
    (the load must not silently lose a date it was meant to keep) and becomes
    NULL otherwise.
    """
    c = col(c)
    eight_chars, is_date, year, month, day = int_date_parts(c)
    parsed = F.make_date(year, month, day)
    if not strict:
        return F.when(is_date, parsed)
    failure = F.raise_error(F.concat(F.lit("not a calendar date (yyyyMMdd): "), c.cast("string")))
    return F.when(is_date, parsed).when(eight_chars, failure)


def repair_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Recompute a missing, non-positive or inconsistent amount as quantity x |price|.

    A comparison with a NULL is unknown, not a difference, so a positive amount
    survives when quantity or price is missing.  Reads the raw price.
    """
    sales, quantity, price = col(sales), col(quantity), col(price)
    expected = quantity * F.abs(price)
    bad = sales.isNull() | (sales <= 0) | (sales != expected)
    return F.when(bad, expected).otherwise(sales)


def repair_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Replace a missing or non-positive price by raw sales / quantity, truncated toward zero.

    Reads the raw (unrepaired) amount; a zero quantity gives NULL rather than an error.
    """
    sales, quantity, price = col(sales), col(quantity), col(price)
    derived = F.call_function("div", sales, F.nullif(quantity, F.lit(0))).cast("int")
    return F.when(price.isNull() | (price <= 0), derived).otherwise(price)


def strip_id_prefix(c: Column | str, prefix: str = SOURCE_PREFIX) -> Column:
    """Remove one leading legacy prefix (any case) so ERP ids line up with customer numbers."""
    c = col(c)
    n = len(prefix)
    return F.when(
        F.upper(F.substring(c, 1, n)) == prefix.upper(),
        c.substr(F.lit(n + 1), F.greatest(F.length(c), F.lit(1))),
    ).otherwise(c)


def null_future_date(c: Column | str, as_of: datetime) -> Column:
    """A date later than the load time becomes NULL; the load day itself is kept."""
    c = col(c)
    return F.when(c <= F.lit(as_of.date()), c)


def remove_id_separators(c: Column | str) -> Column:
    """Delete every '-' from an id (``CU-0001`` -> ``CU0001``), case kept."""
    return F.replace(col(c), F.lit("-"), F.lit(""))


def standardize_country(c: Column | str) -> Column:
    """Country codes to names; blank or NULL to 'n/a'; anything else exactly as given."""
    c = col(c)
    code = normalize_code(c)
    expr = None
    for raw, value in COUNTRY_CODES.items():
        expr = F.when(code == raw, value) if expr is None else expr.when(code == raw, value)
    return expr.when((code == "") | c.isNull(), NOT_AVAILABLE).otherwise(c)


def resolve_gender(crm: Column | str, erp: Column | str) -> Column:
    """The CRM gender wins unless it is unknown; then the ERP value; then 'n/a'."""
    crm, erp = col(crm), col(erp)
    return F.when(crm != NOT_AVAILABLE, crm).otherwise(F.coalesce(erp, F.lit(NOT_AVAILABLE)))
