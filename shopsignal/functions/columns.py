"""Scalar column expressions.

Everything here composes built-in `pyspark.sql.functions`, so it stays inside
whole-stage code generation and works with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Custom dimension that carries the customer's hashed e-mail in the web export.
LOGIN_DIMENSION = 48

# Revenue in the web export is stored in millionths of the currency unit.
MICROS_PER_UNIT = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blanks_trimmed(c) -> Column:
    """Remove leading and trailing space characters (codes padded by the source)."""
    return F.btrim(_col(c), F.lit(" "))


def whitespace_trimmed(c) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(" \t\r\n\f\u000b"))


def customer_key(c, trim: bool = False) -> Column:
    """Hashed e-mail as a join key: lower-cased, an empty string counts as missing."""
    v = _col(c)
    if trim:
        v = blanks_trimmed(v)
    v = F.lower(v)
    return F.when(v != F.lit(""), v)


def session_date(c="date") -> Column:
    """`yyyyMMdd` text to a date; text that is not a valid date gives NULL."""
    return F.try_to_date(_col(c), "yyyyMMdd")


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86_400)).cast("int"))


def revenue_units(c="totals.transactionRevenue") -> Column:
    """Revenue in millionths to currency units, as a double."""
    return _col(c).cast("double") / F.lit(float(MICROS_PER_UNIT))


def custom_dimension(index: int = LOGIN_DIMENSION, dims="customDimensions", lower: bool = False) -> Column:
    """Greatest value among the session's custom-dimension entries with `index`.

    NULL values are ignored and NULL comes back when no entry has the index.
    Works inside the array: no explode, no shuffle.
    """
    entries = F.filter(_col(dims), lambda e: e["index"] == F.lit(index))
    if lower:
        return F.array_max(F.transform(entries, lambda e: F.lower(e["value"])))
    return F.array_max(F.transform(entries, lambda e: e["value"]))


def custom_dimension_count(index: int = LOGIN_DIMENSION, dims="customDimensions") -> Column:
    """Number of entries with `index`, NULL-valued ones included."""
    return F.size(F.filter(_col(dims), lambda e: e["index"] == F.lit(index)))


def login_id(dims="customDimensions", index: int = LOGIN_DIMENSION) -> Column:
    """The session's customer id: greatest lower-cased login value, empty as NULL."""
    v = custom_dimension(index, dims, lower=True)
    return F.when(v != F.lit(""), v)


def login_ids(dims="customDimensions", index: int = LOGIN_DIMENSION) -> Column:
    """All distinct non-empty lower-cased login values of a session, as an array."""
    values = F.transform(
        F.filter(_col(dims), lambda e: e["index"] == F.lit(index)), lambda e: F.lower(e["value"])
    )
    return F.array_distinct(F.filter(values, lambda v: v.isNotNull() & (v != F.lit(""))))


def product_code(c="Codice12") -> Column:
    """Characters 1-10 of the SKU: model and colour."""
    return F.substring(_col(c), 1, 10)


def model_code(c="Codice12") -> Column:
    """Characters 1-8 of the SKU: the model."""
    return F.substring(_col(c), 1, 8)


def variant_code(c="Codice12") -> Column:
    """The two characters from position 11 of the SKU: the size."""
    return F.substring(_col(c), 11, 2)


def discount_rate(paid="OrderValue", listed="PotentialOrderValue") -> Column:
    """1 - paid / list price; NULL for a missing value or a zero list price. Not clamped."""
    return F.lit(1.0) - F.try_divide(_col(paid).cast("double"), _col(listed).cast("double"))


def recode_user_gender(c="utenti_sesso") -> Column:
    """Shop-account gender codes use F for women; items use W."""
    v = _col(c)
    return F.when(v == F.lit("F"), F.lit("W")).otherwise(v)


def gender_match(raw_user="utenti_sesso", user="user_gender", item="item_gender") -> Column:
    """`unknown` when the account code is one blank or N; NULL if a side is missing;
    else `yes` / `no` by exact comparison."""
    raw, u, i = _col(raw_user), _col(user), _col(item)
    return (
        F.when(raw.isin(" ", "N"), F.lit("unknown"))
        .when(u.isNull() | i.isNull(), F.lit(None).cast("string"))
        .when(u == i, F.lit("yes"))
        .otherwise(F.lit("no"))
    )


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def seeded_order_key(seed: int | str, key, salt: str = "") -> Column:
    """A pseudo-random but reproducible 60-bit sort key for a row.

    It depends only on the seed, the salt and the row key, never on
    partitioning or task order, so seeded splits and shuffles repeat exactly.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
