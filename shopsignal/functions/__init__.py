"""Column expressions shared by the jobs; all are JVM-side built-ins."""

from shopsignal.functions.columns import (
    blanks_trimmed,
    whitespace_trimmed,
    customer_key,
    session_date,
    revenue_units,
    utc_date,
    custom_dimension,
    custom_dimension_count,
    login_id,
    login_ids,
    product_code,
    model_code,
    variant_code,
    discount_rate,
    recode_user_gender,
    gender_match,
    ratio,
    seeded_order_key,
)

__all__ = [
    "blanks_trimmed",
    "whitespace_trimmed",
    "customer_key",
    "session_date",
    "revenue_units",
    "utc_date",
    "custom_dimension",
    "custom_dimension_count",
    "login_id",
    "login_ids",
    "product_code",
    "model_code",
    "variant_code",
    "discount_rate",
    "recode_user_gender",
    "gender_match",
    "ratio",
    "seeded_order_key",
]
