"""Order-store jobs: the star join, basket and history features, return reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import (
    blanks_trimmed,
    customer_key,
    discount_rate as discount_expr,
    gender_match as gender_match_expr,
    product_code,
    ratio,
    recode_user_gender,
    whitespace_trimmed,
)
from shopsignal.operators import baskets as B
from shopsignal.operators import history as H
from shopsignal.operators import star as ST
from shopsignal.plans.storage import materialize, new_location, write_table
from shopsignal.sources import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _lines(t: Tables) -> DataFrame:
    return ST.distinct_lines(t.order_rows)


def _valid_lines(t: Tables, head_columns=ST.HEAD_COLUMNS) -> DataFrame:
    """Distinct lines of orders with a head whose status is present and not cancelled."""
    return ST.with_heads(t.order_rows, t.order_heads, "inner", ST.valid_status(), head_columns)


def _return_counts(flag: str = "FlagReso") -> list:
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count(flag).alias("flagged_lines"),
        F.count_if(F.col(flag) == 1).alias("returned_lines"),
    ]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("return_rate", ratio("returned_lines", "flagged_lines"))


# ---------------------------------------------------------------- star and lines


def order_star_join(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct order line with order, division, calendar, user, product and
    item-gender attributes as stored."""
    t = _t(spark, root)
    return ST.order_star_join(
        t.order_rows, t.order_heads, t.divisions, t.calendar_days, t.shop_users, t.product_hier, t.genders
    )


def sku_parts(spark: SparkSession, root: str) -> DataFrame:
    """Product, model and variant codes of each distinct line's SKU."""
    return B.sku_parts(_lines(_t(spark, root)))


def discount_rate(spark: SparkSession, root: str) -> DataFrame:
    """Discount of each distinct line relative to its list price."""
    return _lines(_t(spark, root)).select(
        "ID_RigheOrdini", "OrderValue", "PotentialOrderValue", discount_expr().alias("discount")
    )


def gender_match(spark: SparkSession, root: str) -> DataFrame:
    """Buyer's gender against the item's gender for every distinct line."""
    t = _t(spark, root)
    lines = ST.with_genders(ST.with_users(_lines(t), t.shop_users), t.genders)
    return _gender_columns(lines).select("ID_RigheOrdini", "user_gender", "item_gender", "gender_match")


def _gender_columns(lines: DataFrame) -> DataFrame:
    d = lines.withColumns(
        {
            "user_gender": recode_user_gender("utenti_sesso"),
            "item_gender": whitespace_trimmed("DescrizioneAbbreviata_EN"),
        }
    )
    return d.withColumn("gender_match", gender_match_expr("utenti_sesso", "user_gender", "item_gender"))


def basket_size(spark: SparkSession, root: str) -> DataFrame:
    """Line number and basket size per distinct line; split shipments sharing a
    number form one order, lines without a head are orders of their own."""
    t = _t(spark, root)
    lines = ST.with_heads(t.order_rows, t.order_heads, "left", None, ("NumeroOrdine",))
    lines = lines.withColumns({"order_no": ST.order_number(), "product_code": product_code()})
    return B.add_basket_features(lines).select("ID_RigheOrdini", "order_no", "line_no", "basket_size")


def order_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per (order number, product code) over all orders with a head."""
    t = _t(spark, root)
    lines = ST.with_heads(t.order_rows, t.order_heads, "inner", None, ("NumeroOrdine",))
    lines = lines.select(ST.order_number().alias("order_no"), product_code().alias("product_code"))
    return B.order_product_counts(lines)


LINE_FEATURE_COLUMNS = (
    "ID_RigheOrdini",
    "order_no",
    "order_date",
    "customer_id",
    "Codice12",
    "product_code",
    "model_code",
    "variant",
    "FlagReso",
    "OrderValue",
    "PotentialOrderValue",
    "Micro",
    "Macro",
    "item_gender",
    "user_gender",
    "Nazioni_ID",
    "TipoSpedizione_ID_Cliente",
    "TipoPagamento_ID",
    "PaymentType_ID",
    "Freeshipping_ID",
    "FlagRegalo",
    "TipoUtenti_ID",
    "Flag_Vip",
    "Descrizione",
    "line_no",
    "basket_size",
    "has_repeat_product",
)


def line_features(t: Tables, scope: ST.LineScope = ST.LineScope()) -> DataFrame:
    """The return model's line table: one row per in-scope line.

    Lines are stored once they have their order, as the check for very large
    orders and the basket windows both read them; users and products come after."""
    lines = ST.scoped_lines(t.order_rows, t.order_heads, t.divisions, t.calendar_days, t.genders, scope)
    lines = lines.withColumns(
        {
            "order_no": ST.order_number(),
            "order_date": F.to_date("Data"),
            "product_code": product_code(),
            "model_code": F.substring("Codice12", 1, 8),
            "variant": F.substring("Codice12", 11, 2),
        }
    )
    lines = B.add_basket_features(write_table(lines, new_location(t.spark, "scoped_lines")))
    lines = ST.with_products(ST.with_users(lines, t.shop_users), t.product_hier)
    return _gender_columns(lines.withColumn("customer_id", ST.customer_id())).select(*LINE_FEATURE_COLUMNS)


def order_line_features(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """In-scope lines with SKU parts and basket features; writes the line table."""
    feats = line_features(_t(spark, root))
    return write_table(feats, new_location(spark, "order_line_features", out_root))


# ---------------------------------------------------------------- purchases


def purchase_lines(t: Tables, history: ST.HistoryScope | None = None) -> DataFrame:
    """Lines with purchase keys: valid head, calendar and account joined (left)."""
    lines = t.order_rows
    if history is not None:
        lines = ST.with_divisions(
            lines, t.divisions, "inner", F.rtrim(F.col("Descrizione")) == F.lit(history.division)
        )
    lines = ST.with_calendar(lines, t.calendar_days)
    status = ST.valid_status(history.exclude_status if history else ST.CANCELLED)
    lines = ST.with_heads(lines, t.order_heads, "inner", status, ("NumeroOrdine", "Stato", "Promocodes_ID", "Device_ID"))
    lines = ST.with_users(lines, t.shop_users)
    return lines.select(
        ST.customer_id().alias("customer_id"),
        ST.order_number().alias("order_no"),
        F.to_date("Data").alias("order_date"),
        F.col("Promocodes_ID").alias("promo"),
        F.col("Device_ID").alias("device"),
        "FlagReso",
        "ID_RigheOrdini",
    )


def order_return_flag(spark: SparkSession, root: str) -> DataFrame:
    """Lines collapsed to purchases (all divisions), flagged when any line came back."""
    p = H.purchases(purchase_lines(_t(spark, root)))
    return p.select(*H.PURCHASE_KEY, "has_return", "n_lines")


def customer_purchases(t: Tables, history: ST.HistoryScope | None = None) -> DataFrame:
    """Purchases of known customers with a date, sequenced per customer.

    Orders without a customer are removed before the windows: otherwise every
    guest order would land in one window partition. The purchases are
    materialized once, since the hot-customer check, the range sample and the
    windows each read them."""
    lines = purchase_lines(t, history).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    return H.add_sequence(materialize(H.purchases(lines)))


def order_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's purchases numbered in time order, over all divisions."""
    return customer_purchases(_t(spark, root)).select(*H.PURCHASE_KEY, "order_seq", "n_orders")


def prior_returns(spark: SparkSession, root: str) -> DataFrame:
    """For each purchase, the customer's earlier purchases that had a return."""
    return customer_purchases(_t(spark, root)).select(
        *H.PURCHASE_KEY, "order_seq", "has_return", "prior_returns", "has_prior_return"
    )


def days_since_last_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Days since the customer's previous purchase; 0 for the first."""
    return customer_purchases(_t(spark, root)).select(
        *H.PURCHASE_KEY, "order_seq", "previous_date", "days_since_last"
    )


def days_since_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Customer tenure at each purchase."""
    return customer_purchases(_t(spark, root)).select(*H.PURCHASE_KEY, "first_date", "days_since_first")


HISTORY_COLUMNS = (
    "customer_id",
    "order_no",
    "order_date",
    "promo",
    "device",
    "order_seq",
    "has_return",
    "prior_returns",
    "days_since_last",
    "days_since_first",
)


def history_table(t: Tables, scope: ST.HistoryScope = ST.HistoryScope()) -> DataFrame:
    return customer_purchases(t, scope).select(*HISTORY_COLUMNS)


def purchase_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Purchase history of one division; writes the history table."""
    h = history_table(_t(spark, root))
    return write_table(h, new_location(spark, "purchase_history", out_root))


def first_purchase_cohorts(spark: SparkSession, root: str, horizon_days: int = 90) -> DataFrame:
    """Customers by month of first purchase and how many bought again within 90 days."""
    p = customer_purchases(_t(spark, root))
    per_customer = p.groupBy("customer_id").agg(
        F.min("first_date").alias("first_date"),
        F.countDistinct(
            F.when(F.col("order_date") <= F.date_add("first_date", horizon_days), F.col("order_no"))
        ).alias("_orders"),
    )
    return (
        per_customer.groupBy(F.trunc("first_date", "month").alias("cohort"))
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_orders") >= 2).alias("repeat_90"))
        .withColumn("repeat_rate", ratio("repeat_90", "customers"))
    )


# ---------------------------------------------------------------- return reports


def customer_profiles(t: Tables) -> DataFrame:
    lines = ST.with_calendar(t.order_rows, t.calendar_days)
    lines = ST.with_heads(lines, t.order_heads, "inner", ST.valid_status(), ("NumeroOrdine", "Stato"))
    lines = ST.with_users(lines, t.shop_users).withColumn("customer_id", ST.customer_id())
    lines = lines.where(F.col("customer_id").isNotNull())
    agg = lines.groupBy("customer_id").agg(
        F.countDistinct(ST.order_number()).alias("orders"),
        *_return_counts(),
        F.sum("OrderValue").cast("double").alias("spend"),
        F.min(F.to_date("Data")).alias("first_date"),
        F.max(F.to_date("Data")).alias("last_date"),
    )
    return _with_rate(agg).select(
        "customer_id", "orders", "lines", "flagged_lines", "returned_lines", "return_rate", "spend", "first_date", "last_date"
    )


def customer_return_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per customer over all divisions: orders, lines, returns, spend, active period."""
    return customer_profiles(_t(spark, root))


def return_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Return rate per product category (case and blanks of the name ignored)."""
    t = _t(spark, root)
    lines = ST.with_products(_valid_lines(t, ("Stato",)), t.product_hier)
    agg = lines.groupBy(F.upper(blanks_trimmed("Macro")).alias("category")).agg(*_return_counts())
    return _with_rate(agg)


def return_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Return rate, orders and lines per destination country."""
    lines = _valid_lines(_t(spark, root), ("NumeroOrdine", "Stato", "Nazioni_ID"))
    agg = lines.groupBy("Nazioni_ID").agg(
        F.countDistinct(ST.order_number()).alias("orders"), *_return_counts()
    )
    return _with_rate(agg).select(
        "Nazioni_ID", "orders", "lines", "flagged_lines", "returned_lines", "return_rate"
    )


def return_rate_by_division_month(spark: SparkSession, root: str) -> DataFrame:
    """Return rate and sales per division and calendar month."""
    t = _t(spark, root)
    lines = ST.with_divisions(ST.with_calendar(t.order_rows, t.calendar_days, "inner"), t.divisions)
    lines = ST.with_heads(lines, t.order_heads, "inner", ST.valid_status(), ("Stato",))
    agg = lines.groupBy(
        F.rtrim(F.col("Descrizione")).alias("division"), F.trunc(F.to_date("Data"), "month").alias("month")
    ).agg(*_return_counts(), F.sum("OrderValue").cast("double").alias("paid"))
    return _with_rate(agg).select(
        "division", "month", "lines", "flagged_lines", "returned_lines", "return_rate", "paid"
    )


def return_rate_by_gender_match(spark: SparkSession, root: str) -> DataFrame:
    """Return rate by whether the item's gender matches the buyer's."""
    t = _t(spark, root)
    lines = ST.with_genders(ST.with_users(_valid_lines(t, ("Stato",)), t.shop_users), t.genders)
    agg = _gender_columns(lines).groupBy("gender_match").agg(*_return_counts())
    return _with_rate(agg)


def discount_band() -> F.Column:
    pct = F.round(F.col("discount") * 100, 0)
    return (
        F.when(F.col("discount").isNull(), "unknown")
        .when(pct < 0, "negative")
        .when(pct == 0, "none")
        .when(pct <= 20, "01-20")
        .when(pct <= 40, "21-40")
        .otherwise("41+")
    )


def return_rate_by_discount_band(spark: SparkSession, root: str) -> DataFrame:
    """Return rate by discount band."""
    lines = _valid_lines(_t(spark, root), ("Stato",)).withColumn("discount", discount_expr())
    agg = lines.groupBy(discount_band().alias("band")).agg(
        *_return_counts(), F.avg("discount").alias("avg_discount")
    )
    return _with_rate(agg).select(
        "band", "lines", "flagged_lines", "returned_lines", "return_rate", "avg_discount"
    )


def top_returned_products(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n products with the most returned lines."""
    from pyspark.sql import Window

    lines = _valid_lines(_t(spark, root), ("Stato",)).withColumn("product_code", product_code())
    agg = _with_rate(lines.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(*_return_counts()))
    order = [F.desc("returned_lines"), F.asc("product_code")]
    top = agg.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_code",
        "lines",
        "flagged_lines",
        "returned_lines",
        "return_rate",
    )


def bracketing_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns of products bought in several lines of one order versus single purchases."""
    lines = _valid_lines(_t(spark, root), ("NumeroOrdine", "Stato")).select(
        ST.order_number().alias("order_no"), product_code().alias("product_code"), "FlagReso"
    )
    groups = lines.where(F.col("product_code").isNotNull()).groupBy("order_no", "product_code").agg(
        *_return_counts()
    )
    groups = groups.withColumn("has_repeat_product", F.when(F.col("lines") >= 2, 1).otherwise(0).cast("int"))
    agg = groups.groupBy("has_repeat_product").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("flagged_lines").cast("long").alias("flagged_lines"),
        F.sum("returned_lines").cast("long").alias("returned_lines"),
        F.count_if(F.col("returned_lines") > 0).alias("groups_with_return"),
    )
    return _with_rate(agg).select(
        "has_repeat_product", "groups", "lines", "flagged_lines", "returned_lines", "return_rate", "groups_with_return"
    )


def account_merge(spark: SparkSession, root: str) -> DataFrame:
    """Shop accounts sharing one hashed e-mail merged into one customer record."""
    u = _t(spark, root).shop_users.withColumn("customer_id", customer_key("utenti_mail_sha256", trim=True))
    return u.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("ID_Utenti").alias("accounts"),
        F.min("ID_Utenti").alias("first_account"),
        F.max("Flag_Vip").cast("int").alias("is_vip"),
        F.array_sort(F.collect_set("utenti_sesso")).alias("genders"),
    )
