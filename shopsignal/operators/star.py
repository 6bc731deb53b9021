"""The order star: one fact table of order lines and six dimensions.

Join strategy. `divisions`, `genders` and `calendar_days` have a fixed size
(ten rows, five rows, one row per day), so they are broadcast. `order_heads`,
`shop_users` and `product_hier` grow with the business and are left to the
planner: sort-merge at scale, with adaptive execution switching to a
broadcast when a side turns out small and splitting skewed keys (popular
articles, frequent customers). Scope filters on division, calendar and status
run before the large shuffles.

Duplicate lines. Rows with the same line id are exact copies and every copy
carries the same order id, so de-duplicating on (order id, line id) right
after the join with the order heads needs no extra shuffle: the join output
is already hash-partitioned by order id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions import blanks_trimmed, customer_key

CANCELLED = ("7",)

HEAD_COLUMNS = (
    "NumeroOrdine",
    "Stato",
    "Nazioni_ID",
    "TipoSpedizione_ID_Cliente",
    "TipoPagamento_ID",
    "PaymentType_ID",
    "Freeshipping_ID",
    "FlagRegalo",
    "Promocodes_ID",
    "Device_ID",
)
LINE_COLUMNS = (
    "ID_RigheOrdini",
    "Ordini_ID",
    "Articolo_ID",
    "Codice12",
    "FlagReso",
    "OrderValue",
    "PotentialOrderValue",
    "Divisione_Acquisto_ID",
    "Data_ID",
    "Utenti_ID",
    "Sesso_ID",
)


def distinct_lines(order_rows: DataFrame) -> DataFrame:
    """One row per line id; copies of a line are exact, so any copy will do."""
    return order_rows.dropDuplicates(["ID_RigheOrdini"])


def valid_status(excluded=CANCELLED) -> Column:
    """Status present and not excluded (a NULL status drops, as a SQL `!=` would)."""
    return F.col("Stato").isNotNull() & ~F.col("Stato").isin(*excluded)


def with_heads(
    order_rows: DataFrame,
    order_heads: DataFrame,
    how: str = "inner",
    head_filter: Column | None = None,
    head_columns=HEAD_COLUMNS,
) -> DataFrame:
    """Distinct lines joined to their order head on Ordini_ID = ID_Ordini."""
    heads = order_heads.select("ID_Ordini", *head_columns)
    if head_filter is not None:
        heads = heads.where(head_filter)
    joined = order_rows.join(heads, order_rows["Ordini_ID"] == heads["ID_Ordini"], how).drop("ID_Ordini")
    return joined.dropDuplicates(["Ordini_ID", "ID_RigheOrdini"])


def with_divisions(lines: DataFrame, divisions: DataFrame, how: str = "left", where: Column | None = None) -> DataFrame:
    d = divisions.select("ID_Divisione", "Descrizione")
    if where is not None:
        d = d.where(where)
    return lines.join(F.broadcast(d), lines["Divisione_Acquisto_ID"] == d["ID_Divisione"], how).drop("ID_Divisione")


def with_calendar(lines: DataFrame, calendar: DataFrame, how: str = "left", where: Column | None = None) -> DataFrame:
    c = calendar.select("ID_Data", "ANNO", "MESE", "GIORNO", "Data")
    if where is not None:
        c = c.where(where)
    return lines.join(F.broadcast(c), lines["Data_ID"] == c["ID_Data"], how).drop("ID_Data")


def with_users(lines: DataFrame, users: DataFrame, how: str = "left") -> DataFrame:
    u = users.select("ID_Utenti", "TipoUtenti_ID", "Flag_Vip", "utenti_sesso", "utenti_mail_sha256")
    return lines.join(u, lines["Utenti_ID"] == u["ID_Utenti"], how).drop("ID_Utenti")


def with_products(lines: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    p = products.select(F.col("Articolo_ID").alias("_art"), "Micro", "Macro")
    return lines.join(p, lines["Articolo_ID"] == p["_art"], how).drop("_art")


def with_genders(lines: DataFrame, genders: DataFrame, how: str = "left") -> DataFrame:
    g = genders.select("ID_Sesso", "DescrizioneAbbreviata_EN")
    return lines.join(F.broadcast(g), lines["Sesso_ID"] == g["ID_Sesso"], how).drop("ID_Sesso")


STAR_COLUMNS = (
    *LINE_COLUMNS,
    *HEAD_COLUMNS,
    "Descrizione",
    "ANNO",
    "MESE",
    "GIORNO",
    "Data",
    "TipoUtenti_ID",
    "Flag_Vip",
    "utenti_sesso",
    "utenti_mail_sha256",
    "Micro",
    "Macro",
    "DescrizioneAbbreviata_EN",
)


def order_star_join(order_rows, order_heads, divisions, calendar, users, products, genders) -> DataFrame:
    """Every distinct line with all dimension attributes; unmatched keys give NULLs."""
    lines = with_divisions(order_rows, divisions)
    lines = with_calendar(lines, calendar)
    lines = with_genders(lines, genders)
    lines = with_heads(lines, order_heads, how="left")
    lines = with_users(lines, users)
    lines = with_products(lines, products)
    return lines.select(*STAR_COLUMNS)


@dataclass(frozen=True)
class LineScope:
    """Which lines feed the return model: a brand word in the division name
    (case-sensitive), one year, some months left out, cancelled orders left out."""

    brand: str = "LUMEN"
    year: int | None = 2017
    exclude_months: tuple[int, ...] = (12,)
    exclude_status: tuple[str, ...] = CANCELLED


@dataclass(frozen=True)
class HistoryScope:
    """Which orders form the purchase history: one exact division name (trailing
    blanks ignored), all dates, cancelled orders left out."""

    division: str = "XY LUMEN"
    exclude_status: tuple[str, ...] = CANCELLED


def scoped_lines(order_rows, order_heads, divisions, calendar, genders, scope: LineScope) -> DataFrame:
    """Lines with their order, restricted to `scope`, before users and products are joined. Division and calendar filters are
    broadcast joins on the map side, so out-of-scope lines never reach a shuffle."""
    div_where = F.col("Descrizione").contains(scope.brand)
    cal_where = F.lit(True)
    if scope.year is not None:
        cal_where = cal_where & (F.col("ANNO") == F.lit(scope.year))
    if scope.exclude_months:
        cal_where = cal_where & ~F.col("MESE").isin(*scope.exclude_months)
    lines = with_divisions(order_rows, divisions, "inner", div_where)
    lines = with_calendar(lines, calendar, "inner", cal_where)
    lines = with_genders(lines, genders)
    return with_heads(lines, order_heads, "inner", valid_status(scope.exclude_status))


def order_number() -> Column:
    """Order number as a key: blanks trimmed (the store pads some to 20 characters)."""
    return blanks_trimmed("NumeroOrdine")


def customer_id() -> Column:
    return customer_key("utenti_mail_sha256")
