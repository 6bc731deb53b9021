"""Declared schemas of the input tables.

Reading with a declared schema avoids schema inference over thousands of
files and makes a drifted source fail loudly instead of silently widening.
"""

from pyspark.sql import types as T

_CUSTOM_DIMENSION = T.StructType(
    [T.StructField("index", T.IntegerType()), T.StructField("value", T.StringType())]
)

_HIT = T.StructType(
    [
        T.StructField("hitNumber", T.IntegerType()),
        T.StructField("time", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("page", T.StructType([T.StructField("pagePath", T.StringType())])),
        T.StructField(
            "eventInfo",
            T.StructType(
                [
                    T.StructField("eventCategory", T.StringType()),
                    T.StructField("eventAction", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "transaction",
            T.StructType(
                [
                    T.StructField("transactionId", T.StringType()),
                    T.StructField("transactionRevenue", T.LongType()),
                ]
            ),
        ),
    ]
)

WEB_SESSIONS = T.StructType(
    [
        T.StructField("fullVisitorId", T.StringType()),
        T.StructField("visitId", T.LongType()),
        T.StructField("visitNumber", T.IntegerType()),
        T.StructField("visitStartTime", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("shard", T.StringType()),
        T.StructField("channelGrouping", T.StringType()),
        T.StructField(
            "totals",
            T.StructType(
                [
                    T.StructField("visits", T.IntegerType()),
                    T.StructField("hits", T.IntegerType()),
                    T.StructField("pageviews", T.IntegerType()),
                    T.StructField("timeOnSite", T.IntegerType()),
                    T.StructField("transactions", T.IntegerType()),
                    T.StructField("transactionRevenue", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("deviceCategory", T.StringType()),
                    T.StructField("browser", T.StringType()),
                ]
            ),
        ),
        T.StructField("geoNetwork", T.StructType([T.StructField("country", T.StringType())])),
        T.StructField("customDimensions", T.ArrayType(_CUSTOM_DIMENSION)),
        T.StructField("hits", T.ArrayType(_HIT)),
    ]
)

ORDER_ROWS = T.StructType(
    [
        T.StructField("ID_RigheOrdini", T.LongType()),
        T.StructField("Ordini_ID", T.LongType()),
        T.StructField("Articolo_ID", T.LongType()),
        T.StructField("Codice12", T.StringType()),
        T.StructField("FlagReso", T.IntegerType()),
        T.StructField("OrderValue", T.DoubleType()),
        T.StructField("PotentialOrderValue", T.DoubleType()),
        T.StructField("Divisione_Acquisto_ID", T.LongType()),
        T.StructField("Data_ID", T.LongType()),
        T.StructField("Utenti_ID", T.LongType()),
        T.StructField("Sesso_ID", T.LongType()),
    ]
)

ORDER_HEADS = T.StructType(
    [
        T.StructField("ID_Ordini", T.LongType()),
        T.StructField("NumeroOrdine", T.StringType()),
        T.StructField("Stato", T.StringType()),
        T.StructField("Nazioni_ID", T.IntegerType()),
        T.StructField("TipoSpedizione_ID_Cliente", T.IntegerType()),
        T.StructField("TipoPagamento_ID", T.IntegerType()),
        T.StructField("PaymentType_ID", T.IntegerType()),
        T.StructField("Freeshipping_ID", T.IntegerType()),
        T.StructField("FlagRegalo", T.IntegerType()),
        T.StructField("Promocodes_ID", T.IntegerType()),
        T.StructField("Device_ID", T.IntegerType()),
    ]
)

SHOP_USERS = T.StructType(
    [
        T.StructField("ID_Utenti", T.LongType()),
        T.StructField("TipoUtenti_ID", T.IntegerType()),
        T.StructField("Flag_Vip", T.IntegerType()),
        T.StructField("utenti_sesso", T.StringType()),
        T.StructField("utenti_mail_sha256", T.StringType()),
    ]
)

PRODUCT_HIER = T.StructType(
    [
        T.StructField("Articolo_ID", T.LongType()),
        T.StructField("Micro", T.StringType()),
        T.StructField("Macro", T.StringType()),
    ]
)

DIVISIONS = T.StructType(
    [T.StructField("ID_Divisione", T.LongType()), T.StructField("Descrizione", T.StringType())]
)

GENDERS = T.StructType(
    [
        T.StructField("ID_Sesso", T.LongType()),
        T.StructField("DescrizioneAbbreviata_EN", T.StringType()),
    ]
)

CALENDAR_DAYS = T.StructType(
    [
        T.StructField("ID_Data", T.LongType()),
        T.StructField("ANNO", T.IntegerType()),
        T.StructField("MESE", T.IntegerType()),
        T.StructField("GIORNO", T.IntegerType()),
        T.StructField("Data", T.TimestampNTZType()),
    ]
)

ORDER_ROW_CHANGES = T.StructType(
    [
        T.StructField("ID_RigheOrdini", T.LongType()),
        T.StructField("Operazione", T.StringType()),
        T.StructField("FlagReso", T.IntegerType()),
        T.StructField("DataAggiornamento", T.TimestampType()),
        T.StructField("DataCaricamento", T.TimestampType()),
    ]
)

RETURN_BOOKINGS = T.StructType(
    [
        T.StructField("ID_Reso", T.LongType()),
        T.StructField("ID_RigheOrdini", T.LongType()),
        T.StructField("Motivo", T.StringType()),
        T.StructField("DataReso", T.TimestampType()),
    ]
)

SCHEMAS = {
    "web_sessions": WEB_SESSIONS,
    "order_rows": ORDER_ROWS,
    "order_heads": ORDER_HEADS,
    "shop_users": SHOP_USERS,
    "product_hier": PRODUCT_HIER,
    "divisions": DIVISIONS,
    "genders": GENDERS,
    "calendar_days": CALENDAR_DAYS,
    "order_row_changes": ORDER_ROW_CHANGES,
    "return_bookings": RETURN_BOOKINGS,
}

# The seven tables of the order star, fact first.
STAR_TABLES = (
    "order_rows",
    "order_heads",
    "shop_users",
    "product_hier",
    "divisions",
    "calendar_days",
    "genders",
)
