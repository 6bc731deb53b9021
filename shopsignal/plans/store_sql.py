"""Reference SQL (DuckDB dialect) for the order-store jobs, used by the tests as
an independent statement of each result. Tables are views under their own names."""

_LINES = "(SELECT DISTINCT * FROM order_rows)"
_VALID = "h.Stato IS NOT NULL AND h.Stato <> '7'"
_CUSTOMER = "nullif(lower(u.utenti_mail_sha256), '')"
_ORDER_NO = "trim(h.NumeroOrdine, ' ')"

ORDER_STAR_JOIN = f"""
SELECT l.*, h.NumeroOrdine, h.Stato, h.Nazioni_ID, h.TipoSpedizione_ID_Cliente, h.TipoPagamento_ID,
       h.PaymentType_ID, h.Freeshipping_ID, h.FlagRegalo, h.Promocodes_ID, h.Device_ID,
       d.Descrizione, c.ANNO, c.MESE, c.GIORNO, c.Data,
       u.TipoUtenti_ID, u.Flag_Vip, u.utenti_sesso, u.utenti_mail_sha256,
       p.Micro, p.Macro, g.DescrizioneAbbreviata_EN
FROM {_LINES} l
LEFT JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
LEFT JOIN divisions d ON l.Divisione_Acquisto_ID = d.ID_Divisione
LEFT JOIN calendar_days c ON l.Data_ID = c.ID_Data
LEFT JOIN shop_users u ON l.Utenti_ID = u.ID_Utenti
LEFT JOIN product_hier p ON l.Articolo_ID = p.Articolo_ID
LEFT JOIN genders g ON l.Sesso_ID = g.ID_Sesso
"""

SKU_PARTS = f"""
SELECT ID_RigheOrdini, Codice12, substring(Codice12, 1, 10) AS product_code,
       substring(Codice12, 1, 8) AS model_code, substring(Codice12, 11, 2) AS variant
FROM {_LINES} l
"""

DISCOUNT_RATE = f"""
SELECT ID_RigheOrdini, OrderValue, PotentialOrderValue,
       1 - OrderValue / nullif(PotentialOrderValue, 0) AS discount
FROM {_LINES} l
"""

_GENDERS = """
  CASE WHEN u.utenti_sesso = 'F' THEN 'W' ELSE u.utenti_sesso END AS user_gender,
  trim(g.DescrizioneAbbreviata_EN) AS item_gender,
  CASE WHEN u.utenti_sesso IN (' ', 'N') THEN 'unknown'
       WHEN u.utenti_sesso IS NULL OR g.DescrizioneAbbreviata_EN IS NULL THEN NULL
       WHEN (CASE WHEN u.utenti_sesso = 'F' THEN 'W' ELSE u.utenti_sesso END)
            = trim(g.DescrizioneAbbreviata_EN) THEN 'yes'
       ELSE 'no' END AS gender_match"""

GENDER_MATCH = f"""
SELECT l.ID_RigheOrdini, {_GENDERS}
FROM {_LINES} l
LEFT JOIN shop_users u ON l.Utenti_ID = u.ID_Utenti
LEFT JOIN genders g ON l.Sesso_ID = g.ID_Sesso
"""

BASKET_SIZE = f"""
WITH x AS (
  SELECT l.ID_RigheOrdini, {_ORDER_NO} AS order_no FROM {_LINES} l
  LEFT JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
)
SELECT ID_RigheOrdini, order_no,
       CASE WHEN order_no IS NULL THEN 1
            ELSE row_number() OVER (PARTITION BY order_no ORDER BY ID_RigheOrdini) END::INT AS line_no,
       CASE WHEN order_no IS NULL THEN 1
            ELSE count(*) OVER (PARTITION BY order_no) END::INT AS basket_size
FROM x
"""

ORDER_PRODUCT_COUNTS = f"""
SELECT {_ORDER_NO} AS order_no, substring(l.Codice12, 1, 10) AS product_code,
       count(substring(l.Codice12, 1, 10)) AS n_lines,
       CASE WHEN count(substring(l.Codice12, 1, 10)) > 1 THEN 1 ELSE 0 END AS has_repeat_product
FROM {_LINES} l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
GROUP BY 1, 2
"""

_SCOPED = f"""
scoped AS (
  SELECT l.*, {_ORDER_NO} AS order_no, c.Data::DATE AS order_date, {_CUSTOMER} AS customer_id,
         substring(l.Codice12, 1, 10) AS product_code, substring(l.Codice12, 1, 8) AS model_code,
         substring(l.Codice12, 11, 2) AS variant, p.Micro, p.Macro,
         h.Nazioni_ID, h.TipoSpedizione_ID_Cliente, h.TipoPagamento_ID, h.PaymentType_ID,
         h.Freeshipping_ID, h.FlagRegalo, h.Device_ID, u.TipoUtenti_ID, u.Flag_Vip, d.Descrizione,
         u.utenti_sesso, {_GENDERS}
  FROM {_LINES} l
  JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
  JOIN divisions d ON l.Divisione_Acquisto_ID = d.ID_Divisione
  JOIN calendar_days c ON l.Data_ID = c.ID_Data
  LEFT JOIN shop_users u ON l.Utenti_ID = u.ID_Utenti
  LEFT JOIN product_hier p ON l.Articolo_ID = p.Articolo_ID
  LEFT JOIN genders g ON l.Sesso_ID = g.ID_Sesso
  WHERE contains(d.Descrizione, 'LUMEN') AND c.ANNO = 2017 AND c.MESE <> 12 AND {_VALID}
)"""

_LINE_FEATURES = f"""
{_SCOPED},
features AS (
  SELECT ID_RigheOrdini, order_no, order_date, customer_id, Codice12, product_code, model_code, variant,
         FlagReso, OrderValue, PotentialOrderValue, Micro, Macro, item_gender, user_gender, Nazioni_ID,
         TipoSpedizione_ID_Cliente, TipoPagamento_ID, PaymentType_ID, Freeshipping_ID, FlagRegalo,
         TipoUtenti_ID, Flag_Vip, Descrizione,
         row_number() OVER (PARTITION BY order_no ORDER BY ID_RigheOrdini)::INT AS line_no,
         count(*) OVER (PARTITION BY order_no)::INT AS basket_size,
         CASE WHEN count(product_code) OVER (PARTITION BY order_no, product_code) > 1 THEN 1 ELSE 0 END
           ::INT AS has_repeat_product
  FROM scoped
)"""

ORDER_LINE_FEATURES = "WITH " + _LINE_FEATURES + " SELECT * FROM features"

_PURCHASE_LINES = f"""
plines AS (
  SELECT {_CUSTOMER} AS customer_id, {_ORDER_NO} AS order_no, c.Data::DATE AS order_date,
         h.Promocodes_ID AS promo, h.Device_ID AS device, l.FlagReso
  FROM {_LINES} l
  JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
  LEFT JOIN calendar_days c ON l.Data_ID = c.ID_Data
  LEFT JOIN shop_users u ON l.Utenti_ID = u.ID_Utenti
  LEFT JOIN divisions d ON l.Divisione_Acquisto_ID = d.ID_Divisione
  WHERE {_VALID} AND {{division}}
)"""


def _purchases(division: str = "TRUE") -> str:
    return (
        _PURCHASE_LINES.replace("{division}", division)
        + """,
    p AS (
      SELECT customer_id, order_no, order_date, promo, device, max(FlagReso)::INT AS has_return,
             count(*) AS n_lines
      FROM plines GROUP BY ALL
    ),
    seq AS (
      SELECT *,
        row_number() OVER w::INT AS order_seq,
        count(*) OVER (PARTITION BY customer_id)::INT AS n_orders,
        (sum(has_return) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - has_return)::BIGINT
          AS prior_returns,
        coalesce(lag(order_date) OVER w, order_date) AS previous_date,
        min(order_date) OVER (PARTITION BY customer_id) AS first_date
      FROM p WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
      WINDOW w AS (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST,
                   order_no ASC NULLS FIRST, promo ASC NULLS FIRST, device ASC NULLS FIRST)
    )"""
    )


_KEYS = "customer_id, order_no, order_date, promo, device"

ORDER_RETURN_FLAG = "WITH " + _purchases() + f" SELECT {_KEYS}, has_return, n_lines FROM p"

ORDER_SEQUENCE = "WITH " + _purchases() + f" SELECT {_KEYS}, order_seq, n_orders FROM seq"

PRIOR_RETURNS = (
    "WITH "
    + _purchases()
    + f""" SELECT {_KEYS}, order_seq, has_return, prior_returns,
       CASE WHEN prior_returns > 0 THEN 1 WHEN prior_returns = 0 THEN 0 END AS has_prior_return
     FROM seq"""
)

DAYS_SINCE_LAST_PURCHASE = (
    "WITH "
    + _purchases()
    + f" SELECT {_KEYS}, order_seq, previous_date, (order_date - previous_date)::INT AS days_since_last FROM seq"
)

DAYS_SINCE_FIRST_PURCHASE = (
    "WITH "
    + _purchases()
    + f" SELECT {_KEYS}, first_date, (order_date - first_date)::INT AS days_since_first FROM seq"
)

_HISTORY = _purchases("rtrim(d.Descrizione) = 'XY LUMEN'")

PURCHASE_HISTORY = (
    "WITH "
    + _HISTORY
    + f""" SELECT {_KEYS}, order_seq, has_return, prior_returns,
       (order_date - previous_date)::INT AS days_since_last,
       (order_date - first_date)::INT AS days_since_first
     FROM seq"""
)


FIRST_PURCHASE_COHORTS = (
    "WITH "
    + _purchases()
    + """,
    pc AS (
      SELECT customer_id, min(first_date) AS first_date,
             count(DISTINCT CASE WHEN order_date <= first_date + INTERVAL 90 DAY THEN order_no END) AS n
      FROM seq GROUP BY 1
    )
    SELECT date_trunc('month', first_date)::DATE AS cohort, count(*) AS customers,
           count(*) FILTER (WHERE n >= 2) AS repeat_90,
           (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_rate
    FROM pc GROUP BY 1"""
)

_RETURNS = """count(*) AS lines, count(FlagReso) AS flagged_lines,
       count(*) FILTER (WHERE FlagReso = 1) AS returned_lines,
       (count(*) FILTER (WHERE FlagReso = 1)) / nullif(count(FlagReso), 0) AS return_rate"""

CUSTOMER_RETURN_PROFILE = f"""
SELECT {_CUSTOMER} AS customer_id, count(DISTINCT {_ORDER_NO}) AS orders, {_RETURNS},
       sum(l.OrderValue) AS spend, min(c.Data::DATE) AS first_date, max(c.Data::DATE) AS last_date
FROM {_LINES} l
JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
LEFT JOIN calendar_days c ON l.Data_ID = c.ID_Data
LEFT JOIN shop_users u ON l.Utenti_ID = u.ID_Utenti
WHERE {_VALID} AND {_CUSTOMER} IS NOT NULL
GROUP BY 1
"""

RETURN_RATE_BY_CATEGORY = f"""
SELECT upper(trim(p.Macro, ' ')) AS category, {_RETURNS}
FROM {_LINES} l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
LEFT JOIN product_hier p ON l.Articolo_ID = p.Articolo_ID
WHERE {_VALID} GROUP BY 1
"""

RETURN_RATE_BY_COUNTRY = f"""
SELECT h.Nazioni_ID, count(DISTINCT {_ORDER_NO}) AS orders, {_RETURNS}
FROM {_LINES} l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
WHERE {_VALID} GROUP BY 1
"""

RETURN_RATE_BY_DIVISION_MONTH = f"""
SELECT rtrim(d.Descrizione, ' ') AS division, date_trunc('month', c.Data)::DATE AS month, {_RETURNS},
       sum(l.OrderValue) AS paid
FROM {_LINES} l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
JOIN calendar_days c ON l.Data_ID = c.ID_Data
LEFT JOIN divisions d ON l.Divisione_Acquisto_ID = d.ID_Divisione
WHERE {_VALID} GROUP BY 1, 2
"""

RETURN_RATE_BY_GENDER_MATCH = f"""
SELECT gender_match, {_RETURNS} FROM (
  SELECT l.FlagReso, {_GENDERS}
  FROM {_LINES} l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
  LEFT JOIN shop_users u ON l.Utenti_ID = u.ID_Utenti
  LEFT JOIN genders g ON l.Sesso_ID = g.ID_Sesso
  WHERE {_VALID}
) GROUP BY 1
"""

RETURN_RATE_BY_DISCOUNT_BAND = f"""
SELECT band, {_RETURNS}, avg(discount) AS avg_discount FROM (
  SELECT l.FlagReso, 1 - l.OrderValue / nullif(l.PotentialOrderValue, 0) AS discount,
         CASE WHEN discount IS NULL THEN 'unknown'
              WHEN round(discount * 100) < 0 THEN 'negative'
              WHEN round(discount * 100) = 0 THEN 'none'
              WHEN round(discount * 100) <= 20 THEN '01-20'
              WHEN round(discount * 100) <= 40 THEN '21-40'
              ELSE '41+' END AS band
  FROM {_LINES} l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
  WHERE {_VALID}
) GROUP BY 1
"""

TOP_RETURNED_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY returned_lines DESC, product_code))::INT AS rank, product_code,
       lines, flagged_lines, returned_lines, return_rate
FROM (
  SELECT substring(l.Codice12, 1, 10) AS product_code, {_RETURNS}
  FROM {_LINES} l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
  WHERE {_VALID} AND l.Codice12 IS NOT NULL GROUP BY 1
) ORDER BY returned_lines DESC, product_code LIMIT 20
"""

BRACKETING_RETURNS = f"""
WITH g AS (
  SELECT {_ORDER_NO} AS order_no, substring(l.Codice12, 1, 10) AS product_code,
         count(*) AS lines, count(FlagReso) AS flagged, count(*) FILTER (WHERE FlagReso = 1) AS returned
  FROM {_LINES} l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
  WHERE {_VALID} AND l.Codice12 IS NOT NULL GROUP BY 1, 2
)
SELECT CASE WHEN lines >= 2 THEN 1 ELSE 0 END AS has_repeat_product, count(*) AS groups,
       sum(lines)::BIGINT AS lines, sum(flagged)::BIGINT AS flagged_lines,
       sum(returned)::BIGINT AS returned_lines, sum(returned) / nullif(sum(flagged), 0) AS return_rate,
       count(*) FILTER (WHERE returned > 0) AS groups_with_return
FROM g GROUP BY 1
"""

ACCOUNT_MERGE = """
SELECT nullif(lower(trim(utenti_mail_sha256, ' ')), '') AS customer_id, count(ID_Utenti) AS accounts,
       min(ID_Utenti) AS first_account, max(Flag_Vip) AS is_vip,
       coalesce(list_sort(list_distinct(list(utenti_sesso) FILTER (WHERE utenti_sesso IS NOT NULL))), [])
         AS genders
FROM shop_users
WHERE nullif(lower(trim(utenti_mail_sha256, ' ')), '') IS NOT NULL
GROUP BY 1
"""
