"""Reference SQL (DuckDB dialect) for the jobs on booked returns, used by the tests as an
independent statement of each result. Tables are views under their own names."""

from shopsignal.plans.store_sql import _CUSTOMER, _LINES, _ORDER_NO, _VALID

RETURN_REASONS_BY_CATEGORY = f"""
WITH b AS (SELECT *, upper(trim(Motivo, E' \\t\\r\\n\\f\\x0b')) AS given FROM return_bookings),
r AS (
  SELECT ID_RigheOrdini, given FROM b WHERE given <> ''
  QUALIFY row_number() OVER (PARTITION BY ID_RigheOrdini ORDER BY DataReso DESC, ID_Reso DESC) = 1
),
l AS (
  SELECT upper(trim(p.Macro, ' ')) AS category, r.given AS reason, l.FlagReso
  FROM {_LINES} l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
  LEFT JOIN product_hier p ON l.Articolo_ID = p.Articolo_ID
  LEFT JOIN r ON l.ID_RigheOrdini = r.ID_RigheOrdini
  WHERE {_VALID}
)
SELECT a.category, a.reason, count(*) AS returned_lines, any_value(f.n) AS flagged_lines, count(*) / any_value(f.n)
FROM l a JOIN (SELECT category, count(FlagReso) AS n FROM l GROUP BY 1) f ON a.category IS NOT DISTINCT FROM f.category
WHERE a.FlagReso = 1 GROUP BY 1, 2
"""

PENDING_RETURNS_FORECAST = f"""
WITH b AS (
  SELECT ID_RigheOrdini, min(DataReso)::DATE AS booked FROM return_bookings
  WHERE DataReso::DATE <= DATE '2017-12-31' GROUP BY 1
),
l AS (
  SELECT c.Data::DATE AS day, DATE '2017-12-31' - c.Data::DATE AS age, b.booked - c.Data::DATE AS delay, l.OrderValue
  FROM {_LINES} l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
  JOIN calendar_days c ON l.Data_ID = c.ID_Data
  LEFT JOIN b ON l.ID_RigheOrdini = b.ID_RigheOrdini
  WHERE {_VALID} AND c.Data::DATE <= DATE '2017-12-31'
),
chance AS (
  SELECT a.age, coalesce(count(*) FILTER (WHERE delay > a.age AND delay <= 90)
         / nullif(count(*) FILTER (WHERE delay IS NULL OR delay > a.age), 0), 0) AS p
  FROM (SELECT unnest(range(90)) AS age) a, (SELECT delay FROM l WHERE age >= 90) GROUP BY 1
)
SELECT date_trunc('month', day)::DATE AS month, count(*) AS lines, count(delay) AS returned_lines,
       coalesce(sum(coalesce(p, 0)) FILTER (WHERE delay IS NULL), 0) AS expected_returns,
       coalesce(sum(coalesce(p, 0) * coalesce(OrderValue, 0)) FILTER (WHERE delay IS NULL), 0) AS expected_refund
FROM l LEFT JOIN chance USING (age) WHERE age < 90 GROUP BY 1
"""

# Purchases of one division, each with the customer's earlier purchases whose return was
# booked before it.
KNOWN_RETURNS = f"""
WITH b AS (SELECT ID_RigheOrdini, min(DataReso)::DATE AS booked FROM return_bookings GROUP BY 1),
p AS (
  SELECT {_CUSTOMER} AS customer_id, {_ORDER_NO} AS order_no, c.Data::DATE AS order_date,
         h.Promocodes_ID AS promo, h.Device_ID AS device, min(b.booked) AS booked
  FROM {_LINES} l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
  JOIN divisions d ON l.Divisione_Acquisto_ID = d.ID_Divisione
  JOIN calendar_days c ON l.Data_ID = c.ID_Data
  JOIN shop_users u ON l.Utenti_ID = u.ID_Utenti
  LEFT JOIN b ON l.ID_RigheOrdini = b.ID_RigheOrdini
  WHERE {_VALID} AND rtrim(d.Descrizione) = 'XY LUMEN' AND {_CUSTOMER} IS NOT NULL GROUP BY ALL
),
s AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_no, promo NULLS FIRST,
                               device NULLS FIRST) AS n
  FROM p
)
SELECT s.customer_id, s.order_no, s.order_date, s.promo, s.device, count(e.n) AS known_returns
FROM s LEFT JOIN s e ON e.customer_id = s.customer_id AND e.n < s.n AND e.booked < s.order_date GROUP BY ALL
"""
