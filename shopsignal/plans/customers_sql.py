"""Reference SQL (DuckDB dialect) for the identity and behaviour jobs."""

_DISTINCT_SESSIONS = "(SELECT DISTINCT * EXCLUDE (shard) FROM web_sessions)"
_LOGIN_ID = (
    "nullif(list_max(list_transform(list_filter(customDimensions, lambda e: e.index = 48), "
    "lambda e: lower(e.value))), '')"
)
_LOGIN_IDS = (
    "list_distinct(list_filter(list_transform(list_filter(customDimensions, lambda e: e.index = 48), "
    "lambda e: lower(e.value)), lambda v: v IS NOT NULL AND v <> ''))"
)

BEHAVIOUR_COUNTS = f"""
WITH s AS (
  SELECT {_LOGIN_ID} AS id,
         list_distinct(list_filter(list_transform(list_filter(hits, lambda h: h.type = 'TRANSACTION'),
            lambda h: h.transaction.transactionId), lambda v: v IS NOT NULL AND v <> '')) AS tx,
         len(list_filter(hits, lambda h: h.type = 'EVENT' AND h.eventInfo.eventAction = 'zoom_open')) AS zoom,
         len(list_filter(hits, lambda h: h.type = 'EVENT' AND h.eventInfo.eventAction = 'return_policy_open'))
           AS policy
  FROM {_DISTINCT_SESSIONS} x
)
SELECT id AS emailHashed, t AS transactionId, sum(zoom)::BIGINT AS zoomOpenCount,
       sum(policy)::BIGINT AS returnPolicyCount
FROM (SELECT id, unnest(tx) AS t, zoom, policy FROM s WHERE id IS NOT NULL)
GROUP BY 1, 2
"""

_LINKS = f"""
links AS (
  SELECT fullVisitorId, unnest({_LOGIN_IDS}) AS id, try_strptime(date, '%Y%m%d')::DATE AS date
  FROM {_DISTINCT_SESSIONS} x
)"""

COOKIE_IDENTITY_MAP = f"""
WITH {_LINKS}
SELECT fullVisitorId, id, min(date) AS first_date, max(date) AS last_date, count(*) AS sessions
FROM links GROUP BY 1, 2
"""

SHARED_COOKIES = f"""
WITH s AS (
  SELECT fullVisitorId, {_LOGIN_IDS} AS ids, coalesce(totals.transactionRevenue > 0, FALSE) AS purchase
  FROM {_DISTINCT_SESSIONS} x
),
n AS (
  SELECT fullVisitorId, count(DISTINCT id) AS n_ids
  FROM (SELECT fullVisitorId, unnest(ids) AS id FROM s) GROUP BY 1
)
SELECT s.fullVisitorId, any_value(n.n_ids) AS n_ids, count(*) AS n_sessions,
       count(*) FILTER (WHERE purchase) AS n_purchases
FROM s JOIN n USING (fullVisitorId)
WHERE n.n_ids >= 2
GROUP BY 1
"""

IDENTITY_COMPONENTS = f"""
WITH RECURSIVE {_LINKS},
pairs AS (SELECT DISTINCT fullVisitorId, id FROM links),
kept AS (
  SELECT * FROM pairs
  WHERE fullVisitorId IN (SELECT fullVisitorId FROM pairs GROUP BY 1 HAVING count(*) <= 3)
),
edges AS (
  SELECT a.id AS src, b.id AS dst FROM kept a JOIN kept b USING (fullVisitorId)
),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
comp AS (SELECT src AS id, min(dst) AS component FROM reach GROUP BY 1),
sizes AS (SELECT component, count(*) AS ids FROM comp GROUP BY 1),
cookies AS (
  SELECT c.component, count(DISTINCT k.fullVisitorId) AS cookies
  FROM comp c JOIN kept k USING (id) GROUP BY 1
)
SELECT c.id, c.component, s.ids, k.cookies
FROM comp c JOIN sizes s USING (component) JOIN cookies k USING (component)
"""

CUSTOMER_360 = f"""
WITH {_LINKS},
web AS (SELECT id, count(DISTINCT fullVisitorId) AS cookies FROM links GROUP BY 1),
tx AS (
  SELECT {_LOGIN_ID} AS id, count(*) AS web_purchases,
         sum(totals.transactionRevenue) / 1000000.0 AS web_revenue,
         max(try_strptime(date, '%Y%m%d')::DATE) AS web_last_date
  FROM {_DISTINCT_SESSIONS} x WHERE totals.transactionRevenue > 0 AND {_LOGIN_ID} IS NOT NULL
  GROUP BY 1
),
store AS (
  SELECT nullif(lower(u.utenti_mail_sha256), '') AS id, count(DISTINCT trim(h.NumeroOrdine, ' ')) AS orders,
         count(*) FILTER (WHERE FlagReso = 1) AS returned_lines,
         (count(*) FILTER (WHERE FlagReso = 1)) / nullif(count(FlagReso), 0) AS return_rate,
         sum(l.OrderValue) AS spend
  FROM (SELECT DISTINCT * FROM order_rows) l
  JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
  LEFT JOIN shop_users u ON l.Utenti_ID = u.ID_Utenti
  WHERE h.Stato IS NOT NULL AND h.Stato <> '7' AND nullif(lower(u.utenti_mail_sha256), '') IS NOT NULL
  GROUP BY 1
)
SELECT coalesce(w.id, s.id) AS customer_id, coalesce(t.web_purchases, 0) AS web_purchases,
       coalesce(t.web_revenue, 0.0) AS web_revenue, t.web_last_date, coalesce(w.cookies, 0) AS cookies,
       s.orders, s.returned_lines, s.return_rate, s.spend
FROM web w LEFT JOIN tx t USING (id)
FULL JOIN store s ON w.id = s.id
"""

WEB_ORDER_RECONCILIATION = f"""
WITH web AS (
  SELECT trim(h.transaction.transactionId, ' ') AS order_no,
         sum(h.transaction.transactionRevenue) / 1000000.0 AS web_revenue
  FROM (SELECT unnest(hits) AS h FROM {_DISTINCT_SESSIONS} x)
  WHERE h.type = 'TRANSACTION' AND h.transaction.transactionId IS NOT NULL AND h.transaction.transactionId <> ''
  GROUP BY 1
),
store AS (
  SELECT trim(h.NumeroOrdine, ' ') AS order_no, sum(l.OrderValue) AS store_paid
  FROM order_heads h LEFT JOIN (SELECT DISTINCT * FROM order_rows) l ON l.Ordini_ID = h.ID_Ordini
  GROUP BY 1
)
SELECT coalesce(w.order_no, s.order_no) AS order_no, s.order_no IS NOT NULL AS in_store,
       w.order_no IS NOT NULL AS in_web, w.web_revenue, s.store_paid
FROM web w FULL JOIN store s ON w.order_no = s.order_no
"""

_SESSION_ROW = (
    "row(fullVisitorId, visitId, visitNumber, visitStartTime, date, channelGrouping, totals, device, "
    "geoNetwork, customDimensions, hits)"
)

SESSION_QUALITY_REPORT = f"""
WITH r AS (
  SELECT {_SESSION_ROW} AS sess, shard, any_value(date) AS date,
         any_value(totals.transactionRevenue > 0 AND {_LOGIN_ID} IS NULL) AS anon, count(*) AS n
  FROM web_sessions GROUP BY 1, 2
),
f AS (SELECT *, min(shard) OVER (PARTITION BY sess) AS first_shard FROM r)
SELECT shard, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS exact_copies,
       sum(CASE WHEN date < shard THEN n ELSE 0 END)::BIGINT AS late_rows,
       count(*) FILTER (WHERE shard > first_shard) AS reexported,
       count(*) FILTER (WHERE anon) AS anonymous_purchases
FROM f GROUP BY 1
"""
