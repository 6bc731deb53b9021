"""Reference SQL (DuckDB dialect) for jobs on returning customers, line versions, returned
sets and landed sessions, used by the tests as an independent statement of each result."""

from shopsignal.plans.store_sql import _KEYS, _LINES, _ORDER_NO, _VALID, _purchases
from shopsignal.plans.web_sql import _LOGIN_ID

REPURCHASE_CURVE = (
    "WITH "
    + _purchases()
    + """,
    days AS (SELECT DISTINCT customer_id, order_date FROM seq WHERE order_date <= DATE '2017-12-31'),
    waits AS (
      SELECT least(row_number() OVER w, 4)::INT AS purchase_no, lead(order_date) OVER w AS next,
             (coalesce(lead(order_date) OVER w, DATE '2017-12-31') - order_date)::INT AS day
      FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
    ),
    steps AS (
      SELECT e.purchase_no, e.day, count(*) AS waiting, count(*) FILTER (WHERE a.day = e.day AND a.next IS NOT NULL) AS bought
      FROM (SELECT DISTINCT purchase_no, day FROM waits WHERE next IS NOT NULL) e
      JOIN waits a ON a.purchase_no = e.purchase_no AND a.day >= e.day GROUP BY ALL
    )
    SELECT purchase_no, day, waiting, bought,
           product(1 - bought / waiting) OVER (PARTITION BY purchase_no ORDER BY day) AS still_away
    FROM steps"""
)

LAST_VISIT_BEFORE_PURCHASE = (
    "WITH "
    + _purchases()
    + f""",
    visits AS (
      SELECT {_LOGIN_ID} AS id, try_strptime(date, '%Y%m%d')::DATE AS visit_date, visitStartTime, channelGrouping FROM web_sessions
    ),
    ranked AS (
      SELECT {_KEYS}, v.visit_date, v.visitStartTime, v.channelGrouping,
             row_number() OVER (PARTITION BY {_KEYS} ORDER BY v.visit_date DESC NULLS LAST, v.visitStartTime DESC, v.channelGrouping DESC NULLS LAST) AS n
      FROM seq LEFT JOIN visits v ON v.id = customer_id AND v.visit_date < order_date
    )
    SELECT {_KEYS}, visit_date, visitStartTime, channelGrouping, (order_date - visit_date)::INT AS days_since_visit
    FROM ranked WHERE n = 1"""
)

ORDER_ROW_VERSIONS = """
WITH decided AS (
  SELECT ID_RigheOrdini, DataAggiornamento AS valid_from, Operazione = 'D' AS is_deleted, CASE WHEN Operazione <> 'D' THEN FlagReso END AS FlagReso
  FROM order_row_changes
  QUALIFY row_number() OVER (PARTITION BY ID_RigheOrdini, DataAggiornamento ORDER BY Operazione = 'D' DESC, FlagReso DESC NULLS LAST) = 1
),
changed AS (
  SELECT * FROM decided
  WINDOW w AS (PARTITION BY ID_RigheOrdini ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1 OR is_deleted <> lag(is_deleted) OVER w OR FlagReso IS DISTINCT FROM lag(FlagReso) OVER w
)
SELECT ID_RigheOrdini, valid_from, lead(valid_from) OVER (PARTITION BY ID_RigheOrdini ORDER BY valid_from) AS valid_to, FlagReso, is_deleted
FROM changed
"""

# All subsets of an order's subcategories, each a number whose bits choose members.
RETURNED_TOGETHER = f"""
WITH lines AS (
  SELECT {_ORDER_NO} AS order_no, upper(trim(p.Micro, e' \\t\\r\\n\\f\\x0b')) AS sub, FlagReso
  FROM {_LINES} l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini JOIN product_hier p ON l.Articolo_ID = p.Articolo_ID
  WHERE {_VALID} AND sub <> ''
),
orders AS (
  SELECT order_no, list_sort(list(DISTINCT sub)) AS held, list_sort(coalesce(list(DISTINCT sub) FILTER (WHERE FlagReso = 1), [])) AS returned
  FROM lines GROUP BY 1
),
total AS (SELECT count(*) AS n FROM orders WHERE len(returned) > 0),
sets AS (
  SELECT list_filter(returned, lambda x, i: (bits >> (i - 1)) & 1 = 1) AS items, count(*) AS returned_orders
  FROM (SELECT returned, unnest(range(1, (1 << len(returned))::BIGINT)) AS bits FROM orders) GROUP BY 1
),
frequent AS (
  SELECT items, returned_orders, n, (SELECT count(*) FROM orders o WHERE list_has_all(o.held, s.items)) AS held_orders,
         (SELECT product(one.returned_orders / n) FROM sets one WHERE len(one.items) = 1 AND list_contains(s.items, one.items[1])) AS chance
  FROM sets s, total WHERE returned_orders * 1000 >= n AND len(items) > 1
)
SELECT array_to_string(items, ' + ') AS subcategories, returned_orders, held_orders,
       returned_orders / held_orders AS return_rate, returned_orders / n / chance AS lift
FROM frequent
"""

SESSION_TABLE = f"""
SELECT fullVisitorId, visitId, visitNumber, visitStartTime, try_strptime(date, '%Y%m%d')::DATE AS date, first_shard, {_LOGIN_ID} AS customer_id,
       channelGrouping, device.deviceCategory AS device_category, device.browser AS browser, geoNetwork.country AS country,
       totals.pageviews AS pageviews, totals.transactionRevenue AS revenue_micros,
       len(list_filter(hits, lambda h: h.type = 'EVENT' AND h.eventInfo.eventAction = 'zoom_open')) AS zoom_count,
       len(list_filter(hits, lambda h: h.type = 'EVENT' AND h.eventInfo.eventAction = 'return_policy_open')) AS policy_count
FROM (SELECT * EXCLUDE (shard), min(shard) AS first_shard FROM web_sessions GROUP BY ALL)
"""
