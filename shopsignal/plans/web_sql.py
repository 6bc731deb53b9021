"""Reference SQL (DuckDB dialect) for the web jobs, used by the tests as an
independent statement of each result. Tables are views under their own names."""

# Sessions counted once: rows equal in every column but the shard.
_DISTINCT_SESSIONS = "SELECT DISTINCT * EXCLUDE (shard) FROM web_sessions"

# Greatest lower-cased value of custom dimension 48, empty as NULL.
_LOGIN_ID = (
    "nullif(list_max(list_transform(list_filter(customDimensions, lambda e: e.index = 48), "
    "lambda e: lower(e.value))), '')"
)

SESSION_TRANSACTIONS = f"""
SELECT fullVisitorId AS id, visitId, visitStartTime,
       totals.transactionRevenue / 1000000.0 AS payment,
       try_strptime(date, '%Y%m%d')::DATE AS date
FROM ({_DISTINCT_SESSIONS}) s
WHERE totals.transactionRevenue > 0
"""

IDENTIFIED_TRANSACTIONS = f"""
SELECT * FROM (
  SELECT {_LOGIN_ID} AS id, fullVisitorId, visitId,
         totals.transactionRevenue / 1000000.0 AS payment,
         try_strptime(date, '%Y%m%d')::DATE AS date
  FROM ({_DISTINCT_SESSIONS}) s
  WHERE totals.transactionRevenue > 0
) WHERE id IS NOT NULL
"""

CUSTOM_DIMENSION_VALUE = """
SELECT fullVisitorId, visitId, shard,
       list_max(list_transform(list_filter(customDimensions, lambda e: e.index = 48), lambda e: e.value)) AS value,
       len(list_filter(customDimensions, lambda e: e.index = 48))::INT AS n_entries
FROM web_sessions
"""


def _identified_metrics(shard_filter: str) -> str:
    return f"""
    t AS (
      SELECT {_LOGIN_ID} AS id, totals.transactionRevenue AS micros,
             try_strptime(date, '%Y%m%d')::DATE AS date
      FROM (SELECT DISTINCT * EXCLUDE (shard) FROM web_sessions WHERE {shard_filter}) s
      WHERE totals.transactionRevenue > 0
    ),
    m AS (
      SELECT id, max(date) AS last_date, count(*) AS frequency, sum(micros) / 1000000.0 AS monetary
      FROM t WHERE id IS NOT NULL GROUP BY id
    ),
    rm AS (
      SELECT id, last_date, (max(last_date) OVER () - last_date)::INT AS recency_days,
             frequency, monetary, count(*) OVER () AS n,
             rank() OVER (ORDER BY last_date) - 1 AS c_r,
             rank() OVER (ORDER BY frequency) - 1 AS c_f,
             rank() OVER (ORDER BY monetary) - 1 AS c_m
      FROM m
    )"""


def _scores(shard_filter: str, k: int = 5) -> str:
    return f"""
    WITH {_identified_metrics(shard_filter)},
    scores AS (
      SELECT id, last_date, recency_days, frequency, monetary,
             (1 + ({k} * c_r) // n)::INT AS r_class,
             (1 + ({k} * c_f) // n)::INT AS f_class,
             (1 + ({k} * c_m) // n)::INT AS m_class
      FROM rm
    )"""


_WEEK = "shard BETWEEN '20170901' AND '20170907'"

RFM_BY_CUSTOMER = _scores(_WEEK) + " SELECT * FROM scores"

RFM_METRICS = (
    "WITH "
    + _identified_metrics("TRUE")
    + " SELECT id, last_date, recency_days, frequency, monetary FROM rm"
)

RFM_TOP_CUSTOMERS = _scores(_WEEK) + """
SELECT (row_number() OVER (ORDER BY f_class DESC, m_class DESC, id))::INT AS rank, *
FROM scores ORDER BY f_class DESC, m_class DESC, id LIMIT 6
"""

RFM_PREVIEW = _scores(_WEEK) + " SELECT * FROM scores ORDER BY id LIMIT 6"

RFM_SEGMENT_COUNTS = _scores(_WEEK) + """
SELECT r_class, f_class, m_class, count(*) AS customers, sum(frequency)::BIGINT AS frequency,
       sum(monetary) AS monetary
FROM scores GROUP BY ALL
"""

RFM_BY_COOKIE = """
WITH t AS (
  SELECT fullVisitorId AS id, totals.transactionRevenue AS micros,
         try_strptime(date, '%Y%m%d')::DATE AS date
  FROM (SELECT DISTINCT * EXCLUDE (shard) FROM web_sessions
        WHERE shard BETWEEN '20170101' AND '20170831') s
  WHERE totals.transactionRevenue > 0
),
m AS (
  SELECT id, max(date) AS last_date, count(*) AS frequency, sum(micros) / 1000000.0 AS monetary
  FROM t GROUP BY id
),
rm AS (
  SELECT *, (max(last_date) OVER () - last_date)::INT AS recency_days, count(*) OVER () AS n,
         rank() OVER (ORDER BY last_date) - 1 AS c_r,
         rank() OVER (ORDER BY frequency) - 1 AS c_f,
         rank() OVER (ORDER BY monetary) - 1 AS c_m
  FROM m
)
SELECT id, last_date, recency_days, frequency, monetary,
       (1 + (5 * c_r) // n)::INT AS r_class, (1 + (5 * c_f) // n)::INT AS f_class,
       (1 + (5 * c_m) // n)::INT AS m_class
FROM rm
"""

# Breaks: the smallest value v with at least j/k of the customers at or below v.
RFM_BREAKS = (
    "WITH "
    + _identified_metrics("TRUE")
    + """,
    js AS (SELECT unnest(range(1, 5)) AS j),
    vals AS (
      SELECT 'last_date' AS metric, last_date AS d, NULL::DOUBLE AS x,
             count(*) OVER (ORDER BY last_date) AS cum, n FROM rm
      UNION ALL
      SELECT 'frequency', NULL::DATE, frequency::DOUBLE, count(*) OVER (ORDER BY frequency), n FROM rm
      UNION ALL
      SELECT 'monetary', NULL::DATE, monetary, count(*) OVER (ORDER BY monetary), n FROM rm
    )
    SELECT metric, j::INT AS j, min(d) AS break_date, min(x) AS break_number
    FROM vals, js
    WHERE cum * 5 >= j * n
    GROUP BY metric, j
    """
)

DAILY_WEB_REVENUE = f"""
SELECT try_strptime(date, '%Y%m%d')::DATE AS date,
       count(*) AS sessions,
       count(DISTINCT fullVisitorId) AS visitors,
       count(*) FILTER (WHERE totals.transactionRevenue > 0) AS purchases,
       count(*) FILTER (WHERE totals.transactionRevenue > 0 AND {_LOGIN_ID} IS NOT NULL)
         AS identified_purchases,
       coalesce(sum(totals.transactionRevenue) FILTER (WHERE totals.transactionRevenue > 0), 0)
         / 1000000.0 AS revenue
FROM ({_DISTINCT_SESSIONS}) s
GROUP BY 1
"""

REVENUE_BY_CHANNEL_MONTH = f"""
SELECT channelGrouping, device.deviceCategory AS deviceCategory,
       date_trunc('month', try_strptime(date, '%Y%m%d'))::DATE AS month,
       count(*) AS sessions,
       count(*) FILTER (WHERE totals.transactionRevenue > 0) AS purchases,
       (count(*) FILTER (WHERE totals.transactionRevenue > 0)) / count(*) AS conversion,
       coalesce(sum(totals.transactionRevenue) FILTER (WHERE totals.transactionRevenue > 0), 0)
         / 1000000.0 AS revenue
FROM ({_DISTINCT_SESSIONS}) s
GROUP BY ALL
"""

# Sessions reaching each funnel stage per channel and month; a product page is a
# page hit whose path section after the language is "product".
SESSION_FUNNEL = f"""
WITH flags AS (
  SELECT channelGrouping,
         date_trunc('month', try_strptime(date, '%Y%m%d'))::DATE AS month,
         coalesce(len(list_filter(hits, lambda h: h.type = 'PAGE'
                  AND split_part(h.page.pagePath, '/', 3) = 'product')) > 0, false) AS product,
         coalesce(len(list_filter(hits, lambda h: h.type = 'EVENT'
                  AND h.eventInfo.eventAction = 'zoom_open')) > 0, false) AS zoom,
         coalesce(len(list_filter(hits, lambda h: h.type = 'EVENT'
                  AND h.eventInfo.eventAction = 'return_policy_open')) > 0, false) AS policy,
         coalesce(totals.transactionRevenue > 0, false) AS purchase
  FROM ({_DISTINCT_SESSIONS}) s
)
SELECT channelGrouping, month, count(*) AS sessions,
       count(*) FILTER (WHERE product) AS product_sessions,
       count(*) FILTER (WHERE zoom) AS zoom_sessions,
       count(*) FILTER (WHERE policy) AS policy_sessions,
       count(*) FILTER (WHERE purchase) AS purchase_sessions,
       count(*) FILTER (WHERE product) / count(*) AS product_share,
       count(*) FILTER (WHERE zoom) / count(*) AS zoom_share,
       count(*) FILTER (WHERE policy) / count(*) AS policy_share,
       count(*) FILTER (WHERE purchase) / count(*) AS purchase_share
FROM flags
GROUP BY ALL
"""
