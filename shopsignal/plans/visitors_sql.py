"""Reference SQL (DuckDB dialect) for the visitor jobs, used by the tests as an
independent statement of each result. Tables are views under their own names."""

from shopsignal.plans.store_sql import _LINES, _VALID
from shopsignal.plans.web_sql import _DISTINCT_SESSIONS, _LOGIN_ID

CHANNEL_ATTRIBUTION = f"""
WITH s AS (
  SELECT row_number() OVER () AS n, {_LOGIN_ID} AS id, visitStartTime AS at, channelGrouping AS channel,
         totals.transactionRevenue / 1000000.0 AS payment
  FROM ({_DISTINCT_SESSIONS})
),
touches AS (
  SELECT p.n, p.payment, t.channel, t.n = p.n AS own, count(*) OVER (PARTITION BY p.n) AS touches
  FROM s p JOIN s t ON p.id = t.id AND t.at BETWEEN p.at - 30 * 86400 AND p.at
  WHERE p.payment > 0
)
SELECT channel AS channelGrouping, count(*) FILTER (WHERE own) AS purchases,
       coalesce(sum(payment) FILTER (WHERE own), 0) AS revenue,
       count(DISTINCT n) FILTER (WHERE NOT own) AS assisted_purchases, sum(payment / touches) AS shared_revenue
FROM touches GROUP BY 1
"""

PRODUCT_FUNNEL = f"""
WITH s AS (SELECT row_number() OVER () AS n, fullVisitorId, hits FROM ({_DISTINCT_SESSIONS})),
h AS (SELECT n, fullVisitorId, unnest(hits) AS hit FROM s),
v AS (
  SELECT regexp_extract(hit.page.pagePath, '/product/([^/]{{10}})\\.html\\z', 1) AS product_code,
         count(DISTINCT n) AS view_sessions, count(DISTINCT fullVisitorId) AS visitors
  FROM h WHERE hit.type = 'PAGE' GROUP BY 1
),
o AS (
  SELECT substring(l.Codice12, 1, 10) AS product_code, count(*) AS lines, count(FlagReso) AS flagged_lines,
         count(*) FILTER (WHERE FlagReso = 1) AS returned_lines
  FROM {_LINES} l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
  WHERE {_VALID} AND l.Codice12 IS NOT NULL GROUP BY 1
)
SELECT product_code, coalesce(view_sessions, 0), coalesce(visitors, 0), coalesce(lines, 0),
       coalesce(flagged_lines, 0), coalesce(returned_lines, 0),
       CASE WHEN view_sessions > 0 THEN coalesce(lines, 0) / view_sessions END AS lines_per_view,
       returned_lines / nullif(flagged_lines, 0) AS return_rate
FROM (SELECT * FROM v WHERE product_code <> '') FULL JOIN o USING (product_code)
"""

TEST_CELL_COMPARISON = f"""
WITH s AS (
  SELECT fullVisitorId, totals.transactionRevenue AS micros,
         list_filter(customDimensions, lambda e: e.index = 12 AND e.value <> '') AS cells
  FROM ({_DISTINCT_SESSIONS})
),
v AS (
  SELECT fullVisitorId, min(list_min(list_transform(cells, lambda e: e.value))) AS cell,
         coalesce(sum(micros) FILTER (WHERE micros > 0), 0) / 1000000.0 AS revenue
  FROM s WHERE len(cells) > 0 GROUP BY 1
  HAVING min(list_min(list_transform(cells, lambda e: e.value)))
         = max(list_max(list_transform(cells, lambda e: e.value)))
),
c AS (
  SELECT cell, count(*) AS n, count(*) FILTER (WHERE revenue > 0) AS b, avg(revenue) AS m, var_samp(revenue) AS v
  FROM v GROUP BY 1
),
z AS (SELECT cell AS cell0, n AS n0, b AS b0, m AS m0, v AS v0, b / n AS p0 FROM c ORDER BY cell LIMIT 1)
SELECT cell, n, b, b / n, m,
       CASE WHEN cell <> cell0 THEN (b / n - p0)
         / nullif(sqrt((b + b0) / (n + n0) * (1 - (b + b0) / (n + n0)) * (1 / n + 1 / n0)), 0) END,
       CASE WHEN cell <> cell0 THEN (m - m0) / nullif(sqrt(v / n + v0 / n0), 0) END
FROM c, z
"""

RFM_CLASS_TRANSITIONS = f"""
WITH t AS (
  SELECT {_LOGIN_ID} AS id, totals.transactionRevenue AS micros, try_strptime(date, '%Y%m%d')::DATE AS date
  FROM ({_DISTINCT_SESSIONS}) WHERE totals.transactionRevenue > 0
),
q AS (SELECT DISTINCT date_trunc('quarter', date)::DATE AS period FROM t WHERE id IS NOT NULL AND date IS NOT NULL),
m AS (
  SELECT period, id, max(date) AS last_date, count(*) AS frequency, sum(micros) AS micros
  FROM q JOIN t ON t.date < period + INTERVAL 3 MONTH WHERE id IS NOT NULL GROUP BY 1, 2
),
c AS (
  SELECT period, id, dense_rank() OVER (ORDER BY period) AS nth,
         1 + 5 * (rank() OVER (PARTITION BY period ORDER BY last_date) - 1) // count(*) OVER (PARTITION BY period) AS r,
         1 + 5 * (rank() OVER (PARTITION BY period ORDER BY frequency) - 1) // count(*) OVER (PARTITION BY period) AS f,
         1 + 5 * (rank() OVER (PARTITION BY period ORDER BY micros) - 1) // count(*) OVER (PARTITION BY period) AS m
  FROM m
)
SELECT b.period, a.r::INT, a.f::INT, a.m::INT, b.r::INT, b.f::INT, b.m::INT, count(*) AS customers
FROM c b LEFT JOIN c a ON a.id = b.id AND a.nth = b.nth - 1
WHERE b.nth > 1 GROUP BY ALL
"""
