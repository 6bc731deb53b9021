"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs:
after the whole input has streamed through, each equals a batch result."""

from shopsignal.plans.customers_sql import BEHAVIOUR_COUNTS, _LOGIN_ID, _SESSION_ROW
from shopsignal.plans.quality_sql import ORDER_ROWS_UPSERT
from shopsignal.plans.web_sql import DAILY_WEB_REVENUE, _identified_metrics

STREAMING_SESSION_TRANSACTIONS = f"""
SELECT any_value(fullVisitorId) AS fullVisitorId, any_value(visitId) AS visitId,
       any_value({_LOGIN_ID}) AS customer_id,
       any_value(totals.transactionRevenue) / 1000000.0 AS payment,
       any_value(try_strptime(date, '%Y%m%d')::DATE) AS date, min(shard) AS first_shard
FROM web_sessions
WHERE totals.transactionRevenue > 0
GROUP BY {_SESSION_ROW}
"""

STREAMING_CUSTOMER_RFM_METRICS = (
    "WITH " + _identified_metrics("TRUE") + " SELECT id, last_date, frequency, monetary FROM m"
)

STREAMING_DAILY_REVENUE = f"SELECT date, purchases, revenue FROM ({DAILY_WEB_REVENUE})"

STREAMING_BEHAVIOUR_COUNTS = BEHAVIOUR_COUNTS

STREAMING_ORDER_ROWS_UPSERT = ORDER_ROWS_UPSERT
