"""Reference SQL (DuckDB dialect) for the segment report."""

from shopsignal.plans.store_sql import CUSTOMER_RETURN_PROFILE
from shopsignal.plans.web_sql import _scores

RFM_SEGMENT_RETURN_RATES = (
    _scores("TRUE")
    + f""",
    prof AS ({CUSTOMER_RETURN_PROFILE})
    SELECT f_class, m_class, count(*) AS customers, count(p.customer_id) AS matched,
           coalesce(sum(p.flagged_lines), 0)::BIGINT AS flagged_lines,
           coalesce(sum(p.returned_lines), 0)::BIGINT AS returned_lines,
           sum(p.returned_lines) / nullif(sum(p.flagged_lines), 0) AS return_rate
    FROM scores s LEFT JOIN prof p ON s.id = p.customer_id
    GROUP BY 1, 2"""
)
