"""Reference SQL (DuckDB dialect) for the deterministic return-model jobs."""

from shopsignal.plans.store_sql import _LINE_FEATURES, _HISTORY
from shopsignal.plans.customers_sql import BEHAVIOUR_COUNTS

_TRAINING = (
    "WITH "
    + _LINE_FEATURES
    + ", "
    + _HISTORY.replace("plines AS", "hplines AS").replace("FROM plines", "FROM hplines")
    .replace(" p AS (", " hp AS (").replace("FROM p WHERE", "FROM hp WHERE")
    + f""",
    hist AS (
      SELECT order_no AS h_order_no, arg_min_null(order_seq, (order_seq, customer_id, order_date, promo, device)) AS order_seq,
             arg_min_null(device, (order_seq, customer_id, order_date, promo, device)) AS device,
             arg_min_null((order_date - previous_date)::INT, (order_seq, customer_id, order_date, promo, device)) AS days_since_last,
             arg_min_null((order_date - first_date)::INT, (order_seq, customer_id, order_date, promo, device)) AS days_since_first,
             arg_min_null(prior_returns, (order_seq, customer_id, order_date, promo, device)) AS prior_returns
      FROM seq GROUP BY 1
    ),
    beh AS ({BEHAVIOUR_COUNTS}),
    training AS (
      SELECT f.ID_RigheOrdini, f.order_date, f.order_no, f.product_code, f.FlagReso AS is_returned, f.Nazioni_ID,
             f.OrderValue, f.Macro, f.item_gender, f.user_gender,
             CASE WHEN f.user_gender IN (' ', 'N') THEN 'unknown'
                  WHEN f.user_gender IS NULL OR f.item_gender IS NULL THEN NULL
                  WHEN f.user_gender = f.item_gender THEN 'yes' ELSE 'no' END AS gender_match,
             f.TipoSpedizione_ID_Cliente, f.PaymentType_ID, f.Freeshipping_ID, f.FlagRegalo,
             1 - f.OrderValue / nullif(f.PotentialOrderValue, 0) AS discount,
             h.order_seq, h.days_since_last, h.days_since_first,
             CASE WHEN h.h_order_no IS NULL THEN NULL WHEN h.order_seq = 1 THEN 1 ELSE 0 END AS is_first_order,
             f.basket_size, f.TipoUtenti_ID, f.has_repeat_product, h.prior_returns,
             CASE WHEN h.prior_returns > 0 THEN 1 WHEN h.prior_returns = 0 THEN 0 END AS has_prior_return,
             h.device, b.zoomOpenCount, b.returnPolicyCount
      FROM features f
      LEFT JOIN hist h ON f.order_no = h.h_order_no
      LEFT JOIN beh b ON f.customer_id = b.emailHashed AND f.order_no = b.transactionId
    )"""
)

RETURN_TRAINING_TABLE = _TRAINING + " SELECT * FROM training"

MODEL_FRAME_ENCODING = (
    _TRAINING
    + """,
    v AS (
      SELECT DISTINCT c.column_name, c.value FROM training,
      LATERAL (VALUES
        ('Nazioni_ID', Nazioni_ID::VARCHAR), ('Macro', Macro), ('item_gender', item_gender),
        ('user_gender', user_gender), ('gender_match', gender_match),
        ('TipoSpedizione_ID_Cliente', TipoSpedizione_ID_Cliente::VARCHAR), ('PaymentType_ID', PaymentType_ID::VARCHAR),
        ('Freeshipping_ID', Freeshipping_ID::VARCHAR), ('FlagRegalo', FlagRegalo::VARCHAR),
        ('is_first_order', is_first_order::VARCHAR), ('TipoUtenti_ID', TipoUtenti_ID::VARCHAR),
        ('device', device::VARCHAR)
      ) AS c(column_name, value)
    )
    SELECT column_name, value,
           (CASE WHEN value IS NULL THEN count(value) OVER (PARTITION BY column_name)
                 ELSE row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C" NULLS LAST) - 1 END)::INT
             AS code
    FROM v"""
)

# Seeded order key: first 15 hex digits of md5(seed:salt:key) as an integer.
STRATIFIED_SPLIT = (
    _TRAINING
    + """,
    r AS (
      SELECT ID_RigheOrdini, is_returned,
             row_number() OVER (PARTITION BY is_returned ORDER BY
               ('0x' || substr(md5('1234:split:' || ID_RigheOrdini::VARCHAR), 1, 15))::BIGINT, ID_RigheOrdini) AS pos,
             count(*) OVER (PARTITION BY is_returned) AS n
      FROM training WHERE is_returned IS NOT NULL
    )
    SELECT ID_RigheOrdini, is_returned, pos <= ceil(n * 9 / 10) AS is_train FROM r"""
)

CLASS_BALANCE_WEIGHTS = (
    _TRAINING
    + """,
    c AS (SELECT is_returned, ceil(count(*) * 9 / 10)::BIGINT AS train_rows FROM training
          WHERE is_returned IS NOT NULL GROUP BY 1)
    SELECT is_returned, train_rows, (SELECT sum(train_rows) FROM c) / (2.0 * train_rows) AS weight FROM c"""
)

_SCORED = """
scored AS (
  SELECT 1 - l.OrderValue / nullif(l.PotentialOrderValue, 0) AS score, l.FlagReso AS label
  FROM (SELECT DISTINCT * FROM order_rows) l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
  WHERE h.Stato IS NOT NULL AND h.Stato <> '7'
    AND l.FlagReso IS NOT NULL AND 1 - l.OrderValue / nullif(l.PotentialOrderValue, 0) IS NOT NULL
)"""

ROC_AUC = f"""
WITH {_SCORED},
p AS (SELECT score FROM scored WHERE label = 1),
n AS (SELECT score FROM scored WHERE label = 0)
SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives,
       (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
        FROM p, n) / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) AS auc
"""

THRESHOLD_MAX_F1 = f"""
WITH {_SCORED},
t AS (SELECT DISTINCT score AS threshold FROM scored),
m AS (
  SELECT t.threshold,
         count(*) FILTER (WHERE s.score >= t.threshold AND s.label = 1) AS tp,
         count(*) FILTER (WHERE s.score >= t.threshold AND s.label = 0) AS fp,
         count(*) FILTER (WHERE s.score < t.threshold AND s.label = 1) AS fn
  FROM t, scored s GROUP BY 1
),
f AS (
  SELECT *, tp / (tp + fp) AS precision, tp / nullif(tp + fn, 0) AS recall,
         2.0 * tp / (2 * tp + fp + fn) AS f1 FROM m
)
SELECT *, threshold = (SELECT threshold FROM f ORDER BY f1 DESC, threshold DESC LIMIT 1) AS is_best FROM f
"""

BEHAVIOUR_RETURN_RATES = (
    _TRAINING
    + """
    SELECT CASE WHEN zoomOpenCount IS NULL THEN 'none' WHEN zoomOpenCount >= 4 THEN '4+'
                ELSE zoomOpenCount::VARCHAR END AS zoom_bucket,
           CASE WHEN returnPolicyCount IS NOT NULL THEN returnPolicyCount > 0 END AS policy_viewed,
           count(*) AS lines, count(is_returned) AS flagged_lines,
           count(*) FILTER (WHERE is_returned = 1) AS returned_lines,
           (count(*) FILTER (WHERE is_returned = 1)) / nullif(count(is_returned), 0) AS return_rate
    FROM training GROUP BY 1, 2"""
)
