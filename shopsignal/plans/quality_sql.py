"""Reference SQL (DuckDB dialect) for the data-quality and change-feed jobs."""

_LINES = "(SELECT DISTINCT * FROM order_rows)"


def _orphans(fk: str, table: str, pk: str) -> str:
    return f"""
    SELECT '{fk}' AS fk_column,
           count(*) FILTER (WHERE l.{fk} IS NULL) AS lines_null,
           count(*) FILTER (WHERE l.{fk} IS NOT NULL AND d.k IS NULL) AS lines_orphan,
           count(DISTINCT l.{fk}) FILTER (WHERE l.{fk} IS NOT NULL AND d.k IS NULL) AS orphan_keys
    FROM {_LINES} l LEFT JOIN (SELECT DISTINCT {pk} AS k FROM {table}) d ON l.{fk} = d.k"""


STAR_ORPHAN_KEYS = " UNION ALL ".join(
    _orphans(*x)
    for x in (
        ("Ordini_ID", "order_heads", "ID_Ordini"),
        ("Articolo_ID", "product_hier", "Articolo_ID"),
        ("Divisione_Acquisto_ID", "divisions", "ID_Divisione"),
        ("Data_ID", "calendar_days", "ID_Data"),
        ("Utenti_ID", "shop_users", "ID_Utenti"),
        ("Sesso_ID", "genders", "ID_Sesso"),
    )
)

ORDER_ROWS_VALIDATION = f"""
WITH r AS (
  SELECT l.ID_RigheOrdini, list_sort(list_filter([
      CASE WHEN l.Codice12 IS NULL OR length(trim(l.Codice12, ' ')) <> 12 THEN 'bad_sku' END,
      CASE WHEN l.OrderValue IS NULL THEN 'no_paid' END,
      CASE WHEN l.PotentialOrderValue IS NULL OR l.PotentialOrderValue <= 0 THEN 'zero_list' END,
      CASE WHEN l.FlagReso IS NULL THEN 'no_flag' END,
      CASE WHEN l.Data_ID IS NULL OR l.Data_ID NOT IN (SELECT ID_Data FROM calendar_days) THEN 'no_date' END,
      CASE WHEN l.Ordini_ID NOT IN (SELECT ID_Ordini FROM order_heads) THEN 'no_order' END,
      CASE WHEN l.Utenti_ID NOT IN (SELECT ID_Utenti FROM shop_users) THEN 'no_user' END,
      CASE WHEN l.Articolo_ID NOT IN (SELECT Articolo_ID FROM product_hier) THEN 'no_product' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM {_LINES} l
)
SELECT ID_RigheOrdini, len(reasons) = 0 AS is_valid, reasons FROM r
"""

_DECIDING = """
dec AS (
  SELECT ID_RigheOrdini, arg_max_null(Operazione, (DataAggiornamento, CASE WHEN Operazione = 'D' THEN 1 ELSE 0 END,
                                              coalesce(FlagReso, -2147483648))) AS op,
         arg_max_null(FlagReso, (DataAggiornamento, CASE WHEN Operazione = 'D' THEN 1 ELSE 0 END,
                            coalesce(FlagReso, -2147483648))) AS flag
  FROM order_row_changes GROUP BY 1
),
cur AS (
  SELECT l.* REPLACE (coalesce(d.flag, l.FlagReso) AS FlagReso)
  FROM (SELECT DISTINCT * FROM order_rows) l LEFT JOIN dec d USING (ID_RigheOrdini)
  WHERE d.op IS NULL OR d.op <> 'D'
)"""

ORDER_ROWS_UPSERT = "WITH " + _DECIDING + " SELECT * FROM cur"

RETURN_RATE_CURRENT_BY_MONTH = (
    "WITH "
    + _DECIDING
    + """,
    m AS (
      SELECT 'e' AS src, date_trunc('month', c.Data)::DATE AS month, l.FlagReso
      FROM (SELECT DISTINCT * FROM order_rows) l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
      JOIN calendar_days c ON l.Data_ID = c.ID_Data WHERE h.Stato IS NOT NULL AND h.Stato <> '7'
      UNION ALL
      SELECT 'c', date_trunc('month', c.Data)::DATE, l.FlagReso
      FROM cur l JOIN order_heads h ON l.Ordini_ID = h.ID_Ordini
      JOIN calendar_days c ON l.Data_ID = c.ID_Data WHERE h.Stato IS NOT NULL AND h.Stato <> '7'
    )
    SELECT month, count(*) FILTER (WHERE src = 'c') AS current_lines,
           (count(*) FILTER (WHERE src = 'e' AND FlagReso = 1))
             / nullif(count(FlagReso) FILTER (WHERE src = 'e'), 0) AS extract_rate,
           (count(*) FILTER (WHERE src = 'c' AND FlagReso = 1))
             / nullif(count(FlagReso) FILTER (WHERE src = 'c'), 0) AS current_rate
    FROM m GROUP BY 1"""
)

ORDER_STAR_EXTRACT = """
SELECT 'order_rows' AS table_name, count(*) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_rows)) AS rows_written,
       count(*) FILTER (WHERE ID_RigheOrdini IS NULL) AS null_keys FROM order_rows
UNION ALL SELECT 'order_heads', count(*), count(*), count(*) FILTER (WHERE ID_Ordini IS NULL) FROM order_heads
UNION ALL SELECT 'shop_users', count(*), count(*), count(*) FILTER (WHERE ID_Utenti IS NULL) FROM shop_users
UNION ALL SELECT 'product_hier', count(*), count(*), count(*) FILTER (WHERE Articolo_ID IS NULL) FROM product_hier
UNION ALL SELECT 'divisions', count(*), count(*), count(*) FILTER (WHERE ID_Divisione IS NULL) FROM divisions
UNION ALL SELECT 'calendar_days', count(*), count(*), count(*) FILTER (WHERE ID_Data IS NULL) FROM calendar_days
UNION ALL SELECT 'genders', count(*), count(*), count(*) FILTER (WHERE ID_Sesso IS NULL) FROM genders
"""
