"""DuckDB SQL stating the expected results for the table-change jobs and the text export, with defaults."""

ARCHIVE_OLD_DEALS_SQL = """
SELECT *, CASE WHEN order_date < DATE '2023-01-01' THEN 'archive' ELSE 'live' END AS destination
FROM won_deals
"""

REASSIGN_DEALS_TO_LEAD_OWNER_SQL = """
WITH l AS (SELECT DISTINCT cust_id, sp_assigned FROM leads WHERE sp_assigned IS NOT NULL)
SELECT d.cust_id, d.cust_name, coalesce(l.sp_assigned, d.sp_assigned) AS sp_assigned, d.category,
       d.order_date, d.sales_amt,
       coalesce(l.sp_assigned, d.sp_assigned) IS DISTINCT FROM d.sp_assigned AS changed
FROM won_deals d LEFT JOIN l ON d.cust_id = l.cust_id
"""

DELETE_CREDIT_NOTES_SQL = "SELECT * FROM won_deals WHERE NOT coalesce(sales_amt < 0, false)"

STAFF_EXPORT_TSV_SQL = "SELECT * FROM staff"

RELINK_DEALS_BY_NAME_SQL = """
WITH l AS (SELECT DISTINCT cust_id, strip_accents(lower(trim(cust_name, ' '))) AS name FROM leads)
SELECT l.cust_id, d.cust_name, d.sp_assigned, d.category, d.order_date, d.sales_amt
FROM won_deals d JOIN l ON strip_accents(lower(trim(d.cust_name, ' '))) = l.name
"""

DEAL_CHANGE_LOG_SQL = """
WITH owners AS (SELECT DISTINCT cust_id, sp_assigned AS owner FROM leads WHERE sp_assigned IS NOT NULL),
new_deals AS (
  SELECT cust_id, cust_name, coalesce(owner, sp_assigned) AS sp_assigned, category, order_date, sales_amt
  FROM won_deals LEFT JOIN owners USING (cust_id) WHERE sales_amt IS NULL OR sales_amt >= 0),
old_deals AS (SELECT cust_id, cust_name, sp_assigned, category, order_date, sales_amt FROM won_deals)
SELECT 'removed' AS change, * FROM (SELECT * FROM old_deals EXCEPT ALL SELECT * FROM new_deals)
UNION ALL SELECT 'added', * FROM (SELECT * FROM new_deals EXCEPT ALL SELECT * FROM old_deals)"""
