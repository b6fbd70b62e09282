"""DuckDB SQL stating the expected results for the warehouse layers, used to test the Spark jobs.

The raw tables are views named after the tables.  The load time and as-of date
are the defaults of ``stratum.plans.warehouse``.  ``WAREHOUSE_CTES`` defines
every silver and gold table as a common table expression so that report SQL can
start from the gold layer with ``WITH {WAREHOUSE_CTES} SELECT ...``.
"""

LOAD_TS_SQL = "TIMESTAMP '2025-01-01 00:00:00'"
AS_OF_SQL = "DATE '2025-01-01'"


def _yyyymmdd(col: str) -> str:
    return (f"CASE WHEN {col} > 0 AND length(CAST({col} AS VARCHAR)) = 8 "
            f"THEN CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END")


WAREHOUSE_CTES = f"""
silver_customers AS (
  SELECT cust_id, cust_key, trim(cust_firstname, ' ') AS cust_firstname,
         trim(cust_lastname, ' ') AS cust_lastname,
         CASE upper(trim(cust_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'NA' END AS cust_marital_status,
         CASE upper(trim(cust_gender, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'NA' END AS cust_gender,
         cust_create_date, {LOAD_TS_SQL} AS dwh_create_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY cust_create_date DESC NULLS LAST,
              cust_key ASC NULLS LAST, cust_firstname ASC NULLS LAST, cust_lastname ASC NULLS LAST,
              cust_marital_status ASC NULLS LAST, cust_gender ASC NULLS LAST) AS rn
    FROM crm_cust_info WHERE cust_id IS NOT NULL AND cust_id <> 0) t
  WHERE rn = 1
),
silver_products AS (
  SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
         substring(prd_key, 7) AS prd_key, prd_nm, prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'NA' END AS prd_line,
         CAST(prd_start_dt AS DATE) AS prd_start_dt,
         CAST(lead(CAST(prd_start_dt AS DATE)) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id)
              - INTERVAL 1 DAY AS DATE) AS prd_end_dt,
         {LOAD_TS_SQL} AS dwh_create_date
  FROM crm_prd_info
),
silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         {_yyyymmdd('sls_order_dt')} AS sls_order_dt,
         {_yyyymmdd('sls_ship_dt')} AS sls_ship_dt,
         {_yyyymmdd('sls_due_dt')} AS sls_due_dt,
         CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                        OR sls_sales <> sls_quantity * abs(sls_price)
                   THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
         sls_quantity,
         CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                   THEN round(CAST(sls_sales AS DOUBLE) / nullif(sls_quantity, 0))
                   ELSE sls_price END AS INTEGER) AS sls_price,
         {LOAD_TS_SQL} AS dwh_create_date
  FROM crm_sales_details
),
silver_erp_customers AS (
  SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate > {AS_OF_SQL} THEN NULL ELSE bdate END AS bdate,
         CASE upper(trim(replace(gen, chr(13), ''), ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
              WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'NA' END AS gen,
         {LOAD_TS_SQL} AS dwh_create_date
  FROM erp_cust_az12
),
silver_locations AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN cntry IS NULL OR replace(replace(cntry, ' ', ''), chr(13), '') = '' THEN 'NA'
              WHEN upper(replace(replace(cntry, ' ', ''), chr(13), '')) = 'DE' THEN 'Germany'
              WHEN upper(replace(replace(cntry, ' ', ''), chr(13), '')) IN ('US', 'USA', 'UNITEDSTATES') THEN 'United States'
              WHEN upper(replace(replace(cntry, ' ', ''), chr(13), '')) = 'UNITEDKINGDOM' THEN 'United Kingdom'
              ELSE trim(replace(cntry, chr(13), ''), ' ') END AS cntry,
         {LOAD_TS_SQL} AS dwh_create_date
  FROM erp_loc_a101
),
silver_categories AS (
  SELECT id, cat, subcat, trim(replace(maintenance, chr(13), ''), ' ') AS maintenance,
         {LOAD_TS_SQL} AS dwh_create_date
  FROM erp_px_cat_g1v2
),
erp_one AS (
  SELECT cid, bdate, gen FROM (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY bdate DESC NULLS LAST, gen DESC NULLS LAST) AS rn
    FROM silver_erp_customers) t WHERE rn = 1
),
loc_one AS (
  SELECT cid, max(cntry) AS cntry FROM silver_locations GROUP BY cid
),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY c.cust_id) AS BIGINT) AS customer_key,
         c.cust_id AS customer_id, c.cust_key AS customer_number,
         c.cust_firstname AS first_name, c.cust_lastname AS last_name,
         l.cntry AS country, c.cust_marital_status AS marital_status,
         CASE WHEN c.cust_gender <> 'NA' THEN c.cust_gender ELSE coalesce(e.gen, 'NA') END AS gender,
         e.bdate AS birthdate, c.cust_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN erp_one e ON c.cust_key = e.cid
  LEFT JOIN loc_one l ON c.cust_key = l.cid
),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY p.prd_start_dt, p.prd_key, p.prd_id) AS BIGINT) AS product_key,
         p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, g.cat AS category, g.subcat AS subcategory, g.maintenance,
         p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_products p LEFT JOIN silver_categories g ON p.cat_id = g.id
  WHERE p.prd_end_dt IS NULL
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
),
fact_products AS (
  SELECT f.*, p.product_number, p.product_name, p.category, p.subcategory, p.product_line
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
)
"""


def with_warehouse(select_sql: str) -> str:
    """Prefix a query over the silver/gold names with the warehouse CTEs.

    A query that starts with its own ``WITH`` or ``, name AS`` list has its
    common table expressions appended to the warehouse ones.
    """
    body = select_sql.lstrip()
    if body[:5].upper() == "WITH ":
        body = ", " + body[5:]
    return f"WITH {WAREHOUSE_CTES}\n{body}"


SILVER_CRM_CUSTOMERS_SQL = with_warehouse("SELECT * FROM silver_customers")
SILVER_CRM_PRODUCTS_SQL = with_warehouse("SELECT * FROM silver_products")
SILVER_CRM_SALES_SQL = with_warehouse("SELECT * FROM silver_sales")
SILVER_ERP_CUSTOMERS_SQL = with_warehouse("SELECT * FROM silver_erp_customers")
SILVER_ERP_LOCATIONS_SQL = with_warehouse("SELECT * FROM silver_locations")
SILVER_ERP_CATEGORIES_SQL = with_warehouse("SELECT * FROM silver_categories")
GOLD_DIM_CUSTOMERS_SQL = with_warehouse("SELECT * FROM dim_customers")
GOLD_DIM_PRODUCTS_SQL = with_warehouse("SELECT * FROM dim_products")
GOLD_FACT_SALES_SQL = with_warehouse("SELECT * FROM fact_sales")

_SILVER_NAMES = [("crm_cust_info", "silver_customers"), ("crm_prd_info", "silver_products"),
                 ("crm_sales_details", "silver_sales"), ("erp_cust_az12", "silver_erp_customers"),
                 ("erp_loc_a101", "silver_locations"), ("erp_px_cat_g1v2", "silver_categories")]

LOAD_SILVER_LAYER_SQL = with_warehouse("\nUNION ALL\n".join(
    f"SELECT '{raw}' AS table_name, count(*) AS rows_written FROM {cte}" for raw, cte in _SILVER_NAMES))

WAREHOUSE_BUILD_SQL = with_warehouse("\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{raw}' AS table_name, count(*) AS row_count FROM {raw}"
     for raw, _ in _SILVER_NAMES]
    + [f"SELECT 'silver', '{raw}', count(*) FROM {cte}" for raw, cte in _SILVER_NAMES]
    + [f"SELECT 'gold', '{t}', count(*) FROM {t}" for t in ("dim_customers", "dim_products", "fact_sales")]))

SILVER_CUSTOMERS_UPSERT_SQL = with_warehouse("""
SELECT cust_id, cust_key, cust_firstname, cust_lastname, cust_marital_status, cust_gender, cust_create_date,
       CASE WHEN cust_create_date >= DATE '2022-01-01' THEN TIMESTAMP '2025-01-01 00:00:00'
            ELSE TIMESTAMP '2024-12-01 00:00:00' END AS dwh_create_date
FROM silver_customers
""")

GOLD_SALES_MART_SQL = with_warehouse("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category, country,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers, count(*) AS lines,
       sum(quantity) AS units, sum(sales_amount) AS sales
FROM fact_sales LEFT JOIN dim_products USING (product_key) LEFT JOIN dim_customers USING (customer_key)
GROUP BY ALL""")

RECONCILE_CUSTOMER_SOURCES_SQL = with_warehouse("""
SELECT k AS customer_number, bool_or(s = 1) AS in_crm, bool_or(s = 2) AS in_erp_customers, bool_or(s = 3) AS in_erp_locations
FROM (SELECT cust_key AS k, 1 AS s FROM crm_cust_info UNION SELECT cid, 2 FROM silver_erp_customers
      UNION SELECT cid, 3 FROM silver_locations)
WHERE k IS NOT NULL GROUP BY k HAVING count(*) < 3""")
