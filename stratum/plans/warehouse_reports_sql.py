"""DuckDB SQL stating the expected results for the reports on the gold layer, with default parameters.

Each constant is one query over the warehouse CTEs of ``warehouse_sql``.
"""

from stratum.plans.warehouse_sql import with_warehouse

_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

ZERO_SALES_DATES_SQL = with_warehouse("""
SELECT CAST(d AS DATE) AS zero_sales_date
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d
      FROM fact_sales WHERE order_date IS NOT NULL) spine
WHERE CAST(d AS DATE) NOT IN (SELECT order_date FROM fact_sales WHERE order_date IS NOT NULL)
""")

CATEGORIES_WITHOUT_PRODUCT_LINE_SQL = with_warehouse("""
SELECT category, count(*) AS products FROM dim_products WHERE product_line = 'NA' GROUP BY category
""")

SUBCATEGORY_SALES_RANGE_SQL = with_warehouse("""
SELECT subcategory, min(sales_amount) AS min_sales_amount, max(sales_amount) AS max_sales_amount
FROM fact_products WHERE year(order_date) = 2023 GROUP BY subcategory
""")

CATEGORY_ROLLING_SALES_SQL = with_warehouse("""
WITH m AS (
  SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS sales_month,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales
  FROM fact_products WHERE order_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.sales_month, a.sales,
       round((CAST(sum(b.sales) AS DOUBLE) / count(b.sales)) * (1 + 1e-12), 2) AS rolling_avg_3m
FROM m a JOIN m b ON a.category = b.category
  AND b.sales_month BETWEEN a.sales_month - INTERVAL 2 MONTH AND a.sales_month
GROUP BY a.category, a.sales_month, a.sales
""")

SUBCATEGORY_ORDERS_BETWEEN_SQL = with_warehouse("""
SELECT subcategory, count(*) AS order_lines, CAST(sum(quantity) AS BIGINT) AS units
FROM fact_products
WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
  AND subcategory IN ('Knives', 'Pans', 'Drills', 'Lamps')
GROUP BY subcategory
""")

PRODUCT_CUMULATIVE_MONTHLY_SALES_SQL = with_warehouse("""
WITH m AS (
  SELECT product_number, product_name, CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(month(order_date) AS INTEGER) AS order_month,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales
  FROM fact_products WHERE product_key IS NOT NULL AND year(order_date) IN (2023, 2024)
  GROUP BY 1, 2, 3, 4)
SELECT *, CAST(sum(sales) OVER (PARTITION BY product_number, product_name, order_year
                               ORDER BY order_month) AS BIGINT) AS cumulative_sales
FROM m
""")

COLOUR_PRODUCTS_NEVER_SOLD_SQL = with_warehouse("""
SELECT product_id, product_number, product_name FROM dim_products
WHERE lower(product_name) LIKE '% red%'
  AND product_key NOT IN (SELECT product_key FROM fact_sales WHERE product_key IS NOT NULL)
""")

SUBCATEGORIES_PER_CATEGORY_SQL = with_warehouse("""
SELECT category, string_agg(DISTINCT subcategory, ', ' ORDER BY subcategory) AS subcategories
FROM dim_products WHERE category IS NOT NULL GROUP BY category
""")

CATEGORY_SHARE_OF_SALES_SQL = with_warehouse("""
WITH c AS (
  SELECT p.category, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS sales
  FROM dim_products p LEFT JOIN fact_sales f ON f.product_key = p.product_key
  WHERE p.category IS NOT NULL GROUP BY p.category)
SELECT category, sales, CAST(sum(sales) OVER () AS BIGINT) AS overall_sales,
       round((100.0 * sales / nullif(sum(sales) OVER (), 0)) * (1 + 1e-12), 1) AS pct_of_overall
FROM c
""")

LINE_AVERAGE_PRICE_SQL = with_warehouse("""
SELECT product_line, round((CAST(sum(price) AS DOUBLE) / count(price)) * (1 + 1e-12), 2) AS avg_price
FROM fact_products WHERE year(order_date) = 2023 GROUP BY product_line
""")

LOWEST_SUBCATEGORY_PER_CATEGORY_SQL = with_warehouse("""
WITH s AS (
  SELECT category, subcategory, CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM fact_products
  WHERE order_date >= DATE '2023-04-01' AND order_date < DATE '2023-07-01' AND category IS NOT NULL
  GROUP BY 1, 2)
SELECT * FROM s WHERE total_sales = (SELECT min(total_sales) FROM s s2 WHERE s2.category = s.category)
""")

WEEKEND_SALES_BY_YEAR_SQL = with_warehouse("""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS weekend_sales
FROM fact_sales WHERE year(order_date) IN (2023, 2024) AND dayofweek(order_date) IN (0, 6)
GROUP BY 1
""")

SUBCATEGORY_YEAR_OVER_YEAR_SQL = with_warehouse("""
WITH a AS (
  SELECT subcategory, CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(sum(sales_amount) AS BIGINT) AS sales_annual
  FROM fact_products WHERE order_date IS NOT NULL AND subcategory IS NOT NULL GROUP BY 1, 2)
SELECT a.subcategory, a.order_year, a.sales_annual, p.sales_annual AS sales_prev_year,
       a.sales_annual - p.sales_annual AS sales_diff,
       round((CAST(a.sales_annual - p.sales_annual AS DOUBLE) / nullif(p.sales_annual, 0)) * (1 + 1e-12), 1) AS change_factor
FROM a LEFT JOIN a p ON p.subcategory = a.subcategory AND p.order_year = a.order_year - 1
""")

UNSOLD_PRODUCTS_SQL = with_warehouse("""
SELECT * FROM dim_products
WHERE product_key NOT IN (SELECT product_key FROM fact_sales WHERE product_key IS NOT NULL)
""")

UNSOLD_SUBCATEGORIES_SQL = with_warehouse("""
SELECT DISTINCT subcategory FROM dim_products WHERE subcategory IS NOT NULL
EXCEPT
SELECT subcategory FROM fact_products
WHERE order_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' AND subcategory IS NOT NULL
""")

SIZED_PRODUCT_SALES_BY_YEAR_SQL = with_warehouse("""
SELECT p.product_name,
       CAST(coalesce(sum(CASE WHEN year(f.order_date) = 2023 THEN f.sales_amount END), 0) AS BIGINT) AS sales_2023,
       CAST(coalesce(sum(CASE WHEN year(f.order_date) = 2024 THEN f.sales_amount END), 0) AS BIGINT) AS sales_2024
FROM dim_products p LEFT JOIN fact_sales f ON f.product_key = p.product_key
WHERE regexp_matches(p.product_name, ' *- *(S|M|L|XL)$')
GROUP BY p.product_name
""")

SUBCATEGORY_MONTHLY_QUANTITY_SQL = with_warehouse(
    "SELECT subcategory,\n"
    + ",\n".join(f"CAST(coalesce(sum(CASE WHEN month(order_date) = {i} THEN quantity END), 0) AS BIGINT) AS {n}"
                 for i, n in enumerate(_MONTHS, start=1))
    + "\nFROM fact_products WHERE year(order_date) = 2023 GROUP BY subcategory")

TOP_PRODUCTS_BY_AVERAGE_SALE_SQL = with_warehouse("""
WITH a AS (
  SELECT category, product_name, round((CAST(sum(sales_amount) AS DOUBLE) / count(sales_amount)) * (1 + 1e-12), 2) AS avg_sales
  FROM fact_products WHERE year(order_date) = 2023 AND category IS NOT NULL
  GROUP BY 1, 2 HAVING count(sales_amount) > 0),
r AS (SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY avg_sales DESC) AS sales_rank FROM a)
SELECT category, CAST(sales_rank AS INTEGER) AS sales_rank, avg_sales,
       string_agg(DISTINCT product_name, ', ' ORDER BY product_name) AS product_names
FROM r WHERE sales_rank <= 5 GROUP BY category, sales_rank, avg_sales
""")

SALES_KPI_SHEET_SQL = with_warehouse("""
, x AS (SELECT max(sales_amount) AS hi, min(sales_amount) AS lo FROM fact_products),
k AS (
  SELECT CAST(sum(sales_amount) AS VARCHAR) AS revenue,
         printf('%.2f', round((CAST(sum(price) AS DOUBLE) / count(price)) * (1 + 1e-12), 2)) AS avg_price,
         CAST(sum(quantity) AS VARCHAR) AS units,
         max(CASE WHEN sales_amount = x.hi THEN order_number END) AS hi_order,
         max(CASE WHEN sales_amount = x.lo THEN order_number END) AS lo_order,
         strftime(max(CASE WHEN sales_amount = x.hi THEN order_date END), '%Y-%m-%d') AS hi_date,
         strftime(max(CASE WHEN sales_amount = x.lo THEN order_date END), '%Y-%m-%d') AS lo_date,
         string_agg(DISTINCT CASE WHEN sales_amount = x.hi THEN category END, ', '
                    ORDER BY CASE WHEN sales_amount = x.hi THEN category END) AS hi_cat,
         string_agg(DISTINCT CASE WHEN sales_amount = x.lo THEN subcategory END, ', '
                    ORDER BY CASE WHEN sales_amount = x.lo THEN subcategory END) AS lo_sub
  FROM fact_products, x)
SELECT 'Total Revenue' AS item, revenue AS value FROM k
UNION ALL SELECT 'Average Price', avg_price FROM k
UNION ALL SELECT 'Total Units Sold', units FROM k
UNION ALL SELECT 'Max Sales Order ID', hi_order FROM k
UNION ALL SELECT 'Min Sales Order ID', lo_order FROM k
UNION ALL SELECT 'Highest Sales Date', hi_date FROM k
UNION ALL SELECT 'Lowest Sales Date', lo_date FROM k
UNION ALL SELECT 'Highest Sales Category', coalesce(hi_cat, '') FROM k
UNION ALL SELECT 'Lowest Sales Subcategory', coalesce(lo_sub, '') FROM k
""")

PRODUCT_NAME_DASH_CLEANUP_SQL = with_warehouse("""
SELECT product_id, product_name AS product_name_before,
       regexp_replace(product_name, '[ \\t\\r\\n]*-[ \\t\\r\\n]*', '-', 'g') AS product_name
FROM dim_products
""")

PROFILE_NULL_COUNTS_SQL = with_warehouse("""
SELECT 'product_key' AS column_name, count(*) FILTER (WHERE product_key IS NULL) AS missing FROM dim_products
UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM dim_products
UNION ALL SELECT 'product_number', count(*) FILTER (WHERE product_number IS NULL OR product_number = 'NA') FROM dim_products
UNION ALL SELECT 'product_name', count(*) FILTER (WHERE product_name IS NULL OR product_name = 'NA') FROM dim_products
UNION ALL SELECT 'category_id', count(*) FILTER (WHERE category_id IS NULL OR category_id = 'NA') FROM dim_products
UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL OR category = 'NA') FROM dim_products
UNION ALL SELECT 'subcategory', count(*) FILTER (WHERE subcategory IS NULL OR subcategory = 'NA') FROM dim_products
UNION ALL SELECT 'maintenance', count(*) FILTER (WHERE maintenance IS NULL OR maintenance = 'NA') FROM dim_products
UNION ALL SELECT 'cost', count(*) FILTER (WHERE cost IS NULL) FROM dim_products
UNION ALL SELECT 'product_line', count(*) FILTER (WHERE product_line IS NULL OR product_line = 'NA') FROM dim_products
UNION ALL SELECT 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM dim_products
""")

CUSTOMERS_BUYING_WHOLE_CATEGORY_SQL = with_warehouse("""
, req AS (SELECT count(DISTINCT subcategory) AS n FROM dim_products
          WHERE category = 'Garden' AND subcategory IS NOT NULL)
SELECT f.customer_key, count(DISTINCT p.subcategory) AS subcategories_bought
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
WHERE f.customer_key IS NOT NULL AND p.category = 'Garden' AND p.subcategory IS NOT NULL
GROUP BY f.customer_key
HAVING count(DISTINCT p.subcategory) = (SELECT n FROM req) AND (SELECT n FROM req) > 0
""")

CUSTOMER_SALES_LOOKUP_SQL = with_warehouse("""
SELECT f.order_number, f.order_date, p.product_number, f.quantity, f.sales_amount
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE c.customer_id = 11000 AND f.order_date BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
""")

BUYERS_IN_BOTH_YEARS_SQL = with_warehouse("""
SELECT sls_cust_id FROM silver_sales WHERE year(sls_order_dt) = 2023
INTERSECT
SELECT sls_cust_id FROM silver_sales WHERE year(sls_order_dt) = 2024
""")

BUYERS_LOST_NEXT_YEAR_SQL = with_warehouse("""
SELECT sls_cust_id FROM silver_sales WHERE year(sls_order_dt) = 2023
EXCEPT
SELECT sls_cust_id FROM silver_sales WHERE year(sls_order_dt) = 2024
""")

PRODUCTS_COSTLIER_THAN_ALL_SQL = with_warehouse("""
SELECT product_id, product_name, cost FROM dim_products
WHERE category = 'Tools' AND cost > ALL (SELECT cost FROM dim_products WHERE category = 'Garden')
""")

CUSTOMER_ORDER_SUMMARY_SQL = with_warehouse("""
WITH l AS (SELECT * FROM fact_products WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT customer_key, min(order_date) AS d FROM l GROUP BY 1)
SELECT l.customer_key, min(l.order_date) AS first_order_date, max(l.order_date) AS last_order_date,
       count(DISTINCT l.order_number) AS orders, count(*) AS lines,
       CAST(sum(l.sales_amount) AS BIGINT) AS total_sales,
       min(CASE WHEN l.order_date = firsts.d THEN l.product_number END) AS first_product_number
FROM l JOIN firsts ON l.customer_key = firsts.customer_key
GROUP BY l.customer_key
""")

SALES_BY_COUNTRY_AND_AGE_SQL = with_warehouse("""
, c AS (
  SELECT customer_key, coalesce(country, 'NA') AS country, gender,
         CASE WHEN birthdate IS NULL THEN 'unknown'
              WHEN a < 30 THEN 'under 30' WHEN a < 45 THEN '30-44' WHEN a < 60 THEN '45-59'
              ELSE '60 and over' END AS age_band
  FROM (SELECT *, year(DATE '2025-01-01') - year(birthdate)
               - CASE WHEN (month(DATE '2025-01-01'), day(DATE '2025-01-01')) < (month(birthdate), day(birthdate))
                      THEN 1 ELSE 0 END AS a FROM dim_customers) t),
l AS (SELECT f.customer_key, f.sales_amount, c.country, c.gender, c.age_band
      FROM fact_sales f JOIN c ON f.customer_key = c.customer_key)
SELECT country, gender, age_band, count(DISTINCT customer_key) AS customers,
       CAST(sum(sales_amount) AS BIGINT) AS sales FROM l GROUP BY 1, 2, 3
UNION ALL
SELECT country, 'ALL', 'ALL', count(DISTINCT customer_key), CAST(sum(sales_amount) AS BIGINT) FROM l GROUP BY 1
UNION ALL
SELECT 'ALL', 'ALL', 'ALL', count(DISTINCT customer_key), CAST(sum(sales_amount) AS BIGINT) FROM l
""")

PRODUCT_REVENUE_RANKS_SQL = with_warehouse("""
WITH r AS (
  SELECT p.category, p.product_number, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue
  FROM dim_products p LEFT JOIN fact_sales f ON f.product_key = p.product_key
  WHERE p.category IS NOT NULL GROUP BY p.product_key, p.category, p.product_number)
SELECT category, product_number, revenue,
       CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_number) AS INTEGER) AS row_num,
       CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS dense_revenue_rank
FROM r
""")

SUBCATEGORY_MEDIAN_SALE_SQL = with_warehouse("""
SELECT subcategory, count(*) AS lines, CAST(quantile_cont(sales_amount, 0.5) AS DOUBLE) AS median_sales
FROM fact_products WHERE sales_amount IS NOT NULL GROUP BY subcategory
""")

SHIPPING_LEAD_TIME_BY_MONTH_SQL = with_warehouse("""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS lines,
       round((CAST(sum(date_diff('day', sls_order_dt, sls_ship_dt)) AS DOUBLE) / count(*)) * (1 + 1e-12), 2) AS avg_ship_days,
       CAST(max(date_diff('day', sls_order_dt, sls_ship_dt)) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_due_dt < sls_ship_dt) AS late_lines
FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1
""")

CHECK_ORPHAN_SALES_SQL = with_warehouse("""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN np AND nc THEN 'both' WHEN np THEN 'product' ELSE 'customer' END AS missing
FROM (SELECT s.*,
             s.sls_prd_key NOT IN (SELECT prd_key FROM silver_products WHERE prd_key IS NOT NULL)
               OR s.sls_prd_key IS NULL AS np,
             s.sls_cust_id NOT IN (SELECT cust_id FROM silver_customers) OR s.sls_cust_id IS NULL AS nc
      FROM silver_sales s) t
WHERE np OR nc
""")

BASKET_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT sls_ord_num, sls_prd_key FROM crm_sales_details)
SELECT a.sls_prd_key AS product_a, b.sls_prd_key AS product_b, count(*) AS orders
FROM l a JOIN l b ON a.sls_ord_num = b.sls_ord_num AND a.sls_prd_key < b.sls_prd_key
GROUP BY 1, 2
"""

REPEAT_PRODUCT_RUNS_SQL = with_warehouse("""
, l AS (SELECT DISTINCT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
               sls_sales, sls_quantity, sls_price
        FROM silver_sales WHERE sls_order_dt IS NOT NULL),
o AS (SELECT *, CASE WHEN sls_prd_key IS NOT DISTINCT FROM lag(sls_prd_key) OVER w THEN 0 ELSE 1 END AS st
      FROM l WINDOW w AS (PARTITION BY sls_cust_id ORDER BY sls_order_dt, sls_ord_num, sls_prd_key)),
g AS (SELECT *, sum(st) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt, sls_ord_num, sls_prd_key
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM o)
SELECT sls_cust_id, min(sls_prd_key) AS sls_prd_key,
       arg_min(sls_ord_num, (sls_order_dt, sls_ord_num, sls_prd_key)) AS first_order,
       arg_max(sls_ord_num, (sls_order_dt, sls_ord_num, sls_prd_key)) AS last_order,
       min(sls_order_dt) AS first_date, max(sls_order_dt) AS last_date, count(*) AS run_length
FROM g GROUP BY sls_cust_id, run HAVING count(*) >= 3
""")

CUSTOMER_PURCHASE_COHORTS_SQL = with_warehouse("""
, m AS (SELECT DISTINCT sls_cust_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS mon
        FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id <> 0),
c AS (SELECT *, min(mon) OVER (PARTITION BY sls_cust_id) AS cohort_month FROM m),
p AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, mon) AS INTEGER) AS period,
             count(DISTINCT sls_cust_id) AS customers FROM c GROUP BY 1, 2),
s AS (SELECT *, first_value(customers) OVER (PARTITION BY cohort_month ORDER BY period) AS cohort_size FROM p)
SELECT cohort_month, period, customers, cohort_size,
       round((100.0 * customers / cohort_size) * (1 + 1e-12), 2) AS pct_retained FROM s
""")

PRODUCT_VERSIONS_NEWEST_FIRST_SQL = """
WITH r AS (SELECT prd_key, prd_id, row_number() OVER (PARTITION BY prd_key ORDER BY prd_id) AS a,
                  row_number() OVER (PARTITION BY prd_key ORDER BY prd_id DESC) AS d FROM crm_prd_info)
SELECT x.prd_key, x.prd_id, y.prd_id AS new_prd_id FROM r x JOIN r y ON x.prd_key = y.prd_key AND x.a = y.d
"""

PRODUCT_NAME_WORDS_SQL = with_warehouse("""
, w AS (SELECT product_id, string_split_regex(trim(product_name, ' '), ' +') AS ws
        FROM dim_products WHERE product_name IS NOT NULL),
f AS (SELECT product_id, list_filter(ws, lambda x: x <> '') AS ws FROM w)
SELECT product_id, CAST(generate_subscripts(ws, 1) AS INTEGER) AS position, unnest(ws) AS word FROM f
""")

ORDER_DATE_CALENDAR_SQL = with_warehouse("""
, p AS (SELECT sls_order_dt AS order_date, count(*) AS lines,
               avg(date_diff('day', sls_order_dt, sls_ship_dt)) AS ship FROM silver_sales
        WHERE sls_order_dt IS NOT NULL GROUP BY 1)
SELECT order_date, lines, CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(month(order_date) AS INTEGER) AS month, CAST(day(order_date) AS INTEGER) AS day,
       CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
       CAST((dayofweek(order_date) + 6) % 7 AS INTEGER) AS weekday,
       CAST(dayofyear(order_date) AS INTEGER) AS day_of_year, dayname(order_date) AS day_name,
       monthname(order_date) AS month_name, last_day(order_date) AS month_end,
       CAST(order_date + INTERVAL 1 MONTH AS DATE) AS next_month,
       CAST(order_date - CAST((dayofweek(order_date) + 6) % 7 AS INTEGER) AS DATE) AS week_start,
       CAST(date_diff('day', order_date, last_day(order_date)) AS INTEGER) AS days_to_month_end,
       CAST(floor(year(order_date) / 100) + 1 AS INTEGER) AS century,
       dayname(order_date) || ' ' || monthname(order_date) || ' ' || CAST(day(order_date) AS VARCHAR) || ' '
         || CAST(year(order_date) AS VARCHAR) AS long_text,
       round(ship * (1 + 1e-12), 2) AS avg_ship_days
FROM p
""")
