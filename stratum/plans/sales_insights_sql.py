"""The results of ``sales_insights`` stated in DuckDB SQL."""

from stratum.plans.warehouse_sql import with_warehouse

MONTHLY_PRODUCT_MARGIN_SQL = with_warehouse("""
WITH numbered AS (
  SELECT row_number() OVER () AS line, * FROM silver_sales WHERE sls_order_dt IS NOT NULL),
valued AS (
  SELECT n.line, arg_max(p.cat_id, (p.prd_start_dt, p.prd_id)) AS cat_id,
         max((p.prd_start_dt, p.prd_id, p.prd_cost)) AS version
  FROM numbered n JOIN silver_products p ON p.prd_key = n.sls_prd_key AND p.prd_start_dt <= n.sls_order_dt
  GROUP BY n.line),
costed AS (
  SELECT date_trunc('month', n.sls_order_dt)::DATE AS order_month, c.cat AS category, n.sls_sales AS amount,
         n.sls_quantity * v.version[3] AS cost
  FROM numbered n LEFT JOIN valued v USING (line) LEFT JOIN silver_categories c ON c.id = v.cat_id)
SELECT order_month, category, count(*) AS lines,
       count(*) FILTER (cost IS NOT NULL AND amount IS NOT NULL) AS costed_lines,
       sum(amount) FILTER (cost IS NOT NULL)::BIGINT AS sales, sum(cost) FILTER (amount IS NOT NULL)::BIGINT AS cost,
       sum(amount - cost)::BIGINT AS margin
FROM costed GROUP BY ALL""")

PRODUCT_REVENUE_CLASSES_SQL = with_warehouse("""
WITH products AS (
  SELECT product_id, product_number, coalesce(sum(sales_amount), 0)::BIGINT AS revenue
  FROM dim_products LEFT JOIN fact_sales USING (product_key) GROUP BY product_key, product_id, product_number),
summed AS (
  SELECT *, coalesce(sum(greatest(revenue, 0)) OVER (), 0) AS total,
         coalesce(sum(greatest(revenue, 0)) OVER (ORDER BY revenue DESC RANGE UNBOUNDED PRECEDING), 0) AS upto,
         greatest(revenue, 0) * count(*) OVER (PARTITION BY revenue) AS tied
  FROM products)
SELECT product_id, product_number, revenue, upto::BIGINT AS cumulative_revenue,
       CASE WHEN revenue > 0 AND 100 * (upto - tied) < 80 * total THEN 'A'
            WHEN revenue > 0 AND 100 * (upto - tied) < 95 * total THEN 'B' ELSE 'C' END AS revenue_class
FROM summed""")

CUSTOMER_RETENTION_BY_COUNTRY_SQL = with_warehouse("""
WITH months AS (
  SELECT DISTINCT country, customer_key, year(order_date) * 12 + month(order_date) AS m
  FROM fact_sales JOIN dim_customers USING (customer_key) WHERE order_date IS NOT NULL),
periods AS (SELECT country, customer_key, m - min(m) OVER (PARTITION BY customer_key) AS period FROM months),
counts AS (SELECT country, period, count(*) AS customers FROM periods GROUP BY ALL),
sizes AS (SELECT *, max(CASE WHEN period = 0 THEN customers END) OVER (PARTITION BY country) AS cohort_size FROM counts)
SELECT country, period::INT AS period, customers, cohort_size,
       round((100.0 * customers / cohort_size)::DECIMAL(18, 9), 2)::DOUBLE AS pct_retained
FROM sizes""")

GOLD_DIM_DATES_SQL = with_warehouse("""
WITH sold AS (
  SELECT sls_order_dt AS d, count(DISTINCT sls_ord_num) AS orders FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1),
days AS (
  SELECT unnest(generate_series(date_trunc('year', min(d)), date_trunc('year', max(d)) + INTERVAL 1 YEAR - INTERVAL 1 DAY,
                                INTERVAL 1 DAY))::DATE AS d FROM sold)
SELECT d AS calendar_date, year(d) AS calendar_year, quarter(d) AS quarter_number, month(d) AS month_number,
       monthname(d) AS month_name, day(d) AS day_of_month, dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend,
       coalesce(orders, 0) AS orders,
       max(CASE WHEN orders > 0 THEN d END) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_order_date
FROM days LEFT JOIN sold USING (d)""")

SALES_QUALITY_GATE_SQL = with_warehouse("""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales, reasons FROM (
  SELECT *, concat_ws(', ',
    CASE WHEN sls_order_dt IS NULL THEN 'no order date' END,
    CASE WHEN sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt THEN 'date order' END,
    CASE WHEN coalesce(sls_sales, 0) <= 0 THEN 'amount' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.prd_key = s.sls_prd_key) THEN 'product' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cust_id = s.sls_cust_id) THEN 'customer' END) AS reasons
  FROM silver_sales s)
WHERE reasons <> ''""")

CUSTOMER_VALUE_SCORES_SQL = with_warehouse("""
WITH bought AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_number) AS orders,
         coalesce(sum(sales_amount), 0)::BIGINT AS sales
  FROM fact_sales JOIN dim_customers USING (customer_key) WHERE order_date IS NOT NULL GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER ())::INT AS value_score
FROM bought""")
