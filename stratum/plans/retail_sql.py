"""DuckDB SQL stating the expected results for the retail time-series jobs, with default parameters."""

_SERIES = "(SELECT DISTINCT ON (kind_of_business, sales_month) * FROM retail_monthly)"

_YEARLY = f"""
yearly AS (
  SELECT kind_of_business, CAST(year(sales_month) AS INTEGER) AS sales_year,
         CAST(sum(sales) AS DECIMAL(22,2)) AS sales, count(sales) AS months_reported
  FROM {_SERIES} s GROUP BY 1, 2)
"""

RETAIL_YEARLY_TREND_SQL = f"""
WITH {_YEARLY}
SELECT * FROM yearly
WHERE kind_of_business IN ('Bookshops', 'Sporting goods shops', 'Hobby and craft shops')
"""

RETAIL_SERIES_GAP_SQL = f"""
WITH {_YEARLY}
SELECT a.sales_year, a.sales AS a_sales, b.sales AS b_sales, a.sales - b.sales AS diff,
       round((CAST(a.sales AS DOUBLE) / nullif(b.sales, 0)) * (1 + 1e-12), 4) AS ratio,
       round((100.0 * (a.sales - b.sales) / nullif(b.sales, 0)) * (1 + 1e-12), 2) AS pct_diff
FROM yearly a JOIN yearly b ON a.sales_year = b.sales_year
WHERE a.kind_of_business = 'Womenswear shops' AND b.kind_of_business = 'Menswear shops'
  AND a.sales IS NOT NULL AND b.sales IS NOT NULL
"""

RETAIL_SHARE_OF_GROUP_SQL = f"""
WITH {_YEARLY}, g AS (
  SELECT kind_of_business, sales_year, sales,
         CAST(sum(sales) OVER (PARTITION BY sales_year) AS DECIMAL(22,2)) AS group_sales
  FROM yearly WHERE kind_of_business IN ('Womenswear shops', 'Menswear shops') AND sales IS NOT NULL)
SELECT *, round((100.0 * sales / nullif(group_sales, 0)) * (1 + 1e-12), 2) AS pct_of_group FROM g
"""

RETAIL_MONTH_SHARE_OF_YEAR_SQL = f"""
WITH m AS (
  SELECT kind_of_business, sales_month, sales,
         CAST(sum(sales) OVER (PARTITION BY kind_of_business, year(sales_month)) AS DECIMAL(22,2)) AS year_sales
  FROM {_SERIES} s WHERE sales IS NOT NULL)
SELECT *, round((100.0 * sales / nullif(year_sales, 0)) * (1 + 1e-12), 2) AS pct_of_year FROM m
"""

RETAIL_INDEX_TO_FIRST_YEAR_SQL = f"""
WITH {_YEARLY}, b AS (
  SELECT kind_of_business, sales_year, sales,
         first_value(sales) OVER (PARTITION BY kind_of_business ORDER BY sales_year) AS base_sales
  FROM yearly WHERE sales IS NOT NULL)
SELECT *, round((100.0 * (sales - base_sales) / nullif(base_sales, 0)) * (1 + 1e-12), 2) AS pct_from_base FROM b
"""

RETAIL_MOVING_AVERAGE_12M_SQL = f"""
WITH s AS (SELECT * FROM {_SERIES} x WHERE sales IS NOT NULL)
SELECT a.kind_of_business, a.sales_month, a.sales,
       round((CAST(sum(b.sales) AS DOUBLE) / count(b.sales)) * (1 + 1e-12), 2) AS moving_avg,
       count(b.sales) AS months_in_window
FROM s a JOIN s b ON a.kind_of_business = b.kind_of_business
  AND b.sales_month BETWEEN a.sales_month - INTERVAL 11 MONTH AND a.sales_month
GROUP BY a.kind_of_business, a.sales_month, a.sales
"""

RETAIL_YEAR_TO_DATE_SQL = f"""
SELECT kind_of_business, sales_month, sales,
       CAST(sum(sales) OVER (PARTITION BY kind_of_business, year(sales_month) ORDER BY sales_month)
            AS DECIMAL(22,2)) AS sales_ytd
FROM {_SERIES} s WHERE sales IS NOT NULL
"""

RETAIL_MONTH_OVER_MONTH_SQL = f"""
WITH s AS (SELECT * FROM {_SERIES} x WHERE sales IS NOT NULL)
SELECT a.kind_of_business, a.sales_month, a.sales, p.sales AS prev_sales,
       round((100.0 * (a.sales - p.sales) / nullif(p.sales, 0)) * (1 + 1e-12), 2) AS pct_change
FROM s a LEFT JOIN s p ON p.kind_of_business = a.kind_of_business
  AND p.sales_month = a.sales_month - INTERVAL 1 MONTH
"""

RETAIL_SAME_MONTH_LAST_YEAR_SQL = f"""
WITH s AS (SELECT * FROM {_SERIES} x WHERE sales IS NOT NULL)
SELECT a.kind_of_business, a.sales_month, a.sales, p.sales AS last_year_sales,
       a.sales - p.sales AS diff,
       round((100.0 * (a.sales - p.sales) / nullif(p.sales, 0)) * (1 + 1e-12), 2) AS pct_change
FROM s a LEFT JOIN s p ON p.kind_of_business = a.kind_of_business
  AND p.sales_month = a.sales_month - INTERVAL 12 MONTH
"""

RETAIL_YEAR_OVER_YEAR_SQL = f"""
WITH {_YEARLY}, y AS (SELECT * FROM yearly WHERE sales IS NOT NULL)
SELECT a.kind_of_business, a.sales_year, a.sales, p.sales AS prev_year_sales,
       a.sales - p.sales AS diff,
       round((100.0 * (a.sales - p.sales) / nullif(p.sales, 0)) * (1 + 1e-12), 2) AS pct_growth
FROM y a LEFT JOIN y p ON p.kind_of_business = a.kind_of_business AND p.sales_year = a.sales_year - 1
"""

RETAIL_MONTH_YEAR_PIVOT_SQL = f"""
SELECT CAST(month(sales_month) AS INTEGER) AS month_number, monthname(min(sales_month)) AS month_name,
       max(CASE WHEN year(sales_month) = 1992 THEN sales END) AS sales_1992,
       max(CASE WHEN year(sales_month) = 1993 THEN sales END) AS sales_1993,
       max(CASE WHEN year(sales_month) = 1994 THEN sales END) AS sales_1994
FROM {_SERIES} s
WHERE kind_of_business = 'Bookshops' AND year(sales_month) IN (1992, 1993, 1994)
GROUP BY 1
"""

RETAIL_SEASONAL_BASELINE_SQL = f"""
WITH s AS (SELECT * FROM {_SERIES} x WHERE sales IS NOT NULL),
p AS (
  SELECT a.kind_of_business, a.sales_month, a.sales,
         CASE WHEN count(b.sales) = 3 THEN sum(b.sales) / 3.0 END AS prior_avg
  FROM s a LEFT JOIN s b ON a.kind_of_business = b.kind_of_business
    AND month(b.sales_month) = month(a.sales_month)
    AND year(b.sales_month) BETWEEN year(a.sales_month) - 3 AND year(a.sales_month) - 1
  GROUP BY a.kind_of_business, a.sales_month, a.sales)
SELECT kind_of_business, sales_month, sales, CAST(prior_avg AS DOUBLE) AS prior_avg,
       round((100.0 * sales / nullif(prior_avg, 0)) * (1 + 1e-12), 2) AS pct_of_prior
FROM p
"""

RETAIL_FILL_SUPPRESSED_SQL = f"""
WITH f AS (
  SELECT kind_of_business, sales_month, sales,
         last_value(sales IGNORE NULLS) OVER (PARTITION BY kind_of_business ORDER BY sales_month
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_sales
  FROM {_SERIES} s)
SELECT *, sales IS NULL AND filled_sales IS NOT NULL AS was_filled FROM f
"""

RETAIL_LOG_GROWTH_SQL = f"""
WITH s AS (SELECT * FROM {_SERIES} x WHERE sales IS NOT NULL),
g AS (
  SELECT a.kind_of_business, a.sales_month, a.sales,
         CASE WHEN a.sales > 0 AND p.sales > 0 THEN ln(CAST(a.sales AS DOUBLE)) - ln(CAST(p.sales AS DOUBLE)) END AS g
  FROM s a LEFT JOIN s p ON p.kind_of_business = a.kind_of_business
    AND p.sales_month = a.sales_month - INTERVAL 1 MONTH)
SELECT kind_of_business, sales_month, sales, round(g, 6) AS log_growth,
       round(stddev_samp(g) OVER (PARTITION BY kind_of_business, year(sales_month)) * sqrt(12.0), 6)
         AS annual_volatility
FROM g
"""
