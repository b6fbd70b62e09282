"""DuckDB SQL stating the expected results for the lead and deal reports, with default parameters."""

_LEADS = "(SELECT DISTINCT * FROM leads)"

REGION_STATE_SALES_ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(l.region) = 1 THEN 'ALL REGIONS' ELSE l.region END AS region,
       CASE WHEN grouping(l.state) = 1 THEN 'ALL STATES' ELSE l.state END AS state,
       CAST(sum(d.sales_amt) AS DECIMAL(20,2)) AS state_sales,
       count(*) AS conversion_count
FROM won_deals d JOIN {_LEADS} l ON d.cust_id = l.cust_id
GROUP BY ROLLUP (l.region, l.state)
"""

_LEAD_TREND = f"""
lt AS (
  SELECT CAST(year(lead_date) AS INTEGER) AS lead_year, CAST(month(lead_date) AS INTEGER) AS lead_month,
         count(*) AS leads
  FROM {_LEADS} GROUP BY 1, 2
),
trend AS (
  SELECT a.lead_year, a.lead_month, a.leads,
         round((100.0 * (a.leads - p.leads) / p.leads) * (1 + 1e-12), 2) AS growth_pct
  FROM lt a LEFT JOIN lt p
    ON p.lead_year * 12 + p.lead_month = a.lead_year * 12 + a.lead_month - 1
)
"""

LEADS_MONTHLY_TREND_SQL = f"WITH {_LEAD_TREND} SELECT * FROM trend"

MONTHLY_LEADS_SALES_REPORT_SQL = f"""
WITH {_LEAD_TREND},
d AS (
  SELECT d.*, l.city, l.state, l.region,
         CAST(year(order_date) AS INTEGER) AS y, CAST(month(order_date) AS INTEGER) AS m
  FROM won_deals d LEFT JOIN {_LEADS} l ON d.cust_id = l.cust_id
),
lo AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY y, m ORDER BY sales_amt ASC,
      category ASC NULLS FIRST, sp_assigned ASC NULLS FIRST, city ASC NULLS FIRST,
      state ASC NULLS FIRST, region ASC NULLS FIRST) rn FROM d WHERE sales_amt IS NOT NULL) t WHERE rn = 1
),
hi AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY y, m ORDER BY sales_amt DESC,
      category DESC NULLS LAST, sp_assigned DESC NULLS LAST, city DESC NULLS LAST,
      state DESC NULLS LAST, region DESC NULLS LAST) rn FROM d WHERE sales_amt IS NOT NULL) t WHERE rn = 1
),
ms AS (SELECT y, m, CAST(sum(sales_amt) AS DECIMAL(20,2)) AS monthly_sales FROM d GROUP BY y, m),
months AS (SELECT lead_year AS y, lead_month AS m FROM trend UNION SELECT y, m FROM ms)
SELECT months.y AS year, months.m AS month, coalesce(t.leads, 0) AS leads,
       t.growth_pct AS leads_growth_pct, ms.monthly_sales,
       lo.sales_amt AS min_sale, lo.category AS min_category, lo.sp_assigned AS min_person,
       lo.city AS min_city, lo.state AS min_state, lo.region AS min_region,
       hi.sales_amt AS max_sale, hi.category AS max_category, hi.sp_assigned AS max_person,
       hi.city AS max_city, hi.state AS max_state, hi.region AS max_region
FROM months
LEFT JOIN trend t ON t.lead_year = months.y AND t.lead_month = months.m
LEFT JOIN ms ON ms.y = months.y AND ms.m = months.m
LEFT JOIN lo ON lo.y = months.y AND lo.m = months.m
LEFT JOIN hi ON hi.y = months.y AND hi.m = months.m
"""

QUOTA_ATTAINMENT_SQL = """
WITH targets(sales_person, target) AS (VALUES
  ('Anselm Quarry', 1500000.00), ('Brisa Holloway', 1400000.00), ('Cato Fenwick', 1300000.00),
  ('Delphine Ashby', 1200000.00), ('Ewan Marlow', 1100000.00), ('Fia Thorne', 1000000.00),
  ('Gideon Pell', 900000.00), ('Hester Vane', 800000.00), ('Ivo Lindgren', 700000.00),
  ('Juno Calder', 600000.00)),
s AS (SELECT sp_assigned, sum(sales_amt) AS sales FROM won_deals GROUP BY 1)
SELECT t.sales_person, CAST(t.target AS DECIMAL(10,2)) AS target,
       CAST(coalesce(s.sales, 0) AS DECIMAL(20,2)) AS sales,
       round((100.0 * coalesce(s.sales, 0) / t.target) * (1 + 1e-12), 2) AS pct_attained
FROM targets t LEFT JOIN s ON s.sp_assigned = t.sales_person
"""

PERSONS_WITHOUT_SALE_SQL = """
SELECT sp_assigned AS sales_person, count(DISTINCT cust_id) AS leads_assigned
FROM leads
WHERE sp_assigned IS NOT NULL
  AND sp_assigned NOT IN (SELECT sp_assigned FROM won_deals WHERE sp_assigned IS NOT NULL)
GROUP BY 1
"""

_MONTH_CELLS = ",\n".join(
    f"CAST(coalesce(sum(CASE WHEN month(d.order_date) = {i} THEN d.sales_amt END), 0) AS DECIMAL(20,2)) AS {n}"
    for i, n in enumerate(["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct",
                           "nov", "dec"], start=1))

CITY_SALES_BY_MONTH_SQL = f"""
SELECT CAST(year(d.order_date) AS INTEGER) AS order_year, l.state, l.city,
{_MONTH_CELLS}
FROM won_deals d JOIN {_LEADS} l ON d.cust_id = l.cust_id
GROUP BY 1, 2, 3
"""

REGION_SALES_BY_MONTH_SQL = f"""
SELECT CAST(year(d.order_date) AS INTEGER) AS order_year, l.region,
{_MONTH_CELLS}
FROM won_deals d JOIN {_LEADS} l ON d.cust_id = l.cust_id
GROUP BY 1, 2
"""

_CATEGORY_CELLS = ",\n".join(
    f"CAST(coalesce(sum(CASE WHEN category = '{c}' THEN sales_amt END), 0) AS DECIMAL(20,2)) AS {c.lower().replace(' ', '_')}_sales"
    for c in ["Software", "Hardware", "Services", "Training", "Support Plan"])

CATEGORY_SALES_BY_MONTH_NAME_SQL = f"""
SELECT CASE WHEN grouping(month(order_date)) = 1 THEN '*** TOTAL ***' ELSE monthname(min(order_date)) END AS sale_month,
       CAST(CASE WHEN grouping(month(order_date)) = 1 THEN 13 ELSE month(order_date) END AS INTEGER) AS month_order,
{_CATEGORY_CELLS}
FROM won_deals WHERE order_date IS NOT NULL
GROUP BY ROLLUP (month(order_date))
"""

LEAD_TO_DEAL_DAYS_SQL = f"""
SELECT l.cust_id, l.lead_date, min(d.order_date) AS first_deal_date,
       CAST(date_diff('day', l.lead_date, min(d.order_date)) AS INTEGER) AS days_to_deal,
       count(*) AS deals_in_window
FROM {_LEADS} l JOIN won_deals d
  ON d.cust_id = l.cust_id AND d.order_date BETWEEN l.lead_date AND l.lead_date + INTERVAL 30 DAY
GROUP BY l.cust_id, l.lead_date
"""

SALES_PERSON_ROSTER_SQL = """
SELECT sp_assigned AS sales_person FROM leads UNION SELECT sp_assigned FROM won_deals
"""

LEADS_WITHOUT_DEALS_SQL = f"""
SELECT cust_id, cust_name, region, state, sp_assigned, lead_date FROM {_LEADS} l
WHERE NOT EXISTS (SELECT 1 FROM won_deals d WHERE d.cust_id = l.cust_id)
"""
