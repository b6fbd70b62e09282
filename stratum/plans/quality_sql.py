"""DuckDB SQL stating the expected results for the quality checks on the raw sources."""

_KEYS = [("crm_cust_info", "cust_id"), ("crm_prd_info", "prd_id"), ("erp_cust_az12", "cid"),
         ("erp_loc_a101", "cid"), ("erp_px_cat_g1v2", "id")]

CHECK_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value, count(*) AS row_count
FROM {t} GROUP BY {k}
HAVING count(*) > 1 OR {k} IS NULL OR regexp_full_match(CAST({k} AS VARCHAR), ' *')"""
    for t, k in _KEYS)

# String columns of the six raw sources, in table order.
_STRING_COLUMNS = {
    "crm_cust_info": ["cust_key", "cust_firstname", "cust_lastname", "cust_marital_status", "cust_gender"],
    "crm_prd_info": ["prd_key", "prd_nm", "prd_line"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key"],
    "erp_cust_az12": ["cid", "gen"],
    "erp_loc_a101": ["cid", "cntry"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenance"],
}

CHECK_UNWANTED_SPACES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, hex(encode({c})) AS value_hex,
       count(*) AS row_count
FROM {t}
WHERE {c} IS NOT NULL AND ({c} LIKE ' %' OR {c} LIKE '% ' OR regexp_matches({c}, '[\\x00-\\x1f\\x7f]'))
GROUP BY {c}"""
    for t, cols in _STRING_COLUMNS.items() for c in cols)

_CODED = [("crm_cust_info", "cust_marital_status"), ("crm_cust_info", "cust_gender"),
          ("crm_prd_info", "prd_line"), ("erp_cust_az12", "gen"), ("erp_loc_a101", "cntry"),
          ("erp_px_cat_g1v2", "maintenance")]

CHECK_CODE_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count "
    f"FROM {t} GROUP BY {c}" for t, c in _CODED)


def _bad(c: str) -> str:
    return (f"({c} IS NULL OR {c} <= 0 OR length(CAST({c} AS VARCHAR)) <> 8 "
            f"OR {c} < 19000101 OR {c} > 20500101)")


CHECK_SALES_RULES_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE {_bad('sls_order_dt')}) AS bad_order_date,
         count(*) FILTER (WHERE {_bad('sls_ship_dt')}) AS bad_ship_date,
         count(*) FILTER (WHERE {_bad('sls_due_dt')}) AS bad_due_date,
         count(*) FILTER (WHERE NOT {_bad('sls_order_dt')} AND NOT {_bad('sls_ship_dt')}
                          AND sls_order_dt > sls_ship_dt) AS order_after_ship,
         count(*) FILTER (WHERE NOT {_bad('sls_order_dt')} AND NOT {_bad('sls_due_dt')}
                          AND sls_order_dt > sls_due_dt) AS order_after_due,
         count(*) FILTER (WHERE sls_sales IS NULL OR sls_sales <= 0 OR sls_quantity IS NULL OR sls_price IS NULL
                          OR sls_sales <> sls_quantity * sls_price) AS sales_mismatch,
         count(*) FILTER (WHERE sls_quantity IS NULL OR sls_quantity <= 0) AS bad_quantity,
         count(*) FILTER (WHERE sls_price IS NULL OR sls_price <= 0) AS bad_price
  FROM crm_sales_details)
SELECT 'bad_order_date' AS rule, bad_order_date AS violations FROM c
UNION ALL SELECT 'bad_ship_date', bad_ship_date FROM c
UNION ALL SELECT 'bad_due_date', bad_due_date FROM c
UNION ALL SELECT 'order_after_ship', order_after_ship FROM c
UNION ALL SELECT 'order_after_due', order_after_due FROM c
UNION ALL SELECT 'sales_mismatch', sales_mismatch FROM c
UNION ALL SELECT 'bad_quantity', bad_quantity FROM c
UNION ALL SELECT 'bad_price', bad_price FROM c
"""

CHECK_PRODUCT_RULES_SQL = """
WITH p AS (
  SELECT p.*, g.id IS NULL AS unknown
  FROM crm_prd_info p LEFT JOIN erp_px_cat_g1v2 g ON replace(substring(p.prd_key, 1, 5), '-', '_') = g.id),
c AS (
  SELECT count(*) FILTER (WHERE prd_cost IS NULL OR prd_cost < 0) AS bad_cost,
         count(*) FILTER (WHERE prd_end_date IS NOT NULL AND prd_end_date < prd_start_dt) AS end_before_start,
         count(*) FILTER (WHERE unknown) AS unknown_category,
         count(*) FILTER (WHERE prd_line IS NULL OR upper(trim(prd_line, ' ')) NOT IN ('M', 'R', 'S', 'T')) AS bad_line
  FROM p)
SELECT 'bad_cost' AS rule, bad_cost AS violations FROM c
UNION ALL SELECT 'end_before_start', end_before_start FROM c
UNION ALL SELECT 'unknown_category', unknown_category FROM c
UNION ALL SELECT 'bad_line', bad_line FROM c
"""

CHECK_BIRTHDATES_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE bdate IS NULL) AS missing,
         count(*) FILTER (WHERE bdate < DATE '1924-01-01') AS too_old,
         count(*) FILTER (WHERE bdate > DATE '2025-01-01') AS future
  FROM erp_cust_az12)
SELECT 'missing' AS rule, missing AS violations FROM c
UNION ALL SELECT 'too_old', too_old FROM c
UNION ALL SELECT 'future', future FROM c
"""

# Declared column types of the raw tables, in table order, as Spark spells them.
_TABLE_TYPES = {
    "crm_cust_info": "cust_id bigint, cust_key string, cust_firstname string, cust_lastname string, "
                     "cust_marital_status string, cust_gender string, cust_create_date date",
    "crm_prd_info": "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                    "prd_start_dt timestamp_ntz, prd_end_date timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
                         "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
    "leads": "cust_id bigint, cust_name string, sector string, city string, state string, "
             "postal_code bigint, region string, sp_assigned string, lead_date date",
    "won_deals": "cust_id bigint, cust_name string, sp_assigned string, category string, "
                 "order_date date, sales_amt decimal(10,2)",
    "retail_monthly": "sales_month date, naics_code string, kind_of_business string, "
                      "reason_for_null string, sales decimal(12,2)",
    "legislator_terms": "id_bioguide string, term_number int, term_type string, term_start date, "
                        "term_end date, state string, district int, party string",
    "staff": "emp_id bigint, full_name string, dept_id int, salary decimal(10,2), hire_date date, mgr_id bigint",
    "pay_changes": "emp_id bigint, change_date date, salary decimal(10,2), promotion string",
}

PROFILE_TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, {types.count(', ') + 1} AS column_count, "
    f"'{types}' AS column_types FROM {t}" for t, types in _TABLE_TYPES.items())
