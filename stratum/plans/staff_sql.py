"""DuckDB SQL stating the expected results for the staff and pay jobs, with default parameters."""

_TREE = """
tree AS (
  WITH RECURSIVE t(emp_id, mgr_id, root_id, level) AS (
    SELECT emp_id, mgr_id, emp_id, 0 FROM staff WHERE mgr_id IS NULL
    UNION ALL
    SELECT s.emp_id, s.mgr_id, t.root_id, t.level + 1 FROM staff s JOIN t ON s.mgr_id = t.emp_id)
  SELECT * FROM t)
"""

STAFF_HIERARCHY_LEVELS_SQL = f"""
WITH {_TREE}
SELECT t.emp_id, s.full_name, t.mgr_id, CAST(t.level AS INTEGER) AS level
FROM tree t JOIN staff s ON s.emp_id = t.emp_id
"""

STAFF_TOP_MANAGER_SQL = f"""
WITH {_TREE}
SELECT t.emp_id, t.root_id, r.full_name AS root_name, CAST(t.level AS INTEGER) AS level
FROM tree t JOIN staff r ON r.emp_id = t.root_id
"""

STAFF_SPAN_OF_CONTROL_SQL = f"""
WITH {_TREE},
pairs AS (
  WITH RECURSIVE p(anc, emp_id, depth) AS (
    SELECT t.mgr_id, t.emp_id, 1 FROM tree t WHERE t.mgr_id IS NOT NULL
    UNION ALL
    SELECT t.mgr_id, p.emp_id, p.depth + 1 FROM p JOIN tree t ON t.emp_id = p.anc WHERE t.mgr_id IS NOT NULL)
  SELECT * FROM p)
SELECT anc AS emp_id, count(*) FILTER (WHERE depth = 1) AS direct_reports,
       count(DISTINCT emp_id) AS all_reports, CAST(max(depth) AS INTEGER) AS max_depth_below
FROM pairs GROUP BY anc
"""

STAFF_EARNING_MORE_THAN_MANAGER_SQL = """
SELECT e.emp_id, e.full_name, e.salary, e.mgr_id, m.salary AS mgr_salary
FROM staff e JOIN staff m ON e.mgr_id = m.emp_id WHERE e.salary > m.salary
"""

STAFF_ABOVE_DEPARTMENT_AVERAGE_SQL = """
WITH d AS (SELECT dept_id, sum(salary) AS s, count(salary) AS n FROM staff GROUP BY dept_id)
SELECT e.emp_id, e.dept_id, e.salary,
       round((CAST(d.s AS DOUBLE) / d.n) * (1 + 1e-12), 2) AS dept_avg,
       round(((e.salary * d.n - d.s) / d.n) * (1 + 1e-12), 2) AS diff_from_avg
FROM staff e JOIN d ON e.dept_id = d.dept_id
WHERE e.salary IS NOT NULL AND e.salary * d.n > 0.90 * d.s
"""

NTH_HIGHEST_SALARY_SQL = """
WITH s AS (SELECT DISTINCT salary FROM staff WHERE salary IS NOT NULL ORDER BY salary DESC LIMIT 1 OFFSET 2)
SELECT 3 AS n, e.salary, e.emp_id FROM staff e JOIN s ON e.salary = s.salary
"""

DEPARTMENT_MEDIAN_SALARY_SQL = """
SELECT dept_id, count(salary) AS employees,
       CAST(quantile_cont(salary, 0.5) AS DECIMAL(12,3)) AS median_salary
FROM staff WHERE salary IS NOT NULL GROUP BY dept_id
"""

_CHANGES = "(SELECT DISTINCT ON (emp_id, change_date) * FROM pay_changes)"


def _months(a: str, b: str) -> str:
    return (f"((year({b}) - year({a})) * 12 + month({b}) - month({a}) "
            f"- CASE WHEN day({b}) < day({a}) THEN 1 ELSE 0 END)")


PAY_HISTORY_REPORT_SQL = f"""
WITH c AS (
  SELECT *, lag(salary) OVER (PARTITION BY emp_id ORDER BY change_date) AS ps,
         lag(change_date) OVER (PARTITION BY emp_id ORDER BY change_date) AS pd
  FROM {_CHANGES} x),
e AS (
  SELECT emp_id, arg_max(salary, change_date) AS latest_salary, arg_min(salary, change_date) AS first_salary,
         min(change_date) AS first_date,
         count(*) FILTER (WHERE lower(promotion) = 'yes') AS promotions,
         max(round((100.0 * (salary - ps) / ps) * (1 + 1e-12), 2)) AS max_raise_pct,
         bool_or(salary < ps) AS fell,
         avg({_months('pd', 'change_date')}) AS avg_months_between
  FROM c GROUP BY emp_id),
r AS (SELECT *, rank() OVER (ORDER BY latest_salary / first_salary DESC, first_date ASC) AS growth_rank FROM e)
SELECT s.emp_id, r.latest_salary, coalesce(r.promotions, 0) AS promotions, r.max_raise_pct,
       CASE WHEN r.fell THEN 'N' ELSE 'Y' END AS never_decreased, r.avg_months_between,
       CAST(r.growth_rank AS INTEGER) AS growth_rank
FROM staff s LEFT JOIN r ON r.emp_id = s.emp_id
"""

PAY_RISING_RUNS_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN salary > lag(salary) OVER (PARTITION BY emp_id ORDER BY change_date) THEN 0 ELSE 1 END AS st
  FROM {_CHANGES} x),
g AS (SELECT *, sum(st) OVER (PARTITION BY emp_id ORDER BY change_date) AS run FROM c),
r AS (SELECT emp_id, run, count(*) AS len, min(change_date) AS start FROM g GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY len DESC, start) AS rn FROM r)
SELECT emp_id, CAST(len AS INTEGER) AS longest_run, start AS run_start FROM b WHERE rn = 1 AND len >= 3
"""

HIRES_BY_MONTH_SQL = """
WITH m AS (
  SELECT unnest(generate_series(date_trunc('month', min(hire_date)), date_trunc('month', max(hire_date)),
                                INTERVAL 1 MONTH)) AS m FROM staff),
h AS (SELECT date_trunc('month', hire_date) AS m, count(*) AS hires FROM staff GROUP BY 1)
SELECT CAST(year(m.m) AS INTEGER) AS hire_year, CAST(month(m.m) AS INTEGER) AS hire_month,
       coalesce(h.hires, 0) AS hires
FROM m LEFT JOIN h ON h.m = m.m
"""
