"""Staff register and pay history: the reporting tree, pay comparisons and pay growth."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import months_between_whole, ratio
from stratum.operators.hierarchy import subtree_totals, tree_intervals, tree_levels
from stratum.operators.keys import global_rank
from stratum.operators.sequences import break_ids
from stratum.operators.statistics import exact_median_by
from stratum.sources.tables import read_table

def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff")


def _levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    staff = _staff(spark, tables_dir)
    return tree_levels(staff, "emp_id", "mgr_id")


def staff_hierarchy_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth of every employee below the top of the reporting tree."""
    staff = _staff(spark, tables_dir).select("emp_id", "full_name")
    return _levels(spark, tables_dir).join(staff, "emp_id").select(
        "emp_id", "full_name", "mgr_id", "level")


def staff_top_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee with the top manager heading its chain and that manager's name."""
    names = _staff(spark, tables_dir).select(F.col("emp_id").alias("root"),
                                             F.col("full_name").alias("root_name"))
    return _levels(spark, tables_dir).join(names, "root").select(
        "emp_id", F.col("root").alias("root_id"), "root_name", "level")


def staff_tree_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of all employees, such that everyone below a manager is in the range of the manager's numbers."""
    return tree_intervals(read_table(spark, tables_dir, "staff"), "emp_id", "mgr_id")


def staff_span_of_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct reports, all reports and deepest level below, for every manager."""
    totals = subtree_totals(_levels(spark, tables_dir), "emp_id", "mgr_id")
    return totals.filter(F.col("direct_reports") > 0)


def staff_earning_more_than_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paid more than their own manager."""
    staff = _staff(spark, tables_dir)
    mgr = staff.select(F.col("emp_id").alias("_m"), F.col("salary").alias("mgr_salary"))
    return staff.join(mgr, staff.mgr_id == mgr._m).filter(
        F.col("salary") > F.col("mgr_salary")).select(
        "emp_id", "full_name", "salary", "mgr_id", "mgr_salary")


def staff_above_department_average(spark: SparkSession, tables_dir: str,
                                   factor: str = "0.90") -> DataFrame:
    """Employees paid more than ``factor`` times their department's mean salary.

    Department totals come from a grouped aggregate joined back, so a very
    large department is combined map-side instead of filling one window task.
    The comparison and the differences are done on exact sums.
    """
    staff = _staff(spark, tables_dir).filter(F.col("salary").isNotNull())
    dept = staff.groupBy("dept_id").agg(F.sum("salary").alias("_sum"), F.count("salary").alias("_n"))
    joined = staff.join(dept, "dept_id")
    f = F.lit(Decimal(factor))
    above = F.col("salary") * F.col("_n") > f * F.col("_sum")
    return joined.filter(above).select(
        "emp_id", "dept_id", "salary",
        ratio(F.col("_sum"), F.col("_n"), 2).alias("dept_avg"),
        ratio(F.col("salary") * F.col("_n") - F.col("_sum"), F.col("_n"), 2).alias("diff_from_avg"))


def staff_nth_highest_salary(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The n-th highest distinct salary and the employees who earn it.

    The distinct salaries are ordered once with a top-n plan (a bounded sort
    per partition and a merge), never a cursor or a driver loop.
    """
    staff = _staff(spark, tables_dir)
    nth = (staff.filter(F.col("salary").isNotNull()).select("salary").distinct()
           .orderBy(F.col("salary").desc()).offset(n - 1).limit(1))
    return staff.join(nth, "salary").select(F.lit(n).cast("int").alias("n"), "salary", "emp_id")


def department_median_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median salary of each department."""
    med = exact_median_by(_staff(spark, tables_dir), "dept_id", "salary", "median_salary")
    return med.select("dept_id", F.col("lines").alias("employees"),
                      F.col("median_salary").cast("decimal(12,3)").alias("median_salary"))


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pay_changes").dropDuplicates(["emp_id", "change_date"])


def staff_between_department_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paid below their own department's average but above that of some department."""
    paid = _staff(spark, tables_dir).filter("salary IS NOT NULL")
    averages = paid.groupBy(F.col("dept_id").alias("_dept")).agg(
        F.sum("salary").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    # Above some average means above the lowest one, a single value.
    exact = (F.col("_sum").cast("decimal(22,2)") / F.col("_n").cast("decimal(12,0)"))
    lowest = averages.select(F.min(exact)).scalar()
    return (paid.join(averages, F.col("dept_id").eqNullSafe(F.col("_dept")))
            .filter((F.col("salary") * F.col("_n") < F.col("_sum")) & (F.col("salary") > lowest))
            .select("emp_id", "dept_id", "salary", ratio(F.col("_sum"), F.col("_n"), 2).alias("dept_avg")))


def staff_skill_division(spark: SparkSession, tables_dir: str,
                         required: Sequence[Sequence[str]] = (("SQL",), ("SQL", "Excel"))) -> DataFrame:
    """Employees whose skills are exactly one of the required sets, whatever their case and edge spaces."""
    skill = F.upper(F.trim("skill"))
    owned = (read_table(spark, tables_dir, "staff_skills").filter("skill IS NOT NULL")
             .groupBy("emp_id").agg(F.sort_array(F.collect_set(skill)).alias("skills")))
    wanted = [F.col("skills") == F.lit(sorted({s.strip(" ").upper() for s in one})) for one in required]
    return owned.filter(reduce(or_, wanted)).select("emp_id", F.size("skills").cast("long").alias("skill_count"))


def pay_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest salary, promotions, largest raise, any fall, months between changes, growth rank.

    One window pass per employee finds the previous change; one aggregate
    summarises each employee; the growth rank is a distributed global rank.
    """
    changes = _changes(spark, tables_dir)
    w = Window.partitionBy("emp_id").orderBy("change_date")
    prev_sal = F.lag("salary").over(w)
    prev_date = F.lag("change_date").over(w)
    stepped = changes.select(
        "emp_id", "change_date", "salary", "promotion",
        ratio(F.col("salary") - prev_sal, prev_sal, 2, factor=100).alias("_raise"),
        (F.col("salary") < prev_sal).alias("_fell"),
        months_between_whole(prev_date, F.col("change_date")).alias("_months"))
    per_emp = stepped.groupBy("emp_id").agg(
        F.max(F.struct("change_date", "salary")).alias("_last"),
        F.min(F.struct("change_date", "salary")).alias("_first"),
        F.count_if(F.lower("promotion") == "yes").alias("promotions"),
        F.max("_raise").alias("max_raise_pct"),
        F.max(F.col("_fell").cast("int")).alias("_fell"),
        F.avg("_months").alias("avg_months_between"))
    # These types keep 28 decimal places of the quotient, enough to tell any two ratios of salaries apart.
    first_cents = (F.col("_first.salary") * 100).cast("decimal(10,0)")
    last_cents = (F.col("_last.salary") * 100).cast("decimal(30,20)")
    growth = F.when(first_cents != 0, last_cents / first_cents)
    keyed = per_emp.withColumns({"_growth": growth, "_first_date": F.col("_first.change_date")})
    ranked = global_rank(keyed, [F.col("_growth").desc(), F.col("_first_date").asc(),
                                 F.col("emp_id").asc()], "growth_rank", ["_growth", "_first_date"])
    staff = _staff(spark, tables_dir).select("emp_id")
    joined = staff.join(ranked, "emp_id", "left")
    return joined.select(
        "emp_id",
        F.col("_last.salary").alias("latest_salary"),
        F.coalesce("promotions", F.lit(0)).cast("long").alias("promotions"),
        "max_raise_pct",
        F.when(F.col("_fell") == 1, "N").otherwise("Y").alias("never_decreased"),
        "avg_months_between",
        F.col("growth_rank").cast("int").alias("growth_rank"))


def pay_rising_runs(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Employees whose salary rose strictly over at least ``n`` consecutive changes."""
    changes = _changes(spark, tables_dir)
    w = Window.partitionBy("emp_id").orderBy("change_date")
    rising = F.col("salary") > F.lag("salary").over(w)
    chained = break_ids(changes, ["emp_id"], ["change_date"], rising)
    runs = chained.groupBy("emp_id", "_chain").agg(
        F.count(F.lit(1)).alias("_len"), F.min("change_date").alias("_start"))
    best = runs.groupBy("emp_id").agg(
        F.max(F.struct("_len", (-F.unix_date("_start")).alias("_neg"))).alias("_b"))
    return best.filter(F.col("_b._len") >= n).select(
        "emp_id", F.col("_b._len").cast("int").alias("longest_run"),
        F.date_from_unix_date(-F.col("_b._neg")).alias("run_start"))


def hires_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hires per calendar month from the first to the last hiring month; zero when none.

    The month spine covers the hiring period's calendar (a few hundred months),
    not the rows; hires are counted per month and joined onto it.
    """
    staff = _staff(spark, tables_dir).filter(F.col("hire_date").isNotNull())
    month = F.trunc("hire_date", "month")
    counts = staff.groupBy(month.alias("m")).agg(F.count(F.lit(1)).alias("hires"))
    spine = staff.agg(F.min(month).alias("lo"), F.max(month).alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return spine.join(counts, "m", "left").select(
        F.year("m").cast("int").alias("hire_year"), F.month("m").cast("int").alias("hire_month"),
        F.coalesce("hires", F.lit(0)).cast("long").alias("hires"))
