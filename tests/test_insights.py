"""Distances, versions, running totals, trees, resampling, survival, profiles, names and change logs.

Rows are made up for the tests; each operator is compared with a plain version or a worked example.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratum.operators.changes import version_difference
from stratum.operators.fuzzy import fold_name, similar_names
from stratum.operators.hierarchy import tree_intervals
from stratum.operators.keys import running_total
from stratum.operators.profiles import merge_profiles, profile_columns
from stratum.operators.resampling import mean_ranges
from stratum.operators.spatial import EARTH_RADIUS, count_within, cubes_around
from stratum.operators.survival import survival_table
from stratum.operators.temporal import join_valid_version
from stratum.plans import (
    sales_insights,
    warehouse_jobs,
)
from stratum.plans.warehouse_build import build_warehouse
from stratum.plans.warehouse_sql import with_warehouse
from tests.conftest import _key, _norm, duck_rows


def metres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("block", [3, 2000])
def test_neighbours_equal_a_comparison_of_all_pairs(spark, block):
    r = random.Random(3)
    crowd = [(51 + r.random() / 200, r.random() / 200) for _ in range(120)]
    poles = [(90.0, 10.0), (90.0, -170.0), (89.999, 100.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (0.001, -179.999)]
    points = crowd + crowd[:5] * 3 + poles + [(None, 1.0), (91.0, 0.0), (0.0, 181.0), (10.0, 10.0)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, lat double, lon double")
    valid = [p[0] is not None and abs(p[0]) <= 90 and abs(p[1]) <= 180 for p in points]
    expected = {i: sum(ok and metres(p, q) <= 250 for q, ok in zip(points, valid, strict=True)) - 1 if valid[i] else None
                for i, p in enumerate(points)}
    assert {x.id: x.near for x in count_within(rows, "lat", "lon", 250, "near", block).collect()} == expected
    assert sum(filter(None, expected.values())) % 2 == 0


def test_few_points_reach_more_than_one_cube(spark):
    r = random.Random(4)
    points = spark.createDataFrame([(r.random() * 1e4, r.random() * 1e4, r.random() * 1e4) for _ in range(500)], "x double, y double, z double")
    around = cubes_around(points, {f"_{c}": F.col(c) for c in "xyz"}, reach=10, edge=40)
    assert 500 < around.count() < 4 * 500
    assert around.filter("_x * 40 > x + 10 OR (_x + 1) * 40 < x - 10").count() == 0


def test_rows_meet_the_version_of_their_day(spark):
    day = dt.date
    versions = spark.createDataFrame(
        [("a", day(2020, 1, 5), 1, 10), ("a", day(2020, 3, 1), 2, 20), ("a", day(2020, 3, 1), 3, 30), ("a", day(2030, 1, 1), 4, 40),
         ("b", day(2021, 1, 1), 5, 50), ("a", None, 6, 60)], "k string, since date, id int, cost int")
    rows = [("a", day(2020, 1, 4), None), ("a", day(2020, 1, 5), 10), ("a", day(2020, 2, 29), 10), ("a", day(2020, 3, 1), 30),
            ("a", day(2024, 7, 1), 30), ("b", day(2020, 1, 1), None), ("b", day(2024, 7, 1), 50), ("c", day(2020, 1, 9), None),
            ("a", None, None), (None, day(2020, 3, 1), None), ("a", day(2020, 3, 1), 30)]
    lines = spark.createDataFrame([(k, d, i) for i, (k, d, _) in enumerate(rows)], "k string, at date, line int")
    found = join_valid_version(lines, "k", "at", versions, "k", "since", order=["id"], keep=["cost"])
    assert found.columns == ["k", "at", "line", "cost"]
    assert sorted((r.line, r.cost) for r in found.collect()) == [(i, c) for i, (_, _, c) in enumerate(rows)]
    assert join_valid_version(lines.limit(0), "k", "at", versions, "k", "since", keep=["cost"]).count() == 0


def test_listed_versions_are_not_broadcast(spark):
    versions = spark.createDataFrame([("a", dt.date(2020, 1, 5), 10)], "k string, since date, cost int")
    lines = spark.createDataFrame([("a", dt.date(2024, 7, 1))], "k string, at date")
    found = join_valid_version(lines, "k", "at", versions, "k", "since", keep=["cost"])
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_running_total_over_many_ranges(spark):
    values = [(i, (i * 37) % 11 - 3 if i % 7 else None) for i in range(500)]
    found = running_total(spark.createDataFrame(values, "i int, v int").repartition(9), [F.desc("i")], "v", "total").collect()
    total, expected = 0, {}
    for i, v in reversed(values):
        total += v or 0
        expected[i] = total
    assert {r.i: r.total for r in found} == expected


def test_tree_ranges_nest_exactly_where_one_is_above_the_other(spark):
    r = random.Random(5)
    up = {0: None, 1: None, **{i: r.randrange(i) for i in range(2, 60)}, **{i: i - 1 for i in range(60, 100)},
          200: 201, 201: 200, 202: 200, 300: 999}
    found = {x.id: x for x in tree_intervals(spark.createDataFrame(list(up.items()), "id long, up long"), "id", "up").collect()}
    assert sorted(found) == list(range(100))  # neither the cycle nor the orphan
    assert sorted(x.first_number for x in found.values()) == list(range(1, 101))

    def above(i):
        while (i := up[i]) is not None:
            yield i

    inside = {(a, b) for a in found for b in found
              if a != b and found[a].first_number < found[b].first_number <= found[a].last_number}
    assert inside == {(a, b) for b in found for a in above(b)}


def test_mean_ranges_are_as_wide_as_theory_says_however_rows_are_dealt(spark):
    r = random.Random(6)
    rows = [(c, int(r.gauss(100, 30))) for c in "ab" for _ in range(4000)] + [("one", 7), (None, 1), ("a", None)]
    df = spark.createDataFrame(rows, "c string, v int")
    first, second = (sorted(map(tuple, mean_ranges(df.repartition(n), "c", "v").collect())) for n in (2, 7))
    assert first == second and [x[:2] for x in first] == [("a", 4000), ("b", 4000), ("one", 1)]
    for c, n, mean, low, high in first[:2]:
        own = [v for k, v in rows if k == c and v is not None]
        half = 1.96 * (sum((v - mean) ** 2 for v in own) / (n - 1)) ** 0.5 / n**0.5
        assert abs(mean - sum(own) / n) < 1e-9 and abs(mean - half - low) < half / 4 and abs(mean + half - high) < half / 4
    assert first[2][2:] == (7.0, 7.0, 7.0)


def test_category_ranges_keep_to_the_allowed_error(spark, sf_dir):
    found = {r.category: r for r in sales_insights.category_mean_sale_range(spark, sf_dir).collect()}
    sql = """SELECT category, count(*), avg(sales_amount), stddev_samp(sales_amount) FROM fact_products
             WHERE category IS NOT NULL AND sales_amount IS NOT NULL GROUP BY 1"""
    for category, n, mean, deviation in duck_rows(with_warehouse(sql), sf_dir)[1]:
        row, half = found[category], 1.96 * deviation / n**0.5
        assert row.lines == n and row.mean_sale == pytest.approx(mean)
        assert n < 5000 or max(abs(mean - half - row.low), abs(mean + half - row.high)) <= half / 4


def test_survival_with_an_unfinished_spell(spark):
    spells = spark.createDataFrame([(2, True), (2, False), (4, True)], "years int, over boolean")
    rows = {r.years: tuple(r)[1:] for r in survival_table(spells, "years", F.col("over")).collect()}
    assert rows == {2: (3, 1, 1, pytest.approx(2 / 3)), 4: (1, 1, 0, 0.0)}


def test_merged_profiles_equal_the_profile_of_all_rows(spark, tmp_path):
    rows = [(i % 900 - 450 if i % 10 else None, ["", " ", "b", "B", "é"][i % 5], None) for i in range(6000)]
    df = spark.createDataFrame(rows, "number int, text string, nothing string")
    parts = [df.filter("number < 9"), df.filter("number >= 9"), df.filter("number IS NULL"), df.limit(0)]
    merged = merge_profiles(profile_columns(parts[0]).unionAll(profile_columns(parts[1])).unionAll(
        profile_columns(parts[2])).unionAll(profile_columns(parts[3])))
    found = {r.column_name: tuple(r)[1:] for r in merged.collect()}
    distinct = len({n for n, _, _ in rows if n is not None})
    assert found["number"][:4] == (6000, 600, "-449", "449") and abs(found["number"][4] / distinct - 1) < 0.05
    assert found["text"] == (6000, 0, "", "é", 5) and found["nothing"] == (6000, 6000, None, None, 0)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(8)
    names = {"".join(r.choices("abc", k=r.randint(0, 14))) for _ in range(250)} | {"anna maria schmidt", "anna marie schmitt", ""}
    typed = {"".join(r.choices("abc", k=r.randint(0, 14))) for _ in range(150)} | {"ana maria schmidt", "xxxxxxxxxxxx"}
    expected = set()
    for t in typed:
        near = {n: distance(t, n) for n in names}
        expected |= {(t, n, d) for n, d in near.items() if d <= 2 and d == min(near.values())}
    frames = [spark.createDataFrame([(x,) for x in s], "x string") for s in (typed, names)]
    assert {tuple(x) for x in similar_names(*frames).collect()} == expected


def test_long_names_equal_a_comparison_of_all_pairs_and_nothing_is_broadcast(spark):
    r = random.Random(9)
    names = ["".join(r.choices("abcde", k=r.randint(26, 36))) for _ in range(60)]
    typed = []
    for name in names:
        text = list(name)
        for _ in range(r.randint(0, 3)):
            at = r.randrange(len(text))
            text[at:at + 1] = r.choice([[], ["x"], [text[at], "y"]])
        typed.append("".join(text))
    expected = {(t, n, d) for t in typed for n in names if (d := distance(t, n)) <= 2}
    found = similar_names(*[spark.createDataFrame([(x,) for x in s], "x string") for s in (typed, names)])
    assert {tuple(x) for x in found.collect()} == expected
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]


def test_names_without_case_accents_and_outer_spaces(spark):
    made_up = [(" ÉLODIE Nuñez ",), ("élodie nuñez",), (None,), ("  ",)]
    assert [x[0] for x in spark.createDataFrame(made_up, "n string").select(fold_name("n")).collect()] == [
        "elodie nunez", "elodie nunez", None, ""]


def test_the_difference_turns_the_old_version_into_the_new_one(spark):
    old = [(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "c")]
    new = [(1, "a"), (2, None), (2, None), (3, "C"), (4, None)]
    frames = [spark.createDataFrame(rows, "i int, t string") for rows in (old, new)]
    changes = Counter(map(tuple, version_difference(*frames).collect()))
    assert changes == {("removed", 1, "a"): 2, ("removed", 3, "c"): 1, ("added", 2, None): 1, ("added", 3, "C"): 1, ("added", 4, None): 1}


STORED = ["customer_order_summary", "sales_by_country_and_age", "category_rolling_sales", "unsold_products", "sales_kpi_sheet",
          "subcategory_orders_between", "line_average_price"]


@pytest.fixture(scope="module")
def gold_dir(spark, sf_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    build_warehouse(spark, sf_dir, out_dir=root)
    return f"{root}/gold"


@pytest.mark.parametrize("name", STORED)
def test_reports_are_the_same_on_stored_gold(spark, sf_dir, gold_dir, name):
    def rows(folder):
        return sorted((tuple(map(_norm, r)) for r in getattr(warehouse_jobs, name)(spark, folder).collect()), key=_key)

    assert rows(gold_dir) == rows(sf_dir)
    files = getattr(warehouse_jobs, name)(spark, gold_dir).inputFiles()
    assert files and all("/gold/" in f for f in files)
