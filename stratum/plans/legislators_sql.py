"""DuckDB SQL stating the expected results for the legislator cohort jobs, with default parameters."""

_TERMS = "(SELECT DISTINCT ON (id_bioguide, term_number) * FROM legislator_terms)"


def _age(start: str, end: str) -> str:
    return (f"(year({end}) - year({start}) - CASE WHEN month({end}) < month({start}) OR "
            f"(month({end}) = month({start}) AND day({end}) < day({start})) THEN 1 ELSE 0 END)")


_FIRSTS = f"""
t AS (SELECT * FROM {_TERMS} x),
f AS (
  SELECT id_bioguide, min(term_start) AS first_term,
         arg_min(state, (term_start, term_number)) AS first_state,
         count(DISTINCT term_number) AS terms
  FROM t GROUP BY id_bioguide)
"""

_YEAR_END = f"""
{_FIRSTS},
te AS (
  SELECT t.id_bioguide, f.first_term, f.first_state, t.term_start, t.term_end,
         CASE WHEN t.term_end IS NOT NULL AND t.term_end >= t.term_start
              THEN list_filter(list_transform(generate_series(year(t.term_start), year(t.term_end)),
                                              lambda y: make_date(CAST(y AS INTEGER), 12, 31)),
                               lambda d: d >= t.term_start AND d <= t.term_end)
              ELSE [] END AS ends
  FROM t JOIN f ON t.id_bioguide = f.id_bioguide),
p AS (
  SELECT id_bioguide, first_term, first_state, CAST(year(first_term) AS INTEGER) AS first_year,
         CAST(floor(year(first_term) / 100) + 1 AS INTEGER) AS first_century,
         CAST(CASE WHEN len(ends) = 0 THEN 0 END AS INTEGER) AS period
  FROM te WHERE len(ends) = 0
  UNION ALL
  SELECT id_bioguide, first_term, first_state, CAST(year(first_term) AS INTEGER),
         CAST(floor(year(first_term) / 100) + 1 AS INTEGER),
         CAST({_age('first_term', 'd')} AS INTEGER)
  FROM (SELECT *, unnest(ends) AS d FROM te WHERE len(ends) > 0) u)
"""


def _retention(cohort: str) -> str:
    part = f"PARTITION BY {cohort}" if cohort else ""
    sel = f"{cohort}, " if cohort else ""
    return f"""
, r AS (SELECT {sel}period, count(DISTINCT id_bioguide) AS cohort_retained FROM p GROUP BY {sel}period),
s AS (SELECT {sel}period, cohort_retained,
             first_value(cohort_retained) OVER ({part} ORDER BY period) AS cohort_size FROM r)
SELECT {sel}period, cohort_retained, cohort_size,
       round((CAST(cohort_retained AS DOUBLE) / cohort_size) * (1 + 1e-12), 4) AS pct_retained
FROM s
"""


LEGISLATOR_FIRST_TERM_SQL = f"WITH {_FIRSTS} SELECT * FROM f"

RETENTION_BY_TERM_START_SQL = f"""
WITH {_FIRSTS},
p AS (SELECT t.id_bioguide, CAST({_age('f.first_term', 't.term_start')} AS INTEGER) AS period
      FROM t JOIN f ON t.id_bioguide = f.id_bioguide)
{_retention('')}
"""

RETENTION_BY_YEAR_END_SQL = f"WITH {_YEAR_END} {_retention('')}"
RETENTION_BY_FIRST_YEAR_SQL = f"WITH {_YEAR_END} {_retention('first_year')}"
RETENTION_BY_CENTURY_SQL = f"WITH {_YEAR_END} {_retention('first_century')}"
RETENTION_BY_FIRST_STATE_SQL = f"WITH {_YEAR_END} {_retention('first_state')}"

RETENTION_PIVOT_SQL = f"""
WITH {_YEAR_END}
, r AS (SELECT first_year, period, count(DISTINCT id_bioguide) AS n FROM p GROUP BY 1, 2),
s AS (SELECT *, first_value(n) OVER (PARTITION BY first_year ORDER BY period) AS cohort_size FROM r)
SELECT first_year, max(cohort_size) AS cohort_size,
""" + ",\n".join(
    f"coalesce(max(CASE WHEN period = {i} THEN round((100.0 * n / cohort_size) * (1 + 1e-12), 2) END), 0.0) AS yr_{i}"
    for i in range(11)) + "\nFROM s GROUP BY first_year"

_ORDERED = f"""
o AS (
  SELECT *, row_number() OVER (PARTITION BY id_bioguide ORDER BY term_start, term_number) AS rn,
         lag(party) OVER (PARTITION BY id_bioguide ORDER BY term_start, term_number) AS prev_party,
         lag(term_end) OVER (PARTITION BY id_bioguide ORDER BY term_start, term_number) AS prev_end
  FROM {_TERMS} x)
"""

PARTY_RUNS_SQL = f"""
WITH {_ORDERED},
g AS (SELECT *, sum(CASE WHEN rn = 1 OR party IS DISTINCT FROM prev_party THEN 1 ELSE 0 END)
               OVER (PARTITION BY id_bioguide ORDER BY term_start, term_number) AS run FROM o)
SELECT id_bioguide, arg_min(party, rn) AS party, min(term_start) AS run_start,
       arg_max(term_start, rn) AS run_end, count(*) AS terms
FROM g GROUP BY id_bioguide, run
"""

PARTY_SWITCH_AND_BACK_SQL = f"""
WITH {_ORDERED},
n AS (SELECT id_bioguide, party AS a,
             lead(party, 1) OVER (PARTITION BY id_bioguide ORDER BY term_start, term_number) AS b,
             lead(party, 2) OVER (PARTITION BY id_bioguide ORDER BY term_start, term_number) AS c,
             lead(term_start, 1) OVER (PARTITION BY id_bioguide ORDER BY term_start, term_number) AS mid
      FROM o)
SELECT id_bioguide, a AS party_a, b AS party_b, mid AS middle_term_start FROM n
WHERE a IS NOT NULL AND b IS NOT NULL AND b <> a AND c = a
"""

CONTINUOUS_SERVICE_STREAKS_SQL = f"""
WITH {_ORDERED},
g AS (SELECT *, sum(CASE WHEN prev_end IS NOT NULL AND term_start <= prev_end THEN 0 ELSE 1 END)
               OVER (PARTITION BY id_bioguide ORDER BY term_start, term_number) AS streak FROM o)
SELECT id_bioguide, min(term_start) AS streak_start,
       max(CASE WHEN rn = mx THEN term_end END) AS streak_end, count(*) AS terms
FROM (SELECT *, max(rn) OVER (PARTITION BY id_bioguide, streak) AS mx FROM g) z
GROUP BY id_bioguide, streak
"""

LATEST_TERM_PARTY_SQL = f"""
WITH l AS (
  SELECT id_bioguide, term_start, party, state,
         row_number() OVER (PARTITION BY id_bioguide ORDER BY term_start DESC, term_number DESC) AS rn
  FROM {_TERMS} x)
SELECT id_bioguide, term_start AS last_term_start, state FROM l WHERE rn = 1 AND party = 'Harbor'
"""

LEGISLATOR_SERVICE_SURVIVAL_SQL = """
WITH served AS (
  SELECT id_bioguide, min(term_start) AS first, max((term_start, term_number, term_end)) AS last
  FROM legislator_terms WHERE term_start <= DATE '2025-01-01' GROUP BY 1),
ends AS (SELECT first, last[1] AS s, last[3] AS e FROM served),
known AS (
  SELECT first, coalesce(e >= s AND e <= DATE '2025-01-01', false) AS over,
         CASE WHEN e >= s THEN least(e, DATE '2025-01-01') ELSE s END AS until FROM ends),
spells AS (
  SELECT year(until) - year(first) - ((month(until), day(until)) < (month(first), day(first)))::INT AS years, over FROM known),
counts AS (
  SELECT years, count(*) FILTER (over) AS left_office, count(*) FILTER (NOT over) AS unfinished FROM spells GROUP BY 1),
risk AS (SELECT *, sum(left_office + unfinished) OVER (ORDER BY years DESC) AS at_risk FROM counts)
SELECT years, at_risk::BIGINT AS at_risk, left_office, unfinished,
       (SELECT product(1 - r.left_office / r.at_risk) FROM risk r WHERE r.years <= risk.years) AS share_remaining
FROM risk"""
