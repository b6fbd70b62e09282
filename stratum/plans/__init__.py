"""The jobs, each ``job(spark, tables_dir, **parameters) -> DataFrame``.

warehouse        silver rules and the gold star schema
warehouse_jobs   reports on the gold layer
sales_insights   margins, product classes, customer scores, the calendar and the quality gate
places           routes between places and road accidents
warehouse_build  stored bronze, silver and gold layers, customer merges
quality          checks on the raw sources
deals            lead and deal book reports
table_changes    archive, reassignment, deletion, id remaps, order appends, export
retail           monthly retail series
legislators      cohort retention, runs and streaks of terms
staff            reporting tree, pay comparisons and pay history
events           JSON properties of application events

Each ``*_sql`` module beside a job module states the same results in DuckDB SQL,
which the tests compare with the jobs.
"""
