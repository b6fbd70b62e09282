"""Reusable DataFrame operators.

cleansing   newest version per key, validity end dates, sales and price repair
keys        gap-free surrogate keys, a distributed global rank, running totals, next business numbers
quality     key, text, domain and rule checks, table shapes
sequences   runs, chains and a-b-a patterns per entity, hot entities split by chunk
cohorts     first appearance, year-end periods and retention shares
hierarchy   tree depth by pointer doubling, subtree totals, and number ranges of subtrees
statistics  exact medians from per-value counts
changes     row-level deletes, updates, key remaps, SQL NOT IN and the difference of table versions
spatial     neighbours within a distance on the earth
temporal    the version of a row that was valid on a date
resampling  confidence ranges of means
survival    shares remaining, with spells that have not ended
profiles    column profiles that can be merged
fuzzy       joins between names with typing errors
"""
