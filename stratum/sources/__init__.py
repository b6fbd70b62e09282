"""Reading and writing tables.

tables     folders of Parquet tables
delimited  strict and lenient typed CSV, escaped tab-separated text
documents  JSON lines, JSON arrays and JSON text columns
loads      all-or-nothing loads into a table store
store      whole-table versions swapped in by rename, with recovery
"""
