"""Loading a delimited or JSON file set into a stored table, all or nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratum.sources.delimited import read_csv_strict
from stratum.sources.documents import read_documents
from stratum.sources.store import TableStore


def load_csv_strict(spark: SparkSession, path: str, schema: StructType | str,
                    store: TableStore, name: str) -> DataFrame:
    """Parse every line of a CSV file set and store it as table ``name``.

    The parse runs inside the write of a new version; a malformed line fails
    that write, so the swap never happens and the store is left unchanged.
    """
    return store.replace(name, read_csv_strict(spark, path, schema))


def load_documents(spark: SparkSession, path: str, schema: StructType | str,
                   store: TableStore, name: str, array_path: str | None = None) -> DataFrame:
    """Read JSON documents with a declared schema and store them as table ``name``.

    ``path`` holds one object per line; ``array_path``, if given, more of them in files of one array each.
    """
    documents = read_documents(spark, path, schema)
    if array_path:
        arrays = read_documents(spark, array_path, schema, array_file=True)
        documents = documents.unionByName(arrays.select(documents.columns))
    return store.replace(name, documents)
