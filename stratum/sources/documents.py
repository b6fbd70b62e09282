"""JSON documents: one object per line, or one file holding an array of objects.

Documents are read with a declared schema: fields not in the schema are
ignored, missing fields are NULL, and keys may come in any order.  JSON-lines
files are split across tasks; a single-array file must be parsed whole
(``multiLine``), one task per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.sources.delimited import DATE_FORMAT, TIMESTAMP_FORMAT, as_schema


def read_documents(spark: SparkSession, path: str, schema: StructType | str,
                   array_file: bool = False) -> DataFrame:
    """Read JSON objects into typed rows; malformed documents fail the read."""
    return (spark.read.schema(as_schema(schema))
            .option("multiLine", str(array_file).lower())
            .option("mode", "FAILFAST")
            .option("dateFormat", DATE_FORMAT)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .json(path))


def write_documents(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per line; NULL fields are left out of the object."""
    df.write.mode(mode).option("dateFormat", DATE_FORMAT).json(path)


def unwrap_object_ids(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace ``{"$oid": "..."}`` structs by their string value."""
    return df.withColumns({c: F.col(c).getField("$oid") for c in cols})


def json_column_to_rows(df: DataFrame, column: str, schema: str, keep: list[str]) -> DataFrame:
    """Parse a JSON text column with a declared schema into typed columns.

    A JSON object becomes one row with its fields as columns; a JSON array of
    objects becomes one row per element (``explode_outer``, so a row whose
    array is empty or missing stays, with NULL fields).  Unparseable text
    gives NULL fields rather than failing the job.
    """
    parsed = F.from_json(F.col(column), schema, {"mode": "PERMISSIVE"})
    if schema.strip().lower().startswith("array"):
        return df.select(*keep, F.explode_outer(parsed).alias("_doc")).select(*keep, "_doc.*")
    return df.select(*keep, parsed.alias("_doc")).select(*keep, "_doc.*")
