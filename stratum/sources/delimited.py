"""Delimited text: typed CSV loads (strict and lenient) and the escaped tab-separated export.

CSV follows RFC 4180 quoting: a value holding the separator, a quote or a line
break is quoted, and a quote inside it is doubled.  Values are never trimmed.
Reading with ``allow_line_breaks`` parses quoted line breaks correctly but
reads each file in one task, so large exports should arrive as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType, _parse_datatype_string

REJECTED = "_rejected_record"
FILE_ROWS = 500_000
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def as_schema(schema: StructType | str) -> StructType:
    return _parse_datatype_string(schema) if isinstance(schema, str) else schema


def read_csv_strict(spark: SparkSession, path: str, schema: StructType | str,
                    allow_line_breaks: bool = True) -> DataFrame:
    """Read CSV with a header into the declared types; any malformed line fails the read.

    A wrong field count or a value that does not parse as its column's type
    stops the job (FAILFAST), so a caller that writes the result writes
    nothing unless every line parsed.
    """
    return (spark.read.schema(as_schema(schema)).options(**_CSV_OPTIONS)
            .option("mode", "FAILFAST").option("multiLine", str(allow_line_breaks).lower())
            .csv(path))


def read_csv_lenient(spark: SparkSession, path: str, schema: StructType | str,
                     allow_line_breaks: bool = True) -> DataFrame:
    """Read CSV into the declared types, keeping every row.

    Fields that do not parse become NULL; the raw text of any row with such a
    field is kept in ``_rejected_record`` (NULL for clean rows), so bad rows
    can be counted and inspected after the load.
    """
    declared = as_schema(schema)
    with_reject = StructType(list(declared.fields) + [StructField(REJECTED, StringType(), True)])
    return (spark.read.schema(with_reject).options(**_CSV_OPTIONS)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", REJECTED)
            .option("multiLine", str(allow_line_breaks).lower())
            .csv(path))


def write_csv(df: DataFrame, path: str, line_sep: str = "\n", mode: str = "errorifexists",
              file_rows: int = FILE_ROWS) -> None:
    """Write CSV with a header and RFC 4180 quoting; values are written untrimmed.

    A file holds at most ``file_rows`` rows, so that many tasks can read the export.
    """
    (df.write.options(**_CSV_OPTIONS).option("lineSep", line_sep).option("maxRecordsPerFile", file_rows).mode(mode).csv(path))


# ------------------------------------------------------------- escaped tab-separated text

NULL_TOKEN = "\\N"


def _escape(c) -> F.Column:
    text = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("\t"), F.lit("\\t"))
    return F.replace(text, F.lit("\n"), F.lit("\\n"))


def _field_text(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType.simpleString()
    c = F.col(name)
    if dtype == "date":
        text = F.date_format(c, DATE_FORMAT)
    elif dtype.startswith("timestamp"):
        text = F.date_format(c, TIMESTAMP_FORMAT)
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit(NULL_TOKEN)).otherwise(_escape(text))


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One line per row, tab-separated, no header, NULL as ``\\N``.

    A backslash, tab or line feed inside a value is written as ``\\\\``,
    ``\\t`` or ``\\n``, so every line feed ends a row and every tab separates
    fields.  Dates are yyyy-MM-dd; decimals keep their scale.
    """
    line = F.concat_ws("\t", *[_field_text(df, c) for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def _unescape(field: F.Column) -> F.Column:
    # After escaping, every backslash starts a two-character escape.  Splitting
    # on escaped backslashes leaves pieces whose backslashes start \t or \n.
    pieces = F.split(field, r"\\\\", -1)
    fixed = F.transform(pieces, lambda p: F.replace(F.replace(p, F.lit("\\t"), F.lit("\t")),
                                                    F.lit("\\n"), F.lit("\n")))
    return F.array_join(fixed, "\\")


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read text written by ``write_tsv`` back into the declared columns and types."""
    declared = as_schema(schema)
    fields = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, f in enumerate(declared.fields):
        raw = fields[i]
        text = F.when(raw == NULL_TOKEN, F.lit(None).cast("string")).otherwise(_unescape(raw))
        dtype = f.dataType.simpleString()
        if dtype == "date":
            value = F.to_date(text, DATE_FORMAT)
        else:
            value = text.cast(f.dataType)
        cols.append(value.alias(f.name))
    return spark.read.option("lineSep", "\n").text(path).select(*cols)
