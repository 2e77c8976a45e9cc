"""CSV table backups that restore exactly.

Spark's CSV defaults trim blanks, escape quotes with a backslash, drop
microseconds and read ``""`` back as NULL. The options here make a round trip
lossless: NULL is an empty unquoted field, empty text is ``""``, quotes are
doubled, blanks and line breaks are kept, timestamps keep six fractional
digits, and list columns travel as JSON text. Reads always use the declared
schema, never inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# On read, an unquoted empty field maps to NULL through this marker, which never
# occurs in data, so that a quoted "" stays an empty string.
NULL_MARKER = "\u0000\u0001null\u0001\u0000"

ROW_MARKER = "_row"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def _is_nested(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.VariantType))


def to_csv_frame(df: DataFrame) -> DataFrame:
    """Encode nested columns (lists, maps, structs) as JSON text; other columns pass through."""
    cols = [F.to_json(F.col(f.name)).alias(f.name) if _is_nested(f.dataType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def write_csv_table(df: DataFrame, path: str) -> int:
    """Export ``df`` as a CSV folder with a header, replacing ``path``; returns rows written.

    The count is taken from the input (for Parquet sources Spark answers it
    from file footers), since every input row is written.
    """
    rows = df.count()
    out = to_csv_frame(df)
    if len(out.columns) == 1:
        # A NULL in a one-column table would be an empty line, which CSV readers
        # skip; a trailing marker column keeps every line non-empty, and
        # read_csv_table drops it again.
        out = out.withColumn(ROW_MARKER, F.lit(1))
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return rows


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV export back with its declared ``schema``, decoding JSON-encoded nested columns."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    flat = T.StructType([
        T.StructField(f.name, T.StringType() if _is_nested(f.dataType) else f.dataType, True)
        for f in schema.fields
    ])
    if len(flat.fields) == 1:
        flat = flat.add(ROW_MARKER, T.IntegerType(), True)
    raw = spark.read.schema(flat).options(**READ_OPTIONS).csv(path)
    return raw.select(*[
        F.from_json(F.col(f.name), f.dataType).alias(f.name) if _is_nested(f.dataType) else F.col(f.name)
        for f in schema.fields
    ])
