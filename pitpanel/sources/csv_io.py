"""CSV export of a chosen column list with one header line.

Values are written as text (dates ISO), NULL as an empty field, and fields
holding the separator, quotes or newlines are quoted with doubled quotes, so
reading back with the same options returns the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
HEADER_FILE = "part-00000"


def write_table_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Overwrite ``path`` with CSV part files of the listed columns.

    The first part file holds the header line alone and every other task writes its
    own part without one, so the parts joined in name order are one CSV file.
    """
    header = df.sparkSession.createDataFrame([tuple(columns)], ", ".join(f"`{c}` string" for c in columns)).coalesce(1)
    rows = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    header.union(rows).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_table_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The exported rows as text, without the header."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    return rows.where(~F.col("_metadata.file_name").startswith(HEADER_FILE)).select(*columns)
