"""Landing and export writers: bounded JSON batches, CSV and Parquet.

Every writer targets a folder that must not exist yet, so a run never
appends to an earlier landing or export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# On read, an unquoted empty field is NULL and a quoted one an empty string: the
# parser reports unquoted empties as this marker, which never occurs in text.
CSV_READ_NULL = "\u0000null"


def write_raw_json(df: DataFrame, path: str, batch_size: int = 50_000, batch_col: str = "source_file") -> None:
    """Land records as JSON files of at most ``batch_size`` records, one source batch per file.

    Files are grouped in one folder per source batch (named by a digest of the
    batch name, so any text is a safe folder name); the batch column itself
    stays in the records.  Rows are not shuffled by batch, so a batch that
    holds a large share of all rows is still written by many tasks.
    """
    batch_dir = F.sha2(F.coalesce(F.col(batch_col), F.lit("")), 256)
    (
        df.withColumn("__batch", batch_dir)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", batch_size)
        .option("ignoreNullFields", "true")
        .partitionBy("__batch")
        .json(path)
    )


def read_landed_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Landed JSON read back with the records' declared schema."""
    from starmart.sources.raw import read_raw_json

    return read_raw_json(spark, path, schema).select(*schema.fieldNames())


def export_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header; nested columns become JSON text.

    Text with separators, quotes or line breaks is quoted (quotes doubled);
    NULL is an empty unquoted field and an empty string is a quoted one.
    """
    flat = df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    flat.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", CSV_READ_NULL).csv(path)


def export_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)
