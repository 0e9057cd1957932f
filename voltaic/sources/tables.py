"""Reading and writing the named tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``
(a single file or a directory of part files).  Batch reads go through
``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the
scan; streaming reads use the file stream source over the same dataset.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The project's own tables, in the order load checks report them.
PROJECT_TABLES = (
    "telemetry", "fleet", "trips", "gateway_usage", "gateway_payload",
    "cost_ledger", "response_chunks", "questions", "model_replies",
    "price_list", "task_routes", "budgets",
)

TELEMETRY_COLUMNS = (
    "log_id", "vehicle_id", "location", "battery_pct", "speed_kmh",
    "temperature_c", "timestamp", "received_at",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name``; with ``columns`` only those are scanned."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def scan(spark: SparkSession, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a catalog table or view by name, optionally some columns."""
    df = spark.table(table)
    return df.select(*columns) if columns else df


def _exact_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The file stream source lists a directory or a glob; a bare file path is
    rejected.  Turning the first letter of the last component into a
    one-letter class keeps the match exact while making it a glob, so the
    same call serves a single-file table and a directory of part files.
    """
    head, _, last = path.rstrip("/").rpartition("/")
    if not last:
        return path
    return f"{head}/[{last[0]}]{last[1:]}"


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of newly arriving files."""
    path = table_path(data_dir, name)
    return stream_path(spark, _exact_glob(path), schema or spark.read.parquet(path).schema,
                       max_files_per_trigger)


def stream_path(spark: SparkSession, path: str, schema: StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files (or a glob) as a stream; the schema comes from its footers.

    A folder that another stream writes is read by that stream's commit log, so files of
    an unfinished batch don't count; a glob would bypass the log.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def from_records(spark: SparkSession, rows: Iterable, schema: StructType | str | None = None) -> DataFrame:
    """Dimension rows given in code, with a declared or inferred schema."""
    return spark.createDataFrame(list(rows), schema)


def save_table(df: DataFrame, path: str, mode: str = "overwrite",
               partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as a Parquet table, replacing it whole by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
