"""The routed-call cost ledger: typed reads, a create-once import and appends.

The ledger is kept as text, one line per priced model call, with the fields
``ts, task, provider, model, in_tok, out_tok, cost_usd``.  Every reader casts
the text at query time with ``try_cast`` behind a strict shape check, so a
malformed line gives nulls instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

LEDGER_FIELDS = ("ts", "task", "provider", "model", "in_tok", "out_tok", "cost_usd")
LEDGER_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in LEDGER_FIELDS])

# Accepted text shapes: ISO time with an optional fraction of up to six
# digits, integers with an optional minus, decimals with up to six places.
TS_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
INT_SHAPE = r"^-?\d+\z"
DECIMAL_SHAPE = r"^-?\d+(\.\d{1,6})?\z"

COST_TYPE = "decimal(18,6)"

# (column, target type, shape, required) in ledger order.
LEDGER_TARGET = (
    ("ts", "timestamp", TS_SHAPE, True),
    ("task", "string", None, False),
    ("provider", "string", None, True),
    ("model", "string", None, True),
    ("in_tok", "bigint", INT_SHAPE, True),
    ("out_tok", "bigint", INT_SHAPE, True),
    ("cost_usd", COST_TYPE, DECIMAL_SHAPE, True),
)


def cast_field(text, target_type: str, shape: str | None):
    """Cast one text column; text of the wrong shape or range becomes null."""
    if shape is None:
        return text.cast(target_type)
    return F.when(text.rlike(shape), text.try_cast(target_type))


def typed_ledger(text: DataFrame) -> DataFrame:
    """Ledger lines with typed columns (ts in the session zone, UTC in jobs)."""
    return text.select(*[
        cast_field(F.col(name), target, shape).alias(name)
        for name, target, shape, _ in LEDGER_TARGET
    ])


def failed_casts(text: DataFrame) -> DataFrame:
    """Per ledger column, non-null text that did not cast, in one pass."""
    present = [t for t in LEDGER_TARGET if t[0] in text.columns]
    counts = text.agg(*[
        F.count_if(F.col(name).isNotNull()
                   & cast_field(F.col(name), target, shape).isNull()).alias(name)
        for name, target, shape, _ in present
    ])
    stack = ", ".join(f"'{name}', `{name}`" for name, *_ in present)
    return counts.selectExpr(f"stack({len(present)}, {stack}) as (column_name, failed_casts)")


def path_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a readable dataset already sits at ``path``."""
    try:
        reader = spark.read
        if fmt == "csv":
            reader = reader.schema(LEDGER_TEXT_SCHEMA)
        reader.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def import_ledger(spark: SparkSession, text: DataFrame, target: str,
                  overwrite: bool = False) -> tuple[DataFrame, DataFrame, bool]:
    """Create the typed cost table at ``target`` unless it already exists.

    Returns ``(table, failed_cast_counts, created)``.  An existing table is
    left as it is, so reloading the ledger does not refresh it; pass
    ``overwrite=True`` to replace it.
    """
    created = overwrite or not path_exists(spark, target)
    if created:
        typed_ledger(text).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target), failed_casts(text), created


def append_ledger_lines(lines: DataFrame, path: str) -> bool:
    """Append text ledger lines as CSV at ``path``.

    The header line is written only when the ledger is new; later runs add
    header-less part files.  Returns whether the ledger was created.
    """
    spark = lines.sparkSession
    new = not path_exists(spark, path, "csv")
    (lines.select(*LEDGER_FIELDS).write.mode("append")
     .option("header", "true" if new else "false").csv(path))
    return new


def _drop_header_lines(df: DataFrame) -> DataFrame:
    is_header = F.lit(True)
    for name in LEDGER_FIELDS:
        is_header = is_header & F.col(name).eqNullSafe(F.lit(name))
    return df.filter(~is_header)


def stream_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV ledger folder as a stream of newly appended lines."""
    df = (spark.readStream.schema(LEDGER_TEXT_SCHEMA).option("header", "false")
          .option("nullValue", "\\N").csv(path))
    return _drop_header_lines(df)


def import_csv(spark: SparkSession, path: str, target: str, schema: StructType | str,
               overwrite: bool = False) -> DataFrame:
    """Create a Parquet table from a headed CSV file unless the table exists."""
    if overwrite or not path_exists(spark, target):
        (spark.read.schema(schema).option("header", "true").csv(path)
         .write.mode("overwrite").parquet(target))
    return spark.read.parquet(target)


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV ledger as text lines, skipping header lines.

    The writer quotes empty text (``""``) and leaves nulls bare; with the
    null marker moved off the empty string, both read back as they were.
    """
    df = (spark.read.schema(LEDGER_TEXT_SCHEMA).option("header", "false")
          .option("nullValue", "\\N").csv(path))
    return _drop_header_lines(df)
