"""Data-quality rules, schema checks and column profiles.

Each report is one aggregation pass over the data (``count_if`` per rule or
per column), then a small ``stack`` to turn the single result row into one
row per rule or column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltaic.functions.columns import valid_battery

def telemetry_rules() -> dict[str, Column]:
    """Named quality rules over telemetry; a row fails when a predicate is false or null."""
    return {"valid_battery": valid_battery("battery_pct")}


def _passes(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def expect_or_drop(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Keep rows that pass every rule.

    A filter already drops rows whose predicate is null, so the rules are
    used bare, which lets Catalyst push them into the Parquet scan.
    """
    out = df
    for pred in rules.values():
        out = out.filter(pred)
    return out


def expectation_report(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Per rule: passed and failed rows and the failed share (2 places)."""
    names = list(rules)
    counts = df.agg(F.count(F.lit(1)).alias("__total"),
                    *[F.count_if(_passes(rules[n])).alias(f"__pass_{i}")
                      for i, n in enumerate(names)])
    stack = ", ".join(f"'{n}', __pass_{i}" for i, n in enumerate(names))
    return (counts.selectExpr("__total", f"stack({len(names)}, {stack}) as (rule, passed)")
            .select("rule", "passed", (F.col("__total") - F.col("passed")).alias("failed"),
                    F.col("__total").alias("total"))
            .select("rule", "passed", "failed",
                    F.round(F.try_divide(F.col("failed") * 100.0, F.col("total")), 2)
                    .alias("failed_pct")))


def rule_failures(df: DataFrame, rules: Mapping[str, Column]) -> list[Column]:
    """Aggregate expressions counting each rule's failures (for ``observe``)."""
    return [F.count_if(~_passes(pred)).alias(f"failed_{name}") for name, pred in rules.items()]


def null_field_names(columns: Sequence[str]) -> Column:
    """Array of the names of the given columns that are null on a row."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def split_non_null(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Split rows by the declared non-null fields of ``schema``.

    Returns ``(loaded, quarantined)``: loaded rows carry exactly the declared
    fields cast to their types; quarantined rows keep every input column
    plus ``null_fields``, the names of the declared fields that were null.
    """
    required = [f.name for f in schema.fields if not f.nullable]
    nulls = null_field_names(required)
    flagged = df.withColumn("null_fields", nulls)
    loaded = (flagged.filter(F.size("null_fields") == 0)
              .select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]))
    quarantined = flagged.filter(F.size("null_fields") > 0)
    return loaded, quarantined


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``cnt``: the number of rows (repeated rows counted each time)."""
    return df.agg(F.count(F.lit(1)).alias("cnt"))


def profile(df: DataFrame, comments: Mapping[str, str] | None = None,
            tags: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """Data dictionary with statistics, one row per column.

    With ``tags`` (column -> key -> value) a ``tags`` column lists each
    column's tags as ``key=value`` text, sorted; columns without tags get null.

    Each column gets its own aggregate with a single exact distinct count,
    which Spark plans as a partial aggregation keyed by the column's value
    (repeated values collapse before the shuffle) and reads only that
    column from Parquet.  The per-column rows are unioned into one plan.
    Putting all distinct counts in one aggregate instead would make Spark
    expand every row once per column.
    """
    comments = comments or {}
    rows = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        extra = []
        if tags is not None:
            kv = tags.get(f.name)
            text = ", ".join(f"{k}={v}" for k, v in sorted(kv.items())) if kv else None
            extra = [F.lit(text).cast("string").alias("tags")]
        rows.append(df.select(c).agg(
            F.count_if(c.isNull()).alias("null_count"),
            F.count_distinct(c).alias("distinct_count"),
            F.min(c).cast("string").alias("min_value"),
            F.max(c).cast("string").alias("max_value"))
            .select(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.lit(comments.get(f.name)).cast("string").alias("comment"),
                    "null_count", "distinct_count", "min_value", "max_value", *extra))
    return reduce(DataFrame.unionByName, rows)


def validate_schema(df: DataFrame,
                    target: Sequence[tuple[str, str, str | None, bool]]) -> DataFrame:
    """Per target column: present, failed casts and nulls in required fields.

    ``target`` lists ``(column, type, text shape regex or None, required)``.
    Text that does not match the shape, or does not cast, counts as failed.
    """
    from voltaic.sources.ledger import cast_field

    aggs = []
    for i, (name, typ, shape, required) in enumerate(target):
        if name in df.columns:
            c = F.col(f"`{name}`")
            aggs.append(F.count_if(c.isNotNull() & cast_field(c, typ, shape).isNull())
                        .alias(f"f{i}"))
            aggs.append((F.count_if(c.isNull()) if required else F.lit(0).cast("bigint"))
                        .alias(f"z{i}"))
    stats = df.agg(*aggs) if aggs else df.limit(1).agg(F.count(F.lit(1)).alias("__n"))
    rows = []
    for i, (name, typ, _, _) in enumerate(target):
        present = name in df.columns
        rows.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
            F.lit(typ).alias("target_type"), F.lit(present).alias("present"),
            (F.col(f"f{i}") if present else F.lit(None).cast("bigint")).alias("failed_casts"),
            (F.col(f"z{i}") if present else F.lit(None).cast("bigint")).alias("nulls_in_required")))
    return stats.select(F.inline(F.array(*rows)))
