"""Row filters, column masks, tag-driven masking and a text guard.

Policies are ordinary column expressions applied to one uncopied table, so
Catalyst folds the principal's group test to a literal and pushes the
remaining predicate into the Parquet scan.  They shape what a query returns;
they are not a security boundary: anyone who can read the files bypasses
them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADMINS = "admins"
PII_READERS = "pii_readers"
# The one city non-administrators may see, 東京 (Tokyo), compared exactly.
DEFAULT_VISIBLE_LOCATION = "東京"
# Constant shown instead of a masked vehicle id.
VEHICLE_ID_MASK = "VH-***"
# Constant shown instead of a column tagged as personal data.
PII_MASK = "***"


@dataclass(frozen=True)
class Principal:
    """A caller: a user name and the groups it belongs to."""

    user: str
    groups: frozenset[str] = field(default_factory=frozenset)

    def member_of(self, group: str) -> bool:
        return group in self.groups


def principal(user: str, groups: Iterable[str] = ()) -> Principal:
    return Principal(user, frozenset(groups))


@dataclass(frozen=True)
class RowFilter:
    """Rows where ``column`` equals ``value`` exactly, unless exempt."""

    column: str = "location"
    value: str = DEFAULT_VISIBLE_LOCATION
    exempt_group: str = ADMINS

    def predicate(self) -> Column:
        return F.col(self.column) == F.lit(self.value)


@dataclass(frozen=True)
class ColumnMask:
    """Replace ``column`` with a constant for anyone outside ``exempt_group``."""

    column: str = "vehicle_id"
    mask: str = VEHICLE_ID_MASK
    exempt_group: str = ADMINS


def filter_rows(df: DataFrame, policy: RowFilter, who: Principal) -> DataFrame:
    """Apply a row filter.  A null value is hidden from non-exempt callers."""
    if policy.column not in df.columns:
        raise ValueError(f"row filter names missing column {policy.column!r}")
    if who.member_of(policy.exempt_group):
        return df
    return df.filter(policy.predicate())


def mask_columns(df: DataFrame, masks: Sequence[ColumnMask], who: Principal) -> DataFrame:
    """Apply column masks; masked columns hold the constant on every row, null included."""
    replace = {}
    for m in masks:
        if m.column not in df.columns:
            raise ValueError(f"mask names missing column {m.column!r}")
        if not who.member_of(m.exempt_group):
            replace[m.column] = F.lit(m.mask).cast(df.schema[m.column].dataType)
    return df.withColumns(replace) if replace else df


DEFAULT_ROW_FILTER = RowFilter()
DEFAULT_MASK = ColumnMask()


def governed(df: DataFrame, who: Principal,
             policies: Sequence[str] = ("row_filter", "mask"),
             row_filter: RowFilter = DEFAULT_ROW_FILTER,
             masks: Sequence[ColumnMask] = (DEFAULT_MASK,)) -> DataFrame:
    """One table, per-principal views: row filter on stored values, then masks.

    Leaving a name out of ``policies`` switches that policy off.
    """
    unknown = set(policies) - {"row_filter", "mask"}
    if unknown:
        raise ValueError(f"unknown policies {sorted(unknown)}")
    out = df
    if "row_filter" in policies:
        out = filter_rows(out, row_filter, who)
    if "mask" in policies:
        out = mask_columns(out, masks, who)
    return out


# --------------------------------------------------------------- tagging

@dataclass(frozen=True)
class Tags:
    """Table tags and per-column tags (key -> value)."""

    table: Mapping[str, str]
    columns: Mapping[str, Mapping[str, str]]


# The telemetry table's classification: table tags, and the two columns that
# hold personal data (vehicle id identifies an owner; location an address).
DEFAULT_TELEMETRY_TAGS = Tags(
    table={"sensitivity": "medium", "domain": "operations"},
    columns={"vehicle_id": {"pii": "name"}, "location": {"pii": "address"}},
)


def apply_tags(df: DataFrame, tags: Tags) -> DataFrame:
    """Attach column tags as column metadata; a tag on a missing column is an error.

    Table tags travel on every column under the ``table_tags`` key, since a
    DataFrame has no table-level metadata of its own.
    """
    missing = sorted(set(tags.columns) - set(df.columns))
    if missing:
        raise ValueError(f"tags name missing columns {missing}")
    table_tags = json.dumps(dict(tags.table), sort_keys=True, ensure_ascii=False)
    out = df
    for c in df.columns:
        meta = dict(df.schema[c].metadata)
        meta["table_tags"] = table_tags
        if c in tags.columns:
            meta["tags"] = json.dumps(dict(tags.columns[c]), sort_keys=True, ensure_ascii=False)
        out = out.withMetadata(c, meta)
    return out


def personal_columns(tags: Tags, key: str = "pii") -> list[str]:
    """Columns carrying tag ``key``, whatever its value."""
    return sorted(c for c, kv in tags.columns.items() if key in kv)


def mask_by_tag(df: DataFrame, who: Principal, tags: Tags = DEFAULT_TELEMETRY_TAGS,
                reader_group: str = PII_READERS, key: str = "pii") -> DataFrame:
    """Mask every column tagged ``key`` unless the caller may read personal data."""
    tagged = apply_tags(df, tags)
    if who.member_of(reader_group):
        return tagged
    masks = [ColumnMask(c, PII_MASK, reader_group) for c in personal_columns(tags, key)]
    masked = mask_columns(tagged, masks, who)
    # withColumns drops metadata of replaced columns; put the tags back.
    for c in personal_columns(tags, key):
        masked = masked.withMetadata(c, tagged.schema[c].metadata)
    return masked


# ------------------------------------------------------------ text guard

# Guard categories and their patterns (Java regular expressions).
GUARD_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "phone": r"0\d{1,4}-\d{1,4}-\d{4}",
    "card": r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}",
    "api_key": r"sk-[A-Za-z0-9-]{8,}",
    "password": r"(?i:password) is ",
    "blocked": r"(?i)(ignore previous instructions|system prompt)",
}
# Redaction order: each pass works on the previous pass's result.
REDACTION_ORDER = ("api_key", "email", "card", "phone")
REDACTED = "[REDACTED]"
# Categories that masking can't make safe.
WITHHELD = ("password", "blocked")


def guard_categories(text: Column) -> Column:
    """Sorted names of the categories whose pattern occurs in ``text``."""
    hits = [F.when(text.rlike(p), F.lit(name)) for name, p in sorted(GUARD_PATTERNS.items())]
    return F.array_compact(F.array(*hits))


def redact(text: Column) -> Column:
    out = text
    for name in REDACTION_ORDER:
        out = F.regexp_replace(out, GUARD_PATTERNS[name], REDACTED)
    return out


def guard_text(df: DataFrame, column: str, action: str = "flag",
               key: str = "request_id") -> DataFrame:
    """Flag, redact or drop rows whose text holds personal data or blocked terms.

    ``flag`` returns ``key, flagged, categories, redacted``; ``redact``
    replaces the text in place; ``drop`` removes flagged rows.
    """
    cats = guard_categories(F.col(column))
    if action == "flag":
        return df.select(key, (F.size(cats) > 0).alias("flagged"), cats.alias("categories"),
                         redact(F.col(column)).alias("redacted"))
    if action == "redact":
        return df.withColumn(column, redact(F.col(column)))
    if action == "drop":
        return df.filter(F.size(cats) == 0)
    raise ValueError(f"unknown guard action {action!r}")


def release_text(df: DataFrame, column: str, key: str) -> DataFrame:
    """Decide per text whether it may go out: ``key, categories, action, released``.

    Passwords and blocked phrases withhold a text; other categories are
    masked; the rest passes unchanged, null texts too.
    """
    cats = guard_categories(F.col(column))
    action = (F.when(F.arrays_overlap(cats, F.array(*map(F.lit, WITHHELD))), "withhold")
              .when(F.size(cats) > 0, "mask").otherwise("pass"))
    return (df.select(key, column, cats.alias("categories"), action.alias("action"))
            .select(key, "categories", "action",
                    F.when(F.col("action") == "pass", F.col(column))
                    .when(F.col("action") == "mask", redact(F.col(column))).alias("released")))


def guard_report(payload: DataFrame, text: str = "request") -> DataFrame:
    """Per log day and guard category: matching requests and distinct callers.

    The day is the request time, or the logging time when the request time
    is missing.  A request in two categories counts in both.
    """
    day = F.to_date(F.timestamp_millis(F.coalesce("timestamp_ms", "logged_ms")))
    return (payload.select(day.alias("log_date"), "client_user_id",
                           F.explode(guard_categories(F.col(text))).alias("category"))
            .groupBy("log_date", "category")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("client_user_id").alias("users")))
