"""Finding personal data in any column, and erasing a person from a set of tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.columns import strip_space
from voltaic.functions.nested import any_text, change_text, holds_text
from voltaic.operators.governance import REDACTED
from voltaic.sources.releases import OUTCOME, publish

# What counts as personal data or a secret.  A mail address may begin anywhere in a run of its characters, so
# looking from the start of the run finds the same texts, in time proportional to their length.
PERSONAL_PATTERNS = {
    "api_key": r"sk-[A-Za-z0-9-]{8,}",
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "phone": r"(?<![A-Za-z0-9])0[0-9]{1,4}-[0-9]{1,4}-[0-9]{4}(?![A-Za-z0-9])",
    "card": r"(?<![A-Za-z0-9])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}(?![A-Za-z0-9])",
}


def personal_columns_of(df: DataFrame, name: str, patterns: Mapping[str, str] = PERSONAL_PATTERNS) -> DataFrame:
    """``table_name, column_name, category, matching_rows, filled_rows`` for every column with a match.

    One scan and one aggregation serve all columns and categories.  Columns without text aren't read.
    """
    texts = [f for f in df.schema.fields if holds_text(f.dataType)]
    counts, found = [], []
    for i, f in enumerate(texts):
        c = F.col(f"`{f.name}`")
        counts.append(F.count(c).alias(f"filled_{i}"))
        for j, (category, pattern) in enumerate(patterns.items()):
            counts.append(F.count_if(any_text(c, f.dataType, lambda text, p=pattern: text.rlike(p)))
                          .alias(f"found_{i}_{j}"))
            found.append(F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                                  F.lit(category).alias("category"), F.col(f"found_{i}_{j}").alias("matching_rows"),
                                  F.col(f"filled_{i}").alias("filled_rows")))
    if not found:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, category string, "
                                                   "matching_rows bigint, filled_rows bigint")
    return df.agg(*counts).select(F.inline(F.array(*found))).where("matching_rows > 0")


def _plain(addresses: Sequence[str]) -> list[str]:
    """Addresses without surrounding white space, longest first."""
    plain = sorted({a.strip().lower() for a in addresses}, key=lambda a: (-len(a), a))
    if not plain or any(a in REDACTED.lower() for a in plain):
        raise ValueError(f"not an address that can be erased among {list(addresses)}")
    return plain


def mentions(addresses: Sequence[str]) -> str:
    """A pattern for any of the addresses, in any case."""
    return "(?iu)" + "|".join(re.sub(r"([^\w@])", r"\\\1", a) for a in _plain(addresses))


def belongs_to(user: Column, addresses: Sequence[str]) -> Column:
    """True when ``user`` is one of the addresses, whatever its case and surrounding white space; null is nobody."""
    return F.coalesce(F.lower(strip_space(user)).isin(_plain(addresses)), F.lit(False))


def mentions_in(df: DataFrame, addresses: Sequence[str]) -> Column:
    """True for rows with one of the addresses in any text of any column."""
    pattern, found = mentions(addresses), F.lit(False)
    for f in df.schema.fields:
        found = found | any_text(F.col(f"`{f.name}`"), f.dataType, lambda text: text.rlike(pattern))
    return found


def redact_mentions(df: DataFrame, addresses: Sequence[str], flag: str) -> DataFrame:
    """``df`` with the addresses replaced in all text, and ``flag``: "redacted" for changed rows, else "kept"."""
    pattern = mentions(addresses)
    changed = [change_text(F.col(f"`{f.name}`"), f.dataType, lambda text: F.regexp_replace(text, pattern, REDACTED))
               .alias(f.name) for f in df.schema.fields]
    return df.select(*changed, F.when(mentions_in(df, addresses), "redacted").otherwise("kept").alias(flag))


def erase_people(tables: Mapping[str, DataFrame], users: Mapping[str, str], root: str,
                 addresses: Sequence[str]) -> DataFrame:
    """Publish ``tables`` below ``root`` without the rows of the people at ``addresses``, and report what changed.

    ``users`` names the column with the user's address per table.  A table without one goes by ``question_id``: its
    row is a person's if that question in ``questions`` is.  In all other rows every mention of an address becomes
    ``[REDACTED]``, also inside nested columns.  The cleaned tables replace the earlier ones together, and only after
    a search has found no address left in them.  Returns ``table_name, rows_before, deleted, redacted, rows_after``.
    """
    asked = (tables["questions"].where(belongs_to(F.col(users["questions"]), addresses))
             .select("question_id").distinct())
    cleaned = {}
    for name, df in tables.items():
        rest = (df.where(~belongs_to(F.col(users[name]), addresses)) if name in users
                else df.join(asked, "question_id", "left_anti").select(*df.columns))
        cleaned[name] = redact_mentions(rest, addresses, OUTCOME)

    def nothing_left(name: str, df: DataFrame) -> None:
        if not df.where(mentions_in(df, addresses)).isEmpty():
            raise RuntimeError(f"{name} still mentions an address that was to be erased")

    spark = tables["questions"].sparkSession
    counts = publish(spark, root, cleaned, ["kept", "redacted"], check=nothing_left)
    rows = []
    for name, df in tables.items():
        before, after = df.count(), sum(counts[name].values())
        rows.append((name, before, before - after, counts[name].get("redacted", 0), after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, deleted bigint, redacted bigint, "
                                       "rows_after bigint")
