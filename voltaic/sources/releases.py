"""Tables that are replaced together: a release holds all of them, and readers see one release.

Every release writes its tables into a new folder.  It counts from the moment its list of tables appears
below ``<root>/releases``, which is a single rename; a run that breaks off before leaves a folder that
nobody reads.  Comments and tags are kept in that list and carried from release to release, so replacing a
table doesn't lose them.  Folders of earlier releases stay for readers that still use them; removing them is
up to the owner of the folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from voltaic.operators.governance import Tags, apply_tags

# What became of a row; tables to publish carry it, and their files are parted by it.
OUTCOME = "release_outcome"


@dataclass(frozen=True)
class Notes:
    """Comments and tags of one table; ``comments`` and ``tags.columns`` go by column name."""

    comment: str | None = None
    comments: Mapping[str, str] = field(default_factory=dict)
    tags: Tags = Tags({}, {})

    def updated(self, other: Notes) -> Notes:
        """These notes with those of ``other`` added; where both say something, ``other`` counts."""
        columns = {c: {**self.tags.columns.get(c, {}), **other.tags.columns.get(c, {})}
                   for c in [*self.tags.columns, *other.tags.columns]}
        return Notes(other.comment or self.comment, {**self.comments, **other.comments},
                     Tags({**self.tags.table, **other.tags.table}, columns))

    def to_dict(self) -> dict:
        return {"comment": self.comment, "comments": dict(self.comments), "tags": dict(self.tags.table),
                "column_tags": {c: dict(kv) for c, kv in self.tags.columns.items()}}

    @staticmethod
    def from_dict(d: Mapping) -> Notes:
        return Notes(d["comment"], d["comments"], Tags(d["tags"], d["column_tags"]))


def _files(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), hadoop_path


def newest(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number of the newest release below ``root`` and what it consists of; 0 and nothing before the first."""
    files, folder = _files(spark, f"{root}/releases")
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    number = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)
    if not number:
        return 0, {}
    return number, json.loads(spark.read.text(f"{root}/releases/{number}.json", wholetext=True).first()[0])


def switch(spark: SparkSession, root: str, number: int, tables: Mapping[str, dict]) -> None:
    """Make ``tables`` release ``number`` of ``root``, unless another run was faster."""
    files, target = _files(spark, f"{root}/releases/{number}.json")
    _, draft = _files(spark, f"{root}/releases/{uuid.uuid4().hex}.draft")
    out = files.create(draft, False)
    out.write(bytearray(json.dumps(tables, ensure_ascii=False).encode()))
    out.close()
    if files.exists(target) or not files.rename(draft, target):
        raise RuntimeError(f"another run published release {number} of {root} meanwhile; run this one again")


def _check_notes(name: str, columns: Sequence[str], notes: Notes) -> None:
    missing = sorted({*notes.comments, *notes.tags.columns} - set(columns))
    if missing:
        raise ValueError(f"comments or tags of {name} name missing columns {missing}")


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], shown: Sequence[str],
            notes: Mapping[str, Notes] | None = None,
            check: Callable[[str, DataFrame], None] | None = None) -> dict[str, dict[str, int]]:
    """Write ``tables`` and switch readers of ``root`` to all of them at once.

    Each table has a text column ``release_outcome``.  Readers get the rows whose outcome is in ``shown``, without
    that column; ``held_back`` returns the rest.  ``notes`` adds to the comments and tags of the release before.
    A note on a missing table or column is an error, and nothing is published.  ``check`` gets every written table
    before the switch and may raise an error to the same effect.  Returns rows per table and outcome.
    """
    number, before = newest(spark, root)
    notes = notes or {}
    unknown = sorted(set(notes) - set(tables))
    if unknown:
        raise ValueError(f"comments or tags name missing tables {unknown}")
    listed = {}
    folder = f"{root}/tables/{uuid.uuid4().hex}"
    for name, df in tables.items():
        kept = Notes.from_dict(before[name]["notes"]) if name in before else Notes()
        merged = kept.updated(notes.get(name, Notes()))
        schema = df.drop(OUTCOME).schema
        _check_notes(name, schema.names, merged)
        listed[name] = {"path": f"{folder}/{name}", "schema": schema.json(), "shown": list(shown),
                        "notes": merged.to_dict()}
    counts = {}
    for name, df in tables.items():
        df.write.partitionBy(OUTCOME).parquet(listed[name]["path"])
        counts[name] = {r[OUTCOME]: r["count"] for r in _rows(spark, listed[name]).groupBy(OUTCOME).count().collect()}
        if check:
            check(name, _rows(spark, listed[name]).drop(OUTCOME))
    switch(spark, root, number + 1, listed)
    return counts


def annotate(spark: SparkSession, root: str, notes: Mapping[str, Notes]) -> None:
    """Add comments and tags to the published tables, which stay as they are."""
    number, tables = newest(spark, root)
    for name, added in notes.items():
        if name not in tables:
            raise ValueError(f"{root} has no published table {name}")
        merged = Notes.from_dict(tables[name]["notes"]).updated(added)
        _check_notes(name, StructType.fromJson(json.loads(tables[name]["schema"])).names, merged)
        tables[name]["notes"] = merged.to_dict()
    switch(spark, root, number + 1, tables)


def _rows(spark: SparkSession, listed: Mapping) -> DataFrame:
    schema = StructType.fromJson(json.loads(listed["schema"])).add(OUTCOME, StringType())
    return spark.read.schema(schema).parquet(listed["path"])


def published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of the newest release, with comments and tags as column metadata.

    A view made from such a table shows the comments in ``DESCRIBE``.
    """
    found = {}
    for name, listed in newest(spark, root)[1].items():
        notes = Notes.from_dict(listed["notes"])
        df = apply_tags(_rows(spark, listed).where(F.col(OUTCOME).isin(listed["shown"])).drop(OUTCOME), notes.tags)
        for c in df.columns:
            extra = {"comment": notes.comments.get(c), "table_comment": notes.comment}
            df = df.withMetadata(c, df.schema[c].metadata | {k: v for k, v in extra.items() if v})
        found[name] = df
    return found


def held_back(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The rows that the newest release keeps from readers, with the reason in ``release_outcome``."""
    return {name: _rows(spark, listed).where(~F.col(OUTCOME).isin(listed["shown"]))
            for name, listed in newest(spark, root)[1].items()}
