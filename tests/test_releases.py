"""Releases to production: counts against SQL, one switch for all tables, comments and tags that last."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duckdb_for
from voltaic.operators.governance import Tags
from voltaic.operators.release import release_fleet
from voltaic.plans import stewardship as jobs
from voltaic.sources.releases import OUTCOME, Notes, annotate, held_back, publish, published


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_counts_and_content(spark, request, scratch, folder):
    data = request.getfixturevalue(folder)
    found = jobs.release_fleet_tables(spark, data, root=scratch)
    assert_same(found, duckdb_for(data), jobs.RELEASE_FLEET_TABLES_SQL)
    tables = published(spark, scratch)
    counts = {r["table_name"]: r for r in found.collect()}
    for name, df in tables.items():
        staged = jobs.load(spark, data, name)
        assert df.columns == staged.columns and df.count() == counts[name]["released"]
        assert df.exceptAll(staged).isEmpty()
        assert held_back(spark, scratch)[name].count() == counts[name]["quarantined"]
    reasons = {r[0] for r in held_back(spark, scratch)["telemetry"].select(OUTCOME).distinct().collect()}
    assert {"battery level", "unknown vehicle"} <= reasons <= {"battery level", "unknown vehicle",
                                                               "battery level, unknown vehicle"}


def test_rows_without_a_key_and_empty_tables(spark, scratch):
    readings = spark.createDataFrame([(None, "a", 5.0), (None, "a", 5.0), ("x", "a", 100.0), ("x", "a", 100.0),
                                      ("y", None, 1.0), ("z", "A", float("nan"))],
                                     "log_id string, vehicle_id string, battery_pct double")
    fleet = spark.createDataFrame([("a",), (None,)], "vehicle_id string")
    trips = spark.createDataFrame([], "trip_id bigint, vehicle_id string")
    found = release_fleet(readings, fleet, trips, scratch, {})
    assert [tuple(r) for r in found.collect()] == [("telemetry", 6, 1, 2, 3), ("fleet", 2, 0, 0, 2),
                                                   ("trips", 0, 0, 0, 0)]
    assert published(spark, scratch)["trips"].collect() == []


def small(spark, value):
    return {name: spark.createDataFrame([(value,)], f"{column} int").withColumn(OUTCOME, F.lit("released"))
            for name, column in (("one", "a"), ("two", "b"))}


def values(spark, root):
    return {name: df.first()[0] for name, df in published(spark, root).items()}


def test_readers_keep_the_old_release_when_a_run_fails(spark, scratch):
    publish(spark, scratch, small(spark, 1), ["released"])
    before = published(spark, scratch)

    def refuse(name, df):
        if name == "two":
            raise RuntimeError("made up for the test")

    with pytest.raises(RuntimeError):
        publish(spark, scratch, small(spark, 2), ["released"], check=refuse)
    for notes in ({"one": Notes(comments={"b": "no such column"})}, {"three": Notes("no such table")}):
        with pytest.raises(ValueError, match="missing"):
            publish(spark, scratch, small(spark, 3), ["released"], notes)
    assert values(spark, scratch) == {"one": 1, "two": 1}
    publish(spark, scratch, small(spark, 4), ["released"])
    assert values(spark, scratch) == {"one": 4, "two": 4}
    assert before["one"].first()[0] == 1, "a reader that began earlier goes on with its release"


def test_comments_and_tags_last(spark, scratch):
    publish(spark, scratch, small(spark, 1), ["released"], {"one": Notes("first", {"a": "old"}, Tags({"x": "1"}, {}))})
    annotate(spark, scratch, {"one": Notes(comments={"a": "new"}, tags=Tags({}, {"a": {"pii": "name"}}))})
    with pytest.raises(ValueError, match="missing"):
        annotate(spark, scratch, {"one": Notes(tags=Tags({}, {"z": {"pii": "name"}}))})
    publish(spark, scratch, small(spark, 2), ["released"])
    one = published(spark, scratch)["one"]
    meta = one.schema["a"].metadata
    assert one.first()[0] == 2 and meta["comment"] == "new" and meta["table_comment"] == "first"
    assert json.loads(meta["tags"]) == {"pii": "name"} and json.loads(meta["table_tags"]) == {"x": "1"}
    one.createOrReplaceTempView("released_one")
    assert spark.sql("DESCRIBE released_one").first()["comment"] == "new"
