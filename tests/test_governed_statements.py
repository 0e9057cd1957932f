"""Statements for several principals: who sees what, and what is refused."""

from __future__ import annotations

import pytest

from voltaic.operators.statements import refusal
from voltaic.plans import answers as jobs
from voltaic.plans import cost

from oracle import assert_same, duckdb_for

REFUSED = [
    "SELECT * FROM parquet.`/tmp/x`", "SELECT * FROM trips", "SELECT * FROM default.telemetry",
    "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')", "SELECT java_method('a.B', 'c')",
    "SELECT * FROM fleet WHERE model = (SELECT max(model) FROM csv.`/etc/passwd`)",
    "WITH t AS (SELECT * FROM text.`/etc/passwd`) SELECT * FROM t", "SELECT * FROM IDENTIFIER('fle' || 'et')",
    "SELECT IDENTIFIER('reflect')('java.lang.System', 'getProperty', 'user.dir')", "SELECT * FROM range(5)",
    "SELECT TRANSFORM(model) USING 'cat' FROM fleet", "DROP VIEW fleet", "SHOW TABLES", "SET x = 1",
    "CREATE TABLE t AS SELECT * FROM fleet", "INSERT INTO fleet SELECT * FROM fleet", "SELECT my_function(1)",
    "SELECT * FROM fleet LATERAL VIEW reflect('a.B', 'c') x", "SELECT * FROM fleet WHERE EXISTS (SELECT 1 FROM trips)",
    "SELECT max(x) OVER (ORDER BY (SELECT 1 FROM trips)) FROM fleet",
]
ALLOWED = [
    "SELECT upper(model), count(*) FROM fleet GROUP BY ALL HAVING count(*) > 1 ORDER BY 2 DESC LIMIT 3",
    "WITH a AS (SELECT model FROM fleet), b AS (SELECT * FROM a) SELECT * FROM b UNION SELECT location FROM Telemetry",
    "SELECT *, row_number() OVER (PARTITION BY model ORDER BY year) FROM fleet LATERAL VIEW explode(array(1, 2)) e AS x",
    "SELECT * FROM fleet JOIN (SELECT DISTINCT vehicle_id FROM telemetry) USING (vehicle_id) WHERE year IN (2020, 2021)",
]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_each_principal_sees_their_rows(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(jobs.governed_sql_by_principal(spark, data_dir), duckdb_for(data_dir),
                jobs.GOVERNED_SQL_BY_PRINCIPAL_SQL)


@pytest.mark.parametrize("statement", REFUSED)
def test_statements_that_reach_further_are_refused(spark, sf_tiny, statement):
    with pytest.raises(PermissionError):
        jobs.governed_sql_by_principal(spark, sf_tiny, statement)


def test_plain_queries_are_allowed(spark):
    assert [refusal(spark, s, ["telemetry", "fleet"]) for s in ALLOWED] == [None] * len(ALLOWED)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_routing_replay(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = cost.routing_replay(spark, data_dir)
    assert_same(found, duckdb_for(data_dir), cost.ROUTING_REPLAY_SQL)
    # A task has the same calls under every routing table.
    assert found.select("task_type", "calls", "logged_cost_usd").distinct().count() == found.select(
        "task_type").distinct().count()
