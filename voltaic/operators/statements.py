"""Which SQL statements callers may run, and running one for several of them.

A statement is parsed but not resolved, and every node of its plan is looked at.  Only kinds of nodes
that query tables are allowed, only the given views (and the statement's own WITH clauses) may
be read, and only built-in functions that stay inside SQL may be called.  What isn't known is refused.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUERY_NODES = frozenset({
    "Aggregate", "Distinct", "Except", "Filter", "Generate", "GlobalLimit", "Intersect", "Join", "LateralJoin",
    "LocalLimit", "LocalRelation", "Offset", "OneRowRelation", "Pivot", "Project", "Sort", "SubqueryAlias", "Union",
    "Unpivot", "UnresolvedHaving", "UnresolvedInlineTable", "UnresolvedRelation", "UnresolvedSubqueryColumnAliases",
    "UnresolvedWith", "Window", "WithWindowDefinition",
})
# Built-in functions that call JVM methods or read files.
OUTSIDE_SQL = frozenset({"reflect", "try_reflect", "java_method", "from_protobuf", "to_protobuf"})
# Expressions whose names are only made up at run time.
HIDDEN_NAMES = frozenset({"ExpressionWithUnresolvedIdentifier"})


def _items(seq: JavaObject) -> list[JavaObject]:
    return [seq.apply(i) for i in range(seq.size())]


def _kind(node: JavaObject) -> str:
    return node.getClass().getSimpleName()


def _tree(node: JavaObject, plans: bool) -> Iterator[JavaObject]:
    """A node and all below it; of a plan also those in subqueries and WITH clauses."""
    yield node
    for child in _items(node.children()) + (_items(node.innerChildren()) if plans else []):
        yield from _tree(child, plans)


def _function(expression: JavaObject) -> str | None:
    kind = _kind(expression)
    if kind == "UnresolvedFunction":
        return ".".join(_items(expression.nameParts()))
    return expression.name().unquotedString() if kind == "UnresolvedGenerator" else None


def refusal(session: SparkSession, statement: str, views: Collection[str]) -> str | None:
    """Why ``statement`` may not run on ``views``, or None.  Text that doesn't parse raises an error."""
    known = {name.lower() for name in views}
    registry = session._jvm.org.apache.spark.sql.catalyst.analysis.FunctionRegistry
    identifier = session._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier
    nodes = list(_tree(session._jsparkSession.sessionState().sqlParser().parsePlan(statement), plans=True))
    for node in nodes:
        if _kind(node) == "UnresolvedWith":
            for name in (relation._1() for relation in _items(node.cteRelations())):
                # Outside its clause such a name would mean the table.
                if name.lower() not in known and session.catalog.tableExists(name):
                    return f"{name} is the name of a table"
                known.add(name.lower())
    for node in nodes:
        kind = _kind(node)
        if kind not in QUERY_NODES:
            return f"{kind} is not allowed"
        if kind == "UnresolvedRelation":
            parts = _items(node.multipartIdentifier())
            if len(parts) != 1 or parts[0].lower() not in known:
                return f"{'.'.join(parts)} is not a governed view"
        for expression in (e for root in _items(node.expressions()) for e in _tree(root, plans=False)):
            if _kind(expression) in HIDDEN_NAMES:
                return "names made up at run time are not allowed"
            name = _function(expression)
            if name is not None and (name.lower() in OUTSIDE_SQL
                                     or not registry.functionSet().contains(identifier(name.lower()))):
                return f"function {name} is not allowed"
    return None


def register_views(session: SparkSession, views: Mapping[str, DataFrame]) -> None:
    """Make ``views`` the tables that statements of ``session`` may name; file paths are no tables there."""
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_for_principals(statement: str, views: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """The result of one statement for each principal, with ``principal`` as first column.

    ``views`` holds each principal's tables by name.  They must come from a session of their own
    (``spark.newSession()``), so that principals never see each other's.  A refused statement raises
    ``PermissionError`` before anything runs.
    """
    results = []
    for principal, seen in views.items():
        session = next(iter(seen.values())).sparkSession
        register_views(session, seen)
        if reason := refusal(session, statement, seen):
            raise PermissionError(reason)
        results.append(session.sql(statement).select(F.lit(principal).alias("principal"), "*"))
    return reduce(DataFrame.unionAll, results)
