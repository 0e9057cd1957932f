"""Secret scans over a trigram inverted index.

Most rules for secrets need some literal text, such as ``AKIA``.  From each rule's
regular expression a Boolean query over trigrams is derived: the three-letter
pieces that any match must hold.  An inverted index lists the documents of each
such trigram; intersecting the lists leaves few documents to run the regular
expression on.  A rule without mandatory trigrams (a run of hexadecimal digits) scans
every text.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.lookup import bounded_broadcast
from voltaic.llm.common import before, in_parts, let, run_folder, stored, text_key, unnest
from voltaic.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a secret; with ``value_group`` that group needs ``min_value`` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    min_value: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         value_group=2, min_value=6),
    Rule("access", r"AKIA[A-Z0-9]+", min_value=20),
    # Runs are maximal, so asking for 24 digits at once finds the same ones.
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Further well-known credential shapes.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^/\s:@]++:[^/\s:@]++@"),
)
RULES = BASE_RULES + MORE_RULES

# Literal alternatives followed at once; beyond that a piece counts as free text.
MAX_ALTERNATIVES = 64

Clause = frozenset[frozenset[str]]


def trigram_query(pattern: str) -> list[Clause]:
    """Trigrams that every match of ``pattern`` holds, in lower case.

    The result is a conjunction of clauses; a clause is a choice of trigram sets, one of
    which must be there whole.  Empty: nothing is mandatory.
    """
    clauses: list[Clause] = []

    def close(runs: set[str]) -> set[str]:
        sets = {frozenset(r[i:i + 3] for i in range(len(r) - 2)) for r in runs}
        if frozenset() not in sets:
            clauses.append(frozenset(s for s in sets if not any(t < s for t in sets)))
        return {""}

    def literals(item) -> set[str] | None:
        """All strings that one parsed element matches, if they are few."""
        kind, value = item
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN and all(k is op.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is op.SUBPATTERN:
            return sequence(value[3])
        if kind is op.BRANCH:
            options = [sequence(branch) for branch in value[1]]
            return None if None in options else set().union(*options)
        if kind is op.MAX_REPEAT and value[0] == 0 and value[1] == 1:
            inner = sequence(value[2])
            return None if inner is None else inner | {""}
        return None

    def sequence(items) -> set[str] | None:
        runs = {""}
        for item in items:
            ends = literals(item)
            if ends is None or len(ends) * len(runs) > MAX_ALTERNATIVES:
                return None
            runs = {r + e for r in runs for e in ends}
        return runs

    runs = {""}
    for item in _parser.parse(pattern):
        ends = literals(item)
        if ends is None or len(ends) * len(runs) > MAX_ALTERNATIVES:
            runs = close(runs)
            if ends is not None and len(ends) <= MAX_ALTERNATIVES:
                runs = ends
        else:
            runs = {r + e for r in runs for e in ends}
    close(runs)
    return clauses


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index: ``trigram, doc_id, text_key`` for the given trigrams."""
    text = docs.select("doc_id", "text_key", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return text.select(unnest(held).alias("trigram"), "doc_id", "text_key")


def candidates(postings: DataFrame, queries: dict[str, list[Clause]]) -> DataFrame:
    """Documents that meet at least one query: ``doc_id, text_key, kinds``."""

    def met(clauses: list[Clause]) -> Column:
        out = F.lit(True)
        for clause in clauses:
            choice = F.lit(False)
            for trigrams in sorted(map(sorted, clause)):
                every = F.lit(True)
                for t in trigrams:
                    every = every & F.array_contains("held", t)
                choice = choice | every
            out = out & choice
        return out

    kinds = F.array_compact(F.array(*[F.when(met(q), F.lit(k)) for k, q in queries.items()]))
    return (postings.groupBy("doc_id", "text_key").agg(F.collect_set("trigram").alias("held"))
            .select("doc_id", "text_key", kinds.alias("kinds")).where(F.size("kinds") > 0))


_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _spans(text: str, rule: Rule, rank: int) -> Column:
    """All matches of a rule as spans, from the leftmost on, without overlaps.

    The lengths of the matches and of the pieces between them add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    lengths = F.arrays_zip(
        F.transform(F.slice(F.split(text, rule.pattern, -1), 1, F.size(found)), F.length).alias("gap"),
        F.transform(found, F.length).alias("all"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value_group)), F.length).alias("value"))

    def placed(m: Column) -> Column:
        ends = before(F.transform(m, lambda x: x["gap"] + x["all"]), lambda a, b: a + b)
        spans = F.zip_with(m, ends, lambda x, at: F.struct(
            (at + x["gap"]).alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
            (at + x["gap"] + x["all"]).alias("end"), x["value"].alias("value")))
        return F.transform(F.filter(spans, lambda s: s["value"] >= rule.min_value), lambda s: F.struct(
            s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))

    return let(lengths, placed).cast(_SPANS)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``secrets`` to each document: spans ``start, rank, kind, end``, by start and rule.

    Positions count characters from 0, ends exclusive.  ``docs`` needs ``doc_id, text``; all
    its columns stay.  Null and empty texts have no secrets.  Spans of different rules may overlap.
    """
    folder = run_folder(docs.sparkSession, "secrets")
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q}
    trigrams = sorted({t for q in indexed.values() for clause in q for s in clause for t in s})
    keyed = docs.select("doc_id", text_key("text").alias("text_key"), "text")
    none = F.array().cast(_SPANS)
    if indexed:
        hits = stored(candidates(trigram_postings(keyed, trigrams), indexed), folder, "candidates").select(
            F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("kinds").alias("__kinds"))
        docs = docs.join(bounded_broadcast(hits), F.col("doc_id").eqNullSafe(F.col("__id"))
                         & (text_key("text") == F.col("__key")), "left")
    found = []
    for rank, rule in enumerate(rules):
        worth = (F.array_contains("__kinds", rule.kind) if rule.kind in indexed
                 else F.col("text").rlike(rule.pattern))
        found.append(F.when(worth, _spans("text", rule, rank)).otherwise(none))
    return (docs.withColumn("secrets", F.sort_array(F.concat(*found)))
            .drop("__id", "__key", "__kinds"))


def redact(text: str, spans: str, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one.

    Reaching a character takes as long as there are characters before it, so the kept pieces of
    many spans are cut from a section of the text that is cut out first.
    """
    def cut(ends: Column) -> Column:
        pieces = F.filter(F.zip_with(spans, ends, lambda s, at: F.struct(at.alias("at"), s["start"].alias("to"))),
                          lambda p: p["to"] >= p["at"])

        def section(some: Column) -> Column:
            first = some[0]["at"]
            inside = F.substring(text, first + 1, F.element_at(some, -1)["to"] - first)
            return let(inside, lambda t: F.transform(
                some, lambda p: F.substring(t, p["at"] - some[0]["at"] + 1, p["to"] - p["at"])))

        kept = F.flatten(F.transform(in_parts(pieces), section))
        rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
        return F.array_join(F.concat(kept, F.array(rest)), mark)

    ends = before(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) > 0, let(ends, cut)).otherwise(F.col(text))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per base rule, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text"]))

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"),
                        of("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
