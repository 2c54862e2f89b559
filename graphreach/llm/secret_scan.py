"""Secrets in documents, found through an inverted index of trigrams.

Each rule's regular expression yields a Boolean query over the trigrams that any match must contain. The
index lists, for each such trigram, the documents that have it in any case; intersecting the lists leaves the
candidates of a rule, and only they are searched with the expression itself. A rule without mandatory
trigrams, such as a long run of hexadecimal digits, searches all texts. The query derivation looks at the few
rules only; all work on texts runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from re import _constants as kinds
from re import _parser as patterns

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphreach.llm.documents import lower_ascii, read, saved, small_side, texts_by_id

BROADCAST_ROWS = 250_000
#: Matches gathered at a time, and characters of a piece of text.
BLOCK = 32
PIECE = 1024


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts if its given group has the least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Credentials set in configuration or code, cloud access keys, and hexadecimal keys or digests.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Shorter runs never count, so they need not be cut out one by one.
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Published token formats of services, and key files.
FORMAT_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private-key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that all hold for any text with a match; a clause is a choice of trigram sets, one of
    which is in the text in lower case. An empty list means that every text has to be searched."""
    return _of_parts(patterns.parse(pattern))


def _of_parts(parts) -> list[list[frozenset[str]]]:
    """The query of an already parsed part of an expression."""
    clauses: list[list[frozenset[str]]] = []
    run = ""
    for op, value in [*parts, (None, None)]:
        if op is kinds.LITERAL:
            run += chr(value).lower()
            continue
        if _trigrams(run):
            clauses.append([_trigrams(run)])
        run = ""
        if op is kinds.SUBPATTERN:
            clauses += _of_parts(value[3])
        elif op is kinds.BRANCH:
            clauses += _choice(value[1])
        elif op is kinds.MAX_REPEAT and value[0] > 0:
            clauses += _of_parts(value[2])
    return clauses


def _choice(branches) -> list[list[frozenset[str]]]:
    """One clause with what each branch requires for certain, or none if a branch requires nothing."""
    needed = []
    for branch in branches:
        sure = [clause[0] for clause in _of_parts(branch) if len(clause) == 1]
        if not sure:
            return []
        needed.append(frozenset().union(*sure))
    return [needed]


def _candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """[doc_id, rules]: the kinds whose trigram queries hold for a document."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    grams = sorted({g for q in queries.values() for clause in q for choice in clause for g in choice})
    if not grams:
        return docs.select("doc_id", F.array().cast("array<string>").alias("rules")).limit(0)
    lowered = docs.select("doc_id", lower_ascii(F.col("text")).alias("text"))
    postings = lowered.select("doc_id", F.explode(F.filter(
        F.array(*map(F.lit, grams)), lambda g: F.contains(F.col("text"), g))).alias("gram"))

    def holds(query: list[list[frozenset[str]]]) -> Column:
        has = [[F.size(F.array_except(F.array(*map(F.lit, sorted(choice))), F.col("grams"))) == 0
                for choice in clause] for clause in query]
        return reduce(Column.__and__, (reduce(Column.__or__, clause) for clause in has))

    kept = F.filter(F.array(*(F.when(holds(q), F.lit(kind)) for kind, q in queries.items())),
                    lambda k: k.isNotNull())
    return (postings.groupBy("doc_id").agg(F.collect_set("gram").alias("grams"))
            .select("doc_id", kept.alias("rules")).filter(F.size("rules") > 0))


def _running(items: Column, none: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step`` gives for each item, in order, nulls left out.

    ``step`` takes the number that the item before it passed on, at first 0, and the item; it returns the next
    number and a value. ``none`` is an empty array of values. Each step of an aggregation copies its state, so
    the numbers at which blocks of items begin come first, and values are gathered within a block only. The cost
    of a text with very many items stays in proportion to them.
    """
    def add(state: Column, item: Column) -> Column:
        number, value = step(state["at"], item)
        return F.struct(number.alias("at"), F.when(value.isNull(), state["out"])
                        .otherwise(F.concat(state["out"], F.array(value))).alias("out"))

    def values(block: Column, at: Column) -> Column:
        found = F.aggregate(block, F.struct(at.alias("at"), none.alias("out")), add, lambda state: state["out"])
        return F.coalesce(found, none)  # the last number begins no block

    def whole(all_items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(BLOCK))
        blocks = F.transform(starts, lambda at: F.slice(all_items, at, BLOCK))
        numbers = F.aggregate(blocks, F.array(F.lit(0)), lambda known, block: F.concat(known, F.array(
            F.aggregate(block, F.element_at(known, -1), lambda at, item: step(at, item)[0]))))
        return F.flatten(F.zip_with(blocks, numbers, values))

    # Bound to a name by the outer transform, the items are computed once and not for each block.
    return F.get(F.transform(F.array(F.transform(items, lambda x: x)), whole), F.lit(0))


def _found(text: Column, rule: Rule, rank: int) -> Column:
    """Array of [start, rank, kind, end] of the rule's matches, leftmost first and without overlaps."""
    pattern = F.lit(rule.pattern)
    match = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), match.alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def place(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.coalesce(end, at), F.when(F.length(part["value"]) >= rule.least, span)

    return F.when(F.regexp_like(text, pattern), _running(parts, none, place)).otherwise(none)


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """[doc_id, text, spans]: every document with its secrets.

    ``spans`` is an array of [start, rank, kind, end] in characters, end exclusive, sorted by start and
    then by the order of the rules. Spans of different rules may overlap. Null text counts as empty and
    comes back empty. Rows without an id are left out; of rows with the same id, the greatest text counts.
    """
    docs = texts_by_id(docs)
    candidates = saved(_candidates(docs, rules), "secret-candidates")
    chosen = docs.join(small_side(candidates, BROADCAST_ROWS), "doc_id", "left")
    parts = []
    for rank, rule in enumerate(rules):
        found = _found(F.col("text"), rule, rank)
        if trigram_query(rule.pattern):
            found = F.when(F.array_contains("rules", rule.kind), found)
        parts.append(F.coalesce(found, F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")))
    return chosen.select("doc_id", "text", F.array_sort(F.concat(*parts)).alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch of secrets replaced by a mark.

    ``spans`` are sorted by start. A place in a text is found by counting from its start, so the text is
    cut into short pieces once, and what stays between two stretches is put together from these.
    """
    def apart(at: Column, span: Column) -> tuple[Column, Column]:
        kept = F.struct(at.alias("from"), span["start"].alias("to"))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, kept)

    def masked(pieces: Column) -> Column:
        def between(a: Column, b: Column) -> Column:
            first, last = (F.floor(x / PIECE).cast("int") for x in (a, b))
            head = F.coalesce(F.get(pieces, first), F.lit(""))
            tail = F.substring(F.coalesce(F.get(pieces, last), F.lit("")), F.lit(1), b % PIECE)
            inner = F.when(last > first + 1, F.array_join(F.transform(
                F.sequence(first + 1, last - 1), lambda i: F.get(pieces, i)), "")).otherwise("")
            return F.when(first == last, F.substring(head, a % PIECE + 1, b - a)).otherwise(
                F.concat(F.substring(head, a % PIECE + 1, F.lit(PIECE)), inner, tail))

        end = F.struct(F.length(text).alias("start"), F.length(text).alias("end"))
        ends = F.concat(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))), F.array(end))
        none = F.array().cast("array<struct<from:int,to:int>>")
        return F.array_join(F.transform(_running(ends, none, apart), lambda k: between(k["from"], k["to"])), mark)

    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) == 0, text).otherwise(F.get(F.transform(F.array(cut), masked), F.lit(0)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all secrets in every document, with counts and a digest of those of the base rules."""
    spans = F.col("spans")
    counts = [_count(spans, r.kind).alias(f"n_{r.kind}")
              for r in BASE_RULES]
    base = F.filter(spans, lambda s: s["rank"] < len(BASE_RULES))
    return secret_spans(read(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))
