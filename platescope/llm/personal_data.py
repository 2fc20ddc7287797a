"""Personal data in texts, found by patterns and by boosted trees over looser candidates.

Everything runs as built-in Spark expressions: patterns mark their matches in
the text, the marks give the positions, and the trees are fitted by Spark ML
and then written out as an expression, so a document is judged where it is
read, without a shuffle.

High-recall generators propose spans that look like an address or a number.
The trees see their format and the words around them. They learn from what
the corpus settles. The addresses, card and telephone numbers that the strict
patterns find are personal data, and stay so when their format is damaged:
each is rewritten with other separators and signs, where it stands. Numbers that
only fail the check digit are rewritten likewise and are not. Also settled is an
address that has a domain once its signs are normalised, or a number with a
right check digit or telephone grouping beside a telling word. Other near misses
are no personal data, and spans that stay unsettled teach nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from operator import add

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platescope.sources.store import materialize, staging
from platescope.sources.tables import read_table

# Marks that stand around matches; where a text has them itself they are read as another private-use character.
OPEN, CLOSE, OTHER = "\ue000", "\ue001", "\ue002"

# Possessive quantifiers keep matching linear and free of recursion on very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
# What must be in a text for any match of a kind; a cheap test that most texts fail.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}

# The generators: what stands before a span, and the span. Each proposes a span at every place where one can begin,
# so spans overlap within and between generators, and no number hides its neighbour.
LOCAL, LABEL = r"[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|[\[(]at[\])])\x20?", r"[A-Za-z0-9-]{1,63}+"
GENERATORS = {
    # Addresses with at signs and dots written out or spaced, and the same up to a full stop before a space.
    "address": (r"(?i)(?<![A-Za-z0-9._%+-])", rf"{LOCAL}{LABEL}(?:\x20?(?:\.|[\[(]dot[\])])\x20?{LABEL}){{0,8}}+"),
    "sentence": (r"(?i)(?<![A-Za-z0-9._%+-])", rf"{LOCAL}{LABEL}(?:(?:\.|\x20?[\[(]dot[\])]\x20?){LABEL}){{0,8}}+"),
    # Four groups of four digits, or groups of four, six and the rest.
    "card": (
        r"(?<![A-Za-z0-9])",
        r"(?:(?:[0-9]{4}[\x20.\-/]{0,2}){3}[0-9]{4}|[0-9]{4}[\x20.\-/]{0,2}[0-9]{6}[\x20.\-/]{0,2}[0-9]{4,5})(?![A-Za-z0-9])",
    ),
    # An area code and two groups, after a country code if the number needs one.
    "telephone": (
        r"(?<![A-Za-z0-9])",
        r"(?:[+(]|(?<![+(]))(?:[0-9]{1,3}[\x20.\-/]?)??\(?[0-9]{2,4}\)?[\x20.\-/]{0,2}[0-9]{3,4}[\x20.\-/]?[0-9]{3,4}(?![A-Za-z0-9])",
    ),
    # Any longer run of digits.
    "run": (r"(?<![A-Za-z0-9])", r"(?:[+(]|(?<![+(]))[0-9](?:[\x20().\-/]{0,2}[0-9]){6,30}(?![A-Za-z0-9])"),
}
ADDRESS_HINT, NUMBER_HINT = r"(?i)@|[\[(]at[\])]", r"[0-9](?:[\x20().\-/]{0,2}[0-9]){6}"
CANDIDATE_HINT = f"{ADDRESS_HINT}|{NUMBER_HINT}"
NO_SPANS = "cast(array() as array<struct<start:int,end:int>>)"
CONTEXT = 24
CONTEXT_WORDS = r"(?i)\b(?:phone|tel|call|mobile|fax|mail|e-?mail|contact|card|visa|account|address|ip|ssn|passport)\b"

SPELLED_AT, SPELLED_DOT = r"(?i)\x20?[\[(]at[\])]\x20?", r"(?i)\x20?[\[(]dot[\])]\x20?"
# Digits grouped as in telephone numbers: an optional country code, an area code and two groups.
TELEPHONE = (
    r"^(?:\+?[0-9]{1,3}[\x20.\-/]?)?(?:\([0-9]{2,4}\)[\x20.\-/]?|[0-9]{2,4}[\x20.\-/])[0-9]{3,4}[\x20.\-/][0-9]{3,4}$"
)

# A task that fits the trees holds about this many spans.
SPANS_PER_TASK = 200_000
TREES, DEPTH = 12, 3
# Share of true personal data among the spans that the threshold lets through, on the held-out half.
PRECISION = 0.95


def matches(text: Column, pattern: str, hint: str, before: str | None = None) -> Column:
    """Leftmost non-overlapping matches of a pattern as array<struct<start, end, value>>, in code points.

    With ``before``, the match at every place that this expression allows, overlapping ones included.
    """
    clean = F.translate(text, OPEN + CLOSE, OTHER + OTHER)
    # Each piece after the first holds a match, the closing mark and the text up to the next match; a match
    # that was only looked at is a copy, and that text begins with the match itself.
    marked = f"({pattern})" if before is None else f"{before}(?=({pattern}))"
    pieces = F.split(F.regexp_replace(clean, marked, f"{OPEN}$1{CLOSE}"), OPEN)
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def follow(state: Column, piece: Column) -> Column:
        value = F.substring_index(piece, CLOSE, 1)
        end = state["at"] + F.char_length(value)
        found = F.struct(state["at"].alias("start"), end.alias("end"), value.alias("value"))
        copied = F.lit(0) if before is None else F.char_length(value)
        return F.struct((state["at"] + F.char_length(piece) - copied - 1).alias("at"), F.array_append(state["found"], found).alias("found"))

    first = F.struct(F.char_length(pieces[0]).alias("at"), empty.alias("found"))
    walked = F.aggregate(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), first, follow, lambda s: s["found"])
    return F.when(text.rlike(hint), walked).otherwise(empty)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check digit rule of payment cards: from the right, every second digit counts double."""
    each = F.split(F.reverse(number), "")
    doubled = F.transform(each, lambda d, i: d.cast("int") * (1 + i % 2))
    total = F.aggregate(doubled, F.lit(0), lambda sum_, d: sum_ + d - F.when(d > 9, 9).otherwise(0))
    return total % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The rule that a match of each pattern must also meet."""
    number = digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(number).between(16, 19) & passes_luhn(number)
    if kind == "phone":
        return F.length(number).between(8, 15)
    return F.lit(True)


def base_spans(text: Column, kind: str) -> Column:
    return F.filter(matches(text, PATTERNS[kind], HINTS[kind]), lambda m: is_valid(kind, m["value"]))


def features(span: Column, text: Column) -> dict[str, Column]:
    """Format of a candidate span and the words around it."""
    value, number = span["value"], digits(span["value"])
    before = F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
    after = F.substring(text, span["end"] + 1, F.lit(CONTEXT))
    flags = {
        "at": value.rlike(r"(?i)@|[\[(]at[\])]"),
        "domain": value.rlike(r"(?i)(?:@|at[\])]).*(?:\.|dot[\])])\x20?[a-z]{2,}$"),
        "plus": value.startswith("+"),
        "brackets": value.contains("("),
        "quads": value.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"),
        "luhn": F.length(number).between(13, 19) & passes_luhn(number),
        "grouped": F.length(number).between(7, 15) & (value.startswith("+") | value.rlike(TELEPHONE)),
        "spaced": value.rlike(r"\x20[@.]|[@.]\x20"),
        "context": F.concat(before, F.lit(" "), after).rlike(CONTEXT_WORDS),
        "cut": before.rlike(r"[0-9][^\s]?$") | after.rlike(r"^[^\s]?[0-9]"),
        "row": before.rlike(r"[0-9][^A-Za-z0-9]{1,3}$") | after.rlike(r"^[^A-Za-z0-9]{1,3}[0-9]"),
    }
    counts = {
        "length": F.char_length(value),
        "digits": F.length(number),
        "groups": F.size(F.split(value, r"[^A-Za-z0-9]+")),
        "leading": F.coalesce(F.substring(number, 1, 1).try_cast("int"), F.lit(-1)),
    }
    return {name: c.cast("double") for name, c in (flags | counts).items()}


def evidence(value: Column, seen: dict[str, Column]) -> Column:
    """1 for a span that is personal data, 0 for one that is not, null where neither is settled.

    It looks at the normalised value and the features, never at the strict patterns.
    """
    flag = {name: c == 1 for name, c in seen.items()}
    plain = F.regexp_replace(F.regexp_replace(value, SPELLED_AT, "@"), SPELLED_DOT, ".")
    address = (
        F.when(plain.rlike(r"^[^\s@]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}$"), 1)
        .when(flag["spaced"] & flag["domain"] & flag["context"], None)
        .otherwise(0)
    )
    shaped = flag["luhn"] | flag["grouped"]
    number = (
        F.when(flag["quads"], None)  # network addresses are settled by their own pattern
        .when(flag["cut"], 0)
        .when(shaped & flag["context"], 1)
        .when(flag["luhn"] | (flag["grouped"] & ~flag["row"]), None)
        .when(flag["context"] & (seen["digits"] <= 15), None)
        .otherwise(0)
    )
    return F.when(flag["at"], address).otherwise(number).cast("double")


def damaged(kind: str, value: Column) -> Column:
    """A strict match in one of four formats, picked by its hash: as it is, or with other separators and signs."""
    pick = F.pmod(F.xxhash64(value), F.lit(4))
    if kind == "email":
        spelled = F.replace(F.replace(value, F.lit("@"), F.lit(" [at] ")), F.lit("."), F.lit(" [dot] "))
        forms = [F.replace(value, F.lit("@"), F.lit(sign)) for sign in (" @ ", "(at)")] + [spelled]
    elif kind == "card":
        forms = [F.regexp_replace(digits(value), "([0-9]{4})(?=[0-9])", f"$1{mark}") for mark in "./-"]
    else:
        forms = [F.regexp_replace(F.ltrim(value, F.lit("+")), r"[\x20().-]+", mark) for mark in "./-"]
    return F.when(pick == 0, forms[0]).when(pick == 1, forms[1]).when(pick == 2, forms[2]).otherwise(value)


def planted(text: Column) -> Column:
    """The strict matches of a text and the numbers that only fail the check digit, damaged, each with its
    span, the text around it and whether it is personal data."""

    def of(kind: str, found: Column, known: float) -> Column:
        def plant(span: Column) -> Column:
            before = F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
            value, start = damaged(kind, span["value"]), F.char_length(before)
            own = F.struct(start.alias("start"), (start + F.char_length(value)).alias("end"), value.alias("value"))
            return F.struct(F.concat(before, value, F.substring(text, span["end"] + 1, F.lit(CONTEXT))).alias("text"), own.alias("span"), F.lit(known).alias("known"))

        return F.transform(found, plant)

    cards = matches(text, PATTERNS["card"], HINTS["card"])
    misses = F.filter(cards, lambda m: F.length(digits(m["value"])).between(16, 19) & ~passes_luhn(digits(m["value"])))
    return F.concat(*(of(kind, base_spans(text, kind), 1.0) for kind in ("email", "card", "phone")), of("card", misses, 0.0))


def candidates(text: Column) -> Column:
    """Distinct spans of all generators."""
    hints = {"address": ADDRESS_HINT, "sentence": ADDRESS_HINT}
    return F.array_distinct(F.concat(*(matches(text, span, hints.get(name, NUMBER_HINT), before) for name, (before, span) in GENERATORS.items())))


def overlaps(span: Column, other: Column) -> Column:
    return (span["start"] < other["end"]) & (other["start"] < span["end"])


def apart(spans: Column, strict: Column) -> Column:
    """The spans that overlap none of the ``strict`` ones."""
    return F.filter(spans, lambda c: ~F.exists(strict, lambda s: overlaps(s, c)))


def likely_spans(text: Column, strict: Column, model: SpanModel) -> Column:
    """Candidates apart from the ``strict`` spans that the trees take for personal data, by start.

    Of spans that overlap, the one with the highest margin stays; the first and then the longest of equals.
    """

    def judged(span: Column) -> Column:
        seen = F.struct(*(c.alias(n) for n, c in features(span, text).items()))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), seen.alias("seen"))

    def ranked(span: Column) -> Column:
        return F.struct((-model.margin(span["seen"])).alias("rank"), span["start"].alias("start"), (-span["end"]).alias("last"))

    def keep(kept: Column, span: Column) -> Column:
        own = F.struct(span["start"].alias("start"), (-span["last"]).alias("end"))
        return F.when(F.exists(kept, lambda k: overlaps(k, own)), kept).otherwise(F.array_append(kept, own))

    chosen = F.filter(F.transform(apart(candidates(text), strict), judged), lambda c: model.selects(c["seen"]))
    return F.array_sort(F.aggregate(F.array_sort(F.transform(chosen, ranked)), F.expr(NO_SPANS), keep))


class SpanModel:
    """Boosted trees as expressions, and the margins from which spans are redacted.

    Addresses (with an at sign) and numbers have a threshold each.
    """

    def __init__(self, trees: list[tuple[float, str]], names: list[str]):
        self.trees, self.names = trees, names
        self.thresholds = {1: math.inf, 0: math.inf}

    def margin(self, values: Column) -> Column:
        """Weighted sum of the trees for a struct of features."""
        return reduce(add, (weight * self._tree(iter(lines.splitlines()), values) for weight, lines in self.trees))

    def _tree(self, lines: Iterator[str], values: Column) -> Column:
        line = next(lines).strip()
        if line.startswith("Predict:"):
            return F.lit(float(line.removeprefix("Predict:")))
        feature, bound = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = self._tree(lines, values)
        next(lines)  # the matching Else
        high = self._tree(lines, values)
        return F.when(values[self.names[int(feature)]] <= float(bound), low).otherwise(high)

    def calibrate(self, judged: list[tuple[float, int, float, int]]) -> None:
        """Set each threshold to the least margin from which PRECISION of the spans are true, given how many of
        each (margin, at) are true and how many there are. Where the trees hold a span for no personal data (a margin of 0 or less), it is never redacted."""
        for at in self.thresholds:
            true = n = 0
            for margin, own, own_true, own_n in sorted(judged, reverse=True):
                if own == at:
                    true, n = true + own_true, n + own_n
                    if margin > 0 and true >= PRECISION * n:
                        self.thresholds[at] = margin

    def selects(self, values: Column) -> Column:
        least = F.when(values["at"] == 1, self.thresholds[1]).otherwise(self.thresholds[0])
        return self.margin(values) >= least


def train(docs: DataFrame, text_col: str = "text") -> SpanModel | None:
    """Fit the trees on one half of all settled candidates, chosen by hash, and calibrate on the other.
    None if the candidates are all personal data or all not."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(text.alias("text")).where(F.col("text").rlike(CANDIDATE_HINT))
    known = rows.select(F.inline(planted(F.col("text")))).withColumnRenamed("span", "own")
    known = known.select("text", F.explode(candidates(F.col("text"))).alias("span"), "known", "own").where(overlaps(F.col("span"), F.col("own")))
    strict = F.concat(*(base_spans(F.col("text"), kind) for kind in KINDS))
    rows = rows.select("text", F.explode(apart(candidates(F.col("text")), strict)).alias("span"), F.lit(None).cast("double").alias("known"))
    rows = rows.unionByName(known, allowMissingColumns=True)
    values = features(F.col("span"), F.col("text"))
    spans = rows.select("span", "known", "own", F.xxhash64("text", "span").alias("order"), *(c.alias(n) for n, c in values.items()))
    settled = evidence(F.col("span")["value"], {n: F.col(n) for n in values})
    # Of a planted number, a part that is cut out of it is no personal data.
    label = F.when(F.col("own").isNull(), settled).when(F.col("span") == F.col("own"), F.col("known")).when(F.col("cut") == 1, 0.0)
    spans = spans.select(label.alias("label"), "order", *values).where("label is not null")
    with staging(docs.sparkSession) as made:
        spans = materialize(docs.sparkSession, spans, "spans", made)
        # In a fixed order, so that the same spans give the same trees.
        spans = spans.repartition(1 + spans.count() // SPANS_PER_TASK, "order").sortWithinPartitions("order", *values)
        spans = VectorAssembler(inputCols=list(values), outputCol="features").transform(spans)
        fitted, held = spans.where("order % 2 = 0"), spans.where("order % 2 <> 0")
        if fitted.select("label").distinct().count() < 2:
            return None
        fit = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=5).fit(fitted)
        model = SpanModel([(w, t.toDebugString.split("\n", 1)[1]) for w, t in zip(fit.treeWeights, fit.trees)], list(values))
        # Margins are sums of leaves, so there are few different ones, however many spans.
        margin = model.margin(F.struct(*values)).alias("margin")
        judged = held.groupBy(margin, "at").agg(F.sum("label"), F.count(F.lit(1)))
        model.calibrate([(m, int(at), true, n) for m, at, true, n in judged.collect()])
    return model


def find_personal_data(docs: DataFrame, model: SpanModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with a count per kind, ``base_spans`` and all ``spans``.

    Spans are ``kind:start:end`` by kind, then start, comma-joined; positions
    count code points and ends are exclusive. The kind ``likely`` holds what
    only the model finds; without a model there is none. Null and empty texts
    have no spans, repeated rows are each reported, and an empty table gives no rows.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = rows.select("id", "text", *(base_spans(text, kind).alias(kind) for kind in KINDS))
    if model:
        strict = F.concat(*KINDS)
        found = found.withColumn("likely", F.when(text.rlike(CANDIDATE_HINT), likely_spans(text, strict, model)).otherwise(F.expr(NO_SPANS)))
    else:
        found = found.withColumn("likely", F.expr(NO_SPANS))

    def written(kinds: tuple[str, ...]) -> Column:
        def one(kind: str) -> Column:
            return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

        return F.array_join(F.concat(*map(one, kinds)), ",")

    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in (*KINDS, "likely")]
    return found.select(F.col("id").alias(id_col), *counts, written(KINDS).alias("base_spans"), written((*KINDS, "likely")).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every whole text of ``documents``, with a digest of the spans that patterns alone find."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, train(docs))
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_likely")
