"""Personal data in texts: strict patterns, and a boosted-tree model for what they miss.

Strict patterns find emails, IP addresses, payment cards and phone numbers in
their regular forms.  Wider generators propose every span that looks at all
like one of them, however it is written; they overlap freely.  Boosted trees
learn, from the format of a proposal and the text before it, which proposals
the strict patterns confirm, and those that the trees find as convincing as
confirmed ones are added.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# The strict form of each kind. Looking back to the start of a run of characters, and never
# giving back what a group has taken, finds the same spans and keeps the search linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# What each kind may look like when written otherwise: spelled-out signs, other separators, no prefix.
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:[.,:][0-9]{1,3}+){3}+(?![0-9.])",
    "card": r"(?<![0-9])[0-9]{4,6}+(?:[\x20._-]?[0-9]{2,7}+){2,4}+(?![0-9])",
    "phone": r"(?<![0-9])(?:\+|00)?[(]?[0-9]{2,4}+[)]?(?:[\x20./-][0-9]{2,4}+){2,4}+(?![0-9])",
}

# Part of an address that is at most 255.
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

# Characters before a span that the model sees.
CONTEXT = 12

# Share of added spans that should be as good as confirmed ones, measured on texts kept from training.
PRECISION = 0.95

# What the trees know of a proposal. Signs and separators are left out: by them the strict
# patterns decide, and the trees would only repeat those decisions.
FEATURES = ("kind", "digits", "letters", "after_letter", "after_digit", "after_colon", "after_break", "context_digits")


def spans(text: Column, pattern: str) -> Column:
    """All matches from left to right, with start and end in characters and the text just before.

    Matches and the gaps between them alternate, so the lengths of both give
    the places.
    """
    found = F.struct(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        return F.struct(end.alias("at"), F.concat(done["starts"], start.cast("string"), F.lit(" ")).alias("starts"))

    def placed(both: Column) -> Column:
        first = F.struct(F.lit(0).alias("at"), F.lit("").alias("starts"))
        starts = F.aggregate(F.arrays_zip(both["gap"], both["hit"]), first, add, lambda done: F.split(done["starts"], " "))
        rows = F.arrays_zip(starts.alias("start"), both["gap"].alias("gap"), both["hit"].alias("hit"))
        return F.transform(F.slice(rows, 1, F.size(both["hit"])), span)

    def span(row: Column) -> Column:
        start = row["start"].cast("int")
        before = F.right(row["gap"], F.lit(CONTEXT))
        return F.struct(start.alias("start"), (start + F.length(row["hit"])).alias("end"), row["hit"].alias("hit"), before.alias("before"))

    return F.transform(F.array(found), placed)[0]


def is_valid(kind: str, hit: Column) -> Column:
    """The test that a strict match must pass."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _features(span: Column) -> dict[str, Column]:
    hit, before = span["hit"], span["before"]
    count = lambda characters, of=hit: F.length(F.regexp_replace(of, f"[^{characters}]", ""))
    values = (
        span["kind"], count("0-9"), count("A-Za-z"),
        before.rlike(r"\p{L}$"), before.rlike("[0-9]$"), before.rlike(r"[:=]\x20?[\"']?$"), before.rlike(r"(?:^|\s)$"),
        count("0-9", before),
    )
    return {name: value.cast("double") for name, value in zip(FEATURES, values)}


def _strict(kind: str, text: Column) -> Column:
    """Strict matches of one kind that pass its test."""
    number = F.lit(KINDS.index(kind))
    valid = F.filter(spans(text, STRICT[kind]), lambda s: is_valid(kind, s["hit"]))
    return F.transform(valid, lambda s: F.struct(number.alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _wide(kind: str, text: Column) -> Column:
    """Proposals of one kind."""
    return F.transform(spans(text, WIDE[kind]), lambda s: s.withField("kind", F.lit(KINDS.index(kind))))


def _every_kind(text: Column, find: Callable[[str, Column], Column], at_sign: str, kind: str) -> Column:
    """What ``find`` gives for all kinds; texts without a digit or an at sign are not searched for what needs them."""
    none = F.array().cast(f"array<{kind}>")
    numbers = F.concat(*(find(k, text) for k in KINDS[1:]))
    return F.concat(
        F.when(text.rlike(at_sign), find("email", text)).otherwise(none), F.when(text.rlike("[0-9]"), numbers).otherwise(none)
    )


def strict_spans(text: Column) -> Column:
    """The valid strict matches of all kinds, in the order of ``KINDS``."""
    return _every_kind(text, _strict, "@", "struct<kind:int,start:int,end:int>")


def wide_spans(text: Column) -> Column:
    """The proposals of all kinds, in the order of ``KINDS``."""
    return _every_kind(text, _wide, r"@|[(\[]at[)\]]", "struct<start:int,end:int,hit:string,before:string,kind:int>")


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


@dataclass(frozen=True)
class Detector:
    """Trained trees with their weights, and the least score of a span that is added.

    A tree is a number, or (feature, cut, tree up to the cut, tree above it).
    """

    trees: tuple[tuple[float, object], ...]
    least: float = 0.0

    def score(self, features: Callable[[str], Column]) -> Column:
        return reduce(Column.__add__, (F.lit(weight) * _follow(tree, features) for weight, tree in self.trees))


def _follow(tree, features: Callable[[str], Column]) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    name, cut, low, high = tree
    return F.when(features(name) <= cut, _follow(low, features)).otherwise(_follow(high, features))


def read_tree(description: str):
    """A tree from Spark's indented description of it: conditions, and predictions at the leaves."""
    lines = iter(description.splitlines()[1:])

    def node():
        line = next(lines).strip()
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, cut = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        next(lines)
        return FEATURES[int(feature)], float(cut), low, node()

    return node()


def fit_detector(docs: DataFrame, *, text: str = "text") -> Detector | None:
    """Train on the proposals in all texts; those that look alike to the trees are one example with their number as weight.

    ``None`` when there is no proposal that the strict patterns confirm, or none
    that they do not, or no score is precise enough: then nothing is added.
    """
    whole = F.col(text)
    found = docs.where(whole.isNotNull()).select(
        (F.crc32(whole) % 4 == 0).alias("held_out"), strict_spans(whole).alias("strict"), wide_spans(whole).alias("wide")
    )
    each = found.select("held_out", "strict", F.explode("wide").alias("span"))
    confirmed = F.exists("strict", lambda s: (s["kind"] == F.col("span.kind")) & _overlaps(F.col("span"), F.array(s)))
    features = [value.alias(name) for name, value in _features(F.col("span")).items()]
    alike = each.select("held_out", confirmed.cast("double").alias("label"), *features).groupBy("held_out", "label", *FEATURES)
    examples = alike.agg(F.count("*").cast("double").alias("weight"))
    examples = examples.repartition(8, *FEATURES).sortWithinPartitions(*FEATURES, "label").persist()
    try:
        learnt = examples.where("NOT held_out")
        if learnt.select("label").distinct().count() < 2:
            return None
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(learnt)
        model = GBTClassifier(labelCol="label", weightCol="weight", maxIter=8, maxDepth=3, stepSize=0.3, seed=5).fit(vectors)
        trees = tuple((float(w), read_tree(t.toDebugString)) for t, w in zip(model.trees, model.treeWeights))
        scored = examples.where("held_out").groupBy(F.round(Detector(trees).score(F.col), 2).alias("score"))
        bins = scored.agg(F.sum(F.col("label") * F.col("weight")), F.sum("weight")).orderBy(F.desc("score")).collect()
    finally:
        examples.unpersist()
    right = seen = 0
    least = None
    for value, confirmed, count in bins:
        right, seen = right + confirmed, seen + count
        if right >= PRECISION * seen:
            least = value - 0.005
    return None if least is None else Detector(trees, least)


def find_personal_data(docs: DataFrame, detector: Detector | None, *, text: str = "text") -> DataFrame:
    """``docs`` with ``confirmed`` and ``private``: spans as ``kind``, ``start`` and ``end`` in characters.

    ``confirmed`` are the strict matches and ``private`` these and the
    proposals that ``detector`` accepts where no strict match lies, both by
    kind (its place in ``KINDS``) and then by start.  Spans of different kinds
    may overlap.  A null text has none; repeated rows stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("confirmed", strict_spans(whole))
    if detector is None:
        return found.withColumn("private", F.col("confirmed"))

    def accepted(span: Column) -> Column:
        row = F.array(F.struct(*(value.alias(name) for name, value in _features(span).items())))
        return F.exists(row, lambda f: detector.score(lambda name: f[name]) >= detector.least)

    wide = F.filter(wide_spans(whole), lambda s: ~_overlaps(s, F.col("confirmed")) & accepted(s))
    added = F.transform(wide, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.withColumn("private", F.array_sort(F.concat("confirmed", added)))


def redact(text: Column, private: Column) -> Column:
    """``text`` with each private stretch replaced by its kind in brackets; overlapping spans become one."""
    order = F.array_sort(F.transform(private, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(done: Column, span: Column) -> Column:
        start, end, kind = span["start"], span["end"], span["kind"]
        between = F.substring(text, done["at"] + 1, start - done["at"])
        grown = F.concat(done["parts"], F.array(between, F.concat(F.lit("["), _name(kind), F.lit("]"))))
        parts = F.when(start < done["at"], done["parts"]).otherwise(grown)
        return F.struct(F.greatest(end, done["at"]).alias("at"), parts.alias("parts"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(private) > 0, F.aggregate(order, first, add, rest)).otherwise(text)


def _name(kind: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", _name(s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the list of the personal data in every document.

    The digest covers the strict matches alone, so it changes only when the
    text does, whatever the model adds.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_detector(docs))
    count = lambda kind: F.size(F.filter("confirmed", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(_listed(F.col("confirmed")), 256).alias("base_sha256"),
        _listed(F.col("private")).alias("spans"),
    )
