"""Near-duplicate documents by weighted MinHash, banding and verification.

Each text is a set of five-word shingles, weighted by how often they occur.
Every shingle sends arrivals from a Poisson process of its own, whose rate is
its weight, to random registers; each register keeps the shingle that arrived
first (ProbMinHash).  Two texts agree in a register with the probability that
is their probability Jaccard similarity.  Texts that agree in a whole band of
registers are compared shingle by shingle, and links of enough similarity join
them into classes.  Where very many texts agree in a band, a few comparisons
for each text join most of them; an exact search by rare shingles finds every
link that is left between the classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.texts import map_texts, mix, owners, runs, words
from tabulon.operators.graph import connected_components
from tabulon.operators.lineage import cut_lineage
from tabulon.sources.tables import read_table

SHINGLE_WORDS = 5

# Jaccard similarity of the shingle sets from which two texts are near duplicates.
SIMILARITY = 0.8

# Bands of registers: at the similarity above, two texts share a band with probability 0.9996.
BANDS, ROWS = 20, 5

# In buckets of up to this many texts every pair is compared at once; in larger ones each text meets the central one first.
SMALL_BUCKET = 8

# Further bands by which each large bucket is sorted.
FINER_BANDS = 3

# What each doubling of a shingle's count adds to its weight; little, as near duplicates are judged by their sets.
REPEATED = 0.1

# Finds a word: anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]"

# Distances are quotients of whole numbers, so a margin this small only takes up rounding.
_SIMILAR = f"distance <= {1 - SIMILARITY + 1e-9}"

_EVENT = 0x9E3779B97F4A7C15


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: owner, hash and count, in order of the owner.

    A text of fewer words than a shingle has one shingle of all its words.
    """
    _, hashes, first = words(texts)
    counts = np.diff(first)
    owner = owners(first)
    whole = runs(hashes, SHINGLE_WORDS)
    inside = owner[: len(whole)] == owner[SHINGLE_WORDS - 1 :] if len(whole) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    parts = [runs(hashes[first[i] : first[i + 1]], int(counts[i])) for i in short]
    owner = np.concatenate([owner[: len(whole)][inside], short]).astype(np.int64)
    keys = np.concatenate([whole[inside], *parts]).astype(np.uint64)
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], keys[at], np.diff(np.append(at, len(keys)))


def registers(owner: np.ndarray, keys: np.ndarray, counts: np.ndarray, n: int, size: int = BANDS * ROWS) -> np.ndarray:
    """For each of ``n`` texts, the shingle that arrived first in each of ``size`` registers.

    Arrivals are followed up to a time by which all registers are likely to be
    filled; later ones cannot win.  The few texts with a register still empty
    go on to twice that time.  Texts without shingles keep zeros.
    """
    weights = 1 + REPEATED * np.log2(counts)
    result = np.zeros((n, size), np.uint64)
    rate = np.bincount(owner, weights, n)
    horizon = size * (np.log(size) + 3) / np.maximum(rate, 1e-12)
    todo = rate > 0
    while todo.any():
        live = np.flatnonzero(todo[owner])
        time = np.zeros(len(live))
        events: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        step = 0
        while len(live):
            step += 1
            draw = mix(keys[live] + np.uint64(step * _EVENT % 2**64))
            uniform = ((draw >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52
            time = time - np.log(uniform) / weights[live]
            early = time < horizon[owner[live]]
            live, time, draw = live[early], time[early], draw[early]
            place = owner[live] * size + (mix(draw) % np.uint64(size)).astype(np.int64)
            events.append((time, place, keys[live]))
        time, place, key = (np.concatenate(x) for x in zip(*events))
        latest_first = np.argsort(-time, kind="stable")
        filled = np.zeros(n * size, bool)
        filled[place] = True
        result.ravel()[place[latest_first]] = key[latest_first]
        todo &= ~filled.reshape(n, size).all(axis=1)
        horizon *= 2
    return result


def band_keys(texts: pa.Array) -> list[pa.Array]:
    """The bucket of each text in every band; none for texts without a word."""
    n = len(texts)
    owner, keys, counts = shingles(texts)
    kept = registers(owner, keys, counts, n).reshape(n, BANDS, ROWS)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS))
    for row in range(ROWS):
        total = mix(total + kept[:, :, row])
    sizes = np.where(np.bincount(owner, minlength=n) > 0, BANDS, 0)
    flat = total[sizes > 0].ravel().view(np.int64)
    return [pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), flat)]


def _shingle_sets(texts: pa.Array) -> list[pa.Array]:
    owner, keys, _ = shingles(texts)
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, keys.view(np.int64))]


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """``(bucket, node, size)`` for every bucket of ``buckets`` that holds more than one ``node``."""
    buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return buckets.join(sizes, "bucket")


def central_texts(shared: DataFrame) -> DataFrame:
    """``(bucket, centre)``: of each large bucket, the text whose buckets hold most others.

    Copies of one text, each changed a little, crowd around the original in this way.
    """
    reach = shared.groupBy("node").agg(F.sum("size").alias("reach"))
    large = shared.where(F.col("size") > SMALL_BUCKET).join(reach, "node")
    return large.groupBy("bucket").agg(F.max(F.struct("reach", "node"))["node"].alias("centre"))


def candidate_pairs(shared: DataFrame, centres: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` to compare first: all of a small bucket, and each text of a large one with its centre."""
    small = shared.where(F.col("size") <= SMALL_BUCKET)
    left, right = (small.select("bucket", F.col("node").alias(x)) for x in "ab")
    spokes = shared.join(centres, "bucket").select(*_ordered("centre", "node"))
    return left.join(right, "bucket").select("a", "b").unionByName(spokes).where("a < b").distinct()


def finer_pairs(shared: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of large buckets that may still link two ``groups``, a few for each text.

    Texts of a large bucket are sorted by one more band: those that agree in it
    as well are much closer.  In such a finer bucket each text meets two
    others, the one with most company and one by chance, where their groups
    differ.  So the pairs grow with the texts, however alike they are.
    """
    large = shared.where(F.col("size") > SMALL_BUCKET)
    label = F.coalesce("label", "node").alias("label")
    reach = shared.groupBy("node").agg(F.sum("size").alias("reach"))
    known = nodes.select("node", "buckets").join(reach, "node").join(groups, "node", "left")
    place = F.array_position("buckets", F.col("bucket")).cast("int")
    finer = F.array(*(F.xxhash64("bucket", F.element_at("buckets", (place + i) % BANDS + 1)) for i in range(FINER_BANDS)))
    rows = large.select("node", "bucket").join(known, "node").select("node", label, "reach", F.explode(finer).alias("finer"))
    core = rows.groupBy("finer").agg(
        F.max(F.struct("reach", "node", "label")).alias("most"),
        F.min(F.struct("node", "label")).alias("any"),
        (F.min("label") != F.max("label")).alias("split"),
    )
    core = core.where("split").select("finer", F.explode(F.array("most.node", "any.node")).alias("centre"))
    core = core.distinct().join(known.select(F.col("node").alias("centre"), label.alias("centre_label")), "centre")
    met = rows.join(core, "finer").where("label != centre_label")
    return met.select(*_ordered("centre", "node")).distinct()


def remaining_pairs(shared: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Every pair of large buckets that may be similar and would link two ``groups``.

    Similar texts share one of their rarest shingles: those that are left when
    each text drops as many of its most frequent ones as similar texts must
    have in common, less one.  The places of the first such shingle bound how
    many can follow it in both texts, so texts that share little more than
    frequent shingles are not paired.
    """
    label = F.coalesce("label", "node").alias("label")
    large = shared.where(F.col("size") > SMALL_BUCKET).join(groups, "node", "left").select("bucket", "node", label)
    split = large.groupBy("bucket").agg((F.min("label") != F.max("label")).alias("split")).where("split")
    apart = large.join(split, "bucket", "left_semi").select("node", "label").distinct()
    each = sets.join(apart, "node").select("node", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    each = each.join(each.groupBy("shingle").agg(F.count("*").alias("texts")), "shingle")
    place = F.row_number().over(Window.partitionBy("node").orderBy("texts", "shingle"))
    rare = each.withColumn("place", place).where((F.col("texts") > 1) & (F.col("place") <= F.col("n") * (1 - SIMILARITY) + 1 + 1e-6))
    rare = cut_lineage(rare.drop("texts"))
    left, right = (rare.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "label", "n", "place"))) for x in "ab")
    most = 1 + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    enough = most * (1 + SIMILARITY) >= (F.col("n_a") + F.col("n_b")) * SIMILARITY - 1e-6
    met = left.join(right, "shingle").where((F.col("node_a") < F.col("node_b")) & (F.col("label_a") != F.col("label_b")) & enough)
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _ordered(one: str, other: str) -> tuple[Column, Column]:
    return F.least(one, other).alias("a"), F.greatest(one, other).alias("b")


def distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the exact Jaccard ``distance`` of their shingles."""
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"in_{x}")) for x in "ab")
    common = F.size(F.array_intersect("in_a", "in_b"))
    either = F.size("in_a") + F.size("in_b") - common
    return pairs.join(left, "a").join(right, "b").select("a", "b", (1 - common / either).alias("distance"))


def near_duplicate_classes(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(digest, class_id)``: the class of every distinct text that has a word.

    ``digest`` is the binary MD5 of the text and ``class_id`` the smallest id
    of a document in its class.  Equal texts are one text here, however many
    documents hold them.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), text_digest(F.col(text)).alias("node"))
    sketched = map_texts(named, band_keys, "buckets array<bigint>", keep=["doc_id", "node"])
    nodes = sketched.where(F.size("buckets") > 0).groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    nodes = cut_lineage(nodes)
    shared = cut_lineage(shared_buckets(nodes))
    centres = cut_lineage(central_texts(shared))
    wanted = named.select("node", "text").join(shared.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    sets = cut_lineage(map_texts(wanted, _shingle_sets, "shingles array<bigint>", keep=["node"]))
    compared = cut_lineage(distances(candidate_pairs(shared, centres), sets))
    groups = _linked_groups(compared)
    for more in (lambda: finer_pairs(shared, nodes, groups), lambda: remaining_pairs(shared, sets, groups)):
        rest = cut_lineage(distances(more(), sets))
        if not rest.where(_SIMILAR).isEmpty():
            compared = compared.unionByName(rest)
            groups = _linked_groups(compared)
    labelled = nodes.drop("buckets").join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return labelled.join(smallest, "label").select(F.col("node").alias("digest"), "class_id")


def _linked_groups(compared: DataFrame) -> DataFrame:
    """``(node, label)`` of the texts that similar pairs connect."""
    links = cut_lineage(compared.where(_SIMILAR).select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return connected_components(links, links.select(F.explode(F.array("src", "dst")).alias("node")))


def text_digest(text: Column) -> Column:
    """Stands for a text in joins: equal for equal texts only."""
    return F.unhex(F.md5(text))


def classify_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, class_id)`` of every row of ``docs``: near duplicates share the smallest id among them.

    A document whose text is null or has no word is a class of its own.
    """
    ids = docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("digest"))
    classes = near_duplicate_classes(docs, doc_id=doc_id, text=text)
    return ids.join(classes, "digest", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near duplicates: that with the smallest id.

    Of rows that repeat this document one stays.  Documents without a word all stay.
    """
    classes = near_duplicate_classes(docs, doc_id=doc_id, text=text).select(
        F.col("digest").alias("_digest"), F.col("class_id").alias("_class")
    )
    named = docs.withColumn("_digest", text_digest(F.col(text)))
    joined = named.join(classes, "_digest", "left")
    first = joined.where(F.col("_class").eqNullSafe(F.col(doc_id)) & F.col("_digest").isNotNull())
    wordless = docs.where(~F.coalesce(F.col(text), F.lit("")).rlike(WORD))
    return first.dropDuplicates(["_digest"]).drop("_digest", "_class").unionByName(wordless)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return classify_documents(read_table(spark, tables_dir, "documents"))
