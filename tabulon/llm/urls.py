"""URL filter: host and path rules, and a language model where no rule fits.

Two character models of variable order, one of accepted and one of rejected
URLs, learn from the URLs that the rules decide.  A URL without a rule is
rejected when the rejected model explains it better: when the difference of
the log-likelihoods per character passes a threshold that is calibrated on
rule-decided URLs kept out of the counts.  The counts are a table that grows
with the URLs, and every context has a row of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.texts import map_texts, owners, text_bytes
from tabulon.operators.lineage import cut_lineage
from tabulon.sources.tables import read_table

# (verdict, host, path): the host covers its subdomains, the path is a prefix; the longest rule wins.
PAGE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Characters of context in the longest order of the models.
ORDER = 5

# Values of a byte, and one for the places before the start of a URL.
SYMBOLS = 257

# Weight of the next shorter context when a context was seen n times: BACKOFF / (n + BACKOFF).
BACKOFF = 2.0

# A context seen fewer times than this leaves the choice to the next shorter one.
LEAST_SEEN = 2

# One in this many rule-decided URLs calibrates the threshold instead of feeding the counts.
CALIBRATION_FOLD = 5


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: Sequence[tuple[str, str, str]], part: int | None = None) -> Column:
    """The longest of ``rules`` that fits columns ``host`` and ``path``: its text, or its field ``part``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        _, host, path = rule
        fits = (F.col("host") == host) | F.col("host").endswith("." + host)
        value = host + path if part is None else rule[part]
        found = F.when(fits & F.col("path").startswith(path), F.lit(value)).otherwise(found)
    return found


def is_calibrating(url: Column) -> Column:
    """Whether a rule-decided URL calibrates the threshold instead of feeding the counts."""
    return F.pmod(F.xxhash64(url), F.lit(CALIBRATION_FOLD)) == 0


def _grams(urls: pa.Array) -> list[pa.Array]:
    """For each URL, every byte behind the ``ORDER`` bytes before it, as the digits of one number."""
    data, offsets = text_bytes(urls)
    place = np.arange(len(data)) - offsets[owners(offsets)]
    gram = np.zeros(len(data), np.int64)
    for back in range(ORDER, -1, -1):
        gram = gram * SYMBOLS + np.where(place >= back, np.roll(data, back).astype(np.int64) + 1, 0)
    return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(gram))]


def _gram_differences(counts: DataFrame) -> DataFrame:
    """What each ``gram`` adds to the difference of the log-likelihoods.

    ``counts`` has the times each gram was seen in ``allowed`` and ``blocked``
    URLs.  The last digits of a gram are a shorter context with the same
    character, from which its chance is carried on order by order.
    """
    sides = ("allowed", "blocked")
    chances = None
    for order in range(ORDER + 1):
        seen = counts.groupBy((F.col("gram") % SYMBOLS ** (order + 1)).alias("gram")).agg(*(F.sum(s).alias(s) for s in sides))
        context = Window.partitionBy(F.expr(f"gram div {SYMBOLS}"))
        level = seen.withColumns({f"{s}_context": F.sum(s).over(context) for s in sides})
        if chances is None:
            level = level.withColumns({f"{s}_chance": F.lit(1 / 256) for s in sides})
        else:
            level = level.withColumn("shorter", F.col("gram") % SYMBOLS**order).join(chances, "shorter")
        new = []
        for s in sides:
            shorter, context = F.col(f"{s}_chance"), F.col(f"{s}_context")
            longer = (F.col(s) + BACKOFF * shorter) / (context + BACKOFF)
            new.append(F.when(context >= LEAST_SEEN, longer).otherwise(shorter).alias(f"{s}_chance"))
        chances = level.select(F.col("gram").alias("shorter"), *new)
    return chances.select(F.col("shorter").alias("gram"), (F.ln("blocked_chance") - F.ln("allowed_chance")).alias("added"))


def score_urls(urls: DataFrame) -> tuple[DataFrame, float] | None:
    """The ``difference`` of every distinct ``url``, and the threshold above which a URL is rejected.

    The difference is the log-likelihood per character under the rejected
    model less that under the accepted one.  The models learn from the rows
    with a ``verdict`` (allow or block), which must be the same for equal
    URLs.  Null and empty URLs are left out.  ``None`` unless both verdicts
    occur: there is nothing to compare then.
    """
    distinct = urls.where(F.col("url") != "").groupBy("url").agg(F.first("verdict").alias("verdict"), F.count("*").alias("rows"))
    distinct = cut_lineage(distinct.withColumn("id", F.monotonically_increasing_id()))
    learnt = {
        name: F.when((F.col("verdict") == verdict) & ~is_calibrating(F.col("url")), F.col("rows")).otherwise(0)
        for name, verdict in (("allowed", "allow"), ("blocked", "block"))
    }
    cut = map_texts(distinct.withColumns(learnt), _grams, "grams array<bigint>", text="url", keep=["id", *learnt])
    grams = cut.select("id", *learnt, F.explode("grams").alias("gram"))
    counts = cut_lineage(grams.groupBy("gram").agg(*(F.sum(name).alias(name) for name in learnt)))
    if not all(counts.agg(*(F.max(name) for name in learnt)).first()):
        return None
    sums = grams.select("id", "gram").join(_gram_differences(counts), "gram").groupBy("id").agg(F.avg("added").alias("difference"))
    scored = cut_lineage(distinct.join(sums, "id").select("url", "verdict", "rows", "difference"))
    calibrating = scored.where(F.col("verdict").isNotNull() & is_calibrating(F.col("url")))
    bins = calibrating.groupBy((F.col("verdict") == "block").alias("blocked"), F.round("difference", 2).alias("at"))
    return scored.select("url", "difference"), _threshold(bins.agg(F.sum("rows").alias("count")).toPandas())


def _threshold(binned) -> float:
    """The difference that best separates both verdicts, an error on either side weighing the same."""
    sides = [binned[binned["blocked"] == side] for side in (False, True)]
    if any(s.empty for s in sides):
        return 0.0
    cuts = np.sort(binned["at"].unique())
    cuts = np.append(cuts, cuts[-1] + 0.01) - 0.005
    wrong_accepted = [(s := sides[0])["count"][s["at"] > c].sum() / s["count"].sum() for c in cuts]
    wrong_rejected = [(s := sides[1])["count"][s["at"] <= c].sum() / s["count"].sum() for c in cuts]
    errors = np.add(wrong_accepted, wrong_rejected)
    best = cuts[errors <= errors.min() + 1e-12]
    return float((best[0] + best[-1]) / 2)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = PAGE_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``difference`` of each ``url``.

    The longest fitting rule decides; otherwise the URL is blocked when its
    ``difference`` passes the calibrated threshold.  A null or empty URL has
    no difference to show and is allowed, as is every URL without a rule when
    the rules accept or reject nothing to learn from.  Columns with the added
    names are replaced.
    """
    split = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = split.withColumns({"rule": longest_rule(rules), "verdict": longest_rule(rules, 0)})
    found = score_urls(ruled.select("url", "verdict"))
    if found is None:
        scored, worse = ruled.withColumn("difference", F.lit(0.0)), F.lit(False)
    else:
        scores, threshold = found
        scores = scores.select(F.col("url").alias("_url"), F.col("difference").alias("_difference"))
        scored = ruled.join(scores, F.col("url") == F.col("_url"), "left")
        scored = scored.withColumn("difference", F.coalesce("_difference", F.lit(0.0))).drop("_url", "_difference")
        worse = F.col("difference") > threshold
    method = F.when(worse & (F.coalesce(F.col("url"), F.lit("")) != ""), "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce("verdict", method))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed or blocked, and by which rule."""
    pages = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
    return pages.select("page_id", "host", "path", "rule", "verdict", "difference")
