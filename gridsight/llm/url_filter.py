"""URL filter: host and path rules first, then boosted trees on lexical features for the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsight.llm.frames import let, stored

MAX_LABELLED = 20_000


@dataclass(frozen=True)
class UrlRule:
    """``place`` is a host and a path that starts with a slash, such as ``example.com/en/``."""

    verdict: str
    place: str

    @property
    def host(self) -> str:
        return self.place.split("/", 1)[0]

    @property
    def path(self) -> str:
        return "/" + self.place.split("/", 1)[1]


def url_parts(url: Column) -> dict[str, Column]:
    """``host`` (A-Z lowered) and ``path``; both are empty where the URL is NULL or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    lowered = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return {"host": F.coalesce(lowered, F.lit("")),
            "path": F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))}


def match_rule(rules: list[UrlRule]) -> Column:
    """The longest rule that fits ``host`` or a domain above it and begins ``path``, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.place), r.place)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(rule.place)).otherwise(found)
    return found


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe a URL's writing; ``host`` and ``path`` are columns."""
    text, host = F.coalesce(url, F.lit("")), F.col("host")
    count = lambda s, pattern: F.regexp_count(s, F.lit(pattern)).cast("double")
    letters = F.split(host, "")
    entropy = let(letters, lambda x: F.aggregate(F.array_distinct(x), F.lit(0.0), lambda total, c: total - let(
        F.size(F.filter(x, lambda y: y == c)) / F.size(x), lambda p: p * F.log2(p))))
    return {
        "url_length": F.length(text).cast("double"),
        "host_length": F.length(host).cast("double"),
        "path_depth": count(F.col("path"), "/[^/]"),
        "host_depth": count(host, r"\."),
        "digit_share": count(text, "[0-9]") / F.greatest(F.length(text), F.lit(1)),
        "hyphens": count(host, "-"),
        "host_entropy": F.coalesce(entropy, F.lit(0.0)),
        "parameters": count(text, r"[?&][^=&#]+="),
    }


def filter_urls(df: DataFrame, url: str, rules: list[UrlRule], labels: DataFrame | None = None,
                max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` ("allow" or "block") and ``p_block``.

    A rule decides the URLs that it fits. Boosted trees decide the others; they learn from
    ``labels`` (columns ``url`` and ``blocked``, 0 or 1) or, without it, from the URLs that rules
    decide, at most about ``max_labelled`` of them, drawn for each verdict. How often hosts with the
    same last label are blocked, without the URL itself, is a feature too and is counted over all
    known URLs. Where only one verdict or none is known to learn from, the others are allowed. NULL,
    empty and malformed URLs have an empty host and path. Input columns named like results are replaced.
    """
    results = ("host", "path", "rule", "verdict", "p_block")
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in results]
    verdicts = {r.place: r.verdict for r in rules}
    blocked = F.col("rule").isin([p for p, v in verdicts.items() if v == "block"])
    suffix = F.substring_index("host", ".", -1)
    features = lexical_features(F.col("_url"))

    ready = df.select(F.struct(*kept).alias("_row"), F.col(url).alias("_url"), *[c.alias(n) for n, c in url_parts(F.col(url)).items()])
    ready = ready.withColumn("rule", match_rule(rules))
    if labels is None:
        known = ready.where(F.col("rule").isNotNull()).select("_url", "host", "path", blocked.cast("double").alias("label"))
    else:
        known = labels.where("blocked IS NOT NULL").select(
            F.col("url").alias("_url"), F.col("blocked").cast("double").alias("label"),
            *[c.alias(n) for n, c in url_parts(F.col("url")).items()])
    known = known.withColumn("_suffix", suffix)
    rates = stored(known.groupBy("_suffix").agg(F.sum("label").alias("_bad"), F.count("*").alias("_size")), "url-suffixes")
    bad, total = (x or 0 for x in rates.agg(F.sum("_bad"), F.sum("_size")).first())
    if not 0 < bad < total:
        return ready.withColumn("verdict", F.when(blocked, "block").otherwise("allow")).withColumn(
            "p_block", F.lit(0.0)).select("_row.*", *results)
    found = lambda name: F.coalesce(F.col(name), F.lit(0))
    smooth = lambda s, n: (s + F.lit(bad / total)) / (n + 1)
    inputs = [*features, "suffix_rate"]
    assemble = VectorAssembler(inputCols=inputs, outputCol="_features")
    # A rare verdict keeps up to half of the places; weights restore the shares of both.
    share = lambda n: min(1.0, max(max_labelled / 2, max_labelled - (total - n)) / n)
    drawn = F.when(F.col("label") == 1, share(bad)).otherwise(share(total - bad))
    train = stored(known.where(F.rand(7) < drawn).join(rates, "_suffix").withColumns(features).withColumn(
        "suffix_rate", smooth(F.col("_bad") - F.col("label"), F.col("_size") - 1)).select(
        "label", (1 / drawn).alias("weight"), *inputs), "url-labels")
    model = GBTClassifier(labelCol="label", featuresCol="_features", weightCol="weight", maxDepth=4, maxIter=20, seed=1).fit(
        assemble.transform(train))
    scored = model.setProbabilityCol("_p").setRawPredictionCol("_raw").setPredictionCol("_class").transform(
        assemble.transform(ready.withColumn("_suffix", suffix).join(rates, "_suffix", "left").withColumns(
            {**features, "suffix_rate": smooth(found("_bad"), found("_size"))})))
    p = vector_to_array("_p")[1]
    return scored.withColumn("p_block", p).withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.when(blocked, "block").otherwise("allow"))
        .otherwise(F.when(F.col("p_block") > 0.5, "block").otherwise("allow"))).select("_row.*", *results)
