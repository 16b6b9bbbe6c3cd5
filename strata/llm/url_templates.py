"""URL filters learnt as path templates.

The paths of a host form a tree as deep as they are. Where a child of a node is as rare as its many siblings, the
segment is variable and becomes a wildcard; branches under one node whose labelled shares don't differ significantly
are merged. Each resulting template is judged by its share of good labels, smoothed towards the share that the same
template has on all hosts, and rejected if bad ones prevail. So a host without labels is judged by what its templates
hold elsewhere. Fixed rules come first; the urls that they match are labelled examples.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.texts import stage, table_at

# What to do with the urls of a host, its subdomains and paths that start alike; the longest rule wins.
RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
         ("net/fr/", "block")]
LEAST_SHARE = 0.02
STANDS_OUT = 10
LEAST_LABELS = 5
PRIOR_GOOD, PRIOR_WEIGHT = 0.9, 10
DIFFERENT = 2.58
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; empty for other texts."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + start))
        found = found.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
    return found if isinstance(found, Column) else F.lit(None).cast("struct<rule:string,verdict:string>")


def with_templates(urls: DataFrame) -> DataFrame:
    """Adds ``template`` to rows of ``host``, ``path``, ``urls``, ``good`` and ``bad`` counts, one per path of a host.

    Level by level, a segment keeps its name if it was seen more than once and holds ``LEAST_SHARE`` of the urls under
    its node, or ``STANDS_OUT`` times as many as its siblings do on average; all others share a wildcard. Below the
    segment of a path that is alone under its node all is wildcards, so levels end where paths have nothing in common.
    """
    left = urls.withColumn("template", F.lit("")).withColumn("rest", F.regexp_replace("path", "^/+|/+$", ""))
    left, done = stage(left.withColumn("rest", F.regexp_replace("rest", "/+", "/")), "templates"), []
    while True:
        done.append(left.where("rest = ''").drop("rest"))
        left = left.where("rest != ''").withColumn("segment", F.substring_index("rest", "/", 1))
        if left.isEmpty():
            return reduce(DataFrame.unionByName, done)
        children = left.groupBy("host", "template", "segment").agg(F.sum("urls").alias("held"), F.count("*").alias("paths"))
        below = children.groupBy("host", "template").agg(
            F.sum("held").alias("all"), F.count("*").alias("siblings"), F.sum("paths").alias("below"))
        named = (F.col("held") > 1) & ((F.col("held") >= LEAST_SHARE * F.col("all")) | (
            F.col("held") * F.col("siblings") >= STANDS_OUT * F.col("all")))
        known = children.join(below, ["host", "template"]).select(
            "host", "template", "segment", named.alias("named"), (F.col("below") == 1).alias("alone"))
        name = F.when(F.col("named"), F.col("segment")).otherwise("*")
        deeper = F.expr("substring(rest, length(segment) + 2)")
        left = stage(left.join(known, ["host", "template", "segment"]).select(
            *urls.columns, F.concat("template", F.lit("/"), name, F.when(F.col("alone") & (deeper != ""), F.concat(
                F.lit("/"), F.regexp_replace(deeper, "[^/]+", "*"))).otherwise("")).alias("template"),
            F.when(F.col("alone"), "").otherwise(deeper).alias("rest")), "templates")


def judge_templates(grown: DataFrame) -> DataFrame:
    """``host``, ``template``, ``branch`` (after merging), ``purity`` and ``rejected`` of every template.

    The labels of the same template on all hosts, smoothed towards ``PRIOR_GOOD``, weigh as much as ``PRIOR_WEIGHT`` of the
    host's own.
    Templates of a host that differ in their first segment only are branches of one node. Those with enough labels
    whose share of good ones lies within what chance allows around the node's are merged; a branch without
    enough labels of its own stays alone, so that it isn't condemned with its neighbours.
    """
    counts = stage(grown.groupBy("host", "template").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")), "labels")
    usual = counts.groupBy("template").agg(((F.sum("good") + PRIOR_GOOD * PRIOR_WEIGHT) / (
        F.sum(F.col("good") + F.col("bad")) + PRIOR_WEIGHT)).alias("usual"))
    node = Window.partitionBy("host", "tail")
    labels, share = F.col("good") + F.col("bad"), F.col("node_good") / F.col("node_labels")
    chance = DIFFERENT * F.sqrt(share * (1 - share) / labels)
    seen = counts.join(usual, "template").withColumn("tail", F.regexp_replace("template", "^/[^/]*", "/*")).withColumn(
        "enough", labels >= LEAST_LABELS).withColumn(
        "node_good", F.sum(F.when(F.col("enough"), F.col("good"))).over(node)).withColumn(
        "node_labels", F.sum(F.when(F.col("enough"), labels)).over(node))
    branch = F.when(F.col("enough") & (F.abs(F.col("good") / labels - share) <= chance), F.col("tail")).otherwise(
        F.col("template"))
    merged = Window.partitionBy("host", "branch", "enough")
    purity = (F.sum("good").over(merged) + F.avg("usual").over(merged) * PRIOR_WEIGHT) / (
        F.sum(labels).over(merged) + PRIOR_WEIGHT)
    return seen.withColumn("branch", branch).withColumn("purity", purity).select(
        "host", "template", "branch", "purity", (F.col("purity") < 0.5).alias("rejected"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] | None = None, id_col: str = "page_id",
               url_col: str = "url", good: Column | None = None) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``good`` is an optional column of known labels (true, false or null) besides those that the rules give. Null urls and
    texts without ``://`` have an empty host and path, and count as one template. Without labels anywhere for its
    template, a url is allowed. Repeated rows count as often as they stand.
    """
    rules = RULES if rules is None else rules
    urls = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias(
        "path"), (F.lit(None) if good is None else good).cast("boolean").alias("known")).withColumn(
        "match", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "good", F.coalesce("known", F.col("match.verdict") == "allow"))
    paths = urls.groupBy("host", "path").agg(
        F.count("*").alias("urls"), F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    grown = with_templates(paths)
    judged = grown.select("host", "path", "template").join(judge_templates(grown), ["host", "template"])
    return urls.join(judged, ["host", "path"], "left").select(
        F.col("page_id").alias(id_col), "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
        "template", "purity")


def judged_urls_at(spark: SparkSession, base: str) -> DataFrame:
    """A verdict on the url of every page."""
    return judge_urls(table_at(spark, base, "pages"))
