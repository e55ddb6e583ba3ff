"""Judging URLs by curated rules and by a tree of path templates learned from them."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.store import other_columns, stored

# Values with digits are variable. So is a place in a path that has so many values, and fewer pages a value than this.
VARIABLE_VALUES = 8
VARIABLE_PAGES = 2.0
# The tree has a level for each path segment up to this depth; longer paths end in one segment.
DEPTH = 64
# What a node inherits weighs as much as so many labelled pages; hosts inherit this purity.
PRIOR_PAGES = 4.0
PRIOR_PURITY = 0.75
# Branches differ if their clean shares lie this many standard errors apart.
DIFFERENT = 2.0
LEAST_PURITY = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z lower-cased, and the path up to ``?`` or ``#``; empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (``host/path``) whose host, or a parent domain of it, and path prefix fit; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _with_nodes(paths: DataFrame) -> DataFrame:
    """Replace ``segments`` by ``nodes``: the templates of each path's parts, from the whole host (empty) to the whole path.

    The tree grows level by level, and each level is stored. Below each node, the
    values of the next segment are counted; many values with few pages each make
    it variable, and a value with a digit in it is variable anywhere.
    """
    levels = paths.agg(F.max(F.size("segments"))).first()[0] or 0
    paths = paths.withColumn("nodes", F.array(F.lit("")))
    for level in range(levels):
        here = paths.withColumns({"value": F.get("segments", F.lit(level)), "node": F.element_at("nodes", -1)})
        values = here.where("value is not null").groupBy("host", "node", "value").agg(F.sum("pages").alias("pages"))
        places = values.groupBy("host", "node").agg(
            ((F.count("*") >= VARIABLE_VALUES) & (F.sum("pages") < VARIABLE_PAGES * F.count("*"))).alias("variable")
        )
        step = F.concat("node", F.lit("/"), F.when(F.col("variable") | F.col("value").rlike("[0-9]"), "*").otherwise(F.col("value")))
        longer = F.when(F.col("value").isNull(), F.col("nodes")).otherwise(F.concat("nodes", F.array(step)))
        paths = stored(here.join(places, ["host", "node"], "left").withColumn("nodes", longer).select(*paths.columns), "url-tree")
    return paths.drop("segments")


def _branches(paths: DataFrame) -> DataFrame:
    """For each node its labelled pages ``n`` and the clean ones, ``good``, after merging siblings that do not differ.

    A node whose labels agree with those of its siblings, within the error that
    their counts allow, is judged together with all such siblings.
    """
    held = paths.select("host", "n", "good", F.posexplode("nodes").alias("depth", "node"), "nodes")
    parent = F.coalesce(F.get("nodes", F.col("depth") - 1), F.lit(""))
    own = held.groupBy("host", "depth", parent.alias("parent"), "node").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    family = ["host", "depth", "parent"]
    all_of = own.groupBy(*family).agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good"))
    rest_n, rest_good = F.col("all_n") - F.col("n"), F.col("all_good") - F.col("good")
    rate = lambda good, n: F.try_divide(good, n)
    share = rate(F.col("all_good"), F.col("all_n"))
    error = F.sqrt(share * (1 - share) * (rate(F.lit(1), F.col("n")) + rate(F.lit(1), rest_n)))
    alike = F.abs(rate(F.col("good"), F.col("n")) - rate(rest_good, rest_n)) <= DIFFERENT * error
    branches = own.join(all_of, family).withColumn("branch", F.when(alike, F.lit("")).otherwise(F.col("node")))
    merged = branches.groupBy(*family, "branch").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    return branches.select(*family, "node", "branch").join(merged, [*family, "branch"]).select("host", "node", "n", "good")


def _purity(paths: DataFrame) -> DataFrame:
    """The smoothed share of clean pages of each template.

    A node is drawn towards the purity of the node above it, and the host
    towards a fixed prior. So a node without labels has its parent's purity.
    """
    templates = paths.select("host", F.element_at("nodes", -1).alias("template"), "nodes").distinct()
    nodes = templates.select("host", "template", F.posexplode("nodes").alias("depth", "node")).join(_branches(paths), ["host", "node"])
    line = F.array_sort(F.collect_list(F.struct("depth", "n", "good")))
    drawn = lambda purity, x: (x["good"] + PRIOR_PAGES * purity) / (x["n"] + PRIOR_PAGES)
    return nodes.groupBy("host", "template").agg(F.aggregate(line, F.lit(PRIOR_PURITY), drawn).alias("purity"))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` to each page.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A page takes the
    verdict of its longest fitting rule. The pages judged so label the path
    templates of their hosts, and any other page is blocked if its template's
    purity is below one half. A template without labels is judged as the part of
    the path above it, or the host; pages of a host without labels are allowed.
    A null URL has an empty host and path. Repeated rows count as further pages
    and all stay. Columns of the six names are replaced.
    """
    host, path = host_and_path(F.col(f"`{url_column}`"))
    row = F.struct(*other_columns(pages, "host", "path", "rule", "template", "purity", "verdict"))
    judged = pages.select(row.alias("row"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    segments = F.split(F.regexp_replace("path", "^/|/$", ""), "/", DEPTH)
    judged = judged.withColumn("ruled", by_rule)
    # Pages with one URL share a place in the tree, so they are counted before anything is shuffled.
    paths = judged.groupBy("host", "path", "ruled").agg(F.count("*").alias("pages")).select(
        "host", "path", "pages", segments.alias("segments"), F.when(F.col("ruled").isNotNull(), F.col("pages")).otherwise(0).alias("n"),
        F.when(F.col("ruled") == "allow", F.col("pages")).otherwise(0).alias("good"),
    )
    paths = stored(_with_nodes(stored(paths, "url-paths")), "url-nodes")
    found = paths.select("host", "path", F.element_at("nodes", -1).alias("template")).join(_purity(paths), ["host", "template"])
    verdict = F.coalesce("ruled", F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow"))
    return judged.join(found, ["host", "path"]).select("row.*", "host", "path", "rule", "template", "purity", verdict.alias("verdict"))
