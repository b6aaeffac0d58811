"""Judge web addresses by listed rules and by path templates learned from them.

Addresses that a rule decides are the labels. Every host has a tree of path templates:
segments that several of its pages share stay literal, the others become wildcards. Sibling
templates whose labels don't differ statistically are merged, and a template is rejected if
the smoothed share of allowed pages among its labels is too low. Smoothing leans on the
directories above, these on the host, the host on its domain, and the domain on all pages,
so every address gets a verdict.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capstan.llm.storage import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A segment stays literal if so many of its host's pages have it at the same place in the path.
LITERAL_PAGES = 3
# Pages that the next level up counts for when a share is smoothed.
PRIOR_PAGES = 5.0
# Standard errors between two templates' shares from which they stay apart.
APART = 1.96


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, CAPITALS, SMALL), path


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits: its host or a subdomain, and its path."""
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return (((host == name) | host.endswith("." + name))
                & F.startswith(path, F.lit(slash + start)))

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered],
                      F.lit(None).cast("string"))


def smoothed(pages: str, allowed: str, prior: Column) -> Column:
    """Share of allowed pages, with the prior counted as ``PRIOR_PAGES`` more pages."""
    return (F.col(allowed) + PRIOR_PAGES * prior) / (F.col(pages) + PRIOR_PAGES)


def literal_segments(parts: DataFrame) -> DataFrame:
    """``host, place, segment`` of the segments that stay literal in a host's templates."""
    return (parts.groupBy("host", "place", "segment").agg(F.sum("pages").alias("n"))
            .filter(F.col("n") >= LITERAL_PAGES).select("host", "place", "segment"))


def path_templates(pages: DataFrame) -> DataFrame:
    """``host, path, template, shape`` of every distinct address in ``pages``.

    A template has ``*`` in place of each segment that isn't literal; its shape has ``?`` in
    place of each that is. Both are as deep as the path.
    """
    parts = stored(pages.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages")).select(
        "host", "path", "pages", F.posexplode_outer(F.slice(F.split("path", "/"), 2, 1 << 30))
        .alias("place", "segment")), "url-segments")
    literals = literal_segments(parts.filter("segment is not null")).withColumn(
        "literal", F.lit(True))
    step = F.struct("place", F.when(F.col("literal"), F.col("segment")).otherwise("*")
                    .alias("part"), F.when(F.col("literal"), "?").otherwise("*").alias("kind"))
    steps = F.sort_array(F.collect_list(F.when(F.col("segment").isNotNull(), step)))
    return (parts.join(literals, ["host", "place", "segment"], "left")
            .groupBy("host", "path").agg(steps.alias("steps"))
            .select("host", "path", F.array_join("steps.part", "/").alias("template"),
                    F.array_join("steps.kind", "/").alias("shape")))


def directory_shares(templates: DataFrame, hosts: DataFrame) -> DataFrame:
    """``host, template, of_parent``: the smoothed share of the directory above.

    ``hosts`` has ``host, of_host``. Each directory leans on the one above it, the first on
    the host; directories without labels pass on what is above them.
    """
    depth = F.size(F.split("template", "/"))
    # Hashes, as the names of all directories of a deep path would be long.
    above = F.when(depth > 1, F.transform(F.sequence(F.lit(1), depth - 1), lambda n: F.xxhash64(
        F.call_function("substring_index", F.col("template"), F.lit("/"), n))))
    steps = templates.select("host", "template", "labelled", "allowed",
                             F.posexplode(above).alias("place", "directory"))
    known = steps.filter("labelled > 0").groupBy("host", "directory").agg(
        F.sum("labelled").alias("pages"), F.sum("allowed").alias("good"))
    paths = (steps.select("host", "template", "place", "directory")
             .join(known, ["host", "directory"]).groupBy("host", "template")
             .agg(F.sort_array(F.collect_list(F.struct("place", "pages", "good"))).alias("path")))
    lean = F.aggregate(F.coalesce("path", F.array()), F.col("of_host"), lambda share, at: (
        (at["good"] + PRIOR_PAGES * share) / (at["pages"] + PRIOR_PAGES)))
    return (templates.select("host", "template").join(hosts, "host")
            .join(paths, ["host", "template"], "left")
            .select("host", "template", lean.alias("of_parent")))


def template_shares(templates: DataFrame) -> DataFrame:
    """``host, template, share``: each template's smoothed share of allowed pages.

    ``templates`` has ``host, template, shape, labelled, allowed``. Labelled templates of
    one host and shape are siblings; in the order of their shares, neighbours that aren't
    significantly apart pool their labels. Siblings with equal shares are one neighbour, as
    sure as the one with the most labels, so a host's templates don't meet in one task.
    """
    domain = F.substring_index("host", ".", -2)
    known = templates.withColumn("domain", domain)
    sums = [F.sum("labelled").alias("labelled"), F.sum("allowed").alias("allowed")]
    hosts = known.groupBy("domain", "host").agg(*sums)
    domains = hosts.groupBy("domain").agg(*sums)
    everything = domains.agg(*sums).select(
        ((F.coalesce("allowed", F.lit(0)) + 1) / (F.coalesce("labelled", F.lit(0)) + 2))
        .alias("overall"))
    domains = domains.crossJoin(F.broadcast(everything)).select(  # a single row
        "domain", smoothed("labelled", "allowed", F.col("overall")).alias("of_domain"))
    hosts = hosts.join(domains, "domain").select(
        "host", smoothed("labelled", "allowed", F.col("of_domain")).alias("of_host"))

    labelled = known.filter("labelled > 0").select(
        "host", "shape", "template", "labelled", "allowed",
        (F.col("allowed") / F.col("labelled")).alias("_share"))
    equal = labelled.groupBy("host", "shape", "_share").agg(
        F.max("labelled").alias("_most"), *sums)
    siblings = Window.partitionBy("host", "shape").orderBy("_share")
    count, last_share, last_count = (F.col("_most"), F.lag("_share").over(siblings),
                                     F.lag("_most").over(siblings))
    pooled = (F.col("_share") * count + last_share * last_count) / (count + last_count)
    error = F.sqrt(pooled * (1 - pooled) * (1 / count + 1 / last_count))
    apart = F.coalesce(((F.col("_share") - last_share) > APART * error).cast("int"), F.lit(0))
    merged = (equal.withColumn("_apart", apart)
              .withColumn("_branch", F.sum("_apart").over(siblings)))
    branch = Window.partitionBy("host", "shape", "_branch")
    pools = merged.select("host", "shape", "_share", F.sum("labelled").over(branch).alias("pages"),
                          F.sum("allowed").over(branch).alias("good"))
    pools = labelled.select("host", "shape", "template", "_share").join(
        pools, ["host", "shape", "_share"]).select("host", "template", "pages", "good")
    return (directory_shares(templates, hosts).join(pools, ["host", "template"], "left")
            .select("host", "template", F.coalesce(
                smoothed("pages", "good", F.col("of_parent")), F.col("of_parent")).alias("share")))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id",
               url_col: str = "url", least_share: float = 0.5) -> DataFrame:
    """One row per page: ``id_col, host, path, rule, verdict, template, share``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``, for that host and all its
    subdomains; the longest rule that fits decides. Other pages are blocked if their
    template's ``share`` is below ``least_share``. Null addresses have an empty host and
    path and are judged like any other; repeated pages count each time.
    """
    host, path = address_parts(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    ruled = parts.select("*", longest_rule(F.col("host"), F.col("path"), rules).alias("rule"))
    verdict = reduce(lambda other, rule: F.when(F.col("rule") == rule, F.lit(rules[rule]))
                     .otherwise(other), rules, F.lit(None).cast("string"))
    placed = stored(ruled.join(path_templates(parts), ["host", "path"]).select(
        id_col, "host", "path", "rule", verdict.alias("ruled"), "template", "shape"),
        "url-templates")
    templates = placed.groupBy("host", "template").agg(
        F.min("shape").alias("shape"), F.count("ruled").alias("labelled"),
        F.count_if(F.col("ruled") == "allow").alias("allowed"))
    judged = placed.join(template_shares(templates), ["host", "template"])
    return judged.select(
        id_col, "host", "path", "rule", F.coalesce("ruled", F.when(
            F.col("share") < least_share, "block").otherwise("allow")).alias("verdict"),
        "template", "share")
