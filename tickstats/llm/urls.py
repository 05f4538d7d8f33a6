"""URL filtering by rules and, where no rule fits, by path templates learnt from
the URLs that rules decide."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of `rules` (a host, then the start of a path) that fits the host or
    a parent domain of it; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def with_templates(urls: DataFrame, depth: int = 3, share: float = 0.05, least: int = 3) -> DataFrame:
    """Adds `parent` and `template`: the path of each URL in its host's tree.

    Level by level, a segment stays as it is if it leads `share` or more of the URLs that
    reach its branch, and at least `least`; all others become `*`. What lies below
    `depth` levels is one `**`. Needs columns host and path."""
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    urls = urls.withColumn("segments", segments).withColumn("parent", F.lit(None).cast("string")).withColumn("template", F.lit(""))
    for level in range(depth):
        urls = urls.checkpoint()  # each level reads the one before twice
        urls = urls.withColumn("segment", F.get("segments", F.lit(level)))
        children = urls.filter("segment IS NOT NULL").groupBy("host", "template", "segment").count()
        branches = children.groupBy("host", "template").agg(F.sum("count").alias("all"))
        fixed = children.filter(F.col("count") >= least).join(branches, ["host", "template"])
        fixed = fixed.filter(F.col("count") >= share * F.col("all")).select("host", "template", "segment", F.lit(True).alias("fixed"))
        urls = urls.join(fixed, ["host", "template", "segment"], "left")
        below = F.concat("template", F.lit("/"), F.when(F.col("fixed"), F.col("segment")).otherwise("*"))
        there = F.col("segment").isNotNull()
        urls = urls.select(
            *[c for c in urls.columns if c not in ("parent", "template", "segment", "fixed")],
            F.when(there, F.col("template")).otherwise(F.col("parent")).alias("parent"),
            F.when(there, below).otherwise(F.col("template")).alias("template"),
        )
    deeper = F.size("segments") > depth
    return urls.select(
        *[c for c in urls.columns if c not in ("segments", "parent", "template")],
        F.when(deeper, F.col("template")).otherwise(F.col("parent")).alias("parent"),
        F.when(deeper, F.concat("template", F.lit("/**"))).otherwise(F.col("template")).alias("template"),
    )


def template_purity(urls: DataFrame, smoothing: float = 10.0) -> DataFrame:
    """host, template and `purity`: the share of blocked URLs among those that a rule decides.

    Branches of one parent whose shares of blocked and of decided URLs differ by less than two
    standard errors are merged first. The share is smoothed by `smoothing` URLs of which
    half are blocked, so templates without decided URLs have one half. Needs columns host,
    parent, template and `blocked` (null where no rule decides)."""
    counts = urls.groupBy("host", "parent", "template").agg(
        F.count("*").alias("all"), F.count("blocked").alias("known"), F.sum(F.col("blocked").cast("long")).alias("bad")
    )
    counts = counts.fillna({"bad": 0})
    # Unlabelled branches sort by themselves: their rate of decided URLs is 0.
    rate = (F.col("bad") + F.col("known")) / (2 * F.col("all"))
    siblings = Window.partitionBy("host", "parent").orderBy("rate", "template")
    before, size = F.lag("rate").over(siblings), F.lag("all").over(siblings)
    mean = (F.col("rate") * F.col("all") + before * size) / (F.col("all") + size)
    error = F.sqrt(mean * (1 - mean) * (1 / F.col("all") + 1 / size))
    apart = F.coalesce((F.col("rate") - before > 2 * error).cast("int"), F.lit(0))
    merged = counts.withColumn("rate", rate).withColumn("apart", apart).withColumn("branch", F.sum("apart").over(siblings))
    together = Window.partitionBy("host", "parent", "branch")
    purity = (F.sum("bad").over(together) + smoothing / 2) / (F.sum("known").over(together) + smoothing)
    return merged.select("host", "template", purity.alias("purity"))


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    id_column: str = "page_id",
    url_column: str = "url",
    reject_at: float = 0.8,
) -> DataFrame:
    """page_id, host, path, rule, verdict, template and purity of every URL.

    `rules` maps a host and start of a path, like `example.com/en/`, to allow or block;
    the longest that fits decides. Other URLs are blocked if their template's
    purity is `reject_at` or more. Null URLs and those without `://` have an empty host and path
    and are judged like any other; repeated rows count as often as they come."""
    url = F.col(url_column)
    urls = pages.select(F.col(id_column).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), list(rules)))
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    urls = with_templates(urls.withColumn("blocked", F.col("rule").isin(blocking))).checkpoint()
    learnt = F.when(F.col("purity") >= reject_at, "block").otherwise("allow")
    ruled = F.when(F.col("blocked"), "block").when(F.col("rule").isNotNull(), "allow")
    return urls.join(template_purity(urls), ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce(ruled, learnt).alias("verdict"), "template", "purity"
    )
