"""URL filter: allow and block rules, and for other pages trust and distrust that spread over links between hosts.

Hosts with pages that a rule allows are trusted seeds, hosts with blocked
pages distrusted ones, each by the share of its pages. Trust follows links
(personalised PageRank from the trusted seeds); distrust follows them
backwards, since a host answers for what it links to. Hosts are linked by
absolute hyperlinks in their pages, and every host with its parent domain in
both directions. What reaches a host is divided by what would reach it if all
hosts were seeds, so that a score is a share between 0 and 1 however many
links there are. Pages of its own that no rule judges do not count in it. A page
without a rule is blocked if its host's distrust reaches a threshold and exceeds
its trust.

A NULL URL, or one without `://`, has an empty host and path; no rule fits it,
nothing links to it, and it is allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from centinela.session import fresh_path

# Names under which anyone may register a domain, such as co.uk: short labels below a country's; no host is their child.
PUBLIC_SUFFIX = r"^[^.]{1,3}[.][a-z]{2}$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rows of one host are joined in this many parts, so a host that holds much of the pages is not one task.
PARTS = 32


@dataclass(frozen=True)
class UrlRule:
    """Fits `host` and its subdomains where the path starts with `path`."""

    host: str
    path: str
    verdict: str  # allow or block

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """After the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(pages: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """page_id, host, path, and `rule` and `ruled` (its verdict) of the longest rule that fits, else NULL."""
    found = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule = F.lit(None).cast("string")
    verdict = rule
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = (F.concat(F.lit("."), "host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule = F.when(fits, r.text).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    return found.select("*", rule.alias("rule"), verdict.alias("ruled"))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (src, dst) between different hosts: hyperlinks, and host with parent domain both ways."""
    host = host_of(F.col("url"))
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?[a-z]+://([^/?#"'\s>]+)"""), F.lit(1))
    hyper = pages.select(host.alias("src"), F.explode(targets).alias("dst")).select(
        "src", F.translate("dst", UPPER, LOWER).alias("dst"))
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    family = pages.select(host.alias("host")).distinct().select("host", parent.alias("parent")).where((F.col("parent") != "") & ~F.col("parent").rlike(PUBLIC_SUFFIX))
    return (hyper.union(family).union(family.select("parent", "host"))
            .where("src != dst AND src != '' AND dst != ''").distinct())


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.5, steps: int = 8) -> DataFrame:
    """Trust and distrust of every host, as shares: (host, trust, distrust).

    `seeds` holds (host, trust, distrust), the shares of its pages. In each step
    a host passes on `damping` of its score in equal parts, trust along its links
    and distrust against them; what is left after `steps` is below damping **
    steps. `rank` is the score that the same steps give with 1 for every host. The
    links are written once, and every fourth step cuts the lineage with a
    written table, so a lost executor costs a few steps at most.
    """
    spark = seeds.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = fresh_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    both = links.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to")).union(
        links.select(F.lit("distrust"), "dst", "src"))
    degree = both.groupBy("kind", "host").agg(F.count(F.lit(1)).alias("degree"))
    edges = written(both.join(degree, ["kind", "host"]).select(
        "kind", "host", "to", (damping / F.col("degree")).alias("share")), "host-links")
    hosts = seeds.select("host").union(links.select("src")).union(links.select("dst")).distinct()
    start = written(hosts.join(seeds, "host", "left").na.fill(0.0, ["trust", "distrust"]).select(
        "host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) AS (kind, score)"), F.lit(1.0).alias("rank"),
        (F.col("trust") + F.col("distrust")).alias("judged")), "host-seeds")
    scores = start.drop("judged")
    for step in range(1, steps + 1):
        passed = scores.join(edges, ["kind", "host"]).select(
            F.col("to").alias("host"), "kind", (F.col("score") * F.col("share")).alias("score"), (F.col("rank") * F.col("share")).alias("rank"))
        scores = start.select("host", "kind", "score", "rank").union(passed).groupBy("host", "kind").agg(
            F.sum("score").alias("score"), F.sum("rank").alias("rank"))
        if step % 4 == 0:
            scores = written(scores, "host-scores")
    share = F.col("score") / F.nullif(F.col("rank") - 1 + F.col("judged"), F.lit(0.0))
    value = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, share)), F.lit(0.0)).alias(kind)
    return scores.join(start.select("host", "kind", "judged"), ["host", "kind"]).groupBy("host").agg(value("trust"), value("distrust"))


def judge_pages(pages: DataFrame, rules: tuple[UrlRule, ...], threshold: float = 0.5) -> DataFrame:
    """Every page with host, path, the rule that fits (or NULL), the verdict and its host's trust and distrust."""
    ruled = match_rules(pages, rules)
    share = lambda verdict: (F.count_if(F.col("ruled") == verdict) / F.count(F.lit(1)))
    seeds = ruled.where("host != ''").groupBy("host").agg(
        share("allow").alias("trust"), share("block").alias("distrust"))
    scores = spread(seeds, host_links(pages)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = ruled.withColumn("part", F.pmod(F.xxhash64("page_id", "path"), F.lit(PARTS)).cast("int"))
    judged = dealt.join(scores, ["host", "part"], "left")
    trust, distrust = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("trust", "distrust"))
    spreads = F.when((distrust >= threshold) & (distrust > trust), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", spreads).alias("verdict"),
                         trust.alias("trust"), distrust.alias("distrust"))
