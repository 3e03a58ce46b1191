"""URL filter: allow and block rules first, then trust and distrust spread over links between hosts.

A url that a rule covers gets that rule's verdict.  For all other urls the host decides:

* distrust is the chance that a surfer who starts at the host and follows links meets
  blocked pages, so a host that links to blocked hosts is distrusted;
* trust is the chance that a surfer who follows links backward from the host meets
  allowed pages;
* a host is blocked where its distrust exceeds a threshold and its trust.

Both are personalised PageRanks seen from the host that is judged, so they do not shrink
when more hosts link to the same place.  A host's own share of allowed or blocked pages is
its seed weight, so one blocked folder does not condemn a large site.  Links only add to it.

Everything here is DataFrame expressions; link scores are written to the shared folder
after each round, so a lost executor costs one round at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_dir, read_table

#: (verdict, host, path): the longest fitting rule wins.
NEWS_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK_HOST = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per host, the rules for it or a parent domain, longest first: (host, rules)."""
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    order = F.struct(
        (-F.length(F.concat("rule_host", "rule_path"))).alias("longest"),
        (-F.length("rule_host")).alias("closest"),
        F.col("rule_verdict").eqNullSafe("allow").alias("allows"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("rule_path").alias("path"),
        F.col("rule_verdict").alias("verdict"),
    )
    return (
        hosts.select("host", F.explode(parents).alias("rule_host"))
        .join(rules, "rule_host")
        .groupBy("host")
        .agg(F.array_sort(F.collect_list(order)).alias("rules"))
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between different hosts: (src, dst)."""
    found = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK_HOST), F.lit(1))))
    return (
        pages.where("host != ''")
        .select(F.col("host").alias("src"), found.alias("dst"))
        .select("src", F.translate("dst", UPPER, LOWER).alias("dst"))
        .where("src != dst")
        .distinct()
    )


def spread(spark: SparkSession, seeds: DataFrame, links: DataFrame, follow: float, rounds: int, tolerance: float) -> DataFrame:
    """The chance to meet a seed on a walk back from each host: (host, score) from (host, seed).

    The walk ends at a host with the chance ``seed``.  Otherwise it goes on with the chance
    ``follow``, to any ``src`` of the host's links (src, dst) alike.
    """
    path = fresh_dir(spark, "host-scores")
    seeds.withColumn("score", F.col("seed")).write.parquet(f"{path}/0")
    for n in range(1, rounds + 1):
        now = spark.read.parquet(f"{path}/{n - 1}")
        received = (
            links.join(now.select(F.col("host").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("host"))
            .agg(F.avg("score").alias("received"))
        )
        score = F.col("seed") + (1 - F.col("seed")) * follow * F.coalesce("received", F.lit(0.0))
        (
            now.join(received, "host", "left")
            .select("host", "seed", score.alias("score"), F.abs(score - F.col("score")).alias("change"))
            .write.parquet(f"{path}/{n}")
        )
        if (spark.read.parquet(f"{path}/{n}").agg(F.max("change")).first()[0] or 0.0) < tolerance:
            break
    return spark.read.parquet(f"{path}/{n}").select("host", "score")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = NEWS_RULES,
    threshold: float = 0.5,
    follow: float = 0.85,
    rounds: int = 20,
    tolerance: float = 1e-4,
) -> DataFrame:
    """One row per page: (page_id, host, path, rule, verdict, trust, distrust).

    A null url, or one without ``://``, has an empty host and path; no rule fits it and it
    is allowed.  Repeated pages are judged alike, each in its own row.  Null html has no
    links.  Columns other than page_id, url and html are not read.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame(list(rules), "rule_verdict string, rule_host string, rule_path string")
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = parsed.groupBy("host").agg(F.count("*").alias("pages"))
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    ruled = (
        parsed.join(rules_by_host(hosts.where("host != ''"), table), "host", "left")
        .withColumn("fits", F.get(fitting, F.lit(0)))
        .select("page_id", "host", "path", F.col("fits.rule").alias("rule"), F.col("fits.verdict").alias("ruled"))
    )
    # Written, so that no later step needs all pages of a host in one place.
    judged = fresh_dir(spark, "ruled-pages")
    ruled.write.parquet(judged)
    ruled = spark.read.parquet(judged)
    shares = ruled.groupBy("host").agg(
        F.avg(F.when(F.col("ruled") == "allow", 1.0).otherwise(0.0)).alias("allowed"),
        F.avg(F.when(F.col("ruled") == "block", 1.0).otherwise(0.0)).alias("blocked"),
    )
    path = fresh_dir(spark, "host-links")
    host_links(pages.select(url_host(F.col("url")).alias("host"), "html")).write.parquet(path)
    links = spark.read.parquet(path)
    if links.isEmpty():
        scores = shares.select("host", F.col("allowed").alias("trust"), F.col("blocked").alias("distrust"))
    else:
        # Linked hosts without pages of their own pass trust on too.
        ends = links.select(F.explode(F.array("src", "dst")).alias("host")).distinct()
        seeds = ends.join(shares, "host", "full").na.fill(0.0, ["allowed", "blocked"])
        back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        trust = spread(spark, seeds.select("host", F.col("allowed").alias("seed")), links, follow, rounds, tolerance)
        distrust = spread(spark, seeds.select("host", F.col("blocked").alias("seed")), back, follow, rounds, tolerance)
        scores = trust.withColumnRenamed("score", "trust").join(distrust.withColumnRenamed("score", "distrust"), "host")
    bad = (F.col("host") != "") & (F.col("distrust") > threshold) & (F.col("distrust") > F.col("trust"))
    verdict = F.coalesce("ruled", F.when(bad, "block").otherwise("allow"))
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's url under the news rules and the link graph of all pages."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
