"""URL filters: rules for hosts and paths, and link-graph scores for the rest.

Rules decide the pages they fit. Every other page takes the verdict of its host,
which comes from the host graph: hosts whose pages are mostly allowed by rules
spread trust along links (personalised PageRank), hosts whose pages are mostly
blocked spread distrust against the direction of links, since linking to bad
hosts is a bad sign. A host is blocked when its distrust passes a threshold and
exceeds its trust; a host that neither reaches stays allowed.

An edge is an absolute link in a page's HTML to another host. Hosts of one site
are also tied to their parent domain, in both directions.

Everything is DataFrame operations. Edges are counted per host pair before any
join. A null url, or one without ``://``, has an empty host and path and is
allowed. Repeated rows are judged one by one and add weight to their edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonepulse.sources.tables import table_path
from tonepulse.workspace import shared_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Fits a host with all its subdomains where the url's path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.coalesce(F.when(start > 0, F.substr(url, start + 3)), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null. Meant for short policy lists."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(src, dst, weight): links between different hosts, and each host's tie to its parent domain."""
    linked = F.regexp_extract_all(F.coalesce(F.col(html_col), F.lit("")), F.lit("(?i)href\\s*=\\s*[\"']?(https?://[^\"'\\s>]+)"), F.lit(1))
    targets = F.transform(linked, url_host)
    pairs = pages.select(url_host(F.col(url_col)).alias("src"), F.explode_outer(targets).alias("dst"))
    links = pairs.groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))
    # The hosts come from the same counted pairs, so that pages are read once.
    parent = F.regexp_extract("host", "^[^.]+\\.([^.]+\\..+|[^.]+\\.[^.]+)$", 1)
    hosts = links.select(F.explode(F.array("src", "dst")).alias("host")).where("host <> ''").distinct()
    ties = hosts.select("host", parent.alias("parent")).where("parent <> ''")
    both = ties.select(F.explode(F.array(F.struct(F.col("host").alias("src"), F.col("parent").alias("dst")), F.struct(F.col("parent").alias("src"), F.col("host").alias("dst")))).alias("e"))
    known = links.where("dst is not null and src <> '' and dst <> '' and src <> dst")
    return known.unionByName(both.select("e.src", "e.dst", F.lit(1.0).alias("weight"))).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 12) -> DataFrame:
    """Personalised PageRank of both kinds at once: (kind, host, score).

    ``seeds`` holds (kind, host) with kind trust or distrust. Trust follows the
    edges, distrust goes against them. Hosts that no score reaches are absent.
    """
    shared_root(edges.sparkSession)
    ways = edges.select(
        F.explode(
            F.array(
                F.struct(F.lit("trust").alias("kind"), F.col("src"), F.col("dst")),
                F.struct(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst")),
            )
        ).alias("e"),
        "weight",
    ).select("e.*", "weight")
    totals = ways.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    steps = ways.join(totals, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("total")).alias("share")).checkpoint()
    start = seeds.select("kind", "host", F.lit(1 - damping).alias("score")).checkpoint()
    scores = start
    for i in range(rounds):
        moved = scores.withColumnRenamed("host", "src").join(steps, ["kind", "src"]).select("kind", F.col("dst").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
        scores = start.unionByName(moved).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if i % 4 == 3:
            scores = scores.checkpoint()
    return scores


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = DEFAULT_RULES, min_distrust: float = 0.05, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, host, path, rule, verdict) for every page; rule is null where the host's score decided."""
    url = F.col(url_col)
    parts = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"))
    matched = parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    by_host = matched.where("host <> ''").groupBy("host").agg(
        F.count("*").alias("n"), F.count_if(F.col("match.verdict") == "allow").alias("allowed"), F.count_if(F.col("match.verdict") == "block").alias("blocked")
    )
    seeds = by_host.select("host", F.when(2 * F.col("allowed") > F.col("n"), "trust").when(2 * F.col("blocked") > F.col("n"), "distrust").alias("kind")).where("kind is not null")
    scores = propagate(host_edges(pages, url_col, html_col), seeds)
    by_kind = scores.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")])
    bad = by_kind.where((F.col("distrust") >= min_distrust) & (F.col("distrust") > F.col("trust"))).select("host", F.lit("block").alias("host_verdict")).checkpoint()
    return matched.join(bad, "host", "left").select(id_col, "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", "host_verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by rule, else by its host's place in the link graph."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")))
