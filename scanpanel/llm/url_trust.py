"""Judge web pages by address rules and, where none fits, by the link graph between hosts.

Trust flows along links from hosts that the rules allow. Distrust flows against
links from hosts that they block, since who links to a blocked host is suspect.
Both are personalised PageRank over host edges. All steps are DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanpanel.plans.common import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?is)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    rest = F.coalesce(url.substr(F.length(rest) + 4, F.length(url)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest (verdict, host, path) rule that fits, as struct<rule, verdict>; null if none does."""
    cases = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts (from_host, to_host, n_pages).

    A host and the host one level above it, if it has pages too, count as
    linked both ways on one page: they share an owner.
    """
    link = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))))
    links = (
        pages.select(F.col("host").alias("from_host"), link.alias("to_host"))
        .withColumn("to_host", F.translate("to_host", UPPER, LOWER))
        .groupBy("from_host", "to_host")
        .agg(F.count("*").alias("n_pages"))
    )
    hosts = pages.select("host").distinct()
    above = F.expr("substring(host, instr(host, '.') + 1)")
    family = hosts.where("instr(host, '.') > 0").select("host", above.alias("above"))
    family = family.join(hosts.withColumnRenamed("host", "above"), "above")
    ways = F.array(F.struct("host", "above"), F.struct(F.col("above").alias("host"), F.col("host").alias("above")))
    family = family.select(F.inline(ways)).toDF("from_host", "to_host").withColumn("n_pages", F.lit(1).cast("long"))
    edges = links.unionByName(family).where("from_host <> to_host AND from_host <> '' AND to_host <> ''")
    return edges.groupBy("from_host", "to_host").agg(F.sum("n_pages").alias("n_pages"))


def host_ranks(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 10) -> DataFrame:
    """Personalised PageRank of trust along the edges and of distrust against them.

    ``seeds`` has kind (trust or distrust), host and weight; weights of a kind
    sum to one. Returns kind, host and rank for every host that is reached.
    """
    flows = edges.select(F.lit("trust").alias("kind"), F.col("from_host").alias("host"), F.col("to_host").alias("next"), "n_pages")
    back = edges.select(F.lit("distrust").alias("kind"), F.col("to_host").alias("host"), F.col("from_host").alias("next"), "n_pages")
    flows = flows.unionByName(back)
    leaving = flows.groupBy("kind", "host").agg(F.sum("n_pages").alias("leaving"))
    flows = cut_lineage(flows.join(leaving, ["kind", "host"]).select("kind", "host", "next", (F.col("n_pages") / F.col("leaving")).alias("part")))
    start = cut_lineage(seeds.select("kind", "host", (F.col("weight") * (1 - damping)).alias("rank")))
    ranks = start
    for _ in range(rounds if flows.head(1) else 0):
        moved = flows.join(ranks, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("rank") * F.col("part") * damping).alias("rank"))
        ranks = cut_lineage(moved.unionByName(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
    return ranks


def judge_pages(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    tolerance: float = 1.0,
) -> DataFrame:
    """Host, path, fitting rule and verdict (allow or block) of every page.

    ``rules`` is a short list of (verdict, host, path); a rule fits its host and
    all hosts below it where the page's path starts with the rule's, and the
    longest fitting rule decides. A host with over half of its pages allowed
    (blocked) by rules is a seed of trust (distrust), weighted by those pages. A
    page without a rule is blocked if its host's distrust exceeds ``tolerance``
    times its trust; a host that neither reaches is allowed.

    Pages with a null or odd address have an empty host and path and are allowed.
    Null html has no links. Repeated pages each get their row; other columns are
    ignored.
    """
    host, path = address_parts(F.col(url_column))
    judged = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"), F.col(html_column).alias("html"))
    judged = judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = (
        judged.where("host <> ''")
        .groupBy("host")
        .agg(F.count("*").alias("n"), *[F.count_if(F.col("fit.verdict") == v).alias(v) for v in ("allow", "block")])
    )
    kinds = F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("allow").alias("weight")),
        F.struct(F.lit("distrust").alias("kind"), F.col("block").alias("weight")),
    )
    seeds = by_rule.select("host", "n", F.inline(kinds)).where("2 * weight > n")
    totals = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    seeds = seeds.join(totals, "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("weight"))
    ranks = host_ranks(host_edges(judged), seeds).groupBy("host")
    ranks = ranks.agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")])
    suspect = F.coalesce(F.col("distrust") > F.col("trust") * tolerance, F.lit(False))
    return judged.drop("html").join(ranks, "host", "left").select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
