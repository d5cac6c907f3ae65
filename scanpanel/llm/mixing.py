"""Rates at which to take each document so that domains reach target shares of the tokens.

A naive Bayes classifier learns domains from a labelled table and gives every
document a share in each domain. Projected gradient steps then fit nonnegative
rates whose expected token totals per domain match the targets. All steps are
DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanpanel.plans.common import cut_lineage, materialize, run_folder

BUCKETS = 1 << 14  # hash buckets of words, the size of the classifier's table
PARTS = 50  # documents whose domain shares agree to 1 / PARTS get one rate


def words_of(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), " ")


def bucket_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def word_evidence(labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Log chance of each word bucket in each domain: (bucket, d0, d1, ...), from rows of text and domain."""
    words = labelled.select("domain", F.explode(words_of(F.col("text"))).alias("word")).select("domain", bucket_of(F.col("word")).alias("bucket"))
    counts = words.groupBy("bucket").agg(*[F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)])
    totals = counts.agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0)) for k in range(len(domains))]).first()
    every = labelled.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    chances = [F.log((F.coalesce(f"n{k}", F.lit(0)) + 1) / F.lit(float(n + BUCKETS))).alias(f"d{k}") for k, n in enumerate(totals)]
    return every.join(counts, "bucket", "left").select("bucket", *chances)


def domain_shares(docs: DataFrame, labelled: DataFrame, domains: list[str], evidence_words: float) -> DataFrame:
    """tokens and shares (one per domain, adding up to 1) for each document id.

    Naive Bayes takes words as independent and so grows too sure of long texts;
    their evidence counts as that of ``evidence_words`` words.
    """
    prior = {r["domain"]: r["n"] for r in labelled.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    evidence = cut_lineage(word_evidence(labelled, domains))
    words = docs.select("id", F.explode(words_of(F.col("text"))).alias("word")).select("id", bucket_of(F.col("word")).alias("bucket"))
    sums = [F.sum(f"d{k}").alias(f"s{k}") for k in range(len(domains))]
    summed = words.join(F.broadcast(evidence), "bucket").groupBy("id").agg(F.count("*").alias("tokens"), *sums)
    scale = F.least(F.lit(1.0), F.lit(float(evidence_words)) / F.col("tokens"))
    total = sum(prior.values())
    logs = F.array(*[F.col(f"s{k}") * scale + math.log((prior.get(d, 0) + 1) / (total + len(domains))) for k, d in enumerate(domains)])
    chances = F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
    whole = F.aggregate("chances", F.lit(0.0), lambda a, x: a + x)
    shares = F.transform("chances", lambda x: x / F.col("whole"))
    named = summed.select("id", "tokens", logs.alias("logs")).select("id", "tokens", chances.alias("chances"))
    return named.select("id", "tokens", "chances", whole.alias("whole")).select("id", "tokens", shares.alias("shares"))


def fit_rates(cells: DataFrame, targets: list[float], steps: int, tolerance: float) -> DataFrame:
    """Nonnegative rate of each cell of documents, fitted by projected gradient least squares.

    ``cells`` has tokens and shares, the domains' shares of those tokens. Rates start at 1. Each step moves a rate
    against the relative errors of the domains, weighted by the cell's shares,
    and sets it to 0 if it turns negative. It stops when no total is off by more
    than ``tolerance`` of its target.
    """
    n = len(targets)
    part = [F.get("shares", F.lit(k)) for k in range(n)]
    expected = [F.coalesce(F.sum(F.col("tokens") * p), F.lit(0.0)) for p in part]
    have = list(cells.agg(*expected).first())
    if not sum(have):
        return cells.withColumn("rate", F.lit(1.0))
    goal = [sum(have) * t / sum(targets) for t in targets]
    moves: list[list[float]] = []

    def rate() -> Column:
        """All steps so far, replayed for a cell from its shares alone."""
        if not moves:
            return F.lit(1.0)
        history = F.array(*[F.array(*map(F.lit, m)) for m in moves])
        push = F.transform(history, lambda m: sum((p * F.get(m, F.lit(k)) for k, p in enumerate(part)), F.lit(0.0)))
        return F.aggregate(push, F.lit(1.0), lambda r, g: F.greatest(r - g, F.lit(0.0)))

    for _ in range(steps):
        totals = list(cells.withColumn("rate", rate()).agg(*[F.sum(F.col("rate") * F.col("tokens") * p) for p in part]).first())
        errors = [t - g for t, g in zip(totals, goal, strict=True)]
        if all(abs(e) <= tolerance * max(g, 1.0) for e, g in zip(errors, goal, strict=True)):
            break
        moves.append([e / h if h else 0.0 for e, h in zip(errors, have, strict=True)])
    return cells.withColumn("rate", rate())


def mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    id_column: str = "doc_id",
    text_column: str = "text",
    domain_column: str = "domain",
    train_rows: int = 20_000,
    evidence_words: float = 30.0,
    steps: int = 60,
    tolerance: float = 0.01,
) -> DataFrame:
    """How often to take each document: 0 leaves it out, 2 takes it twice on average.

    ``labelled`` has texts with their domain; the classifier learns from about
    ``train_rows`` of them at most, taken by the hash of the text. ``targets`` gives each domain's weight
    in the tokens (words between spaces). Labelled rows of other domains or
    without one are left out. Domains without labelled texts cannot be told apart
    and take no part in the targets.

    Returns id, tokens, shares (map from domain to the document's share in it)
    and rate. Null and empty texts count as one empty word. Rows that share an id
    are judged as one document and give one row. Other columns are ignored.
    """
    spark = docs.sparkSession
    domains = sorted(targets)
    known = labelled.select(F.col(domain_column).alias("domain"), F.col(text_column).alias("text")).where(F.col("domain").isin(domains))
    wanted = min(1.0, train_rows / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(wanted * (1 << 20)))
    known = materialize(spark, known, run_folder(spark, "labelled_domains"))
    found = {r["domain"] for r in known.select("domain").distinct().collect()}
    domains = [d for d in domains if d in found] or domains
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shares = materialize(spark, domain_shares(rows, known, domains, evidence_words), run_folder(spark, "domain_shares"))
    cell = F.transform("shares", lambda x: F.round(x * PARTS).cast("int")).alias("cell")
    means = F.array(*[F.sum(F.col("tokens") * F.get("shares", F.lit(k))) / F.sum("tokens") for k in range(len(domains))])
    cells = cut_lineage(shares.groupBy(cell).agg(means.alias("shares"), F.sum("tokens").alias("tokens")))
    rates = cut_lineage(fit_rates(cells, [float(targets[d]) for d in domains], steps, tolerance).select("cell", "rate"))
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("shares"))
    return shares.withColumn("cell", cell).join(rates, "cell").select(F.col("id").alias(id_column), "tokens", named.alias("shares"), "rate")
