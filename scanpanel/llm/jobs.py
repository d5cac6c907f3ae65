"""The operators applied to a corpus folder: documents, labels, pages, benchmark and embeddings as Parquet.

Each job takes a session and the folder and returns one table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.llm import credentials
from scanpanel.llm.decontaminate import benchmark_overlap
from scanpanel.llm.filter_audit import filter_audit
from scanpanel.llm.mixing import mixing_rates
from scanpanel.llm.near_dedup import near_duplicates
from scanpanel.llm.page_text import main_text
from scanpanel.llm.passages import repeated_passages
from scanpanel.llm.pii import KINDS, personal_data, spans_text
from scanpanel.llm.quality import fit_quality, quality
from scanpanel.llm.toxicity import fit_toxicity, toxicity
from scanpanel.llm.url_trust import judge_pages
from scanpanel.llm.vector_search import top_k
from scanpanel.llm.word_runs import strongest_run, word_runs

ADDRESS_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
QUALITY_WEIGHTS = {"good": 0.95, "poor": 0.05}
# Weight of each language and quality in the training tokens.
DOMAIN_WEIGHTS = {f"{lang}/{q}": a * b for lang, a in LANGUAGE_WEIGHTS.items() for q, b in QUALITY_WEIGHTS.items()}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


AUDIT_BATCHES = 4  # micro-batches over all files
TEXTS_PER_SHARD = 1000


def kind_count(spans: str, kind: int) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def labelled_domains(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and domain (language and quality) of each labelled document."""
    known = labels.where("quality IN (0, 1)").select("doc_id", F.when(F.col("quality") == 1, "good").otherwise("poor").alias("quality"))
    return documents.select("doc_id", "text", "lang").join(known, "doc_id").select("text", F.concat_ws("/", "lang", "quality").alias("domain"))


def document_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of each document that brings languages and qualities to their weights."""
    documents = table(spark, folder, "documents")
    return mixing_rates(documents, labelled_domains(documents, table(spark, folder, "labels")), DOMAIN_WEIGHTS)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of each document."""
    return near_duplicates(table(spark, folder, "documents"))


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat benchmark items, with a digest of the items."""
    found = benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of each web page."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page's address is allowed."""
    return judge_pages(table(spark, folder, "pages"), ADDRESS_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document."""
    documents = table(spark, folder, "documents")
    return quality(documents, fit_quality(documents, table(spark, folder, "labels")))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts and digest of fixed formats, and all spans."""
    found = personal_data(table(spark, folder, "documents"))
    counts = [kind_count("base", k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    every = F.array_sort(F.concat("base", "added"))
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(every).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; a quarter of the labels, by id, is held out of training."""
    documents = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = fit_toxicity(documents, table(spark, folder, "labels").where(~held_out))
    return toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest vectors of every fiftieth vector."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that recur in other documents."""
    return repeated_passages(table(spark, folder, "documents"))


def word_run_report(documents: DataFrame) -> DataFrame:
    """Runs of repeating words in each document: their number, the strongest one, and digests of all and of the rest of the text."""
    found = word_runs(documents).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts and digest of fixed formats, and all spans."""
    found = credentials.find_credentials(table(spark, folder, "documents"))
    counts = [kind_count("base", k).alias(f"n_{kind}") for k, kind in enumerate(credentials.KINDS)]
    base = credentials.spans_text(F.col("base"), F.array().cast(credentials.FOUNDS))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), credentials.spans_text(F.col("base"), F.col("named")).alias("spans"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    files = math.ceil(len(documents.inputFiles()) / AUDIT_BATCHES)
    stream = spark.readStream.schema(documents.schema).option("maxFilesPerTrigger", max(files, 1)).parquet(f"{folder}/documents*.parquet")
    return filter_audit(stream, labels, n_shards=documents.count() // TEXTS_PER_SHARD + 1)
