"""Clean and mix a folder of documents into training text.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last adds ``rate``, how often to take each document.
Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.llm.decontaminate import benchmark_overlap
from scanpanel.llm.jobs import DOMAIN_WEIGHTS, labelled_domains, table
from scanpanel.llm.links import sized
from scanpanel.llm.mixing import mixing_rates
from scanpanel.llm.near_dedup import drop_near_duplicates
from scanpanel.llm.pii import masked_text, personal_data
from scanpanel.llm.toxicity import fit_toxicity, toxicity
from scanpanel.plans.common import cut_lineage, materialize, run_folder


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its text, so that operators can carry it along."""
    return docs.select(F.struct(*docs.columns).alias("document"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    return toxicity(whole_rows(docs), model, id_column="document").where("predicted = 0").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items."""
    found = benchmark_overlap(whole_rows(docs), table(spark, folder, "benchmark"), id_column="document")
    return found.where(~F.col("contaminated")).select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars counted anew where that happened."""
    found = personal_data(whole_rows(docs), id_column="document").withColumn("spans", F.concat("base", "added"))
    text = masked_text(F.col("document.text"), F.col("spans"))
    changed = F.col("document").withField("text", text).withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return found.select(F.when(F.size("spans") > 0, changed).otherwise(F.col("document")).alias("document")).select("document.*")


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the rate at which languages and qualities reach their weights; those of rate 0 go.

    A column ``rate`` that documents already have is replaced.
    """
    labelled = labelled_domains(docs, table(spark, folder, "labels"))
    rates = cut_lineage(mixing_rates(docs, labelled, DOMAIN_WEIGHTS).select(F.col("doc_id").alias("rated"), "rate"))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "rate"]).alias("document"))
    mixed = rows.join(sized(rates), F.col("document.doc_id").eqNullSafe(F.col("rated")))
    return mixed.where("rate > 0").select("document.*", "rate")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Documents with null or empty text, or of any length, pass like others unless a
    stage rejects them; of documents with the same words one stays. An empty table
    gives an empty one. Other columns stay as they are, whatever their names.
    """
    docs = table(spark, folder, "documents")
    target = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), f"{target}/{name}")
    return docs
