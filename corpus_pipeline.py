"""From raw documents to token ids: five stages, each stored before the next one reads it.

Stages take ``(spark, docs, tables_dir)``. All but the last return the columns
of ``docs``; each drops only the rows its operator decides against. An empty
table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platescope.llm import bpe, decontamination, exact_dedup, language_id, simhash
from platescope.sources.store import materialize
from platescope.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language the tagger can name; null, empty and letterless texts go.

    If no document carries a language label, nothing can be learned and all stay.
    """
    model = language_id.train(docs.where(~language_id.is_held_out()))
    if model is None:
        return docs
    rows = docs.select(F.struct("*").alias("document"), "text")
    named = language_id.identify_languages(rows, model, id_col="document")
    return named.where(F.col("lang_pred") != language_id.UNDETERMINED).select("document.*")


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document per text: the one with the smallest doc_id, also among repeated rows and rows without an id."""
    verdicts = materialize(spark, exact_dedup.exact_duplicates(docs), "copies")
    digest = F.lower(F.hex(exact_dedup.text_digest(F.col("text"))))
    dropped = verdicts.where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")).distinct()
    stays = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")) & (digest == F.col("_sha")), "left_anti")
    repeated = verdicts.where("kept").groupBy(F.col("text_sha256").alias("_sha")).count().where("count > 1").drop("count")
    if repeated.isEmpty():
        return stays
    marked = stays.withColumn("_own", digest)
    single = marked.join(repeated, F.col("_own") == F.col("_sha"), "left_anti")
    return single.unionByName(marked.join(repeated, F.col("_own") == F.col("_sha"), "left_semi").dropDuplicates(["_own"])).drop("_own")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one that names it. Rows without an id stay."""
    groups = simhash.near_duplicates(docs)
    names_group = F.max(F.col("doc_id") == F.col("component_id"))
    dropped = groups.groupBy("doc_id").agg(names_group.alias("stays")).where("not stays").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage. Rows without an id stay."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with their number and whether they decode to the very text."""
    vocabulary = bpe.ByteBPE.load(bpe.default_vocabulary())
    rows = docs.select(F.struct("doc_id", "source", "lang", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha")).alias("document"), "text")
    return bpe.encode_texts(rows, vocabulary, id_col="document", check=True).select(
        "document.doc_id",
        "document.source",
        "document.lang",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.sha2("decoded", 256) == F.col("document.sha")).alias("round_trip"),
    )


STAGES = [
    ("language", identified),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
