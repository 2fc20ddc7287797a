"""Token totals by source, language and tokenizer version, maintained from signed changes.

A batch of inserted, deleted or revised documents is turned into signed counts
and summed before it is stored under its batch id. Totals are the sum over all
stored batches, so a batch costs only its own rows, and committing it again
replaces it instead of counting it twice.

To follow a whole table, the rollups also remember how often each group holds
each text, by digest, with its tokens. Only texts that are new since the last
update are tokenized, and only the differences become a batch.
"""

from __future__ import annotations

import base64
import os
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from platescope.llm.batches import map_texts
from platescope.llm.bpe import SPLIT_PATTERN, default_vocabulary
from platescope.sources.store import materialize, path_exists, staging, store_path
from platescope.sources.tables import read_table

GROUP = ["source", "lang", "tokenizer"]


def token_counts(docs: DataFrame, key: str, text_col: str, vocabulary: str) -> DataFrame:
    """(``key``, tokens) for every row; null and empty texts have no tokens."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

    def work():
        import tiktoken

        encode = tiktoken.Encoding("counted", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return lambda texts: [pa.array([len(encode(t)) for t in texts.to_pylist()], pa.int64())]

    return map_texts(docs, key, text_col, work, [StructField("tokens", LongType())], limit=1 << 20)


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """(source, lang, tokenizer, tokens) for every row.

    ``tokenizer`` is the name of the rank file at ``vocabulary``.
    """
    keyed = docs.select(F.struct("source", "lang").alias("group"), F.col(text_col).alias("text"))
    counted = token_counts(keyed, "group", "text", vocabulary)
    return counted.select("group.source", "group.lang", F.lit(os.path.basename(vocabulary)).alias("tokenizer"), "tokens")


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Net change per group from counted rows as they were and as they are now.

    Inserts have only ``after``, deletions only ``before``, revisions both; a
    document that moves to another source or language leaves its old group.
    """
    signed = [df.select(*GROUP, F.lit(sign).alias("sign"), "tokens") for df, sign in ((before, -1), (after, 1)) if df is not None]
    rows = signed[0].unionByName(signed[1]) if len(signed) == 2 else signed[0]
    return rows.groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
    )


class TokenRollups:
    """Stored changes in a shared folder, one subfolder per batch id."""

    SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"
    TEXTS = "source string, lang string, digest string, copies long, tokens long"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def commit(self, batch_id: str, changes: DataFrame) -> None:
        """Store a batch; a batch id that is committed again replaces its earlier changes."""
        changes.select(*GROUP, "documents", "tokens").write.mode("overwrite").parquet(f"{self.folder}/batch={quote(batch_id, safe='')}")

    def update(self, docs: DataFrame, vocabulary: str, text_col: str = "text") -> int:
        """Bring the totals of one tokenizer in line with ``docs`` and return how many texts had to be tokenized.

        The changes are committed before the texts that they stand for. An
        update that was lost in between is worked out again from the same state
        and replaces its own batch.
        """
        name = os.path.basename(vocabulary)
        known = f"{self.folder}/texts/{quote(name, safe='')}"
        last = 0
        while path_exists(self.spark, f"{known}/{last + 1}/_SUCCESS"):
            last += 1
        text = F.coalesce(F.col(text_col), F.lit(""))
        rows = docs.select("source", "lang", F.sha2(text, 256).alias("digest"), text.alias("text"))
        both = rows.select("source", "lang", "digest", F.lit(1).cast("long").alias("copies"), F.lit(None).cast("long").alias("tokens"))
        if last:
            held = self.spark.read.schema(self.TEXTS).parquet(*(f"{known}/{n}" for n in range(1, last + 1)))
            both = both.unionByName(held.withColumn("copies", -F.col("copies")))
        net = both.groupBy("source", "lang", "digest").agg(F.sum("copies").alias("copies"), F.max("tokens").alias("tokens"))
        with staging(self.spark) as made:
            net = materialize(self.spark, net.where("copies <> 0"), "token-changes", made)
            if net.isEmpty():
                return 0
            if last:  # before the first update, every text is new
                rows = rows.join(net.where("tokens is null").select("digest").distinct(), "digest", "left_semi")
            counted = token_counts(rows, "digest", "text", vocabulary).groupBy("digest").agg(F.max("tokens").alias("counted"))
            counted = materialize(self.spark, counted, "token-changes", made)
            changes = net.join(counted, "digest", "left").withColumn("tokens", F.coalesce("tokens", "counted")).drop("counted")
            changes = materialize(self.spark, changes, "token-changes", made)
            sums = changes.groupBy("source", "lang").agg(
                F.sum("copies").alias("documents"), F.sum(F.col("copies") * F.col("tokens")).alias("tokens")
            )
            self.commit(f"{name}/{last + 1}", sums.withColumn("tokenizer", F.lit(name)))
            changes.select("source", "lang", "digest", "copies", "tokens").write.mode("overwrite").parquet(f"{known}/{last + 1}")
            return counted.count()

    def totals(self) -> DataFrame:
        """Current totals; null sources and languages are groups of their own, emptied groups are left out."""
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], self.SCHEMA)
        stored = self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/batch=*")
        summed = stored.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return summed.where("documents <> 0 or tokens <> 0")


def document_token_totals(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Bring the stored totals in line with ``documents`` and return them; other tokenizers keep theirs."""
    rollups = TokenRollups(spark, store_path(spark, "token_rollups", tables_dir, "totals"))
    rollups.update(read_table(spark, tables_dir, "documents"), vocabulary or default_vocabulary())
    return rollups.totals()
