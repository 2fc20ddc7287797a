"""Exact duplicates through a stored index of live digests, sharded and guarded by cuckoo filters.

Each shard of the index holds its live digests (the content) and a cuckoo
filter over them. A digest that the filter has not seen is new without a look
at the content; a hit is verified against the shard's digests. A filter that
overflows is rebuilt, twice as large, from the stored digests. Digests can be
taken out again, so withdrawn documents free their text for later copies. For
that the index also keeps which documents hold each digest: when the one that
stays is withdrawn, the smallest id left takes its place.

A batch is aggregated to one row per digest before it meets the index, so a
text that a third of all documents share costs one row per task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platescope.llm.batches import ship_package
from platescope.sources.store import materialize, staging_path
from platescope.sources.tables import read_table

SLOTS = 4
MAX_ROUNDS = 200
# Digests that one shard is laid out for; more digests give more shards.
SHARD_DIGESTS = 50_000
# Batches in which a table enters the index, so a merge holds a part of its digests and later parts meet the filters.
BATCHES = 4


class CuckooFilter:
    """16-bit fingerprints in buckets of four; every fingerprint has two possible buckets."""

    def __init__(self, buckets: int):
        self.table = np.zeros((buckets, SLOTS), np.uint16)

    @classmethod
    def load(cls, slots: bytes) -> "CuckooFilter":
        out = cls(1)
        out.table = np.frombuffer(slots, np.uint16).reshape(-1, SLOTS).copy()
        return out

    @classmethod
    def holding(cls, hashes: np.ndarray, buckets: int = 16) -> "CuckooFilter":
        """A filter over ``hashes``, doubled until all of them fit."""
        while buckets * SLOTS * 0.9 < len(hashes):
            buckets *= 2
        while not (out := cls(buckets)).add(hashes):
            buckets *= 2
        return out

    def _split(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (hashes >> np.uint64(48)).astype(np.uint16)
        return np.maximum(prints, 1), (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        mixed = (prints.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24)
        return bucket ^ (mixed & np.uint64(len(self.table) - 1)).astype(np.int64)

    def add(self, hashes: np.ndarray) -> bool:
        """Insert all; False when the filter overflows and has to be rebuilt from the keys."""
        prints, bucket = self._split(hashes)
        pick = np.random.default_rng(0)
        for _ in range(MAX_ROUNDS):
            if not len(prints):
                return True
            first = np.unique(bucket, return_index=True)[1]  # one newcomer per bucket and round
            into, new = bucket[first], prints[first]
            free = self.table[into] == 0
            room = free.any(axis=1)
            slot = np.where(room, free.argmax(axis=1), pick.integers(0, SLOTS, len(into)))
            moved = self.table[into, slot][~room]
            self.table[into, slot] = new
            waiting = np.ones(len(prints), bool)
            waiting[first] = False
            prints = np.concatenate([prints[waiting], moved])
            bucket = np.concatenate([bucket[waiting], self._other(into[~room], moved)])
        return not len(prints)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, bucket = self._split(hashes)
        found = (self.table[bucket] == prints[:, None]).any(axis=1)
        return found | (self.table[self._other(bucket, prints)] == prints[:, None]).any(axis=1)

    def remove(self, hashes: np.ndarray) -> None:
        """Take out one fingerprint per hash; only for hashes that were added."""
        prints, bucket = self._split(hashes)
        for mark, *places in zip(prints, bucket, self._other(bucket, prints)):
            for place in places:
                at = np.flatnonzero(self.table[place] == mark)
                if len(at):
                    self.table[place, at[0]] = 0
                    break


def _hashes(digests: pd.Series) -> np.ndarray:
    """The first 64 bits of each 256-bit digest."""
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)[:, 0]


def merge_shard(batch: pd.DataFrame, held: pd.DataFrame, slots: bytes | None) -> tuple[pd.DataFrame, bytes]:
    """One shard after a batch of (digest, keep_id, copies); negative copies are deletions, with the id that stays after them.

    Returns the live digests and the filter's new table. A deletion of a digest
    that is not live changes nothing.
    """
    known = CuckooFilter.load(slots) if slots else CuckooFilter.holding(_hashes(held["digest"]))
    hit = known.contains(_hashes(batch["digest"]))
    live = np.zeros(len(batch), bool)
    live[hit] = batch["digest"][hit].isin(held["digest"])  # the filter may err, the content does not
    fresh = batch[~live & (batch["copies"] > 0)]
    changed = batch[live].set_index("digest")
    held = held.set_index("digest")
    if len(changed):
        at = changed.index
        held.loc[at, "copies"] += changed["copies"]
        arrived = changed["copies"] > 0
        ids = pd.concat([held.loc[at, "keep_id"], changed["keep_id"].where(arrived)], axis=1)
        held.loc[at, "keep_id"] = ids.min(axis=1).astype("Int64").where(arrived, changed["keep_id"])
    gone = held.index[held["copies"] <= 0]
    if len(gone):
        known.remove(_hashes(gone.to_series()))
    held = pd.concat([held.drop(gone).reset_index(), fresh[["digest", "keep_id", "copies"]]], ignore_index=True)
    if not known.add(_hashes(fresh["digest"])):
        known = CuckooFilter.holding(_hashes(held["digest"]), 2 * len(known.table))
    return held, known.table.tobytes()


class DigestIndex:
    """Live digests in a folder that all executors share: one version per change.

    ``entries()`` has a row per live digest: ``digest``, ``keep_id`` (smallest live
    id; ids may be null and then come last) and ``copies``. Beside the shards, each
    change stores its documents as (digest, id, copies), negative for withdrawn ones.
    """

    DOCUMENTS = "digest binary, id long, copies long"
    SCHEMA = "shard int, shards int, digest binary, keep_id long, copies long, slots binary"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.version = spark, folder, 0
        ship_package(spark)

    def _state(self) -> DataFrame:
        if not self.version:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/version={self.version}")

    def entries(self) -> DataFrame:
        return self._state().where("digest is not null").select("digest", "keep_id", "copies")

    def _documents(self) -> DataFrame:
        """(digest, id, copies) of all changes so far; the copies of a live document add up to more than 0."""
        if not self.version:
            return self.spark.createDataFrame([], self.DOCUMENTS)
        return self.spark.read.schema(self.DOCUMENTS).parquet(*(f"{self.folder}/documents={n}" for n in range(1, self.version + 1)))

    def insert(self, digests: DataFrame) -> None:
        """Add rows of (id, digest)."""
        batch = digests.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
        self._merge(batch, digests.select("digest", F.col("id").cast("long").alias("id"), F.lit(1).cast("long").alias("copies")))

    def delete(self, digests: DataFrame) -> None:
        """Withdraw rows of (id, digest); a digest with no copy left is live no more. Rows that are not live change nothing."""
        asked = digests.select("digest", F.col("id").cast("long").alias("id"), F.lit(0).cast("long").alias("copies"), F.lit(1).alias("asked"))
        both = self._documents().withColumn("asked", F.lit(0)).unionByName(asked)
        # Dealt by digest and id, so that a text with very many copies is spread.
        sums = both.groupBy("digest", "id").agg(F.sum("copies").alias("live"), F.sum("asked").alias("asked"))
        sums = sums.select("digest", "id", "live", F.least("live", "asked").alias("gone"))
        sums = materialize(self.spark, sums.where("live > 0"), "live-documents")
        left = F.min(F.when(F.col("live") > F.col("gone"), F.col("id")))
        batch = sums.groupBy("digest").agg(left.alias("keep_id"), (-F.sum("gone")).alias("copies")).where("copies < 0")
        self._merge(batch, sums.where("gone > 0").select("digest", "id", (-F.col("gone")).alias("copies")))

    def _merge(self, batch: DataFrame, documents: DataFrame) -> None:
        batch = materialize(self.spark, batch, "digest-batch")
        state = self._state()
        total = batch.count() + state.where("digest is not null").count()
        shards = 1 << max(0, (total // SHARD_DIGESTS).bit_length())

        def routed(df: DataFrame) -> DataFrame:
            return df.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))

        # After a change of the shard count the filters are rebuilt from the digests.
        filters = state.where((F.col("shards") == shards) & F.col("digest").isNull())
        stored = routed(state.where("digest is not null")).unionByName(filters)

        def merge(key: tuple, new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            columns = ["digest", "keep_id", "copies"]
            types = {"keep_id": "Int64", "copies": "int64"}
            slots = old["slots"].dropna()
            held = old.loc[old["digest"].notna(), columns].astype(types)
            held, table = merge_shard(new[columns].astype(types), held, slots.iloc[0] if len(slots) else None)
            rows = {c: [*held[c], None] for c in columns} | {"slots": [None] * len(held) + [table]}
            rows["keep_id"] = pd.array(rows["keep_id"], "Int64")
            rows["copies"] = pd.array(rows["copies"], "Int64")
            return pd.DataFrame({"shard": key[0], "shards": shards, **rows})

        merged = routed(batch).groupBy("shard").cogroup(stored.groupBy("shard")).applyInPandas(merge, self.SCHEMA)
        merged.write.mode("overwrite").parquet(f"{self.folder}/version={self.version + 1}")
        documents.write.mode("overwrite").parquet(f"{self.folder}/documents={self.version + 1}")
        self.version += 1


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of ASCII white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", index: DigestIndex | None = None) -> DataFrame:
    """Every row's id, the id that stays for its text, the number of copies, and whether it stays.

    Texts are equal when they agree after white space is collapsed; null and
    empty texts are equal. The smallest id stays; rows without an id stay only
    if no copy has one. Rows that repeat an id with the same text are the same
    document and share its verdict. An empty table gives no rows. With
    ``index``, copies of earlier batches count as well.
    """
    spark = docs.sparkSession
    index = index or DigestIndex(spark, staging_path(spark, "digest-index"))
    rows = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    rows = materialize(spark, rows, "text-digests")
    for batch in range(BATCHES):
        index.insert(rows.where(F.pmod(F.xxhash64("id"), F.lit(BATCHES)) == batch))
    return rows.join(index.entries(), "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text of ``documents``, dropped copies included."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
