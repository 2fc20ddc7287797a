"""Near-duplicate documents by SimHash fingerprints, linked exactly through a vantage-point tree.

A level of the tree splits fingerprints by their Hamming distance to a vantage
point, measured on that level's own slice of the bits. By the triangle
inequality, two fingerprints that differ in r bits of a slice have distances
to its vantage point at most r apart, and the slices' differences add up. So
a fingerprint's partners lie in its own shard or in the few shards that a
total movement of ``max_bits`` reaches: it is sent there as a query, all other
branches are pruned, and every pair within ``max_bits`` is found.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from platescope.llm.batches import map_texts
from platescope.llm.components import components
from platescope.sources.store import materialize
from platescope.sources.tables import read_table

SEED = 42
# Fingerprints that a shard should hold on average, and that meet in one task at most.
SHARD_CODES = 4_096
BLOCK_CODES = 16_384
# Fingerprints from which vantage points are chosen; they only affect balance, never results.
VANTAGE_SAMPLE = 512


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    with fewer words is one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # on bytes: ASCII only
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[b" ".join(words)]]
    shingles = map(b" ".join, zip(*runs)) if len(runs) > 1 else iter(runs[0])
    total, ones = 0, np.zeros(64, np.int64)
    while len(part := np.fromiter((xxh64_intdigest(s, SEED) for s in itertools.islice(shingles, 1 << 16)), ">u8")):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, code) per row; code is the fingerprint as a signed long."""

    def work():
        def codes(texts: pa.Array) -> list:
            found = [fingerprint(t.as_buffer().to_pybytes(), shingle) for t in texts]
            return [pa.array(np.array(found, np.uint64).view(np.int64))]

        return codes

    return map_texts(docs, id_col, text_col, work, [StructField("code", LongType())])


class VantageTree:
    """Shard numbers of fingerprints, and of all shards that may hold their partners."""

    def __init__(self, sample: np.ndarray, levels: int, max_bits: int):
        width = math.ceil(64 / levels)
        self.masks = [np.uint64(((1 << min(width, 64 - at)) - 1) << at) for at in range(0, 64, width)]
        self.width = width
        self.points = [self._vantage(sample, mask) for mask in self.masks]
        moves = itertools.product(range(-max_bits, max_bits + 1), repeat=len(self.masks))
        self.moves = np.array([m for m in moves if sum(map(abs, m)) <= max_bits])

    @staticmethod
    def _vantage(sample: np.ndarray, mask: np.uint64) -> np.uint64:
        """The sample's member whose distances to the others spread most."""
        if not len(sample):
            return np.uint64(0)
        distances = np.bitwise_count((sample[:, None] ^ sample[None, :]) & mask)
        return sample[distances.std(axis=1).argmax()]

    def _distances(self, codes: np.ndarray) -> np.ndarray:
        return np.stack([np.bitwise_count((codes ^ v) & m) for v, m in zip(self.points, self.masks)], axis=1).astype(np.int64)

    def _number(self, distances: np.ndarray) -> np.ndarray:
        return distances @ (self.width + 1) ** np.arange(len(self.masks))

    def home(self, codes: np.ndarray) -> np.ndarray:
        return self._number(self._distances(codes))

    def reachable(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in codes, shard) for every shard within the triangle bounds that is
        not below the home shard; pairs across shards are thus met once."""
        to = self._distances(codes)[:, None, :] + self.moves[None, :, :]
        shards = self._number(to)
        inside = ((to >= 0) & (to <= self.width)).all(axis=2) & (shards >= self.home(codes)[:, None])
        at, move = np.nonzero(inside)
        return at, shards[at, move]


def tree_levels(codes: int) -> int:
    """Levels that bring the shards of ``codes`` evenly spread fingerprints to about SHARD_CODES."""
    levels = 1
    while levels < 8 and codes * (math.pi * 64 / levels) ** (-levels / 2) > SHARD_CODES:
        levels += 1
    return levels


def linked(homes: np.ndarray, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints within ``max_bits``, thinned to those that keep their groups
    connected: at most one per home and two per query, however dense the group."""
    label = np.arange(len(homes))
    starts, ends = [], []
    step = max(1, (1 << 22) // max(1, len(homes)))
    for at in range(0, len(queries), step):
        part = queries[at : at + step]
        near = np.bitwise_count(part[:, None] ^ homes[None, :]) <= max_bits
        for row in np.flatnonzero(near.any(axis=1)):
            groups = np.unique(label[near[row]])
            if len(groups) > 1:
                label[np.isin(label, groups)] = groups[0]
            starts.append(part[row])
            ends.append(homes[groups[0]])
    starts = np.concatenate([np.array(starts, np.uint64), homes])
    ends = np.concatenate([np.array(ends, np.uint64), homes[label]])
    apart = starts != ends
    return starts[apart], ends[apart]


def near_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``code`` values within ``max_bits`` of each other."""
    sample = [r.code for r in codes.orderBy(F.xxhash64("code")).limit(VANTAGE_SAMPLE).collect()]
    tree = VantageTree(np.array(sample, np.int64).view(np.uint64), tree_levels(codes.count()), max_bits)

    def at_home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"shard": tree.home(batch["code"].to_numpy().view(np.uint64)), "code": batch["code"]})

    def as_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, shards = tree.reachable(batch["code"].to_numpy().view(np.uint64))
            yield pd.DataFrame({"shard": shards, "code": batch["code"].to_numpy()[at]})

    homes = codes.mapInPandas(at_home, "shard long, code long")
    queries = codes.mapInPandas(as_queries, "shard long, code long")

    # A large shard is dealt over a grid of tasks: block i of its homes meets block j of its queries.
    sizes = homes.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / BLOCK_CODES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))

    def meet(key: tuple, home: pd.DataFrame, query: pd.DataFrame) -> pd.DataFrame:
        a, b = linked(home["code"].to_numpy().view(np.uint64), query["code"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    cell = ["shard", "i", "j"]
    homes = homes.join(sizes, "shard").select("shard", own.alias("i"), every.alias("j"), "code")
    queries = queries.join(sizes, "shard").select("shard", every.alias("i"), own.alias("j"), "code")
    return homes.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInPandas(meet, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row's fingerprint and the smallest id reachable over links of at most ``max_bits`` bits.

    Texts without words have fingerprint 0 and are linked like any other, null
    counting as empty. Rows without an id get a component but never name one;
    a component of such rows only has a null ``component_id``. Repeated rows
    share their verdict; an empty table gives no rows. Copies share one
    fingerprint, so groups of copies cost one entry in the tree.
    """
    spark = docs.sparkSession
    rows = materialize(spark, fingerprints(docs, id_col, text_col, shingle).withColumnRenamed(id_col, "id"), "fingerprints")
    codes = materialize(spark, rows.groupBy("code").agg(F.min("id").alias("least")), "codes")
    roots = components(near_links(codes.select("code"), max_bits)).withColumnRenamed("node", "code")
    classed = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    named = classed.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(classed.join(named, "root").select("code", "component_id"), "code").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every row of ``documents``: three-word shingles, at most two bits apart."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
