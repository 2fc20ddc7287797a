"""URL allow and block lists as Bloom filter cascades: exact verdicts in one pass, without joins.

Every URL has a few candidate keys: its host and parent domains with the
beginnings of its path. The first level of a cascade encodes the listed keys,
the next one the first one's false positives among all candidate keys of the
corpus, the next one the listed keys among those, and so on until no key is
wrong. For keys of that universe the cascade's answer is exact, and its size
is in proportion to the lists, not to the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from platescope.llm.batches import ship_package
from platescope.sources.store import materialize
from platescope.sources.tables import read_table

# Filters go to every task; lists that need more than this are refused.
MAX_FILTER_BYTES = 256 << 20
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without a scheme."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, parts, 2)


def candidate_keys(host: str, path: str, labels: int, lengths: list[int]) -> Iterator[str]:
    """Keys that a rule for this URL may have, the longest first and longer hosts first among equals.

    ``labels`` is the most labels of a listed host, ``lengths`` are the lengths of listed paths.
    """
    parts = host.rsplit(".", labels)
    domains = [".".join(parts[i:]) for i in range(len(parts)) if len(parts) - i <= labels]
    keys = [(d, path[:n]) for d in domains for n in lengths if n <= len(path)]
    for domain, start in sorted(keys, key=lambda k: (-len(k[0]) - len(k[1]), -len(k[0]))):
        yield domain + start


def key_hashes(keys: list[str]) -> np.ndarray:
    """Two 64-bit hashes per key."""
    from xxhash import xxh3_128_digest

    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), np.uint64).reshape(-1, 2)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class BloomLevel:
    def __init__(self, level: int, keys: int, false_rate: float):
        self.level = level
        self.probes = max(1, round(-math.log2(false_rate)))
        self.words = np.zeros(max(1, math.ceil(keys * self.probes / math.log(2) / 64)), np.uint64)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Bit positions of each key, independent from level to level."""
        start, step = (_mixed(hashes[:, i] + np.uint64(self.level + 1)) for i in (0, 1))
        probe = np.arange(self.probes, dtype=np.uint64)
        return (start[:, None] + probe * (step | np.uint64(1))[:, None]) % np.uint64(64 * len(self.words))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        at = self.places(hashes)
        return ((self.words[at // np.uint64(64)] >> (at % np.uint64(64))) & np.uint64(1)).all(axis=1)

    def fill(self, keys: DataFrame) -> None:
        """Set the bits of all ``keys`` (h1, h2); tasks send words of the filter, not keys."""

        def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                at = self.places(batch.to_numpy().view(np.uint64)).ravel()
                bits = np.left_shift(np.uint64(1), at % np.uint64(64)).view(np.int64)
                yield pd.DataFrame({"word": (at // np.uint64(64)).astype(np.int64), "bits": bits})

        filled = keys.mapInPandas(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
        found = filled.toPandas()
        self.words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)


class Cascade:
    """Exact membership of keys in a list, for all keys of the universe it was built over."""

    def __init__(self, levels: list[BloomLevel]):
        self.levels = levels

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> "Cascade":
        """From distinct keys (h1, h2); ``universe`` holds the keys that are not listed."""
        spark = listed.sparkSession
        ship_package(spark)
        inside, outside = listed, universe
        levels: list[BloomLevel] = []
        while keys := inside.count():
            # The usual rates: the first level leaves about as many false positives as there are listed keys.
            rate = 0.5 if levels else min(0.5, keys * math.sqrt(0.5) / max(1, outside.count()))
            level = BloomLevel(len(levels), keys, rate)
            if sum(len(x.words) for x in [*levels, level]) * 8 > MAX_FILTER_BYTES:
                raise ValueError(f"the listed keys need more than {MAX_FILTER_BYTES} bytes of filters")
            level.fill(inside)
            levels.append(level)

            def wrong(batches: Iterator[pd.DataFrame], level: BloomLevel = level) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    yield batch[level.contains(batch.to_numpy().view(np.uint64))]

            inside, outside = materialize(spark, outside.mapInPandas(wrong, "h1 long, h2 long"), "cascade"), inside
        return cls(levels)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """A key belongs to the side whose level it fails to pass; levels alternate between the sides."""
        passed = np.zeros(len(hashes), np.int64)
        going = np.arange(len(hashes))
        for level in self.levels:
            going = going[level.contains(hashes[going])]
            passed[going] += 1
        return passed % 2 == 1


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every URL under ``rules`` (host, path, verdict).

    A rule fits its host and all subdomains where the URL's path starts with
    the rule's; the longest fitting rule decides, and a URL without one gets
    ``default``. A key listed as both allow and block counts as block. Null
    URLs and those without a scheme have an empty host and path. Repeated rows
    are each judged; an empty table gives no rows.
    """
    spark = urls.sparkSession
    ship_package(spark)
    host, path = host_and_path(F.col(url_col))
    parts = urls.select(F.col(id_col), host.alias("host"), path.alias("path"))
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    labels, lengths = shape[0] or 0, sorted(shape[1])

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = key_hashes(list({k for h, p in zip(batch["host"], batch["path"]) for k in candidate_keys(h, p, labels, lengths)}))
            yield pd.DataFrame(pairs.view(np.int64), columns=["h1", "h2"])

    def rule_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = pd.DataFrame(key_hashes(list(batch["host"] + batch["path"])).view(np.int64), columns=["h1", "h2"])
            yield pairs.assign(block=(batch["verdict"] == "block").to_numpy())

    listed = rules.select("host", "path", "verdict").mapInPandas(rule_hashes, "h1 long, h2 long, block boolean")
    listed = materialize(spark, listed.groupBy("h1", "h2").agg(F.max("block").alias("block")), "listed-keys")
    universe = parts.select("host", "path").mapInPandas(hashed, "h1 long, h2 long").distinct()
    unlisted = materialize(spark, universe.join(listed, ["h1", "h2"], "left_anti"), "url-keys")
    blocked, allowed = (listed.where(F.col("block") == side).select("h1", "h2") for side in (True, False))
    verdicts = {
        "block": Cascade.build(blocked, unlisted.unionByName(allowed)),
        "allow": Cascade.build(allowed, unlisted.unionByName(blocked)),
    }

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [list(candidate_keys(h, p, labels, lengths)) for h, p in zip(batch["host"], batch["path"])]
            hashes = key_hashes([k for own in keys for k in own])
            row = np.repeat(np.arange(len(batch)), [len(own) for own in keys])
            flat = np.array([k for own in keys for k in own], object)
            rule, verdict = np.full(len(batch), None, object), np.full(len(batch), default, object)
            found = {name: cascade.contains(hashes) for name, cascade in verdicts.items()}
            hit = np.flatnonzero(found["block"] | found["allow"])[::-1]  # the first key of a row is written last
            rule[row[hit]] = flat[hit]
            verdict[row[hit]] = np.where(found["block"][hit], "block", "allow")
            yield batch.assign(rule=rule, verdict=verdict)

    schema = StructType([*parts.schema, StructField("rule", StringType()), StructField("verdict", StringType())])
    return parts.mapInPandas(judged, schema)


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages`` under the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)
