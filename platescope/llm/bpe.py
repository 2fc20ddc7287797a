"""Byte-level BPE encoding and decoding of whole texts with a given vocabulary.

Pre-tokens that are vocabulary entries are resolved by one probe of a minimal
perfect hash. All others are merged pair by pair, lowest rank first, with a
heap over linked bytes, so even a pre-token of a million bytes takes
O(n log n) steps. Ids equal those of the ``tiktoken`` library.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from xxhash import xxh64_intdigest

from platescope.llm.batches import map_texts, ship_package, slices
from platescope.sources.tables import read_table

# How a text is split before merging: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokens in each of the two halves of a task's memory.
REMEMBERED = 150_000


class PerfectHash:
    """Position 0..n-1 for each of n keys, without gaps; other keys get an arbitrary one."""

    def __init__(self, keys: list[bytes]):
        self.size = n = max(1, len(keys))
        buckets: list[list[bytes]] = [[] for _ in range(n)]
        for key in keys:
            buckets[xxh64_intdigest(key, 0) % n].append(key)
        # Of a bucket of several keys, the seed that spreads them over free slots; of one key, -slot - 1.
        self.seeds, taken = [0] * n, [False] * n
        by_size = sorted((i for i in range(n) if buckets[i]), key=lambda i: -len(buckets[i]))
        for i in by_size:
            if len(buckets[i]) == 1:
                break
            seed = 1
            while len(slots := {xxh64_intdigest(k, seed) % n for k in buckets[i]}) < len(buckets[i]) or any(taken[s] for s in slots):
                seed += 1
            self.seeds[i] = seed
            for s in slots:
                taken[s] = True
        free = (s for s in range(n) if not taken[s])
        for i in by_size:
            if len(buckets[i]) == 1:
                self.seeds[i] = -next(free) - 1

    def __call__(self, key: bytes) -> int:
        seed = self.seeds[xxh64_intdigest(key, 0) % self.size]
        return -seed - 1 if seed < 0 else xxh64_intdigest(key, seed) % self.size


class ByteBPE:
    """Encoder and decoder for a vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.place = PerfectHash(list(ranks))
        self.entries: list[tuple[bytes, int]] = [(b"", -1)] * self.place.size
        for token, rank in ranks.items():
            self.entries[self.place(token)] = (token, rank)

    @classmethod
    def load(cls, path: str) -> "ByteBPE":
        """From a rank file: per line a token in base64 and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        token, rank = self.entries[self.place(piece)]
        return (rank,) if token == piece else tuple(self._merge(piece))

    def _merge(self, piece: bytes) -> list[int]:
        rank, n = self.ranks.get, len(piece)
        # A live part starting at i ends at end[i]; before[i] is the start of the part to its left.
        end, before = list(range(1, n + 1)), list(range(-1, n))
        # Heap entries pack rank, start and stop of a possible merge: lowest rank first, then leftmost.
        bits = n.bit_length()
        mask = (1 << bits) - 1
        heap = [((r << bits) + i << bits) + i + 2 for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            start, stop = entry >> bits & mask, entry & mask
            middle = end[start]
            if not start < middle < stop or end[middle] != stop:
                continue  # its parts have merged with others since
            end[start], end[middle] = stop, 0
            if stop < n:
                before[stop] = start
                after = end[stop]
                if (r := rank(piece[start:after])) is not None:
                    heappush(heap, ((r << bits) + start << bits) + after)
            left = before[start]
            if left >= 0 and (r := rank(piece[left:stop])) is not None:
                heappush(heap, ((r << bits) + left << bits) + stop)
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[piece[at : end[at]]])
            at = end[at]
        return ids

    def encoder(self):
        """A function from text to ids that remembers the pre-tokens it has met."""
        import regex

        split, encode = regex.compile(SPLIT_PATTERN).findall, self.encode_piece

        earlier: dict[str, tuple[int, ...]] = {}

        class Seen(dict):
            def __missing__(self, piece: str) -> tuple[int, ...]:
                self[piece] = ids = earlier.get(piece) or encode(piece.encode())
                return ids

        seen = Seen()

        def ids(text: str) -> list[int]:
            if len(seen) > REMEMBERED:  # what is still in use comes back from the earlier half
                earlier.clear()
                earlier.update(seen)
                seen.clear()
            return list(chain.from_iterable(map(seen.__getitem__, split(text))))

        return ids

    def decoder(self):
        """A function from ids to the bytes they stand for."""
        token = {rank: token for token, rank in self.ranks.items()}.__getitem__
        return lambda ids: b"".join(map(token, ids))


def encode_texts(docs: DataFrame, bpe: ByteBPE, id_col: str = "doc_id", text_col: str = "text", check: bool = False) -> DataFrame:
    """Every row's id with its whole text as an array of token ``ids``.

    With ``check``, ``decoded`` holds the bytes that the ids decode to; one
    pass then does both, so ids are not sent to a second set of workers.

    Null and empty texts have no ids; repeated rows and rows without an id are
    encoded like any other; an empty table gives no rows.
    """
    ids = ArrayType(IntegerType(), False)

    def work():
        encode, decode = bpe.encoder(), bpe.decoder()

        def coded(texts: pa.Array) -> list:
            found = [encode(t) for t in texts.to_pylist()]
            columns = [pa.array(found, pa.list_(pa.field("element", pa.int32(), False)))]
            return [*columns, pa.array(map(decode, found), pa.binary())] if check else columns

        return coded

    fields = [StructField("ids", ids), StructField("decoded", BinaryType())]
    return map_texts(docs, id_col, text_col, work, fields if check else fields[:1])


def decode_ids(encoded: DataFrame, bpe: ByteBPE, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the bytes of each row's ids as ``decoded``; null ids give null.

    An existing column ``decoded`` is replaced.
    """
    kept = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = bpe.decoder()
        for batch in batches:
            for start, length in slices(pc.list_value_length(batch.column(ids_col)), 1 << 19):
                part = batch.slice(start, length)
                texts = [None if ids is None else decode(ids) for ids in part.column(ids_col).to_pylist()]
                yield part.append_column("decoded", pa.array(texts, pa.binary()))

    ship_package(encoded.sparkSession)
    return kept.mapInArrow(run, StructType([*kept.schema, StructField("decoded", BinaryType())]))


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every row of ``documents``, with digests of its ids and of the text they decode to."""
    bpe = ByteBPE.load(vocabulary or default_vocabulary())
    return encode_texts(read_table(spark, tables_dir, "documents"), bpe, check=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
