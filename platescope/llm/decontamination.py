"""Documents that contain benchmark passages, verbatim or paraphrased, by latent semantic retrieval.

1. Documents are coded once as numbers of benchmark words; all later passes
   read these small codes. Document frequencies cover every passage of the corpus.
2. A randomised SVD of the TF-IDF passages gives a latent space. Its product
   with a thin matrix is summed over all passages on the executors; the driver
   only factors matrices of benchmark words by latent dimensions.
3. Windows as long as the benchmark items are compared with them by cosine in
   that space. Nothing but the cosine chooses the candidates.
4. Candidates are confirmed by their longest common subsequence with the item;
   a looser match also counts if it holds the item's answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from platescope.llm.batches import map_texts, slices
from platescope.sources.store import materialize
from platescope.sources.tables import read_table

# Words per passage of the TF-IDF matrix.
PASSAGE = 32
DIMENSIONS = 64
# Least cosine of a candidate.
MIN_COSINE = 0.5
# An item is found if this share of its words appears in order, or the lower share and the answer.
MIN_COMMON = 0.8
MIN_PARAPHRASE = 0.6
ANSWER_WORDS = 5
# Benchmark items are sent to every task in blocks of this many.
ITEMS_PER_BLOCK = 20_000
# Words that a task works on at once; a longer document is worked on alone.
PART_WORDS = 100_000
# Windows that begin in the same run of this many words are first looked at together.
TILE = 32
# Bits that tell which words stand around a tile.
SIGNATURE_BITS = 1_024
# Pairs of a tile and an item that are compared at once.
PAIRS_AT_ONCE = 1 << 17
# Words around windows that are compared with items at once.
WORDS_AT_ONCE = 1 << 21
# Columns of the table that tells which words an item may hold; words are dealt over all but the first.
WORD_COLUMNS = 1_024
PUNCTUATION = ".,;:!?\"'()[]{}<>|*#$%&-_/\\"


def words_in(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased words without outer punctuation, and their number per text."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    return pc.utf8_trim(split.flatten(), PUNCTUATION), pc.list_value_length(split).to_numpy()


@dataclass
class Benchmark:
    """Items as arrays of word numbers (from 1) into the vocabulary of all items."""

    ids: list
    vocabulary: pa.Array
    items: list[np.ndarray]

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> "Benchmark":
        words, sizes = words_in(pa.array(texts, pa.string()).fill_null(""))
        vocabulary = words.filter(pc.not_equal(words, "")).unique()
        number = code(words, vocabulary)
        items = [part[part > 0] for part in np.split(number, np.cumsum(sizes)[:-1])] if len(sizes) else []
        kept = [i for i, item in enumerate(items) if len(item)]
        return cls([ids[i] for i in kept], vocabulary, [items[i] for i in kept])


def code(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Number of each word in the vocabulary, from 1; 0 for other words."""
    at = pc.index_in(words, value_set=vocabulary)
    return pc.fill_null(pc.add(at, 1), 0).to_numpy().astype(np.int32)


def coded_documents(docs: DataFrame, id_col: str, text_col: str, vocabulary: pa.Array) -> DataFrame:
    def work():
        def codes(texts: pa.Array) -> list:
            words, sizes = words_in(texts)
            number, ends = code(words, vocabulary), np.cumsum(sizes)
            return [pa.array([number[end - size : end].tobytes() for size, end in zip(sizes, ends)], pa.binary())]

        return codes

    return map_texts(docs, id_col, text_col, work, [StructField("codes", BinaryType())])


def parts_of(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Successive rows with about PART_WORDS words in all."""
    for start, length in slices(pa.array(batch["codes"].str.len()), 4 * PART_WORDS):
        yield batch.iloc[start : start + length]


def passages(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """(passage, word) of every benchmark word; passages are successive runs of PASSAGE words."""
    words = [np.frombuffer(c, np.int32) for c in column]
    sizes = np.array([-(-len(w) // PASSAGE) for w in words], np.int64)
    starts = np.cumsum(sizes) - sizes
    passage = np.concatenate([start + np.arange(len(w)) // PASSAGE for start, w in zip(starts, words)])
    word = np.concatenate(words)
    return passage[word > 0], word[word > 0]


def document_frequencies(coded: DataFrame, words: int) -> tuple[np.ndarray, int]:
    """Passages that hold each benchmark word, and passages in all, over the whole corpus."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(words + 1, np.int64)
        for batch in batches:
            for part in parts_of(batch):
                passage, word = passages(part["codes"])
                total += np.bincount(np.unique(passage * (words + 1) + word) % (words + 1), minlength=words + 1)
            total[0] += sum(-(-len(c) // (4 * PASSAGE)) for c in batch["codes"])
        held = np.flatnonzero(total)
        yield pd.DataFrame({"word": held, "passages": total[held]})

    found = coded.select("codes").mapInPandas(count, "word long, passages long").groupBy("word").agg(F.sum("passages").alias("n"))
    out = np.zeros(words + 1, np.int64)
    for word, n in found.collect():  # one row per benchmark word
        out[word] = n
    return out, int(out[0])


def gram_product(coded: DataFrame, weights: np.ndarray, thin: np.ndarray) -> np.ndarray:
    """X'X @ thin for the matrix X of all TF-IDF passages in unit length, summed on the executors."""
    width = thin.shape[1]
    rows_per_part = max(1, (1 << 20) // (4 * width))

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(thin.shape, np.float32)
        weighted = (thin * weights[:, None]).astype(np.float32)
        for batch in batches:
            for part in parts_of(batch):
                passage, word = passages(part["codes"])
                if not len(word):
                    continue
                start = np.flatnonzero(np.diff(passage, prepend=-1))
                squared = np.add.reduceat(weights[word] ** 2, start)
                projected = np.add.reduceat(weighted[word], start) / np.maximum(squared, 1e-12)[:, None].astype(np.float32)
                order = np.argsort(word, kind="stable")
                own = np.repeat(np.arange(len(start)), np.diff(start, append=len(word)))[order]
                first = np.flatnonzero(np.diff(word[order], prepend=-1))
                total[word[order][first]] += np.add.reduceat(projected[own], first)
        total *= weights[:, None].astype(np.float32)
        for part, at in enumerate(range(0, len(total), rows_per_part)):
            yield pd.DataFrame({"part": [part], "sums": [total[at : at + rows_per_part].tobytes()]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(s, np.float32).astype(np.float64) for s in group["sums"])
        return pd.DataFrame({"part": group["part"].iloc[:1], "sums": [total.tobytes()]})

    parts = coded.select("codes").mapInPandas(multiply, "part long, sums binary")
    summed = parts.groupBy("part").applyInPandas(add, "part long, sums binary").collect()  # benchmark words by dimensions
    blocks = [np.frombuffer(r.sums, np.float64) for r in sorted(summed, key=lambda r: r.part)]
    return np.concatenate(blocks).reshape(thin.shape) if blocks else np.zeros(thin.shape)


def latent_space(coded: DataFrame, items: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF passages of corpus and benchmark.

    The benchmark's passages weigh as much as the whole corpus, so that the
    space keeps the directions in which its items differ. The corpus is passed
    over once: as X'X is positive semidefinite, its product with the random
    start also tells how it acts within the basis (Nyström's approximation).
    """
    rows = np.zeros((len(items), len(weights)))
    for i, item in enumerate(items):
        np.add.at(rows[i], item, weights[item])
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    start = np.random.default_rng(3).standard_normal((len(weights), min(DIMENSIONS, len(weights))))
    corpus, own = gram_product(coded, weights, start), rows.T @ (rows @ start)
    product = corpus * (np.linalg.norm(own) / max(np.linalg.norm(corpus), 1e-12)) + own
    basis, within = np.linalg.qr(product)
    core = start.T @ product
    small = within @ np.linalg.pinv((core + core.T) / 2, hermitian=True) @ within.T
    return basis @ np.linalg.eigh((small + small.T) / 2)[1]


def common_words(item: np.ndarray, window: np.ndarray) -> int:
    """Length of the longest common subsequence, one step on whole bit vectors per word of the window."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(item)) - 1
    row = every
    for word in window.tolist():
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & every
    return len(item) - row.bit_count()


class Searcher:
    """Finds the items of a benchmark in coded documents."""

    def __init__(self, benchmark: Benchmark, weights: np.ndarray, space: np.ndarray):
        self.ids, self.items = benchmark.ids, benchmark.items
        self.latent = (space * weights[:, None]).astype(np.float32)
        vectors = np.stack([self.latent[item].sum(axis=0) for item in self.items])
        self.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        self.margin = np.array([len(item) // 2 for item in self.items])
        # Words in order are words of the text, so a match needs that many of the item's words around it.
        self.fewest = np.array([math.ceil(MIN_PARAPHRASE * len(item) - 1e-9) for item in self.items])
        # How often an item may count a word: 1 for words it holds once, 2 for others.
        self.holds = np.zeros((len(self.items), WORD_COLUMNS), np.uint8)
        for row, item in zip(self.holds, self.items):
            word, times = np.unique(item, return_counts=True)
            np.maximum.at(row, self.columns(word), np.minimum(times, 2).astype(np.uint8))
        # Each word sets one bit. Words of an item that share a bit all count as held if one is.
        number = np.arange(len(weights) - 1)
        self.bits = np.zeros((len(weights), SIGNATURE_BITS // 64), np.uint64)
        self.bits[number + 1, number // 64 % self.bits.shape[1]] = np.uint64(1) << (number % 64).astype(np.uint64)
        self.item_bits = np.stack([np.bitwise_or.reduce(self.bits[item]) for item in self.items])
        own = np.bitwise_count(self.item_bits).sum(axis=1, dtype=np.int32)
        self.fewest_bits = self.fewest - np.array([len(item) for item in self.items]) + own
        # Items of similar length share their windows.
        length = np.ceil(np.log([len(item) for item in self.items]) / math.log(1.5)).astype(int)
        self.classes = [(math.ceil(1.5**n), np.flatnonzero(length == n)) for n in np.unique(length)]

    @staticmethod
    def columns(words: np.ndarray) -> np.ndarray:
        return np.where(words > 0, (words - 1) % (WORD_COLUMNS - 1) + 1, 0).astype(np.int16)

    def shared(self, column: np.ndarray, earlier: np.ndarray, item: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """At least as many as the words that each item has in common with the text from ``begin`` to ``end``.

        ``earlier`` is where each word stood before: one that the item holds once counts once.
        """
        size = (end - begin).astype(np.int32)
        out = np.zeros(len(item), np.int32)
        for start, length in slices(pa.array(size), WORDS_AT_ONCE):
            part = slice(start, start + length)
            own, row = size[part], item[part].astype(np.int32) * WORD_COLUMNS
            first = np.cumsum(own, dtype=np.int32) - own
            at = np.arange(own.sum(), dtype=np.int32) + np.repeat(begin[part].astype(np.int32) - first, own)
            held = self.holds.ravel().take(np.repeat(row, own) + column.take(at))
            out[part] = np.add.reduceat(held > (earlier.take(at) >= np.repeat(begin[part].astype(np.int32), own)), first, dtype=np.int32)
        return out

    def able_tiles(self, tiles: np.ndarray, length: int, members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(tile, item) wherever enough of the item's bits are set around the windows that begin in the tile."""
        margin = int(self.margin[members].max())
        before, after = -(-margin // TILE), (TILE + length + margin - 2) // TILE
        padded = np.pad(tiles, ((before, after), (0, 0)))
        around = tiles.copy()
        for shift in range(before + after + 1):
            around |= padded[shift : shift + len(tiles)]
        bits, fewest = self.item_bits[members].T, self.fewest_bits[members]
        rows = max(1, PAIRS_AT_ONCE // len(members))
        for first in range(0, len(tiles), rows):
            part = around[first : first + rows]
            count = np.zeros((len(part), len(members)), np.int16 if length < 1 << 14 else np.int32)
            for lane, own in enumerate(bits):
                count += np.bitwise_count(part[:, lane, None] & own)
            tile, item = np.nonzero(count >= fewest.astype(count.dtype))
            yield first + tile, members[item]

    def close(self, words: np.ndarray, begin: np.ndarray, length: int, item: np.ndarray) -> np.ndarray:
        """Whether each window's cosine with its item reaches MIN_COSINE."""
        out = np.zeros(len(begin), bool)
        rows = max(1, (1 << 20) // (length * self.latent.shape[1]))
        for first in range(0, len(begin), rows):
            part = slice(first, first + rows)
            own = self.latent[words[begin[part, None] + np.arange(length)]].sum(axis=1)
            norm = np.maximum(np.sqrt(np.einsum("ij,ij->i", own, own)), 1e-12)
            out[part] = np.einsum("ij,ij->i", own, self.vectors[item[part]]) >= MIN_COSINE * norm
        return out

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, start, end) of windows close to an item in the latent space.

        Windows whose surroundings hold too few of the item's words for any match are left out before the
        cosine is taken: first by the bits of whole tiles, then by the words themselves.
        """
        column, order = self.columns(words), np.argsort(words, kind="stable")
        earlier = np.full(len(words), -1, np.int32)
        earlier[order[1:]] = np.where(words[order[1:]] == words[order[:-1]], order[:-1], -1)
        padded = np.pad(words, (0, -len(words) % TILE)).reshape(-1, TILE)
        tiles = np.concatenate([np.bitwise_or.reduce(self.bits[padded[i : i + 512]], axis=1) for i in range(0, len(padded), 512)])
        for length, members in self.classes:
            step = max(1, length // 8)
            for tile, item in self.able_tiles(tiles, length, members):
                start, margin = tile * TILE, self.margin[item]
                left, right = np.maximum(start - margin, 0), np.minimum(start + TILE - 1 + length + margin, len(words))
                able = self.shared(column, earlier, item, left, right) >= self.fewest[item]
                start, item = start[able], item[able]
                begin = -(-start[:, None] // step) * step + np.arange(0, TILE, step)
                row, at = np.nonzero((begin < start[:, None] + TILE) & (begin + length <= len(words)))
                begin, item = begin[row, at], item[row]
                left, right = np.maximum(begin - self.margin[item], 0), np.minimum(begin + length + self.margin[item], len(words))
                able = self.shared(column, earlier, item, left, right) >= self.fewest[item]
                begin, item = begin[able], item[able]
                near = self.close(words, begin, length, item)
                yield from zip(item[near].tolist(), begin[near].tolist(), (begin[near] + length).tolist())

    def matches(self, documents: list[np.ndarray]) -> Iterator[tuple]:
        """(position in documents, item id, share of the item's words found in order, answer found,
        start, end) with the best window per document and item."""
        gap = np.zeros(max(length for length, _ in self.classes), np.int32)  # no window reaches into two documents
        row = np.concatenate([gap, *(part for words in documents for part in (words, gap))])
        begins = len(gap) + np.cumsum([0] + [len(words) + len(gap) for words in documents])[:-1]
        best: dict[tuple[int, int], tuple] = {}
        for item, start, end in self.candidates(row):
            at = int(np.searchsorted(begins, end - 1, side="right")) - 1
            own, words, begin = self.items[item], documents[at], int(begins[at])
            start, end = max(0, start - begin - len(own) // 2), min(len(words), end - begin + len(own) // 2)
            window = words[start:end]
            share = common_words(own, window) / len(own)
            if share < MIN_PARAPHRASE or share <= best.get((at, item), (0,))[0]:
                continue
            answered = own[-ANSWER_WORDS:].tobytes() in window[window > 0].tobytes()
            if share >= MIN_COMMON or answered:
                best[at, item] = (share, answered, start, end)
        for (at, item), found in best.items():
            yield at, self.ids[item], *found


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """(id, item_id, common_share, answered, first_word, last_word) of each benchmark item found in a document.

    Null and empty texts hold nothing; empty items are never found. Repeated
    rows and rows without an id are reported like any other. An empty corpus or
    benchmark gives no rows. The benchmark is a fixed query set: it is read in
    blocks of ITEMS_PER_BLOCK items, each compared with all documents.
    """
    spark = docs.sparkSession
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, item_id {benchmark.schema[item_col].dataType.simpleString()}, common_share double, answered boolean, first_word long, last_word long"
    result = spark.createDataFrame([], schema)
    queries = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    blocks = math.ceil(queries.count() / ITEMS_PER_BLOCK)
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        own = Benchmark.of([r.item for r in rows], [r.text for r in rows])
        if own.items:
            result = result.unionByName(_find(docs, own, id_col, text_col, schema))
    return result


def _find(docs: DataFrame, benchmark: Benchmark, id_col: str, text_col: str, schema: str) -> DataFrame:
    coded = materialize(docs.sparkSession, coded_documents(docs, id_col, text_col, benchmark.vocabulary), "coded-documents")
    frequency, total = document_frequencies(coded, len(benchmark.vocabulary))
    weights = np.log((total + 1) / (frequency + 1)) + 0.01
    weights[0] = 0  # words outside the benchmark
    searcher = Searcher(benchmark, weights, latent_space(coded, benchmark.items, weights))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in schema.split(", ")]
        for batch in batches:
            for part in parts_of(batch):
                found = searcher.matches([np.frombuffer(c, np.int32) for c in part["codes"]])
                yield pd.DataFrame([(part[id_col].iloc[i], *match) for i, *match in found], columns=columns)

    return coded.mapInPandas(search, schema)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of ``benchmark`` found in ``documents``, with the document that holds it."""
    return find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
