"""Collocations: phrases of two to five words that occur together more often than their parts suggest.

A phrase can only be frequent if the phrases one word shorter at its start and
at its end are. So phrases are found level by level:

1. Texts are stored once as numbers of frequent words, with gaps at the ends of
   pieces and at rare words.
2. A double-array trie of the frequent phrases of a level goes to all tasks. One
   numpy step moves the state of every text position on to the phrase that
   begins there.
3. Two neighbouring states make a candidate one word longer. Each task counts
   its own candidates; the sums over all tasks decide which are frequent.

Only candidates that occur are ever formed: listing every pair of phrases that
overlap would grow with the square of their number. A trie holds at most
PHRASES_PER_TRIE phrases; a level with more is applied in several tries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platescope.llm.batches import ship_package, slices
from platescope.sources.store import materialize, staging
from platescope.sources.tables import read_table

LONGEST = 5
MIN_COUNT = 100
TOP = 2_000
PHRASES_PER_TRIE = 1 << 20
# Candidates that a task counts before it sends them on.
HELD = 1 << 20
# Top lists are first drawn up within this many parts of each language.
PARTS = 64
UNKNOWN_LANGUAGE = "und"
PIECE_END = "[.,;:!?\\n\\x0B\\f\\r]"

Batches = Iterator[pa.RecordBatch]


def words_in(texts: pa.Array) -> pa.Array:
    """Lower-cased words of all texts in order; a line break ends each piece."""
    marked = pc.replace_substring_regex(pc.ascii_lower(texts), PIECE_END, " \n ")
    parts = pc.split_pattern(pc.replace_substring(marked, "\t", " "), " ").flatten()
    return parts.filter(pc.not_equal(parts, ""))


def texts_by_language(batches: Batches) -> Iterator[tuple[str, pa.Array]]:
    """Bounded slices of texts of one language, each text followed by a piece end."""
    for batch in batches:
        langs, texts = batch.column(0), batch.column(1)
        for start, length in slices(pc.binary_length(texts)):
            own, part = langs.slice(start, length), texts.slice(start, length)
            for lang in own.unique().to_pylist():
                yield lang, pc.binary_join_element_wise(part.filter(pc.equal(own, lang)), "\n", "")


def count_words(batches: Batches) -> Batches:
    """(lang, word, n) per slice; a null word counts them all."""
    for lang, texts in texts_by_language(batches):
        counts = pc.value_counts(words_in(texts))
        word, n = counts.field("values"), counts.field("counts")
        real = pc.not_equal(word, "\n")
        word, n = word.filter(real), n.filter(real)
        total = pc.sum(n).as_py() or 0
        columns = [pa.repeat(pa.scalar(lang, pa.string()), len(word) + 1), pa.concat_arrays([word, pa.nulls(1, pa.string())])]
        yield pa.RecordBatch.from_arrays([*columns, pa.concat_arrays([n, pa.array([total], pa.int64())])], ["lang", "word", "n"])


DIGIT_BITS = 6
DIGITS = 1 << DIGIT_BITS
# Turns in which nodes look for a block with room before the rest get blocks of their own.
TURNS = 512


class Branches:
    """One level of a double array: from a node and a digit to the child node; 0 is no node.

    A node's children lie in one block of DIGITS slots, turned so that several
    nodes share a block. The nodes with most children choose first, as many at
    a time as there are blocks, so the time grows with the number of nodes.
    """

    def __init__(self, node: np.ndarray, digit: np.ndarray, child: np.ndarray):
        order = np.argsort(node, kind="stable")
        node, digit, child = node[order], digit[order], child[order]
        begin = np.flatnonzero(np.diff(node, prepend=-1))
        children = np.bitwise_or.reduceat(np.uint64(1) << digit.astype(np.uint64), begin) if len(node) else np.zeros(0, np.uint64)
        taken = np.zeros(2 * len(node) // DIGITS + 1, np.uint64)
        place = np.zeros(len(begin), np.int64)
        waiting = np.argsort(-np.bitwise_count(children).astype(np.int64), kind="stable")
        for turn in range(TURNS):
            if not len(waiting):
                break
            own, shift = waiting[: len(taken)], turn % DIGITS
            block = (np.arange(len(own)) + turn * 7_919) % len(taken)
            turned = children[own] << np.uint64(shift) | children[own] >> np.uint64(-shift % DIGITS)
            fits = taken[block] & turned == 0
            taken[block[fits]] |= turned[fits]
            place[own[fits]] = block[fits] * DIGITS + shift
            waiting = np.concatenate([own[~fits], waiting[len(own) :]])
        place[waiting] = (len(taken) + np.arange(len(waiting))) * DIGITS
        self.base = np.zeros(int(node.max(initial=0)) + 1, np.int32)
        self.base[node[begin]] = place
        self.parent = np.zeros((len(taken) + len(waiting)) * DIGITS, np.int32)
        self.child = np.zeros(len(self.parent), np.int32)
        slot = self.slots(node, digit)
        self.parent[slot], self.child[slot] = node, child

    def slots(self, node: np.ndarray, digit: np.ndarray) -> np.ndarray:
        base = self.base[node]
        return base & -DIGITS | base + digit & DIGITS - 1


class Trie:
    """Double-array trie from two neighbouring states to the state of the longer phrase; 0 is no phrase.

    The second state is read digit by digit, so no node has more than DIGITS children.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray, state: np.ndarray):
        self.shifts = range(max(0, int(second.max(initial=0)).bit_length() - 1) // DIGIT_BITS * DIGIT_BITS, -1, -DIGIT_BITS)
        self.levels = []
        for shift in self.shifts:
            digit, child = second >> shift & DIGITS - 1, state
            if shift:
                _, once, child = np.unique(first << DIGIT_BITS | digit, return_index=True, return_inverse=True)
                child += 1
                self.levels.append(Branches(first[once], digit[once], child[once]))
                first = child
            else:
                self.levels.append(Branches(first, digit, child))

    def advance(self, states: np.ndarray) -> np.ndarray:
        """The phrase one word longer that begins at each position, or 0."""
        out = np.zeros(len(states), np.int32)
        known = (states[:-1] > 0) & (states[:-1] < len(self.levels[0].base)) & (states[1:] > 0) & (states[1:] >> self.shifts[0] < DIGITS)
        at = np.flatnonzero(known)
        node, second = states[at], states[at + 1]
        for shift, level in zip(self.shifts, self.levels):
            slot = level.slots(node, second >> shift & DIGITS - 1)
            hit = level.parent[slot] == node
            at, second, node = at[hit], second[hit], level.child[slot[hit]]
        out[at] = node
        return out


def count_candidates(batches: Batches) -> Batches:
    """(first, second, n) of neighbouring states, summed over as much of the task as fits in memory."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def sums() -> pa.RecordBatch:
        key, own = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        n = np.bincount(own, weights=np.concatenate([n for _, n in held])).astype(np.int64)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in ((key >> 32).astype(np.int32), key.astype(np.int32), n)], ["first", "second", "n"])

    for batch in batches:
        for row in batch.column(0):
            states = np.frombuffer(row.as_buffer(), np.int32).astype(np.int64)
            both = (states[:-1] > 0) & (states[1:] > 0)
            held.append(np.unique(states[:-1][both] << 32 | states[1:][both], return_counts=True))
            if sum(len(k) for k, _ in held) > HELD:
                yield sums()
    if held:
        yield sums()


def numbered(rows: DataFrame, keys: list[str], size: int) -> tuple[DataFrame, int]:
    """``rows`` with a ``state`` from 1 on, unique and nearly gapless, and a ``shard`` of about PHRASES_PER_TRIE rows; the number of shards."""
    shards = max(1, math.ceil(size / PHRASES_PER_TRIE))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64(*keys), F.lit(shards)).cast("int"))
    place = F.row_number().over(Window.partitionBy("shard").orderBy(*keys))
    return dealt.withColumn("state", ((place - 1) * shards + F.col("shard") + 1).cast("int")), shards


def coded_texts(texts: DataFrame, vocabulary: DataFrame, shards: int) -> DataFrame:
    """Texts as states of single words, in one binary column of 32-bit numbers; other words and piece ends are 0."""

    def coder(known: dict[str, tuple[pa.Array, np.ndarray]]) -> Callable[[Batches], Batches]:
        def code(batches: Batches) -> Batches:
            for lang, part in texts_by_language(batches):
                words = words_in(part).dictionary_encode()
                states = np.zeros(len(words.dictionary), np.int32)
                if lang in known:
                    found = pc.index_in(words.dictionary, value_set=known[lang][0])
                    at = pc.fill_null(found, -1).to_numpy()
                    states[at >= 0] = known[lang][1][at[at >= 0]]
                yield pa.RecordBatch.from_arrays([pa.array([states[words.indices.to_numpy()].tobytes()], pa.binary())], ["states"])

        return code

    def dictionary(shard: int) -> dict[str, tuple[pa.Array, np.ndarray]]:
        rows = vocabulary.where(F.col("shard") == shard).select("lang", "word", "state").toArrow()
        langs = rows["lang"].combine_chunks()
        by_lang = {lang: rows.filter(pc.equal(langs, lang)) for lang in langs.unique().to_pylist()}
        return {lang: (own["word"].combine_chunks(), own["state"].to_numpy()) for lang, own in by_lang.items()}

    if shards == 1:
        return texts.mapInArrow(coder(dictionary(0)), "states binary")
    # A larger vocabulary is applied part by part to the same slices, whose states are then added up.
    parts = [
        texts.mapInArrow(coder(dictionary(shard)), "states binary").select(F.monotonically_increasing_id().alias("slice"), "states")
        for shard in range(shards)
    ]
    return merged_states(parts)


def merged_states(parts: list[DataFrame]) -> DataFrame:
    """States of the same slices under several dictionaries: at most one is not 0 at each position."""

    def add(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.column(0):
                total = sum(np.frombuffer(part.as_buffer(), np.int32) for part in row.values)
                yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.int32).tobytes()], pa.binary())], ["states"])

    together = reduce(DataFrame.unionByName, parts).groupBy("slice").agg(F.collect_list("states").alias("parts"))
    return together.select("parts").mapInArrow(add, "states binary")


def without_gaps(states: np.ndarray) -> np.ndarray:
    """Each run of zeros as a single one: neighbours stay neighbours, and later levels are as small as what is left."""
    return states[(states > 0) | (np.append(0, states[:-1]) > 0)]


def advanced(states: DataFrame, phrases: DataFrame, shards: int) -> DataFrame:
    """Every position's state moved on by one word. Positions where no phrase begins are joined into one."""

    def mover(trie: Trie, last: bool) -> Callable[[Batches], Batches]:
        def move(batches: Batches) -> Batches:
            for batch in batches:
                for earlier, so_far in zip(batch.column(0), batch.column(1)):
                    found = trie.advance(np.frombuffer(earlier.as_buffer(), np.int32))
                    if len(so_far.as_buffer()):
                        found += np.frombuffer(so_far.as_buffer(), np.int32)
                    both = (b"", without_gaps(found).tobytes()) if last else (earlier.as_py(), found.tobytes())
                    yield pa.RecordBatch.from_arrays([pa.array([value], pa.binary()) for value in both], ["earlier", "states"])

        return move

    out = states.select(F.col("states").alias("earlier"), F.lit(b"").alias("states"))
    for shard in range(shards):
        rows = phrases.where(F.col("shard") == shard).select("first", "second", "state").toArrow()
        trie = Trie(*(rows[c].to_numpy().astype(np.int64) for c in rows.column_names))
        out = out.mapInArrow(mover(trie, shard == shards - 1), "earlier binary, states binary")
    return out.select("states")


def frequent_phrases(
    docs: DataFrame, made: list[str], lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT, longest: int = LONGEST
) -> tuple[list[DataFrame], DataFrame]:
    """Frequent phrases of each length from one word on, and the number of words per language.

    A phrase has its ``lang``, ``words``, count ``n``, the counts of its first
    1, 2, ... words as ``heads`` and of its last 1, 2, ... words as ``tails``,
    and the states of its parts without the last and without the first word.
    Tables are stored in folders noted in ``made``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    counted = texts.mapInArrow(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counted = materialize(spark, counted.where((F.col("n") >= min_count) | F.col("word").isNull()), "words", made)
    totals, words = counted.where("word is null").select("lang", F.col("n").alias("total")), counted.where("word is not null")
    size = words.count()
    vocabulary, shards = numbered(words, ["lang", "word"], size)
    vocabulary = materialize(spark, vocabulary, "vocabulary", made)
    counts = F.array("n")
    levels = [vocabulary.select("state", "lang", F.array("word").alias("words"), "n", counts.alias("heads"), counts.alias("tails"))]
    states = coded_texts(texts, vocabulary, shards) if size else None
    while size and len(levels) < longest:
        states = materialize(spark, states, "states", made)
        found = states.mapInArrow(count_candidates, "first int, second int, n long").groupBy("first", "second").agg(F.sum("n").alias("n"))
        found = materialize(spark, found.where(F.col("n") >= min_count), "phrases", made)
        size = found.count()
        phrases, shards = numbered(found, ["first", "second"], size)
        phrases = materialize(spark, phrases, "phrases", made)
        start = levels[-1].select(F.col("state").alias("first"), "lang", F.col("words").alias("start"), F.col("heads").alias("before"))
        end = levels[-1].select(F.col("state").alias("second"), F.element_at("words", -1).alias("last"), F.col("tails").alias("after"))
        described = phrases.join(start, "first").join(end, "second").select(
            "state",
            "lang",
            F.array_append("start", F.col("last")).alias("words"),
            "n",
            F.array_append("before", F.col("n")).alias("heads"),
            F.array_append("after", F.col("n")).alias("tails"),
            "first",
            "second",
        )
        levels.append(materialize(spark, described, "phrases", made))
        if size and len(levels) < longest:
            states = advanced(states, phrases, shards)
    return levels, totals


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases with ``l``, ``r`` and ``score`` of the cut at which they hold together least (the first such cut).

    The arithmetic is exact: products are decimals of up to 38 digits.
    """
    wide = "cast({} as decimal(38, 0))"
    score = f"cast(({wide.format('1000 * n')} * {wide.format('total')}) div ({wide.format('heads[k - 1]')} * {wide.format('tails[size(words) - k - 1]')}) as bigint)"
    cut = f"named_struct('score', {score}, 'k', k, 'l', heads[k - 1], 'r', tails[size(words) - k - 1])"
    cuts = F.expr(f"array_min(transform(sequence(1, size(words) - 1), k -> {cut}))")
    return phrases.join(totals, "lang").withColumn("cut", cuts).select("*", "cut.l", "cut.r", "cut.score")


def collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words of
    the language. A phrase that never occurs outside a longer frequent one is
    left out. Ties go to the larger ``a``, then to the phrase that sorts first.
    Null texts are empty and a null language is ``und``; repeated rows count
    each time; an empty table gives no rows.
    """
    spark = docs.sparkSession
    with staging(spark) as made:
        levels, totals = frequent_phrases(docs, made, lang_col, text_col, min_count, longest)
        ranked = []
        for level, longer in zip(levels[1:], [*levels[2:], None]):
            if longer is not None:
                parts = longer.select(F.explode(F.array("first", "second")).alias("state"), F.col("n").alias("inside"))
                always = parts.groupBy("state").agg(F.max("inside").alias("inside"))
                level = level.join(always, "state", "left").where("inside is null or inside < n")
            ranked.append(scored(level, totals).select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"))
        if not ranked:
            return spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
        order = [F.desc("score"), F.desc("a"), "phrase"]
        part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
        best = reduce(DataFrame.unionByName, ranked).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
        best = best.withColumn("rank", rank).where(F.col("rank") <= top)
        return materialize(spark, best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"), "collocations")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of each language in ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
