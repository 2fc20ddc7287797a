"""Language of every word, and of whole texts, by a linear-chain conditional random field.

A word's scores come from its affixes and character n-grams (hashed) and from
a lexicon of frequent words; learned transitions between the languages of
neighbouring words carry context. The forward-backward algorithm gives each
word's probabilities, also where a text switches languages; a text has the
language that most of its words are expected to have.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from platescope.llm.batches import map_texts
from platescope.sources.tables import read_table

UNDETERMINED = "und"
NGRAM_BUCKETS = 1 << 16
LONGEST_NGRAM = 4
LEXICON_WORDS = 8_000
# The model is fitted on at most this many labelled texts per language, none longer than this.
TRAINING_TEXTS = 200
TRAINING_CHARS = 20_000
# Training chains: words per chain, chains per language, gradient steps.
CHAIN = 32
CHAINS = 1_000
STEPS = 30
# Words per block of the forward-backward passes.
BLOCK = 128


@dataclass
class Tagger:
    """Languages, feature weights (feature x language), and transition and initial probabilities."""

    labels: list[str]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray
    initial: np.ndarray


def word_features(words: pa.Array, lexicon: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word, feature) pairs: every n-gram of the marked word, affixes included, and its lexicon entry."""
    marked = pc.binary_join_element_wise("\x02", words, "\x03", "")
    sizes = pc.utf8_length(marked).to_numpy(zero_copy_only=False)
    letters = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), sizes)
    at = pc.index_in(words, value_set=lexicon).to_numpy(zero_copy_only=False)
    known = np.flatnonzero(~np.isnan(at.astype(float)))
    owners, features = [known], [NGRAM_BUCKETS + at[known].astype(np.int64)]
    mixed = np.zeros(len(letters), np.uint64)
    for n in range(1, min(LONGEST_NGRAM, len(letters)) + 1):
        mixed = mixed[: len(letters) - n + 1] * np.uint64(0x100000001B3) + letters[n - 1 :] + np.uint64(n)
        whole = word[: len(mixed)] == word[n - 1 :]
        owners.append(word[: len(mixed)][whole])
        spread = (mixed[whole] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
        features.append(spread.astype(np.int64))
    return np.concatenate(owners), np.concatenate(features)


def scores(pairs: tuple[np.ndarray, np.ndarray], words: int, weights: np.ndarray) -> np.ndarray:
    """Each word's likelihood per language up to a factor."""
    owner, feature = pairs
    total = np.stack([np.bincount(owner, column[feature], words) for column in weights.T], axis=1)
    return np.exp(total - total.max(axis=1, keepdims=True)) if words else total


def _scaled(x: np.ndarray, axis) -> np.ndarray:
    return x / x.sum(axis=axis, keepdims=True)


def posteriors(
    emitted: np.ndarray, first: np.ndarray, transitions: np.ndarray, initial: np.ndarray, moves: np.ndarray | None = None
) -> np.ndarray:
    """Probability of each language at each word of chains laid end to end.

    With ``moves``, the expected number of moves between languages is added to it. ``first`` marks the words that begin a chain. The row of words is cut into
    blocks that are worked on side by side: a first pass finds what each block
    does to any vector that enters it, so the result is exact however long a
    chain is.
    """
    words, labels = emitted.shape
    blocks = -(-words // BLOCK)
    padding = blocks * BLOCK - words
    e = np.concatenate([emitted, np.ones((padding, labels))]).reshape(blocks, BLOCK, labels)
    new = np.concatenate([first, np.ones(padding, bool)]).reshape(blocks, BLOCK)

    def step(vectors: np.ndarray, t: int) -> np.ndarray:
        moved = np.where(new[:, t, None, None], vectors.sum(axis=2, keepdims=True) * initial, vectors @ transitions)
        return moved * e[:, t, None, :]

    through = np.broadcast_to(np.eye(labels), (blocks, labels, labels))
    for t in range(BLOCK):
        through = _scaled(step(through, t), (1, 2))
    entering, leaving = np.full((blocks, labels), 1 / labels), np.full((blocks, labels), 1 / labels)
    for b in range(1, blocks):
        v = entering[b - 1] @ through[b - 1]
        entering[b] = v / v.sum()
    for b in range(blocks - 2, -1, -1):
        v = through[b + 1] @ leaving[b + 1]
        leaving[b] = v / v.sum()

    ahead, forward = np.empty_like(e), entering[:, None, :]
    for t in range(BLOCK):
        forward = _scaled(step(forward, t), 2)
        ahead[:, t] = forward[:, 0]
    backward = leaving
    for t in range(BLOCK - 1, -1, -1):
        arriving = backward * e[:, t]
        if moves is not None:
            before = ahead[:, t - 1] if t else entering
            both = _scaled(before[:, :, None] * transitions * arriving[:, None, :], (1, 2))
            moves += both[~new[:, t]].sum(axis=0)
        ahead[:, t] *= backward
        backward = _scaled(np.where(new[:, t, None], (arriving @ initial)[:, None], arriving @ transitions.T), 1)
    return _scaled(ahead.reshape(-1, labels)[:words], 1)


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words of lower-cased texts: numbers into the distinct words, those words, and words per text."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    coded = pc.dictionary_encode(split.flatten())
    return coded.indices.to_numpy(), coded.dictionary, pc.list_value_length(split).to_numpy()


def fit(texts: list[str], languages: list[str]) -> Tagger:
    """Fit a tagger on whole texts of one language each.

    Chains are spliced from pieces of different texts, so that the transitions
    learn to stay within a language and yet to follow a switch.
    """
    labels = sorted(set(languages))
    number, words, sizes = words_of(pa.array(texts, pa.string()))
    truth = np.repeat([labels.index(x) for x in languages], sizes)
    common = np.argsort(-np.bincount(number, minlength=len(words)), kind="stable")[:LEXICON_WORDS]
    lexicon = words.take(pa.array(common))
    pairs = word_features(words, lexicon)

    pick = np.random.default_rng(7)
    by_label = [np.flatnonzero(truth == i) for i in range(len(labels))]
    at = np.empty((CHAINS * len(labels), CHAIN), np.int64)
    for chain in at:
        cut = pick.integers(1, CHAIN) if pick.random() < 0.5 else CHAIN
        for part in (slice(0, cut), slice(cut, CHAIN)):
            own = by_label[pick.integers(len(labels))]
            chain[part] = own[(pick.integers(len(own)) + np.arange(CHAIN)[part]) % len(own)]
    seen, gold = number[at].ravel(), truth[at]
    first = np.zeros(at.shape, bool)
    first[:, 0] = True

    target = np.eye(len(labels))[gold.ravel()]
    observed = np.zeros((len(labels), len(labels)))
    np.add.at(observed, (gold[:, :-1].ravel(), gold[:, 1:].ravel()), 1)
    even = np.full(len(labels), 1 / len(labels))
    model = Tagger(labels, lexicon, np.zeros((NGRAM_BUCKETS + len(lexicon), len(labels))), np.ones_like(observed), even)
    mean, spread = np.zeros_like(model.weights), np.zeros_like(model.weights)
    owner, feature = pairs
    for n in range(1, STEPS + 1):
        expected = np.zeros_like(observed)
        emitted = scores(pairs, len(words), model.weights)[seen]
        error = target - posteriors(emitted, first.ravel(), model.transitions, even, expected)
        # Scaling steps for the few transitions, adaptive gradient steps for the many feature weights.
        model.transitions = model.transitions * np.sqrt((observed + 1) / (expected + 1))
        per_word = np.stack([np.bincount(seen, column, len(words)) for column in error.T], axis=1)
        slope = np.stack([np.bincount(feature, column[owner], len(model.weights)) for column in per_word.T], axis=1)
        slope = slope / len(seen) - 1e-7 * model.weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        model.weights = model.weights + 0.05 * (mean / (1 - 0.9**n)) / (np.sqrt(spread / (1 - 0.99**n)) + 1e-8)
    return model


def identify(model: Tagger, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Language and its share of the expected words for each text; only words with letters count."""
    number, words, sizes = words_of(texts)
    lettered = pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)[number]
    first = np.zeros(len(number), bool)
    starts = np.cumsum(sizes) - sizes
    first[starts] = True
    emitted = scores(word_features(words, model.lexicon), len(words), model.weights)[number]
    share = np.add.reduceat(posteriors(emitted, first, model.transitions, model.initial) * lettered[:, None], starts)
    counted = np.add.reduceat(lettered.astype(float), starts)
    best = share.argmax(axis=1)
    score = share[np.arange(len(best)), best] / np.maximum(counted, 1)
    named = np.where(counted > 0, np.array(model.labels, object)[best], UNDETERMINED)
    return pa.array(named, pa.string()), pa.array(np.clip(score, 0, 1))


def tag_words(model: Tagger, text: str) -> list[tuple[str, str]]:
    """Each word of a text with its most probable language, for texts that switch between languages."""
    number, words, _ = words_of(pa.array([text]))
    first = np.arange(len(number)) == 0
    emitted = scores(word_features(words, model.lexicon), len(words), model.weights)[number]
    best = posteriors(emitted, first, model.transitions, model.initial).argmax(axis=1)
    return [(word, model.labels[i]) for word, i in zip(words.take(pa.array(number)).to_pylist(), best)]


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Tagger | None:
    """Fit a tagger on up to TRAINING_TEXTS texts of each language, chosen by a hash of their id.

    Rows without id, language or letters teach nothing; None if no row is left.
    """
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= TRAINING_CHARS)
    )
    ids = rows.select("id", "lang").withColumn("rank", F.row_number().over(chosen)).where(F.col("rank") <= TRAINING_TEXTS)
    sample = rows.join(ids.select("id").distinct(), "id").select("text", "lang").orderBy("lang", "text").toPandas()
    return fit(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None


def identify_languages(docs: DataFrame, model: Tagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with ``lang_pred`` and ``score``, the expected share of its words in that language.

    Null, empty and letterless texts are ``und`` with score 0; repeated rows
    get equal results; an empty table gives no rows. Without a model every text is ``und``.
    """
    if model is None:
        return docs.select(id_col, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return map_texts(docs, id_col, text_col, lambda: lambda texts: list(identify(model, texts)), fields)


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of their id, is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from the rows that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~is_held_out()))
    return identify_languages(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
