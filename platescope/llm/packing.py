"""Training sequences without padding: each document is split into pieces whose lengths are powers of two.

The pieces of a document follow the binary digits of its length, longest
first, so every token lies in one piece and nothing is padded. A piece is a
sequence of its own: no sequence mixes documents. Pieces of equal length form a
bucket, from which batches are drawn.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from platescope.llm.batches import ship_package, slices
from platescope.sources.tables import read_table

LONGEST = 4096
DOCUMENT_END = 2
VOCABULARY_FILE = "word_bpe_49k.json"
# Words that a process remembers before it starts anew.
REMEMBERED = 1_000_000
# New words that are tokenized as one text.
WORDS_PER_TEXT = 1_000
# How the vocabulary spells the end of a word.
WORD_END = "</w>"
ID_BYTES = 4


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> Callable[[pa.Array], list[bytes]]:
    """A function from texts to their token ids as little-endian 32-bit numbers.

    The vocabulary ignores case, and its tokens never reach across white space
    or from a letter into a mark, so each word is tokenized once, without the
    marks after it, and remembered, also for later tasks of the same process.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core: further threads only wait for it
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    closing = np.zeros(tokenizer.get_vocab_size(), bool)  # tokens that end a run of letters, of marks or a digit
    closing[[number for token, number in tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
    seen: dict[str, bytes] = {"": b""}

    def tokenize(texts: list[str]) -> Iterator[np.ndarray]:
        return (np.array(found.ids, "<u4") for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def learn(words: set[str]) -> None:
        new = words.difference(seen)
        letters = [word for word in new if word.isalpha()]
        groups = [letters[i : i + WORDS_PER_TEXT] for i in range(0, len(letters), WORDS_PER_TEXT)]
        for group, ids in zip(groups, tokenize([" ".join(group) for group in groups])):
            ends = ID_BYTES * (np.flatnonzero(closing[ids]) + 1)
            if len(ends) == len(group):  # otherwise one of them consists of several runs
                own = ids.tobytes()
                seen.update((word, own[start:end]) for word, start, end in zip(group, [0, *ends.tolist()], ends.tolist()))
        rest = list(new.difference(seen))
        seen.update((word, ids.tobytes()) for word, ids in zip(rest, tokenize(rest)))

    def encode(texts: pa.Array) -> list[bytes]:
        if len(seen) > REMEMBERED:
            seen.clear()
            seen[""] = b""
        words = [text.split(" ") for text in pc.replace_substring(pc.ascii_lower(texts), "\n", " ").to_pylist()]
        new = set().union(*words).difference(seen)
        stems = {word: stem for word in new if (stem := word.rstrip(punctuation)) != word and stem.lower().isalpha()}
        marks = {word: word[len(stem) :] for word, stem in stems.items()}
        learn(new.difference(stems).union(stems.values(), marks.values()))
        seen.update((word, seen[stem] + seen[marks[word]]) for word, stem in stems.items())
        return [b"".join(map(seen.__getitem__, own)) for own in words]

    return encode


def pieces(length: int, longest: int = LONGEST) -> Iterator[tuple[int, int]]:
    """Start and length of the pieces of ``length`` tokens: whole ``longest`` ones, then the binary digits of the rest."""
    start, size = 0, longest
    while start < length:
        while size > length - start:
            size //= 2
        yield start, size
        start += size


def pack(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", longest: int = LONGEST, end_id: int = DOCUMENT_END
) -> DataFrame:
    """One row per piece: id, start, length, tokens, doc_tokens, sequence_id, offset.

    ``tokens`` are the piece's ids as little-endian 32-bit numbers, the
    document's last one being ``end_id``; ``length`` names the bucket. ``longest``
    is a power of two. Null and empty texts consist of ``end_id`` alone; repeated
    rows and rows without an id are packed like any other; an empty table gives
    no rows. Only the two named columns are read.
    """
    pair = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    fields = [StructField(name, LongType()) for name in ("start", "length", "doc_tokens")]
    schema = StructType([StructField(id_col, pair.schema["key"].dataType), *fields, StructField("tokens", BinaryType())])
    end = np.array([end_id], "<u4").tobytes()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary)
        for batch in batches:
            for at, count in slices(pc.binary_length(batch.column(1))):
                rows, tokens = [], []
                for row, ids in enumerate(encode(batch.column(1).slice(at, count))):
                    ids += end
                    total = len(ids) // ID_BYTES
                    for start, length in pieces(total, longest):
                        rows.append((at + row, start, length, total))
                        tokens.append(ids[ID_BYTES * start : ID_BYTES * (start + length)])
                row, *numbers = (pa.array(column, pa.int64()) for column in zip(*rows))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(row), *numbers, pa.array(tokens, pa.binary())], names=schema.names)

    ship_package(docs.sparkSession)
    packed = pair.mapInArrow(split, schema)
    return packed.select(
        id_col, "start", "length", "tokens", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, so that a batch is read from sequences of one length.

    Rows stay in the task that packed them: each writes one file per length.
    """
    packed.write.partitionBy("length").parquet(path)


def default_vocabulary() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def document_sequences(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every piece of every row of ``documents`` and its place, with a checksum of its tokens."""
    packed = pack(read_table(spark, tables_dir, "documents"), vocabulary or default_vocabulary())
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
