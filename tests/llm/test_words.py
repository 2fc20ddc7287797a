"""Collocations, packed sequences and spelling variants against plain versions of their rules. All texts are made up."""

from __future__ import annotations

import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from platescope.llm import collocations, packing, secrets

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, lang string, n long, word string, score string"


def documents(spark, texts, langs=("en",)):
    """Rows with columns whose names the operators use themselves, one row without an id and one repeated row."""
    rows = [(i, text, langs[i % len(langs)], 0, "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], langs[0], 0, "x", "y"), rows[-1]], COLUMNS)


def sentences(seed: int, count: int, words: str = "a b c d e f") -> list[str]:
    draw = np.random.default_rng(seed)
    names = np.array(words.split())
    return [" ".join(draw.choice(names, int(draw.integers(1, 30)), p=(p := 0.5 ** np.arange(len(names))) / p.sum())) for _ in range(count)]


def plain_collocations(rows, least: int, top: int) -> list[tuple]:
    found, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            own = found.setdefault(lang, Counter())
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inner:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p, -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("per_trie", [collocations.PHRASES_PER_TRIE, 3])
def test_collocations_equal_a_plain_count(spark, monkeypatch, per_trie):
    monkeypatch.setattr(collocations, "PHRASES_PER_TRIE", per_trie)
    texts = [*sentences(1, 60), "A B\tC. a b,c\x0bd  e", None, "", "...", "b " * 5_000, "É é É"]
    docs = documents(spark, texts, ("en", None, "fr"))
    want = plain_collocations([(r.lang, r.text) for r in docs.collect()], 6, 40)
    got = sorted(map(tuple, collocations.collocations(docs, min_count=6, top=40).collect()))
    assert got == want and len({len(row[2].split()) for row in got}) > 2


def test_no_collocations(spark):
    docs = documents(spark, ["one two three"])
    assert collocations.collocations(docs).collect() == []
    assert collocations.collocations(docs.where("false"), min_count=1).collect() == []


def test_trie_finds_its_phrases_and_no_others():
    draw = np.random.default_rng(5)
    pairs = np.unique(draw.integers(1, 60, (900, 2)), axis=0)
    state = np.arange(1, len(pairs) + 1)
    trie = collocations.Trie(pairs[:, 0], pairs[:, 1], state)
    known = {tuple(p): s for p, s in zip(pairs.tolist(), state.tolist())}
    text = draw.integers(0, 80, 20_000).astype(np.int32)
    assert trie.advance(text).tolist() == [known.get(p, 0) for p in zip(text.tolist(), text[1:].tolist())] + [0]


def test_trie_of_many_phrases_is_built_in_little_time():
    draw = np.random.default_rng(6)
    pairs = np.unique((60_000 ** draw.random((600_000, 2))).astype(np.int64), axis=0)  # few words begin most phrases
    start = time.process_time()
    trie = collocations.Trie(pairs[:, 0], pairs[:, 1], np.arange(1, len(pairs) + 1))
    assert time.process_time() - start < 5
    assert trie.advance(pairs.astype(np.int32).ravel())[::2].tolist() == list(range(1, len(pairs) + 1))


def test_later_levels_hold_no_runs_of_gaps(spark):
    texts = spark.createDataFrame([(np.array([1, 2, 0, 3, 3, 3, 1, 2, 1, 2], np.int32).tobytes(),)], "states binary")
    phrases = spark.createDataFrame([(1, 2, 7, 0), (2, 1, 8, 1)], "first int, second int, state int, shard int")
    (row,) = collocations.advanced(texts, phrases, 2).collect()
    assert np.frombuffer(row.states, np.int32).tolist() == [7, 0, 7, 8, 7, 0]


@pytest.mark.parametrize("length", [1, 2, 3, 4095, 4096, 4097, 12_289])
def test_pieces_are_powers_of_two_without_gaps(length):
    cut = list(packing.pieces(length))
    assert [start for start, _ in cut] == [sum(size for _, size in cut[:i]) for i in range(len(cut))]
    assert sum(size for _, size in cut) == length
    assert all(size & (size - 1) == 0 and size <= 4096 for _, size in cut)


def test_words_learnt_together_have_the_tokens_of_the_whole_text():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    tokenizer.encode_special_tokens = True
    encode, pick = packing.text_encoder(packing.default_vocabulary()), np.random.default_rng(12)
    # Made-up texts of letters, marks and spaces that change when lower-cased or composed.
    signs = [*"abDEé'.,!&<|>ß \u0130ıſ漢١2½ª\u0301\u0345\u200d\t\n\x1c\x85\xa0\0Σ", "'s", "'ll", "</w>", "<|endoftext|>"]
    texts = ["".join(pick.choice(signs, size)) for size in pick.integers(0, 40, 5_000)]
    for text, ids in zip(texts, encode(pa.array(texts))):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_packed_tokens_are_those_of_the_whole_text(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = ["It's  a TEST\n\nof 42 things here ́x", None, "", " ", "Grüße, 世界! <|endoftext|> don't", "word " * 9_000]
    docs = documents(spark, texts)
    packed = packing.pack(docs, packing.default_vocabulary())
    rows = packed.collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts[:-1]):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.DOCUMENT_END]
        assert {r.doc_tokens for r in own} == {len(ids)}
    assert sum(r.length for r in rows if r.doc_id == len(texts) - 1) == 2 * 9_001  # the repeated row
    packing.write_buckets(packed, str(tmp_path / "buckets"))
    stored = spark.read.parquet(str(tmp_path / "buckets")).select("length", "tokens").collect()
    assert sorted((r.length, bytes(r.tokens)) for r in stored) == sorted((r.length, bytes(r.tokens)) for r in rows)
    assert packing.pack(docs.where("false"), packing.default_vocabulary()).collect() == []


def one_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("line", ["MIT/////AgAA", "MIIEpAIBAAKC", secrets.SSH_OPENING + "AAAA"])
def test_many_lines_that_look_like_keys_take_little_time(line):
    text = (line + "\n") * (1_000_000 // len(line))
    start = time.process_time()
    assert list(secrets.confirmed_spans(text)) == []
    assert time.process_time() - start < 3
