"""Corpus operators on small made-up documents, odd rows included, against brute force or exact round trips."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from platescope.llm import bpe, decontamination, exact_dedup, language_id, personal_data, secrets, simhash, token_rollups

LONG = "lorem ipsum dolor " * 40_000
# Nulls, an empty text, a repeated row, ties, white-space variants and a very long text.
ROWS = [
    (5, "one  two\tthree", "en"),
    (2, "one two three", "en"),
    (2, "one two three", "en"),
    (None, "one two three", None),
    (7, None, "en"),
    (8, "", None),
    (9, LONG, "la"),
    (None, "no id here", "en"),
]
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def docs(spark):
    # Further columns whose names clash with those the operators use.
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({c: F.lit("x") for c in ("id", "digest", "code", "spans", "key", "source")})


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.ByteBPE.load(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def test_exact_duplicates(docs):
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {(5, 2, 4, False), (2, 2, 4, True), (None, 2, 4, False), (7, 7, 2, True), (8, 7, 2, False), (9, 9, 1, True), (None, None, 1, True)}
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_exact_duplicates_match_brute_force(spark, tables_root):
    """Each batch after the first meets an index that already holds copies of its texts."""
    table = spark.read.parquet(os.path.join(tables_root, "sf0.001", "documents.parquet"))
    table = table.unionByName(table.withColumns({"doc_id": F.col("doc_id") + 100_000, "text": F.concat(F.regexp_replace("text", " ", "\t "), F.lit("\n\n"))}))
    table = table.unionByName(table.where("doc_id % 3 = 0").withColumn("doc_id", F.col("doc_id") + 500_000))
    groups = {}
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in table.collect()]
    for doc_id, text in rows:
        groups.setdefault(text, []).append(doc_id)
    want = {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(table).collect()} == want


def test_index_inserts_deletes_and_grows(spark, scratch_dir):
    index = exact_dedup.DigestIndex(spark, scratch_dir)

    def rows(ids):
        return spark.createDataFrame([(i,) for i in ids], "id long").select("id", exact_dedup.text_digest((F.col("id") % 100).cast("string")).alias("digest"))

    index.insert(rows(range(50, 150)))
    index.insert(rows(range(150, 250)))
    live = index.entries().collect()
    assert len(live) == 100 and {r.copies for r in live} == {2} and {r.keep_id for r in live} == set(range(50, 150))
    index.delete(rows(range(50, 100)))
    index.delete(rows(range(150, 200)))
    assert {r.keep_id for r in index.entries().collect()} == set(range(100, 150))
    index.insert(rows([360]))
    assert 360 in {r.keep_id for r in index.entries().collect()}


def test_withdrawing_only_the_kept_copy(spark, scratch_dir):
    index = exact_dedup.DigestIndex(spark, scratch_dir)

    def rows(*ids):
        table = spark.createDataFrame([(i,) for i in ids], "id long")
        return table.select("id", exact_dedup.text_digest(F.lit("one text")).alias("digest"))

    def state():
        return [(r.keep_id, r.copies) for r in index.entries().collect()]

    index.insert(rows(1, 5, None))
    index.insert(rows(3))
    index.delete(rows(1, 99))
    assert state() == [(3, 3)]
    fresh = spark.createDataFrame([(7, "one text")], "doc_id long, text string")
    assert [(r.keep_id, r.kept) for r in exact_dedup.exact_duplicates(fresh, index=index).collect()] == [(3, False)]
    index.delete(rows(3, 5, 7))
    assert state() == [(None, 1)]
    index.delete(rows(None, None))
    assert state() == []
    index.insert(rows(99))
    assert state() == [(99, 1)]


def test_cuckoo_filter_overflows_and_is_rebuilt():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 5_000).astype(np.uint64)
    assert not exact_dedup.CuckooFilter(64).add(hashes)
    full = exact_dedup.CuckooFilter.holding(hashes)
    assert full.contains(hashes).all()
    full.remove(hashes[:2_500])
    assert full.contains(hashes[2_500:]).all() and full.contains(hashes[:2_500]).mean() < 0.01


def test_vantage_tree_finds_every_pair():
    pick = np.random.default_rng(2)
    codes = pick.integers(0, 1 << 63, 300).astype(np.uint64)
    flipped = codes ^ (np.uint64(1) << pick.integers(0, 64, 300).astype(np.uint64)) ^ (np.uint64(1) << pick.integers(0, 64, 300).astype(np.uint64))
    for levels in (1, 2, 5, 8):
        tree = simhash.VantageTree(codes[:50], levels, 2)
        for a, b in ((codes, flipped), (flipped, codes)):
            at, shards = tree.reachable(a)
            reach = set(zip(at.tolist(), shards.tolist()))
            upward = tree.home(b) >= tree.home(a)
            assert all((i, shard) in reach for i, shard in enumerate(tree.home(b).tolist()) if upward[i])


def test_near_duplicates_match_brute_force(spark, docs):
    near = [(100 + i, " ".join(f"word{j}" for j in range(400)) + f" end{i}", "en") for i in range(12)]
    table = docs.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(near, SCHEMA))
    rows = simhash.near_duplicates(table).collect()
    codes = [int(r.fingerprint, 16) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    for i, row in enumerate(rows):
        ids = [r.doc_id for r, g in zip(rows, group) if g == group[i] and r.doc_id is not None]
        assert row.component_id == (min(ids) if ids else None)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_secrets_are_confirmed_by_structure(spark):
    def der(tag: int, *parts: bytes) -> bytes:
        body = b"".join(parts)
        return bytes([tag]) + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")) + body

    # Made-up key material: the structure of a key around zero bytes.
    key = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x86")), der(4, bytes(150)))
    token = ".".join(base64.urlsafe_b64encode(json.dumps(p).encode()).decode().rstrip("=") for p in ({"alg": "HS256"}, {"sub": "made up"})) + ".c2ln"
    texts = ["é " + base64.b64encode(key).decode(), key.hex().upper(), "see " + token, base64.b64encode(key[:-1] + b"xx").decode(), "password: short", 'api_key = "abcdefghijkl"', None, ""]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(r.n_key, r.n_signed, r.n_assign) for r in found] == [(1, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 0), (0, 0, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0)]
    assert found[0].spans == f"key:2:{len(texts[0])}"


def test_encoded_keys_end_where_they_say():
    # Made-up key material: the structure of an Ed25519 key and of longer keys around zero bytes.
    short = base64.b64encode(b"\x30\x2e\x02\x01\x00\x30\x05\x06\x03\x2b\x65\x70\x04\x22\x04\x20" + bytes(32)).decode()
    long = base64.b64encode(b"\x30\x81\x9f\x02\x01\x00\x30\x04\x06\x02\x2a\x86\x04\x81\x93" + bytes(147)).decode()
    parts = [b"none", b"none", b"", None, bytes(51), bytes(136)]
    ssh = base64.b64encode(b"openssh-key-v1\0" + b"".join(b"\0\0\0\1" if p is None else len(p).to_bytes(4, "big") + p for p in parts)).decode()
    assert len(short) == 64 and "=" not in short + long
    for key in (short, long, ssh):
        folded = [key[i : i + 64] for i in range(0, len(key), 64)]
        for fold in ("", "\n", "\r\n", "\n    ", "\\n", "\\r\\n"):
            body = fold.join(folded)
            for before, after in (("KEY=", "\nNEXT=1"), (f"-----BEGIN PRIVATE KEY-----{fold or ' '}", f"{fold or ' '}-----END PRIVATE KEY-----"), ("", "")):
                spans = [s for s in secrets.confirmed_spans(before + body + after) if s[2] == "key"]
                assert spans == [(len(before), len(before + body), "key")], (fold, before)
        assert not [*secrets.confirmed_spans(key.rstrip("=") + "AAAA")] and not [*secrets.confirmed_spans(key[:-8])]


def test_token_totals_follow_inserts_revisions_and_deletes(spark, scratch_dir):
    rollups = token_rollups.TokenRollups(spark, os.path.join(scratch_dir, "changes"))

    def counted(*rows):
        return spark.createDataFrame([(s, None, "v1", n) for s, n in rows], "source string, lang string, tokenizer string, tokens long")

    first = token_rollups.signed_changes(None, counted(("a", 10), ("a", 5), (None, 7)))
    rollups.commit("one", first)
    rollups.commit("one", first)
    rollups.commit("two/b", token_rollups.signed_changes(counted(("a", 5), (None, 7)), counted(("b", 6))))
    assert {(r.source, r.documents, r.tokens) for r in rollups.totals().collect()} == {("a", 1, 10), ("b", 1, 6)}


def test_bpe_equals_tiktoken_and_round_trips(docs, vocabulary):
    import tiktoken

    encode = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}).encode_ordinary
    own = vocabulary.encoder()
    for text in ("", "naïve 漢字 🙂🙂 don't", "a" * 3_000, "\x1c\x85\u2028 x \n\n y", "<|endoftext|>", "Ünïcödé123 ...!!"):
        assert own(text) == encode(text)
    rows = bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    assert sorted(bytes(r.decoded).decode() for r in rows) == sorted(text or "" for _, text, _ in ROWS)
    assert sorted(rows, key=str) == sorted(bpe.encode_texts(docs, vocabulary, check=True).collect(), key=str)
    assert sorted({vocabulary.place(t) for t in vocabulary.ranks}) == list(range(len(vocabulary.ranks)))


def test_language_of_words_and_texts(spark):
    # Two made-up languages that differ in their syllables.
    pick = np.random.default_rng(4)

    def text(syllables, words):
        return " ".join("".join(pick.choice(syllables, 3)) for _ in range(words))

    one, two = ["ka", "to", "mi", "ru"], ["sch", "ung", "ein", "der"]
    rows = [(i, text(one if i % 2 else two, 60), "aa" if i % 2 else "bb") for i in range(80)]
    model = language_id.train(spark.createDataFrame(rows, SCHEMA))
    tagged = language_id.tag_words(model, "katomi ruruka tomika miruto scheinder ungungder dereinsch einschung")
    assert [lang for _, lang in tagged] == ["aa"] * 4 + ["bb"] * 4
    fresh = [(1, text(one, 5_000), None), (2, text(two, 40), None), (3, None, None), (4, "12 34!", None), (None, text(one, 3), None)]
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(spark.createDataFrame(fresh, SCHEMA), model).collect()}
    assert {k: v[0] for k, v in found.items()} == {1: "aa", 2: "bb", 3: "und", 4: "und", None: "aa"}
    assert all(0 <= score <= 1 for _, score in found.values())


def test_forward_backward_equals_enumeration():
    pick = np.random.default_rng(5)
    emitted, moves, initial = pick.random((6, 2)), pick.random((2, 2)), np.array([0.3, 0.7])
    total = np.zeros((6, 2))
    for path in np.ndindex(*[2] * 6):
        p = initial[path[0]] * np.prod([emitted[i, s] for i, s in enumerate(path)]) * np.prod([moves[a, b] for a, b in zip(path, path[1:])])
        total[np.arange(6), path] += p
    first = np.arange(6 * 60) % 6 == 0  # sixty equal chains end to end, over several blocks
    found = language_id.posteriors(np.tile(emitted, (60, 1)), first, moves, initial)
    assert np.allclose(found, np.tile(total / total.sum(axis=1, keepdims=True), (60, 1)))


def test_personal_data_positions_and_rules(spark):
    # Made-up personal data: reserved domains and numbers, and a card number that only passes the check digit rule.
    texts = ["é x.y@a.example.com_z@b.example.org!", "1.2.3.256 10.0.0.1.9", "4000 0000 0000 0002, 4000 0000 0000 0003", "+1 (555) 010-0100 +12", None, "", "7" * 20_000, "a" * 20_000 + "@"]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), None).orderBy("doc_id").collect()
    assert [r.spans for r in rows[:6]] == ["email:2:19,email:19:35", "ip:10:18", "card:0:19", "phone:0:17", "", ""]
    assert {r.spans for r in rows[6:]} == {""}


def test_trees_as_expressions_equal_the_fitted_model(spark):
    # Made-up numbers: half of them pass the check digit rule and stand after a telling word.
    rows = [(i, f"card 4000 0000 0000 0002 of {i}" if i % 2 else f"order 1234-5678-9012-3456 of {i}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    model = personal_data.train(docs)
    assert model is not None and model.thresholds[0] < float("inf")
    found = personal_data.find_personal_data(docs, model).collect()
    assert all(r.n_card == r.doc_id % 2 and r.n_likely == 0 for r in found)
    near = spark.createDataFrame([(1, "card 4000/0000/0000/0002 of 1")], "doc_id int, text string")
    assert personal_data.find_personal_data(near, model).first().spans == "likely:5:24"


def test_trees_add_what_the_strict_patterns_miss(spark):
    # Made-up personal data: reserved numbers and domains, among order numbers and addresses without a domain.
    forms = [
        "call (555) 010-{:04} today",
        "card 4000/0000/0000/0002 no {}",
        "mail jane{} [at] example [dot] org",
        "order 1234-5678-9012-3456 of {}",
        "part 77 1234567 90{:03} x",
        "user{} @ home",
    ]
    rows = [(i, forms[i % 6].format(100 + i)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = personal_data.find_personal_data(docs, personal_data.train(docs)).collect()
    assert {(r.doc_id % 6, r.n_likely) for r in found} == {(0, 1), (1, 1), (2, 1), (3, 0), (4, 0), (5, 0)}
    assert {r.spans for r in found if r.doc_id % 6 < 2} == {"likely:5:19", "likely:5:24"}


def test_trees_know_damaged_formats_without_telling_words(spark):
    # Made-up personal data: reserved numbers and domains. No word nearby tells what they are.
    def card(i):  # sixteen digits with a right check digit
        body = f"40000000{i:07}"
        total = sum(sum(divmod(int(d) * (2 - n % 2), 10)) for n, d in enumerate(body))
        return body + str(-total % 10)

    forms = [lambda i: f"+1 (555) 010-{i:04}", card, lambda i: f"jane{i}@mail.example.org", lambda i: card(i)[:-1] + str((int(card(i)[-1]) + 3) % 10)]
    docs = spark.createDataFrame([(i, f"so it was {forms[i % 4](i)} and then") for i in range(800)], "doc_id int, text string")
    model = personal_data.train(docs)
    assert all(r.n_likely == 0 for r in personal_data.find_personal_data(docs, model).collect())
    fresh = [  # none of them is a match of a strict pattern
        ("1.555.010.9001", 1), ("+1 (555) 010-9002 10.0.0.256", 1), ("/".join(re.findall("....", card(9003))), 1),
        ("jane9004 @ mail.example.org", 1), (forms[3](9005), 0), ("-".join(re.findall("....", forms[3](9006))), 0),
    ]
    table = spark.createDataFrame([(i, f"so it was {value} and then") for i, (value, _) in enumerate(fresh)], "doc_id int, text string")
    found = {r.doc_id: r.n_likely for r in personal_data.find_personal_data(table, model).collect()}
    assert found == {i: n for i, (_, n) in enumerate(fresh)}


def test_neighbouring_numbers_are_each_proposed(spark):
    # Made-up numbers in rows that read like one long number.
    texts = ["é 555-010-0100 555-010-0199", "12 4000/0000/0000/0002", "tel " + " ".join(["555-010-0100"] * 5), "mail jane [at] example [dot] org. Then"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [{s.value for s in r.spans} for r in docs.select(personal_data.candidates(F.col("text")).alias("spans")).collect()]
    assert {"555-010-0100", "555-010-0199"} <= found[0] and "4000/0000/0000/0002" in found[1]
    assert "555-010-0100" in found[2] and "jane [at] example [dot] org" in found[3]
    numbers = [(i, f"call 555-010-{i:04} 555-010-{i + 1:04} today" if i % 2 else f"part 77 1234567 90{i:03} x") for i in range(200)]
    table = spark.createDataFrame(numbers, "doc_id int, text string")
    rows = personal_data.find_personal_data(table, personal_data.train(table)).collect()
    assert {(r.doc_id % 2, r.spans) for r in rows} == {(1, "likely:5:17,likely:18:30"), (0, "")}


def test_benchmark_passages_and_paraphrases(spark):
    pick = np.random.default_rng(6)
    words = ["".join(pick.choice(list("abcdefghij"), 6)) for _ in range(3_000)]
    item = [str(w) for w in pick.choice(words, 30, replace=False)]
    other = [str(w) for w in pick.choice(words, 25, replace=False)]

    def filler(n):
        return " ".join(pick.choice(words, n))

    changed = [w if i % 6 else "changed" for i, w in enumerate(item[:-5])] + item[-5:]
    rows = [(1, f"{filler(300)} {' '.join(item).upper()}. {filler(50)}"), (2, f"{filler(90)} {' '.join(changed)} {filler(9)}"), (None, " ".join(other))]
    rows += [(i, filler(200)) for i in range(3, 60)] + [(60, None), (61, ""), (62, " ".join(item[:10]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(table, tests).collect()}
    assert found == {(1, 7), (2, 7), (None, 8)}
    assert decontamination.find_benchmark_passages(table.limit(0), tests).count() == 0
    assert decontamination.find_benchmark_passages(table, tests.limit(0)).count() == 0


def test_paraphrases_without_the_content_words(spark):
    pick = np.random.default_rng(8)
    common = [f"common{i}" for i in range(1_500)]
    # Each item has 19 words that other texts use as well, the last five included, and 11 that only it has.
    items = [[str(w) for w in pick.choice(common, 30, replace=False)] for _ in range(10)]
    for n, item in enumerate(items):
        item[1:23:2] = [f"content{n}x{i}" for i in range(11)]
    rows = [(i, " ".join(pick.choice(common, 200))) for i in range(100, 200)]
    for n, item in enumerate(items):
        changed = " ".join("replaced" if w.startswith("content") else w for w in item)
        rows.append((n, f"{' '.join(pick.choice(common, 90))} {changed} {' '.join(pick.choice(common, 40))}"))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(table, tests).collect()}
    assert found == {(n, n) for n in range(10)}


def paraphrased_benchmark():
    """Items, and coded texts that each hold one of them with up to two fifths of its words replaced, dropped or moved."""
    pick = np.random.default_rng(9)
    frequency = 1 / np.arange(1, 801)
    frequency /= frequency.sum()
    items = [pick.choice(800, size, p=frequency) + 1 for size in pick.integers(12, 70, 40)]
    texts = []
    for n in range(240):
        item = items[n % 40].copy()
        changed = np.flatnonzero(pick.random(len(item) - 5) < pick.random() * 0.4)
        if n % 3 == 0:
            item[changed] = 0
        elif n % 3 == 1:
            item = np.delete(item, changed)
        else:
            item[changed] = item[pick.permutation(changed)]
        around = pick.choice(801, 150, p=np.append(0.4, 0.6 * frequency))
        texts.append(np.concatenate([around[: n % 150], item, around[n % 150 :]]).astype(np.int32))
    vocabulary = decontamination.pa.array([f"w{i}" for i in range(800)])
    benchmark = decontamination.Benchmark(list(range(40)), vocabulary, [i.astype(np.int32) for i in items])
    return benchmark, texts, np.append(0, np.log(1 / frequency))


def test_tests_on_shared_words_lose_no_match():
    benchmark, texts, weights = paraphrased_benchmark()
    space = np.linalg.qr(np.random.default_rng(10).standard_normal((801, 64)))[0]
    searcher = decontamination.Searcher(benchmark, weights, space)
    found = set(searcher.matches(texts))
    assert len(found) > 150
    searcher.fewest[:], searcher.fewest_bits[:] = 0, -1
    assert set(searcher.matches(texts)) == found


def test_cosine_finds_what_a_full_comparison_finds():
    benchmark, texts, weights = paraphrased_benchmark()
    space = np.linalg.qr(np.random.default_rng(10).standard_normal((801, 64)))[0]
    found = {(at, item) for at, item, *_ in decontamination.Searcher(benchmark, weights, space).matches(texts)}
    every = set()
    for at, text in enumerate(texts):
        for n, item in enumerate(benchmark.items):
            for start in range(0, len(text), 4):
                window = text[start : start + len(item) * 3 // 2]
                share = decontamination.common_words(item, window) / len(item)
                answered = item[-5:].tobytes() in window[window > 0].tobytes()
                if share >= decontamination.MIN_COMMON or (share >= decontamination.MIN_PARAPHRASE and answered):
                    every.add((at, n))
    assert len(every) > 150 and len(every & found) >= 0.9 * len(every)


def test_token_totals_follow_a_changing_table(spark, scratch_dir):
    """Revised, added, withdrawn and moved documents against a plain count; other tokenizers keep their totals."""
    import tiktoken

    def rank_file(name, *pairs):
        path = os.path.join(scratch_dir, name)
        tokens = [bytes([b]) for b in range(256)] + [p.encode() for p in pairs]
        with open(path, "wb") as out:
            out.writelines(base64.b64encode(t) + b" %d\n" % n for n, t in enumerate(tokens))
        return path, tiktoken.Encoding(name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: n for n, t in enumerate(tokens)}, special_tokens={})

    def totals(rows, name, encoding):
        sums = {}
        for _, text, lang, source in rows:
            n, tokens = sums.get((source, lang, name), (0, 0))
            sums[source, lang, name] = n + 1, tokens + len(encoding.encode_ordinary(text or ""))
        return {(*k, *v) for k, v in sums.items()}

    def table(rows):
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("digest", F.lit("x"))

    small, large = rank_file("small"), rank_file("large", "th", "an", "the")
    rollups = token_rollups.TokenRollups(spark, os.path.join(scratch_dir, "totals"))

    def found():
        return {tuple(r) for r in rollups.totals().select("source", "lang", "tokenizer", "documents", "tokens").collect()}

    assert rollups.update(table([]), small[0]) == 0 and found() == set()
    first = [(1, "the band", "en", "web"), (2, "the band", "en", "web"), (3, None, None, None), (3, None, None, None), (4, "an " * 50_000, "en", "books")]
    assert rollups.update(table(first), small[0]) == 3
    assert found() == totals(first, "small", small[1])
    assert rollups.update(table(first), small[0]) == 0
    rollups.update(table(first), large[0])
    later = [(1, "the hand", "en", "web"), (2, "the band", "en", "books"), (3, None, None, None), (5, "", "de", "web")]
    assert rollups.update(table(later), large[0]) == 1 + 2  # the new text, and texts that are new to their group
    assert found() == totals(first, "small", small[1]) | totals(later, "large", large[1])


def test_runs_from_any_folder(scratch_dir):
    """Executors get the package with the tasks, so only the starting process needs to find it."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    code = f"""
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from platescope.llm import exact_dedup, simhash
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
docs = spark.createDataFrame([(1, "one text"), (2, "one text")], "doc_id long, text string")
print("rows", exact_dedup.exact_duplicates(docs).count(), simhash.near_duplicates(docs).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=scratch_dir, env=env, capture_output=True, text=True, timeout=300)
    assert "rows 2 2" in done.stdout, done.stderr[-2000:]


def test_personal_data_is_learned_from_every_span(spark, monkeypatch):
    # Made-up telephone and serial numbers and addresses, more than 20,000 spans once each text is there 16 times.
    n = F.col("id")
    phone = F.format_string("call +49 %d %07d now", 30 + n % 60, n * 7919 % 9_999_991)
    serial = F.format_string("part %d of lot", 10_000_000_000 + n * 104_729)
    mail = F.format_string("mail user%d at example or user%d @ example.org today", n, n)
    docs = spark.range(2_400).select("id", F.when(n % 3 == 0, phone).when(n % 3 == 1, serial).otherwise(mail).alias("text"))
    fit, learned = personal_data.GBTClassifier.fit, []

    def counted(self, spans):
        learned.append(spans.count())
        return fit(self, spans)

    monkeypatch.setattr(personal_data.GBTClassifier, "fit", counted)
    personal_data.train(docs)
    personal_data.train(docs.crossJoin(spark.range(16).select(F.col("id").alias("copy"))))
    assert learned[1] > 10_000 and learned[1] == 16 * learned[0]
