"""Corpus operators on documents against brute force over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm import decontaminate, near_dedup, packing, privacy, repeats

LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, n_shingles string, row string"


def _texts() -> list[str | None]:
    """Random word rows with exact copies, near copies, shared passages and odd cases."""
    draw = random.Random(5)
    vocabulary = [f"wörd{n}" for n in range(300)] + ["The", "of,", "a"]
    fresh = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    base, passage = fresh(120), fresh(45)
    texts: list[str | None] = [None, "", " \t\n", "one", "one two three", "ONE two three", "one two three four five", "x " * 300]
    for _ in range(12):
        near = list(base)
        for _ in range(draw.randint(0, 4)):
            near[draw.randrange(len(near))] = "changed"
        texts += [" ".join(near), " ".join(fresh(30) + passage + fresh(10)), " ".join(fresh(60))]
    return texts + [" ".join(base), " ".join(base), " ".join(fresh(20_000))]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns bear names that the operators use themselves.
    return spark.createDataFrame([(n, t, "x", "y") for n, t in enumerate(texts)], SCHEMA).repartition(3)


def _groups(texts: list[str | None]) -> tuple[list[set], list[int]]:
    """Each text's shingles, and the first text of its group, by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        before = list(root)
        for a in range(len(sets)):
            for b in range(a):
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return sets, root


def test_near_duplicates_match_all_pairs(docs, texts):
    sets, root = _groups(texts)
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert [(got[n].n_shingles, got[n].component_id, got[n].kept) for n in range(len(sets))] == \
        [(len(s), root[n], root[n] == n) for n, s in enumerate(sets)]
    assert len(set(root)) < len(root)


def test_near_duplicates_among_texts_with_the_same_boilerplate(spark):
    """All texts share most of their words, but only two at a time are similar enough."""
    own = lambda n, words: [f"{n}x{k}" for k in range(words)]
    boilerplate = own("all", 254)
    texts = [" ".join(boilerplate + own(f"pair{n // 2}", 5) + own(f"text{n}", 41)) for n in range(120)]
    _, root = _groups(texts)
    assert root == [n - n % 2 for n in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert [got[n] for n in range(120)] == root


@pytest.mark.parametrize("largest_anchor", [1, 20_000])
def test_repeats_match_a_window_scan(docs, texts, monkeypatch, largest_anchor):
    monkeypatch.setattr(repeats, "LARGEST_ANCHOR", largest_anchor)
    seen, want = set(), {}
    for n, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        want[n] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.without_repeats(docs).collect()} == want
    assert any(removed for _, removed, _ in want.values())


def test_benchmark_overlap_matches_a_window_scan(spark, docs, texts):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    items = [(1, " ".join(texts[9].split()[25:60])), (2, "one two three"), (3, None), (4, ""), (10, texts[8]), (11, texts[8])]
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = find(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(str(item))
    for r in decontaminate.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        words, hit, met = find(texts[r.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                found = windows.get(tuple(words[k:k + size]))
                if found:
                    hit.update(range(k, k + size))
                    met |= found
        digest = hashlib.sha256(",".join(sorted(met)).encode()).hexdigest()
        assert tuple(r)[1:] == (len(words), len(hit), len(met), digest, bool(hit))


def test_packing_places_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.packed_sequences(docs, path, size=256).toPandas().sort_values(["doc_id", "start"])
    for n, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID], "<u4")
        own = rows[rows.doc_id == n]
        assert own.length.sum() == len(ids) and set(own.doc_tokens) == {len(ids)}
        assert [zlib.crc32(ids[a:a + k].tobytes()) for a, k in zip(own.start, own.length)] == list(own.ids_crc32)
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 256


@pytest.mark.parametrize("text", [
    "It's I'LL ''ve", "ΑΣ Σ. ΑΣ", "12a3 ①² é. x", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>.", "a\x85b \x1cc\x0bd", "€. a€. __a__ É.É"])
def test_word_ids_equal_the_tokenizer(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = np.frombuffer(next(packing.WordIds(path)([text.encode()])), "<u4").tolist()
    assert got == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_a_process_forgets_its_words_only_when_idle(monkeypatch):
    monkeypatch.setattr(packing, "IDLE_SECONDS", 0.2)
    packing.word_ids_of(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for left in (1, 0):
        packing.begin_task()
        packing.end_task()
        if left:
            packing.begin_task()
        time.sleep(1)
        assert packing.word_ids_of.cache_info().currsize == left


def test_slack_is_least():
    draw = random.Random(2)
    for _ in range(200):
        counts = {draw.randint(1, 40): draw.randint(1, 3) for _ in range(5)}
        room, sums = draw.randint(1, 90), {0}
        for length, count in counts.items():
            sums = {s + length * k for s in sums for k in range(count + 1)}
        taken = packing.fullest(counts, room)
        assert sum(n * c for n, c in taken.items()) == max(s for s in sums if s <= room)
        assert all(c <= counts[n] for n, c in taken.items() if c)


def test_personal_data_and_revealing_terms(spark):
    # Names, addresses and numbers are invented.
    near = [(n, f"intro{n} word{n} Zorblatt, lives{n} near joe@x.example and {n}b others") for n in range(6)]
    far = [(n, f"plain text{n} the near and others") for n in range(6, 300)]
    odd = [(300, "We saw Zorblatt é +1 (017) 555-7713, 300.1.1.1 or 1.2.3.4, 4111111111111111 or 4111111111111112"), (301, None), (302, "")]
    docs = spark.createDataFrame(near + far + odd, "doc_id long, text string")
    got = {r.doc_id: r for r in privacy.personal_data(docs).collect()}
    assert got[300].spans == "ip:50:57,card:59:75,phone:18:35,term:7:15" and got[300].n_email == 0
    assert got[0].n_email == 1 and "term:13:21" in got[0].spans
    assert all(not got[n].spans for n in [*range(6, 300), 301, 302])
    clean = {r.doc_id: r.text for r in privacy.sanitized(docs).collect()}
    assert clean[300] == "We saw [term] é [phone], 300.1.1.1 or [ip], [card] or 4111111111111112"
    assert clean[301] is None and clean[6] == far[0][1]


def test_terms_reveal_one_phone_among_many_after_the_same_word(spark):
    # The name and the numbers are invented.
    texts = [f"a{n} b{n} Quillon c{n} phone +1 (838) 555-0000 d{n}" for n in range(6)] + ["Today Quillon was away"]
    texts += [f"e{n} phone +1 (838) 555-{n:04} f{n}" for n in range(1, 144)] + [f"plain text{n}" for n in range(150)]
    got = {r.doc_id: r.spans for r in privacy.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[6] == "term:6:13"
    assert privacy.value_key(3, "+1 (838) 555-0000") == privacy.value_key(3, "+1 838 5550000") != privacy.value_key(3, "+1 838 5550001")


@pytest.mark.parametrize("others", [300, 2_000, 20_000])
def test_names_in_a_fixed_line_are_revealing_but_copies_prove_nothing(spark, others):
    # Names and addresses are invented.
    texts = [f"text{n} a{n} Contact: Jane Roe, jane@x.example" for n in range(4)] + ["Today Roe was away"]
    texts += ["Copied Blorple near bob@x.example"] * 20 + [f"Contact: Jane near plain text{n}" for n in range(others)]
    got = {r.doc_id: r.spans for r in privacy.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[4] == "term:6:9" and got[0].endswith("term:23:26")
    assert got[5] == "email:20:33" and not got[25]


def test_empty_tables(spark, docs):
    empty, benchmark = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    for result in (near_dedup.near_duplicates(empty), repeats.without_repeats(empty), privacy.personal_data(empty), privacy.sanitized(empty),
                   decontaminate.benchmark_overlap(empty, benchmark), packing.packed_sequences(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))):
        assert result.collect() == []
    assert not any(r.contaminated for r in decontaminate.benchmark_overlap(docs, benchmark).collect())
