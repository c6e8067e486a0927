"""Common lines, collocations and hard negatives against brute force over small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import lines, negatives, phrases

LOWER = {c: c + 32 for c in range(65, 91)}


def _lines_left(rows: list[tuple], least_length: int = 40, least_documents: int = 5) -> list[tuple]:
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n") if doc is not None else []:
            holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        whole = (text or "").split("\n")
        kept = [x for x in whole if doc is None or len(key(x)) < least_length or len(holders[key(x)]) < least_documents or doc == max(holders[key(x)])]
        out.append((doc, "\n".join(kept), len(whole), len(whole) - len(kept)))
    return sorted(out, key=str)


def test_common_lines_match_brute_force(spark):
    draw = random.Random(3)
    shared = ["All rights reserved by the owners of this É text", "x" * 39, "x" * 40, "é" * 41, "\x1f" + "Seldom seen but long enough to be removed here"]
    rows: list[tuple] = [(None, "\n".join([shared[2]] * 3)), (0, None), (1, ""), (2, "\n\n"), (3, "\n".join([shared[0]] * 4))]
    for n in range(4, 40):
        own = [f"own line {n} {k}" for k in range(3)] + [draw.choice([" {}\t", "{}", "{}\r"]).format(draw.choice([s, s.upper(), s.swapcase()])) for s in draw.sample(shared, 2)]
        draw.shuffle(own)
        rows.append((n, "\n".join(own)))
    # A repeated row, an id with two texts, and a very long text.
    rows += [rows[10], (5, f"{shared[0]}\nother"), (90, "\n".join([f"line {k} of a very long text, long enough to count" for k in range(50_000)] + shared))]
    docs = spark.createDataFrame([(*r, "line", 7) for r in rows], "doc_id long, text string, line string, place int").repartition(4)
    got = lines.without_common_lines(docs)
    assert sorted(map(tuple, got.collect()), key=str) == _lines_left(rows)
    assert got.where("n_dropped > 0").count() > 20
    assert lines.without_common_lines(docs.limit(0)).count() == 0


def _collocations(rows: list[tuple], longest: int, least: int, per_language: int) -> set[tuple]:
    total, count = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, tuple(words[a:a + n])) for n in range(1, longest + 1) for a in range(len(words) - n + 1))
    found = defaultdict(list)
    covered = {(lang, part) for (lang, p), a in count.items() if a >= least
               for n in range(1, len(p)) for s in range(len(p) - n + 1) if count[lang, part := p[s:s + n]] <= a}
    for (lang, p), a in count.items():
        if len(p) > 1 and a >= least and (lang, p) not in covered:
            cuts = [(1000 * a * total[lang] // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found[lang].append((-score, -a, " ".join(p).encode(), count[lang, p[:k]], count[lang, p[k:]]))
    return {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
            for lang, best in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:per_language], 1)}


@pytest.mark.parametrize("block_words, share_entries", [(1_000_000, 2_000_000), (50, 40)])
def test_collocations_match_brute_force(spark, monkeypatch, block_words, share_entries):
    draw = random.Random(8)
    words = ["The", "of", "é", "Ünder", "a", "wide", "river", "bank", "new", "york"]
    rows: list[tuple] = [("en", None), ("en", ""), (None, " \t. ,"), ("", "a a a a, a"), (None, "the of " * 40), ("de", "x")]
    for n in range(150):
        parts = [draw.choice(words) for _ in range(draw.randint(1, 40))] + draw.choice([[], ["New", "york\tstock exchange", "opens"], ["of the wide, wide"]])
        rows.append((draw.choice(["en", "fr", None, ""]), draw.choice([" ", "  "]).join(parts) + draw.choice([".", "!\n", ";x"]) + " ".join(parts[:5])))
    monkeypatch.setattr(phrases, "SHARE_ENTRIES", share_entries)
    docs = spark.createDataFrame([(*r, "block", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    if block_words == 50:
        # Workers read the block size themselves, so small blocks come from small partitions.
        docs = docs.repartition(40)
    got = phrases.collocations(docs, least_count=6, per_language=30)
    assert {tuple(r) for r in got.collect()} == _collocations(rows, 5, 6, 30)
    assert phrases.collocations(docs.limit(0)).count() == 0


def _negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    good = {i: (label, np.array(v, dtype=object)) for i, label, v in rows
            if label is not None and v is not None and len(v) == 6 and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a in anchors & set(good):
        label, vector = good[a]
        scored = sorted((-int(sum(int(x) * int(y) for x, y in zip(v, vector))), i, own) for i, (own, v) in good.items() if i != a)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(i, -m) for m, i, own in scored if own != label and 80 * -minus <= 100 * -m <= 100 * -minus][:5]
            out |= {(a, positive, rank, i, -minus, score) for rank, (i, score) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("bucket", [2_000, 30])
def test_hard_negatives_match_brute_force(spark, monkeypatch, bucket):
    draw = np.random.default_rng(4)
    centres = draw.normal(0, 200, (4, 6))
    rows: list[tuple] = [(n, int(n % 7 % 3), np.floor(centres[n % 4] * draw.choice([0.1, 1, 1, 30]) + draw.normal(0, 20, 6)).tolist()) for n in range(400)]
    rows += [(500 + n, n % 2, rows[20][2]) for n in range(30)]
    rows += [(600, None, rows[0][2]), (610, 1, None), (620, 1, [1.0, None, 0, 0, 0, 0]), (630, 1, [float("nan")] * 6), (640, 1, [0.0] * 6), (650, 2, [1.0]),
             (660, 1, [2.0**40, 3.0, 2.0**21, 1.0, 0.0, 5.0]), (661, 1, [2.0**20, 3.0, 2.0**21, 1.0, 0.0, 5.0])]
    monkeypatch.setattr(negatives, "BUCKET", bucket)
    monkeypatch.setattr(negatives, "ANCHORS", bucket)
    data = [(i, label, v and [None if x is None else float(x) for x in v], 1, 2) for i, label, v in rows]
    vectors = spark.createDataFrame(data + data[:3], "id long, label int, vector array<double>, bucket int, part int")
    got = negatives.hard_negatives(vectors, F.col("id") % 10 == 0)
    want = _negatives(rows, {i for i, _, _ in rows if i % 10 == 0})
    assert {tuple(r) for r in got.collect()} == want and len(want) > 300
    assert negatives.hard_negatives(vectors.limit(0), F.col("id") % 10 == 0).count() == 0


def test_ranges_keep_every_vector_at_the_angle():
    """Close vectors pass all ranges, and most others are left out."""
    draw = np.random.default_rng(1)
    vectors = draw.normal(0, 1, (3_000, 8))
    lengths = np.linalg.norm(vectors, axis=1)
    unit = vectors / lengths[:, None]
    bucket = object.__new__(negatives._Bucket)
    bucket.ids, bucket.places = np.arange(3_000), np.argsort(unit, axis=0).T
    bucket.sorted = np.take_along_axis(unit.T, bucket.places, axis=1)
    inside = bucket.within_ranges(unit[0], 0.95)
    assert inside[unit @ unit[0] >= 0.95].all() and inside.mean() < 0.2
