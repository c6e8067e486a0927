"""Phrases whose words occur together far more often than chance explains, by set-oriented mining.

The corpus becomes a stored relation of word occurrences in the order of the
texts. Each round merge-joins the occurrences with those at the next
place of the same piece, counts the longer phrases that result, and keeps the
occurrences of the frequent ones (a semi-join) for the next round: a phrase of three
words is two frequent phrases of two words that overlap in one.

The relation lies in blocks, each with all occurrences from about a hundred thousand words of
one language. A block sends each of its phrases once, with its count, to the
share of all phrases that its hash belongs to, and gets back which are
frequent. So a word that makes up a third of the corpus costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.words import LOWER, blocks, mix, span_hashes, text_bytes, word_spans
from crashlens.operators.joins import join_lookup
from crashlens.sources.tables import stage, table_path

#: Most words of a phrase, and least occurrences.
LONGEST, LEAST_COUNT = 5, 100
#: Phrases returned for each language.
PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"
#: Words of a block, blocks that a task holds at once, and entries counted in one task.
BLOCK_WORDS, BLOCKS_AT_ONCE, SHARE_ENTRIES = 100_000, 20, 700_000

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
_BETWEEN_WORDS = _ENDS_PIECE.copy()
_BETWEEN_WORDS[[*b" \t"]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS = "block long, lang string, occurrences long, codes array<int>, phrases array<long>, words array<string>"
_KEPT = "block long, lang string, occurrences long, codes array<int>, phrases array<long>, " \
        "found array<struct<phrase:long,a:long,left:long,right:long,word:string>>"


def _lists(values: pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _one_list(values: np.ndarray | list, kind: pa.DataType) -> pa.ListArray:
    return _lists(pa.array(values, kind), np.array([0, len(values)]))


def _batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


class _Block:
    """Words of one language, gathered until they fill a block."""

    def __init__(self, lang: str):
        self.lang, self.seed = lang, np.frombuffer(blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
        self.items, self.texts, self.size = [], {}, 0

    def add(self, texts: pa.Array) -> Iterator[None]:
        """Add the words of each text; pauses whenever the block is full."""
        data, offsets = text_bytes(texts)
        for a, b in blocks(offsets):
            part, own = LOWER[data[offsets[a]: offsets[b]]], offsets[a: b + 1] - offsets[a]
            starts, ends, before = word_spans(part, own, _BETWEEN_WORDS)
            if not len(starts):
                continue
            words = mix(span_hashes(part, starts, ends) ^ self.seed)
            # A word begins a piece if it is a row's first or a piece ended since the word before.
            ended = np.concatenate(([0], np.cumsum(_ENDS_PIECE[part])))[starts]
            first = np.append(True, ended[1:] != ended[:-1])
            first[before[:-1][before[:-1] < len(starts)]] = True
            items = np.zeros(len(words) + int(first.sum()), np.uint64)
            items[np.arange(len(words)) + np.cumsum(first)] = words
            distinct, at = np.unique(words, return_index=True)
            whole = part.tobytes()
            self.texts.update((w, whole[s:e]) for w, s, e in zip(distinct.tolist(), starts[at].tolist(), ends[at].tolist()))
            self.items.append(items)
            self.size += len(words)
            if self.size >= BLOCK_WORDS:
                yield

    def row(self, number: int) -> pa.RecordBatch:
        phrases, codes = np.unique(np.concatenate([np.zeros(1, np.uint64), *self.items]), return_inverse=True)
        words = [self.texts[w].decode() for w in phrases[1:].tolist()]
        out = _batch(block=pa.array([number]), lang=pa.array([self.lang]), occurrences=pa.array([self.size]), codes=_one_list(codes[1:], pa.int32()),
                     phrases=_one_list(phrases[1:].view(np.int64), pa.int64()), words=_one_list(words, pa.string()))
        self.items, self.texts, self.size = [], {}, 0
        return out


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word occurrences of (lang, text) rows in blocks: ``codes`` number the words in order, 0 parts pieces."""
    gathered: dict[str, _Block] = {}
    number = TaskContext.get().partitionId() << 32
    for batch in (batch.slice(a, 1000) for batch in batches for a in range(0, len(batch), 1000)):
        langs = batch.column(0)
        for lang in langs.unique().to_pylist():
            block = gathered.setdefault(lang, _Block(lang))
            for _ in block.add(batch.column(1).filter(pc.equal(langs, lang))):
                yield block.row(number)
                number += 1
    for block in gathered.values():
        if block.size:
            yield block.row(number)
            number += 1


def merged(codes: np.ndarray, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Joins each occurrence with the one at the next place to a phrase that is one word longer.

    Returns the new codes by place, and per code the phrase's hash, its parts without the last and the first word, and its count.
    """
    at = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
    base = len(phrases) + 1
    pairs, place, counts = np.unique(codes[at].astype(np.int64) * base + codes[at + 1], return_inverse=True, return_counts=True)
    left, right = phrases[pairs // base - 1], phrases[pairs % base - 1]
    longer = np.zeros(len(codes), np.int32)
    longer[at] = place + 1
    return longer, mix(left * _ODD + mix(right)), left, right, counts


def _phrases_of(row: dict, words: int) -> tuple[np.ndarray, ...]:
    codes, phrases = row["codes"].values.to_numpy(), row["phrases"].values.to_numpy().view(np.uint64)
    if words == 1:
        return codes, phrases, phrases, phrases, np.bincount(codes, minlength=len(phrases) + 1)[1:]
    return merged(codes, phrases)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for n in range(len(batch)):
            yield {name: column[n] for name, column in zip(batch.schema.names, batch.columns)}


def _counter(words: int, shares: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's phrases of so many words with their counts, by share."""
    borders = np.array([(n << 64) // shares for n in range(1, shares)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            _, phrases, _, _, counts = _phrases_of(row, words)
            order = np.argsort(phrases)
            cuts = np.concatenate(([0], np.searchsorted(phrases[order], borders), [len(order)]))
            full = np.flatnonzero(np.diff(cuts))
            bounds = np.append(cuts[full], len(order))
            yield _batch(share=pa.array(full, pa.int32()), block=pa.array(np.full(len(full), row["block"].as_py())),
                         phrases=_lists(pa.array(phrases[order].view(np.int64)), bounds), counts=_lists(pa.array(counts[order], pa.int32()), bounds))
    return count


def _frequent(least_count: int) -> Callable[[pa.Table], pa.Table]:
    """Tells each block its frequent phrases; only one block of each phrase also gets its total (``told``)."""
    def frequent(entries: pa.Table) -> pa.Table:
        flat = lambda name: pa.concat_arrays([c.flatten() for c in entries[name].chunks]).to_numpy()
        phrases, counts = flat("phrases"), flat("counts")
        block = np.repeat(np.arange(len(entries), dtype=np.int32), pc.list_value_length(entries["phrases"]).to_numpy())
        order = np.argsort(phrases, kind="stable")
        first = np.flatnonzero(np.append(True, phrases[order[1:]] != phrases[order[:-1]]))
        sums = np.add.reduceat(counts[order].astype(np.int64), first)
        kept = np.zeros(len(order), bool)
        kept[order] = np.repeat(sums >= least_count, np.diff(np.append(first, len(order))))
        totals = np.zeros(len(order), np.int64)
        totals[order[first]] = sums
        told = kept & (totals > 0)
        bounds = lambda chosen: np.append(0, np.cumsum(np.bincount(block[chosen], minlength=len(entries))))
        lists = pa.table({"block": entries["block"], "phrases": _lists(pa.array(phrases[kept]), bounds(kept)),
                          "told": _lists(pa.array(phrases[told]), bounds(told)), "totals": _lists(pa.array(totals[told]), bounds(told))})
        return lists.filter(pc.greater(pc.list_value_length(lists["phrases"]), 0))
    return frequent


def _keeper(words: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A block's occurrences of frequent phrases, and the phrases (``found``) whose totals it was told."""
    kind = pa.struct([("phrase", pa.int64()), ("a", pa.int64()), ("left", pa.int64()), ("right", pa.int64()), ("word", pa.string())])

    def keep(relation: pa.Table, frequent: pa.Table) -> pa.Table:
        row = {name: relation[name][0] for name in relation.column_names}
        codes, phrases, left, right, counts = _phrases_of(row, words)
        flat = lambda name: np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in frequent[name].chunks if len(c))])
        own = phrases.view(np.int64)
        kept = np.isin(own, flat("phrases"))
        number = np.append(0, np.where(kept, np.cumsum(kept), 0)).astype(np.int32)
        told, totals = flat("told"), flat("totals")
        order = np.argsort(own)
        at = order[np.searchsorted(own, told, sorter=order)]
        texts = row["words"].values.take(pa.array(at)) if words == 1 else pa.nulls(len(at), pa.string())
        found = pa.StructArray.from_arrays([pa.array(told), pa.array(totals), *(pa.array(side.view(np.int64)[at]) for side in (left, right)), texts], fields=list(kind))
        return pa.table({"block": [row["block"].as_py()], "lang": [row["lang"].as_py()], "occurrences": [int(counts[kept].sum())],
                         "codes": _one_list(number[codes], pa.int32()), "phrases": _one_list(own[kept], pa.int64()), "found": _lists(found, np.array([0, len(found)]))})
    return keep


def kept_occurrences(relation: DataFrame, words: int, least_count: int) -> DataFrame:
    """The occurrences of all phrases of ``words`` words that occur ``least_count`` times or more in their language."""
    entries = relation.agg(F.sum("occurrences")).first()[0] or 0
    counts = relation.mapInArrow(_counter(words, 1 + entries // SHARE_ENTRIES), "share int, block long, phrases array<long>, counts array<int>")
    frequent = counts.groupBy("share").applyInArrow(_frequent(least_count), "block long, phrases array<long>, told array<long>, totals array<long>")
    kept = relation.drop("found").groupBy("block").cogroup(frequent.groupBy("block")).applyInArrow(_keeper(words), _KEPT)
    return stage(kept, "phrase_occurrences", BLOCKS_AT_ONCE)


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT) -> tuple[list[DataFrame], DataFrame]:
    """The frequent phrases of 1, 2, ... words, and the number ``n`` of words in each language.

    Phrases have phrase (a hash), lang, words, a (occurrences), the hashes left and right of the phrase without its
    last and first word, and the occurrences of its first 1, 2, ... words (heads) and last ones (tails).
    """
    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    relation = stage(rows.mapInArrow(_occurrences, _BLOCKS), "word_occurrences", BLOCKS_AT_ONCE)
    totals = relation.groupBy("lang").agg(F.sum("occurrences").alias("n"))
    levels: list[DataFrame] = []
    for words in range(1, longest + 1):
        relation = kept_occurrences(relation, words, least_count)
        found = relation.select("lang", F.explode("found").alias("f")).select("lang", "f.*")
        if words == 1:
            level = found.select("phrase", "lang", F.array("word").alias("words"), "a", "left", "right", F.array("a").alias("heads"), F.array("a").alias("tails"))
        else:
            head = levels[-1].select(F.col("phrase").alias("left"), F.col("words").alias("first"), "heads")
            tail = levels[-1].select(F.col("phrase").alias("right"), F.element_at("words", -1).alias("last"), "tails")
            level = found.join(head, "left").join(tail, "right").select(
                "phrase", "lang", F.array_append("first", F.col("last")).alias("words"), "a", "left", "right",
                F.array_append("heads", F.col("a")).alias("heads"), F.array_append("tails", F.col("a")).alias("tails"))
        levels.append(stage(level, "frequent_phrases"))
    return levels, totals


def collocations(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The phrases of 2 to ``longest`` words that hold together best: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has lang (null counts as ``und``) and text; other columns are
    ignored. Texts are split into pieces at . , ; : ! ? and line breaks, pieces
    into words at spaces and tabs, A-Z lower-cased. A phrase occurs a times, at
    least ``least_count``. Cut in two, its parts occur l and r times, and its
    score is the whole part of 1000 * a * n / (l * r), with n words in the language; the
    lowest-scoring cut counts, of equal ones the first. A phrase is left out if a
    longer one (up to ``longest`` words) holds it in all its occurrences. Each language's ``per_language`` best
    are returned, ties going to the more frequent phrase, then to the first by code point.
    Every row counts, repeated ones too. Null and empty texts have no words; an empty table gives an empty result.
    """
    levels, totals = frequent_phrases(docs, longest, least_count)
    candidates = None
    for words, level in enumerate(levels[1:], 2):
        if words < longest:
            covering = levels[words].select(F.explode(F.array("left", "right")).alias("phrase"), "a").distinct()
            level = level.join(covering, ["phrase", "a"], "left_anti")
        candidates = level if candidates is None else candidates.unionByName(level)
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), F.get("heads", k - 1).alias("l"), F.get("tails", F.size("words") - k - 1).alias("r")))
    scored = join_lookup(candidates, totals, on="lang").select("lang", "words", "a", "n", F.explode(cuts).alias("cut")).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "n", F.col("cut.k").alias("k"), F.col("cut.l").alias("l"), F.col("cut.r").alias("r"))
    score = F.call_function("div", (F.lit(1000).cast("decimal(4,0)") * whole("a") * whole("n")).cast("decimal(38,0)"), (whole("l") * whole("r")).cast("decimal(38,0)"))
    best = scored.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = stage(best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"), "phrase_scores")
    # The best of each part of a language first, so that no task sorts all phrases of a large language.
    by_score = [F.desc("score"), F.desc("a"), "phrase"]
    parts = F.pmod(F.xxhash64("phrase"), F.lit(1 + best.count() // 100_000))
    best = best.withColumn("part", parts).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*by_score)))
    ranked = best.where(F.col("rank") <= per_language).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*by_score)))
    return ranked.where(F.col("rank") <= per_language).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language in the whole ``documents`` table (see :func:`collocations`)."""
    return collocations(spark.read.parquet(table_path(folder, "documents")))
