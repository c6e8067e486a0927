"""Remove passages that repeat across documents, found with an FM-index per shard.

A window is 20 consecutive words. Each window has an anchor, the smallest hash among
its 6-word sequences; equal windows have equal anchors. Neighbouring
windows with one anchor form a segment of at most 34 words, and segments meet in the shard of
their anchor. Segments that are equal as a whole are folded into the first. The
others are indexed: a backward search of each window tells where it starts first.
Only anchors seen more than once travel with their words, so the work follows the repeated text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.fm_index import FMIndex
from crashlens.llm.words import hashed_words, mix, sequence_hashes
from crashlens.sources.tables import stage, table_path

WINDOW_WORDS = 20
ANCHOR_WORDS = 6
#: Segments indexed together.
SHARD_SEGMENTS = 20_000
#: Anchors with more different segments than this are settled window by window, over all tasks.
LARGEST_ANCHOR = 20_000


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, content, doc_id, start, windows) of every segment."""
    for batch in batches:
        for first, end, words, before in hashed_words(batch.column(1)):
            ids = batch.column(0).slice(first, end - first).to_numpy()
            grams, windows = sequence_hashes(words, ANCHOR_WORDS), sequence_hashes(words, WINDOW_WORDS)
            rows = []
            for doc, a, b in zip(ids, before[:-1], before[1:]):
                if b - a < WINDOW_WORDS:
                    continue
                n = b - a - WINDOW_WORDS + 1
                choices = sliding_window_view(grams[a: b - ANCHOR_WORDS + 1], WINDOW_WORDS - ANCHOR_WORDS + 1)
                place = choices.argmin(axis=1) + np.arange(n)
                starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
                counts = np.diff(np.append(starts, n))
                # The first and the last window hold all words of a segment.
                content = mix(windows[a + starts] * np.uint64(3) + windows[a + starts + counts - 1] + counts.astype(np.uint64))
                rows.append((grams[a + place[starts]].view(np.int64), content.view(np.int64), np.full(len(starts), doc), starts.astype(np.int32), counts.astype(np.int32)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names=["anchor", "content", "doc_id", "start", "windows"])


def _with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words, as 32-bit codes, of the segments listed with each text."""
    for batch in batches:
        for first, end, words, before in hashed_words(batch.column(1)):
            codes = (words >> np.uint64(32)).astype(np.uint32).view(np.int32)
            rows = []
            for n, (doc, segments) in enumerate(zip(batch.column(0).slice(first, end - first).to_pylist(), batch.column(2).slice(first, end - first).to_pylist())):
                for s in segments:
                    at = before[n] + s["start"]
                    rows.append((s["anchor"], s["common"], doc, s["start"], codes[at: at + s["windows"] + WINDOW_WORDS - 1]))
            if rows:
                anchor, common, doc, start, found = zip(*rows)
                bounds = np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(common, pa.bool_()), pa.array(doc, pa.int64()), pa.array(start, pa.int32()),
                                                  pa.ListArray.from_arrays(bounds, np.concatenate(found))], names=["anchor", "common", "doc_id", "start", "words"])


def _repeated_windows(shard: pa.Table) -> pa.Table:
    """The windows of a shard's segments that also start earlier in it: (doc_id, start, length) of the words they cover."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    lists = shard["words"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    segment = np.repeat(np.arange(len(sizes)), sizes)
    # Symbol 0 stands between segments.
    text = np.zeros(sizes.sum() + len(sizes), np.int64)
    places = np.arange(sizes.sum()) + segment
    text[places] = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1] + 1
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())
    windows = np.flatnonzero(left >= WINDOW_WORDS)
    hit = windows[FMIndex(text, WINDOW_WORDS).earlier(text, places[windows])]
    own = segment[hit]
    start = shard["start"].to_numpy()[own] + hit - (np.cumsum(sizes) - sizes)[own]
    # Neighbouring windows of a segment become one range.
    first = np.flatnonzero(np.append(True, (np.diff(hit) != 1) | (np.diff(own) != 0))[: len(hit)])
    run = np.diff(np.append(first, len(hit)))
    return pa.table({"doc_id": shard["doc_id"].to_numpy()[own[first]], "start": start[first].astype(np.int32), "length": (run + WINDOW_WORDS - 1).astype(np.int32)})


def repeated_words(docs: DataFrame) -> DataFrame:
    """(doc_id, start, length) of word ranges whose windows all start earlier elsewhere; ranges may overlap."""
    # One shuffle by anchor serves both windows below.
    segments = docs.mapInArrow(_segments, "anchor long, content long, doc_id long, start int, windows int").repartition("anchor")
    same_anchor = Window.partitionBy("anchor")
    in_order = Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
    ranked = segments.withColumn("copy", F.row_number().over(in_order)) \
        .withColumn("contents", F.sum((F.col("copy") == 1).cast("long")).over(same_anchor)) \
        .where("copy > 1 or contents > 1")
    ranked = stage(ranked, "repeated_segments")
    covered = (F.col("windows") + (WINDOW_WORDS - 1)).alias("length")
    copies = ranked.where("copy > 1").select("doc_id", "start", covered)

    different = ranked.where("copy = 1")
    common = (F.col("contents") > LARGEST_ANCHOR).alias("common")
    lists = different.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows", common)).alias("segments"))
    # The texts are shuffled once for the words of all segments.
    with_words = stage(docs.join(lists, "doc_id").mapInArrow(
        _with_words, "anchor long, common boolean, doc_id long, start int, words array<int>"), "segment_words")
    shards = max(1, -(-with_words.where("not common").count() // SHARD_SEGMENTS))
    indexed = with_words.where("not common").select("anchor", "doc_id", "start", "words") \
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(_repeated_windows, "doc_id long, start int, length int")

    at = F.sequence(F.lit(0), F.size("words") - WINDOW_WORDS)
    windows = with_words.where("common").select("doc_id", F.explode(F.transform(at, lambda i: F.struct(
        (F.col("start") + i).alias("start"), F.xxhash64(F.slice("words", i + 1, WINDOW_WORDS)).alias("window")))).alias("w")).select("doc_id", "w.*")
    first = windows.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(first, "window").where(F.struct("doc_id", "start") != F.col("first"))
    return copies.unionByName(indexed).unionByName(later.select("doc_id", "start", F.lit(WINDOW_WORDS).alias("length")))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for a in range(0, len(batch), 500):
            part = batch.slice(a, 500)
            for doc, text, ranges in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist()):
                words = (text or b"").split()
                kept = words
                if ranges:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, [r["start"] for r in ranges], 1)
                    np.add.at(edges, [r["start"] + r["length"] for r in ranges], -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["doc_id", "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without repeated passages: doc_id, n_words, n_removed, text.

    ``docs`` has a long doc_id and a text; other columns are ignored. Words are runs
    without ASCII white space. A word goes if a 20-word window over it
    also starts earlier: in a document with a smaller id, or further up in the same one.
    The kept words are joined by single spaces. Null, empty and
    shorter texts lose nothing. Ids must be unique: rows that share one would count as each other's copies.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = stage(repeated_words(docs), "repeated_words").groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("ranges"))
    return docs.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(
        _without, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of the ``documents`` table, as a digest of its text."""
    kept = without_repeats(spark.read.parquet(table_path(folder, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
