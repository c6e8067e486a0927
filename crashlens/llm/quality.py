"""Document quality scores from gradient-boosted trees over text statistics.

Each text becomes a few statistics, each statistic one of up to 64 bins. Trees
are grown on bin histograms of the logistic loss and then flattened into arrays
of complete binary trees, so that scoring moves all texts of a batch one level down every
tree at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.language import held_out
from crashlens.llm.words import blocks, span_hashes, text_bytes, word_spans
from crashlens.sources.tables import stage, table_path

STATISTICS = [
    "bytes", "words", "word_bytes", "long_words", "upper", "digits", "punctuation", "symbols", "bars", "not_ascii",
    "line_words", "distinct_words", "commonest_word", "repeats_in_a_row", "distinct_lines", "words_ending_in_symbols",
]
BINS, DEPTH, TREES, RATE = 64, 4, 80, 0.15
#: Weight added to each leaf's curvature.
SHRINK = 1.0
#: Most labelled documents to learn from: the first in the order of a hash of their id.
TRAINING_DOCUMENTS = 50_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_KIND = {
    "upper": range(65, 91), "digits": range(48, 58), "punctuation": b".,;:?'\"()-",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{}~", "bars": b"|", "not_ascii": range(192, 256),
}


def text_statistics(texts: pa.Array) -> np.ndarray:
    """The STATISTICS of each whole text, one row per text; a null text counts as empty."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), len(STATISTICS)), np.float32)
    at = {name: n for n, name in enumerate(STATISTICS)}
    for a, b in blocks(offsets):
        part, own = data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]
        rows = out[a:b]
        starts, ends, before = word_spans(part, own)
        n_bytes, n_words = np.diff(own), np.diff(before)
        some, words = np.maximum(n_bytes, 1), np.maximum(n_words, 1)

        def per_row(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(marks))
            return sums[bounds[1:]] - sums[bounds[:-1]]

        for name, members in _KIND.items():
            chosen = np.zeros(256, bool)
            chosen[list(members)] = True
            rows[:, at[name]] = per_row(chosen[part], own) / some
        lengths = ends - starts
        hashes = span_hashes(part, starts, ends, lower=True)
        rows[:, at["bytes"]] = np.log1p(n_bytes)
        rows[:, at["words"]] = np.log1p(n_words)
        rows[:, at["word_bytes"]] = per_row(lengths, before) / words
        rows[:, at["long_words"]] = per_row(lengths > 20, before) / words
        rows[:, at["line_words"]] = n_words / (1 + per_row(part == 10, own))
        last = part[ends - 1] if len(ends) else part[:0]
        rows[:, at["words_ending_in_symbols"]] = per_row(~_LETTER[last] & ~np.isin(last, np.frombuffer(b".,;:?", np.uint8)), before) / words
        again = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
        rows[:, at["repeats_in_a_row"]] = per_row(again, before) / words
        for row, (start, end) in enumerate(zip(before[:-1], before[1:])):
            if end > start:
                own_words = np.sort(hashes[start:end])
                turns = np.flatnonzero(np.append(True, own_words[1:] != own_words[:-1]))
                rows[row, at["distinct_words"]] = len(turns) / (end - start) ** 0.8
                rows[row, at["commonest_word"]] = np.diff(np.append(turns, end - start)).max() / (end - start)
                lines = bytes(part[own[row]: own[row + 1]]).split(b"\n")
                rows[row, at["distinct_lines"]] = len(set(lines)) / len(lines)
    return out


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth, laid out level by level in arrays."""

    edges: np.ndarray
    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Boosted trees for 0/1 labels ``y``; constant chances if all labels are equal."""
        edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T.astype(np.float32)
        bins = _binned(x, edges)
        rate = (y.sum() + 0.5) / (len(y) + 1)
        base = float(np.log(rate / (1 - rate)))
        inner, n_features = 2 ** DEPTH - 1, x.shape[1]
        feature, cut = np.zeros((TREES, inner), np.int32), np.full((TREES, inner), BINS, np.int32)
        leaf = np.zeros((TREES, 2 ** DEPTH), np.float32)
        margin = np.full(len(y), base)
        for tree in range(TREES):
            chance = 1 / (1 + np.exp(-margin))
            slope, curve = y - chance, chance * (1 - chance)
            node = np.zeros(len(y), np.int64)
            for level in range(DEPTH):
                width, first = 2 ** level, 2 ** level - 1
                sums = np.empty((2, width, n_features, BINS))
                for f in range(n_features):
                    place = node * BINS + bins[:, f]
                    sums[0, :, f] = np.bincount(place, slope, width * BINS).reshape(width, BINS)
                    sums[1, :, f] = np.bincount(place, curve, width * BINS).reshape(width, BINS)
                g, h = np.cumsum(sums, axis=3)
                all_g, all_h = g[..., -1:], h[..., -1:]
                gain = g**2 / (h + SHRINK) + (all_g - g) ** 2 / (all_h - h + SHRINK) - all_g**2 / (all_h + SHRINK)
                best = gain.reshape(width, -1).argmax(1)
                split = gain.reshape(width, -1).max(1) > 1e-6
                feature[tree, first: first + width] = best // BINS
                cut[tree, first: first + width] = np.where(split, best % BINS, BINS)
                node = 2 * node + (bins[np.arange(len(y)), feature[tree, first + node]] > cut[tree, first + node])
            g, h = np.bincount(node, slope, 2 ** DEPTH), np.bincount(node, curve, 2 ** DEPTH)
            leaf[tree] = RATE * g / (h + SHRINK)
            margin += leaf[tree, node]
        return cls(edges, base, feature, cut, leaf)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        bins = _binned(x, self.edges)
        trees, rows = np.arange(len(self.leaf)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        for level in range(DEPTH):
            place = node + 2 ** level - 1
            node = 2 * node + (bins[rows, self.feature[trees, place]] > self.cut[trees, place])
        return 1 / (1 + np.exp(-(self.base + self.leaf[trees, node].sum(1, dtype=np.float64))))


def _binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(edges)], axis=1).astype(np.int32)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_statistics(batch.column(1))
        lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "statistics"])


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each row of ``docs`` (doc_id, text)."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_measure, "doc_id long, statistics array<float>")


def fit_quality_model(statistics: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> BoostedTrees | None:
    """Trees that tell quality 1 from 0, from statistics and ``labels`` (doc_id, quality); None without labels."""
    known = statistics.join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id")
    rows = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("statistics", "quality").toPandas()
    if not len(rows):
        return None
    return BoostedTrees.fit(np.stack(rows["statistics"]), rows["quality"].to_numpy(dtype=float))


def _scorer(model: BoostedTrees | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            scores = np.full(len(batch), 0.5) if model is None else model.score(x)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])
    return score


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from a score of 0.5) of every document.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1, others
    ignored). Held-out documents are never learned from. Null and empty texts
    are scored by their statistics like any other; without any label every
    score is 0.5. Repeated rows are scored each.
    """
    statistics = stage(measured(docs), "text_statistics")
    model = fit_quality_model(statistics.where(~held_out(F.col("doc_id"))), labels)
    scores = statistics.mapInArrow(_scorer(model), "doc_id long, score double")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    return quality_scores(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "labels")))
