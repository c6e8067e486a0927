"""Hard negatives by coordinate pruning: vectors of another class that score nearly as high as an anchor's own positives.

Vectors lie in buckets of about the same length. A bucket keeps, for every
coordinate, its vectors sorted by their value there, as unit vectors. A score that a
vector must reach is then an angle that it may have to the anchor at most, and each
coordinate of the anchor that stands out (a focus coordinate) allows only a range
of values at that angle. The vectors within all ranges are compared with the anchor exactly.

Vectors are whole numbers, so scores are exact and tie as they should.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.sources.tables import stage

#: Vectors of a bucket, and anchors that search it together.
BUCKET, ANCHORS = 2_000, 1_000
#: Lengths of a bucket differ by so much at most.
LENGTH_STEP = 1.05
#: Anchor coordinates whose ranges are intersected.
FOCUS = 4
#: Vectors scored first in each bucket, to learn what the others must reach.
FIRST = 40

_BUCKETS = "bucket long, part long, ids array<long>, labels array<long>, vectors array<double>, longest double, places array<int>, sorted array<double>"
_FOUND = "anchor_id long, range long, id long, score long"
_NO_LIMIT = (1 << 63) - 1


def usable_rows(vectors: DataFrame) -> DataFrame:
    """id, label, vector and its length, for rows with a label and a vector of finite components, as many as most rows have."""
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    rows = stage(rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "vectors")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0)).withColumn(
        "length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))


def _sorted_bucket(rows: pa.Table) -> pa.Table:
    """The rows of a bucket in one row, with the vectors' places sorted by each coordinate."""
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    lengths = rows["length"].to_numpy()
    unit = vectors / np.where(lengths > 0, lengths, 1)[:, None]
    places = np.argsort(unit, axis=0, kind="stable").T
    one = lambda values: pa.array([values.ravel()])
    return pa.table({
        "bucket": rows["bucket"][:1], "part": rows["part"][:1], "ids": one(rows["id"].to_numpy()), "labels": one(rows["label"].to_numpy()),
        "vectors": one(vectors), "longest": [lengths.max()], "places": one(places.astype(np.int32)), "sorted": one(np.take_along_axis(unit.T, places, axis=1))})


def length_buckets(rows: DataFrame) -> DataFrame:
    """One row per bucket: vectors of about the same length, large buckets in parts."""
    rows = rows.withColumn("bucket", F.when(F.col("length") > 0, F.floor(F.log("length") / float(np.log(LENGTH_STEP)))).otherwise(-(1 << 40)))
    # Lengths of all doubles there are fill fewer than 30,000 buckets.
    parts = rows.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET).alias("parts"))
    dealt = rows.join(F.broadcast(parts), "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    return stage(dealt.select("id", "label", "vector", "length", "bucket", "part").groupBy("bucket", "part").applyInArrow(_sorted_bucket, _BUCKETS), "length_buckets", 20)


class _Bucket:
    def __init__(self, row: dict):
        get = lambda name: row[name].values.to_numpy()
        self.ids, self.labels, self.longest = get("ids"), get("labels"), row["longest"].as_py()
        self.vectors = get("vectors").reshape(len(self.ids), -1)
        self.places, self.sorted = get("places").reshape(-1, len(self.ids)), get("sorted").reshape(-1, len(self.ids))

    def within_ranges(self, unit: np.ndarray, cosine: float) -> np.ndarray:
        """Marks the vectors that can have this cosine or more to ``unit``, judged by its focus coordinates."""
        inside = np.ones(len(self.ids), bool)
        widest = np.arccos(min(1.0, cosine)) + 1e-7
        for f in np.argsort(-np.abs(unit))[:FOCUS]:
            angle = np.arccos(np.clip(unit[f], -1, 1))
            low, high = np.cos(min(np.pi, angle + widest)), np.cos(max(0.0, angle - widest))
            a, b = np.searchsorted(self.sorted[f], low - 1e-9), np.searchsorted(self.sorted[f], high + 1e-9, side="right")
            outside = np.ones(len(self.ids), bool)
            outside[self.places[f][a:b]] = False
            inside &= ~outside
        return inside

    def best(self, anchor: dict, same_label: bool, k: int) -> Iterator[tuple[int, int, int]]:
        """(range, id, score) of the ``k`` highest scores within each of the anchor's ranges."""
        vector, ranges = np.array(anchor["vector"]), anchor["ranges"]
        length = float(np.sqrt(vector @ vector))
        allowed = ((self.labels == anchor["label"]) == same_label) & (self.ids != anchor["id"])
        # Products and their sums are whole numbers; doubles hold them exactly up to 2^53.
        exact = np.float64 if length * self.longest < 2**53 else np.int64
        score = lambda rows: (self.vectors[rows].astype(exact) @ vector.astype(exact)).astype(np.int64)
        focus = int(np.argmax(np.abs(vector)))
        order = self.places[focus] if vector[focus] < 0 else self.places[focus][::-1]
        first = score(order[allowed[order]][:FIRST])
        least = _NO_LIMIT
        for r in ranges:
            known = np.sort(first[(first >= r["low"]) & (first <= r["high"])])
            least = min(least, max(r["low"], int(known[-k])) if len(known) >= k else r["low"])
        if least > 0 and length * self.longest * (1 + 1e-9) < least:
            return
        rows = np.flatnonzero(allowed & self.within_ranges(vector / length, least / (length * self.longest)) if least > 0 else allowed)
        scores = score(rows)
        for r in ranges:
            inside = np.flatnonzero((scores >= r["low"]) & (scores <= r["high"]))
            if len(inside) > k:
                inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
            for n in inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))][:k]:
                yield r["range"], int(self.ids[rows[n]]), int(scores[n])


def _searcher(same_label: bool, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                row = dict(zip(batch.schema.names, (c[n] for c in batch.columns)))
                bucket = _Bucket(row)
                found = [(anchor["id"], *hit) for anchor in row["anchors"].as_py() for hit in bucket.best(anchor, same_label, k)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["anchor_id", "range", "id", "score"])
    return search


def best_in_ranges(anchors: DataFrame, buckets: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` highest scores of each anchor within each of its ranges: anchor_id, range, rank, id, score.

    ``anchors`` has id, label, vector and ranges (range, low, high). Anchors
    meet the buckets in blocks, each pair of blocks in any task.
    """
    size = 1 + anchors.count() // ANCHORS
    blocks = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(size)).alias("block")).agg(
        F.collect_list(F.struct("id", "label", "vector", "ranges")).alias("anchors"))
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(size - 1).cast("long"))
    met = blocks.join(buckets.select("bucket", "part", F.explode(numbers).alias("block")), "block")
    found = met.join(buckets, ["bucket", "part"]).mapInArrow(_searcher(same_label, k), _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the negatives that score up to as high as the positive.

    ``vectors`` has id, label and vector, whose components are whole numbers;
    other columns are ignored. A row's score is its inner product with the
    anchor. An anchor's positives are the ``positives`` other rows of its label
    that score highest, its negatives those of other labels with at least
    ``least_percent`` percent of the positive's score and at most all of it, highest first, ``negatives`` of them. Ties go to the
    smaller id. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. Rows without an id, a label or a
    vector, with a component that is null or not finite, or with another number of components than most, take no part. Of rows
    that share an id, the one with the smallest label and vector counts. An empty
    table gives an empty result. Scores must fit 64 bits.
    """
    rows = usable_rows(vectors)
    buckets = length_buckets(rows)
    anchors = rows.where(is_anchor).select("id", "label", "vector")
    ranges = lambda number, low, high: F.struct(number.cast("long").alias("range"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    everything = F.array(ranges(F.lit(0), F.lit(-_NO_LIMIT), F.lit(_NO_LIMIT)))
    found = stage(best_in_ranges(anchors.withColumn("ranges", everything), buckets, True, positives), "positives")
    # No negative fits a score below zero, since the least share of it is more than all of it.
    low = F.ceil(F.col("score").cast("decimal(19,0)") * least_percent / 100)
    own = found.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(ranges(F.col("id"), low, F.col("score"))).alias("ranges"))
    near = best_in_ranges(anchors.join(own, "id"), buckets, False, negatives)
    positive = found.select("anchor_id", F.col("id").alias("range"), F.col("score").alias("positive_score"))
    return near.join(positive, ["anchor_id", "range"]).select(
        "anchor_id", F.col("range").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
