"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

One permutation places each shingle on a circle, a second one labels the
places. Signature coordinate k of a document is the smallest label found k
steps after its shingles, so two permutations give every coordinate. Documents
that agree on all coordinates of a band share a bucket.

Copies with equal shingle sets are folded into their first document before
banding. Inside a bucket, each member is first compared with two leaders, the
member that shares most buckets with others (the version closest to the common
original) and one picked by a hash, which differs from bucket to bucket. This
joins thousands of variants of one text with work that grows with their number.
Buckets whose members are then still in different groups can hide links
between two members that are unlike both leaders. These are found exactly, by
the rarest shingles that documents of different groups have in common. Every
link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import hashed_words, mix, sequence_hashes
from crashlens.operators.components import connected_components
from crashlens.operators.joins import join_lookup
from crashlens.sources.tables import stage, table_path

SHINGLE_WORDS = 5
#: Least Jaccard similarity of a link, in hundredths.
SIMILARITY = 75
#: At a similarity of 0.75 a pair misses all 40 bands of 4 coordinates once in four million.
BANDS, BAND_WIDTH = 40, 4
#: Places on the circle.
PLACES_BITS = 20


def circulant_labels(coordinates: int) -> np.ndarray:
    """Row p holds the labels of places p, p+1, ... of the circle, one per coordinate."""
    labels = np.random.default_rng(20).permutation(1 << PLACES_BITS).astype(np.uint32)
    return sliding_window_view(np.concatenate((labels, labels[: coordinates - 1])), coordinates)


def signatures(shingles: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """MinHash signatures of the non-empty sets laid end to end in ``shingles``."""
    out = np.full((len(starts), labels.shape[1]), np.iinfo(np.uint32).max, np.uint32)
    places = (mix(shingles) >> np.uint64(64 - PLACES_BITS)).astype(np.int64)
    step = 2048
    for a in range(0, len(places), step):
        first = np.searchsorted(starts, a, side="right") - 1
        end = np.searchsorted(starts, a + step, side="left")
        cuts = np.maximum(starts[first:end], a) - a
        part = np.minimum.reduceat(labels[places[a: a + step]], cuts, axis=0)
        out[first:end] = np.minimum(out[first:end], part)
    return out


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For blocks of rows: the first row and each row's distinct shingles, as sorted hashes."""
    for first, end, words, before in hashed_words(texts, lower=True):
        grams = sequence_hashes(words, n)
        sets = []
        for a, b in zip(before[:-1], before[1:]):
            own = np.sort(grams[a: b - n + 1]) if b - a >= n else sequence_hashes(words[a:b], b - a)[:1] if b > a else grams[:0]
            sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) > 1 else own)
        yield first, sets


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels = circulant_labels(BANDS * BAND_WIDTH)
    band = np.arange(1, BANDS + 1, dtype=np.uint64)
    for batch in batches:
        for first, sets in shingle_sets(batch.column(1)):
            sizes = np.array([len(s) for s in sets])
            full = sizes > 0
            flat = np.concatenate(sets)
            starts = (np.cumsum(sizes) - sizes)[full]
            marks = np.zeros((2, len(sets)), np.uint64)
            buckets = np.zeros((len(sets), BANDS), np.uint64)
            if len(starts):
                marks[0, full] = np.add.reduceat(mix(flat), starts)
                marks[1, full] = np.add.reduceat(mix(~flat), starts)
                keys = np.zeros((len(starts), BANDS), np.uint64)
                for column in signatures(flat, starts, labels).reshape(-1, BANDS, BAND_WIDTH).transpose(2, 0, 1):
                    keys = mix(keys + column + band)
                buckets[full] = keys
            lists = pa.ListArray.from_arrays(np.arange(0, BANDS * len(sets) + 1, BANDS, dtype=np.int32), buckets.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), pa.array(sizes), *(pa.array(m.view(np.int64)) for m in marks), lists],
                names=["doc_id", "n_shingles", "mark_a", "mark_b", "buckets"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in shingle_sets(batch.column(1)):
            bounds = np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32)
            lists = pa.ListArray.from_arrays(bounds, np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), lists], names=["doc_id", "shingles"])


def bucket_members(sketches: DataFrame) -> DataFrame:
    """Every document of each bucket that holds more than one, with the bucket's ``size``."""
    rows = sketches.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return stage(rows.join(shared, "bucket"), "bucket_members")


def leader_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a < b) of documents to compare first: each bucket's members with its two leaders."""
    ties = members.groupBy("doc_id").agg(F.sum("size").alias("ties"))
    leaders = members.join(ties, "doc_id").groupBy("bucket").agg(
        F.max(F.struct("ties", "doc_id", "n_shingles")).alias("central"),
        F.max(F.struct(F.xxhash64("doc_id", "bucket").alias("draw"), "doc_id", "n_shingles")).alias("drawn"))
    leaders = leaders.select("bucket", F.explode(F.array(*(
        F.struct(F.col(f"{c}.doc_id").alias("leader"), F.col(f"{c}.n_shingles").alias("leader_size")) for c in ("central", "drawn")))).alias("l")).select("bucket", "l.*")
    smaller, larger = F.least("n_shingles", "leader_size"), F.greatest("n_shingles", "leader_size")
    # Sets whose sizes differ too much cannot be similar enough.
    return (members.join(leaders, "bucket").where(F.col("doc_id") != F.col("leader")).where(100 * smaller >= SIMILARITY * larger)
            .select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct())


def unsettled_documents(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Documents (doc_id, root) that share a bucket of three or more with a document of another group."""
    placed = members.where("size > 2").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    return placed.join(mixed, "bucket", "left_semi").select("doc_id", "root").distinct()


def pairs_across_groups(sets: DataFrame) -> DataFrame:
    """Pairs (a < b) of documents with different ``root`` that can be similar enough; none that is, is left out.

    Shingles are put in one order for all documents: first those that only one
    group has, then the others from rare to common. Similar sets have so many
    shingles in common that the first of these comes early in both: the number
    of shingles from it on (``rest``) is at least the overlap they need. For
    the smaller set of a pair that is a larger share of its own size.
    """
    rows = sets.select("doc_id", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = rows.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("root").alias("least"), F.max("root").alias("most")) \
        .where("least != most").select("shingle", "holders")
    ordered = rows.join(common, "shingle").groupBy("doc_id", "root", "n").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("common"))
    ordered = ordered.where(100 * F.size("common") >= SIMILARITY * F.col("n"))
    keys = ordered.select("doc_id", "root", "n", F.size("common").alias("m"), F.posexplode("common").alias("place", "key")) \
        .select("root", "key.shingle", F.struct("doc_id", "n", (F.col("m") - F.col("place")).alias("rest")).alias("of"))
    keys = stage(keys.where(100 * F.col("of.rest") >= SIMILARITY * F.col("of.n")), "rare_shingles")
    # The later a shingle comes in the larger set, the fewer sizes the smaller one can have. Documents meet by these sizes,
    # in steps of 3 %, and in one row for each group, so that documents of one group never meet.
    step = lambda size: F.floor(32 * F.log(size))
    n, rest = F.col("of.n"), F.col("of.rest")
    largest = F.least(n, ((100 + SIMILARITY) * rest - SIMILARITY * n) / SIMILARITY)
    smaller = keys.where((100 + SIMILARITY) * rest >= 2 * SIMILARITY * n) \
        .groupBy("shingle", step(n).alias("step"), F.col("root").alias("root_x")).agg(F.collect_list("of").alias("x"))
    larger = keys.withColumn("step", F.explode(F.sequence(step(SIMILARITY * n / 100), step(largest)))) \
        .groupBy("shingle", "step", F.col("root").alias("root_y")).agg(F.collect_list("of").alias("y"))
    met = smaller.join(larger, ["shingle", "step"]).where("root_x != root_y").select(F.explode("x").alias("x"), "y").select("x", F.explode("y").alias("y"))
    overlap = F.least("x.rest", "y.rest")
    return met.where((F.col("x.n") <= F.col("y.n")) & ((100 + SIMILARITY) * overlap >= SIMILARITY * (F.col("x.n") + F.col("y.n")))) \
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets of the documents in ``ids``."""
    return stage(join_lookup(docs, ids, on="doc_id", how="inner").select("doc_id", "text").mapInArrow(_full_sets, "doc_id long, shingles array<long>"), "shingle_sets")


def confirmed_links(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    sides = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a") \
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    links = sides.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("both")) \
        .where(100 * F.col("common") >= SIMILARITY * (F.col("both") - F.col("common"))).select("a", "b")
    return stage(links, "near_links")


def similar_groups(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The smallest doc_id (root) of the group of each document (node) that is linked to others."""
    members = bucket_members(sketches)
    pairs = stage(leader_pairs(members), "near_pairs")
    links = confirmed_links(full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()), pairs)
    roots = connected_components(links, "a", "b")
    unsettled = stage(unsettled_documents(members, roots), "unsettled")
    if unsettled.isEmpty():
        return roots
    sets = full_sets(docs, unsettled.select("doc_id"))
    more = confirmed_links(sets, stage(pairs_across_groups(sets.join(unsettled, "doc_id")), "near_pairs"))
    return roots if more.isEmpty() else connected_components(links.union(more), "a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``docs`` has a long ``doc_id`` and a ``text``; other columns are ignored.
    Words are runs without ASCII white space, A-Z lower-cased. A document's
    set holds its distinct 5-word shingles, or its whole word sequence if it
    is shorter. component_id is the smallest doc_id reachable over links of
    75 % similarity or more, and kept marks the document that bears it. Null
    and wordless texts have an empty set and stay alone. Rows that repeat a
    doc_id each give a row and count as one document. An empty table gives an
    empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stage(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, mark_a long, mark_b long, buckets array<long>"), "sketches")
    copies = sketches.where("n_shingles > 0").groupBy("n_shingles", "mark_a", "mark_b").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    copies = stage(copies, "copies")
    firsts = sketches.join(copies.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    roots = similar_groups(docs, firsts).withColumnRenamed("node", "first_id")
    moved = copies.join(roots, "first_id", "left").where("copies > 1 or root is not null").select(
        "n_shingles", "mark_a", "mark_b", F.coalesce("root", "first_id").alias("root"))
    found = join_lookup(sketches.drop("buckets"), moved, on=["n_shingles", "mark_a", "mark_b"], how="left")
    component = F.coalesce("root", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table (see :func:`near_duplicates`)."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
