"""Find benchmark passages in documents by winnowed fingerprints.

A text's fingerprints are the smallest hash of 5-word sequences in every run of
6 consecutive ones, so two texts that share 10 words in a row always share a
fingerprint. Documents that meet a benchmark fingerprint are looked at again:
every 10-word window around a hit is compared with the windows of the
benchmark. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.joins import join_lookup
from crashlens.sources.tables import stage, table_path

WINDOW_WORDS = 10
GRAM_WORDS = 5
#: Consecutive grams that share one fingerprint.
GRAMS_PER_PRINT = WINDOW_WORDS - GRAM_WORDS + 1

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters other than digits and letters part words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def sequence_hashes(words: Column, n: int) -> Column:
    """A hash of every ``n`` consecutive words."""
    return F.when(F.size(words) >= n, F.transform(
        F.sequence(F.lit(1), F.size(words) - (n - 1)), lambda i: F.xxhash64(F.slice(words, i, n)))).otherwise(F.array().cast("array<long>"))


def fingerprints(grams: Column) -> Column:
    """The distinct smallest hashes of all runs of consecutive grams."""
    return F.when(F.size(grams) >= GRAMS_PER_PRINT, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(grams) - (GRAMS_PER_PRINT - 1)), lambda i: F.array_min(F.slice(grams, i, GRAMS_PER_PRINT)))))


def _with_words(rows: DataFrame) -> DataFrame:
    return rows.withColumn("words", words_of(F.col("text")))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each distinct window of the benchmark: its length, hash and the items it occurs in."""
    items = _with_words(benchmark.select(F.col("item_id").cast("string").alias("item"), "text")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    hashes = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.xxhash64(F.slice("words", i, length)))
    return items.select("item", length.alias("length"), F.explode(hashes).alias("window")).groupBy("length", "window").agg(F.collect_set("item").alias("items"))


def _around_hits(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """(doc_id, start, length, window) for the full windows that hold a benchmark fingerprint."""
    grams = _with_words(docs).select("doc_id", sequence_hashes(F.col("words"), GRAM_WORDS).alias("grams"))
    found = join_lookup(grams.select("doc_id", F.explode(fingerprints(F.col("grams"))).alias("print")), prints, on="print", how="inner")
    hits = stage(found.groupBy("doc_id").agg(F.collect_set("print").alias("prints")), "benchmark_hits")
    again = _with_words(join_lookup(docs, hits, on="doc_id", how="inner")).withColumn("grams", sequence_hashes(F.col("words"), GRAM_WORDS))
    last = F.size("words") - (WINDOW_WORDS - 1)
    places = F.filter(F.sequence(F.lit(1), F.size("grams")), lambda i: F.array_contains("prints", F.element_at("grams", i)))
    starts = F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(F.greatest(F.lit(1), i - (GRAMS_PER_PRINT - 1)), F.least(i, last)))))
    windows = F.transform(starts, lambda i: F.struct(i.alias("start"), F.xxhash64(F.slice("words", i, WINDOW_WORDS)).alias("window")))
    return again.select("doc_id", F.lit(WINDOW_WORDS).alias("length"), F.explode(windows).alias("w")).select("doc_id", "length", "w.*")


def _everywhere(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, length, window) for all windows of ``length`` words."""
    hashes = _with_words(docs).select("doc_id", F.posexplode(sequence_hashes(F.col("words"), length)).alias("start", "window"))
    return hashes.select("doc_id", F.lit(length).alias("length"), (F.col("start") + 1).alias("start"), "window")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. n_hit counts the document's words that lie in a
    10-word window of a benchmark item; an item of fewer words is one window.
    n_items is the number of items met, and items_sha256 a digest of their
    ids, sorted as text and joined by commas (of the empty text if there are none). Null and
    wordless texts have no windows. Rows that repeat a doc_id share their hits.
    """
    docs = docs.select("doc_id", "text")
    windows = stage(benchmark_windows(benchmark), "benchmark_windows")
    full_items = _with_words(benchmark.select("text")).where(F.size("words") >= WINDOW_WORDS)
    prints = full_items.select(F.explode(fingerprints(sequence_hashes(F.col("words"), GRAM_WORDS))).alias("print")).distinct()
    looked_at = _around_hits(docs, prints)
    # Items shorter than a window have no fingerprint; their lengths are looked up at every place.
    for row in windows.where(F.col("length") < WINDOW_WORDS).select("length").distinct().collect():
        looked_at = looked_at.unionByName(_everywhere(docs, row.length))
    met = join_lookup(looked_at, windows, on=["length", "window"], how="inner")
    covered = F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))))
    hits = met.groupBy("doc_id").agg(F.size(covered).cast("long").alias("n_hit"), items.alias("items"))
    counted = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return join_lookup(counted, hits, on="doc_id", how="left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def documents_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table (see :func:`benchmark_overlap`)."""
    return benchmark_overlap(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))
