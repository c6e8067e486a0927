"""Lines that many documents share, removed from all documents but the last.

Lines are exploded with a hash of their normalised text. Hashes that enough
different documents hold are common; each document then gets the numbers of
its common lines, and its text is put together again from the others by their
position. Only hashes and line numbers are grouped, never the lines.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.joins import join_lookup
from crashlens.sources.tables import stage, table_path

#: Code points that a line needs, white space at its ends not counted, to be removed.
LEAST_LENGTH = 40
#: Documents that must hold a line for it to be common.
LEAST_DOCUMENTS = 5

_WHITE_SPACE = " \t\n\x0b\f\r"
_KEY = ["key_a", "key_b"]


def normalised(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased."""
    line = F.btrim(line, F.lit(_WHITE_SPACE))
    plain = F.octet_length(line) == F.length(line)
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, ascii_uppercase, ascii_lowercase))


def common_lines(lines: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Hashes of the lines that at least ``least_documents`` documents hold, and the largest of their doc_ids.

    Equal lines of one document are folded first, so a line that a third of
    all documents hold arrives as one row per task.
    """
    holders = lines.select("doc_id", *_KEY).distinct()
    counted = holders.groupBy(*_KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc_id"))
    return counted.where(F.col("documents") >= least_documents).drop("documents")


def without_common_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """One row per row of ``docs``: doc_id, text without common lines, n_lines before and n_dropped.

    ``docs`` has doc_id and text; other columns are ignored. Texts are split at
    \\n. A line is common if at least ``least_documents`` documents hold it,
    upper and lower case A-Z and white space at the ends aside, and it has
    ``least_length`` code points or more without that white space. Common
    lines stay only in the document with the largest doc_id that holds them,
    there as often as they occur. A null or empty text is one empty line. Rows
    with the same doc_id count as one document; a row without a doc_id counts
    as none and keeps all its lines. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("content"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.withColumn("line", normalised(F.col("line"))).where(F.length("line") >= least_length) \
        .select("doc_id", "content", "place", F.xxhash64("line").alias("key_a"), F.xxhash64(F.lit(1), "line").alias("key_b"))
    common = stage(common_lines(lines, least_documents), "common_lines")
    dropped = join_lookup(lines, common, on=_KEY, how="inner").where("doc_id != last_doc_id") \
        .groupBy("doc_id", "content").agg(F.collect_set("place").alias("dropped"))
    # Rows that repeat a doc_id can differ in text, so their lines are told apart by the text's hash.
    found = docs.withColumn("content", F.xxhash64("text")).join(stage(dropped, "dropped_lines"), ["doc_id", "content"], "left")
    split = found.select("doc_id", "text", F.split("text", "\n").alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.array_join(F.transform(kept, lambda place: F.get("lines", place)), "\n")
    return split.select(
        "doc_id", F.when(F.size("dropped") > 0, text).otherwise(F.col("text")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of the whole ``documents`` table, as a digest (see :func:`without_common_lines`)."""
    kept = without_common_lines(spark.read.parquet(table_path(folder, "documents")))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
