"""Personal data in texts: patterns, and terms that give a protected value away.

E-mail and IP addresses, card and phone numbers are found by pattern. The corpus then tells
which other terms reveal such a value: a term's disclosure is the
information that it gives about the value, as a share of all information in it.
A name that hardly occurs away from one address discloses almost everything, a common word
nothing. Terms above the threshold are marked wherever they occur. However large the corpus
is, a term must also have been seen near the value often enough to tell it from chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import blocks, span_hashes, text_bytes, word_spans
from crashlens.operators.joins import join_lookup
from crashlens.sources.tables import stage, table_path

KINDS = ["email", "ip", "card", "phone", "term"]
TERM = KINDS.index("term")
#: Least share of a value's information that a marked term gives.
DISCLOSURE = 0.9
#: Texts with the term but away from the value that are assumed besides those counted, so that few sightings prove less.
UNSEEN = 1
#: Least share of a term's texts in which it stands near the value, with two more texts assumed in which it does not.
#: Three texts out of three suffice, two do not.
LEAST_SHARE, DOUBT = 0.55, 2
#: Words on either side of a value that are looked at.
NEAR = 10

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_EDGE = np.zeros(256, bool)
_EDGE[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def passes_luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the values found by pattern, by kind and then start, in code points."""
    spans, taken = [], 0
    if "@" in text:
        for found in _DOMAIN.finditer(text):
            start = taken + len(text[taken: found.start()].rstrip(_LOCAL_PART))
            if start < found.start():
                spans.append((0, start, found.end()))
                taken = found.end()
    if not _DIGIT.search(text):
        return spans
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 16, 19), (3, _PHONE, 8, 15)):
        for found in pattern.finditer(text):
            digits = "".join(_DIGIT.findall(found[0])) if found.end() - found.start() >= least else ""
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                spans.append((kind, *found.span()))
    return spans


def term_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word without up to three marks at either edge, the words before each row, and the words' hashes."""
    starts, ends, before = word_spans(data, offsets)
    for _ in range(3):
        starts = starts + (_EDGE[data[np.minimum(starts, ends - 1)]] & (starts < ends - 1))
        ends = ends - (_EDGE[data[ends - 1]] & (starts < ends - 1))
    return starts, ends, before, span_hashes(data, starts, ends, lower=True)


def value_key(kind: int, value: str) -> int:
    """A 64-bit key of a whole value: equal for all spellings of a card or phone number, and for upper and lower case."""
    same = "".join(_DIGIT.findall(value)) if KINDS[kind] in ("card", "phone") else value.lower()
    return int.from_bytes(blake2b(f"{kind}:{same}".encode(), digest_size=8).digest(), "little", signed=True)


def _near_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each value found by pattern, a row without a term for itself, and the terms around it: (value, term, content)."""
    for batch in batches:
        rows = set()
        for text, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            spans = pattern_spans(text)
            if not spans:
                continue
            data, offsets = text_bytes(pa.array([text]))
            starts, ends, _, terms = term_spans(data, offsets)
            terms = terms.view(np.int64)
            for kind, start, end in spans:
                first = int(np.searchsorted(ends, len(text[:start].encode()), side="right"))
                after = int(np.searchsorted(starts, len(text[:end].encode()), side="left"))
                near = [None, *terms[max(first - NEAR, 0): first].tolist(), *terms[after: after + NEAR].tolist()]
                value = value_key(kind, text[start:end])
                rows.update((value, term, content) for term in near)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["value", "term", "content"])


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each (text, key) row."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        for a, b in blocks(offsets):
            _, _, before, terms = term_spans(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
            row = np.repeat(np.arange(b - a), np.diff(before))
            order = np.lexsort((terms, row))
            row, terms = row[order], terms[order]
            first = np.append(True, (row[1:] != row[:-1]) | (terms[1:] != terms[:-1]))[: len(row)]
            bounds = np.append(0, np.cumsum(np.bincount(row[first], minlength=b - a)))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(terms[first].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(a, b - a), lists], names=["key", "terms"])


def _texts_with(terms: DataFrame, texts: DataFrame, key: str) -> DataFrame:
    """(key, term) for every term in ``terms`` and every row of ``texts`` that holds it."""
    found = texts.select("text", F.col(key).alias("key")).mapInArrow(_distinct_terms, "key long, terms array<long>")
    return join_lookup(found.select("key", F.explode("terms").alias("term")), terms, on="term", how="inner")


def revealing_terms(docs: DataFrame) -> DataFrame:
    """The terms (hashes, column ``term``) whose disclosure of some protected value reaches the threshold.

    Counts cover all texts, and copies of one text count once. A value's probability is its share of the
    texts, a term's relation to it the share of the texts with the term in which it stands near the value.
    """
    texts = docs.where("text is not null").select("text", F.xxhash64("text").alias("content"))
    contents = stage(texts.groupBy("content").agg(F.count("*").alias("copies")), "contents")
    near = texts.mapInArrow(_near_values, "value long, term long, content long").distinct()
    pairs = stage(near.groupBy("value", "term").agg(F.count("*").alias("together")), "terms_near_values")
    values = pairs.where("term is null").select("value", F.col("together").alias("n_value"))
    information = F.log(F.lit(contents.count()) / F.col("n_value"))
    disclosure = lambda n_term: 1 + F.log(F.col("together") / (n_term + UNSEEN)) / information
    proven = lambda n_term: F.col("together") / (n_term + DOUBT) >= LEAST_SHARE
    # A term occurs at least where it stands near the value, so the others can not reach the thresholds.
    possible = (information > 0) & proven(F.col("together")) & (disclosure(F.col("together")) >= DISCLOSURE)
    others = stage(pairs.where("term is not null").join(values, "value").where(possible), "possible_terms")
    # Each of several copies counts as its share of one text.
    counted = join_lookup(texts, contents.where("copies > 1"), on="content").select("text", F.coalesce("copies", F.lit(1)).alias("copies"))
    counts = _texts_with(others.select("term").distinct(), counted, "copies").groupBy("term").agg(F.round(F.sum(1 / F.col("key"))).alias("n_term"))
    found = others.join(counts, "term").where(proven(F.col("n_term")) & (disclosure(F.col("n_term")) >= DISCLOSURE))
    return stage(found.select("term").distinct(), "revealing_terms")


_SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))


def _term_places(text: str, terms: list[int]) -> Iterator[tuple[int, int]]:
    """Start and end, in code points, of the words of a text that are among ``terms``."""
    data, offsets = text_bytes(pa.array([text]))
    starts, ends, _, found = term_spans(data, offsets)
    for word in np.flatnonzero(np.isin(found.view(np.int64), terms)):
        start = len(bytes(data[: starts[word]]).decode())
        yield start, start + len(bytes(data[starts[word]: ends[word]]).decode())


def _marker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marked = []
        for text, terms in zip(batch.column(1), batch.column(2).to_pylist()):
            text = text.as_py() or ""
            spans = pattern_spans(text)
            if terms:
                spans += [(TERM, a, b) for a, b in _term_places(text, terms) if all(b <= start or a >= end for _, start, end in spans)]
            marked.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(marked, _SPANS)], names=["row", "text", "spans"])


def marked(docs: DataFrame) -> DataFrame:
    """The other columns of each row of ``docs`` as struct ``row``, its ``text`` and the ``spans`` of personal data in it.

    A span has kind (place in KINDS), start and end in code points, by kind and then start.
    """
    terms = revealing_terms(docs)
    content = F.xxhash64("text").alias("content")
    told = _texts_with(terms, docs.where("text is not null").select("text", content), "content").groupBy(F.col("key").alias("content")).agg(F.collect_set("term").alias("terms"))
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text", content)
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, spans array<struct<kind:int,start:long,end:long>>"
    out = join_lookup(rows, told, on="content").select("row", "text", "terms").mapInArrow(_marker, schema)
    return out.withColumn("spans", F.sort_array("spans"))


def sanitized(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``[email]``.

    Overlapping spans become one, named for the first. ``n_chars``, if there, is counted anew. Null texts stay null.
    """
    by_place = F.array_sort("spans", lambda x, y: F.when(x.start < y.start, -1).when(x.start > y.start, 1).otherwise(x.kind - y.kind))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def replace(done: Column, span: Column) -> Column:
        kept = F.when(span.start >= done.at, F.concat(done.text, F.substring("text", (done.at + 1).cast("int"), (span.start - done.at).cast("int")),
                                                      F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), span.kind + 1), F.lit("]"))).otherwise(done.text)
        return F.struct(kept.alias("text"), F.greatest(done.at, span.end).alias("at"))

    text = F.aggregate(by_place, start, replace, lambda done: F.concat(done.text, F.substring("text", (done.at + 1).cast("int"), F.length("text"))))
    text = F.when(F.size("spans") > 0, text).otherwise(F.col("text"))
    rows = marked(docs).select("row", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    ``docs`` has doc_id and text; other columns are ignored. ``spans`` lists all spans as
    kind:start:end joined by commas, by kind and then start; base_sha256 is the digest of that list without
    the revealing terms. Null and empty texts have no spans. Repeated rows
    give a row each.
    """
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s.kind + 1), s.start, s.end)), ",")
    count = lambda n: F.size(F.filter("spans", lambda s: s.kind == n)).cast("long")
    return marked(docs.select("doc_id", "text")).select(
        "row.doc_id", *(count(n).alias(f"n_{kind}") for n, kind in enumerate(KINDS[:TERM])),
        F.sha2(listed(F.filter("spans", lambda s: s.kind != TERM)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table (see :func:`personal_data`)."""
    return personal_data(spark.read.parquet(table_path(folder, "documents")))
