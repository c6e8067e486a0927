"""Language identification in two steps: the family first, then the language within it.

Texts become vectors of hashed character n-grams. Linear support vector
machines, one for every pair of classes, vote on the language family; those of that
family's pairs of languages then vote on the language, so closely related languages
are told apart by machines that saw nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import blocks, mix, text_bytes
from crashlens.sources.tables import table_path

#: Families of the languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
}
UNDETERMINED = "und"
#: n-grams of 1 to 3 bytes go to so many columns.
COLUMNS = 1 << 11
#: Most training texts per language. They are the first in the order of a hash of their id.
TEXTS_PER_LANGUAGE = 1500
HELD_OUT_PARTS, HELD_OUT_PART = 3, 1


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_PARTS == HELD_OUT_PART


def ngram_vectors(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of its hashed n-gram counts, scaled to length 1."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), COLUMNS), np.float32)
    for a, b in blocks(offsets):
        part, own = data[offsets[a]: offsets[b]].astype(np.uint32), offsets[a: b + 1] - offsets[a]
        part[(part >= 65) & (part <= 90)] += 32
        two = part[:-1] * 257 + part[1:]
        three = two[:-1] * 257 + part[2:]
        columns = [((g + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - 11) for n, g in enumerate((part, two, three))]
        for row, (start, end) in enumerate(zip(own[:-1], own[1:]), a):
            for n, column in enumerate(columns):
                if end - n > start:
                    out[row] += np.bincount(column[start: end - n], minlength=COLUMNS)
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 4.0, passes: int = 12) -> np.ndarray:
    """Weights of a linear support vector machine, found by coordinate steps on its dual."""
    y = np.where(positive, 1.0, -1.0)
    alpha, weights = np.zeros(len(x)), np.zeros(x.shape[1])
    draw = np.random.default_rng(7)
    for _ in range(passes):
        for i in draw.permutation(len(x)):
            slope = y[i] * (weights @ x[i]) - 1 + alpha[i] / (2 * cost)
            new = max(0.0, alpha[i] - slope / (1 + 1 / (2 * cost)))
            if new != alpha[i]:
                weights += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return weights


@dataclass
class PairwiseVotes:
    """One machine per pair of classes; the class with the largest sum of chances wins."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseVotes:
        classes = sorted(set(labels))
        machines = []
        for a, b in combinations(classes, 2):
            rows = (labels == a) | (labels == b)
            machines.append(fit_svm(x[rows], labels[rows] == a))
        return cls(classes, np.array(machines).reshape(-1, x.shape[1]).astype(np.float32))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winning class of each row and its mean chance against the others."""
        votes = np.zeros((len(x), len(self.classes)))
        chance = 1 / (1 + np.exp(-3 * (x @ self.weights.T)))
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            votes[:, a] += chance[:, k]
            votes[:, b] += 1 - chance[:, k]
        best = votes.argmax(1)
        share = votes.max(1) / (len(self.classes) - 1) if len(self.classes) > 1 else np.ones(len(x))
        return np.array(self.classes)[best], share


@dataclass
class LanguageModel:
    """The machines between families and, for each family, between its languages."""

    between: PairwiseVotes
    within: dict[str, PairwiseVotes]

    @classmethod
    def fit(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
        families = np.array([family_of.get(lang, lang) for lang in languages])
        return cls(PairwiseVotes.fit(x, families),
                   {f: PairwiseVotes.fit(x[families == f], languages[families == f]) for f in set(families)})

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        families, score = self.between.predict(x)
        languages = families.astype(object)
        for family, machines in self.within.items():
            rows = families == family
            if rows.any():
                languages[rows], share = machines.predict(x[rows])
                score[rows] *= share
        return languages, score


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, len(batch), 500):
            rows = batch.slice(a, 500)
            vectors = ngram_vectors(rows.column(1)).astype(np.float16)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([v.tobytes() for v in vectors], pa.binary())], names=["lang", "vector"])


def fit_language_model(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """A model from rows of doc_id, text and lang; None if none has a language and a text.

    At most ``per_language`` texts of each language are used, which bounds what
    the driver holds whatever the size of the table.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    # A hash keeps about twice as many as wanted before the exact cut below.
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, (2 * per_language + 50) / n))))
    draw = F.xxhash64("doc_id")
    likely = usable.where(F.pmod(draw, F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))
    rows = likely.select("lang", "text", draw.alias("draw")).orderBy("draw").select("lang", "text").mapInArrow(_vectors, "lang string, vector binary").toPandas()
    rows = rows.groupby("lang").head(per_language)
    x = np.frombuffer(b"".join(rows["vector"]), np.float16).reshape(-1, COLUMNS).astype(np.float32)
    return LanguageModel.fit(x, rows["lang"].to_numpy(dtype=object).astype(str))


def _labeller(model: LanguageModel | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 1000):
                rows = batch.slice(a, 1000)
                known = rows.column(2).to_numpy(zero_copy_only=False).astype(bool) & (model is not None)
                languages, score = np.full(len(rows), UNDETERMINED, object), np.zeros(len(rows))
                if known.any():
                    languages[known], score[known] = model.predict(ngram_vectors(rows.column(1).filter(pa.array(known))))
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(languages, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])
    return label


def predicted_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``docs`` (doc_id, text).

    Texts that are null or hold no letter are ``und`` with score 0, as is every
    text if there is no model. Rows are judged one by one: repeated rows get equal results.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", letters.alias("letters")).mapInArrow(
        _labeller(model), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return predicted_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
