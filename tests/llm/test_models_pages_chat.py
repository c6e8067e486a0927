"""Learned operators on held-out rows; pages, chats and neighbours on small made-up rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from crashlens.llm import chat, html_text, language, neighbors, quality


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    known = docs.select("doc_id", "lang").join(language.document_languages(spark, sf001), "doc_id").where("held_out and lang is not null")
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_or_model(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the cat"), (4, "the cat")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.predicted_languages(rows, None).collect()} == {("und", 0.0)}
    labelled = spark.createDataFrame([(n, t, lang) for n in range(20) for t, lang in (("the cat and this", "en"), ("der Hund und das", "de"), ("le chat et la", "fr"))],
                                     "doc_id long, text string, lang string")
    found = language.predicted_languages(rows, language.fit_language_model(labelled)).collect()
    assert [r.lang_pred for r in sorted(found)] == ["und", "und", "und", "en", "en"]


def test_quality_of_held_out_documents(spark, sf001):
    scores = quality.document_quality(spark, sf001)
    known = scores.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    assert known.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.quality_scores(odd, labels).collect()] == [0.5] * 3


def test_neighbors_reach_nine_tenths_of_the_exact_ones(spark):
    x = np.random.default_rng(1).normal(size=(1500, 16)) * np.linspace(0.5, 2, 1500)[:, None]
    x[700:900] = x[700]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [None] + [1.0] * 15), (2060, [float("nan")] * 16), (2080, [1.0])]
    rows = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(x)] + odd, "id long, vector array<double>")
    got = neighbors.nearest_neighbors(rows, F.col("id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        score = (x * x[query]).sum(axis=1)
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(len(x)), -score))[:10]) & set(own.vec_id))
        assert np.allclose(score[own.sort_values("rank").vec_id], own.sort_values("rank").score)
    assert len(got) == 750 and hits >= 0.9 * 750
    few = neighbors.nearest_neighbors(rows.where("id < 5"), F.col("id") == 0, k=10)
    assert few.count() == 4 and neighbors.nearest_neighbors(rows.limit(0), F.col("id") == 0).count() == 0


# An invented page with unclosed tags and parts around its article.
PAGE = """<html><head><title>t</title><script>var a="</p>"</script></head><body class="has-sidebar"><header>Site</header>
<div id=cookie-notice>We use cookies here, accept them all.</div><div class="content"><h1>Title &eacute;</h1><p>First   part &amp; <a href="x>y">link</a>
text of some length.<p>Second <b>bold</b>er<br>part.<ul><li>one<li>two</ul></div><div class="sidebar"><p>Side text that must not come, long as it is.</p></div>
<div id="comments"><p>Great post! I loved every word of it.</p></div><form>Name <input></form><footer>f</footer>"""


def test_page_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<!-- cut"), (5, "u", "plain  text")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.page_texts(pages).collect()}
    assert got == {1: "Title é\nFirst part & link text of some length.\nSecond bolder part.\none\ntwo", 2: "", 3: "", 4: "", 5: "plain text"}


def test_chat_examples_round_trip(spark):
    # Invented turns that look like the template's own markers.
    rows = [(1, 0, "<|end|>", "a<\\|turn|><|turn|>x<"), (1, 1, "assistant", "<\\\\|<"), (1, 2, None, None), (2, 0, "user", "hi"),
            (3, 0, "assistant", "first"), (3, 1, "user", "mid"), (3, 2, "assistant", "last")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(turns)
    trained = {(r.conv_id, r.example): r.text[r.loss_start: r.loss_start + r.loss_length] for r in examples.collect()}
    assert trained == {(1, 1): "<\\\\\\|<", (1, 2): "", (2, 1): "", (3, 1): "first", (3, 2): "last"}
    digest = lambda t: spark.range(1).select(F.sha2(F.lit(t), 256)).first()[0]
    back = {r.conv_id: r for r in chat.examples_read_back(examples).collect()}
    assert back[1].turns_sha256 == digest("<|end|>\na<\\|turn|><|turn|>x<\nassistant\n<\\\\|<\n\n\n") and back[1].loss_sha256 == digest("<\\\\|<")
    assert (back[3].n_turns, back[3].loss_chars, back[3].loss_sha256) == (3, 9, digest("firstlast"))
    assert chat.examples_read_back(chat.reply_examples(turns.limit(0))).count() == 0


def test_pipeline_keeps_clean_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for name, function in corpus_pipeline.STAGES[:-1]:
        kept = function(spark, docs, odd)
        assert kept.columns == docs.columns and 0.85 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
