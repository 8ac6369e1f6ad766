"""Held-out accuracy of the toxicity and language models, and their odd rows."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerolake.llm import jobs, language_id, toxicity
from tests.llm.rows import data_folder, no_documents, odd_documents


def test_toxic_documents_are_found(spark):
    folder = data_folder("sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic")
    rows = jobs.toxicity_scores(spark, folder).join(labels, "doc_id").filter("held_out and toxic is not null").collect()
    found = [r for r in rows if r["predicted"]]
    assert sum(r["toxic"] for r in found) / len(found) > 0.9
    assert sum(r["toxic"] for r in found) / sum(r["toxic"] for r in rows) > 0.6


def stems_of(text: str) -> list[str]:
    """The stems of a text that stands between two others."""
    ((_, stems, words),) = toxicity.word_stems(pa.array(["one", text, "two"]))
    assert words[0] == words[2] == 1 and words.sum() == len(stems)
    return [bytes(s).decode(errors="ignore") for s in stems[1:-1]]


def test_stems_ignore_punctuation_of_all_kinds():
    assert stems_of("\u201cdreadful\u201d\u2014awful\u00a0été\u2026") == stems_of("dreadful awful été")


def test_scripts_without_spaces_are_read_to_the_end():
    assert [s[:2] for s in stems_of("今天天气很好")] == ["今天", "天天", "天气", "气很", "很好"]
    assert [s[:2] for s in stems_of("ab今。天气 ก\U00020000𠀁")] == ["ab", "今今", "天气", "ก\U00020000", "\U00020000𠀁"]


@pytest.mark.parametrize("telling, plain", [("предатель", "предложение"), ("assassinate", "assassins"), ("dreadfulness", "dreadfuls")])
def test_words_count_to_their_last_letter(spark, telling, plain):
    """Made-up documents of a few words; the classes differ in words that begin alike."""
    rng = random.Random(1)
    words = ["harbour", "morning", "letters", "quietly", "station", "window", "garden", "river"]
    rows = [(i, " ".join([*rng.choices(words, k=30), telling if i % 2 else plain]), i % 2) for i in range(2000)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(rows.filter("doc_id < 1600"))
    means = {r["toxic"]: r["m"] for r in rows.filter("doc_id >= 1600").groupBy("toxic").agg(F.avg(toxicity.toxicity_score(model)).alias("m")).collect()}
    assert means[1] > 0.9 and means[0] < 0.1


def test_languages_are_told_apart(spark):
    folder = data_folder("sf0.01")
    real = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    rows = jobs.languages(spark, folder).join(real, "doc_id").filter("held_out and lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.98


def test_odd_rows(spark):
    docs = odd_documents(spark)
    model = language_id.train(docs.select("doc_id", "text", "lang"))
    got = {r["doc_id"]: r["l"] for r in docs.select("doc_id", language_id.language(model).alias("l")).collect()}
    assert [got[i]["lang"] for i in (3, 4, 5, 8)] == ["und"] * 4
    assert got[1]["lang"] in ("en", "fr")
    labelled = docs.withColumn("toxic", (F.col("doc_id") % 2).cast("int"))
    scores = [r[0] for r in docs.select(toxicity.toxicity_score(toxicity.train(labelled))).collect()]
    assert len(scores) == 12 and all(0 <= s <= 1 for s in scores)


@pytest.mark.parametrize("train", [toxicity.train, language_id.train])
def test_nothing_to_learn_from(spark, train):
    empty = no_documents(spark).withColumn("toxic", F.lit(1))
    model = train(empty)
    column = toxicity.toxicity_score(model) if train is toxicity.train else language_id.language(model)["score"]
    assert {r[0] for r in odd_documents(spark).select(column).collect()} == {0.0}
