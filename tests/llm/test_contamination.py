"""Test passages in documents against a search of every window in every text. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from aerolake.llm import contamination, jobs
from tests.llm.rows import data_folder, no_documents, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ITEMS = "item_id long, text string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def searched(text, items):
    """Words, words hit and items found."""
    inside, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(len(item), 10)
        for window in {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else ():
            for i in range(len(inside) - n + 1):
                if tuple(inside[i:i + n]) == window:
                    hit |= set(range(i, i + n))
                    found.add(str(name))
    return len(inside), len(hit), sorted(found)


def check(rows, items):
    for r in rows:
        n, hit, found = searched(r["text"], items)
        assert (r["found"]["n_words"], r["hit"], r["found"]["items"]) == (n, hit, found)
        inside = set()
        for span in r["found"]["spans"]:
            piece = words(r["text"][span["start"]:span["stop"]])
            assert piece == words(r["text"])[span["first_word"]:span["first_word"] + span["words"]]
            inside |= set(range(span["first_word"], span["first_word"] + span["words"]))
        assert len(inside) == hit


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_random_texts(spark, part_bytes):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice(("Is", "été", "a", "b7", "東京")) + rng.choice((" ", ", ", "\n", " . ")) for _ in range(n))
    items = [(i, text(rng.choice((3, 5, 10, 12, 20)))) for i in range(12)] + [(50, "?!"), (51, None), (None, "a"), (3, "b7 b7 b7")]
    texts = [None, "", " .", items[2][1]] + [text(rng.randrange(60)) + rng.choice(items[:12])[1].upper() * rng.randrange(2) for _ in range(60)]
    docs = spark.createDataFrame([(t, "mine") for t in texts], "text string, items string")
    found = contamination.with_test_passages(docs, spark.createDataFrame(items, ITEMS), part_bytes=part_bytes)
    assert found.columns == ["text", "items", "found"]
    rows = found.withColumn("hit", contamination.words_hit(F.col("found"))).collect()
    assert len(rows) == len(texts) and sum(r["hit"] > 0 for r in rows) > 20
    check(rows, [i for i in items if i[0] is not None])


def test_odd_documents_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "the cat sat"), (2, "word " * 12)], ITEMS)
    found = contamination.with_test_passages(odd_documents(spark), items)
    hits = sorted(((r["doc_id"] or 0, r["found"]["items"]) for r in found.filter("size(found.items) > 0").collect()))
    assert hits == [(0, ["1"]), (1, ["1"]), (2, ["1"]), (9, ["2"]), (10, ["1"]), (10, ["1"])]
    assert found.filter("doc_id = 9").first()["found"]["spans"][0]["stop"] == 99_999
    assert contamination.with_test_passages(no_documents(spark), items).count() == 0
    none = contamination.with_test_passages(odd_documents(spark), spark.createDataFrame([], ITEMS))
    assert none.filter("size(found.items) > 0").count() == 0 and none.count() == 12


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_tables(spark, folder):
    items = [tuple(r) for r in spark.read.parquet(f"{data_folder(folder)}/benchmark.parquet").select("item_id", "text").collect()]
    known = {w for _, t in items for w in zip(*(words(t)[i:] for i in range(10)))}
    texts = {r["doc_id"]: words(r["text"]) for r in jobs.read_documents(spark, data_folder(folder)).collect()}
    want = {d for d, w in texts.items() if any(t in known for t in zip(*(w[i:] for i in range(10))))}
    got = jobs.test_passages(spark, data_folder(folder)).collect()
    assert len(got) == len(texts) and {r["doc_id"] for r in got if r["contaminated"]} == want
