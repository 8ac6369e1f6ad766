"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py /data/corpus

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next one's ``docs``. The first four
return rows of documents with all their columns; the last one says where each
piece of each document goes in which training sequence.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import exact_dedup, jobs, mixing, packing, simhash, toxicity
from aerolake.llm.storage import stored
from aerolake.session import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that read like those labelled toxic."""
    model = toxicity.train(jobs.toxicity_labels(docs, spark.read.parquet(table_path(data_dir, "labels"))))
    return docs.filter(toxicity.toxicity_score(model) < 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate component.

    Ids may be missing or shared, so a document is known by its place in the
    stored table; one without an id stays only if all its near copies have none.
    """
    place = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("nth")]
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *place)
    prints = stored(docs.select(key.alias("doc_id"), simhash.fingerprint("text").alias("print")), "simhash")
    extra = simhash.near_duplicates(prints).filter(F.col("doc_id") != F.col("component_id")).select("doc_id.file", "doc_id.nth")
    return docs.select(F.struct("*").alias("row"), *place).join(extra, ["file", "nth"], "left_anti").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Thin and repeat documents so that the sources reach their weights, in training order.

    Ids may be missing or shared, so a document is known by its place in the
    stored table too. The random part of file names is left out.
    """
    file = F.regexp_replace(F.col("_metadata.file_name"), "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "")
    key = F.concat_ws(" ", F.col("doc_id").cast("string"), file, F.col("_metadata.row_index").cast("string"))
    sizes = stored(docs.select(key.alias("doc_id"), "source", mixing.word_count("text").alias("size")), "mixing")
    return mixing.in_training_order(docs, mixing.mix(sizes, jobs.weighted_targets(sizes)), key)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences, which follow the order of the stored table."""
    # parts are numbered in the order of the sort, with more digits from 100000 on
    name = F.col("_metadata.file_name")
    part = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long")
    rows = docs.select("doc_id", mixing.word_count("text").alias("size"), part.alias("part"), name.alias("file"), F.col("_metadata.row_index").alias("nth"))
    return packing.pack(rows, order=("part", "file", "nth"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; the result is stored too."""
    docs = jobs.read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("sequence_length").count().orderBy("sequence_length").show()
