"""The corpus operators applied to whole tables of a data folder.

Each job takes (spark, data_dir) and returns a DataFrame with one row per
document unless it says otherwise. ``data_dir`` holds ``documents``
(doc_id, text, lang, source, n_chars) and ``labels`` (doc_id, quality, toxic)
as Parquet.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import contamination, exact_dedup, fingerprints, language_id, mixing, packing, pseudonyms, repeated_spans, sharding, simhash, toxicity
from aerolake.llm.storage import stored
from aerolake.session import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def id_fold(folds: int) -> Column:
    """A document's fold, from its id alone, for keeping rows out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def toxicity_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their toxic label, without the held-out fold."""
    marked = labels.select("doc_id", "toxic").filter(F.coalesce(id_fold(5), F.lit(0)) != 0)
    return documents.select("doc_id", "text").join(marked, "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and class of every document; one in five labels is held out of training."""
    documents = read_documents(spark, data_dir)
    model = toxicity.train(toxicity_labels(documents, spark.read.parquet(table_path(data_dir, "labels"))))
    scored = documents.select("doc_id", F.coalesce(id_fold(5) == 0, F.lit(False)).alias("held_out"),
                              toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the equal texts stays: the one with the largest doc_id."""
    keys = stored(read_documents(spark, data_dir).select("doc_id", exact_dedup.text_digest("text").alias("digest")), "exact_duplicates")
    return exact_dedup.mark_copies(keys).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    prints = stored(read_documents(spark, data_dir).select("doc_id", simhash.fingerprint("text").alias("print")), "simhash")
    return simhash.near_duplicates(prints).select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a mix of the sources takes, and when in training it asks for them."""
    sizes = stored(read_documents(spark, data_dir).select("doc_id", "source", mixing.word_count("text").alias("size")), "source_mix")
    mixed = mixing.mix(sizes, weighted_targets(sizes))
    return (mixed.withColumn("position", F.when(F.col("passes") > 0, mixing.demand_time(F.lit(0))))
            .select("doc_id", "size", "source_size", "target", "taken", "position").orderBy("position", "doc_id"))


def weighted_targets(sizes: DataFrame) -> DataFrame:
    """Each source's target for weights 1, 2, 3, 1, ... in name order."""
    return mixing.source_targets(mixing.ranked_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 512 to 4096 words."""
    return packing.pack(read_documents(spark, data_dir).select("doc_id", mixing.word_count("text").alias("size")))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of near-equal bytes; equal texts share a shard."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = stored(read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("group_key")), "balanced_shards")
    return sharding.assign_shards(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one in four ids is held out of training."""
    documents = read_documents(spark, data_dir)
    held_out = F.coalesce(id_fold(4) == 2, F.lit(False))
    model = language_id.train(documents.select("doc_id", "text", "lang").filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def neighbour_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy, with their likeness."""
    return fingerprints.compare_neighbours(read_documents(spark, data_dir))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    The file named by ``spark.aerolake.pseudonym.keyFile`` holds the key. Without
    one, a new random key is drawn: values are linked within the result, but not
    with those of other runs.
    """
    file = spark.conf.get("spark.aerolake.pseudonym.keyFile", None)
    key = spark.read.text(file, wholetext=True).first()[0].strip() if file else secrets.token_hex(16)
    return pseudonyms.pseudonymised(read_documents(spark, data_dir).select("doc_id", "text"), key)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that recur anywhere are cut out."""
    return repeated_spans.remove_repeated(read_documents(spark, data_dir)).drop("text")


def test_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the test items in ``benchmark``."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    found = F.col("found")
    # a generator, so that the texts are searched once and not for every column
    searched = (contamination.with_test_passages(documents, spark.read.parquet(table_path(data_dir, "benchmark")))
                .select("doc_id", F.inline(F.array(found))))
    spans = F.struct("spans")
    return searched.select("doc_id", "n_words", contamination.words_hit(spans).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                           F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256")).withColumn("contaminated", F.col("n_hit") > 0)
