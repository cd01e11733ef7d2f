"""A training corpus from raw documents, stage by stage.

Toxic documents go, one document of each group of near duplicates stays,
personal data get surrogates, sources are mixed to their weights, and the mix is
packed into sequences.  Each stage's result is written before the next reads it.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursa.llm import jobs, mixing, near_texts, packing, surrogates, toxicity
from bursa.llm.tables import read_corpus, written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the severity model doesn't hold for toxic."""
    scored = toxicity.score_severity(docs, jobs.toxicity_model(docs, spark, tables_dir))
    return scored.where(F.col("toxic_probability") <= jobs.MOST_TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each document."""
    # Documents without an id go by their text, with numbers so large that one with an id stays instead.
    of_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    known = docs.withColumn("known_as", F.coalesce(F.col("doc_id").cast("long"), of_text))
    groups = near_texts.group_texts(known, "known_as")
    dropped = written(groups.where("not kept").select("known_as").distinct(), "near_duplicates")
    return known.join(dropped, "known_as", "left_anti").dropDuplicates(["known_as", "text"]).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with surrogates for personal data, and their new lengths."""
    replaced = surrogates.replace_entities(docs, jobs.SECRET)
    return replaced.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix uses it, and the
    ``position`` of each use.  The last use of a source may be cut."""
    sized = docs.withColumn("words_", mixing.word_count(F.col("text")))
    mixed = mixing.mix_sources(sized, jobs.source_weights(docs), "words_")
    used = mixing.training_order(mixed)
    is_cut = F.col("length") < F.col("words_")
    used = used.withColumn("text", F.when(is_cut, mixing.first_words(F.col("text"), F.col("length").cast("int"))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        used = used.withColumn("n_chars", F.when(is_cut, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return used.select(*docs.columns, "position")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training sequences in training order: every piece of a document with
    its token ids and its place."""
    uses = docs.select(F.struct("doc_id", "position").alias("use"), "text")
    pieces = packing.cut_documents(uses, jobs.default_tokenizer(), id_col="use")
    return packing.pack_in_order(pieces.select("use.*", *pieces.columns[1:]), "position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
