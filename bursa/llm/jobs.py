"""Jobs over the tables of a corpus: documents, pages, embeddings, labels and
conversations.  Each takes the session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursa.llm import (
    archives,
    clustering,
    exact_search,
    extraction,
    hard_negatives,
    mixing,
    near_texts,
    near_vectors,
    packing,
    surrogates,
    token_counts,
    toxicity,
)
from bursa.llm.tables import read_corpus
from bursa.llm.vectors import is_finite

TOKENIZER = "byte_bpe_50k.json"
#: Documents that are more likely toxic than not are rejected.
MOST_TOXIC = 0.5
#: Key of the surrogates; whoever knows it can tell which surrogate an entity gets.
SECRET = "corpus"
#: Labels of the embeddings, and the tokens that a short context holds.
LABELS, SHORT_CONTEXT = 10, 512


def default_tokenizer() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def pack(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Packs ``docs`` into sequences of 2048 tokens: one row per piece with a
    checksum of its ids."""
    pieces = packing.cut_documents(docs, tokenizer_file or default_tokenizer())
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(digests)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents."""
    return pack(read_corpus(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives and reads them back: one row per page."""
    listed = archives.write_archives(read_corpus(spark, tables_dir, "pages"))
    columns = ("payload_bytes", "payload_digest", "record_type", "refers_to")
    return archives.read_archives(listed).select(F.col("record_id").alias("page_id"), *columns)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages and its length."""
    texts = extraction.extract_text(read_corpus(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2 and 1 in turn over the sources in code-point order, null
    last.  Heavy sources fade during training and light ones grow; each keeps
    its weight on average."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    sources = docs.groupBy("source").agg(F.lit(1)).select("source", turn.alias("turn"))
    by_turn = lambda heavy, middle, light: F.when(F.col("turn") == 1, heavy).when(F.col("turn") == 2, middle).otherwise(light)
    return sources.select("source", by_turn(6.0, 2.0, 0.5).alias("start_weight"), by_turn(4.0, 2.0, 1.5).alias("end_weight"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and where in training the mix uses each document, in the
    order of its first use."""
    docs = read_corpus(spark, tables_dir, "documents")
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(sizes, source_weights(docs), "size")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position")).orderBy("position", "doc_id")


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return near_vectors.link_vectors(read_corpus(spark, tables_dir, "embeddings"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all
    others, over components in whole 256ths."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(256 * x).cast("double"))
    embeddings = read_corpus(spark, tables_dir, "embeddings")
    finite = embeddings.where(is_finite("embedding")).select("vec_id", whole.alias("embedding"))
    found = exact_search.search_exactly(finite, finite.where("vec_id % 50 = 0"), 5)
    return found.withColumn("score", F.col("score").cast("long"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, one of each marked to stay."""
    return near_texts.group_texts(read_corpus(spark, tables_dir, "documents"))


def toxicity_model(docs: DataFrame, spark: SparkSession, tables_dir: str) -> toxicity.SeverityModel:
    """The severity model fitted to the labelled ones of ``docs``."""
    labels = read_corpus(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.fit_severity(docs, labels)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, and whether they are rejected for it."""
    docs = read_corpus(spark, tables_dir, "documents")
    scored = toxicity.score_severity(docs.select("doc_id", "text"), toxicity_model(docs, spark, tables_dir))
    return scored.select("doc_id", "toxic_probability", "severity", (F.col("toxic_probability") > MOST_TOXIC).alias("toxic"))


def replace_personal_data(spark: SparkSession, tables_dir: str, secret: str = SECRET) -> DataFrame:
    """All documents with surrogates for the personal data in them."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, secret, count_col="replaced")


def mine_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.  Every seventh row gets the
    next label first, as labels are never all right."""
    next_label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    embeddings = read_corpus(spark, tables_dir, "embeddings").withColumn("label", next_label)
    return hard_negatives.mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of all documents, and whether they exceed a short context."""
    docs = read_corpus(spark, tables_dir, "documents")
    counted = token_counts.count_tokens(docs, tokenizer_file or default_tokenizer())
    return counted.withColumn("over_limit", F.col("n_tokens") > SHORT_CONTEXT)


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters."""
    return clustering.cluster_vectors(read_corpus(spark, tables_dir, "embeddings"), width=64, seed="2:")
