"""The operators applied to whole tables: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import attention_lm, language, mixing, near_vectors, neighbours, ngram_join, page_text, pseudonyms, repeats, subwords

#: Enough for a table that is to be read by others only in pseudonymised form; set your own in production.
PSEUDONYM_KEY = "documents"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids, and the text that they spell."""
    model = subwords.PieceModel.load()
    docs = subwords.encode(table(spark, folder, "documents").select("doc_id", "text"), model, without=("text",))
    return subwords.decode(docs, model).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = language.fold(docs["doc_id"]) == 0
    languages = language.learn_languages(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), languages, without=("text",))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with personal data replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymize(table(spark, folder, "documents").select("doc_id", "text"), PSEUDONYM_KEY)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return ngram_join.similar_documents(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = page_text.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"), without=("html",))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors["vec_id"] % 100 == 0)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a model that learnt from four fifths of them."""
    docs = table(spark, folder, "documents")
    return attention_lm.score_texts(docs, language.fold(docs["doc_id"]) == 1, subwords.PieceModel.load())


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere."""
    return repeats.remove_repeats(table(spark, folder, "documents")).drop("spans", "kept")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return near_vectors.near_groups(table(spark, folder, "embeddings"))
