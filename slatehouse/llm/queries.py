"""Queries that run each operator with production parameters on full Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatehouse.llm import urls
from slatehouse.llm.chat import format_conversations
from slatehouse.llm.decontamination import find_contamination
from slatehouse.llm.fingerprints import cluster_by_edit_distance
from slatehouse.llm.language import fit_language_model, identify_languages
from slatehouse.llm.line_templates import drop_template_lines
from slatehouse.llm.near_duplicates import cluster_near_duplicates
from slatehouse.llm.packing import pack_pieces, tokenize_pieces
from slatehouse.llm.quality import fit_quality_model, score_quality
from slatehouse.llm.sampling import assign_fold
from slatehouse.llm.token_counts import UnigramVocabulary, count_tokens
from slatehouse.operators.layout import ensure_parallelism

# Crawl policy as (verdict, host, path) rules.
URL_RULES = (
    (urls.ALLOW, "org", "/"),
    (urls.BLOCK, "example.org", "/es/"),
    (urls.BLOCK, "example.org", "/en/1"),
    (urls.ALLOW, "com", "/fr/"),
    (urls.BLOCK, "com", "/de/"),
)

# Token id that terminates each document in a training sequence.
END_OF_DOCUMENT = 0


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, partitioned to use all cores even if it is a single small file."""
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain at least half of a benchmark item's five-word shingles.

    Returns one row per matching document and benchmark item.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in five or more documents from each document's text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return drop_template_lines(documents.select("doc_id", "text"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under a 32,000-piece model."""
    path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    vocabulary = UnigramVocabulary.from_sentencepiece(path).with_zipf_scores()
    return count_tokens(read_documents(spark, data_dir), vocabulary)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def edit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by transitively linking pairs with an edit distance of at most 16."""
    return cluster_by_edit_distance(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, holding out a third from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 3) == 1
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores = score_quality(
        read_documents(spark, data_dir), fit_quality_model(documents, labels)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "margin"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``documents``, replacing each piece's token ids with a checksum."""
    path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = tokenize_pieces(documents, path, END_OF_DOCUMENT)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its share, holding out a fifth from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 5) == 0
    model = fit_language_model(documents.filter(~held_out))
    predictions = identify_languages(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with assistant spans as JSON, dropping prefixes of others."""
    rendered = format_conversations(read_corpus_table(spark, data_dir, "conversations"))
    return rendered.withColumn("trained_spans", F.to_json("trained_spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's allow or block verdict and the matching rule for each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return urls.apply_url_rules(pages, urls.create_url_rules(spark, URL_RULES))
