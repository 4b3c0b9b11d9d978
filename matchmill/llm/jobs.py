"""Jobs that run the corpus operators on the tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2

from matchmill.llm import (
    embedding_dedup,
    html_extraction,
    jaccard_join,
    language_id,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    substring_dedup,
    url_filter,
)
from matchmill.llm.columns import held_out, words
from matchmill.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from matchmill.llm.url_filter import UrlRule
from matchmill.llm.workspace import repartition_single_file

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
REPEAT_WINDOW = 35
QUALITY_THRESHOLD = 0.3
MIX = {"weights": (5, 2, 1), "volume": 1.5, "max_epochs": 2}
PACKING = {"tokenizer_file": "word_bpe_49k.json", "end_id": 2, "capacity": 4096}


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 0.9."""
    return jaccard_join.jaccard_join(
        DOCUMENTS.read(spark, data_dir), n=3, threshold=0.9
    ).drop("row_key")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9, keeping the first in each cluster."""
    return embedding_dedup.dedup_embeddings(
        EMBEDDINGS.read(spark, data_dir), threshold=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% holdout set from training."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", held_out())
    model = language_id.train_language_model(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, model, carry=("doc_id", "held_out"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or dropped, using the base rule and rules learned from the quality labels."""
    docs = repartition_single_file(DOCUMENTS.read(spark, data_dir))
    results = quality_rules.apply_rules(
        docs, quality_rules.train_rules(docs, LABELS.read(spark, data_dir))
    )
    return results.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", "failed_rule"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back on its similarity to URLs that match a rule."""
    return url_filter.filter_urls(PAGES.read(spark, data_dir), URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated passages, and hash the remaining words."""
    cleaned = substring_dedup.remove_repeats(
        DOCUMENTS.read(spark, data_dir), REPEAT_WINDOW
    )
    fingerprint = sha2(concat_ws(" ", words("kept_text")), 256)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", fingerprint.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the 20% holdout set from training."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", held_out())
    model = quality_classifier.train_quality_model(
        docs.filter("NOT held_out"), LABELS.read(spark, data_dir)
    )
    scored = quality_classifier.score_quality(docs, model, carry=("doc_id", "held_out"))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document segments in each training sequence, with a checksum of their token ids."""
    segments = packing.pack_documents(DOCUMENTS.read(spark, data_dir), **PACKING)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = PAGES.read(spark, data_dir)
    extracted = html_extraction.extract_text(
        pages, html_extraction.train_extractor(pages), carry=("page_id", "url")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix 1.5 times the size of the corpus."""
    return mixing.mix_sources(DOCUMENTS.read(spark, data_dir), **MIX).drop("row_key")
