"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
return the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from matchmill.llm import (
    jaccard_join,
    jobs,
    language_id,
    mixing,
    packing,
    substring_dedup,
)
from matchmill.llm.columns import held_out, row_key
from matchmill.llm.tables import DOCUMENTS
from matchmill.llm.workspace import workspace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including those with null text or no letters."""
    model = language_id.train_language_model(docs.filter(~held_out()))
    return (
        language_id.identify_languages(docs, model, carry=COLUMNS)
        .filter("NOT rejected")
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles).

    Identical rows are deduplicated. Documents without words are never clustered. A document with a null id is kept
    unless its cluster contains a non-null id.
    """
    clusters_df = jaccard_join.jaccard_join(docs, n=5, threshold=0.8)
    keys_df = clusters_df.filter("doc_id <=> component_id").select("row_key").distinct()
    return (
        docs.select(row_key(), *COLUMNS)
        .dropDuplicates(["row_key"])
        .join(keys_df, "row_key")
        .select(*COLUMNS)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents that lose all their words as a result.

    Documents with no repeated passages, including those with null or empty text, pass through unchanged.
    """
    cleaned_df = substring_dedup.remove_repeats(
        docs, jobs.REPEAT_WINDOW, carry=("doc_id", "lang", "source", "n_chars")
    )
    n_chars = when(col("n_removed") > 0, length("kept_text")).otherwise(col("n_chars"))
    filtered_df = cleaned_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.withColumns(
        {"text": col("kept_text"), "n_chars": n_chars}
    ).select(*COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample documents to approximate each source's target weight. Drop documents without words."""
    return mixing.repeat_documents(
        docs.select(*COLUMNS), mixing.mix_sources(docs, **jobs.MIX)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence segments with their token ids. Every copy of an upsampled document is packed."""
    return packing.pack_documents(docs, **jobs.PACKING).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as work:
        for _, stage in filter_stages:
            docs = work.save(stage(spark, docs, sf_dir))
        return work.keep(final_stage(spark, docs, sf_dir))
