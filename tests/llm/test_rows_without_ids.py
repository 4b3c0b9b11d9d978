"""Test that rows with null IDs are distinguished by text, even when their 32-bit text hashes collide."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from matchmill.llm import jobs
from matchmill.llm.mixing import mix_sources, repeat_documents
from matchmill.llm.packing import pack_documents
from matchmill.llm.substring_dedup import remove_repeats
from tests.llm.corpus import bag, table

FIRST, SECOND = "text 30965", "text 390187"
NULL_ID_ROWS = [(None, FIRST), (None, SECOND)]


def test_texts_have_colliding_32_bit_hashes(spark):
    assert table(spark, NULL_ID_ROWS).select(F.hash("text")).distinct().count() == 1


def test_substring_dedup_removes_only_duplicated_text(spark):
    deduped_df = remove_repeats(table(spark, [*NULL_ID_ROWS, (1, FIRST)]), window=2)
    assert bag(deduped_df, "kept_text") == {("",): 2, (SECOND,): 1}


def test_mixing_preserves_rows_with_colliding_hashes(spark):
    docs_df = table(spark, NULL_ID_ROWS).withColumn("source", lit("web"))
    assert bag(repeat_documents(docs_df, mix_sources(docs_df, (1,))), "text") == {
        (FIRST,): 1,
        (SECOND,): 1,
    }


def test_packing_preserves_rows_with_colliding_hashes(spark):
    pieces_df = pack_documents(table(spark, NULL_ID_ROWS), **jobs.PACKING)
    assert bag(pieces_df.filter("start = 0"), "copy", "doc_tokens") == {
        (0, 7): 1,
        (0, 8): 1,
    }
