"""The stages of the corpus pipeline, run one after the other over tables with nulls and repeated rows."""

import corpus_pipeline
from pyspark.sql import functions as F

from verdant.llm.common import kept, table


def test_stages_keep_columns_and_only_remove(spark, odd_dir):
    docs = table(spark, odd_dir, "documents").withColumn("_row", F.lit("own"))
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = kept(stage(spark, docs, odd_dir), f"test-{name}")
        assert docs.columns == columns and docs.where("_row <> 'own'").isEmpty()
        left = docs.count()
        assert 0 < left <= n
        n = left
    assert docs.where("n_chars <> length(text)").isEmpty()
    assert docs.groupBy("text").count().where("count > 1").isEmpty()
    mixed = corpus_pipeline.mixing(spark, docs, odd_dir)
    assert mixed.count() == n and mixed.where("taken > 2 * size").isEmpty()


def test_lines_without_a_column_of_lengths(spark, odd_dir):
    docs = table(spark, odd_dir, "documents").select("doc_id", "text").limit(0)
    assert corpus_pipeline.lines(spark, docs, odd_dir).columns == ["doc_id", "text"]
