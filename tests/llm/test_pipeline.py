import pathlib
import sys

sys.path.insert(0, str(pathlib.Path(__file__).resolve().parents[2]))

import corpus_pipeline


def test_every_stage_takes_effect(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    columns, rows = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, small_data), "test-stage")
        assert docs.columns == columns
        rows.append(docs.count())
    assert rows[0] >= rows[1] > rows[2] > rows[3] == rows[4] > 0.5 * rows[0]
    assert docs.where("text like '%@mail%.example.com%'").count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, small_data)
    assert packed.select("doc_id").distinct().count() == rows[4]


def test_stages_keep_odd_rows_and_clashing_columns(spark, small_data):
    """Made-up columns named like those that the stages compute."""
    docs = spark.read.parquet(f"{small_data}/documents.parquet").limit(50)
    odd = docs.limit(2).selectExpr("doc_id + 100000 AS doc_id", "CAST(NULL AS STRING) AS text", "lang", "source", "n_chars")
    docs = docs.unionByName(odd).selectExpr("*", "7.5D AS score", "'mine' AS rejected", "doc_id AS lang_pred", "1 AS shard")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, small_data), "test-stage")
        assert docs.where("score <> 7.5 OR rejected <> 'mine' OR lang_pred <> doc_id OR shard <> 1").isEmpty()
    assert corpus_pipeline.pack_sequences(spark, docs, small_data).select("doc_id").distinct().count() == docs.count() > 20
