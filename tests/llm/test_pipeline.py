"""Stages of the corpus pipeline on small invented documents with awkward columns."""

import random

import corpus_pipeline

CLASHING = {"n_words": 1, "hits": 2, "item_ids": 3, "n_hit": 4, "contaminated": 5, "copy": 6, "rate": 7}


def _prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def _documents(spark, texts):
    names = ", ".join(f"{c} int" for c in CLASHING)
    return spark.createDataFrame([(i, t, "web", *CLASHING.values()) for i, t in enumerate(texts)], f"doc_id long, text string, source string, {names}")


def test_stages_keep_columns_that_operators_add_too(spark, tmp_path):
    passage = _prose(1)
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = _documents(spark, [_prose(2), None, "", f"{_prose(3, 20)} {passage}"])
    clean = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, docs.where("doc_id < 3").collect()))
    mixed = corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns
    assert {tuple(r)[3:] for r in mixed.collect()} <= {tuple(CLASHING.values())}


def test_stages_take_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = _documents(spark, [])
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_benchmark_text, corpus_pipeline.mix_to_weights, corpus_pipeline.shard):
        assert stage(spark, docs, str(tmp_path)).collect() == []
