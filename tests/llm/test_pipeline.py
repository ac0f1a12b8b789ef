"""The corpus pipeline as a whole, on the smallest tables."""

import corpus_pipeline


def test_pipeline(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{root}/documents.parquet")
    ids = {r["doc_id"] for r in documents.collect()}
    docs, kept = documents, []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).checkpoint()
        kept.append({r["doc_id"] for r in docs.collect()})
        assert docs.columns == documents.columns or stage is corpus_pipeline.STAGES[-1][1]
    for before, after in zip([ids, *kept], kept):
        assert after <= before
    assert len(kept[1]) < len(kept[0]) and len(kept[-1]) > len(ids) / 3
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()} == kept[-1]
