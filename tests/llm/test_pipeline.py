import corpus_pipeline
from tests.llm.rows import documents, odd_texts, sentence


def test_stages_keep_clean_documents(spark, tmp_path):
    passage = sentence(30, 900)
    clean = [sentence(80 + s, s).capitalize() + "." for s in range(30)]
    junk = [" | ".join(sentence(60, 50 + s).split()) for s in range(30)]
    # a made-up credential
    texts = clean + junk + [clean[0], f"{sentence(90, 200)} {passage}", f"{sentence(90, 201)} token=a1b2c3d4e5"] + odd_texts()
    docs = documents(spark, texts)
    docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 30)) for i in range(60)], "doc_id long, quality int") \
        .coalesce(1).write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(0, passage)], "item_id long, text string").coalesce(1).write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {}
    for name, function in corpus_pipeline.STAGES:
        before = docs.columns
        docs = corpus_pipeline.stage(function(spark, docs, str(tmp_path)), "test")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "token ids" or docs.columns == before
        if name == "secrets":
            assert docs.where("doc_id = 62").first().text.endswith(" [secret]")
    assert set(range(30)) <= kept["token ids"] and not kept["quality"] & set(range(30, 60))
    assert 60 in kept["quality"] and 60 not in kept["near copies"]
    assert 61 in kept["near copies"] and 61 not in kept["decontamination"] and 62 in kept["token ids"]
