"""Jobs whose output is not fixed exactly, checked by their properties."""

import math

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tessera.plans import features, graph, text
from tests import plain_python as ref


def test_power_iteration_assigns_every_linked_checkpoint(spark, small_dir):
    got = {r["puid"]: r["cluster"] for r in graph.power_iteration_clustering(spark, small_dir).collect()}
    linked = set()
    for r in ref.rows(small_dir, "road_links"):
        if r["src_puid"] != r["dst_puid"] and r["trips"] is not None and r["trips"] > 0:
            linked.update([r["src_puid"], r["dst_puid"]])
    assert set(got) == linked and set(got.values()) <= {0, 1}


def test_word2vec_vectors_are_finite_averages(spark, small_dir):
    rows = features.word2vec(spark, small_dir).collect()
    docs = {r["msg_id"] for r in ref.rows(small_dir, "text_msgs", ["msg_id", "payload"]) if r["payload"] is not None}
    assert {r["msg_id"] for r in rows} == docs
    assert all(len(r["vector"]) == 3 and all(math.isfinite(v) for v in r["vector"]) for r in rows)


def test_word2vec_bounds_its_vocabulary_and_trains_in_parts(spark, small_dir, monkeypatch):
    made = []

    class Seen(features.Word2Vec):
        def fit(self, docs):
            made.append((self.getNumPartitions(), super().fit(docs)))
            return made[-1][1]

    monkeypatch.setattr(features, "Word2Vec", Seen)
    rows = features.word2vec(spark, small_dir, slots=16, part_tokens=1000).collect()
    assert rows and all(math.isfinite(v) for r in rows for v in r["vector"])
    assert made[0][0] > 1 and made[0][1].getVectors().count() <= 16


def test_lda_mixtures_are_distributions(spark, small_dir):
    mixtures, topics, loglik, perplexity = features.lda_report(spark, small_dir)
    rows = mixtures.collect()
    # a document with no vocabulary term has an all-zero mixture
    assert rows and all(len(r["topics"]) == 10 and (abs(sum(r["topics"]) - 1) < 1e-6 or sum(r["topics"]) == 0)
                        for r in rows)
    assert sum(1 for r in rows if sum(r["topics"]) > 0) > len(rows) / 2
    assert topics.count() == 10 and math.isfinite(loglik) and math.isfinite(perplexity)


def test_stream_preview_keeps_at_most_ten_rows_per_batch(spark, small_dir):
    rows = text.stream_preview(spark, small_dir).collect()
    per_batch = {}
    for r in rows:
        per_batch[r["batch_id"]] = per_batch.get(r["batch_id"], 0) + 1
    assert rows and all(n <= 10 for n in per_batch.values())


def test_term_slots_need_no_vector_of_all_slots(spark):
    slots, words = 1 << 30, ["road", "lane", "plate", ""]
    found = features.term_slots(spark.createDataFrame([(w,) for w in words], "word string"), slots).collect()
    hashed = HashingTF(numFeatures=slots)
    assert {r["word"]: r["slot"] for r in found} == {w: hashed.indexOf(w) for w in words}


def test_topics_of_one_file_are_learned_in_many_tasks(spark, tmp_path, monkeypatch):
    class Stopped(Exception):
        pass

    class Seen(features.LDA):
        def fit(self, docs):
            raise Stopped(docs.select(F.spark_partition_id()).distinct().count())  # tasks with rows

    monkeypatch.setattr(features, "LDA", Seen)
    # numbers made up for the test stand for words
    text = "concat_ws(' ', transform(sequence(1, 300), i -> cast(hash(id, i) as string))) as text"
    spark.range(4000).coalesce(1).selectExpr("id as doc_id", text).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Stopped) as tasks:
        features.lda_report(spark, str(tmp_path))
    assert tasks.value.args[0] > 1
