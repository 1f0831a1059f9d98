import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tessera.llm import pieces, token_files
from tessera.llm.common import map_texts, stage
from tests.llm.rows import documents, odd_texts, sentence

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def random_texts(n: int) -> list[str]:
    draw = np.random.default_rng(3)
    return ["".join(draw.choice(list("ab \n,.1é\t'"), draw.integers(0, 40))) for _ in range(n)]


def test_word_encoder_equals_the_tokenizer():
    plain = Tokenizer.from_file(BPE)
    with open(BPE, encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    texts = [t or "" for t in odd_texts()] + random_texts(2000)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_files_hold_all_ids_in_document_order(spark, tmp_path):
    texts = odd_texts()
    path = str(tmp_path / "tokens")
    token_files.write_tokens(documents(spark, texts).repartition(3), BPE, path)
    rows = token_files.id_checksums(token_files.read_tokens(spark, path)).sort("doc_id").collect()
    plain, start = Tokenizer.from_file(BPE), 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_lengths_are_read_without_ids(spark, tmp_path):
    path = str(tmp_path / "files")
    token_files.write_tokens(documents(spark, ["a b", "c"]), BPE, path)
    plan = token_files.read_tokens(spark, path, ())._jdf.queryExecution().executedPlan().toString()
    assert "tokens:" not in plan.replace("n_tokens", "")


def test_no_documents(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(documents(spark, []), BPE, path)
    assert token_files.read_tokens(spark, path).count() == 0


@pytest.fixture(scope="module")
def codec():
    return pieces.PieceCodec(*pieces.load_pieces(pieces.default_model()))


def test_encoding_has_the_highest_score(codec):
    names, scores, _, _ = pieces.load_pieces(pieces.default_model())
    score = {p: s for p, s in zip(names, scores) if p}
    for word in sentence(40, 2).split() + ["theaestion", "a", "hello", "zzzz"]:
        text = pieces.SPACE + word
        best = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(end):
                best[end] = max(best[end], best[start] + score.get(text[start:end], -np.inf))
        ids = np.frombuffer(codec.encode([word])[0], np.int32)
        assert sum(scores[i] for i in ids) == pytest.approx(best[-1])


def test_pieces_give_the_text_back(spark, codec):
    for text in random_texts(500):
        assert codec.decode(codec.encode([text])[0]) == text
    rows = pieces.encode_pieces(documents(spark, odd_texts()), pieces.default_model()).collect()
    assert len(rows) == len(odd_texts()) and all(r.restored and r.n_ids == len(r.ids) for r in rows)
    assert rows[0].n_ids == 0


def test_texts_are_worked_on_some_at_a_time(spark):
    docs = spark.range(2500).selectExpr("id as doc_id", "'road' as text").coalesce(1)
    found = map_texts(docs, lambda texts: [pa.array([len(texts)] * len(texts))], "together long").collect()
    assert sorted(r.doc_id for r in found) == list(range(2500)) and {r.together for r in found} == {1000, 500}


def test_stored_steps_are_compressed_well(spark):
    file = stage(spark.range(10), "small").inputFiles()[0]
    assert pq.ParquetFile(file.removeprefix("file://")).metadata.row_group(0).column(0).compression == "ZSTD"
