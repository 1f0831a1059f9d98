"""Near-duplicate components, fingerprints, language-model scores and chats."""

import base64
import hashlib
import json
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import chats, fingerprints, language_model, near_duplicates
from tests.llm.rows import documents, odd_texts, sentence


def edited(text: str, changes: int, seed: int) -> str:
    draw, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(1000)}"
    return " ".join(words)


def brute_force_components(texts, size, num, den):
    sets = []
    for t in texts:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if x]
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and den * len(sets[i] & sets[j]) >= num * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("size,num,den,tile", [(4, 85, 100, 2_000_000), (5, 4, 5, 300)])
def test_components_equal_brute_force(spark, monkeypatch, size, num, den, tile):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)
    passage = sentence(40, 77)
    texts = odd_texts()
    for s in range(12):
        base = sentence(random.Random(s).choice([3, 8, 20, 60, 200]), 100 + s)
        texts += [base, base.upper(), *[edited(base, c, 10 * s + c) for c in (1, 1, 2, 3, 5)], f"{sentence(90, 500 + s)} {passage}"]
    rows = near_duplicates.near_duplicates(documents(spark, texts).repartition(4), size, num, den).sort("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == brute_force_components(texts, size, num, den)


def test_components_of_odd_rows(spark):
    none = near_duplicates.near_duplicates(documents(spark, []))
    assert none.count() == 0
    lone = documents(spark, [sentence(20, 1)]).withColumn("doc_id", F.lit(None).cast("long"))
    assert [r.component_id for r in near_duplicates.near_duplicates(lone).collect()] == [None]


def test_fingerprints(spark):
    texts = odd_texts() + [sentence(300, s) for s in range(8)]
    rows = fingerprints.fingerprint_edits(documents(spark, texts).repartition(3), 4).sort("doc_id").collect()
    plain = [t or "" for t in texts]
    for i, (row, text) in enumerate(zip(rows, plain, strict=True)):
        half, after = len(text) // 2, plain[(i + 1) % len(plain)]
        assert row.edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
        assert row.n_chars == len(text) and 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    stored = [r.fingerprint for r in rows]
    assert [r.near_edited for r in rows] == list(fingerprints.likeness(stored, [r.edited_fingerprint for r in rows]))
    assert [r.near_next for r in rows] == list(fingerprints.likeness(stored, stored[1:] + stored[:1]))
    assert rows[9].fingerprint == rows[10].fingerprint and rows[9].near_next == 1
    assert rows[14].near_edited > 0.3 > rows[14].near_next
    assert fingerprints.fingerprint_edits(documents(spark, [])).count() == 0


def test_likeness_is_exact():
    draw = np.random.default_rng(1)
    left, right, want = [], [], []
    for common, own in ((0, 0), (5, 0), (0, 7), (40, 3), (10, 900)):
        x = np.unique(draw.integers(0, 1 << 63, common + 2 * own, np.uint64))
        a, b = x[:common + own], np.concatenate([x[:common], x[common + own:]])
        left.append(a), right.append(b)
        want.append(2 * common / (len(a) + len(b)) if len(x) else 1)
    a, b = fingerprints.fingerprints(left), fingerprints.fingerprints(right)
    assert fingerprints.likeness(a, b) == pytest.approx(want)
    tables = [np.frombuffer(base64.b64decode(x), fingerprints._CELL) for x in a]
    assert [sorted(x) for x in fingerprints.recovered(tables)] == [sorted(x) for x in left]
    assert fingerprints.fingerprints([]) == [] and len(fingerprints.likeness([], [])) == 0


def test_language_model_scores(spark):
    texts = odd_texts() + ["the cat sat on the mat " * 20] * 6 + ["the cat sat on the mat", "mat the on sat cat the"]
    docs = documents(spark, texts).repartition(3)
    rows = language_model.score_texts(docs, F.col("doc_id") < len(texts) - 2).sort("doc_id").collect()
    counts = Counter(w for t in texts[:-2] for w in language_model.tokens(t))
    total = sum(counts.values())
    for row, text in zip(rows, texts, strict=True):
        own = language_model.tokens(text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
    assert rows[-2].score > rows[-1].score  # the same words in the order learned are likelier
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert np.power(10, language_model.LogBilinear().table()).sum(axis=1) == pytest.approx(1)


def test_rare_words_are_told_apart_by_context(spark):
    # made-up words of equal count and ending: the even ones follow "left", the odd ones "right"
    lines = [f"{('left', 'right')[i % 2]} w{i:03}ab" for i in range(200)] * 5
    docs = documents(spark, [*lines, "left w198ab", "left w199ab", "right w198ab", "right w199ab"]).repartition(3)
    rows = language_model.score_texts(docs, F.col("doc_id") < len(lines)).sort("doc_id").collect()[-4:]
    assert rows[0].score > rows[1].score + 0.1 and rows[3].score > rows[2].score + 0.1


def test_word_shares_sum_to_one():
    draw = np.random.default_rng(2)
    contexts = language_model.LogBilinear().contexts()
    seen = draw.poisson(0.1, (300, len(contexts))).astype(np.float32)
    vectors, whole = language_model.train_words(seen, contexts)
    shares = np.exp(vectors @ contexts.T + np.log(seen.sum(axis=1, keepdims=True) + 1) - whole)
    assert shares.sum(axis=0) == pytest.approx(1, abs=1e-4)


TOOLS = {"find": {"type": "object", "required": ["q"], "additionalProperties": False,
                  "properties": {"q": {"type": "string"}, "n": {"type": "integer", "minimum": 1}}}}


def test_chats(spark):
    # made-up chat turns and tool calls
    said = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", None), (None, 0, "user", "x"),
                                  (2, 0, None, "é")], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame([
        (1, 1, "a", "find", '{"q": "x"}', ["b"]), (1, 2, "b", "find", '{"n": 0, "z": 1}', None), (1, 3, "c", "gone", "{}", None),
        (1, 1, "a", "find", '{"q": "x"}', ["b"])],
        "conv_id long, turn long, call_id string, name string, arguments string, uses array<string>")
    results = spark.createDataFrame([(1, "b", "2"), (1, "a", "1"), (1, "zz", "0")], "conv_id long, call_id string, result string")
    first, second = chats.format_chats(said, calls, results, TOOLS).sort("conv_id").collect()
    assert (first.n_messages, first.n_calls, first.n_linked, first.n_invalid) == (2, 3, 2, 2)
    messages = json.loads(first.chat)["messages"]
    assert [m.get("tool_call", m).get("id") for m in messages] == [None, None, "b", "b", "a", "a", "c"]
    assert messages[2]["errors"] == ["$.q: missing", "$.n: out of range", "$.z: unknown"]
    assert second.chat == '{"messages":[{"content":"é","role":null}]}'


def test_call_order_ends_with_circles():
    order = chats.call_order([("a", 0, {"b"}), ("b", 1, {"a"}), ("c", 2, set()), ("d", 3, {"c", "unknown"})])
    assert sorted(order, key=order.get) == ["c", "d", "a", "b"]


def test_calls_follow_results_from_much_later_turns(spark):
    # made-up calls: a needs b, b needs c, which is two parts later; d and e wait for each other
    calls = spark.createDataFrame([
        (1, 5, "a", "find", '{"q": "x"}', ["b"]), (1, 7, "b", "find", '{"q": "x"}', ["c", "gone"]), (1, 2100, "c", "find", '{"q": "x"}', []),
        (2, 1, "d", "find", '{"q": "x"}', ["e"]), (2, 1500, "e", "find", '{"q": "x"}', ["d"]), (3, 1, "c", "find", '{"q": "x"}', ["b"])],
        "conv_id long, turn long, call_id string, name string, arguments string, uses array<string>")
    said = spark.createDataFrame([(1, 6, "user", "hi")], "conv_id long, turn long, role string, text string")
    results = spark.createDataFrame([], "conv_id long, call_id string, result string")
    rows = chats.format_chats(said, calls, results, TOOLS).sort("conv_id", "part").collect()
    got = [(r.conv_id, r.part, [m["tool_call"]["id"] for m in json.loads(r.chat)["messages"] if "tool_call" in m]) for r in rows]
    assert got == [(1, 0, []), (1, 2, ["c", "b", "a"]), (2, 1, ["d", "e"]), (3, 0, ["c"])]


@pytest.mark.parametrize("text,error", [
    ("[" * 100_000 + "]" * 100_000, "$: nested too deeply"), ('{"q": NaN}', "$: not JSON"), ('{"n": 1e999}', "$: not JSON"),
    ('{"q": "\\ud800"}', "$: not JSON"), ("", "$: not JSON"), (None, "$: not JSON"), ("[1]", "$: not of type object"), ('{"q": "x"}', "")])
def test_odd_arguments(text, error):
    # arguments made up to be hard to read
    assert chats.check_arguments("find", text, TOOLS) == error
    chats.canonical({"messages": [{"tool_call": {"arguments": chats.parsed_arguments(text)[0]}}]}).encode()


def test_schema_with_several_types():
    schema = {"type": ["string", "null"]}
    assert chats.schema_errors(None, schema) == chats.schema_errors("x", schema) == []
    assert chats.schema_errors(1, schema) == ["$: not of type string or null"]
    assert chats.schema_errors({"a": 1, "b": 2}, {"properties": {"a": True, "b": False}}) == ["$.b: not allowed"]


def test_chats_of_empty_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string, call_id string, name string, "
                                     "arguments string, uses array<string>, result string, part string, later string")
    assert chats.format_chats(none, none, none, TOOLS).count() == 0


def test_keys_of_parts_travel_in_groups(spark):
    """No row is made for a part, and parts that occur in another document are found by batch and place."""
    texts = [" ".join(f"w{n * 7 % 90 + 90 * (i % 30)}" for n in range(80)) for i in range(60)]  # made up: each text comes twice
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = near_duplicates._signatures(docs, 4, 85, 100).localCheckpoint()
    keys = sum(len(near_duplicates.parts(near_duplicates.shingle_set(t, 4), 85, 100)[0][0]) for t in texts)
    groups = rows.where("key_group is not null")
    assert rows.where("key_group is null").count() == 60
    assert groups.selectExpr("sum(length(keys)) / 4 as n").first()[0] * 6 == groups.selectExpr(
        "sum(length(keys)) + sum(length(owners)) as n").first()[0] <= 6 * 2 * keys
    firsts = rows.where("doc_id = twin").select("doc_id")
    assert {r[0] for r in near_duplicates._may_link(rows).collect()} <= {r[0] for r in firsts.collect()}


def test_only_the_first_of_equal_texts_is_compared(spark, monkeypatch):
    """Copies in other partitions are linked without being compared, and texts travel instead of their sets."""
    compared, compare = [], near_duplicates._compare_tiles
    monkeypatch.setattr(near_duplicates, "_compare_tiles", lambda rows, *rest: compared.append(rows) or compare(rows, *rest))
    texts = [sentence(60, i % 4) if i % 4 else edited(sentence(60, 1), 1, 5) for i in range(40)]
    docs = documents(spark, texts).repartition(8, "doc_id")
    found = near_duplicates.near_duplicates(docs, 4, 85, 100).sort("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == brute_force_components(texts, 4, 85, 100)
    assert compared[0].columns == ["tile", "doc_id", "text"]
    pair = {texts[0], texts[1]}  # the others have copies only
    assert {r.text for r in compared[0].collect()} == pair
    assert compared[0].select("doc_id").distinct().count() == len(pair)


def test_few_other_documents_pass_however_many_are_chosen(spark):
    docs = spark.range(400_000).selectExpr("id as doc_id", "'one two' as text")
    chosen = spark.range(0, 400_000, 2).toDF("doc_id")
    found = near_duplicates._sets_of(docs, chosen, 2).selectExpr("count(*) as n", "count_if(doc_id % 2 = 0) as mine").first()
    assert found["mine"] == 200_000
    assert found["n"] < 200_000 * 1.1
