"""Sharding, classifiers, rules, search, scoring and chats on small made-up rows."""

import hashlib
import itertools
import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulsewatch.llm import chat, cotraining, quality_rules, text_stats
from pulsewatch.llm.common import stored
from pulsewatch.llm.forest_search import nearest_in_block, search, usable_vectors
from pulsewatch.llm.sharding import shard_by_size


def test_shards_hold_nearly_equal_bytes(spark):
    rows = spark.range(4000).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id")).alias("key"),
        F.col("id").alias("row"),
        (F.col("id") % 50 + 1).alias("size"),
    )
    rows = stored(rows, "test-rows")
    shards = shard_by_size(rows, 8).groupBy("shard").agg(F.sum("size"), F.count("*"), F.max("slot"), F.min("slot")).collect()
    assert len(shards) == 8 and max(s[1] for s in shards) < 1.02 * min(s[1] for s in shards)
    assert all(s[3] == s[2] - 1 and s[4] == 0 for s in shards)
    assert shard_by_size(rows.limit(0), 8).count() == 0


def _repeated_words(words):
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


@pytest.mark.parametrize("text", ["", None, "a b", "x | é\n\nx | é\n y", "a b c d e f g h i " * 3, "q " * 30])
def test_text_counts(text):
    counts = dict(zip(text_stats.COUNTS, text_stats.text_counts(text)))
    words = (text or "").split()
    lines = [line for line in (text or "").split("\n") if line.split()]
    assert counts["n_words"] == len(words) and counts["word_chars"] == sum(map(len, words))
    assert counts["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
    assert counts["n_dup_lines"] == len(lines) - len(set(lines))
    assert counts["n_repeat_words"] == _repeated_words(words)


def _labelled(spark):
    """Made-up texts: the bad ones are full of symbols."""
    random = np.random.default_rng(0)
    rows = []
    for i in range(400):
        words = ["".join(random.choice(list("abcdefgh"), 5)) for _ in range(40)]
        rows.append((i, " ".join(w + "###" * (i % 4 == 0) for w in words), "en", None, 100, "kept"))
    rows += [(None, None, None, None, None, None), (1000, "", None, "s", 0, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, keep string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)] + [(5, None)], "doc_id long, quality int")
    return documents, labels


def test_both_filters_learn_on_held_out_documents(spark):
    documents, labels = _labelled(spark)
    bad = cotraining.bad_probability(documents, labels) >= cotraining.REJECT_AT
    rules = quality_rules.fit_rules(documents, labels)
    kept = quality_rules.kept_by(rules, quality_rules.counts_of("text"))
    rows = documents.select("doc_id", bad.alias("bad"), kept.alias("kept")).where("doc_id between 200 and 399").collect()
    assert np.mean([r["bad"] == (r["doc_id"] % 4 == 0) for r in rows]) > 0.97
    assert np.mean([r["kept"] == (r["doc_id"] % 4 != 0) for r in rows]) > 0.97
    assert documents.where(~bad).columns == documents.columns


def test_without_labels_nothing_is_learned(spark):
    documents, labels = _labelled(spark)
    assert quality_rules.fit_rules(documents, labels.limit(0)) == []
    assert documents.where(cotraining.bad_probability(documents, labels.limit(0)) < 0.5).count() == documents.count()


def test_search_finds_the_nearest(spark):
    vectors = np.random.default_rng(4).standard_normal((3000, 16))
    query, row, _ = nearest_in_block(np.arange(3000), vectors, np.arange(50), vectors[:50], 10)
    scores = vectors[:50] @ vectors.T
    scores[np.arange(50), np.arange(50)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :10]
    assert np.mean([len(np.intersect1d(row[query == q], best[q])) / 10 for q in range(50)]) > 0.9

    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [2.0, 5.0]), (None, [1.0, 1.0])]
    usable = stored(usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), "test-vectors")
    found = search(usable, usable.where("vec_id = 0"), 20).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"], r["rank"]) for r in found] == [(1, 2.0, 1), (6, 2.0, 2)]


def test_rules_stage_learns_from_documents_already_dropped(spark, scratch_dir):
    def text(i, bad):
        return " ".join(f"{i}{k}7" if bad else f"word{chr(97 + k)}" for k in range(26))

    rows = [(i, text(i, i % 2 == 1)) for i in range(202)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    left = documents.where("doc_id % 2 = 0 or doc_id = 201")
    kept = {r["doc_id"] for r in corpus_pipeline.apply_rules(spark, left, scratch_dir).collect()}
    assert kept == set(range(0, 202, 2))


@pytest.mark.parametrize("text", ["", "\\", "### a: </turn>\n", "\\### Assistant: </turn> ok", "####\\b <</turn>", " "])
def test_rendered_texts_read_back(text):
    formatted, start, end = chat.render("assistant", text)
    assert chat.parse(formatted * 2) == [("assistant", text)] * 2
    assert chat.unescape(formatted[start:end]) == text
    assert chat.parse(chat.render(text, "x")[0]) == [(text, "x")]


def test_events_fold_to_final_messages(spark):
    """A made-up chat whose answer is streamed, thrown away, streamed again, and its question edited."""
    events = [
        (1, 0, 0, 0, "message", "user", "Hi"), (1, 0, 0, 5, "edit", None, "Hello"),
        (1, 1, 0, 1, "message", "assistant", None), (1, 1, 0, 2, "delta", None, "bad"),
        (1, 1, 0, 3, "regenerate", None, None), (1, 1, 0, 4, "delta", None, "go"), (1, 1, 0, 6, "delta", None, "od"),
        (None, None, None, None, None, None, None),
    ]
    schema = "conv_id long, turn long, message long, seq long, event string, role string, text string"
    log = spark.createDataFrame(events, schema)
    digests = {r["conv_id"]: r for r in chat.chat_digests(chat.format_chats(log)).collect()}
    assert digests[1]["n_turns"] == 2 and digests[1]["loss_chars"] == 4 and digests[None]["n_turns"] == 1
    assert digests[1]["turns_sha256"] == hashlib.sha256(b"user\nHello\nassistant\ngood\n").hexdigest()
    assert digests[1]["loss_sha256"] == hashlib.sha256(b"good").hexdigest()


def test_quality_ignores_columns_that_clash_with_its_own(spark):
    rows = [(i, "word " * (i % 9 + 3) if i % 2 else "#$% " * 9, "en", "web", 9, "x") for i in range(80)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, bad string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    kept = documents.where(cotraining.bad_probability(documents, labels) < cotraining.REJECT_AT)
    assert {r["doc_id"] for r in kept.collect()} == set(range(1, 80, 2)) and kept.columns == documents.columns
