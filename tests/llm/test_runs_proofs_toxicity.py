"""Runs of repeated words, dataset proofs and toxicity against plain versions, on small made-up rows."""

import os
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cartwright.llm import merkle, periodic_runs, toxicity

DOCS = "doc_id long, text string, lang string, runs string, proof string, place long"  # the last three clash with columns in use


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            part = words[start:at + period]
            whole = any(period % short == 0 and part[short:] == part[:-short] for short in range(1, period))
            if at > start and len(part) >= max(6, 4 * period) and not whole:
                found.append((start, len(part), period))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 5, 26])
def test_runs_match_a_plain_search(letters):
    draw = random.Random(letters)
    for _ in range(60):
        texts = []
        for _ in range(draw.randint(1, 6)):
            parts = [draw.choices("abcdefghijklmnopqrstuvwxyz"[:letters], k=draw.randint(1, 12)) * draw.choice([1, 4, 5, 9])
                     for _ in range(draw.randint(0, 5))]
            texts.append(" ".join(word for part in parts for word in part).encode())
        for words, runs in periodic_runs.find_runs(texts):
            assert runs == plain_runs(words)


def test_collapsed_texts_keep_the_first_period(spark):
    rows = [(1, "say no no no no no no more", "en", "x", "y", 3), (2, None, None, None, None, None), (3, " \n ", "en", "", "", 0),
            (4, "é a b " * 4, "en", "x", "y", 1), (1, "say no no no no no no more", "en", "x", "y", 3),
            (5, "very long " * 40_000, "en", "x", "y", 1)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("found", periodic_runs.collapse_repeats(F.col("text")))
    found = [(row["doc_id"], [tuple(run) for run in row["found"]["runs"]], row["found"]["kept"]) for row in docs.collect()]
    assert found == [(1, [(1, 6, 1)], "say no more"), (2, [], ""), (3, [], ""), (4, [(0, 8, 2)], "é a b"),
                     (1, [(1, 6, 1)], "say no more"), (5, [(0, 80_000, 2)], "very long")]
    best = docs.select(periodic_runs.strongest_run(F.col("found.runs")).alias("best")).collect()
    assert best[0]["best"]["period"] == 1 and best[1]["best"] is None
    assert docs.where("false").select("found.*").count() == 0


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[at:at + 8]) for at in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 4])  # one level a pass takes several passes over so few rows
def test_every_row_is_proven_and_a_changed_one_is_not(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8 ** levels)
    groups = {None: 1, "a": 75, "b": 9, "é": 513}
    rows = [(number, f"text {number}", group, None, "mine", number) for group, size in groups.items() for number in range(size)]
    rows += [rows[5], (None, None, "b", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
    proven = merkle.prove_rows(docs, "lang", "doc_id", "leaf").withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof")))
    found = proven.withColumn("other", merkle.fold(F.sha2("leaf", 256), F.col("proof"))).collect()

    def leaf(row):
        return digest(*("-" if value is None else f"{len(str(value))}:{value}" for value in row[:2]))

    ordered = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    subroots = {group: plain_root([leaf(row) for row in ordered if row[2] == group]) for group in groups}
    assert len(found) == len(rows)
    assert {row["lang"]: row["subroot"] for row in found} == subroots
    assert {row[name] for row in found for name in ("root", "folded")} == {plain_root(list(subroots.values()))}
    assert all(row["other"] != row["root"] and row["place"] == row["doc_id"] for row in found)
    assert merkle.prove_rows(docs.where("false"), "lang", "doc_id", "leaf").count() == 0


@pytest.fixture(scope="module")
def corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


def test_disguised_words_are_restored(corpus):
    restorer = toxicity.learn_letters(corpus[0])
    disguised = {"l0s3r": "loser", "5tup1d": "stupid", "tr@sh!!": "trash", "$cum": "scum", "stuuupid": "stupid",
                 "s.t.u.p.i.d": "stupid", "plain,": "plain", "2026": "", "": ""}
    assert {token: restorer[token] for token in disguised} == disguised
    assert "loser" in restorer.words("what a l o s e r") and restorer.words(None) == set()


def test_toxic_texts_are_found_also_when_disguised(spark, corpus):
    docs, labels = corpus
    model = toxicity.learn_toxicity(docs, labels.where("doc_id % 4 <> 0"))
    held_out = docs.join(labels.where("doc_id % 4 = 0"), "doc_id").withColumn("score", toxicity.toxicity(F.col("text"), model))
    shares = {row["toxic"]: row["found"] for row in
              held_out.groupBy("toxic").agg(F.avg((F.col("score") >= 0.5).cast("int")).alias("found")).collect()}
    assert shares[1] > 0.85 and shares[0] < 0.01
    plain = "The one was here. " * 5
    scores = spark.createDataFrame([(plain,), (plain + "w0rthl3ss 5tup1d l0s3r",), (None,), ("",), ("a\n" * 50_000,)], "text string").select(
        toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    clean, disguised, *rest = [row["score"] for row in scores]
    assert clean < 0.5 < disguised and all(0 <= score < 0.5 for score in rest) and rest[0] == rest[1]


def test_without_labels_of_both_kinds_all_texts_score_alike(spark, corpus):
    docs = corpus[0].limit(50)
    nothing = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.learn_toxicity(docs, nothing).restorer.words("words") == {"words"}
    scored = docs.select(toxicity.toxicity(F.col("text"), toxicity.learn_toxicity(docs, nothing)).alias("score")).distinct()
    assert [row["score"] for row in scored.collect()] == [0.5]
