"""The corpus operators against brute force and exact round trips, on small made-up rows."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwright.llm import (bit_planes, chat, interpolation, language, line_quality, packing, phrases, sharding,
                            simhash, vectors)
from cartwright.operators.components import connected_components
from cartwright.llm.token_ids import TextEncoder, tokenizer_path
from cartwright.session import work_folder

ODD_TEXTS = [None, "", " ", "\n\n", "a  b", "The cat.", "The cat.", "x\ty", "<|endoftext|> é́ İstanbul, 12", "long " * 3000]
DOCS = "doc_id long, text string, piece string, shard string"  # the last two clash with columns of results


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(number if number != 3 else None, text, "p", "s") for number, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], DOCS).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def expected_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in [*ODD_TEXTS, ODD_TEXTS[5]]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_encode_like_whole_texts(name):
    draw, encoder = random.Random(1), TextEncoder(tokenizer_path(name))
    bits = ["a", "B", ".", ",", " ", "\n", "\t", "'s", "1", "é", "́", "<|endoftext|>", "\x1d", "Σ", "İ"]
    for text in ("".join(draw.choices(bits, k=draw.randint(1, 9))) for _ in range(3000)):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder(text), "<u4").tolist() == ids, text


@pytest.mark.parametrize("bits", [1, 8])
def test_token_files_give_back_every_id_in_order(spark, docs, nothing, bits):
    for table, expected in ((docs, expected_ids("byte_bpe_50k.json")), (nothing, [])):
        path = work_folder(spark, "test-planes")
        bit_planes.write_token_files(table, tokenizer_path("byte_bpe_50k.json"), path, bits)
        found = bit_planes.read_token_files(spark, path).withColumn("n_tokens", F.octet_length("ids") / 4).cache()
        rows = bit_planes.with_corpus_start(found).orderBy("start").collect()
        assert sorted(np.frombuffer(row["ids"], "<u4").tolist() for row in rows) == sorted(expected)
        assert [row["start"] for row in rows] == np.cumsum([0, *(len(row["ids"]) // 4 for row in rows)])[:-1].tolist()
        order = [-1 if row["doc_id"] is None else row["doc_id"] for row in rows]
        assert order == sorted(order)


def test_packing_keeps_every_piece_and_meets_the_bound(spark, docs, nothing):
    pieces = packing.cut_pieces(docs, tokenizer_path("word_bpe_49k.json"), 64)
    rows = packing.pack(pieces, 64).toPandas().sort_values(["sequence_id", "offset"])
    expected = [ids[at:at + 64] for ids in expected_ids("word_bpe_49k.json") for at in range(0, len(ids), 64)]
    assert sorted(np.frombuffer(ids, "<u4").tolist() for ids in rows["ids"]) == sorted(expected)
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64
    assert rows["sequence_id"].nunique() == packing.lower_bound(rows["length"].to_numpy(), 64)
    assert packing.pack(packing.cut_pieces(nothing, tokenizer_path("word_bpe_49k.json"), 64), 64).count() == 0


def test_bound_counts_pieces_that_cannot_share():
    assert packing.lower_bound(np.array([6, 6, 6, 4, 4]), 10) == 3
    assert packing.lower_bound(np.array([6, 6, 6]), 10) == 3
    assert packing.best_fit_decreasing(np.array([4, 6, 6, 4]), 10)[0].max() == 1


def test_groups_exchange_what_they_could_not_fill(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 40)
    pieces = spark.range(400).selectExpr("id AS doc_id", "0 AS piece", "0L AS start", "1 + id % 7 AS length")
    packed = packing.pack(pieces, 50).toPandas()
    assert len(packed) == 400 and packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 50) + 1


def test_shards_keep_rows_and_a_new_shard_only_takes(spark, docs, nothing):
    path = work_folder(spark, "test-shards")
    sharding.write_shards(docs, 4, path, bucket_bytes=500)
    rows = sharding.read_shards(spark, path).withColumn("grown", sharding.shard_of(F.col("doc_id"), 5)).toPandas()
    assert sorted(rows["text"].fillna("-")) == sorted(text if text is not None else "-" for text in [*ODD_TEXTS, ODD_TEXTS[5]])
    assert all(sorted(part) == list(range(len(part))) for _, part in rows.groupby("shard")["slot"])
    assert ((rows["grown"] == rows["shard"]) | (rows["grown"] == 4)).all()


def test_simhash_groups_match_all_pairs(spark, docs, nothing):
    draw = random.Random(3)
    base = [" ".join(draw.choices("abcdefghijklmnop", k=200)) for _ in range(30)]
    texts = [*ODD_TEXTS, *base, *(text[:-1] + draw.choice("qrst") for text in base for _ in range(3))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row for row in simhash.near_duplicates(table).collect()}

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[at:at + 4]), 42) for at in range(max(len(words) - 3, 1))]
        return sum(1 << bit for bit in range(64) if words and 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    marks = [fingerprint(text) for text in texts]
    root = list(range(len(texts)))
    for _ in root:
        root = [min(root[b] for b in range(len(texts)) if (marks[a] ^ marks[b]).bit_count() <= 4) for a in range(len(texts))]
    assert [found[number]["component_id"] for number in range(len(texts))] == root
    assert [found[number]["fingerprint"] % 2 ** 64 for number in range(len(texts))] == marks
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.where("text LIKE 'The%'").count() == 1
    assert simhash.near_duplicates(nothing).count() == 0


def test_components_follow_chains(spark):
    chain = spark.range(40).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 90L, 80L"))
    found = {row["node"]: row["root"] for row in connected_components(chain).collect()}
    assert found == {**{node: 0 for node in range(1, 41)}, 90: 80}


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 40)
    draw = np.random.default_rng(5)
    base = draw.normal(size=(60, 8))
    matrix = np.vstack([base, base + draw.normal(scale=0.15, size=base.shape), base[:5] * 3])
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    rows = [(number, vector) for number, vector in enumerate([*matrix.tolist(), *odd])]
    found = {row["vec_id"]: row for row in vectors.linked_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    root = np.arange(len(matrix))
    for _ in root:
        root = np.array([root[row].min() for row in near])
    assert [found[number]["n_links"] for number in range(len(matrix))] == (near.sum(axis=1) - 1).tolist()
    assert [found[number]["component_id"] for number in range(len(matrix))] == root.tolist()
    assert all(found[number]["n_links"] == 0 and found[number]["kept"] for number in range(len(matrix), len(rows)))
    assert vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_comparing_vectors_copies_none(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 100)
    monkeypatch.setattr(vectors, "work_folder", lambda _, job: f"{tmp_path}/{job}")
    draw = np.random.default_rng(6)
    base = draw.normal(size=(1000, 40))
    matrix = np.vstack([base, base[:300] + draw.normal(scale=0.3, size=(300, 40)), base[:50]]).astype(np.float32)
    table = spark.createDataFrame(list(enumerate(matrix.tolist())), "vec_id long, embedding array<float>")
    found = {row["vec_id"]: row["n_links"] for row in vectors.linked_vectors(table).collect()}
    unit = matrix.astype(float) / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    assert [found[number] for number in range(len(matrix))] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()
    blocks = spark.read.parquet(f"{tmp_path}/vectors/blocks")
    assert blocks.count() >= 10 and sum(len(row["nodes"]) // 8 for row in blocks.collect()) == 1300
    cells = vectors.Cells(pd.Series([matrix[0].tobytes()]), 1, np.float32, 0.95)
    plan = vectors._compare_blocks(blocks, cells, 0.95)._jdf.queryExecution().toString()
    assert "Exchange hashpartitioning" not in plan and "Exchange SinglePartition" not in plan


def test_phrases_match_a_plain_search(spark, docs, nothing):
    draw = random.Random(8)
    items = [(number, " ".join(draw.choices("abcde", k=size))) for number, size in enumerate([3, 4, 6, 1, 2, 0])]
    texts = [" ".join(draw.choices("abcdef", k=60)) for _ in range(40)] + ["A-b c", None, ""]
    table = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    found = {row["doc_id"]: row for row in phrases.overlap(
        table, spark.createDataFrame([*items, (None, None)], "item_id long, text string"), window=4).collect()}
    for number, text in enumerate(texts):
        words, hit, ids = re.findall("[a-z]", (text or "").lower()), set(), set()
        for item, phrase in items:
            own = phrase.split()
            for part in {tuple(own[at:at + 4]) for at in range(max(len(own) - 3, 1))} - {()}:
                for at in range(len(words) - len(part) + 1):
                    if tuple(words[at:at + len(part)]) == part:
                        hit.update(range(at, at + len(part)))
                        ids.add(str(item))
        assert (found[number]["n_words"], found[number]["n_hit"], found[number]["item_ids"]) == (len(words), len(hit), sorted(ids))


def test_phrases_with_a_word_between_are_near(spark):
    table = spark.createDataFrame([(1, "we saw one very red fox"), (2, "one fox is red")], "doc_id long, text string")
    item = spark.createDataFrame([(1, "one red fox")], "item_id long, text string")
    found, _ = phrases.find_phrases(table, item, slack=1)
    assert found.where("first = 2 AND last = 5 AND moved = 1").count() == 1
    assert phrases.find_phrases(table, item)[0].count() == 0


def test_conversations_survive_control_strings(spark):
    draw = random.Random(2)  # made-up turns, many of which look like the template
    bits = ["\\", "### ", "</turn>", "a", "\n", ": ", "Assistant", "é"]
    turns = [(conv, turn, draw.choice(["user", "assistant", "x: y"]), "".join(draw.choices(bits, k=draw.randint(0, 7))))
             for conv in range(60) for turn in range(4)]
    found = {row["conv_id"]: row for row in chat.format_conversations(
        spark.createDataFrame([*turns, (None, None, None, None)], "conv_id long, turn int, role string, text string")).collect()}
    for conv in range(60):
        own = [turn[2:] for turn in turns if turn[0] == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (
            len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert found[None]["n_turns"] == 1


def test_every_turn_is_escaped_until_it_reads_back():
    # made-up texts: all short sequences of what the template gives a meaning
    pieces = ["\\", "### ", "</turn>", "\n", "User: ", "x"]
    for size in range(6):
        for text in map("".join, itertools.product(pieces, repeat=size)):
            turn = chat.render_turn("user", text)
            assert [found[:2] for found in chat.parse_turns(turn + turn)] == [("user", text)] * 2
    for role in (None, "", "-", "=", "User", "a: b\n### ", "é%41"):
        assert next(chat.parse_turns(chat.render_turn(role, "</turn>")))[:2] == (role, "</turn>")


def test_a_turn_that_cannot_read_back_is_an_error(monkeypatch):
    monkeypatch.setattr(chat, "escape", lambda text: text)
    with pytest.raises(ValueError, match="read back"):
        chat.render_turn("user", "</turn>")


def test_learned_scores_hold_on_held_out_documents(spark, nothing):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = line_quality.learn_quality(table, labels.where("doc_id % 2 = 0"))
    scored = table.join(labels.where("doc_id % 2 = 1"), "doc_id").select(
        ((line_quality.quality(F.col("text"), model) >= 0.7).cast("int") == F.col("quality")).cast("int").alias("right"))
    assert scored.agg(F.avg("right")).first()[0] > 0.95
    learned = language.learn_languages(table.where("doc_id % 2 = 0"))
    found = table.where("doc_id % 2 = 1").select("lang", language.language_of(F.col("text"), learned).alias("found"))
    assert found.agg(F.avg((F.col("lang") == F.col("found.lang_pred")).cast("int"))).first()[0] > 0.95
    assert learned.identify("12 !?") == learned.identify("½ ²²") == learned.identify(None) == ("und", 0.0)
    assert 0 <= model.score([None])[0] <= 1 and language.learn_languages(
        nothing.withColumn("lang", F.lit("en"))).identify("words")[0] == "und"


def test_interpolation_counts_exactly_and_beats_single_words(spark, nothing):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(["red fox", "blue sea", "old oak"]) for _ in range(30)) for _ in range(40)] + [None, "New words"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    part = F.when(F.col("doc_id") >= 35, interpolation.OTHER).when(F.col("doc_id") % 4 == 0, interpolation.TUNE).otherwise(interpolation.LEARN)
    found = {row["doc_id"]: row for row in interpolation.score_texts(table, part).collect()}
    learned = [word for text in texts[:35] for word in [*text.split(), "</s>"]]
    for number, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), "</s>"]
        counts = np.array([learned.count(token) for token in tokens])
        base = np.log10((counts + 0.5) / (len(learned) + 0.5 * (len(set(learned)) + 1))).sum()
        assert (found[number]["n_known"], found[number]["train_tokens"]) == ((counts > 0).sum(), len(learned))
        assert found[number]["base_score"] == pytest.approx(base)
    assert all(found[number]["score"] > found[number]["base_score"] for number in range(40))
    assert interpolation.score_texts(nothing, F.lit(0)).count() == 0
