"""All stages of the corpus pipeline, one after another, and the jobs over a folder of tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartwright.llm import queries
from cartwright.llm.token_ids import TextEncoder, tokenizer_path
from cartwright.session import work_folder


@pytest.fixture(scope="module")
def tables(spark):
    """The tables with rows made up for the test: nulls, blanks, a repeated row, and a column that results have too."""
    source, folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), work_folder(spark, "test-corpus")
    for name in ("labels", "benchmark", "embeddings"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n"), (-4, "12 !?"), (-5, "\u00bd")], "doc_id long, text string")
    repeated = docs.where("lang = 'en'").orderBy("doc_id").limit(1)
    (docs.unionByName(repeated).unionByName(odd, allowMissingColumns=True).withColumn("offset", F.lit("mine"))
     .write.parquet(f"{folder}/documents.parquet"))
    return folder


def test_every_stage_keeps_the_documents_and_the_last_one_packs_them(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{work_folder(spark, 'test-stage')}/{name}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns and 0 < docs.count() <= kept
        kept = docs.count()
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    assert len(texts) == kept and min(texts) >= 0

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables).toPandas().sort_values(["sequence_id", "offset"])
    assert (packed.groupby("sequence_id")["length"].cumsum() - packed["length"] == packed["offset"]).all()
    encode = TextEncoder(tokenizer_path("word_bpe_49k.json"))
    ids = packed.sort_values(["doc_id", "start"]).groupby("doc_id")["ids"].apply(b"".join)
    assert ids.to_dict() == {doc: encode(text) + bytes(4) for doc, text in texts.items()}


@pytest.mark.parametrize("job, parts, part", [("document_quality", 4, 2), ("document_toxicity", 5, 0), ("document_languages", 3, 1),
                                              ("text_likelihood", 5, 1)])
def test_scores_cover_every_row_and_name_what_was_held_out(spark, tables, job, parts, part):
    found = getattr(queries, job)(spark, tables).toPandas()
    assert len(found) == spark.read.parquet(f"{tables}/documents.parquet").count()
    expected = [part == np.uint32(row) % parts for row in
                spark.createDataFrame(found[["doc_id"]]).select(F.crc32(F.col("doc_id").cast("string"))).toPandas().iloc[:, 0]]
    assert found["held_out"].tolist() == expected
    assert found["score"].notna().all()
    if job == "document_languages":
        assert set(found.loc[found["doc_id"] < 0, "lang_pred"]) == {"und"}


@pytest.mark.parametrize("job, columns", [
    ("token_planes", ["doc_id", "start", "n_tokens", "ids_crc32"]),
    ("packed_sequences", ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]),
    ("shuffled_shards", ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]),
    ("near_duplicate_documents", ["doc_id", "fingerprint", "component_id"]),
    ("benchmark_overlap", ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])])
def test_jobs_over_tables_cover_every_document(spark, tables, job, columns):
    found = getattr(queries, job)(spark, tables)
    assert found.columns == columns
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert found.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert job == "packed_sequences" or found.count() == docs.count()
