"""From raw documents to packed training sequences, in stages.

Every stage reads what the one before it kept.  Results between stages are
written as Parquet in the shared work folder, so a stage that fails can run again
without the ones before it.

Extra columns of the documents are kept until the last stage.  Null, empty and blank
texts go with the language stage, which finds no letters in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import language, line_quality, packing, phrases, simhash
from cartwright.llm.token_ids import tokenizer_path
from cartwright.session import work_folder
from cartwright.sources.tables import read_table

LEAST_QUALITY = 0.7
LEAST_LANGUAGE_SCORE = 0.3
SEQUENCE_TOKENS = 2048


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines look like those of documents labelled good; repeated rows get the same verdict."""
    model = line_quality.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(line_quality.quality(F.col("text"), model) >= LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognisable language; texts without letters or with no clear language go."""
    found = language.language_of(F.col("text"), language.learn_languages(docs))
    return docs.where((found["lang_pred"] != language.UNDETERMINED) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id; of repeated rows one is kept."""
    return simhash.keep_one_of_each_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no 10 consecutive words with a benchmark item."""
    found, _ = phrases.find_phrases(docs, read_table(spark, sf_dir, "benchmark"), window=10)
    path = f"{work_folder(spark, 'contaminated')}/documents"
    found.select("doc").distinct().write.parquet(path)
    hit = spark.read.parquet(path)  # few documents: written, their size lets Spark choose the join
    return docs.join(hit, phrases.document_key(docs["doc_id"], docs["text"]) == hit["doc"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of the remaining documents, packed into training sequences.

    One row per piece of a document: doc_id, piece, start, length, ids (little-endian unsigned
    32-bit integers), and its place, sequence_id and offset.  A null text has only its end id."""
    path = f"{work_folder(spark, 'pieces')}/ids"
    (packing.cut_pieces(docs, tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS)
     .withColumn("number", F.monotonically_increasing_id()).write.parquet(path))
    pieces = spark.read.parquet(path)  # only places go through the rounds of packing, not ids
    places = packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS).select("number", "sequence_id", "offset")
    return pieces.join(places, "number").drop("number")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; return what the last one made."""
    folder = work_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
