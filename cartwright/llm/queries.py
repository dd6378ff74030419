"""Jobs over the text tables of a folder: each takes (spark, tables_dir) and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import (bit_planes, interpolation, language, line_quality, merkle, packing, periodic_runs,
                            phrases, sharding, simhash, toxicity, vectors)
from cartwright.llm.token_ids import tokenizer_path
from cartwright.session import work_folder
from cartwright.sources.tables import read_table, read_tables


def token_planes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents as planes; return where each document lies, read from the files."""
    folder = work_folder(spark, "token-planes")
    bit_planes.write_token_files(read_table(spark, tables_dir, "documents"),
                                 tokenizer_path("byte_bpe_50k.json"), f"{folder}/files")
    (bit_planes.read_token_files(spark, f"{folder}/files")
     .withColumns({"n_tokens": (F.octet_length("ids") / 4).cast("long"), "ids_crc32": F.crc32("ids")}).drop("ids")
     .write.parquet(f"{folder}/documents"))
    return (bit_planes.with_corpus_start(spark.read.parquet(f"{folder}/documents"))
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens; one row per piece and its place."""
    pieces = packing.cut_pieces(read_table(spark, tables_dir, "documents"),
                                tokenizer_path("word_bpe_49k.json"), capacity=2048)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards; return each one's shard and place, read from the shards.

    The sizes and checksums let a later run prove that no text changed; the shard
    that a 17th one would give shows how little moves when a shard is added.
    """
    path = f"{work_folder(spark, 'shards')}/rows"
    sharding.write_shards(read_table(spark, tables_dir, "documents"), 16, path)
    return sharding.read_shards(spark, path).select(
        "doc_id", sharding.text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("doc_id"), 17).alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by 4-word shingles and at most 4 differing bits."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, groups and representatives of all embeddings with a cosine of 0.95 or more."""
    return vectors.linked_vectors(read_table(spark, tables_dir, "embeddings"), min_cosine=0.95)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning: by a checksum of its doc_id, one part of ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from labelled ones; a quarter is held out to measure it."""
    docs, labels = read_tables(spark, tables_dir, "documents", "labels")
    model = line_quality.learn_quality(docs, labels.where(~held_out(4, 2)))
    scored = docs.select("doc_id", held_out(4, 2).alias("held_out"),
                         line_quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from labelled ones; a fifth is held out to measure it."""
    docs, labels = read_tables(spark, tables_dir, "documents", "labels")
    model = toxicity.learn_toxicity(docs, labels.where(~held_out(5, 0)))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned from those of known language; a third is held out to measure it."""
    docs = read_table(spark, tables_dir, "documents")
    learned = language.learn_languages(docs.where(~held_out(3, 1)))
    found = docs.select("doc_id", held_out(3, 1).alias("held_out"),
                        language.language_of(F.col("text"), learned).alias("language"))
    return found.select("doc_id", "held_out", "language.lang_pred", "language.score")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold 10 consecutive words of a benchmark item, how many of their words, and which items."""
    found = phrases.overlap(*read_tables(spark, tables_dir, "documents", "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of all documents under word n-grams; a fifth is held out, another fifth sets the weights."""
    docs, fold = read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5
    part = (F.when(held_out(5, 1), interpolation.OTHER).when(fold == 0, interpolation.TUNE)
            .otherwise(interpolation.LEARN))
    found = interpolation.score_texts(docs, part)
    return found.select("doc_id", held_out(5, 1).alias("held_out"), *found.columns[1:])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in ``docs`` (doc_id, text): how many, the strongest, and what stays without repeats."""
    found = docs.select("doc_id", periodic_runs.collapse_repeats(F.col("text")).alias("found"))
    runs, best = F.col("found.runs"), F.col("best")
    lines = F.transform(runs, lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (found.withColumn("best", periodic_runs.strongest_run(runs))
            .select("doc_id", F.size(runs).cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(F.try_divide(1000 * best["length"], best["period"])).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("found.kept", 256).alias("collapsed_sha256")))


def verified_documents(docs: DataFrame) -> DataFrame:
    """Prove that documents belong to a dataset, as they were ``received``.

    ``docs`` has the columns of documents and ``received``, the text as it arrived later.  One
    hash tree covers all rows by language; a changed text leads to another root.
    """
    def leaf(text: str) -> Column:
        return merkle.row_digest(*[F.col(name) for name in ("doc_id", "source", "lang", "n_chars", text)])

    leaves = docs.select("doc_id", "lang", leaf("text").alias("leaf"), leaf("received").alias("claimed"))
    proven = merkle.prove_rows(leaves, "lang", "doc_id", "leaf").withColumn(
        "folded_root", merkle.fold(F.col("claimed"), F.col("proof")))
    beside = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
