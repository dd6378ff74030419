"""Find test phrases in a corpus through a positional inverted index.

The index holds where each word that the test texts use occurs in the corpus.
A phrase starts from the list of its rarest word: every occurrence, moved back by
the word's place in the phrase, is a possible start.  The starts are intersected
with the equally moved list of the next rarest word and then with those of all
others, so frequent words are only looked up in documents where a phrase is likely.  Everything
runs as joins and aggregations on plain columns.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.session import work_folder

WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all of ASCII but digits and lower-case letters


def words(text: Column) -> Column:
    """The words of a text, A-Z as a-z; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, WORD_BREAKS), "")


def document_key(doc_id: Column, text: Column) -> Column:
    """One number for equal rows, so that different texts under one doc_id stay apart."""
    return F.xxhash64(doc_id, text)


def _intersect(starts: DataFrame, terms: DataFrame, index: DataFrame, slack: int) -> DataFrame:
    """The ``starts`` (doc, phrase, start, first, last, moved) around which all ``terms`` of the phrase occur."""
    expected = (starts.join(terms, "phrase")
                .withColumn("shift", F.explode(F.sequence(F.lit(-slack), F.lit(slack))))
                .withColumn("position", F.col("start") + F.col("offset") + F.col("shift")))
    met = expected.join(index, ["doc", "term", "position"])
    if slack:  # of several occurrences the nearest counts
        met = (met.groupBy("doc", "phrase", "start", "first", "last", "moved", "wanted", "offset")
               .agg(F.min_by("position", F.abs("shift")).alias("position"), F.min(F.abs("shift")).alias("shift")))
    return (met.groupBy("doc", "phrase", "start", "wanted")
            .agg(F.size(F.collect_set("offset")).alias("n"),  # repeated documents are indexed repeatedly
                 F.least(F.min("first"), F.min("position")).alias("first"),
                 F.greatest(F.max("last"), F.max("position")).alias("last"),
                 F.greatest(F.max("moved"), F.max("shift")).alias("moved"))
            .where("n = wanted").select("doc", "phrase", "start", "first", "last", "moved"))


def find_phrases(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> tuple[DataFrame, DataFrame]:
    """Occurrences in ``docs`` (doc_id, text) of every ``window`` consecutive words of ``items`` (item_id, text).

    Returns two tables.  Occurrences: doc (see :func:`document_key`), phrase,
    first and last (the places of its outermost words in the document, from 0)
    and moved (0: exact; else how far a word lies from its place, at most
    ``slack``).  Phrases: phrase and item_id.  An item with fewer words than a
    window is one phrase; one without words has none.  Repeated rows count once
    here; other columns are ignored.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "phrases")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    own = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = stored(own.select("item_id", F.explode(F.transform(
        starts, lambda at: F.slice("words", at, window))).alias("words")).distinct(), "windows")
    phrases = stored(windows.select("words").distinct()
                     .select("words", F.monotonically_increasing_id().alias("phrase")), "phrases")
    vocabulary = stored(phrases.select(F.explode("words").alias("word")).distinct()
                        .select("word", F.monotonically_increasing_id().alias("term")), "terms")

    tokens = docs.select(document_key(F.col("doc_id"), F.col("text")).alias("doc"),
                         F.posexplode(words(F.col("text"))).alias("position", "word"))
    index = stored(tokens.join(vocabulary, "word").select("term", "doc", "position"), "index")
    frequency = stored(index.groupBy("term").agg(F.count("*").alias("frequency")), "frequency")

    by_rarity = Window.partitionBy("phrase").orderBy("frequency", "offset")
    terms = stored(
        phrases.select("phrase", F.size("words").alias("n_words"), F.posexplode("words").alias("offset", "word"))
        .join(vocabulary, "word").join(frequency, "term", "left")
        .withColumns({"rank": F.row_number().over(by_rarity),
                      "known": F.count("frequency").over(Window.partitionBy("phrase"))})
        .where("known = n_words").select("phrase", "n_words", "offset", "term", "rank"), "phrase-terms")

    found = (index.join(terms.where("rank = 1"), "term")
             .select("doc", "phrase", "n_words", (F.col("position") - F.col("offset")).alias("start"),
                     F.col("position").alias("first"), F.col("position").alias("last"), F.lit(0).alias("moved"))
             .distinct())
    complete = found.where("n_words = 1").drop("n_words")
    second = terms.where("rank = 2").select("phrase", "offset", "term", F.lit(1).alias("wanted"))
    rare = index.join(second.select("term").distinct(), "term", "left_semi")
    found = stored(_intersect(found.where("n_words > 1").drop("n_words"), second, rare, slack), "starts")
    two_words = terms.where("n_words = 2").select("phrase").distinct()
    likely = stored(found.select("doc").distinct(), "likely-documents")
    near = index.join(likely, "doc", "left_semi")
    others = terms.where("rank > 2").select("phrase", "offset", "term", (F.col("n_words") - 2).alias("wanted"))
    found = (complete.unionByName(found.join(two_words, "phrase", "left_semi"))
             .unionByName(_intersect(found, others, near, slack)))
    return (stored(found.select("doc", "phrase", "first", "last", "moved").distinct(), "occurrences"),
            windows.join(phrases, "words").select("phrase", "item_id"))


def overlap(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each of ``docs`` (doc_id, text) consists of phrases of ``items`` (item_id, text).

    Returns for every row doc_id, doc (its key), n_words, n_hit (words inside any
    exact occurrence) and item_ids (sorted strings of the items that occur, empty
    if none).  Repeated rows come out repeated; null and empty texts have no words.
    """
    found, phrases = find_phrases(docs, items, window)
    before = Window.partitionBy("doc").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.col("last") - F.greatest("first", F.coalesce(F.max("last").over(before) + 1, F.lit(0))) + 1
    hits = (found.select("doc", "first", "last").distinct().withColumn("new", F.greatest(covered, F.lit(0)))
            .groupBy("doc").agg(F.sum("new").alias("n_hit")))
    matched = (found.select("doc", "phrase").distinct().join(phrases, "phrase")
               .select("doc", F.col("item_id").cast("string").alias("item_id")).distinct()
               .groupBy("doc").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids")))
    rows = docs.select("doc_id", document_key(F.col("doc_id"), F.col("text")).alias("doc"),
                       F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return (rows.join(hits.join(matched, "doc", "left"), "doc", "left")
            .select("doc_id", "doc", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
