"""Score texts with word n-grams mixed by deleted interpolation.

The chance of a word mixes how often it follows the word before it, how often it
occurs at all, and an equal chance for every word.  The weights depend on how
often the context was seen, in buckets of doubling frequency, and are learned by
expectation-maximisation on documents whose n-grams the estimates leave out.

Counts of all n-grams of a large corpus fit in no one place.  The corpus is cut
into chunks; each asks for the counts of its own distinct n-grams, sends its own
counts along, and gets back the totals.  An n-gram goes to the task that its hash
names, so a frequent one costs one entry per chunk, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartwright.session import work_folder

CHUNK_TOKENS = 1_000_000
END = xxh64_intdigest(b"")  # no word is empty
LEARN, TUNE, OTHER = 0, 1, 2  # estimates and weights; weights first, then estimates; scored only
STEPS = 8  # steps of log2 chance when held-out counts are summed up
EM_ROUNDS = 40
CONTEXTS = 42
MIX = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def token_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of a text (A-Z as a-z, cut at ASCII white space) and one for its end."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(xxh64_intdigest, [*words, b""]), np.uint64, len(words) + 1)


def _chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of about CHUNK_TOKENS tokens, each of documents with one part in learning."""
    task, numbers = TaskContext.get().partitionId() << 32, count()
    open_chunks: dict[int, tuple[list, list]] = {part: ([], []) for part in (LEARN, TUNE, OTHER)}

    def close(part: int) -> pd.DataFrame:
        docs, hashes = open_chunks[part]
        open_chunks[part] = ([], [])
        words, codes = np.unique(np.concatenate(hashes), return_inverse=True)
        return pd.DataFrame({"chunk": [task + next(numbers)], "part": part, "docs": [docs],
                             "sizes": [[len(x) for x in hashes]], "words": [pack(words)],
                             "codes": [pack(codes.astype(np.uint32))]})

    sizes = dict.fromkeys(open_chunks, 0)
    for frame in frames:
        for doc, text, part in zip(frame["doc_id"].astype(object), frame["text"], frame["part"]):
            docs, hashes = open_chunks[part]
            docs.append(None if pd.isna(doc) else int(doc))
            hashes.append(token_hashes(text))
            sizes[part] += len(hashes[-1])
            if sizes[part] >= CHUNK_TOKENS:
                yield close(part)
                sizes[part] = 0
    for part, (docs, _) in open_chunks.items():
        if docs:
            yield close(part)


def _n_grams(words: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of the word before each token (at a start: the end) and a hash of both together."""
    before = np.r_[np.uint32(0), codes[:-1]]
    before[np.cumsum(sizes) - sizes] = np.searchsorted(words, np.uint64(END))
    pairs = (words[before] * MIX) ^ (words[before] >> np.uint64(31))
    return before, (pairs + words[codes]) * MIX


def _questions(order_bits: int):
    """Each chunk's distinct n-grams, dealt by their highest bits, with its own counts."""
    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                words, codes = unpack(row.words, np.uint64), unpack(row.codes, np.uint32)
                _, pairs = _n_grams(words, codes, np.asarray(row.sizes))
                grams = [(words, np.bincount(codes, minlength=len(words))), np.unique(pairs, return_counts=True)]
                rows = []
                for order, (keys, own) in enumerate(grams, 1):
                    bounds = np.searchsorted(keys >> np.uint64(64 - order_bits), np.arange(1 << order_bits, dtype=np.uint64))
                    for bucket, (a, b) in enumerate(zip(bounds, np.r_[bounds[1:], len(keys)])):
                        if a < b:
                            rows.append((order, bucket, row.chunk, row.part, pack(np.diff(keys[a:b], prepend=np.uint64(0))),
                                         pack(own[a:b].astype(np.uint32))))
                yield pd.DataFrame(rows, columns=["gram", "bucket", "chunk", "part", "keys", "own"])
    return ask


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """The total of every n-gram asked for: in LEARN documents, and in LEARN and TUNE documents."""
    keys = [np.cumsum(unpack(data, np.uint64), dtype=np.uint64) for data in rows["keys"]]
    own = [unpack(data, np.uint32) for data in rows["own"]]
    ends = np.cumsum([len(part) for part in keys])[:-1]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    part = np.repeat(rows["part"].to_numpy(), [len(x) for x in keys])
    own = np.concatenate(own)
    learned = np.bincount(place, weights=own * (part == LEARN), minlength=len(distinct)).astype(np.uint64)
    total = np.bincount(place, weights=own * (part != OTHER), minlength=len(distinct)).astype(np.uint64)
    known = np.zeros((len(rows), 2), np.int64)
    known[0] = (learned > 0).sum(), (total > 0).sum()
    return rows[["gram", "bucket", "chunk"]].assign(
        learned=[pack(x) for x in np.split(learned[place], ends)], total=[pack(x) for x in np.split(total[place], ends)],
        known_learned=known[:, 0], known_total=known[:, 1])


def _counts(row, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a chunk: how often the word, the word before it and both together were counted."""
    codes = unpack(row.codes, np.uint32)
    before, pairs = _n_grams(unpack(row.words, np.uint64), codes, np.asarray(row.sizes))
    answers = sorted(row.answers, key=lambda x: (x["gram"], x["bucket"]))
    single, double = (np.concatenate([unpack(x[column], np.uint64) for x in answers if x["gram"] == gram]).astype(float)
                      for gram in (1, 2))
    return single[codes], single[before], double[np.unique(pairs, return_inverse=True)[1]]


def context_bucket(seen: np.ndarray) -> np.ndarray:
    """0 for unseen contexts, then one bucket for each doubling."""
    return np.minimum(np.frexp(seen)[1], CONTEXTS - 1)


def learn_weights(held_out: pd.DataFrame, uniform: float) -> np.ndarray:
    """Weights of pair, word and equal chances for each context bucket, by expectation-maximisation.

    ``held_out`` has bucket, pair and word (chances in steps of log2, -1 for
    none) and n.  All contexts together give the start, which also stands in for
    some held-out words where a bucket has few.
    """
    chances = np.column_stack([*(np.where(held_out[x] < 0, 0.0, 2.0 ** (-held_out[x] / STEPS)) for x in ("pair", "word")),
                               np.full(len(held_out), uniform)])
    n, bucket = held_out["n"].to_numpy(float), held_out["bucket"].to_numpy()

    def improve(weights: np.ndarray, prior: np.ndarray, group: np.ndarray) -> np.ndarray:
        for _ in range(EM_ROUNDS):
            share = weights[group] * chances
            share *= (n / share.sum(axis=1))[:, None]
            sums = np.stack([np.bincount(group, share[:, k], len(weights)) for k in range(3)], axis=1) + prior
            weights = sums / sums.sum(axis=1, keepdims=True)
        return weights

    start = np.array([[0.2, 0.6, 0.2]])
    overall = improve(start, start, np.zeros(len(n), int))
    weights = improve(np.repeat(overall, CONTEXTS, axis=0), 20 * overall, bucket)
    weights[0] = np.r_[0, weights[0, 1:]] / weights[0, 1:].sum()  # an unseen context has no pairs
    return weights


def score_texts(docs: DataFrame, part: Column) -> DataFrame:
    """Log10 probability of each of ``docs`` (doc_id, text) under the model learned from them.

    ``part`` says what a document is for: LEARN, TUNE (its words set the weights
    before they join the estimates) or OTHER (only scored).  Returns doc_id,
    n_tokens, n_known (tokens that learning documents have), train_tokens,
    base_score (single words with one half added to every count) and score.  A
    null text is an empty one, whose only token is its end.  Repeated rows count
    and come out repeatedly.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "interpolation")
    (docs.select("doc_id", "text", part.cast("int").alias("part"))
     .mapInPandas(_chunks, "chunk long, part int, docs array<long>, sizes array<long>, words binary, codes binary")
     .write.parquet(f"{folder}/chunks"))
    chunks = spark.read.parquet(f"{folder}/chunks")
    n_chunks, *tokens = chunks.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).agg(
        F.count("*"), F.sum(F.when(F.col("part") == LEARN, F.col("n"))), F.sum(F.when(F.col("part") != OTHER, F.col("n")))).first()
    n_learned, n_total = (n or 0 for n in tokens)

    (chunks.mapInPandas(_questions(max(n_chunks.bit_length(), 1)),
                        "gram int, bucket int, chunk long, part int, keys binary, own binary")
     .groupBy("gram", "bucket")
     .applyInPandas(_answer, "gram int, bucket int, chunk long, learned binary, total binary, known_learned long, known_total long")
     .write.parquet(f"{folder}/answers"))
    answers = spark.read.parquet(f"{folder}/answers")
    v_learned, v_total = (n or 0 for n in answers.where("gram = 1").agg(F.sum("known_learned"), F.sum("known_total")).first())

    def answered(rows: DataFrame, column: str) -> DataFrame:
        own = answers.join(rows.select("chunk"), "chunk", "left_semi").groupBy("chunk").agg(
            F.collect_list(F.struct("gram", "bucket", column)).alias("answers"))
        return rows.join(own, "chunk")

    def held_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                word, before, both = _counts(row, "learned")
                with np.errstate(divide="ignore", invalid="ignore"):
                    steps = [np.where(x > 0, np.rint(-STEPS * np.log2(x)), -1).astype(int)
                             for x in (np.where(before > 0, both / before, 0), word / max(n_learned, 1))]
                found = pd.DataFrame({"bucket": context_bucket(before), "pair": steps[0], "word": steps[1]})
                yield found.value_counts().rename("n").reset_index()

    summed = (answered(chunks.where(F.col("part") == TUNE), "learned")
              .mapInPandas(held_out, "bucket int, pair int, word int, n long")
              .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    weights = learn_weights(summed, 1 / (v_learned + 1))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                word, before, both = _counts(row, "total")
                pair, single, equal = weights[context_bucket(before)].T
                chance = pair * both / np.maximum(before, 1) + single * word / max(n_total, 1) + equal / (v_total + 1)
                base = (word + 0.5) / (n_total + 0.5 * (v_total + 1))
                sizes = np.asarray(row.sizes)
                begins = np.cumsum(sizes) - sizes
                yield pd.DataFrame({
                    "doc_id": pd.array(row.docs, "Int64"), "n_tokens": sizes,
                    "n_known": np.add.reduceat((word > 0).astype(int), begins), "train_tokens": n_total,
                    "base_score": np.add.reduceat(np.log10(base), begins), "score": np.add.reduceat(np.log10(chance), begins)})

    return answered(chunks, "total").mapInPandas(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
