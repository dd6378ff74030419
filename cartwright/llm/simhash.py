"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

The 64 bits are cut into one segment more than bits may differ, seen as a ring.
If two fingerprints are close enough, then from some segment on every chain of
consecutive segments stays within its proportional share of the differences:
none in the first segment, at most one in the first two, and so on.  So each
fingerprint is filed by two neighbouring segments, once as they are and once for
every zero bit of the second one set; a pair that meets must pass the longer
chains and then the full comparison.  Within a file only the links that connect
its fingerprints are kept, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartwright.operators.components import connected_components
from cartwright.session import work_folder

HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words.

    A-Z count as a-z, words end at ASCII white space, and a text with fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    n = max(len(words) - shingle_words + 1, 1)
    bounds = zip((ends - lengths)[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter(map(xxh64_intdigest, [joined[a:b] for a, b in bounds], repeat(HASH_SEED)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, a hash of the text and its fingerprint (a 64-bit pattern as long) for ``docs`` (doc_id, text)."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash("text").alias("fingerprint"))


def hex_digits(value: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def segments(max_bits: int) -> list[list[int]]:
    """The bits of a fingerprint, as masks of one bit each, cut into ``max_bits + 1`` segments."""
    return [[1 << int(bit) for bit in part] for part in np.array_split(np.arange(64), max_bits + 1)]


def _within(differing: np.ndarray, start: int, masks: list[int]) -> np.ndarray:
    """Which differences keep to the budget of every chain from ``start``, the whole ring included."""
    total, fits = np.zeros(len(differing), np.int64), np.ones(len(differing), bool)
    for length in range(len(masks)):
        total += np.bitwise_count(differing & np.uint64(masks[(start + length) % len(masks)]))
        fits &= total <= length
    return fits


def _connect(values: np.ndarray, start: int, masks: list[int]) -> Iterator[tuple[int, int]]:
    """Links that connect what is close among ``values``: each one found points to what found it."""
    left = np.unique(values)
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            value = queue.pop()
            near = _within(left ^ value, start, masks)
            if near.any():
                yield from ((int(value), int(other)) for other in left[near])
                queue.extend(left[near])
                left = left[~near]


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprints`` at most ``max_bits`` apart."""
    parts = segments(max_bits)
    masks = [sum(part) for part in parts]

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for start, mask in enumerate(masks):
                following = (start + 1) % len(masks)
                key = values & np.uint64(mask | masks[following])
                rows = [(key, values)]
                for bit in map(np.uint64, parts[following]):
                    zero = values & bit == 0
                    rows.append((key[zero] | bit, values[zero]))
                keys, own = (np.concatenate(column).view(np.int64) for column in zip(*rows))
                yield pd.DataFrame({"start": np.int32(start), "key": keys, "fingerprint": own})

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame()
        for frame in frames:
            rest = pd.concat([rest, frame], ignore_index=True)
            found, rest = _links_of_files(rest, masks, last=False)
            yield found
        if len(rest):
            yield _links_of_files(rest, masks, last=True)[0]

    return (fingerprints.mapInPandas(file, "start int, key long, fingerprint long")
            .repartition("start", "key").sortWithinPartitions("start", "key")
            .mapInPandas(links, "a long, b long").distinct())


def _links_of_files(rows: pd.DataFrame, masks: list[int], last: bool) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The links within each run of equal keys, and the rows of the last run unless it is complete."""
    start, key = rows["start"].to_numpy(), rows["key"].to_numpy()
    values = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
    begins = np.flatnonzero(np.r_[True, (start[1:] != start[:-1]) | (key[1:] != key[:-1])])
    ends = np.r_[begins[1:], len(rows)]
    if not last:
        rest, begins, ends = rows.iloc[begins[-1]:], begins[:-1], ends[:-1]
    else:
        rest = rows.iloc[:0]
    shared = ends - begins > 1
    found = [link for a, b in zip(begins[shared], ends[shared]) for link in _connect(values[a:b], start[a], masks)]
    pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]}), rest


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns doc_id, text_hash, fingerprint (long) and component_id, the smallest
    doc_id that links lead to, for every row; repeated rows come out repeated.
    Texts without words share fingerprint 0.  A null doc_id is never the smallest
    unless a group has no other.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "simhash")
    with_fingerprint(docs, shingle_words).write.parquet(folder)
    found = spark.read.parquet(folder)
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    labelled = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
                .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = labelled.join(smallest, "root").select("fingerprint", "root", "component_id")
    return found.join(labels, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The row of ``docs`` with the smallest doc_id of each group of near duplicates, with all its columns."""
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    key = "row_key"
    while key in docs.columns:
        key += "_"

    def row_key(doc_id: Column, text_hash: Column) -> Column:
        return F.struct(F.xxhash64(doc_id, text_hash).alias("a"), F.hash(doc_id, text_hash).alias("b")).alias(key)

    kept = (near_duplicates(docs, shingle_words, max_bits).groupBy("root").agg(F.min(first).alias("first"))
            .select(row_key(F.col("first.doc_id"), F.col("first.text_hash"))))
    # One key for the join and for repeated rows: the texts are shuffled once.
    keyed = docs.select("*", row_key(F.col("doc_id"), F.xxhash64("text")))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*[F.col(f"`{name}`") for name in docs.columns])
