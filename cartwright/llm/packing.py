"""Pack token sequences of a fixed length as full as they get, with a certificate.

Pieces of documents are dealt to groups that fit in memory.  Each group is
packed by best-fit decreasing, and dual-feasible functions of its lengths give a
number of sequences below which no packing of the group can go.  A group that
reaches this bound keeps its sequences except the emptiest one; a group with a
gap keeps only its full ones.  What was released is exchanged between groups,
which pack again, as long as that saves sequences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.token_ids import text_encoder
from cartwright.session import work_folder

GROUP_PIECES = 20_000
MAX_ROUNDS = 6
END_OF_DOCUMENT = 0


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and cut what is longer than ``capacity`` into pieces.

    Columns: doc_id, piece (from 0), start (ids of the document before the
    piece), length, ids (little-endian unsigned 32-bit integers).  A document
    ends with the end id; null and empty texts have only that.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(tokenizer)
        for frame in frames:
            rows = []
            for doc, text in zip(frame["doc_id"].astype("Int64"), frame["text"]):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, part))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        pieces, "doc_id long, piece int, start long, length long, ids binary")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The most that dual-feasible functions prove: no packing needs fewer sequences.

    Such a function maps lengths so that what fits into a sequence still does,
    so the mapped total over the capacity is a bound.  Tried are the lengths
    themselves, for every limit up to half the capacity the function that rounds
    long pieces up to a sequence and short ones down to nothing, and for small k
    the one that rounds to multiples of capacity / k.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    total = count * np.arange(capacity + 1)
    n_below, sum_below = np.cumsum(count), np.cumsum(total)
    limit = np.arange(1, capacity // 2 + 1)
    long_ones = n_below[-1] - n_below[capacity - limit]
    between = sum_below[capacity - limit] - sum_below[limit - 1]
    best = max(-(-int(sum_below[-1]) // capacity), int((long_ones - (-between // capacity)).max(initial=0)))
    size = np.arange(capacity + 1)
    for k in range(2, 33):
        exact = size * (k + 1) % capacity == 0
        mapped = np.where(exact, size * k, size * (k + 1) // capacity * capacity)
        best = max(best, -(-int((count * mapped).sum()) // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of every piece; the longest go first, each where it leaves least room."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some sequence has room r
    for at in np.argsort(-lengths, kind="stable"):
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        sequence[at], offset[at] = chosen, capacity - room
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return sequence, offset


def _group_packer(capacity: int, number: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda frame: _pack_group(frame, capacity, number)


def _pack_group(frame: pd.DataFrame, capacity: int, number: int) -> pd.DataFrame:
    frame = frame.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
    lengths = frame["length"].to_numpy(np.int64)
    sequence, offset = best_fit_decreasing(lengths, capacity)
    filled = np.bincount(sequence, weights=lengths)
    if len(filled) > lower_bound(lengths, capacity):
        released = filled < capacity
    else:
        released = np.arange(len(filled)) == filled.argmin()
    group = int(frame["pack_group"].iloc[0])
    return frame.assign(sequence_id=(number << 56) + (group << 24) + sequence, offset=offset,
                        released=released[sequence] & (filled[sequence] < capacity))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, start, length and any other columns).

    Columns that have these names, or are called released or pack_group, are replaced.  Lengths are 1 to ``capacity``.  Rows that repeat are separate pieces.  Every
    piece keeps its row; nothing is dropped.  Each round is written to the shared
    work folder, which also bounds what a lost executor costs.
    """
    spark, folder = pieces.sparkSession, work_folder(pieces.sparkSession, "packing")
    pieces = pieces.drop("sequence_id", "offset", "released", "pack_group")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    added = "pack_group long, sequence_id long, offset long, released boolean"
    pieces.write.parquet(f"{folder}/pieces")
    todo, done, before = spark.read.parquet(f"{folder}/pieces"), [], None
    for number in range(MAX_ROUNDS):
        n_pieces = todo.count()
        groups = -(-n_pieces // GROUP_PIECES)
        if before is not None and not n_pieces:
            break
        dealt = todo.withColumn("pack_group", F.pmod(
            F.xxhash64(F.lit(number), "doc_id", "piece", "start"), F.lit(max(groups, 1))))
        (dealt.groupBy("pack_group")
         .applyInPandas(_group_packer(capacity, number), f"{schema}, {added}")
         .write.parquet(f"{folder}/round-{number}"))
        packed = spark.read.parquet(f"{folder}/round-{number}")
        used = packed.select("sequence_id").distinct().count()
        if before is not None and used >= before[1]:
            break
        if before is not None:
            done[-1] = done[-1].where(~F.col("released"))
        done.append(packed)
        before = (n_pieces, packed.where("released").select("sequence_id").distinct().count())
        if groups <= 1:
            break
        todo = packed.where("released").select(*pieces.columns)
    result = done[0]
    for packed in done[1:]:
        result = result.unionByName(packed)
    return result.drop("pack_group", "released")
