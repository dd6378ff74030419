"""Identify languages with one Bloom filter whose slots hold a bit per language.

Learning counts the byte n-grams of every text with a known language.  An n-gram
belongs to the languages in which it is about as frequent as in the one that
uses it most, so passages quoted from another language do no harm.  Each pair
sets the language's bit in a few hashed slots of a table of fixed size.  One
lookup then returns all languages of an n-gram: the bits that its slots have in
common.  Per language the hits of a text are counted, and what its share of set
bits lets one expect by chance is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.session import work_folder

GRAM_BYTES = 4
LEAST_SLOT_BITS, MOST_SLOT_BITS = 21, 24
SLOTS_PER_PAIR = 4
LEAST_SHARE = 0.4
CHUNK_BYTES = 4_000_000
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
UNDETERMINED = "und"
BLANKED = bytes(b if chr(b).isalpha() or b >= 0x80 else 0x20 for b in range(256))


def grams(text: str) -> np.ndarray:
    """The n-grams of a text's lower-case UTF-8 bytes as integers, everything but letters blanked."""
    data = np.frombuffer(b" " + text.lower().encode().translate(BLANKED) + b" ", np.uint8).astype(np.uint32)
    found = data[:max(len(data) - GRAM_BYTES + 1, 0)].copy()
    for byte in range(1, GRAM_BYTES):
        found |= data[byte:byte + len(found)] << np.uint32(8 * byte)
    return found


def _slots(values: np.ndarray, multiplier: int, slot_bits: int) -> np.ndarray:
    return (values.astype(np.uint64) * np.uint64(multiplier)) >> np.uint64(64 - slot_bits)


@dataclass(frozen=True)
class LanguageFilter:
    """The learned filter: ``table`` has a row of language bits for each slot."""

    languages: list[str]
    table: np.ndarray

    def __post_init__(self):
        bits = np.unpackbits(self.table, axis=1, bitorder="little")[:, :len(self.languages)]
        object.__setattr__(self, "by_chance", np.minimum(bits.mean(axis=0) ** len(MULTIPLIERS), 0.999))  # never full
        object.__setattr__(self, "slot_bits", len(self.table).bit_length() - 1)

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language of a text and its share of the evidence; ``und`` and 0 without letters or evidence."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        hits, n = np.zeros(len(self.languages)), 0
        found = grams(text)
        for at in range(0, len(found), CHUNK_BYTES):
            part = found[at:at + CHUNK_BYTES]
            common = np.bitwise_and(*[self.table[_slots(part, multiplier, self.slot_bits)] for multiplier in MULTIPLIERS])
            for byte in range(common.shape[1]):
                seen = np.bincount(common[:, byte], minlength=256)
                bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
                own = hits[8 * byte:8 * byte + 8]
                own += (seen @ bits)[:len(own)]
            n += len(part)
        true_hits = np.maximum((hits - n * self.by_chance) / (1 - self.by_chance), 0)
        if not true_hits.any():
            return self.languages[int(hits.argmax())], 0.0
        best = int(true_hits.argmax())
        return self.languages[best], float(true_hits[best] / true_hits.sum())


def _count_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The n-gram counts of a partition by language, merged as they come."""
    totals: dict[str, pd.Series] = {}

    def merge(language: str, parts: list[np.ndarray]) -> None:
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        new = pd.Series(counts, index=values)
        old = totals.get(language)
        totals[language] = new if old is None else old.add(new, fill_value=0)

    for frame in frames:
        for language, texts in frame.groupby("lang")["text"]:
            parts, size = [], 0
            for text in texts:
                parts.append(grams(text))
                size += len(parts[-1])
                if size > CHUNK_BYTES:
                    merge(language, parts)
                    parts, size = [], 0
            if parts:
                merge(language, parts)
    for language, counts in totals.items():
        yield pd.DataFrame({"lang": language, "gram": counts.index.astype(np.int64), "n": counts.astype(np.int64)})


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """Fit the filter on all ``docs`` (text, lang); rows with a null in either are left out.

    What reaches the driver is the list of languages and the table.  It has four slots
    for each n-gram of a language, up to a fixed number of slots.
    """
    known = docs.select("text", "lang").dropna()
    counts = (known.mapInPandas(_count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    folder = work_folder(docs.sparkSession, "language-grams")
    counts.write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    totals = {row["lang"]: row["total"] for row in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageFilter([], np.zeros((1, 1), np.uint8))
    numbers = F.create_map(*[F.lit(x) for name in languages for x in (name, languages.index(name))])
    sizes = F.create_map(*[F.lit(x) for name in languages for x in (name, float(totals[name]))])
    shares = (counts.withColumns({"share": F.col("n") / sizes[F.col("lang")], "language": numbers[F.col("lang")]})
              .groupBy("gram").agg(F.collect_list(F.struct("language", "share")).alias("by"), F.max("share").alias("most"))
              .select("gram", F.explode(F.filter("by", lambda x: x["share"] >= LEAST_SHARE * F.col("most")))
                      .alias("x")).select("gram", "x.language"))
    per_language = shares.groupBy("language").count().agg(F.max("count")).first()[0]
    slot_bits = min(max((SLOTS_PER_PAIR * per_language).bit_length(), LEAST_SLOT_BITS), MOST_SLOT_BITS)
    table = np.zeros((1 << slot_bits, -(-len(languages) // 8)), np.uint8)

    def slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for multiplier in MULTIPLIERS:
                yield pd.DataFrame({"slot": _slots(frame["gram"].to_numpy(), multiplier, slot_bits).astype(np.int64),
                                    "byte": frame["language"] // 8, "bit": 2 ** (frame["language"] % 8)})

    bits = (shares.mapInPandas(slots, "slot long, byte int, bit int")
            .groupBy("slot", "byte").agg(F.bit_or("bit").alias("bits")).toPandas())
    table[bits["slot"], bits["byte"]] = bits["bits"]
    return LanguageFilter(languages, table)


def language_of(text: Column, learned: LanguageFilter) -> Column:
    """The language of a text, as a struct of lang_pred and score.

    Null and empty texts and those without a letter are undetermined, with score 0; numerals
    like a half or a raised two are no letters.  Texts are read whole, in pieces."""
    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([learned.identify(text) for text in texts], columns=["lang_pred", "score"])

    return identify(text)
