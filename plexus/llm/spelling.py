"""Grouping spelling variants: words that differ by one letter, the rarer under the commoner.

All words one edit away from a word are generated as hashes, a few hundred each, and
looked up in Bloom filters over the vocabulary, one for each word length.  Only what the
filters let through is spelled out and sent to an exact join with the vocabulary, which
removes false positives.  The filters are broadcast in passes of a fixed size, so a larger
vocabulary means more passes, never a larger broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.documents import read_documents, stored
from plexus.llm.words import mix
from plexus.operators.skew import heavy_keys, join_spread

MIN_LETTERS = 5
MIN_COUNT = 3
#: A form is at least so many times as common as its variant.
COMMONER = 2
#: One occurrence in so many, chosen by checksum, loses a letter.
SLIP = 97
LETTERS = "[a-zÀ-ÿ]+"

#: A filter is an array of 64-bit blocks; a word sets up to five bits of one block.
WORDS_PER_BLOCK = 4
BITS = 5
#: Blocks that one pass broadcasts, at most: 32 MB.
PASS_BLOCKS = 1 << 22
#: Letters of a very long word that are replaced at a time.
STRETCH = 4096

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEED = np.uint64(0xD6E8FEB86659FD93)


def slipped(doc_id: Column, word: Column) -> Column:
    """``word``, without one of its letters where the checksum of ``doc_id:word`` says so; never where the id is null."""
    check = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), word).cast("binary"))
    at = (check % F.char_length(word)).cast("int")
    shorter = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.char_length(word)))
    return F.when(check % SLIP == 0, shorter).otherwise(word)


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` of all runs of Latin letters in whole texts; only A-Z are lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(LETTERS), F.lit(0))
    return (docs.select("doc_id", F.explode(runs).alias("run")).select(slipped(F.col("doc_id"), F.col("run")).alias("word"))
            .where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n + 2, _BASE, np.uint64), np.full(n + 2, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(words: list[str]) -> np.ndarray:
    """A polynomial of the code points, from which the hashes of all edits follow without spelling them out."""
    up, _ = _powers(max(map(len, words), default=0))
    return np.array([(code_points(w) * up[:len(w)]).sum(dtype=np.uint64) for w in words], np.uint64)


def code_points(word: str) -> np.ndarray:
    return np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)


def shorter_hashes(word: np.ndarray, up: np.ndarray, down: np.ndarray) -> np.ndarray:
    """Hashes of the word without its letter 0, 1, 2 and so on."""
    part = np.concatenate((np.zeros(1, np.uint64), np.cumsum(word * up[:len(word)], dtype=np.uint64)))
    return part[:-1] + (part[-1] - part[1:]) * down[1]


def block_and_bits(hashes: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of so many blocks a hash belongs to, and the bits that it sets there."""
    spread = mix(hashes)
    rest, bits = mix(spread ^ _SEED), np.zeros(len(hashes), np.uint64)
    for i in range(BITS):
        bits |= np.uint64(1) << ((rest >> np.uint64(6 * i)) & np.uint64(63))
    return (spread % blocks.astype(np.uint64)).astype(np.int64), bits


class LengthFilters:
    """The Bloom filters of all word lengths, laid end to end, of which one pass holds a stretch."""

    def __init__(self, lengths: dict[int, int]):
        """``lengths`` has the number of words of each length."""
        self.blocks = {length: -(-n // WORDS_PER_BLOCK) for length, n in lengths.items()}
        ends = np.cumsum([0, *self.blocks.values()])
        self.start = dict(zip(self.blocks, ends.tolist()))
        self.total = int(ends[-1])

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Address and bits of words of one length; the address is -1 where no word has that length."""
        blocks = self.blocks.get(length, 0)
        if not blocks:
            return np.full(len(hashes), -1), np.zeros(len(hashes), np.uint64)
        block, bits = block_and_bits(hashes, np.full(1, blocks))
        return block + self.start[length], bits


def _filter_blocks(words: DataFrame, filters: LengthFilters) -> DataFrame:
    """``(block, bits)`` of the filters over the vocabulary."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, sizes = word_hashes(list(batch["word"])), batch["word"].str.len().to_numpy()
            for size in np.unique(sizes):
                block, bits = filters.place(hashes[sizes == size], int(size))
                yield pd.DataFrame({"block": block, "bits": bits.view(np.int64)})

    return words.select("word").mapInPandas(place, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))


def likely_neighbours(words: DataFrame, filters: LengthFilters, low: int, held: np.ndarray, letters: np.ndarray) -> DataFrame:
    """``(word, near)``: edits of each word that the filter blocks from ``low`` on let through.

    Letters are only taken out or replaced by later ones; the other word of the pair
    finds what is left.
    """
    shared = words.sparkSession.sparkContext.broadcast(held)

    def known(hashes: np.ndarray, length: int) -> np.ndarray:
        block, bits = filters.place(hashes, length)
        here = np.flatnonzero((block >= low) & (block < low + len(shared.value)))
        return here[(shared.value[block[here] - low] & bits[here]) == bits[here]]

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, near = [], []
            up, down = _powers(int(batch["word"].str.len().max() or 0))
            for word in batch["word"]:
                points, n = code_points(word), len(word)
                # Taking out any letter of a run of equal ones gives the same word.
                new = np.flatnonzero(np.diff(points, append=np.uint64(0)) != 0)
                found = {word[:i] + word[i + 1:] for i in new[known(shorter_hashes(points, up, down)[new], n - 1)]}
                whole = (points * up[:n]).sum(dtype=np.uint64)
                for first in range(0, n, STRETCH):
                    at, letter = np.nonzero(letters > points[first:first + STRETCH, None])
                    at += first
                    changed = whole + (letters[letter] - points[at]) * up[at]
                    for k in known(changed, n):
                        found.add(word[:at[k]] + chr(letters[letter[k]]) + word[at[k] + 1:])
                words += [word] * len(found)
                near += found
            yield pd.DataFrame({"word": words, "near": near}, dtype=object)

    return words.select("word").mapInPandas(probe, "word string, near string")


def near_words(words: DataFrame, pass_blocks: int = PASS_BLOCKS) -> DataFrame:
    """``(word, near, near_n)``: every pair of words one edit apart, in both directions."""
    lengths = {r["size"]: r["n"] for r in words.groupBy(F.char_length("word").alias("size")).agg(F.count("*").alias("n")).collect()}
    filters = LengthFilters(lengths)
    used = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    letters = np.array(sorted(ord(r["letter"]) for r in used.where("letter <> ''").collect()), np.uint64)
    blocks = stored(_filter_blocks(words, filters), "filter-blocks")
    likely = None
    for low in range(0, max(1, filters.total), pass_blocks):
        held = np.zeros(min(pass_blocks, max(1, filters.total - low)), np.uint64)
        part = blocks.where((F.col("block") >= low) & (F.col("block") < low + pass_blocks)).toPandas()
        held[part["block"].to_numpy(np.int64) - low] = part["bits"].to_numpy(np.int64).view(np.uint64)
        found = likely_neighbours(words, filters, low, held, letters)
        likely = found if likely is None else likely.unionByName(found)
    sure = stored(likely, "likely-neighbours").join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    sure = sure.join(words, "word")
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return sure.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for words with a form: the last form of the chain, by doubling the steps.

    Counts at least double along a chain, so that it has fewer than 64 forms.
    """
    ahead = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        after = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(join_spread(ahead, after, "root", heavy_keys(ahead, "root"), "left"), "word-roots")
        if step.where("next is not null").isEmpty():
            return ahead
        ahead = step.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(words: DataFrame, pass_blocks: int = PASS_BLOCKS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for a vocabulary ``(word, n)`` of distinct words.

    Words are near when one letter is inserted, deleted or replaced.  The form of a word
    is its commonest near word, the first in code-point order among equals, if that is at
    least ``COMMONER`` times as common; else it is null.  ``root`` follows the forms to the last.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words, pass_blocks).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.n") >= COMMONER * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.n")).alias("form_n")), "word-forms")
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents.

    Null and empty texts have no words; repeated rows count again.
    """
    return group_spellings(count_words(read_documents(spark, data_dir).select("doc_id", "text")))
