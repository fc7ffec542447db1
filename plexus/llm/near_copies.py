"""Exact Jaccard join of documents on word shingles, by grouped prefixes.

Shingles are put in one order for all documents, rare ones first.  Two sets with a
Jaccard similarity of 85 % or more, say, must then share a shingle among the first 15 %
of each, the prefix.  Documents with the same set count once, and sets of one size with the
same prefix form a group; only groups are matched, and their members are verified.

The result is the connected components of all links, which makes it possible to skip
most pairs inside a family of copies without losing a link that matters:

1. every set is compared with the leader of each prefix shingle, the smallest group that
   has it, which joins most families in one step;
2. where a prefix shingle still lies in several components, all pairs across components
   are compared.  Pairs within a component can no longer change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plexus.llm.documents import read_documents, stored
from plexus.llm.words import inside, mix, sequence_hashes, split_words, text_blocks
from plexus.operators.components import connected_components

#: Words of a shingle and least similarity of a link, where the caller names no others.
SHINGLE_WORDS = 4
PERCENT = 85
#: Shingle counts are kept in this many slots, a fixed quarter of a million numbers.
SLOTS = 1 << 18
#: A slot holds a common shingle when it is this many quartile distances above the median.
EXCESS = 6
#: Least size of the bit sketch from which a lower bound of the difference of two sets is read.
SKETCH_BITS = 1024

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[bytes], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and where each text's begin.

    A text with fewer than ``size`` words has one shingle, the whole sequence.
    """
    words = split_words([t.lower() for t in texts])
    starts = inside(words, size)
    hashes, owner = sequence_hashes(words.hash, size)[starts], words.text[starts]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = [sequence_hashes(words.hash[words.first[i]:words.first[i + 1]], words.counts[i])[0] for i in short]
    hashes = np.concatenate((hashes, np.array(whole, np.uint64)))
    owner = np.concatenate((owner, short))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def common_slots(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """How far above the usual count each slot of shingle hashes is, over all documents, in powers of two.

    A shingle stands out once its count passes a few times the spread of the slots, which
    grows with the square root of the corpus and not with the corpus itself.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, texts in text_blocks(batch["text"]):
                slots = shingle_sets(texts, shingle_words)[0] % np.uint64(SLOTS)
                total += np.bincount(slots.astype(np.int64), minlength=SLOTS)
        slot = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slot, "n": total[slot]})

    counts = stored(docs.select("text").mapInPandas(count, "slot int, n long")
                    .groupBy("slot").agg(F.sum("n").alias("n")), "shingle-slots")
    # Rare shingles fill all slots about evenly; how evenly shows from which excess on a slot holds a common one.
    filled = counts.agg(F.percentile("n", [0.25, 0.5]).alias("q"), F.count("*").alias("slots")).first()
    low, middle = filled["q"] if filled["slots"] > SLOTS // 2 else (0.0, 0.0)
    excess = (F.col("n") - middle) / max(1.0, EXCESS * (middle - low))
    high = counts.where(excess > 1).select("slot", F.ceil(F.log2(excess)).alias("level"))
    levels = np.zeros(SLOTS, np.uint8)
    for row in high.toLocalIterator():
        levels[row["slot"]] = row["level"]
    return levels


def bit_sketch(hashes: np.ndarray) -> bytes:
    """The parity of the set in each of at least two slots per member; a power of two of slots."""
    slots = max(SKETCH_BITS, 1 << (2 * len(hashes)).bit_length())
    parity = np.bincount((mix(hashes) % np.uint64(slots)).astype(np.int64), minlength=slots) & 1
    return np.packbits(parity.astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """At least so many members are in one of two sets only; the larger sketch is folded first."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def signatures(docs: DataFrame, levels: np.ndarray, shingle_words: int, percent: int) -> DataFrame:
    """Size, identity (``s1, s2``), prefix with its hash, and bit sketch of each document's set."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].astype("Int64").array
            for at, texts in text_blocks(batch["text"]):
                hashes, first = shingle_sets(texts, shingle_words)
                rows = []
                for low, high in zip(first, first[1:]):
                    own = hashes[low:high]
                    n = len(own)
                    common = levels[(own % np.uint64(SLOTS)).astype(np.int64)]
                    size = n - -(-percent * n // 100) + 1 if n else 0
                    prefix = own[np.argsort(common, kind="stable")[:size]]
                    rows.append((n, *(mix(x).sum().astype(np.int64) for x in (own, own ^ _SPREAD, prefix)),
                                 prefix.astype(np.int64), bit_sketch(own)))
                frame = pd.DataFrame(rows, columns=["n", "s1", "s2", "p", "prefix", "sketch"])
                frame.insert(0, "doc_id", ids[at:at + len(texts)])
                yield frame

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sign, "doc_id long, n int, s1 long, s2 long, p long, prefix array<long>, sketch binary")


def _sizes_fit(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def verified(pairs: DataFrame, signed: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are links.

    Bit sketches, which never rule out a link, leave few pairs; those are decided
    by the shingles of both texts.
    """
    def side(name: str) -> DataFrame:
        return signed.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    def sift(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = (100 - percent) * (batch["n_a"] + batch["n_b"])
            keep = [(100 + percent) * least_difference(x, y) <= most
                    for x, y, most in zip(batch["sketch_a"], batch["sketch_b"], total)]
            yield batch.loc[keep, ["a", "b"]]

    likely = stored(pairs.where("a <> b").join(side("a"), "a").join(side("b"), "b")
                    .where(_sizes_fit(F.col("n_a"), F.col("n_b"), percent)).mapInPandas(sift, "a long, b long"), "likely-pairs")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["text_a"], batch["text_b"]):
                hashes, first = shingle_sets([x.encode(), y.encode()], shingle_words)
                both = len(hashes) - len(np.unique(hashes))
                keep.append(100 * both >= percent * (len(hashes) - both))
            yield batch.loc[keep, ["a", "b"]]

    def text(name: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    return likely.join(text("a"), "a").join(text("b"), "b").mapInPandas(verify, "a long, b long")


def open_postings(heads: DataFrame) -> DataFrame:
    """``(shingle, group, n, place)`` for each prefix shingle that more than one set has."""
    postings = heads.select(F.col("doc_id").alias("group"), "n", "sets", F.posexplode("prefix").alias("place", "shingle"))
    of_shingle = F.sum("sets").over(Window.partitionBy("shingle"))
    return postings.withColumn("sets", of_shingle).where("sets > 1").drop("sets")


def _pairs_with_leaders(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Every set with the leader of each of its prefix shingles, among groups of similar size."""
    band = F.floor(F.log(F.col("n").cast("double")) / -np.log(percent / 100)).alias("band")
    banded = postings.select("shingle", "group", band)
    leaders = stored(banded.groupBy("shingle", "band").agg(F.min("group").alias("leader")), "prefix-leaders")
    led = banded.join(leaders, ["shingle", "band"]).select("group", "leader")
    own = groups.select("group", F.col("group").alias("leader"))
    return (led.unionByName(own).distinct().join(groups.select("group", "set"), "group")
            .select(F.col("set").alias("a"), F.col("leader").alias("b")).where("a <> b"))


def _pairs_across_components(postings: DataFrame, groups: DataFrame, components: DataFrame,
                             percent: int) -> DataFrame:
    """All pairs of sets that share a prefix shingle but no component yet.

    The largest component of a shingle is only ever matched with the rest, so a
    family of copies does not meet itself.
    """
    members = stored(groups.join(components.select(F.col("id").alias("set"), "component"), "set", "left")
                     .withColumn("component", F.coalesce("component", "set")), "group-members")
    units = members.select("group", "component").distinct()
    split = stored(postings.join(units, "group"), "component-postings")
    mixed = stored(split.groupBy("shingle", "component").agg(F.count("*").alias("units"))
                   .groupBy("shingle").agg(F.max(F.struct("units", "component"))["component"].alias("main"),
                                           F.count("*").alias("components"))
                   .where("components > 1").drop("components"), "mixed-shingles")
    meeting = stored(split.join(mixed, "shingle"), "meeting-postings")
    x, y = meeting.where("component <> main").alias("x"), meeting.alias("y")
    rest = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    pairs = (x.join(y, F.col("x.shingle") == F.col("y.shingle"))
             .where((F.col("x.component") < F.col("y.component"))
                    | ((F.col("y.component") == F.col("y.main")) & (F.col("x.component") != F.col("y.component"))))
             .where(_sizes_fit(F.col("x.n"), F.col("y.n"), percent))
             .where((100 + percent) * rest >= percent * (F.col("x.n") + F.col("y.n")))
             .select(F.col("x.group").alias("group_a"), F.col("x.component").alias("component_a"),
                     F.col("y.group").alias("group_b"), F.col("y.component").alias("component_b")).distinct())
    for name in "ab":
        pairs = pairs.join(members.select(F.col("group").alias(f"group_{name}"), F.col("component").alias(f"component_{name}"),
                                          F.col("set").alias(name)), [f"group_{name}", f"component_{name}"])
    return pairs.select("a", "b")


def link_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two texts are linked when their sets of shingles of ``shingle_words`` words have a
    Jaccard similarity of ``percent`` (below 100) or more.

    ``component_id`` is the smallest ``doc_id`` that links lead to.  A text without
    words (null, empty, blank) has no shingles and no links.  Where rows share an id,
    one of their texts is compared and all get its component; a null id has a null
    component.  Other columns are not carried.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(signatures(texts, common_slots(texts, shingle_words), shingle_words, percent), "shingle-signatures")
    linked = signed.where("n > 0 and doc_id is not null")
    if not linked.groupBy("doc_id").count().where("count > 1").isEmpty():
        texts = stored(texts.where("doc_id is not null").groupBy("doc_id").agg(F.min("text").alias("text")), "one-text")
        linked = stored(signatures(texts, common_slots(texts, shingle_words), shingle_words, percent), "shingle-signatures").where("n > 0")

    # One document stands for each set, and one set for each group of equal size and prefix.
    same = stored(linked.groupBy("n", "p", "s1", "s2").agg(F.min("doc_id").alias("set")), "equal-sets")
    groups = stored(same.select("n", "p", "set").join(
        same.groupBy("n", "p").agg(F.min("set").alias("group")), ["n", "p"]).select("group", "set"), "prefix-groups")
    sizes = groups.groupBy(F.col("group").alias("doc_id")).agg(F.count("*").alias("sets"))
    postings = stored(open_postings(linked.select("doc_id", "n", "prefix").join(sizes, "doc_id")), "open-postings")

    links = stored(verified(_pairs_with_leaders(postings, groups, percent), linked, texts, shingle_words, percent), "links")
    components = stored(_components(spark, links), "components")
    across = _pairs_across_components(postings, groups, components, percent)
    more = stored(verified(across, linked, texts, shingle_words, percent), "more-links")
    if not more.isEmpty():
        components = stored(_components(spark, links.unionByName(more)), "components")
    of_doc = (linked.select("doc_id", "s1", "s2", "p", "n").join(same, ["n", "p", "s1", "s2"])
              .join(components.withColumnRenamed("id", "set"), "set", "left")
              .select("doc_id", F.coalesce("component", "set").alias("component_id")))
    return (signed.select("doc_id", F.col("n").cast("long").alias("n_shingles")).join(of_doc, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))


def _components(spark: SparkSession, links: DataFrame) -> DataFrame:
    return connected_components(spark, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns."""
    found = link_near_copies(docs, shingle_words, percent).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_near_copies(read_documents(spark, data_dir))
