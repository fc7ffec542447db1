"""Removing long passages that occur more than once, found by super-k-mer partitioning.

A window is 35 consecutive words.  The minimiser of a window is the run of eight words
in it with the smallest hash, so equal windows have equal minimisers.  Consecutive
windows mostly share theirs; such a super-k-mer is about a dozen windows that travel as
one packed string to the bucket of their minimiser, where sorting counts them.

Two steps keep the traffic low.  A minimiser that occurs once in the corpus has no
repeated window, so only super-k-mers with a repeated one are packed and sent.  And the
bucket of a minimiser in very many texts is dealt over several tasks: each settles the
windows that it sees twice, and passes on one row for every other window, so a second,
small count finds the repeats that lie in different parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.documents import id_key, read_documents, stored, text_key
from plexus.llm.words import inside, sequence_hashes, split_words, text_blocks

WINDOW_WORDS = 35
MINIMISER_WORDS = 8
#: Super-k-mers of one minimiser that one task takes.
PART_STRINGS = 10_000

_PLACE_BITS = 26
_KEYS = ["_doc", "text_key"]


def _runs(change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First item and length of each run, given where a new run starts."""
    first = np.flatnonzero(change)
    return first, np.diff(np.append(first, len(change)))


def super_kmers(texts: list[bytes], window: int = WINDOW_WORDS, size: int = MINIMISER_WORDS) -> pd.DataFrame:
    """``(text, minimiser, first, windows)``: runs of windows around one place of the smallest hash."""
    words = split_words(texts)
    hashes = sequence_hashes(words.hash, size)
    # The place in the low bits makes the leftmost of equal hashes the smallest, in every text alike.
    low = (hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
    span, width = window - size + 1, 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if width < span:
        low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
    starts = inside(words, window)
    place = (low[starts] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    text = words.text[starts]
    first, windows = _runs((np.diff(place, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    return pd.DataFrame({"text": text[first], "minimiser": hashes[place[first]].astype(np.int64),
                         "first": starts[first] - words.first[text[first]], "windows": windows})


def _find_super_kmers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = batch[_KEYS].to_numpy()
        for at, texts in text_blocks(batch["text"]):
            found = super_kmers(texts)
            own = keys[at + found.pop("text").to_numpy()]
            yield pd.DataFrame({"_doc": own[:, 0], "text_key": own[:, 1]}).join(found)


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the strings of a document's super-k-mers out of its text."""
    for batch in batches:
        rows = []
        for doc, key, text, kmers in zip(batch["_doc"], batch["text_key"], batch["text"], batch["kmers"]):
            data = text.encode()
            words = split_words([data])
            for k in kmers:
                last = k["first"] + k["windows"] + WINDOW_WORDS - 2
                rows.append((k["minimiser"], k["parts"], doc, key, k["first"],
                             data[words.start[k["first"]]:words.end[last]]))
            if len(rows) > 20_000:
                yield pd.DataFrame(rows, columns=_PACKED)
                rows = []
        yield pd.DataFrame(rows, columns=_PACKED)


_PACKED = ["minimiser", "parts", *_KEYS, "first", "packed"]
_COUNTED = "_doc long, text_key long, first int, windows int, h1 long, h2 long, repeated boolean"


def count_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Sort the windows of packed strings and tell which occur more than once.

    Rows with ``h1`` null are runs of repeated windows.  For minimisers dealt over
    several parts, each distinct window also gives one row with its hash; it is still
    open when seen once.
    """
    words = split_words(list(rows["packed"]))
    starts = inside(words, WINDOW_WORDS)
    h1, h2 = (sequence_hashes(words.hash, WINDOW_WORDS, seed)[starts].astype(np.int64) for seed in (1, 2))
    order = np.lexsort((h2, h1))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(h1[order]) != 0) | (np.diff(h2[order]) != 0)
    first, times = _runs(new)
    repeated = np.zeros(len(order), bool)
    repeated[order] = np.repeat(times > 1, times)

    string = words.text[starts]
    place = starts - words.first[string] + rows["first"].to_numpy()[string]
    marked = np.flatnonzero(repeated)
    begin, length = _runs((np.diff(marked, prepend=-2) != 1) | (np.diff(string[marked], prepend=-1) != 0))
    begin = marked[begin]
    keys = rows[_KEYS].to_numpy()

    def table(at: np.ndarray, windows, **more) -> pd.DataFrame:
        own = keys[string[at]]
        return pd.DataFrame({"_doc": own[:, 0], "text_key": own[:, 1], "first": place[at], "windows": windows,
                             "h1": None, "h2": None, "repeated": True} | more)

    open_at = order[first]
    dealt = rows["parts"].to_numpy()[string[open_at]] > 1
    open_at, times = open_at[dealt], times[dealt]
    settled = table(begin, length)
    if not len(open_at):
        return settled
    return pd.concat([settled, table(open_at, 1, h1=h1[open_at], h2=h2[open_at], repeated=times > 1)])


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count part by part; rows come sorted by minimiser and part, and a part may span batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for at in range(0, len(batch), 5000):
            part = batch.iloc[at:at + 5000]
            last = part.iloc[-1]
            closed = (part["minimiser"] != last["minimiser"]) | (part["part"] != last["part"])
            if closed.any():
                yield count_windows(pd.concat([*held, part[closed]], ignore_index=True))
                held = []
            elif held and (held[0]["minimiser"].iloc[0], held[0]["part"].iloc[0]) != (last["minimiser"], last["part"]):
                yield count_windows(pd.concat(held, ignore_index=True))
                held = []
            held.append(part[~closed])
    if held:
        yield count_windows(pd.concat(held, ignore_index=True))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """``(_doc, text_key, first, windows)``: runs of windows that occur elsewhere too."""
    kmers = stored(texts.mapInPandas(
        _find_super_kmers, "_doc long, text_key long, minimiser long, first int, windows int"), "super-kmers")
    common = stored(kmers.groupBy("minimiser").agg(F.count("*").alias("n")).where("n > 1")
                    .select("minimiser", F.ceil(F.col("n") / PART_STRINGS).cast("int").alias("parts")),
                    "repeated-minimisers")
    wanted = (kmers.join(common, "minimiser").groupBy(*_KEYS)
              .agg(F.collect_list(F.struct("minimiser", "parts", "first", "windows")).alias("kmers")))
    packed = texts.join(wanted, _KEYS).mapInPandas(
        _pack, "minimiser long, parts int, _doc long, text_key long, first int, packed binary")
    part = F.pmod(F.xxhash64(*_KEYS, "first"), F.col("parts"))
    counted = stored(packed.withColumn("part", part).repartition("minimiser", "part")
                     .sortWithinPartitions("minimiser", "part").mapInPandas(_count, _COUNTED),
                     "window-counts")
    # Windows of dealt buckets: a part that saw one twice has marked it, the others learn of it here.
    across = (counted.where(F.col("h1").isNotNull()).groupBy("h1", "h2")
              .agg(F.count("*").alias("n"), F.collect_list(F.struct(*_KEYS, "first", "windows", "repeated")).alias("seen"))
              .where("n > 1").select(F.explode("seen").alias("s")).where("not s.repeated").select("s.*").drop("repeated"))
    return counted.where(F.col("h1").isNull()).select(*_KEYS, "first", "windows").unionByName(across)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the words covered by a window that occurs anywhere else.

    All occurrences go, the first too.  Adds ``n_words`` and ``n_removed``,
    replacing columns of these names.  In ``text`` the words left are joined by one
    space; a null or blank text becomes empty.  All rows stay.  Exact repeated rows
    count as one document and are treated alike.
    """
    texts = docs.select(id_key().alias("_doc"), text_key().alias("text_key"), "text").where(F.col("text").isNotNull())
    spans = (repeated_windows(texts.dropDuplicates(_KEYS) if _has_repeats(docs) else texts)
             .groupBy(*_KEYS).agg(F.collect_list(F.struct("first", "windows")).alias("_spans")))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            words = (text or "").encode().split()
            gone = np.zeros(len(words), bool)
            for s in () if own is None else own:
                gone[s["first"]:s["first"] + s["windows"] + WINDOW_WORDS - 1] = True
            kept = [w for w, g in zip(words, gone) if not g] if gone.any() else words
            rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    cleaned = (docs.withColumns({"_doc": id_key(), "text_key": text_key()}).join(spans, _KEYS, "left")
               .withColumn("_new", without("text", "_spans")))
    new = {name: F.col(f"_new.{name}") for name in ("text", "n_words", "n_removed")}
    return cleaned.withColumns(new).select(*docs.columns, *[n for n in new if n not in docs.columns])


def _has_repeats(docs: DataFrame) -> bool:
    """Whether rows share an id; only then must repeated rows be taken out before counting."""
    return not docs.groupBy(id_key().alias("id")).count().where("count > 1").isEmpty()


def document_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages: word counts and a digest."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
