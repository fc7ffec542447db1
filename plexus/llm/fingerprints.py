"""Document fingerprints by one-permutation MinHash with optimal densification.

Each run of five words is hashed once.  The leading bits of the hash choose one of
128 bins, and a bin keeps its smallest hash.  An empty bin borrows from the first
filled bin in a random order of its own, which two texts share, so that borrowed bins
agree as often as filled ones.  Only the lowest 8 bits of each bin are
stored; the share of bins that agree by chance is taken off the likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.documents import NO_ID, SPACES, id_key, read_documents, stored, text_key
from plexus.operators.ranking import positions

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
KEPT_BITS = 8
#: Bins that an empty bin tries in its own random order before it looks at all filled ones.
PROBES = 8


def _bin(value: Column) -> Column:
    return F.shiftright(value, 64 - BIN_BITS)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column: two hex digits for each bin.

    Fewer than five words count as one shingle.  A text without words (null,
    empty, blank) has the empty fingerprint.
    """
    steps = [f"_{name}_{step}" for step in ("words", "sorted", "least", "bins")]
    words, ordered, least, bins = map(F.col, steps)
    count = F.size(words)
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACES))
    shingles = F.transform(F.sequence(F.lit(0), count - SHINGLE_WORDS),
                           lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
    hashes = (F.when(count >= SHINGLE_WORDS, shingles)
              .when(F.get(words, F.lit(0)) == "", F.array().cast("array<bigint>"))
              .otherwise(F.array(F.xxhash64(words))))
    first_of_bin = F.filter(ordered, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(ordered, i - 1))))

    def value_of(b: Column) -> Column:
        return F.try_element_at(F.col(f"_{name}_map"), b)

    def probed(empty: Column, attempt: int) -> Column:
        return value_of(F.pmod(F.xxhash64(empty, F.lit(attempt)), F.lit(BINS)) - half)

    def borrowed(empty: Column) -> Column:
        """For texts with few filled bins, which the probes miss: the first in order among those."""
        ranked = F.transform(least, lambda h: F.struct(F.xxhash64(empty, _bin(h)).alias("rank"), h.alias("hash")))
        return F.array_min(ranked)["hash"]

    by_bin = F.map_from_arrays(F.transform(least, _bin), least)
    half = BINS // 2
    filled = F.transform(F.sequence(F.lit(-half).cast("long"), F.lit(half - 1).cast("long")),
                         lambda b: F.coalesce(value_of(b), *[probed(b, i) for i in range(PROBES)], borrowed(b)))
    digits = F.transform(bins, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit((1 << KEPT_BITS) - 1))), 2, "0"))
    return (df.withColumn(steps[0], F.split(trimmed, f"[{SPACES}]+"))
            .withColumn(steps[1], F.sort_array(hashes))
            .withColumn(steps[2], first_of_bin)
            .withColumn(f"_{name}_map", by_bin)
            .withColumn(steps[3], F.when(F.size(least).isin(0, BINS), least).otherwise(filled))
            .withColumn(name, F.array_join(digits, ""))
            .drop(*steps, f"_{name}_map"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingles behind two fingerprints, from 0 to 1."""
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)),
                           lambda i: F.substring(a, 2 * i + 1, F.lit(2)) == F.substring(b, 2 * i + 1, F.lit(2))))
    chance = 1 / (1 << KEPT_BITS)
    corrected = F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(corrected)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and a copy whose last third comes from the next document.

    The next document is the one before it by ``doc_id``; the smallest is followed
    by the largest.  Returns the likeness to the edited copy and to the next
    document.  A null text is empty.  Exact repeated rows count once, texts that
    share an id are ordered by hash, and a null id comes last.
    """
    keys = ["_doc", "text_key"]
    texts = docs.select(id_key().alias("_doc"), F.coalesce("text", F.lit("")).alias("text"), text_key().alias("text_key"))
    listed = texts.select(*keys, F.char_length("text").alias("n")).distinct()
    # Each task numbers its own range of ids; no task sees them all.
    ranked = stored(positions(docs.sparkSession, listed, [F.col("_doc").desc(), F.col("text_key")]), "text-order")
    last = ranked.count()
    cut = F.floor(F.col("n") / 3).cast("int")
    wanted = ranked.select(F.when(F.col("position") == last, 1).otherwise(F.col("position") + 1).alias("position"),
                           F.col("position").alias("for"), cut.alias("cut"))
    giving = ranked.select(*keys, "position").join(wanted, "position").select(*keys, "for", "cut")

    # Both joins below read this by the same keys, so texts are shuffled once.
    once = texts.groupBy(*keys).agg(F.first("text").alias("text"))
    heads = once.join(giving, keys).select(F.col("for").alias("position"), F.left("text", F.col("cut")).alias("head"))
    edited = (once.join(ranked.join(heads, "position"), keys)
              .withColumn("doc_id", F.nullif("_doc", F.lit(NO_ID)))
              .withColumn("edited", F.concat(F.left("text", F.col("n") - cut), "head")))
    printed = with_fingerprint(with_fingerprint(edited, "text", "fingerprint"), "edited", "edited_fingerprint")
    prints = stored(printed.select("doc_id", "position", F.col("n").cast("long").alias("n_chars"),
                                   F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint"),
                    "fingerprints")
    before = prints.select(F.when(F.col("position") == 1, last).otherwise(F.col("position") - 1).alias("position"),
                           F.col("fingerprint").alias("next_fingerprint"))
    return (prints.join(before, "position")
            .withColumn("near_edited", likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
            .withColumn("near_next", likeness(F.col("fingerprint"), F.col("next_fingerprint")))
            .drop("position", "next_fingerprint"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to a neighbour."""
    return compare_with_next(read_documents(spark, data_dir))
