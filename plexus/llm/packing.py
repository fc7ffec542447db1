"""Packing documents into fixed-length training sequences by best-fit decreasing.

Documents are tokenised, and those longer than a sequence are cut.  Pieces of
equal length are interchangeable, so the packing is planned on the histogram of
lengths, which has at most ``capacity`` rows whatever the size of the corpus:
from the longest length down, a segment tree over remaining capacities finds the
tightest open sequence that still has room.  The plan is that of one global
best-fit decreasing run.  Each piece then looks up its own place from its length
and its number among the pieces of that length.

Documents that have a place in a mix of sources are packed in stretches of that mix
instead, each with a plan of its own, so that the sequences follow the mix too.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plexus.llm.documents import number_within, read_documents, stored
from plexus.llm.tokens import packed_tokenizer

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
#: So many neighbouring blocks of a mix are packed together: enough pieces to fill sequences well.
STRETCH_BLOCKS = 64


class OpenSequences:
    """Runs of alike open sequences by remaining capacity, under a segment tree.

    A tree node tells whether any sequence below it is open, so the tightest
    one with room for a length is found in logarithmic time.
    """

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.width)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.filled[node] += change
            node //= 2

    def push(self, room: int, first: int, number: int) -> None:
        """Add sequences ``first .. first + number - 1``, each with ``room`` tokens left."""
        if room and number:
            self.runs[room].append((first, number))
            self._count(room, 1)

    def pop(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self.runs[room].pop()

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that a sequence has."""
        node = length + self.width
        if self.filled[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.filled[node + 1]:
                node += 1
                while node < self.width:
                    node = 2 * node if self.filled[2 * node] else 2 * node + 1
                return node - self.width
            node //= 2
        return None


def plan_packing(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``histogram[length]`` pieces of every length, longest first.

    Returns rows ``(length, first piece, sequences, first sequence, offset)``,
    ordered by length and first piece: pieces from the first one on are dealt
    round the run of sequences, each round one length further in.
    """
    open_sequences, plan, sequences = OpenSequences(capacity), [], 0
    for length in sorted(histogram, reverse=True):
        piece, left = 0, histogram[length]
        while left:
            room = open_sequences.tightest(length)
            if room is None:
                room, each = capacity, capacity // length
                first, number = sequences, -(-left // each)
                sequences += number
            else:
                first, number = open_sequences.pop(room)
                each = room // length
            # Best fit fills a sequence up before it starts on the next one.
            full = min(number, left // each)
            parts = [(full, each)]
            if full < number and left > full * each:
                parts.append((1, left - full * each))
            for run, deep in parts:
                if run:
                    plan.append((length, piece, run, first, capacity - room))
                    open_sequences.push(room - deep * length, first, run)
                    piece, left = piece + run * deep, left - run * deep
                    first, number = first + run, number - run
            open_sequences.push(room, first, number)
    return np.array(sorted(plan), "int64").reshape(-1, 5)


def planned_places(plan: np.ndarray, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, from their lengths and their numbers among those of that length."""
    heads = (plan[:, 0] << 48) + plan[:, 1]
    row = plan[np.searchsorted(heads, (length << 48) + number, side="right") - 1]
    deep, across = np.divmod(number - row[:, 1], row[:, 2])
    return row[:, 3] + across, row[:, 4] + deep * length


def token_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID, keep_ids: bool = False, carried: Sequence[str] = ()) -> DataFrame:
    """Tokenise ``text`` (null: empty), close it with ``end_id`` and cut it to ``capacity``.

    One row per piece; ``keep_ids`` adds the ids themselves as packed bytes,
    and ``carried`` names columns without nulls that each piece takes over.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = packed_tokenizer(definition)
        for batch in batches:
            rows = []
            for doc_id, text, *own in zip(batch["doc_id"], batch["text"], *(batch[c] for c in carried)):
                ids = tokenizer.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part),
                                 *([part] if keep_ids else []), *own))
            frame = pd.DataFrame(rows, columns=names)
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            yield frame
        tokenizer.forget()

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else []), *carried]
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long"
              + (", ids binary" if keep_ids else "")
              + "".join(f", {c} {docs.schema[c].dataType.simpleString()}" for c in carried))
    return docs.select(F.col("doc_id").cast("long"), F.col("text"), *carried).mapInPandas(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Assign every piece of every document a ``sequence_id`` and an ``offset`` in it.

    Sequences are gapless from offset 0.  A null or empty text is one piece that
    holds only ``end_id``; repeated rows are packed as often as they occur; an
    empty table gives no rows; other columns of ``docs`` are not carried.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    pieces = stored(token_pieces(docs, definition, capacity, end_id, keep_ids), "token-pieces")
    histogram = {r["length"]: r["n"] for r in
                 pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_packing(histogram, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = planned_places(plan, length.to_numpy("int64"), number.to_numpy("int64"))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    numbered = number_within(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "_number")
    return (numbered.withColumn("_place", place("length", "_number"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_in_mixed_order(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                        end_id: int = END_ID, stretch_blocks: int = STRETCH_BLOCKS) -> DataFrame:
    """Like ``pack_documents``, with sequences in the order of ``mix_block`` and ``mix_place``.

    A sequence holds pieces of one stretch of the mix only.  Stretches follow each
    other, and within one the sequences are ordered by the places of their first
    pieces, so that any run of sequences has the sources in their shares.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    pieces = token_pieces(docs, definition, capacity, end_id, carried=("mix_block", "mix_place"))
    columns = [c for c in pieces.columns if not c.startswith("mix_")]
    pieces = pieces.withColumn("_stretch", F.floor(F.col("mix_block") / stretch_blocks))

    def pack(stretch: pa.Table) -> pa.Table:
        stretch = stretch.sort_by([(c, "ascending") for c in ("mix_block", "mix_place", "piece")])
        length = stretch["length"].to_numpy()
        number = pd.Series(length).groupby(length).cumcount().to_numpy("int64")
        histogram = dict(zip(*(x.tolist() for x in np.unique(length, return_counts=True))))
        sequence, offset = planned_places(plan_packing(histogram, capacity), length, number)
        begun = sequence[offset == 0]
        rank = np.empty(len(begun), "int64")
        rank[begun] = np.arange(len(begun))
        return (stretch.select([*columns, "_stretch"]).append_column("_sequence", pa.array(rank[sequence]))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in [*columns, "_stretch"])
    packed = stored(pieces.groupBy("_stretch").applyInArrow(pack, f"{schema}, _sequence long, offset long"),
                    "packed-stretches")
    # Sequences before each stretch: summed within chunks of stretches, then over the few chunks.
    sizes = (packed.groupBy("_stretch").agg((F.max("_sequence") + 1).alias("_n"))
             .withColumn("_chunk", F.floor(F.col("_stretch") / 4096)))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    chunks = sizes.groupBy("_chunk").agg(F.sum("_n").alias("_n")).select(
        "_chunk", F.coalesce(F.sum("_n").over(earlier.orderBy("_chunk")), F.lit(0)).alias("_before"))
    inside = F.coalesce(F.sum("_n").over(earlier.partitionBy("_chunk").orderBy("_stretch")), F.lit(0))
    shifts = sizes.withColumn("_inside", inside).join(chunks, "_chunk").select(
        "_stretch", (F.col("_before") + F.col("_inside")).alias("_shift"))
    return packed.join(shifts, "_stretch").select(
        *columns, (F.col("_shift") + F.col("_sequence")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, data_dir: str,
                     tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into as few 4096-token sequences as best fit finds."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(read_documents(spark, data_dir), path)
