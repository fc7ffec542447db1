"""Near copies among embeddings, found with an inverted multi-index.

Each half of the vectors has a codebook of its own, and the pairs of codes form a grid
of cells, far finer than one codebook of the same cost.  Every vector lies in the cell of
its two nearest codes.  To find its near copies, a vector visits cells in the order of
how close they come to it, until the reach that holds the wanted share of vectors at the
limit of similarity; there its exact cosines are taken.  Cells are matched by matrix
products inside the tasks.  Only counts and a spanning tree of the links leave them,
never the links themselves, so a large family of copies stays cheap to pass on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.documents import stored
from plexus.operators.components import connected_components
from plexus.operators.skew import heavy_keys, join_spread

LIKENESS = 0.95
#: Share of the pairs exactly at the limit of similarity that the visited cells hold; closer pairs are found more often.
RECALL = 0.98
#: The codebooks learn from so many vectors for each code; the number of codes is the cube root of that of the vectors.
SAMPLE_PER_CODE = 64
#: Vectors on which the reach is set, at most.
REACH_SAMPLE = 4000
#: Vectors of a cell that one block holds, about; larger cells are dealt over several blocks.
BLOCK = 2048


@dataclass(frozen=True)
class Codebooks:
    """Codes of both halves of vectors stored as ``dtype``, and how far apart a visited cell may lie (squared)."""

    dtype: str
    codes: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    def gaps(self, unit: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """For both halves, a lower bound of each vector's squared distance to each code's region; and the home codes."""
        bounds, home = [], []
        for half, codes in zip(np.split(unit, 2, axis=1), self.codes):
            size = (codes ** 2).sum(axis=1)
            far = (half ** 2).sum(axis=1)[:, None] + size - 2 * half @ codes.T
            own, row = far.argmin(axis=1), np.arange(len(far))
            apart = np.sqrt(np.maximum(size[:, None] + size - 2 * codes @ codes.T, 1e-24))
            border = np.maximum(far - far[row, own][:, None], 0) / (2 * apart[own])
            border[row, own] = 0
            bounds.append(border ** 2)
            home.append(own)
        return bounds, np.stack(home, axis=1)

    def visits(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(vector, cell)`` pairs of the cells in reach, and every vector's home cell.

        Both lists of codes are taken from near to far.  For each code of the first half,
        the codes of the second that stay in reach are the first few of their list.
        """
        (first, second), home = self.gaps(unit)
        order, width = np.argsort(second, axis=1), second.shape[1]
        ranked = np.take_along_axis(second, order, axis=1)
        vector, a = np.nonzero(first <= self.reach)
        take = (first[vector, a][:, None] + ranked[vector] <= self.reach).sum(axis=1)
        place = np.arange(take.sum()) - np.repeat(np.cumsum(take) - take, take)
        vector, a = np.repeat(vector, take), np.repeat(a, take)
        return vector, a * width + order[vector, place], home[:, 0] * width + home[:, 1]

    def slices(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Parts of a batch whose tables of bounds take a few megabytes."""
        rows = max(16, (1 << 18) // len(self.codes[0]))
        return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def directions(column: pa.Array, dtype: str) -> np.ndarray:
    """Vectors stored as bytes, scaled to length 1 in double precision."""
    raw = np.frombuffer(b"".join(column.to_pylist()), dtype).astype(np.float64).reshape(len(column), -1)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def pack_vectors(vectors: DataFrame) -> tuple[DataFrame, str]:
    """``(vec_id, vector, key)`` with the components as bytes, null where a vector takes no part; and their type.

    Shorter vectors are filled up with zeros to the longest one's length, which leaves
    the cosines of equally long vectors as they are.
    """
    kind = vectors.schema["embedding"].dataType.elementType.simpleString()
    dtype = "float32" if kind == "float" else "float64"
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    taken = vectors.select(F.col("vec_id").cast("long"), F.when(usable, F.col("embedding")).alias("embedding"))
    width = taken.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(2, width + width % 2)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch.column("embedding"):
                if vector.is_valid:
                    # Adding zero turns -0.0 into 0.0, which then has the same bytes.
                    own = vector.values.to_numpy().astype(dtype) + np.zeros(1, dtype)
                    packed.append(np.pad(own, (0, width - len(own))).tobytes())
                else:
                    packed.append(None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(packed, pa.binary())], names=["vec_id", "vector"])

    return taken.mapInArrow(pack, "vec_id long, vector binary").withColumn("key", F.md5("vector")), dtype


def fit_codebooks(distinct: DataFrame, dtype: str, likeness: float, recall: float) -> Codebooks:
    """Learn the codes from a sample, and the reach from random neighbours exactly at the limit."""
    n = distinct.count()
    size = max(2, round(n ** (1 / 3)))
    share = min(1.0, SAMPLE_PER_CODE * size / n)
    part = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < round(share * (1 << 30))

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = np.split(directions(batch.column("vector"), dtype), 2, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(list(x)) for x in parts], names=["first", "second"])

    sample = stored(distinct.where(part).select("vector").mapInArrow(halves, "first array<double>, second array<double>"), "code-sample")
    codes = tuple(np.array(KMeans(k=size, seed=1, maxIter=8, initMode="random").fit(
        sample.select(array_to_vector(half).alias("features"))).clusterCenters()) for half in ("first", "second"))
    some = np.array([row["first"] + row["second"] for row in sample.limit(REACH_SAMPLE).collect()])
    aside = np.random.default_rng(1).normal(size=some.shape)
    aside -= (aside * some).sum(axis=1, keepdims=True) * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    books = Codebooks(dtype, codes)
    (a, b), home = books.gaps(some)
    (c, d), other = books.gaps(likeness * some + np.sqrt(1 - likeness ** 2) * aside)
    row = np.arange(len(some))
    # A pair is found when either of the two visits the other.
    needed = np.minimum(a[row, other[:, 0]] + b[row, other[:, 1]], c[row, home[:, 0]] + d[row, home[:, 1]])
    return Codebooks(dtype, codes, float(np.quantile(needed, recall)))


def spanning_labels(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest row that each row and each column of a matrix of links is connected with; none may be empty."""
    far = len(linked)
    rows = np.arange(far)
    while True:
        columns = np.where(linked, rows[:, None], far).min(axis=0)
        fresh = np.where(linked, columns, far).min(axis=1)
        if (fresh == rows).all():
            return rows, columns
        rows = fresh


def match_block(residents: dict, visitors: dict, books: Codebooks, likeness: float) -> Iterator[tuple]:
    """``(ids, links, ids that they are connected with)`` among the vectors of a cell and some of its visitors."""
    linked = visitors["unit"] @ residents["unit"].T >= likeness
    linked &= visitors["id"][:, None] != residents["id"]
    keep_v, keep_r = linked.any(axis=1), linked.any(axis=0)
    if not keep_v.any():
        return
    linked = linked[keep_v][:, keep_r]
    v, r = ({k: x[keep] for k, x in side.items()} for side, keep in ((visitors, keep_v), (residents, keep_r)))
    # A resident that visits the visitor's cell counts the link there, any other here.
    (first, second), _ = books.gaps(r["unit"])
    width = second.shape[1]
    only_here = linked & (first[:, v["home"] // width] + second[:, v["home"] % width] > books.reach).T
    rows, columns = spanning_labels(linked)
    yield v["id"], linked @ r["copies"], v["id"][rows]
    yield r["id"], v["copies"] @ only_here, v["id"][columns]


def find_links(distinct: DataFrame, books: Codebooks, likeness: float) -> DataFrame:
    """``(id, n, other)``: links of a vector in a block, and a vector that it is connected with there.

    Cells with more than ``BLOCK`` vectors are dealt over blocks; their visitors go to each.
    """
    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in books.slices(batch):
                home = books.gaps(directions(part.column("vector"), books.dtype))[1]
                yield pa.RecordBatch.from_arrays([pa.array(home[:, 0] * len(books.codes[1]) + home[:, 1])], names=["cell"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in books.slices(batch):
                vector, cell, home = books.visits(directions(part.column("vector"), books.dtype))
                # Each vector is a resident of its home cell, and a visitor there and elsewhere.
                vector = np.concatenate((np.arange(len(home)), vector))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((home, cell))), pa.array(np.arange(len(vector)) >= len(home)), pa.array(home[vector]),
                     *[part.column(c).take(pa.array(vector)) for c in ("id", "copies", "vector")]],
                    names=["cell", "visitor", "home", "id", "copies", "vector"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, residents = None, []
        for whole in batches:
            cells, blocks, visitor = (whole.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "block", "visitor"))
            new = (np.diff(cells, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0) | np.diff(visitor, prepend=False)
            starts, found = np.union1d(np.flatnonzero(new), np.arange(0, len(cells), BLOCK // 2)), []
            for low, high in zip(starts, [*starts[1:], len(cells)]):
                part = whole.slice(low, high - low)
                rows = {c: part.column(c).to_numpy() for c in ("id", "copies", "home")}
                rows["unit"] = directions(part.column("vector"), books.dtype)
                if key != (cells[low], blocks[low]):
                    key, residents = (cells[low], blocks[low]), []
                if not visitor[low]:
                    residents.append(rows)
                elif residents:
                    residents = [{c: np.concatenate([r[c] for r in residents]) for c in rows}]
                    found += match_block(residents[0], rows, books, likeness)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["id", "n", "other"])

    cells = distinct.select("vector").mapInArrow(homes, "cell long").groupBy("cell").count()
    large = stored(cells.where(F.col("count") > BLOCK)
                   .select("cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "large-cells")
    placed = (distinct.select("id", "copies", "vector")
              .mapInArrow(visit, "cell long, visitor boolean, home long, id long, copies long, vector binary")
              .join(large, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))))
    own = F.array(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("block", F.explode(F.when(F.col("visitor"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)))
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (placed.drop("blocks").repartition(parts, "cell", "block").sortWithinPartitions("cell", "block", "visitor")
            .mapInArrow(match, "id long, n long, other long"))


def link_near_vectors(vectors: DataFrame, likeness: float = LIKENESS, recall: float = RECALL) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Two vectors are linked when their cosine is ``likeness`` or more.  No pair below it is
    linked; of the pairs at the very limit, a share of ``recall`` or so is found, of closer
    ones more.  ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept``
    marks that vector.  Equal vectors are compared once and all count.

    Vectors that are null, empty, zero, or hold null, infinite or NaN components, and rows
    without ``vec_id``, link with nothing.  Shorter vectors count as filled up with zeros.
    Rows that share an id count as one vertex.  Other columns are not carried.
    """
    packed, dtype = pack_vectors(vectors.select("vec_id", "embedding"))
    rows = stored(packed, "packed-vectors")
    distinct = stored(rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")
    rows = rows.select("vec_id", "key")
    if distinct.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = stored(find_links(distinct, fit_codebooks(distinct, dtype, likeness, recall), likeness), "vector-links")
    components = connected_components(vectors.sparkSession, links.where("id <> other").select(
        F.col("id").alias("src"), F.col("other").alias("dst")).distinct())
    found = (distinct.select("key", "id", "copies").join(links.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
             .join(components, "id", "left")
             .select("key", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (join_spread(rows, found, "key", heavy_keys(rows, "key"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near copies each vector in ``embeddings.parquet`` has, and its group of them."""
    return link_near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
