"""Product quantisation of vectors, with codebooks fitted on every vector.

Vectors are cut into parts, and the parts at each position share a codebook.
Lloyd's algorithm keeps every part with the entry nearest to it: rows lie
partitioned by (position, entry, salt), and stay there while their entry stays
the nearest. In a round, a task compares its resident parts with the new
codebooks and sends on only those that now belong to another entry. They are
all that is shuffled and written. An entry's sum over its members changes by
those who come and go, so it is exact without another look at the others. The
salt spreads the members of a popular entry.

All numbers are integers, so the result doesn't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.storage import materialise

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are counted in steps of 1 / SCALE.
SCALE = 4096
#: Components of this many steps and more count as so many, so that distances fit into 64 bits.
MOST_STEPS = 1 << 26
#: Parts of one entry that lie together, about.
MEMBERS_TOGETHER = 250_000
_RESIDENTS = "row long, id long, label int, position int, entry int, part binary"


def _steps(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -MOST_STEPS, MOST_STEPS).astype(np.int32)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the nearest of ``entries``, of equals the first, and the squared distance."""
    best, entry = None, np.zeros(len(parts), np.int32)
    for k, middle in enumerate(entries):
        apart = parts - middle
        distance = np.einsum("ij,ij->i", apart, apart)
        if best is None:
            best = distance
        else:
            closer = distance < best
            entry[closer], best[closer] = k, distance[closer]
    return entry, best


def _settled(batch: pa.RecordBatch, books: list[np.ndarray], since: int) -> Iterator[tuple]:
    """Rows of each position that every codebook from ``since`` to the last but one left in place, and what the last says.

    Yields position, row numbers, parts, and the last codebook's entries and distances.
    """
    positions, entries = batch.column(3).to_numpy(), batch.column(4).to_numpy()
    width = books[0].shape[2]
    parts = np.frombuffer(b"".join(batch.column(5).to_pylist()), "<i4").reshape(-1, width).astype(np.int64)
    for position in np.unique(positions).tolist():
        rows = np.flatnonzero(positions == position)
        for book in books[since:-1]:
            rows = rows[nearest(parts[rows], book[position])[0] == entries[rows]]
        yield position, rows, parts[rows], *nearest(parts[rows], books[-1][position])


def _cut(vectors: DataFrame, book: np.ndarray) -> DataFrame:
    """A row for each part of each vector, with its entry in the first codebook; only part 0 has the id and the label."""
    count, _, width = book.shape

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                own = batch.slice(at, 10_000)
                steps = _steps(own.column(3).flatten().to_numpy()).reshape(own.num_rows, count, width)
                for position in range(count):
                    part = np.ascontiguousarray(steps[:, position])
                    entry, _ = nearest(part.astype(np.int64), book[position])
                    data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * width), own.num_rows, [None, pa.py_buffer(part)])
                    none = [pa.nulls(own.num_rows, kind) for kind in (pa.int64(), pa.int32())]
                    yield pa.RecordBatch.from_arrays(
                        [own.column(0), *(none if position else own.columns[1:3]), pa.array(np.full(own.num_rows, position, np.int32)),
                         pa.array(entry), data.cast(pa.binary())], ["row", "id", "label", "position", "entry", "part"])

    return vectors.mapInArrow(cut, _RESIDENTS)


def _owned(parts: DataFrame, salts: int) -> DataFrame:
    """Parts dealt out to the owners of their entries."""
    return parts.repartition("position", "entry", F.pmod(F.xxhash64("row"), F.lit(salts)))


def _sums(parts: DataFrame, entry: str, shape: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the parts of each entry; one row an entry and task reaches the shuffle."""
    count, entries, width = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, number = np.zeros((count * entries, width), np.int64), np.zeros(count * entries, np.int64)
        for batch in batches:
            owner = batch.column(0).to_numpy() * entries + batch.column(1).to_numpy()
            part = np.frombuffer(b"".join(batch.column(2).to_pylist()), "<i4").reshape(-1, width)
            number += np.bincount(owner, minlength=len(number))
            for k in np.unique(owner).tolist():
                total[k] += part[owner == k].sum(axis=0, dtype=np.int64)
        some = np.flatnonzero(number)
        place = np.tile(np.arange(width, dtype=np.int32), len(some))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(some, width)), pa.array(place), pa.array(total[some].ravel()), pa.array(np.repeat(number[some], width))],
            ["owner", "place", "total", "number"])

    found = parts.select("position", entry, "part").mapInArrow(add, "owner long, place int, total long, number long") \
        .groupBy("owner", "place").agg(F.sum("total").alias("total"), F.sum("number").alias("number")).toArrow()
    owner, place, total, number = (column.to_numpy() for column in found.columns)
    sums, numbers = np.zeros((count * entries, width), np.int64), np.zeros(count * entries, np.int64)
    sums[owner, place], numbers[owner] = total, number
    return sums.reshape(shape), numbers.reshape(count, entries)


def _moving(residents: DataFrame, books: list[np.ndarray], since: int) -> DataFrame:
    """Parts that the last codebook gives to another entry; ``left`` is the one they leave."""
    shared = residents.sparkSession.sparkContext.broadcast(books)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(4).to_numpy()
            for _, rows, _, entry, _ in _settled(batch, shared.value, since):
                leaves = entry != old[rows]
                own = batch.take(pa.array(rows[leaves]))
                yield pa.RecordBatch.from_arrays([*own.columns[:4], pa.array(entry[leaves]), own.column(5), own.column(4)],
                                                 ["row", "id", "label", "position", "entry", "part", "left"])

    return residents.mapInArrow(move, _RESIDENTS + ", left int")


def _codes(residents: DataFrame, books: list[np.ndarray], since: int) -> DataFrame:
    """The last codebook's entry, as a digit of the vector's code, and squared distance of every resident part."""
    shared, count = residents.sparkSession.sparkContext.broadcast(books), len(books[0])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, rows, _, entry, distance in _settled(batch, shared.value, since):
                own = batch.take(pa.array(rows))
                digit = entry.astype(np.int64) << 8 * (count - 1 - position)
                yield pa.RecordBatch.from_arrays([*own.columns[:3], pa.array(digit), pa.array(distance)], ["row", "id", "label", "digit", "error"])

    return residents.mapInArrow(code, "row long, id long, label int, digit long, error long")


def fit_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS,
              entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks on all vectors and encode them.

    Returns a table (``key``, ``code``, ``error``, ``label``) and the codebooks, an array
    by part, entry and component. ``code`` has two hex digits a part, ``error`` is the
    squared distance to the encoded vector in steps of 1/4096. Codebooks start as the
    parts of the vectors with the smallest keys; with fewer vectors they are smaller.
    Left out are vectors that are null, hold a null or non-finite component, or differ
    in length from that first vector. Its length must be a multiple of ``parts``, at
    most 8. Repeated rows count each. An empty table gives no rows and empty codebooks.
    Components beyond 16384 count as that. Other columns are ignored.
    """
    session = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.where(F.col(vector).isNotNull() & finite) \
        .select(F.col(key).cast("long").alias("id"), F.col(label).cast("int").alias("label"), F.col(vector).alias("vector"))
    first = usable.where(F.size("vector") > 0).orderBy("id", "vector").limit(entries).collect()
    if not first:
        return session.createDataFrame([], "id long, code string, error long, label int").withColumnRenamed("id", key), np.zeros((parts, 0, 0), np.int64)
    size = len(first[0].vector)
    if size % parts or not 0 < parts <= 8:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} parts")
    start = _steps(np.array([row.vector for row in first if len(row.vector) == size]))
    books = [start.reshape(len(start), parts, -1).transpose(1, 0, 2).astype(np.int64)]
    usable = usable.where(F.size("vector") == size).select(F.monotonically_increasing_id().alias("row"), "id", "label", "vector")

    cut = _cut(usable, books[0])
    salts = 1 + usable.count() // MEMBERS_TOGETHER
    tables = [materialise(_owned(cut, salts), "residents")]
    sums, numbers = _sums(tables[0], "entry", books[0].shape)
    for _ in range(rounds):
        means = sums // np.maximum(numbers, 1)[:, :, None]
        books.append(np.where(numbers[:, :, None] > 0, means, books[-1]))
        if len(books) > rounds:
            break
        # Residents of the k-th table have been in place since the k-th codebook.
        moving = reduce(DataFrame.union, [_moving(table, books, k + 1) for k, table in enumerate(tables)])
        moved = materialise(_owned(moving, salts), "moved-parts")
        for entry, sign in (("left", -1), ("entry", 1)):
            total, number = _sums(moved, entry, books[0].shape)
            sums, numbers = sums + sign * total, numbers + sign * number
        tables.append(moved.drop("left"))
    coded = reduce(DataFrame.union, [_codes(table, books, k + 1) for k, table in enumerate(tables)])
    found = coded.groupBy("row").agg(F.max("id").alias("id"), F.max("label").alias("label"), F.bit_or("digit").alias("digits"),
                                     F.sum("error").alias("error"))
    code = F.lpad(F.lower(F.hex("digits")), 2 * parts, "0")
    return found.select(F.col("id").alias(key), code.alias("code"), "error", "label"), books[-1]


def compressed_embeddings(spark, folder: str) -> DataFrame:
    """Codes and errors of all embeddings, the error of each label's, and a digest of the codebooks."""
    codes, books = fit_codes(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes = materialise(codes, "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, codes.label.eqNullSafe(by_label.label), "left") \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
