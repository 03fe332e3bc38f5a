"""Near-duplicate documents: SuperMinHash signatures, banding, verification and union-find.

Each shingle of a document gets correlated ranks: a random permutation of the
signature's places, and for the j-th place it visits a value in [j, j + 1). A
place keeps its smallest value. Once every place holds a value below j, later
visits cannot matter and the document is done; long documents need one visit
per shingle.

Documents whose signatures agree in a band become candidates. Equal shingle
sets are one node from the start. Every candidate link is confirmed on the full
sets. Comparing all members of a bucket with one another would take the square
of a large group of copies. So all are compared with the bucket's best connected
member, then with the next nine, then with ever more. Members leave a bucket
once they have been compared with all others in it, or when too few of their
shingles occur in any other open bucket's members for a link. A bucket is done
when what is left of it is one component. So no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightline.llm.bloom import bloom_filter, passing
from freightline.llm.components import component_ids
from freightline.llm.storage import materialise
from freightline.llm.words import NON_SPACE, hash_words, mix, shingles, text_buffer

#: 24 bands of 4 places: of pairs with similarity 0.8, three in a million share no band.
BANDS, ROWS = 24, 4
#: How many times as many members of a bucket all others are compared with in each further round.
MORE_LEADERS = 9
#: Texts whose shingles a task holds at a time.
TEXTS_AT_ONCE = 250
_SIGNATURES = "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>"


def distinct_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A text's set of shingles, sorted."""
    return np.unique(shingles(hashes, width))


def super_min_hash(sets: list[np.ndarray], places: int) -> np.ndarray:
    """One signature a row for non-empty sets, all computed side by side."""
    sizes = np.array([len(s) for s in sets], np.int64)
    own = np.repeat(np.arange(len(sets)), sizes)
    state = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    signature = np.full((len(sets), places), np.inf)
    flat = signature.ravel()
    visited = None
    for j in range(places):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        value = j + (state >> np.uint64(32)) * 2.0**-32
        pick = j + ((state & np.uint64(0xFFFFFFFF)) * np.uint64(places - j) >> np.uint64(32)).astype(np.int64)
        if j == 0:
            place = pick
        else:
            lines = np.arange(len(state))
            place = visited[lines, pick]
            visited[lines, pick] = visited[lines, j]
        np.minimum.at(flat, own * places + place, value)
        open_ = signature.max(axis=1) > j + 1
        if not open_.any():
            break
        keep = open_[own]
        if j == 0:
            kept = pick[keep]
            visited = np.tile(np.arange(places, dtype=np.uint16), (len(kept), 1))
            visited[np.arange(len(kept)), kept] = 0
        elif not keep.all():
            visited = visited[keep]
        own, state = own[keep], state[keep]
    return signature


def signatures(docs: DataFrame, width: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per document: number of shingles, a 128-bit digest of the set, and a hash for each band.

    Texts without words have no digest and no bands.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                words = hash_words(*text_buffer(part.column(1)), NON_SPACE)
                sets = [distinct_shingles(words.of(k), width) for k in range(part.num_rows)]
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                values = super_min_hash([sets[k] for k in full], bands * rows).view(np.uint64).reshape(-1, bands, rows)
                keys = np.zeros((len(full), bands), np.uint64)
                for k in range(rows):
                    keys = mix(keys + values[:, :, k])
                digest = np.array([[mix(sets[k]).sum(), mix(sets[k] ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()] for k in full],
                                  np.uint64).reshape(-1, 2).view(np.int64)
                low, high = np.zeros((2, part.num_rows), np.int64)
                low[full], high[full] = digest.T
                empty = sizes == 0
                ends = np.concatenate([[0], np.cumsum(np.where(empty, 0, bands))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(low, mask=empty), pa.array(high, mask=empty),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64).ravel()))],
                    ["doc_id", "n_shingles", "set_low", "set_high", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, _SIGNATURES)


def shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node`` and ``shingles``, the sorted set, for the texts whose ``doc_id`` is among ``nodes``.

    Texts are read where they lie: a Bloom filter of the nodes sifts them, so no text
    is shuffled. A few sets of other documents come along.
    """
    known = docs.sparkSession.sparkContext.broadcast(bloom_filter(nodes.select(F.xxhash64("node").alias("hash")), "hash"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = passing(batch.column(2).to_numpy().view(np.uint64), known.value)
            for at in range(0, len(asked), TEXTS_AT_ONCE):
                part = batch.take(pa.array(asked[at:at + TEXTS_AT_ONCE]))
                words = hash_words(*text_buffer(part.column(1)), NON_SPACE)
                sets = [distinct_shingles(words.of(k), width).view(np.int64) for k in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("doc_id").alias("hash")) \
        .mapInArrow(collect, "node long, shingles array<long>")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            sides = [(column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()) for column in batch.columns[2:]]
            for k in range(batch.num_rows):
                left, right = (values[bounds[k]:bounds[k + 1]] for values, bounds in sides)
                both = np.count_nonzero(left[np.minimum(np.searchsorted(left, right), len(left) - 1)] == right)
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a") \
        .select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def _place() -> Column:
    """A member's place in its buckets: those that share buckets with the most others come first."""
    return F.struct((-F.col("company")).alias("company"), "node")


def _leaders(members: DataFrame, count: int) -> DataFrame:
    """The first ``count`` members of each bucket, with the place of the ``last`` of them."""
    bucket = Window.partitionBy("bucket")
    return members.withColumn("rank", F.row_number().over(bucket.orderBy(F.desc("company"), "node"))).where(F.col("rank") <= count) \
        .select("bucket", "rank", F.max(_place()).over(bucket).alias("last"),
                *[F.col(name).alias(f"lead_{name}") for name in ("node", "group", "size", "shared", "buckets")])


def _pairs(members: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """Each leader with all members of its bucket that it may have a link with; two leaders meet once.

    Leaders leave the bucket afterwards, so no pair ever comes up again.
    """
    common = F.least("size", "lead_size", "shared", "lead_shared")
    once = (F.col("node") < F.col("lead_node")) | (_place() > F.col("last"))
    return members.join(leaders, "bucket") \
        .where(once & (F.col("group") != F.col("lead_group")) & _can_link("size", "lead_size", common, percent) & _first_shared()) \
        .select(F.least("node", "lead_node").alias("a"), F.greatest("node", "lead_node").alias("b"))


def _first_shared() -> Column:
    """Whether this is the first bucket that a pair shares, in numeric order.

    So a pair that shares many buckets comes up once. Passed over in the others, it
    is still among the members of the first, which stays open until the two are
    compared or connected.
    """
    return F.array_min(F.array_intersect("buckets", "lead_buckets")) == F.col("bucket")


def bucket_members(classes: DataFrame) -> DataFrame:
    """A row for each node and bucket that it shares with others.

    ``buckets`` are all such buckets of the node, and ``company`` counts the others in them.
    """
    bands = classes.select("node", F.col("n_shingles").alias("size"), F.posexplode("bands").alias("band", "key")) \
        .select("node", "size", F.xxhash64("band", "key").alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    nodes = materialise(bands.join(shared, "bucket"), "shared-buckets").groupBy("node", "size") \
        .agg(F.sum("n").alias("company"), F.collect_set("bucket").alias("buckets"))
    return nodes.select("*", F.explode("buckets").alias("bucket"))


def _own_shingles(sets: DataFrame) -> DataFrame:
    """``node`` and ``own``, how many of its shingles no other set has; nodes without any are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            owners = np.repeat(batch.column(0).to_numpy(), np.diff(column.offsets.to_numpy()))
            found, first, times = np.unique(column.flatten().to_numpy(), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(owners[first]), pa.array(times)], ["shingle", "node", "n"])

    return sets.mapInArrow(count, "shingle long, node long, n long") \
        .groupBy("shingle").agg(F.min("node").alias("node"), F.sum("n").alias("n")).where("n = 1") \
        .groupBy("node").agg(F.count("*").alias("own"))


def _open(members: DataFrame, leaders: DataFrame, groups: DataFrame) -> DataFrame:
    """Members after the ``leaders``, with their ``group`` by now, of buckets that hold more than one group."""
    grouped = members.drop("group").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")) \
        .join(leaders.where("rank = 1").select("bucket", "last"), "bucket").where(_place() > F.col("last")).drop("last")
    mixed = grouped.groupBy("bucket").agg(F.min("group").alias("_low"), F.max("group").alias("_high")).where("_low < _high")
    return grouped.join(mixed.select("bucket"), "bucket")


def _linkable(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Members that can still have a link in their bucket, with ``shared``, how many of their shingles others have.

    Two sets have at most the smaller ``shared`` in common, which bounds their similarity.
    ``sets`` are those of the members alone.
    """
    members = members.drop("shared").join(_own_shingles(sets), "node", "left") \
        .withColumn("shared", F.col("size") - F.coalesce("own", F.lit(0))).drop("own")
    least = members.groupBy("bucket").agg(F.min("size").alias("_least"))
    return members.join(least, "bucket").where(_can_link("size", "_least", F.col("shared"), percent)).drop("_least")


def _can_link(size: str, other: str, common: Column, percent: int) -> Column:
    """Whether sets of two sizes with at most ``common`` shingles in common can be similar enough."""
    return (F.col(size) + F.col(other)) * percent <= common * (100 + percent)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are runs of anything but ASCII white space, A-Z taken as a-z. A text
    with fewer words is one shingle; one without words links with nothing.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id the
    document is linked with, directly or through others) and ``kept`` (it has
    that id itself). Rows without an id form components of their own, with a null
    id, and are kept. Rows with equal ids count as one document for linking.
    """
    signed = materialise(signatures(docs, width, bands, rows), "signatures")
    same = ["set_low", "set_high", "n_shingles"]
    nodes = signed.where("doc_id is not null and n_shingles > 0")
    classes = nodes.groupBy(*same).agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"))
    classes = materialise(classes, "classes")
    members = materialise(bucket_members(classes), "bucket-members")
    sets = materialise(shingle_sets(docs, members.select("node").distinct(), width), "candidate-sets")

    groups = classes.sparkSession.createDataFrame([], "node long, group long")
    members, count = members.withColumn("shared", F.col("size")).withColumn("group", F.col("node")), 1
    while not members.isEmpty():
        leaders = materialise(_leaders(members, count), "leaders")
        pairs = materialise(_pairs(members, leaders, percent), "candidate-pairs")
        found = materialise(confirm(pairs, sets, percent), "links")
        if not found.isEmpty():
            known = groups.select(F.col("group").alias("a"), F.col("node").alias("b"))
            groups = component_ids(known.union(found)).withColumnRenamed("component", "group")
        members = materialise(_open(members, leaders, groups), "open-buckets")
        sets = materialise(sets.join(members.select("node").distinct(), "node", "left_semi"), "open-sets")
        members = materialise(_linkable(members, sets, percent), "linkable")
        count *= MORE_LEADERS

    rooted = classes.select(F.col("node"), *same).join(groups, "node", "left") \
        .select(*same, F.coalesce("group", "node").alias("component_id"))
    out = signed.select("doc_id", *same).join(rooted, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def deduplicated_documents(spark, folder: str) -> DataFrame:
    """All documents, linked where 80 % of their four-word shingles agree."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=4)
