"""Exact near-duplicate groups: a grouped prefix join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. In any fixed order of shingles, linked sets share one among their
first few (the prefix). Rare shingles go first, judged by the frequency of
their rarest word, so passages that many texts share rarely meet.

1. Texts with equal sets collapse into one.
2. Sets with the same size and the same shared prefix collapse into a group.
3. Sets are compared with a few hubs of their group and of each prefix shingle,
   and links join them into components. This settles large clusters with a
   fixed number of comparisons a set, where pairs would grow with the square.
4. Groups that share a prefix shingle and still span components are paired.
   Sizes, and bits that all members of a group agree on, rule out most pairs.
   Only the others expand to their members, which makes the result exact.

Before full sets are compared, sizes and parity bitmaps rule out most pairs: a
bit differs only if the sets do, so many differing bits prove a low similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import workspace
from eventide.llm.components import connected_components
from eventide.llm.tables import read_table, small_side

SHINGLE_WORDS = 5
PERCENT = 80
# Word frequencies are kept in this many counters, whatever the corpus.
COUNTERS = 1 << 22
_SLICE = 1 << 16
# Sets of every group, and of every posting list, that the others meet first.
HUBS = 16
# Every bitmap is also folded to this length, which travels with the postings.
_SKETCH_BITS = 512
_WORDS = [f"w{i}" for i in range(_SKETCH_BITS // 64)]
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, A-Z lower-cased, cut at ASCII white space."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words; of all words if there are fewer."""
    length = min(length, len(words))
    if not length:
        return words
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        runs = (runs ^ words[k : len(words) - length + 1 + k]) * np.uint64(_MIX[0])
        runs ^= runs >> np.uint64(32)
    return runs * np.uint64(_MIX[1])


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer texts at a time than Spark sends, to bound the memory of a worker."""
    return (batch.slice(at, 1000) for batch in batches for at in range(0, batch.num_rows, 1000))


def word_frequencies(spark: SparkSession, rows: DataFrame) -> np.ndarray:
    """Frequency class (about 8 per power of two) of each word counter, over
    all texts. The result has COUNTERS bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(COUNTERS, np.int64)
        for batch in _slices(batches):
            for text in batch.column("text").to_pylist():
                np.add.at(held, _slots(word_hashes(text)), 1)
        slot = np.flatnonzero(held)
        for at in range(0, len(slot), 100_000):
            part = slot[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(held[part])], names=["slot", "n"])

    counted = rows.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    level = F.least(F.floor(F.log2(F.col("n") + 1) * 8), F.lit(255)).cast("int")
    # One row of bounded size for each slice of the counters.
    pairs = counted.groupBy(F.floor(F.col("slot") / _SLICE).alias("slice")).agg(
        F.collect_list("slot").alias("slots"), F.collect_list(level).alias("levels"))
    levels = np.zeros(COUNTERS, np.uint8)
    for row in pairs.toLocalIterator():
        levels[row.slots] = row.levels
    return levels


def prefix_length(size: int, percent: int) -> int:
    """Shingles of a set that cannot all be missing from a linked set."""
    return size + (-percent * size) // 100 + 1


def describe_sets(rows: DataFrame, levels, length: int, percent: int) -> DataFrame:
    """Size, fingerprint, prefix and parity bitmap of every text's shingles."""
    schema = T.StructType([
        rows.schema["id"], T.StructField("size", T.LongType()), T.StructField("print", T.BinaryType()),
        T.StructField("prefix", T.ArrayType(T.LongType())), T.StructField("bits", T.ArrayType(T.LongType())),
        T.StructField("sketch", T.ArrayType(T.LongType())),
    ])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sizes, prints, prefixes, bitmaps, sketches = [], [], [], [], []
            for text in batch.column("text").to_pylist():
                words = word_hashes(text)
                runs = shingles(words, length)
                level = levels.value[_slots(words)]
                rarest = level[: len(runs)]
                for k in range(1, min(length, len(words))):
                    rarest = np.minimum(rarest, level[k : k + len(runs)])
                own, first = np.unique(runs, return_index=True)
                size = len(own)
                sizes.append(size)
                prints.append(xxhash.xxh3_128_digest(own.tobytes()) if size else None)
                keep = prefix_length(size, percent) if size else 0
                prefixes.append(own[np.argsort(rarest[first], kind="stable")[:keep]].view(np.int64))
                width = max(_SKETCH_BITS, 1 << (4 * size).bit_length())
                odd = np.bincount((own & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
                packed = np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)
                bitmaps.append(packed)
                sketches.append(np.bitwise_xor.reduce(packed.reshape(-1, _SKETCH_BITS // 64)))
            lists = lambda xs: pa.ListArray.from_arrays(
                np.append(0, np.cumsum([len(x) for x in xs])).astype(np.int32), np.concatenate([*xs, np.zeros(0, np.int64)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), lists(prefixes), lists(bitmaps),
                 lists(sketches)],
                names=schema.names)

    return rows.mapInArrow(describe, schema)


def _least_overlap(a: Column, b: Column, percent: int) -> Column:
    """Fewest common shingles of linked sets with these sizes."""
    return F.ceil((a + b) * percent / (100 + percent) - F.lit(1e-9))


def _differing(a: Column, b: Column) -> Column:
    """Differing bits of two bitmaps; the longer is folded to the other's length."""
    xor = lambda x, y: F.zip_with(x, y, lambda p, q: p.bitwiseXOR(q))
    half = lambda x: (F.size(x) / 2).cast("int")
    fold = lambda x: xor(F.slice(x, F.lit(1), half(x)), F.slice(x, half(x) + 1, half(x)))
    count = lambda x: F.aggregate(x, F.lit(0), lambda n, w: n + F.bit_count(w))
    return (
        F.when(F.size(a) == F.size(b), count(xor(a, b)))
        .when(F.size(a) == 2 * F.size(b), count(xor(fold(a), b)))
        .when(F.size(b) == 2 * F.size(a), count(xor(a, fold(b))))
        .otherwise(0)
    )


def _slack(size_a: Column, size_b: Column, percent: int) -> Column:
    """Most shingles that only one of two linked sets has; negative if their
    sizes alone rule out a link."""
    needed = _least_overlap(size_a, size_b, percent)
    return F.when(F.least(size_a, size_b) >= needed, size_a + size_b - 2 * needed).otherwise(-1)


def _may_link(a: str, b: str, percent: int) -> Column:
    """True unless sizes or folded bitmaps prove that two postings do not link."""
    differing = sum(F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in _WORDS)
    return differing <= _slack(F.col(f"{a}.size"), F.col(f"{b}.size"), percent)


def _groups_may_link(a: str, b: str, percent: int) -> Column:
    """True unless sizes, or bits that all members of each group agree on,
    prove that no member of one links to a member of the other."""
    differing = sum(F.bit_count(F.expr(f"({a}.all_{w} & ~{b}.any_{w}) | ({b}.all_{w} & ~{a}.any_{w})")) for w in _WORDS)
    return differing <= _slack(F.col(f"{a}.size"), F.col(f"{b}.size"), percent)


def _meet_hubs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each row a with the hubs b of its key that may link to
    it. Hubs are drawn by hash; a cluster has several, so sets near its middle
    are among them, and most of the cluster links to one. The order of the
    hashes is the same for all keys, so keys of one cluster share hubs."""
    slot = F.pmod(F.xxhash64("id"), F.lit(HUBS)).alias("slot")
    hubs = lists.groupBy("key", slot).agg(F.min_by(F.struct("id", "size", *_WORDS), F.xxhash64("id")).alias("hub"))
    x, y = lists.alias("x"), hubs.select("key", "hub.*").alias("y")
    met = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.id") != F.col("y.id")) & _may_link("x", "y", percent))
    return met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _unsettled_pairs(spark: SparkSession, postings: DataFrame, members: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different components that may link.

    ``members`` names the group of each set in ``key``. A group has one entry for
    each shingle of its prefix, however many members it has. Groups are paired
    over these, filtered, and only then expanded.
    """
    placed = members.withColumnRenamed("key", "group").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = workspace.materialize(placed, spark, "duplicate-placed")
    groups = placed.groupBy("group").agg(
        F.min("id").alias("id"), F.min("component").alias("low"), F.max("component").alias("high"), F.min("size").alias("size"),
        *[F.bit_and(w).alias(f"all_{w}") for w in _WORDS], *[F.bit_or(w).alias(f"any_{w}") for w in _WORDS])
    groups = workspace.materialize(groups, spark, "duplicate-groups-left")
    entries = postings.select("id", "key").join(groups.select("id", "group", "low", "high"), "id")
    open_keys = entries.groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high").select("key")
    left = entries.select("id", "key").join(open_keys, "key", "left_semi").join(groups, "id")
    left = workspace.materialize(left, spark, "duplicate-open")

    x, y = left.alias("x"), left.alias("y")
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.group") >= F.col("y.group"))
                   & (F.least("x.low", "y.low") < F.greatest("x.high", "y.high")) & _groups_may_link("x", "y", percent))
    pairs = pairs.select(F.col("x.group").alias("g"), F.col("y.group").alias("h")).distinct()

    # A member goes on only if it may link to some member of the other group.
    single = placed.select("*", *[F.col(w).alias(f"{kind}_{w}") for w in _WORDS for kind in ("all", "any")]).alias("x")
    facing = pairs.join(groups.alias("y"), F.col("h") == F.col("y.group")).join(
        single, (F.col("g") == F.col("x.group")) & _groups_may_link("x", "y", percent)
        & ((F.col("y.low") < F.col("y.high")) | (F.col("x.component") != F.col("y.low"))))
    x, y = facing.select("g", "h", "x.id", "x.size", "x.component", *[f"x.{w}" for w in _WORDS]).alias("x"), placed.alias("y")
    expanded = x.join(
        y, (F.col("h") == F.col("y.group")) & (F.col("x.component") != F.col("y.component"))
        & ((F.col("g") != F.col("h")) | (F.col("x.id") > F.col("y.id"))) & _may_link("x", "y", percent))
    return expanded.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _likely_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) that the full bitmaps leave open, with the number
    of differing bits."""
    both = pairs.distinct().join(sets.alias("x"), F.col("a") == F.col("x.id")).join(sets.alias("y"), F.col("b") == F.col("y.id"))
    slack = _slack(F.col("x.size"), F.col("y.size"), percent)
    both = both.select("a", "b", slack.alias("slack"), _differing(F.col("x.bits"), F.col("y.bits")).alias("differing"))
    return both.filter("differing <= slack").drop("slack")


def _chosen_hubs(likely: DataFrame) -> DataFrame:
    """At most two hubs for each set: the closest, which links if any does, and
    the first in the common order, which ties the hubs of a cluster together.
    Whatever links this leaves out are found among the sets still apart."""
    hubs = likely.groupBy("a").agg(F.min_by("b", "differing").alias("closest"), F.min_by("b", F.xxhash64("b")).alias("first"))
    return hubs.select("a", F.explode(F.array_distinct(F.array("closest", "first"))).alias("b"))


def verify_links(rows: DataFrame, pairs: DataFrame, spark: SparkSession, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    pairs = workspace.materialize(pairs, spark, "duplicate-pairs")
    involved = small_side(spark, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "duplicate-involved")
    schema = T.StructType([rows.schema["id"], T.StructField("set", T.BinaryType())])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                own = [np.unique(shingles(word_hashes(t), length)).tobytes() for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(own, pa.binary())], names=schema.names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    held = workspace.materialize(rows.join(involved, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(sets, schema), spark, "duplicate-sets")
    both = pairs.join(held.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a").join(
        held.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b")
    return both.select("a", "b", "set_a", "set_b").mapInArrow(compare, pairs.schema)


def find_duplicates(
    spark: SparkSession, docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Shingle count and component of every document: id, n_shingles, component_id.

    Documents link when ``100 * common >= percent * union`` over their distinct
    shingles of ``length`` words; a shorter text is one shingle. The component
    is the smallest id that links reach. Null and wordless texts have no
    shingles and no links. Ids must be integers and belong to one text each;
    repeated rows each give a row. Rows without an id link only to equal sets. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with workspace.scratch_tables(spark) as keep:
        groups = keep(_component_of_each(spark, rows, length, percent), "duplicate-groups")
    return groups.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def _component_of_each(spark: SparkSession, rows: DataFrame, length: int, percent: int) -> DataFrame:
    """Shingle count and component of every row (id, text)."""
    levels = spark.sparkContext.broadcast(word_frequencies(spark, rows))
    described = workspace.materialize(describe_sets(rows, levels, length, percent), spark, "duplicate-described")

    distinct = described.filter("size > 0").groupBy("print").agg(
        F.min("id").alias("id"), F.min_by(F.struct("size", "prefix", "bits", "sketch"), "id").alias("s")).select("print", "id", "s.*")
    distinct = workspace.materialize(distinct, spark, "duplicate-distinct")
    # Most prefix shingles occur in one set alone. They go before anything is
    # added to the entries, which are by far the largest table here.
    entries = distinct.select("id", F.explode("prefix").alias("key"))
    shared = entries.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high").select("key")
    sketches = distinct.select("id", "size", *[F.get("sketch", F.lit(i)).alias(w) for i, w in enumerate(_WORDS)])
    postings = workspace.materialize(entries.join(shared, "key").join(sketches, "id"), spark, "duplicate-postings")

    # Groups: the same size and the same shared part of the prefix.
    members = postings.groupBy("id", "size", *_WORDS).agg(F.sort_array(F.collect_list("key")).alias("keys"))
    members = members.withColumn("key", F.xxhash64("size", "keys")).drop("keys")
    members = workspace.materialize(members, spark, "duplicate-members")
    stars = _meet_hubs(members, percent).unionByName(_meet_hubs(postings, percent))
    sets = distinct.select("id", "size", "bits")
    likely = _chosen_hubs(_likely_pairs(stars, sets, percent))
    links = workspace.materialize(verify_links(rows, likely, spark, length, percent), spark, "duplicate-links")
    found = connected_components(spark, links)

    rest = _likely_pairs(_unsettled_pairs(spark, postings, members, found, percent), sets, percent).select("a", "b")
    more = verify_links(rows, rest, spark, length, percent)
    found = connected_components(spark, found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    owners = distinct.select("print", F.col("id").alias("owner")).join(found.withColumnRenamed("id", "owner"), "owner", "left").select(
        "print", F.coalesce("component", "owner").alias("component"))
    return described.select("id", "size", "print").join(owners, "print", "left").select(
        "id", "size", F.coalesce("component", "id").alias("component"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 90 percent."""
    return find_duplicates(spark, read_table(spark, tables_dir, "documents"), length=3, percent=90)
