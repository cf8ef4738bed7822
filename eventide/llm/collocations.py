"""Word phrases that occur together more often than their parts suggest.

Phrases are counted in a suffix tree of the words, cut off at a fixed depth and
partitioned vertically:

1. A first pass finds the words that are frequent enough to be part of any
   phrase; all others end a suffix.
2. Every frequent word starts a suffix of at most ``DEPTH`` words. Suffixes
   are dealt out in ranges of their first words, sized by how many there are, so
   a range holds whole subtrees whatever its words, and a very common word or
   pair fills several ranges.
3. Each range builds its subtrees on its own, from sorted suffixes as a stream:
   a node's count is the total of its leaves. Only nodes on the edges of a range
   are completed from its neighbours.

Words travel as 64-bit hashes that include their language. Their text is looked
up at the end, for the phrases that are reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import workspace
from eventide.llm.tables import read_table, small_side

DEPTH = 4
MIN_COUNT = 30
# A phrase goes when a longer one has this share of its occurrences.
COVERED_PERCENT = 80
SCALE = 2_000_000
REPORTED = 2000
NO_LANGUAGE = "und"

# Word frequencies are kept in this many counters, whatever the corpus.
SLOT_BITS = 23
_SLICE = 1 << 16
_BLOCK_BYTES = 1 << 20
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_MULTIPLIER = 0x9E3779B97F4A7C15
_G = [f"g{i}" for i in range(1, DEPTH + 1)]

# 0: part of a word, 1: between words, 2: between pieces.
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(_BREAKS)] = 2
_VALUE = np.random.default_rng(0).integers(1, 2**63, 256, dtype=np.uint64)
_VALUE[65:91] = _VALUE[97:123]  # A-Z count as a-z


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse, modulo 2 to the 64."""
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(length, x, np.uint64))) for x in (_MULTIPLIER, inverse))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(data: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, piece number, start and end of every word in some text bytes."""
    kind = np.append(_KIND[data], np.uint8(2))
    inside = kind == 0
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    ends = np.flatnonzero(~inside & np.append(False, inside[:-1]))
    size = 1 << max(len(data), 1 << 12).bit_length()
    power, inverse = _powers(size)
    sums = np.append(np.uint64(0), np.cumsum(_VALUE[data] * power[: len(data)]))
    # The sum between two places, moved to the front, depends on the word alone.
    hashes = _mixed((sums[ends] - sums[starts]) * inverse[starts] + np.uint64(seed)) | np.uint64(1)
    return hashes, np.cumsum(kind == 2)[starts], starts, ends


def _cut(data: bytes) -> Iterator[bytes]:
    """Blocks of a text, cut where a piece ends."""
    at = 0
    while len(data) - at > _BLOCK_BYTES:
        end = max(data.rfind(bytes([b]), at, at + _BLOCK_BYTES) for b in _BREAKS)
        if end < at:
            later = [x for b in _BREAKS if (x := data.find(bytes([b]), at)) >= 0]
            if not later:
                break
            end = min(later)
        yield data[at : end + 1]
        at = end + 1
    yield data[at:]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, np.ndarray]]:
    """Language, hash seed and bytes of bounded runs of text."""
    held: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}

    def take(lang: str) -> tuple[str, int, np.ndarray]:
        size.pop(lang)
        return lang, xxhash.xxh3_64_intdigest(lang.encode()), np.frombuffer(b"\n".join(held.pop(lang)), np.uint8)

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            if text.is_valid:
                for block in _cut(text.as_buffer().to_pybytes()):
                    held.setdefault(lang, []).append(block)
                    size[lang] = size.get(lang, 0) + len(block)
                    if size[lang] >= _BLOCK_BYTES:
                        yield take(lang)
                if sum(size.values()) > 4 * _BLOCK_BYTES:  # many languages at once
                    yield from [take(x) for x in list(held)]
    yield from [take(x) for x in list(held)]


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def count_words(rows: DataFrame) -> DataFrame:
    """Word totals per language (slot is null) and per counter (lang is null)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, totals = np.zeros(1 << SLOT_BITS, np.int32), {}
        for lang, seed, data in _blocks(batches):
            hashes = hash_words(data, seed)[0]
            totals[lang] = totals.get(lang, 0) + len(hashes)
            slots, n = np.unique(_slot(hashes), return_counts=True)
            held[slots] += n.astype(np.int32)
        slots = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.string()), pa.nulls(len(totals), pa.int32()), pa.array(totals.values(), pa.int64())],
            names=["lang", "slot", "n"])
        for at in range(0, len(slots), 100_000):
            part = slots[at : at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(part), pa.string()), pa.array(part.astype(np.int32)), pa.array(held[part].astype(np.int64))],
                names=["lang", "slot", "n"])

    return rows.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))


def _bitmap(slots: DataFrame) -> np.ndarray:
    """The counters named in ``slots`` as a map of fixed size."""
    marked = np.zeros(1 << SLOT_BITS, bool)
    for row in slots.groupBy(F.floor(F.col("slot") / _SLICE)).agg(F.collect_set("slot").alias("slots")).toLocalIterator():
        marked[row.slots] = True
    return np.packbits(marked)


def count_suffixes(rows: DataFrame, frequent) -> DataFrame:
    """Distinct word suffixes and their occurrences, added up block by block."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usable = np.unpackbits(frequent.value).view(bool)
        for lang, seed, data in _blocks(batches):
            hashes, piece, _, _ = hash_words(data, seed)
            words = np.where(usable[_slot(hashes)], hashes, np.uint64(0))
            first = np.flatnonzero(words)
            columns, whole = [words[first]], words[first]
            for k in range(1, DEPTH):
                at = np.minimum(first + k, len(words) - 1)
                goes_on = (columns[-1] != 0) & (first + k < len(words)) & (piece[at] == piece[first])
                columns.append(np.where(goes_on, words[at], np.uint64(0)))
                whole = _mixed(whole * np.uint64(_MULTIPLIER) + columns[-1])
            _, one, n = np.unique(whole, return_index=True, return_counts=True)
            order = np.lexsort((columns[1][one], columns[0][one]))
            one, n = one[order], n[order]
            for at in range(0, len(one), 100_000):
                part = one[at : at + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part)), *[pa.array(c[part].view(np.int64)) for c in columns], pa.array(n[at : at + 100_000])],
                    names=["lang", *_G, "n"])

    return rows.mapInArrow(suffixes, f"lang string, {', '.join(f'{g} long' for g in _G)}, n long")


def count_phrases(suffixes: DataFrame, least: int) -> DataFrame:
    """Every phrase of up to DEPTH words with at least ``least`` occurrences.

    Columns: lang, g1 and so on (0 after the last word) and f.
    """
    ranges = suffixes.repartitionByRange("lang", *_G).sortWithinPartitions("lang", *_G)

    def nodes(lang: np.ndarray, words: list[np.ndarray], n: np.ndarray, depth: int):
        """Nodes of one depth in sorted suffixes: place of the first leaf and total."""
        key = [lang, *words[:depth]]
        new = np.append(True, reduce(np.logical_or, [c[1:] != c[:-1] for c in key])) if len(n) else np.zeros(0, bool)
        begin = np.flatnonzero(new)
        total = np.add.reduceat(n, begin) if len(begin) else n
        real = words[depth - 1][begin] != 0
        return begin, total, real

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A subtree may go on in the next batch, so the edges of every batch stay partial.
        for batch in batches:
            names, lang = np.unique(batch.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
            words = [batch.column(g).to_numpy() for g in _G]
            n = batch.column("n").to_numpy()
            for depth in range(1, DEPTH + 1):
                begin, total, real = nodes(lang, words, n, depth)
                edge = np.zeros(len(begin), bool)
                edge[:1] = edge[-1:] = True
                keep = real & (edge | (total >= least))
                at = begin[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[lang[at]], pa.string()),
                     *[pa.array(w[at] if i < depth else np.zeros(len(at), np.int64)) for i, w in enumerate(words)], pa.array(total[keep])],
                    names=["lang", *_G, "f"])

    built = ranges.mapInArrow(subtrees, f"lang string, {', '.join(f'{g} long' for g in _G)}, f long")
    return built.groupBy("lang", *_G).agg(F.sum("f").alias("f")).filter(F.col("f") >= least)


def _phrase(words: list[Column]) -> Column:
    """Key of a phrase: its word hashes, filled up with 0."""
    return F.struct(*[(words[i] if i < len(words) else F.lit(0).cast("long")).alias(g) for i, g in enumerate(_G)])


def _each_length(make) -> Column:
    """``make(words)`` for a row's phrase, by its number of words."""
    words = [F.col(g) for g in _G]
    return F.coalesce(*[F.when(words[d - 1] != 0, make(words[:d])) for d in range(DEPTH, 1, -1)])


def score_phrases(spark: SparkSession, phrases: DataFrame, covered: int = COVERED_PERCENT) -> DataFrame:
    """Candidates (phrases of two words and more) with their weakest cut.

    The score of a cut is ``floor(SCALE * a / (l + r))`` for a phrase and its two
    parts. A candidate goes if a longer one holds its words side by side and
    has ``covered`` percent of its occurrences.
    """
    candidates = phrases.filter("g2 <> 0").select("lang", _phrase([F.col(g) for g in _G]).alias("phrase"), *_G, F.col("f").alias("a"))
    cuts = _each_length(lambda w: F.array(*[
        F.struct(F.lit(k).alias("k"), _phrase(w[:k]).alias("left"), _phrase(w[k:]).alias("right")) for k in range(1, len(w))]))
    counts = phrases.select("lang", _phrase([F.col(g) for g in _G]).alias("part"), "f")
    counts = small_side(spark, counts, "phrase-counts")
    cut = candidates.select("lang", "phrase", "a", F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("part").alias(side), F.col("f").alias(count)), ["lang", side])
    exact = F.expr(f"CAST({SCALE} AS DECIMAL(10, 0)) * CAST(a AS DECIMAL(19, 0)) DIV CAST(l + r AS DECIMAL(20, 0))")
    weakest = cut.withColumn("score", exact).groupBy("lang", "phrase").agg(F.min_by(F.struct("a", "l", "r", "score"), F.struct("score", "k")).alias("_c"))
    # Every shorter phrase inside a candidate, with the candidate's count.
    inner = _each_length(lambda w: F.array(*[
        _phrase(w[i : i + m]) for m in range(2, len(w)) for i in range(len(w) - m + 1)]) if len(w) > 2 else F.array().cast(
            f"array<struct<{','.join(g + ':bigint' for g in _G)}>>"))
    holders = candidates.select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    scored = weakest.select("lang", "phrase", "_c.*").join(holders, ["lang", "phrase"], "left")
    hidden = F.col("_longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * covered
    return scored.filter(~F.coalesce(hidden, F.lit(False))).drop("_longer")


def _word_texts(spark: SparkSession, rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Text of the word hashes in ``wanted``, from the texts themselves."""
    slots = wanted.select(F.shiftrightunsigned("word", 64 - SLOT_BITS).cast("int").alias("slot"))
    marked = spark.sparkContext.broadcast(_bitmap(slots))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usable, known = np.unpackbits(marked.value).view(bool), np.zeros(0, np.uint64)
        for _, seed, data in _blocks(batches):
            hashes, _, starts, ends = hash_words(data, seed)
            found, at = np.unique(hashes, return_index=True)
            new = usable[_slot(found)] & ~np.isin(found, known)
            found, at = found[new], at[new]
            known = np.append(known, found)
            words = [bytes(data[a:b]).lower().decode() for a, b in zip(starts[at], ends[at])]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(words, pa.string())], names=["word", "text"])

    return rows.mapInArrow(texts, "word long, text string").join(wanted, "word", "left_semi").distinct()


def mine_collocations(
    spark: SparkSession, docs: DataFrame, least: int = MIN_COUNT, covered: int = COVERED_PERCENT, reported: int = REPORTED,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The strongest phrases of every language.

    Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line
    breaks, and into words at spaces and tabs. Returns lang, rank (from 1),
    phrase, a (its occurrences), l and r (those of its parts), n (words of the
    language) and score, in the order of score, a and phrase. Null texts are
    empty, a null language is ``und``; repeated rows count each time; an empty
    table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    with workspace.scratch_tables(spark) as keep:
        counted = workspace.materialize(count_words(rows), spark, "word-counts")
        frequent = spark.sparkContext.broadcast(_bitmap(counted.filter((F.col("slot").isNotNull()) & (F.col("n") >= least))))
        phrases = workspace.materialize(count_phrases(count_suffixes(rows, frequent), least), spark, "phrases")
        order = [F.desc("score"), F.desc("a")]
        scored = score_phrases(spark, phrases, covered)
        # Phrases that tie for the last place stay until their texts are known.
        top = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= reported)
        top = workspace.materialize(top.drop("rank"), spark, "top-phrases")
        places = top.select("lang", "phrase", F.posexplode(F.array(*[F.col(f"phrase.{g}") for g in _G])).alias("place", "word")).filter("word <> 0")
        texts = _word_texts(spark, rows, workspace.materialize(places.select("word").distinct(), spark, "phrase-words"))
        spelled = places.join(texts, "word").groupBy("lang", "phrase").agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("_w"))
        named = top.join(spelled, ["lang", "phrase"]).withColumn("phrase", F.array_join("_w.text", " "))
        ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")))
        totals = counted.filter("slot IS NULL").select("lang", F.col("n"))
        result = ranked.filter(F.col("rank") <= reported).join(F.broadcast(totals), "lang")
        return keep(result.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"), "collocations")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return mine_collocations(spark, read_table(spark, tables_dir, "documents"))
