"""Token-id files with Simple-8b words.

A 64-bit word holds a selector in its top four bits and as many ids as fit in
the other 60. Ids above 60 bits take two words (the escape). Every document is
cut into blocks of ids that are packed on their own, with the offset of each
block's first word, so blocks decode side by side with array operations.

The files are Parquet, written in ascending id order: one row per document
with its packed words, its block offsets, and its place in the file's token
sequence. Spark's writer commits them, so lost tasks leave no half files, and
readers can skip to the documents they need.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import workspace
from eventide.llm.tables import read_table
from eventide.llm.tokenizers_io import ids_as_bytes, share_tokenizer, tokenizer_path, word_encoder

# Selector s packs COUNTS[s] ids of BITS[s] bits. LOW holds the low 60 bits of
# one large id, and the HIGH word after it the other four.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BITS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
LOW, HIGH = 14, 15
BLOCK_IDS = 128
_BATCH_CHARS = 2_000_000
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


_LIMITS = np.array([1 << b for b in BITS], np.uint64)
_NEEDED = np.searchsorted(_LIMITS, np.arange(1 << 17, dtype=np.uint64), side="right").astype(np.uint8)


def _selector_needed(ids: np.ndarray) -> np.ndarray:
    """First selector whose bits hold each id; LOW for none."""
    if ids.max() < len(_NEEDED):
        return _NEEDED[ids]
    return np.searchsorted(_LIMITS, ids, side="right").astype(np.uint8)


def _block_starts(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First id of every block of consecutive documents, and blocks per document."""
    blocks = -(-lengths // BLOCK_IDS)
    first = np.cumsum(lengths) - lengths
    nth = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.repeat(first, blocks) + nth * BLOCK_IDS, blocks


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack the ids of consecutive documents.

    Returns the words, the number of words of every block, and the number of
    blocks of every document.
    """
    ids = ids.astype(np.uint64)
    starts, blocks = _block_starts(lengths)
    ends = np.append(starts[1:], len(ids))
    padded = np.append(ids, np.zeros(COUNTS[0], np.uint64))
    need = _selector_needed(padded)
    # A run that fits selector s fits every later one, so the first that fits,
    # and takes most ids, is the number of those that do not.
    selector = np.zeros(len(ids), np.uint8)
    widest, reach = need, 1
    for s in range(len(COUNTS) - 1, -1, -1):
        step = COUNTS[s] - reach
        widest, reach = np.maximum(widest[: len(widest) - step], widest[step:]), COUNTS[s]
        selector += widest[: len(ids)] > s
    # Walk all blocks at once, a word of each in every step.
    taken = np.array([*COUNTS, 1], np.int64)
    size = np.zeros(len(starts), np.int64)
    lane, at, steps = np.arange(len(starts)), starts.copy(), []
    while len(lane):
        chosen = selector[at]
        steps.append((lane, size[lane], at, chosen))
        size[lane] += 1 + (chosen == LOW)
        at = at + taken[chosen]
        on = at < ends[lane]
        lane, at = lane[on], at[on]
    words = np.zeros(size.sum(), np.uint64)
    if steps:
        lane, nth, at, chosen = (np.concatenate(x) for x in zip(*steps))
        place = (np.cumsum(size) - size)[lane] + nth
        for s in np.unique(chosen):
            of = chosen == s
            if s == LOW:
                large = padded[at[of]]
                words[place[of]] = (large & np.uint64((1 << 60) - 1)) | np.uint64(LOW << 60)
                words[place[of] + 1] = (large >> np.uint64(60)) | np.uint64(HIGH << 60)
                continue
            begin, room = at[of], (ends[lane] - at)[of]
            last = np.flatnonzero(room < COUNTS[s])  # words that end a block
            word = np.full(len(begin), int(s) << 60, np.uint64)
            for k in range(COUNTS[s]):
                value = padded[begin + k]
                value[last[room[last] <= k]] = 0
                word |= value << np.uint64(k * BITS[s])
            words[place[of]] = word
    return words, size, blocks


def unpack(words: np.ndarray, size: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Ids of consecutive documents from their words, the number of words of
    every block and the number of ids of every document."""
    starts, _ = _block_starts(lengths)
    total = int(lengths.sum())
    ends = np.append(starts[1:], total)
    selector = (words >> np.uint64(60)).astype(np.int64)
    taken = np.array([*COUNTS, 1, 0], np.int64)[selector]
    before = np.cumsum(taken) - taken
    first = np.cumsum(size) - size
    block = np.repeat(np.arange(len(size)), size)
    at = starts[block] + before - before[first][block] if len(words) else before
    out = np.zeros(total, np.uint64)
    for s in np.unique(selector):
        of = selector == s
        if s == HIGH:
            out[at[of] - 1] |= (words[of] & np.uint64(15)) << np.uint64(60)
            continue
        bits = 60 if s == LOW else BITS[s]
        begin, word, room = at[of], words[of], (ends[block] - at)[of]
        for k in range(1 if s == LOW else COUNTS[s]):
            if k:
                inside = room > k
                if not inside.all():
                    begin, word, room = begin[inside], word[inside], room[inside]
            out[begin + k] = (word >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return out


def _groups(texts: list[str]) -> Iterator[slice]:
    """Runs of texts with a bounded number of characters, one text at least."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > _BATCH_CHARS:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def write_token_files(
    spark: SparkSession, docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = END_ID,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode every whole text and write the ids in ascending document order.

    A null text counts as empty; ``end_id`` closes every document. Rows that
    share an id follow each other, ordered by text; null ids come first. An
    empty table gives an empty file. Other columns are ignored.
    """
    definition = share_tokenizer(spark, tokenizer_file)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    schema = T.StructType([
        T.StructField("id", rows.schema["id"].dataType), T.StructField("shard", T.IntegerType()),
        T.StructField("start_in_shard", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("block_words", T.BinaryType()), T.StructField("words", T.BinaryType()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        with word_encoder(definition.value, ids_as_bytes) as encoder:
            for batch in batches:
                texts = batch.column("text").to_pylist()
                for part in _groups(texts):
                    # Repeated texts lie side by side and are encoded once.
                    once = list(dict.fromkeys(texts[part]))
                    ids_of = dict(zip(once, encoder.encode(once, b"".join)))
                    coded = [ids_of[t] + end for t in texts[part]]
                    lengths = np.array([len(x) // 4 for x in coded], np.int64)
                    words, size, blocks = pack(np.frombuffer(b"".join(coded), "<u4"), lengths)
                    cut = np.append(0, np.cumsum(blocks))
                    at = np.append(0, np.cumsum(size))[cut]
                    size = size.astype("<u4")
                    yield pa.RecordBatch.from_arrays([
                        batch.column("id")[part.start : part.stop],
                        pa.array(np.full(len(coded), shard, np.int32)), pa.array(start + np.cumsum(lengths) - lengths),
                        pa.array(lengths),
                        pa.array([size[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary()),
                        pa.array([words[a:b].astype("<u8").tobytes() for a, b in zip(at, at[1:])], pa.binary()),
                    ], names=schema.names)
                    start += int(lengths.sum())

    ordered.mapInArrow(encode, schema).write.parquet(path)


def token_starts(files: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before each one. Only one total
    per file is summed across files."""
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    return files.join(F.broadcast(shards), "shard").withColumn("start", F.col("offset") + F.col("start_in_shard")).drop("offset")


def read_token_ids(files: DataFrame, summarize, column: T.StructField) -> DataFrame:
    """Decode the files and reduce every document's ids (a uint64 array) by
    ``summarize``; the packed columns are dropped."""
    kept = [c for c in files.columns if c not in ("block_words", "words")]
    schema = T.StructType([*[files.schema[c] for c in kept], column])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                lengths = np.asarray(rows.column("n_tokens"), np.int64)
                words = np.frombuffer(b"".join(rows.column("words").to_pylist()), "<u8")
                size = np.frombuffer(b"".join(rows.column("block_words").to_pylist()), "<u4").astype(np.int64)
                ids, ends = unpack(words, size, lengths), np.cumsum(lengths)
                values = [summarize(ids[b - n : b]) for b, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in kept], pa.array(values)], names=schema.names)

    return files.mapInArrow(decode, schema)


def ids_crc32(ids: np.ndarray) -> int:
    """Checksum of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def index_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of a documents table and return, from the files
    read back, each document's place, length and checksum."""
    path = workspace.sub(workspace.run_folder(spark, "token-files"), "ids")
    write_token_files(spark, docs, path, tokenizer_path(TOKENIZER, tokenizer_dir))
    files = token_starts(spark.read.parquet(path))
    read = read_token_ids(files, ids_crc32, T.StructField("ids_crc32", T.LongType()))
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32", "shard")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, summarised per document."""
    return index_documents(spark, read_table(spark, tables_dir, "documents"))
