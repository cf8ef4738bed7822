"""Token counts of whole texts, huge ones in overlapping chunks.

A huge document is encoded chunk by chunk, so memory follows the chunk and not
the document. Neighbouring chunks overlap. Where both encodings start a word
at the same character, at least ``GUARD`` characters inside the overlap, the
splitter stands at the same place in both and reads the same text from there,
so the counts can be spliced. If the overlap has no such place it is widened,
up to one chunk for the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.tables import read_table
from eventide.llm.tokenizers_io import share_tokenizer, tokenizer_path, word_encoder

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512
# More characters than any special token or look-ahead of the splitter spans.
GUARD = 32


def word_starts(encoding, offset: int) -> dict[int, int]:
    """Place of each word's first character in the document, with the number
    of tokens before it in this encoding."""
    starts, last = {}, None
    for i, (word, (begin, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word is not None and word != last:
            starts[offset + begin] = i
        last = word
    return starts


def count_huge(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text, from overlapping chunks spliced at common word starts."""
    encode = lambda a, b: tokenizer.encode(text[a:b], add_special_tokens=False)
    total, begin, end, skip = 0, 0, chunk, 0
    current = encode(begin, end)
    while end < len(text):
        width = overlap
        while True:
            start = end - width
            if start <= begin:
                # No common place in this whole chunk: make the chunk larger.
                end += max(chunk, end - begin)
                current = encode(begin, end)
                break
            following = encode(start, start + width + chunk)
            left, right = word_starts(current, begin), word_starts(following, start)
            common = [p for p in right if start + GUARD <= p <= end - GUARD and left.get(p, -1) >= skip]
            if common:
                place = min(common)
                total += left[place] - skip
                begin, end, skip, current = start, start + width + chunk, right[place], following
                break
            width *= 2
    return total + len(current.ids) - skip


def count_tokens(
    spark: SparkSession, docs: DataFrame, tokenizer_file: str, limit: int = CONTEXT_TOKENS,
    id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK_CHARS,
) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether it exceeds ``limit``.

    Null counts as empty. Special strings inside a text are read as the
    tokenizer reads them by default; none are added. Every row gives one row;
    other columns are ignored.
    """
    definition = share_tokenizer(spark, tokenizer_file)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with word_encoder(definition.value, len) as encoder:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    texts = part.column("text").to_pylist()
                    short = encoder.encode([t if len(t) <= chunk else "" for t in texts], sum)
                    tokens = [n if len(t) <= chunk else count_huge(encoder.tokenizer, t, chunk) for n, t in zip(short, texts)]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens, pa.int64())],
                        names=schema.names)

    return rows.mapInArrow(count, schema).select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents against the context length."""
    return count_tokens(spark, read_table(spark, tables_dir, "documents"), tokenizer_path(TOKENIZER))
