"""Language identification by prediction by partial matching (PPM).

For each language a byte context tree holds how often each byte followed each
context of up to ``ORDER`` bytes. A byte unseen after a context costs that
context's escape and is then priced by the next shorter one, down to eight
bits. The statistics are frozen after training, so the price of a byte depends
on the bytes just before it alone, and whole texts are priced with array
lookups. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.tables import read_table

ORDER = 3
# Training takes at most this many texts of each language, and this much of each.
TRAIN_TEXTS = 200
TRAIN_TEXT_BYTES = 20_000
UNDETERMINED = "und"
HELD_OUT_FOLDS = 5
_SEGMENT = 500_000


def text_bytes(text: str) -> bytes:
    """The bytes that are modelled: letter case is ignored."""
    return text.lower().encode("utf-8", "replace")


def _grams(data: np.ndarray, length: int) -> np.ndarray:
    """Codes of the ``length`` bytes that end at each byte from ORDER on."""
    code = np.zeros(len(data) - ORDER, np.uint32)
    for k in range(length):
        code |= data[ORDER - k : len(data) - k].astype(np.uint32) << np.uint32(8 * k)
    return code


def _find(keys: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each code in sorted keys, and whether it is there."""
    place = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
    return place, keys[place] == codes


class ContextTrees:
    """Code lengths, in bits, of bytes in context under every language.

    Level k has the runs of k + 1 bytes seen in any language with the price of
    the last byte after the others (``runs``, ``cost``), and the contexts of k
    bytes with the price of leaving them (``contexts``, ``escape``; nothing
    where a language has not seen the context).
    """

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        data = [[np.frombuffer(b"\n" * ORDER + text_bytes(t), np.uint8) for t in texts[x]] for x in self.languages]
        for k in range(ORDER + 1 if data else 0):
            counted = [np.unique(np.concatenate([_grams(d, k + 1) for d in ds]), return_counts=True) for ds in data]
            runs = np.unique(np.concatenate([grams for grams, _ in counted]))
            contexts = np.unique(runs >> np.uint32(8))
            escape = np.zeros((len(contexts), len(self.languages)))
            seen = []
            for i, (grams, counts) in enumerate(counted):
                own, at = np.unique(grams >> np.uint32(8), return_inverse=True)
                kinds = np.bincount(at)
                weight = np.bincount(at, counts) + kinds
                escape[np.searchsorted(contexts, own), i] = np.log2(weight / kinds)
                seen.append((np.searchsorted(runs, grams), np.log2(weight[at] / counts)))
            cost = self._shorter(runs, k) + escape[np.searchsorted(contexts, runs >> np.uint32(8))]
            for i, (place, bits) in enumerate(seen):
                cost[place, i] = bits
            self.levels.append((runs, cost, contexts, escape))

    def _shorter(self, codes: np.ndarray, level: int) -> np.ndarray:
        """Price of each run's last byte after one byte of context less."""
        if level == 0:
            return np.full((len(codes), len(self.languages)), 8.0)
        return self.price(codes & np.uint32((1 << (8 * level)) - 1), level - 1)

    def price(self, codes: np.ndarray, level: int = ORDER) -> np.ndarray:
        """Price of each run's last byte after the others, per language."""
        runs, cost, contexts, escape = self.levels[level]
        place, known = _find(runs, codes)
        bits = cost[place]
        if not known.all():
            rest = codes[~known]
            place, held = _find(contexts, rest >> np.uint32(8))
            bits[~known] = self._shorter(rest, level) + escape[place] * held[:, None]
        return bits

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits of every text under every language, over all its bytes."""
        out = np.zeros((len(texts), len(self.languages)))
        for i, text in enumerate(texts):
            data = np.frombuffer(b"\n" * ORDER + text_bytes(text), np.uint8)
            for at in range(0, len(data) - ORDER, _SEGMENT):
                out[i] += self.price(_grams(data[at : at + _SEGMENT + ORDER], ORDER + 1)).sum(0)
        return out


def fit_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    texts: int = TRAIN_TEXTS, text_bytes_limit: int = TRAIN_TEXT_BYTES,
) -> ContextTrees:
    """Context trees from a bounded, seeded sample of each language's texts.

    At most ``texts`` texts per language reach the driver. A text of more than
    ``text_bytes_limit`` bytes teaches by a slice of that size, at a seeded
    place. Rows with a null or empty text or a null language teach nothing.
    """
    size = F.octet_length(F.col(text_col))
    start = F.pmod(F.xxhash64(F.lit("slice"), id_col), F.greatest(size - text_bytes_limit, F.lit(0)) + 1).cast("int") + 1
    piece = F.substring(F.col(text_col).cast("binary"), start, F.lit(text_bytes_limit))
    rows = labelled.filter(F.col(lang_col).isNotNull() & (size > 0)).select(
        F.col(lang_col).cast("string").alias("lang"), piece.alias("text"), F.xxhash64(id_col).alias("order"))
    # Only texts near the front of the seeded order are shuffled: about four
    # times as many as are taken, whatever the number of texts.
    counts = F.broadcast(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")))
    place = F.col("order").cast("double") / 2.0**64 + 0.5
    rows = rows.join(counts, "lang").filter(place <= F.lit(4.0 * texts) / F.col("n")).drop("n")
    first = Window.partitionBy("lang").orderBy("order", "text")
    sample = rows.withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= texts).select("lang", "text").collect()
    by_language: dict[str, list[str]] = {}
    for row in sample:
        # A slice can begin or end inside a character.
        by_language.setdefault(row.lang, []).append(row.text.decode("utf-8", "ignore"))
    return ContextTrees(by_language)


def identify_languages(
    spark: SparkSession, docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Language of every whole text: id, lang_pred and score.

    The score is the language's probability if all languages were equally
    likely before. A text that is null or has no letter is ``und`` with score
    0, and so is every text if no language was learned. Every row gives one
    row; other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(trees)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            lang, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            usable = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if trees.languages else []
            if usable:
                bits = trees.code_lengths([texts[i] for i in usable])
                best = bits.argmin(1)
                score[usable] = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
                for i, b in zip(usable, best):
                    lang[i] = trees.languages[b]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lang), pa.array(score)], names=schema.names)

    return rows.mapInArrow(identify, schema).select(F.col("id").alias(id_col), "lang_pred", "score")


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language. A fifth of the documents, chosen by
    id, teaches nothing and shows how well the prediction generalises."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    trees = fit_languages(docs.filter(~held_out))
    return identify_languages(spark, docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
