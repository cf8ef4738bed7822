"""Find words that repeat over and over, and keep one turn of each repetition.

A run is a stretch of words that repeats itself with some period at least four
times. Comparing all words with all others would take the square of a text, so
runs are found by multi-scale minimizers:

* Periods below ``SHORT`` are read off directly: words are compared with those
  a fixed lag behind.
* Each scale ``s`` (a power of two) covers the periods from ``s`` to ``2 s``. It
  hashes every stretch of ``2 s`` words and marks the smallest hash of each window
  of ``s`` neighbours. Inside a run the marks repeat at the distance of the
  period, and a stretch this long cannot repeat sooner. So two equal marks in a
  row at such a distance are a seed, which is then extended word by word.

Many texts are searched at once, with a separator between them that equals no word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_TURNS = 4
LEAST_WORDS = 6
SHORT = 8
_GROUP_WORDS = 200_000
_RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


def _stretches(equal: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every stretch of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).view(np.int8)))
    begin, end = edges[::2], edges[1::2]
    long = end - begin >= least
    return begin[long], end[long]


def _least_period(words: np.ndarray, begin: int, end: int, period: int) -> bool:
    """Whether no divisor of ``period`` is a period of the words as well."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            lag = period // factor
            if (words[begin : end - lag] == words[begin + lag : end]).all():
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def _reach(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How far from ``at`` words keep equalling those ``period`` later, to the
    right (step 1) or to the left (step -1)."""
    total, width = 0, 64
    while True:
        if step > 0:
            a, b = at + total, min(at + total + width, len(words) - period)
            differ = np.flatnonzero(words[a:b] != words[a + period : b + period])
        else:
            a, b = max(at - total - width, 0), at - total
            differ = np.flatnonzero((words[a:b] != words[a + period : b + period])[::-1])
        if len(differ):
            return total + int(differ[0])
        if b <= a:
            return total
        total, width = total + b - a, 2 * width


def _window(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width``, a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _marks(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the smallest hash of some window of ``width`` places."""
    low = _window(hashes, width, np.minimum)
    edge = np.zeros(width - 1, hashes.dtype)
    best = _window(np.concatenate([edge, low, edge]), width, np.maximum)
    return np.flatnonzero(best == hashes)


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """Begin, end and period of all runs in word numbers.

    ``longest`` bounds the length of a run, such as the longest text in ``words``.
    """
    runs = []
    for period in range(1, min(SHORT, longest // LEAST_TURNS + 1)):
        least = max(LEAST_WORDS, LEAST_TURNS * period) - period
        for begin, end in zip(*map(np.ndarray.tolist, _stretches(words[:-period] == words[period:], least))):
            if _least_period(words, begin, end + period, period):
                runs.append((begin, end + period, period))
    hashes, size, scale = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1, SHORT
    while LEAST_TURNS * scale <= longest and len(words) >= LEAST_TURNS * scale:
        while size < 2 * scale:
            hashes = (hashes[:-size] ^ (hashes[:-size] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[size:]
            size *= 2
        marks = _marks(hashes, scale)
        order = np.argsort(hashes[marks], kind="stable")
        place = marks[order]
        same = hashes[place[1:]] == hashes[place[:-1]]
        gap = place[1:] - place[:-1]
        seed = same & (gap >= scale) & (gap < 2 * scale)
        reached: dict[int, int] = {}
        # In the order of places, so that each run is extended from its first seed.
        for at, period in sorted(zip(place[:-1][seed].tolist(), gap[seed].tolist())):
            if at < reached.get(period, 0):
                continue
            begin = at - _reach(words, at, period, -1)
            end = at + _reach(words, at, period, 1) + period
            reached[period] = end - period
            if end - begin >= LEAST_TURNS * period and _least_period(words, begin, end, period):
                runs.append((begin, end, period))
        scale *= 2
    return runs


def _groups(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    """Words of consecutive texts, a bounded number of words at a time."""
    group, held = [], 0
    for text in texts:
        words = text.split()
        if group and held + len(words) > _GROUP_WORDS:
            yield group
            group, held = [], 0
        group.append(words)
        held += len(words)
    if group:
        yield group


def collapse_texts(texts: list[list[bytes]]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Runs (start, length, period) of each text, and its words without all but
    the first turn of each run."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    words = np.empty(sizes.sum() + len(texts), np.int64)
    words[starts + sizes] = -1 - np.arange(len(texts))
    for start, text in zip(starts, texts):
        words[start : start + len(text)] = [numbers.setdefault(w, len(numbers)) for w in text]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    dropped = np.zeros(len(words) + 1, np.int64)
    for begin, end, period in find_runs(words, int(sizes.max(initial=0))):
        of = int(np.searchsorted(starts, begin, "right")) - 1
        runs[of].append((begin - int(starts[of]), end - begin, period))
        dropped[begin + period] += 1
        dropped[end] -= 1
    kept = np.cumsum(dropped) == 0
    out = []
    for start, text, found in zip(starts, texts, runs):
        found.sort(key=lambda r: (r[0], r[2]))
        out.append(b" ".join([w for w, k in zip(text, kept[start : start + len(text)]) if k] if found else text))
    return runs, out


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every text, and the text with one turn of each.

    Returns the id, ``runs`` (start, length and period in words, by start and
    period) and ``collapsed``, the kept words joined by spaces. Words stand
    between ASCII white space. A null text has no words. Every row gives one
    row; other columns are ignored.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema[0], T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = (t.as_buffer().to_pybytes() for t in batch.column("text")), 0
            for group in _groups(texts):
                runs, kept = collapse_texts(group)
                flat = np.array([r for found in runs for r in found], np.int64).reshape(-1, 3)
                ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(flat[:, i])) for i in range(3)], names=_RUN.names))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(group)), lists, pa.array(kept, pa.binary()).cast(pa.string())], names=schema.names)
                at += len(group)

    return rows.mapInArrow(collapse, schema)


def _strongest(runs: Column) -> Column:
    """The run with most turns; ties go to the smallest start, then period."""
    def before(a: Column, b: Column) -> Column:
        turns = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(turns != 0, F.signum(turns)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(
            F.signum(a["period"] - b["period"])).cast("int")

    return F.get(F.array_sort(runs, before), F.lit(0))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the strongest one, and digests of all runs
    and of the collapsed text."""
    found = collapse_runs(docs).withColumn("_top", _strongest(F.col("runs")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_top.*",
        F.expr("1000 * _top.length DIV _top.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
