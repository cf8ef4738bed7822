"""Find benchmark passages in training documents by winnowing.

Both sides hash every run of ``GRAM`` words and keep the smallest hash of each
window of ``SPAN - GRAM + 1`` neighbouring runs. Texts that share ``SPAN``
words share all hashes of one window, hence its smallest, so joining the kept
hashes misses no shared span. Documents with a joined hash are then compared
word for word, which extends each hit to its full length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import workspace
from eventide.llm.tables import ascii_lower, read_table, small_side

SPAN = 10
GRAM = 8
# Everything in ASCII but digits and letters separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def passage_words(text: Column) -> Column:
    """Words of a text in order, A-Z lower-cased; none for null."""
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), _SEPARATORS)
    return F.filter(parts, lambda w: w != "")


def _runs(words: Column, length: int, make) -> Column:
    """``make(start)`` for each run of ``length`` words; starts count from 0."""
    last = F.size(words) - length
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), make)).otherwise(F.array())


def winnowed(hashes: Column, span: int = SPAN, gram: int = GRAM) -> Column:
    """The distinct smallest run hashes over all windows of word hashes."""
    width = span - gram + 1
    runs = _runs(hashes, gram, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(gram)]))
    # Bound to a variable, so that the runs are hashed once per document.
    minima = F.transform(F.array(runs), lambda g: _runs(g, width, lambda i: F.least(*[F.get(g, i + k) for k in range(width)])))
    return F.array_distinct(F.get(minima, F.lit(0)))


def _prints(hashes: Column, short: list[int], span: int, gram: int) -> Column:
    """Fingerprints of a text: the winnowed ones, and every run of the lengths
    of items that are shorter than a span."""
    def of_length(m: int) -> Column:
        return _runs(hashes, m, lambda i: F.xxhash64(F.lit(m), *[F.get(hashes, i + k) for k in range(m)]))

    each = [of_length(m) for m in short]
    return F.array_distinct(F.concat(winnowed(hashes, span, gram), *each)) if each else winnowed(hashes, span, gram)


def _spans(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """Every run of the given lengths with its first position and text."""
    words = F.col("words")
    run = lambda m: _runs(words, m, lambda i: F.struct(
        i.alias("start"), F.lit(m).alias("length"), F.array_join(F.slice(words, i + 1, F.lit(m)), " ").alias("span")))
    return rows.select("id", F.explode(F.concat(*[run(m) for m in lengths])).alias("run")).select("id", "run.*")


def find_passages(
    spark: SparkSession, docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", span: int = SPAN, gram: int = GRAM,
) -> DataFrame:
    """Benchmark passages per document.

    Returns id, n_words, n_hit (words inside a shared span), item_ids (sorted
    as text) and contaminated. A shared span is ``span`` consecutive words of
    an item, or the whole of a shorter item. Null and wordless texts have no
    words and no hits; wordless items match nothing. Repeated rows each give a
    row; rows that share an id but not a text are judged apart. Other columns
    are ignored.
    """
    words = passage_words(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    bench = items.select(F.col(item_col).cast("string").alias("id"), passage_words(F.col(item_text_col)).alias("words"))
    bench = workspace.materialize(bench.filter(F.size("words") > 0), spark, "passage-items")
    lengths = bench.filter(F.size("words") < span).select(F.size("words").alias("n")).distinct().collect()
    short = sorted(r.n for r in lengths)  # at most span - 1 values

    # The item side splits by length: a short item is one run as a whole.
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    of_item = F.when(F.size("words") >= span, winnowed(hashes, span, gram))
    for m in short:
        of_item = of_item.when(F.size("words") == m, F.array(F.xxhash64(F.lit(m), *[F.get(hashes, F.lit(k)) for k in range(m)])))
    known = bench.select(F.explode(of_item).alias("print")).distinct().withColumn("known", F.lit(1))
    known = small_side(spark, known, "passage-prints")

    doc_hashes = F.transform(passage_words(F.col("text")), lambda w: F.xxhash64(w))
    hashed = texts.select("id", F.xxhash64("text").alias("version"), doc_hashes.alias("hashes"))
    prints = hashed.select("id", "version", F.size("hashes").alias("n_words"),
                           F.posexplode_outer(_prints(F.col("hashes"), short, span, gram)).alias("nth", "print"))
    # Summed within each task before anything is shuffled. Each row has one
    # first print (or none at all), which counts the repeated rows.
    judged = prints.join(known, "print", "left").groupBy("id", "version", "n_words").agg(
        F.max("known").alias("suspect"), F.sum(F.when(F.coalesce("nth", F.lit(0)) == 0, 1)).alias("copies"))
    judged = workspace.materialize(judged, spark, "passage-suspects")

    suspects = judged.filter("suspect = 1").select(F.col("id").alias("_id"), F.col("version").alias("_version"))
    suspects = small_side(spark, suspects, "passage-texts")
    keyed = texts.withColumn("version", F.xxhash64("text"))
    chosen = keyed.join(suspects, keyed["id"].eqNullSafe(F.col("_id")) & (keyed["version"] == F.col("_version")), "left_semi")
    chosen = chosen.dropDuplicates(["id", "version"]).select(
        F.struct("id", "version").alias("id"), passage_words(F.col("text")).alias("words"))
    lengths = [span, *short]
    item_spans = bench.filter(F.size("words") >= span).transform(lambda b: _spans(b, [span]))
    for m in short:
        item_spans = item_spans.unionByName(_spans(bench.filter(F.size("words") == m), [m]))
    item_spans = small_side(spark, item_spans.select("span", "length", F.col("id").alias("item")).distinct(), "passage-spans")
    found = _spans(chosen, lengths).join(item_spans, ["span", "length"])
    hits = found.groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
        F.array_sort(F.collect_set("item")).alias("item_ids"),
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["upto"]), F.lit(0))).alias("n"),
            F.greatest(a["upto"], s["end"]).alias("upto")),
    )["n"]
    hits = hits.select(F.col("id.id").alias("_id"), F.col("id.version").alias("_version"), covered.alias("n_hit"), "item_ids")

    result = judged.join(hits, [judged["id"].eqNullSafe(hits["_id"]), judged["version"] == hits["_version"]], "left")
    return result.select(
        F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the benchmark passages in every document."""
    found = find_passages(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
