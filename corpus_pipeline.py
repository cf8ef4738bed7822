"""Turn a documents table into token files for training.

The stages drop texts without a language, keep one text of each near-duplicate
group, drop texts that hold benchmark passages, repeat texts of sources below
their target weights and write token ids. Every stage reads what the one before it
kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import workspace
from eventide.llm import decontaminate, language, mixing, near_duplicates, token_shards
from eventide.llm.tables import read_table, small_side

# Words of the mix as a share of the remaining words, and how often one text
# may enter it. Half as many words again lift small languages to their weights.
MIX_SHARE = 1.5
MIX_EPOCHS = 4


def _keyed(docs: DataFrame) -> DataFrame:
    """Add a key of id and text, so that texts that share an id, or have none,
    are judged apart."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def _without(spark: SparkSession, keyed: DataFrame, found: DataFrame, job: str) -> DataFrame:
    """Rows whose key is not in ``found``; few keys are broadcast, so texts are
    not shuffled."""
    return keyed.join(small_side(spark, found.select("_key").distinct(), job), "_key", "left_anti").select(*keyed.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts whose language cannot be told: null, empty or letterless.
    Documents without any language label are held to the same rule."""
    trees = language.fit_languages(docs)
    if not trees.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    keyed = _keyed(docs)
    found = language.identify_languages(spark, keyed, trees, id_col="_key")
    return _without(spark, keyed, found.filter(F.col("lang_pred") == language.UNDETERMINED), "pipeline-languages").drop("_key")


def keep_one_of_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the text with the smallest id of each near-duplicate group (shared
    five-word shingles, 80 percent), and one of the rows that share both id and
    text. Different texts under one id are judged apart; they and texts without
    an id rank behind the others of their group."""
    version = F.xxhash64("text")
    several = docs.groupBy(F.col("doc_id").alias("_id")).agg(F.min(version).alias("low"), F.max(version).alias("high"))
    several = small_side(spark, several.filter("low < high").select("_id"), "pipeline-namesakes")
    # Keys of 62 bits with the next bit set are greater than usual ids.
    last = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    keyed = docs.join(several, docs["doc_id"] == several["_id"], "left").select(
        *docs.columns, F.when(F.col("doc_id").isNull() | F.col("_id").isNotNull(), last).otherwise(F.col("doc_id")).alias("_key"))
    found = near_duplicates.find_duplicates(spark, keyed, id_col="_key")
    kept = _without(spark, keyed, found.filter("component_id <> _key"), "pipeline-duplicates")
    repeated = small_side(spark, found.groupBy("_key").count().filter("count > 1").select("_key"), "pipeline-repeated")
    once = kept.join(repeated, "_key", "left_semi").select(*kept.columns).dropDuplicates(["_key"])
    return kept.join(repeated, "_key", "left_anti").select(*kept.columns).unionByName(once).drop("_key")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that hold ten consecutive words of a benchmark item. Items
    of fewer words are too common in clean texts to remove any."""
    keyed = _keyed(docs)
    items = read_table(spark, tables_dir, "benchmark")
    items = items.filter(F.size(decontaminate.passage_words(F.col("text"))) >= decontaminate.SPAN)
    found = decontaminate.find_passages(spark, keyed, items, id_col="_key")
    return _without(spark, keyed, found.filter("contaminated"), "pipeline-benchmark").drop("_key")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat texts so that domains, languages and sources approach their
    weights. Every text stays at least once; those of branches below their
    weight give up to MIX_EPOCHS equal rows."""
    keyed = _keyed(docs)
    levels = mixing.with_tree_levels(keyed.withColumn("doc_id", F.col("_key")))
    mix = mixing.mix_sources(spark, levels, budget_share=MIX_SHARE, max_epochs=MIX_EPOCHS)
    repeated = mix.filter("copies > 1").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    repeated = small_side(spark, repeated.withColumnRenamed("doc_id", "_key"), "pipeline-mix")
    copies = F.sequence(F.lit(1), F.coalesce(F.col("_copies"), F.lit(1)).cast("int"))
    return keyed.join(repeated, "_key", "left").select(*docs.columns, F.explode(copies).alias("_copy")).drop("_copy")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files and return each text's place in them."""
    return token_shards.index_documents(spark, docs)


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_duplicates),
    ("benchmark_passages", drop_benchmark_texts),
    ("source_mix", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and reread."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        with workspace.scratch_tables(spark) as keep:
            docs = keep(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
