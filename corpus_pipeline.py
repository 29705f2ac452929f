"""From raw documents to training tokens.

Each stage works on all documents that the stages before it kept, and its result
is stored before the next one reads it: low quality goes, one document of every
group of near-duplicates stays, documents that hold benchmark items go, personal
data is replaced, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm import bpe, decontaminate, pii, quality_rules, queries, simhash
from hoopframe.llm.tables import own_underscore_columns, read_table
from hoopframe.session import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    judged = quality_rules.apply_rules(docs, base=quality_rules.ANY_SCRIPT_BASE_RULES)
    return judged.where("kept").select(*docs.columns)


def row_hash(docs: DataFrame) -> Column:
    """A number that tells rows apart whose ids are null or repeated."""
    return F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])


@own_underscore_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-duplicates one row stays: the one with the smallest id,
    and among rows of equal id the one with the smallest hash.  Rows without an id
    are judged like others, but stay only if no row of their group has one."""
    keyed = docs.withColumn("_key", F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
        row_hash(docs).alias("hash")))
    groups = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"),
                                     shingle_words=3, distance=2)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_key"))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


@own_underscore_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    items = decontaminate.question_and_answer(read_table(spark, sf_dir, "benchmark"))
    keyed = docs.withColumn("_hash", row_hash(docs))
    leaks = decontaminate.find_leaks(keyed.select(F.col("_hash").alias("doc_id"), "text"), items)
    return keyed.join(leaks.select(F.col("doc_id").alias("_hash")).distinct(), "_hash",
                      "left_anti").select(*docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    replaced = pii.replace_entities(docs, key=queries.SURROGATE_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    tokens = bpe.encode_documents(docs, queries.rank_file())
    return tokens.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("private data", replace_private_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; results lie under the shared work folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
