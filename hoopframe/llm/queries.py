"""One entry point per operator: (spark, data_dir) -> DataFrame.

Each applies its operator to the whole table it is meant for and returns one
row per document, page or finding, with digests in place of long texts.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm import (
    alignment,
    bpe,
    decontaminate,
    html_text,
    language,
    pii,
    quality_model,
    quality_rules,
    simhash,
    source_audit,
    substring_dedup,
    token_counts,
)
from hoopframe.llm.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Without a key of the user's, surrogates follow from a secret that no one else knows and
# that ends with the process.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default ``TOKENIZER_DIR``."""
    return tokenizer_file(RANK_FILE, folder)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and digest both."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digests = bpe.ByteBpe(spark, rank_file()).digests(F.col("text"))
    return docs.select("doc_id", F.inline(F.array(digests)))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    judged = quality_rules.apply_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "mean_word_chars",
                         "symbol_ratio", "stop_word_ratio", "dup_line_ratio")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"),
                                    shingle_words=3, distance=2)
    return found.withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 13 words or more that a document
    with a smaller id already holds, as counts and a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs, window_words=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document, with that document."""
    items = decontaminate.question_and_answer(read_table(spark, data_dir, "benchmark"))
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), items)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def surrogates_for_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    return pii.replace_entities(read_table(spark, data_dir, "documents"), key=SURROGATE_KEY)


def _remainder(column: str, parts: int) -> Column:
    return F.crc32(F.col(column).cast("string")) % parts


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality; a quarter of the labels is
    held out, so accuracy can be measured on it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    network = quality_model.learn_quality(docs, labels.where(_remainder("doc_id", 4) != 2))
    return (docs.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"),
                        quality_model.quality_column(docs, network, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's main language, learned from two thirds of the table."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(_remainder("doc_id", 3) != 1))
    return docs.select("doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"),
                       language.language_column(docs, model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.*")


def token_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, and whether it fits a context of 2,048."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"), limit=2048)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source departs from the others of its language, and by which words."""
    return source_audit.audit_sources(read_table(spark, data_dir, "documents"),
                                      least_docs=3, term_ranks=200)


def tokenizers_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document, and how usual their links are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"),
                                      tokenizer_file("piece_bpe_32k.model"))
