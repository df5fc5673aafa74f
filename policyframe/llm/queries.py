"""Corpus queries: each takes a session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe.llm import exact_copies, mixing, near_copies, packing, personal, repeats, rules, secrets, toxicity, vector_codes
from policyframe.llm.storage import settled
from policyframe.llm.text import span_count, span_list, whole_text, words


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is fit for training.

    A document fails outright if it has under 50 words or more than half of
    its words lie in repeated three-word windows; otherwise the cascade decides.
    """
    docs = table(spark, folder, "documents")
    judged = rules.quality_verdicts(docs, rules.ordered_rules(docs))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("passes")).alias("kept"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted mix takes of every document, next to its source's size and target."""
    docs = table(spark, folder, "documents")
    sized = settled(docs.select("doc_id", "source", F.size(words(whole_text())).cast("bigint").alias("size")))
    return mixing.fair_queue(sized, F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken")
    )


def severity_grades(spark: SparkSession, folder: str, sample_rows: int = 12_000) -> DataFrame:
    """Expected severity of toxic language in every document, and whether it counts as toxic.

    The model learns from at most ``sample_rows`` labelled documents, picked by
    a hash of their ids.  Grade 0 is harmless, 1 toxic, and 2 toxic in a text of
    poor quality, too.  A document is toxic if a grade above 0 is likelier than not.
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    bad = F.coalesce(F.col("toxic"), F.lit(0)) > 0
    grade = F.when(bad & (F.col("quality") == 0), 2).when(bad, 1).otherwise(0)
    sample = labels.select("doc_id", grade.alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "grade").toArrow()
    model = toxicity.fit(known["text"], np.asarray(known["grade"]))
    return toxicity.scored(docs, model)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every token of every document goes in sequences of up to 1024 tokens."""
    vocabulary = packing.read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack(table(spark, folder, "documents"), vocabulary)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages of 100 bytes or more, and a digest of what remains."""
    left = repeats.without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document, with counts and a digest of those that match known shapes."""
    spans = F.col("spans")
    return secrets.secrets(table(spark, folder, "documents")).select(
        "doc_id",
        *(span_count(spans, kind).alias(f"n_{kind}") for kind in secrets.KINDS),
        F.sha2(span_list(spans, secrets.KINDS), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )


def near_copies_by_words(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word windows; the first of each is kept."""
    groups = near_copies.near_copy_groups(table(spark, folder, "documents"), width=3, threshold=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stand in every document, with counts and a digest of those that match strict patterns."""
    spans = F.col("spans")
    return personal.personal_spans(table(spark, folder, "documents")).select(
        "doc_id",
        *(span_count(spans, kind).alias(f"n_{kind}") for kind in personal.KINDS),
        F.sha2(span_list(spans, personal.KINDS), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )


def copies_by_text(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most; the first of each is kept."""
    found = exact_copies.exact_copies(table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of eight entries for every usable embedding, with its error and that of its label."""
    codes = vector_codes.vector_codes(table(spark, folder, "embeddings"))
    return vector_codes.with_label_error(codes.vectors).select(
        "vec_id", "code", "error", "label_error", F.lit(codes.digest()).alias("codebooks_sha256")
    )
