"""The corpus jobs over the tables of one data folder, with production settings."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.llm import (
    compression_lm, exact_dedup, filter_audit, language_id, licence_scan, mixing, near_duplicates, packing,
    quality_rules, vector_codes,
)
from mediaspend.llm import personal_data as pii
from mediaspend.llm import token_counts as tokens
from mediaspend.llm.corpus import documents, in_fold
from mediaspend.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, all spans, and a digest
    of the email, IP, card and phone spans."""
    spans = pii.personal_data(documents(spark, data_dir))
    counts = [_number_of(kind) for kind in pii.KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    n = len(pii.BASE_KINDS)
    return spans.select(
        "doc_id", *counts[:n], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        *counts[n:],
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mixture that lifts small sources."""
    return mixing.mix(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens."""
    return packing.pack(documents(spark, data_dir), TOKENIZER)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, data_dir)
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(model, F.col("text")).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicates(documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with an equal text."""
    return exact_dedup.exact_groups(documents(spark, data_dir))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    found = quality_rules.ledger(documents(spark, data_dir))
    base_failed = ~quality_rules.passes(quality_rules.BASE_POLICY)
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & quality_rules.passes(quality_rules.CLEAN_PROSE)).alias("kept"), "failed",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them."""
    held_out = in_fold(F.col("doc_id"), 5, 1)
    scores = compression_lm.score(documents(spark, data_dir), ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document: the names found, and each passage."""
    found = licence_scan.licences(documents(spark, data_dir))
    return found.select("doc_id", F.array_sort(F.array_distinct("licences.licence")).alias("names"), "licences")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes, repeats and costs in every order."""
    return filter_audit.audit(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    counts = tokens.token_counts(documents(spark, data_dir), PIECE_MODEL)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def vector_codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error and that of its label, and a
    digest of the codebooks."""
    embeddings = read_table(spark, data_dir, "embeddings")
    coded, books = vector_codes.compress(embeddings, vector="embedding", key="vec_id", label="label")
    entries = ",".join(str(x) for part in books.entries for x in part.ravel()) if books else ""
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return coded.join(by_label.withColumnRenamed("label", "same"), F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("key").alias("vec_id"),
        F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"),
    )
