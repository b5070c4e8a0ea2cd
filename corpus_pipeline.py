"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and returns documents
with the same columns; the mixture adds their slot in it, and the last returns the
packed pieces. Between stages the documents are written to the shared folder, so a
stage can be run again alone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.llm import exact_dedup, language_id, mixing, near_duplicates, packing
from mediaspend.llm.corpus import documents
from mediaspend.session import stored
from mediaspend.llm.queries import TOKENIZER

SLOT = "mixture_slot"


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: those without a single letter."""
    model = language_id.fit(docs)
    found = language_id.language_of(model, F.col("text"))
    return docs.where(found["lang"] != language_id.UNKNOWN)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in the order of the source mixture."""
    return mixing.in_mixed_order(docs, SLOT)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences, in the order of the mixture."""
    return packing.pack(docs, TOKENIZER, slot=SLOT)


STAGES = [
    ("language", known_language),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("mixture", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name}")
    return docs
