"""A text corpus from raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a table; all but the last keep the columns of
``docs``. ``run`` writes every stage's table to the cluster's shared folder and reads it back.
"""

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import near_duplicates, packing, private_data, quality_rules, repeats
from tidepool.llm.store import materialise
from tidepool.sources.tables import read_table


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop failing lines, and documents that are too short, repetitive or mostly failing lines."""
    return quality_rules.keep_good_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out strings of 200 bytes or more that occur more than once."""
    return repeats.without_repeats(docs)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return private_data.redacted(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack into sequences of 1024 tokens."""
    return packing.pack_texts(docs)


STAGES = [("clean", clean), ("near_dedup", near_dedup), ("cut_repeats", cut_repeats), ("redact", redact), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
