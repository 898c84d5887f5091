"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last
return them with their columns unchanged; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handsetiq.llm.columns import column
from handsetiq.llm.exact_dedup import drop_exact_duplicates
from handsetiq.llm.mixing import mix_sources
from handsetiq.llm.queries import TOXIC_FROM, packed_pieces, table
from handsetiq.llm.simhash import drop_near_duplicates
from handsetiq.llm.storage import materialized
from handsetiq.llm.toxicity import toxicity_score, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones does not take for toxic."""
    model = train_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(model, F.col("text")) < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with close SimHash fingerprints."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight, in random order."""
    number = "copy"
    while number in map(str.lower, docs.columns):
        number += "_"
    return mix_sources(docs, copy_column=number).select([column(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: token ids of each piece of each document, and where they lie."""
    return packed_pieces(docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one starts."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
