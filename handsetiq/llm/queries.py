"""The jobs over a folder of tables: each reads its table, applies one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handsetiq.llm.exact_dedup import exact_duplicates
from handsetiq.llm.mixing import mix_sources
from handsetiq.llm.neighbours import nearest_by_inner_product
from handsetiq.llm.packing import pack_documents
from handsetiq.llm.personal_data import KINDS, find_personal_data
from handsetiq.llm.repeated_passages import remove_repeated_passages
from handsetiq.llm.simhash import near_duplicates
from handsetiq.llm.token_files import read_token_files, write_token_files
from handsetiq.llm.toxicity import toxicity_score, train_toxicity
from handsetiq.llm.warc import page_records, read_archives, write_archives
from handsetiq.session import new_work_dir

END_ID = 2
TOXIC_FROM = 0.7


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, repeated so that sources weigh as the square roots of their sizes."""
    return mix_sources(table(spark, base_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Each piece of each document in 4096-token sequences: where it lies, its token ids and their checksum."""
    return pack_documents(docs, vocabulary(), END_ID).withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """``packed_pieces`` of all documents, with the checksums alone in place of the ids."""
    return packed_pieces(table(spark, base_dir, "documents")).drop("ids")


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written as token files and read back: position, length and checksum of each."""
    path = new_work_dir(spark, "token-files")
    write_token_files(table(spark, base_dir, "documents"), path, vocabulary(), END_ID)
    return read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_duplicates(table(spark, base_dir, "documents"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that never sees the labels of a held-out third."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written as web archives and read back: size, digest and kind of each record."""
    path = new_work_dir(spark, "archives")
    write_archives(page_records(table(spark, base_dir, "pages")), path)
    records = read_archives(spark, path).where(F.col("record_type").isin("response", "revisit"))
    page = lambda uri: F.regexp_extract(uri, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")
    response = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(response, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, over the whole table."""
    return nearest_by_inner_product(table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one holds."""
    return remove_repeated_passages(table(spark, base_dir, "documents")).withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = find_personal_data(table(spark, base_dir, "documents"))
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
