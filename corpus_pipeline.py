"""Preparing a corpus of documents for training, in stages that each read what the last one kept.

``STAGES`` lists the stages in order. Each is a function of the session, the documents that the stage
before kept, and the data folder (for tables besides the documents). All stages but the last return
documents with the columns they had; the last returns their piece ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import benchmark_matches
from quarry.llm.language_id import UNDETERMINED, identify_languages
from quarry.llm.line_dedup import remove_repeated_lines
from quarry.llm.ngram_join import near_groups
from quarry.llm.piece_codec import encode_texts
from quarry.llm.storage import shared_dir, stored
from quarry.sources.tables import read_table

#: A document whose likeliest language has a smaller share of its words is rejected.
LEAST_LANGUAGE_SHARE = 0.3
#: A document is also rejected if its words fit that language less than this; 1 is usual for the language.
LEAST_LANGUAGE_FIT = 0.75
#: Keys of chosen documents that may be sent to all executors; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _key() -> Column:
    """What tells one document from another, also without an id: rows with the same id and text are one."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with each document's key as its ``doc_id``."""
    return docs.withColumn("doc_id", _key())


def _chosen(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` whose key is (``left_semi``) or is not (``left_anti``) a ``doc_id`` of ``keys``."""
    keys = stored(keys.select(F.col("doc_id").alias("chosen_key")).distinct())
    if keys.count() <= BROADCAST_IDS:  # then the texts need no shuffle
        keys = F.broadcast(keys)
    return docs.join(keys, _key() == F.col("chosen_key"), how)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, in too many languages, or in one that was not learned.

    All documents stay if none has a language to learn from.
    """
    found = identify_languages(_keyed(docs), F.lit(False))
    foreign = (F.col("score") < LEAST_LANGUAGE_SHARE) | (F.col("fit") < LEAST_LANGUAGE_FIT)
    unclear = (F.col("lang_pred") == UNDETERMINED) | foreign
    return _chosen(docs, found.where(F.col("fit").isNotNull() & unclear), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take repeated runs of lines out of the texts; documents of which nothing is left go."""
    shorter = remove_repeated_lines(docs)
    emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    if "n_chars" in docs.columns:
        size = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        shorter = shorter.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return shorter.where(~emptied).drop("removed_lines")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: of the document with the smallest id, if any has one."""
    groups = near_groups(_keyed(docs)).groupBy("doc_id", "component_id").agg(F.count(F.lit(1)).alias("n"))
    ids = docs.select(_key().alias("doc_id"), F.col("doc_id").cast("long").alias("own_id")).distinct()
    members = stored(groups.join(ids, "doc_id"))
    order = F.struct(F.col("own_id").isNull().alias("unnamed"), "own_id", "doc_id")
    first = members.groupBy("component_id").agg(F.min(order)["doc_id"].alias("doc_id")).select("doc_id")
    copies = members.join(first, "doc_id", "left_anti")
    repeated = members.where("n > 1")
    once = _chosen(docs, copies.unionByName(repeated), "left_anti")
    several = _chosen(docs, repeated.join(first, "doc_id", "left_semi"), "left_semi")
    return once.unionByName(several.withColumn("row_key", _key()).dropDuplicates(["row_key"]).drop("row_key"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = benchmark_matches(_keyed(docs), read_table(spark, data_dir, "benchmark"))
    return _chosen(docs, found, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts with the SentencePiece model of the folder TOKENIZER_DIR."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the piece ids of what is kept.

    Every stage's result is written below ``spark.checkpoint.dir``, so a stage that fails can be run
    again on the files of the one before.
    """
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
