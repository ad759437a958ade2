"""Prepare a corpus of documents for training, stage by stage.

Every stage takes the documents that the stage before it kept. Between stages
the documents are written as Parquet to the shared checkpoint folder and read
back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline.llm.contamination import remove_benchmark_items
from harvestline.llm.jobs import piece_table
from harvestline.llm.language import UNDETERMINED, fit_languages, predict_language
from harvestline.llm.near_duplicates import group_near_duplicates
from harvestline.llm.personal_data import find_personal_data, redact
from harvestline.llm.pieces import encode_pieces
from harvestline.plans.workspace import checkpoint_root
from harvestline.sources.tables import read_table


def _with_names_free(docs: DataFrame, names: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)`` with the columns of ``docs``, of which those called like one of ``names`` are renamed meanwhile."""
    aside = {c: f"_own_{c}" for c in docs.columns if c.lower() in names}
    return work(docs.withColumnsRenamed(aside)).drop(*names).withColumnsRenamed({new: old for old, new in aside.items()}).select([f"`{c}`" for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told; fill in ``lang`` where it is missing.

    If no document has a ``lang`` to learn from, every document with a letter is
    kept as it is. A text that is NULL, empty or without letters has no language.
    """
    model = fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = F.col("language.lang")
    return _with_names_free(docs, ("language",), lambda d: predict_language(d, model).where(found != UNDETERMINED).withColumn("lang", F.coalesce("lang", found)))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; texts that are NULL or empty have no duplicates."""
    groups = group_near_duplicates(docs, width=5, percent=80)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; drop documents of which no letter is left."""
    clean = remove_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    return clean.where(F.col("text").rlike(r"\p{L}")).withColumn("n_chars", F.length("text").cast("long"))


def no_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts, and count characters anew; a NULL text stays NULL."""
    return _with_names_free(docs, ("identifiers", "disclosures"), lambda d: redact(find_personal_data(d)).withColumn("n_chars", F.length("text").cast("long")))


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as piece ids; a NULL or empty text has none."""
    return encode_pieces(docs, piece_table(), keep=["doc_id", "lang", "source"]).withColumn("n_pieces", F.size("piece_ids").cast("long"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", no_benchmark),
    ("personal data", no_personal_data),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``data_dir``."""
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
