"""Jobs over stored tables: each takes a session and a folder of tables and returns a result table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline.llm.contamination import find_benchmark_items
from harvestline.llm.hard_negatives import mine_hard_negatives
from harvestline.llm.language import fit_languages, predict_language
from harvestline.llm.licenses import find_license_notices
from harvestline.llm.near_duplicates import group_near_duplicates
from harvestline.llm.page_text import extract_main_text, fit_content_model
from harvestline.llm.personal_data import KINDS, find_personal_data
from harvestline.llm.pieces import PieceTable, decode_pieces, encode_pieces
from harvestline.llm.quality_rules import apply_quality_rules
from harvestline.llm.repeated_passages import remove_repeated_passages
from harvestline.llm.toxicity import fit_toxicity, score_toxicity
from harvestline.llm.url_filters import UrlRule, judge_urls
from harvestline.llm.whitening import fit_whitening, squared_deviation, whiten
from harvestline.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
URL_RULES = [
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
]


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document."""
    docs = read_table(spark, data_dir, "documents")
    return find_license_notices(docs, keep=["doc_id"]).select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")


def piece_table(folder: str | None = None) -> PieceTable:
    """The piece file in ``folder``, or in the folder that the environment variable TOKENIZER_DIR names."""
    return PieceTable.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, with whether they decode to the same text."""
    table = piece_table()
    encoded = encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), table)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decode_pieces(encoded, table).select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", same.alias("round_trip"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether to keep it; rejections of good documents are limited per language."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts by kind, a digest of the identifiers, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[_count_of(kind) for kind in KINDS], F.sha2(span_text(F.col("identifiers")), 256).alias("base_sha256"),
                        span_text(F.sort_array(F.concat("identifiers", "disclosures"))).alias("spans"))


def _count_of(kind: str) -> Column:
    return F.size(F.filter("identifiers", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_content_model(pages), keep=["page_id", "url"])
    return extracted.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of their id, from which no model learns."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = predict_language(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in passages repeated elsewhere, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words and items of the benchmark found in it."""
    found = find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    items = F.col("leak.items")
    return found.select("doc_id", "leak.n_words", "leak.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("leak.n_hit") > 0).alias("contaminated"))


def untaught(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of their id, whose labels the toxicity model never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~untaught(F.col("doc_id"))))
    scored = score_toxicity(docs, model, name="score", keep=["doc_id"])
    return scored.select("doc_id", untaught(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """The hard negatives of every hundredth vector; ``vectors`` holds whole numbers, so that scores are exact."""
    found = mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
    scores = [F.col(c).cast("long").alias(c) for c in ("positive_score", "negative_score")]
    return found.select("anchor_id", "positive_id", "rank", "negative_id", *scores)


def whitened_components(vectors: DataFrame) -> DataFrame:
    """One row per vector of whole numbers and component: the whitened value, and how well the fit explains and whitens all vectors."""
    fitted = fit_whitening(vectors, components=32)
    explained = F.lit([float(x) for x in fitted.explained]).cast("array<double>") if len(fitted.explained) else F.array().cast("array<double>")
    rows = whiten(vectors, fitted).select("vec_id", squared_deviation(F.col("embedding"), fitted).alias("deviation"), "whitened")
    values = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))  # apart, or each component computes the deviation anew
    return values.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
                         explained[F.col("place")].alias("explained"), F.lit(fitted.error).alias("identity_error"))
