"""Strict reading of JSON texts whose values must have the right JSON type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_document(text: str | Column) -> Column:
    """The JSON document that makes up the whole text, as a variant; NULL for anything else."""
    text = F.col(text) if isinstance(text, str) else text
    # Inside brackets, text after the document breaks the array or adds a second element.
    wrapped = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(wrapped) == 1, wrapped[0])


def is_number_or_null(value: Column) -> Column:
    """Whether a JSON value is there and is a number or null."""
    return F.coalesce(F.schema_of_variant(value).rlike("^(VOID|BIGINT|DOUBLE|DECIMAL)"), F.lit(False))


def json_text(value: Column) -> Column:
    """The text of a JSON string; NULL for a value of another type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
