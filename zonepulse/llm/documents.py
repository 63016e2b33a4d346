"""Conventions for document tables, shared by all operators.

- Null text is treated as empty. Invalid UTF-8 bytes are treated as U+FFFD.
- Corpus order is ascending ``doc_id``, nulls last. Different texts with the same id are
  separate documents, ordered by text hash.
- Rows with the same ``doc_id`` and text are one document, and all of them get the same result.
- Operators that return the input columns pass them through unchanged. An input column is only
  overwritten if it has the same name as a result column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that identifies a document and sorts in corpus order.
KEY = ("order_id", "text_hash")
KEY_SCHEMA = "order_id bigint, text_hash bigint"

_NULL_ID_SENTINEL = 2**63 - 1


def sanitized_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> list[Column]:
    """Return the ``KEY`` columns. Neither is ever null."""
    return [
        F.coalesce(document_id(), F.lit(_NULL_ID_SENTINEL)).alias("order_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
    ]


def fingerprint(value: Column) -> list[Column]:
    """Return a 128-bit hash as ``hash_a`` and ``hash_b``, so collisions are unlikely even among a trillion strings."""
    return [
        F.xxhash64(value).alias("hash_a"),
        F.xxhash64(F.lit(1), value).alias("hash_b"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``KEY`` and a ``row`` struct of the input columns, which avoids name collisions with operator columns."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def unpack_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, overwriting any columns with the same name."""
    row = F.col("row")
    for name, value in result_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
