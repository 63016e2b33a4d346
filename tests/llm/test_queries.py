"""Validate the built-in queries against independently computed results on the test dataset."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from zonepulse.llm import queries


def table(data_dir, name, *columns):
    rows = pq.read_table(f"{data_dir}/{name}.parquet").select(columns).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def digest(content):
    return sha256(content).hexdigest()


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def texts(data_dir):
    return [
        (doc_id, text or "")
        for doc_id, text in table(data_dir, "documents", "doc_id", "text")
    ]


def test_line_dedup_removes_all_duplicate_lines(spark, data_dir, texts):
    rows = queries.deduplicated_lines(spark, data_dir).collect()
    output_lines = [
        line for row in rows for line in (row.text or "").split("\n") if line.strip()
    ]
    distinct_input_lines = {
        line for _, text in texts for line in text.split("\n") if line.strip()
    }
    assert len(rows) == len(texts)
    assert (
        len(output_lines)
        == len(set(output_lines))
        == len(distinct_input_lines) - sum(len(row.near_lines) for row in rows)
    )


def test_toxicity_classifier_meets_holdout_recall_and_false_positive_thresholds(
    spark, data_dir, texts
):
    labels = dict(table(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    holdout_ids = {
        doc_id for doc_id, _ in texts if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == holdout_ids
    )
    assert holdout_ids.isdisjoint(
        example.doc_id for row in rows for example in row.evidence
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] < 0.02 * confusion_matrix[0, 0]
    )
