"""Corpus pipeline: filter toxic text, duplicate lines, near-duplicates and benchmark contamination, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels.parquet`` and
``benchmark.parquet``. All stages except the last preserve the input columns, regardless of their names.
Every stage processes texts without truncation, accepts nulls in any column, and returns no rows for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.byte_bpe import encode_documents
from zonepulse.llm.decontamination import drop_contaminated
from zonepulse.llm.jaccard_join import drop_near_duplicates
from zonepulse.llm.line_dedup import drop_repeated_lines
from zonepulse.llm.queries import (
    BYTE_BPE_RANK_FILE,
    load,
    training_labels,
    get_vocabulary_path,
)
from zonepulse.llm.runtime import StagingArea, stage_result
from zonepulse.llm.toxicity import drop_toxic, fit_toxicity
from zonepulse.session import get_session

# A benchmark n-gram of this many words is unlikely to appear in a document by chance.
CONTAMINATION_NGRAM_SIZE = 13


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.

    Identical texts get the same prediction, and empty texts count as non-toxic.
    """
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars`` if present.

    Documents with no remaining lines are dropped. Null, empty and blank texts are kept, as are fully duplicated rows.
    """
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and one copy of each duplicate row.

    Texts with no words are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least 75% of a benchmark item or share a long word n-gram with one.

    N-gram matching catches items that were partially removed by line deduplication. Texts with no words are kept.
    """
    return drop_contaminated(
        docs, load(spark, sf_dir, "benchmark"), run_words=CONTAMINATION_NGRAM_SIZE
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and the decoded ``text``. Null texts become empty strings."""
    encoded_df = encode_documents(
        docs, get_vocabulary_path(BYTE_BPE_RANK_FILE), round_trip=True
    )
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", F.col("decoded").cast("string").alias("text")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet``, materializing intermediate results as Parquet."""
    docs = load(spark, sf_dir, "documents")
    *filter_stages, (final_stage_name, final_stage) = STAGES
    with StagingArea(spark, "pipeline") as staging:
        for _, stage in filter_stages:
            docs = staging.stage(stage(spark, docs, sf_dir))
        return stage_result(final_stage(spark, docs, sf_dir), final_stage_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.data).write.parquet(arguments.output)
