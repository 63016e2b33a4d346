"""Predefined queries with the signature ``query(spark, data_dir)``, one per operator, using production settings.

The queries read the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables from
``<data_dir>/<table>.parquet``, and vocabularies from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.byte_bpe import encode_documents
from zonepulse.llm.decontamination import flag_contamination
from zonepulse.llm.jaccard_join import compute_jaccard_components
from zonepulse.llm.line_dedup import dedup_lines
from zonepulse.llm.permutation_index import PermutationIndex
from zonepulse.llm.pii import RECOGNIZERS, detect_pii
from zonepulse.llm.substring_dedup import remove_repeated_substrings
from zonepulse.llm.token_counts import compute_length_histogram
from zonepulse.llm.token_store import read_token_store, write_token_store
from zonepulse.llm.toxicity import fit_toxicity, score_toxicity
from zonepulse.session import create_scratch_dir
from zonepulse.sources.files import escape_glob, join

BYTE_BPE_RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(escape_glob(join(data_dir, f"{table}.parquet")))


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% held out for evaluation."""
    return load(spark, data_dir, "labels").filter(~_is_held_out())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, and report which lines were removed.

    A line is a duplicate if its edit distance to an earlier line is within 5% (with a minimum threshold of two edits).
    """
    deduped = dedup_lines(load(spark, data_dir, "documents").select("doc_id", "text"))
    n_removed = (F.size("exact_lines") + F.size("near_lines")).alias("n_removed")
    return deduped.select(
        "doc_id", "text", "n_lines", n_removed, "exact_lines", "near_lines"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its most similar labelled examples."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "evidence"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document counts by token length, with the quantile and the tokens retained at that context limit."""
    return compute_length_histogram(
        load(spark, data_dir, "documents"), get_vocabulary_path(BYTE_BPE_RANK_FILE)
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    return remove_repeated_substrings(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset, length and checksum."""
    path = create_scratch_dir(spark, "token-store")
    write_token_store(
        load(spark, data_dir, "documents"),
        path,
        get_vocabulary_path(WORD_BPE_FILE),
        END_OF_DOCUMENT,
    )
    stored = read_token_store(spark, path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least 75% of a benchmark item, with the item count and maximum containment."""
    flagged = flag_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_items"),
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded bytes."""
    docs = load(spark, data_dir, "documents")
    return encode_documents(
        docs, get_vocabulary_path(BYTE_BPE_RANK_FILE), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a hash for the base kinds."""
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.base]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detect_pii(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return compute_jaccard_components(load(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = load(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )
