"""Toxicity scoring with k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

Toxicity depends on a small fraction of a text's words, so similarity over all words would mostly measure topic.
The vocabulary is therefore restricted to terms associated with the toxic label, and the search is exact over
those terms. Neighbour votes are weighted by squared cosine similarity. The result is scaled up with the number
of vocabulary terms in the text and converted to a probability by Platt scaling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.arrays import (
    as_lists,
    column_to_numpy,
    lengths_to_offsets,
    split_batches,
)
from zonepulse.llm.block_max import BlockMaxIndex
from zonepulse.llm.documents import document_id, fingerprint, sanitized_text
from zonepulse.llm.runtime import (
    StagingArea,
    bounded_sample,
    map_text_batches,
    ship_package,
)

STEM_CHARS = 5
# Keep a term if it raises the odds of toxicity over MIN_LIFT times, with a likelihood-ratio statistic >= MIN_EVIDENCE.
MIN_LIFT = 5.0
MIN_EVIDENCE = 10.83
# Weight of a non-toxic pseudo-neighbour, which stops a few distant toxic neighbours from dominating the vote.
PRIOR_WEIGHT = 1.0

_SCORE_SCHEMA = "struct<score: double, evidence: array<struct<doc_id: bigint, cosine: double, toxic: double>>>"


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and dictionary code of each term occurrence in ``texts``, plus the term dictionary.

    Terms are lowercased words and their prefix stems. Stems let rare forms of a word share statistics.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    word_lists = pc.ascii_split_whitespace(normalized)
    words = word_lists.values.dictionary_encode()
    rows = word_lists.value_parent_indices().to_numpy()
    codes = words.indices.to_numpy()
    dictionary = words.dictionary
    dictionary = dictionary.cast(pa.string())
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(dictionary, 0, STEM_CHARS), "*", ""
    ).dictionary_encode()
    lengths = pc.utf8_length(dictionary).to_numpy()[codes]
    is_word = lengths > 0
    has_stem = lengths > STEM_CHARS
    return (
        np.concatenate((rows[is_word], rows[has_stem])),
        np.concatenate(
            (
                codes[is_word],
                len(dictionary) + stems.indices.to_numpy()[codes[has_stem]],
            )
        ),
        pa.concat_arrays([dictionary, stems.dictionary]),
    )


def _count_row_term_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _count_vocabulary_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, ``vocabulary`` index and count of each vocabulary term in each text, sorted by row."""
    rows, codes, dictionary = _extract_terms(texts)
    terms = pc.index_in(dictionary, vocabulary).fill_null(-1).to_numpy()[codes]
    return _count_row_term_pairs(rows[terms >= 0], terms[terms >= 0])


def _compute_tfidf_vectors(
    texts: pa.Array, vocabulary: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors in CSR format: row offsets, term indices and weights."""
    rows, terms, counts = _count_vocabulary_terms(texts, vocabulary)
    weights = (1 + np.log(counts)) * idf[terms]
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    return np.searchsorted(rows, np.arange(len(texts) + 1)), terms, weights


class Neighbours(NamedTuple):
    """A text's nearest index rows, their cosine similarities, and the number of vocabulary terms in the text."""

    rows: np.ndarray
    cosines: np.ndarray
    n_terms: int


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier over indexed examples. ``max_examples`` and ``max_terms`` bound its size at fit time."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def vote(self, nearest: Neighbours) -> float:
        weights = nearest.cosines**2
        return float(
            weights
            @ self.labels[nearest.rows]
            / (weights.sum() + PRIOR_WEIGHT)
            * np.log1p(nearest.n_terms)
        )

    def neighbours(self, texts: pa.Array, k: int) -> Iterator[Neighbours]:
        offsets, terms, weights = _compute_tfidf_vectors(
            texts, self.vocabulary, self.idf
        )
        for start, end in pairwise(offsets):
            yield Neighbours(
                *self.index.nearest(terms[start:end], weights[start:end], k),
                end - start,
            )

    def judge(self, texts: pa.Array) -> pa.Array:
        knn_results = list(self.neighbours(texts, self.n_neighbours))
        scores = _sigmoid(
            self.slope * np.array([self.vote(nearest) for nearest in knn_results])
            + self.intercept
        )
        rows, cosines, _ = map(np.hstack, zip(*knn_results, strict=True))
        examples = pa.StructArray.from_arrays(
            [self.doc_ids[rows], cosines, self.labels[rows]],
            ["doc_id", "cosine", "toxic"],
        )
        evidence = as_lists(
            examples, lengths_to_offsets([len(nearest.rows) for nearest in knn_results])
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores), evidence], ["score", "evidence"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 15,
    max_examples: int = 32_768,
    max_terms: int = 2_048,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Document frequencies are computed
    over all of ``docs``. Labels with a null field or no matching document are ignored. Duplicate labels and identical
    texts are merged into one example with the mean label. If there are no toxic examples, every score is 0.
    """
    if min(n_neighbours, max_examples, max_terms) < 1:
        raise ValueError("n_neighbours, max_examples and max_terms must be at least 1.")
    with StagingArea(docs.sparkSession, "toxicity") as staging:
        examples = staging.stage(_sample_labelled_examples(docs, labels, max_examples))
        vocabulary = _select_vocabulary(examples, max_terms)
        idf = _compute_idf(docs, vocabulary)
        model = ToxicityModel(
            vocabulary, idf, *_index_examples(examples, vocabulary, idf), n_neighbours
        )
        return _calibrate_model(model, examples)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability of being toxic) and ``evidence`` (the nearest examples) to ``docs``.

    Scoring reads only the text, without truncation, and needs no shuffle. All rows are returned, including null ids
    and duplicates, and identical texts get the same score. Text that is null, empty or has no vocabulary terms gets
    no evidence and the score of a zero vote. Ties between neighbours are broken by the fixed index order. Other
    columns are handled as described in the ``documents`` module, and empty input returns no rows.
    """
    prediction = _build_score_column(docs.sparkSession, model)
    return docs.withColumns(
        {"score": prediction["score"], "evidence": prediction["evidence"]}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out rows whose ``score_toxicity`` score is at least ``threshold``. The schema is unchanged."""
    return docs.filter(
        _build_score_column(docs.sparkSession, model)["score"] < threshold
    )


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [broadcast_model.value.judge(batch["text"]) for batch in batches]
        )

    return F.arrow_udf(score_texts, _SCORE_SCHEMA)(sanitized_text())


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(document_id(), F.col("toxic").cast("double")).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("toxic").alias("toxic"))
    sampled_labels = bounded_sample(
        mean_labels.join(docs.select(document_id()).distinct(), "doc_id"),
        "doc_id",
        max_examples,
    )
    labelled_docs = docs.select(document_id(), sanitized_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    # A label is ambiguous when different texts share an id, so assign it to the text that sorts first.
    deduped_docs = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text")
    )
    by_fingerprint = deduped_docs.groupBy(*fingerprint(F.col("text")))
    return by_fingerprint.agg(
        F.min("doc_id").alias("doc_id"),
        F.avg("toxic").alias("toxic"),
        F.first("text").alias("text"),
    )


def _select_vocabulary(examples: DataFrame, max_terms: int) -> pa.Array:
    def count_terms(batch: pa.RecordBatch) -> dict:
        rows, codes, dictionary = _extract_terms(batch["text"])
        rows, codes, _ = _count_row_term_pairs(rows, codes)
        n_toxic = np.bincount(
            codes, column_to_numpy(batch, "toxic")[rows], len(dictionary)
        )
        return {
            "term": dictionary,
            "n": np.bincount(codes, minlength=len(dictionary)),
            "n_toxic": n_toxic,
        }

    base_rate = examples.agg(F.avg("toxic")).first()[0]
    if not base_rate or base_rate == 1:
        return pa.array([], pa.string())
    min_rate = MIN_LIFT * base_rate / (MIN_LIFT * base_rate + 1 - base_rate)
    counts = map_text_batches(
        examples.select("text", "toxic"),
        count_terms,
        "term string, n bigint, n_toxic double",
    )
    term_stats = counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.try_divide(F.sum("n_toxic"), F.sum("n")).alias("share")
    )
    toxic_rate = F.col("share")
    kl_divergence = toxic_rate * F.log(toxic_rate / min_rate) + F.coalesce(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - min_rate)), F.lit(0.0)
    )
    candidates = term_stats.filter(toxic_rate > min_rate).withColumn(
        "evidence", 2 * F.col("n") * kl_divergence
    )
    top_terms = (
        candidates.filter(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    return pa.array(sorted(row.term for row in top_terms.collect()), pa.string())


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    def count_docs_per_term(batch: pa.RecordBatch) -> dict:
        terms, counts = np.unique(
            _count_vocabulary_terms(batch["text"], vocabulary)[1], return_counts=True
        )
        return {"term": terms, "n": counts}

    doc_frequencies = np.zeros(len(vocabulary))
    for term, n in (
        map_text_batches(
            docs.select(sanitized_text()), count_docs_per_term, "term int, n bigint"
        )
        .groupBy("term")
        .sum("n")
        .collect()
    ):
        doc_frequencies[term] = n
    return np.log((1 + docs.count()) / (1 + doc_frequencies)) + 1


def _index_examples(
    examples: DataFrame, vocabulary: pa.Array, idf: np.ndarray
) -> tuple:
    """Return the index and each row's id and label. Examples with the same top-weighted term share blocks."""

    def vectorize(batch: pa.RecordBatch) -> dict:
        offsets, terms, weights = _compute_tfidf_vectors(batch["text"], vocabulary, idf)
        vectors = {
            "terms": as_lists(terms.astype(np.int32), offsets),
            "weights": as_lists(weights, offsets),
        }
        return {"doc_id": batch["doc_id"], "toxic": batch["toxic"]} | vectors

    vectors = map_text_batches(
        examples,
        vectorize,
        "doc_id bigint, toxic double, terms array<int>, weights array<double>",
    )
    top_term = F.array_max(F.arrays_zip("weights", "terms"))["terms"]
    table = (
        vectors.filter(F.size("terms") > 0).withColumn("leading", top_term).toArrow()
    )
    table = table.sort_by([("leading", "ascending"), ("doc_id", "ascending")])
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["terms"]).to_numpy()
    )
    terms, weights = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "weights")
    )
    return (
        BlockMaxIndex(rows, terms, weights, len(vocabulary)),
        table["doc_id"].to_numpy(),
        table["toxic"].to_numpy(),
    )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the logistic calibration curve to the examples' leave-one-out votes (Platt, 1999)."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def compute_leave_one_out_votes(batch: pa.RecordBatch) -> dict:
        classifier, votes = broadcast_model.value, []
        knn_results = classifier.neighbours(batch["text"], classifier.n_neighbours + 1)
        for doc_id, (rows, cosines, n_terms) in zip(
            batch["doc_id"].to_pylist(), knn_results, strict=True
        ):
            other_indices = np.flatnonzero(classifier.doc_ids[rows] != doc_id)[
                : classifier.n_neighbours
            ]
            votes.append(
                classifier.vote(
                    Neighbours(rows[other_indices], cosines[other_indices], n_terms)
                )
            )
        return {"doc_id": batch["doc_id"], "vote": votes, "toxic": batch["toxic"]}

    votes_df = map_text_batches(
        examples,
        compute_leave_one_out_votes,
        "doc_id bigint, vote double, toxic double",
    )
    table = votes_df.toArrow().sort_by("doc_id")
    votes = table["vote"].to_numpy()
    labels = table["toxic"].to_numpy()
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    if not n_toxic:
        return replace(model, intercept=-np.inf)
    targets = labels * (n_toxic + 1) / (n_toxic + 2) + (1 - labels) / (n_clean + 2)
    inputs = np.stack((votes, np.ones(len(votes))), axis=1)
    coefficients = np.zeros(2)
    l2_penalty = 1e-3
    for _ in range(50):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (
            inputs * (probabilities * (1 - probabilities))[:, None]
        ) + l2_penalty * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets) + l2_penalty * coefficients
        )
    return replace(
        model, slope=float(coefficients[0]), intercept=float(coefficients[1])
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
