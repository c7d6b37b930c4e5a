"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014): the number
of distinct byte n-grams, up to a maximum order, that two texts share, normalised so that each text
has a self-similarity of 1. It is approximated from a set of landmark texts (the Nystroem method),
and a one-vs-rest regression is fitted for each language.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    make_valid_utf8,
)

from fraudsift.functions.sql import random_key_threshold, aliased_columns
from fraudsift.llm.batches import (
    SLICE_BYTES,
    get_data_and_offsets,
    broadcast_factory,
    iter_slices,
    sum_arrays,
    with_computed_columns,
)
from fraudsift.runtime import checkpoint_as_parquet, create_local_df

UNDETERMINED = "und"
MAX_ORDER = 6
MAX_LANDMARKS = 4096
MAX_MODEL_CELLS = 32 * 2**20
SHORT_LANDMARK_BYTES = 8192

# Batch limits for one matrix product: bytes of text, number of texts and number of n-grams.
BATCH_BYTES = 2**17
BATCH_ROWS = 64
BATCH_COLUMNS = 2**14

_LETTER_PATTERN = r"\p{L}"
_BYTES = np.arange(256, dtype=np.uint8)
_IS_LETTER_BYTE = (_BYTES > 0x7F) | ((_BYTES >= ord("a")) & (_BYTES <= ord("z")))
_LETTER_OR_SPACE = np.where(_IS_LETTER_BYTE, _BYTES, np.uint8(ord(" ")))


class NgramMatrix:
    """Sparse binary matrix recording which n-grams occur in each text.

    Texts are lower-cased and padded with a space on each side, and ASCII non-letters are replaced
    with spaces. Each n-gram's bytes are packed into an integer, so there are no collisions.
    """

    def __init__(self, texts: pa.Array, max_order: int):
        lowered = pc.utf8_lower(texts.cast(pa.string()))
        data, offsets = get_data_and_offsets(
            pc.binary_join_element_wise(" ", lowered, " " * max_order, "")
        )
        letters = np.concatenate([_LETTER_OR_SPACE[data], np.zeros(8, np.uint8)])
        # Zero bytes separate the texts; no n-gram starts or ends with one.
        letters[offsets[1:, None] - np.arange(1, max_order)] = 0
        windows = np.ndarray(len(data), ">u8", letters, strides=1)
        row_ids = np.arange(len(texts), dtype=np.uint16).repeat(np.diff(offsets))

        def extract_keys(chunk: slice) -> np.ndarray:
            max_order_grams = (windows[chunk] >> (64 - 8 * max_order)).view(np.int64)
            packed_keys = (
                row_ids[chunk].astype(np.int64) << (8 * max_order) | max_order_grams
            )
            return _distinct(
                np.sort(packed_keys[max_order_grams >= 256 ** (max_order - 1)])
            )

        chunks = (
            slice(start, start + SLICE_BYTES)
            for start in range(0, len(data), SLICE_BYTES)
        )
        keys = reduce(np.union1d, map(extract_keys, chunks))

        # Lower-order n-grams are prefixes of the highest-order ones, so one sort covers all orders.
        rows, grams = [], []
        for order in range(max_order, 0, -1):
            complete_keys = keys[keys & 0xFF > 0]
            rows.append(complete_keys >> (8 * order))
            grams.append(complete_keys & (256**order - 1))
            keys = _distinct(keys >> 8)
        self.rows = np.concatenate(rows)
        self.grams = np.concatenate(grams)
        self.norms = np.sqrt(np.bincount(self.rows))

    def times(
        self, grams: np.ndarray, get_rows: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Multiply the L2-normalised n-gram vectors by a matrix with one row per entry of ``grams``.

        ``grams`` must be sorted, and ``get_rows`` returns rows of that matrix by index. Only the
        rows for n-grams that occur in these texts are fetched.
        """
        indices = grams.searchsorted(self.grams).clip(max=len(grams) - 1)
        is_known = grams[indices] == self.grams
        rows = self.rows[is_known]
        indices = indices[is_known]
        is_used = np.zeros(len(grams), bool)
        is_used[indices] = True
        [used_indices] = is_used.nonzero()
        presence = np.zeros((len(self.norms), len(used_indices)), np.uint8)
        presence[rows, is_used.cumsum()[indices] - 1] = 1

        product = 0.0
        for start in range(0, len(used_indices), BATCH_COLUMNS):
            block = get_rows(used_indices[start : start + BATCH_COLUMNS])
            product += (
                presence[:, start : start + BATCH_COLUMNS].astype(block.dtype) @ block
            )
        return product / self.norms[:, None]


class LandmarkIndex:
    """Inverted index of the landmark texts, stored as one bitmap per n-gram."""

    def __init__(self, texts: pa.Array, max_order: int):
        self.max_order = max_order
        features = NgramMatrix(texts, max_order)
        self.norms = features.norms
        self.grams, indices = np.unique(features.grams, return_inverse=True)
        self._bits = np.zeros((len(self.grams), (len(texts) + 7) // 8), np.uint8)
        masks = (0x80 >> features.rows % 8).astype(np.uint8)
        np.bitwise_or.at(self._bits, (indices, features.rows // 8), masks)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``texts`` and the landmarks."""
        batches = (
            NgramMatrix(chunk, self.max_order)
            for chunk in iter_slices(texts, BATCH_BYTES, BATCH_ROWS)
        )
        overlaps = [features.times(self.grams, self._presence) for features in batches]
        return np.vstack(overlaps) / self.norms

    def per_gram(self, coefficients: np.ndarray) -> np.ndarray:
        """Return n-gram weights such that ``features @ weights`` equals ``kernel @ coefficients``."""
        scaled = coefficients / self.norms[:, None]
        starts = range(0, len(self.grams), BATCH_COLUMNS)
        return np.vstack(
            [
                self._presence(slice(start, start + BATCH_COLUMNS)) @ scaled
                for start in starts
            ]
        )

    def _presence(self, indices: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self._bits[indices], axis=1, count=len(self.norms)).astype(
            np.float32
        )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted one-vs-rest regressions in primal form, with one weight per n-gram and language."""

    languages: Sequence[str]
    max_order: int
    grams: np.ndarray
    weights: np.ndarray

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return raw scores per text and language: near 1 for the text's language, else near 0."""
        return NgramMatrix(texts, self.max_order).times(
            self.grams, self.weights.__getitem__
        )

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``lang_pred`` and ``score``, the highest raw score clipped to [0, 1].

        Predictions use the full text and no other column. Ties are broken alphabetically by
        language. Texts that are null or contain no letters get ``und`` with score 0, as do all
        texts if the model had no training data. All rows and other columns are preserved, and there
        is no shuffle.
        """
        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        get_model = broadcast_factory(docs.sparkSession, lambda: self)

        def predict(texts: pa.Array) -> list:
            outputs = get_model().outputs(texts)
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
            predictions = pa.array(get_model().languages).take(outputs.argmax(axis=1))
            scores = pa.array(outputs.max(axis=1).clip(0, 1))
            return [
                pc.if_else(has_letter, predictions, UNDETERMINED),
                pc.if_else(has_letter, scores, 0.0),
            ]

        output_schema = "lang_pred string, score double"
        return with_computed_columns(
            docs, text_col, predict, output_schema, BATCH_BYTES, BATCH_ROWS
        )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_order: int = 4,
    n_landmarks: int = 384,
    penalty: float = 0.01,
    max_texts_per_language: int = 3000,
) -> LanguageModel:
    """Fit a model on at most ``max_texts_per_language`` distinct, untruncated texts per language.

    Texts are sampled by hash, so duplicates count once. Rows with a null label or no letters are
    dropped. Landmarks are split evenly across languages, preferring texts of up to
    ``SHORT_LANDMARK_BYTES``. The normal equations are aggregated on the executors; only those and
    the landmarks are collected. Raises a ValueError if the model would be too large to broadcast.
    """
    if not 1 <= max_order <= MAX_ORDER or n_landmarks > MAX_LANDMARKS:
        raise ValueError(
            f"at most order {MAX_ORDER} and {MAX_LANDMARKS} landmarks are supported"
        )
    labelled = docs.select(
        make_valid_utf8(text_col).alias("text"),
        col(label_col).cast("string").alias("label"),
    ).filter(col("label").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    labelled = labelled.selectExpr("*", "xxhash64(text) AS draw")
    label_counts = labelled.groupBy("label").agg(approx_count_distinct("draw"))
    label_counts = dict(sorted(label_counts.limit(n_landmarks + 1).collect()))
    if len(label_counts) > n_landmarks:
        raise ValueError("every language needs a landmark; raise n_landmarks")
    if not label_counts:
        return LanguageModel((), max_order, np.empty(0, np.int64), np.empty((0, 0)))

    languages = tuple(label_counts)
    examples = _sample_by_hash(labelled, label_counts, max_texts_per_language)
    texts = _select_landmark_texts(examples, n_landmarks // len(languages))
    landmarks = LandmarkIndex(texts, max_order)
    if len(landmarks.grams) * len(languages) > MAX_MODEL_CELLS:
        raise ValueError("the model is too large; lower n_landmarks or max_order")
    get_landmarks = broadcast_factory(docs.sparkSession, lambda: landmarks)

    def compute_normal_equations(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        kernel = get_landmarks().kernel(batch["text"])
        labels = pc.index_in(batch["label"], value_set=pa.array(languages)).to_numpy()
        yield np.hstack([kernel.T @ kernel, kernel.T @ np.eye(len(languages))[labels]])

    sums = sum_arrays(
        examples, compute_normal_equations, (len(texts), len(texts) + len(languages))
    )
    coefficients = _solve_ridge(
        landmarks.kernel(texts), *np.hsplit(sums, [len(texts)]), penalty
    )
    return LanguageModel(
        languages, max_order, landmarks.grams, landmarks.per_gram(coefficients)
    )


def _distinct(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _sample_by_hash(
    labelled: DataFrame, label_counts: dict[str, int], bound: int
) -> DataFrame:
    """Sample up to ``bound`` distinct texts per label, taking those with the lowest hashes.

    A conservative hash cutoff filters out most other rows before the shuffle.
    """
    spark = labelled.sparkSession
    cutoffs = [
        (label, random_key_threshold((1.3 * bound + 50) / count))
        for label, count in label_counts.items()
    ]
    cutoffs = broadcast(create_local_df(spark, cutoffs, "label string, cutoff long"))
    candidates = (
        labelled.join(cutoffs, "label")
        .filter("draw <= cutoff")
        .drop("cutoff")
        .distinct()
    )
    ranked = candidates.selectExpr(
        "*", "row_number() OVER (PARTITION BY label ORDER BY draw) AS place"
    )
    sampled = ranked.filter(f"place <= {bound}").drop("place")
    return checkpoint_as_parquet(
        sampled.repartition(min(spark.sparkContext.defaultParallelism, 64))
    )


def _select_landmark_texts(examples: DataFrame, n_per_language: int) -> pa.Array:
    order_by = f"greatest(octet_length(text), {SHORT_LANDMARK_BYTES}), draw"
    ranked = examples.select(
        "label",
        "text",
        *aliased_columns(
            place=f"row_number() OVER (PARTITION BY label ORDER BY {order_by})"
        ),
    )
    selected = ranked.filter(f"place <= {n_per_language}").toArrow()
    return selected.sort_by([("label", "ascending"), ("place", "ascending")])[
        "text"
    ].combine_chunks()


def _solve_ridge(
    landmark_kernel: np.ndarray,
    gram_matrix: np.ndarray,
    targets: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Solve ridge regression in an orthonormal basis of the landmarks, which may be rank-deficient."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_nonzero = eigenvalues > 1e-9 * eigenvalues.max()
    basis = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    system = basis.T @ gram_matrix @ basis + penalty * np.eye(basis.shape[1])
    return basis @ np.linalg.solve(system, basis.T @ targets)
