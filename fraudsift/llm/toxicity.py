"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

The grammar and a small base lexicon are fixed. Labelled documents extend the lexicon with insults
in the corpus's languages, and calibrate the logistic model that maps clause weights to a score.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr
from xxhash import xxh32_intdigest

from fraudsift.functions.sql import aliased_columns, number, random_key
from fraudsift.llm.batches import broadcast_factory, spare_name, with_computed_columns
from fraudsift.llm.clause_scoring import ClauseScorer, count_terms
from fraudsift.runtime import checkpoint_as_parquet, union_all

TOXICITY_THRESHOLD = 0.7

# Defaults when there are no labels: the intercept, then the coefficients for ``_features``.
PRIOR = (-4.0, 1.0, 1.5, 2.0)
PRIOR_STRENGTH = 0.05

# A term is learned as an insult if it occurs in at least MIN_TEXTS toxic texts, is MIN_LIFT times
# as frequent in toxic texts as in clean ones, and has a log-likelihood ratio of at least
# MIN_LOG_LIKELIHOOD, which fewer than one in a million terms reach by chance. A term's count per
# text is capped at MAX_VOTES.
MIN_TEXTS = 3
MIN_LIFT = 10
MIN_LOG_LIKELIHOOD = 12.5
MAX_VOTES = 3

_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult weights and logistic coefficients. The defaults work without labels."""

    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: Sequence[float] = PRIOR

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``score`` (0 to 1) and its supporting statistics.

        These are ``n_words``, the number of matched clauses ``n_clauses``, their ``total_weight``
        and the maximum clause weight ``peak_weight``. The score depends only on the text, which is
        never truncated. Null and empty texts score the same as any text with no matches. All rows
        and other columns are preserved, and no shuffle is needed.
        """
        stats_schema = (
            "n_words long, n_clauses long, total_weight double, peak_weight double"
        )
        return with_computed_columns(
            docs, text_col, self._scoring(docs), f"score double, {stats_schema}"
        )

    def drop_toxic(
        self,
        docs: DataFrame,
        threshold: float = TOXICITY_THRESHOLD,
        text_col: str = "text",
    ) -> DataFrame:
        """Return the rows that score below the threshold, with the input schema unchanged."""
        score_fn = self._scoring(docs)
        score_col = spare_name("score")
        scored_df = with_computed_columns(
            docs, text_col, lambda texts: score_fn(texts)[:1], f"{score_col} double"
        )
        return scored_df.filter(col(score_col) < threshold).drop(score_col)

    def _scoring(self, docs: DataFrame) -> Callable[[pa.Array], list[np.ndarray]]:
        get_scorer = broadcast_factory(
            docs.sparkSession, partial(ClauseScorer, dict(self.insults))
        )
        coefficients = np.array(self.coefficients)

        def score_texts(texts: pa.Array) -> list[np.ndarray]:
            n_words, n_clauses, total_weights, peak_weights = get_scorer().weigh(texts)
            margins = (
                _features(n_words, total_weights, peak_weights) * coefficients
            ).sum(axis=1)
            return [_sigmoid(margins), n_words, n_clauses, total_weights, peak_weights]

        return score_texts


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples_per_class: int = 10_000,
    max_insults: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples_per_class`` documents for each of the labels 0 and 1.

    Documents are sampled by a hash of the id, and only that bounded sample of ids is broadcast.
    Other labels, null ids and null texts are dropped. Repeated labels, exact duplicates and most
    near-duplicates are deduplicated, so ordinary words in a heavily duplicated text are not learned
    as insults. The lexicon keeps the top ``max_insults`` terms by log-likelihood ratio. If either
    class has no examples, the default model is returned.
    """
    examples_df = _sample_training_examples(
        docs, labels, id_col, text_col, label_col, max_examples_per_class
    )
    word_counts = dict(examples_df.groupBy("label").sum("n_words").collect())
    if not (word_counts.get(0) and word_counts.get(1)):
        return ToxicityModel()
    insults = _learn_insults(
        examples_df, word_counts[1] / (word_counts[0] + word_counts[1]), max_insults
    )

    columns = ["label", "n_words", "total_weight", "peak_weight"]
    scored_table = (
        ToxicityModel(insults).transform(examples_df).select(columns).toArrow()
    )
    scored_table = scored_table.sort_by([(name, "ascending") for name in columns])
    targets, *text_stats = (column.to_numpy() for column in scored_table.columns)
    return ToxicityModel(insults, _calibrate(_features(*text_stats), targets))


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_per_class: int,
) -> DataFrame:
    """Sample ``label``, ``text`` and ``n_words``, deduplicated per label by trigram MinHash."""
    labels_df = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    labels_df, sort_key = labels_df.dropna().distinct(), expr(
        random_key("id", 0, "toxicity")
    )
    sampled_df = union_all(
        labels_df.filter(f"label = {c}").orderBy(sort_key, "id").limit(max_per_class)
        for c in (0, 1)
    )
    texts_df = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    texts_df = texts_df.filter("text IS NOT NULL").join(broadcast(sampled_df), "id")

    def hash_and_count_words(texts: pa.Array) -> list:
        word_lists = [text.split() for text in texts.cast(pa.binary()).to_pylist()]
        trigrams_per_text = (
            zip(w, w[1:], w[2:]) if len(w) > 2 else [w] for w in word_lists
        )
        min_hashes = [
            min(map(xxh32_intdigest, map(b" ".join, trigrams)))
            for trigrams in trigrams_per_text
        ]
        return [min_hashes, list(map(len, word_lists))]

    hashed_df = with_computed_columns(
        texts_df,
        "text",
        hash_and_count_words,
        "family long, n_words long",
        _SLICE_BYTES,
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY label, family ORDER BY id, text) AS place"
    )
    deduplicated_df = (
        hashed_df.selectExpr("label", "text", "n_words", row_number_expr)
        .filter("place = 1")
        .drop("place")
    )
    n_files = min(docs.sparkSession.sparkContext.defaultParallelism, 64)
    return checkpoint_as_parquet(deduplicated_df.repartition(n_files))


def _learn_insults(
    examples_df: DataFrame, toxic_fraction: float, max_insults: int
) -> dict[str, float]:
    """Return weights for the terms that are strongly overrepresented in toxic texts.

    ``toxic_fraction`` is the fraction of all words that belong to toxic texts.
    """

    def compute_term_counts(texts: pa.Array) -> list:
        return [[list(count_terms(text).items()) for text in texts.to_pylist()]]

    terms_schema = "terms array<struct<term: string, n: int>>"
    terms_df = with_computed_columns(
        examples_df, "text", compute_term_counts, terms_schema, _SLICE_BYTES
    )
    grouped_by_term = terms_df.selectExpr("label", "inline(terms)").groupBy("term")
    term_counts_df = grouped_by_term.agg(
        *aliased_columns(
            n_texts="sum(label)",
            toxic=f"sum(label * least(n, {MAX_VOTES}))",
            clean=f"sum((1 - label) * least(n, {MAX_VOTES}))",
        )
    )
    fractions = {"toxic": number(toxic_fraction), "clean": number(1 - toxic_fraction)}
    log_likelihood_exprs = (
        f"{count_col} * ln(greatest({count_col}, 1) / ((toxic + clean) * {fraction}))"
        for count_col, fraction in fractions.items()
    )
    lift_expr = (
        f"(toxic / {fractions['toxic']}) / ((clean + 0.5D) / {fractions['clean']})"
    )
    scored_df = term_counts_df.filter(f"n_texts >= {MIN_TEXTS}").select(
        "term",
        *aliased_columns(
            lift=lift_expr, log_likelihood=" + ".join(log_likelihood_exprs)
        ),
    )
    significant_df = scored_df.filter(
        f"lift >= {MIN_LIFT} AND log_likelihood >= {MIN_LOG_LIKELIHOOD}"
    )
    top_terms = significant_df.orderBy(desc("log_likelihood"), "term").take(max_insults)
    return {row.term: 1 - 1 / row.lift for row in top_terms}


def _features(
    n_words: np.ndarray, total_weights: np.ndarray, peak_weights: np.ndarray
) -> np.ndarray:
    """Build the design matrix: an intercept column and three log-scaled features.

    The features are the total clause weight, the weight per 100 words, and the amount by which the
    peak clause weight exceeds that of standalone insults.
    """
    per_hundred_words = 100 * total_weights / np.maximum(n_words, 50)
    log_features = np.log1p(
        [total_weights, per_hundred_words, np.maximum(peak_weights - 2.5, 0)]
    )
    return np.column_stack([np.ones(len(total_weights)), *log_features])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _calibrate(features: np.ndarray, targets: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression that is L2-regularised towards the prior.

    Feature coefficients are constrained to be non-negative, so more abuse never lowers a score.
    """
    prior = np.array(PRIOR)
    lower_bounds = np.array([-np.inf, *np.zeros(len(prior) - 1)])

    def loss(candidate: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * targets) * (features @ candidate)).sum()
        return log_loss + PRIOR_STRENGTH / 2 * np.square(candidate - prior).sum()

    coefficients = prior
    while True:
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - targets) + PRIOR_STRENGTH * (
            coefficients - prior
        )
        is_free = (coefficients > lower_bounds) | (gradient < 0)
        free_features = features * is_free
        hessian = (
            free_features.T * (probs * (1 - probs))
        ) @ free_features + PRIOR_STRENGTH * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient * is_free)
        best_candidate = min(
            (np.maximum(coefficients - step / 2**n, lower_bounds) for n in range(12)),
            key=loss,
        )
        if loss(best_candidate) > loss(coefficients) - 1e-9:
            return tuple(coefficients.tolist())
        coefficients = best_candidate
