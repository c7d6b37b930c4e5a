"""Document quality metrics and rule-failure bitmasks, computed with SQL expressions only.

Texts are scanned once: :func:`with_quality_metrics` computes the metrics and sets one bit for each
failed rule. Applying any policy version, comparing versions and running rule ablations then need
only bitwise operations on the stored metrics table. Several thresholds follow Rae et al.
(2021).
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fraudsift.functions.sql import aliased_columns, inline_records
from fraudsift.llm.batches import spare_name
from fraudsift.sources.outputs import OutputFolder

WINDOW_WORDS = 3

_POSITION_BITS = 31


def _bind_variable(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, so it is evaluated once even if the optimiser moves it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _filter_duplicate_entries(array_expr: str, key_template: str) -> str:
    """Build SQL that keeps the array entries whose key occurs more than once."""
    current_key, prev_key, next_key = map(
        key_template.format, ("entry", "get(ranked, i - 1)", "get(ranked, i + 1)")
    )
    duplicates = f"filter(ranked, (entry, i) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
    return _bind_variable("ranked", f"sort_array({array_expr})", duplicates)


def _words_in_repeated_windows() -> str:
    """Build SQL that counts words in repeated n-grams, found by hash and verified by exact match."""
    position_mask = 2**_POSITION_BITS - 1
    ngram_words = ", ".join(
        ["word", *(f"words[i + {k}]" for k in range(1, WINDOW_WORDS))]
    )
    first_words = f"slice(words, 1, greatest(size(words) - {WINDOW_WORDS - 1}, 0))"
    hashes = f"transform({first_words}, (word, i) -> xxhash64({ngram_words}) & {~position_mask}L | i)"
    candidates = _filter_duplicate_entries(
        hashes, f"shiftright({{}}, {_POSITION_BITS})"
    )

    positions = f"transform({candidates}, suspect -> int(suspect & {position_mask}))"
    phrase = f"concat_ws(' ', {', '.join(f'words[place + {k}]' for k in range(WINDOW_WORDS))})"
    ngrams = f"transform({positions}, place -> named_struct('phrase', {phrase}, 'place', place))"
    newly_covered = f"least(start - get(starts, i - 1), {WINDOW_WORDS})"
    n_covered = f"aggregate(transform(starts, (start, i) -> {newly_covered}), 0, (a, b) -> a + b)"
    return _bind_variable(
        "starts",
        f"sort_array({_filter_duplicate_entries(ngrams, '{}.phrase')}.place)",
        n_covered,
    )


# SQL expressions over the text (``body``), its ``words`` and its non-blank ``lines``.
# In these patterns \s matches the space and ASCII characters 9 to 13.
QUALITY_METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "octet_length(body) - octet_length(regexp_replace(body, r'[#*$%&|<>]+', ''))",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _words_in_repeated_windows(),
    "n_letterless_words": r"regexp_count(concat(' ', body), r'\s[^\s\p{L}]++(?!\S)')",
    "n_lines": "size(lines)",
    "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 2) IN ('- ', '* ', '• ')))",
    "n_ellipsis_lines": "size(filter(lines, line -> endswith(line, '...') OR endswith(line, '…')))",
    "n_lost_chars": r"(octet_length(body) - octet_length(replace(body, '\uFFFD'))) DIV 3",
}

# Failure condition for each rule. A rule's index is its bit position, so append new rules at the end.
RULES = {
    "too_few_words": "{n_words} < 50",
    "repeated_phrases": "100 * {n_repeat_words} > 50 * {n_words}",
    "symbols": "100 * {n_symbols} > 10 * {n_words}",
    "mostly_duplicate_lines": "100 * {n_dup_lines} > 50 * {n_lines}",
    "many_duplicate_lines": "100 * {n_dup_lines} > 30 * {n_lines}",
    "short_words": "{word_chars} < 3 * {n_words}",
    "long_words": "{word_chars} > 10 * {n_words}",
    "letterless_words": "100 * {n_letterless_words} > 20 * {n_words}",
    "mostly_letterless_words": "100 * {n_letterless_words} > 50 * {n_words}",
    "bullet_lines": "100 * {n_bullet_lines} > 90 * {n_lines}",
    "ellipsis_lines": "100 * {n_ellipsis_lines} > 30 * {n_lines}",
    "lost_characters": "100 * {n_lost_chars} > {word_chars}",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


def mask_of(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(RULE_BITS[rule] for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails a ``fatal`` rule, or more than ``tolerated`` ``warnings``."""

    version: int
    fatal: Sequence[str]
    warnings: Sequence[str] = ()
    tolerated: int = 0

    def keeps(self, bits_expr: str = "failure_bits") -> str:
        """Return a SQL predicate that is true if the failure bitmask passes this policy."""
        fatal_bits, warning_bits = (
            f"({bits_expr}) & {mask_of(rules)}L"
            for rules in (self.fatal, self.warnings)
        )
        return f"({fatal_bits} = 0 AND bit_count({warning_bits}) <= {self.tolerated})"

    def hinges_on(self, rule: str) -> str:
        """Return a SQL predicate matching rejected documents that would pass without ``rule``."""
        return f"(NOT {self.keeps()} AND {self.keeps(f'failure_bits & {~RULE_BITS[rule]}L')})"


BASE_POLICY = QualityPolicy(1, fatal=("too_few_words", "repeated_phrases"))
STRICT_POLICY = QualityPolicy(2, fatal=tuple(RULES))
CURRENT_POLICY = QualityPolicy(
    3,
    fatal=(
        *BASE_POLICY.fatal,
        "symbols",
        "mostly_duplicate_lines",
        "mostly_letterless_words",
        "lost_characters",
    ),
    warnings=(
        "many_duplicate_lines",
        "short_words",
        "long_words",
        "letterless_words",
        "bullet_lines",
        "ellipsis_lines",
    ),
    tolerated=1,
)
POLICIES = (BASE_POLICY, STRICT_POLICY, CURRENT_POLICY)


def with_quality_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace the ``QUALITY_METRICS`` columns and ``failure_bits``, computed on the full text.

    A null text is treated as empty: all its metrics are 0 and it fails ``too_few_words``. Each row,
    including duplicates, is evaluated independently, in O(n log n) of its length and with no shuffle.
    """
    metrics_df, metrics_col = _with_metrics_struct(docs, text_col)
    fields = [*QUALITY_METRICS, "failure_bits"]
    return metrics_df.withColumns(
        {name: col(metrics_col)[name] for name in fields}
    ).drop(metrics_col)


def write_quality_ledger(
    docs: DataFrame,
    output: OutputFolder,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the quality metrics, without the text, to ``quality_ledger`` and return the stored table."""
    texts_df = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    return output.write("quality_ledger", with_quality_metrics(texts_df).drop("text"))


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``decisive_bits``.

    ``decisive_bits`` flags each rule whose removal alone would let a rejected document pass.
    """
    decisive_bits = " | ".join(
        f"IF({policy.hinges_on(rule)}, {bit}L, 0)" for rule, bit in RULE_BITS.items()
    )
    column_exprs = {
        "kept": policy.keeps(),
        "policy_version": policy.version,
        "decisive_bits": decisive_bits,
    }
    return metrics_df.withColumns(
        {name: expr(str(sql)) for name, sql in column_exprs.items()}
    )


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, preserving the input columns regardless of their names."""
    metrics_df, metrics_col = _with_metrics_struct(docs, text_col)
    return metrics_df.filter(policy.keeps(f"{metrics_col}.failure_bits")).drop(
        metrics_col
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Count, per policy and rule, the documents kept and those recovered by removing the rule.

    Documents are pre-aggregated by failure bitmask, so the cost does not grow with the number of
    rules or policies. Empty input returns no rows.
    """
    counts_df = metrics_df.groupBy("failure_bits").agg(
        *aliased_columns(docs="count(*)", words="sum(n_words)")
    )
    ablations_expr = inline_records(
        {
            "policy_version": policy.version,
            "rule": f"'{rule}'",
            "is_kept": policy.keeps(),
            "fails": f"failure_bits & {bit}L != 0",
            "is_decisive": policy.hinges_on(rule),
        }
        for policy in policies
        for rule, bit in RULE_BITS.items()
    )
    grouped_by_rule = counts_df.selectExpr("docs", "words", ablations_expr).groupBy(
        "policy_version", "rule"
    )
    return grouped_by_rule.agg(
        *aliased_columns(
            n_kept="sum(IF(is_kept, docs, 0))",
            n_failing="sum(IF(fails, docs, 0))",
            n_regained="sum(IF(is_decisive, docs, 0))",
            words_regained="sum(IF(is_decisive, words, 0))",
        )
    )


def _with_metrics_struct(docs: DataFrame, text_col: str) -> tuple[DataFrame, str]:
    """Add a struct column of metrics and failure bits, and return the DataFrame and column name."""
    temp_text_col = spare_name("text")
    metrics_col = spare_name("entry")
    struct_args = ", ".join(
        f"'{name}', bigint({sql})" for name, sql in QUALITY_METRICS.items()
    )
    metrics_expr = _bind_variable(
        "words", r"regexp_extract_all(body, r'\S+', 0)", f"named_struct({struct_args})"
    )
    metrics_expr = _bind_variable(
        "lines", r"filter(split(body, '\n'), line -> line RLIKE r'\S')", metrics_expr
    )
    metrics_expr = _bind_variable(
        "body", f"make_valid_utf8(coalesce({temp_text_col}, ''))", metrics_expr
    )

    # The generator blocks predicate pushdown, so the metric expressions are never inlined into a filter.
    metrics_df = docs.withColumn(temp_text_col, col(text_col))
    metrics_df = metrics_df.withColumn(
        metrics_col, expr(f"explode(array({metrics_expr}))")
    ).drop(temp_text_col)
    fields = {name: f"{metrics_col}.{name}" for name in QUALITY_METRICS}
    failure_exprs = (
        f"IF({RULES[rule].format(**fields)}, {bit}L, 0)"
        for rule, bit in RULE_BITS.items()
    )
    failure_bits = expr(" | ".join(failure_exprs))
    return (
        metrics_df.withColumn(
            metrics_col, col(metrics_col).withField("failure_bits", failure_bits)
        ),
        metrics_col,
    )
