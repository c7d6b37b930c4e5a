"""Validation and encoding of logged transactions as numeric model input.

A transaction is *scorable* if all nine features can be encoded as finite numbers, and *usable*
for training if it also has a 0/1 label. Values are not cleaned: case and whitespace matter.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fraudsift.functions.sql import (
    all_of,
    array,
    is_binary,
    is_finite,
    aliased_columns,
    inline_records,
)
from fraudsift.functions.transactions import (
    IS_IN_ZOOM_RANGE,
    account_number,
    is_account_name,
    is_known_type,
    strip_account_prefix,
    type_code,
)
from fraudsift.schema import ACCOUNT_COLUMNS, BALANCE_COLUMNS, FEATURES, FLAG, LABEL

_SCORABLE_RULES = (
    {name: is_finite(name) for name in FEATURES}
    | {"txn_type": is_known_type("txn_type")}
    | {name: is_account_name(name) for name in ACCOUNT_COLUMNS}
)
_USABLE_RULES = _SCORABLE_RULES | {LABEL: is_binary(LABEL)}
_ENCODING_EXPRS = {"txn_type": type_code("txn_type")} | {
    name: account_number(name) for name in ACCOUNT_COLUMNS
}


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Encode the transaction types and strip the account prefixes, without dropping any row.

    An unknown type gets a null ``type_code`` and is kept in ``other_type``.
    """
    replacements = {
        name: [f"{strip_account_prefix(name)} AS {name}"] for name in ACCOUNT_COLUMNS
    }
    replacements["txn_type"] = [
        f"{type_code('txn_type')} AS type_code",
        f"IF({is_known_type('txn_type')}, NULL, txn_type) AS other_type",
    ]
    return transactions.selectExpr(
        *(
            expr
            for name in transactions.columns
            for expr in replacements.get(name, [name])
        )
    )


def select_scorable_rows(transactions: DataFrame) -> DataFrame:
    """Return the transactions that a model can score, with type and accounts encoded as numbers."""
    return _encode_valid_rows(transactions, _SCORABLE_RULES)


def select_unscorable_rows(transactions: DataFrame) -> DataFrame:
    """Return the unscorable transactions, listing their invalid columns in ``faulty_columns``."""
    return _select_invalid_rows(transactions, _SCORABLE_RULES)


def usable_rows(transactions: DataFrame) -> DataFrame:
    """Return the transactions usable for training, with type and accounts encoded as numbers."""
    return _encode_valid_rows(transactions, _USABLE_RULES)


def select_unusable_rows(transactions: DataFrame) -> DataFrame:
    """Return the unusable transactions, listing their invalid columns in ``faulty_columns``."""
    return _select_invalid_rows(transactions, _USABLE_RULES)


def scorable_cases(cases: DataFrame) -> DataFrame:
    """Filter an already numeric table to the rows whose features are all finite."""
    return cases.filter(all_of(map(is_finite, FEATURES)))


def usable_cases(cases: DataFrame) -> DataFrame:
    """Return the scorable cases that have a 0/1 label."""
    return scorable_cases(cases).filter(is_binary(LABEL))


def audit_unusable_rows(transactions: DataFrame) -> DataFrame:
    """Count the rows and fraud rows excluded from the model input, per column and failure type.

    ``n_only_fault`` counts the rows that fixing this column alone would make usable.
    """
    failures_expr = inline_records(
        {
            "column_name": f"'{name}'",
            "fault": f"IF({name} IS NULL, 'missing', 'invalid')",
        }
        for name in _USABLE_RULES
    )
    return (
        select_unusable_rows(transactions)
        .selectExpr("txn_id", LABEL, "faulty_columns", failures_expr)
        .filter("array_contains(faulty_columns, column_name)")
        .groupBy("column_name", "fault")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                n_fraud=f"count_if({LABEL} = 1)",
                n_only_fault="count_if(size(faulty_columns) = 1)",
                first_txn_id="min(txn_id)",
            )
        )
    )


def find_account_collisions(transactions: DataFrame) -> DataFrame:
    """Find account numbers shared by several account names, which a model cannot distinguish."""
    name_counts = (
        transactions.selectExpr(f"explode({array(ACCOUNT_COLUMNS)}) AS spelling")
        .groupBy("spelling")
        .agg(*aliased_columns(n_uses="count(*)"))
        .filter(is_account_name("spelling"))
    )
    return (
        name_counts.groupBy(*aliased_columns(account_number=account_number("spelling")))
        .agg(
            *aliased_columns(
                n_spellings="count(*)",
                first_spelling="min(spelling)",
                last_spelling="max(spelling)",
                n_uses="sum(n_uses)",
            )
        )
        .filter("n_spellings > 1")
    )


def zoomed_numeric_rows(transactions: DataFrame) -> DataFrame:
    """Return transactions below the zoom limit, with a type code and without account names."""
    return transactions.filter(IS_IN_ZOOM_RANGE).selectExpr(
        "txn_id",
        "step",
        f"{type_code('txn_type')} AS type_code",
        "amount",
        *BALANCE_COLUMNS,
        LABEL,
        FLAG,
    )


def add_label_and_flag_classes(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a 0/1 label or flag, and add ``label_class`` and ``flag_class``."""
    return transactions.filter(f"{is_binary(LABEL)} OR {is_binary(FLAG)}").selectExpr(
        "*",
        f"CASE {LABEL} WHEN 1 THEN 'Fraud' WHEN 0 THEN 'Legitimate' END AS label_class",
        f"CASE {FLAG} WHEN 1 THEN 'Flagged' WHEN 0 THEN 'Unflagged' END AS flag_class",
    )


def _encode_valid_rows(transactions: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    return transactions.filter(all_of(rules.values())).selectExpr(
        *(
            f"{_ENCODING_EXPRS.get(name, name)} AS {name}"
            for name in transactions.columns
        )
    )


def _select_invalid_rows(
    transactions: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    invalid_columns = array(
        f"IF({rule}, NULL, '{name}')" for name, rule in rules.items()
    )
    return transactions.filter(f"{all_of(rules.values())} IS NOT TRUE").selectExpr(
        "*", f"array_compact({invalid_columns}) AS faulty_columns"
    )
