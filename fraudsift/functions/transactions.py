"""SQL expressions over a transaction's type, accounts, label and flag."""

from fraudsift.functions.sql import is_finite
from fraudsift.schema import (
    ACCOUNT_PREFIX_LETTERS,
    FLAG,
    LABEL,
    TRANSACTION_TYPES,
    ZOOM_AMOUNT_LIMIT,
)

IS_IN_ZOOM_RANGE = f"({is_finite('amount')} AND amount < {ZOOM_AMOUNT_LIMIT})"

# Per-class counts. Nulls and values other than 0 and 1 are excluded from both classes.
LABEL_COUNTS = {
    "n_fraud": f"count_if({LABEL} = 1)",
    "n_legit": f"count_if({LABEL} = 0)",
}
FLAG_COUNTS = {
    "n_flagged": f"count_if({FLAG} = 1)",
    "n_unflagged": f"count_if({FLAG} = 0)",
}

# Rates derived from the counts above.
FRAUD_RATE = "try_divide(n_fraud, n_fraud + n_legit)"
FLAGGED_RATE = "try_divide(n_flagged, n_flagged + n_unflagged)"


def is_known_type(column: str) -> str:
    """Check that the value exactly matches one of the five transaction types."""
    return f"{column} IN {TRANSACTION_TYPES}"


def type_code(column: str) -> str:
    """Encode a known transaction type as 0 to 4, and any other value as null."""
    cases = " ".join(
        f"WHEN '{name}' THEN {code}" for code, name in enumerate(TRANSACTION_TYPES)
    )
    return f"CASE {column} {cases} END"


def type_name(column: str) -> str:
    """Return the type name if it is known, or ``OTHER`` for any other value, including null."""
    return f"IF({is_known_type(column)}, {column}, 'OTHER')"


def strip_account_prefix(column: str) -> str:
    """Strip leading merchant and customer letters from an account name, returning a string."""
    return f"trim(LEADING '{ACCOUNT_PREFIX_LETTERS}' FROM {column})"


def is_account_name(column: str) -> str:
    """Check for optional prefix letters followed by 1 to 18 ASCII digits, which fit in a bigint."""
    return rf"{column} RLIKE r'\A[{ACCOUNT_PREFIX_LETTERS}]*+[0-9]{{1,18}}\z'"


def account_number(column: str) -> str:
    """Parse the account number from a name that passes :func:`is_account_name`."""
    return f"try_cast({strip_account_prefix(column)} AS BIGINT)"
