"""Column names, data types and domain constants for the transaction tables."""

# Known transaction types; each type is encoded as its index in this tuple.
TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

# Allowed account number prefixes: merchant or customer, in upper or lower case.
ACCOUNT_PREFIX_LETTERS = "mMcC"

# Amounts are long-tailed, so zoomed views keep only those strictly below this limit.
ZOOM_AMOUNT_LIMIT = 1_000_000

LABEL = "is_fraud"
FLAG = "is_flagged_fraud"

# Transaction columns and their types, in CSV export field order.
TRANSACTION_COLUMNS = {
    "step": "bigint",
    "txn_type": "string",
    "amount": "double",
    "name_orig": "string",
    "old_balance_orig": "double",
    "new_balance_orig": "double",
    "name_dest": "string",
    "old_balance_dest": "double",
    "new_balance_dest": "double",
    LABEL: "int",
    FLAG: "int",
}

ACCOUNT_COLUMNS = ("name_orig", "name_dest")
BALANCE_COLUMNS = (
    "old_balance_orig",
    "new_balance_orig",
    "old_balance_dest",
    "new_balance_dest",
)
MEASURE_COLUMNS = ("step", "amount", *BALANCE_COLUMNS)
NUMERIC_COLUMNS = (*MEASURE_COLUMNS, LABEL, FLAG)
FEATURES = tuple(name for name in TRANSACTION_COLUMNS if name not in (LABEL, FLAG))

# The same columns after the transaction type and both accounts are encoded as numbers.
ENCODED_COLUMNS = (
    TRANSACTION_COLUMNS | {"txn_type": "int"} | dict.fromkeys(ACCOUNT_COLUMNS, "bigint")
)

TABLE_SCHEMAS = {
    "transaction_log": {"txn_id": "bigint"} | TRANSACTION_COLUMNS,
    "transaction_feed": {
        "message_id": "bigint",
        "txn_id": "bigint",
        "sent_at": "timestamp_ntz",
        **TRANSACTION_COLUMNS,
    },
    "training_cases": {"case_id": "bigint"} | ENCODED_COLUMNS,
    "holdout_cases": {"case_id": "bigint"} | ENCODED_COLUMNS,
    "export_lines": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    "detector_scores": {
        "txn_id": "bigint",
        "detector": "string",
        "trial": "int",
        "data_split": "string",
        LABEL: "int",
        "prediction": "int",
        "score": "double",
    },
}
