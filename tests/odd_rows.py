"""Synthetic malformed and edge-case rows for tests."""

import datetime
import math

from fraudsift.sources.csv_headers import EXPECTED_HEADER_NAMES

NAN, INF = math.nan, math.inf

BASE_TRANSACTION = {
    "step": 7,
    "txn_type": "TRANSFER",
    "amount": 120.5,
    "name_orig": "C11",
    "old_balance_orig": 200.0,
    "new_balance_orig": 79.5,
    "name_dest": "C22",
    "old_balance_dest": 0.0,
    "new_balance_dest": 120.5,
    "is_fraud": 0,
    "is_flagged_fraud": 0,
}

_ACCOUNT_NAMES = [
    "C007",
    "M7",
    "7",
    "cMmC7",
    "C12C",
    "CM",
    "",
    " C1",
    "C1 ",
    "C1\n",
    "X9",
    "C+5",
    "C-5",
    "С123",
    "C１２",
    "C" + "9" * 18,
    "C" + "9" * 19,
    'C1, "till 2"',
    None,
]

_TRANSACTION_OVERRIDES = [
    dict.fromkeys(BASE_TRANSACTION),
    {},
    {},
    *(
        {"amount": amount}
        for amount in (NAN, INF, -INF, -0.0, -3.5, 1e6, 999_999.99, 1e5, None)
    ),
    *(
        {"txn_type": txn_type}
        for txn_type in ("transfer", " DEBIT", "", "REFUND", "ALL", None)
    ),
    *({"name_orig": name, "is_fraud": 1} for name in _ACCOUNT_NAMES),
    *({"name_dest": name} for name in _ACCOUNT_NAMES),
    *(
        {"is_fraud": a, "is_flagged_fraud": b}
        for a, b in [(2, -1), (None, 1), (1, None), (-1, 0)]
    ),
    {"name_dest": "no finite amount", "amount": NAN, "is_fraud": None},
    {"old_balance_dest": NAN, "new_balance_orig": INF, "step": None},
    {"step": -5},
]

RAW_LINES = [
    "1,DEBIT,1.5,C1,0,0,C2,0,0,0,0",
    "1,DEBIT,1.5,C1,0,0,C2,0,0,0,0",
    '"+1","DEBIT","-1.5e-3",C1,.5,5.,"C2, ""x""",1E+2,-0,"+01",-1',
    ",,,,,,,,,,",
    'NA,"NA",NaN,"",,,"NaN",,,,',
    "1, padded ,1,  ,0,0,Ünïcode \\ \U0001f4b0,0,0,1,0",
    "#1,DEBIT,1,C1,0,0,C2,0,0,0,0",
    "9223372036854775807,DEBIT,1e308,C1,0,0,C2,0,0,2147483647,-2147483648",
    "9223372036854775808,DEBIT,1,C1,0,0,C2,0,0,0,0",
    "1,DEBIT,1,C1,0,0,C2,0,0,2147483648,0",
    "1,DEBIT,1,C1,0,0,C2,0,0,0,true",
    *(
        f"{step},DEBIT,1,C1,0,0,C2,0,0,0,0"
        for step in ("1.0", "1.", "1e2", "１", "+", "1L", "--1")
    ),
    *(
        f"1,DEBIT,1,C1,0,{number},C2,bad,0,0,0"
        for number in (
            "1e999",
            "Infinity",
            "-inf",
            "nan",
            "1d",
            "2f",
            "0x1p3",
            ".",
            "1e",
            "1_0",
        )
    ),
    '1,DEBIT,"1,000.00",C1,0,0,C2,0,0,0,0',
    "1,DEBIT,1,C1,0,0,C2,0,0,0",
    "1,DEBIT,1,C1,0,0,C2,0,0,0,0,",
    '1,"a,b",1',
    ",".join("1" * 30_000),
    " ",
    "",
    "step",
    "step,",
]

_BASE_CASE = BASE_TRANSACTION | {"txn_type": 4, "name_orig": 11, "name_dest": 22}
_CASE_OVERRIDES = [
    dict.fromkeys(_BASE_CASE),
    *({"is_fraud": label} for label in (0, 0, 0, 1, 1, 1, 1, -1, 2, None)),
    *({"amount": amount} for amount in (NAN, INF, -INF, -1.0, 0.0, None)),
    {"is_flagged_fraud": None, "step": 8},
]

_RESULTS = [
    *(
        ("ties", "test", label, 1, s)
        for label in (0, 1)
        for s in (0.0, -0.0, 0.5, 0.5, 2.0)
    ),
    *(
        ("steps", "test", label, 0, score / 10)
        for label in (0, 1)
        for score in range(6)
    ),
    *(("unscored", "test", 1, 1, score) for score in (NAN, INF, -INF, None)),
    ("only_fraud", "test", 1, None, 0.7),
    ("only_legit", "train", 0, 2, 0.7),
    ("Only_Legit", "train", 0, 0, 0.7),
    ("only_validation", "validation", 1, 1, 0.7),
    ("odd_split", "Test", 1, 1, 0.7),
    ("unlabelled", "test", None, 1, 0.7),
    ("unlabelled", "test", -1, 1, 0.7),
]

_MIDNIGHT = datetime.datetime(2025, 3, 9)
_MESSAGES = [
    {
        "message_id": 900_000 - i,
        "txn_id": 1_990 + i // 3,
        "sent_at": (
            _MIDNIGHT - datetime.timedelta(microseconds=i % 2) if i % 7 else None
        ),
        **BASE_TRANSACTION | overrides,
    }
    for i, overrides in enumerate(_TRANSACTION_OVERRIDES)
]
_CASES = [
    {"case_id": i, **_BASE_CASE | overrides}
    for i, overrides in enumerate(_CASE_OVERRIDES, start=-3)
]
_RESULT_COLUMNS = ("detector", "data_split", "is_fraud", "prediction", "score")

_HEADER = ",".join(EXPECTED_HEADER_NAMES)
_HEADER_LINES = [
    "",
    _HEADER.replace("step", '"step"'),
    *["1,DEBIT"] * 9,
    _HEADER.replace("type,amount", "amount,type"),
    "",
    "2,DEBIT",
    _HEADER.replace("amount", '"amount, ""net"""'),
    f"{_HEADER},",
    "step,type",
    *["3,DEBIT"] * 5,
]

EDGE_CASE_ROWS = {
    "transaction_log": [
        {"txn_id": -i, **BASE_TRANSACTION | overrides}
        for i, overrides in enumerate(_TRANSACTION_OVERRIDES, start=1)
    ],
    "transaction_feed": _MESSAGES + _MESSAGES[:20],
    "export_lines": [
        {"line_id": -i, "file_name": f"odd {i // 2}.csv", "raw_line": line}
        for i, line in enumerate(RAW_LINES, start=2)
    ]
    + [
        {"line_id": i, "file_name": "headers.csv", "raw_line": line}
        for i, line in enumerate(_HEADER_LINES, start=-1000)
    ],
    "training_cases": _CASES,
    "holdout_cases": _CASES,
    "detector_scores": [
        {"txn_id": -5 * i, "trial": i % 2, **dict(zip(_RESULT_COLUMNS, result))}
        for i, result in enumerate(_RESULTS)
    ],
}
