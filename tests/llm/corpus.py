"""Test data and helpers for the corpus operator tests."""

from importlib.resources import files

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CORPUS_TABLES = ("documents", "labels", "embeddings")


def random_text(
    seed: int, n_words: int = 120, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate sentences of random words."""
    rng = np.random.default_rng(seed)
    words = ["".join(word) for word in rng.choice(list(alphabet), (n_words, 5))]
    return " ".join(f"{word}." if i % 10 == 9 else word for i, word in enumerate(words))


# All values are synthetic, including the credential.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "12345 !!! ...",
    "a\x00b\xa0c  d\x85e\x1cf  \n\n g",
    "İstanbul'da ΣΟΦΟΣ é 日本語のテキスト 👩‍👩‍👧 don't  we'll <|endoftext|>, x.y,z",
    "👩‍👩‍👧 PassWord = 'Zq8/k2Lm_x9' and ſecret=abcdefghij",
    "same line\nsame line\r\nsame line\n \n \n" * 30,
    "a" * 30_000,
    " " * 5_000 + "x",
    random_text(1, 60_000),
]


def documents(spark: SparkSession, texts, ids=None, **extra_columns) -> DataFrame:
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def read_stored_documents(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    statement = (files("fraudsift.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(statement).to_arrow_table()


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
