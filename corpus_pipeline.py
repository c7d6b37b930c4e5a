"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last preserve the input columns, including extra
columns with any name. Texts are never truncated, nulls in columns other than ``doc_id`` and
``text`` have no effect, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fraudsift.llm.packing import pack_documents
from fraudsift.llm.quality import filter_by_quality
from fraudsift.llm.queries import load_corpus_tokenizer
from fraudsift.llm.secret_scan import common_words, redact_secrets
from fraudsift.llm.simhash import drop_near_duplicates
from fraudsift.llm.tables import read_documents, read_labels
from fraudsift.llm.toxicity import fit_toxicity_model
from fraudsift.sources.outputs import OutputFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a grammar fitted on the labels in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return fit_toxicity_model(docs, read_labels(spark, sf_dir)).drop_toxic(docs)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy.

    Null and empty texts fail the minimum word count. Duplicate rows are either all kept or all
    dropped.
    """
    return filter_by_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Duplicate rows collapse to one. Null and blank texts form a single group, and rows with a null
    id are kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, preserving all rows and null texts."""
    redacted_df = redact_secrets(docs, common_words(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of the cleaned texts into sequences, returning one row per document chunk.

    A null or empty text produces only its end token. Null ids and duplicate rows are packed like
    any other row.
    """
    return pack_documents(load_corpus_tokenizer().with_counts(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("simhash_near_dedup", drop_copies),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is written under its stage name and read back, so ``secret_scan`` holds the texts
    that the sequences refer to. Rerunning with the same ``output_dir`` resumes after the last
    completed stage.
    """
    output = OutputFolder(spark, output_dir)
    output.claim(data_dir=sf_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not output.has(name):
            output.write(name, stage(spark, docs, sf_dir))
        docs = output.read(name)
    return docs


def main() -> None:
    """Run or resume the pipeline and print the row count after each stage."""
    parser = argparse.ArgumentParser(description="Clean and pack a text corpus.")
    parser.add_argument("data_dir", help="the folder of Parquet tables")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, args.data_dir, args.output_dir)
    for name, _ in STAGES:
        print(
            f"{name:20}{OutputFolder(spark, args.output_dir).read(name).count():>15,}"
        )


if __name__ == "__main__":
    main()
