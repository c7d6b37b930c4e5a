"""Predefined queries that each apply one corpus operator to a full table in a data directory.

Queries take ``(spark, data_dir)`` and return a DataFrame. Those that write datasets accept an
optional ``output_dir``, which defaults to a new directory in the session's shared scratch space.
Vocabulary files are loaded from ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fraudsift.functions.sql import aliased_columns
from fraudsift.llm import quality, toxicity
from fraudsift.llm.byte_bpe import ByteBpeTokenizer
from fraudsift.llm.embedding_dedup import embedding_components
from fraudsift.llm.language_id import fit_language_model
from fraudsift.llm.packing import pack_documents
from fraudsift.llm.sharding import assign_shards, write_shards
from fraudsift.llm.simhash import simhash_components
from fraudsift.llm.tables import in_fold, read_documents, read_embeddings, read_labels
from fraudsift.llm.token_files import read_token_files, write_token_files
from fraudsift.llm.tokenizing import TextTokenizer, resolve_tokenizer_path
from fraudsift.sources.outputs import OutputFolder

N_SHARDS = 24
EOS_TOKEN_ID = 2
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> TextTokenizer:
    """Load the tokenizer that token files and packed sequences share to stay consistent."""
    return TextTokenizer(
        resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir),
        EOS_TOKEN_ID,
        by_word=True,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)
    predictions_df = fit_language_model(docs.filter(~is_held_out)).transform(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all document tokens into sequences of 1,024 to 8,192 tokens."""
    docs = read_documents(spark, data_dir)
    return pack_documents(load_corpus_tokenizer(tokenizer_dir).with_counts(docs))


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as entropy-coded token files and read it back, one row per document."""
    output = OutputFolder(spark, output_dir)
    write_token_files(
        read_documents(spark, data_dir), output, load_corpus_tokenizer(tokenizer_dir)
    )
    tokens_df = read_token_files(output)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as 24 contiguous shards of nearly equal byte size and return the assignments.

    ``law`` names the balancing criterion. ``grown_shard`` is null because adding a shard would move
    every shard boundary.
    """
    sharded_df = assign_shards(read_documents(spark, data_dir), N_SHARDS)
    return write_shards(sharded_df, OutputFolder(spark, output_dir)).selectExpr(
        "doc_id",
        "size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "byte_start",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each text through byte-level BPE and return digests of the ids and decoded text."""
    tokenizer = ByteBpeTokenizer(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    return tokenizer.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        *aliased_columns(
            ids_sha256="sha2(ids, 256)", decoded_sha256="sha2(decoded, 256)"
        ),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with cosine similarity >= 0.93 within each label, keeping one per cluster."""
    return embedding_components(read_embeddings(spark, data_dir), group_col="label")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(1, 3)
    model = toxicity.fit_toxicity_model(
        docs, read_labels(spark, data_dir).filter(~is_held_out)
    )
    return model.transform(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_clauses",
        "total_weight",
        "peak_weight",
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quality metrics table and apply the current policy to each document."""
    metrics_df = quality.write_quality_ledger(
        read_documents(spark, data_dir), OutputFolder(spark, output_dir)
    )
    return quality.apply_policy(metrics_df).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"NOT {quality.BASE_POLICY.keeps()} AS base_failed",
        "kept",
        "policy_version",
        "failure_bits",
        "decisive_bits",
    )


def quality_rule_ablations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the documents and words recovered by removing each rule, per quality policy version."""
    metrics_df = quality.write_quality_ledger(
        read_documents(spark, data_dir), OutputFolder(spark, output_dir)
    )
    return quality.compute_rule_ablations(metrics_df)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints are within a Hamming distance of two."""
    return simhash_components(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
