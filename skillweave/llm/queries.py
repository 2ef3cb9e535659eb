"""Queries that run each corpus operator with production settings on a data directory's full ``documents`` table."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
)

from skillweave.llm.bpe import encode_documents, load_byte_bpe
from skillweave.llm.corpus import read_documents, row_key, text_or_empty
from skillweave.llm.exact_dedup import find_exact_duplicates
from skillweave.llm.jaccard_join import find_near_duplicates
from skillweave.llm.language import fit_language_model, identify_languages
from skillweave.llm.mixing import mix_sources, repetition_rates
from skillweave.llm.quality import base_rules, evaluate_quality, standard_rules
from skillweave.llm.secret_scan import BASE_RULES, find_secrets
from skillweave.llm.sharding import assign_shards
from skillweave.llm.text_measures import add_text_metrics
from skillweave.llm.token_counts import count_tokens
from skillweave.llm.toxicity import fit_chain_from_labels, score_toxicity
from skillweave.llm.vocabulary import resolve_tokenizer_path
from skillweave.operators.joins import lookup_join

# Equivalent DuckDB SQL for the queries that can be expressed in it.
SQL_FOLDER = Path(__file__).parent / "sql"

SHARD_COUNT = 16
CONTEXT_TOKENS = 2_048
COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities, and whether it is rejected as toxic."""
    scored = score_toxicity(
        read_documents(spark, data_dir), fit_chain_from_labels(spark, data_dir)
    )
    return scored.select("doc_id", "is_toxic", "toxic_score", "spam_score")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size, keeping identical texts together."""
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    assignments = assign_shards(
        read_documents(spark, data_dir), SHARD_COUNT, [checksum]
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` third of the corpus."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    n_bytes = octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    return counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its size."""
    docs = read_documents(spark, data_dir)
    return mix_sources(docs, repetition_rates(docs))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy kept by deduplication: the one with the same text and the largest id."""
    docs = read_documents(spark, data_dir)
    digests = docs.select(
        row_key(), sha2(text_or_empty(), 256).alias("text_sha256")
    ).distinct()
    rows = lookup_join(find_exact_duplicates(docs).per_row(), digests, "row_key")
    return rows.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    bpe = load_byte_bpe(spark, resolve_tokenizer_path(ENCODING_TOKENIZER))
    return encode_documents(
        read_documents(spark, data_dir), bpe, decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest for the three base rules."""
    docs = read_documents(spark, data_dir)
    span = struct(
        "start", "rule", concat_ws(":", "kind", "start", "end").alias("written")
    )
    doc_spans = (
        find_secrets(docs)
        .groupBy("row_key")
        .agg(sort_array(collect_list(span)).alias("found"))
    )

    def get_rule_spans(first: int, last: int) -> Column:
        return coalesce(
            F.filter("found", lambda match: match["rule"].between(first, last))[
                "written"
            ],
            array(),
        )

    return lookup_join(
        docs.select(row_key(), "doc_id"), doc_spans, "row_key", "left"
    ).select(
        "doc_id",
        *(
            size(get_rule_spans(i, i)).cast("bigint").alias(f"n_{rule.kind}")
            for i, rule in enumerate(BASE_RULES)
        ),
        sha2(concat_ws(",", get_rule_spans(0, len(BASE_RULES) - 1)), 256).alias(
            "base_sha256"
        ),
        concat_ws(",", "found.written").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (keyed by its smallest id) and link count at similarity 0.8."""
    rows = find_near_duplicates(read_documents(spark, data_dir)).per_row()
    return rows.select(
        "doc_id", col("keep_id").alias("class_id"), "n_links", "class_size", "kept"
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, whether it fails a base rule, and if it is kept."""
    metrics = add_text_metrics(read_documents(spark, data_dir).select("doc_id", "text"))
    too_short, repetitive = (rule.rejects for rule in base_rules(col))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(metrics, standard_rules(col))
    return results.select(
        "doc_id", *metric_cols, (too_short | repetitive).alias("base_failed"), "kept"
    )
