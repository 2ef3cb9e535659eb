"""Pipeline that converts raw documents into token ids for one training epoch.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the labels. All stages
except the last return the ``documents`` schema and drop extra columns, so their names cannot cause conflicts. Every
stage processes texts of any length without truncation, treats a null id as a regular id, and accepts empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from skillweave.llm.bpe import encode_documents, load_byte_bpe
from skillweave.llm.corpus import DOCUMENT_COLUMNS, read_documents
from skillweave.llm.exact_dedup import find_exact_duplicates
from skillweave.llm.jaccard_join import find_near_duplicates
from skillweave.llm.mixing import mix_sources, repetition_rates
from skillweave.llm.queries import ENCODING_TOKENIZER
from skillweave.llm.toxicity import fit_chain_from_labels, score_toxicity
from skillweave.llm.vocabulary import resolve_tokenizer_path
from skillweave.session import create_session
from skillweave.storage.scratch import materialize_step, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the labels in ``sf_dir``. Null, empty and duplicate texts are kept."""
    scored = score_toxicity(
        docs.select(*DOCUMENT_COLUMNS), fit_chain_from_labels(spark, sf_dir)
    )
    return scored.filter("NOT is_toxic").select(*DOCUMENT_COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id, even on ties. Null text is treated as empty."""
    return find_exact_duplicates(docs.select(*DOCUMENT_COLUMNS)).survivors()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate cluster, keeping one row with the smallest id, even on ties.

    The similarity threshold is inclusive. Texts with no words form a single cluster.
    """
    return find_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), count_links=False
    ).survivors()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle rows so that each source, including null, is weighted by the square root of its size.

    Null and empty texts are sampled like any other, and duplicate rows get the same sampling outcome.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_sources(docs, repetition_rates(docs)).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and the SHA-256 hash of the decoded text for every row, including duplicates.

    Null and empty texts produce no tokens. Texts long enough to be split across tasks come last in the output.
    """
    encoded = encode_documents(
        docs,
        load_byte_bpe(spark, resolve_tokenizer_path(ENCODING_TOKENIZER)),
        decode=True,
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", "token_ids", n_tokens, sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each intermediate result is written to the shared checkpoint directory, and its upstream checkpoints are released.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        stage_input = docs
        docs = materialize_step(stage, spark, docs, sf_dir)
        release(stage_input)
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of one training epoch."
    )
    parser.add_argument(
        "folder", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args()
    run(create_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
