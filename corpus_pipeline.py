"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the data directory that
contains `labels` and `benchmark`. Every stage except the last only filters rows and preserves
any additional columns. All stages accept an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadlake.llm import bpe
from dyadlake.llm.decontamination import drop_contaminated
from dyadlake.llm.exact_dedup import drop_exact_duplicates
from dyadlake.llm.jaccard import SimilarityConfig, drop_near_duplicates
from dyadlake.llm.queries import BPE_RANKS_FILE, read_table, tokenizer_file
from dyadlake.llm.rows import text_bytes
from dyadlake.llm.steps import store
from dyadlake.llm.toxicity import drop_toxic, train_toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled subset of `docs`.

    If no documents are labelled, all are kept. Null text is treated as empty.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id; null counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster.

    Documents are linked at a Jaccard similarity threshold of 80% over five-word shingles.
    Documents with no words are never clustered and are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a whole shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with the columns `token_ids`, `n_tokens` and `round_trips`.

    `round_trips` is true if the ids decode to the original text. Null text produces no tokens.
    Existing columns with any of these three names are overwritten.
    """
    encoding = bpe.BytePairEncoding.read(tokenizer_file(BPE_RANKS_FILE))
    token_ids = F.col("token_ids")
    validation_columns = {
        "n_tokens": F.size(token_ids).cast("long"),
        "round_trips": encoding.decode(token_ids) == text_bytes(),
    }
    return bpe.encode(docs, encoding).withColumns(validation_columns).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results to Parquet."""
    docs = read_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
