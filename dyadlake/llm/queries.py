"""Predefined reports, each applying one operator to a full table in a data directory.

Long outputs are reported as digests, so results are cheap to compare across runs or tools.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadlake.llm import bpe, chat_template, language, toxicity
from dyadlake.llm.collocations import find_collocations
from dyadlake.llm.columns import nested_literal
from dyadlake.llm.decontamination import find_contamination
from dyadlake.llm.exact_dedup import find_exact_duplicates
from dyadlake.llm.jaccard import SimilarityConfig, find_near_duplicates
from dyadlake.llm.minhash import find_near_copies
from dyadlake.llm.rows import text_bytes
from dyadlake.llm.sharding import shuffle_into_shards
from dyadlake.llm.substring_dedup import remove_repeated_substrings
from dyadlake.llm.token_counts import COUNT_COLUMNS, count_tokens, read_word_pieces
from dyadlake.llm.whitening import fit_whitening, whiten

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_PIECE_VOCAB_FILE = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Return the path to a vocabulary file under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_sql(report: str) -> str:
    """Return a report's reference DuckDB query. Only reports expressible in SQL have one."""
    return (
        files(__package__).joinpath("sql", f"{report}.sql").read_text(encoding="utf-8")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document is in the given held-out fold. Null IDs are in no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The `held_out` 25% is excluded from training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, n_folds=4)
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocab_path: str | None = None
) -> DataFrame:
    """Count each document's words, word-piece tokens and unknown words using `vocab_path`."""
    pieces = read_word_pieces(vocab_path or tokenizer_file(WORD_PIECE_VOCAB_FILE))
    return count_tokens(read_table(spark, data_dir), pieces).select(
        "doc_id", *COUNT_COLUMNS
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_components(
    spark: SparkSession,
    data_dir: str,
    shingle_size: int = 4,
    threshold_percent: int = 85,
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    clustered = find_near_duplicates(
        read_table(spark, data_dir), SimilarityConfig(shingle_size, threshold_percent)
    )
    return clustered.select("doc_id", "n_shingles", "component_id")


def shard_assignment(
    spark: SparkSession, data_dir: str, n_shards: int = 16, seed: int = 0
) -> DataFrame:
    """Report each document's shard, slot, size and checksum after a uniform shuffle.

    Shards are balanced by row count. Changing the number of shards would reassign every row, so
    `grown_shard` cannot be predicted and is always null.
    """
    return shuffle_into_shards(read_table(spark, data_dir), n_shards, seed).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the `held_out` 20% are excluded from training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, n_folds=5)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _parse_formatted_parts(parts: DataFrame) -> DataFrame:
    """Parse each formatted part into its turns (`lines`), loss-mask text (`loss`) and sizes."""
    formatted = F.col("formatted")
    lines = F.expr(
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    return parts.withColumn("turns", chat_template.parse_turns(formatted)).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        F.array_join(lines, "").alias("lines"),
        F.array_join(
            chat_template.extract_loss_texts(formatted, F.col("loss_spans")), ""
        ).alias("loss"),
    )


def chat_round_trip(turns: DataFrame, max_turns: int = 10_000) -> DataFrame:
    """Format canonical turns and report what can be parsed back from the text and its loss mask.

    Conversations longer than `max_turns` are formatted and parsed in parts. The parts are
    concatenated only to compute the digests, since SHA-256 digests cannot be merged.
    """
    parts = chat_template.format_in_parts(turns, max_turns=max_turns)
    sums = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    texts = F.sort_array(F.collect_list(F.struct("part", "lines", "loss"))).alias(
        "texts"
    )
    multi_part = (
        _parse_formatted_parts(parts.where("NOT is_whole"))
        .groupBy("conv_id")
        .agg(*sums, texts)
    )
    multi_part = multi_part.withColumns(
        {name: F.array_join(f"texts.{name}", "") for name in ("lines", "loss")}
    )
    single_part = _parse_formatted_parts(parts.where("is_whole")).drop("part")
    return single_part.unionByName(multi_part.drop("texts")).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and whether the document is kept."""
    grouped = find_exact_duplicates(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return grouped.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """BPE-encode documents using `ranks_path`; report digests of token IDs and decoded text."""
    encoding = bpe.BytePairEncoding.read(ranks_path or tokenizer_file(BPE_RANKS_FILE))
    token_ids = F.col("token_ids")
    return bpe.encode(read_table(spark, data_dir), encoding).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", token_ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(encoding.decode(token_ids), 256).alias("decoded_sha256"),
    )


def repeated_substrings(
    spark: SparkSession, data_dir: str, length: int = 200
) -> DataFrame:
    """Measure each document's repeats of at least `length` bytes and hash the remaining bytes."""
    return remove_repeated_substrings(read_table(spark, data_dir), length).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(removed_spans, 0L, (n, span) -> n + span.stop - span.start) n_removed"
        ),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_copy_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_size: int = 5,
    threshold_percent: int = 85,
) -> DataFrame:
    """Report each document's MinHash near-duplicate cluster and whether the document is kept."""
    clustered = find_near_copies(
        read_table(spark, data_dir), SimilarityConfig(shingle_size, threshold_percent)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 4
) -> DataFrame:
    """Report each valid vector's leading whitened coordinates, one per row, with fit metrics."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    whitening, identity_error = fit_whitening(vectors, n_components)
    coordinates = F.posexplode("whitened").alias("index", "coordinate")
    rows = whiten(vectors, whitening).select("vec_id", "deviation", coordinates)
    return rows.select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        F.lit(whitening.moments.n).cast("long").alias("n"),
        "deviation",
        F.col("coordinate").alias("whitened"),
        F.get(
            nested_literal(whitening.explained.tolist(), "array<double>"), "index"
        ).alias("explained"),
        F.lit(identity_error).alias("identity_error"),
    )


def top_collocations(spark: SparkSession, data_dir: str, top: int = 2000) -> DataFrame:
    """Return the `top` bigram and trigram collocations for each language."""
    return find_collocations(read_table(spark, data_dir), top=top)
