"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Spark computes the document frequency of each hashed within-word n-gram in toxic and clean texts.
When an n-gram is present, its feature value is its log-count ratio, shrunk by the probability that
the ratio is noise. No n-grams are pruned. A logistic regression is fitted on the length-normalised
values. The method follows Wang and Manning, "Baselines and Bigrams" (2012).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.llm.columns import make_text_udf
from dyadlake.llm.hashing import buckets, iter_chunks, distinct, subword_hashes
from dyadlake.llm.rows import pack_columns, text_bytes, unpack_columns
from dyadlake.llm.steps import store
from dyadlake.settings import require_positive

GRAM_SIZES = range(3, 9)
BUCKET_BITS = 20
SMOOTHING = 1.0
# Prior log odds against an n-gram being associated with toxicity.
SHRINKAGE_PRIOR = 12.0
# Smoothing for length normalisation: a text whose squared norm is this fraction of the mean for
# toxic texts is scaled to a squared norm of 0.5.
MIN_LOG_COUNT_RATIO = 0.01
L2_PENALTY = 0.01
# Value of the constant feature used to fit the bias.
INTERCEPT = 0.1
MAX_EPOCHS = 20
TOLERANCE = 1e-3


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _hash_tags(hashes: np.ndarray) -> np.ndarray:
    """Return the 32 bits that follow the bucket bits in each hash."""
    return (hashes >> (32 - BUCKET_BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """Log-count `ratios` and regression `weights`, with two features per n-gram hash bucket.

    The most discriminative n-gram in a bucket, whose tag is in `owners`, has a dedicated feature,
    and all others share the second. This stops hash collisions in long texts from being mistaken
    for discriminative n-grams.
    """

    owners: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    faint: float = 1.0

    def features(self, data: bytes) -> np.ndarray:
        """Return the distinct feature indices present in a text."""

        def to_features(hashes: np.ndarray) -> np.ndarray:
            bucket_ids = buckets(hashes, BUCKET_BITS)
            return distinct(
                2 * bucket_ids.astype(np.int32)
                + (self.owners[bucket_ids] == _hash_tags(hashes))
            )

        slice_features = map(to_features, subword_hashes(data, GRAM_SIZES))
        return reduce(lambda acc, x: distinct(np.append(acc, x)), slice_features)

    def values(self, features: np.ndarray) -> np.ndarray:
        """Return the log-count ratios of a text's features, scaled to an L2 norm below 1."""
        ratios = self.ratios.take(features)
        return ratios / np.sqrt(self.faint + np.square(ratios).sum())

    def score(self, data: bytes) -> float:
        """Return the probability that a text would be labelled toxic."""
        features = self.features(data)
        return self._chance(features, self.values(features))

    def _chance(self, features: np.ndarray, values: np.ndarray) -> float:
        return float(
            _sigmoid(float((self.weights.take(features) * values).sum()) + self.bias)
        )

    def fit(self, texts: Sequence[bytes], labels: Sequence[bool]) -> None:
        """Fit L2-regularised logistic regression by dual coordinate ascent, one text at a time."""
        examples = list(map(self.features, texts))
        squared_norms = [
            np.square(self.ratios.take(features)).sum() for features in examples
        ]
        self.faint = (
            float(MIN_LOG_COUNT_RATIO * np.average(squared_norms, weights=labels))
            or 1.0
        )
        duals = np.zeros(len(examples))
        rng = np.random.default_rng(0)
        for _ in range(MAX_EPOCHS):
            previous_duals = duals.copy()
            for index in rng.permutation(len(examples)):
                features = examples[index].astype(np.intp)
                values = self.values(features)
                curvature = (np.square(values).sum() + INTERCEPT**2) / (4 * L2_PENALTY)
                error = labels[index] - self._chance(features, values)
                step = float((error - duals[index]) / (1 + curvature))
                if abs(step) > TOLERANCE:
                    duals[index] += step
                    self.weights[features] += step / L2_PENALTY * values
                    self.bias += step / L2_PENALTY * INTERCEPT**2
            if abs(duals - previous_duals).max() < 10 * TOLERANCE:
                break


def _labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` labelled documents as `data` and `toxic`, deduplicated by text."""
    doc_labels = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int") > 0).alias("toxic"))
    matched = store(doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    # Pre-filter by hash so the limit sees about 2 * max_rows rows, however many are labelled.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(matched.count(), 1)))
    sampled = (
        matched.where(sample_key < 2 * max_rows)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_bytes().alias("data")).join(
        F.broadcast(sampled), "doc_id"
    )
    # Deduplicate with a majority vote on the label. Counting duplicates separately would make all
    # their n-grams look discriminative.
    return texts.groupBy("data").agg(
        (F.avg(F.col("toxic").cast("int")) > 0.5).alias("toxic")
    )


def _distinct_grams(text: pa.Scalar) -> np.ndarray:
    return reduce(np.union1d, map(distinct, subword_hashes(text.as_py(), GRAM_SIZES)))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's clean and toxic document frequencies per chunk of a few megabytes."""
    for batch in batches:
        for toxic in (False, True):
            for texts in filter(
                len, iter_chunks(batch["data"].filter(pc.equal(batch["toxic"], toxic)))
            ):
                gram_counts = pa.chunked_array(
                    map(_distinct_grams, texts)
                ).value_counts()
                grams, counts = (column.to_numpy() for column in gram_counts.flatten())
                columns = [grams, counts * (not toxic), counts * toxic]
                yield pa.record_batch(columns, ["gram", "clean", "toxic"])


def _shrunk_ratio(n_clean: int, n_toxic: int) -> Column:
    """Weight an n-gram's log-count ratio by the probability that its frequency differs by class."""

    def log_likelihood(count: Column, total: int) -> Column:
        outcomes = (count, total - count)
        return sum(
            F.coalesce(n * F.log(F.try_divide(n, F.lit(total))), F.lit(0))
            for n in outcomes
        )

    def log_frequency(count: Column, total: int) -> Column:
        return F.log((count + SMOOTHING) / (total + 2 * SMOOTHING))

    clean, toxic = F.col("clean"), F.col("toxic")
    unpooled_log_likelihood = log_likelihood(clean, n_clean) + log_likelihood(
        toxic, n_toxic
    )
    evidence = unpooled_log_likelihood - log_likelihood(
        clean + toxic, n_clean + n_toxic
    )
    return (log_frequency(toxic, n_toxic) - log_frequency(clean, n_clean)) / (
        1 + F.exp(SHRINKAGE_PRIOR - evidence)
    )


def _fit_naive_bayes(sample: DataFrame, n_clean: int, n_toxic: int) -> ToxicityModel:
    """Fit the ratios, leaving weights at zero. A shared feature gets its n-grams' mean ratio."""
    counts = sample.mapInArrow(_count_grams, "gram long, clean long, toxic long")
    counts = counts.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )
    gram_ratios = counts.select("gram", _shrunk_ratio(n_clean, n_toxic).alias("ratio"))
    bucket = F.shiftrightunsigned("gram", 64 - BUCKET_BITS).cast("int").alias("bucket")
    owner = F.max(F.struct(F.abs("ratio"), "gram", "ratio")).alias("owner")
    bucket_stats = gram_ratios.groupBy(bucket).agg(
        owner, F.sum("ratio").alias("sum"), F.count("*").alias("n")
    )
    shared_expr = "float((sum - owner.ratio) / greatest(n - 1, 1)) AS shared"
    bucket_ratios = store(
        bucket_stats.selectExpr(
            "bucket", "owner.gram", shared_expr, "float(owner.ratio) AS own"
        )
    )
    bucket_ids, grams, shared, dedicated = (
        column.to_numpy() for column in bucket_ratios.toArrow().columns
    )

    owners = np.zeros(2**BUCKET_BITS, np.int32)
    ratios = np.zeros(2 * 2**BUCKET_BITS, np.float32)
    owners[bucket_ids], ratios[2 * bucket_ids], ratios[2 * bucket_ids + 1] = (
        _hash_tags(grams),
        shared,
        dedicated,
    )
    return ToxicityModel(owners, ratios, weights=np.zeros_like(ratios))


def _collect_text_sample(
    texts: DataFrame, n_bytes: int, byte_budget: int
) -> list[bytes]:
    """Collect a random sample of whole texts, up to and including the one reaching `byte_budget`.

    `n_bytes` is the total size of `texts`.
    """
    sample_key = F.pmod(F.xxhash64("data"), F.lit(n_bytes + 1))
    size = F.length("data")
    preceding_bytes = (
        F.sum(size).over(Window.partitionBy("toxic").orderBy(sample_key)) - size
    )
    sampled = (
        texts.where(sample_key < 2 * byte_budget)
        .withColumn("spent", preceding_bytes)
        .where(f"spent < {byte_budget}")
    )
    return sorted(sampled.select("data").toArrow()[0].to_pylist())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    max_fit_bytes: int = 7 * 2**20,
) -> ToxicityModel:
    """Train a model on the full text of at most `max_rows` labelled documents.

    `labels` has `doc_id` and `toxic`. Null labels are skipped, and an id with conflicting labels is
    treated as toxic. Texts are deduplicated, and all of them contribute to the log-count ratios.
    The regression is fitted on a random sample of `max_fit_bytes`, up to half of it toxic, and the
    bias is then corrected for the sampling rates. The model predicts clean for every text if there
    are no toxic examples, and toxic if there are only toxic ones.
    """
    require_positive(max_rows=max_rows, max_fit_bytes=max_fit_bytes)
    sample = store(_labelled_sample(docs, labels, max_rows))
    clean = sample.where("NOT toxic")
    toxic = sample.where("toxic")
    size_exprs = ("count(*)", "zeroifnull(sum(length(data)))")
    n_clean, clean_bytes = clean.selectExpr(*size_exprs).first()
    n_toxic, toxic_bytes = toxic.selectExpr(*size_exprs).first()
    model = _fit_naive_bayes(sample, n_clean, n_toxic)
    class_budget = max_fit_bytes // 2 + 1
    toxic_texts = _collect_text_sample(toxic, toxic_bytes, class_budget)
    clean_texts = _collect_text_sample(
        clean, clean_bytes, max(class_budget, max_fit_bytes - toxic_bytes)
    )
    if toxic_texts and clean_texts:
        model.fit(
            clean_texts + toxic_texts,
            [False] * len(clean_texts) + [True] * len(toxic_texts),
        )
        model.bias += float(
            np.log(len(clean_texts) / n_clean) - np.log(len(toxic_texts) / n_toxic)
        )
    else:
        model.bias = np.inf if n_toxic > n_clean else -np.inf
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= threshold`, otherwise 0).

    Scoring reads only `text`, in full, in one pass without a shuffle. Null or empty text gets the
    same score as any other text with no words.
    """
    packed = pack_columns(
        docs, make_text_udf(model.score, "double")(F.col("text")).alias("score")
    )
    score = F.col("score")
    return unpack_columns(
        packed, {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.where(make_text_udf(model.score, "double")(F.col("text")) < threshold)
