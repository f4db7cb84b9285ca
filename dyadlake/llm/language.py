"""Language identification with a linear softmax classifier over averaged hashed subword embeddings.

The model is trained in NumPy by stochastic gradient descent on a bounded sample, then applied to
the full text of each row in one pass without a shuffle. The method follows Joulin et al., "Bag of
Tricks for Efficient Text Classification" (2016).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.llm.columns import nested_literal, make_text_udf
from dyadlake.llm.hashing import buckets, subword_hashes
from dyadlake.llm.rows import pack_columns, unpack_columns
from dyadlake.llm.steps import store
from dyadlake.operators.skew import collect_bounded
from dyadlake.settings import require_positive

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

SUBWORD_SIZES = range(2, 5)
BUCKET_BITS = 17
EMBEDDING_DIM = 16
LEARNING_RATE = 2.0
SNIPPET_BYTES = (12, 1200)
CALIBRATION_SNIPPETS = 2000
SAMPLE_KEY_RANGE = 2**62


def subword_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the embedding indices of a text's subwords, one chunk at a time."""
    return (
        buckets(hashes, BUCKET_BITS) for hashes in subword_hashes(text, SUBWORD_SIZES)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Subword embeddings, a linear layer and confidence calibration parameters.

    An average over few subwords is noisy, so the logits of a text with `n` subwords are scaled by
    `sharpness * n / (n + half_trust)`. Predictions with probability below `threshold` are rejected.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 1.0
    threshold: float = 0.5

    def logits(self, text: bytes) -> tuple[np.ndarray, int]:
        """Return the uncalibrated logits and subword count for the full text."""
        embedding_sum, count = np.zeros(EMBEDDING_DIM), 0
        for indices in subword_buckets(text):
            embedding_sum += np.einsum("ij->j", self.embeddings.take(indices, axis=0))
            count += len(indices)
        return embedding_sum / max(count, 1) @ self.weights, count

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the most likely language and its calibrated probability."""
        if not self.languages:
            return UNDETERMINED, 0.0
        logits, count = self.logits(text)
        probs = _softmax(logits * self.sharpness * count / (count + self.half_trust))
        return self.languages[probs.argmax()], float(probs.max())

    def descend(self, text: bytes, label: int, rate: float) -> None:
        """Take one SGD step on the cross-entropy loss of a single example."""
        indices, counts = np.unique(
            np.concatenate(list(subword_buckets(text))), return_counts=True
        )
        frequencies = (counts / max(counts.sum(), 1)).astype(np.float32)
        vectors = self.embeddings[indices]
        hidden = frequencies @ vectors
        logit_grad = _softmax(hidden @ self.weights)
        logit_grad[label] -= 1
        self.embeddings[indices] = vectors - np.outer(
            frequencies, rate * (self.weights @ logit_grad)
        )
        self.weights -= rate * np.outer(hidden, logit_grad)

    def calibrate(
        self, examples: Sequence[tuple[bytes, int]], precision: float
    ) -> None:
        """Fit logit scaling by maximum likelihood, then the lowest threshold meeting `precision`."""
        logits, counts = map(
            np.array, zip(*(self.logits(text) for text, _ in examples))
        )
        labels = np.array([label for _, label in examples])

        def predict_proba(sharpness: float, smoothing: float) -> np.ndarray:
            return _softmax(
                logits * (sharpness * counts / (counts + smoothing))[:, None]
            )

        def log_loss(scaling: tuple[float, float]) -> float:
            return -np.log(
                predict_proba(*scaling)[np.arange(len(labels)), labels] + 1e-12
            ).sum()

        grid = product(np.geomspace(0.125, 16, 22), np.geomspace(1, 1024, 11))
        self.sharpness, self.half_trust = map(float, min(grid, key=log_loss))
        probs = predict_proba(self.sharpness, self.half_trust)
        score_order = np.argsort(-probs.max(axis=1))
        is_correct = (probs.argmax(axis=1) == labels)[score_order]
        meets_precision = np.cumsum(is_correct) >= precision * np.arange(
            1, len(is_correct) + 1
        )
        self.threshold = max(
            0.5, float(probs.max(axis=1)[score_order][meets_precision].min(initial=1))
        )


def _sample_by_language(
    labelled: DataFrame, max_bytes: int, seed: int
) -> tuple[DataFrame, dict[str, int]]:
    """Sample distinct texts up to each language's share of `max_bytes`.

    Falls back to a language's shortest text if none fits. Also returns the total bytes of distinct
    texts per language.
    """
    keyed = labelled.select(
        "*",
        F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(SAMPLE_KEY_RANGE)).alias("lot"),
        F.octet_length("text").cast("long").alias("size"),
    )
    sample_keys = store(keyed.drop("text").distinct())
    budget = max_bytes // max(sample_keys.select("lang").distinct().count(), 1)
    # Prefilter by sample key so the window sees about twice the budget, regardless of corpus size.
    fraction = f"least({2 * budget} / sum(IF(size <= {budget}, size, NULL)), 1)"
    agg_exprs = (
        "sum(size)",
        f"bigint({fraction} * {SAMPLE_KEY_RANGE})",
        "min((size, lot)).lot",
    )
    lang_stats = collect_bounded(
        sample_keys.groupBy("lang").agg(*map(F.expr, agg_exprs)),
        "The list of languages",
    )
    lang_params = nested_literal(
        {lang: params for lang, _, *params in lang_stats}, "map<string,array<long>>"
    )[keyed.lang]
    is_shortest = F.col("lot") == lang_params[1]
    prefiltered = keyed.where(
        is_shortest | (F.col("lot") < lang_params[0]) & (F.col("size") <= budget)
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("lang").orderBy("lot"))
    with_totals = prefiltered.distinct().withColumn("spent", cumulative_bytes)
    sample = with_totals.where(f"spent <= greatest({budget}, size)")
    return sample, {lang: n_bytes for lang, n_bytes, *_ in lang_stats}


def _generate_snippets(
    texts: Sequence[Sequence[bytes]], weights: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[bytes, int]]:
    """Yield labelled snippets indefinitely, with random offsets and log-uniform lengths."""
    while True:
        for label in rng.choice(len(texts), 1024, p=weights / weights.sum()):
            text = texts[label][rng.integers(len(texts[label]))]
            length = int(np.exp(rng.uniform(*np.log(SNIPPET_BYTES))))
            start = rng.integers(max(len(text) - length, 0) + 1)
            yield text[start : start + length], label


def train_language_model(
    docs: DataFrame,
    max_sample_bytes: int = 2**24,
    steps: int = 12_000,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, skipping rows with no language or no letters.

    Collects at most `max_sample_bytes` of deduplicated texts, split evenly across languages. A
    language whose texts all exceed its share still contributes its shortest text.
    SGD runs on `steps` snippets, so allow a few thousand per language. A fifth of the texts is
    held out to calibrate the scores and to set the threshold at which accepted predictions reach
    `precision`. With no training examples, the model predicts `und`.
    """
    require_positive(max_sample_bytes=max_sample_bytes, steps=steps)
    is_valid = F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    labelled = docs.where(is_valid).select(F.col("lang").cast("string"), "text")
    sample, bytes_by_lang = _sample_by_language(labelled, max_sample_bytes, seed)
    texts_by_lang: dict[str, list[bytes]] = {}
    for lang, _, text in sorted(sample.select("lang", "spent", "text").collect()):
        texts_by_lang.setdefault(lang, []).append(text.encode())

    rng = np.random.default_rng(seed)
    model = LanguageModel(
        languages=list(texts_by_lang),
        embeddings=np.zeros((2**BUCKET_BITS, EMBEDDING_DIM), np.float32),
        weights=rng.normal(0, 1, (EMBEDDING_DIM, len(texts_by_lang))).astype(
            np.float32
        ),
    )
    if not texts_by_lang:
        return model
    lang_weights = np.array([bytes_by_lang[lang] for lang in texts_by_lang], float)
    holdout = [texts[: len(texts) // 5] or texts for texts in texts_by_lang.values()]
    training = [texts[len(texts) // 5 :] for texts in texts_by_lang.values()]
    # Square-root weighting oversamples rare languages so that the model can learn them.
    for step, example in enumerate(
        islice(_generate_snippets(training, np.sqrt(lang_weights), rng), steps)
    ):
        model.descend(*example, rate=LEARNING_RATE * (1 - step / steps))
    examples = islice(
        _generate_snippets(holdout, lang_weights, rng), CALIBRATION_SNIPPETS
    )
    model.calibrate(list(examples), precision)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and a `rejected` flag for low scores.

    Only `text` is read, without truncation. A text that is null or has no letters is labelled `und`
    with score 0 and rejected. Ties go to the language that sorts first.
    """
    predict_udf = make_text_udf(model.predict, "lang string, score double")
    has_letter = F.col("text").rlike(LETTER_PATTERN)
    packed = pack_columns(
        docs, predict_udf(F.col("text")).alias("guess"), has_letter.alias("has_letter")
    )
    prediction = F.when(F.col("has_letter"), F.col("guess"))
    score = F.coalesce(prediction["score"], F.lit(0.0))
    lang = F.coalesce(prediction["lang"], F.lit(UNDETERMINED))
    return unpack_columns(
        packed, {"lang_pred": lang, "score": score, "rejected": score < model.threshold}
    )
