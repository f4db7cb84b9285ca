"""Bootstrap confidence intervals for each player's score per round.

In the Poisson bootstrap, each observation appears in a resample a Poisson(1) number of times,
independently of the others. Resamples can therefore be drawn in chunks across tasks and summed,
and n identical observations need just one Poisson(n) draw.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadlake.operators.skew import join_lookup
from dyadlake.settings import require_positive
from dyadlake.sources.scratch import materialize

VALUES_PER_CHUNK = 2000


def score_confidence_intervals(
    results: DataFrame, level: float = 0.95, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute each player's mean score per round across its sides, with a percentile interval.

    Sampling depends only on the data and `seed`, not on partitioning or row order.
    """
    require_positive(resamples=resamples)
    scores = results.selectExpr("player", "final_score / n_rounds AS score")
    score_counts = materialize(
        scores.where("score IS NOT NULL").groupBy("player", "score").count()
    )
    player_stats = score_counts.groupBy("player").agg(
        F.sum("count").alias("n_sides"),
        F.expr("sum(score * count) / sum(count) AS mean_score"),
        F.ceil(F.count("*") / VALUES_PER_CHUNK).alias("n_pieces"),
    )

    def resample_chunk(key: tuple, chunk: pd.DataFrame) -> pd.DataFrame:
        player, chunk_seed = key
        chunk = chunk.sort_values("score")
        rng = np.random.default_rng(int(chunk_seed) % 2**64)
        weights = rng.poisson(chunk["count"].to_numpy(), (resamples, len(chunk)))
        totals = (weights * chunk["score"].to_numpy()).sum(axis=1)
        sizes = weights.sum(axis=1)
        return pd.DataFrame(
            {
                "player": player,
                "resample": range(resamples),
                "total": totals,
                "n": sizes,
            }
        )

    chunk_seed = F.expr(f"xxhash64({seed:d}, player, pmod(xxhash64(score), n_pieces))")
    means = (
        join_lookup(score_counts, player_stats.select("player", "n_pieces"), ["player"])
        .groupBy("player", chunk_seed)
        .applyInPandas(
            resample_chunk, "player STRING, resample INT, total DOUBLE, n BIGINT"
        )
        .groupBy("player", "resample")
        # Sum as decimals so the result is order-independent. An empty resample has a null mean.
        .agg(
            F.expr(
                "try_divide(double(sum(CAST(total AS DECIMAL(38, 15)))), sum(n)) AS mean"
            )
        )
    )
    tail = (1 - level) / 2
    bounds = means.groupBy("player").agg(
        F.percentile("mean", [tail, 1 - tail]).alias("bounds")
    )
    return player_stats.join(bounds, "player").selectExpr(
        "player", "n_sides", "mean_score", "bounds[0] AS low", "bounds[1] AS high"
    )
