"""Display labels for runs. Each includes part of the run id, since settings may be identical."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = " · "


def roster_text() -> Column:
    """Join the roster's strategy names into a single string."""
    return F.array_join("strategies", LABEL_SEPARATOR)


def long_label() -> Column:
    """Build a run selector label from the run id, seed, match length, payoffs and roster size."""
    return F.format_string(
        "%s · seed %s · %s rounds · T%s/R%s/P%s/S%s · %s players",
        "run_id",
        "seed",
        "n_rounds",
        "payoff_temptation",
        "payoff_reward",
        "payoff_punishment",
        "payoff_sucker",
        F.size("strategies"),
    )


def short_label() -> Column:
    """Build a chart axis label from the seed, temptation payoff and run id suffix."""
    run_id_suffix = F.right("run_id", F.lit(8))
    return F.format_string(
        "seed=%s T=%s [%s]", "seed", "payoff_temptation", run_id_suffix
    )
