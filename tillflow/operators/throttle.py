"""Rate limiting to at most one event per key per cooldown period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, floor

from tillflow.operators.running import running_min, with_preceding
from tillflow.sources.scratch import Scratch

_BLOCKS_PER_PERIOD = 60


def throttle(events: DataFrame, period: int, scratch: Scratch) -> DataFrame:
    """Keep each key's first event, then each event at least ``period`` after the last one kept.

    ``events`` must be distinct ``(key, at)`` rows, and ``at`` and ``period`` are integers. Each decision depends on
    the previous one, so pointer jumping is used to avoid scanning a key in one task: every event links to the next
    eligible event, and each iteration doubles both the jump length and the resolved part of every chain.
    A chain of n events takes log2(n) iterations.
    """
    accepted = scratch.keep(events.groupBy("key").agg(F.min("at").alias("at")))
    links = scratch.keep(_links(events, period))
    while not (frontier := links.join(accepted, ["key", "at"], "left_semi")).isEmpty():
        accepted = scratch.keep(
            accepted.unionByName(frontier.select("key", col("next").alias("at")))
        )
        next_hops = links.select(
            "key", col("at").alias("next"), col("next").alias("beyond")
        )
        links = scratch.keep(
            links.join(next_hops, ["key", "next"]).select(
                "key", "at", col("beyond").alias("next")
            )
        )
    return accepted


def _links(events: DataFrame, period: int) -> DataFrame:
    candidates = events.select(
        "key", col("at").alias("place"), col("at").alias("candidate")
    )
    cooldown_ends = events.select("key", "at", (col("at") + period).alias("place"))
    scanned = with_preceding(
        candidates.unionByName(cooldown_ends, allowMissingColumns=True),
        keys=["key"],
        blocks=[-floor(col("place") / (period / _BLOCKS_PER_PERIOD))],
        order=[desc("place"), desc_nulls_last("candidate")],
        next=running_min("candidate"),
    )
    return scanned.select("key", "at", "next").dropna()
