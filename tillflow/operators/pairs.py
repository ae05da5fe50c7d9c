"""Co-occurrence counts for item pairs that share more than one basket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillflow.sources.scratch import materialize

_ITEMS_PER_SHARD = 64


def repeated_pairs(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    item_col: str,
    shard_size: int = _ITEMS_PER_SHARD,
) -> DataFrame:
    """Return ``(a, b, together, baskets_a, baskets_b)`` for item pairs ``a < b`` that share at least two baskets.

    ``basket_items`` must be distinct. The last two columns count all baskets containing each item.

    Uses prefix filtering from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). With baskets
    ordered by size, every shared basket except the last precedes the largest basket of either item.
    Candidate generation can therefore skip each item's largest basket, so neither a basket of the whole catalogue
    nor an item bought once yields candidates. One lookup per candidate then accounts for the skipped basket.
    """
    basket_sizes = materialize(
        basket_items.groupBy(*basket_keys).agg(count("*").alias("size"))
    )
    sized = basket_items.join(basket_sizes, list(basket_keys))
    entries = materialize(
        sized.select(
            struct("size", *basket_keys).alias("basket"), col(item_col).alias("item")
        )
    )
    items = materialize(
        entries.groupBy("item").agg(
            F.max("basket").alias("largest"), count("*").alias("baskets")
        )
    )
    prefixes = (
        entries.filter(col("basket.size") > 1)
        .join(items, "item")
        .filter(col("basket") < col("largest"))
    )

    # Salt the self-join: shard large baskets on the left and replicate the right side to each shard to avoid skew.
    num_shards = ceil(col("basket.size") / shard_size)
    item = struct("largest", "item", "baskets")
    left = prefixes.select(
        "basket", pmod(xxhash64("item"), num_shards).alias("shard"), item.alias("a")
    )
    right = prefixes.select(
        "basket",
        explode(sequence(lit(0), num_shards - 1)).alias("shard"),
        item.alias("b"),
    )
    cooccurrences = left.join(right.hint("merge"), ["basket", "shard"]).filter(
        col("a.item") < col("b.item")
    )
    candidates = cooccurrences.groupBy("a", "b").count()

    # Of the two items' largest baskets, only the one that sorts first can contain both items.
    lookups = candidates.withColumns(
        {"basket": least("a", "b")["largest"], "item": greatest("a", "b")["item"]}
    )
    joined = lookups.join(
        entries.withColumn("left_out", lit(1)), ["basket", "item"], "left"
    )
    pairs = joined.select(
        *[col(side)["item"].alias(side) for side in "ab"],
        (col("count") + coalesce("left_out", lit(0))).alias("together"),
        *[col(side)["baskets"].alias(f"baskets_{side}") for side in "ab"],
    )
    return pairs.filter(col("together") >= 2)
