"""Release orders from the strict split's quarantine once their product appears in the product master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from tillflow.feeds.orders import LOAD_ORDER, ORDER_KEY, build_product_catalogue
from tillflow.layers import QUARANTINED_ORDER, STRICT_ORDER, released_orders_folder
from tillflow.operators.columns import null_safe_anti_join
from tillflow.operators.dedup import first_per_key
from tillflow.schemas import PRODUCT_MASTER
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Scratch
from tillflow.sources.tables import open_dataset


def release_orders(
    spark: SparkSession, valid: str, quarantine: str, master: str
) -> DataFrame:
    """Release orders that were quarantined only for an unknown product that is now in the product master.

    The first row per order id is ``released`` to the valid table, unless the id already exists there; the rest are
    ``superseded``. Returns all rows ever removed from quarantine, with their outcome. Outcomes are logged before
    they are applied to either table, so any run completes an interrupted one. Run this between runs of the strict
    split, which then treats further copies of a released order as duplicates.
    """
    valid_table = Folder(spark, valid, STRICT_ORDER).existing()
    quarantine_table = Folder(spark, quarantine, QUARANTINED_ORDER)
    release_log = released_orders_folder(spark, quarantine)
    for folder in (release_log, valid_table, quarantine_table):
        folder.finish_interrupted()

    with Scratch(spark) as scratch:
        candidates = (
            quarantine_table.create().read().filter(col("reasons") == "unknown_product")
        )
        location_cols = quarantine_table.file_of_row().alias("file"), col(
            "_metadata.row_index"
        ).alias("row")
        candidates = scratch.keep(
            candidates.select(*STRICT_ORDER.names, *location_cols)
        )

        products = broadcast(
            build_product_catalogue(open_dataset(spark, master, PRODUCT_MASTER).read())
        )
        eligible = null_safe_anti_join(
            candidates.join(products, "product_id", "left_semi"),
            _positions(release_log),
            LOAD_ORDER,
        )
        existing_keys = (
            valid_table.read()
            .select(*ORDER_KEY)
            .union(_released(release_log).select(*ORDER_KEY))
        )
        if not (
            classified := scratch.keep(_classify_rows(eligible, existing_keys))
        ).isEmpty():
            release_log.append(classified)

        if not (
            missing := scratch.keep(
                null_safe_anti_join(
                    _released(release_log), valid_table.read(), ORDER_KEY
                )
            )
        ).isEmpty():
            valid_table.append(missing)

        processed = candidates.join(
            _positions(release_log), list(LOAD_ORDER), "left_semi"
        )
        if files := [row.file for row in processed.select("file").distinct().collect()]:
            quarantine_table.rewrite_files(
                files,
                lambda df: null_safe_anti_join(df, _positions(release_log), LOAD_ORDER),
            )
    return release_log.read()


def _classify_rows(eligible: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Label each row ``released`` or ``superseded``, distinguishing exact duplicates by file and row index."""
    new_orders = null_safe_anti_join(eligible, existing_keys, ORDER_KEY).select(
        *ORDER_KEY, *LOAD_ORDER, "file", "row"
    )
    released = first_per_key(new_orders, ORDER_KEY, LOAD_ORDER).select(
        "file", "row", lit("released").alias("outcome")
    )
    return eligible.join(released, ["file", "row"], "left").fillna(
        "superseded", "outcome"
    )


def _released(release_log: Folder) -> DataFrame:
    return release_log.read().filter(col("outcome") == "released")


def _positions(release_log: Folder) -> DataFrame:
    return release_log.read().select(*LOAD_ORDER).distinct()
