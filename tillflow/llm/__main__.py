"""Run a corpus operator on a folder of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillflow.llm import plans
from tillflow.session import get_cluster_session, get_local_session
from tillflow.sources.scratch import transient_scratch

_PLANS = (
    plans.quality_report,
    plans.near_duplicates,
    plans.repeated_passages,
    plans.secret_report,
    plans.licence_report,
    plans.language_model_scores,
    plans.word_piece_counts,
    plans.best_segmentations,
    plans.sequence_packing,
    plans.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser("python -m tillflow.llm", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine instead of a cluster"
    )
    subparsers = parser.add_subparsers(dest="name", metavar="operator", required=True)
    for plan in _PLANS:
        command = subparsers.add_parser(
            plan.__name__.replace("_", "-"), help=plan.__doc__, description=plan.__doc__
        )
        command.add_argument(
            "tables",
            help="the folder that holds documents.parquet or embeddings.parquet",
        )
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(plan=plan)
    args = parser.parse_args(argv)

    app_name, cores = args.name, args.local_cores
    spark = spark or (
        get_local_session(app_name, cores) if cores else get_cluster_session(app_name)
    )
    with transient_scratch():
        args.plan(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
