"""Rebuild Silver, Gold and the evidence files from a folder of input tables or of downloads."""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from ampatlas.operators.checks import CheckFailed
from ampatlas.plans.intake import import_downloads
from ampatlas.plans.rebuild import rebuild
from ampatlas.plans.warehouse import Warehouse
from ampatlas.session import build_session
from ampatlas.settings import DEFAULT_STUDY, StudyConfig


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ampatlas",
        description=__doc__,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    parser.add_argument(
        "inputs", help="folder of input tables, each named <table>.parquet"
    )
    parser.add_argument("outputs", help="folder to publish into")
    parser.add_argument(
        "--from-files",
        action="store_true",
        help="the inputs are downloaded CSV, ZIP and XLSX files",
    )
    parser.add_argument(
        "--from-silver",
        action="store_true",
        help="keep the published locations and regions",
    )
    study = parser.add_argument_group("study")
    study.add_argument("--state", help="code of the state to cover")
    study.add_argument(
        "--tolerance-m",
        type=float,
        help="how far outside a region a location may still join it",
    )
    study.add_argument("--year", type=int, help="year of the population estimate")
    study.add_argument(
        "--focus-region",
        help="code of the region that the findings compare with the state",
    )
    study.add_argument("--capital", help="name of the capital's parent area")
    study.add_argument(
        "--rest", help="name of the parent area to compare the capital with"
    )
    study.add_argument(
        "--strict", action="store_true", help="fail on a location without a region"
    )
    parser.set_defaults(**vars(DEFAULT_STUDY))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a rebuild and print each table's row count. Return 1 if a check fails or an input is missing."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    study = StudyConfig(
        **{field.name: getattr(args, field.name) for field in fields(StudyConfig)}
    )
    warehouse = Warehouse(
        SparkSession.getActiveSession() or build_session(), args.outputs
    )
    try:
        inputs = args.inputs
        if args.from_files:
            inputs = import_downloads(inputs, warehouse.imported, args.from_silver)
        counts_df = rebuild(warehouse, inputs, study, args.from_silver)
    except (CheckFailed, FileNotFoundError) as error:
        print(f"Stopped: {error}", file=sys.stderr)
        return 1
    for table_name, row_count in counts_df.collect():
        print(f"{table_name:<30} {row_count:>15,}")
    return 0
