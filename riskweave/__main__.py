"""Build account features from CSV files, train the risk model, and label a list of accounts."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from riskweave.functions.parsing import DAY_NUMBER_FORMAT, ISO_DATE
from riskweave.network.training import TrainingSettings
from riskweave.operators.scoring import THRESHOLD
from riskweave.plans.workflow import STAGES, InputFiles, Workflow
from riskweave.session import build_session


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="riskweave", description=__doc__)
    parser.add_argument(
        "folder", help="working folder for the features, the model and the submission"
    )
    parser.add_argument(
        "--skip",
        nargs="+",
        choices=STAGES,
        default=[],
        help="stages whose earlier output to reuse",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="continue the stopped training run in the folder",
    )
    parser.add_argument(
        "--threshold",
        type=float,
        default=THRESHOLD,
        help="probability above which the label is 1",
    )
    parser.add_argument(
        "--submission", help="CSV file to write the labels to; a rerun replaces it"
    )

    inputs = parser.add_argument_group("input files")
    inputs.add_argument("--transfers", required=True, help="CSV of transfers")
    inputs.add_argument(
        "--registrations",
        help="CSV of registered payees; without it, no payee is registered",
    )
    inputs.add_argument("--alerts", help="CSV of alerted accounts, for training")
    inputs.add_argument("--targets", help="CSV of accounts to label, for scoring")
    inputs.add_argument(
        "--date-format",
        default=ISO_DATE,
        help=f"of txn_date, such as dd/MM/yyyy or {DAY_NUMBER_FORMAT}",
    )

    training = parser.add_argument_group("training")
    for field in fields(TrainingSettings):
        option = "--" + field.name.replace("_", "-")
        training.add_argument(
            option,
            type=type(field.default),
            default=field.default,
            help="default: %(default)s",
        )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    inputs, settings = (
        config_cls(
            **{field.name: getattr(args, field.name) for field in fields(config_cls)}
        )
        for config_cls in (InputFiles, TrainingSettings)
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskweave").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel(spark.conf.get("spark.log.level", None) or "WARN")
    workflow = Workflow(
        spark, inputs, args.folder, settings, args.threshold, args.submission
    )
    workflow.run(args.skip, args.resume)


if __name__ == "__main__":
    main()
