"""Train/test splitting and holdout accuracy reporting."""

import json
import logging

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from postpulse.storage.files import Files

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
ACCURACY_FILE = "_accuracy.json"


def is_held_out(id_col: str) -> Column:
    """Check whether a row is in the 20% holdout set, which is used only for evaluation."""
    return col(id_col) % HOLDOUT_MODULUS == 0


def report_accuracy(
    spark: SparkSession, model_path: str, tested: int, right: int
) -> None:
    """Log a model's holdout accuracy and write it to the model directory."""
    report = {
        "tested": tested,
        "right": right,
        "accuracy": right / tested if tested else None,
    }
    Files(spark).write_text(f"{model_path}/{ACCURACY_FILE}", json.dumps(report) + "\n")
    if tested:
        log.info(
            "accuracy of %s on %d held-out rows: %.3f",
            model_path,
            tested,
            right / tested,
        )
    else:
        log.warning("no held-out row to test %s with", model_path)
