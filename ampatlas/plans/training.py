"""Train a model, evaluate it on held-out records, and publish it for scoring later downloads."""

import logging
from types import ModuleType

from pyspark.sql import DataFrame

from ampatlas.session import checkpoint
from ampatlas.sources import storage
from ampatlas.sources.published import Table

EVALUATION_FILE = "_evaluation.json"

logger = logging.getLogger(__name__)


def train_and_score(
    estimator: ModuleType, cleaned: DataFrame, model_table: Table
) -> DataFrame:
    """Train a model, publish it with its held-out evaluation metrics, and return the scored records.

    Args:
        estimator: `models.charger_type` or `models.power`.
        cleaned: Records with parsed equipment and coordinates, and standardised operators.
        model_table: Table to publish the model to. Later downloads are scored with
            `estimator.score(estimator.encode(...), model_table.read())`.
    """
    encoded = checkpoint(estimator.encode(cleaned))
    version = model_table.stage(estimator.train(encoded))
    scored = estimator.score(encoded, model_table.load(version))
    metrics = estimator.evaluate(scored).first().asDict()
    logger.info("Held-out test of %s: %s", model_table.path, metrics)
    storage.write_json(f"{version.folder}/{EVALUATION_FILE}", metrics)
    version.publish()
    return scored
