"""Hold out the latest week as a test set and report evaluation metrics."""

from __future__ import annotations

import json
import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabflow.dates import DateRange
from cabflow.sources.files import Location

log = logging.getLogger(__name__)


def get_latest_week(df: DataFrame) -> DateRange:
    """Return the seven days ending on the latest ``trip_date``, or today if ``df`` is empty."""
    end_date = df.agg(F.max("trip_date")).first()[0] or date.today()
    return DateRange(end_date - timedelta(6), end_date)


def split_train_test(
    df: DataFrame, test_week: DateRange
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows before ``test_week`` and test rows from its first day onwards."""
    is_train = col("trip_date") < test_week.first
    return df.where(is_train), df.where(~is_train)


def write_report(
    spark: SparkSession, folder: str, metrics: dict[str, float | None]
) -> None:
    """Log a model's test metrics and write them to ``<folder>/report.json``."""
    log.info("Test figures of %s: %s", folder, metrics)
    (Location(spark, folder) / "report.json").write_text(json.dumps(metrics, indent=2))


def read_report(spark: SparkSession, folder: str) -> dict[str, float | None]:
    """Read the metrics written by :func:`write_report`."""
    return json.loads((Location(spark, folder) / "report.json").read_text())
