"""Predict the frequency label of rules whose label is missing or off-list."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurio.operators import frequency_model as fm
from recurio.sources import sinks, tables

log = logging.getLogger(__name__)


def infer_missing_frequency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the text-to-label model, report held-out accuracy, save the model, predict missing labels.

    Training uses labelled rules with ``rule_id % 10 != 0``; the labelled rules
    with ``rule_id % 10 = 0`` are held out to measure accuracy.  The fitted
    pipeline is saved under ``out_dir/model`` and the accuracy is written to
    ``out_dir/metrics``.  Returns one row per unlabelled rule.
    """
    out = out_dir or sinks.job_dir(spark, "frequency_model", data_dir)
    rules = tables.schedule_rules(spark, data_dir).select("rule_id", "frequency", "recurrence_text")
    fitted = fm.fit_frequency_model(rules, holdout=(F.col("rule_id") % 10 == 0))
    fitted.model.write().overwrite().save(os.path.join(out, "model"))
    metrics = spark.createDataFrame(
        [(fitted.holdout_accuracy, fitted.train_rows, fitted.holdout_rows)],
        "holdout_accuracy double, train_rows long, holdout_rows long")
    sinks.overwrite_parquet(metrics, os.path.join(out, "metrics"))
    log.info("frequency model held-out accuracy %.4f on %d rows", fitted.holdout_accuracy,
             fitted.holdout_rows)
    return fitted.predict(fm.unlabelled_rows(rules)).select("rule_id", "predicted_frequency")
