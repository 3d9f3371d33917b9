"""The model registry table and tuning-trial lookups.

The registry is a Parquet table of model versions (group, name, creation
time, approval status, artifact path, AUC). New versions are appended;
existing versions are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import path_exists
from cardwatch.sources.schemas import MODEL_VERSION
from cardwatch.sources.tables import read_table

APPROVED = "Approved"


def latest_approved(versions: DataFrame, group: str | None = None) -> DataFrame:
    """Per group, the newest version with status exactly 'Approved'
    (latest ``created_at``, then the greater ``model_name``)."""
    approved = versions.where(F.col("approval_status") == APPROVED)
    if group is not None:
        approved = approved.where(F.col("model_group") == group)
    newest = F.max_by(F.struct("model_name", "created_at", "model_path", "auc"),
                      F.struct("created_at", "model_name"))
    return (approved.groupBy("model_group").agg(newest.alias("_v"))
            .select("model_group", "_v.model_name", "_v.created_at", "_v.model_path", "_v.auc"))


def latest_approved_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest approved model version in each registry group."""
    return latest_approved(read_table(spark, data_dir, "model_version"))


LATEST_APPROVED_MODEL_SQL = """
SELECT model_group, model_name, created_at, model_path, auc FROM (
  SELECT *, row_number() OVER (PARTITION BY model_group ORDER BY created_at DESC, model_name DESC) AS rn
  FROM model_version WHERE approval_status = 'Approved')
WHERE rn = 1
"""


class NoApprovedModel(RuntimeError):
    """Raised when a registry group has no approved version to score with."""


def resolve_approved_model(versions: DataFrame, group: str) -> tuple[str, str]:
    """(model_name, model_path) of the newest approved version of ``group``.

    Reads one row to the driver; raises :class:`NoApprovedModel` if none exists.
    """
    row = latest_approved(versions, group).select("model_name", "model_path").first()
    if row is None:
        raise NoApprovedModel(f"no approved model version in group {group!r}")
    return row["model_name"], row["model_path"]


def best_trials(trials: DataFrame) -> DataFrame:
    """Per tuning job, the trial with the greatest validation AUC (ties: smaller name)."""
    scored = trials.where(F.col("validation_auc").isNotNull())
    best = F.min_by(F.struct("trial_name", "validation_auc", "eta", "min_child_weight", "max_depth", "alpha"),
                    F.struct((-F.col("validation_auc")).alias("neg_auc"), "trial_name"))
    return (scored.groupBy("tuning_job").agg(best.alias("_t"))
            .select("tuning_job", "_t.trial_name", "_t.validation_auc", "_t.eta", "_t.min_child_weight",
                    "_t.max_depth", "_t.alpha"))


def best_trial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best tuning trial of each tuning job."""
    return best_trials(read_table(spark, data_dir, "tuning_trial"))


BEST_TRIAL_SQL = """
SELECT tuning_job, trial_name, validation_auc, eta, min_child_weight, max_depth, alpha FROM (
  SELECT *, row_number() OVER (PARTITION BY tuning_job ORDER BY validation_auc DESC, trial_name ASC) AS rn
  FROM tuning_trial WHERE validation_auc IS NOT NULL)
WHERE rn = 1
"""


def registry_table(spark: SparkSession, data_dir: str, path: str) -> str:
    """Create the registry table at ``path`` from the source registry if it is new."""
    if not path_exists(spark, path):
        read_table(spark, data_dir, "model_version").write.mode("errorifexists").parquet(path)
    return path


def append_registry_rows(spark: SparkSession, registry_path: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to the registry and return them as stored.

    Existing versions stay untouched: the write only adds new files.
    """
    names = rows.select("model_name")
    rows.select(*[F.col(f.name).cast(f.dataType) for f in MODEL_VERSION.fields]) \
        .write.mode("append").parquet(registry_path)
    stored = spark.read.schema(MODEL_VERSION).parquet(registry_path)
    return stored.join(names, "model_name", "left_semi").select(
        "model_group", "model_name", "created_at", "approval_status", "model_path", "auc")
