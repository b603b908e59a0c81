"""Select each experiment's best run and promote it in the model registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    concat,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from larder.functions.numbers import is_true, nan_as_null, parse_decimal
from larder.models.product_model import CHAMPION
from larder.operators.joins import lookup_join
from larder.operators.sampling import DROPOUT_RATE
from larder.session import report
from larder.sources.store import StoredTable
from larder.sources.workspace import materialize

SWEEP_ROLE = "text-dropout-sweep"
PACKAGING_ROLE = "champion"
REGISTRY_KEYS = ("version_id", "experiment_id", "version_no")

# Absolute and relative tolerance for matching a logged dropout rate.
RATE_TOLERANCE = (1e-8, 1e-5)


def merit() -> Column:
    """Return a sort key that ranks better runs higher.

    Runs are compared by macro-F1, then accuracy, then later start time, then lower run ID.
    """
    return struct(
        nan_as_null("f1_macro").alias("f1_macro"),
        nan_as_null("accuracy").alias("accuracy"),
        "started_at",
        bitwise_not("run_id").alias("lower_id"),
    )


def select_best_runs(
    runs_df: DataFrame, dropout_rate: float = DROPOUT_RATE
) -> DataFrame:
    """Return one row per experiment with its best comparison run at ``dropout_rate``, if any.

    Runs on older data are eligible only if no comparison run used the current data. A two-stage
    aggregation avoids shuffling all runs of a large experiment to a single task.
    """
    abs_tol, rel_tol = RATE_TOLERANCE
    is_comparison_run = ~is_true(col("run_role").isin(PACKAGING_ROLE, SWEEP_ROLE))
    rate_error = F.abs(parse_decimal("text_dropout_frac") - dropout_rate)
    matches_rate = rate_error <= abs_tol + rel_tol * dropout_rate
    is_candidate = (
        is_comparison_run & matches_rate & nan_as_null("f1_macro").isNotNull()
    )
    run_struct = struct(
        merit().alias("merit"), "run_id", "run_no", "model_family", "f1_macro"
    )
    per_version_df = runs_df.groupBy("experiment_id", "data_sha256").agg(
        F.max(struct("started_at", "run_id")).alias("latest"),
        bool_or(is_comparison_run).alias("compared"),
        count_if(is_candidate).alias("candidates"),
        F.max(when(is_candidate, run_struct)).alias("best"),
    )
    version_struct = struct("latest", "data_sha256", "compared", "candidates", "best")
    per_experiment_df = per_version_df.groupBy("experiment_id").agg(
        F.max(when(isnotnull("data_sha256"), version_struct)).alias("current"),
        struct(
            F.sum("candidates").alias("candidates"), F.max("best").alias("best")
        ).alias("any"),
    )
    use_current_data = is_true(col("current.compared"))

    def resolve_field(field: str) -> Column:
        return when(use_current_data, col(f"current.{field}")).otherwise(
            col(f"any.{field}")
        )

    return per_experiment_df.select(
        "experiment_id",
        col("current.data_sha256").alias("current_data"),
        use_current_data.alias("on_current_data"),
        resolve_field("candidates").alias("candidates"),
        *(
            resolve_field(f"best.{name}").alias(name)
            for name in ("run_id", "run_no", "model_family", "f1_macro")
        ),
    )


def promote_best_runs(
    runs_df: DataFrame,
    registry: StoredTable,
    run_log: StoredTable,
    skipped_table: StoredTable,
    promotion_id: str,
    dropout_rate: float = DROPOUT_RATE,
) -> DataFrame:
    """Register each best run as a new version, move the alias to it and log a packaging run.

    ``promotion_id`` is an idempotency key: rerunning with it only completes the steps that an
    interruption left unfinished. Experiments with no eligible run are written to
    ``skipped_table``. Returns the registry, with ``is_new`` flagging this promotion's versions.
    """
    if not registry.exists(promotion_id):
        selection_df = materialize(select_best_runs(runs_df, dropout_rate))
        skipped_df = selection_df.filter(isnull("run_id")).select(
            "experiment_id", "current_data"
        )
        report(
            "experiments without a winner",
            experiments=skipped_table.replace(skipped_df).count(),
        )
        best_runs_df = selection_df.filter(isnotnull("run_id")).select(
            "experiment_id", "run_id"
        )
        registry.upsert(
            _build_registry_updates(registry.read(), best_runs_df, promotion_id),
            promotion_id,
        )

    is_new = col("promotion").eqNullSafe(promotion_id)
    registry_df = materialize(
        registry.read().withColumn("is_new", is_new).drop("promotion")
    )
    _check_aliases(registry_df)
    source_runs_df = registry_df.filter("is_new").select(
        col("source_run_id").alias("run_id")
    )
    packaging_cols = {
        "run_id": shiftrightunsigned(xxhash64(lit(promotion_id), "run_id"), 1),
        "started_at": current_timestamp(),
        "run_name": concat(lit("packaging_of_"), "run_id"),
        "run_role": lit(PACKAGING_ROLE),
    }
    run_log.append(
        runs_df.join(source_runs_df, "run_id", "left_semi").withColumns(packaging_cols),
        promotion_id,
    )
    return registry_df


def open_registry(versions_df: DataFrame, location: str) -> StoredTable:
    """Open the registry at ``location``, initialising it from ``versions_df`` if it is missing."""
    registry = StoredTable(versions_df.sparkSession, location, REGISTRY_KEYS)
    if not registry.exists():
        registry.replace(versions_df.withColumn("promotion", lit(None).cast("string")))
    return registry


def get_registered_run_id(
    registry: StoredTable, experiment_id: int, version_no: int | None = None
) -> int:
    """Return the source run ID of an experiment's version, defaulting to the champion."""
    versions_df = registry.read().filter(col("experiment_id") == experiment_id)
    col_name, value = (
        ("alias_name", CHAMPION) if version_no is None else ("version_no", version_no)
    )
    version = versions_df.filter(col(col_name) == value).first()
    if version is None:
        raise LookupError(
            f"experiment {experiment_id} has no version {version_no or CHAMPION}"
        )
    return version.source_run_id


def set_champion_alias(
    registry: StoredTable, experiment_id: int, version_no: int
) -> None:
    """Assign the champion alias to an existing version and clear it from the previous champion."""
    is_target_version = col("version_no") == version_no
    versions_df = registry.read().filter(col("experiment_id") == experiment_id)
    affected_df = versions_df.filter(
        is_target_version | (col("alias_name") == CHAMPION)
    )
    registry.upsert(
        affected_df.withColumn("alias_name", when(is_target_version, CHAMPION))
    )


def _build_registry_updates(
    versions_df: DataFrame, best_runs_df: DataFrame, promotion_id: str
) -> DataFrame:
    max_version_df = versions_df.groupBy("experiment_id").agg(
        F.max("version_no").alias("highest")
    )
    new_versions_df = best_runs_df.join(max_version_df, "experiment_id", "left").select(
        lit(None).cast("bigint").alias("version_id"),
        "experiment_id",
        (zeroifnull("highest") + 1).alias("version_no"),
        col("run_id").alias("source_run_id"),
        lit(CHAMPION).alias("alias_name"),
        lit(promotion_id).alias("promotion"),
    )
    champions_df = versions_df.filter(col("alias_name") == CHAMPION)
    demoted_df = lookup_join(
        champions_df, best_runs_df.select("experiment_id"), ["experiment_id"], "inner"
    )
    return new_versions_df.unionByName(demoted_df.withColumn("alias_name", lit(None)))


def _check_aliases(registry_df: DataFrame) -> None:
    is_champion = col("alias_name").eqNullSafe(CHAMPION)
    is_new = col("is_new")
    checks_df = registry_df.groupBy("experiment_id").agg(
        (bool_or(is_new) & bool_or(is_champion != is_new)).alias("astray")
    )
    if mismatch := checks_df.filter("astray").first():
        raise RuntimeError(
            f"the alias of experiment {mismatch.experiment_id} misses its new version"
        )
