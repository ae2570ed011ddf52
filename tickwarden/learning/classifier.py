"""An anomaly classifier trained on manually labelled ticks, and its versioned model store."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.clock import SECONDS_PER_DAY, period_number, period_start
from tickwarden.learning.features import FEATURES, extract_archive_features
from tickwarden.learning.linear import as_vector, weighted_sum
from tickwarden.operators.ticks import filter_priced_ticks
from tickwarden.storage import SharedPath, materialize

# Synthetic examples, in FEATURES order, that act as a weak prior: a tick at its window's trimmed
# mean is normal, and one about 5% away is anomalous. They keep the model well-defined when labels
# are missing or all belong to one class.
_PRIOR = {False: (0.0, 1.0, 3.0, 0.0), True: (6.0, 1.0, 3.0, 4.0)}


@dataclass(frozen=True)
class Classifier:
    """A saved version of the model."""

    version: int
    model: LogisticRegressionModel

    def score(self, ticks: DataFrame) -> DataFrame:
        """Add ``score`` (the anomaly probability) and ``is_anomaly`` to ticks with ``FEATURES``."""
        log_odds = weighted_sum(
            FEATURES, self.model.coefficients.toArray(), self.model.intercept
        )
        return ticks.withColumn("score", 1 / (1 + F.exp(-log_odds))).withColumns(
            {"is_anomaly": F.col("score") >= 0.5, "model_version": F.lit(self.version)}
        )


@dataclass(frozen=True)
class ModelStore:
    """Versioned classifier storage. A version becomes visible only once it is fully written."""

    spark: SparkSession
    path: str

    def save(self, model: LogisticRegressionModel) -> int:
        """Publish ``model`` as the latest version and return the version number."""
        version = 1 + max(self._versions("version=*"), default=0)
        version_dir = SharedPath(self.spark, self.path) / f"version={version}"
        model.save(str(version_dir))
        (version_dir / "_READY").write_text("")
        return version

    def newest_version(self) -> int:
        ready_versions = self._versions("version=*/_READY")
        if not ready_versions:
            raise FileNotFoundError(f"no trained model in {self.path}")
        return max(ready_versions)

    def load(self, version: int) -> Classifier:
        return Classifier(
            version, LogisticRegressionModel.load(f"{self.path}/version={version}")
        )

    def _versions(self, pattern: str) -> list[int]:
        paths = SharedPath(self.spark, self.path).glob(pattern)
        return [int(path.rpartition("=")[2].partition("/")[0]) for path in paths]


def train(archive: DataFrame, labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the model on ``labelled``, a subset of ``archive`` with a ``confirmed`` label column."""
    valid_ticks = filter_priced_ticks(labelled).where(F.col("confirmed").isNotNull())
    examples = extract_archive_features(archive, valid_ticks).select(
        "confirmed", *FEATURES
    )
    prior_values = [
        F.lit(value) for label, row in _PRIOR.items() for value in (label, *row)
    ]
    prior = archive.sparkSession.tvf.stack(F.lit(len(_PRIOR)), *prior_values)
    train_df = materialize(examples.union(prior), "training-examples").select(
        as_vector(FEATURES), F.col("confirmed").cast("double").alias("label")
    )
    return LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(train_df)


def train_and_score_latest_days(
    archive: DataFrame, labels: DataFrame, store: ModelStore, days: int = 2
) -> DataFrame:
    """Train and save a model on data before the latest ``days`` UTC dates, then score those."""
    ticks = filter_priced_ticks(archive)
    dates = ticks.select(
        period_number("quote_time", SECONDS_PER_DAY).alias("day")
    ).distinct()
    first_test_day = (
        dates.orderBy(F.desc("day")).limit(days).agg(F.min("day")).first()[0] or 0
    )
    is_test = F.col("quote_time") >= period_start(
        F.lit(first_test_day).cast("long"), SECONDS_PER_DAY
    )
    in_feature_range = F.col("quote_time") >= period_start(
        F.lit(first_test_day - 1).cast("long"), SECONDS_PER_DAY
    )

    version = store.save(train(archive, ticks.where(~is_test).join(labels, "tick_id")))
    scored = store.load(version).score(
        extract_archive_features(ticks.where(in_feature_range), ticks.where(is_test))
    )
    return scored.select("tick_id", "symbol", "score", "is_anomaly")
