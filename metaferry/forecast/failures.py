"""Logistic regression model that predicts whether a migration step will fail for a table.

Each task has a few categorical features, such as `format=csv` or `storage=dbfs`. Attempts with the
same features and label are aggregated before training, so the log is read once and fitting is as
fast for a billion attempts as for a thousand.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions.information import field, serde_format
from metaferry.functions.outcomes import CLONE_STEPS, is_failed, is_unfinished
from metaferry.operators.joins import lookup_join
from metaferry.operators.keyed import deduplicate_tables
from metaferry.sources.workspace import materialize

# Feature hashing uses a fixed number of buckets, so no category is dropped at any cardinality.
_NUM_HASH_FEATURES = 1 << 13
_RIDGE_PENALTY = 0.001

# Half-weight synthetic rows, one per class, keep the fit defined for an empty or single-class log.
_PRIOR = (
    "SELECT array('prior') AS traits, explode(array(0, 1)) AS label, 0.5D AS attempts"
)


def get_finished_attempts(outcome_log: DataFrame) -> DataFrame:
    """Return the distinct finished table-level attempts with a `failed` flag."""
    finished = outcome_log.where(F.col("table_name").isNotNull() & ~is_unfinished())
    return finished.select(
        "attempt_id", "started_at", "step_name", *TABLE_KEY, is_failed().alias("failed")
    ).distinct()


def fit(attempts: DataFrame, listing: DataFrame) -> PipelineModel:
    """Train the model on the output of `get_finished_attempts` and the listing's table metadata."""
    training_data = materialize(
        _with_features(attempts, listing)
        .groupBy("traits", F.col("failed").cast("int").alias("label"))
        .agg(F.count("*").alias("attempts"))
        .unionByName(attempts.sparkSession.sql(_PRIOR))
    )
    encoder = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, inputCol="traits", outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="attempts", regParam=_RIDGE_PENALTY, tol=1e-4
    )
    return Pipeline(stages=[encoder, regression]).fit(training_data)


def with_failure_probability(
    model: PipelineModel, tasks: DataFrame, listing: DataFrame
) -> DataFrame:
    """Score `(step_name, database_name, table_name)` rows, including tables not in the listing."""
    # Six decimals are enough and mask noise from floating-point summation order in training.
    probability = F.round(vector_to_array(F.col("probability"))[1], 6).alias(
        "failure_probability"
    )
    return model.transform(_with_features(tasks, listing)).select(
        *tasks.columns, probability
    )


def _with_features(tasks: DataFrame, listing: DataFrame) -> DataFrame:
    provider = F.lower(field("Provider"))
    tables = deduplicate_tables(
        listing,
        type=field("Type"),
        format=F.when(
            provider == "hive", serde_format(field("Serde Library"))
        ).otherwise(provider),
        storage=F.regexp_extract(field("Location"), r"\A/?\w*", 0),
    )
    enriched_tasks = lookup_join(tasks, tables, TABLE_KEY, "left").withColumn(
        "method", F.when(F.col("step_name").isin(CLONE_STEPS), "copy").otherwise("link")
    )
    # Copying and linking fail on different tables, so also cross each feature with the method.
    table_features = [["type"], ["format"], ["storage"]]
    features = [
        F.concat_ws(
            "=", F.lit("+".join(cols)), F.array_join(F.array(*cols), "+", "none")
        )
        for cols in [
            ["step_name"],
            *table_features,
            *[["method", *f] for f in table_features],
        ]
    ]
    return enriched_tasks.select(*tasks.columns, F.array(*features).alias("traits"))
