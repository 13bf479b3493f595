"""Predict case closure probability with logistic regression on features known at filing time."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    date_diff,
    floor,
    lit,
    log2,
)

from blotter.functions.cases import is_closed
from blotter.functions.codes import code_set
from blotter.functions.dates import event_day
from blotter.models.features import build_count_vectorizer
from blotter.operators.skew import use_all_cores
from blotter.sources.storage import new_shared_path
from blotter.sources.tables import read_incident_tables

# Total L2 regularization strength, independent of training set size. A feature needs about a
# hundred incidents to outweigh this prior, which prevents overfitting to rare features.
_PRIOR_PRECISION = 20.0


def _feature_tokens() -> Column:
    """Build feature tokens from the offence, precinct, log-bucketed filing delay and MO codes."""
    delay = date_diff(event_day(F.col("date_rptd")), event_day(F.col("date_occ")))
    features = {
        "offence ": F.col("crime_desc"),
        "area ": F.col("area"),
        "delay ": floor(log2(delay + 1)),
    }
    # The space in each prefix avoids collisions with MO codes. Nulls map to the bare prefix.
    tokens = (
        concat_ws("", lit(prefix), col.cast("string"))
        for prefix, col in features.items()
    )
    return concat(array(*tokens), coalesce(code_set(F.col("mocodes")), array()))


def train_closure_model(incidents: DataFrame) -> PipelineModel | None:
    """Train the model on incidents labelled by status. Return None for empty input."""
    if not (n_examples := incidents.count()):
        return None
    stages = [
        build_count_vectorizer("traits"),
        LogisticRegression(
            regParam=_PRIOR_PRECISION / n_examples, standardization=False, tol=1e-5
        ),
    ]
    label = is_closed(F.col("status_desc")).cast("double").alias("label")
    return Pipeline(stages=stages).fit(
        incidents.select(_feature_tokens().alias("traits"), label)
    )


def score_closure(model: PipelineModel | None, incidents: DataFrame) -> DataFrame:
    """Add `closed_probability` without using the case status. Defaults to 0.5 without a model."""
    if model is None:
        return incidents.withColumn("closed_probability", lit(0.5))
    scored = model.transform(incidents.withColumn("traits", _feature_tokens()))
    # Round for reproducibility: later digits depend on task completion order.
    closed_probability = F.round(1 - vector_to_array(F.col("probability"))[0], 6)
    return scored.select(
        *incidents.columns, closed_probability.alias("closed_probability")
    )


def predict_case_closure(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Train a case closure model on the older incident table and score the newer one.

    The model is saved to `<out_dir>/closure_model`. Pass that as `model_path` to skip training.
    """
    old_df, new_df = map(use_all_cores, read_incident_tables(spark, data_dir))
    if model_path:
        model = PipelineModel.load(model_path)
    elif model := train_closure_model(old_df):
        model.write().overwrite().save(
            f"{out_dir or new_shared_path(spark, 'model')}/closure_model"
        )
    return score_closure(model, new_df).select(
        "report_no",
        is_closed(F.col("status_desc")).alias("is_closed"),
        "closed_probability",
    )
