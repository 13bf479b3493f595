"""Predict an incident's offence from its modus operandi (MO) codes with naive Bayes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit

from blotter.models.features import build_count_vectorizer
from blotter.operators.code_lists import with_codes
from blotter.operators.skew import use_all_cores
from blotter.sources.storage import new_shared_path
from blotter.sources.tables import read_incident_tables


def train_offence_model(incidents: DataFrame) -> PipelineModel | None:
    """Train on incidents that have both MO codes and an offence. Return None if there are none."""
    train_df = (
        with_codes(incidents).select("crime_desc", "codes").dropna(subset="crime_desc")
    )
    if train_df.isEmpty():
        return None
    stages = [
        StringIndexer(inputCol="crime_desc", outputCol="label"),
        build_count_vectorizer("codes"),
        NaiveBayes(),
    ]
    indexer, vectorizer, classifier = Pipeline(stages=stages).fit(train_df).stages
    # Omit the indexer so that scoring requires only the codes.
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_desc", labels=indexer.labels
    )
    return PipelineModel([vectorizer, classifier, decoder])


def score_offence(model: PipelineModel | None, incidents: DataFrame) -> DataFrame:
    """Score incidents that have codes; `predicted_desc` and `confidence` are null with no model."""
    if model is None:
        scored = with_codes(incidents).withColumn(
            "predicted_desc", lit(None).cast("string")
        )
        confidence = lit(None).cast("double")
    else:
        scored = model.transform(with_codes(incidents))
        confidence = F.round(array_max(vector_to_array(col("probability"))), 6)
    return scored.select(
        *incidents.columns, "predicted_desc", confidence.alias("confidence")
    )


def predict_offence_from_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Train on older incidents' MO codes to impute or validate the offences of newer incidents.

    The model is saved to `<out_dir>/offence_model`. Pass that as `model_path` to skip training.
    """
    old_df, new_df = map(use_all_cores, read_incident_tables(spark, data_dir))
    if model_path:
        model = PipelineModel.load(model_path)
    elif model := train_offence_model(old_df):
        model.write().overwrite().save(
            f"{out_dir or new_shared_path(spark, 'model')}/offence_model"
        )
    scored = score_offence(model, new_df)
    return scored.select("report_no", "crime_desc", "predicted_desc", "confidence")
