"""Document quality classifier based on a sparse rule ensemble over text statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from blotter.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from blotter.llm.text_statistics import with_statistics


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    penalty: float = 1e-3,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> RuleEnsemble:
    """Fit a binary quality classifier using only features derived from the text.

    Training uses at most `max_examples` labelled documents, sampled by id hash so that the model is
    deterministic for the same inputs. A higher `penalty` produces fewer rules.

    Labels that are null, are not 0 or 1, or have no matching document are ignored. Labels and
    documents are deduplicated, but conflicting labels for a document are both kept. If either class
    is missing, the model predicts the smoothed positive rate, which is 0.5 with no examples at all.
    """
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).try_cast("int").alias("label")
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .join(docs.select(col(id_col).alias("id")), "id", "semi")
        .distinct()
        .orderBy(xxhash64("id"), "label")
        .limit(max_examples)
    )
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    examples = (
        with_statistics(
            texts.join(broadcast(sampled_labels), "id"), "text", "statistics"
        )
        .select("id", "label", "statistics")
        .distinct()
        .orderBy(xxhash64("id"), "label", "statistics")
        .limit(max_examples)
        .select("label", "statistics.*")
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in examples.column_names}
    return fit_rule_ensemble(features, features.pop("label"), penalty=penalty)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace the `score` column with the predicted probability of label 1.

    Scoring runs in a single JVM pass with no shuffle. Long texts are not truncated, and null text
    is scored as empty. Each input row produces one output row, including duplicates.
    """
    featurized = with_statistics(docs, text_col, "score")
    return featurized.withColumn("score", model.probability(col("score")))
