import numpy as np
import pytest
from pyspark.sql.functions import lit, struct

from blotter.llm.quality import fit_quality_rules, score_quality
from blotter.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from blotter.llm.text_statistics import with_statistics
from tests.compare import get_physical_plan, collect_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    mixed_documents,
    generate_prose,
    generate_words,
)

LABEL_SCHEMA = "doc_id long, quality int"

# Each generator turns a list of words into synthetic low-quality text.
JUNK_GENERATORS = [
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:3] * 30),
]


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        (
            JUNK_GENERATORS[n % 3](generate_words(80, n))
            if n % 4 == 0
            else generate_prose(40 + n % 90, n)
        )
        for n in range(800)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(400)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (10**6, 0), labels[3]]
    return spark.createDataFrame(
        enumerate(texts), DOCUMENT_SCHEMA
    ), spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA)


def test_computes_statistics_for_short_and_null_text(spark):
    docs_df = spark.createDataFrame(
        [("Ab, 12 ab\n\n#É.\n#É.",), (None,)], "text string"
    )
    statistics = collect_rows(with_statistics(docs_df, "text", "text").select("text.*"))
    assert statistics[0] == pytest.approx(
        (5, 3, 18 / 5, 5 / 3, 4 / 5, 2 / 3, 3 / 18, 2 / 18, 3 / 18, 2 / 18)
    )
    assert statistics[1] == (0,) * 10


def test_lasso_recovers_known_conjunction_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    statistics = {name: rng.random(6000) for name in "abcde"}
    true_labels = (statistics["a"] > 0.4) & (statistics["c"] <= 0.7)
    model = fit_rule_ensemble(
        statistics, (true_labels ^ (rng.random(6000) < 0.05)).astype(int), penalty=5e-3
    )
    assert len(model.weighted_rules) <= 12
    _, top_rule = model.weighted_rules[0]
    assert {(cond.statistic, cond.above) for cond in top_rule} >= {
        ("a", True),
        ("c", False),
    }
    assert RuleEnsemble.from_json(model.to_json()) == model
    features_df = spark.createDataFrame(
        [(a, 0.5, c, 0.5, 0.5) for a in (0.2, 0.6) for c in (0.5, 0.9)], list("abcde")
    )
    probabilities = [
        row[0]
        for row in collect_rows(features_df.select(model.probability(struct("*"))))
    ]
    assert probabilities == pytest.approx([0.05, 0.05, 0.95, 0.05], abs=0.04)


@pytest.mark.parametrize("max_examples", [150, 30_000])
def test_model_is_deterministic_and_accurate_on_held_out_documents(
    labelled, max_examples
):
    docs_df, labels_df = labelled
    model = fit_quality_rules(docs_df, labels_df, max_examples=max_examples)
    assert model == fit_quality_rules(
        docs_df.union(docs_df).repartition(3), labels_df, max_examples=max_examples
    )
    held_out_df = score_quality(docs_df.filter("doc_id >= 400"), model)
    assert held_out_df.filter("(score >= 0.3) != (doc_id % 4 > 0)").count() <= 4


def test_scoring_runs_in_jvm_and_scans_each_text_once(spark, labelled):
    docs_df = spark.createDataFrame(mixed_documents(), DOCUMENT_SCHEMA).withColumn(
        "score", lit("stale")
    )
    scored_df = score_quality(docs_df, fit_quality_rules(*labelled)).filter(
        "score BETWEEN 0 AND 1"
    )
    assert (scored_df.columns, scored_df.count()) == (docs_df.columns, docs_df.count())
    plan = get_physical_plan(scored_df)
    assert (
        plan.count("regexp_extract_all") == 1
        and "Python" not in plan
        and "Exchange" not in plan
    )


def test_falls_back_to_smoothed_prior_without_both_classes(labelled):
    docs_df, labels_df = labelled
    for subset_df, prior in [
        (labels_df.limit(0), 0.5),
        (labels_df.filter("doc_id IN (5, 6)"), 0.75),
    ]:
        scores_df = (
            score_quality(docs_df, fit_quality_rules(docs_df, subset_df))
            .select("score")
            .distinct()
        )
        assert collect_rows(scores_df) == [(pytest.approx(prior),)]
    assert (
        score_quality(
            docs_df.limit(0), fit_quality_rules(docs_df.limit(0), labels_df)
        ).count()
        == 0
    )
