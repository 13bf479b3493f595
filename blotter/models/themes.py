"""Unsupervised discovery of themes (topics) in modus operandi codes.

An incident has only about three codes, too few for conventional topic models. The biterm model of
Yan et al., "A Biterm Topic Model for Short Texts" (2013), instead models code co-occurrence across
all incidents. The counts are computed in a single pass and stored as a sparse table. Each
expectation-maximisation (EM) step joins that table with the current weights and aggregates, so
neither the pairs nor the codes have to fit on a single node.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    trim,
    try_divide,
    when,
    zip_with,
)

from blotter.operators.code_lists import with_codes
from blotter.operators.itemsets import count_code_sets, count_pairs
from blotter.operators.joins import join_lookup
from blotter.operators.ranking import top_k_exact
from blotter.plans.codes.dictionary import with_descriptions
from blotter.sources.storage import new_shared_path, materialize, release_materialized
from blotter.sources.tables import read_code_lines, read_incidents, write_parquet

# Total weight of an incident, split across its code pairs.
_INCIDENT_WEIGHT = 10_000

# A code's cluster contains the partners that exceed this fraction of its highest `evidence` score.
_CLUSTER_SHARE = 0.5

# Fraction of a code's weight initially given to themes it is not associated with.
_SMOOTHING_SHARE = 0.2


def compute_code_cooccurrences(incidents: DataFrame) -> DataFrame:
    """Compute the co-occurrence `weight` of each (`mo_code`, `partner`) pair.

    `partner` is null for codes that occur alone. Incidents are weighted equally so that long code
    lists do not dominate.
    """
    code_sets = materialize(count_code_sets(incidents))
    n_ordered_pairs = greatest(F.size("codes") * (F.size("codes") - 1.0), lit(1))
    # Integer sums are order-independent, which keeps the themes reproducible.
    code_sets = code_sets.withColumn(
        "incidents", ceil(code_sets.incidents * _INCIDENT_WEIGHT / n_ordered_pairs)
    )
    pairs = count_pairs(code_sets)
    singletons = code_sets.filter(F.size("codes") == 1).select(
        code_sets.codes[0], lit(None), "incidents"
    )
    cooccurrences = pairs.union(pairs.select("code_b", "code_a", "pair_count")).union(
        singletons
    )
    return materialize(cooccurrences.toDF("mo_code", "partner", "weight"))


def fit_themes(partners: DataFrame, themes: int, steps: int) -> DataFrame:
    """Fit the topic model and return the joint probability `weight` per `theme_no` and `mo_code`.

    Themes are numbered in descending order of size. There are never more themes than codes.
    """
    model, theme_sizes = _store(*_initialize_themes(partners, themes))
    em_step = _EMStep(partners, len(theme_sizes))
    for _ in range(steps if any(theme_sizes) else 0):
        previous_model = model
        model, theme_sizes = _store(em_step(model, theme_sizes), len(theme_sizes))
        release_materialized(previous_model)
    theme_order = sorted(
        range(len(theme_sizes)), key=lambda theme: -round(theme_sizes[theme], 3)
    )
    weights = array(*(model.weights[theme] for theme in theme_order))
    return model.select("mo_code", posexplode(weights)).select(
        (col("pos") + 1).alias("theme_no"),
        "mo_code",
        try_divide("col", lit(sum(theme_sizes))).alias("weight"),
    )


def _store(model: DataFrame, themes: int) -> tuple[DataFrame, list[float]]:
    """Materialize the model and return it with the total weight of each theme."""
    stored = materialize(model)
    return (
        stored,
        stored.selectExpr(
            _theme_array_sql("coalesce(sum(weights[{}]), 0)", themes)
        ).first()[0],
    )


def _theme_array_sql(template: str, themes: int) -> str:
    return f"array({', '.join(template.replace('{}', str(theme)) for theme in range(themes))})"


class _EMStep:
    """One EM step: split each pair's weight by posterior theme probability, then sum per code."""

    def __init__(self, partners: DataFrame, themes: int):
        self._partners = partners
        # With a null partner, the likelihood depends only on the code's own weights.
        self._fits = _theme_array_sql("weights[{}] * coalesce(chances[{}], 1)", themes)
        self._total = " + ".join(f"fits[{theme}]" for theme in range(themes))
        self._sums = _theme_array_sql("sum(fits[{}] * scale) + 1e-9", themes)

    def __call__(self, model: DataFrame, theme_sizes: list[float]) -> DataFrame:
        code_probs = zip_with(
            "weights", lit(theme_sizes), lambda weight, size: weight / size
        )
        partner_probs = model.select(
            col("mo_code").alias("partner"), code_probs.alias("chances")
        )
        pairs = join_lookup(self._partners, partner_probs, ["partner"], "left")
        return (
            join_lookup(pairs, model, ["mo_code"])
            .selectExpr("mo_code", "weight", f"{self._fits} AS fits")
            .selectExpr("mo_code", "fits", f"weight / ({self._total}) AS scale")
            .groupBy("mo_code")
            .agg(expr(f"{self._sums} AS weights"))
        )


def _initialize_themes(partners: DataFrame, themes: int) -> tuple[DataFrame, int]:
    """Initialize each theme from a seed code and the codes positively associated with it.

    Other codes get a smoothing weight proportional to the seed's frequency, so they cannot dominate
    a rare theme. The most frequent seed's theme is the catch-all for unassociated codes.
    """
    totals = materialize(
        partners.groupBy("mo_code").agg(F.sum("weight").alias("total"))
    )
    grand_total = float(totals.groupBy().sum("total").first()[0] or 1)
    associations = _find_associations(partners, totals, grand_total)
    seeds = _select_seeds(associations, totals, themes) or {"": 0}
    smoothing_factors = {seed: total / grand_total for seed, total in seeds.items()}
    smoothing_factors[max(seeds, key=seeds.get)] = 1.0
    affinities = associations.select("mo_code", "partner", "excess").union(
        totals.select("mo_code", "*")
    )
    # A code's maximum `excess` is its own total, from the self-pair added above.
    weights = (
        F.sum(when(affinities.partner == seed, affinities.excess).otherwise(0))
        + F.max("excess") * _SMOOTHING_SHARE * smoothing_factors[seed]
        for seed in seeds
    )
    return affinities.groupBy("mo_code").agg(array(*weights).alias("weights")), len(
        seeds
    )


def _find_associations(
    partners: DataFrame, totals: DataFrame, grand_total: float
) -> DataFrame:
    """Find pairs that co-occur more than expected by chance, with their `excess` and `evidence`."""
    pairs = join_lookup(partners, totals.toDF("partner", "partner_total"), ["partner"])
    observed = col("weight")
    expected = col("total") / grand_total * col("partner_total")
    return materialize(
        join_lookup(pairs, totals, ["mo_code"])
        .filter(observed > expected)
        .select(
            *("mo_code", "partner", (observed - expected).alias("excess")),
            _penalized_log_likelihood_ratio(observed, expected).alias("evidence"),
        )
    )


def _penalized_log_likelihood_ratio(observed: Column, expected: Column) -> Column:
    """Compute the log-likelihood ratio against independence, discounting one incident's effect."""
    return floor(
        greatest(observed * log(observed / (expected + _INCIDENT_WEIGHT / 2)), lit(0))
    )


def _select_seeds(
    associations: DataFrame, totals: DataFrame, themes: int
) -> dict[str, int]:
    """Return the codes with the highest association scores, mapped to their total weights.

    Codes that score highest within their own cluster are preferred.
    """
    scores = materialize(
        associations.groupBy("mo_code").agg(F.sum("evidence").alias("claim"))
    )
    max_evidence = F.max("evidence").over(Window.partitionBy("mo_code"))
    clusters = associations.withColumn(
        "close", associations.evidence > _CLUSTER_SHARE * max_evidence
    ).filter("close")
    neighbours = join_lookup(
        clusters, scores.toDF("partner", "claim"), ["partner"]
    ).groupBy("mo_code")
    neighbours = neighbours.agg(
        F.max(struct("claim", col("partner").alias("mo_code"))).alias("rival")
    )
    is_outranked = coalesce(col("rival") > struct("claim", "mo_code"), lit(False))
    ranked = (
        totals.join(scores, "mo_code", "left")
        .join(neighbours, "mo_code", "left")
        .orderBy(is_outranked, desc("claim"), desc("total"), "mo_code")
    )
    return {row.mo_code: row.total for row in ranked.limit(themes).collect()}


def describe_themes(model: DataFrame, code_lines: DataFrame, n_codes: int) -> DataFrame:
    """Return the top codes and their descriptions for each `theme_no`, by descending weight."""
    top_codes = top_k_exact(
        model, ["theme_no"], "weight", n_codes, tiebreak=["mo_code"]
    )
    entry = struct("ranking", "mo_code", trim("description").alias("description"))
    return (
        with_descriptions(top_codes, code_lines.filter(col("description").isNotNull()))
        .groupBy("theme_no")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            "theme_no",
            array_join("entries.mo_code", " ").alias("leading_codes"),
            array_join("entries.description", "; ").alias("leading_descriptions"),
        )
    )


def compute_theme_mix(model: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute `theme_incidents`, the incident count attributed to each `area` and `theme_no`.

    Each incident is split evenly across its codes, and each code across themes by weight.
    Out-of-vocabulary codes are split in proportion to theme size.
    """
    unknown_code = lit("")
    theme_shares = (
        model.union(model.withColumn("mo_code", unknown_code))
        .groupBy("mo_code", "theme_no")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "split", col("weight") / F.sum("weight").over(Window.partitionBy("mo_code"))
        )
    )
    code_counts = (
        with_codes(incidents)
        .select(
            "area",
            explode("codes").alias("mo_code"),
            (1 / F.size("codes")).alias("part"),
        )
        .groupBy("area", "mo_code")
        .agg(F.sum("part").alias("incidents"))
    )
    known_codes = model.select("mo_code", col("mo_code").alias("known_code")).distinct()
    code_counts = join_lookup(code_counts, known_codes, ["mo_code"], "left").withColumn(
        "mo_code", coalesce("known_code", unknown_code)
    )
    return (
        join_lookup(code_counts, theme_shares, ["mo_code"])
        .groupBy("area", "theme_no")
        .agg(F.sum(col("incidents") * col("split")).alias("theme_incidents"))
    )


def mo_themes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    themes: int = 16,
    leading_codes: int = 5,
    steps: int = 12,
) -> DataFrame:
    """Discover MO code themes, label each with its top codes, and return each precinct's mix.

    `area_share` is the theme's share of the precinct's coded incidents, and `city_share` is its
    citywide share. The code weights for all themes are saved to `<out_dir>/theme_weights`.
    """
    out_dir = out_dir or new_shared_path(spark, "model")
    incidents = read_incidents(spark, data_dir)
    theme_weights = fit_themes(compute_code_cooccurrences(incidents), themes, steps)
    model = write_parquet(theme_weights, f"{out_dir}/theme_weights")

    area_window = Window.partitionBy("area")
    theme_window = Window.partitionBy("theme_no")
    city_share = F.sum("theme_incidents").over(theme_window) / F.sum(
        "area_incidents"
    ).over(theme_window)
    return (
        compute_theme_mix(model, incidents)
        .withColumn("area_incidents", F.sum("theme_incidents").over(area_window))
        .join(
            describe_themes(model, read_code_lines(spark, data_dir), leading_codes),
            "theme_no",
        )
        .select(
            "area",
            "theme_no",
            "theme_incidents",
            (col("theme_incidents") / col("area_incidents")).alias("area_share"),
            city_share.alias("city_share"),
            "leading_codes",
            "leading_descriptions",
        )
        .orderBy("area", "theme_no")
    )
