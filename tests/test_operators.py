"""Tests comparing the distributed operators with single-machine reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count_if,
    desc,
    greatest,
    last,
    lead,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from blotter.operators.code_lists import count_listed_codes
from blotter.operators.columns import union_all, with_required
from blotter.operators.components import connected_components
from blotter.operators.itemsets import choose_next_code, find_frequent_itemsets
from blotter.operators.joins import (
    can_broadcast,
    join_skewed,
    join_lookup,
    join_salted,
    lookup_with_default,
)
from blotter.operators.medians import compute_geometric_medians
from blotter.operators.nearest import SiteIndex
from blotter.operators.ordered import (
    NextValue,
    PreviousNonNull,
    OrderedGroups,
    RunningSum,
    add_row_numbers,
)
from blotter.operators.proximity import join_nearby
from blotter.operators.similar_sets import match_similar_sets
from blotter.operators.user_code import count_by_rule
from blotter.sources.tables import write_parquet
from tests.brute_force import (
    check_similar_sets,
    great_circle_km,
    min_mean_distance_km,
    mean_km,
)
from tests.compare import assert_same_rows, collect_rows
from tests.tables import make_df

# A city, the date line, a pole and the origin.
REGIONS = [(41.6, -101.4), (-16.0, 180.0), (89.995, 0.0), (0.0, 0.0)]


def generate_points(rng, centre, stddev_deg, count):
    lat, lon = centre
    lon_stddev = 90 if lat > 89 else stddev_deg
    return [
        (
            min(rng.gauss(lat, stddev_deg), 90.0),
            (rng.gauss(lon, lon_stddev) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def skewed_rows(spark, count=3000):
    """Return a DataFrame with key 0 in about a third of the rows and a null key in a tenth."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 7 != 0, col("id") % 997)
    return spark.range(count, numPartitions=12).withColumn("key", key)


def count_rows_by_partition(df):
    return Counter(
        partition for (partition,) in collect_rows(df.select(spark_partition_id()))
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_builtin_join(any_spark, how):
    fact_df = skewed_rows(any_spark)
    lookup_df = make_df(
        any_spark, [(0, "a"), (0, "b"), (5, "c"), (None, "d")], "key int, value string"
    )
    expected_df = fact_df.join(lookup_df, "key", how)
    assert_same_rows(
        join_lookup(fact_df, lookup_df, ["key"], how), collect_rows(expected_df)
    )


def test_salted_join_distributes_hot_key_independently_of_row_order(large_data_spark):
    def get_partition_by_id(df):
        joined_df = join_salted(
            df, large_data_spark.range(997).toDF("key"), ["key"]
        ).checkpoint()
        return dict(
            collect_rows(joined_df.filter("key = 0").select("id", spark_partition_id()))
        )

    # A retried task receives the same rows, but possibly in a different order.
    fact_df = skewed_rows(large_data_spark)
    first_run = get_partition_by_id(fact_df)
    assert len(set(first_run.values())) > 1
    assert (
        get_partition_by_id(fact_df.sortWithinPartitions(desc("id")).checkpoint())
        == first_run
    )


def test_skew_join_distributes_hot_key_on_either_side(large_data_spark):
    large = skewed_rows(large_data_spark, 300)
    small = large_data_spark.range(5).toDF("key")
    for left, right in (
        (large, small),
        (small, large),
        (large, large.withColumnRenamed("id", "other")),
    ):
        joined_df = join_skewed(left, right, ["key"]).checkpoint()
        assert_same_rows(joined_df, collect_rows(left.join(right, "key")))
        assert len(count_rows_by_partition(joined_df.filter("key = 0"))) > 1


def test_salted_join_supports_array_keys_with_mismatched_nullability(large_data_spark):
    fact_df = large_data_spark.range(100).withColumn("codes", array(lit("0100")))
    lookup_df = make_df(large_data_spark, [(["0100"],)], "codes array<string>")
    assert join_salted(fact_df, lookup_df, ["codes"]).count() == 100


def test_large_highly_compressed_table_is_not_broadcast(spark, out_dir):
    for row_count, expected in ((300_000, True), (3_000_000, False)):
        df = write_parquet(
            spark.range(row_count).selectExpr("xxhash64(id) % 50 AS key"), out_dir
        )
        assert can_broadcast(df) == expected


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="how must be"):
        join_salted(spark.range(1), spark.range(1), ["id"], "full")


def test_lookup_default_applies_only_to_unmatched_keys(any_spark):
    fact_df = make_df(any_spark, [(1,), (2,), (3,), (None,)], "key int")
    lookup_df = make_df(
        any_spark, [(1, "a"), (1, "b"), (2, None), (None, "c")], "key int, name string"
    )
    assert_same_rows(
        lookup_with_default(fact_df, lookup_df, "key", "name"),
        [(1, "b"), (2, None), (3, "Unknown"), (None, "Unknown")],
    )


def test_count_listed_codes_ignores_duplicates(any_spark):
    df = make_df(any_spark, [("1 1 2 9",), ("9  9",), ("",), (None,)], "mocodes string")
    lookup_df = make_df(any_spark, [("1",), ("1",), ("2",), ("",)], "mo_code string")
    assert_same_rows(
        count_listed_codes(df, lookup_df, "n"),
        [("1 1 2 9", 2), ("9  9", 0), ("", 0), (None, 0)],
    )


def test_union_all_is_positional_and_rejects_type_mismatch(spark):
    first_df = make_df(spark, [(1, "a")], "`AREA ` int, name string")
    union_df = union_all(first_df, make_df(spark, [(1, "a")], "AREA int, other string"))
    assert (union_df.columns, collect_rows(union_df)) == (
        ["AREA ", "name"],
        [(1, "a"), (1, "a")],
    )
    with pytest.raises(ValueError, match="types differ"):
        union_all(first_df, make_df(spark, [("a", 1)], "name string, area int"))


def test_python_rule_receives_ints_and_none(spark):
    ages_df = make_df(spark, [(1,), (1,), (None,)], "age int")
    assert_same_rows(
        count_by_rule(ages_df, "age", lambda age: repr(age)), [("1", 2), ("None", 1)]
    )


def test_row_numbers_follow_sort_order_when_ties_span_partitions(large_data_spark):
    numbered_df = add_row_numbers(
        skewed_rows(large_data_spark).drop("id"), ["key"], "row_no"
    )
    keys, row_numbers = zip(*collect_rows(numbered_df))
    assert row_numbers == tuple(range(1, 3001))
    assert list(keys) == sorted(keys, key=lambda key: -1 if key is None else key)
    assert len(count_rows_by_partition(numbered_df.filter("key = 0"))) > 1


def test_sliced_scan_matches_window_functions(large_data_spark):
    df = skewed_rows(large_data_spark)
    sparse_id = when(col("id") % 1500 == 21, col("id"))
    groups = OrderedGroups(["key"], ["id"])
    sliced_df = groups.slice_hot(df)
    assert len(count_rows_by_partition(sliced_df.filter("key = 0"))) > 1

    actual_df = groups.scan(
        sliced_df,
        total=RunningSum(col("id")),
        last=PreviousNonNull(sparse_id),
        next=NextValue(col("id")),
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "id",
        F.sum("id").over(window),
        last(sparse_id, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lead("id").over(window),
    )
    assert_same_rows(
        actual_df.select("id", "total", "last", "next"), collect_rows(expected_df)
    )


def test_connected_components_of_long_chain_star_and_clique(any_spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-(2**50), 2**50), 700)
    chain = nodes[:400]
    star = sorted(nodes[400:690])
    clique = nodes[690:]
    edges = [
        *pairwise(chain),
        *((star[-1], node) for node in star),
        *combinations(clique, 2),
    ]
    edges += edges[:50] + [(7, 7)]
    rng.shuffle(edges)
    assert_same_rows(
        connected_components(make_df(any_spark, edges, "a bigint, b bigint")),
        [
            (node, min(component))
            for component in (chain, star, clique)
            for node in component
        ],
    )


def test_nearby_join_returns_each_pair_within_radius_once(any_spark):
    rng = random.Random(2)
    points = [
        point for region in REGIONS for point in generate_points(rng, region, 0.01, 120)
    ]
    rows = [(i, i % 2, *point) for i, point in enumerate(points + points[:9])]
    points_df = make_df(any_spark, rows, "a int, kind int, lat double, lon double")
    pairs_df = join_nearby(
        points_df, points_df.withColumnRenamed("a", "b"), ["kind"], 0.3
    )
    assert_same_rows(
        pairs_df.select("a", "b"),
        [
            (a[0], b[0])
            for a in rows
            for b in rows
            if a[1] == b[1] and great_circle_km(*a[2:], *b[2:]) <= 0.3
        ],
    )


def test_join_nearest_returns_closest_site_and_breaks_ties_by_preference(any_spark):
    rng = random.Random(3)
    coords = [
        coord
        for region in REGIONS[:3]
        for coord in generate_points(rng, region, 0.004, 8)
    ]
    sites = [
        (name, *coord)
        for name, coord in enumerate(coords + coords[:5])
        if coord[0] < 90
    ]
    points = [
        point for region in REGIONS for point in generate_points(rng, region, 0.05, 60)
    ]
    sites_df = make_df(
        any_spark, sites, "name int, station_lat double, station_lon double"
    )
    points_df = make_df(any_spark, points, "lat double, lon double")
    nearest_df = SiteIndex(sites_df, [desc("name")]).join_nearest(points_df)
    assert_same_rows(
        nearest_df.select("lat", "lon", "name"),
        [
            (*p, min(sites, key=lambda s: (great_circle_km(*p, *s[1:]), -s[0]))[0])
            for p in points
        ],
    )


@pytest.mark.parametrize("preference", [asc, desc])
def test_equidistant_point_is_assigned_to_preferred_site(any_spark, preference):
    sites = [(41.5, 9.75), (41.5, 10.25)]
    points = [(41.3 + n / 100, 10.0) for n in range(40)]
    sites_df = make_df(any_spark, sites, "station_lat double, station_lon double")
    equidistant_df = make_df(any_spark, points, "lat double, lon double")
    nearest_df = SiteIndex(sites_df, [preference("station_lon")]).with_nearest(
        equidistant_df
    )
    assert collect_rows(nearest_df.select("site_no")) == [(1,)] * 40


def test_geometric_median_is_within_tolerance_on_edge_cases(any_spark):
    rng = random.Random(4)
    point_sets = [
        *(generate_points(rng, region, 0.1, 300) for region in REGIONS),
        [(41.6, -101.4)],
        [(41.6, -101.4)] * 501 + [(41.9, -101.1)] * 499,
        [(41.6, -101.4)] * 150 + generate_points(rng, (41.65, -101.4), 0.05, 300),
        generate_points(rng, (41.6, -101.4), 0.002, 80)
        + generate_points(rng, (41.8, -101.2), 0.002, 80),
        [(41.6 + step / 1000, -101.4) for step in range(200)],
        generate_points(rng, (41.6, -101.4), 0.00001, 50) + [(41.99, -101.4)],
    ]
    points = [
        (key, *point) for key, point_set in enumerate(point_sets) for point in point_set
    ]
    initial_centres = [
        (key, *point_set[-1]) for key, point_set in enumerate(point_sets)
    ]
    medians = compute_geometric_medians(
        make_df(any_spark, points, "key bigint, lat double, lon double"),
        make_df(
            any_spark,
            initial_centres,
            "key bigint, centre_lat double, centre_lon double",
        ),
        "key",
    ).collect()
    assert sorted(row.key for row in medians) == list(range(len(point_sets)))
    for row in medians:
        point_set = point_sets[row.key]
        assert row.points == len(point_set)
        assert row.start_km == pytest.approx(
            mean_km(point_set, *point_set[-1]), abs=1e-6
        )
        centre = (row.centre_lat, row.centre_lon)
        assert row.mean_km == pytest.approx(mean_km(point_set, *centre), abs=1e-6)
        assert row.mean_km <= min_mean_distance_km(point_set) * 1.001 + 0.001


def test_frequent_itemsets_respect_max_size_for_large_repeated_basket(any_spark):
    baskets = [
        ([f"{code:02}" for code in range(30)], 5),
        (["01", "02", "99"], 3),
        (["02", "99"], 2),
    ]
    support_counts = Counter()
    for codes, incident_count in baskets:
        for size in (1, 2, 3):
            support_counts.update(
                dict.fromkeys(combinations(codes, size), incident_count)
            )
    assert_same_rows(
        find_frequent_itemsets(
            make_df(any_spark, baskets, "codes array<string>, incidents bigint"), 5, 3
        ),
        [
            (" ".join(codes), n, len(codes))
            for codes, n in support_counts.items()
            if n >= 5
        ],
    )


@pytest.mark.parametrize(
    ("sizes", "vocabulary", "threshold"),
    [
        (range(3, 11), 30, 0.6),
        *((range(7, 60), 500, threshold) for threshold in (0.4, 0.6, 0.8)),
    ],
)
def test_similar_sets_match_brute_force_across_sizes_and_thresholds(
    any_spark, sizes, vocabulary, threshold
):
    rng = random.Random(5)
    sets = []
    for _ in range(150):
        size = rng.choice(sizes)
        codes = rng.sample([f"{code:04}" for code in range(vocabulary)], 2 * size)
        shift = rng.choice([0, 1, size // 4, size // 4, size // 4 + 1, size])
        sets += [
            set(codes[:size]),
            set(codes[shift : shift + size - rng.choice([0, 0, 1, 3])]),
        ]
    sets = dict(enumerate(sets + sets[:1] * 20))
    check_similar_sets(
        collect_similar_sets(any_spark, sets, threshold), sets, threshold
    )


def collect_similar_sets(spark, sets, threshold):
    rows = [(set_id, sorted(codes)) for set_id, codes in sets.items()]
    sets_df = make_df(spark, rows, "id bigint, codes array<string>")
    return collect_rows(match_similar_sets(sets_df, Fraction(str(threshold)), 5))


def test_large_buckets_of_overlapping_dissimilar_sets_are_split(spark):
    rng = random.Random(6)
    codes = [f"{code:04}" for code in range(200)]
    small_sets = [set(rng.sample(codes[:28], rng.randint(5, 9))) for _ in range(2500)]
    large_sets = [set(codes[100:150] + rng.sample(codes[:100], 8)) for _ in range(150)]
    sets = dict(enumerate(small_sets + large_sets))
    check_similar_sets(collect_similar_sets(spark, sets, 0.85), sets, 0.85)


@pytest.mark.parametrize("crowd", [48, 49])
def test_lowest_id_set_in_large_bucket_is_matched(any_spark, crowd):
    similar_sets = [{f"rare{n}", *"abcd"} for n in range(crowd)]
    dissimilar_sets = [{*"df", f"u{n}", f"v{n}", f"w{n}"} for n in range(60)]
    sets = dict(enumerate([set("zabcf"), *similar_sets, *dissimilar_sets]))
    check_similar_sets(collect_similar_sets(any_spark, sets, 0.6), sets)


def test_dissimilar_pairs_are_pruned_before_exact_comparison(spark, monkeypatch):
    def spy_with_required(pairs_df, **columns):
        pair_counts.append(pairs_df.count())
        return with_required(pairs_df, **columns)

    rng = random.Random(7)
    codes = [f"{code:04}" for code in range(600)]
    pair_counts = []
    code_lists = [rng.sample(codes, rng.choice([8, 8, 8, 40])) for _ in range(500)]
    # Add copies with a quarter of the codes replaced, so their similarity equals the threshold.
    for original in code_lists[:20]:
        quarter = len(original) // 4
        code_lists.append(
            original[quarter:] + rng.sample(sorted({*codes} - {*original}), quarter)
        )
    sets = dict(enumerate(map(set, code_lists)))
    monkeypatch.setattr(
        "blotter.operators.similar_sets.with_required", spy_with_required
    )
    check_similar_sets(collect_similar_sets(spark, sets, 0.6), sets)
    assert sum(pair_counts) < len(sets)


def roundtrip_single_file(spark, path, row_count, key):
    spark.range(row_count, numPartitions=1).select(
        key.alias("key"), xxhash64("id")
    ).write.parquet(path)
    return spark.read.parquet(path).toDF("key", path[-1])


def test_salted_join_distributes_hot_key_from_single_file(spark, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    fact_df = roundtrip_single_file(session, out_dir, 300_000, lit(7))
    joined_df = join_salted(
        fact_df, session.range(9).toDF("key").hint("merge"), ["key"]
    ).checkpoint()
    assert max(count_rows_by_partition(joined_df).values()) < 100_000


@pytest.mark.parametrize("other_rows", [0, 300_000])
def test_skew_join_distributes_key_skewed_only_in_join_output(
    spark, out_dir, other_rows
):
    key = greatest(col("id") - 2999, lit(0))
    left, right = (
        roundtrip_single_file(spark, out_dir + suffix, 3000 + other_rows, key)
        for suffix in "ab"
    )
    joined_df = join_skewed(left, right, ["key"]).select(
        "key", spark_partition_id().alias("task")
    )
    row_counts = [
        n
        for _, n in collect_rows(
            joined_df.groupBy("task").agg(count_if(joined_df.key == 0))
        )
    ]
    assert sum(row_counts) == 9_000_000 and max(row_counts) < 8_000_000


def test_large_repeated_basket_is_expanded_once_per_size_across_partitions(
    spark, monkeypatch
):
    def spy_choose_next_code(df):
        partition_counts.append(len(count_rows_by_partition(df)))
        return choose_next_code(df)

    partition_counts = []
    monkeypatch.setattr(
        "blotter.operators.itemsets.choose_next_code", spy_choose_next_code
    )
    baskets = [([f"{code:02}" for code in range(30)], 5), (["00", "rare"], 1)]
    itemsets_df = find_frequent_itemsets(
        make_df(spark, baskets, "codes array<string>, incidents bigint"), 5, 4
    )
    assert itemsets_df.count() == 30 + 435 + 4060 + 27_405
    assert len(partition_counts) == 4 and min(partition_counts[1:]) > 1


def test_geometric_median_terminates_with_zero_tolerance(spark):
    points = generate_points(random.Random(7), REGIONS[0], 0.1, 20)
    points_df = make_df(
        spark, [(0, *point) for point in points], "key bigint, lat double, lon double"
    )
    initial_centres_df = points_df.limit(1).toDF("key", "centre_lat", "centre_lon")
    (median,) = compute_geometric_medians(
        points_df, initial_centres_df, "key", 0, 0
    ).collect()
    assert median.mean_km == pytest.approx(min_mean_distance_km(points), rel=1e-5)
