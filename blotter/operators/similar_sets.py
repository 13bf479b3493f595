"""Set-similarity self-join: find one Jaccard match per set of codes, with no false negatives.

The algorithm is a recursive prefix filter. Codes are sorted by ascending frequency. Similar sets
differ in few codes, so their first shared codes are near the start of both. Sets are bucketed by
each code that could be the first they share with a match, then within a bucket by each that could
be the second, and so on. The bucket key is the `file` column.

A set is a probe (`seeking`) until its first match. In each bucket, probes are compared with the
smallest set, which needs the least overlap, and that set is compared with all the others. A probe
therefore has a match by the time a bucket's prefix covers its whole overlap with a similar set. A
bucket is split further only while it has many probes; otherwise they are compared with all of its
members.

Each code flips one bit of its set's signature. The Hamming distance between two signatures is at
most the size of the sets' symmetric difference, which prunes most pairs before comparing codes.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from blotter.operators.columns import union_all, with_required
from blotter.operators.joins import join_lookup
from blotter.operators.ordered import add_row_numbers
from blotter.operators.skew import use_all_cores
from blotter.sources.storage import materialize, release_materialized

_MAX_BUCKET_PROBES = 48

_SIGNATURE_COLUMNS = ("low_bits", "high_bits")
_SET_COLUMNS = ("size", "id", "codes", *_SIGNATURE_COLUMNS)

# A code shared by more than this fraction of a bucket's probes does not split it effectively.
_NO_SPLIT_RATIO = 0.9


def match_similar_sets(
    sets: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Match each set to a similar one, returning `id`, `size`, `match_id` and `similarity`.

    Input rows need a unique `id` and sorted `codes`. Sets with fewer than `min_size` codes, and
    those without a match, are excluded.
    """
    sets = materialize(
        sets.withColumn("size", F.size("codes")).filter(col("size") >= min_size)
    )
    distinct = materialize(
        sets.groupBy("codes", "size").agg(
            F.min("id").alias("id"), F.max("id").alias("last_id")
        )
    )
    duplicates = distinct.filter("id < last_id").select(
        "codes", col("id").alias("first_id"), "last_id"
    )
    duplicate_id = when(col("id") == col("first_id"), col("last_id"))
    exact_matches = join_lookup(sets, duplicates, ["codes"]).select(
        "id",
        "size",
        coalesce(duplicate_id, "first_id").alias("match_id"),
        lit(1.0).alias("similarity"),
    )

    entries = _encode_by_frequency(
        distinct.withColumn("seeking", col("id") == col("last_id"))
    )
    initial_state = {
        "file": 0,
        "common": 0,
        "passed": 0,
        "smallest_size": min_size,
        "seekers": 2**62,
    }
    entries = entries.withColumns(
        {name: lit(value) for name, value in initial_state.items()}
    )
    matches, levels = [exact_matches], []
    while True:
        levels.append(_bucket_by_next_code(entries, threshold))
        matches.append(materialize(_find_best_matches(levels[-1], threshold)))
        pending = levels[-1].filter("NOT settled")
        if pending.isEmpty():
            release_materialized(*levels)
            return union_all(*matches)
        new_matches = matches[-1].select("id", "match_id")
        entries = join_lookup(pending, new_matches, ["id"], "left").withColumn(
            "seeking", col("seeking") & col("match_id").isNull()
        )


def _encode_by_frequency(sets: DataFrame) -> DataFrame:
    """Replace each code with its frequency rank, rarest first, and add each set's bit signature."""
    exploded = sets.select("id", "size", "seeking", explode("codes").alias("code"))
    ranks = add_row_numbers(
        materialize(exploded.groupBy("code").count()), ["count", "code"], "rank"
    )
    ranks = materialize(ranks.select("code", col("rank").cast("int")))
    bit = expr("shiftleft(1L, rank % 64)")
    word = expr("rank div 64") % len(_SIGNATURE_COLUMNS)
    signature = (
        bit_xor(when(word == index, bit).otherwise(0)).alias(name)
        for index, name in enumerate(_SIGNATURE_COLUMNS)
    )
    return materialize(
        join_lookup(exploded, ranks, ["code"])
        .groupBy("id", "size", "seeking")
        .agg(sort_array(collect_list("rank")).alias("codes"), *signature)
    )


def _ceil_fraction(fraction: Fraction, value: Column) -> Column:
    return ceil(
        value.cast("decimal(10)") * fraction.numerator / fraction.denominator
    ).cast("int")


def _bucket_by_next_code(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Bucket each entry by every code that could be the next one it shares with a match.

    `passed` counts the codes an entry has consumed, and `common` counts those in its bucket's
    prefix. Only buckets with a probe and at least one other set are kept.
    """
    size = col("size")
    min_match_size = greatest("smallest_size", _ceil_fraction(threshold, size))
    min_overlap = _ceil_fraction(threshold / (1 + threshold), size + min_match_size)
    last_index = size - greatest(min_overlap - col("common"), lit(1))
    entries = (
        use_all_cores(entries.filter(col("passed") <= last_index))
        .withColumn("choice", explode(sequence("passed", last_index)))
        .select(
            *(*_SET_COLUMNS, "seeking"),
            xxhash64("file", get("codes", "choice")).alias("file"),
            (col("common") + 1).alias("common"),
            (col("choice") + 1).alias("passed"),
            col("seekers").alias("seekers_before"),
        )
    )
    probe_count = count_if("seeking")
    # Splitting long sets that keep sharing a bucket would create more buckets than there are pairs.
    is_split_ineffective = (probe_count > _NO_SPLIT_RATIO * F.max("seekers_before")) & (
        F.max(size - col("passed")) > log2(probe_count)
    )
    buckets = materialize(
        entries.groupBy("file")
        .agg(
            when(count("*") > 1, probe_count).alias("seekers"),
            F.min("size").alias("smallest_size"),
            ((probe_count <= _MAX_BUCKET_PROBES) | is_split_ineffective).alias(
                "settled"
            ),
        )
        .filter("seekers > 0")
    )
    return materialize(join_lookup(entries.drop("seekers_before"), buckets, ["file"]))


def _find_best_matches(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Find each probe's best match. Buckets not `settled` only pair with their smallest set."""
    probes = entries.filter("seeking").select("file", "settled", *_SET_COLUMNS)
    member = struct(*_SET_COLUMNS, "seeking")
    members = entries.select("file", "settled", member.alias("other"))
    smallest = materialize(
        entries.filter("NOT settled AND size = smallest_size")
        .groupBy("file")
        .agg(F.min(member).alias("other"))
    )
    smallest_probes = (
        smallest.filter("other.seeking").select("file", "other.*").drop("seeking")
    )
    to_smallest = join_lookup(probes.filter("NOT settled"), smallest, ["file"])
    from_smallest = join_lookup(
        members.filter("NOT settled"), smallest_probes, ["file"]
    )
    pairs = to_smallest.unionByName(from_smallest).unionByName(
        join_lookup(
            use_all_cores(members.filter("settled")),
            probes.filter("settled"),
            ["file", "settled"],
        )
    )
    sizes = col("size"), col("other.size")
    size_filter = least(*sizes) / greatest(*sizes) >= float(threshold)
    hamming_distance = sum(
        bit_count(col(n).bitwiseXOR(col(f"other.{n}"))) for n in _SIGNATURE_COLUMNS
    )
    signature_filter = (sum(sizes) - hamming_distance) / (
        sum(sizes) + hamming_distance
    ) >= float(threshold)
    pairs = pairs.filter(
        signature_filter & size_filter & (col("id") != col("other.id"))
    )
    overlap = F.size(array_intersect("codes", "other.codes"))
    similarity = overlap / (sum(sizes) - overlap)
    best = F.max(struct("similarity", col("other.id").alias("match_id")))
    return (
        with_required(pairs, similarity=similarity)
        .filter(col("similarity") >= float(threshold))
        .groupBy("id", "size")
        .agg(best["match_id"].alias("match_id"), best["similarity"].alias("similarity"))
    )
