"""Cluster sketched documents by set similarity without enumerating every pair in a cluster.

1. Sketch registers are banded into LSH buckets. Each document is compared with the smallest set
   (the pivot) in each of its buckets, which merges even a huge cluster in linear time.
2. In buckets that still contain several clusters, all cross-cluster pairs are screened by joint
   likelihood in bounded-size tiles, and the resulting candidate pairs are verified.
3. Screening is quadratic, so a hot bucket (e.g. from a widely quoted passage) is first split by
   an exact prefix filter on its documents' rarest shingles. Nothing is capped or dropped.

Verification rereads the full texts and emits a spanning forest of the confirmed links.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from blotter.llm.batches import (
    as_lists,
    get_lengths,
    map_column,
    sizes_to_offsets,
    bind_group_function,
    chunk_ranges,
)
from blotter.llm.set_sketch import JointLikelihood
from blotter.llm.shingles import hash_shingles
from blotter.operators.components import connected_components
from blotter.operators.joins import join_lookup, join_salted
from blotter.sources.storage import materialize, release_materialized

# Four registers make one 64-bit band.
_BAND_REGISTERS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative rate for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their shingle sets
    (`shingle_words` words per shingle) is at least `threshold`. Banding and screening each miss
    at most `miss_rate` of the pairs exactly at the threshold, and far fewer of those above it.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not (
            0 < self.threshold < 1 and 0 < self.miss_rate < 1 and self.shingle_words > 0
        ):
            raise ValueError(f"{self} is out of range")

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**_BAND_REGISTERS))
        )

    @cached_property
    def registers(self) -> int:
        return self.bands * _BAND_REGISTERS

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def least_equal_registers(self) -> float:
        """Minimum matching registers needed to pass the likelihood test (Hoeffding's bound)."""
        margin = math.sqrt(-self.registers * math.log(self.miss_rate) / 2)
        return self.registers * self.threshold - margin

    def holds_for(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sorted sets meets the threshold."""
        overlap = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        numerator, denominator = self.exact_threshold.as_integer_ratio()
        return denominator * int(overlap) >= numerator * (
            len(left) + len(right) - int(overlap)
        )


class LinkSearch:
    """A single similarity search. Intermediate tables stay in shared storage until it finishes."""

    def __init__(self, similarity: SimilarityConfig, tile_docs: int, crowd_docs: int):
        self._similarity = similarity
        self._tile_docs = tile_docs
        self._crowd_docs = crowd_docs
        self._steps: list[DataFrame] = []

    def components(self, sketches: DataFrame, texts: DataFrame) -> DataFrame:
        """Return `node` and `component` for each linked document.

        Expects `sketches` with columns (id, size, bands) and `texts` with columns (id, text).
        """
        members = self._shared_buckets(sketches)
        candidate_ids = self._store(members.select("id").distinct())
        sketches = sketches.select("id", "size", "bands")
        sketches = self._store(join_lookup(sketches, candidate_ids, ["id"], "semi"))
        texts = self._store(
            join_lookup(texts, candidate_ids, ["id"], "semi").distinct()
        )

        pivot_components = connected_components(
            self._verify(self._pivot_trials(members, sketches), texts)
        )
        labelled = join_lookup(
            members, pivot_components.toDF("id", "label"), ["id"], "left"
        )
        labelled = labelled.select(
            "bucket", "id", coalesce("label", "id").alias("label")
        )
        unresolved = self._unsettled_circles(labelled)
        hot_bucket_docs = unresolved.filter("crowded").select("id", "label")
        if not hot_bucket_docs.isEmpty():
            rebucketed = self._unsettled_circles(
                self._prefix_buckets(hot_bucket_docs.distinct(), texts)
            )
            unresolved = unresolved.filter("NOT crowded").union(rebucketed)
        links = self._store(self._verify(self._screen(unresolved, sketches), texts))
        components = connected_components(links.union(pivot_components))
        release_materialized(*self._steps)
        return components

    def _store(self, df: DataFrame) -> DataFrame:
        self._steps.append(materialize(df))
        return self._steps[-1]

    def _shared_buckets(self, sketches: DataFrame) -> DataFrame:
        """Return the members of buckets with multiple documents, each with its bucket's `pivot`."""
        banded = sketches.select(
            "id", "size", posexplode("bands").alias("band", "value")
        )
        banded = banded.select(xxhash64("band", "value").alias("bucket"), "id", "size")
        # The smallest set has the fewest extra shingles, so it is closest to most bucket members.
        rank = shiftleft("size", 32) + shiftrightunsigned(xxhash64("id"), 32)
        pivots = banded.groupBy("bucket").agg(
            min_by("id", rank).alias("pivot"), count("*").alias("n")
        )
        pivots = self._store(pivots.filter("n > 1").drop("n"))
        return self._store(join_lookup(banded.drop("size"), pivots, ["bucket"]))

    def _pivot_trials(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Select up to two candidate pivots per document for verification.

        These are the pivot with the highest estimated similarity and the lowest-id pivot whose
        estimate meets the threshold. Most documents in a large cluster share the latter, which
        connects the components that form around individual pivots.
        """
        pairs = self._store(
            members.filter("id != pivot").select("id", "pivot").distinct()
        )
        pivots = sketches.toDF("pivot", "pivot_size", "pivot_bands")
        likely_pivot = when(col("estimate") >= self._similarity.threshold, col("pivot"))
        selected_pivots = array(
            F.max(struct("estimate", "pivot"))["pivot"], F.min(likely_pivot)
        )
        candidates = self._store(
            join_lookup(pairs, pivots, ["pivot"])
            .join(sketches, "id")
            .mapInArrow(
                partial(_estimate_similarity, self._similarity),
                "id long, pivot long, estimate double",
            )
            .groupBy("id")
            .agg(array_distinct(array_compact(selected_pivots)).alias("partners"))
        )
        num_tiles = math.ceil(candidates.count() / self._tile_docs) or 1
        candidates = candidates.select(
            pmod(xxhash64("id"), lit(num_tiles)).alias("tile"), "id", "partners"
        )
        return (
            candidates.union(candidates.select("tile", explode("partners"), lit(None)))
            .groupBy("tile", "id")
            .agg(F.min("id").alias("label"), F.max("partners").alias("partners"))
        )

    def _unsettled_circles(self, members: DataFrame) -> DataFrame:
        """Return the members of multi-label buckets, keyed by `circle` (the bucket's lowest id).

        Similar documents collide in many buckets; this key deduplicates most of those collisions.
        """
        has_multiple_labels = F.min("label") < F.max("label")
        buckets = members.groupBy("bucket").agg(
            when(has_multiple_labels, F.min("id")).alias("circle"),
            (count("*") > self._crowd_docs).alias("crowded"),
        )
        unresolved = join_lookup(members, self._store(buckets.dropna()), ["bucket"])
        return self._store(
            unresolved.select("circle", "id", "label", "crowded").distinct()
        )

    def _prefix_buckets(
        self, hot_bucket_docs: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Bucket documents by each of their rarest shingles (prefix filtering).

        Similar sets differ in so few shingles that their prefixes must overlap.
        """
        shingle_words = self._similarity.shingle_words
        shingle_sets = map_column(
            texts.join(hot_bucket_docs, "id"),
            "text",
            lambda values: [_to_signed_lists(*hash_shingles(values, shingle_words))],
            "shingles array<bigint>",
        )
        shingles = self._store(shingle_sets).select(
            "id",
            "label",
            size("shingles").alias("size"),
            explode("shingles").alias("bucket"),
        )
        shingle_counts = self._store(
            shingles.groupBy("bucket").count().filter("count > 1")
        )
        # Rank by descending frequency so that shingles occurring only once can be omitted.
        frequency_window = Window.partitionBy("id").orderBy(desc("count"), "bucket")
        numerator, denominator = self._similarity.exact_threshold.as_integer_ratio()
        return self._store(
            join_lookup(shingles, shingle_counts, ["bucket"])
            .withColumn(
                "place", row_number().over(frequency_window).cast("decimal(19)")
            )
            .filter(
                col("place") * denominator
                >= col("size").cast("decimal(19)") * numerator
            )
            .select("bucket", "id", "label")
        )

    def _screen(self, unresolved: DataFrame, sketches: DataFrame) -> DataFrame:
        """Split each `circle` group into blocks and screen every block pair for candidates.

        Pairs within the group's largest cluster are skipped.
        """
        block_size = self._tile_docs
        largest_cluster = F.max(struct("count", "label"))
        main_size = when(
            largest_cluster["count"] > block_size, largest_cluster["count"]
        ).otherwise(0)
        block_counts = (
            unresolved.groupBy("circle", "label")
            .count()
            .groupBy("circle")
            .agg(
                when(main_size > 0, largest_cluster["label"]).alias("main_label"),
                ceil(main_size / block_size).alias("main_blocks"),
                ceil((F.sum("count") - main_size) / block_size).alias("mixed_blocks"),
            )
        )
        in_main = col("label") == col("main_label")
        main_blocks = col("main_blocks")
        mixed_blocks = col("mixed_blocks")
        id_hash = xxhash64("id")
        block = when(in_main, mixed_blocks + pmod(id_hash, main_blocks)).otherwise(
            pmod(id_hash, mixed_blocks)
        )
        other_blocks = sequence(
            lit(0),
            when(in_main, mixed_blocks).otherwise(mixed_blocks + main_blocks) - 1,
        )
        tile = xxhash64("circle", least("block", "other"), greatest("block", "other"))
        return (
            join_lookup(unresolved, self._store(block_counts), ["circle"])
            .select(
                "circle",
                "id",
                "label",
                block.alias("block"),
                explode(other_blocks).alias("other"),
            )
            .select(tile.alias("tile"), "id", "label", expr("block - other AS side"))
            .join(sketches, "id")
            .groupBy("tile")
            .applyInArrow(
                bind_group_function(_find_tile_candidates, self._similarity),
                "tile long, id long, label long, partners array<long>",
            )
        )

    def _verify(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify candidates against their full texts and return the confirmed links between labels.

        `candidates` has columns (tile, id, label, partners), with partners in the same tile.
        """
        # Salt the join: a huge cluster's pivot is needed in every tile, which makes it a hot key.
        return (
            join_salted(self._store(candidates), texts, ["id"])
            .groupBy("tile")
            .applyInArrow(
                bind_group_function(_verify_tile, self._similarity),
                "left long, right long",
            )
        )


def _to_signed_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return as_lists(values.view(np.int64), offsets)


def _bands_to_registers(bands: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(bands).to_numpy().view(np.uint16).reshape(len(bands), -1)


def _estimate_similarity(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["size"].to_numpy(), batch["pivot_size"].to_numpy()
        likelihood = JointLikelihood(
            _bands_to_registers(batch["bands"]),
            _bands_to_registers(batch["pivot_bands"]),
            *sizes,
        )
        estimates = batch.select(["id", "pivot"]).append_column(
            "estimate", pa.array(likelihood.estimate)
        )
        yield estimates.filter(
            likelihood.may_reach(similarity.threshold, similarity.miss_rate)
        )


def _find_tile_candidates(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return a tile's documents that may match one with a different label, with those partners."""
    ids, labels, sides, sizes = (
        tile[name].to_numpy() for name in ("id", "label", "side", "size")
    )
    registers = _bands_to_registers(tile["bands"])
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    match_counts = (registers[left, None] == registers[right]).sum(
        axis=2, dtype=np.uint16
    )
    row, column = np.nonzero(match_counts >= similarity.least_equal_registers)
    left, right = left[row], right[column]
    needs_check = (labels[left] != labels[right]) & ((sides[left] < 0) | (left < right))
    left = left[needs_check]
    right = right[needs_check]
    if left.size:
        likelihood = JointLikelihood(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        is_candidate = likelihood.may_reach(similarity.threshold, similarity.miss_rate)
        left = left[is_candidate]
        right = right[is_candidate]
    partners = as_lists(
        ids[right], sizes_to_offsets(np.bincount(left, minlength=len(tile)))
    )
    candidates = tile.select(["tile", "id", "label"]).append_column(
        "partners", partners
    )
    return candidates.take(np.union1d(left, right))


def _verify_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    shingle_sets = []
    for start, stop in chunk_ranges(get_lengths(tile["text"])):
        texts = tile["text"][start:stop].combine_chunks()
        shingles, offsets = hash_shingles(texts, similarity.shingle_words)
        shingle_sets += np.split(shingles, offsets[1:-1])
    rows_by_id = defaultdict(list)
    for row, doc_id in enumerate(tile["id"].to_pylist()):
        rows_by_id[doc_id].append(row)

    labels = tile["label"].to_numpy()
    components = labels.copy()
    for row, partners in enumerate(tile["partners"].to_pylist()):
        for other in (
            other for partner in partners or () for other in rows_by_id[partner]
        ):
            if components[row] != components[other] and similarity.holds_for(
                shingle_sets[row], shingle_sets[other]
            ):
                components[components == components[row]] = components[other]
    left, right = np.unique(
        np.stack([labels, components])[:, labels != components], axis=1
    )
    return pa.table({"left": left, "right": right})
