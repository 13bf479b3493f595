"""Near-duplicate detection with SetSketch LSH banding, verified against the full shingle sets.

All documents are sketched in one pass, and those with identical shingle sets are deduplicated.
`link_search` then finds the links between the distinct sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when, xxhash64
from xxhash import xxh3_128_digest

from blotter.llm.batches import as_lists, map_column
from blotter.llm.link_search import LinkSearch, SimilarityConfig
from blotter.llm.set_sketch import build_sketches
from blotter.llm.shingles import hash_shingles
from blotter.operators.joins import join_lookup
from blotter.sources.storage import materialize, release_materialized

_SKETCH_SCHEMA = "size bigint, digest binary, bands array<bigint>"

_TILE_DOCS = 256
_HOT_BUCKET_DOCS = 4096


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_docs: int = _TILE_DOCS,
    crowd_docs: int = _HOT_BUCKET_DOCS,
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Returns each row's id, `n_shingles`, `component_id` (the lowest id in its group) and `kept`
    (whether the row has that id). Each task compares two blocks of about `tile_docs` documents,
    and buckets larger than `crowd_docs` are split first; neither setting affects recall.

    Null, empty or blank texts have no shingles. They match nothing and are kept, as are rows with
    a null id. Long texts are not truncated. Duplicate rows all get the same result, while
    different texts that share an id are evaluated independently. Other columns are ignored, and
    empty input returns no rows.
    """
    search = LinkSearch(similarity, tile_docs, crowd_docs)
    return _label_duplicates(docs, id_col, text_col, similarity, search).select(
        col("id").alias(id_col), col("size").alias("n_shingles"), "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by `find_near_duplicates`.

    The row with the lowest id is kept. Ties are broken by a hash of the text.
    """
    search = LinkSearch(similarity, _TILE_DOCS, _HOT_BUCKET_DOCS)
    labelled = _label_duplicates(docs, id_col, text_col, similarity, search)
    flagged_ids = materialize(
        labelled.groupBy("id")
        .agg(F.max("kept").alias("kept"), count("*").alias("rows"))
        .filter("id IS NOT NULL AND (NOT kept OR rows > 1)")
    )
    unique_docs = join_lookup(
        docs, flagged_ids.select("id").toDF(id_col), [id_col], "anti"
    )
    repeated_ids = flagged_ids.filter("kept").select("id")
    if repeated_ids.isEmpty():
        return unique_docs.to(docs.schema)

    # Make the temporary name longer than any input column name to avoid collisions.
    variant_col = f"{'_' * max(map(len, docs.columns))}variant"
    representatives = materialize(
        join_lookup(labelled.filter("kept"), repeated_ids, ["id"], "semi")
        .groupBy("id", "label")
        .agg(F.min("variant"))
        .drop("label")
        .toDF(id_col, variant_col)
    )
    hashed_docs = docs.withColumn(variant_col, _variant_hash(id_col, text_col))
    deduplicated = join_lookup(
        hashed_docs, representatives, representatives.columns, "semi"
    ).dropDuplicates(representatives.columns)
    return unique_docs.unionByName(deduplicated.drop(variant_col)).to(docs.schema)


def _variant_hash(id_col: str, text_col: str) -> Column:
    """Return a hash that distinguishes different texts with the same id."""
    return xxhash64(col(id_col).cast("bigint"), text_col)


def _label_duplicates(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    similarity: SimilarityConfig,
    search: LinkSearch,
) -> DataFrame:
    """Return each row's `id`, `variant`, `size`, group `label`, `component_id` and `kept` flag."""
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), col(text_col).alias("text")
    )
    texts = texts.withColumn("variant", _variant_hash("id", "text"))
    sketches = materialize(
        map_column(texts, "text", partial(_sketch_texts, similarity), _SKETCH_SCHEMA)
    )
    groups = _find_duplicate_groups(sketches.filter("id IS NOT NULL"), texts, search)
    component_id = when(col("id").isNotNull(), coalesce("first_id", "id"))
    return join_lookup(sketches.drop("bands"), groups, ["digest"], "left").select(
        *("id", "variant", "size"),
        coalesce("label", "variant").alias("label"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _find_duplicate_groups(
    sketches: DataFrame, texts: DataFrame, search: LinkSearch
) -> DataFrame:
    """Return the group `label` and `first_id` for each `digest` with exact or near duplicates."""
    ambiguous_ids = materialize(
        sketches.groupBy("id")
        .agg((F.min("variant") < F.max("variant")).alias("ambiguous"))
        .filter("ambiguous")
    )
    # Use the document id as the node id, or the variant hash if different texts share that id.
    node_id = col("id")
    if not ambiguous_ids.isEmpty():
        sketches = join_lookup(sketches, ambiguous_ids, ["id"], "left")
        texts = join_lookup(texts, ambiguous_ids, ["id"], "left")
        node_id = when(col("ambiguous"), col("variant")).otherwise(node_id)
    distinct_sketches = materialize(
        sketches.filter("size > 0")
        .groupBy("digest", "size", "bands")
        .agg(
            F.min(node_id).alias("id"),
            F.min("id").alias("first_id"),
            count("*").alias("copies"),
        )
    )
    components = search.components(
        distinct_sketches, texts.select(node_id.alias("id"), "text")
    )
    labelled = materialize(
        distinct_sketches.join(components.withColumnRenamed("node", "id"), "id", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select("digest", coalesce("component", "id").alias("label"), "first_id")
    )
    min_ids = materialize(
        labelled.groupBy("label").agg(F.min("first_id").alias("first_id"))
    )
    groups = materialize(join_lookup(labelled.drop("first_id"), min_ids, ["label"]))
    release_materialized(ambiguous_ids, distinct_sketches, labelled, min_ids)
    return groups


def _sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> list:
    """Return the size, 128-bit digest and sketch bands of each text's shingle set."""
    shingles, offsets = hash_shingles(texts, similarity.shingle_words)
    digests = [
        xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    bands = build_sketches(shingles, offsets, similarity.registers).view(np.int64)
    band_offsets = np.arange(len(bands) + 1) * similarity.bands
    return [np.diff(offsets), pa.array(digests), as_lists(bands.ravel(), band_offsets)]
