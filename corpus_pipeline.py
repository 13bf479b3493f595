"""Convert raw documents to training token IDs: filter by quality, deduplicate, mix sources, encode.

Each stage consumes the previous stage's full output, and all but the last preserve the document
schema. Outputs are materialized as Parquet in the shared directory to avoid recomputation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from blotter.llm.mixing import compute_mixture, repeat_rows
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.quality import score_quality
from blotter.llm.queries import (
    MIN_QUALITY,
    PIECE_MODEL,
    train_quality_model,
    source_weights,
)
from blotter.llm.segments import tokenizer_path
from blotter.llm.sentence_pieces import encode_pieces
from blotter.llm.text_statistics import word_count
from blotter.sources.storage import materialize, release_materialized
from blotter.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model trained on the labels in `sf_dir`.

    Null text is scored as empty text. If there are no labels, all documents are kept.
    """
    wrapped = docs.select("text", struct("*").alias("document"))
    scored = score_quality(wrapped, train_quality_model(docs, sf_dir))
    return scored.filter(col("score") >= MIN_QUALITY).select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact duplicates, near duplicates and repeated rows.

    Documents with no words are never treated as duplicates and are all kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting each zero to three times.

    Copies keep their `doc_id`. Null counts as its own source; documents with no words are dropped.
    """
    size = word_count(col("text")).alias("size")
    wrapped = docs.select("doc_id", "source", size, struct("*").alias("document"))
    return repeat_rows(compute_mixture(wrapped, {"source": source_weights})).select(
        "document.*"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize `text`, replacing it with `ids`, `n_tokens` and `round_trip`; nulls yield no IDs."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL), verify=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. An empty table yields no rows."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
