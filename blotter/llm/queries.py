"""Queries that run each operator with production settings on a full table in a data directory."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from blotter.llm.grid_join import find_embedding_duplicates
from blotter.llm.mixing import compute_mixture
from blotter.llm.near_duplicates import find_near_duplicates
from blotter.llm.page_differencing import extract_main_text
from blotter.llm.quality import fit_quality_rules, score_quality
from blotter.llm.rule_ensemble import RuleEnsemble
from blotter.llm.segments import tokenizer_path
from blotter.llm.sentence_pieces import encode_pieces
from blotter.llm.text_statistics import word_count
from blotter.llm.threshold_search import quantize, top_inner_products
from blotter.llm.token_counts import count_tokens
from blotter.llm.token_store import read_token_store, write_tokenized
from blotter.sources.storage import new_shared_path, materialize
from blotter.sources.tables import table_path

MIN_QUALITY = 0.3
CONTEXT_TOKENS = 1024
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Train the quality model on the labels in `data_dir`, holding out 20% for evaluation."""
    labels = _table(docs.sparkSession, data_dir, "labels")
    return fit_quality_rules(docs, labels.filter(~_is_held_out()))


def source_weights(sources: list[str | None]) -> list[int]:
    """Assign the repeating weights 1, 2, 3 to the sorted sources."""
    return list(islice(cycle((1, 2, 3)), len(sources)))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.9 and select one to keep per cluster."""
    return find_embedding_duplicates(
        _table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def packed_token_digests(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    store_dir = out_dir or new_shared_path(spark, "token-store")
    docs = _table(spark, data_dir, "documents")
    write_tokenized(docs, store_dir, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_store(spark, store_dir, as_bytes=True).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by quantised inner product for every 20th embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", quantize(col("embedding"), 64).alias("embedding")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mixture of sources."""
    docs = _table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    return compute_mixture(doc_sizes, {"source": source_weights}, max_copies=3).select(
        *("doc_id", "size", "source_size"),
        col("source_target").alias("target"),
        (col("copies") * col("size")).alias("taken"),
        *("source", "rate", "copies"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    docs = _table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    counts = count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 75% shingle overlap and select one to keep per cluster."""
    return find_near_duplicates(_table(spark, data_dir, "documents"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the original."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL), verify=True)
