"""Feature extraction stages shared by the models."""

from pyspark.ml.feature import CountVectorizer

_MAX_VOCAB_SIZE = 2**31 - 1


def build_count_vectorizer(input_col: str) -> CountVectorizer:
    """Build a vectorizer that maps token arrays to `features` without dropping rare tokens."""
    return CountVectorizer(
        inputCol=input_col, outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )
