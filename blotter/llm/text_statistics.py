"""Document-level text statistics as column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches the bulk of ordinary prose: lowercase or caseless letters, combining marks and whitespace.
_PLAIN_TEXT_PATTERN = r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_UPPERCASE = r"\p{Lu}\p{Lt}"
_DIGITS = r"\p{N}"
_PUNCTUATION = ".,;:。，、"


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("bigint")


def with_statistics(docs: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Add a struct column of text statistics as doubles. Null texts are treated as empty."""
    text = coalesce(col(text_col), lit(""))
    parts = struct(
        length(text).alias("chars"),
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        regexp_replace(text, _PLAIN_TEXT_PATTERN, "").alias("unusual"),
    )
    chars, words, lines, unusual = (
        col(output_col)[p] for p in ("chars", "words", "lines", "unusual")
    )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def share_excluding(char_class: str) -> Column:
        return safe_divide(
            length(regexp_replace(unusual, f"[{char_class}]+", "")), chars
        )

    metrics = {
        "n_words": size(words),
        "n_lines": size(lines),
        "chars_per_word": safe_divide(chars, size(words)),
        "words_per_line": safe_divide(size(words), size(lines)),
        "distinct_word_share": safe_divide(size(array_distinct(words)), size(words)),
        "distinct_line_share": safe_divide(size(array_distinct(lines)), size(lines)),
        "capital_share": share_excluding(f"^{_UPPERCASE}"),
        "digit_share": share_excluding(f"^{_DIGITS}"),
        "stop_share": share_excluding(f"^{_PUNCTUATION}"),
        "symbol_share": share_excluding(_UPPERCASE + _DIGITS + _PUNCTUATION),
    }
    stats = struct(*(value.cast("double").alias(key) for key, value in metrics.items()))
    return docs.withColumn(output_col, _evaluate_once(parts)).withColumn(
        output_col, _evaluate_once(stats)
    )


def _evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` once per row. The optimizer would otherwise inline it into later filters."""
    return explode(array(expr))
