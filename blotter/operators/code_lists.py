"""Match incident code lists against the lookup table of modus operandi (MO) codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    explode,
    instr,
    substr,
    substring_index,
    trim,
    when,
)

from blotter.functions.codes import (
    WEAPON_KEYWORDS,
    code_pieces,
    code_set,
    contains_any_keyword,
)
from blotter.operators.joins import join_lookup, join_salted
from blotter.operators.skew import collect_if_small
from blotter.settings import INLINE_CODES


def split_code_lines(lines: DataFrame, text_col: str) -> DataFrame:
    """Replace a text column with `mo_code` and `description`, split on the first space."""
    line = col(text_col)
    space_pos = instr(line, " ")
    return lines.withColumns(
        {
            "mo_code": substring_index(line, " ", 1),
            "description": when(space_pos > 0, substr(line, space_pos + 1)),
        }
    ).drop(text_col)


def find_weapon_codes(
    mo_codes: DataFrame, keywords: Sequence[str] = WEAPON_KEYWORDS
) -> DataFrame:
    """Return the `mo_code` of every row whose description contains one of the keywords."""
    return mo_codes.filter(contains_any_keyword(col("description"), keywords)).select(
        "mo_code"
    )


def join_code_list(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Explode each incident's code list and inner join it to `codes` on the exact `mo_code`."""
    exploded = incidents.withColumn("mo_code", explode(code_pieces(col("mocodes"))))
    return join_lookup(exploded.drop("mocodes"), codes, ["mo_code"])


def count_listed_codes(
    incidents: DataFrame, codes: DataFrame, output_col: str
) -> DataFrame:
    """Add a column counting each incident's distinct codes that appear in `codes`.

    A small lookup is inlined as literals to avoid shuffling the incidents. For a large lookup, the
    count is computed once per distinct code list and joined back.
    """
    codes = codes.select("mo_code").filter(col("mo_code") != "")
    code_rows = collect_if_small(codes, INLINE_CODES.of(codes.sparkSession))
    if code_rows is not None:
        lookup_codes = sorted({row.mo_code for row in code_rows})
        matched = F.filter(
            code_pieces(col("mocodes")), lambda code: code.isin(lookup_codes)
        )
        counted = incidents.withColumn(output_col, array_size(array_distinct(matched)))
    else:
        code_lists = incidents.select("mocodes").distinct()
        exploded = code_lists.withColumn("mo_code", explode(code_set(col("mocodes"))))
        matches = join_lookup(exploded, codes, ["mo_code"], "semi")
        counts = matches.groupBy("mocodes").agg(
            count("*").cast("int").alias(output_col)
        )
        counted = join_salted(incidents, counts, ["mocodes"], "left")
    return counted.fillna({output_col: 0})


def with_codes(incidents: DataFrame) -> DataFrame:
    """Keep incidents with at least one code and add their sorted, distinct `codes`."""
    return incidents.filter(trim("mocodes") != "").withColumn(
        "codes", code_set(col("mocodes"))
    )
