import random
from itertools import combinations

import numpy as np
import pytest

from blotter.llm.link_search import SimilarityConfig
from blotter.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from blotter.llm.set_sketch import JointLikelihood, merge_sketches, build_sketches
from tests.compare import assert_same_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    connected_components,
    generate_words,
)


def brute_force_groups(docs, threshold_pct=75):
    shingles = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    group_ids = connected_components(list(shingles), edges)
    return [(n, len(shingles[n]), group_ids[n], n == group_ids[n]) for n, _ in docs]


def apply_random_edits(words, num_edits, seed):
    edited = list(words)
    for position in random.Random(seed).sample(range(len(edited)), num_edits):
        edited[position] = f"edit{seed}"
    return edited


def make_adversarial_corpus():
    """Build a corpus with near-threshold clusters, a transitive chain and a widely shared passage."""
    base = generate_words(120, 1)
    passage = generate_words(80, 2)
    chain_words = generate_words(400, 3)
    texts = [apply_random_edits(base, 1 + n % 4, n) for n in range(120)]
    texts += [passage + generate_words(4 + n % 40, 1000 + n) for n in range(150)]
    texts += [chain_words[start : start + 104] for start in range(0, 300, 13)]
    texts += [
        generate_words(104, 4),
        generate_words(104, 4)[:79],
        generate_words(104, 5),
        generate_words(104, 5)[:78],
    ]
    texts += [
        generate_words(30_000, 6),
        apply_random_edits(generate_words(30_000, 6), 300, 0),
    ]
    texts = [" ".join(text) for text in texts] + [
        "A b\tC",
        "a B c ",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
    ]
    texts += EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    return [*enumerate(texts, -5), (0, texts[5])]


@pytest.mark.parametrize(
    "limits",
    [{}, {"tile_docs": 8, "crowd_docs": 10_000}, {"tile_docs": 16, "crowd_docs": 2}],
)
def test_groups_match_brute_force(spark, limits):
    docs = make_adversarial_corpus()
    result_df = find_near_duplicates(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA), **limits
    )
    assert_same_rows(result_df, brute_force_groups(docs))


def test_lower_threshold_uses_enough_bands_without_broadcast(large_data_spark):
    docs = make_adversarial_corpus()[:150]
    result_df = find_near_duplicates(
        large_data_spark.createDataFrame(docs, DOCUMENT_SCHEMA), SimilarityConfig(0.5)
    )
    assert_same_rows(result_df, brute_force_groups(docs, 50))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(50, 0))
    rows = [
        ("a", 3, text),
        ("a", 3, text),
        ("b", 4, text + " more"),
        ("c", 5, None),
        ("d", None, text),
    ]
    docs_df = spark.createDataFrame(rows, "kept string, doc_id long, text string")
    assert_same_rows(drop_near_duplicates(docs_df), [rows[0], *rows[3:]])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(spark.createDataFrame([], DOCUMENT_SCHEMA)).count() == 0


def sketches_of(*sets, registers=2048):
    return build_sketches(
        np.concatenate(sets), np.cumsum([0, *map(len, sets)]), registers
    )


@pytest.mark.parametrize(
    ("left_only", "both", "right_only"), [(1, 3, 0), (100, 800, 100), (900, 90, 10)]
)
def test_sketches_merge_and_estimate_similarity(left_only, both, right_only):
    union = np.random.default_rng(0).integers(
        0, 2**64, left_only + both + right_only, np.uint64
    )
    left = union[: left_only + both]
    right = union[left_only:]
    left_sketch, right_sketch, union_sketch, empty_sketch = sketches_of(
        left, right, union, union[:0]
    )
    assert (
        merge_sketches(merge_sketches(left_sketch, empty_sketch), right_sketch).tolist()
        == union_sketch.tolist()
    )
    likelihood = JointLikelihood(
        left_sketch[None], right_sketch[None], len(left), len(right)
    )
    assert likelihood.estimate[0] == pytest.approx(both / len(union), abs=0.025)
    assert likelihood.may_reach(0.75, 1e-5)[0] == (both / len(union) >= 0.75)


def test_keeps_distinct_text_sharing_id_with_duplicate(any_spark):
    first, second, third = (" ".join(generate_words(50, seed)) for seed in range(3))
    rows = [
        (3, first),
        (5, first),
        (5, second),
        (7, second),
        (8, first + " more"),
        (8, third),
    ]
    rows += [(8, None), (9, "Two words"), (9, "two  words")]
    deduped_df = drop_near_duplicates(any_spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert_same_rows(
        deduped_df.filter("doc_id < 9"),
        [(3, first), (5, second), (8, third), (8, None)],
    )
    assert deduped_df.filter("doc_id = 9").count() == 1
