import json
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm.pretokens import CachedTokenizer, split_pretokens
from blotter.llm.segments import SegmentCache, tokenizer_path
from blotter.llm.token_counts import LengthTable, count_tokens
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.samples import DOCUMENT_SCHEMA, mixed_documents

FRAGMENTS = [*" \n\t.,!'s1Aé  ́\x1c\x85ß—", "'ll", "the", "<|endoftext|>", "<|", "  "]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
    "".join
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_tokenizers(request):
    reference = Tokenizer.from_file(tokenizer_path(request.param))
    return CachedTokenizer(reference.to_str().encode()), reference


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(tricky_texts, max_size=6))
def test_segmented_encoding_matches_full_text_encoding(both_tokenizers, texts):
    cached_tokenizer, reference = both_tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert cached_tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_latin1_letter_pairs_match_reference_tokenizer(both_tokenizers):
    reference = Tokenizer.from_str(both_tokenizers[1].to_str())
    reference.add_tokens(["qx"])
    letters = [letter for letter in map(chr, range(256)) if letter.isalpha()]
    words = ["".join(parts) for parts in product(("", " ", " in"), letters, letters)]
    expected = [reference.encode(word, add_special_tokens=False).ids for word in words]
    assert (
        CachedTokenizer(reference.to_str().encode()).encode_each(words).to_pylist()
        == expected
    )


def test_rejects_unsupported_pre_tokenizer(both_tokenizers):
    config = json.loads(both_tokenizers[1].to_str()) | {"pre_tokenizer": None}
    with pytest.raises(ValueError, match="span white space"):
        CachedTokenizer(json.dumps(config).encode())


def test_length_table_matches_exact_keys_only():
    table = LengthTable.build([" a", " fourteenletter", "\0"], np.array([1, 4, 2]))
    segments = split_pretokens(
        pa.array([" a", " a\0", " fourteenletter fourteenletters", "\0", "\0\0"])
    )
    assert table.look_up(segments.data, segments.bounds).tolist() == [
        1,
        -1,
        4,
        -1,
        2,
        -1,
    ]


def test_cache_retains_frequent_segments_and_evicts_rare_ones():
    cache_misses = []

    def encode(segments):
        cache_misses.extend(segments)
        return pa.array([[len(segment)] for segment in segments], pa.list_(pa.int32()))

    cache = SegmentCache(encode, max_bytes=400)
    for i in [*range(200), 0]:
        assert cache.ids_of(pa.array(["the", f"w{i}", "the"])).to_pylist()[::2] == [
            [3],
            [3],
        ]
    assert (cache_misses.count("the"), cache_misses.count("w150")) == (1, 1)
    cache.ids_of(pa.array(["w150"]))
    assert cache_misses.count("w150") == 2


@pytest.mark.parametrize("table_entries", [0, 100, 250_000])
def test_counts_match_reference_for_any_length_table_size(spark, table_entries):
    path = tokenizer_path("byte_bpe_50k.json")
    docs = mixed_documents()
    reference = Tokenizer.from_file(path)
    counts_df = count_tokens(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA), path, table_entries=table_entries
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    texts = [(doc_id, text or "") for doc_id, text in docs]
    assert_same_rows(
        counts_df, [(n, len(t.encode()), len(reference.encode(t))) for n, t in texts]
    )


def test_length_table_is_built_from_all_documents(spark):
    docs_df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "concat(' the w', id) AS text"
    )
    with patch.object(LengthTable, "build", wraps=LengthTable.build) as build_spy:
        count_tokens(docs_df, tokenizer_path("byte_bpe_50k.json"))
    most_frequent, *others = build_spy.call_args.args[0]
    assert (most_frequent, len(others)) == (" the", 30_000)
    assert set(others) == {f" w{i}" for i in range(30_000)}


def test_preserves_extra_columns_and_overwrites_colliding_columns(spark):
    schema = "`a.b` int, text string, N_TOKENS string, c0 array<int>"
    docs_df = spark.createDataFrame([(None, "two words", "stale", [1])], schema)
    counts_df = count_tokens(docs_df, tokenizer_path("byte_bpe_50k.json"))
    assert counts_df.columns == ["a.b", "c0", "n_bytes", "n_tokens"]
    assert collect_rows(counts_df) == [(None, [1], 9, 2)]
    assert (
        count_tokens(docs_df.limit(0), tokenizer_path("byte_bpe_50k.json")).count() == 0
    )
