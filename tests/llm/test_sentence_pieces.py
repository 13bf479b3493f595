from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from blotter.llm.piece_lattice import NO_PIECE, LatticeSegmenter
from blotter.llm.segments import tokenizer_path
from blotter.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from blotter.llm.suffix_array import find_all
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.samples import DOCUMENT_SCHEMA, mixed_documents

FRAGMENTS = [*" \n\0▁.=-_aeinst1é語🙂", "   ", "the", "ing", "tion", "при", "<s>"]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
    "".join
)
vocabularies = st.dictionaries(
    st.text("ab", min_size=2, max_size=5), st.integers(-9, -1)
)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(Path(model_file).read_bytes())


@given(
    st.text("ab\0🙂", max_size=200),
    st.sets(st.text("ab🙂", min_size=1, max_size=30), min_size=1),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    patterns = [*patterns, "a" * 25]
    text += "a" * 40
    matches = sorted(
        zip(*(part.tolist() for part in find_all(text, np.array(patterns))))
    )
    positions = range(len(text))
    assert matches == [
        (pos, n)
        for pos in positions
        for n, p in enumerate(patterns)
        if text.startswith(p, pos)
    ]


def make_path_finder(vocabulary):
    scores = {"a": -10, "b": -10} | vocabulary
    return scores, LatticeSegmenter(
        {text: n for n, text in enumerate(scores)}, list(scores.values())
    )


@settings(max_examples=300, deadline=None)
@given(vocabularies, st.text("aab?", max_size=40))
def test_lattice_relaxation_matches_bpe_merges_even_with_tied_scores(vocabulary, text):
    scores, segmenter = make_path_finder(vocabulary)
    pieces = list(text)
    while merges := [
        (-scores[a + b], n)
        for n, (a, b) in enumerate(zip(pieces, pieces[1:]))
        if a + b in scores
    ]:
        _, pos = min(merges)
        pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]
    expected = [
        list(scores).index(piece) if piece in scores else NO_PIECE for piece in pieces
    ]
    assert segmenter.merged_path(segmenter.lattice(text)) == expected


@given(vocabularies, st.text("ab", max_size=10))
def test_likeliest_path_has_maximum_score(vocabulary, text):
    scores, segmenter = make_path_finder(vocabulary)

    def best_score(suffix):
        return max(
            (
                s + best_score(suffix[len(p) :])
                for p, s in scores.items()
                if suffix.startswith(p)
            ),
            default=0,
        )

    path = [
        list(scores)[piece_id]
        for piece_id in segmenter.likeliest_path(segmenter.lattice(text))
    ]
    assert ("".join(path), sum(map(scores.get, path))) == (text, best_score(text))


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(tricky_texts, max_size=30))
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library.encode, texts)
    )


@given(
    lists=st.lists(
        st.lists(st.integers(0, 270) | st.integers(0, 31999), max_size=8), max_size=8
    )
)
def test_decode_matches_sentencepiece(model, library, lists):
    decoded = model.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) for ids in lists]


def test_dataframe_round_trips_without_shuffle(spark, model_file, library):
    docs = mixed_documents()
    encoded_df = encode_pieces(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA), model_file, verify=True
    )
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in docs]
    assert_same_rows(
        encoded_df, [(doc_id, ids, len(ids), True) for doc_id, ids in expected]
    )
    decoded_df = decode_pieces(encoded_df.select("doc_id", "ids"), model_file)
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in docs])


def test_handles_lossy_text_column_collisions_invalid_ids_and_empty_input(
    spark, model_file
):
    docs_df = spark.createDataFrame(
        [("a▁b", "stale", None)], "text string, ids string, doc_id long"
    )
    assert collect_rows(encode_pieces(docs_df, model_file, verify=True)) == [
        (None, [264, 287], 2, False)
    ]
    assert encode_pieces(docs_df.limit(0), model_file).count() == 0
    ids_df = spark.createDataFrame(
        [(None,), ([1, 264, None, 10**10, 2],)], "ids array<long>"
    )
    assert_same_rows(decode_pieces(ids_df, model_file), [("",), ("a ⁇  ⁇ ",)])
