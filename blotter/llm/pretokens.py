"""Apply tokenizers in the `tokenizers` library's JSON format one pre-token at a time."""

import json
import os
import re
import string
from itertools import product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from blotter.llm.segments import SegmentCache, Segments, byte_pairs

_PUNCTUATION = ".,;:!?"

# Non-ASCII code points that at least one regex engine treats as whitespace.
_MULTIBYTE_SPACES = [
    *(0x85, 0xA0, 0x1680, 0x180E),
    *range(0x2000, 0x200C),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF),
]

# The split pattern used by word-level vocabularies that drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _build_pair_table(pairs) -> np.ndarray:
    table = np.zeros((256, 256), bool)
    table[*zip(*pairs)] = True
    return table.ravel()


_ENDS_PRETOKEN = _build_pair_table(
    [
        *product(range(ord("!"), 256), string.whitespace.encode()),
        *product(
            (string.ascii_letters + string.digits).encode(), _PUNCTUATION.encode()
        ),
    ]
)
_ENDS_MULTIBYTE_SPACE = _build_pair_table(
    chr(code).encode()[-2:] for code in _MULTIBYTE_SPACES
)


def _find_cuts(data: np.ndarray) -> np.ndarray:
    pairs = byte_pairs(data)
    is_boundary = _ENDS_PRETOKEN.take(pairs)
    non_ascii_indices = np.flatnonzero(is_boundary & (data[:-1] >= 0x80))
    is_boundary[non_ascii_indices] = ~_ENDS_MULTIBYTE_SPACE[
        pairs[non_ascii_indices - 1]
    ]
    return is_boundary


def split_pretokens(texts: pa.Array) -> Segments:
    """Split texts before whitespace and between a word and its trailing punctuation.

    These are pre-token boundaries in every Unicode version. Rarer boundaries, as in "it's", are
    left for the tokenizer to split, so the ids always match the tokenizer's own output.
    """
    return Segments.cut(texts, _find_cuts)


class CachedTokenizer:
    """Cached equivalent of `Tokenizer.encode` with no added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: bytes):
        if not _supports_segmented_encoding(json.loads(tokenizer_json)):
            raise ValueError(
                "This tokenizer's tokens may span white space or punctuation"
            )
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = _build_translation_table(self._tokenizer)
        letters = "".join(map(chr, self._spelling)).replace(" ", "")
        self._is_plain_word = re.compile(f" ?[{letters}]+").fullmatch
        self.cache = SegmentCache(self.encode_each)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each full text. Null texts produce no ids."""
        segments = split_pretokens(texts)
        return segments.join_by_text(self.cache.ids_of(segments.strings()))

    def encode_each(self, pretokens: list[str]) -> pa.ListArray:
        """Encode each string with the underlying tokenizer.

        A plain word is a single pre-token and is passed directly to the model, which is much faster.
        """
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        encoded = (
            (
                [token.id for token in tokenize(pretoken.translate(translation_table))]
                if self._is_plain_word(pretoken)
                else self._tokenizer.encode(pretoken, add_special_tokens=False).ids
            )
            for pretoken in pretokens
        )
        return pa.array(encoded, pa.list_(pa.int32()), size=len(pretokens))


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a `str.translate` table mapping a leading space and Latin letters to model input.

    Letters that split into multiple pre-tokens or could start an added token are excluded.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pretoken for pretoken, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    added_initials = {
        token.content[0].lower()
        for token in tokenizer.get_added_tokens_decoder().values()
    }
    letters = (letter for letter in map(chr, range(256)) if letter.isalpha())
    letter_pretokens = {
        letter: pre_tokenize(letter)
        for letter in letters
        if letter.lower() not in added_initials
    }
    table = {
        ord(letter): parts[0]
        for letter, parts in letter_pretokens.items()
        if len(parts) == 1
    }
    return table | {ord(" "): pre_tokenize(" a")[0].removesuffix("a")}


def _steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _supports_segmented_encoding(config: dict) -> bool:
    """Return whether encoding segments independently is equivalent to encoding the full text."""
    collapse_spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    boundary_chars = {*string.whitespace, *_PUNCTUATION}
    pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    return (
        (
            pre_tokenizers[0].get("use_regex")
            or pre_tokenizers[0].get("pattern") == {"Regex": _WORD_PATTERN}
        )
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and all(
            step["type"] in ("NFC", "NFD", "Lowercase") or step == collapse_spaces
            for step in _steps(config["normalizer"], "normalizers")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or boundary_chars & {*token["content"]}
            for token in config["added_tokens"]
        )
    )
