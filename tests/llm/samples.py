"""Synthetic test documents and a reference connected components implementation."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t ",
    "one",
    "  two  spaces,\tand a tab\r\n\r\nIt's 12.5%; OK!! we'll see...",
    "no-break  \n space 　 here\u0085 \x1c x",
    "a  <|endoftext|> b<|startoftext|>. <s> </s> <unk> <0x0A>",
    "日本語のテキスト、🙂 and \0 a zero \U0010ffff",
    "ΟΔΟΣ. İstanbul straße é ́ ﬁn",
    "a" * 5000 + " " * 70 + "b" + "=" * 333,
]

_SYLLABLES = (
    "an ble ch da en fi go ha ing ju ka lo mi nt or pé qu re st tion ü ve".split()
)


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random words, varied enough to avoid accidental 5-gram overlap between texts."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(count: int, seed: int) -> str:
    """Generate random text with punctuation and line breaks."""
    separators = random.Random(seed).choices(
        [" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=count
    )
    return "".join(
        word + sep for word, sep in zip(generate_words(count, seed), separators)
    ).capitalize()


def mixed_documents() -> list[tuple[int, str | None]]:
    """Return rows covering edge cases, typical texts, a multi-megabyte text and a duplicate."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(150, seed) for seed in range(40)),
        generate_prose(3000, 99) * 120,
    ]
    return [*enumerate(texts), (4, texts[4])]


def connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}
