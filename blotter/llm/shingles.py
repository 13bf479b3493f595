"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from blotter.llm.batches import get_lengths, mix_bits, sizes_to_offsets, concat_ranges


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's word shingles, and the per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_size`
    words yields one shingle, or none if it has no words. Each text's hashes are sorted ascending.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    dict_encoded = pc.list_flatten(words).dictionary_encode()
    vocabulary = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    word_counts = get_lengths(words)
    pad_positions = np.repeat(np.cumsum(word_counts), shingle_size - 1)
    sequence = np.insert(word_hashes[dict_encoded.indices.to_numpy()], pad_positions, 0)
    hashes = sequence
    for step in range(1, shingle_size):
        hashes = mix_bits(hashes[:-1]) + sequence[step:]

    sizes = np.where(word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0)
    hashes = hashes[
        concat_ranges(sizes_to_offsets(word_counts + shingle_size - 1)[:-1], sizes)
    ]
    offsets = sizes_to_offsets(sizes)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    keep_mask = np.ones(len(hashes) + 1, bool)
    keep_mask[1:-1] = hashes[1:] != hashes[:-1]
    keep_mask[offsets] = True
    return hashes[keep_mask[:-1]], sizes_to_offsets(keep_mask[:-1])[offsets]
