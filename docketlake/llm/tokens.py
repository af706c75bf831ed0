"""Encoding of whole columns of text with the tokenizers library.

A corpus repeats most of its words, so each distinct word of a batch is encoded once and
the token ids of the texts are put together from those of their words.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space that touches other white space or an end of the text. There a space may be
#: encoded together with its neighbours, so such a text is not cut into words.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_UNCUT = f"^{_WS}|{_WS}{_WS}|{_WS}$"
_WORDS_AT_ONCE = 64
_TEXTS_AT_ONCE = 200


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str) -> tuple[Tokenizer, np.ndarray | None]:
    """The tokenizer, and for byte-level ones which ids begin with a space."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if type(tokenizer.pre_tokenizer).__name__ != "ByteLevel" or tokenizer.normalizer is not None:
        return tokenizer, None
    spaced = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, number in tokenizer.get_vocab().items():
        spaced[number] = token.startswith("Ġ")
    return tokenizer, spaced


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    # A few texts at a time: an encoding takes much more memory than its ids.
    return [
        np.array(e.ids, np.uint32)
        for i in range(0, len(texts), _TEXTS_AT_ONCE)
        for e in tokenizer.encode_batch_fast(texts[i : i + _TEXTS_AT_ONCE], add_special_tokens=False)
    ]


def _join(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint32)), np.array([len(p) for p in parts], np.int64)


def _encode_words(tokenizer: Tokenizer, spaced: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word with a space before it, and how many ids each has."""
    lines = [" " + " ".join(words[i : i + _WORDS_AT_ONCE]) for i in range(0, len(words), _WORDS_AT_ONCE)]
    ids, _ = _join(_encode(tokenizer, lines))
    starts = np.flatnonzero(spaced[ids])
    return ids, np.diff(np.append(starts, len(ids)))


def encode_texts(path: str, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and the number of ids of each text.

    The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by
    ``end_id`` if one is given. A null counts as an empty text.
    """
    tokenizer, spaced = load_tokenizer(path)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    whole = np.ones(n, bool) if spaced is None else pc.match_substring_regex(texts, _UNCUT).to_numpy(zero_copy_only=False)
    end = np.array([[], [end_id]][end_id is not None], np.uint32)

    # Units: the texts that stay whole, the first words, the other distinct words, the end.
    whole_ids, whole_n = _join(_encode(tokenizer, texts.filter(pa.array(whole)).to_pylist()))
    split = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    words = split.flatten()
    firsts = np.cumsum(sizes) - sizes
    first_ids, first_n = _join(_encode(tokenizer, words.take(pa.array(firsts)).to_pylist()))
    coded = words.dictionary_encode()
    word_ids, word_n = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    if spaced is not None and len(coded.dictionary):
        word_ids, word_n = _encode_words(tokenizer, spaced, coded.dictionary.to_pylist())

    ids = np.concatenate([whole_ids, first_ids, word_ids, end])
    unit_n = np.concatenate([whole_n, first_n, word_n, [len(end)]]).astype(np.int64)
    unit_at = np.cumsum(unit_n) - unit_n

    per_text = np.ones(n, np.int64)
    per_text[~whole] = sizes
    per_text += 1
    text_at = np.cumsum(per_text) - per_text
    units = np.full(int(per_text.sum()), len(unit_n) - 1, np.int64)
    units[text_at[whole]] = np.arange(len(whole_n))
    if len(sizes):
        inside = np.repeat(text_at[~whole] - firsts, sizes) + np.arange(len(words))
        units[inside] = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + len(whole_n) + len(first_n)
        units[text_at[~whole]] = np.arange(len(first_n)) + len(whole_n)
    lengths = unit_n[units]
    ends = np.cumsum(lengths)
    out = ids[np.repeat(unit_at[units] - (ends - lengths), lengths) + np.arange(ends[-1] if n else 0)]
    return out, np.add.reduceat(lengths, text_at) if n else np.zeros(0, np.int64)


def batch_slices(texts: pa.Array, limit: int = 8 << 20) -> list[tuple[int, int]]:
    """Cut a column into runs of about ``limit`` bytes, so that memory stays bounded."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    block = (np.cumsum(size) - size) // limit
    edges = np.flatnonzero(np.diff(block, prepend=-1))
    return [(int(a), int(b)) for a, b in zip(edges, [*edges[1:], len(texts)])]
