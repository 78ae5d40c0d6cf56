"""Token ids of whole texts from a word-level BPE tokenizer file, with each word encoded once.

The tokenizers this serves never join characters across white space, and a run of
letters, a digit or a run of other signs is always encoded on its own.  So the distinct
white-space-delimited chunks of many texts are found first, each is encoded once, and the
texts are put together from the results.  Chunks with characters outside Latin script, or
with a special token's brackets, go through the whole tokenizer.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: Characters on which every Unicode version agrees, in composed form, with one lower-case letter each.
_PLAIN = regex.compile(r"[\x21-\x7e¡-įı-ɏ]+")
#: The split pattern of the tokenizer file.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class WordEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, tokenizer: str, remember: int = 400_000) -> None:
        """``tokenizer``: the JSON of the tokenizer file; ``remember``: chunks kept from call to call."""
        self._remember = remember
        self._known: dict[str, bytes] = {}
        self._whole = Tokenizer.from_str(tokenizer)
        self._model = self._whole.model
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {i: letters.pre_tokenize_str(chr(i))[0][0] for i in range(0xA1, 0x250)}
        self._marks = {mark: self._word(mark) for mark in ".,"}

    def _word(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.translate(self._letters)
        return [token.id for token in self._model.tokenize(word)]

    def _chunk(self, chunk: str) -> list[int]:
        if not chunk.isascii() and not _PLAIN.fullmatch(chunk):
            return self._whole.encode(chunk, add_special_tokens=False).ids
        word = chunk.lower()
        if word.isalpha():
            return self._word(word)
        if word[:-1].isalpha() and word[-1] in self._marks:
            return self._word(word[:-1]) + self._marks[word[-1]]
        if "<|" in chunk or not chunk.isprintable():
            return self._whole.encode(chunk, add_special_tokens=False).ids
        return list(chain.from_iterable(map(self._word, _WORD.findall(word))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = words.flatten().dictionary_encode()
        if len(self._known) > self._remember:
            self._known.clear()
        known, ids = self._known, []
        for chunk in coded.dictionary.to_pylist():
            found = known.get(chunk)
            if found is None:
                found = known[chunk] = array("I", self._chunk(chunk)).tobytes()
            ids.append(found)
        flat = np.frombuffer(b"".join(ids), "u4").astype("<u4")
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        at = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        shift = (np.cumsum(sizes) - sizes)[at] - ends[:-1]
        every = flat[np.arange(ends[-1]) + np.repeat(shift, sizes[at])]
        return np.split(every, ends[words.offsets.to_numpy()[1:-1]])


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python process, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer)
