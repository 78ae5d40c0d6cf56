"""Number of tokens that a unigram tokenizer would make of each text, without making them.

An Aho-Corasick automaton finds every vocabulary piece in a word.  Dynamic programming then keeps,
for each position, only the best score and how many pieces lead to it.  Ties and unknown
characters go as in the ``tokenizers`` library: the piece that begins first wins a tie, a
character without a piece of its own costs ten more than the worst piece.  If the vocabulary has
pieces for bytes, an unknown character is as many tokens as it has bytes in UTF-8; else unknown
characters in a row are one token.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import hand_over

#: Stands for the space before a word.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and log probabilities from a sentencepiece file, the unknown piece first.

    The file ranks its pieces by merge order.  Zipf's law turns a rank into a probability.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = {i for i in range(len(model)) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
    pieces = [model.id_to_piece(i) for i in range(len(model)) if i not in special]
    whole = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return [("<unk>", 0.0), *((piece, -math.log(rank) - whole) for rank, piece in enumerate(pieces, 1))]


def has_byte_pieces(model_file: str) -> bool:
    """Whether a sentencepiece file has a piece for each byte, for characters that no other piece covers."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return sum(model.is_byte(i) for i in range(len(model))) == 256


class TokenCounter:
    """Counts the tokens of texts under a unigram vocabulary."""

    def __init__(self, vocabulary: list[tuple[str, float]], remember: int = 500_000, byte_pieces: bool = False) -> None:
        """``vocabulary``: as from :func:`read_vocabulary`; ``remember``: words whose counts are kept;
        ``byte_pieces``: whether unknown characters are cut into bytes.
        """
        self._byte_pieces = byte_pieces
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary[1:]:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._characters = {piece for piece, _ in vocabulary[1:] if len(piece) == 1}
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._known: dict[str, int] = {}
        self._remember = remember

    def word(self, word: str) -> int:
        """Tokens of one word, which begins with ``SPACE``."""
        best, count = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        if self._characters.issuperset(word):
            for last, (length, score) in self._pieces.iter(word):  # for each end, the longest piece first
                total = best[last + 1 - length] + score
                if total > best[last + 1]:
                    best[last + 1], count[last + 1] = total, count[last + 1 - length] + 1
            return count[-1]

        found: list[list[tuple[int, float]]] = [[] for _ in range(len(word) + 1)]
        for last, piece in self._pieces.iter(word):
            found[last + 1].append(piece)
        unknown = [False] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for length, score in found[end]:
                total = best[end - length] + score
                if total > best[end]:
                    best[end], count[end], unknown[end] = total, count[end - length] + 1, False
            total = best[end - 1] + self._unknown
            if word[end - 1] not in self._characters and total > best[end]:
                more = len(word[end - 1].encode("utf-8", "replace")) if self._byte_pieces else not unknown[end - 1]
                best[end], count[end], unknown[end] = total, count[end - 1] + more, True
        return count[-1]

    def text(self, text: str | None) -> int:
        """Tokens of ``text``, in which each space begins a word; an empty text has none."""
        if not text:
            return 0
        if len(self._known) > self._remember:
            self._known.clear()
        total, known = 0, self._known
        for word in text.replace(SPACE, " ").removeprefix(" ").split(" "):
            n = known.get(word)
            if n is None:
                n = known[word] = self.word(SPACE + word)
            total += n
        return total


def count_tokens(docs: DataFrame, model_file: str | None = None, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the column ``into``, the token count of every text; null and empty texts have none.

    ``model_file`` defaults to the sentencepiece file in ``TOKENIZER_DIR``.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    hand_over(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))
    byte_pieces = has_byte_pieces(model_file)

    @F.pandas_udf("long")
    def counted(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(shared.value, byte_pieces=byte_pieces)
        for part in parts:
            yield pd.Series([counter.text(body) for body in part], dtype="int64")

    return docs.withColumn(into, counted(F.col(text)))
