"""Word and case rules that the text operators share."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Maps the UTF-8 bytes of a text so that ``split()`` gives its alphanumeric
#: words: A-Z become a-z, every other ASCII byte that is no letter or digit
#: becomes a space, and the bytes of non-ASCII characters stay.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def hand_over(spark: SparkSession, rows: int = 1_000) -> None:
    """Let Spark hand so many rows at once to Python; its default is meant for rows much shorter than texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def fold_case(text: Column) -> Column:
    """Lower-case A-Z only; a null text counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def alnum_words(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def in_slices(texts: Iterable[str | None], characters: int) -> Iterator[list[str]]:
    """Lists of texts with about ``characters`` characters together; a longer text is a list of its own."""
    some: list[str] = []
    size = 0
    for text in texts:
        some.append(text or "")
        size += len(some[-1])
        if size >= characters:
            yield some
            some, size = [], 0
    if some:
        yield some
