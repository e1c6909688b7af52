"""Document fingerprints: Merkle trees over sections, paragraphs and phrases.

A paragraph is a line; a section ends at a blank line, or after a paragraph
whose own hash says so.  Long paragraphs branch further into phrases, which
end at words chosen by hash.  As every cut depends on the text around it alone,
an edit changes the branches it touches and their parents, and no others.
Equal roots mean equal texts; where roots differ, the differing branches
locate the edit.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onair.llm.batches import filled, keep_batches_small

WORDS_PER_PHRASE = 6
#: A phrase ends here at the latest, or a text that repeats the same few words might be a single one.
MOST_WORDS = 24
PARAGRAPHS_PER_SECTION = 8
ROOT_DIGITS, BRANCH_DIGITS = 32, 6
PLACES = T.ArrayType(T.StructType([T.StructField("section", T.IntegerType()), T.StructField("paragraph", T.IntegerType())]))


def _hash(parts: list[str]) -> str:
    return hashlib.blake2b("\x00".join(parts).encode(), digest_size=ROOT_DIGITS // 2).hexdigest()


def phrases(paragraph: str) -> list[str]:
    """The paragraph cut after each word whose hash is a multiple of ``WORDS_PER_PHRASE``, or after ``MOST_WORDS``."""
    words, found, start = paragraph.split(" "), [], 0
    for end, word in enumerate(words, 1):
        if not crc32(word.encode()) % WORDS_PER_PHRASE or end - start == MOST_WORDS:
            found.append(" ".join(words[start:end]))
            start = end
    return found + [" ".join(words[start:])] if start < len(words) else found


def tree(text: str) -> list[list[list[str]]]:
    """The text as sections of paragraphs of phrases."""
    sections: list[list[list[str]]] = [[]]
    for paragraph in text.split("\n"):
        sections[-1].append(phrases(paragraph))
        if not paragraph or not crc32(paragraph.encode()) % PARAGRAPHS_PER_SECTION:
            sections.append([])
    return sections if sections[-1] else sections[:-1]


def fingerprint(text: str) -> str:
    """The tree's hashes as text: ``root:section/section``, each ``paragraph,paragraph`` of phrase hashes.

    Hashes of phrases have ``BRANCH_DIGITS`` hex digits; those of paragraphs
    and sections follow from them, and the root covers the full hashes.
    """
    full, short = [], []
    for section in tree(text):
        hashes = [[_hash([phrase]) for phrase in paragraph] for paragraph in section]
        full.append(_hash([_hash(paragraph) for paragraph in hashes]))
        short.append(",".join("".join(h[:BRANCH_DIGITS] for h in paragraph) for paragraph in hashes))
    return f"{_hash(full)}:{'/'.join(short)}"


def _leaves(print_: str) -> Counter:
    return Counter(paragraph[i:i + BRANCH_DIGITS] for section in print_[ROOT_DIGITS + 1:].split("/")
                   for paragraph in section.split(",") for i in range(0, len(paragraph), BRANCH_DIGITS))


def likeness(one: str, other: str) -> float:
    """Share of phrases that two fingerprints have in common, from 0 to 1; 1 only if their roots are equal.

    Phrases are compared wherever they stand, each as often as it occurs.
    """
    if one[:ROOT_DIGITS] == other[:ROOT_DIGITS]:
        return 1.0
    a, b = _leaves(one), _leaves(other)
    return min(2 * (a & b).total() / (a.total() + b.total()), 1 - 1e-9)


def changed_branches(one: str, other: str) -> list[tuple[int, int]]:
    """Section and paragraph numbers of ``one``'s paragraphs that ``other`` does not have, in order."""
    if one[:ROOT_DIGITS] == other[:ROOT_DIGITS]:
        return []
    sections = other[ROOT_DIGITS + 1:].split("/")
    same = set(sections)
    left = Counter(paragraph for section in sections for paragraph in section.split(","))
    changed = []
    for s, section in enumerate(one[ROOT_DIGITS + 1:].split("/")):
        for p, paragraph in enumerate(section.split(",")):
            if left[paragraph] > 0:
                left[paragraph] -= 1
            elif section not in same:
                changed.append((s, p))
    return changed


@F.arrow_udf(T.StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(list(map(fingerprint, filled(texts).to_pylist())), pa.string())


@F.arrow_udf(T.DoubleType())
def _likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    return pa.array([None if a is None or b is None else likeness(a, b)
                     for a, b in zip(one.to_pylist(), other.to_pylist())], pa.float64())


@F.arrow_udf(PLACES)
def _changes(one: pa.Array, other: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("section", pa.int32()), ("paragraph", pa.int32())]))
    return pa.array([None if a is None or b is None else
                     [{"section": s, "paragraph": p} for s, p in changed_branches(a, b)]
                     for a, b in zip(one.to_pylist(), other.to_pylist())], kind)


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each whole text column, named by ``columns`` (text column: new column).

    A null text counts as empty.  Columns that already have a new name are
    replaced, all others stay.
    """
    keep_batches_small(docs.sparkSession)
    return docs.withColumns({new: _fingerprints(F.col(text)) for text, new in columns.items()})


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """:func:`likeness` of two fingerprint columns; null if either is null."""
    return _likeness(one, other)


def fingerprint_changes(one: Column, other: Column) -> Column:
    """:func:`changed_branches` of two fingerprint columns; null if either is null."""
    return _changes(one, other)
