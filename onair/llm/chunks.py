"""Token ids of whole texts from a table of distinct chunks.

Where no token can cross from one chunk of a text into the next, a text's ids
are its chunks' ids in order.  So each distinct chunk is segmented once by the
tokenizer's own library, and the ids are joined back to the chunks' positions.
A task keeps its table over batches.  When the table is full, chunks that were
not met again since it was last full go, which costs time but changes no result.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from onair.llm.batches import filled, release_memory, slices

TABLE_CHUNKS = 500_000
WORDS_PER_LINE = 200
NO_IDS = b""
#: Characters whose case and class need no context: ASCII without ' (contractions) and < (special tokens), Latin-1 letters.
PLAIN = "^[!-&(-;=-~À-ÖØ-öø-ÿ]+$"
PARTS = "([a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+)"


class ChunkTable:
    """Ids by distinct chunk; ``segment`` gives the little-endian 32-bit ids of each chunk in a list."""

    def __init__(self, segment: Callable[[list[str]], list[bytes]], most: int = TABLE_CHUNKS):
        self._segment = segment
        self._most = most
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def forget(self) -> None:
        """Free the memory of all chunks; the tokenizer stays loaded."""
        self._recent, self._older = {}, {}
        release_memory()

    def ids_of(self, chunks: list[str]) -> list[bytes]:
        """The ids of each of these distinct chunks."""
        found = list(map(self._recent.get, chunks))
        missing = [c for c, ids in zip(chunks, found) if ids is None]
        if missing:
            known = {c: self._older[c] for c in missing if c in self._older}
            new = [c for c in missing if c not in known]
            known.update(zip(new, self._segment(new)))
            if len(self._recent) + len(known) > self._most // 2:
                self._recent, self._older = {}, self._recent
            self._recent.update(known)
            found = [known[c] if ids is None else ids for c, ids in zip(chunks, found)]
        return found

    def encode(self, chunks: pa.ListArray, split: Callable[[pa.Array], pa.ListArray] | None = None):
        """The ids of all rows one after the other, and the rows' offsets among them.

        ``split`` may cut the distinct chunks further, into parts that recur more often.
        """
        coded = chunks.flatten().dictionary_encode()
        if split:
            table, end = self.encode(split(coded.dictionary))
        else:
            ids = self.ids_of(coded.dictionary.to_pylist())
            table = np.frombuffer(NO_IDS.join(ids), "<u4")
            end = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)])
        lists = pa.ListArray.from_arrays(pa.array(end.astype(np.int32)), pa.array(table)).take(coded.indices)
        return lists.values.to_numpy(), lists.offsets.to_numpy()[chunks.offsets.to_numpy() - chunks.offsets[0].as_py()]


def read_model(path: str | None, name: str) -> bytes:
    """A tokenizer file's bytes: ``path``, or ``name`` in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_bytes()


def packed(rows: list[list[int]]) -> list[bytes]:
    """Each list of ids as little-endian 32-bit integers."""
    return [array("I", row).tobytes() for row in rows]


@lru_cache(maxsize=2)
def word_table(model: bytes) -> ChunkTable:
    """Table for a word-level BPE file of the tokenizers library, for the parts that :func:`word_parts` makes.

    A plain part is one word to the tokenizer, and a word's last token alone
    carries the word-end suffix.  So many plain parts are encoded as one line
    and told apart by those tokens, which spares most of the cost per call.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    suffix = tokenizer.model.end_of_word_suffix
    closing = np.zeros(tokenizer.get_vocab_size(), bool)
    closing[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def encode(lines: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(lines, add_special_tokens=False)]

    def segment(new: list[str]) -> list[bytes]:
        is_plain = pc.match_substring_regex(pa.array(new, pa.string()), PLAIN).to_pylist()
        plain = [c for c, yes in zip(new, is_plain) if yes]
        lines = [" ".join(plain[i:i + WORDS_PER_LINE]) for i in range(0, len(plain), WORDS_PER_LINE)]
        ids = np.fromiter((i for line in encode(lines) for i in line), "<u4")
        end = (4 * np.flatnonzero(closing[ids]) + 4).tolist()
        if len(end) != len(plain):  # a vocabulary without word ends
            return packed(encode(new))
        data = ids.tobytes()
        found = dict(zip(plain, (data[a:b] for a, b in zip([0, *end], end))))
        other = [c for c, yes in zip(new, is_plain) if not yes]
        found.update(zip(other, packed(encode(other))))
        return [found[c] for c in new]

    return ChunkTable(segment)


def word_parts(chunks: pa.Array) -> pa.ListArray:
    """Chunks of plain characters as runs of letters, single digits and runs of signs, in lower case; others whole."""
    parts = pc.replace_substring_regex(pc.utf8_lower(chunks), PARTS, r"\1 ")
    return pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(chunks, PLAIN), parts, chunks))


def encode_words(texts: pa.Array, table: ChunkTable, end_id: int):
    """Per bounded slice of ``texts``: first row, ids with ``end_id`` closing each text, offsets.

    For word-level BPE that ignores case and white space: its pre-tokenizer
    never joins characters across white space, so the chunks are what stands
    between ASCII white space.
    """
    texts = filled(texts)
    for lo, hi in slices(texts):
        ids, offsets = table.encode(pc.ascii_split_whitespace(texts.slice(lo, hi - lo)), word_parts)
        release_memory()
        yield lo, np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Unsigned CRC-32 of the 32-bit little-endian ids between each two offsets."""
    data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    return [crc32(data[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
