"""Fast encoding with a word-level BPE vocabulary.

For vocabularies that drop white space and never join words across it, a text's
ids are the ids of its words in a row. Words repeat: Arrow numbers those of a
batch together with the words that the Python worker remembers, and only new ones
go to the tokenizer.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Beyond so many, only the words of the last texts are remembered.
REMEMBERED_WORDS = 1_000_000
WORDS_AT_ONCE = 100
#: Texts encoded at once: the more there are, the fewer words are looked up again, but they take several times this room.
SLICE_BYTES = 6_000_000
#: Longer texts are encoded in pieces of about so many characters, cut at white space.
PIECE = 2_000_000
#: A vocabulary that joins words, keeps white space or marks beginnings encodes this otherwise than word by word.
PROBE = "The fox's den, far away,\nis 42 km  off. No one's there: \u00dcber den Berg"


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in parts whose texts hold about ``SLICE_BYTES``."""
    size = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(size) - size) // SLICE_BYTES
    edges = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PIECE:
        cut = max(text.rfind(" ", start, start + PIECE), text.rfind("\n", start, start + PIECE))
        if cut <= start:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:] if start else text


class WordTokenizer:
    """Encodes whole texts to unsigned 32-bit ids in memory order (little-endian on all common machines), with an end id after each text."""

    def __init__(self, path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._end = array("I", [end_id]).tobytes()
        # Distinct words, and the ids of each as bytes.
        self._words, self._ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        ids = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        whole = ids(PROBE)
        if whole != [i for word in PROBE.split() for i in ids(word)] or self.encode([PROBE]) != [array("I", [*whole, end_id]).tobytes()]:
            raise ValueError(f"{path} doesn't encode texts word by word")

    def _word_ids(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of each word. Many are encoded as one text, since a text costs more than a word; an id's place tells its word."""
        room = pc.utf8_length(words).to_numpy() + 1
        starts, edges = np.cumsum(room) - room, np.r_[np.arange(0, len(words), WORDS_AT_ONCE), len(words)]
        texts = pc.binary_join(pa.LargeListArray.from_arrays(edges, words), pa.scalar(" ", pa.large_string())).to_pylist()
        ids, places = array("I"), array("q")
        for begin, found in zip(starts[edges[:-1]].tolist(), self._tokenizer.encode_batch(texts, add_special_tokens=False)):
            ids.extend(found.ids)
            places.extend([begin + at for at, _ in found.offsets])
        ends = np.searchsorted(np.frombuffer(places, np.int64), np.r_[starts, room.sum()]) * ids.itemsize
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)])

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        # Remembered words come first and keep their numbers, new ones follow.
        words = pa.concat_arrays([self._words, split.flatten()]).dictionary_encode()
        number = words.indices[len(self._words) :]
        if new := len(words.dictionary) - len(self._words):
            self._ids = pa.concat_arrays([self._ids, self._word_ids(words.dictionary[-new:])])
            self._words = words.dictionary
        found = self._ids.take(number)
        if len(self._words) > REMEMBERED_WORDS:
            last = number.unique()
            self._words, self._ids = self._words.take(last), self._ids.take(last)
        _, ends, ids = found.buffers()
        edges = np.frombuffer(ends, np.int64)[np.asarray(split.offsets) - split.offsets[0].as_py()].tolist()
        ids = memoryview(ids)
        return [bytes(ids[a:b]) for a, b in zip(edges, edges[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null and empty texts have only the end id."""
        short = [text if text and len(text) <= PIECE else "" for text in texts]
        found = self._encode(short)
        for i, text in enumerate(texts):
            if text and len(text) > PIECE:
                found[i] = b"".join(ids for piece in _pieces(text) for ids in self._encode([piece]))
        return [ids + self._end for ids in found]


@lru_cache(maxsize=4)
def word_tokenizer(path: str, end_id: int) -> WordTokenizer:
    """One tokenizer per worker process and vocabulary; Spark already runs a worker per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path, end_id)
