"""Token ids of whole texts, from tokenizer files of the ``tokenizers`` library.

Texts of one batch share most of their words, so a batch is cut into words with
vectorised byte tests and the library encodes each distinct word once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, which bounds the memory
# of a task whatever the size of its Arrow batches.
SLICE_BYTES = 4 << 20

# Distinct words remembered by a worker between batches.
MEMO_WORDS = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``.
    The folder must exist on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a file with truncation and padding turned off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``slice_bytes`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(text_bytes(batch.column(column))[1])
        group = (np.cumsum(sizes) - sizes) // slice_bytes
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the bounds of its rows in them."""
    wide = pa.large_binary() if pa.types.is_binary(texts.type) else pa.large_string()
    texts = texts.cast(wide).fill_null(b"" if wide == pa.large_binary() else "")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


class WordEncoder:
    """Encodes string columns; ``encode_words`` turns distinct words into id lists.

    A word starts at a single space or around a line break, wherever a visible
    character follows, and at a full stop or comma after an English letter.  Byte-level and white-space-dropping pre-tokenizers start
    a new piece at each of these places, so the ids of the words, put together,
    are the ids of the text.  Before characters that may be white space outside
    ASCII, and before the first character of a special token, no cut is made;
    none at stops if a special token has one.
    """

    def __init__(self, encode_words, special: tuple[str, ...] = (), memo_words: int = MEMO_WORDS):
        self.encode_words = encode_words
        self.memo_words = memo_words
        self.visible = np.zeros(256, bool)
        self.visible[0x21:0x7F] = self.visible[0xC3:0xE1] = self.visible[0xE4:] = True
        for token in special:
            self.visible[token.encode()[0]] = False
        self.letter, self.stop = np.zeros(256, bool), np.zeros(256, bool)
        self.letter[0x41:0x5B] = self.letter[0x61:0x7B] = True
        self.stop[[ord("."), ord(",")]] = True
        self.stops = not any("." in token or "," in token for token in special)
        self._forget()

    def _forget(self) -> None:
        self.memo: dict[str, int] = {}
        self.flat = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> np.ndarray:
        """Positions of the words in the memo, encoding those not yet in it."""
        places = np.fromiter(map(self.memo.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(places < 0)
        if len(self.memo) + len(new) > self.memo_words:
            self._forget()
            new = np.arange(len(words))
        if len(new):
            missing = [words[i] for i in new.tolist()]
            encoded = self.encode_words(missing)
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            ids = np.fromiter(chain.from_iterable(encoded), np.uint32, sizes.sum())
            places[new] = np.arange(len(self.memo), len(self.memo) + len(new))
            self.memo.update(zip(missing, places[new].tolist()))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.flat = np.concatenate([self.flat, ids])
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column in one array, and the bounds of its rows there."""
        data, rows = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(rows), np.int64)
        opens = np.zeros(len(data), bool)
        opens[:-1] = self.visible[data[1:]]
        opens[rows[1:] - 1] = False
        line = (data == 10) & opens
        cut = np.zeros(len(data) + 1, bool)
        cut[:-1] = line | (data == 32) & opens
        cut[1:] |= line
        if self.stops:
            cut[1:-1] |= self.letter[data[:-1]] & self.stop[data[1:]]
        cut[rows] = True
        bounds = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                      [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        words = words.dictionary_encode()
        known = self._learn(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        starts, sizes = self.ends[known], self.ends[known + 1] - self.ends[known]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(bounds, rows)]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself if visible in Latin-1, else the next free one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=4)
def library_encoder(path: str, memo_words: int = MEMO_WORDS) -> WordEncoder:
    """A worker's encoder for a byte-level tokenizer file, kept between tasks.

    Words of Latin letters, with full stops or commas after them, go straight to
    the library's BPE model; all others through its whole pipeline.  Tokenizers
    with a normalizer are taken to lower-case words and to drop white space.
    """
    tokenizer = load_tokenizer(path)
    tokenize, folds = tokenizer.model.tokenize, tokenizer.normalizer is not None
    symbols = str.maketrans(dict(enumerate(byte_symbols())))

    def encode_words(words: list[str]) -> list[list[int]]:
        encoded: list = [None] * len(words)
        others = []
        for i, word in enumerate(words):
            core = word[1:] if word[:1] == " " else word
            tail = ""
            if not core.isalpha():
                tail = core[len(core.rstrip(".,")):]
                core = core[:len(core) - len(tail)]
            plain = core.isascii()
            if not core.isalpha() or not plain and max(core) >= "\u0100":
                others.append(i)
                continue
            core = core.lower() if folds else word[:len(word) - len(tail)]
            # ASCII letters stand for themselves.
            tokens = tokenize(core if plain and folds else
                              (core if plain else core.encode().decode("latin-1")).translate(symbols))
            encoded[i] = [t.id for t in (tokens + tokenize(tail) if tail else tokens)]
        found = tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)
        for i, ids in zip(others, found):
            encoded[i] = ids.ids
        return encoded

    return WordEncoder(encode_words, special_tokens(tokenizer), memo_words)


def special_tokens(tokenizer) -> tuple[str, ...]:
    return tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and bounds with ``end_id`` added after each row."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def id_bytes(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column of little-endian unsigned 32-bit ids, one value per row."""
    offsets = (np.asarray(bounds) * 4).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets),
                                  pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
