"""Exact byte-pair encoding by backtracking, and decoding by table.

An Aho-Corasick automaton finds every vocabulary token in a word in one pass.
The encoder takes the longest token that is compatible with the one before it
and steps back where none fits.  A sequence whose neighbours are all compatible
is the one that merging by rank gives, so the result is exact.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meetinghouse.llm.tokens import (WordEncoder, byte_symbols, id_bytes, load_tokenizer,
                                     special_tokens, text_bytes, text_slices)


class Backtracker:
    """Encodes one word at a time with a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]],
                 memo_pairs: int = 1_000_000):
        import ahocorasick

        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.ids, self.memo_pairs = vocabulary, memo_pairs
        self.compatible: dict[tuple[str, str], bool] = {}
        self.tokens = ahocorasick.Automaton()
        for token in vocabulary:
            if self.merge(token) == [token]:
                self.tokens.add_word(token, token)
        self.tokens.make_automaton()

    def merge(self, word: str) -> list[str]:
        """Merge by rank from single bytes: the definition, for short strings."""
        parts = list(word)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i)
                           for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the two tokens' bytes gives these two tokens again."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= self.memo_pairs:
                self.compatible.clear()
            known = self.compatible[left, right] = self.merge(left + right) == [left, right]
        return known

    def encode(self, word: str) -> list[int]:
        if word in self.ids and self.tokens.exists(word):
            return [self.ids[word]]
        starts: list[list[str]] = [[] for _ in word]
        for end, token in self.tokens.iter(word):
            starts[end + 1 - len(token)].append(token)
        # Tokens that start at one place are found shortest first.  A prefix has only
        # one valid encoding, so a place from which nothing fits is dead for good.
        chosen: list[str] = []
        at, dead = 0, bytearray(len(word) + 1)
        left = [len(s) for s in starts]
        while at < len(word):
            while left[at]:
                left[at] -= 1
                token = starts[at][left[at]]
                if not dead[at + len(token)] and (not chosen or self.fits(chosen[-1], token)):
                    chosen.append(token)
                    at += len(token)
                    if at < len(word):
                        left[at] = len(starts[at])
                    break
            else:
                dead[at] = 1
                at -= len(chosen.pop())
        return [self.ids[t] for t in chosen]


@lru_cache(maxsize=2)
def own_encoder(path: str) -> WordEncoder:
    """A worker's backtracking encoder for a byte-level tokenizer file."""
    library = load_tokenizer(path)
    model = json.loads(library.to_str())["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    special = {t: library.token_to_id(t) for t in special_tokens(library)}
    backtracker = Backtracker({t: i for t, i in model["vocab"].items() if t not in special}, merges)
    symbols = str.maketrans(dict(enumerate(byte_symbols())))
    splitter = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
    pieces = library.pre_tokenizer.pre_tokenize_str

    def encode_word(word: str) -> list[int]:
        plain = word[1:] if word[0] == " " else word
        if plain.isalpha() and max(plain) < "ɐ":
            return backtracker.encode(word.encode().decode("latin-1").translate(symbols))
        ids: list[int] = []
        for part in splitter.split(word) if special else [word]:
            if part in special:
                ids.append(special[part])
            elif part:
                for piece, _ in pieces(part):
                    ids += backtracker.encode(piece)
        return ids

    return WordEncoder(lambda words: [encode_word(w) if w else [] for w in words], tuple(special))


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` with ``ids`` (little-endian unsigned 32-bit)
    of each whole text.  NULL and empty texts give no ids."""
    kept = [c for c in docs.columns if c not in (text, "ids")]
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
                       + ["ids binary"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = own_encoder(tokenizer)
        for batch in text_slices(batches, "__text"):
            ids, bounds = encoder.encode(batch.column("__text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), id_bytes(ids, bounds)], [*kept, "ids"])

    return docs.select(*kept, F.col(text).alias("__text")).mapInArrow(encode, schema)


@lru_cache(maxsize=2)
def byte_table(path: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, and the offset of each id in it."""
    library = load_tokenizer(path)
    codes = {c: b for b, c in enumerate(byte_symbols())}
    special = set(special_tokens(library))
    tokens = [b""] * (max(library.get_vocab(True).values()) + 1)
    for token, i in library.get_vocab(True).items():
        tokens[i] = token.encode() if token in special else bytes(codes[c] for c in token)
    return (np.frombuffer(b"".join(tokens), np.uint8),
            np.concatenate([[0], np.cumsum([len(t) for t in tokens])]))


def decode_texts(encoded: DataFrame, tokenizer: str, ids: str = "ids",
                 out: str = "text") -> DataFrame:
    """Replace ``ids`` by the text they stand for, special tokens included.
    Bytes that aren't UTF-8 become U+FFFD; NULL ids give an empty text."""
    kept = [c for c in encoded.columns if c not in (ids, out)]
    schema = ", ".join([f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in kept]
                       + [f"`{out}` string"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blob, offsets = byte_table(tokenizer)
        for batch in text_slices(batches, "__ids"):
            data, bounds = text_bytes(batch.column("__ids"))
            tokens = np.frombuffer(data.tobytes(), "<u4")
            starts, sizes = offsets[tokens], offsets[tokens + 1] - offsets[tokens]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            raw = blob[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
            texts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                          [None, pa.py_buffer(ends[bounds // 4]), pa.py_buffer(raw)])
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, out])

    return encoded.select(*kept, F.col(ids).alias("__ids")).mapInArrow(decode, schema)
