"""Token operators against the tokenizers library on whole texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meetinghouse.llm import bpe, grammar, packing, token_counts, tokens
from tests.llm.rows import collected, documents, odd_texts

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"


def whole(name, text):
    library = tokens.load_tokenizer(tokens.tokenizer_file(name))
    return library.encode(text or "", add_special_tokens=False).ids


def raw(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTE, WORD])
def test_word_encoder_gives_the_ids_of_whole_texts(name):
    rng = random.Random(1)
    texts = [t or "" for t in odd_texts()] + [
        "".join(rng.choices(list("ab cd \n'st.,<|endoftext|>é  1 "), k=rng.randint(0, 60)))
        for _ in range(300)]
    encoders = [tokens.library_encoder(tokens.tokenizer_file(name))]
    if name == BYTE:
        encoders.append(bpe.own_encoder(tokens.tokenizer_file(name)))
    for encoder in encoders:
        ids, bounds = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == whole(name, text), text


def test_memo_that_overflows_starts_again():
    library = tokens.library_encoder(tokens.tokenizer_file(BYTE))
    small = tokens.WordEncoder(library.encode_words, memo_words=3)
    for text in ("one two three", "two three four", "one two three"):
        assert small.encode(pa.array([text]))[0].tolist() == whole(BYTE, text)


def test_counts_and_encodings_of_odd_texts(spark):
    texts = odd_texts()
    docs = documents(spark, texts).withColumn("n_tokens", F.lit("taken"))
    path = tokens.tokenizer_file(BYTE)
    counted = collected(token_counts.count_tokens(docs, path, chunk_chars=500, overlap=40))
    encoded = bpe.encode_texts(docs, path)
    decoded = collected(bpe.decode_texts(encoded, path))
    encoded = collected(encoded)
    assert len(counted) == len(encoded) == len(texts)
    for i, text in enumerate(texts):
        assert counted[i]["n_tokens"] == len(whole(BYTE, text))
        assert bytes(encoded[i]["ids"]) == raw(whole(BYTE, text))
        assert decoded[i]["text"] == (text or "")


def test_repeated_huge_rows_are_counted_one_by_one(spark):
    text = odd_texts()[13]
    docs = documents(spark, [text, text]).withColumn("doc_id", F.lit(None).cast("bigint"))
    counts = token_counts.count_tokens(docs, tokens.tokenizer_file(BYTE), chunk_chars=1000)
    assert [r.n_tokens for r in counts.collect()] == [len(whole(BYTE, text))] * 2


def test_token_files_round_trip(spark, scratch):
    texts = odd_texts()
    docs = documents(spark, texts).orderBy(F.desc("doc_id"))
    path = f"{scratch}/tokens"
    grammar.write_token_files(docs, path, tokens.tokenizer_file(WORD), end_id=2, shard_tokens=500)
    found, start = collected(grammar.read_token_files(spark, path)), 0
    for i, text in enumerate(texts):
        ids = raw([*whole(WORD, text), 2])
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids) // 4)
        assert zlib.crc32(bytes(found[i]["ids"])) == zlib.crc32(ids)
        start += len(ids) // 4


@pytest.mark.parametrize("ids", [[], [7], [5] * 100, [1, 2, 3] * 200, "random"])
def test_grammar_expands_to_any_range(ids):
    rng = np.random.default_rng(3)
    ids = rng.zipf(1.5, 3000) % 50 if ids == "random" else np.array(ids)
    packed = grammar.compress(ids.astype(np.uint32), min_count=4)
    assert grammar.expand(packed).tolist() == ids.tolist()
    for start, stop in rng.integers(0, len(ids) + 1, (20, 2)):
        assert grammar.expand(packed, min(start, stop), max(start, stop)).tolist() == \
            ids[min(start, stop):max(start, stop)].tolist()
    pairs = list(zip(packed.symbols.tolist(), packed.symbols[1:].tolist()))
    # Places of a pair that don't touch: in runs of one symbol every second one.
    assert all(sum(p == pair for p in pairs) < (8 if pair[0] == pair[1] else 4) for pair in set(pairs))
    if len(set(ids.tolist())) == 1:
        assert len(packed.symbols) < 10


def test_packing_places_every_id_once(spark):
    texts = odd_texts()
    docs = documents(spark, texts).withColumn("length", F.lit("taken"))
    pieces = packing.cut_documents(docs, tokens.tokenizer_file(BYTE), length=64)
    placed = packing.place_pieces(pieces, capacity=64).collect()
    rebuilt = {}
    for piece in sorted(placed, key=lambda p: (p.doc_id, p.start)):
        assert len(rebuilt.setdefault(piece.doc_id, b"")) == 4 * piece.start
        rebuilt[piece.doc_id] += bytes(piece.ids)
    assert rebuilt == {i: raw([*whole(BYTE, t), 0]) for i, t in enumerate(texts)}
    ends = {}
    for piece in sorted(placed, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert max(ends.values()) <= 64 and sorted(ends) == list(range(len(ends)))
    frame = spark.createDataFrame(placed, packing.place_pieces(pieces, capacity=64).schema)
    built = packing.build_sequences(frame, capacity=64).collect()
    assert {len(r.ids) for r in built} == {256}
    assert {r.sequence_id: r.n_tokens for r in built} == ends


def test_patterns_fill_the_shortest_pack_first():
    assert packing.plan_patterns({6: 1, 5: 1, 4: 2, 1: 1}, 10) == [(1, (6, 4)), (1, (5, 4, 1))]
    rng = random.Random(2)
    lengths = {n: rng.randint(0, 300) for n in range(1, 1025)}
    packs = packing.plan_patterns(lengths, 1024)
    assert {n: sum(c * p.count(n) for c, p in packs) for n in lengths} == lengths
    total = sum(n * c for n, c in lengths.items())
    assert sum(c for c, _ in packs) * 1024 < 1.02 * total


def test_empty_tables(spark, scratch):
    docs, path = documents(spark, []), tokens.tokenizer_file(BYTE)
    assert packing.place_pieces(packing.cut_documents(docs, path)).count() == 0
    assert token_counts.count_tokens(docs, path).count() == 0
    assert bpe.decode_texts(bpe.encode_texts(docs, path), path).count() == 0
    grammar.write_token_files(docs, f"{scratch}/none", path, end_id=2)
    assert grammar.read_token_files(spark, f"{scratch}/none").count() == 0
