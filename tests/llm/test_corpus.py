"""Quality, line templates, fingerprints, archives and the whole pipeline."""

import gzip
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meetinghouse.llm import archives, line_templates, quality, syncmers
from tests.llm.rows import collected, documents, odd_texts, sentence


def test_quality_model_gives_probabilities(spark):
    model = quality.train(documents(spark, odd_texts()))
    for context in ("ter", "\0\0\0", "qqq"):
        start = sum(ord(c) << quality.BITS * (3 - i) for i, c in enumerate(context))
        wanted = spark.range(start, start + (1 << quality.BITS)).toDF("gram")
        assert abs(quality.chances(wanted, model).agg(F.sum("chance")).first()[0] - 1) < 1e-6


def test_gibberish_is_rejected_and_clean_texts_are_kept(spark):
    rng = random.Random(7)
    clean = [sentence(rng, rng.randint(8, 80)) for _ in range(300)]
    junk = ["".join(rng.choices("xqzjk%$# WV", k=200)) for _ in range(40)]
    docs = documents(spark, clean + junk + [None, ""]).withColumn("accepted", F.lit("taken"))
    trusted = docs.filter("doc_id < 200").select("doc_id")
    found = collected(quality.classify(docs, trusted))
    assert sum(found[i]["accepted"] for i in range(200, 300)) >= 97
    assert not any(found[i]["accepted"] for i in range(300, 340))
    assert found[340]["accepted"] and found[341]["perplexity"] is None
    assert all(r.accepted for r in quality.classify(docs, trusted.limit(0)).filter("doc_id = 1").collect())
    assert quality.classify(documents(spark, []), trusted).count() == 0


def test_languages_with_few_or_no_trusted_texts_keep_their_clean_ones(spark):
    rng = random.Random(11)
    # Languages made up for this test: each has an alphabet of its own.
    alphabets = {"en": "etaoin shr", "few": "dlucmf wyp", "none": "gbvkxq jzé"}
    rows = [(lang, "".join(rng.choices(letters, k=rng.randint(100, 400))))
            for lang, letters in alphabets.items() for _ in range(200)]
    rows += [("few", "".join(rng.choices("0123456789#%$", k=200))) for _ in range(20)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id bigint, lang string, text string")
    found = collected(quality.classify(docs, docs.filter("doc_id < 230").select("doc_id")))
    assert sum(found[i]["accepted"] for i in range(200, 400)) >= 199
    assert all(found[i]["accepted"] for i in range(400, 600))
    assert not any(found[i]["accepted"] for i in range(600, 620))


def test_recurring_lines_stay_in_the_first_document_only(spark):
    rng = random.Random(8)
    long, own, other = (sentence(rng, 60) for _ in range(3))
    words = long.split(" ")
    words[30] = "changed"
    texts = [f"{own}\n{long}\nThe end.", f"{long}\n{other}\nThe end.", " ".join(words),
             "Page 1 of 20 pages here", "Page 7 of 33 pages here", None, "", f"{other}\n{other}"]
    docs = documents(spark, texts, first=10).withColumn("dropped_lines", F.lit("taken"))
    found = collected(line_templates.drop_recurring_lines(docs))
    assert [found[10 + i]["text"] for i in range(8)] == [
        texts[0], f"{other}\nThe end.", "", texts[3], texts[4], None, "", ""]
    assert [found[10 + i]["dropped_lines"] for i in range(8)] == [0, 1, 1, 0, 0, 0, 0, 2]
    assert line_templates.drop_recurring_lines(documents(spark, [])).count() == 0


def test_fingerprints_keep_the_anchors_of_shared_passages(spark):
    rng = random.Random(9)
    passage, *rest = (sentence(rng, 200) for _ in range(4))
    texts = [f"{rest[0]} {passage}", f"{passage} {rest[1]}", rest[2], "a b", "a b", None, " ", "x" * 900]
    docs = syncmers.with_anchors(documents(spark, texts), "text", "anchors")
    pairs = docs.alias("a").join(docs.alias("b"), F.lit(True)).select(
        F.col("a.doc_id").alias("i"), F.col("b.doc_id").alias("j"),
        F.col("a.anchors").alias("x"), F.col("b.anchors").alias("y"))
    near = {(r.i, r.j): r.near for r in pairs.withColumn("near", syncmers.likeness("x", "y")).collect()}
    assert 0.25 < near[0, 1] < 0.45 and near[0, 2] < 0.02
    assert near[3, 4] == near[5, 6] == near[7, 7] == 1 and near[3, 5] == 0


def test_texts_without_spaces_keep_their_anchors_after_an_insertion(spark):
    rng = random.Random(5)
    # Made-up text: random Chinese characters.
    text = "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(4000))
    docs = documents(spark, [text, "x" + text, text[:2000] + "y" + text[2000:]])
    docs = syncmers.with_anchors(docs, "text", "anchors")
    found = [set(r.anchors) for r in docs.orderBy("doc_id").collect()]
    assert len(found[0]) > 1000
    assert all(len(found[0] & other) > 0.99 * len(found[0]) for other in found[1:])
    assert syncmers.with_anchors(documents(spark, []), "text", "anchors").count() == 0


def test_short_texts_have_fingerprints_that_tell_them_apart(spark):
    rng = random.Random(12)
    texts = [sentence(rng, n) for n in (1, 4, 5, 6, 7, 8) for _ in range(40)]
    found = syncmers.with_anchors(documents(spark, texts), "text", "anchors").collect()
    assert all(r.anchors for r in found)
    assert len({tuple(r.anchors) for r in found}) == len(set(texts))


@pytest.mark.parametrize("ids", [[], [5], [3, 1, 2], list(range(0, 900, 3)), [4, None, 4, 9]])
def test_next_row_is_that_with_the_next_smaller_key(spark, ids):
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, text string")
    found = syncmers.with_next(docs, ["text"]).collect()
    order = sorted(ids, key=lambda i: (i is None, -(i or 0)))
    expected = sorted((str(a), str(b)) for a, b in zip(order, order[1:] + order[:1]))
    assert sorted((r.text, r.next_text) for r in found) == expected


def repeated_lines(texts):
    """Per text, the places of lines that repeat an earlier text's, by comparing all lines."""
    lines = [t.split("\n") for t in texts]
    least = max(line_templates.FEWEST_DOCUMENTS, len(texts) * line_templates.LEAST_SHARE)
    wild = [{re.sub(r"\d+", "0", line) for line in text} for text in lines]

    def like(line, i):
        words = line.split(" ")
        before = [other for text in lines[:i] for other in text]
        if not line.strip():
            return False
        if len(words) >= 16:
            cuts = [len(words) * n // 5 for n in range(6)]
            same = [o for o in (b.split(" ") for b in before) if len(o) == len(words) and o[:2] == words[:2]]
            return sum(any(o[a:b] == words[a:b] for o in same) for a, b in zip(cuts, cuts[1:])) >= 2
        loose = re.sub(r"\d+", "0", line)
        common = sum(loose in text for text in wild) >= least and any(loose in text for text in wild[:i])
        return (len(words) >= 4 and line in before) or ((len(words) < 4 or loose != line) and common)

    return [{at for at, line in enumerate(text) if like(line, i)} for i, text in enumerate(lines)]


def test_repeated_lines_equal_a_comparison_of_all_lines(spark):
    rng = random.Random(9)
    stems = [[f"w{rng.randrange(500)}" for _ in range(n)] for n in (1, 2, 3, 4, 9, 15, 16, 19, 40)]
    texts = []
    for i in range(60):
        text = [" ".join(f"own{i}x{j}" for j in range(rng.randint(1, 30))), "", "All rights reserved.",
                f"Revenue in {1990 + i} was {i * 7} million", f"© {i}"]
        for stem in rng.sample(stems, 4):
            words = list(stem)
            for _ in range(rng.choice([0, 0, 1, 3])):
                words[rng.randrange(len(words))] = f"new{i}"
            text.append(" ".join(words))
        rng.shuffle(text)
        texts.append("\n".join(text))
    # Five reports that differ in numbers only are too few to be a pattern.
    texts += [f"Grown by {i} percent this year" for i in range(5)]
    found = collected(line_templates.drop_recurring_lines(documents(spark, texts)))
    for i, (text, gone) in enumerate(zip(texts, repeated_lines(texts))):
        kept = [line for at, line in enumerate(text.split("\n")) if at not in gone]
        assert (found[i]["text"], found[i]["dropped_lines"]) == ("\n".join(kept), len(gone))
    assert sum("All rights reserved." in r["text"] for r in found.values()) == 1


# Archives made up for this test: one of each version, with odd lines and payloads.
ARC = {
    1: (b"filedesc://a.arc 0.0.0.0 19990101000000 text/plain 72\n"
        b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n\n\n\n\n"
        b"http://a.example/x y 192.0.2.1 19990203040506 text/html 28\n"
        b"HTTP/1.0 200 OK\r\n\r\nhello\r\n\r\n\nnot a header\n"
        b"ftp://a.example/f 192.0.2.1 19990203040507 text/plain 9\nhello\r\n\r\n\n"),
    2: (b"filedesc://b.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 b.arc 12\n2 0 Example\n\n"
        b"http://b.example/ 192.0.2.2 20010203040506 image/png 200 - - 99 b.arc 23\n"
        b"HTTP/1.0 200 OK\r\n\r\n\xff\x00\n\x01\n"),
}


def test_archives_are_converted_and_read_back(spark, scratch):
    files = [(bytearray(ARC[1]),), (bytearray(gzip.compress(ARC[2])),), (None,), (bytearray(),)]
    records = archives.read_arc(spark.createDataFrame(files, "content binary"))
    order = F.col("date").cast("bigint")
    archives.write_warc(archives.to_warc(records.withColumn("order", order), "order"), f"{scratch}/warc")
    found = archives.read_warc(spark, f"{scratch}/warc").orderBy("date").collect()
    assert [(r.url, r.type, r.date, bytes(r.payload), r.payload_bytes) for r in found] == [
        ("http://a.example/x y", "response", "1999-02-03T04:05:06Z", b"hello\r\n\r\n", 9),
        ("ftp://a.example/f", "revisit", "1999-02-03T04:05:07Z", b"", 9),
        ("http://b.example/", "response", "2001-02-03T04:05:06Z", b"\xff\x00\n\x01", 4)]
    assert found[1].refers_to == found[0].record_id and found[1].digest == found[0].digest
    archives.write_warc(archives.to_warc(records.withColumn("order", order), "order", 10), f"{scratch}/all")
    assert archives.read_warc(spark, f"{scratch}/all").filter("type = 'revisit'").count() == 0


def test_pipeline_keeps_clean_documents_and_packs_them(spark, scratch):
    rng = random.Random(10)
    clean = [sentence(rng, 80) for _ in range(60)]
    junk = ["".join(rng.choices("xqzjk%$# WV", k=300)) for _ in range(5)]
    docs = documents(spark, clean + clean[:3] + junk)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").filter("doc_id < 60")
    labels.write.parquet(f"{scratch}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    # The three copies become empty, and one empty document stays.
    assert len(kept & set(range(60))) >= 59 and len(kept) <= 61 and not kept & set(range(63, 68))
