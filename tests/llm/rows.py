"""Small document tables for the corpus tests.  All texts are made up here."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = ["an", "ter", "lo", "mi", "ré", "sch", "und", "que", "ing", "so", "ba", "tú"]


def sentence(rng, words=12):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)) + "."


def odd_texts():
    """Texts that break careless code: empty, NULL, blank, one endless word,
    special tokens written out, mixed white space and scripts, a long text."""
    rng = random.Random(5)
    return [None, "", " ", "\n\n \t", "a", "x" * 5000, "foo  ", "<|endoftext|>",
            "a  <|endoftext|> \n b's they'll <|startoftext|>", "  two  spaces   and　wide",
            "日本語 テキスト 🙂🙂 é", "!!!! ---- ==== 1234567 x1y2", "\r\nline\r\n\r\nend\r\n",
            "\n".join(sentence(rng) for _ in range(400)), "same text here now", "same text here now"]


def documents(spark, texts, first=0, extra=""):
    rows = [(first + i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def collected(df, key="doc_id"):
    return {r[key]: r.asDict() for r in df.collect()}
