"""Hard negatives, the conversation trie and the page model against brute force.
All vectors, chat turns and pages are made up here."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from meetinghouse.llm.hard_negatives import hard_negatives
from meetinghouse.llm.main_text import Model, extract_text, fit, forest, main_texts, marginals
from meetinghouse.llm.page_tree import PageTree, parse_page
from meetinghouse.llm.prefix_trie import prefix_trie
from meetinghouse.llm.tree_totals import subtree_totals

VECTORS = "vec_id bigint, embedding array<double>, label int, score string"
TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def expected_negatives(rows, anchors):
    """Positives and negatives by scoring everything against everything."""
    good = {i: (label, [int(np.floor(x * 256)) for x in v]) for i, v, label, _ in rows
            if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a in anchors:
        if a not in good:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, good[a][1])), i) for i, (_, v) in good.items() if i != a)
        for p, pos in [(-s, i) for s, i in ranked if good[i][0] == good[a][0]][:5]:
            fits = [(i, -s) for s, i in ranked if good[i][0] != good[a][0] and 50 * p <= -100 * s <= 95 * p]
            out += [(a, pos, r, i, p, s) for r, (i, s) in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 3e5])
def test_hard_negatives_equal_brute_force(spark, size):
    rng = np.random.default_rng(3)
    rows = [(i, (size * (rng.normal(size=6) + i % 3)).tolist(), i % 4, "x") for i in range(300)]
    rows += [(300 + i, [size] * 6, i % 2, "copy") for i in range(80)]
    rows += [(400, None, 1, None), (401, [float("nan")] * 6, 1, None), (402, [None, 1.0], 1, None),
             (403, [size, size], 1, None), (404, [size] * 6, None, None), (None, [size] * 6, 1, None),
             (405, [], 2, None), (406, [float("inf")] * 6, 0, None)]
    anchors = [0, 7, 50, 301, 302, 400, 401, 403, 405]
    df = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives(df, df.filter(df.vec_id.isin(anchors)))
    assert sorted(tuple(r) for r in found.collect()) == expected_negatives(rows, anchors)


def test_hard_negatives_of_nothing(spark):
    df = spark.createDataFrame([], VECTORS)
    assert hard_negatives(df, df).collect() == []


def test_subtree_totals_of_chains_and_stars(spark):
    rng = random.Random(4)
    parents = [None] + list(range(60)) + [0] * 40 + [rng.randrange(100) for _ in range(100)] + [None]
    totals = [[1, i] for i in range(len(parents))]
    for i in range(len(parents) - 1, 0, -1):
        if parents[i] is not None:
            totals[parents[i]] = [x + y for x, y in zip(totals[parents[i]], totals[i])]
    nodes = spark.createDataFrame([(i, p, 1, i) for i, p in enumerate(parents)],
                                  "node bigint, parent bigint, size bigint, ids bigint")
    found = {r.node: [r.size, r.ids] for r in subtree_totals(nodes, ["size", "ids"]).collect()}
    assert found == dict(enumerate(totals))


def expected_trie(rows, others):
    talks = {c: [] for c in others}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    nodes = {}
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            nodes.setdefault(tuple(talks[conv][:depth]), []).append(conv)
    out = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        ends = ",".join(str(c) for c in members if len(talks[c]) == len(node))
        out.append((
            members[0], len(node), nodes[node[:-1]][0] if node else None, len(members),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n and m for m in below) for n in below),
            sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_equals_brute_force(spark):
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["hi", "hello  there", "a b c"]), "x")
            for c in range(40) for t in range(rng.randint(1, 5))]
    rows += [(c, t, "user", "the same words", "x") for c in range(50, 90) for t in range(3)]
    rows += [(100, t, "user", f"long talk {t}", "x") for t in range(70)]
    rows += [(101, None, None, None, None), (101, 2, "user", "b", "x"), (101, 2, "user", "a", "x"),
             (101, 2, "user", "a", "x"), (None, 1, "user", "a", "x")]
    found = prefix_trie(spark.createDataFrame(rows, TURNS),
                        spark.createDataFrame([(0,), (200,), (None,)], "conv_id bigint"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected_trie(rows, [200])


def test_trie_of_nothing(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    tree = PageTree([-1, 0, 1, 1, 0, 4], [(f"f{i}", "all") for i in range(6)], [None, None, "a", "b", None, "c"])
    pages = forest([tree, tree])
    model = Model(rng.normal(size=1 << 14), rng.normal(size=(2, 2, 2)))
    likely, joint = marginals(pages, model)
    weights = {}
    for labels in itertools.product((0, 1), repeat=6):
        own = sum(model.weights[pages.slots[2 * i:2 * i + 2]].sum() for i in range(6) if labels[i])
        ties = sum(model.ties[pages.leaf[i], labels[p], labels[i]] for i, p in enumerate(tree.parents) if i)
        weights[labels] = np.exp(own + ties)
    total = sum(weights.values())
    expected = [sum(w for x, w in weights.items() if x[i]) / total for i in range(6)]
    assert np.allclose(likely, expected * 2)
    assert np.isclose(joint[5, 1, 0], sum(w for x, w in weights.items() if x[4] and not x[5]) / total)


def test_pages_are_read_like_browsers_do():
    page = ("<title>T</title><p>One <b>two<br>three<p>a &amp; b&nbsp;c<!-- <p>no --><ul><li>x<li>y</ul>"
            "<script>'</p>'</script><button>go</button> end <div class='a>b'>last</div>1 < 2<p cut off")
    assert [t for t in parse_page(page).texts if t] == [
        "One two three", "a & b c", "x", "y", "end", "last", "1 < 2"]
    assert parse_page("").texts == [None]


def made_page(i, menu=True):
    lines = [f"Title {i}", f"A sentence number {i} with several words.", "Another one follows & ends."]
    html = "".join(f"<p>{line}</p>" for line in lines).replace("&", "&amp;")
    side = '<nav><a href="/">Home</a> <a href="/b">More</a></nav>' if menu else ""
    return (f"{side}<div class='comments'><p>A reader says that number {i} is good.</p></div>"
            f"<article>{html}</article><footer>&copy; site {i}</footer>"), "\n".join(lines)


def test_main_text_of_odd_pages(spark):
    model = fit(spark.createDataFrame([made_page(i, i % 3 > 0) for i in range(60)], "html string, main_text string"))
    page, text = made_page(1000)
    long = page.replace("</article>", "<p>One more line of text.</p>" * 20000 + "</article>")
    deep = "<div>" * 3000 + page
    rows = [(1, page, "old"), (1, page, "old"), (2, None, "old"), (3, "", None), (4, long, None), (5, deep, None)]
    df = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    found = [(r.page_id, r.text) for r in extract_text(df, model).collect()]
    assert found == [(1, text), (1, text), (2, ""), (3, ""),
                     (4, text + "\nOne more line of text." * 20000), (5, text)]
    assert extract_text(df.limit(0), model).collect() == []
    assert main_texts([parse_page("<nav><a href='/'>Home</a></nav>")], model) == [""]
