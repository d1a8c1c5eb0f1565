"""The main text of web pages, found by a tree-structured graphical model.

Every node of a page's tree either holds main text or doesn't.  A node's own
features speak for one or the other, and potentials between parent and child tie
the nodes together.  Sum-product messages, first up and then down the tree, give
each node's exact marginal.  The weights are learned from labelled pages.
"""

from __future__ import annotations

import zlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meetinghouse.llm.page_tree import PageTree, parse_page
from meetinghouse.llm.tokens import text_slices

# Features are hashed to this many weights.
SLOTS = 1 << 14

# Labelled pages that a model is fitted to, at most.
TRAINING_PAGES = 1000


class Model(NamedTuple):
    """``weights`` speak for main text; ``ties`` [leaf or not, parent, child]."""

    weights: np.ndarray
    ties: np.ndarray


class Forest(NamedTuple):
    """Several page trees as arrays: features of node ``i`` lie in ``slots`` from
    ``starts[i]`` on, and ``levels`` has the nodes by depth, from the roots down."""

    slots: np.ndarray
    starts: np.ndarray
    parents: np.ndarray
    leaf: np.ndarray
    levels: list[np.ndarray]


@lru_cache(1 << 16)
def slots(features: tuple[str, ...]) -> tuple[int, ...]:
    return tuple(zlib.crc32(f.encode()) % SLOTS for f in features)


def forest(trees: list[PageTree]) -> Forest:
    """Lay trees side by side."""
    found = [slots(f) for t in trees for f in t.features]
    first = np.cumsum([0, *[len(t.parents) for t in trees]])
    parents = np.concatenate([np.where((p := np.array(t.parents)) < 0, -1, p + n)
                              for t, n in zip(trees, first)])
    depth = []
    for tree in trees:
        here = []
        for parent in tree.parents:
            here.append(here[parent] + 1 if parent >= 0 else 0)
        depth += here
    order = np.argsort(depth, kind="stable")
    cuts = np.cumsum(np.bincount(depth))[:-1]
    return Forest(np.fromiter((s for f in found for s in f), np.int64),
                  np.cumsum([0, *[len(f) for f in found[:-1]]]), parents,
                  np.array([t is not None for tree in trees for t in tree.texts]).astype(np.int64),
                  np.split(order, cuts))


def marginals(pages: Forest, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """By sum-product: how likely each node holds main text, and the joint
    distribution of each node's parent and itself (zero for roots)."""
    n = len(pages.parents)
    own = np.zeros((n, 2))
    own[:, 1] = np.add.reduceat(model.weights[pages.slots], pages.starts)
    ties = model.ties[pages.leaf]
    up = np.zeros((n, 2))
    for nodes in reversed(pages.levels[1:]):
        up[nodes] = np.logaddexp.reduce(ties[nodes] + own[nodes, None, :], axis=2)
        for side in (0, 1):
            np.add.at(own[:, side], pages.parents[nodes], up[nodes, side])
    joint = np.zeros((n, 2, 2))
    for nodes in pages.levels[1:]:
        parents = pages.parents[nodes]
        rest = own[parents] - up[nodes]
        pair = rest[:, :, None] + ties[nodes] + own[nodes, None, :]
        joint[nodes] = np.exp(pair - np.logaddexp.reduce(pair.reshape(-1, 4), axis=1)[:, None, None])
        # From here on ``own`` also has what the rest of the page says.
        own[nodes] += np.logaddexp.reduce(rest[:, :, None] + ties[nodes], axis=1)
    own -= own.max(axis=1, keepdims=True)
    odds = np.exp(own)
    return odds[:, 1] / odds.sum(axis=1), joint


def node_labels(tree: PageTree, main_text: str) -> np.ndarray:
    """1 for runs of text that are lines of ``main_text`` and for what holds such runs."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    labels = np.array([t is not None and t in lines for t in tree.texts], np.int64)
    for node in range(len(labels) - 1, 0, -1):
        labels[tree.parents[node]] |= labels[node]
    return labels


def fit(labelled: DataFrame, html: str = "html", main_text: str = "main_text", steps: int = 150,
        penalty: float = 0.02, most: int = TRAINING_PAGES) -> Model:
    """Fit the model to pages with known main text, one block a line.

    At most ``most`` pages take part.  Conditional likelihood is raised by gradient
    steps (Adam); NULL pages and texts count as empty.
    """
    rows = labelled.select(html, main_text).limit(most).collect()
    trees = [parse_page(r[0] or "") for r in rows] or [parse_page("")]
    pages = forest(trees)
    truth = np.concatenate([node_labels(t, r[1] or "") for t, r in zip(trees, rows)] or [np.zeros(1, np.int64)])
    child = np.flatnonzero(pages.parents >= 0)
    sizes = np.diff([*pages.starts, len(pages.slots)])

    def tie_counts(joint: np.ndarray) -> np.ndarray:
        return np.stack([joint[child][pages.leaf[child] == kind].sum(axis=0) for kind in (0, 1)])

    seen = np.zeros((len(truth), 2, 2))
    seen[child, truth[pages.parents[child]], truth[child]] = 1
    state = np.zeros(SLOTS + 8)
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        likely, joint = marginals(pages, Model(state[:SLOTS], state[SLOTS:].reshape(2, 2, 2)))
        gradient = np.concatenate([
            np.bincount(pages.slots, np.repeat(truth - likely, sizes), SLOTS),
            (tie_counts(seen) - tie_counts(joint)).ravel()]) - penalty * len(trees) * state / 100
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        state = state + 0.1 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Model(state[:SLOTS], state[SLOTS:].reshape(2, 2, 2))


def main_texts(trees: list[PageTree], model: Model) -> list[str]:
    """The runs of text that more likely than not are main text, one a line."""
    likely, _ = marginals(forest(trees), model)
    out, first = [], 0
    for tree in trees:
        out.append("\n".join(t for t, p in zip(tree.texts, likely[first:]) if t is not None and p > 0.5))
        first += len(tree.texts)
    return out


def extract_text(pages: DataFrame, model: Model, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with each page's main text as ``out``, blocks parted by line breaks.

    The whole page is read, however long.  NULL and empty pages, and pages without
    main text, have the empty text.  Repeated rows stay, and an input column
    called ``out`` gives way.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        found = []
        for part in text_slices(iter([pa.RecordBatch.from_arrays([pages], ["html"])]), "html", 1 << 20):
            found += main_texts([parse_page(h or "") for h in part.column("html").to_pylist()], model)
        return pa.array(found, pa.string())

    return pages.withColumn(out, extract(F.col(html)))
