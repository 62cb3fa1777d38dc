"""Groups of near copies against a comparison of every two rows."""

from __future__ import annotations

import math
import random

import numpy as np
import xxhash

from storeflow.llm import embeddings, simhash
from storeflow.llm.components import connected_components


def groups_of(n: int, linked) -> list[int]:
    """The smallest reachable position of each of ``n`` rows."""
    label = list(range(n))
    pairs = [(i, j) for i in range(n) for j in range(i) if linked(i, j)]
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return label


def test_components_of_chains_stars_and_loose_ends(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (50, None), (101, 100), (60, 61)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 60: 60, 61: 60}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\x1c", "\x1d")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_documents_group_by_fingerprint(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choice(["Ab", "cd", "eé", "f", "gh"]) + str(rng.randint(0, 40)) for _ in range(400)) for _ in range(6)]
    texts = [None, "", " \t", "One", "one two", "a b c"] + base + base[:2]
    for text in base:
        for _ in range(5):
            words = text.split()
            words[rng.randrange(400)] = "changed"
            texts.append("\n".join(words))
    texts.append("long " * 30_000)
    prints = [plain_fingerprint(t) for t in texts]
    label = groups_of(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    rows = [(i + 5, t, 0) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, component_id int")
    found = simhash.simhash_groups(documents).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        i = row["doc_id"] - 5
        assert (row["fingerprint"], row["component_id"]) == (f"{prints[i]:016x}", label[i] + 5)
    assert simhash.simhash_groups(documents.limit(0)).count() == 0


def test_trees_find_every_close_pair():
    """Made-up fingerprints in tight clusters, dealt into many shards."""
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3000, 2), dtype=np.uint64)
    prints = np.unique(np.concatenate([centres[rng.integers(0, 60, 3000)] ^ flips[:, 0] ^ flips[:, 1],
                                       rng.integers(0, 1 << 63, 3000, dtype=np.uint64)]))
    wanted = {(i, j) for i, j in zip(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)) if i < j}
    tree, shards = simhash.Tree(prints[::7], 16), {}
    for shard, rows, lives in tree.route(prints, 3):
        shards.setdefault(shard, {True: [], False: []})[lives] += rows.tolist()
    homes = [i for s in shards.values() for i in s[True]]
    assert sorted(homes) == list(range(len(prints))) and len(shards) > 8
    met = [tuple(sorted((i, j))) for s in shards.values() for k, i in enumerate(s[True]) for j in s[True][k + 1:] + s[False]]
    assert wanted <= set(met) and len(met) == len(set(met))
    label = simhash.link_close(prints, np.arange(len(prints)), np.arange(0), 3).label
    assert all(label[i] == label[j] for i, j in wanted)


def test_vectors_group_by_cosine_within_labels(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    vectors = [(centres[i % 30] + rng.normal(size=24) * 0.04 * (i % 4)).tolist() for i in range(600)]
    vectors[5:8] = [vectors[4]] * 3
    odd = [None, [], [0.0] * 24, [1.0, None] + [0.0] * 22, [math.nan] * 24, [math.inf] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i + 1, v, i % 3 if i % 50 else None, "x") for i, v in enumerate(vectors)] + [(900 + i, v, 1, "x") for i, v in enumerate(odd)]

    def linked(i: int, j: int) -> bool:
        (_, a, k, _), (_, b, m, _) = rows[i], rows[j]
        if k is None or k != m or not a or not b or len(a) != len(b) or None in a + b:
            return False
        x, y = np.array(a), np.array(b)
        return bool(np.isfinite([*x, *y]).all() and x.any() and y.any() and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98)

    label = groups_of(len(rows), linked)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, component_id string")
    found = {r["vec_id"]: r for r in embeddings.embedding_groups(table).collect()}
    assert len(found) == len(rows)
    for i, row in enumerate(rows):
        got, root = found[row[0]], rows[label[i]][0]
        assert (got["n_links"], got["component_id"], got["kept"]) == (
            sum(linked(i, j) for j in range(len(rows)) if j != i), root, row[0] == root), row[0]
    assert embeddings.embedding_groups(table.limit(0)).count() == 0


def test_trees_count_each_pair_once(monkeypatch, spark):
    """Small leaves in small blocks: pairs meet in many leaves and count once."""
    monkeypatch.setattr(embeddings, "LEAF_ROWS", 20)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(4, 16))
    rows = np.concatenate([base[i % 4] + rng.normal(size=(1, 16)) * 0.05 for i in range(400)])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    wanted = (units @ units.T >= 0.98).sum(axis=1) - 1
    table = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in embeddings.embedding_groups(table).collect()}
    missed = sum(wanted[i] - found[i] for i in range(len(rows)))
    assert all(found[i] <= wanted[i] for i in range(len(rows))) and missed <= 0.01 * wanted.sum()
