"""Set joins, clusters and conversation tries against plain Python, on small invented rows with odd ones among them.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import centroids, jobs, setjoin, turntrie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "one", "ONE", "one two three", "two one three", "x " * 5000]
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([6, 40, 120]))]
        texts += [edited(rng, base, rng.randrange(4)) for _ in range(8)] + [" ".join(base).upper()] * 2
    passage = " ".join(f"common{i}" for i in range(60))
    texts += [f"{passage} {edited(rng, ['word'] * 40, 40)}" for _ in range(20)]
    docs = [(i, t) for i, t in enumerate(texts)]

    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert 12 < len(set(root)) < len(root) - 20
    df = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, set int, token string").repartition(3)
    got = {r.id: (r.n_shingles, r.component) for r in setjoin.similar_documents(df, shingle_words=4, percent=85).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_similar_documents_without_ids_or_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text), (None, text), (7, text), (7, text), (None, "alone here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.id, r.component) for r in setjoin.similar_documents(docs).collect()), key=str)
    assert got == sorted([(None, 7), (None, 7), (7, 7), (7, 7), (None, None), (None, None)], key=str)
    assert setjoin.similar_documents(docs.limit(0)).collect() == []


def test_edited_copies_of_a_text_do_not_meet_each_other(spark, monkeypatch):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(150)]

    def copy(edits):  # edits so far apart that each changes four shingles
        return " ".join(f"new{rng.randrange(10**9)}" if i in edits else w for i, w in enumerate(base))

    # Two edits leave a copy similar to the text, three don't.
    texts = [" ".join(base)] + [copy(rng.sample(range(5, 145, 5), n)) for n in (2, 3) for _ in range(40)]
    tables = {}
    write = setjoin.written
    monkeypatch.setattr(setjoin, "written", lambda df, name: tables.setdefault(name, []).append(write(df, name)) or tables[name][-1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r.component for r in setjoin.similar_documents(docs, shingle_words=4, percent=85).collect()}
    assert [got[i] for i in range(41)] == [0] * 41
    (matrix,) = tables["token-group-matrix"]
    assert matrix.groupBy("token").count().agg(F.max("count")).first()[0] == 1


@pytest.mark.parametrize("k", [1, 2, 9, 40])
def test_nearest_centroid_matches_all_distances(k):
    rng = np.random.default_rng(k)
    middle = rng.integers(-6, 6, (k, 3))
    vectors = rng.integers(-8, 8, (500, 3))
    apart = ((vectors[:, None] - middle[None]) ** 2).sum(2)
    nearest, distance = centroids.NearestCentroid(middle)(vectors)
    assert (nearest == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_clusters_match_plain_k_means(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = [(int(i), [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(60, 64)))]
    odd = [(100, None), (101, [1.0] * 63), (102, [1.0] * 63 + [None]), (103, [float("nan")] * 64), (104, [float("inf")] * 64), (0, vectors[0][1])]
    df = spark.createDataFrame([(*r, 1) for r in vectors + odd], "vec_id long, embedding array<double>, cluster int")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    kept = vectors + odd[-1:]
    points = np.array([np.floor(1024 * np.array(v)) for _, v in kept]).astype(np.int64)
    order = sorted(range(len(kept)), key=lambda j: (hashlib.sha256(f"3:{kept[j][0]}".encode()).hexdigest(), points[j].tolist()))
    middle = points[order[:8]]
    for turn in range(11):
        apart = ((points[:, None] - middle[None]) ** 2).sum(2)
        nearest = apart.argmin(1)
        if turn < 10:
            middle = np.array([points[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else middle[c] for c in range(8)])
    got = jobs.embedding_clusters(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == sorted(
        (i, int(c), int(d)) for (i, _), c, d in zip(kept, nearest, apart.min(1)))
    assert {r.inertia for r in got} == {int(apart.min(1).sum())} and sum({r.cluster: r.cluster_inertia for r in got}.values()) == got[0].inertia
    df.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert jobs.embedding_clusters(spark, f"{tmp_path}/none").collect() == []


@pytest.mark.parametrize("stretch", [2, 1 << 16])
def test_conversation_trie_matches_plain_prefixes(spark, tmp_path, monkeypatch, stretch):
    monkeypatch.setattr(turntrie, "STRETCH", stretch)
    rng = random.Random(4)
    turns = {c: [(rng.choice(["user", ""]), rng.choice(["a b", "c", ""])) for _ in range(rng.randint(1, 12))] for c in [*range(25), 47, 90]}
    turns[90] = [("user", f"long {i}") for i in range(60)]
    turns[12] = turns[11]
    rows = [(c, t if t else None, r or None, x or None, 0) for c, said in turns.items() for t, (r, x) in enumerate(said)]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", 0)], "conv_id long, turn long, role string, text string, depth int")
    df.repartition(4).write.parquet(f"{tmp_path}/conversations.parquet")

    members = defaultdict(list)
    full = {}
    for c, said in turns.items():
        h = zlib.crc32(str(c).encode()) % 4
        full[c] = tuple(turns.get(c - c % 20, [])[:h] + said[h:])
        for d in range(len(full[c]) + 1):
            members[full[c][:d]].append(c)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, inside in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(inside) - 1) * len(WORD.findall(node[-1][1])) if node else 0
    want = [(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if full[c] == n).encode()).hexdigest()) for n, m in members.items()]
    got = jobs.conversation_prefixes(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    if stretch == 2:
        df.where(F.lit(False)).write.parquet(f"{tmp_path}/none/conversations.parquet")
        assert jobs.conversation_prefixes(spark, f"{tmp_path}/none").collect() == []
