"""Importance resampling, toxicity and the manifest against plain-Python readings of small rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cadastro.llm import importance, manifest, queries, toxicity


def slow_resample(docs, target, percent=25):
    """``docs`` as (id, text) pairs; rows of id, features, weight, score and rank."""

    def features(text):
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = words + [" ".join(words[i : i + 2]) for i in range(len(words) - 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features(text)[1])
    for text in target:
        t.update(features(text)[1])
    n_s, n_t = sum(s.values()), sum(t.values())
    rows = []
    for i, text in docs:
        words, buckets = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= 20))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: n for n, r in enumerate(able[: percent * len(able) // 100], 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_selection_finds_every_rank(spark):
    pick = random.Random(2)
    rows = [(pick.randint(0, 9), pick.randint(-5, 5), i) for i in range(200)]
    keys = spark.createDataFrame(rows, "a long, b long, c long").repartition(5).sortWithinPartitions("a", "b", "c").checkpoint()
    for count in (0, 1, 57, 199, 200):
        assert importance.last_selected(keys, count, settled=0) == (sorted(rows)[count - 1] if count else None)


# Insults made up for these tests.
INSULTS = ["blockhead", "nitwit", "dimwit", "fathead"]


def test_corrected_risk_slopes_match_the_risk():
    toxic, prior = np.array([True, True, False, False, False]), 0.3

    def risk(z):
        harmless = np.logaddexp(0, z)[~toxic].mean() - prior * np.logaddexp(0, z)[toxic].mean()
        return -harmless if harmless < 0 else harmless + prior * np.logaddexp(0, -z)[toxic].mean()

    for z in (np.array([0.5, -1, 0.2, 0.1, -2]), np.array([9.0, 8, -3, -4, -5])):
        slopes = [(risk(z + e) - risk(z - e)) / 2e-5 for e in np.eye(5) * 1e-5]
        assert toxicity.corrected_risk_slopes(z, toxic, prior) == pytest.approx(slopes, abs=1e-6)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def slow_tree(leaves):
    """The root, and each leaf's siblings in order."""
    paths, level = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for i in range(0, len(level), 3):
            run = level[i : i + 3]
            for digest, under in run:
                for leaf in under:
                    paths[leaf] += [d for d, u in run if u is not under]
            above.append((sha("".join(d for d, _ in run)), [x for _, u in run for x in u]))
        level = above
    return level[0][0], paths


def slow_manifest(rows):
    def leaf(*values):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    trees = {}
    for r in rows:
        trees.setdefault(r.source, []).append((r.doc_id, leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text), r))
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    for tree in trees.values():
        tree.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    built = {s: slow_tree([leaf for _, leaf, _ in trees[s]]) for s in sources}
    root, upper = slow_tree([built[s][0] for s in sources])
    found = []
    for source, top in zip(sources, upper):
        for (i, digest, r), path in zip(trees[source], built[source][1]):
            tampered = i is not None and zlib.crc32(str(i).encode()) % 2 == 0 and "\n" in (r.text or "")
            found.append((i, digest, built[source][0], root, sha("".join(path + top)), not tampered))
    return sorted(found, key=repr)


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 27, 28, 80])
def test_log_positions_follow_from_level_and_number(leaves):
    height = manifest.height_of(leaves)
    log = manifest.append_log([str(i) for i in range(leaves)], height)
    level = [str(i) for i in range(leaves)]
    for up in range(height + 1):
        assert [log[manifest.log_position(up, i, leaves)] for i in range(len(level))] == level
        level = [sha("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    assert len(log) == manifest.log_position(height, 0, leaves) + 1
