"""Near-duplicates, neighbours, mixing, packing, preferences and pages against brute force on small rows."""

import random
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cadastro.llm import curriculum, packing, page_text, permutation_index, preferences, queries, simhash
from cadastro.operators.components import connected_components


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("size", [1, 2, 4, 7])
def test_fingerprint_of_odd_bytes(size):
    # Made-up texts: too short for a shingle, odd spaces, and bytes that are no UTF-8.
    for text in (b"A", b"a b", b" One\ttwo\x0bTHREE\x0c\r\nfour ", b"\xff\x00 \x1c \xc3\x89 x y z", b"same " * 70_000):
        words = text.lower().split()
        shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, size) == expected
    assert simhash.fingerprint(b" \n", size) == 0


def test_links_connect_all_near_fingerprints(spark):
    chance = np.random.default_rng(3)
    prints = chance.integers(0, 1 << 63, 300, dtype=np.uint64)
    for i in range(1, 200, 2):  # chains of fingerprints up to three bits apart
        prints[i] = prints[i - 1] ^ np.uint64(np.bitwise_or.reduce(np.uint64(1) << chance.integers(0, 63, 3, dtype=np.uint64)))
    prints = np.unique(np.concatenate([prints, np.arange(40, dtype=np.uint64)]))
    near = [(i, j) for i in range(len(prints)) for j in range(i) if int(prints[i] ^ prints[j]).bit_count() <= 4]
    rows = spark.createDataFrame([(int(p),) for p in prints], "print long")
    for tile_rows in (simhash.TILE_ROWS, 10):
        links = simhash.link_fingerprints(rows, tile_rows=tile_rows).collect()
        number = {int(p): i for i, p in enumerate(prints)}
        got = slow_components([(number[r.a], number[r.b]) for r in links], range(len(prints)))
        assert got == slow_components(near, range(len(prints)))


@pytest.mark.parametrize("alike", [0, 1200])
def test_tiles_are_linked_like_all_their_pairs(alike):
    chance = np.random.default_rng(5)
    prints = chance.integers(0, 1 << 64, 1500, dtype=np.uint64)
    near = prints[:400] ^ (np.uint64(1) << chance.integers(0, 64, 400, dtype=np.uint64))
    # One bit in each quarter: all have equal counts, and more than one comparison takes.
    bit = np.uint64(1) << np.arange(16, dtype=np.uint64)
    same = (bit[:, None, None] | bit[:, None] << np.uint64(16) | bit << np.uint64(32) | np.uint64(1 << 48)).ravel()[:alike]
    prints = chance.permutation(np.unique(np.concatenate([prints, near, same])))
    half = len(prints) // 2
    for a, b in ((prints, None), (prints[:half], prints[half:]), (prints[:1], prints[1:])):
        close = np.bitwise_count(prints[:, None] ^ prints) <= 4
        if b is not None:
            close[: len(a), : len(a)] = close[len(a) :, len(a) :] = False
        pairs = [(int(prints[i]), int(prints[j])) for i, j in np.argwhere(close) if i < j]
        links = [(int(x), int(y)) for x, y in zip(*simhash.near_links(a, b))]
        nodes = prints.tolist()
        assert slow_components(links, nodes) == slow_components(pairs, nodes)
        assert len(links) < len(prints)


def test_fingerprints_far_apart_by_their_counts_are_not_compared():
    prints = np.random.default_rng(6).integers(0, 1 << 64, 60_000, dtype=np.uint64)
    tile = prints[np.bitwise_count(prints) == 32]
    tile = tile[np.lexsort(simhash._quarter_counts(tile))]
    compared = sum((end - start) * len(places) for start, end, places in simhash._near_places(tile, tile, 4))
    assert compared < 0.5 * len(tile) ** 2


def test_long_chains_settle_in_few_rounds(spark, monkeypatch):
    from pyspark.sql import DataFrame

    chain = list(range(600))
    random.Random(4).shuffle(chain)
    links = [*zip(chain, chain[1:]), (5, 5), (None, 7), *[(1000, 1001 + i) for i in range(50)]]
    rounds = []
    empty = type(spark.range(0)).isEmpty
    monkeypatch.setattr(type(spark.range(0)), "isEmpty", lambda self: rounds.append(1) or empty(self))
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert isinstance(found, DataFrame)
    assert {r.node: r.component for r in found.collect()} == {i: 0 if i < 600 else 1000 for i in [*range(600), *range(1000, 1051)]}
    assert len(rounds) <= 14


def test_nearest_neighbours(spark):
    chance = np.random.default_rng(1)
    vectors = chance.normal(size=(900, 16))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    vectors[500:530] = vectors[20]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (None, [1.0] * 16), (2080, [1.0])]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>")
    found = {}
    for r in permutation_index.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 900, 20))
    exact = vectors.astype(float)
    hits = 0
    for query, near in found.items():
        scores = (exact * exact[query]).sum(axis=1)
        best = [i for i in np.lexsort([np.arange(900), -scores]) if i != query][:10]
        assert [s for _, s in near] == pytest.approx([scores[i] for i, _ in near], abs=1e-12)
        hits += len({i for i, _ in near} & set(best))
    assert hits >= 0.9 * 10 * len(found)
    assert [i for i, _ in found[20]] == list(range(500, 510))
    assert permutation_index.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_neighbours_of_vectors_of_any_length(spark, spread):
    chance = np.random.default_rng(2)
    vectors = chance.normal(size=(3000, 32))
    vectors *= np.exp(chance.normal(size=(3000, 1)) * spread) / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    scores = vectors[::50] @ vectors.T
    scores[np.arange(60), np.arange(0, 3000, 50)] = -np.inf
    best = {(50 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:20]}
    for reranked, least in ((permutation_index.RERANKED, 0.93), (1.0, 1.0)):
        rows = permutation_index.nearest_neighbours(table, F.col("vec_id") % 50 == 0, reranked=reranked).collect()
        assert len({(r.query_id, r.vec_id) for r in rows} & best) >= least * len(best)


def test_few_vectors_give_all_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    rows = permutation_index.nearest_neighbours(table, F.col("vec_id") == 0).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in rows) == [(1, 1, 0.5), (2, 2, -1.0)]


def test_mix_lists_the_training_order(spark, tmp_path):
    rows = [(i, "word " * (i % 7), None if i % 5 == 0 else f"s{i % 3}") for i in range(60)] + [(1, "word ", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    mixed = queries.mixed_sources(spark, str(tmp_path)).collect()
    assert len(mixed) == len(rows)
    assert all(len(r.places) == len(r.due) for r in mixed)
    uses = sorted((place, moment) for r in mixed for place, moment in zip(r.places, r.due))
    assert [place for place, _ in uses] == list(range(1, len(uses) + 1))
    assert [moment for _, moment in uses] == sorted(moment for _, moment in uses)


@pytest.mark.parametrize("tilt", [-0.5, 0.0, 0.5])
def test_moments_invert_the_schedule(spark, tilt):
    words = [10.0 * i for i in range(11)]
    due = spark.createDataFrame([(w,) for w in words], "w double").select(
        curriculum.due_at(F.col("w"), F.lit(100.0), F.lit(tilt)).alias("t")
    )
    assert [100 * ((1 - tilt) * r.t + tilt * r.t**2) for r in due.collect()] == pytest.approx(words, abs=1e-9)


def slow_pack(sizes, sources, clusters, capacity):
    bins, placed = [], [None] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [b for b in bins if b[0] >= sizes[i] and not b[1] & sources[i] and not b[2] & clusters[i]]
        best = min(fits, key=lambda b: b[0], default=None)
        if best is None:
            bins.append(best := [capacity, 0, 0])
        placed[i] = capacity - best[0]
        best[0] -= sizes[i]
        best[1] |= sources[i]
        best[2] |= clusters[i]
    return len(bins), sorted(b[0] for b in bins)


def test_packing_takes_the_tightest_compatible_bin():
    for seed in range(40):
        pick = random.Random(seed)
        n = pick.randint(1, 60)
        sizes = [pick.randint(1, 30) for _ in range(n)]
        sources = [2 << pick.randint(0, 5) if pick.random() < 0.8 else 0 for _ in range(n)]
        clusters = [2 << pick.randint(0, 9) if pick.random() < 0.5 else 0 for _ in range(n)]
        placed = packing.pack(sizes, sources, clusters, 32)
        room = {}
        for (number, _), size in zip(placed, sizes):
            room[number] = room.get(number, 32) - size
        bins, left = slow_pack(sizes, sources, clusters, 32)
        assert min(room.values()) >= 0
        assert abs(len(room) - bins) <= 1  # bins of equal room may be taken in another order
        held = {}
        for (number, _), source, cluster in zip(placed, sources, clusters):
            mask = source | cluster << 10
            assert not held.get(number, 0) & mask
            held[number] = held.get(number, 0) | mask


def test_many_near_copies_are_packed_quickly():
    start = time.process_time()
    sizes = [500 + i % 900 for i in range(50_000)]
    placed = packing.pack(sizes, [0] * len(sizes), [2 << i % 3 for i in range(len(sizes))], 2048)
    assert len({number for number, _ in placed}) >= len(sizes) // 3
    assert time.process_time() - start < 30


def test_packed_parts_cover_every_document_once(spark):
    rows = [(i, i * 37 % 400, ["a", "b", "c", "d", None][i % 5], i % 11) for i in range(200)]
    rows += [(900, None, "a", 1), (901, 0, None, None), (902, 5000, "b", 3), (902, 5000, "b", 3)]
    parts = packing.pack_documents(spark.createDataFrame(rows, "id long, size long, source string, cluster long"), 256).collect()
    total, bins = {}, {}
    for p in parts:
        total[p.id] = total.get(p.id, 0) + p.length
        if p.bin is not None:
            bins.setdefault(p.bin, []).append(p)
    assert total == {**{i: s or 0 for i, s, _, _ in rows}, 902: 10_000}
    source, cluster = {r[0]: r[2] for r in rows}, {r[0]: r[3] for r in rows}
    for held in bins.values():
        ends = sorted((p.bin_offset, p.bin_offset + p.length) for p in held)
        assert ends[0][0] == 0 and ends[-1][1] <= 256 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
        named = [source[p.id] for p in held if source[p.id]]
        assert len(named) == len(set(named))
        copies = [cluster[p.id] for p in held if cluster[p.id] is not None]
        assert len(copies) == len(set(copies))


def test_preferences(spark):
    # Chat turns made up for this test.
    ask, answer, other = ("user", "Hi?"), ("assistant", "Yes."), ("assistant", "No.")
    pairs = [
        (1, [ask, answer], [ask, other]),
        (2, [ask, answer], [ask, answer]),
        (3, [ask], [ask, other]),
        (4, None, [(None, None)]),
        (5, [ask, answer], [("user", "Hi"), answer]),
    ]
    turns = "array<struct<role:string,text:string>>"
    table = spark.createDataFrame(pairs, f"prompt_id int, chosen {turns}, rejected {turns}")
    rows = {r.prompt_id: r for r in preferences.format_preferences(table).collect()}
    assert rows[1].prompt == "<|user|>\nHi?<|end|>\n"
    assert [tuple(s) for s in rows[1].chosen_completion] == [("<|assistant|>\n", False), ("Yes.<|end|>\n", True)]
    assert [tuple(s) for s in rows[1].rejected_completion] == [("<|assistant|>\n", False), ("No.<|end|>\n", True)]
    assert (rows[2].prompt_turns, rows[2].chosen_completion, rows[2].rejected_completion) == (2, [], [])
    assert (rows[3].prompt_turns, rows[3].chosen_completion) == (1, [])
    assert (rows[4].prompt, len(rows[4].rejected_completion)) == ("", 2)
    assert rows[5].prompt_turns == 0


def test_preferences_with_columns_named_like_the_result(spark):
    turns = "array<struct<role:string,text:string>>"
    table = spark.createDataFrame([("given", 5, [], [])], f"Prompt string, prompt_turns int, chosen {turns}, rejected {turns}")
    row = preferences.format_preferences(table).first()
    assert (row.input_Prompt, row.input_prompt_turns, row.prompt, row.prompt_turns) == ("given", 5, "", 0)


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar">
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">the menu of it</a></ul></nav>
<div class="cookie-notice">We use the cookies of the site and you are in for a treat with all of them on it.</div>
<article><header><h1>A title &amp; more</h1></header><p>It was the first of the many days in which that  text
was read by all and <b>it is</b> long&nbsp;enough for this.<p>Short.<div class="ad">Buy the best of the best now</div>
<ul><li>one<li>two</ul><section class="comments"><p>I like the text of this page and it is a comment for all to see.</p></section>
</article><aside>More of the same</aside><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    text = page_text.main_text(PAGE)
    assert text.split("\n\n") == [
        "A title & more",
        "It was the first of the many days in which that text was read by all and it is long enough for this.",
        "Short.",
        "one",
        "two",
    ]
    table = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (3, "v", "<p>")], "page_id int, url string, html string")
    rows = page_text.extract_pages(table).orderBy("page_id").collect()
    assert [(r.page_id, r.url, r.n_chars) for r in rows] == [(1, "u", len(text)), (2, None, 0), (3, "v", 0), (3, "v", 0)]


LONG = "It was the first of the many days in which that text was read by all and it is long enough for this."
CYRILLIC = "Это длинный абзац русской статьи о погоде и природе, который должен остаться целиком в тексте страницы."


@pytest.mark.parametrize(
    "html, blocks",
    [
        (f'<article class="post comments-open"><p>{LONG}</p></article>', [LONG]),
        (f'<div class="share-price"><p>{LONG}</p></div><div id="notice-board"><p>{LONG}</p></div>', [LONG, LONG]),
        (f"<form><nav><a href=x>Menu</a></nav><h1>Title</h1><p>{LONG}</p><footer>us</footer></form>", ["Title", LONG]),
        (f"<nav><a>Home</a></nav><div>{CYRILLIC}</div><div>Да.</div><footer>us</footer>", [CYRILLIC, "Да."]),
        (f"<article><h4><a href=x>Linked</a></h4><p>{LONG}<ul><li><a href=x>item</a></ul></article>", ["Linked", LONG, "item"]),
        (f'<div class="comments-section"><p>{LONG}</p></div><form>{LONG[:20]}</form>', []),
        (f'<p>{LONG}</p><div class="cookie-bar"><p>{LONG}</p></div>', [LONG]),
    ],
)
def test_articles_are_kept_whole(html, blocks):
    assert page_text.main_text(html) == "\n\n".join(blocks)


def test_undecided_blocks_follow_their_nearest_neighbour():
    blocks = [page_text.Block("p", False) for _ in range(6)]
    assert page_text.spread_labels([None, True, None, None, None, False], blocks) == [True, True, True, False, False, False]
    assert page_text.spread_labels([None], blocks[:1]) == [True]
