"""Benchmark leaks, centroid clusters and source divergence against plain versions of
the same definitions, on small tables made up here with null, empty, long and repeated rows."""

import hashlib
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerwatch.llm import benchmark_leaks, centroid_clusters, source_divergence

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCS = "doc_id long, text string, lang string, source string, n_words long, term string, tile int"


def _prose(random, vocabulary, n):
    return " ".join(random.choice(vocabulary, n, p=_weights(len(vocabulary))))


def _weights(n):
    weights = 1 / np.arange(1, n + 1)
    return weights / weights.sum()


def _vocabulary():
    syllables = ["Ba", "ké", "do", "RI", "su", "日本", "ñ", "tol", "x", "institutional"]
    return [a + b for a in syllables for b in syllables]


# -- benchmark leaks ---------------------------------------------------------------------

def _words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _plain_leaks(docs, items, window):
    windows = defaultdict(set)
    for item, text in items:
        words = _words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            windows[tuple(words[start : start + length])].add(item)
    found = []
    for doc, text in docs:
        words, hit, items = _words(text), set(), set()
        for length in {len(w) for w in windows}:
            for start in range(len(words) - length + 1):
                owners = windows.get(tuple(words[start : start + length]))
                if owners:
                    hit.update(range(start, start + length))
                    items |= owners
        found.append((doc, len(words), sorted(hit), sorted(str(item) for item in items if item is not None)))
    return found


@pytest.mark.parametrize("block_bytes", [benchmark_leaks.BLOCK_BYTES, 4000])
def test_leaks_equal_a_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(benchmark_leaks, "PIECE_WORDS", 50)  # some items then take several pieces
    random, vocabulary = np.random.default_rng(3), _vocabulary()
    items = [(i, _prose(random, vocabulary, n)) for i, n in enumerate([10, 11, 3, 1, 120, 200, 59, 60])]
    items += [(20, items[4][1]), (None, items[0][1]), (21, None), (22, ""), (23, "?!"), (5, items[5][1])]
    planted = [items[4][1], items[0][1].upper().replace(" ", "\n--"), " ".join(items[5][1].split()[40:75]), items[2][1]]
    texts = [_prose(random, vocabulary, 300) for _ in range(40)]
    texts += [f"{_prose(random, vocabulary, 20)} {p} {_prose(random, vocabulary, 20)}" for p in planted]
    texts += [None, "", " ", planted[0], planted[0], items[7][1] * 30, "a" * 100_000, " ".join(items[0][1].split()[:9])]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "t", 0) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_leaks.find_benchmark_text(docs, benchmark, block_bytes=block_bytes)
    got = [
        (r["doc_id"], r["n_words"], [w for s in r["hits"] for w in range(s["first_word"], s["last_word"] + 1)], r["items"])
        for r in found.orderBy("doc_id").collect()
    ]
    assert got == _plain_leaks(list(enumerate(texts)), items, 10)
    assert set(found.columns) == set(docs.columns) | {"hits", "items"}
    assert sum(bool(row[2]) for row in got) >= 8


def test_empty_benchmark_or_documents_find_nothing(spark):
    docs = spark.createDataFrame([(1, "one two", "en", "s", 0, "t", 0)], DOCS)
    benchmark = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert [r["hits"] for r in benchmark_leaks.find_benchmark_text(docs, benchmark.limit(0)).collect()] == [[]]
    assert benchmark_leaks.find_benchmark_text(docs.limit(0), benchmark).count() == 0


def test_leak_report_columns(spark, tmp_path):
    text = "Which of these seven small rivers runs past the old mill"
    rows = [(1, f"so: {text}?", "en", "s", 0, "t", 0), (2, None, "en", "s", 0, "t", 0)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, text), (9, text.lower())], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    assert sorted(map(tuple, benchmark_leaks.document_leaks(spark, str(tmp_path)).collect())) == [
        (1, 12, 11, 2, digest("10,9"), True), (2, 0, 0, 0, digest(""), False)]


# -- centroid clusters -------------------------------------------------------------------

def _plain_clusters(rows, k, rounds):
    ids, vectors = [i for i, _ in rows], np.array([np.floor(64 * np.array(v, float)) for _, v in rows]).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:k]
    centroids = vectors[order].copy()
    for turn in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        for number in set(cluster.tolist()) if turn < rounds else ():
            centroids[number] = vectors[cluster == number].sum(axis=0) // (cluster == number).sum()
    distance = distances.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted(
        (i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), digests[c])
        for i, c, d in zip(ids, cluster, distance)
    )


def test_clusters_equal_plain_integer_means(spark, tmp_path):
    random = np.random.default_rng(5)
    centres = random.normal(0, 0.3, (9, 64))
    usable = [(i, (centres[i % 9] + random.normal(0, 0.1, 64)).astype(np.float32).tolist()) for i in range(400)]
    usable += [(i, usable[0][1]) for i in range(400, 700)]  # a large group of equal vectors
    usable += [(700, [0.0] * 64), (701, [5000.0] * 64), (702, [-0.001] * 64)]
    odd = [None, [], [0.1] * 63, [0.1] * 65, [0.1] * 63 + [None], [0.1] * 63 + [float("nan")], [0.1] * 63 + [float("inf")]]
    rows = [(i, v, 1) for i, v in [*usable, *enumerate(odd, 1000)]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, centroid_clusters.embedding_clusters(spark, str(tmp_path)).collect())) == _plain_clusters(usable, 16, 3)
    few = table.where("vec_id < 5 or vec_id >= 1000")
    assert sorted(map(tuple, centroid_clusters.cluster_vectors(few).collect())) == _plain_clusters(usable[:5], 16, 3)
    assert centroid_clusters.cluster_vectors(table.limit(0)).count() == 0


def test_search_drops_no_nearest_centroid():
    random = np.random.default_rng(6)
    vectors, centroids = random.integers(-50, 50, (3000, 64)), random.integers(-50, 50, (20, 64))
    centroids[7], vectors[:20] = centroids[3], centroids  # ties and exact hits
    for scale in (1, 10**8):  # the larger one leaves plain 64-bit sums
        number, distance = centroid_clusters.nearest_centroids(vectors * scale, centroids * scale)
        plain = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        assert (number == plain.argmin(axis=1)).all()
        assert distance.tolist() == [int(d) * scale**2 for d in plain.min(axis=1)]


# -- source divergence -------------------------------------------------------------------

def _plain_divergence(docs, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in docs:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = []
    for lang in held:
        kept = [term for term, n in held[lang].items() if n >= 3]

        def parts(count):
            total = sum(count[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (count[term] + 1) // total for term in kept}

        own = {source: count for (l, source), count in counts.items() if l == lang}
        p, q = {source: parts(count) for source, count in own.items()}, parts(sum(own.values(), Counter()))
        apart = lambda a, b: (a - b) ** 2 // b
        for source in own:
            pairs = [(sum(apart(p[source][t], p[o][t]) for t in kept), o) for o in own if o != source]
            terms = [(apart(p[source][t], q[t]), t) for t in kept if own[source][t] and p[source][t] > q[t]]
            for part, values, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:last]
                found += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


@pytest.mark.parametrize("small", [False, True])
def test_divergence_equals_plain_counts(spark, monkeypatch, small):
    if small:  # several slices, blocks of terms and tiles of sources
        monkeypatch.setattr(source_divergence, "SLICE_BYTES", 500)
        monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 20)
        monkeypatch.setattr(source_divergence, "TILE_SOURCES", 3)
    random, vocabulary = np.random.default_rng(4), _vocabulary()
    docs = [(i, _prose(random, np.roll(vocabulary, i % 7), 60), "ab"[i % 2], f"s{i % 7}") for i in range(150)]
    docs += [(200, None, "a", "s1"), (201, "", "a", "silent"), (202, "ab!c 9d", None, None), (203, "once", "c", "s0"),
             (204, "w" * 40_000, "a", "s2"), (205, "Ba" * 3000, "a", "s2"), (206, "Ba" * 3000 + "x", "a", "s2")]
    docs += [(300 + i, "same text here", "a", "hot") for i in range(200)]
    table = spark.createDataFrame([(i, t, l, s, 0, "t", 0) for i, t, l, s in docs], DOCS)
    got = sorted(map(tuple, source_divergence.source_divergence(table, top_terms=30).collect()))
    assert got == _plain_divergence(docs, 30)
    assert source_divergence.source_divergence(table.limit(0)).count() == 0


def test_pointers_sort_words_that_share_long_beginnings():
    words = [b"abcdefg", b"abcdefgh", b"abcdefghijklmn", b"abcdefghijklmno", b"abcdefg", b"b", b"abcdefghijklmn", b"a"]
    letters = np.frombuffer(b"\0".join(words), np.uint8)
    starts, lengths = source_divergence.word_pointers(letters, np.array([0]))
    order, run = source_divergence.sort_pointers(letters, starts, lengths)
    assert [words[i] for i in order] == sorted(words)
    assert run.tolist() == [sorted(words).index(word) for word in sorted(words)]
