"""Fill-in-the-middle, benchmark leaks and clusters of vectors, on small made-up rows against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pos_ledger.llm import centroids, decontaminate, fill_in_middle, jobs

WORDS = "amber brook cedar delta ember frost grove heath inlet jetty knoll larch marsh north ocean pine quay ridge".split()
DOCS = "doc_id bigint, text string, example string, leaks int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def prose(seed, count):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(count))


@pytest.fixture(scope="module")
def items():
    """Test items of many words, of few, of none, and one listed twice under two names."""
    texts = {1: prose(1, 40), 2: prose(2, 12), 3: "Pine, quay?", 4: "...", 5: None, 6: prose(6, 25), 7: prose(6, 25), 10: prose(1, 23)}
    return [(k, t, "x") for k, t in texts.items()] + [(1, texts[1], "x")]


@pytest.fixture(scope="module")
def rows(items):
    """Documents with and without passages of the items, and odd texts."""
    long, short = items[0][1].split(), items[1][1]
    texts = [
        prose(20, 60),
        " ".join([prose(21, 30), *long[5:17], prose(22, 9)]),
        " ".join([prose(23, 8), *long[:9], "gap", *long[9:18]]),
        ";  ".join(long).upper() + "\n" + short,
        f"é{short}é {short}",
        "one pine quay more, pine-quay",
        " ".join([*long[30:], *long[:20], *long[30:]]),
        prose(6, 25),
        "pine",
        *(None, "", " \n", "ñandú 漢字🙂é", "has <S> inside", "<P", "a" * 70000, "é" * 70000, "word " * 3000),
    ]
    found = [(k, t, "clash", k) for k, t in enumerate(texts)]
    return [*found, found[1], (None, "no id", None, None)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory, rows, items):
    """The rows as stored tables."""
    folder = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string, name string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def expected_example(key, text):
    text = text or ""
    h1, h2, h3, h4 = (int(sha(f"1:{'' if key is None else key}")[8 * k : 8 * k + 8], 16) for k in range(4))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return key, len(text), "plain", None, None, sha(text), sha(text)
    parts = ("<S>", text[b:], "<P>", text[:a]) if h4 % 100 < 20 else ("<P>", text[:a], "<S>", text[b:])
    form = "spm" if h4 % 100 < 20 else "psm"
    return key, len(text), form, a, b - a, sha("".join([*parts, "<M>", text[a:b]])), sha(text)


def test_examples_equal_slices_of_the_text(spark, root, rows):
    got = [tuple(r) for r in jobs.middle_examples(spark, root).collect()]
    assert sorted(got, key=str) == sorted((expected_example(r[0], r[1]) for r in rows), key=str)


def test_examples_cut_between_words_and_keep_columns(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    made = fill_in_middle.fill_in_middle(docs, rate=100, unit=r"\s*\S+")
    assert made.columns == ["doc_id", "text", "leaks", "example"]
    for r in made.withColumn("back", fill_in_middle.original(F.col("example"))).collect():
        assert r.back == (r.text or "")
        if r.example.form != "plain":
            first = r.example.prefix_chars
            for cut in (first, first + r.example.middle_chars):
                assert not r.text[cut - 1 : cut].strip() or not r.text[cut : cut + 1].strip()
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_every_kind_of_container_finds_its_places():
    rng = np.random.default_rng(5)
    few = rng.choice(1 << 18, 900, replace=False)
    many = rng.choice(1 << 17, 50000, replace=False) + (1 << 19)
    runs = np.concatenate([np.arange(start, start + 700) for start in range(1 << 21, (1 << 21) + 90000, 1000)])
    offsets = np.unique(np.concatenate([few, many, runs]))
    places = fill_in_middle.Places.of(offsets)
    kinds = {type(c) for c in places.containers}
    assert kinds == {fill_in_middle.Array, fill_in_middle.Bitmap, fill_in_middle.Runs}
    assert len(places) == len(offsets)
    assert [places.select(k) for k in range(0, len(offsets), 7)] == offsets[::7].tolist()


def words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def expected_leaks(text, items):
    own, hit, found = words(text), set(), set()
    for name, item, _ in items:
        item = words(item)
        size = min(10, len(item))
        windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
        for k in range(len(own) - size + 1):
            if tuple(own[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(str(name))
    return len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)


def test_leaks_equal_all_windows(spark, root, rows, items):
    got = sorted((tuple(r) for r in jobs.benchmark_leaks(spark, root).collect()), key=str)
    want = sorted(((r[0], *expected_leaks(r[1], items)) for r in rows), key=str)
    assert got == want
    assert sum(r[-1] for r in want) >= 7


def test_leaks_from_several_automata_and_where_they_stand(spark, rows, items, monkeypatch):
    docs = spark.createDataFrame(rows, DOCS)
    tests = spark.createDataFrame(items, "item_id bigint, text string, name string")
    whole = sorted((str(r) for r in decontaminate.find_leaks(docs, tests).select("doc_id", "leaks.n_hit", "leaks.items").collect()))
    monkeypatch.setattr(decontaminate, "PART_CHARS", 200)
    found = decontaminate.find_leaks(docs, tests)
    assert found.columns == ["doc_id", "text", "example", "leaks"]
    assert sorted(str(r) for r in found.select("doc_id", "leaks.n_hit", "leaks.items").collect()) == whole
    named = {str(name): words(text) for name, text, _ in items}
    for r in found.where("leaks.n_hit > 0").collect():
        for p in r.leaks.passages:
            passage = words(r.text[p.start : p.end])
            assert passage == words(r.text)[p.first : p.after]
            assert f" {' '.join(passage)} " in f" {' '.join(named[p.item])} "
    assert decontaminate.find_leaks(docs, tests.limit(0)).where("leaks.n_hit > 0").count() == 0
    assert decontaminate.find_leaks(docs.limit(0), tests).count() == 0


def expected_clusters(vectors, dims, count):
    kept = {k: v for k, v in vectors if v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)}
    whole = {k: np.floor(64 * np.array(v)).astype(np.int64) for k, v in kept.items()}
    centres = np.array([whole[k] for k in sorted(whole, key=lambda k: sha(f"1:{k}"))[:count]])
    names, rows = list(whole), np.array(list(whole.values()))
    for step in range(4):
        far = ((rows[:, None] - centres) ** 2).sum(axis=2)
        nearest = far.argmin(axis=1)
        for c in set(nearest) if step < 3 else ():
            own = rows[nearest == c]
            centres[c] = own.sum(axis=0) // len(own)
    least = far.min(axis=1)
    return {
        k: (k, c, d, least[nearest == c].sum(), least.sum(), sha(",".join(map(str, centres[c]))))
        for k, c, d in zip(names, nearest, least, strict=True)
    }


def test_clusters_equal_exact_rounds(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(9, 64)) / 4
    vectors = [(k, (middles[k % 9] + rng.normal(size=64) / 30).tolist()) for k in range(300)]
    vectors += [(300 + k, vectors[0][1]) for k in range(150)]
    odd = [None, [], [0.5] * 63, [None] + [0.1] * 63, [float("nan")] + [0.1] * 63, [float("inf")] * 64, [0.0] * 64, [-90.0] * 64]
    vectors += [(1000 + k, v) for k, v in enumerate(odd)]
    table = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id bigint, embedding array<double>, cluster int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    want = expected_clusters(vectors, 64, 16)
    assert {r.vec_id: tuple(r) for r in jobs.vector_clusters(spark, str(tmp_path)).collect()} == want
    # Most subvectors are left without a code, and the result is the same.
    monkeypatch.setattr(centroids, "ENTRIES", 200)
    assert {r.vec_id: tuple(r) for r in jobs.vector_clusters(spark, str(tmp_path)).collect()} == want


def test_clusters_of_few_short_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25, 1.0]), (None, [0.5, 0.25, 1.0]), (None, [4.0, -4.0, 1.0])], "id int, v array<float>")
    assigned, found = centroids.cluster_vectors(table, key="id", vector="v", dims=3, clusters=5)
    assert assigned.agg(F.count("*"), F.sum("distance")).first() == (3, 0)
    assert found.agg(F.count("*"), F.sum("size"), F.sum("inertia")).first() == (3, 3, 0)
    assigned, found = centroids.cluster_vectors(table.limit(0), key="id", vector="v", dims=3)
    assert (assigned.count(), found.count()) == (0, 0)
