"""Families of made-up texts that share much: the near-duplicate join against all pairs."""

import random

import pytest

from pos_ledger.llm import ngram_join
from pos_ledger.sources.workspace import stored

PERCENT = 85


def families(seed: int) -> list[tuple[int, str]]:
    """Texts with a few words replaced, so that some of a family link, most are somewhat alike, and chains form."""
    rng = random.Random(seed)
    texts = []
    for _ in range(4):
        first = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for _ in range(15):
            words = list(first)
            for at in rng.sample(range(len(words)), rng.randint(0, 6)):
                words[at] = f"w{rng.randrange(5000)}"
            texts.append(" ".join(words[: rng.randint(110, 120)]))
            if rng.random() < 0.5:
                first = words
    return list(enumerate(texts))


def all_pairs(rows: list[tuple[int, str]]) -> dict[int, int]:
    sets = {}
    for key, text in rows:
        words = text.split()
        sets[key] = {tuple(words[i : i + 4]) for i in range(len(words) - 3)}
    name = {key: key for key in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= PERCENT * len(sets[a] | sets[b]) and name[a] != name[b]:
                low, high = sorted((name[a], name[b]))
                name = {key: low if n == high else n for key, n in name.items()}
    return name


@pytest.mark.parametrize("few", [6, 50])
def test_components_of_families_equal_all_pairs(spark, monkeypatch, few):
    rows = families(few)
    expected = all_pairs(rows)
    assert 4 < len(set(expected.values())) < len(rows)
    docs = stored(spark.createDataFrame(rows, "doc_id bigint, text string"), "test")
    rounds = []
    judge = ngram_join.tell_apart
    monkeypatch.setattr(ngram_join, "tell_apart", lambda *args: rounds.append(1) or judge(*args))
    monkeypatch.setattr(ngram_join, "FEW", few)
    got = ngram_join.name_components(ngram_join.near_duplicates(docs, width=4, percent=PERCENT)).collect()
    assert {r.key: r.component_id for r in got} == expected
    if few == 50:
        # Where few share a passage, they are all compared at once.
        assert len(rounds) == 1


def test_near_copies_of_a_text_are_not_compared_with_each_other(spark, monkeypatch):
    """Each of 40 made-up copies has one word of its own; a leader connects them, so that no pairs are left to list."""
    words = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join([*words[: 3 * i], f"new{i}", *words[3 * i + 1 :]])) for i in range(40)]
    docs = stored(spark.createDataFrame(rows, "doc_id bigint, text string"), "test")
    listed = []
    judge = ngram_join.tell_apart
    monkeypatch.setattr(ngram_join, "tell_apart", lambda pairs, *rest: listed.append(pairs.count()) or judge(pairs, *rest))
    got = ngram_join.name_components(ngram_join.near_duplicates(docs, width=4, percent=PERCENT)).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 40
    assert sum(listed) < len(rows)
