"""The corpus pipeline on small made-up documents."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, quality int, copies string, _language string"
WORDS = {
    "en": "the morning boat went past a quiet harbour where fishers mended nets and children threw stones into green water".split(),
    "de": "der alte Müller ging durch den Wald und suchte seine Katze während über dem Dorf langsam die Sonne unterging".split(),
}


def prose(rng, lang, count):
    lines = [" ".join(rng.choice(WORDS[lang]) + str(rng.randrange(10)) * rng.randrange(2) for _ in range(12)) for _ in range(count // 12)]
    return "\n".join(lines)


@pytest.fixture(scope="module")
def rows():
    """Forty clean documents, copies and near copies of some, and junk."""
    rng = random.Random(8)
    clean = [(k, prose(rng, ("en", "de")[k % 2], 240), ("en", "de")[k % 2]) for k in range(40)]
    copies = [(100 + k, clean[k][1] if k % 2 else clean[k][1].upper(), clean[k][2]) for k in range(6)]
    near = [(200 + k, clean[k][1] + "\nand one more line", clean[k][2]) for k in range(10, 16)]
    junk = [(300, None, None), (301, "", "en"), (302, "too short", "en"), (303, "5 " * 300, None), (304, "buy now " * 200, "en")]
    return [(*r, "web", 1, "x", "y") for r in [*clean, *copies, *near, *junk]]


def stored(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.mark.parametrize("labelled", [True, False])
def test_clean_documents_stay_once_and_are_packed(spark, tmp_path, rows, labelled):
    root = stored(spark, tmp_path, [r if labelled else (*r[:2], None, *r[3:]) for r in rows])
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
        counts.append(docs.count())
    # The length of the junk decides at which of the first two stages it goes.
    assert counts[1:] == [52, 46, 40]
    packed = corpus_pipeline.run(spark, root)
    assert {r[0] % 100 for r in packed.select("doc_id").distinct().collect()} == set(range(40))


def test_empty_table_gives_an_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(spark, tmp_path, [])).count() == 0
