"""The corpus pipeline stage by stage, on a small table made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed: int, lines: int = 6) -> str:
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeilnorst") for _ in range(rnd.randint(2, 9)))
    return "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(lines))


def junk(seed: int) -> str:
    rnd = random.Random(seed)
    return "\n".join("".join(rnd.choice("#$%|<>=019 ") for _ in range(40)) for _ in range(6))


PASSAGE = prose(900)
GOOD = [(k, prose(k)) for k in range(40)]
SHARED = [(50, f"{prose(50)}\n{PASSAGE}"), (51, f"{prose(51)}\n{PASSAGE}")]
COPIES = [(60, prose(7)), (None, prose(61)), (None, prose(62))]
BAD = [(k, junk(k)) for k in range(100, 140)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 2}", len(t or "")) for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    table(spark, [*GOOD, *SHARED, *COPIES, *BAD, (200, None), (201, "")]).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in GOOD] + [(i, 0, 0) for i, _ in BAD]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def texts(found) -> list:
    return sorted((str(r["doc_id"]), r["text"]) for r in found.collect())


def test_classifier_stage_rejects_bad_documents_only(spark, folder):
    kept = texts(STAGES["quality classifier"](spark, table(spark, GOOD + COPIES + BAD), folder))
    assert kept == sorted((str(i), t) for i, t in GOOD + COPIES)


def test_line_stage_cuts_passages_and_drops_what_is_emptied(spark, folder):
    found = STAGES["line dedup"](spark, table(spark, [*GOOD, *SHARED, (60, prose(7)), (201, "")]), folder)
    got = {r["doc_id"]: r for r in found.collect()}
    assert 60 not in got and 201 in got
    assert got[50]["text"] == SHARED[0][1]
    assert PASSAGE not in got[51]["text"] and prose(51) in got[51]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_near_duplicate_stage_keeps_one_of_each_group(spark, folder):
    kept = texts(STAGES["simhash near-dedup"](spark, table(spark, GOOD + COPIES), folder))
    assert kept == sorted((str(i), t) for i, t in GOOD + COPIES[1:])


def test_mixing_and_encoding_stages(spark, folder):
    docs = table(spark, GOOD + COPIES[1:])
    mix = STAGES["source mixing"](spark, docs, folder)
    assert mix.columns == docs.columns
    assert set(texts(mix)) <= set(texts(docs))
    encoded = STAGES["byte-level BPE"](spark, table(spark, [*GOOD, (200, None)]), folder).collect()
    assert len(encoded) == len(GOOD) + 1
    assert all(r["intact"] and bool(r["token_ids"]) == (r["doc_id"] != 200) for r in encoded)


def test_stages_return_their_columns_also_for_empty_tables(spark, folder):
    docs = table(spark, []).selectExpr("*", "1 AS size", "2 AS `key`", "3 AS doc", "4 AS lines")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        assert found.count() == 0
        assert name == "byte-level BPE" or found.columns == docs.columns


def test_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and all(r["intact"] for r in found)
    assert {r["doc_id"] for r in found} <= {i for i, _ in GOOD + SHARED + COPIES} | {200, 201}
    assert 60 not in {r["doc_id"] for r in found}
