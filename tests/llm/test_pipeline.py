"""The corpus pipeline, stage by stage and as a whole, on small made-up documents with odd rows."""

import random

import pytest

import corpus_pipeline as pipeline

#: ``removed_lines`` and ``cut_id`` are also names of columns that a stage computes.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, removed_lines string, cut_id string"
STAGES = dict(pipeline.STAGES)


def prose(seed, n=120):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(3, 8))) for _ in range(n))


def row(doc_id, text, source="web"):
    return (doc_id, text, "en", source, None if text is None else len(text), "x", "y")


ITEM = prose(900, 30)
NOTICE = "all rights reserved by the made up publisher of this page"
ODD = [row(None, prose(50)), row(60, None), row(61, ""), row(62, "  \n "), row(63, prose(63), None)]
#: A good document, its exact copy and a near copy, two that share a line, a leak, a repeated row, and noise.
ROWS = [
    row(1, prose(1)), row(2, prose(1)), row(3, prose(1) + " more"), row(10, f"{prose(10)}\n{NOTICE}"), row(11, f"{prose(11)}\n{NOTICE}", "books"),
    row(20, f"{prose(20)} {ITEM} {prose(21)}"), row(30, prose(30)), row(30, prose(30)), *(row(i, "$$$ !!! " * 30, "books") for i in range(100, 130)),
    *(row(i, prose(i), "books") for i in range(200, 230)), *ODD,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(ROWS, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i >= 200), 0) for i in (*range(100, 130), *range(200, 230))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def apply(spark, folder, name, rows=ROWS):
    docs = spark.createDataFrame(rows, DOCS)
    found = STAGES[name](spark, docs, folder)
    assert found.columns == docs.columns
    return found.collect()


def test_noise_is_rejected_and_prose_stays(spark, folder):
    kept = {r.doc_id for r in apply(spark, folder, "quality")}
    assert not kept & set(range(100, 130)) and kept >= {None, 1, 2, 3, 10, 11, 20, 30, *range(200, 230)}


def test_only_the_first_copy_of_a_line_stays(spark, folder):
    rows = [r for r in ROWS if r[0] in (10, 11, 30)] + ODD
    texts = {r.doc_id: (r.text, r.n_chars) for r in apply(spark, folder, "repeated_lines", rows)}
    assert texts[10][0].endswith(NOTICE) and texts[11] == (prose(11), len(prose(11)))
    assert texts[60] == (None, None) and texts[61] == ("", 0) and texts[None][0] == prose(50)


def test_one_of_each_group_stays(spark, folder):
    rows = [r for r in ROWS if r[0] in (1, 2, 3, 10, 11)] + ODD
    ids = [r.doc_id for r in apply(spark, folder, "near_duplicates", rows)]
    # Null counts as empty, so the empty text 61 is a copy of 60.
    assert sorted(map(str, ids)) == sorted(map(str, (1, 10, 11, 60, 62, 63, None)))


def test_documents_with_benchmark_items_go(spark, folder):
    ids = [r.doc_id for r in apply(spark, folder, "benchmark_leaks")]
    assert sorted(map(str, ids)) == sorted(str(r[0]) for r in ROWS if r[0] != 20)


def test_mix_takes_texts_of_its_documents(spark, folder):
    texts = {}
    for r in ROWS:
        texts.setdefault(r[0], r[1])
    taken = apply(spark, folder, "mixing")
    assert taken and all(r.text and r.text in texts[r.doc_id] and r.n_chars == len(r.text) for r in taken)


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_empty_tables(spark, folder, name):
    assert apply(spark, folder, name, []) == []


def test_whole_pipeline(spark, folder):
    found = {r.doc_id for r in pipeline.run(spark, folder).collect()}
    assert found and not found & {20, *range(100, 130)} and len(found & {1, 2, 3}) <= 1
