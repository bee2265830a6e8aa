"""Near duplicates, repeated lines, repeated passages and benchmark leaks against brute force on small texts."""

import random

import numpy as np
import pytest

from lookalike.llm import near_duplicates, repeated_passages
from lookalike.llm.decontamination import contained_items, without_items
from lookalike.llm.frames import connected_components
from lookalike.llm.repeated_lines import without_repeated_lines

SCHEMA = "doc_id long, text string, source string"


def words(seed, n):
    """Made-up words, different for each seed."""
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghijklmnop", k=6)) for _ in range(n)]


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


@pytest.fixture(scope="module")
def texts():
    base = words(1, 200)
    out = {1: " ".join(base), 2: " ".join(base), 3: " ".join(base[:100] + ["new"] + base[100:])}
    for i in range(10, 60):  # edited copies of one text, most of them farther from each other than from it
        copy = list(base)
        for at in random.Random(i).sample(range(200), 4):
            copy[at] = f"edit{i}"
        out[i] = " ".join(copy)
    passage = words(2, 60)
    for i in range(100, 150):  # different texts around one passage
        out[i] = " ".join(words(i, 20) + passage + words(i + 1000, 5))
    return out | {200: "", 201: None, 202: "too short", 203: "too short", 204: " ".join(words(9, 30000))}


def test_near_duplicate_classes_match_brute_force(spark, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in texts:
        for b in texts:
            x, y = sets[a], sets[b]
            if a < b and ((texts[a] or "") == (texts[b] or "") or (x and y and len(x & y) >= 0.8 * len(x | y))):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    rows = [(i, t, None) for i, t in texts.items()]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows + rows[:1] + [(None, "no id", "x")], SCHEMA)).collect()
    assert len(found) == len(rows) + 2
    assert {r.doc_id: r.class_id for r in found if r.doc_id is not None} == {i: root(i) for i in texts}
    assert [r.class_id for r in found if r.doc_id is None] == [None]


def test_signatures_estimate_weighted_similarity():
    a, b = np.array([1, 2, 3], np.uint64), np.array([2, 3, 4], np.uint64)
    elements, owners = np.concatenate((a, b)), np.array([0, 0, 0, 1, 1, 1])
    weights = np.array([1.0, 4.0, 0.5, 2.0, 1.5, 1.0])
    one, two = near_duplicates.dart_signatures(elements, weights, owners, 2, 4000)
    assert abs((one == two).mean() - (2 + 0.5) / (1 + 4 + 1.5 + 1)) < 0.04


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_later_copies_of_lines_go(spark):
    menu = "Home\nAbout us\nContact page"  # too short line by line, long enough together
    rows = [
        (1, f"one two three four five\n{menu}\nthe first document ends here", "a"),
        (2, f"another start of a text\n{menu}\nTi.", "removed"),
        (3, "one two three four five\nTi.\none two three four five", None),
        (4, "Ti.", None), (5, None, None), (6, "", None), (None, "one two three four five", None),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, removed_lines string")
    out = without_repeated_lines(df)
    assert out.columns == ["doc_id", "text", "removed_lines", "removed_lines_"]
    got = {r[0]: (r[1], r[3]) for r in out.collect()}
    assert got[2] == ("another start of a text\nTi.", 3)
    assert got[3] == ("Ti.", 2) and got[4] == ("Ti.", 0) and got[5] == (None, 0) and got[6] == ("", 0)
    assert got[None] == ("one two three four five", 0)
    assert got[1] == (f"{menu}\nthe first document ends here", 1)  # the row without id counts as the first
    assert without_repeated_lines(df.limit(0)).count() == 0


def test_blank_lines_do_not_hide_repeats(spark):
    menu = ["Home", "About", "News", "Shop", "Help", "Contact"]
    rows = [(1, "\n\n\n".join(menu)), (2, "a start\n\n" + "\n\n\n\n".join(menu) + "\n \nan end"), (3, "\n" + "\n".join(menu) + "\n\n"), (4, "\n\n")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("a start\n\n \nan end", 21), 3: ("", 9), 4: ("\n\n", 0)}


def test_every_shared_passage_of_51_words_is_found(spark):
    rows, shared = [], {}
    for k in range(40):
        passage = words(5000 + k, 51)
        for copy in range(2):
            i = 100 * copy + k
            rows.append((i, " ".join(words(i, 10 + k) + passage + words(i + 7000, 40)), None))
        shared[100 + k] = " ".join(passage)
    rows += [(i, " ".join(words(i, 300)), None) for i in range(900, 920)] + [(950, None, None), (951, "", None), (None, rows[0][1], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = repeated_passages.repeated_passages(df).collect()
    assert {r.doc_id for r in found} == set(shared)
    original = dict((r[0], r[1]) for r in rows)
    for r in found:
        assert r.first_doc_id == r.doc_id - 100 and original[r.doc_id][r.start : r.end].strip() in shared[r.doc_id]
    cut = {r.doc_id: r for r in repeated_passages.without_repeated_passages(df).collect()}
    assert len(cut) == len(rows) and cut[0].text == original[0] and cut[950].text is None
    for r in found:
        assert cut[r.doc_id].text == original[r.doc_id][: r.start] + original[r.doc_id][r.end :]


def test_repeats_within_a_document_go(spark):
    passage = " ".join(words(31, 80))
    text = " ".join(f"{' '.join(words(300 + k, 40))} {passage}" for k in range(30))
    rows = [(7, text, None), (7, text, None), (8, " ".join(words(32, 90)), None)]
    cut = repeated_passages.without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    middle = " ".join(passage.split()[20:60])
    for r in cut:
        assert r.text.count(middle) == (r.doc_id == 7) and (r.removed_words > 29 * 50) == (r.doc_id == 7)
        assert r.doc_id == 7 or r.text == rows[2][1]
    kept = next(r.text for r in cut if r.doc_id == 7)
    assert kept.startswith(text[: text.index(passage) + len(passage)])
    assert all(" ".join(words(300 + k, 40)) in kept for k in range(30))


def test_items_inside_long_documents(spark):
    items = [(k, " ".join(words(k, 10 + 4 * k))) for k in range(12)] + [(50, "four words are few"), (51, None), (None, "x " * 9)]
    docs = [(k, " ".join(words(k + 500, 3000 * (k % 3)) + items[k][1].upper().split()), None) for k in range(12)]
    docs += [(20, " ".join(items[9][1].split()[:20]), None), (21, None, None), (22, "", None), (None, items[3][1], None), docs[0]]
    want = {(d, i) for d, t, _ in docs for i, x in items if None not in (d, i) and shingles(x) and len(shingles(x) & shingles(t)) >= 0.8 * len(shingles(x))}
    df, table = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(df, table).collect()} == want and len(want) == 12
    assert sorted(r.doc_id or -1 for r in without_items(df, table).collect()) == [-1, 20, 21, 22]
    assert contained_items(df, table.limit(0)).count() == 0


def test_items_of_very_different_sizes(spark):
    """Items of 5 to 5,000 words, each whole in one document, in half in another, and with a tenth of its words changed in a third."""
    r = random.Random(9)
    say = lambda n: [f"w{r.randrange(10**6)}" for _ in range(n)]
    items = {f"i{n}": say(n) for n in (5, 6, 12, 80, 900, 5000)}
    docs, want = [], set()
    for k, (item, words) in enumerate(items.items()):
        changed = [w if i % 60 else "other" for i, w in enumerate(words, 1)]
        for j, part in enumerate((words, words[: len(words) // 2], changed)):
            docs.append((10 * k + j, " ".join(say(2000) + part + say(300))))
            shingles = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
            if len(shingles(words) & shingles(part)) >= 0.8 * len(shingles(words)):
                want.add((10 * k + j, item))
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id string, text string"))
    assert {(x.doc_id, x.item_id) for x in found.collect()} == want and len(want) == 12
