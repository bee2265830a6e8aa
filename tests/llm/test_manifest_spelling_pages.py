"""Manifests, spelling variants and page texts, compared with plain Python over small made-up rows."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lookalike.llm import main_text, manifest, spelling
from lookalike.llm.page_tree import read_page


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(leaves: list[str]) -> str:
    while len(leaves) > 1:
        leaves = [sha("".join(leaves[i : i + 16])) for i in range(0, len(leaves), 16)]
    return leaves[0]


def test_manifest_equals_plain_trees_and_every_proof_folds_to_the_root(spark):
    # Trees of 1, 16, 17 and 273 leaves, rows without source or id, and a repeated row.
    sizes = {"lone": 1, "full": 16, "over": 17, "Zürich": 273}
    rows = [(i, s, f"{s} {i}") for s, n in sizes.items() for i in range(n)] + [(None, None, None), (4, None, ""), (4, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    docs = docs.withColumn("leaf", manifest.row_digest("doc_id", "source", "text")).withColumn("root", F.lit("clash"))
    got = manifest.with_proofs(docs).withColumn("folded", manifest.fold("leaf", "proof")).withColumn("forged", manifest.fold(F.sha2("leaf", 256), "proof")).collect()

    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves: dict = {}
    for row in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0])):
        leaves.setdefault(row[1], []).append(sha("".join(map(part, row))))
    subroots = {s: plain_root(v) for s, v in leaves.items()}
    root = plain_root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    assert len(got) == len(rows)
    assert all(r["subroot"] == subroots[r["source"]] and r["root"] == r["folded"] == root != r["forged"] for r in got)
    assert Counter(r["leaf"] for r in got) == Counter(x for v in leaves.values() for x in v)


def test_manifest_of_no_rows_and_of_one(spark):
    one = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, leaf string")
    assert manifest.with_proofs(one.limit(0)).collect() == []
    row = manifest.with_proofs(one).first()
    assert (row["subroot"], row["root"], row["proof"]) == ("x", "x", [])


def variants_by_hand(counts: Counter, ratio: int) -> set[tuple]:
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    around = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in around.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= ratio * counts[w]}
    result = set()
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        result.add((word, form.get(word), root, counts[word], len(around[word]), counts.get(form.get(word))))
    return result


@pytest.mark.parametrize("filter_bytes", [spelling.FILTER_BYTES, 64])
def test_spelling_variants_equal_all_pairs(spark, filter_bytes):
    """Chains of forms, ties, doubled letters and a very long word; the small filter is split into many parts."""
    random = np.random.default_rng(3)
    counts = Counter({"".join(w): int(random.integers(2, 40)) for w in product("ab", repeat=7)})
    counts |= Counter({"letters": 400, "lettters": 40, "letterrs": 4, "leters": 900, "zèbrezèbre": 3, "zebrezèbre": 3, "y" * 3000: 2, "y" * 2999: 20})
    words = spark.createDataFrame(list(counts.items()), "word string, n int").select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"))
    once = spark.createDataFrame([("aaaaaaz",), (None,), ("",)], "word string")
    got = spelling.spelling_variants(words.union(once), filter_bytes=filter_bytes)
    del counts["leters"]  # six letters
    assert {tuple(r) for r in got.collect()} == variants_by_hand(counts, spelling.RATIO)


def test_words_are_maximal_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straßenbahn9ÉCLAIRSX short abcdefg-hijklmn"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r["word"] for r in spelling.occurrences(docs).collect()) == ["abcdefg", "hijklmn", "straßenbahn", "Éclairsx"]
    assert spelling.spelling_variants(spelling.occurrences(docs.limit(0))).collect() == []


@pytest.fixture(scope="module")
def page_model():
    return main_text.learn([page for layout in main_text.labelled_pages() for page in layout])


def test_labels_of_unseen_layouts_are_found():
    """Each fifth of the layouts is read by a model that learned from the others."""
    layouts, right, total = main_text.labelled_pages(copies=3), 0, 0
    for fold in range(5):
        model = main_text.learn([p for i, layout in enumerate(layouts) if i % 5 != fold for p in layout])
        for html in (p for i, layout in enumerate(layouts) if i % 5 == fold for p in layout):
            page = read_page(html)
            likely, _ = model.beliefs(main_text.Forest.of([page]))
            main = []
            for attributes, parent in zip(page.attributes, page.parents):
                main.append('"yes"' in attributes or ("data-main" not in attributes and parent >= 0 and main[parent]))
            for element, _, _, text in page.texts:
                right += len(text) * ((likely[element] > 0.5) == main[element])
                total += len(text)
    assert right / total > 0.95


def test_messages_give_the_exact_probabilities():
    """Compared with the sum over all labellings of a small tree."""
    forest = main_text.Forest.of([read_page("<div class=ad><p>one<ul><li>two</ul></div><h1>three</h1>")])
    random = np.random.default_rng(1)
    model = main_text.PageModel(random.normal(size=len(main_text.FEATURES)), random.normal(size=(4, 2, 2)))
    own, kinds, total, marginal = forest.features @ model.weights, main_text._kinds(forest), 0.0, 0.0
    for labels in product((0, 1), repeat=len(own)):
        y = np.array(labels)
        weight = np.exp(own @ y + sum(model.changes[kinds[i], y[p], y[i]] for i, p in enumerate(forest.parents) if p >= 0))
        total, marginal = total + weight, marginal + weight * y
    assert np.allclose(model.beliefs(forest)[0], marginal / total)


def test_page_texts(spark, page_model):
    article = "<article><h1>A &amp;  b&nbsp;c</h1><p>One <b>bo</b>ld<br>line <i>of</i>\n text &lt;here&gt;.<p>Two &copy more words in a second paragraph.</article>"
    pages = {
        "plain": f"<nav><a href=/>Home</a></nav><script>var t='</p><p>no';</script><!-- <p>no --><style>p{{}}</style>{article}<footer>Imprint and so on</footer>",
        "comments": f"<body>{article}<div class='comments'><div><p>I read this twice and do not agree at all.</p></div></div></body>",
        "cut": f"<title>x</title>{article[: -len('</article>')]}<div class=ad>buy now</div><a href='",
        "text": "Only words,  no markup",
        "menu": "<nav><ul><li><a href='/a'>One</a><li><a href='/b'>Two</a></ul></nav>",
        "null": None,
        "empty": "",
    }
    df = spark.createDataFrame([(k, v, "old") for k, v in [*pages.items(), ("plain", pages["plain"])]], "name string, html string, text string")
    found = main_text.with_main_text(df, page_model)
    got = {r["name"]: r["text"] for r in found.collect()}
    expected = "A & b c\n\nOne bold line of text <here>.\n\nTwo © more words in a second paragraph."
    assert found.count() == 8 and found.columns == ["name", "text"]
    assert got == {"plain": expected, "comments": expected, "cut": expected, "text": "Only words, no markup", "menu": "", "null": "", "empty": ""}


def test_long_and_broken_pages_take_linear_time(page_model):
    deep = "<div>" * 20_000 + "<p>text</p>" + "</div>" * 30_000
    unclosed = "<a title='" * 50_000
    many = "<p>word " * 100_000
    texts = main_text._texts([deep, unclosed, "<" * 100_000, "</x>" * 50_000, f"<article>{many}</article>"], page_model)
    assert texts[-1].count("word") == 100_000
