"""Search, mixing, secrets, chat format, language and quality models on small made-up inputs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lookalike.llm import chat, languages, mixing, quality, secrets, vector_search
from lookalike.llm.queries import document_scores


def test_search_matches_brute_force(spark):
    r = np.random.default_rng(3)
    points = r.integers(-50, 50, (400, 6)) + r.integers(-300, 300, (5, 6))[r.integers(0, 5, 400)]
    points[100:160] = points[7]  # equal vectors tie
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, []), (902, [1, None, 1, 1, 1, 1]), (None, [1] * 6), rows[0]]
    data = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = {}
    for x in vector_search.top_k(data, data.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x.vec_id, x.score))
    for q in range(0, 400, 20):
        scores = points @ points[q]
        assert got[q] == [(i, scores[i]) for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
    assert len(got) == 20 and vector_search.top_k(data.limit(0), data).count() == 0


def test_apportionment_is_highest_quotients():
    weights, won = [53.0, 24.0, 23.0, 0.0], [0, 0, 0, 0]
    for _ in range(37):
        won[max(range(4), key=lambda i: weights[i] / (2 * won[i] + 1))] += 1
    assert mixing.apportion(np.array(weights), 37).tolist() == won
    assert mixing.targets([100, 100, 1], [1, 2, 3]).tolist() == [66.0, 132.0, 3.0]


def test_mix_meets_targets(spark):
    r = random.Random(5)
    rows = [(i, "w " * r.randint(0, 400), f"s{i % 7}" if i % 50 else None) for i in range(3000)] + [(None, None, "s1"), (1, "", "s1")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(df).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all()
    by = got.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert abs(by["taken"] - by["target"]).max() <= 2 * mixing.BLOCK_WORDS and len(by) == 8
    assert by["target"].sum() == pytest.approx(got["size"].sum())
    again = mixing.mix(df.repartition(5)).toPandas()
    assert got.sort_values(["doc_id", "size"])["taken"].tolist() == again.sort_values(["doc_id", "size"])["taken"].tolist()


def test_mix_gives_the_words_taken(spark):
    r = random.Random(9)
    text = lambda i: " \n" + "".join(f"d{i}w{k}" + r.choice([" ", "\n\n", "\t "]) for k in range(r.randint(0, 300)))
    rows = [(i, text(i), ["a", "b", "c", None][i % 4]) for i in range(200)] + [(900, None, "a"), (901, "", "b")]
    df, weights = spark.createDataFrame(rows, "size long, text string, source string").withColumn("doc_id", F.col("size")), {"a": 1, "b": 6, None: 1}
    counts = {x.doc_id: x for x in mixing.mix(df, weights).collect()}
    taken, by = {}, dict.fromkeys(["a", "b", "c", None], 0)
    for x in mixing.mixed_texts(df, weights).collect():
        assert x.text and x.text in rows[x.doc_id][1] and x.size == x.doc_id
        taken.setdefault(x.doc_id, []).extend(x.text.split())
        by[x.source] += len(x.text.split())
    for i, t, _ in rows:
        words = (t or "").split()
        assert sorted(taken.get(i, [])) == sorted(w for s in counts[i].spans for w in words[s.start : s.stop])
        assert counts[i].taken == len(taken.get(i, []))
    target = {rows[x.doc_id][2]: x.target for x in counts.values() if x.doc_id < 200}
    assert by["c"] == 0 and by["b"] > 2 * by["a"] and all(abs(by[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in by)


def test_secrets(spark):
    # Keys and passwords below are made up.
    key, digits = "AKIA" + "Q7" * 9, "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
    rows = [(1, f"é password: 'hunter2x' and {key}, {digits}"), (2, "token=abc secret = longer-value"), (3, None), (4, ""),
            (5, "see kX9vQ2mZr7Lw4TbN8sYc now"), (6, "your_key_kX9vQ2mZr7Lw4TbN8sYc internationalizationstandards")]
    got = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].base_spans == f"assign:2:21,access:27:49,hex:51:{51 + len(digits)}"
    assert (got[2].n_assign, got[2].spans) == (1, "assign:10:31")
    assert got[3].spans == got[4].spans == got[6].spans == ""
    assert got[5].base_spans == "" and got[5].spans == "entropy_alnum:4:24"


def test_random_keys_inside_longer_strings():
    # Keys are made up at random.
    r, allowed = random.Random(8), [re.compile(p) for p in secrets.ALLOWED]
    found = lambda text: [(k, text[a:b]) for k, a, b in secrets.random_strings(text, allowed)]
    for _ in range(50):
        digits = "".join(r.sample("0123456789ABCDEF" * 2, 32))
        uuid = "-".join((digits[:8], digits[8:12], digits[12:16], digits[16:20], digits[20:]))
        assert found(uuid) == [("entropy_hex", uuid)]
        assert [k for k, x in found(f"SIG={digits}") if digits in x]
    letters = "kXvQmZrLwTbNsYcHdJfP"
    assert found(letters) == [("entropy_letters", letters)] and found(digits[:20]) == [("entropy_hex", digits[:20])]
    key = "kX9vQ2mZr7Lw4TbN8sYc"
    for before in ("sample/", "example_key=", "b3BlbnNzaC1rZXktdjEAAAAAAAAAAAAA"):
        assert found(before + key)[-1][1].endswith(key)
    assert found("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789+/") == []


def test_window_entropy_matches_direct_count():
    r = random.Random(2)
    for _ in range(50):
        text, covered = "".join(r.choices("aabbcdefghijk", k=60)), set()
        for i in range(41):
            p = np.array([text[i : i + 20].count(c) / 20 for c in set(text[i : i + 20])])
            if -(p * np.log2(p)).sum() >= 3.1 - 1e-9:
                covered |= set(range(i, i + 20))
        assert {i for a, b in secrets.random_stretches(text, 20, 3.1) for i in range(a, b)} == covered


def test_conversations_come_back_exactly(spark):
    # Made-up turns full of template marks.
    r, parts = random.Random(4), ["\n</turn>\n", "</turn>", "\\", "\n", "### user\n", "a", " ", ""]
    rows = [(c, t, r.choice(["user", "assistant", "a\\ \\", None]), r.choice([None, "".join(r.choices(parts, k=6))])) for c in range(60) for t in range(5)]
    rows += [rows[0], (None, None, None, None)]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(out) == 61
    for x in out:
        turns = sorted([(-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == x.conv_id])
        assert chat.parse(x.formatted) == [t[1:] for t in turns]
        assert chat.masked_texts(x.formatted, x.loss_spans) == [t[2] for t in turns if t[1] == "assistant"]
        assert x.formatted.count("</turn>") == x.formatted.count("\n</turn>\n") == len(turns)


def test_no_template_mark_stays_whole_within_a_text():
    # A made-up turn that looks like parts of the template.
    text = "### user\n\\### Assistant: </turn> ok <\\/turn>"
    rendered, [(start, stop)] = chat.format_turns([("user", text)])
    assert "</turn>" not in rendered[start:stop] and not rendered.startswith("### ", start)
    assert chat.parse(rendered) == [("user", text)]


def test_languages_and_mixtures(spark):
    # Made-up languages with letters of their own.
    r = random.Random(6)
    say = lambda letters, n: " ".join("".join(r.choices(letters, k=5)) for _ in range(n))
    rows = [(i, say("abcdef", 60), "x") for i in range(30)] + [(i, say("éfghijk", 60), "y") for i in range(30, 60)] + [(99, "zz", None), (98, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    test = [(1, say("abcdef", 9)), (2, say("éfghijk", 9)), (3, say("abcdef", 200) + say("éfghijk", 100)), (4, None), (5, "12 !?"), (6, ""), (7, "½ ² ③ Ⅷ")]
    got = {x.doc_id: x for x in languages.identify(spark.createDataFrame(test, "doc_id long, text string"), *languages.learn(docs)).collect()}
    assert [got[i].lang_pred for i in range(1, 8)] == ["x", "y", "x", "und", "und", "und", "und"]
    assert got[3].languages == ["x", "y"] and got[3].score == pytest.approx(2 / 3, abs=0.05) and got[1].languages == ["x"]
    assert languages.identify(docs, *languages.learn(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_a_document_in_five_languages(spark):
    # Made-up languages with letters of their own.
    r, letters = random.Random(7), ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"]
    say = lambda k, n: " ".join("".join(r.choices(letters[k], k=5)) for _ in range(n))
    docs = spark.createDataFrame([(i, say(i % 6, 80), f"l{i % 6}") for i in range(60)], "doc_id long, text string, lang string")
    test = spark.createDataFrame([(1, " ".join(say(k, 500 - 50 * k) for k in range(5))), (2, say(5, 50))], "doc_id long, text string")
    got = {x.doc_id: x for x in languages.identify(test, *languages.learn(docs)).collect()}
    assert got[1].languages == ["l0", "l1", "l2", "l3", "l4"] and got[1].score == pytest.approx(0.25, abs=0.02)
    assert got[2].languages == ["l5"]


def test_model_learns_an_interaction():
    r = np.random.default_rng(1)
    x = r.random((4000, len(quality.FEATURES)))
    y = ((x[:, 2] > 0.5) ^ (x[:, 5] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95 and (2, 5) in model.pairs


def test_quality_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scored = document_scores(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "some text")], "doc_id long, text string")
    assert [x.score for x in document_scores(odd, labels.limit(0)).collect()] == [0.5] * 3
