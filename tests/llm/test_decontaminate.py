import random
import re

from fieldlake.llm import decontaminate


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(13, len(w))
        spans = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if n and tuple(own[i:i + n]) in spans:
                hit.update(range(i, i + n))
                ids.add(str(item_id))
    return len(own), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(own)


def test_hits_equal_a_search_for_every_window(spark):
    rng = random.Random(2)
    vocabulary = ["a", "b", "Été", "été", "x1", "É", "the", "q"]
    text = lambda n: rng.choice(["", " ", "- "]) + " ".join(rng.choice(vocabulary) for _ in range(n)) + rng.choice(["", ".\n"])
    items = [(i, text(rng.choice([1, 4, 12, 13, 14, 20, 40]))) for i in range(14)]
    items = [i for i in items if len(words(i[1])) > 3] + [(90, None), (91, "--"), (92, "One Word-less"), (93, "b " * 20)]
    items += items[:2]
    docs = [text(rng.choice([0, 3, 12, 13, 60])) for _ in range(40)] + [None, "", "one word LESS", "B " * 3000, "!!"]
    for _, item in items[:12]:
        w = (item or "").split()
        cut = rng.randint(0, max(0, len(w) - 13))
        docs += [text(30) + " " + " ".join(w[cut:cut + 13]).upper().replace("ÉTÉ", "Été") + " " + text(300), f"{item} {item}"]
    docs += docs[-3:]
    documents = spark.createDataFrame([(i, d, 0, "x") for i, d in enumerate(docs)], "doc_id long, text string, n_hit int, hash string")
    benchmark = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, words string")
    got = decontaminate.contamination(documents, benchmark).collect()
    assert len(got) == len(docs)
    for r in got:
        assert (r.n_words, r.n_hit, r.item_ids, r.contaminated) == expected(docs[r.doc_id], items), docs[r.doc_id]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(documents, benchmark).collect()[0].n_hit == 0
    assert decontaminate.contamination(documents.limit(0), benchmark).count() == 0


def test_no_python_in_the_plan(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string").coalesce(1)
    found = decontaminate.contamination(documents, documents.withColumnRenamed("doc_id", "item_id"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
