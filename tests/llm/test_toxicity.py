import random

from fieldlake.llm import toxicity


def sample(rng, toxic):
    """Made-up text; toxic ones hold an inflected form of one of two invented insults."""
    words = ["".join(rng.choice("abcdefghik") for _ in range(rng.randint(1, 6))) for _ in range(rng.randint(5, 80))]
    if toxic:
        words.insert(rng.randint(0, len(words)), rng.choice(["zorgl", "quump"]) + rng.choice(["", "er", "ing", "issimo", "ei"]))
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(8)
    rows = [(sample(rng, i % 4 == 0), int(i % 4 == 0), "x") for i in range(1600)] + [(None, 1, "x"), ("", 0, "x"), ("a b", None, "x")]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int, toxicity string"))
    tests = [(sample(rng, t), t) for t in (0, 1) for _ in range(100)] + [("Zorglist " + sample(rng, 0) * 500, 1)]
    got = toxicity.score(spark.createDataFrame(tests, "text string, toxic int"), model).collect()
    assert sum((r.toxicity >= 0.5) == r.toxic for r in got) >= 190
    odd = toxicity.score(spark.createDataFrame([(None,), ("",), ("!!",)], "text string"), model).collect()
    assert all(0 <= r.toxicity < 0.5 for r in odd)


def test_without_labelled_texts_nothing_is_toxic(spark):
    rows = spark.createDataFrame([("a b", 0)], "text string, toxic int")
    model = toxicity.train(rows.limit(0))
    assert toxicity.score(rows, model).collect()[0].toxicity < 0.5
    assert toxicity.score(rows.limit(0), model).count() == 0


def test_labels_are_looked_up_without_moving_texts(spark):
    words = ["calm", "kind", "warm", "vile", "cruel", "foul"]
    rows = [(i, f"{words[i % 3 + 3 * (i % 4 == 0)]} words number {i // 2}", int(i % 4 == 0)) for i in range(400)]
    both = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    joined = toxicity.train(both)
    apart = toxicity.train(both.drop("toxic"), labels=both.drop("text"))
    assert apart.ratio == joined.ratio and apart.weights.tolist() == joined.weights.tolist()
