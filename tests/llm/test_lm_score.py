import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fieldlake.llm import lm_score


@pytest.mark.parametrize("top", [5, 3000, 2**40, 2**63])
def test_elias_fano_finds_what_a_sorted_array_holds(top):
    rng = np.random.default_rng(1)
    values = np.sort(rng.integers(0, top, 2000, dtype=np.uint64))
    coded = lm_score.EliasFano.build(values)
    assert (coded.all() == values).all()
    at = rng.integers(0, 2000, 500)
    assert (coded[at] == values[at]).all()
    wanted = np.concatenate((values[::7], rng.integers(0, top, 500, dtype=np.uint64), [np.uint64(0), np.uint64(top)]))
    assert (coded.find(wanted) == np.searchsorted(values, wanted)).all()
    assert (coded.has(wanted)[0] == np.isin(wanted, values)).all()


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lower), ""]


def test_scores_equal_a_count_of_all_words_and_pairs(spark, tmp_path):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["a", "B", "É", "é", "dd.", "the", str(rng.randint(0, 99))]) for _ in range(rng.randint(0, 60)))
             for _ in range(80)] + [None, "", "  \t ", " x\x0by ", "a b " * 9000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    training = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = lm_score.train(training, str(tmp_path), shard_bytes=9000, chunk_tokens=700)
    assert len(model.paths) > 2
    one, two = Counter(), Counter()
    for t in texts:
        found = tokens(t)
        one.update(found)
        two.update(zip(["", *found], found))
    n, v = sum(one.values()), len(one)
    assert (model.tokens, model.words) == (n, v)
    kinds = Counter(a for a, _ in two)

    def chance(a, b):
        single = (one[b] - 0.75) / n if one[b] else 0.75 * v / n
        return max(two[a, b] - 0.75, 0) / one[a] + 0.75 * kinds[a] / one[a] * single if one[a] else single

    tests = rows + [(1000, "never seen a the", "x"), (1001, "new", "x")]
    got = lm_score.score(spark.createDataFrame(tests, "doc_id long, text string, score string"), model).collect()
    assert len(got) == len(tests)
    for r, (_, text, _) in zip(sorted(got, key=lambda r: r.doc_id), tests, strict=True):
        found = tokens(text)
        assert (r.n_tokens, r.n_known) == (len(found), sum(one[t] > 0 for t in found))
        assert r.base_score == pytest.approx(sum(math.log10((one[t] + 1) / (n + v + 1)) for t in found))
        want = sum(math.log10(chance(a, b)) for a, b in zip(["", *found], found))
        assert abs(r.score - want) <= 0.021 * len(found)


def test_without_training_texts(spark, tmp_path):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = lm_score.train(documents.limit(0), str(tmp_path))
    assert lm_score.score(documents, model).collect()[0].n_known == 0
    assert lm_score.score(documents.limit(0), model).count() == 0
