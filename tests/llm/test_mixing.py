import heapq
import random
from collections import Counter, defaultdict

from fieldlake.llm import mixing


def test_apportion_equals_highest_quotients(spark):
    rng = random.Random(4)
    rows, want = [], {}
    for g in range(12):
        votes = [rng.choice([0, 1, 5, rng.randint(1, 10_000)]) for _ in range(rng.randint(1, 15))]
        seats = rng.choice([0, 1, 7, 100])
        heap = [(-v, i, 1) for i, v in enumerate(votes) if v]
        heapq.heapify(heap)
        quota = Counter()
        for _ in range(seats if heap else 0):
            q, i, n = heapq.heappop(heap)
            quota[i] += 1
            heapq.heappush(heap, (-votes[i] / (2 * n + 1), i, n + 1))
        for i, v in enumerate(votes):
            rows.append((g, i, v, seats))
            want[g, i] = quota[i]
    parties = spark.createDataFrame(rows, "g int, i int, votes long, seats long")
    got = {(r.g, r.i): r.quota for r in mixing.apportion(parties, ["g"], ["i"], "votes", "seats").collect()}
    assert got == want


def expected_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, target, full = 1.5 * sum(sizes.values()), {}, set()
    while True:
        rest = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = [s for s in rest if share[s] > 2 * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = 2 * sizes[s]
            left -= target[s]
            full.add(s)


def test_sources_come_near_their_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("w" * rng.randint(1, 4) for _ in range(rng.randint(0, 300))), s)
            for i, s in enumerate(["a"] * 400 + ["b"] * 40 + ["c"] * 300 + [None] * 30 + ["e"] * 100)]
    rows += [(None, None, "a"), (3, "one two", "a"), (3, "one two", "a"), (5000, "x " * 50_000, "c"), (6000, "", "only blank")]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, size int")
    result = mixing.mix(documents, shard_documents=50)
    got = result.collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    want = expected_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * (1 + r.target)
    for s, t in want.items():
        # a document is taken whole, so only the long one of this source can miss its target
        assert abs(taken[s] - t) <= 0.02 * t + 300 or (s == "c" and abs(taken[s] - t) <= 50_000)
    assert Counter(result.collect()) == Counter(got)
    mixed = mixing.mixed_documents(documents, shard_documents=50)
    assert mixed.columns == documents.columns
    words = Counter()
    for r in mixed.where("doc_id != 3").collect():
        words[r.doc_id] += len(r.text.split())
    assert words == Counter({r.doc_id: r.taken for r in got if r.taken and r.doc_id not in (None, 3)})
    whole = {(r.doc_id, r.text) for r in documents.collect()}
    assert all((r.doc_id, r.text) in whole for r in mixed.collect())


def test_many_sources_of_similar_size_reach_their_targets(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(20, 200), f"s{i % 8}") for i in range(2400)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    want = expected_targets(sizes)
    full = [s for s in sizes if want[s] == 2 * sizes[s]]
    assert 1 < len(full) < len(sizes) - 1  # several sources stop at their limit, several do not
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 * r.target and r.taken % r.size == 0
    assert all(abs(taken[s] - want[s]) <= 200 for s in sizes)


def test_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
