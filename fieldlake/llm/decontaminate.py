"""Find benchmark passages in training documents by winnowed word fingerprints.

Every span of `window` words has a smallest hash among its `gram`-word runs, and both
sides keep that one, so a shared span always leaves a shared fingerprint.  Texts that
share one are aligned at it and compared word by word.  Fingerprints ignore the case of
all letters, which only adds candidates; the comparison folds A-Z alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import common

#: What separates words: ASCII other than digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Fingerprints up to this number (16 bytes each) are broadcast; above it Spark picks the join.
BROADCAST_FINGERPRINTS = 1_000_000


def _split(text: Column) -> Column:
    """The words of a text, with an empty one before a leading and after a trailing gap."""
    return F.split(F.coalesce(text, F.lit("")), GAP)


def _count(words: Column) -> Column:
    """Words of a `_split` text: all but the empty ones at the ends."""
    ends = (F.get(words, F.lit(0)) == "").cast("int") + ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
    return F.size(words) - ends


def _let(value: Column, use) -> Column:
    """`use(value)` with the value worked out once, however often `use` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _grams(words: Column, length: Column | int) -> Column:
    """Hash of the run of `length` words at each position."""
    length = F.lit(length) if isinstance(length, int) else length
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(1), F.size(words) - length + 1), lambda i: F.xxhash64(length, F.slice(words, i, length)))
    ).otherwise(F.array().cast("array<bigint>"))


def _winnow(grams: Column, spread: int) -> Column:
    """The smallest hash of every `spread` neighbours, each value once."""
    return F.when(F.size(grams) >= spread, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(grams) - spread + 1), lambda i: F.array_min(F.slice(grams, i, spread))))
    ).otherwise(F.array().cast("array<bigint>"))


def _covered(words: Column, item: Column, window: int) -> Column:
    """Positions of `words` inside any occurrence of a window of `item`."""
    span = F.least(F.lit(window), F.size(item["words"]))
    starts = F.array_distinct(F.flatten(F.transform(
        _let(F.transform(words, F.lower), lambda w: _grams(w, item["gram"])),
        lambda hash_, i: F.transform(F.filter(item["prints"], lambda p: p["hash"] == hash_), lambda p: i - p["at"]))))

    def extend(shift):
        found = F.filter(F.sequence(F.lit(0), F.size(item["words"]) - span), lambda s: F.when(
            s + shift >= 0, F.slice(words, F.greatest(s + shift + 1, F.lit(1)), span) == F.slice(item["words"], s + 1, span)
        ).otherwise(False))
        return F.flatten(F.transform(found, lambda s: F.sequence(s + shift, s + shift + span - 1)))

    return F.array_distinct(F.flatten(F.transform(starts, extend)))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, gram: int = 5,
                  least_share: float = 0.05) -> DataFrame:
    """Words of each document that lie in benchmark windows.

    A window is `window` consecutive words of an item; a shorter item is one window and
    is looked up by the hash of all its words.  Adds n_words, n_hit, item_ids (sorted as
    text) and contaminated (n_hit of at least `least_share` of n_words) to `documents`.
    Null or wordless texts have no words and hit nothing; wordless items occur nowhere;
    repeated rows are judged alike; columns of `documents` with those names are replaced.
    """
    def entry(words):
        def prints(grams):
            chosen = F.when(F.size(words) < window, grams).otherwise(_winnow(grams, window - gram + 1))
            places = F.transform(grams, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
            return _let(chosen, lambda c: F.struct(
                words.alias("words"), length.alias("gram"), c.alias("chosen"),
                F.filter(places, lambda p: F.array_contains(c, p["hash"])).alias("prints")))

        length = F.when(F.size(words) < window, F.size(words)).otherwise(gram)
        return _let(F.transform(words, F.lower), lambda folded: _let(_grams(folded, length), prints))

    words = F.filter(_split(common.ascii_lower(F.col("text"))), lambda w: w != "")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _let(words, entry).alias("entry"))
    items = items.distinct().select("item_id", "entry.*").where(F.size("words") > 0)
    short = sorted(r[0] for r in items.where(F.size("words") < window).select(F.size("words")).distinct().collect())

    names = documents.columns
    keys = [F.xxhash64("text").alias("_key"), F.xxhash64(F.lit(1), "text").alias("_key2")]
    def prints(words):
        wanted = [_let(_grams(words, gram), lambda g: _winnow(g, window - gram + 1))]
        return F.concat(*wanted, *[F.array_distinct(_grams(words, n)) for n in short])

    texts = documents.select(*keys, F.explode(_let(_split(F.lower("text")), prints)).alias("hash"))
    known = items.select(F.explode("chosen").alias("hash"), "item_id", F.xxhash64("words").alias("item")).distinct()
    if known.count() <= BROADCAST_FINGERPRINTS:
        known = F.broadcast(known)
    hits = texts.join(known, "hash").select("_key", "_key2", "item_id", "item").distinct()
    content = items.select("item_id", F.xxhash64("words").alias("item"), F.struct("item_id", "words", "gram", "prints").alias("entry"))
    hits = (hits.withColumnRenamed("item_id", "_id").join(content.withColumnRenamed("item", "_item"),
                                                          F.col("_id").eqNullSafe(F.col("item_id")) & (F.col("item") == F.col("_item")))
            .groupBy("_key", "_key2").agg(F.collect_list("entry").alias("_entries")))

    rows = documents.drop("n_words", "n_hit", "item_ids", "contaminated").select("*", *keys).join(hits, ["_key", "_key2"], "left")

    def judged(words):
        found = F.filter(F.transform("_entries", lambda e: F.struct(
            e["item_id"].alias("item_id"), _covered(words, e, window).alias("at"))), lambda x: F.size(x["at"]) > 0)
        return _let(found, lambda x: F.struct(
            F.size(F.array_distinct(F.flatten(F.transform(x, lambda y: y["at"])))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.transform(x, lambda y: y["item_id"]))).alias("item_ids")))

    found = F.when(F.col("_entries").isNotNull(), _let(_split(common.ascii_lower(F.col("text"))), judged))
    rows = rows.withColumn("n_words", _let(_split(F.col("text")), _count).cast("long")).withColumn("_found", found)
    rows = rows.withColumn("n_hit", F.coalesce("_found.n_hit", F.lit(0).cast("long")))
    rows = rows.withColumn("item_ids", F.coalesce("_found.item_ids", F.array().cast("array<string>")))
    rows = rows.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(str(least_share)).cast("decimal(10,6)")))
    return rows.select(*[c for c in names if c not in ("n_words", "n_hit", "item_ids", "contaminated")],
                       "n_words", "n_hit", "item_ids", "contaminated")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words, items and verdict of every document."""
    found = contamination(common.table(spark, tables_dir, "documents").select("doc_id", "text"),
                          common.table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
