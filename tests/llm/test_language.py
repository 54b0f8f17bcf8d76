import random

from fieldlake.llm import language

# Made-up words that follow the letter patterns of four languages.
PARTS = {"en": ["the", "ing", "wh", "tion", "sh"], "de": ["sch", "ung", "ß", "ei", "pf"],
         "fr": ["eau", "oi", "é", "que", "ou"], "es": ["ñ", "ción", "ll", "os", "ra"], "xx": ["zq", "qx", "jj"]}


def sentence(rng, lang, n=30):
    return " ".join("".join(rng.choice(PARTS[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, lang), lang, "x") for lang in PARTS for _ in range(60)] + [(None, "en", "x"), ("text", None, "x"), ("!", "en", "x")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string, lang_pred string"))
    assert set(model.members) == {"germanic", "romance", "xx"}
    tests = [(sentence(rng, lang), lang, 5) for lang in PARTS for _ in range(20)]
    got = language.identify(spark.createDataFrame(tests, "text string, lang string, lang_score int"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 98
    assert all(0 <= r.lang_score <= 1 for r in got)


def test_texts_without_letters_or_model(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, lang), lang) for lang in ("en", "fr") for _ in range(9)]
    documents = spark.createDataFrame(rows, "text string, lang string")
    model = language.train(documents)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("é" * 100_000,), ("a",)], "text string")
    assert [r.lang_pred != "und" for r in language.identify(odd, model).collect()] == [False, False, False, True, True]
    untrained = language.train(documents.limit(0))
    assert {r.lang_pred for r in language.identify(documents, untrained).collect()} == {"und"}
    assert language.identify(documents.limit(0), model).count() == 0


def test_copies_of_a_drawn_text_are_collected_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "LanguageModel", lambda texts, langs: seen.extend(zip(texts, langs, strict=True)))
    rows = [("the same", "en")] * 500 + [("le texte", "fr"), ("ein Text", "de"), ("the same", "de")]
    language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(seen) == sorted(set(rows))
