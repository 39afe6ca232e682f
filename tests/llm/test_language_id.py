import pytest

from circlestat.llm.language_id import predict_languages, train_language_model

SYLLABLES = {"aa": ["ba", "lo", "mi", "tu", "ke"], "bb": ["sch", "ung", "ver", "ei", "zu"],
             "cc": ["eau", "oi", "é", "que", "tr"]}


def text(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5)))
                    for _ in range(rng.randrange(5, 40))).capitalize() + ". 123"


def test_held_out_accuracy(spark, rng):
    langs = [rng.choice(sorted(SYLLABLES)) for _ in range(900)]
    rows = [(i, text(rng, lang), lang, "x") for i, lang in enumerate(langs)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = train_language_model(df.where("doc_id < 600"))
    got = predict_languages(df.where("doc_id >= 600"), model).collect()
    right = sum(r.lang_pred == langs[r.doc_id] for r in got)
    assert len(got) == 300 and right >= 295
    assert all(0 <= r.score <= 1 for r in got)


def test_unseen_words_fall_back_to_their_longest_known_ngrams(spark):
    df = spark.createDataFrame([("kalimo kalimo kalimo", "aa"), ("sturz sturz sturz", "bb")],
                               "text string, lang string")
    model = train_language_model(df)
    assert "\tkalim" not in model.features
    known = [model.scores[model.features[g]] for g in (" kali", "kalim")]
    assert model.word_score("kalim") == pytest.approx(sum(known) / 2)
    assert model.predict(["Kalimba"])[0] == ["aa"] and model.predict(["turz"])[0] == ["bb"]


def test_marks_belong_to_words_and_number_signs_are_no_letters(spark):
    df = spark.createDataFrame([("हिन्दी हिन्दी हिन्दी", "hi"), ("ab ab ab", "en")],
                               "text string, lang string")
    model = train_language_model(df)
    assert "\tहिन्दी" in model.features
    assert model.predict(["हिन्दी", "½ ² Ⅷ ٣", "ab ½"])[0] == ["hi", "und", "en"]


def test_odd_rows(spark):
    rows = [(1, None, "aa"), (2, "", "aa"), (3, "12 _ !", None), (None, "ba lo", None),
            (5, "ba lo ba lo ba lo", "aa"), (5, "ba lo ba lo ba lo", "aa"), (6, "ba " * 300_000, "aa")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = predict_languages(df, train_language_model(df)).collect()
    assert sorted((str(r.doc_id), r.lang_pred) for r in got) == [
        ("1", "und"), ("2", "und"), ("3", "und"), ("5", "aa"), ("5", "aa"), ("6", "aa"),
        ("None", "aa")]
    nothing = train_language_model(df.limit(0))
    assert {r.lang_pred for r in predict_languages(df, nothing).collect()} == {"und"}
