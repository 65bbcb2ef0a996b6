import random

import pytest
from pyspark.sql import functions as F

from carepulse.llm import language

LETTERS = {"aa": "aeiourstln", "bb": "ñóíajoesqu", "cc": "zßäöüschke"}


def sentence(code, n, rnd):
    return " ".join("".join(rnd.choice(LETTERS[code]) for _ in range(rnd.randint(2, 8))) for _ in range(n))


@pytest.fixture
def labelled(documents):
    rnd = random.Random(0)
    return documents([(sentence(c, 40, rnd), c, "h") for c in LETTERS for _ in range(40)])


def test_held_out_texts(documents, labelled):
    rnd = random.Random(1)
    codes = [rnd.choice(list(LETTERS)) for _ in range(200)]
    rows = [(sentence(c, rnd.randint(3, 60), rnd), None, "x") for c in codes]
    model = language.train(labelled, "text", "lang")
    got = {r.doc_id: r for r in language.identify(documents(rows), model, F.col("text"), F.col("lang"), F.col("source")).collect()}
    assert sum(got[i].language == c for i, c in enumerate(codes)) >= 190
    assert all(r.accepted for r in got.values())


def test_markup_suffix_and_host_decide_short_texts(spark, labelled):
    rnd = random.Random(2)
    rows = [(f"http://a{i % 9}.example.zz/{i}", f'<html lang="{c}-XX">', sentence(c, 30, rnd)) for i in range(90) for c in ["cc"]]
    rows += [(f"http://b{i}.example.yy/{i}", '<html lang="aa">', sentence("aa", 30, rnd)) for i in range(90)]
    short = [("http://new.example.zz/", "<html>", "es"), ("http://new.example.yy/", "<html>", "es"), ("http://c.other/", '<html class="x" lang=cc>', "es")]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + short)], "page_id long, url string, html string, text string")
    model = language.train(labelled, "text", "lang")
    got = language.identify(pages, model, F.col("text"), language.markup_language(F.col("html")), language.address_host(F.col("url")), "page_id")
    found = [r.language for r in got.orderBy("page_id").collect()]
    assert found[:180] == ["cc"] * 90 + ["aa"] * 90 and found[180:] == ["cc", "aa", "cc"]


def test_odd_rows(spark, documents, labelled):
    model = language.train(labelled, "text", "lang")
    rows = [(None, None, None), ("", "aa", None), ("123 !!", "aa", "h"), ("ñóñó jojo " * 40_000, None, None), ("asta", "new", "h"), ("asta", "new", "h")]
    got = language.identify(documents(rows), model, F.col("text"), F.col("lang"), F.col("source")).orderBy("doc_id").collect()
    assert [r.accepted for r in got] == [False, False, False, True, True, True] and got[3].language == "bb"
    empty = documents([]).where("false")
    assert language.identify_documents(empty).count() == 0
    clash = spark.createDataFrame([(None, "asta", "aa", "h", 1, 2)], "doc_id long, text string, lang string, source string, host int, best int")
    assert language.identify_documents(clash).first().language == "aa"
