"""The JVM news rules against a direct Python statement of the same rules:
on every article of the test tables, on hand-worked cases and on random
token soups built to stress the rewritten amount rules."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from bursa.functions import news_rules as rules
from bursa.operators import news
from tests import news_reference as ref

FACETS = ("Apa", "Siapa", "Kapan", "Di mana", "Mengapa", "Bagaimana")


def _summaries(spark, rows):
    df = spark.createDataFrame(rows, "judul string, konten string, tanggal_artikel string")
    out = df.withColumn("summary", rules.summary(F.col("judul"), F.col("konten"), F.col("tanggal_artikel")))
    return [(r.judul, r.konten, r.tanggal_artikel, {k: r.summary[k]["value"] for k in FACETS}) for r in out.collect()]


def _assert_same(results):
    bad = []
    for t, b, d, got in results:
        exp = ref.summarize(t, b, d)
        for k in FACETS:
            if exp[k] != got[k]:
                bad.append((k, t, b, exp[k], got[k]))
    assert not bad, bad[:5]


@pytest.mark.parametrize("table", ["stock_news", "market_news"])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_tables_match_reference(spark, data_root, table, scale):
    df = spark.read.parquet(f"{data_root}/{scale}/{table}.parquet")
    rows = news.summarize_news(df).select("judul", "konten", "tanggal_artikel", "summary").collect()
    _assert_same([(r.judul, r.konten, r.tanggal_artikel, {k: r.summary[k]["value"] for k in FACETS}) for r in rows])


# Hand-worked articles; the expected facets are written out in full.
CASES = [
    (
        "ABCD: MAJU JAYA CATAT LABA NAIK",
        "Perseroan membukukan laba Rp12,5 miliar pada kuartal I 2024. Kenaikan terjadi karena permintaan kuat, "
        "kata Budi Santoso di Jakarta Selatan. Target dicapai melalui strategi digital.",
        "2024-05-02",
        {
            "Apa": "membukukan laba Rp12,5 miliar pada kuartal I 2024.",
            "Siapa": "Maju Jaya (ABCD), Narasumber: Budi Santoso",
            "Kapan": "2024-05-02, Periode: pada kuartal I 2024",
            "Di mana": "Jakarta Selatan",
            "Mengapa": "karena permintaan kuat,",
            "Bagaimana": "melalui strategi digital.",
        },
    ),
    (
        "wxyz: bumi-raya padang",
        "Menurut Andi Wijaya, kinerja tetap positif. Faktor utama adalah harga naik 2,5 persen. Rapat di gedung pada Senin.",
        "2024-05-03",
        {
            "Apa": "kinerja tetap positif.",
            "Siapa": "Bumi-Raya (WXYZ)",
            "Kapan": "2024-05-03",
            "Di mana": "Senin",
            "Mengapa": "Faktor utama adalah harga naik 2,",
            "Bagaimana": rules.NO_METHOD,
        },
    ),
    (
        "EFGH: RAIH KONTRAK",
        "Beban turun. Hal ini dipengaruhi kurs. Langkah yang dilakukan adalah lindung nilai.",
        "2024-05-04",
        {
            "Apa": "EFGH: RAIH KONTRAK",
            "Siapa": " (EFGH)",
            "Kapan": "2024-05-04",
            "Di mana": rules.NO_PLACE,
            "Mengapa": "Hal ini dipengaruhi kurs.",
            "Bagaimana": "Langkah yang dilakukan adalah lindung nilai.",
        },
    ),
    (
        None,
        None,
        None,
        {
            "Apa": "",
            "Siapa": rules.NO_COMPANY,
            "Kapan": "",
            "Di mana": rules.NO_PLACE,
            "Mengapa": rules.NO_REASON,
            "Bagaimana": rules.NO_METHOD,
        },
    ),
]


def test_hand_worked_cases(spark):
    results = _summaries(spark, [c[:3] for c in CASES])
    for (t, b, d, got), case in zip(results, CASES):
        assert got == case[3]
    _assert_same(results)


# Made-up lines of about 50,000 characters that nearly match a rule at every word.
NEARLY = [
    "meraih laba 1 ", "penjualan 1 ", "kinerja ", "kinerja baik ", "pada tahun ", "Maret ", "karena ", "faktor ", "faktor adalah ", "hal ini ",
    "melalui strategi ", "langkah ", "efisiensi ", "1",
]


@pytest.mark.parametrize("words", NEARLY)
def test_long_line_takes_little_time(spark, words):
    body = "penjualan laba " + words * (50_000 // len(words))
    df = spark.createDataFrame([("Judul", body, "2024-01-01")], "judul string, konten string, tanggal_artikel string")
    facets = [rules.what(F.col("judul"), F.col("konten")), rules.when(F.col("tanggal_artikel"), F.col("konten")), rules.why(F.col("konten")), rules.how(F.col("konten"))]
    start = time.time()
    row = df.select(*facets).first()
    assert time.time() - start < 4
    assert tuple(row) == ("Judul", "2024-01-01", rules.NO_REASON, rules.NO_METHOD)


TOKENS = [
    "mencatat", "membukukan", "meraih", "laba", "pendapatan", "penjualan", "kinerja", "positif", "naik",
    "tahun", "kuartal", "semester", "periode", "Rp", "rp", "12", "3,5", "1.000", ".", ",", " ", "  ", "\n",
    " \n ", "miliar", "juta", "x", "Budi", "Santoso", "di", "Jakarta", "karena", "faktor", "adalah",
    "hal ini", "disebabkan", "melalui", "strategi", "langkah", "yang dilakukan", "efisiensi", "operasional",
    "Maret", "2023", "Q3", "PT", "Tbk", "selaku", "Direktur", "kata", " ", "\x1c", "٣", "tahunan",
]


def test_random_token_soup_matches_reference(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(3000):
        n = rnd.randint(1, 40)
        body = "".join(rnd.choice(TOKENS) + rnd.choice(["", " ", " ", "\n"]) for _ in range(n))
        rows.append(("Judul", body, "2024-01-01"))
    _assert_same(_summaries(spark, rows))


def test_place_of_many_words(spark):
    words = " ".join(["Kota"] * 10_000)
    row = spark.createDataFrame([(f"Rapat di {words}.",)], "b string").select(rules.where(F.col("b"))).first()
    assert row[0] == words


def test_company_in_a_soup_of_names_matches_reference(spark):
    rnd = random.Random(11)
    parts = ["PT", "PT ", "PT  ", "APT ", "Tbk", "Tbk.", ",", "(", ".", " ", "\n", "\x1c", " ", "Maju", "Jaya ", "1", "é", "pT "]
    rows = [("Judul", "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 14))), "2024-01-01") for _ in range(4000)]
    _assert_same(_summaries(spark, rows))


@pytest.mark.parametrize("words", ["PT Maju ", "PT ", "PT" + " " * 50, "PT" + " " * 50_000])
def test_company_in_a_long_body_without_punctuation_takes_little_time(spark, words):
    body = words * (50_000 // len(words)) + "1"
    start = time.time()
    row = spark.createDataFrame([("Judul", body)], "t string, b string").select(rules.company(F.col("t"), F.col("b"))).first()
    assert time.time() - start < 4 and row[0] == rules.NO_COMPANY
