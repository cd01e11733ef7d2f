"""Near duplicates, toxicity, surrogates and quotations on small made-up texts."""

from __future__ import annotations

import numpy as np

from bursa.llm import near_texts, quotations, surrogates, toxicity

DOCS = "doc_id long, text string"


def _words(rng, count):
    return [f"w{n}" for n in rng.integers(0, 5000, count)]


def test_groups_of_near_texts(spark):
    rng = np.random.default_rng(8)
    rows, passage = [], _words(rng, 60)
    for i in range(0, 300, 3):
        words = _words(rng, 200)
        edited = words.copy()
        edited[100] = "changed"
        rows += [(i, " ".join(words)), (i + 1, " ".join(edited).upper()), (i + 2, " ".join(passage + _words(rng, 100)))]
    rows += [(1000, rows[0][1]), (1001, "tiny text"), (1002, "tiny text"), (1003, None), (1004, None), (1005, ""), (1006, "..."), (None, "tiny text")]
    got = {r.doc_id: (r.group_id, r.kept) for r in near_texts.group_texts(spark.createDataFrame(rows, DOCS)).collect()}
    want = {i: (i - (i % 3 == 1), i % 3 != 1) for i in range(300)}
    want |= {1000: (0, False), 1001: (1001, True), 1002: (1001, False)} | {i: (i, True) for i in (1003, 1004, 1005, 1006)}
    assert got == want | {None: (None, True)}
    assert near_texts.group_texts(spark.createDataFrame([], DOCS)).count() == 0


def test_no_link_is_lost_in_a_large_family(spark, monkeypatch):
    # The first comparisons reach one text each, and the family is dealt to parts: every similar pair is still found.
    monkeypatch.setattr(near_texts, "SMALL", 2)
    monkeypatch.setattr(near_texts, "PART", 40, raising=False)
    rng = np.random.default_rng(11)
    base, rows = _words(rng, 300), []

    def edited(words, count):
        places = set(rng.choice(300, count, replace=False).tolist())
        return [f"x{rng.integers(1 << 40)}" if at in places else word for at, word in enumerate(words)]

    for _ in range(150):
        words = edited(base, 8)
        rows += [" ".join(words), " ".join(edited(words, 5))]
    with np.errstate(over="ignore"):
        runs = [near_texts.labelled_runs(text) for text in rows]
    pairs = [i for i in range(0, len(rows), 2) if near_texts.alignment(runs[i], runs[i + 1]) >= near_texts.LEAST]
    groups = {r.doc_id: r.group_id for r in near_texts.group_texts(spark.createDataFrame(list(enumerate(rows)), DOCS)).collect()}
    assert len(pairs) > 100 and len(set(groups.values())) > 50
    assert [i for i in pairs if groups[i] != groups[i + 1]] == []


def test_alignment_counts_what_stands_in_order():
    runs = np.arange(100, dtype=np.uint64)
    assert near_texts.alignment(runs, runs) == 1
    assert near_texts.alignment(runs, runs[::-1].copy()) == 1 / 199
    assert near_texts.alignment(runs, runs[:80]) == 0.8


def test_severity_grades_are_learned(spark):
    # Made-up words stand for mild and grave abuse.
    rng = np.random.default_rng(9)

    def text(grade):
        return " ".join(_words(rng, 60) + [["mildly"], ["gravely", "mildly"]][grade - 1] * 2 if grade else _words(rng, 60))

    grades = [int(g) for g in rng.choice(3, 1500, p=[0.7, 0.2, 0.1])]
    rows = [(i, text(g)) for i, g in enumerate(grades)]
    docs = spark.createDataFrame(rows + [(5000, None), (5001, "")], DOCS)
    labels = spark.createDataFrame([(i, g) for i, g in enumerate(grades) if i < 1000] + [(5000, 1), (1, None), (None, 2)], "doc_id long, grade int")
    model = toxicity.fit_severity(docs, labels)
    scores = {r.doc_id: r for r in toxicity.score_severity(docs, model).collect()}
    right = [round(scores[i].severity) == grades[i] for i in range(1000, 1500)]
    assert np.mean(right) > 0.97 and scores[5000].severity == scores[5001].severity < 0.5
    assert (np.diff(model.thresholds) >= 0).all()


def test_one_grade_or_no_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], DOCS)
    for rows, severity in (([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 1)):
        model = toxicity.fit_severity(docs, spark.createDataFrame(rows, "doc_id long, grade int"))
        assert [round(r.severity) for r in toxicity.score_severity(docs, model).collect()] == [severity] * 2


# The personal data below are made up for the test.
PERSONAL = "Frau Anna Schmidt and Mr. SCHMIDT; +1 (017) 555-7713, a.b7@mail2.example.com, 10.2.3.4, 4845168114407329. Frau Schmidt"


def test_surrogates_keep_kind_format_and_identity(spark):
    rows = [(1, PERSONAL), (2, "госпожа Анна Петрова, 4845168114407329"), (3, None), (4, ""), (5, "none at 3.14 or 2024-01-02"), (1, PERSONAL)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", surrogate string")
    got = surrogates.replace_entities(docs, "key", count_col="replaced").collect()
    texts = {r.doc_id: r.text for r in got}
    assert len(got) == 6 and (texts[3], texts[4], texts[5]) == (None, "", rows[4][1])
    new, card = texts[1], texts[2].split(", ")[1]
    for entity in ("Anna", "Schmidt", "SCHMIDT", "017", "a.b7@", "10.2.3.4", "4845168114407329"):
        assert entity not in new
    family = new.split(" and ")[0].split()[-1]
    assert f"Mr. {family.upper()};" in new and new.endswith(f"Frau {family}") and card in new
    assert texts[2].startswith("госпожа ") and texts[2].split()[1].endswith("на")
    assert surrogates.replace_entities(docs.limit(0), "key").count() == 0


def test_distinct_entities_stay_distinct(spark):
    entities = spark.range(20_000).selectExpr("'family' as kind", "concat('Name', id) as entity")
    drawn = surrogates.draw_surrogates(entities, "key")
    assert drawn.select("surrogate").distinct().count() == 20_000


def test_more_entities_than_surrogates_of_their_format(spark):
    # Made-up addresses and numbers: all of one letter or few digits.
    letters = spark.range(30_000).selectExpr("'email' as kind", "concat('a@b', id, '.com') as entity")
    phones = spark.range(1_000).selectExpr("'phone' as kind", "concat('+1 ', lpad(id, 3, '0')) as entity")
    drawn = surrogates.draw_surrogates(letters.union(phones), "key")
    assert drawn.select("surrogate").distinct().count() == 31_000


def test_addresses_with_very_many_labels(spark):
    # A made-up address, also in capitals.
    address = "me@" + ".".join(["x1"] * 10_000)
    docs = spark.createDataFrame([(1, f"to {address} now"), (2, f"to {address.upper()} now")], DOCS)
    first, second = (r.text for r in surrogates.replace_entities(docs, "key").orderBy("doc_id").collect())
    assert first == second and first.startswith("to ") and "x1.x1" not in first


def test_quotes_link_messages(spark):
    # A made-up thread: 2 answers 1, 3 answers 2, 4 answers 1, 5 quotes nobody.
    rows = [
        (1, 1, "First question?\nWith detail."),
        (1, 2, "> first question?\n> With  detail.\nAn answer."),
        (1, 3, ">> First question?\n> An answer.\n\nThanks a lot."),
        (1, 4, "> With detail.\nOther answer."),
        (1, 5, "> unknown words\nAlone."),
        (2, 1, "An answer."),
        (None, 1, "> An answer."),
        (1, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, text string").selectExpr("*", "'x' as root")
    got = {(r.conv_id, r.turn): (r.text, r.reply_to, r.root, r.depth) for r in quotations.link_quotations(messages).collect()}
    assert got == {
        (1, 1): ("First question?\nWith detail.", None, 1, 0),
        (1, 2): ("An answer.", 1, 1, 1),
        (1, 3): ("Thanks a lot.", 2, 1, 2),
        (1, 4): ("Other answer.", 1, 1, 1),
        (1, 5): ("Alone.", None, 5, 0),
        (2, 1): ("An answer.", None, 1, 0),
        (None, 1): ("", None, 1, 0),
        (1, None): (None, None, None, 0),
    }
    assert quotations.link_quotations(messages.limit(0)).count() == 0


def test_quotes_wrapped_anew_and_deeper_ones_link(spark):
    # Made-up threads: in 1 a quote has other line breaks; in 2 the directly quoted message is missing.
    rows = [
        (1, 1, "The first sentence runs on\nfor two lines. A second one\nfollows."),
        (1, 2, "> The first sentence\n> runs on for two\n> lines.\nIndeed."),
        (2, 1, "Where is it?"),
        (2, 3, ">> Where is it?\n> It was deleted.\nThanks."),
        (3, 1, "word " * 50_000 + "\x01end."),
        (3, 2, ">" * 3_000 + " deep"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, text string").selectExpr("*", "1 as thread", "2 as at", "3 as thread_")
    got = {(r.conv_id, r.turn): r.reply_to for r in quotations.link_quotations(messages).collect()}
    assert got == {(1, 1): None, (1, 2): 1, (2, 1): None, (2, 3): 1, (3, 1): None, (3, 2): None}
