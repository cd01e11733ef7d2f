"""Links from news articles to the listed companies that they name.

Words are runs of ASCII letters and digits.  A company is named by its code, as
a word or before the colon that opens a title, or by all words of one of its
names in a row.  Articles are cut into the phrases that have as many words as
some name, and an equi-join with the companies' phrases finds the links: no
article meets all companies, and work grows with the length of the articles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursa.operators.news import TITLE_CODE

CODE = r"^[A-Za-z]{2,5}\z"


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[A-Za-z0-9]+"), F.lit(0))


def company_phrases(filings: DataFrame) -> DataFrame:
    """What names a company: its code as it is written (``kind`` code) and in
    lower case at the start of a title (title), and its names of two words or
    more in lower case (name).  ``length`` is the number of words."""
    companies = filings.where(F.col("EntityCode").rlike(CODE)).select("EntityCode", "EntityName").distinct()
    name = F.transform(words(F.col("EntityName")), F.lower)
    phrases = F.array(
        F.struct(F.lit("code").alias("kind"), F.col("EntityCode").alias("phrase"), F.lit(1).alias("length")),
        F.struct(F.lit("title").alias("kind"), F.lower("EntityCode").alias("phrase"), F.lit(1).alias("length")),
        F.struct(F.lit("name").alias("kind"), F.array_join(name, " ").alias("phrase"), F.size(name).alias("length")),
    )
    return companies.select("EntityCode", F.inline(phrases)).where("kind <> 'name' or length > 1").distinct()


def _runs(found: Column, length: int) -> Column:
    """All runs of ``length`` words."""
    starts = F.when(F.size(found) >= length, F.sequence(F.lit(1), F.size(found) - length + 1))
    runs = F.transform(starts, lambda at: F.array_join(F.slice(found, at, length), " "))
    return F.coalesce(runs, F.array().cast("array<string>"))


def link_companies(articles: DataFrame, filings: DataFrame, keys: tuple[str, ...] = ("feed", "_id")) -> DataFrame:
    """One row per article (by ``keys``) and company that its title or body
    names: ``by_code`` and ``by_name`` say how.  Repeated articles count once;
    companies that share a name each get a row."""
    phrases = company_phrases(filings)
    lengths = sorted(r.length for r in phrases.where("kind = 'name'").select("length").distinct().collect())
    texts = articles.select(*keys, "judul", F.explode(F.array(words(F.col("judul")), words(F.col("konten")))).alias("cased"))
    texts = texts.withColumn("lower", F.transform("cased", F.lower))
    of_kind = lambda kind, found: F.transform(found, lambda phrase: F.struct(F.lit(kind).alias("kind"), phrase.alias("phrase")))
    codes = F.array_distinct(F.filter("cased", lambda word: word.rlike(CODE)))
    names = F.array_distinct(reduce(F.concat, [_runs(F.col("lower"), n) for n in lengths], F.array().cast("array<string>")))
    opening = F.array_compact(F.array(F.when(F.col("judul").rlike(TITLE_CODE), F.lower(F.regexp_extract("judul", TITLE_CODE, 1)))))
    found = texts.select(*keys, F.inline(F.concat(of_kind("code", codes), of_kind("title", opening), of_kind("name", names))))
    by_name = F.col("kind") == "name"
    return found.join(phrases, ["kind", "phrase"]).groupBy(*keys, "EntityCode").agg(F.max(~by_name).alias("by_code"), F.max(by_name).alias("by_name"))
