"""Surrogates for personal data, in SQL functions only.

E-mail addresses, phone numbers, IP addresses, card numbers, access tokens and
names after a title are found by patterns.  Each distinct entity gets one
surrogate for the whole corpus from a keyed hash, so mentions of one entity
stay mentions of one.  It keeps the kind and the format: digits stay digits,
separators stay where they are, addresses go to networks and domains set aside
for examples, and names keep their script, their gender and, at the family
name, their relation to other mentions.

Checks then look for surrogates that two entities share or that are themselves
entities of the corpus.  All but one of them draw again until none is left, so
distinct entities stay distinct.  There is more to choose from with each further
draw, at last by longer surrogates, so this ends however many entities there are.

Null and empty texts are returned as they are.  Equal rows get equal texts.
Other columns aren't changed.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursa.llm.tables import written

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
IP = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)"
TOKEN = r"(?<![\p{L}\p{N}])[0-9a-fA-F]{28,128}(?![\p{L}\p{N}])"
CARD = r"(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\w]|\.\d)"
PHONE = r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|(?<=\+\d{1,3}[ .-]?)\d{2,4}(?:[ .-]?\d{2,4}){2,3}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)"
#: Titles of men and women in the languages and scripts that names are found in.
MALE = r"Mr\.?|Herr|Monsieur|Señor|Sr\.|господин|κύριος"
FEMALE = r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme|Señora|Sra\.|госпожа|κυρία"
NAME = rf"(?<!\p{{L}})(?:{MALE}|{FEMALE}) \p{{Lu}}[\p{{L}}'-]{{1,40}}(?: \p{{Lu}}[\p{{L}}'-]{{1,40}})?(?!\p{{L}})"
ENTITY = "|".join((EMAIL, TOKEN, CARD, IP, PHONE, NAME))

#: Draws before surrogates grow longer than what they stand for.
FORMATTED_DRAWS = 6

#: Syllables that surrogate names are made of, and endings of given names: male, female.
SYLLABLES = {
    "latin": ("ba be bi bo da de di do fa fe ga go ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro".split(), ("n", "na")),
    "cyrillic": ("ба бе би бо да де ди до фа фе га го ка ке ки ко ла ле ли ло ма ме ми мо на не ни но ра ре ри ро".split(), ("н", "на")),
    "greek": ("βα βε βι βο δα δε δι δο φα φε γα γο κα κε κι κο λα λε λι λο μα με μι μο να νε νι νο ρα ρε ρι ρο".split(), ("ς", "νη")),
}


def _kind(match: Column) -> Column:
    return (
        F.when(match.contains("@"), F.lit("email"))
        .when(match.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), F.lit("ip"))
        .when(match.rlike(rf"^(?:{CARD})$"), F.lit("card"))
        .when(match.rlike(r"^[0-9a-fA-F]{28,}$"), F.lit("token"))
        .when(match.rlike(rf"^(?:{MALE}) "), F.lit("man"))
        .when(match.rlike(rf"^(?:{FEMALE}) "), F.lit("woman"))
        .otherwise(F.lit("phone"))
    )


def _parts(match: Column) -> Column:
    """The entities of a match: the match itself, or each name after the title.
    A name in capitals is the same entity as in its usual form, and so is an
    e-mail address."""
    kind, words = _kind(match), F.split(match, " ")
    names = F.transform(
        F.slice(words, F.lit(2), F.size(words)),
        lambda w, i: F.struct(F.when(i == F.size(words) - 2, F.lit("family")).otherwise(kind).alias("kind"), F.initcap(w).alias("entity"), (w == F.upper(w)).alias("capitals")),
    )
    entity = F.when(kind == "email", F.lower(match)).otherwise(match)
    whole = F.array(F.struct(kind.alias("kind"), entity.alias("entity"), F.lit(False).alias("capitals")))
    return F.when(kind.isin("man", "woman"), names).otherwise(whole)


def _key(part: Column) -> Column:
    return F.concat(part["kind"], F.lit(":"), part["entity"])


def _surrogate(secret: str) -> Column:
    """A draw for the columns kind, entity and attempt."""
    draw = F.sha2(F.concat_ws("\n", F.lit(secret), "kind", "entity", F.col("attempt").cast("string")), 512)

    def number(at: Column | int, below: int) -> Column:
        start = F.pmod(F.lit(3) * at, F.lit(124)).cast("int") + 1
        return F.pmod(F.conv(F.substr(draw, start, F.lit(4)), 16, 10).cast("int"), F.lit(below))

    def letter(at: Column, first: str, count: int) -> Column:
        return F.char(F.lit(ord(first)) + number(at, count))

    def shaped(text: Column, letters: int = 26) -> Column:
        change = lambda c, i: (
            F.when(c.rlike("[0-9]"), number(i, 10).cast("string"))
            .when(c.rlike(r"\p{Lu}"), letter(i, "A", letters))
            .when(c.rlike(r"\p{L}"), letter(i, "a", letters))
            .otherwise(c)
        )
        return F.array_join(F.transform(F.split(text, ""), change), "")

    entity = F.col("entity")
    country = F.regexp_extract(entity, r"^\+\d{1,3}(?=\D)|^", 0)
    email = F.concat(
        shaped(F.substring_index(entity, "@", 1)), F.lit("@mail"), number(40, 1000).cast("string"), F.lit(".example."), F.substring_index(entity, ".", -1)
    )
    # The private network first, then reserved ones, then all.
    network = F.when(F.col("attempt") < 2, 10).when(F.col("attempt") < 5, number(8, 15) + 240).otherwise(number(8, 254) + 1)
    octets = F.array_join(F.array(network.cast("string"), *[(number(i, 254) + 1).cast("string") for i in (0, 2, 4)]), ".")

    def name(script: str) -> Column:
        syllables, (male, female) = SYLLABLES[script]
        pick = lambda i: F.element_at(F.array(*map(F.lit, syllables)), number(i, len(syllables)) + 1)
        # Each further draw has one more syllable to choose from.
        stem = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3) + F.col("attempt")), pick), "")
        ending = F.when(F.col("kind") == "man", F.lit(male)).when(F.col("kind") == "woman", F.lit(female)).otherwise(F.lit(""))
        return F.initcap(F.concat(stem, ending))

    names = F.when(entity.rlike(r"\p{IsCyrillic}"), name("cyrillic")).when(entity.rlike(r"\p{IsGreek}"), name("greek")).otherwise(name("latin"))
    digits = F.transform(F.sequence(F.lit(1), F.greatest(F.col("attempt") - FORMATTED_DRAWS, F.lit(1))), lambda i: number(i + 20, 10).cast("string"))
    longer = F.when(F.col("attempt") > FORMATTED_DRAWS, F.array_join(digits, "")).otherwise("")
    of_kind = (
        F.when(F.col("kind") == "email", F.concat(longer, email))
        .when(F.col("kind") == "ip", F.concat(octets, longer))
        .when(F.col("kind") == "token", F.concat(shaped(entity, 6), longer))
        .when(F.col("kind") == "card", F.concat(F.substring(entity, 1, 1), shaped(F.substr(entity, F.lit(2))), longer))
        .when(F.col("kind") == "phone", F.concat(country, shaped(F.substr(entity, F.length(country) + 1)), longer))
        .otherwise(names)
    )
    return of_kind


def draw_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """``entities`` (distinct kind and entity) with a ``surrogate`` that no
    other entity has and that is no entity itself."""
    drawn = written(entities.withColumn("attempt", F.lit(0)).withColumn("surrogate", _surrogate(secret)), "surrogates")
    while True:
        first = F.min(F.struct("attempt", "kind", "entity"))
        shared = drawn.groupBy("surrogate").agg(first.alias("owner"), F.count("*").alias("owners")).where("owners > 1")
        shared = drawn.join(shared, "surrogate").where(F.struct("attempt", "kind", "entity") != F.col("owner")).select("kind", "entity")
        real = drawn.join(entities.select(F.col("entity").alias("surrogate")), "surrogate", "left_semi").select("kind", "entity")
        again = written(shared.union(real).distinct().withColumn("again", F.lit(1)), "surrogate_clashes")
        if again.isEmpty():
            return drawn.drop("attempt")
        retried = drawn.join(again, ["kind", "entity"], "left").withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0))).drop("again")
        drawn = written(retried.withColumn("surrogate", _surrogate(secret)), "surrogates")


def replace_entities(docs: DataFrame, secret: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with surrogates for the personal data in ``text_col`` and, if
    named, the number of mentions replaced in ``count_col``."""
    text, found = F.col(f"`{text_col}`"), F.coalesce(F.col(f"`{text_col}`").rlike(ENTITY), F.lit(False))
    matches = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    mentions = docs.where(found).select(F.md5(text).alias("text_key"), F.explode(matches).alias("match"))
    mentions = mentions.select("text_key", F.inline(_parts(F.col("match")))).drop("capitals").distinct()
    mentions = written(mentions, "mentions")
    entities = written(mentions.select("kind", "entity").distinct(), "entities")
    drawn = draw_surrogates(entities, secret)
    entry = F.struct(F.concat("kind", F.lit(":"), "entity").alias("key"), "surrogate")
    by_text = mentions.join(drawn, ["kind", "entity"]).groupBy("text_key").agg(F.map_from_entries(F.collect_list(entry)).alias("surrogates_"))
    by_text = written(by_text, "surrogates_by_text")

    def replaced(match: Column) -> Column:
        drawn = lambda part: F.element_at("surrogates_", _key(part))
        new = F.array_join(F.transform(_parts(match), lambda p: F.when(p["capitals"], F.upper(drawn(p))).otherwise(drawn(p))), " ")
        title = F.when(_kind(match).isin("man", "woman"), F.concat(F.substring_index(match, " ", 1), F.lit(" "))).otherwise("")
        return F.concat(title, new)

    gaps = F.split(text, ENTITY, -1)
    changed = F.array_join(F.zip_with(gaps, F.transform(matches, replaced), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    counted = lambda number: [number.cast("long").alias(count_col)] if count_col else []
    kept = [c for c in docs.columns if c != count_col]
    with_entities = docs.where(found).withColumn("text_key_", F.md5(text)).join(by_text.withColumnRenamed("text_key", "text_key_"), "text_key_")
    new = with_entities.select(*[changed.alias(c) if c == text_col else F.col(f"`{c}`") for c in kept], *counted(F.size(matches)))
    return docs.where(~found).select(*[F.col(f"`{c}`") for c in kept], *counted(F.lit(0))).unionByName(new)
