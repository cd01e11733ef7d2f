"""Packing an article's title, body and date into JSON text and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARTICLE_FIELDS = ("judul", "konten", "tanggal_artikel")
ARTICLE_JSON_SCHEMA = "judul string, konten string, tanggal_artikel string"


def article_to_json(judul: Column, konten: Column, tanggal: Column) -> Column:
    """JSON object text of the three fields; NULL fields are left out, so an
    all-NULL article gives '{}'."""
    return F.to_json(F.struct(judul.alias("judul"), konten.alias("konten"), tanggal.alias("tanggal_artikel")))


def article_from_json(json_text: Column) -> Column:
    """Struct of the three fields read back as text; an absent or NULL field
    becomes ''."""
    parsed = F.from_json(json_text, ARTICLE_JSON_SCHEMA)
    return F.struct(*[F.coalesce(parsed[f], F.lit("")).alias(f) for f in ARTICLE_FIELDS])


def is_json_object(json_text: Column) -> Column:
    """True when the text parses as a JSON object."""
    return F.json_object_keys(json_text).isNotNull()
