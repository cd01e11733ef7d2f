"""Rule-based who / what / when / where / why / how of Indonesian articles.

Each facet tries its rules in order; the first rule that matches anywhere in
the text wins, and within a rule the leftmost match wins.  The rules are the
long-standing extraction rules of the news job, written for a Perl-style
engine: '.' stops at a newline, ``\\s`` and ``\\b`` follow Unicode, lazy gaps
prefer the shortest match.  They run on the JVM regex engine with these
flags: ``d`` (only '\\n' ends a line), ``U`` (Unicode classes) and ``i``
where a rule ignores case; ``\\s`` is widened by the four information
separators that Python counts as space.

Tried at every cue, rules with lazy gaps take quadratic time on a long line that
nearly matches.  They are written in equivalent forms that take linear time:

* What follows a cue only looks for something further along the line.  So if it
  fails after the first cue of a line, it fails after every later one, and only
  the first is tried.  The exception is white space inside a rule that runs
  over the end of the line; only the last cue of a line can have it, and that
  one is tried as well.
* For the same reason a gap that ends at a fixed word is atomic,
  ``(?>.*?word)``, and of the amounts in a line only the first and one that runs
  over the end of the line are tried.
* A final ``.*?(?:optional word)?.*?\\.`` ends at the first full stop, which
  is exactly ``[^\\n.]*+\\.``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bursa.functions.text import WS, strip_ws, title_case

CS = "(?dU)"
CI = "(?idU)"

# Fixed texts of the summary.
NO_COMPANY = "Perusahaan tidak terdeteksi"
NO_PLACE = "Lokasi tidak ditemukan"
NO_REASON = "Faktor tidak disebutkan secara spesifik"
NO_METHOD = "Strategi tidak dijelaskan secara detail"
SPEAKER_JOIN = ", Narasumber: "
PERIOD_JOIN = ", Periode: "

PERSON = rf"([A-Z][a-z]+(?:{WS}[A-Z][a-z]+){{1,3}})"
PLACE = rf"([A-Z][a-z]+(?:{WS}[A-Z][a-z]+)*+)"
PERIODS = "(?:periode|kuartal|semester|tahun)"
STOP = r"[^\n.,]*+[.,]"


def _first_cue(cue: str, rest: str) -> str:
    """Group 1: ``cue`` and ``rest``, tried at the first cue of each line."""
    return rf"(?m)^(?>.*?(?={cue}))({cue}{rest})"


def _first_lead(lead: str, noun: str, rest: str) -> str:
    """Group 1: ``lead``, white space, ``noun`` and ``rest``, tried at the first
    such cue of each line and where the white space runs over its end."""
    cue = rf"{lead}{WS}++{noun}"
    return rf"(?m)(?:^(?>.*?(?={cue}))|(?={lead}(?>{WS}*\n)))({cue}{rest})"


def _amount_before(rest: str) -> str:
    """A gap and the first amount that ``rest`` can follow.  An amount is an
    optional ``Rp``, digits, dots or commas, white space and letters."""
    start = r"(?:Rp[\d.,]|[0-9,.])"
    last = rf"(?:Rp[\d.,]++|(?<![0-9,.])[0-9,.]++)(?>{WS}*\n)"
    gap = rf"(?>(?>.*?(?={start}))(?={start}{rest})|.*?(?={last}{rest}))"
    return gap + rf"(?:Rp[\d.,]+{WS}*[a-zA-Z]*|[0-9,.]+{WS}*[a-zA-Z]*)"


COMPANY_FROM_TITLE = CI + rf"^([A-Z]{{2,5}}):{WS}*(.*?)(?:{WS}+CATAT|,{WS}|PADA|RAIH|MENCATAT|Tbk|MERAIH|$)"
# A mention is 'PT', white space, letters or white space and one of the ends.  It lies within a run of
# letters and white space and its end, and if the run's first 'PT' has no end, no later one has.
_IN_NAME = r"A-Za-z\s\x{1c}-\x{1f}"
_NAME_END = r"(?:Tbk\.?|,|\(|\.)"
COMPANY_FROM_BODY = CS + (
    rf"(?<![{_IN_NAME}])(?>[{_IN_NAME}]*?(?=PT{WS}))(PT(?:{WS}++[{_IN_NAME}]+?{_NAME_END}|{WS}{WS}++{_NAME_END}))"
)
SPEAKER_RULES = (
    CS + rf"(?:menurut|kata|ujar|ungkap|jelas|tutur|sebut|papar|nyata|terang){WS}+{PERSON}",
    CS + rf"{PERSON}(?:,| selaku| sebagai)?{WS}+(?:Direktur|Presiden|CEO|CFO|Manajer|Ketua)",
)
WHAT_RULES = (
    CI + _first_cue("(?:mencatat|membukukan|meraih|mengalami)", "(?>.*?laba)" + _amount_before(r".*?\.") + r"[^\n.]*+\."),
    CI + _first_cue("(?:pendapatan|penjualan)", _amount_before(rf"(?>.*?{PERIODS}).*?\.") + rf"(?>.*?{PERIODS})[^\n.]*+\."),
    CI + _first_cue("(?:kinerja|performa)", r"(?>.*?(?:positif|negatif|baik|buruk|meningkat|menurun))[^\n.]*+\."),
)
WHEN_RULES = (
    CI + _first_lead("(?:pada|untuk|sepanjang|di)", PERIODS, r".*?(?:20\d{2}|Q[1-4])"),
    CI + _first_cue("(?:Januari|Februari|Maret|April|Mei|Juni|Juli|Agustus|September|Oktober|November|Desember)", r".*?20\d{2}"),
)
WHERE_RULES = (
    CS + rf"(?<![\p{{L}}\p{{N}}_])di{WS}+{PLACE}",
    CS + rf"(?:berlokasi|bertempat|bermarkas){WS}+di{WS}+{PLACE}",
    CS + rf"(?:kantor|gedung|pusat){WS}+(?:di|pada){WS}+{PLACE}",
)
WHY_RULES = (
    CI + _first_lead("(?:karena|disebabkan|didorong|berkat|akibat|lantaran)", "", STOP),
    CI + _first_cue("(?:faktor|alasan)", "(?>.*?(?:adalah|ialah|yakni))" + STOP),
    CI + _first_cue("(?:hal ini|peningkatan ini|penurunan ini)", "(?>.*?(?:karena|disebabkan|dipengaruhi))" + STOP),
)
HOW_RULES = (
    CI + _first_lead("(?:melalui|dengan|berkat|lewat)", "(?:strategi|pendekatan|metode|cara|upaya)", STOP),
    CI + _first_cue("(?:upaya|langkah|tindakan|inisiatif)", "(?>.*?(?:yang dilakukan|yang diterapkan))" + STOP),
    CI + _first_cue("(?:efisiensi|optimalisasi|peningkatan|penguatan)", "(?>.*?(?:operasional|kinerja|strategi))" + STOP),
)


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _group(text: Column, pattern: str, idx: int = 1) -> Column:
    """Capture group of the leftmost match, NULL when there is none (every
    group used here is non-empty whenever its rule matches)."""
    return F.nullif(F.regexp_extract(text, pattern, idx), F.lit(""))


def company(title: Column, body: Column) -> Column:
    """'Name (CODE)' from a 'CODE: name ...' headline, else the first 'PT ...'
    mention of the body, else the fixed default."""
    t, b = _text(title), _text(body)
    code = F.upper(F.regexp_extract(t, COMPANY_FROM_TITLE, 1))
    name = title_case(strip_ws(F.regexp_extract(t, COMPANY_FROM_TITLE, 2)))
    from_title = F.concat(name, F.lit(" ("), code, F.lit(")"))
    return (
        F.when(F.regexp_like(t, F.lit(COMPANY_FROM_TITLE)), from_title)
        .otherwise(F.coalesce(strip_ws(_group(b, COMPANY_FROM_BODY)), F.lit(NO_COMPANY)))
    )


def speaker(body: Column) -> Column:
    """The quoted person, or NULL."""
    b = _text(body)
    return F.coalesce(*[strip_ws(_group(b, p)) for p in SPEAKER_RULES])


def who(title: Column, body: Column) -> Column:
    s = speaker(body)
    c = company(title, body)
    return F.when(s.isNull(), c).otherwise(F.concat(c, F.lit(SPEAKER_JOIN), s))


def what(title: Column, body: Column) -> Column:
    b = _text(body)
    return F.coalesce(*[strip_ws(_group(b, p)) for p in WHAT_RULES], _text(title))


def when(date: Column, body: Column) -> Column:
    b = _text(body)
    period = F.coalesce(*[strip_ws(_group(b, p)) for p in WHEN_RULES])
    d = _text(date)
    return F.when(period.isNull(), d).otherwise(F.concat(d, F.lit(PERIOD_JOIN), period))


def where(body: Column) -> Column:
    b = _text(body)
    return F.coalesce(*[_group(b, p) for p in WHERE_RULES], F.lit(NO_PLACE))


def why(body: Column) -> Column:
    b = _text(body)
    return F.coalesce(*[strip_ws(_group(b, p)) for p in WHY_RULES], F.lit(NO_REASON))


def how(body: Column) -> Column:
    b = _text(body)
    return F.coalesce(*[strip_ws(_group(b, p)) for p in HOW_RULES], F.lit(NO_METHOD))


def _facet(value: Column) -> Column:
    return F.struct(value.alias("value"))


def summary(title: Column, body: Column, date: Column) -> Column:
    """The six-facet summary struct, facets in their fixed order."""
    return F.struct(
        _facet(what(title, body)).alias("Apa"),
        _facet(who(title, body)).alias("Siapa"),
        _facet(when(date, body)).alias("Kapan"),
        _facet(where(body)).alias("Di mana"),
        _facet(why(body)).alias("Mengapa"),
        _facet(how(body)).alias("Bagaimana"),
    )


def empty_summary() -> Column:
    """The error result: six empty strings."""
    e = F.lit("")
    return F.struct(*[_facet(e).alias(f) for f in ("Apa", "Siapa", "Kapan", "Di mana", "Mengapa", "Bagaimana")])
