"""A direct, slow statement of the news rules with Python's ``re`` module,
used as the brute-force check of the JVM expressions."""

from __future__ import annotations

import re

COMPANY_TITLE = re.compile(r"([A-Z]{2,5}):\s*(.*?)(?:\s+CATAT|,\s|PADA|RAIH|MENCATAT|Tbk|MERAIH|$)", re.I)
COMPANY_BODY = re.compile(r"PT\s+[A-Za-z\s]+?(?:Tbk\.?|,|\(|\.)")
SPEAKER = [
    re.compile(r"(?:menurut|kata|ujar|ungkap|jelas|tutur|sebut|papar|nyata|terang)\s+([A-Z][a-z]+(?:\s[A-Z][a-z]+){1,3})"),
    re.compile(r"([A-Z][a-z]+(?:\s[A-Z][a-z]+){1,3})(?:,| selaku| sebagai)?\s+(?:Direktur|Presiden|CEO|CFO|Manajer|Ketua)"),
]
WHAT = [
    re.compile(
        r"(?:mencatat|membukukan|meraih|mengalami).*?laba.*?(?:Rp[\d.,]+\s*[a-zA-Z]*|[0-9,.]+\s*[a-zA-Z]*).*?(?:naik|turun|tumbuh|meningkat)?.*?\.",
        re.I,
    ),
    re.compile(
        r"(?:pendapatan|penjualan).*?(?:Rp[\d.,]+\s*[a-zA-Z]*|[0-9,.]+\s*[a-zA-Z]*).*?(?:periode|kuartal|semester|tahun).*?\.",
        re.I,
    ),
    re.compile(r"(?:kinerja|performa).*?(?:positif|negatif|baik|buruk|meningkat|menurun).*?\.", re.I),
]
WHEN = [
    re.compile(r"(?:pada|untuk|sepanjang|di)\s+(?:kuartal|semester|periode|tahun).*?(?:20\d{2}|Q[1-4])", re.I),
    re.compile(
        r"(?:Januari|Februari|Maret|April|Mei|Juni|Juli|Agustus|September|Oktober|November|Desember).*?20\d{2}", re.I
    ),
]
WHERE = [
    re.compile(r"\bdi\s+([A-Z][a-z]+(?:\s[A-Z][a-z]+)*)"),
    re.compile(r"(?:berlokasi|bertempat|bermarkas)\s+di\s+([A-Z][a-z]+(?:\s[A-Z][a-z]+)*)"),
    re.compile(r"(?:kantor|gedung|pusat)\s+(?:di|pada)\s+([A-Z][a-z]+(?:\s[A-Z][a-z]+)*)"),
]
WHY = [
    re.compile(r"(?:karena|disebabkan|didorong|berkat|akibat|lantaran)\s+.*?(?:\.|,)", re.I),
    re.compile(r"(?:faktor|alasan).*?(?:adalah|ialah|yakni).*?(?:\.|,)", re.I),
    re.compile(r"(?:hal ini|peningkatan ini|penurunan ini).*?(?:karena|disebabkan|dipengaruhi).*?(?:\.|,)", re.I),
]
HOW = [
    re.compile(r"(?:melalui|dengan|berkat|lewat)\s+(?:strategi|pendekatan|metode|cara|upaya).*?(?:\.|,)", re.I),
    re.compile(r"(?:upaya|langkah|tindakan|inisiatif).*?(?:yang dilakukan|yang diterapkan).*?(?:\.|,)", re.I),
    re.compile(r"(?:efisiensi|optimalisasi|peningkatan|penguatan).*?(?:operasional|kinerja|strategi).*?(?:\.|,)", re.I),
]


def _first(rules, text, group=0):
    for r in rules:
        m = r.search(text)
        if m:
            return m.group(group)
    return None


def company(t: str, b: str) -> str:
    m = COMPANY_TITLE.match(t)
    if m:
        return f"{m.group(2).strip().title()} ({m.group(1).upper()})"
    m = COMPANY_BODY.search(b)
    return m.group(0).strip() if m else "Perusahaan tidak terdeteksi"


def speaker(b: str):
    s = _first(SPEAKER, b, 1)
    return s.strip() if s is not None else None


def who(t: str, b: str) -> str:
    s = speaker(b)
    c = company(t, b)
    return c if s is None else f"{c}, Narasumber: {s}"


def what(t: str, b: str) -> str:
    m = _first(WHAT, b)
    return m.strip() if m is not None else t


def when(d: str, b: str) -> str:
    m = _first(WHEN, b)
    return d if m is None else f"{d}, Periode: {m.strip()}"


def where(b: str) -> str:
    m = _first(WHERE, b, 1)
    return m if m is not None else "Lokasi tidak ditemukan"


def why(b: str) -> str:
    m = _first(WHY, b)
    return m.strip() if m is not None else "Faktor tidak disebutkan secara spesifik"


def how(b: str) -> str:
    m = _first(HOW, b)
    return m.strip() if m is not None else "Strategi tidak dijelaskan secara detail"


def summarize(t, b, d) -> dict[str, str]:
    t, b, d = t or "", b or "", d or ""
    return {
        "Apa": what(t, b),
        "Siapa": who(t, b),
        "Kapan": when(d, b),
        "Di mana": where(b),
        "Mengapa": why(b),
        "Bagaimana": how(b),
    }
