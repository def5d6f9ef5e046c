"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby raise or lower their score.

Everything is a SQL expression. Besides e-mail addresses, network addresses,
card and telephone numbers, which are always reported, account numbers (IBAN)
must pass their checksum, and numbers without one (social security numbers,
local telephone numbers, birth dates) need a word nearby that says what they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text_spans import cut, leaves, once, running, spans

LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
#: Exactly as long as the country has it, so that a word after the number stays out; of any length for other countries.
IBAN = r"\b(?=[A-Z]{2}[0-9]{2})(?:%s|(?!%s)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+)\b" % (
    "|".join(rf"(?:{of})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n, of in IBAN_LENGTHS.items()),
    "|".join(IBAN_LENGTHS.values()),
)
SSN = r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"
LOCAL_PHONE = r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}\b"
BIRTH_DATE = r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b"

OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
FOUND = "struct<kind:string,start:int,end:int,value:string,score:double>"
BASE_KINDS = ("email", "ip", "card", "phone")
#: Per kind: score without context, words nearby that raise it, words nearby that lower it.
CONTEXT = {
    "email": (0.9, "mail|contact|write|kontakt|correo|courriel", "example|sample"),
    "ip": (0.6, "address|host|server|login|client", "version|release|section"),
    "card": (0.8, "card|visa|credit|debit|payment|karte|carte|tarjeta", "order|serial|part"),
    "phone": (0.7, "phone|tel|call|mobile|fax|telefon|llame", "score|ratio"),
    "iban": (0.9, "iban|account|bank|konto|compte|cuenta", "part|serial"),
    "ssn": (0.3, "ssn|social security|social-security", "part|order|serial"),
    "local_phone": (0.3, "phone|tel|call|mobile|fax", "order|serial|part"),
    "birth_date": (0.3, "born|birth|dob|geboren|nacido|naissance", "published|released"),
}
REPORT_FROM = 0.5  # score from which kinds outside BASE_KINDS are reported
NEAR = 40  # characters before and after a span that count as nearby
STEP = 0.3  # by how much one kind of word nearby moves a score


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def mod_97(value: Column) -> Column:
    """Remainder of an account number as its check rule reads it: first four characters last, A to Z as 10 to 35."""
    bare = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(bare, F.lit(5)), F.substring(bare, 1, 4)), "")
    letter = lambda c: F.ascii(c) - 55
    return F.aggregate(turned, F.lit(0), lambda rest, c: F.when(c == "", rest).when(c <= "9", (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + letter(c)) % 97))


def personal_data(text: Column) -> Column:
    """Array of structs (kind, start, end, value, score) by kind in the order of ``CONTEXT``, then start; empty for a null text."""
    text = F.coalesce(text, F.lit(""))
    n = lambda value: F.length(digits(value))
    found = [
        spans(text, "email", EMAIL),
        spans(text, "ip", IP, lambda v: F.rlike(v, F.lit(rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}\z"))),
        spans(text, "card", CARD, lambda v: n(v).between(16, 19) & F.call_function("luhn_check", digits(v))),
        spans(text, "phone", PHONE, lambda v: n(v).between(8, 15)),
        spans(text, "iban", IBAN, lambda v: mod_97(v) == 1),
        spans(text, "ssn", SSN),
        spans(text, "local_phone", LOCAL_PHONE),
        spans(text, "birth_date", BIRTH_DATE),
    ]

    def score(kind: Column, near: Column) -> Column:
        """What the kind is worth on its own, more or less with words nearby."""
        value = F.lit(0.0)
        for name, (alone, for_it, against) in CONTEXT.items():
            moved = F.when(F.rlike(near, F.lit(for_it)), STEP).otherwise(0.0) - F.when(F.rlike(near, F.lit(against)), STEP).otherwise(0.0)
            value = F.when(kind == name, alone + moved).otherwise(value)
        return F.round(F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)), 2)

    def scored(span: Column, pieces: Column, size: Column) -> Column:
        before = cut(pieces, F.greatest(span["start"] - NEAR, F.lit(0)), span["start"])
        near = F.lower(F.concat_ws(" ", before, cut(pieces, span["end"], F.least(span["end"] + NEAR, size))))
        return once(near, lambda near: F.struct(*(span[c].alias(c) for c in ("kind", "start", "end", "value")), score(span["kind"], near).alias("score")))

    def reported(found: Column) -> Column:
        whole = F.struct(leaves(text).alias("pieces"), F.char_length(text).alias("size"))
        every = once(whole, lambda whole: F.transform(found, lambda span: scored(span, whole["pieces"], whole["size"])))
        kept = F.filter(every, lambda s: s["kind"].isin(*BASE_KINDS) | (s["score"] >= REPORT_FROM))
        return F.when(F.size(found) > 0, kept).otherwise(F.array().cast(f"array<{FOUND}>"))

    return once(F.concat(*found), reported)


def masked(text: Column, found: Column) -> Column:
    """``text`` with every span of ``personal_data`` replaced by its kind in angle brackets; spans inside earlier ones go with them."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))

    def written(spans: Column, pieces: Column) -> Column:
        ends = running(F.transform(spans, lambda s: -s["back"]), lambda a, b: F.greatest(a, b))

        def part(s: Column, before: Column) -> Column:
            return F.when(s["start"] < before, "").otherwise(F.concat(cut(pieces, before, s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")))

        def parts(ends: Column) -> Column:
            before = F.concat(F.array(F.lit(0)), F.slice(ends, F.lit(1), F.size(ends) - 1))  # how far the spans before each one reach
            return F.concat(F.array_join(F.zip_with(spans, before, part), ""), cut(pieces, F.element_at(ends, -1), F.char_length(text)))

        return once(ends, parts)

    return F.when(F.size(found) == 0, text).otherwise(once(ordered, lambda spans: once(leaves(text), lambda pieces: written(spans, pieces))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col`` and ``found`` (see ``personal_data``), one row per row of ``docs``."""
    return docs.select(F.col(id_col), personal_data(F.col(text_col)).alias("found"))
