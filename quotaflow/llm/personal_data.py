"""Personal data in texts, found with Spark's own functions.

Regular expressions propose spans, checksums confirm card and account numbers,
and words nearby raise a span's score. Addresses, card numbers and
international phone numbers count whatever their score; other kinds need
``THRESHOLD``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.workspace import own_name

#: Patterns of the kinds that always count. Possessive quantifiers and the
#: checks of the preceding character only spare retries in long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Patterns of the kinds that need evidence: the country and check digits that
#: begin an international account number, and phone numbers without a country code.
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=\x20?[A-Z0-9]{4})"
LOCAL_PHONE = r"(?<![0-9+().-]|[0-9+().-]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9-])"

#: Countries by the number of characters of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_number() -> str:
    """Pattern of a whole account number at the start of a text, in groups of
    four or without spaces. A word after it is not taken for its next group;
    only countries without a known length take all groups that follow."""
    known = []
    for length, countries in IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        known.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}")
    other = rf"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"^(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


WHOLE_IBAN = _account_number()
#: Characters that decide about an account number: those of the longest with
#: its spaces, and the one after it.
IBAN_REACH = 44

#: Words that make a kind likelier when they stand near a span.
CONTEXT = {
    "email": "mail|contact|kontakt|correo|courriel",
    "ip": "address|adresse|host|server|login",
    "card": "card|visa|mastercard|karte|carte|tarjeta|credit",
    "phone": "phone|call|tel|mobile|fax|anruf|appel|llama",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "local_phone": "phone|call|tel|mobile|fax|anruf|appel|llama",
}
#: Score of a span by its form and checksum alone, and what context adds.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.4}
CONTEXT_SCORE = 0.3
THRESHOLD = 0.6
#: Characters on each side in which context is sought.
NEARBY = 40
#: Matches whose places are added up together.
RUN = 200


def _running_totals(lengths: Column) -> Column:
    """Sum of all elements before each one; long arrays in two levels, so the
    time doesn't grow with the square of their length."""
    zero = F.array(F.lit(0))

    def totals(values: Column) -> Column:
        return F.aggregate(values, zero, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / RUN)), lambda i: totals(F.slice(lengths, (i * RUN + 1).cast("int"), F.lit(RUN))))
    before = totals(F.transform(runs, lambda run: F.element_at(run, -1)))
    return F.flatten(F.zip_with(runs, F.slice(before, F.lit(1), F.size(runs)), lambda run, base: F.transform(F.slice(run, F.lit(1), F.size(run) - 1), lambda x: x + base)))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places in code points."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
    steps = F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
    return F.zip_with(
        F.arrays_zip(gaps.alias("gap"), values.alias("value")),
        _running_totals(steps),
        lambda m, before: F.struct((before + F.length(m["gap"])).alias("start"), (before + F.length(m["gap"]) + F.length(m["value"])).alias("end"), m["value"].alias("value")),
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    def term(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(i % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + term(i)) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an international account number has valid check digits."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c))) == 1


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(parts, lambda part: (F.length(part) <= 3) & (F.lpad(part, 3, "0") <= "255"))
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    if kind == "iban":
        return passes_mod97(value)
    return F.lit(True)


#: Each kind's pattern, and a cheap test without which no match is possible.
KINDS = {
    "email": (EMAIL, lambda text: text.contains("@")),
    "ip": (IP, lambda text: text.rlike(r"[0-9]\.[0-9]")),
    "card": (CARD, lambda text: text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}")),
    "phone": (PHONE, lambda text: text.contains("+")),
    "iban": (IBAN, lambda text: text.rlike(r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}")),
    "local_phone": (LOCAL_PHONE, lambda text: text.rlike(r"[0-9]{3}[.\x20-][0-9]{4}")),
}
ALWAYS = ("email", "ip", "card", "phone")


def _whole_account_number(text: Column, m: Column) -> Column:
    """The match of an account number's beginning, extended to all of it;
    empty if none stands there."""
    value = F.regexp_extract(F.substring(text, m["start"] + 1, F.lit(IBAN_REACH)), WHOLE_IBAN, 0)
    return F.struct(m["start"].alias("start"), (m["start"] + F.length(value)).alias("end"), value.alias("value"))


def _spans(kind: str, text: Column) -> Column:
    pattern, possible = KINDS[kind]
    found = matches(text, pattern)
    if kind == "iban":
        found = F.transform(found, lambda m: _whole_account_number(text, m))
    valid = F.filter(found, lambda m: _valid(kind, m["value"]))

    def scored(m: Column) -> Column:
        begin = F.greatest(m["start"] - NEARBY, F.lit(0))
        around = F.substring(text, begin + 1, m["end"] - begin + NEARBY)
        score = F.lit(SCORES[kind]) + F.when(F.lower(around).rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.least(score, F.lit(1.0)).alias("score"))

    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,score:double>>)")
    return F.when(possible(text), F.transform(valid, scored)).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``spans``: an array of kind, start, end and
    score, by kind in the order of ``KINDS`` and then by start.

    Places count code points, with the end exclusive. A null text has no
    spans. Spans of the kinds that need evidence are left out where they
    overlap one that always counts. A column already named ``spans`` is
    replaced; all other columns and rows stay as they are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = {kind: own_name(docs, f"_{kind}") for kind in KINDS}
    every = own_name(docs, "_base")
    found = docs.withColumns({own[kind]: _spans(kind, text) for kind in KINDS})
    base = F.concat(*[F.col(own[kind]) for kind in ALWAYS])
    rest = F.concat(*[F.col(own[kind]) for kind in KINDS if kind not in ALWAYS])
    apart = F.filter(rest, lambda x: (x["score"] >= THRESHOLD) & ~F.exists(F.col(every), lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    return found.withColumn(every, base).withColumn("spans", F.concat(every, apart)).drop(every, *own.values())


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle
    brackets. Overlapping spans give one replacement, named for the first.
    Texts without spans, and null, stay as they are."""
    before = own_name(docs, "_spans_before")
    found = find_personal_data(docs.withColumn(before, F.col("spans")) if "spans" in docs.columns else docs)
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def replace(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        inside = span["start"] < state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(inside, state["done"]).otherwise(F.concat(state["done"], gap, F.lit("<"), span["kind"], F.lit(">"))).alias("done"))

    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    masked = F.aggregate(ordered, start, replace, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))
    masked = found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(text))
    return masked.withColumn("spans", F.col(before)).drop(before) if "spans" in docs.columns else masked.drop("spans")
