"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is built from Spark's own functions and stays within a row, so a
pass over the texts is all it takes.  A pattern's matches come from
``regexp_extract_all`` and the text between them from ``split`` by the same
pattern; summing both lengths gives the positions.  The patterns never
backtrack over long runs: repeated groups are possessive, and a match can only
begin where a run begins or the match before it ended (``\\G``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.sources.tables import read_table

_OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# Length of a bank account number by country, from the public registry.
_ACCOUNT_CHARS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
_ACCOUNT = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in _ACCOUNT_CHARS.items())
CONTEXT_CHARS = 40  # how far from a span its context words may stand
_CHUNK = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Luhn check of a string of digits: from the right, every second digit counts double."""
    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, i: sum_ + value(i))
    return total % 10 == 0


def mod97_valid(account: Column) -> Column:
    """ISO 7064 check of a bank account number: moved round by four, letters as 10 to 35, remainder 1."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _length_between(digits: Column, low: int, high: int) -> Column:
    return F.length(digits).between(low, high)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: where to look, what to match, and the words that make a match likelier."""

    name: str
    hint: str  # a text without this pattern holds no match
    pattern: str
    context: str
    score: float

    def confirmed(self, match: Column) -> Column:
        digits = _digits(match)
        if self.name == "ip":
            return match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
        if self.name == "card":
            return F.when(_length_between(digits, 13, 19), luhn_valid(digits)).otherwise(False)
        if self.name == "phone":
            return _length_between(digits, 9, 15)
        if self.name == "iban":
            return mod97_valid(match)
        return F.lit(True)

    def masked(self, gap: Column, match: Column) -> Column:
        """The text before a match and what stands for it; after the last match there is only text."""
        mark = F.when(self.confirmed(match), f"[{self.name.upper()}]").otherwise(match)
        return F.concat(gap, F.when(match.isNull(), "").otherwise(mark))


# In the order in which spans are listed.  The first four are always reported once confirmed.
KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "mail|contact|write|reply", 0.9),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|address|host|server|login", 0.7),
    Kind("card", "[0-9]{2}|[0-9][ -][0-9]", r"[0-9](?:[\x20-]?[0-9])++", "card|visa|credit|payment|paid", 0.8),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|call|mobile|tel|fax", 0.7),
    Kind("iban", "[A-Z]{2}[0-9]{2}", f"(?<![A-Za-z0-9])(?:{_ACCOUNT})(?![A-Za-z0-9])",
         "iban|bank|account|transfer", 0.9),
)
BASE_KINDS = tuple(kind.name for kind in KINDS[:4])
_SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


def running_sum(values: Column) -> Column:
    """Running totals of an integer array.

    Appending to an array copies it, so totals are built for pieces of the
    array and for the pieces' sums: long arrays stay cheap.
    """
    def totals(part: Column) -> Column:
        grown = F.aggregate(part, F.array(F.lit(0)), lambda sums, v: F.concat(sums, F.array(F.element_at(sums, -1) + v)))
        return F.slice(grown, F.lit(2), F.size(part))

    starts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(_CHUNK))
    pieces = F.transform(starts, lambda at: F.slice(values, at + 1, F.lit(_CHUNK)))
    whole = F.transform(pieces, lambda piece: F.aggregate(piece, F.lit(0), lambda total, v: total + v))
    return F.flatten(F.zip_with(pieces, F.zip_with(totals(whole), whole, lambda end, size: end - size),
                                lambda piece, before: F.transform(totals(piece), lambda total: total + before)))


def _matches(text: Column, kind: Kind) -> Column:
    return F.when(text.rlike(kind.hint), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(
        F.array().cast("array<string>"))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``personal_data``: spans of (kind, start, end, score) in code points, by kind, then start.

    Spans of one kind never overlap; spans of different kinds may.  A score
    starts from the kind's own and rises when one of its context words stands
    within ``CONTEXT_CHARS`` before or after.  A null or empty text has no
    spans.  A column of that name is replaced; all others stay, repeated rows
    too.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = [f"_{kind.name}" for kind in KINDS]
    # Separate steps: each long-text expression is computed once and read by the next step.
    found = docs.withColumns({n: _matches(text, kind) for n, kind in zip(names, KINDS, strict=True)})
    found = found.withColumns({
        f"{n}_gaps": F.when(F.size(n) > 0, F.split(text, kind.pattern, -1)) for n, kind in zip(names, KINDS, strict=True)})
    found = found.withColumns({
        f"{n}_ends": F.when(F.size(n) > 0, running_sum(F.zip_with(
            F.slice(f"{n}_gaps", F.lit(1), F.size(n)), F.col(n), lambda gap, match: F.length(gap) + F.length(match))))
        for n in names})

    def spans(name: str, kind: Kind) -> Column:
        def span(match: Column, i: Column) -> Column:
            gaps, end = F.col(f"{name}_gaps"), F.get(F.col(f"{name}_ends"), i)
            near = F.lower(F.concat_ws(" ", F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)),
                                       F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS))))
            score = F.lit(kind.score) + F.when(near.rlike(kind.context), 0.1).otherwise(0.0)
            return F.when(kind.confirmed(match), F.struct(
                F.lit(kind.name).alias("kind"), (end - F.length(match)).alias("start"), end.alias("end"),
                score.alias("score")))

        listed = F.filter(F.transform(F.col(name), span), lambda s: s.isNotNull())
        return F.when(F.size(name) > 0, listed).otherwise(F.array().cast(_SPAN))

    spanned = found.withColumn("personal_data", F.concat(*(spans(n, k) for n, k in zip(names, KINDS, strict=True))))
    return spanned.drop(*names, *(f"{n}_gaps" for n in names), *(f"{n}_ends" for n in names))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every confirmed span by its kind in brackets, e.g. ``[EMAIL]``; null texts stay null.

    Kinds are masked one after the other, bank accounts and cards before the
    looser phone pattern, so where spans overlap the stricter kind is named.
    """
    order = {name: i for i, name in enumerate(("email", "iban", "card", "ip", "phone"))}
    for kind in sorted(KINDS, key=lambda k: order[k.name]):
        found = docs.withColumn("_found", _matches(F.coalesce(F.col(text_col), F.lit("")), kind))
        masked = F.array_join(F.zip_with(F.split(text_col, kind.pattern, -1), F.col("_found"), kind.masked), "")
        docs = found.withColumn(text_col, F.when(F.size("_found") > 0, masked).otherwise(F.col(text_col))).drop("_found")
    return docs


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document, with a digest of the base kinds' spans."""
    spans = F.col("personal_data")

    def count(name: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(span_text(base), 256).alias("base_sha256"), span_text(spans).alias("spans"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["score"])), F.lit(0.0)).alias("top_score"))
