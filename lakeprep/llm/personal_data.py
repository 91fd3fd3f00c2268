"""Personal data in texts, found with Spark's own string functions.

Each kind has a pattern that proposes spans, a validator that confirms them (the Luhn check for
payment cards, the mod-97 check for bank accounts, ranges for the rest) and words that, near a
span, raise its score.  A confirmed span is kept when its score reaches ``MIN_SCORE``.

The patterns are written so that every text is scanned in linear time: a match can only begin
where a run of the characters it may hold begins, and quantifiers never give characters back or have
a fixed count.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
MIN_SCORE = 0.5
BLOCK_SPANS = 256


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(value: Column) -> Column:
    return F.length(digits(value)).between(12, 19) & F.call_function("luhn_check", digits(value))


def mod97_valid(value: Column) -> Column:
    """The check of international bank account numbers: with the first four characters moved to
    the end and letters read as 10 to 35, the number leaves 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    return F.length(plain).between(15, 34) & (
        F.aggregate(
            F.filter(F.split(moved, ""), lambda c: c != ""),
            F.lit(0),
            lambda rest, c: (rest * F.when(c.rlike("[0-9]"), 10).otherwise(100) + F.conv(c, 36, 10).cast("int")) % 97,
        )
        == 1
    )


@dataclass(frozen=True)
class Kind:
    """``score`` is that of a confirmed span without context words."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


#: Length of the account numbers of each country.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, codes in IBAN_COUNTRIES.items())

OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|(?<=0))"

KINDS = [
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True),
        0.9,
        "mail|contact|write to",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda v: v.rlike(rf"\A{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}\z"),
        0.6,
        r"\bip\b|address|server|host|login",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+",
        luhn_valid,
        0.7,
        "card|credit|debit|visa|master|payment|cvv",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: F.length(digits(v)).between(9, 15),
        0.6,
        "phone|tel|call|mobile|fax|whatsapp",
    ),
    Kind(
        "iban",
        # The look ahead spares most words the list of countries.
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])",
        mod97_valid,
        0.9,
        "iban|account|bank|transfer",
    ),
    # No checksum exists for these numbers, so only a nearby word makes them count.
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"),
        0.3,
        r"\bssn\b|social security",
    ),
]
#: Confirmed spans of these kinds are kept whatever their score.
BASE_KINDS = ("email", "ip", "card", "phone")


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """Kept spans of one kind: the text between the matches gives both offsets and context."""
    between = F.split(text, kind.pattern, -1)
    pieces = F.arrays_zip(
        between.alias("before"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("value"),
        F.slice(between, F.lit(2), F.size(between)).alias("after"),
    )

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.length(piece["value"])
        near = F.lower(F.concat_ws(" ", F.right(piece["before"], F.lit(CONTEXT_CHARS)), F.left(piece["after"], F.lit(CONTEXT_CHARS))))
        span = F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind.name).alias("kind"),
            piece["value"].alias("value"),
            (F.lit(kind.score) + F.when(near.rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)).alias("score"),
        )
        return F.struct(
            F.coalesce(end, state["at"]).alias("at"),
            F.when(piece["value"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"),
        )

    def in_blocks(pieces: Column) -> Column:
        # Adding to an array copies it, so spans are gathered in blocks and the blocks joined at the end.
        def add_block(blocks: Column, number: Column) -> Column:
            block = F.slice(pieces, number * BLOCK_SPANS + 1, F.lit(BLOCK_SPANS))
            return F.concat(blocks, F.array(F.aggregate(block, F.struct(F.element_at(blocks, -1)["at"].alias("at"), nothing.alias("spans")), add)))

        numbers = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / BLOCK_SPANS).cast("int"))
        blocks = F.aggregate(numbers, F.array(F.struct(F.lit(0).alias("at"), nothing.alias("spans"))), add_block)
        return F.flatten(F.transform(blocks, lambda b: b["spans"]))

    nothing = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string,score:double>>")
    # As the element of an array, the pieces are worked out once for all blocks.
    found = F.flatten(F.transform(F.array(pieces), in_blocks))
    always = kind.name in BASE_KINDS
    return F.filter(found, lambda s: kind.confirm(s["value"]) & (F.lit(always) | (s["score"] >= MIN_SCORE)))


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add the spans of personal data in ``text``: an array of (start, rank, end, kind, value,
    score), ordered by start, then kind.  Offsets count characters from 0; the end is exclusive.

    NULL and empty texts have no spans.  Spans of one kind never overlap; those of different kinds
    may.  Repeated rows are searched alike; other columns stay, and a column named ``spans`` is
    replaced.  An empty table gives an empty table.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = [spans_of(whole, kind, rank) for rank, kind in enumerate(KINDS)]
    return docs.withColumn(spans, F.array_sort(F.concat(*found)))
