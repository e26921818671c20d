"""Personal data in texts: patterns propose spans, checksums confirm them, and words near a span raise
or lower its score."""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskstar.llm.spans import digits, matches

#: Characters on each side of a span that are searched for context words.
CONTEXT = 40

#: Characters of an international bank account number in each country that issues them.
ACCOUNT_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21, "CR": 22,
    "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22,
    "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30,
    "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31,
    "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24,
    "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}


def _account_pattern() -> str:
    """Each country's code, two check digits and the rest of its length, with a space anywhere between."""
    by_length: dict[int, list[str]] = {}
    for country, length in ACCOUNT_LENGTHS.items():
        by_length.setdefault(length, []).append(country)
    kinds = "|".join(rf"(?:{'|'.join(c)})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in by_length.items())
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{kinds})(?![A-Za-z0-9])"


def luhn(value: Column) -> Column:
    """Whether the digits of a value pass the Luhn checksum."""
    def checks(number: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            digit = F.substr(number, -i, F.lit(1)).cast("int")
            doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
            return total + F.when(i % 2 == 0, doubled).otherwise(digit)
        return F.aggregate(F.sequence(F.lit(1), F.char_length(number)), F.lit(0), add) % 10 == 0
    return checks(digits(value))


def mod_97(value: Column) -> Column:
    """Whether an account number passes the mod-97 checksum: its first four characters moved to
    the end, letters read as 10 to 35, the remainder must be 1."""
    compact = F.regexp_replace(value, "[^A-Z0-9]", "")
    turned = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)
    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


def _n_digits(value: Column, least: int, most: int) -> Column:
    return F.char_length(digits(value)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """``prior`` is the score of a confirmed span without context. One of the whole ``words`` near it adds
    0.2, one of the words ``against`` it takes 0.3 away; spans under ``least`` are dropped."""

    name: str
    pattern: str
    holds: str
    valid: Callable[[Column], Column]
    words: str
    against: str = "example|sample|test|dummy"
    prior: float = 0.7
    least: float = 0.0


# A pattern that could start anywhere in a long run of its own characters only starts at the run's
# beginning or where the last match ended; starting later in the run cannot match either. What a match
# begins with is tested before what precedes it, as that rules out most places at the least cost.
_LOCAL = "A-Za-z0-9._%+-"

#: Kinds in the order in which their spans are listed.
KINDS = (
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda v: F.lit(True), "e?mails?|contact|write to"),
    Kind("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".",
         lambda v: F.forall(F.split(v, r"\."), lambda p: F.char_length(F.ltrim(p, F.lit("0"))).between(0, 3)
                            & (F.coalesce(F.right(p, F.lit(9)).cast("int"), F.lit(0)) <= 255)),
         "address|host|server|ip", "version|release|section|chapter"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", lambda v: _n_digits(v, 13, 19) & luhn(v), "cards?|visa|mastercard|payment", "order|invoice|tracking|serial|part|isbn"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda v: _n_digits(v, 9, 15), "phone|call|tel|mobile|fax"),
    Kind("iban", _account_pattern(), "", mod_97, "iban|account|konto|bank"),
)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``findings`` to documents: an array of ``kind, start, end, value, score``, listed by kind
    and then by start; positions are code points with an exclusive end.

    Every whole text is searched. A NULL or empty text has no findings; repeated rows are searched
    each; other columns stay, and an older ``findings`` column is replaced.
    """
    def confirmed(kind: Kind) -> Column:
        def scored(m: Column) -> Column:
            near = lambda words: F.lower(F.concat(m["before"], F.lit("\n"), m["after"])).rlike(rf"\b(?:{words})\b").cast("int")
            return F.struct(F.lit(kind.name).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                            m["value"].alias("value"),
                            F.round(kind.prior + near(kind.words) * 0.2 - near(kind.against) * 0.3, 1).alias("score"))
        found = F.transform(F.filter(matches(F.col("text"), kind.pattern, kind.holds, CONTEXT), lambda m: kind.valid(m["value"])), scored)
        return F.filter(found, lambda m: m["score"] >= kind.least) if kind.least else found

    return docs.withColumn("findings", F.concat(*[confirmed(k) for k in kinds]))
