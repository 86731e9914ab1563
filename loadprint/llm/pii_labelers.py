"""PII candidate detectors and weak-supervision labeling functions.

A *detector* finds candidate spans with a regular expression. A *labeler* votes on a candidate:
1 (PII), -1 (not PII) or null (abstain). Patterns are possessive and match only from the start of a
character run, so they take linear time and constant stack space on any text.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    coalesce,
    conv,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from loadprint.llm.expressions import array_sum, let, split_words

# Gazetteers: common names in English, German, French and Spanish, and words that indicate other entity types.
GIVEN_NAMES = """james john robert michael william david richard joseph thomas charles daniel matthew paul peter george
    mary patricia jennifer linda elizabeth barbara susan jessica sarah karen emily emma alice jane anna laura
    hans klaus jürgen stefan andreas wolfgang ursula monika petra sabine jean pierre michel philippe françois marie
    sophie nathalie isabelle josé juan antonio manuel carlos javier maría maria carmen ana lucía"""
FAMILY_NAMES = """smith johnson williams brown jones miller davis wilson anderson taylor moore jackson thompson doe
    müller schmidt schneider fischer weber meyer wagner becker schulz hoffmann martin bernard dubois durand leroy
    moreau lefebvre dupont garcía garcia rodríguez gonzález fernández lópez martínez sánchez pérez gómez"""
NON_NAME_WORDS = """the of and new north south east west united states city river lake university school company
    group bank press times public general national license licence commons rights version street road avenue"""
STREET_WORDS = (
    "street st road rd avenue ave lane drive boulevard way court place square"
)
TITLES = r"(?:Mr|Mrs|Ms|Dr|Prof|Mme|Sr|Sra)\.?|Herr|Frau|Monsieur|Madame|Señor|Señora"
# Capitalised words that often precede a name but are not part of it.
LEAD_IN_WORDS = (
    "Dear|Hello|Hi|Contact|Call|Ask|Email|Thanks|Regards|From|To|By|With|And|But|When"
)
# Issuer prefixes of the major card networks.
CARD_ISSUER_PATTERN = r"^(4|5[1-5]|3[47]|6011|65)"
NON_PII_KEYWORDS = "version|release|build|isbn|doi|order|invoice|serial|sku|part|tracking|ticket|published|updated"
PLACEHOLDER_PATTERN = r"^(127\.0\.0\.1|255\.255\.255\.\d+|(no-?reply|info|support|admin)@.*|[^1-9A-Za-z]*)$"

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


class Detector(NamedTuple):
    """Defines candidate spans of one ``kind`` as the leftmost non-overlapping matches of ``pattern``.

    :param sign: a cheap prefilter regex that must match for ``pattern`` to match
    :param cues: context keywords that typically precede this kind of span
    :param check: returns whether a match is well-formed, or null if its format is inconclusive
    :param certain: if true, a match is PII exactly when it passes ``check``, regardless of the votes
    """

    kind: str
    pattern: str
    sign: str
    cues: str
    check: Callable[[Column], Column] = lambda value: lit(None).cast("boolean")
    certain: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def luhn_sum(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        weighted = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
        return array_sum(
            transform(weighted, lambda term: when(term > 9, term - 9).otherwise(term))
        )

    return let(
        _extract_digits(value),
        lambda d: when(length(d).between(14, 19), luhn_sum(d) % 10 == 0).otherwise(
            False
        ),
    )


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_iban(value: Column) -> Column:
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    numbers = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        "mail|e-mail|email|contact|write|courriel|correo",
        lambda value: lit(True),
        certain=True,
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "[0-9]",
        "ip|address|host|client|login",
        _is_ip,
        certain=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        "card|visa|karte|carte|tarjeta",
        _is_card,
        certain=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        lambda value: length(_extract_digits(value)).between(10, 15),
        certain=True,
    ),
    Detector(
        "local_phone",
        r"(?<![0-9])(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}"
        r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /]\d{6,8})(?![0-9])",
        "[0-9]",
        "phone|tel|call|mobile|fax|reach|telefon|téléphone|teléfono",
        lambda value: when(value.rlike(r"^(\([2-9]|[2-9]\d\d-[2-9])"), True),
    ),
    Detector(
        "national_id",
        r"(?<![0-9-])\d{3}-\d\d-\d{4}(?![0-9-])",
        "[0-9]",
        "ssn|social security|taxpayer|id",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
    ),
    Detector(
        "iban",
        r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "[0-9]",
        "iban|account|konto|compte|cuenta",
        _is_iban,
    ),
    Detector(
        "account",
        r"(?<![0-9])(?:\d{4}(?:[ -]\d{4}){3}|\d{9,19})(?![0-9])",
        "[0-9]",
        "account|acct|card|passport|customer|konto|karte|compte|carte|cuenta|tarjeta",
    ),
    Detector(
        "birth_date",
        r"\b(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}"
        rf"|(?:\d\d? )?(?:{_MONTHS})[a-z]{{0,6}} (?:\d\d?, )?\d{{4}})\b",
        "[0-9]",
        "born|birth|birthday|dob|geboren|geburtsdatum|née?|naissance|nacid[oa]|nacimiento",
    ),
    Detector(
        "address",
        rf"(?<![0-9])\d{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?i:{'|'.join(STREET_WORDS.split())})\b",
        "[0-9]",
        "lives?|living|resides?|address|home|ship|deliver",
    ),
    Detector(
        "spelled_email",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
        r"[\[(]at[\])]",
        "mail|e-mail|email|contact|write|courriel|correo",
        lambda value: lit(True),
    ),
    Detector(
        "name",
        # Two or three capitalised words, or one after a title.
        rf"\p{{Lu}}(?=\p{{Ll}})(?<!\p{{L}}.)(?:\p{{Ll}}++(?= \p{{Lu}})(?<!\b(?:{LEAD_IN_WORDS}|{TITLES}))"
        rf"(?: \p{{Lu}}\p{{Ll}}++){{1,2}}|(?<=\b(?:{TITLES}) .)\p{{Ll}}++)",
        "",
        f"name|named|dear|contact|signed|patient|regards|nom|nombre|{TITLES}",
    ),
)


def _is_in_gazetteer(
    candidate: Column, kind: str, gazetteer: str, position: int = 0
) -> Column:
    """Check that a candidate is of ``kind`` and that its first (1), last (-1) or any (0) word is in the gazetteer."""
    words = split(lower(candidate["value"]), " ")
    has_match = arrays_overlap(
        F.slice(words, position, 1) if position else words, split_words(lit(gazetteer))
    )
    return (candidate["kind"] == kind) & has_match


def _is_part_of_longer_token(candidate: Column) -> Column:
    return candidate["before"].rlike(r"[\p{Alnum}_/]\z") | candidate["after"].rlike(
        r"^[\p{Alnum}_/]"
    )


def _has_card_issuer_prefix(candidate: Column) -> Column:
    digits = _extract_digits(candidate["value"])
    return (
        candidate["kind"].isin("card", "account")
        & length(digits).between(15, 16)
        & digits.rlike(CARD_ISSUER_PATTERN)
    )


LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_format": lambda c: when(c["valid"], 1).when(~c["valid"], -1),
    "regex_placeholder": lambda c: when(
        c["value"].rlike(PLACEHOLDER_PATTERN) & (c["kind"] != "name"), -1
    ),
    "gazetteer_given_name": lambda c: when(
        _is_in_gazetteer(c, "name", GIVEN_NAMES, 1), 1
    ),
    "gazetteer_family_name": lambda c: when(
        _is_in_gazetteer(c, "name", FAMILY_NAMES, -1), 1
    ),
    "gazetteer_impersonal": lambda c: when(
        _is_in_gazetteer(c, "name", NON_NAME_WORDS), -1
    ),
    "gazetteer_street": lambda c: when(
        _is_in_gazetteer(c, "address", STREET_WORDS, -1), 1
    ),
    "gazetteer_card_issuer": lambda c: when(_has_card_issuer_prefix(c), 1),
    "context_cue": lambda c: when(c["cued"], 1),
    "context_no_cue": lambda c: when(~c["cued"] & c["valid"].isNull(), -1),
    "context_impersonal": lambda c: when(
        c["before"].rlike(rf"(?iU)\b({NON_PII_KEYWORDS})\b(\W+\w+)?\W*\z"), -1
    ),
    "context_glued": lambda c: when(_is_part_of_longer_token(c), -1),
}
