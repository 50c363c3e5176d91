"""PII kinds, the regex patterns that generate their candidate spans, and the labelers that vote on those spans.

Patterns run on the full text. They use possessive quantifiers and match only at the start of a character run, so they
take linear time and constant stack space even on a megabyte of digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from starmart.llm.arrays import bind

# Gazetteers: common English, German, French and Spanish given names and surnames, and terms for non-person entities.
GIVEN_NAMES = """
    Alice Andreas Anna Antonio Barbara Camille Carlos Carmen Catherine Charles Claire Daniel David Elena Elizabeth Emily
    Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen
    Klaus Laura Linda Louis Lucía Lukas Manuel Margaret Maria María Marie Mary Matthew Michael Miguel Monika Nathalie
    Nicolas Olivia Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah Sofía Sophie Stefan Susan
    Thomas Ursula William Wolfgang
""".split()
SURNAMES = """
    Anderson Becker Bernard Brown Clark Davis Doe Dubois Dupont Durand Fernández Fischer García Garcia Gómez González
    Hernández Hoffmann Jackson Johnson Jones Laurent Lee Lefebvre Leroy López Martin Martínez Meyer Miller Moore Moreau
    Müller Pérez Petit Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Thompson Wagner Weber Williams Wilson
""".split()
INSTITUTION_WORDS = """
    Airport Avenue Award Bank Center Centre City College Company Corporation County Foundation Hospital Hotel Inc
    Institute Island Library Ltd Museum Park Press Prize River Road School Station Street University
""".split()
ROLE_MAILBOXES = (
    "abuse admin info noreply no-reply postmaster sales support webmaster".split()
)
STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street Way".split()
)

# Context keywords indicating that the number that follows is a non-personal identifier.
NON_PII_CUES = """
    build checksum commit digest hash invoice isbn order part release serial sha sku tracking version
""".split()

CONTEXT_CHARACTERS = 40

_LOCAL_PART = "A-Za-z0-9._%+-"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r" ?[\[({]at[\])}] ?"
_DOT = r"(?: ?[\[({]dot[\])}] ?|\.)"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_TITLE = "(?:Dear|Dr|Frau|Herr|Mme|Mrs?|Ms|Sra?)"
_EMAIL_TLD_PATTERN = r"(?i)\b(?:com|org|net|edu|gov|io|de|es|fr|uk)$"
_EMAIL_CUES = (
    "contact",
    "correo",
    "courriel",
    "e-mail",
    "email",
    "mail",
    "reach",
    "write",
)
_PHONE_CUES = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "telephone",
    "téléphone",
)
_CARD_CUES = (
    "account",
    "amex",
    "card",
    "carte",
    "karte",
    "konto",
    "mastercard",
    "tarjeta",
    "visa",
)
_NETWORK_CUES = ("address", "client", "device", "host", "ip", "login", "mac")


def regex_alternation(words: list[str] | tuple[str, ...]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _reject_or_abstain(is_plausible: Column) -> Column:
    """Vote false if the check fails and abstain otherwise. Use for weak checks that most spans pass by chance."""
    return when(~is_plausible, False)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def get_luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def is_valid(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), get_luhn_term),
            lit(0),
            lambda a, b: a + b,
        )
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return bind(_extract_digits(value), is_valid)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            remainder * when(character < "A", 10).otherwise(100)
            + conv(character, 36, 10).cast("int")
        ) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII kind. ``pattern`` finds candidates in text matching the cheaper ``hint`` prefilter.

    A ``certain`` kind is classified by its ``check`` alone: spans that pass are PII, and spans that fail are dropped.
    The other fields configure the labelers: ``layout`` matches the expected format, ``listed`` matches known values,
    and ``cues`` are context keywords that may precede a span. With ``needs_cue``, a missing cue is a negative vote.
    """

    name: str
    hint: str
    pattern: str
    certain: bool = False
    check: Callable[[Column], Column] | None = None
    layout: str | None = None
    listed: str | None = None
    cues: tuple[str, ...] = ()
    needs_cue: bool = False


PII_KINDS = (
    PiiKind(
        "email",
        hint="@",
        pattern=rf"(?:\G|(?<![{_LOCAL_PART}]))[{_LOCAL_PART}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=True,
        layout=r"\.[A-Za-z]{2,12}$",
        listed=_EMAIL_TLD_PATTERN,
        cues=_EMAIL_CUES,
    ),
    PiiKind(
        "ip",
        hint="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        certain=True,
        check=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        cues=_NETWORK_CUES,
    ),
    PiiKind(
        "card",
        hint="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        certain=True,
        check=_is_card_number,
        listed="^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
        cues=_CARD_CUES,
    ),
    PiiKind(
        "phone",
        hint="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        certain=True,
        check=lambda value: length(_extract_digits(value)).between(9, 15),
        listed=r"^\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "mailbox",
        hint=r"[\[({]",
        pattern=rf"(?i)(?<![{_LOCAL_PART}])[{_LOCAL_PART}]++{_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++",
        layout=r"\b[A-Za-z]{2,12}$",
        listed=_EMAIL_TLD_PATTERN,
        cues=_EMAIL_CUES,
    ),
    PiiKind(
        "telephone",
        hint="[0-9]",
        pattern=r"(?:\([0-9]{2,5}\) ?|(?<![0-9])[0-9]{2,5}+[ ./-])[0-9]{2,8}+(?:[ .-][0-9]{2,4}+){0,3}+(?![0-9])",
        check=lambda value: _reject_or_abstain(
            length(_extract_digits(value)).between(9, 12)
        ),
        layout=r"^(?:\([0-9]+\) ?[0-9]{3,4}[ .-]?[0-9]{4}|[2-9][0-9]{2}[.-][0-9]{3}[.-][0-9]{4}|0[1-9].{8,})$",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "account",
        hint="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9]){7,}+",
        cues=_CARD_CUES,
        needs_cue=True,
    ),
    PiiKind(
        "iban",
        hint="[0-9]",
        pattern=r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        check=_is_iban,
        listed="^(?:AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|HU|IE|IT|LU|NL|NO|PL|PT|RO|SE)",
        cues=("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    PiiKind(
        "ssn",
        hint="[0-9]",
        pattern=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        layout="^(?!000|666|9)...-(?!00)..-(?!0000)",
        cues=("social security", "ssn", "taxpayer"),
    ),
    PiiKind(
        "birthdate",
        hint="[0-9]",
        pattern=r"[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
        cues=(
            "birth",
            "birthday",
            "born",
            "dob",
            "geboren",
            "nacida",
            "nacido",
            "naissance",
        ),
        needs_cue=True,
    ),
    PiiKind(
        "device",
        hint="[0-9]",
        pattern=r"(?i)(?<![0-9a-f:])[0-9a-f]{1,4}+(?:::?[0-9a-f]{1,4}+){2,7}+",
        layout=r"^(?:(?:[^:]{2}:){5}[^:]{2}|(?:[^:]+:){7}[^:]+|.*::.*)$",
        cues=_NETWORK_CUES,
    ),
    PiiKind(
        "secret",
        hint="[0-9]",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        layout=r"^(?:(?:AKIA|AIza|ghp_|sk-|sk_|xox[bp]-).*|[0-9A-Za-z]{32,128})$",
        cues=(
            "api_key",
            "apikey",
            "bearer",
            "key",
            "passwd",
            "password",
            "secret",
            "token",
        ),
        needs_cue=True,
    ),
    PiiKind(
        "address",
        hint="[0-9]",
        pattern=rf"(?<![0-9.,-])[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,4}}+",
        listed=rf" {regex_alternation(STREET_WORDS)}\b",
        cues=("address", "deliver to", "lives at", "moved to", "resides at", "ship to"),
    ),
    PiiKind(
        "name",
        hint="",
        pattern=rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_TITLE} )({_CAPITALISED}) (?!\1){_CAPITALISED}(?! {_CAPITALISED})",
        listed=rf"^{regex_alternation(GIVEN_NAMES)} (?!{regex_alternation(INSTITUTION_WORDS)}$)| {regex_alternation(SURNAMES)}$",
        cues=(
            "dear",
            "dr",
            "frau",
            "herr",
            "mme",
            "monsieur",
            "mr",
            "mrs",
            "ms",
            "name",
            "patient",
            "señor",
            "signed",
        ),
    ),
)


def by_kind(span: Column, build_expr: Callable[[PiiKind], Column | None]) -> Column:
    """Build a CASE expression on the span's kind (an index into ``PII_KINDS``). Kinds with no expression yield null."""
    case_expr = when(lit(False), None)
    for kind_index, kind in enumerate(PII_KINDS):
        if (value := build_expr(kind)) is not None:
            case_expr = case_expr.when(span["kind"] == kind_index, value)
    return case_expr


def _is_preceded_by(span: Column, cues: list[str] | tuple[str, ...]) -> Column:
    """Check whether a cue precedes the span, with at most two words in between."""
    return span["before"].rlike(
        rf"(?iu)(?<!\p{{L}}){regex_alternation(cues)}(?:[^\p{{L}}0-9]++\p{{L}}++){{0,2}}[^\p{{L}}0-9]*+\z"
    )


def _vote_on_layout(span: Column) -> Column:
    """Vote on the span's format. Abstain after a non-PII cue, as order numbers and similar IDs can have any format."""
    matches_layout = by_kind(
        span, lambda kind: kind.layout and span["value"].rlike(kind.layout)
    )
    return when(~_is_preceded_by(span, NON_PII_CUES), matches_layout)


def _vote_on_check(span: Column) -> Column:
    return span["passes"]


def _vote_on_boundaries(span: Column) -> Column:
    return when(
        span["before"].rlike(r"[\p{L}0-9]\z|[0-9][.-]\z")
        | span["after"].rlike(r"^(?:\p{L}|[.-]?[0-9])"),
        False,
    )


def _vote_on_dictionary(span: Column) -> Column:
    return by_kind(span, lambda kind: kind.listed and span["value"].rlike(kind.listed))


def _vote_on_institution(span: Column) -> Column:
    patterns = {
        "name": rf"\b{regex_alternation(INSTITUTION_WORDS)}\b",
        "mailbox": rf"(?i)^{regex_alternation(ROLE_MAILBOXES)}\b",
    }
    return when(
        by_kind(
            span,
            lambda kind: patterns.get(kind.name)
            and span["value"].rlike(patterns[kind.name]),
        ),
        False,
    )


def _vote_on_cue(span: Column) -> Column:
    return by_kind(
        span,
        lambda kind: when(_is_preceded_by(span, kind.cues), True).when(
            lit(kind.needs_cue), False
        ),
    )


def _vote_on_non_pii_cue(span: Column) -> Column:
    return when(_is_preceded_by(span, NON_PII_CUES), False)


# Each labeler receives a span struct with ``kind``, ``value``, the validation result ``passes``, and the ``before`` and
# ``after`` context. It returns true for PII, false for non-PII, or null to abstain.
LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_layout": _vote_on_layout,
    "regex_check": _vote_on_check,
    "regex_borders": _vote_on_boundaries,
    "gazetteer_listed": _vote_on_dictionary,
    "gazetteer_institution": _vote_on_institution,
    "context_cue": _vote_on_cue,
    "context_impersonal": _vote_on_non_pii_cue,
}
