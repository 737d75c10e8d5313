"""PII regex patterns, validation rules and the gazetteers used by the labelers."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class PiiKind:
    """A PII entity type. Conditions are SQL predicates on ``value``, a match of ``pattern``.

    ``well_formed`` is the regex labeler's predicate and ``listed`` is the gazetteer labeler's; a
    null result means the labeler abstains. ``cues`` are context keywords that precede this kind.
    """

    name: str
    pattern: str
    well_formed: str
    listed: str
    cues: Sequence[str]


# Common given names in English, German, French and Spanish.
GIVEN_NAMES = (
    "alice ana andrew anna anne antonio barbara carlos carmen charles christopher claire daniel "
    "david elizabeth emily emma francisco hans helen isabel james jane javier jean jennifer "
    "jessica john jose joseph juan julia karen klaus laura linda lisa louis lucia lukas manuel "
    "margaret maria marie mary matthew michael miguel nicolas olivia patricia paul peter pierre "
    "richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang"
).split()
# Common top-level domains.
TOP_LEVEL_DOMAINS = (
    "au br ca ch cn com de edu es eu fr gov in info io it jp net nl org ru uk us"
).split()
# Calling codes of populous countries.
CALLING_CODES = (
    "1 7 20 27 31 33 34 39 41 44 48 49 52 55 61 62 81 82 86 90 91 234".split()
)
# Issuer prefixes of the major card networks.
CARD_ISSUERS = "4 34 35 36 37 51 52 53 54 55 62 65 6011".split()
# IBAN country codes.
IBAN_COUNTRIES = "at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt se".split()
# Street name suffixes.
STREET_TYPES = (
    "ave avenue blvd boulevard court drive lane place rd road square st street way"
).split()
# Keywords that identify a credential.
CREDENTIALS = "key passwd password pwd secret token".split()
# Context keywords indicating that the following number or name is not PII.
NON_PII_KEYWORDS = (
    "build invoice isbn license licensed order release serial sku version".split()
)


def any_of(words: Sequence[str]) -> str:
    """Build a regex alternation that matches any of ``words``, without escaping them."""
    return f"(?:{'|'.join(words)})"


def _matches(pattern: str) -> str:
    return f"value RLIKE r'{pattern}'"


def _positive_or_abstain(condition: str) -> str:
    return f"if({condition}, true, NULL)"


_ABSTAINS = "boolean(NULL)"
_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (total, term) -> total + if(term > 9, term - 9, term)) % 10 = 0"""
_IBAN_CHECK = """aggregate(
    split(replace(concat(substr(value, 5), left(value, 4)), ' '), ''), 0,
    (rest, sign) -> if(sign < 'A', rest * 10 + ascii(sign) - 48, rest * 100 + ascii(sign) - 55) % 97
    ) = 1"""
_MAILBOX = "[A-Za-z0-9._%+-]"
_KNOWN_DOMAIN = _positive_or_abstain(_matches(rf"(?i)\W{any_of(TOP_LEVEL_DOMAINS)}$"))

# Each base kind is matched independently, and well-formed matches always count as PII. The
# lookbehinds and possessive quantifiers do not change the matches, but keep run time linear and
# stack depth constant on very long runs of letters or digits.
BASE_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        well_formed="true",
        listed=_KNOWN_DOMAIN,
        cues=("contact", "email", "mail", "mailto", "write"),
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        well_formed=r"forall(split(value, r'\.'), part -> try_cast(part AS DOUBLE) <= 255)",
        listed="if(" + _matches(r"^(?:0|127|255)\.") + ", false, NULL)",
        cues=("address", "client", "host", "ip", "login"),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        well_formed=f"if(length({_DIGITS}) BETWEEN 14 AND 19, {_LUHN}, false)",
        listed=_matches(f"^{any_of(CARD_ISSUERS)}"),
        cues=("card", "credit", "mastercard", "payment", "visa"),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        well_formed=f"length({_DIGITS}) BETWEEN 10 AND 15",
        listed=_positive_or_abstain(_matches(rf"^\+{any_of(CALLING_CODES)}")),
        cues=("call", "fax", "mobile", "phone", "tel", "telephone"),
    ),
)

# Learned kinds are also matched independently, anchored at the start of a word. Their matches are
# only candidates for the classifier.
LEARNED_KINDS = (
    PiiKind(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        well_formed="NOT " + _matches("^(?:000|666|9)|-00-|0000$"),
        listed=_ABSTAINS,
        cues=("security", "ssn", "taxpayer"),
    ),
    PiiKind(
        "telephone",
        r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
        well_formed=_matches(r"^\(?[2-9][0-9]{2}\W+[2-9]"),
        listed="if(" + _matches(r"^\(?8([03-8])\1") + ", false, NULL)",
        cues=("call", "fax", "mobile", "phone", "tel", "telephone"),
    ),
    PiiKind(
        "address",
        r"[0-9]{1,5}+(?:\x20\p{Lu}\p{Ll}{1,20}+){2,4}+",
        well_formed=_ABSTAINS,
        listed=_matches(rf"(?i) {any_of(STREET_TYPES)}$"),
        cues=("address", "deliver", "lives", "resides", "ship"),
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[0-9]{1,3})?+",
        well_formed=_IBAN_CHECK,
        listed=_matches(f"(?i)^{any_of(IBAN_COUNTRIES)}"),
        cues=("account", "bank", "iban", "transfer"),
    ),
    PiiKind(
        "mailbox",
        r"[\w.]{1,64}+\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)++",
        well_formed="true",
        listed=_KNOWN_DOMAIN,
        cues=("contact", "email", "mail", "write"),
    ),
    PiiKind(
        "secret",
        rf"(?i:{any_of(CREDENTIALS)})\x20?[=:]\x20?[\x22\x27]?+[\w+/=!-]{{8,}}+[\x22\x27]?+",
        well_formed=_matches(r"^[^=:]++.(?=.*[0-9])(?=.*[A-Za-z])"),
        listed="NOT " + _matches("(?i)changeme|example|placeholder|xxxx|your"),
        cues=("access", "api", "auth", "export", "login"),
    ),
    PiiKind(
        "name",
        r"(?!(?:Dear|Frau|Herr|Madame|Monsieur)\x20)\p{Lu}\p{Ll}{1,20}+\x20\p{Lu}\p{Ll}{1,30}+",
        well_formed="if(" + _matches(r"^(\S++) \1$") + ", false, NULL)",
        listed=f"lower(substring_index(value, ' ', 1)) IN {tuple(GIVEN_NAMES)}",
        cues=(
            "dear",
            "dr",
            "frau",
            "herr",
            "madame",
            "monsieur",
            "mr",
            "mrs",
            "ms",
            "name",
        ),
    ),
)
