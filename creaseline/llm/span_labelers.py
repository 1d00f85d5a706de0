"""Candidate PII span extraction and the weak-supervision labeling functions that vote on spans.

Each labeling function returns YES, NO or ABSTAIN. Votes may be noisy: ``personal_data`` learns the
reliability of each labeler. All patterns run in time linear in the text length.
"""

import ipaddress
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

YES, ABSTAIN, NO = 1, 0, -1
LABELERS = ("format", "gazetteer", "cue", "boundary")
CUE_WINDOW = 40

# Gazetteers: small lookup lists of publicly known values.
GIVEN_NAMES = frozenset(
    """ahmed alice ali ana andreas anna anne antonio barbara bob carlos carmen catherine charles
    chen daniel david elena elizabeth emily emma fatima francisco george hans isabelle ivan james
    jane javier jean jennifer jessica john jose joseph juan julia karen klaus laura linda lisa
    louis lucia luis manuel maria marie martin mary matthew michael michel mohammed monika
    nathalie olga olivia patricia paul peter philippe pierre priya richard robert sabine sarah
    sofia sophie stefan susan thomas ursula wei william wolfgang yuki""".split()
)
NON_NAME_WORDS = frozenset(
    """a all an and city commons company das der die el foundation general group in inc la le les
    license los ltd new of public rights software states the this united university""".split()
)
EMAIL_TLDS = frozenset(
    "at au br ca ch cn com de edu es eu fr gov io it jp net nl org uk".split()
)
ROLE_MAILBOXES = frozenset(
    "abuse admin info no-reply noreply postmaster sales support".split()
)
IBAN_COUNTRIES = frozenset(
    "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT RO SE".split()
)
STREET_WORDS = "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Street|St|Way"
CARD_PREFIXES = re.compile(r"2[2-7]|3[0457]|4|5[1-5]|6[025]")
API_KEY_PREFIXES = re.compile(r"AKIA|AIza|gh[opsu]_|sk[-_]|xox[abp]-")
NEGATIVE_CUES = re.compile(
    r"\b(?:build|checksum|commit|invoice|isbn|md5|order|release|serial|sha\d*|sku|version)\b"
)


def _vote(condition: object) -> int:
    return YES if condition else NO


def _abstain(value: str) -> int:
    return ABSTAIN


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _label_card_format(value: str) -> int:
    """Vote YES if the value has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return _vote(
        12 <= len(digits) <= 19
        and sum(n // 10 + n % 10 for n in weighted_digits) % 10 == 0
    )


def _label_ip_format(value: str) -> int:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return _vote(all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets))


def _label_iban_format(value: str) -> int:
    iban = value.replace(" ", "")
    return _vote(
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _label_secret_format(value: str) -> int:
    """Vote YES if letters and digits alternate more often than in ordinary words or numbers."""
    return _vote(len(re.findall("[0-9][A-Za-z]|[A-Za-z][0-9]", value)) >= 4)


def _label_name_format(value: str) -> int:
    return NO if len(set(value.split())) == 1 else ABSTAIN


def _label_known_mailbox(value: str) -> int:
    parts = re.findall("[a-z-]+", value.lower()) or [""]
    return _vote(parts[-1] in EMAIL_TLDS and parts[0] not in ROLE_MAILBOXES)


def _label_public_ip(value: str) -> int:
    try:
        return _vote(ipaddress.ip_address(value).is_global)
    except ValueError:
        return NO


def _label_known_name(value: str) -> int:
    normalised = unicodedata.normalize("NFD", value.lower())
    words = re.split(
        "[ -]", "".join(char for char in normalised if not unicodedata.combining(char))
    )
    if NON_NAME_WORDS.intersection(words):
        return NO
    return YES if words[0] in GIVEN_NAMES else ABSTAIN


@dataclass(frozen=True)
class EntityType:
    """A PII entity type. Candidate spans come from capture group 1 of ``pattern``.

    ``trigger`` is a prefilter regex: only texts that match it are searched. ``cues`` are context
    words that typically precede the entity.
    """

    name: str
    trigger: str
    pattern: str
    cues: str
    format: Callable[[str], int] = _abstain
    gazetteer: Callable[[str], int] = _abstain


_EMAIL_CUES = "contact|correo|courriel|e-?mail|mailto|reach|write"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"
_HOST_CUES = "address|client|host|ip|login|server"
_NAME_CUES = "dear|dr|frau|herr|madame|monsieur|mrs?|ms|name is|prof|señora?|signed"

# Matches one word of a name in any cased script, such as García, McDonald, O'Neil or Jean-Luc.
_CAPITAL, _SMALL = (
    f"[{''.join(filter(has_case, map(chr, range(0x2000))))}]"
    for has_case in (str.isupper, str.islower)
)
_NAME_WORD = f"{_CAPITAL}(?:['’]{_CAPITAL})?{_SMALL}++(?:-?{_CAPITAL}{_SMALL}++)?+"
_NAME = f"{_NAME_WORD}(?: (?:(?:da|de|del|der|di|van|von) )?{_NAME_WORD}){{1,2}}"

# Entity types whose well-formed matches are always reported. An alternative outside group 1
# consumes a run of characters in which no match can start, to avoid retrying at each position.
BASE_ENTITY_TYPES = (
    EntityType(
        "email",
        trigger="@",
        pattern=r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++",
        cues=_EMAIL_CUES,
        format=lambda value: YES,
        gazetteer=_label_known_mailbox,
    ),
    EntityType(
        "ip",
        trigger=r"\.[0-9]",
        pattern=r"([0-9]++(?:\.[0-9]++){3})|[0-9]++",
        cues=_HOST_CUES,
        format=_label_ip_format,
        gazetteer=_label_public_ip,
    ),
    EntityType(
        "card",
        trigger="[0-9]",
        pattern=r"([0-9](?:[ -]?[0-9]){11,}+)",
        cues="amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa",
        format=_label_card_format,
        gazetteer=lambda value: _vote(
            CARD_PREFIXES.match(value) and len(_extract_digits(value)) <= 19
        ),
    ),
    EntityType(
        "phone",
        trigger=r"\+",
        pattern=r"(\+[0-9][ ().0-9-]+[0-9])",
        cues=_PHONE_CUES,
        format=lambda value: _vote(9 <= len(_extract_digits(value)) <= 15),
        gazetteer=lambda value: NO if value.startswith("+0") else ABSTAIN,
    ),
)
EXTENDED_ENTITY_TYPES = (
    EntityType(
        "spelled_email",
        trigger=r"(?:at|AT)[\])]",
        pattern=r"(?i)(?<![\w.+-])([\w.+-]++ ?[\[(]at[\])] ?"
        r"[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++)",
        cues=_EMAIL_CUES,
        format=lambda value: YES,
        gazetteer=_label_known_mailbox,
    ),
    EntityType(
        "long_ip",
        trigger=":[0-9A-Fa-f:]",
        pattern=r"(?<![\w:])([0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
        cues=_HOST_CUES,
        gazetteer=_label_public_ip,
    ),
    EntityType(
        "local_phone",
        trigger="[0-9]",
        pattern=r"(?<![0-9])((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[1-9](?:[ ./-]?[0-9]){8,9})(?![0-9])",
        cues=_PHONE_CUES,
        format=lambda value: YES if re.match(r"\(|[2-9]..-...-", value) else ABSTAIN,
    ),
    EntityType(
        "national_id",
        trigger="-[0-9]",
        pattern=r"(?<![0-9-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])",
        cues="social security|ssn|taxpayer",
        format=lambda value: _vote(not re.search("^(?:000|666|9)|-00-|-0000", value)),
    ),
    EntityType(
        "iban",
        trigger="[0-9]",
        pattern=r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)",
        cues="account|bank|compte|cuenta|iban|konto",
        format=_label_iban_format,
        gazetteer=lambda value: _vote(value[:2] in IBAN_COUNTRIES),
    ),
    EntityType(
        "secret",
        trigger="[0-9]",
        pattern=r"(?a)(?<![\w-])(?=[\w-]{20})([A-Za-z_-]*+[0-9][\w-]*+)",
        cues="apikey|bearer|key|passwd|password|secret|token",
        format=_label_secret_format,
        gazetteer=lambda value: YES if API_KEY_PREFIXES.match(value) else ABSTAIN,
    ),
    EntityType(
        "address",
        trigger="[0-9]",
        pattern=rf"([0-9]{{1,5}}(?: [A-Z][a-z]++){{1,3}} (?:{STREET_WORDS}))\b",
        cues="address|deliver|lives?|resides?|ship",
        gazetteer=lambda value: YES,
    ),
    EntityType(
        "name",
        trigger=_CAPITAL,
        # Consume only the first letter so matches can overlap: "Ask Ann Lee" also yields "Ann Lee".
        pattern=rf"{_CAPITAL}(?<=(?=({_NAME}))(?!(?i:{_NAME_CUES})\b).)",
        cues=_NAME_CUES,
        format=_label_name_format,
        gazetteer=_label_known_name,
    ),
)
ENTITY_TYPES = BASE_ENTITY_TYPES + EXTENDED_ENTITY_TYPES


class Candidate(NamedTuple):
    """A span in code points, with votes in ``LABELERS`` order and non-voting features (traits)."""

    kind: str
    start: int
    end: int
    base: bool
    votes: list[int]
    traits: list[int]


def _build_candidate(
    entity_type: EntityType, text: str, start: int, end: int
) -> Candidate:
    value = text[start:end]
    left_context = text[max(0, start - CUE_WINDOW) : start].lower()
    cue_match = re.search(rf"(?<![^\W_])(?:{entity_type.cues})\b", left_context)
    cue_vote = (
        YES if cue_match else NO if NEGATIVE_CUES.search(left_context) else ABSTAIN
    )
    inside_word = left_context[-1:].isalnum() or text[end : end + 1].isalnum()
    votes = [
        entity_type.format(value),
        entity_type.gazetteer(value),
        cue_vote,
        NO if inside_word else ABSTAIN,
    ]
    features = (
        left_context.endswith(('"', "'", "<")),
        left_context.rstrip(" \"'").endswith((":", "=")),
        value.isalnum(),
        len(set(value)) > 5,
        bool(cue_match) and not left_context[cue_match.end() :].strip(" .:"),
        left_context.rstrip()[-1:] in ".!?",
        text[end : end + 1] in ",;",
    )
    is_base = votes[0] == YES and entity_type in BASE_ENTITY_TYPES
    return Candidate(
        entity_type.name, start, end, is_base, votes, list(map(int, features))
    )


def _iter_matches(text: str) -> Iterator[Candidate]:
    trigger_matches = {
        trigger: re.search(trigger, text)
        for trigger in {entity_type.trigger for entity_type in ENTITY_TYPES}
    }
    for entity_type in ENTITY_TYPES:
        if trigger_matches[entity_type.trigger]:
            matches = (
                match
                for match in re.finditer(entity_type.pattern, text)
                if match.lastindex
            )
            yield from (
                _build_candidate(entity_type, text, *match.span(1)) for match in matches
            )


def candidates(text: str) -> list[Candidate]:
    """Return all base spans and other matches they don't fully cover, by start then entity type."""
    spans = sorted(_iter_matches(text), key=lambda span: span.start)
    base_mask = bytearray(len(text))
    for span in spans:
        if span.base:
            base_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return [
        span
        for span in spans
        if span.base or base_mask.find(0, span.start, span.end) >= 0
    ]
