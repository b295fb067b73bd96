"""Candidate patterns and labeling functions for each kind of PII.

Every kind has four labelers: a regex on the candidate, a gazetteer, and context keywords before and after
it. Each votes 1 for PII, -1 for non-PII, or 0 to abstain. The patterns are possessive and only match from
the start of a character run, so they take linear time and avoid stack overflows on very long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    coalesce,
    forall,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    substring,
    transform,
    translate,
    when,
)

Labeler = Callable[[Column], Column]
LABELERS = ("regex", "gazetteer", "context_before", "context_after")

# Gazetteers (all lowercase).
MAIL_PROVIDERS = (
    "gmail outlook hotmail yahoo icloud proton protonmail aol gmx web orange free mail"
)
ROLE_MAILBOXES = "noreply info support sales admin postmaster webmaster"
LOCAL_NETWORKS = "0 10 127 255"
CARD_ISSUER_PREFIXES = "4 22 23 24 25 26 27 34 35 36 37 51 52 53 54 55 60 62 65"
CALLING_CODES = (
    "1 7 20 27 31 32 33 34 39 41 43 44 46 47 48 49 52 54 55 61 81 82 86 90 91"
)
IBAN_COUNTRIES = "at be ch de dk es fi fr gb ie it lu nl no pl pt se"
KEY_PREFIXES = "akia asia aiza ghp_ gho_ ghs_ glpa sk- sk_ hf_ xoxb xoxp"
GIVEN_NAMES = (
    "alice anna ana andreas antonio barbara camille carlos carmen charles claire daniel david elena elizabeth "
    "emily emma fatima françois hans isabel jacques james jane javier jean jennifer john jorge josé joseph juan "
    "julia jürgen karl klaus laura linda louis lucía luis manuel maria maría marie martin mary michael michel "
    "mohammed monika nathalie nicolas olivia pablo patricia paul pedro peter petra pierre priya richard robert "
    "sabine sarah sofia sophie stefan susan thomas ursula wei william wolfgang"
)
NON_PERSON_NAME_WORDS = (
    "the avenue bank city college commons company corporation foundation general inc institute license licence "
    "ltd national new public river road school software states street united university version"
)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` only runs on texts that pass the ``hint`` prefilter. Values that pass ``certain`` are
    treated as PII regardless of the votes.
    """

    name: str
    pattern: str
    hint: Callable[[Column], Column]
    labelers: tuple[Labeler, Labeler, Labeler, Labeler]
    certain: Callable[[Column], Column] | None = None


def _vote(in_favour: Column, against: Column) -> Column:
    return when(against, -1).when(in_favour, 1).otherwise(0)


def _validator_labeler(validator: Callable[[Column], Column]) -> Labeler:
    return lambda match: when(validator(match["value"]), 1).otherwise(-1)


def _regex_labeler(positive_regex: str, negative_regex: str) -> Labeler:
    return lambda match: _vote(
        match["value"].rlike(f"^(?:{positive_regex})$"),
        match["value"].rlike(f"^(?:{negative_regex})$"),
    )


def _gazetteer_labeler(
    extract_terms: Callable[[Column], Column], in_favour: str = "", against: str = ""
) -> Labeler:
    def matches_gazetteer(match: Column, gazetteer: str) -> Column:
        return (
            arrays_overlap(
                extract_terms(lower(match["value"])), split(lit(gazetteer), " ")
            )
            if gazetteer
            else lit(False)
        )

    return lambda match: _vote(
        matches_gazetteer(match, in_favour), matches_gazetteer(match, against)
    )


def _words(value: Column) -> Column:
    return split(value, r"[ @.]")


def _prefixes(value: Column) -> Column:
    return array(*(substring(value, 1, length) for length in range(1, 5)))


def _context_labeler(
    context_field: str, template: str, in_favour: str, against: str
) -> Labeler:
    def has_keyword(match: Column, keywords: str) -> Column:
        return match[context_field].rlike(
            "(?iU)" + template.replace("CUES", "|".join(keywords.split()))
        )

    return lambda match: _vote(
        has_keyword(match, in_favour), has_keyword(match, against)
    )


def _preceded_by(in_favour: str, against: str) -> Labeler:
    return _context_labeler(
        "before",
        r"(?<!\p{L})(?:CUES)(?:\W+(?:is|me|us|at|on|no|number|address))*\W*$",
        in_favour,
        against,
    )


def _followed_by(in_favour: str, against: str) -> Labeler:
    return _context_labeler("after", r"^[ ,(]*(?:CUES)\b", in_favour, against)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column, min_digits: int) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = aggregate(
        transform(split(reverse(_digits(value)), ""), compute_luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        F.length(_digits(value)).between(min_digits, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _has_phone_length(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


_UNITS = "usd eur dollars euros bytes kb mb gb km kg ms people times"
_REFERENCE_NUMBER_CUES = "order invoice isbn issn doi sku serial tracking version"
_PHONE_CUES = "phone tel telephone mobile cell fax call telefon téléphone teléfono"
_CARD_LABELERS = (
    _validator_labeler(lambda value: _passes_luhn(value, min_digits=13)),
    # About a third of all numbers start with an issuer prefix, so it only counts if the Luhn check passes.
    _gazetteer_labeler(
        lambda value: when(_passes_luhn(value, min_digits=13), _prefixes(value)),
        CARD_ISSUER_PREFIXES,
    ),
    _preceded_by(
        "card visa mastercard amex karte kreditkarte carte tarjeta",
        _REFERENCE_NUMBER_CUES,
    ),
    _followed_by("exp expires expiry cvv cvc", _UNITS),
)

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint=lambda text: text.contains("@"),
        labelers=(
            _regex_labeler(r".+\.[A-Za-z]{2,}", r".+\.(?:png|jpg|gif|svg|[0-9]+)"),
            _gazetteer_labeler(_words, MAIL_PROVIDERS, ROLE_MAILBOXES),
            _preceded_by(
                "mail email mailto contact from to cc correo courriel",
                "install ssh clone",
            ),
            _followed_by("wrote schrieb écrit escribió", "latest"),
        ),
        certain=lambda value: lit(True),
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        hint=_has_digit,
        labelers=(
            _validator_labeler(_is_ip_address),
            _gazetteer_labeler(
                lambda value: F.slice(_words(value), 1, 1), against=LOCAL_NETWORKS
            ),
            _preceded_by(
                "ip host client server from", "version release build section v"
            ),
            _followed_by("port connected", "release beta"),
        ),
        certain=_is_ip_address,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint=_has_digit,
        labelers=_CARD_LABELERS,
        certain=lambda value: _passes_luhn(value, min_digits=16),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=lambda text: text.contains("+"),
        labelers=(
            _validator_labeler(_has_phone_length),
            _gazetteer_labeler(
                lambda value: when(
                    F.length(_digits(value)) >= 8, _prefixes(_digits(value))
                ),
                CALLING_CODES,
            ),
            _preceded_by(_PHONE_CUES, "utc gmt"),
            _followed_by("ext mobile home office", _UNITS),
        ),
        certain=_has_phone_length,
    ),
    # A card number next to other digits, such as an expiry date, that the greedy "card" pattern also consumes.
    PiiKind(
        "payment",
        r"[0-9](?<![0-9]{2})[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        hint=_has_digit,
        labelers=_CARD_LABELERS,
    ),
    PiiKind(
        "number",
        r"[A-Z(0-9](?<![\w+.-].)[A-Z]?[0-9][ ().0-9-]{5,}[0-9]",
        hint=_has_digit,
        labelers=(
            # Vote for national phone numbers, social security numbers and IBANs, and against dates and decimals.
            _regex_labeler(
                r"\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|\d{3}-\d\d-\d{4}|[A-Z]{2}\d\d(?: ?\d){11,30}",
                r"\d{4}-\d\d-\d\d.*|\d\d\.\d\d\.\d{4}.*|\d{4}-\d{4}|\d+\.\d+",
            ),
            _gazetteer_labeler(_prefixes, IBAN_COUNTRIES),
            _preceded_by(
                f"{_PHONE_CUES} ssn security passport account iban konto",
                _REFERENCE_NUMBER_CUES,
            ),
            _followed_by("ext mobile home office", _UNITS),
        ),
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{8,}+",
        hint=_has_digit,
        labelers=(
            # Long strings with uppercase letters suggest secret keys; a word plus a number suggests an identifier.
            _regex_labeler(
                r"(?=.*[A-Z])\w{20,}",
                r"[A-Za-z]+[_-]\d+|\d+[_-]?[A-Za-z]+|\d{4}-\d\d-\d\dT\d+",
            ),
            _gazetteer_labeler(_prefixes, KEY_PREFIXES),
            _preceded_by(
                "password passwd pwd passwort token secret key bearer",
                "commit sha1 sha256 md5 checksum",
            ),
            _followed_by("secret", "merge fix"),
        ),
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!\b(?:Dear|Hello|Hi|Mr|Mrs|Ms|Dr|Herr|Frau))(?: \p{Lu}\p{Ll}++){1,3}+",
        hint=lambda text: lit(True),
        labelers=(
            # Vote for common surname suffixes and against repeated words.
            _regex_labeler(
                r"\S+ \S{3,}(?:sson|nson|rson|mann|owski|berg)", r"(\S+) \1.*"
            ),
            _gazetteer_labeler(_words, GIVEN_NAMES, NON_PERSON_NAME_WORDS),
            _preceded_by(
                "dear mr mrs ms dr prof herr frau monsieur madame señor señora name signed",
                "the",
            ),
            _followed_by("said says wrote born aged sagte dijo", "inc ltd gmbh"),
        ),
    ),
)
