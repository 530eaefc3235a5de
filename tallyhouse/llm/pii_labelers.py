"""PII type definitions and the regex, gazetteer and context labeling functions that vote on candidate spans."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    length,
    lit,
    position,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from tallyhouse.llm.weak_supervision import vote

# Context window for the labeling functions, in code points on each side of a candidate span.
CONTEXT_CHARS = 40

# Gazetteers: common English, French, German and Spanish given names, street suffixes, email top-level domains,
# IBAN country codes, payment card prefixes and well-known access token prefixes.
GIVEN_NAMES = """
    Alice Andrew Barbara Carlos Carmen Charles Claire Daniel David Diego Elizabeth Emily Emma Francisco François George
    Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura
    Linda Lucas Luis Manuel Margaret Maria María Marie Mark Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas
    Olivia Pablo Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula
    William Wolfgang
"""
STREET_TYPES = "Avenue Ave Boulevard Blvd Court Ct Drive Dr Lane Ln Place Pl Road Rd Square Street St Terrace Way"
MAIL_DOMAINS = "com org net edu gov io de es fr uk"
IBAN_COUNTRIES = "AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IS IT LT LU LV MT NL NO PL PT RO SE SI SK TR"
CARD_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65"
TOKEN_PREFIXES = "AIza AKIA ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-"

# Negative context: keywords that precede non-personal identifiers, and units that follow quantities.
NON_PII_CUES = """
    build checksum commit digest ean hash invoice isbn md5 order serial sha sha1 sha256 sku ticket version
"""
UNITS = "bytes dollars eur euros kb kg km mb ms points times usd"


def _any_of(words: str) -> str:
    return "(?:" + "|".join(words.split()) + ")"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_ipv6(value: Column) -> Column:
    n_groups, n_double_colons = (
        regexp_count(value, lit(pattern)) for pattern in ("[^:]+", "::")
    )
    is_complete = ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & (n_groups < 8)
    )
    return is_complete & ~value.rlike(":::|^:[^:]|[^:]:$")


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_card(value: Column) -> Column:
    reversed_digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 0, digit).otherwise((2 * digit - 1) % 9 + 1),
    )
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(value)).between(13, 19), passes_luhn).otherwise(
        False
    )


def _is_iban(value: Column) -> Column:
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    alphabet = lit(string.digits + string.ascii_uppercase)
    numbers = transform(
        split(rotated, ""), lambda character: position(character, alphabet) - 1
    )
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


def _is_issued_ssn(value: Column) -> Column:
    return value.rlike("^(?!000|666|9)[0-9]{3}.(?!00)[0-9]{2}.(?!0000)")


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for a PII type. Candidates are the leftmost matches of `pattern`, which must run in linear time.

    If `certain` is set, only the `check` validator applies. Otherwise the labeling functions vote using whichever
    fields are set: the strict `layout` regex, `check`, the `gazetteer` (a miss is a negative vote if `closed`) and the
    `cues` keywords preceding the span. `prevalence` is the prior probability that a candidate is PII.
    """

    name: str
    pattern: str
    cues: str
    certain: bool = False
    check: Callable[[Column], Column] | None = None
    layout: str | None = None
    gazetteer: str | None = None
    closed: bool = False
    prevalence: float = 0.6
    # Prefilter: only scan texts that contain one of these substrings, or a digit if unset.
    needs: tuple[str, ...] | None = None


KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact email mail write",
        certain=True,
        gazetteer=rf"(?i)\.{_any_of(MAIL_DOMAINS)}$",
        needs=("@",),
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cues="address host ip server",
        certain=True,
        check=_is_ip,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        cues="card credit debit mastercard visa",
        certain=True,
        check=_is_card,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="call fax mobile phone tel",
        certain=True,
        check=_is_phone,
    ),
    PiiKind(
        "account_number",
        r"[0-9](?<![0-9].)(?:[0-9]{12,18}+|[0-9]{3}(?:[ -][0-9]{4}){3}|[0-9]{3}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
        cues="account card carte compte credit cuenta debit karte konto mastercard tarjeta visa",
        check=_is_card,
        layout="^(?:[0-9][ -]?){15,16}$",
        gazetteer=f"^{_any_of(CARD_PREFIXES)}",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
        cues="account bank compte cuenta iban konto transfer",
        check=_is_iban,
        gazetteer=f"^{_any_of(IBAN_COUNTRIES)}",
        closed=True,
        prevalence=0.4,
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![0-9].)[0-9]{2}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])",
        cues="security social ssn taxpayer",
        check=_is_issued_ssn,
        layout="^[0-9-]+$",
    ),
    PiiKind(
        "local_phone",
        r"[0-9(](?<![0-9].)[0-9]{2,4}+\)?[ ./-][0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        cues="call cell fax mobile phone tel telefon teléfono téléphone",
        check=_is_phone,
        layout=r"^(?:\([0-9]+\) |[0-9]{3}[.-]|0[0-9]+[ /])",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        cues="api_key apikey auth authorization bearer key passwd password secret token",
        layout="^(?:[A-Za-z_]{2,8}[_-])?[A-Za-z0-9]{20,128}$",
        gazetteer=f"^{_any_of(TOKEN_PREFIXES)}",
        prevalence=0.3,
    ),
    PiiKind(
        "private_key",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----[A-Za-z0-9+/=\\\s]++-----END [A-Z ]{0,12}PRIVATE KEY-----",
        cues="key pem private_key ssh",
        layout="[A-Za-z0-9+/]{40}",
        needs=("PRIVATE KEY-----",),
    ),
    PiiKind(
        "url_login",
        r"(?<=://)[\w.%-]++:[^\s/@]++(?=@)",
        cues="amqp ftp http https mongodb mysql postgres postgresql redis",
        needs=("://",),
    ),
    PiiKind(
        "ipv6",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        cues="address host ip ipv6 server",
        check=_is_ipv6,
        # Prefixes of global, unique local and link-local addresses.
        gazetteer=r"(?i)^(?:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80):",
        closed=True,
        prevalence=0.4,
        needs=(":",),
    ),
    PiiKind(
        "mac_address",
        r"(?<![\w:])\p{XDigit}{2}(?::\p{XDigit}{2}){5}(?![\w:])",
        cues="address bssid ether hwaddr mac",
        needs=(":",),
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        cues="contact email mail write",
        gazetteer=rf"(?i)\b{_any_of(MAIL_DOMAINS)}$",
        needs=("[at]", "(at)"),
    ),
    PiiKind(
        "street_address",
        r"[0-9](?<!\w.)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}",
        cues="address deliver live lives resides ship",
        gazetteer=rf" {_any_of(STREET_TYPES)}\b",
        closed=True,
        prevalence=0.2,
    ),
    PiiKind(
        "person",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Call|Contact|Dear|Hello)(?: \p{Lu}\.)?(?:[ -]\p{Lu}\p{Ll}++){1,2}",
        cues="author dear dr frau herr madame monsieur mr mrs ms name regards señor señora signed sincerely",
        gazetteer=f"(?:^| ){_any_of(GIVEN_NAMES)}[ -]",
        closed=True,
        prevalence=0.2,
        needs=("",),
    ),
)

# Prior (sensitivity, specificity) of each labeling function. A failed check is weak evidence because real numbers are
# often mistyped. The boundary test has low specificity because most candidates are standalone tokens, PII or not.
LABELERS = {
    "layout": (0.85, 0.5),
    "check": (0.6, 0.85),
    "gazetteer": (0.85, 0.8),
    "cue": (0.85, 0.85),
    "boundary": (0.85, 0.3),
}

# Features the final classifier uses in addition to the votes, as (span field, regex) pairs.
TRAITS = {
    "quoted": ("before", r"""["']\z"""),
    "assigned": ("before", r"[:=]\W{0,2}\z"),
    "starts_sentence": ("before", r"(?:^|[.!?] |\n)\z"),
    "long": ("value", "^.{25}"),
}


def _dispatch_by_kind(
    span: Column, build_predicate: Callable[[PiiKind], Column | None]
) -> Column:
    """Evaluate the predicate for the span's PII type, returning null if that type has none."""
    predicates = (
        (kind_id, build_predicate(kind)) for kind_id, kind in enumerate(KINDS)
    )
    return coalesce(
        *(
            when(span["kind"] == kind_id, expr)
            for kind_id, expr in predicates
            if expr is not None
        )
    )


def passes_check(span: Column) -> Column:
    """Return whether a candidate passes the checksum or range check for its PII type, or null if there is none."""
    return _dispatch_by_kind(
        span, lambda kind: kind.check and kind.check(span["value"])
    )


def votes(span: Column) -> list[Column]:
    """Return one vote per `LABELERS` entry for a span struct with `kind`, `value`, `passes`, `before` and `after`."""
    value = span["value"]
    before = span["before"]
    after = span["after"]
    matches_layout = _dispatch_by_kind(
        span, lambda kind: kind.layout and value.rlike(kind.layout)
    )
    in_gazetteer = _dispatch_by_kind(
        span, lambda kind: kind.gazetteer and value.rlike(kind.gazetteer)
    )
    is_closed_gazetteer = span["kind"].isin(
        [kind_id for kind_id, kind in enumerate(KINDS) if kind.closed]
    )
    has_pii_cue = _dispatch_by_kind(
        span,
        lambda kind: before.rlike(rf"(?iu)(?<!\p{{L}}){_any_of(kind.cues)}(?!\p{{L}})"),
    )
    has_non_pii_cue = before.rlike(
        rf"(?i)\b{_any_of(NON_PII_CUES)}(?: id| no| number)?\W{{1,4}}\z"
    )
    is_embedded = before.rlike(r"(?:\w[./_-]?|[$€£])\z") | after.rlike(
        rf"(?i)^(?:[./_-]?\w| {_any_of(UNITS)}\b)"
    )
    return [
        vote(matches_layout, ~matches_layout),
        vote(span["passes"], ~span["passes"]),
        vote(in_gazetteer, is_closed_gazetteer & ~in_gazetteer),
        vote(has_pii_cue, has_non_pii_cue),
        vote(~is_embedded, is_embedded),
    ]
