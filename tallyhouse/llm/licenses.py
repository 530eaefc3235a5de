"""Detect licences by sentence matching (German, Manabe and Inoue, ASE 2010), using built-in Spark functions.

Each sentence is normalised and mapped to the IDs of the known licence sentences and clauses it contains. Rules then
match ID sequences in order of precedence, each consuming its match. For example, the non-endorsement clause
distinguishes three-clause from two-clause BSD, and "All rights reserved" before an open licence adds no restriction.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.columns import text_or_empty, with_fields

# Keyword prefilter: a sentence can match only if it contains one of these. Texts without any are not split at all.
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|©|\(c\)|rights|permission|redistribut|public\W+domain|commons|\bcc[ -]?(?:by|0)"
    r"|\b[al]?gpl|endorse|advertising|misrepresented|warrant|vorbehalten|droits|derechos"
)
_SENTENCE_BREAK = r"""(?<=\.)(?<!\b[vV]\.)["')*/]*+\s++|\n[ \t\r*#/]*+\n"""

# Patterns for the title that opens a licence text, and for the start of a licence name listed after another.
_TITLES = (
    r"(?:apache|boost software|eclipse public|mozilla public|gnu(?: [a-z]+){2,3}) license version [0-9]"
    r"|(?:the )?(?:mit|isc|bsd [23] clause) license(?: mit)? ?(?:copyright|$)"
)
_LICENSE_NAME_PREFIXES = r"(?:the )?(?:apache|boost|bsd|bsl|cc by|cc0|epl|gnu|[al]?gpl|isc|mit|mozilla|mpl|unlicense|zlib)\b"

# Replacements that normalise a lowercase sentence to single-spaced words and version numbers. The last two insert
# "under" before a title and before each subsequent licence in a list, so that they match like any other notice.
_NORMALISATION = (
    (r"©|\(c\)", " copyright "),
    ("licenc", "licens"),
    (r"(?<=[0-9])\+", " or later"),
    (r"(?:\b|(?<=gpl))v\.? ?(?=[0-9])", " version "),
    (r"(?:[^\p{L}0-9.]|(?<![0-9])\.|\.(?![0-9]))++", " "),
    (r"(version|gpl|apache) ([0-9])(?![0-9.])", "$1 $2.0"),
    (rf"^ ?(?={_TITLES})", "under "),
    (
        rf"(?:\b(?:under|identifier) |\G(?!^))(?:\S++ ){{1,10}}?(?:or|and) (?={_LICENSE_NAME_PREFIXES})",
        "$0under ",
    ),
)

_LICENSED_UNDER_PATTERN = "(?:(?:under|subject to|governed by|covered by)(?: the terms(?: and conditions)? of)?|license(?: identifier)?)"
_LICENSE_REFERENCE_PREFIX = _LICENSED_UNDER_PATTERN + " (?:the |an? )?"

# Maps each sentence or clause ID to a regex for its wording in published licence texts and common notices.
SENTENCE_PATTERNS = {
    "DENIAL": "(?:not|never|no longer) (?:be )?(?:licensed|released|distributed|available|published) under",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "this permission notice shall be included in all copies",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": "redistributions of source code must retain",
    "BSD_BINARY": "redistributions in binary form must reproduce",
    "BSD_ADVERTISING": "all advertising materials mentioning features",
    "BSD_ENDORSEMENT": "be used to endorse or promote products",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "ZLIB": rf"{_LICENSE_REFERENCE_PREFIX}zlib\b(?: license)?",
    "BOOST_GRANT": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "BOOST": rf"{_LICENSE_REFERENCE_PREFIX}(?:boost software license|bsl(?= 1\.0))",
    "UNLICENSE": f"free and unencumbered software released into the public domain|{_LICENSE_REFERENCE_PREFIX}unlicense",
    "PUBLIC_DOMAIN": "(?:released into|dedicated to|placed in|work is in) the public domain",
    "MIT": rf"{_LICENSE_REFERENCE_PREFIX}mit\b(?: license)?",
    "ISC": rf"{_LICENSE_REFERENCE_PREFIX}isc\b(?: license)?",
    "BSD_TWO": f"{_LICENSE_REFERENCE_PREFIX}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD_THREE": f"{_LICENSE_REFERENCE_PREFIX}(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "APACHE": f"{_LICENSE_REFERENCE_PREFIX}apache(?: software)?(?: license|(?= [0-9]))",
    "MPL": rf"{_LICENSE_REFERENCE_PREFIX}(?:mozilla public license|mpl\b)",
    "EPL": rf"{_LICENSE_REFERENCE_PREFIX}(?:eclipse public license|epl\b)",
    "AGPL": rf"{_LICENSE_REFERENCE_PREFIX}(?:gnu )?(?:affero general public license|agpl\b)",
    "LGPL": rf"{_LICENSE_REFERENCE_PREFIX}(?:gnu )?(?:(?:lesser|library) general public license|lgpl\b)",
    "GPL": rf"{_LICENSE_REFERENCE_PREFIX}(?:gnu )?(?:general public license|gpl\b)",
    "GFDL": rf"{_LICENSE_REFERENCE_PREFIX}(?:gnu )?(?:free documentation license|gfdl\b)",
    "CC_ZERO": rf"{_LICENSE_REFERENCE_PREFIX}(?:creative commons (?:cc0|zero)|cc ?0)\b",
    "CC_BY": rf"{_LICENSE_REFERENCE_PREFIX}(?:creative commons attribution|cc by)\b",
    "NC": r"(?<=CC_BY )(?:nc|non ?commercial)\b",
    "ND": r"(?<=CC_BY |NC )(?:nd|no ?deriv\w*)\b",
    "SA": r"(?<=CC_BY |NC )(?:sa|share ?alike)\b",
    "V$1": r"(?:version |(?<=[A-Z] ))([0-9]\.[0-9])\b",
    "OR_LATER": "or (?:at your option )?(?:any )?later",
    "OTHER_LICENSE": "licensed under",
    "COPYRIGHT": "(?:copyright )++(?:19|20)[0-9]{2}",
    "ALL_RIGHTS": "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
    "NO_WARRANTY": "without (?:any )?warrant|warranties .{0,200}are disclaimed",
}

_OPTIONAL_RIGHTS_RESERVED = "(?:ALL_RIGHTS (?:UNKNOWN )?)?"

# Pairs of SPDX licence name and sentence ID sequence, most specific first.
RULES = (
    ("BSD-4-Clause", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT"),
    ("BSD-3-Clause", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT|BSD_THREE"),
    ("BSD-2-Clause", "BSD_GRANT BSD_SOURCE BSD_BINARY|BSD_TWO"),
    ("MIT", "MIT_GRANT MIT_NOTICE|MIT"),
    ("MIT-0", "MIT_GRANT NO_WARRANTY"),
    ("ISC", "ISC_GRANT|ISC"),
    ("Zlib", "ZLIB_GRANT ZLIB_ORIGIN|ZLIB"),
    ("BSL-1.0", "BOOST_GRANT|BOOST"),
    ("$1-$2-or-later", r"([AL]?GPL|GFDL) V(\S+) OR_LATER"),
    ("$1-$2-only", r"([AL]?GPL|GFDL) V(\S+)"),
    ("Apache-$1", r"APACHE V(\S+)"),
    ("Apache", "APACHE"),
    ("$1-$2", r"([ME]PL) V(\S+)"),
    ("$1", "([AL]?GPL|GFDL|[ME]PL)"),
    *(
        ("-".join(["CC-BY", *terms, *suffix]), " ".join(["CC_BY", *terms, *version]))
        for terms in (["NC", "ND"], ["NC", "SA"], ["NC"], ["ND"], ["SA"], [])
        for suffix, version in ((["$1"], [r"V(\S+)"]), ([], []))
    ),
    ("CC0-1.0", "CC_ZERO"),
    ("Unlicense", "UNLICENSE"),
    ("public-domain", "PUBLIC_DOMAIN"),
    ("all-rights-reserved", "ALL_RIGHTS"),
    ("unrecognised", r"\w+_GRANT|OTHER_LICENSE"),
)

# Maps each usage category to a regex over licence names, most restrictive first.
USAGE = {
    "reserved": "all-rights-reserved",
    "non_commercial": "-NC",
    "no_derivatives": "-ND",
    "unrecognised": "unrecognised",
    "copyleft": "GPL|GFDL|MPL|EPL|-SA",
    "permissive": "Apache|BSD|BSL|CC-BY|ISC|MIT|Zlib",
    "public_domain": "CC0|Unlicense|public-domain",
}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add or replace `licenses` (distinct, in order of appearance), the most restrictive `usage`, and `sentence_ids`.

    `sentence_ids` lists the IDs of each matched sentence as evidence. A grant that matches no rule, such as a truncated
    or modified licence text, is `unrecognised`. If a notice offers a choice of licences, all are listed, and the most
    restrictive still determines the usage.

    A text that is null, empty or has no licence gets empty lists and the usage `none`. Each row's full text is scanned
    independently, including duplicates; other columns pass through.
    """
    text = text_or_empty()
    sentences = when(
        text.rlike(_LEGAL_KEYWORD_PATTERN), split(text, _SENTENCE_BREAK)
    ).otherwise(array())
    # Filter out clause numbers: they are not sentences and must not interrupt an ID sequence.
    sentence_ids = transform(
        F.filter(sentences, lambda sentence: sentence.rlike(r"\p{L}{2}")),
        _classify_sentence,
    )
    return with_fields(
        docs,
        transform(array(sentence_ids), _resolve_licenses)[0],
        ["licenses", "usage", "sentence_ids"],
    )


def _classify_sentence(sentence: Column) -> Column:
    normalised = _apply_replacements(lower(sentence), _NORMALISATION)
    # Only the inserted IDs are uppercase, so input text cannot be mistaken for one.
    tagged = _apply_replacements(
        normalised,
        ((rf"\b(?:{pattern})", name) for name, pattern in SENTENCE_PATTERNS.items()),
    )
    ids = array_join(regexp_extract_all(tagged, lit("[A-Z][A-Z_0-9.]*"), 0), " ")
    return when(
        sentence.rlike(_LEGAL_KEYWORD_PATTERN), regexp_replace(ids, "^$", "UNKNOWN")
    ).otherwise("UNKNOWN")


def _resolve_licenses(sentence_ids: Column) -> Column:
    def summarise(licenses: Column) -> Column:
        usages = (
            when(array_join(licenses, " ").rlike(pattern), usage)
            for usage, pattern in USAGE.items()
        )
        return struct(
            licenses.alias("licenses"),
            coalesce(*usages, lit("none")).alias("usage"),
            array_remove(sentence_ids, "UNKNOWN").alias("sentence_ids"),
        )

    rules = (
        (rf"(?<!\S){_OPTIONAL_RIGHTS_RESERVED}(?:{sequence})(?!\S)", f"<{name}>")
        for name, sequence in RULES
    )
    matched = _apply_replacements(array_join(sentence_ids, " "), rules)
    return transform(
        array(array_distinct(regexp_extract_all(matched, lit("<([^>]+)>"), 1))),
        summarise,
    )[0]


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    return reduce(
        lambda acc, replacement: regexp_replace(acc, *replacement), replacements, text
    )
