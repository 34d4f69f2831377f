"""Sentence patterns for licence notices, and the rules that map sequences of them to licences.

Patterns are matched against normalised sentences: lowercased, with "licence" spelled "license" and each run of
non-alphanumeric characters replaced by one space. For example, "CC BY-NC 4.0" becomes "cc by nc 4 0".
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceRule:
    """A rule that identifies a licence by a sequence of consecutive sentence IDs."""

    licence: str
    family: str
    sentences: tuple[str, ...]


# Ordered from least to most restrictive.
FAMILIES = ("public_domain", "permissive", "copyleft", "unknown", "restricted")

# Sentences are prefiltered on these substrings, so every pattern below must imply one of them. The filter runs before
# normalisation, when words can have arbitrary separators, so a keyword must not span multiple words.
LICENCE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permi",
    "redistribut",
    "warrant",
    "liable",
    "domain",
    "advertising",
    "endorse",
    "commons",
    "gpl",
    "gfdl",
    "bsd",
    "apache",
    "cc",
    "under",
    "governed",
    "subject",
    "covered",
    "unencumbered",
)

# Detects licence terms in otherwise unrecognised sentences, which are reported for review.
LICENCE_STATEMENT_PATTERN = (
    r"(?:licensed|released|distributed|published|available) under .{0,80}license|licensed under|spdx license identifier"
    r"|permission is (?:hereby )?granted|redistributions? .{0,80}(?:must|prohibited|not permitted)"
)

# Matches sentences that name a licence only to say that it does not apply.
NEGATION_PATTERN = r"(?:not|never|no longer|isn t) (?:(?:licensed|released|distributed|available) under|in the public domain)"

# Grant wording required shortly before a licence name, so that a passing mention does not match.
_GRANT_PATTERN = r"(?:(?:under|governed by|subject to|covered by) (?:\w+ ){0,9}|^license |license identifier (?:\w+ ){0,9})"

_PUBLIC_DOMAIN_PATTERN = "(?:is|are|placed|dedicated|(?<!unencumbered software )released) (?:in|into|to) the public domain"

# Maps each GNU licence to its name pattern and versions.
_GNU = {
    "AGPL": (r"(?:gnu )?(?:affero general public license|agpl)", ("3.0",)),
    "LGPL": (
        r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    "GPL": (r"(?:gnu general public license|(?:gnu )?gpl)", ("1.0", "2.0", "3.0")),
}

# Maps each Creative Commons licence to the pattern for its conditions after attribution, and to its family.
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"
_CREATIVE_COMMONS = {
    "CC-BY": ("", "permissive"),
    "CC-BY-SA": (_SA, "copyleft"),
    "CC-BY-ND": (_ND, "restricted"),
    "CC-BY-NC": (_NC, "restricted"),
    "CC-BY-NC-SA": (_NC + _SA, "restricted"),
    "CC-BY-NC-ND": (_NC + _ND, "restricted"),
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")


def _build_version_patterns(
    licence: str, name_pattern: str, versions: tuple[str, ...]
) -> dict[str, str]:
    """Build one pattern per licence version, plus a fallback for the name without a known version."""
    prefix = r"(?: license| as published by the free software foundation)?(?: either)?(?: version| ?v)? ?"
    suffixes = {
        version: prefix + version.replace(".0", r"(?: 0|(?! ?\d))").replace(".", " ")
        for version in versions
    }
    patterns = {
        f"{licence}-{version}": name_pattern + suffix
        for version, suffix in suffixes.items()
    }
    return patterns | {
        licence: rf"{name_pattern}(?!(?:{'|'.join(suffixes.values())})\b)"
    }


def _build_notice_patterns() -> list[tuple[str, str, str]]:
    """Build ``(licence, family, pattern)`` tuples for single-sentence licence notices."""
    notices = [
        ("MIT", "permissive", _GRANT_PATTERN + "mit(?: license|$| or| and)"),
        ("ISC", "permissive", _GRANT_PATTERN + "isc(?: license|$| or| and)"),
        (
            "BSD-2-Clause",
            "permissive",
            _GRANT_PATTERN + "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
        ),
        (
            "BSD-3-Clause",
            "permissive",
            _GRANT_PATTERN
            + "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
        ),
        ("BSD", "permissive", _GRANT_PATTERN + "(?:the|a) bsd (?:style )?license"),
        (
            "BSL-1.0",
            "permissive",
            _GRANT_PATTERN + "(?:boost software license|bsl 1 0)",
        ),
        (
            "Unlicense",
            "public_domain",
            _GRANT_PATTERN
            + "unlicense|free and unencumbered software released into the public",
        ),
        (
            "CC0-1.0",
            "public_domain",
            _GRANT_PATTERN + "(?:cc0|creative commons zero)|cc0 1 0",
        ),
        ("Public-Domain", "public_domain", _PUBLIC_DOMAIN_PATTERN),
    ]
    versioned = [
        (
            "Apache",
            "permissive",
            _GRANT_PATTERN
            + r"apache(?= software license| license| v?\d)(?: software)?+",
            ("1.1", "2.0"),
        ),
        (
            "MPL",
            "copyleft",
            _GRANT_PATTERN + "(?:mozilla public license|mpl)",
            ("1.1", "2.0"),
        ),
        (
            "EPL",
            "copyleft",
            _GRANT_PATTERN + "(?:eclipse public license|epl)",
            ("1.0", "2.0"),
        ),
        (
            "GFDL",
            "copyleft",
            _GRANT_PATTERN + "(?:gnu free documentation license|gfdl)",
            ("1.2", "1.3"),
        ),
        *(
            (licence, "copyleft", _GRANT_PATTERN + name_pattern, versions)
            for licence, (name_pattern, versions) in _GNU.items()
        ),
    ]
    for licence, (conditions, family) in _CREATIVE_COMMONS.items():
        name_pattern = rf"(?:{_GRANT_PATTERN}cc by|^cc by|creative commons attribution){conditions}\b(?!(?:{_NC}|{_SA}|{_ND})\b)"
        versioned.append((licence, family, name_pattern, _CREATIVE_COMMONS_VERSIONS))
    for licence, family, name_pattern, versions in versioned:
        notices += [
            (licence_id, family, pattern)
            for licence_id, pattern in _build_version_patterns(
                licence, name_pattern, versions
            ).items()
        ]
    return notices


_NOTICES = _build_notice_patterns()

# Maps sentence IDs to patterns. A sentence is tagged with every matching ID, in this order.
SENTENCE_PATTERNS = {
    "all_rights_reserved": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice (?:.{0,40} )?shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc_notice": "copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use",
    "bsd_endorsement": "be used to endorse or promote products derived",
    "zlib_warranty": "this software is provided as is without any express or implied warranty",
    "zlib_liability": "in no event will the authors be held liable",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    **{f"under_{licence}": pattern for licence, _, pattern in _NOTICES},
    "or_later": r"(?:public license|[al]?gpl(?:v\d)?) .{0,120}(?:any later version|or later)",
}

_BSD = ("bsd_grant", "bsd_source", "bsd_binary")

# In priority order. A rule consumes the sentences it matches, so a longer licence suppresses those it contains.
RULES = (
    LicenceRule(
        "BSD-4-Clause", "permissive", (*_BSD, "bsd_advertising", "bsd_endorsement")
    ),
    LicenceRule("BSD-3-Clause", "permissive", (*_BSD, "bsd_endorsement")),
    LicenceRule("BSD-2-Clause", "permissive", _BSD),
    LicenceRule("MIT", "permissive", ("mit_grant", "mit_notice")),
    LicenceRule("ISC", "permissive", ("isc_grant", "isc_notice")),
    LicenceRule("0BSD", "permissive", ("isc_grant",)),
    LicenceRule(
        "Zlib", "permissive", ("zlib_warranty", "zlib_liability", "zlib_grant")
    ),
    *(
        LicenceRule(
            f"{licence}-{version}-or-later",
            "copyleft",
            (f"under_{licence}-{version}", "or_later"),
        )
        for licence, (_, versions) in _GNU.items()
        for version in versions
    ),
    *(
        LicenceRule(licence, family, (f"under_{licence}",))
        for licence, family, _ in _NOTICES
    ),
    LicenceRule("All-Rights-Reserved", "restricted", ("all_rights_reserved",)),
)

# Directly before a licence, this sentence is boilerplate that the licence overrides.
PREAMBLE = "all_rights_reserved"
