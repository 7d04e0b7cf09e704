"""Sentence patterns for the licence scanner, and rules that map sequences of them to licences.

Patterns match normalised text: lowercased, with "licence" replaced by "license" and non-alphanumeric runs
collapsed to one space, so "v2.0" becomes "v2 0". Licences use their SPDX identifier where one exists.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence and the sentence ids that identify it. They must occur in order, with no other id between them."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)

# Case-insensitive prefilter: every known licence sentence contains one of these, so other sentences are skipped.
LICENSE_KEYWORDS = (
    "licen",
    "rights",
    "redistribut",
    "permission",
    "endorse",
    "domain",
    "later",
    "under",
    "subject",
)

_GRANT_PREFIX = r"(?:under|subject to|license|license identifier)(?: the| an?| terms| of| and| conditions)* "
_LICENSE_SUFFIX = r"(?: public)?(?: license)?"
# Three-letter names that also name institutions (MIT, ISC) must adjoin "license", follow "identifier" or end a sentence.
_LICENSE_CONTEXT = r"(?:(?= license| $)|(?<=license ...|identifier ...))"


def _build_version_pattern(version: str) -> str:
    major, minor = version.split(".")
    minor_pattern = "(?: 0|(?! [1-9] ))" if minor == "0" else f" {minor}"
    return rf"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?{major}{minor_pattern}"


def _build_creative_commons_pattern(terms: str) -> str:
    long_forms = {
        "NC": "non ?commercial",
        "ND": "no ?deriv(?:ative)?s",
        "SA": "share ?alike",
    }
    terms_pattern = "".join(
        f" (?:{term.lower()}|{long_forms[term]})" for term in terms.split("-")[1:]
    )
    return f"(?:cc by|creative commons attribution){terms_pattern}"


_GNU_NAME_PATTERNS = {
    "GPL": "(?:gnu )?(?:gpl|general public license)",
    "LGPL": "(?:gnu )?(?:lgpl|(?:lesser|library) general public license)",
    "AGPL": "(?:gnu )?(?:agpl|affero general public license)",
    "GFDL": "(?:gnu )?(?:g?fdl|free documentation license)",
}
_GNU_VERSIONS = {
    "GPL": ("2.0", "3.0"),
    "LGPL": ("2.1", "3.0"),
    "AGPL": ("3.0",),
    "GFDL": ("1.2", "1.3"),
}
_GNU_LICENSE_PATTERNS = {
    f"{family}-{version}": _GNU_NAME_PATTERNS[family] + _build_version_pattern(version)
    for family, versions in _GNU_VERSIONS.items()
    for version in versions
}

_CREATIVE_COMMONS_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}

# Licences granted by name in a single sentence, mapped to (category, name pattern).
_NAMED_LICENSES = {
    "MIT": ("permissive", f"mit{_LICENSE_CONTEXT}"),
    "ISC": ("permissive", f"isc{_LICENSE_CONTEXT}"),
    "Apache-2.0": (
        "permissive",
        f"apache(?: software)?{_LICENSE_SUFFIX}{_build_version_pattern('2.0')}",
    ),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "BSD-3-Clause": ("permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    "MPL-2.0": (
        "copyleft",
        f"(?:mpl|mozilla){_LICENSE_SUFFIX}{_build_version_pattern('2.0')}",
    ),
    "EPL-2.0": (
        "copyleft",
        f"(?:epl|eclipse){_LICENSE_SUFFIX}{_build_version_pattern('2.0')}",
    ),
    "CC0-1.0": ("public_domain", "(?:cc0|creative commons (?:zero|cc0))"),
    "Unlicense": ("public_domain", "unlicense"),
    **{name: ("copyleft", pattern) for name, pattern in _GNU_LICENSE_PATTERNS.items()},
    **{
        f"CC-{terms}-{version}": (
            category,
            _build_creative_commons_pattern(terms)
            + _LICENSE_SUFFIX
            + _build_version_pattern(version),
        )
        for terms, category in _CREATIVE_COMMONS_CATEGORIES.items()
        for version in ("2.0", "3.0", "4.0")
    },
}

# Patterns keyed by sentence id. Apart from the grants, these are key phrases from the standard licence texts.
SENTENCE_PATTERNS = {
    **{
        f"grant:{name}": _GRANT_PREFIX + pattern
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
    "later-version": "(?:any later version|or later)",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "copyright notice and this permission notice shall be included",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "bsd-permission": "redistribution and use in source and binary forms",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-endorsement": "endorse or promote products derived from this software",
    "unencumbered": "free and unencumbered software",
    "dedication": "(?:released|placed|dedicated|work is) (?:in|into|to) the public domain",
    "reservation": "all rights reserved",
}

_BSD_SENTENCE_IDS = ("bsd-permission", "bsd-source", "bsd-binary")

# Order matters: rules consume the sentences they match, so a sequence must come before its subsequences.
RULES = (
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_SENTENCE_IDS, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_SENTENCE_IDS),
    LicenseRule("MIT", "permissive", ("mit-permission", "mit-notice")),
    LicenseRule("MIT-0", "permissive", ("mit-permission",)),
    LicenseRule("ISC", "permissive", ("isc-permission",)),
    LicenseRule("Unlicense", "public_domain", ("unencumbered", "dedication")),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", (f"grant:{name}", "later-version"))
        for name in _GNU_LICENSE_PATTERNS
    ),
    *(
        LicenseRule(
            f"{name}-only" if name in _GNU_LICENSE_PATTERNS else name,
            category,
            (f"grant:{name}",),
        )
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", "public_domain", ("dedication",)),
)

# "All rights reserved" often accompanies an open licence, so this applies only when no other rule matches.
FALLBACK = LicenseRule("All-Rights-Reserved", "proprietary", ("reservation",))
