"""Sentence patterns for public licences and their standard notices, and the sequences that identify each licence.

Patterns are regular expressions over normalised sentences: lower case, single spaces instead of punctuation, the
spelling "license", and version numbers without "v", "version" or a trailing ".0". Licences use SPDX identifiers.
"""

from dataclasses import dataclass

# Every known sentence contains one of these word stems, so texts without any can be skipped.
LICENCE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "warrant",
    "redistribut",
    "liable",
    "endorse",
    "advertising",
    "misrepresented",
    "domain",
    "under",
    "later",
)

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


@dataclass(frozen=True)
class LicenceRule:
    """A licence, its kind, and its ordered sentence ids. An id ending in "?" is optional."""

    licence: str
    kind: str
    sentences: tuple[str, ...]


_GRANT_PATTERN = (
    "(?:(?:licensed|released|distributed|published|provided|available|modify it|modify this document) under"
    "|spdx license identifier|license)(?: the terms of)?(?: the| an?)?"
)
_FSF_PATTERN = "(?: as published by the free software foundation)?(?: either)?"

# Creative Commons licence elements, in abbreviated and full form.
_CC_ELEMENTS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_KINDS = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}
# GNU licence families, mapped to (name pattern, versions).
_GNU_FAMILIES = {
    "GPL": ("(?:general public license|gpl)", ("1.0", "2.0", "3.0")),
    "LGPL": (
        "(?:(?:lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    "AGPL": ("(?:affero general public license|agpl)", ("3.0",)),
    "GFDL": ("(?:free documentation license|g?fdl)", ("1.1", "1.2", "1.3")),
}
# Other versioned licence families, mapped to (kind, name pattern, versions).
_OTHER_FAMILIES = {
    "Apache": (PERMISSIVE, "apache(?: software)?(?: license)?", ("1.1", "2.0")),
    "Artistic": (COPYLEFT, "artistic(?: license)?", ("1.0", "2.0")),
    "CDDL": (
        COPYLEFT,
        "(?:common development and distribution license|cddl)",
        ("1.0", "1.1"),
    ),
    "EPL": (COPYLEFT, "(?:eclipse public license|epl)", ("1.0", "2.0")),
    "EUPL": (COPYLEFT, "(?:european union public license|eupl)", ("1.1", "1.2")),
    "MPL": (COPYLEFT, "(?:mozilla public license|mpl)", ("1.1", "2.0")),
    "ODbL": (COPYLEFT, "(?:open database license(?: odbl)?|odbl)", ("1.0",)),
}


def _version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", r"\.")


# Licences that a single sentence can grant by name, mapped to (kind, name pattern).
_LICENCE_NAMES = {
    "MIT": (PERMISSIVE, "(?:mit|expat)"),
    "ISC": (PERMISSIVE, "isc"),
    "Zlib": (PERMISSIVE, "zlib"),
    "Unlicense": (PERMISSIVE, "unlicense"),
    "BSD-2-Clause": (PERMISSIVE, "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "BSD-3-Clause": (
        PERMISSIVE,
        "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    ),
    "BSL-1.0": (PERMISSIVE, "(?:boost software license|bsl) 1"),
    "CC0-1.0": (PERMISSIVE, "(?:cc0|creative commons (?:cc0|zero))"),
    **{
        f"{family}-{version}": (kind, f"{name_pattern} {_version_pattern(version)}")
        for family, (kind, name_pattern, versions) in _OTHER_FAMILIES.items()
        for version in versions
    },
    **{
        f"{family}-{version}": (
            COPYLEFT,
            f"(?:gnu )?{name_pattern}{_FSF_PATTERN} {_version_pattern(version)}",
        )
        for family, (name_pattern, versions) in _GNU_FAMILIES.items()
        for version in versions
    },
    **{
        f"CC-{elements}-{version}": (
            kind,
            " ".join(
                [
                    "(?:cc|creative commons)",
                    *map(_CC_ELEMENTS.get, elements.split("-")),
                    _version_pattern(version),
                ]
            ),
        )
        for elements, kind in _CC_KINDS.items()
        for version in ("2.0", "2.5", "3.0", "4.0")
    },
}

# Maps each known sentence id to the pattern that matches it.
SENTENCE_PATTERNS = {
    **{
        f"grant:{licence}": f"{_GRANT_PATTERN} {name_pattern}"
        for licence, (_, name_pattern) in _LICENCE_NAMES.items()
    },
    "copyright": r"copyright (?:c|\d{4})",
    "rights-reserved": "all rights reserved",
    "later-version": r"(?:any later version|\d or later)",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any purpose",
    "bsd-permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "zlib-altered": "altered source versions must be plainly marked as such and must not be misrepresented",
    "mpl-subject": "this source code form is subject to the terms of the mozilla public license 2",
    "mpl-contents": r"the contents of this file are subject to the mozilla public license 1\.1",
    "apache-title": "apache license 2 january 2004",
    "lgpl-title": "gnu lesser general public license 3 29 june 2007",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "public-domain": "(?:released into|dedicated to|placed in|work is in) the public domain",
    "as-is": "software is provided .{0,80}as is .{0,60}warrant(?:y|ies)",
    "no-warranty": "distributed in the hope that it will be useful but without any warranty",
    "no-liability": "in no event (?:shall|will) .{0,80}liable",
}

# Rules consume the sentences they match, so each licence must precede any licence whose sentences it contains.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        PERMISSIVE,
        (
            "bsd-permission",
            "bsd-source",
            "bsd-binary",
            "bsd-advertising",
            "bsd-endorsement",
        ),
    ),
    LicenceRule(
        "BSD-3-Clause",
        PERMISSIVE,
        ("bsd-permission", "bsd-source", "bsd-binary", "bsd-endorsement"),
    ),
    LicenceRule(
        "BSD-2-Clause", PERMISSIVE, ("bsd-permission", "bsd-source", "bsd-binary")
    ),
    LicenceRule(
        "MIT", PERMISSIVE, ("mit-permission", "mit-notice", "as-is?", "no-liability?")
    ),
    LicenceRule("MIT-0", PERMISSIVE, ("mit-permission", "as-is", "no-liability?")),
    LicenceRule("ISC", PERMISSIVE, ("isc-permission", "as-is", "no-liability?")),
    LicenceRule("Zlib", PERMISSIVE, ("zlib-permission", "zlib-origin", "zlib-altered")),
    LicenceRule("MPL-2.0", COPYLEFT, ("mpl-subject",)),
    LicenceRule("MPL-1.1", COPYLEFT, ("mpl-contents",)),
    LicenceRule("Apache-2.0", PERMISSIVE, ("apache-title",)),
    LicenceRule("LGPL-3.0", COPYLEFT, ("lgpl-title",)),
    LicenceRule("Unlicense", PERMISSIVE, ("unencumbered", "public-domain")),
    *(
        LicenceRule(
            f"{family}-{version}-or-later",
            COPYLEFT,
            (f"grant:{family}-{version}", "later-version"),
        )
        for family, (_, versions) in _GNU_FAMILIES.items()
        for version in versions
    ),
    *(
        LicenceRule(licence, kind, (f"grant:{licence}",))
        for licence, (kind, _) in _LICENCE_NAMES.items()
    ),
    LicenceRule("LicenseRef-Public-Domain", PERMISSIVE, ("public-domain",)),
    LicenceRule("LicenseRef-All-Rights-Reserved", RESTRICTED, ("rights-reserved",)),
)

# Many licences start with these two sentences. In that position they don't restrict the rights the licence grants.
PREAMBLE = ("copyright", "rights-reserved")
