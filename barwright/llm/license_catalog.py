"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercase words and numbers separated by single spaces, with
``license`` for both spellings and versions written as ``v2`` or ``v2.1``. The phrases come from the
licence texts and their standard notices, and the names are SPDX identifiers.
"""

from typing import NamedTuple

# Ordered from most to least restrictive for reuse.
KINDS = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
    "reserved",
)

_GRANTING_VERBS = (
    "licensed",
    "released",
    "distributed",
    "published",
    "available",
    "provided",
    "modify it",
    "governed",
    "covered",
    "subject",
)

# Prefilter: a lowercased sentence is only normalised and matched if it contains one of these. No
# matches are lost, since every SENTENCES pattern contains one, as does the GRANT that must precede
# a licence name. Keywords are single words because separators are not yet normalised at this point.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "advertising",
    "endorse",
    "domain",
    "under",
    "terms",
    *(verb.split()[0] for verb in _GRANTING_VERBS),
)


class LicenseRule(NamedTuple):
    """Identifies a licence by ``sequence``, a regex over semicolon-terminated sentence ids."""

    name: str
    kind: str
    sequence: str


_GRANT = (
    f"(?:(?:{'|'.join(_GRANTING_VERBS)})"
    "(?: \\w+){0,3}? (?:under|by|to the terms of)|license(?: identifier)?)"
)

# The name, kind and pattern of each licence that a sentence can grant by name.
_GNU_FAMILIES = {
    "AGPL": ("(?:gnu )?(?:affero general public license|agpl)", ("3",)),
    "LGPL": (
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ("2", "2.1", "3"),
    ),
    "GPL": (
        "(?<!lesser |library |affero )(?:general public license|gpl)",
        ("1", "2", "3"),
    ),
}
_LATER = "(?: of the license)? or(?: at your option)?(?: any)? later"
_COMMONS_TERMS = {
    "BY-NC-ND": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_NAMED = [
    ("MIT", "permissive", "(?:mit license|(?<=under |license |identifier |or )mit)"),
    ("ISC", "permissive", "isc"),
    ("Zlib", "permissive", "(?:zlib license|(?<=identifier )zlib)"),
    ("Apache-2.0", "permissive", "apache(?: software)?(?: license)? v?2"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSL-1.0", "permissive", "(?:boost software license|bsl) v?1"),
    ("MPL-2.0", "copyleft", "(?:mozilla public license|mpl) v?2"),
    ("EPL-1.0", "copyleft", "(?:eclipse public license|epl) v?1"),
    ("EPL-2.0", "copyleft", "(?:eclipse public license|epl) v?2"),
    ("CC0-1.0", "public_domain", "cc ?(?:0|zero)"),
    ("Unlicense", "public_domain", "unlicense"),
    *(
        (
            f"{family}-{float(version)}-{scope}",
            "copyleft",
            f"{pattern}(?: [a-z]+){{0,9}}? v?{version.replace('.', '[.]')}{suffix}",
        )
        for family, (pattern, versions) in _GNU_FAMILIES.items()
        for version in versions
        for scope, suffix in (("or-later", _LATER), ("only", f"(?!{_LATER})"))
    ),
    *(
        (
            f"CC-{terms}-{float(version)}",
            kind,
            f"cc {terms.lower().replace('-', ' ')}(?: license)? v?{version.replace('.', '[.]')}",
        )
        for terms, kind in _COMMONS_TERMS.items()
        for version in ("2", "2.5", "3", "4")
    ),
]

# A licence name only counts if it follows a GRANT match and the sentence does not match DENIAL.
GRANT = f" {_GRANT} "
DENIAL = f" (?:not|never|no longer)(?: be| been| yet)? {_GRANT} "
NAMES = {f"names_{name}": pattern for name, _, pattern in _NAMED}

SENTENCES = {
    "copyright": "(?:copyright|©)(?: c| ©)? (?:19|20)\\d\\d",
    "rights_reserved": "all rights reserved",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "this permission notice(?: \\w+){0,4} shall be included in all copies",
    "isc_permission": "permission to use copy modify and(?: or)? distribute this software for any",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "bsd_permission": "redistribution and use in source and binary forms with or without",
    "bsd_source": "redistributions of source code must retain the(?: above)? copyright",
    "bsd_binary": "redistributions in binary form must reproduce the(?: above)? copyright",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "dedication": "(?<!software )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "as_is": r"as is(?: basis)? (?:without|and any|and the author)(?: \w+){0,4} warrant\w+",
    "no_warranty": "distributed in the hope that it will be useful but without any warranty",
}

# A rule consumes the sentences it matches, so longer sequences must come before their prefixes.
_BSD = "bsd_permission;bsd_source;bsd_binary;"
RULES = [
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD}bsd_advertising;bsd_endorsement;"
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD}bsd_endorsement;"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD}(?!bsd_advertising;)"),
    LicenseRule("MIT", "permissive", "mit_permission;mit_notice;"),
    LicenseRule("MIT-0", "permissive", "mit_permission;as_is;"),
    LicenseRule("ISC", "permissive", "isc_permission;as_is;"),
    LicenseRule("Zlib", "permissive", "as_is;zlib_permission;"),
    LicenseRule("Unlicense", "public_domain", "unencumbered;"),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "dedication;"),
    *(
        LicenseRule(name, kind, f"names_{name};".replace(".", "[.]"))
        for name, kind, _ in _NAMED
    ),
    LicenseRule("LicenseRef-All-Rights-Reserved", "reserved", "rights_reserved;(?!<)"),
]
