"""Templates for common license notices, with their SPDX identifiers."""

from typing import NamedTuple

UNKNOWN_LICENSE = "LicenseRef-Unknown"

# Template kinds. A notice declares a license on its own, a name declares one after a grant
# phrase, and a tag starts an SPDX expression.
NOTICE = "notice"
NAME = "name"
GRANT = "grant"
TAG = "tag"


class Template(NamedTuple):
    license: str
    wording: str
    kind: str = NOTICE


_GNU_TITLES = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = [
    ("GPL", "2.0"),
    ("GPL", "3.0"),
    ("LGPL", "2.1"),
    ("LGPL", "3.0"),
    ("AGPL", "3.0"),
]
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
}


def _creative_commons_names(terms: str, version: str) -> list[str]:
    term_names = _CREATIVE_COMMONS_TERMS | {
        "ND": "NoDerivatives" if version == "4.0" else "NoDerivs"
    }
    title = "-".join(term_names[term] for term in terms.split("-"))
    long_names = (
        f"Creative Commons {title} {word} {version}" for word in ("", "License")
    )
    return [f"CC {terms} {version}", *long_names]


# License names used in one-line notices.
LICENSE_NAMES = {
    "MIT": ["MIT", "MIT License"],
    "MIT-0": ["MIT-0", "MIT No Attribution"],
    "ISC": ["ISC", "ISC License"],
    "Apache-2.0": [
        "Apache 2.0",
        "Apache License 2.0",
        "Apache License 2.0, January 2004",
    ],
    **{
        f"BSD-{count}-Clause": [f"BSD {count}-Clause", f"{count}-Clause BSD"]
        for count in (2, 3, 4)
    },
    "MPL-2.0": ["MPL 2.0", "Mozilla Public License 2.0"],
    "EPL-1.0": ["EPL 1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["EPL 2.0", "Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    **{
        f"{family}-{version}": [
            f"{family} {version}",
            f"GNU {_GNU_TITLES[family]} Public License {version}",
        ]
        for family, version in _GNU_VERSIONS
    },
    "CC0-1.0": ["CC0", "CC0 1.0"],
    **{
        f"CC-{terms}-{version}": _creative_commons_names(terms, version)
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("2.0", "2.5", "3.0", "4.0")
    },
}
# Phrases that precede a license name. On its own, "license" is treated as a field label.
_GRANT_VERBS = ("released", "distributed", "available", "published", "modify it")
GRANT_PHRASES = (
    "license",
    "licensed under",
    *(f"{verb} under" for verb in _GRANT_VERBS),
)

# Official text of the standard license headers and grants.
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {title} Public License"""
_GNU_HEADERS = [
    (
        "or-later",
        """as published by the Free Software Foundation, either version {version} of the License,
        or (at your option) any later version.""",
    ),
    ("only", "version {version} as published by the Free Software Foundation."),
    ("only", "as published by the Free Software Foundation, version {version}."),
]
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so"""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""
_BSD_ADVERTISING_CLAUSE = """All advertising materials mentioning features or use of this software
must display the following acknowledgement: This product includes software developed by"""
FULL_NOTICES = {
    "MIT": f"{_MIT_GRANT}, subject to the following conditions:",
    "MIT-0": f'{_MIT_GRANT}. The software is provided "as is"',
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}",
    "BSD-4-Clause": f"{_BSD_GRANT} {_BSD_ADVERTISING_CLAUSE} {_BSD_THIRD_CLAUSE}",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES = (
    *(Template(identifier, text) for identifier, text in FULL_NOTICES.items()),
    Template(
        "BSD-4-Clause", f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE} {_BSD_ADVERTISING_CLAUSE}"
    ),
    Template(UNKNOWN_LICENSE, f"{_BSD_GRANT} {_BSD_ADVERTISING_CLAUSE}"),
    *(
        Template(
            f"{family}-{version}-{scope}",
            f"{_GNU_GRANT} {suffix}".format(title=_GNU_TITLES[family], version=version),
        )
        for family, version in _GNU_VERSIONS
        for scope, suffix in _GNU_HEADERS
    ),
    *(
        Template(identifier, name, NAME)
        for identifier, names in LICENSE_NAMES.items()
        for name in names
    ),
    *(Template(UNKNOWN_LICENSE, grant, GRANT) for grant in GRANT_PHRASES),
    Template(UNKNOWN_LICENSE, "SPDX-License-Identifier", TAG),
)
IDENTIFIERS = {template.license.lower(): template.license for template in TEMPLATES}

# Every notice, grant, tag and heading contains one of these, so only nearby text is scanned.
TRIGGER_PHRASES = (
    "licen",
    "reserved",
    "permission",
    "redistribution",
    "unencumbered",
    "cc by",
    *GRANT_PHRASES[2:],
)

# Words grouped by their role in a license statement.
STOP_WORDS = frozenset(
    "the a an v version international unported generic universal".split()
)
LINKING_WORDS = frozenset("under of or and any".split())
NEGATIONS = frozenset(
    "not no never neither nor none nothing formerly previously".split()
)
RESTRICTING_WORDS = frozenset(
    """commercial noncommercial exception exceptions clause modified additional restrictions style
    lesser affero noderivatives sharealike""".split()
)
# Maps each license family keyword to the corresponding substring of its SPDX identifiers.
LICENSE_FAMILIES = {
    **{word: word for word in "mit isc apache bsd mpl epl gpl lgpl agpl cc".split()},
    **{"gnu": "gpl", "mozilla": "mpl", "eclipse": "epl", "commons": "cc"},
}
# Adding or removing one of these words, or a number, changes which license a notice declares.
DISCRIMINATIVE_WORDS = (
    NEGATIONS
    | RESTRICTING_WORDS
    | LICENSE_FAMILIES.keys()
    | {"later", "sell", "advertising"}
)
