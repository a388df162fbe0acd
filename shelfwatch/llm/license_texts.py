"""Reference data for licence detection: each family's names and sentences from its standard text."""

from __future__ import annotations

from collections.abc import Iterator

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"
# Also precedes many open licences, so it marks a text as proprietary only when no licence is granted.
RIGHTS_RESERVED_NOTICE = "All rights reserved"

# Names and SPDX identifiers. Version suffixes are listed separately.
LICENSE_NAMES = {
    "mit": ("MIT License", "Expat License", "MIT"),
    "apache": ("Apache License", "Apache Software License", "Apache-2.0"),
    "bsd": ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
    "isc": ("ISC License",),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
    ),
    "agpl": ("GNU Affero General Public License", "AGPL", "AGPLv3"),
    "mpl": ("Mozilla Public License", "MPL"),
    "cc-by": ("Creative Commons Attribution", "CC BY"),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike", "CC BY-SA"),
    "cc-by-nd": ("Creative Commons Attribution-NoDerivatives", "CC BY-ND"),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
    ),
    "public-domain": ("CC0", "Unlicense", "Public Domain Dedication"),
}
VERSIONS = ("", ", Version 2.0", ", version 3", " 4.0")
# A Creative Commons name followed by a version is a complete notice, as in a photo caption.
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# Negative examples outside the families above, so the model learns not to rely on the wording around a name.
OTHER_LICENSE_NAMES = (
    "Eclipse Public License",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "Artistic License",
    "Boost Software License",
    "Open Font License",
    "Open Database License",
    "same license",
    "following terms",
)
# A name counts as a notice only when preceded by one of these. On its own it is just a mention.
GRANT_PHRASES = (
    "under",
    "terms of",
    "governed by",
    "covered by",
    "subject to",
    "License:",
    "License-Identifier:",
)
NOTICE_FORMATS = (
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}; see the file LICENSE for details.",
    "SPDX-License-Identifier: {}",
)
CALIBRATION_NOTICE_FORMATS = (
    "All files in here fall under the {}.",
    "Reuse is subject to the {}, as its authors wish.",
)

_GNU_NOTICES = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free "
    "Software Foundation",
    "You should have received a copy of the {} along with this",
    "See the {} for more details",
)


def _gnu_notices(*names: str) -> Iterator[str]:
    return (
        notice.format(f"GNU {name} Public License")
        for name in names
        for notice in _GNU_NOTICES
    )


# Sentences from the standard licence texts and their recommended file headers.
SENTENCES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
        "irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
    ),
    "isc": (
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    "gpl": (
        *_gnu_notices("General"),
        "the GNU General Public License is intended to guarantee your freedom to share and change",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works",
    ),
    "lgpl": (
        *_gnu_notices("Lesser General", "Library General"),
        "This license, the Lesser General Public License, applies to some specially designated software packages",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
        "the GNU General Public License, supplemented by the additional permissions listed below",
    ),
    "agpl": (
        *_gnu_notices("Affero General"),
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
        "The contents of this file are subject to the Mozilla Public License",
        "All distribution of Covered Software in Source Code Form, including any Modifications that You create or to "
        "which You contribute, must be under the terms of this License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders",
        "dedicated to the public domain",
    ),
    PROPRIETARY: (
        RIGHTS_RESERVED_NOTICE,
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
}
# Negative examples: ordinary sentences with similar vocabulary, and sentences from other licences.
OTHER_SENTENCES = (
    "You need a license to drive on a public road",
    "All the seats were reserved for the general public",
    "They studied at MIT and later ran an Apache server",
    "The report on human rights was released under pressure",
    "Creative work by the library is free of charge",
    "Permission is granted to copy, distribute and/or modify this document",
)
CALIBRATION_SENTENCES = (
    "The shop lost its license to sell beer",
    "Copy the source of the quote into your notes",
)


def labelled_notices() -> list[dict[str, object]]:
    """Build ``family, text, held_out`` examples from all name/version/format combinations and all sentences."""
    names = {**LICENSE_NAMES, UNKNOWN: OTHER_LICENSE_NAMES}
    notices = [
        (
            family,
            notice_format.format(name + version),
            notice_format in CALIBRATION_NOTICE_FORMATS,
        )
        for family in names
        for name in names[family]
        for version in VERSIONS
        for notice_format in NOTICE_FORMATS + CALIBRATION_NOTICE_FORMATS
    ]
    by_family = {**SENTENCES, UNKNOWN: OTHER_SENTENCES + CALIBRATION_SENTENCES}
    sentences = [
        (family, text, text in CALIBRATION_SENTENCES)
        for family in by_family
        for text in by_family[family]
    ]
    # Oversample sentences so that each has about half the weight of a name.
    return [
        dict(zip(("family", "text", "held_out"), row))
        for row in notices + sentences * 2 * len(NOTICE_FORMATS)
    ]


def templates() -> dict[str, list[str]]:
    """Return the templates for each family. A paragraph must contain one for its family to be confirmed."""

    def generate_notices(family: str) -> Iterator[str]:
        yield from SENTENCES.get(family, ())
        for name in LICENSE_NAMES.get(family, ()):
            yield from (f"{grant} {name}" for grant in GRANT_PHRASES)
            yield from (
                f"{name} {version}"
                for version in COMMONS_VERSIONS
                if family.startswith("cc-")
            )

    return {
        family: list(generate_notices(family))
        for family in {**LICENSE_NAMES, **SENTENCES}
    }
