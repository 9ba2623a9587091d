"""License notice templates: standard headers, license texts and common license names."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

# Label for texts that reserve their rights and grant no license.
PROPRIETARY = "Proprietary"
# Notice forms in an SPDX expression: the tagged first license, each subsequent license, and the text between two.
IDENTIFIER = "identifier"
OPERAND = "operand"
LINK = "link"


@dataclass(frozen=True)
class Notice:
    """A license declaration template. Matching ignores case, punctuation and line breaks in `text`."""

    license: str
    form: str
    text: str


# Sections used to assemble the BSD license texts.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met:"""
_BSD_CONDITIONS = (
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.""",
)
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
    indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
    substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in
    any way out of the use of this software, even if advised of the possibility of such damage."""

# Standard headers or texts of other licenses, split into paragraphs. The first paragraph is often used alone.
_PARAGRAPHS = {
    "Apache-2.0": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License.""",
        """You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "as is"
        basis, without warranties or conditions of any kind, either express or implied. See the License for the specific
        language governing permissions and limitations under the License.""",
    ),
    "BSL-1.0": (
        """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
        and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
        execute, and transmit the Software""",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        """The software is provided "as is" and the author disclaims all warranties with regard to this software
        including all implied warranties of merchantability and fitness. In no event shall the author be liable for any
        special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data
        or profits, whether in an action of contract, negligence or other tortious action, arising out of or in
        connection with the use or performance of this software.""",
    ),
    "MIT": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
        """The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software. The software is provided "as is", without warranty of any kind, express or implied, including
        but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In
        no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in
        an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or
        other dealings in the software.""",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
    "Zlib": (
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions:""",
    ),
}

# The clause in the full MPL text that names other licenses. Matching it suppresses false positives for those names.
_SECONDARY_LICENSES = """Secondary License means either the GNU General Public License, Version 2.0, the GNU Lesser
    General Public License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any later versions"""

# Versioned license families as (full name, short name, versions).
_GNU_FAMILIES = (
    ("GNU General Public License", "GPL", ("2.0", "3.0")),
    ("GNU Library General Public License", "LGPL", ("2.0",)),
    ("GNU Lesser General Public License", "LGPL", ("2.1", "3.0")),
    ("GNU Affero General Public License", "AGPL", ("3.0",)),
)
_OTHER_FAMILIES = (
    ("Apache License", "Apache", ("2.0",)),
    ("Artistic License", "Artistic", ("2.0",)),
    ("Boost Software License", "BSL", ("1.0",)),
    ("Eclipse Public License", "EPL", ("1.0", "2.0")),
    ("GNU Free Documentation License", "GFDL", ("1.2", "1.3")),
    ("Mozilla Public License", "MPL", ("1.1", "2.0")),
)
# Common aliases for unversioned licenses.
_LICENSE_ALIASES = {
    "BSD": ("BSD", "BSD-style"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"),
    "ISC": ("ISC",),
    "MIT": ("MIT", "MIT-style"),
    "Zlib": ("zlib",),
}
# Creative Commons licenses and the full names of their conditions.
_CC_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_CC_TERM_NAMES = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": ("NoDerivatives", "NoDerivs"),
    "SA": ("ShareAlike", "Share Alike"),
}
# Suffixes that follow the version in GNU SPDX identifiers, and common license exceptions.
_SPDX_SUFFIXES = ("only AND", "only OR", "only WITH", "or-later")
_SPDX_EXCEPTIONS = (
    "Autoconf-exception-3.0",
    "Bison-exception-2.2",
    "Classpath-exception-2.0",
    "Font-exception-2.0",
    "GCC-exception-2.0",
    "GCC-exception-3.1",
    "Linux-syscall-note",
    "LLVM-exception",
    "Qt-GPL-exception-1.0",
)


def spdx_expression_parts(notices: Iterable[Notice]) -> list[Notice]:
    """Return the parts that can follow the SPDX identifiers in `notices`, as in `GPL-2.0-only WITH Linux-syscall-note OR MIT`."""
    license_ids = [notice.license for notice in notices if notice.form == IDENTIFIER]
    links = (
        [*_SPDX_SUFFIXES, *(f"WITH {exception}" for exception in _SPDX_EXCEPTIONS)]
        if license_ids
        else []
    )
    operands = (
        Notice(license_id, OPERAND, f"{operator} {license_id}")
        for license_id, operator in product(license_ids, ("AND", "OR"))
    )
    return [*operands, *(Notice("", LINK, text) for text in links)]


def _full_text_notices() -> Iterator[Notice]:
    for license_id, paragraphs in _PARAGRAPHS.items():
        yield Notice(license_id, "grant", paragraphs[0])
        if len(paragraphs) > 1:
            yield Notice(license_id, "text", " ".join(paragraphs))
    yield Notice("BSD", "grant", _BSD_GRANT)
    for n_clauses, numbering in product((2, 3), ("{}. ", "")):
        conditions = (
            numbering.format(i) + text
            for i, text in enumerate(_BSD_CONDITIONS[:n_clauses], start=1)
        )
        yield Notice(
            f"BSD-{n_clauses}-Clause",
            "text",
            " ".join([_BSD_GRANT, *conditions, _BSD_DISCLAIMER]),
        )
    yield Notice("MPL-2.0", "clause", _SECONDARY_LICENSES)


def _gnu_header_notices() -> Iterator[Notice]:
    for name, short_name, versions in _GNU_FAMILIES:
        for version, either_prefix in product(versions, ("either ", "")):
            short_version = version.removesuffix(".0")
            grant = f"""is free software: you can redistribute it and/or modify it under the terms of the {name} as
                published by the Free Software Foundation, {either_prefix}version {short_version} of the License"""
            remainder = f"""or (at your option) any later version. This program is distributed in the hope that it will be
                useful, but without any warranty; without even the implied warranty of merchantability or fitness for
                a particular purpose. See the {name} for more details."""
            yield Notice(f"{short_name}-{version}", "grant", grant)
            if either_prefix:
                yield Notice(f"{short_name}-{version}", "text", f"{grant}, {remainder}")


def _statement_notices() -> Iterator[Notice]:
    for name, short_name, versions in _GNU_FAMILIES + _OTHER_FAMILIES:
        for version in versions:
            short_version, license_id = (
                version.removesuffix(".0"),
                f"{short_name}-{version}",
            )
            tags = [
                f"{short_name} {version}",
                f"{short_name} v{short_version}",
                f"{short_name}v{short_version}",
                f"{short_name} version {short_version}",
            ]
            prefixes = [
                "licensed under",
                "under the",
                *(["of the GNU"] if name.startswith("GNU") else []),
            ]
            phrases = [
                f"{name} {version}",
                *(
                    f"{name} {version_prefix}{short_version}"
                    for version_prefix in ("version ", "v", "v. ")
                ),
            ]
            yield from (
                Notice(license_id, "statement", phrase)
                for phrase in [*phrases, *map(" ".join, product(prefixes, tags))]
            )
    for license_id, names in _LICENSE_ALIASES.items():
        for name in names:
            prefixes = ("under", "under the", "under a", "of the", "by a", "by an")
            phrases = [
                *(f"{prefix} {name} license" for prefix in prefixes),
                f"is {name} licensed",
            ]
            yield from (Notice(license_id, "statement", phrase) for phrase in phrases)
    for terms, version in product(_CC_TERMS, _CC_VERSIONS):
        spellings = (
            " ".join(words)
            for words in product(*(_CC_TERM_NAMES[term] for term in terms.split("-")))
        )
        names = [
            f"CC {terms}",
            f"creativecommons.org/licenses/{terms}",
            *(f"Commons {words}" for words in spellings),
        ]
        yield from (
            Notice(f"CC-{terms}-{version}", "statement", f"{name} {version}")
            for name in names
        )
    yield Notice("CC0-1.0", "statement", "CC0 1.0")
    yield Notice(PROPRIETARY, "statement", "All rights reserved.")


def _with_spdx_identifiers(*notices: Notice) -> tuple[Notice, ...]:
    license_ids = sorted({notice.license for notice in notices} - {PROPRIETARY, "BSD"})
    return *notices, *(
        Notice(license_id, IDENTIFIER, f"SPDX-License-Identifier: {license_id}")
        for license_id in license_ids
    )


NOTICES = _with_spdx_identifiers(
    *_full_text_notices(), *_gnu_header_notices(), *_statement_notices()
)
