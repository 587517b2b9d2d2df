"""Catalog of licence texts and standard notices used by the scan, with their SPDX identifiers."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


@dataclass(frozen=True)
class LicenseText:
    """A licence text or notice, with its ``license_id`` and one of the :data:`CATEGORIES`."""

    license_id: str
    category: str
    text: str


@dataclass(frozen=True)
class LicenseDigest:
    """A :class:`LicenseText` stored as its :func:`~threadtone.llm.licenses.canonical_digest`."""

    license_id: str
    category: str
    digest: str


# Published texts of short licences, and the standard headers of long ones.
MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

ISC_CONDITION = """\
, provided that the above copyright notice and this permission notice appear
in all copies"""

BSD_CONDITIONS = """\
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

BSD_NO_ENDORSEMENT = """\
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """\
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

MOZILLA_HEADER = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

GNU_HEADER = """\
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

UNLICENSE_DEDICATION = (
    "This is free and unencumbered software released into the public domain."
)

# Canonical digests of long licences as published, keyed by identifier and category. A second digest
# covers the text up to "END OF TERMS AND CONDITIONS", without the appendix on how to apply it.
LONG_LICENSES = {
    ("Apache-2.0", "permissive"): (
        "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
        "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a",
    ),
    ("Artistic-1.0-Perl", "copyleft"): (
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "public_domain"): (
        "982e930b05041091f8768f9064644a6f44c73c335d341fef43dacb909b81004a",
    ),
    ("GFDL-1.2-only", "copyleft"): (
        "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    ),
    ("GFDL-1.3-only", "copyleft"): (
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    ),
    ("GPL-1.0-only", "copyleft"): (
        "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8",
        "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b",
    ),
    ("GPL-2.0-only", "copyleft"): (
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ),
    ("GPL-3.0-only", "copyleft"): (
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
    ),
    ("LGPL-2.0-only", "copyleft"): (
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    ),
    ("LGPL-2.1-only", "copyleft"): (
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    ("LGPL-3.0-only", "copyleft"): (
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    ("MPL-1.1", "copyleft"): (
        "4f5b1f698b043ceeef2571345293dbfb84bd53d5d3ce0401781310653bc7d08c",
    ),
    ("MPL-2.0", "copyleft"): (
        "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723",
    ),
}

# Phrases that are combined to generate one-line licence notices.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This file is",
    "This software is",
    "Text is",
)
NOTICE_VERBS = ("licensed", "released", "distributed", "available")
NOTICE_PREPOSITIONS = ("under", "under a", "under the", "under the terms of the")

# Maps each licence identifier to its category, followed by the aliases used in notices.
NAMED_LICENSES = {
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain",),
    "MIT": ("permissive",),
    "ISC": ("permissive",),
    "0BSD": ("permissive", "Zero-Clause BSD"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "Apache-2.0": ("permissive", "Apache License 2.0", "Apache License, Version 2.0"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ),
}
# GNU licences as (short name, full name, versions).
GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)
# Creative Commons licences as (code, full name, category), followed by their versions.
CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)
CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# BSD licences share their first paragraph, so it does not identify the variant on its own.
UNSPECIFIED_BSD = "LicenseRef-BSD"


def build_default_catalog() -> list[LicenseText | LicenseDigest]:
    """Build the default catalog: long licences, short ones with and without titles, and notices."""
    legacy_isc = ISC.replace("and/or", "and")
    bodies = {
        "MIT": [MIT, _first_paragraph(MIT)],
        "ISC": [ISC, _first_paragraph(ISC), legacy_isc, _first_paragraph(legacy_isc)],
        "0BSD": [ISC.replace(ISC_CONDITION, "")],
        "BSD-2-Clause": [f"{BSD_CONDITIONS}\n{BSD_DISCLAIMER}"],
        "BSD-3-Clause": [f"{BSD_CONDITIONS}\n{BSD_NO_ENDORSEMENT}\n{BSD_DISCLAIMER}"],
        "Apache-2.0": [APACHE_HEADER, _first_paragraph(APACHE_HEADER)],
        "MPL-2.0": [MOZILLA_HEADER],
        "Unlicense": [UNLICENSE_DEDICATION],
    }
    catalog = [
        LicenseText(RIGHTS_RESERVED, "proprietary", "All rights reserved."),
        LicenseText(UNSPECIFIED_BSD, "permissive", _first_paragraph(BSD_CONDITIONS)),
        *_iter_gnu_headers(),
        *(
            LicenseDigest(*key, digest)
            for key, digests in LONG_LICENSES.items()
            for digest in digests
        ),
    ]
    for license_id, category, names in _iter_licenses():
        titles = [name if "License" in name else f"{name} License" for name in names]
        headings = ["", *titles, *(f"The {title} ({license_id})" for title in titles)]
        texts = [
            f"SPDX-License-Identifier: {license_id}",
            *map("\n".join, product(headings, bodies.get(license_id, []))),
            *map(
                " ".join,
                product(
                    NOTICE_SUBJECTS,
                    NOTICE_VERBS,
                    NOTICE_PREPOSITIONS,
                    dict.fromkeys([*names, *titles]),
                ),
            ),
        ]
        catalog += (LicenseText(license_id, category, text) for text in texts)
    return catalog


def _first_paragraph(text: str) -> str:
    return text.partition("\n\n")[0]


def _iter_licenses() -> Iterator[tuple[str, str, list[str]]]:
    """Yield each licence's identifier, category and names."""
    for license_id, (category, *names) in NAMED_LICENSES.items():
        yield license_id, category, [license_id, *names]
    for short_name, full_name, versions in GNU_LICENSES:
        for version in versions:
            spdx_version = f"{float(version):.1f}"
            names = [
                f"{short_name}-{spdx_version}",
                f"{short_name}v{version}",
                f"{full_name} v{spdx_version}",
            ]
            yield f"{short_name}-{spdx_version}-only", "copyleft", [
                *names,
                f"{full_name}, version {version}",
            ]
    for (code, full_name, category), (version, jurisdiction) in product(
        CREATIVE_COMMONS_LICENSES, CREATIVE_COMMONS_VERSIONS.items()
    ):
        license_id = f"CC-{code}-{version}"
        name = f"Creative Commons {full_name} {version}"
        yield license_id, category, [license_id, name, f"{name} {jurisdiction}"]


def _iter_gnu_headers() -> Iterator[LicenseText]:
    for short_name, full_name, versions in GNU_LICENSES:
        for version in versions:
            license_id = f"{short_name}-{float(version):.1f}-or-later"
            yield LicenseText(
                license_id, "copyleft", f"SPDX-License-Identifier: {license_id}"
            )
            for work_type in ("program", "library"):
                header = GNU_HEADER.format(
                    work=work_type, name=full_name, version=version
                )
                yield LicenseText(license_id, "copyleft", header)
