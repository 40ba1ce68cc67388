"""License templates and patterns used by the license scanner."""

import re
from importlib import resources
from typing import NamedTuple

# Template kinds: a notice that names a license, the license terms themselves, or a tag followed
# by an SPDX expression.
NOTICE, TERMS, TAG = "notice", "terms", "tag"


class Template(NamedTuple):
    """A license text to match. Braces mark variable text, such as the copyright holder's name.

    Attributes:
        heading, additions: Optional passages before and after the required text.
        grants: Whether the text grants rights that an adjacent clause could restrict.
    """

    license: str
    text: str
    kind: str = NOTICE
    heading: str = ""
    additions: tuple[str, ...] = ()
    grants: bool = True


# Every template contains at least one of these substrings. Only text near them is scanned.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "liabl",
    "unencumbered",
    "commons",
    "domain",
)

# Words that distinguish one license name from another. Numbers are treated the same way.
LICENSE_VARIANT_WORDS = frozenset(
    "affero lesser library nc nd noderivatives noderivs non noncommercial sa sharealike".split()
)
# Equivalent spellings, normalized before comparison.
CANONICAL_SPELLINGS = {
    "acknowledgment": "acknowledgement",
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
}

# Patterns that detect a negated license, a restriction, and the usage being restricted.
NEGATION_PATTERN = re.compile(
    r"(?i)\b(?:not|cannot|never|neither|nor|none|nothing|no\s+(?:longer|part)|formerly|previously"
    r"|instead\s+of|rather\s+than)\b|n['’]t\b"
)
RESTRICTION_PATTERN = re.compile(
    r"(?i)\b(?:not|no|cannot|never|only|solely|shall|must|except|unless|provided\s+that"
    r"|subject\s+to|non-?commercial|prohibit\w*|forbid\w*|restricted|revoked|requires?)\b"
)
USAGE_PATTERN = re.compile(
    r"(?i)\b(?:us(?:e[ds]?|age)|cop(?:y|ying|ied|ies)|modif\w+|(?:re)?distribut\w+|sell|sold"
    r"|(?:non)?commercial\w*|purposes?|permission|licen[cs]e|training)\b"
)

# License names as they appear in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "MPL-2.0": [
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ],
}

# Official grant text and standard headers of common licenses.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {THE AUTHORS OR COPYRIGHT HOLDERS} BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND {THE AUTHOR} DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL {THE AUTHOR} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: {1.} Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
{2.} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by {the
organization}."""
_BSD_ENDORSEMENT = """Neither the name of {the copyright holder} nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY {THE COPYRIGHT HOLDERS AND CONTRIBUTORS} "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {THE
COPYRIGHT HOLDER OR CONTRIBUTORS} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE."""
_BSD_TERMS = {
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"{_BSD} {{3.}} {_BSD_ENDORSEMENT}",
    "BSD-4-Clause": f"{_BSD} {{3.}} {_BSD_ADVERTISING} {{4.}} {_BSD_ENDORSEMENT}",
}
_APACHE = """under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License."""
_APACHE_ADDITIONS = (
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    """Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
    express or implied. See the License for the specific language governing permissions and
    limitations under the License.""",
)
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."""
_MPL_ADDITION = """If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License"""
_GNU_ADDITIONS = (
    "or (at your option) any later version.",
    """{{This program}} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
    the GNU {} Public License for more details.""",
    """You should have received a copy of the GNU {} Public License along with {{this program}}.
    If not,""",
)
_UNLICENSE = (
    """This is free and unencumbered software released into the public domain."""
)
_UNLICENSE_GRANT = """Anyone is free to copy, modify, publish, use, compile, sell, or distribute
this software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means."""

# Licenses whose full text is stored in ``license_terms``, mapped to the markers for the end of
# the heading and the start of the appendix, if any.
_FULL_TEXT_MARKERS = {
    "Apache-2.0": ("TERMS AND CONDITIONS", "END OF TERMS"),
    "CC0-1.0": ("Statement of Purpose", None),
    "GPL-2.0": ("TERMS AND CONDITIONS", "END OF TERMS"),
    "GPL-3.0": ("TERMS AND CONDITIONS", "END OF TERMS"),
    "LGPL-2.1": ("TERMS AND CONDITIONS", "END OF TERMS"),
    "LGPL-3.0": ("This version of", None),
    "MPL-2.0": ("1. Definitions", "Exhibit A - Source"),
}


def read_license_text(spdx_id: str) -> str:
    """Read the official text of a license from the package resources."""
    file = resources.files(__package__) / "license_terms" / f"{spdx_id}.txt"
    return file.read_text(encoding="utf-8")


def _build_full_text_template(
    spdx_id: str, start_marker: str, end_marker: str | None
) -> Template:
    """Build a template from the full text of a license.

    The heading and appendix are marked as variable text: they are not part of the terms, and the
    names and addresses in them vary.
    """
    text = read_license_text(spdx_id)
    start = text.index(start_marker)
    end = text.index(end_marker) if end_marker else None
    appendix = (f"{{{text[end:]}}}",) if end else ()
    return Template(spdx_id, text[start:end], TERMS, f"{{{text[:start]}}}", appendix)


def _build_notices(name: str) -> list[str]:
    """Build notice texts, requiring the verb "licensed" unless the name contains "License"."""
    prefix = "under" if "License" in name else "licensed under"
    return [f"{prefix} {name}", f"{prefix} the terms of {name}"]


def _build_gnu_header_template(spdx_id: str, family: str, version: str) -> Template:
    additions = tuple(text.format(family) for text in _GNU_ADDITIONS)
    return Template(spdx_id, _GNU.format(family, version), additions=additions)


TEMPLATES = (
    *(
        Template(spdx_id, text)
        for spdx_id in _LICENSE_NAMES
        for name in _LICENSE_NAMES[spdx_id]
        for text in _build_notices(name)
    ),
    Template("", "SPDX-License-Identifier", TAG),
    Template("MIT", _MIT, TERMS, additions=(_MIT_DISCLAIMER,)),
    Template("ISC", _ISC, TERMS, additions=(_ISC_DISCLAIMER,)),
    *(
        Template(*terms, TERMS, additions=(_BSD_DISCLAIMER,))
        for terms in _BSD_TERMS.items()
    ),
    *(
        _build_full_text_template(spdx_id, *markers)
        for spdx_id, markers in _FULL_TEXT_MARKERS.items()
    ),
    Template("Apache-2.0", _APACHE, additions=_APACHE_ADDITIONS),
    Template("MPL-2.0", _MPL, additions=(_MPL_ADDITION,)),
    _build_gnu_header_template("GPL-2.0", "General", "2"),
    _build_gnu_header_template("GPL-3.0", "General", "3"),
    _build_gnu_header_template("LGPL-2.1", "Lesser General", "2.1"),
    _build_gnu_header_template("LGPL-3.0", "Lesser General", "3"),
    _build_gnu_header_template("AGPL-3.0", "Affero General", "3"),
    Template("Unlicense", _UNLICENSE, additions=(_UNLICENSE_GRANT,)),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved.", grants=False),
)
