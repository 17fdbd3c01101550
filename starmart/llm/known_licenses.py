"""Reference texts for common short licenses, standard file headers and one-line notices."""

from collections.abc import Iterator

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

# Full texts and headers, keyed by SPDX identifier.
LICENSE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
}

# The names used for each license in titles and notices, and its version, if any.
_LICENSE_NAMES = {
    "0BSD": (("0BSD", "BSD Zero Clause"), ""),
    "AGPL-3.0": (("AGPL", "GNU AGPL", "GNU Affero General Public"), "3.0"),
    "Apache-2.0": (("Apache",), "2.0"),
    "BSD-2-Clause": (("BSD 2-Clause", "Simplified BSD"), ""),
    "BSD-3-Clause": (("BSD 3-Clause", "New BSD"), ""),
    "CC-BY-4.0": (("CC BY", "Creative Commons Attribution"), "4.0"),
    "CC-BY-NC-4.0": (("CC BY-NC", "Creative Commons Attribution-NonCommercial"), "4.0"),
    "CC-BY-ND-4.0": (("CC BY-ND", "Creative Commons Attribution-NoDerivatives"), "4.0"),
    "CC-BY-SA-4.0": (("CC BY-SA", "Creative Commons Attribution-ShareAlike"), "4.0"),
    "CC0-1.0": (("CC0", "Creative Commons Zero"), "1.0"),
    "GPL-2.0": (("GPL", "GNU GPL", "GNU General Public"), "2.0"),
    "GPL-3.0": (("GPL", "GNU GPL", "GNU General Public"), "3.0"),
    "ISC": (("ISC",), ""),
    "LGPL-3.0": (("LGPL", "GNU LGPL", "GNU Lesser General Public"), "3.0"),
    "MIT": (("MIT",), ""),
    "MPL-2.0": (("MPL", "Mozilla Public"), "2.0"),
}

# Phrases that introduce a one-line notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)


def iter_known_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every built-in license text and notice variant."""
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for license_id, (names, version) in _LICENSE_NAMES.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for title in (
            title for name in names for title in _title_variants(name, version)
        ):
            yield from (
                (license_id, f"{prefix} the {title}") for prefix in _NOTICE_PREFIXES
            )
        if license_id in LICENSE_TEXTS:
            title = f"{names[0]} License"
            for heading in ("", title, f"The {title}", f"The {title} ({license_id})"):
                yield license_id, f"{heading}\n\n{LICENSE_TEXTS[license_id]}"


def _title_variants(name: str, version: str) -> list[str]:
    if not version:
        return [name, f"{name} License"]
    major = version.removesuffix(".0")
    version_labels = (
        version,
        f"v{major}",
        f"v{version}",
        f"version {major}",
        f"version {version}",
    )
    return [
        *(
            f"{name}{suffix} {label}"
            for suffix in ("", " License,")
            for label in version_labels
        ),
        f"{name} {version} License",
        f"{name} {version} International License",
    ]
