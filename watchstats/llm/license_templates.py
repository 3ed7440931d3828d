"""Reference texts for common public licenses and license notices, by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One reference text for a license. Matching ignores case, punctuation and line breaks in `wording`.

    `opening` is an optional prefix of the text that identifies the license on its own. When it is set, a copy is still
    reported as a modified license even if the remainder was rewritten or omitted.
    """

    license: str
    wording: str
    opening: str = ""


# Full texts of the short licenses, excluding their copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_OPENING = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS."""

_ISC = f"""{_ISC_OPENING} IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_THIRD_CONDITION = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_2 = f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"
_BSD_3_OPENING = f"{_BSD_CONDITIONS} {_BSD_THIRD_CONDITION}"
_BSD_3 = f"{_BSD_3_OPENING} {_BSD_DISCLAIMER}"

_UNLICENSE_OPENING = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

_UNLICENSE = f"""{_UNLICENSE_OPENING} In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an
overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer
to <https://unlicense.org/>"""

_OPENINGS = {
    _ISC: _ISC_OPENING,
    _BSD_2: _BSD_CONDITIONS,
    _BSD_3: _BSD_3_OPENING,
    _UNLICENSE: _UNLICENSE_OPENING,
}

# Standard source file headers for the long licenses.
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_LICENSE_TEXTS = {
    "MIT": [_MIT, "under the MIT License"],
    "ISC": [_ISC, "under the ISC License"],
    "BSD-2-Clause": [_BSD_2, "BSD 2-Clause License"],
    "BSD-3-Clause": [_BSD_3, "BSD 3-Clause License"],
    "Unlicense": [_UNLICENSE],
    "Apache-2.0": [_APACHE_HEADER, "Apache License, Version 2.0"],
    "MPL-2.0": [_MOZILLA_HEADER, "Mozilla Public License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        spdx_id: [
            _GNU_HEADER.format(name=name, version=version),
            f"{name}, version {version}",
        ]
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-4.0": [f"Creative Commons {name} 4.0", f"under CC {code} 4.0"]
        for code, name in _CREATIVE_COMMONS.items()
    },
}

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, text, _OPENINGS.get(text, ""))
        for spdx_id, texts in _LICENSE_TEXTS.items()
        for text in texts
    ),
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_TEXTS
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)

# Substrings that flag a passage as a candidate for license matching.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "distribut",
    "commons",
    "cc by",
    "cc0",
)

# Words whose insertion or deletion changes which license applies, or negates it.
DISTINGUISHING_WORDS = frozenset(
    "not no non never only without lesser library affero nc nd sa noncommercial noderivatives sharealike".split()
)
