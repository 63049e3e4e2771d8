"""License templates that files are matched against, keyed by SPDX identifier.

These are the standard texts and notices that license stewards publish for general use, plus
common one-line references to them. Long licenses are identified by their title and notice.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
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

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{endorsement}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

BSD_2_CLAUSE = _BSD.format(endorsement="")
BSD_3_CLAUSE = _BSD.format(endorsement=_NO_ENDORSEMENT)

_APACHE = """{grant} under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

APACHE_NOTICE = _APACHE.format(grant="Licensed")
APACHE_FOUNDATION_NOTICE = _APACHE.format(
    grant="""Licensed to the Apache Software Foundation (ASF) under one or more contributor license
agreements. See the NOTICE file distributed with this work for additional information regarding
copyright ownership. The ASF licenses this file to you"""
)

MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details."""

# SPDX identifier -> (name, version, date in the license title).
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}

# Creative Commons short name -> full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_REFERENCE_TEMPLATES = (
    "{}",
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
)


def _format_references(*names: str) -> list[str]:
    return [
        template.format(name) for name in names for template in _REFERENCE_TEMPLATES
    ]


def build_standard_templates() -> dict[str, list[str]]:
    """Return the text variants of each license, most complete first."""
    templates = {
        "MIT": [MIT, *_format_references("the MIT License")],
        "ISC": [ISC, *_format_references("the ISC License")],
        "BSD-2-Clause": [BSD_2_CLAUSE, *_format_references("the BSD 2-Clause License")],
        "BSD-3-Clause": [BSD_3_CLAUSE, *_format_references("the BSD 3-Clause License")],
        "Apache-2.0": [
            APACHE_NOTICE,
            APACHE_FOUNDATION_NOTICE,
            "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
            *_format_references("the Apache License, Version 2.0"),
        ],
        "MPL-2.0": [
            MOZILLA_NOTICE,
            *_format_references("the Mozilla Public License Version 2.0"),
        ],
        "CC0-1.0": _format_references("CC0 1.0 Universal"),
        "Unlicense": [
            "This is free and unencumbered software released into the public domain."
        ],
    }
    for spdx_id, (name, version, date) in _GNU_LICENSES.items():
        notice = _GNU_NOTICE.format(name=name, version=version)
        templates[spdx_id] = [
            notice,
            notice.partition("\n\n")[0],
            f"{name} Version {version}, {date}",
            *_format_references(f"the {name}, version {version}"),
        ]
    for short_name, full_name in _CREATIVE_COMMONS.items():
        names = (
            f"CC {short_name} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        )
        templates[f"CC-{short_name}-4.0"] = _format_references(*names)
    for spdx_id, variants in templates.items():
        variants.append(f"SPDX-License-Identifier: {spdx_id}")
    return {**templates, ALL_RIGHTS_RESERVED: ["All rights reserved."]}
