"""Public licence texts and notices in full, by their SPDX names.

Long texts are files in ``licence_files``, named by their SPDX names.
"""

import re
from importlib.resources import files

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

BSD_TERMS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.
"""

BSD_NAME_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""

BSD_UNIVERSITY = (BSD_TERMS + BSD_NAME_CLAUSE + BSD_DISCLAIMER).replace(
    "the copyright holder nor the names", "the University nor the names"
).replace("THE COPYRIGHT HOLDERS AND", "THE REGENTS AND").replace("THE COPYRIGHT HOLDER OR", "THE REGENTS OR")

MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_NOTICE = """This {work} is free software; you can redistribute it and/or modify it
under the terms of the GNU {kind} as published by the Free Software Foundation"""

#: How the GNU notice goes on, by the ending of the SPDX name.
GNU_VERSIONS = {
    "or-later": ["; either version {v} of the License, or (at your option) any later version."],
    "only": ["; version {v} of the License.", "; version {v}.", ", version {v}.", "; version {v} of the License only."],
}

#: GNU licences: start of the SPDX name, name in full, versions.
GNU = [
    ("GPL", "General Public License", ["1", "2", "3"]),
    ("LGPL", "Lesser General Public License", ["2.1", "3"]),
    ("LGPL", "Library General Public License", ["2"]),
    ("AGPL", "Affero General Public License", ["3"]),
]

#: What one-line notices call a licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}
for _short, _long in [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version, _area in [("3.0", "Unported"), ("4.0", "International")]:
        _full = f"Creative Commons {_long} {_version}"
        NAMES[f"CC-{_short}-{_version}"] = [
            f"CC {_short} {_version}", _full, f"{_full} License", f"{_full} {_area}", f"{_full} {_area} License"
        ]
for _start, _kind, _versions in GNU:
    for _v in _versions:
        _spdx = f"{_start}-{_v if '.' in _v else _v + '.0'}"
        _names = [f"GNU {_kind}, version {_v}", f"GNU {_kind} v{_v}", f"GNU {_start} v{_v}", f"GNU {_start}, version {_v}", f"{_start}v{_v}", f"{_start} v{_v}", f"{_start}-{_v}"]
        if "." not in _v:
            _names += [f"{name}.0" for name in _names]
        NAMES[f"{_spdx}-only"] = _names + [f"{name} only" for name in _names]
        NAMES[f"{_spdx}-or-later"] = [
            name + later for name in _names for later in (" or later", " or any later version", " or (at your option) any later version", "+")
        ]

#: What one-line notices begin with.
LEADS = [
    start + under
    for start in (
        "Licensed", "Released", "Distributed", "Available", "This work is licensed", "This project is licensed",
        "This software is licensed", "This program is licensed", "This file is licensed", "This code is licensed",
        "This work is released", "This project is released", "This software is released",
    )
    for under in (" under ", " under the ", " under the terms of the ")
]


def _gnu_notices() -> list[tuple[str, str]]:
    return [
        (f"{start}-{v if '.' in v else v + '.0'}-{ending}", GNU_NOTICE.format(work=work, kind=kind) + text.format(v=v))
        for start, kind, versions in GNU
        for v in versions
        for ending, texts in GNU_VERSIONS.items()
        for text in texts
        for work in ("program", "library", "software", "file", "package")
    ]


def _long_texts() -> list[tuple[str, str]]:
    folder = files("ratinglab.llm") / "licence_files"
    return [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in folder.iterdir() if file.name.endswith(".txt")]


def _without_numbers(text: str) -> str:
    return re.sub(r"(?m)^\d\. ", "", text)


#: Pairs of SPDX name and text. A text is a whole licence or a notice that names one.
KNOWN = [
    ("MIT", MIT),
    ("MIT", "MIT License\n\n" + MIT),
    ("MIT", "The MIT License (MIT)\n\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("ISC", "ISC License\n\n" + ISC),
    ("BSD-2-Clause", BSD_TERMS + BSD_DISCLAIMER),
    ("BSD-2-Clause", _without_numbers(BSD_TERMS + BSD_DISCLAIMER)),
    ("BSD-3-Clause", BSD_TERMS + BSD_NAME_CLAUSE + BSD_DISCLAIMER),
    ("BSD-3-Clause", _without_numbers(BSD_TERMS + BSD_NAME_CLAUSE + BSD_DISCLAIMER)),
    ("BSD-3-Clause", BSD_UNIVERSITY),
    ("Apache-2.0", APACHE_NOTICE),
    ("MPL-2.0", MPL_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]
KNOWN += _long_texts() + _gnu_notices()
KNOWN += [(licence, lead + name) for licence, names in NAMES.items() for name in names for lead in LEADS]
