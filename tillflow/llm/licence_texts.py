"""Built-in licence definitions: standard texts, headers and one-line notices."""

# Standard texts of short licences and their optional titles, keyed by SPDX identifier.
_PERMISSION_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so"""
_CONDITION_MIT = """, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software"""
_DISCLAIMER_MIT = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_PERMISSION_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_CONDITION_ISC = ", provided that the above copyright notice and this permission notice appear in all copies"
_DISCLAIMER_ISC = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_PERMISSION_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_ENDORSEMENT_BSD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_DISCLAIMER_BSD = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution."""

_TEXTS = {
    "MIT": (
        ["MIT License", "The MIT License (MIT)"],
        f"{_PERMISSION_MIT}{_CONDITION_MIT}.\n\n{_DISCLAIMER_MIT}",
    ),
    "MIT-0": (["MIT No Attribution"], f"{_PERMISSION_MIT}.\n\n{_DISCLAIMER_MIT}"),
    "ISC": (
        ["ISC License", "The ISC License"],
        f"{_PERMISSION_ISC}{_CONDITION_ISC}.\n\n{_DISCLAIMER_ISC}",
    ),
    "0BSD": (["BSD Zero Clause License"], f"{_PERMISSION_ISC}.\n\n{_DISCLAIMER_ISC}"),
    "BSD-2-Clause": (
        ["BSD 2-Clause License"],
        f"{_PERMISSION_BSD}\n\n{_DISCLAIMER_BSD}",
    ),
    "BSD-3-Clause": (
        ["BSD 3-Clause License"],
        f"{_PERMISSION_BSD}\n\n{_ENDORSEMENT_BSD}\n\n{_DISCLAIMER_BSD}",
    ),
    "Zlib": (["zlib License"], _ZLIB),
}

# First paragraph of the standard header for each long licence.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""
_HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0-or-later": _GNU_HEADER.format("General", 2),
    "GPL-3.0-or-later": _GNU_HEADER.format("General", 3),
    "LGPL-3.0-or-later": _GNU_HEADER.format("Lesser General", 3),
    "AGPL-3.0-or-later": _GNU_HEADER.format("Affero General", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-all-rights-reserved": "All rights reserved.",
}

# Components of one-line notices: the opening words, and each licence's full name.
_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
    "Text is",
]
_VERBS = ["licensed", "released", "distributed", "published", "available"]
_NAMES = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "Apache-2.0": "Apache License, Version 2.0",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "GPL-2.0-only": "GNU General Public License, version 2",
    "GPL-3.0-only": "GNU General Public License, version 3",
    "LGPL-3.0-only": "GNU Lesser General Public License, version 3",
    "AGPL-3.0-only": "GNU Affero General Public License, version 3",
    "CC0-1.0": "CC0 1.0 Universal",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-ND-4.0": "Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-NC-SA-4.0": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "CC-BY-NC-ND-4.0": "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
}


def known_licence_texts() -> list[tuple[str, str]]:
    """Return ``(identifier, text)`` pairs for every variant of the built-in licences."""
    full_texts = [
        (licence, f"{title}\n\n{rights_notice}\n\n{text}")
        for licence, (titles, text) in _TEXTS.items()
        for title in ["", *titles]
        for rights_notice in ["", "All rights reserved."]
    ]
    # Skip BSD-2-Clause and BSD-3-Clause, whose shared first paragraph cannot distinguish them.
    openings = [
        (licence, text.split("\n\n")[0])
        for licence, (_, text) in _TEXTS.items()
        if "Clause" not in licence
    ]
    notices = [
        (licence, f"{subject} {verb} under {alias}.")
        for licence, name in _NAMES.items()
        for alias in [licence, name, f"the {name}", f"a {name}"]
        for subject in _SUBJECTS
        for verb in _VERBS
    ]
    tags = [
        (licence, f"SPDX-License-Identifier: {licence}")
        for licence in _TEXTS | _HEADERS | _NAMES
    ]
    return [*full_texts, *openings, *_HEADERS.items(), *notices, *tags]
