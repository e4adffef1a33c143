"""Text templates for common licenses and license notices, labeled with their SPDX identifiers.

Short licenses are included in full. Long licenses are matched by their opening text, which has the title and version.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a license. ``terms`` is the license category, which describes the permitted use."""

    license: str
    terms: str
    text: str


# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "reserved",
)

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

UNLICENSE_GRANT = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
"""

GFDL_HEADER = """
Permission is granted to copy, distribute and/or modify this document under the terms of the {name}, Version {version}
or any later version published by the Free Software Foundation
"""

ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software.
"""

VERBATIM_COPIES = """
Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.
"""

FSF_POSTAL_ADDRESS = "Free Software Foundation, Inc. 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
FSF_WEB_ADDRESS = "Free Software Foundation, Inc. <https://fsf.org/>"

GFDL_PREAMBLE = """
0. PREAMBLE The purpose of this License is to make a manual, textbook, or other functional and useful document "free" in
the sense of freedom: to assure everyone the effective freedom to copy and redistribute it, with or without modifying
it, either commercially or noncommercially.
"""

LIBRARY_PREAMBLE = """
Preamble The licenses for most software are designed to take away your freedom to share and change it. By contrast, the
GNU General Public Licenses are intended to guarantee your freedom to share and change free software--to make sure the
software is free for all its users.
"""

GNU_OPENINGS = {
    "GPL-1.0": f"""
        GNU GENERAL PUBLIC LICENSE Version 1, February 1989 Copyright (C) 1989 {FSF_POSTAL_ADDRESS} {VERBATIM_COPIES}
        Preamble The license agreements of most software companies try to keep users at the mercy of those companies.
        By contrast, our General Public License is intended to guarantee your freedom to share and change free
        software--to make sure the software is free for all its users.""",
    "GPL-2.0": f"""
        GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 {FSF_POSTAL_ADDRESS} {VERBATIM_COPIES}
        Preamble The licenses for most software are designed to take away your freedom to share and change it. By
        contrast, the GNU General Public License is intended to guarantee your freedom to share and change free
        software--to make sure the software is free for all its users.""",
    "GPL-3.0": f"""
        GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 {FSF_WEB_ADDRESS} {VERBATIM_COPIES}
        Preamble The GNU General Public License is a free, copyleft license for software and other kinds of works.""",
    "LGPL-2.0": f"""
        GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1991 {FSF_POSTAL_ADDRESS}
        {VERBATIM_COPIES} [This is the first released version of the library GPL. It is numbered 2 because it goes with
        version 2 of the ordinary GPL.] {LIBRARY_PREAMBLE}""",
    "LGPL-2.1": f"""
        GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 {FSF_POSTAL_ADDRESS}
        {VERBATIM_COPIES} [This is the first released version of the Lesser GPL. It also counts as the successor of the
        GNU Library Public License, version 2, hence the version number 2.1.] {LIBRARY_PREAMBLE}""",
    "LGPL-3.0": f"""
        GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 {FSF_WEB_ADDRESS}
        {VERBATIM_COPIES} This version of the GNU Lesser General Public License incorporates the terms and conditions of
        version 3 of the GNU General Public License, supplemented by the additional permissions listed below.""",
    "AGPL-3.0": f"""
        GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 {FSF_WEB_ADDRESS}
        {VERBATIM_COPIES} Preamble The GNU Affero General Public License is a free, copyleft license for software and
        other kinds of works, specifically designed to ensure cooperation with the community in the case of network
        server software.""",
    "GFDL-1.2": f"""
        GNU Free Documentation License Version 1.2, November 2002 Copyright (C) 2000,2001,2002 {FSF_POSTAL_ADDRESS}
        {VERBATIM_COPIES} {GFDL_PREAMBLE}""",
    "GFDL-1.3": f"""
        GNU Free Documentation License Version 1.3, 3 November 2008 Copyright (C) 2000, 2001, 2002, 2007, 2008
        {FSF_WEB_ADDRESS} {VERBATIM_COPIES} {GFDL_PREAMBLE}""",
    "MPL-1.1": """
        MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions. 1.0.1. "Commercial Use" means distribution or otherwise
        making the Covered Code available to a third party. 1.1. "Contributor" means each entity that creates or
        contributes to the creation of Modifications. 1.2. "Contributor Version" means the combination of the Original
        Code, prior Modifications used by a Contributor, and the Modifications made by that particular Contributor.""",
    "MPL-2.0": """
        Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that
        creates, contributes to the creation of, or owns Covered Software. 1.2. "Contributor Version" means the
        combination of the Contributions of others (if any) used by a Contributor and that particular Contributor's
        Contribution.""",
    "Apache-2.0": """
        TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. "License" shall mean the terms and
        conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.
        "Licensor" shall mean the copyright owner or entity authorized by the copyright owner that is granting the
        License. "Legal Entity" shall mean the union of the acting entity and all other entities that control, are
        controlled by, or are under common control with that entity.""",
    "Artistic-1.0": """
        Preamble The intent of this document is to state the conditions under which a Package may be copied, such that
        the Copyright Holder maintains some semblance of artistic control over the development of the package, while
        giving the users of the package the right to use and distribute the Package in a more-or-less customary
        fashion, plus the right to make reasonable modifications.""",
    "Artistic-2.0": """
        Preamble This license establishes the terms under which a given free software Package may be copied, modified,
        distributed, and/or redistributed. The intent is that the Copyright Holder maintains some artistic control over
        the development of that Package while still keeping the Package available as open source and free software.""",
    "BSL-1.0": """
        Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
        and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
        execute, and transmit the Software, and to prepare derivative works of the Software, and to permit
        third-parties to whom the Software is furnished to do so, all subject to the following:""",
    "CC0-1.0": """
        Statement of Purpose The laws of most jurisdictions throughout the world automatically confer exclusive
        Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an
        "owner") of an original work of authorship and/or a database (each, a "Work").""",
}

# Versioned license families: SPDX identifier prefix -> (name, category, versions).
GNU_FAMILIES = {
    "GPL": ("GNU General Public License", "copyleft", ("1.0", "2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", "copyleft", ("2.0", "2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", "copyleft", ("3.0",)),
    "GFDL": ("GNU Free Documentation License", "copyleft", ("1.1", "1.2", "1.3")),
    "MPL": ("Mozilla Public License", "copyleft", ("1.1", "2.0")),
    "EPL": ("Eclipse Public License", "copyleft", ("1.0", "2.0")),
    "CDDL": ("Common Development and Distribution License", "copyleft", ("1.0", "1.1")),
    "Apache": ("Apache License", "permissive", ("1.1", "2.0")),
    "Artistic": ("Artistic License", "permissive", ("1.0", "2.0")),
    "BSL": ("Boost Software License", "permissive", ("1.0",)),
    "CC0": ("CC0", "public_domain", ("1.0",)),
}

# Families with an unambiguous abbreviation, mapped to their standard file header.
GNU_HEADERS = {
    "GPL": GNU_HEADER,
    "LGPL": GNU_HEADER,
    "AGPL": GNU_HEADER,
    "GFDL": GFDL_HEADER,
}

CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "no_derivatives"),
    "BY-NC": ("Attribution-NonCommercial", "noncommercial"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "noncommercial"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "noncommercial"),
}

# Notice templates contain little more than the license name. If they included a prefix such as "This work is
# licensed under the", that boilerplate alone would nearly reach the match threshold.
SINGLE_TEMPLATES = (
    LicenseTemplate("MIT", "permissive", MIT),
    LicenseTemplate("MIT", "permissive", "MIT License"),
    LicenseTemplate("ISC", "permissive", ISC),
    LicenseTemplate("ISC", "permissive", "ISC License"),
    LicenseTemplate("BSD-2-Clause", "permissive", BSD_CONDITIONS + BSD_DISCLAIMER),
    LicenseTemplate("BSD-2-Clause", "permissive", "BSD 2-Clause"),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER
    ),
    LicenseTemplate("BSD-3-Clause", "permissive", "BSD 3-Clause"),
    LicenseTemplate("Zlib", "permissive", ZLIB),
    LicenseTemplate("Apache-2.0", "permissive", APACHE_HEADER),
    LicenseTemplate("Apache-2.0", "permissive", "Apache 2.0 License"),
    LicenseTemplate("MPL-2.0", "copyleft", MOZILLA_HEADER),
    LicenseTemplate(
        "LGPL-2.0",
        "copyleft",
        GNU_HEADER.format(name="GNU Library General Public License", version="2"),
    ),
    LicenseTemplate(
        "LGPL-2.0", "copyleft", "GNU Library General Public License, version 2"
    ),
    LicenseTemplate("Unlicense", "public_domain", UNLICENSE_GRANT),
)

ALL_RIGHTS_RESERVED = LicenseTemplate(
    "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved"
)

# Formats used to declare a license identifier in package metadata and source files.
TAG_FORMATS = ("License: {}", "SPDX-License-Identifier: {}")

# Word variants mapped to the canonical form used for matching.
SPELLING_NORMALIZATIONS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "noderivs": "noderivatives",
    "owner": "holder",
    "https": "http",
}


def _generate_license_templates() -> Iterator[LicenseTemplate]:
    yield from SINGLE_TEMPLATES
    for family, (name, category, versions) in GNU_FAMILIES.items():
        for version in versions:
            spdx_id = f"{family}-{version}"
            texts = [f"{name}, version {version}", GNU_OPENINGS.get(spdx_id)]
            if family in GNU_HEADERS:
                texts += [
                    spdx_id,
                    GNU_HEADERS[family].format(name=name, version=version),
                ]
            yield from (
                LicenseTemplate(spdx_id, category, text) for text in texts if text
            )
    for (code, (name, category)), version in product(
        CREATIVE_COMMONS.items(), CREATIVE_COMMONS_VERSIONS
    ):
        for text in (f"CC {code} {version}", f"Creative Commons {name} {version}"):
            yield LicenseTemplate(f"CC-{code}-{version}", category, text)


def _generate_tag_templates() -> Iterator[LicenseTemplate]:
    for spdx_id, category in {
        template.license: template.terms for template in _generate_license_templates()
    }.items():
        yield from (
            LicenseTemplate(spdx_id, category, tag_format.format(spdx_id))
            for tag_format in TAG_FORMATS
        )


TEMPLATES = (
    *_generate_license_templates(),
    *_generate_tag_templates(),
    ALL_RIGHTS_RESERVED,
)
