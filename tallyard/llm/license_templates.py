"""Templates for the names, standard notices and full texts of well-known public licenses.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text and can be nested.
``<<var;name="holder";words="1-10">>`` matches any one to ten words. The markup follows the SPDX
license template syntax, with word count ranges in place of regular expressions.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A named text pattern whose matches are tagged with a license ``label``."""

    name: str
    label: str
    markup: str


MENTION_TEMPLATES = (
    LicenseTemplate("gpl-mention", "gpl", "GNU General Public License"),
    LicenseTemplate("apache-mention", "apache", "Apache License"),
    LicenseTemplate("cc-by-mention", "cc-by", "CC BY"),
    LicenseTemplate("mit-mention", "mit", "MIT License"),
)

_COPYRIGHT = (
    '<<beginOptional>> Copyright <<var;name="holder";words="1-30">> <<endOptional>>'
)

_MIT = f"""
    <<beginOptional>> MIT License <<endOptional>> {_COPYRIGHT}
    Permission is hereby granted, free of charge, to any person obtaining a copy of
    <<var;name="work";words="1-12">> (the "Software"), to deal in the Software without restriction,
    including without limitation the rights to use, copy, modify, merge, publish, distribute,
    sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
    furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice
    <<beginOptional>> (including the next paragraph) <<endOptional>>
    shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL <<var;name="holder";words="1-12">> BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""
    <<beginOptional>> ISC License <<endOptional>> {_COPYRIGHT}
    Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software
    for any purpose with or without fee is hereby granted, provided that the above copyright notice
    and this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name="holder";words="1-12">> DISCLAIMS ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN
    NO EVENT SHALL <<var;name="holder";words="1-12">> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
    OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
    WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
    CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""
    {_COPYRIGHT}
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <<var;name="bullet";words="0-1">> Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer.
    <<var;name="bullet";words="0-1">> Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """
    <<var;name="bullet";words="0-1">> Neither the name of <<var;name="holder";words="1-12">> nor the
    names of its contributors may be used to endorse or promote products derived from this software
    without specific prior written permission."""

_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY <<var;name="holder";words="1-12">> "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
    <<var;name="holder";words="1-12">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
    ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
    OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

_APACHE_2 = """
    <<beginOptional>> Licensed under the <<endOptional>>
    Apache License, <<beginOptional>> Version <<endOptional>> 2.0
    <<beginOptional>>
    (the "License"); you may not use this file except in compliance with the License. You may obtain
    a copy of the License at <<var;name="address";words="1-12">> Unless required by applicable law
    or agreed to in writing, software distributed under the License is distributed on an "AS IS"
    BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
    for the specific language governing permissions and limitations under the License.
    <<endOptional>>"""

_MPL_2 = """
    This Source Code Form is subject to the terms of the Mozilla Public License,
    <<var;name="version";words="0-1">> 2.0.
    <<beginOptional>>
    If a copy of the MPL was not distributed with this file, You can obtain one at
    <<endOptional>>"""

_GNU_NOTICE = """
    <<beginOptional>>
    is free software: you can redistribute it and/or modify it under the terms of the
    <<endOptional>>
    GNU {family} General Public License
    <<beginOptional>> as published by the Free Software Foundation, <<endOptional>>
    <<beginOptional>> either <<endOptional>> version {version}
    <<beginOptional>> of the License,
    <<beginOptional>> or (at your option) any later version. <<endOptional>>
    <<endOptional>>"""
_GNU_LICENSES = (
    ("gpl-2.0", "", "2"),
    ("gpl-3.0", "", "3"),
    ("lgpl-2.1", "Lesser", "2.1"),
    ("lgpl-3.0", "Lesser", "3"),
    ("agpl-3.0", "Affero", "3"),
)

_CC_NOTICE = """
    <<beginOptional>> Licensed under <<var;name="article";words="0-1">> <<endOptional>> {license}"""
_CC_LICENSES = [
    f"cc-{terms}-{version}"
    for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
    for version in ("3.0", "4.0")
] + ["cc0-1.0"]

TEMPLATES = (
    *MENTION_TEMPLATES,
    LicenseTemplate("mit-text", "mit", _MIT),
    LicenseTemplate("isc-text", "isc", _ISC),
    LicenseTemplate("bsd-2-text", "bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    LicenseTemplate(
        "bsd-3-text",
        "bsd-3-clause",
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    LicenseTemplate("apache-2.0-notice", "apache-2.0", _APACHE_2),
    LicenseTemplate("mpl-2.0-notice", "mpl-2.0", _MPL_2),
    LicenseTemplate(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        LicenseTemplate(
            f"{label}-notice", label, _GNU_NOTICE.format(family=family, version=version)
        )
        for label, family, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(f"{name}-notice", name, _CC_NOTICE.format(license=name))
        for name in _CC_LICENSES
    ),
)
