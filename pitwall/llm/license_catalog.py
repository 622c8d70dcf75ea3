"""Catalog of detectable licenses: names, standard notices and short license texts in template markup.

Templates use the wording prescribed by each license's publisher. Labels follow SPDX identifiers where
the text specifies a version.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A template that identifies a license, with a match strength from 0 to 1."""

    label: str
    strength: float
    markup: str


# Match strengths: a name may be only a mention, a notice applies the license, and the full text is conclusive.
# Matching only the opening of a text scores as a notice, since the rest may be missing or modified.
NAME, NOTICE, FULL_TEXT = 0.5, 0.8, 1.0


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="choice";match="{"|".join(alternatives)}">>'


def _wildcard(min_length: int, max_length: int) -> str:
    return f'<<var;name="free";match=".{{{min_length},{max_length}}}">>'


_LICENSE = _one_of("license", "licence")
_TERMS = _optional(f"the terms {_optional('and conditions')} of")
_UNDER = f"{_one_of('licensed', 'licenced', 'released', 'distributed', 'published', 'available')} under"
_UNDER_THE = f"{_UNDER} {_TERMS} {_optional(_one_of('the', 'a', 'an'))}"
_BULLET = _wildcard(0, 1)
_COPYRIGHT_HOLDER = _wildcard(1, 12)
_SOFTWARE = _one_of("software", "materials", "work")

NAME_TEMPLATES = (
    LicenseTemplate("gpl", NAME, "GNU General Public License"),
    LicenseTemplate("apache", NAME, "Apache License"),
    LicenseTemplate("cc-by", NAME, "CC BY"),
    LicenseTemplate("mit", NAME, "MIT License"),
)

_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    {_optional("/or")} associated documentation files (the "{_SOFTWARE}"), to deal in the {_SOFTWARE} without
    restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
    sublicense, and/or sell copies of the {_SOFTWARE}, and to permit persons to whom the {_SOFTWARE}
    {_one_of("is", "are")} furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice {_optional("(including the next paragraph)")}
    shall be included in all copies or substantial portions of the {_SOFTWARE}.
    THE {_SOFTWARE} {_one_of("IS", "ARE")} PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
    IN CONNECTION WITH THE {_SOFTWARE} OR THE USE OR OTHER DEALINGS IN THE {_SOFTWARE}."""

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_NO_ENDORSEMENT = f"""
    {_BULLET} Neither the name of {_COPYRIGHT_HOLDER} nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {_COPYRIGHT_HOLDER} "AS IS" AND ANY {_one_of("EXPRESS", "EXPRESSED")} OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED."""
_BSD_2_OPENING = _BSD_CONDITIONS + _BSD_DISCLAIMER
_BSD_3_OPENING = _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER
_BSD_ENDING = f"""
    IN NO EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
    USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
    CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
    OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_OPENING = f"""
    Permission to use, copy, modify, and {_optional("/or")} distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission notice appear
    in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_COPYRIGHT_HOLDER} {_one_of("DISCLAIMS", "DISCLAIM")} ALL
    WARRANTIES WITH REGARD TO THIS SOFTWARE"""
_ISC_ENDING = f"""
    INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR
    ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
    USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT
    OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_APACHE_HEADER_OPENING = f"""
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use {_wildcard(1, 4)} except in
    compliance with the License. You may obtain a copy of the License {_wildcard(1, 16)} Unless required by
    applicable law or agreed to in writing, software distributed under the License is distributed on an
    "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
_APACHE_HEADER_ENDING = """
    See the License for the specific language governing permissions and limitations under the License."""

_UNLICENSE_OPENING = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
    publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
    binary, for any purpose, commercial or non-commercial, and by any means."""
_UNLICENSE_ENDING = f"""
    In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and
    all copyright interest in the software to the public domain. We make this dedication for the benefit of
    the public at large and to the detriment of our heirs and successors. We intend this dedication to be an
    overt act of relinquishment in perpetuity of all present and future rights to this software under
    copyright law.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
    IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
    {_optional(f"For more information, please refer to {_one_of('http', 'https')}://unlicense.org/")}"""

# GNU license families as (label, name qualifier, versions).
_GNU_FAMILIES = (
    ("gpl", "", ("2.0", "3.0")),
    ("lgpl", "Lesser", ("2.1", "3.0")),
    ("agpl", "Affero", ("3.0",)),
)
# Creative Commons conditions beyond attribution, and their valid combinations.
_CC_CONDITIONS = {
    "nc": _one_of("NonCommercial", "Non-Commercial"),
    "nd": _one_of("NoDerivatives", "NoDerivs", "No Derivatives"),
    "sa": _one_of("ShareAlike", "Share Alike"),
}
_CC_VARIANTS = ("sa", "nd", "nc", "nc-sa", "nc-nd")


def _version(version: str) -> str:
    short = version.removesuffix(".0")
    return _one_of(
        *(
            f"{prefix}{form}"
            for prefix in ("version ", "v ", "v", "")
            for form in (version, short)
        )
    )


def _build_text_templates(
    label: str, opening: str, ending: str
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(label, NOTICE, opening),
        LicenseTemplate(label, FULL_TEXT, opening + ending),
    ]


def _build_gnu_templates() -> list[LicenseTemplate]:
    templates = []
    for family, qualifier, versions in _GNU_FAMILIES:
        name = f"GNU {qualifier} General Public {_LICENSE}"
        publisher = _optional(
            f"as published by the Free Software Foundation {_optional('either')}"
        )
        templates += [LicenseTemplate(family, NAME, name)] if qualifier else []
        templates += [
            LicenseTemplate(
                f"{family}-{v}", NOTICE, f"{name} {publisher} {_version(v)}"
            )
            for v in versions
        ]
    return templates


def _build_creative_commons_templates() -> list[LicenseTemplate]:
    templates = [
        LicenseTemplate(
            "cc-by",
            NOTICE,
            f"Creative Commons Attribution {_one_of('2.0', '3.0', '4.0')}",
        )
    ]
    for variant in _CC_VARIANTS:
        long_form = " ".join(
            _CC_CONDITIONS[condition] for condition in variant.split("-")
        )
        for markup in (f"CC BY {variant}", f"Creative Commons Attribution {long_form}"):
            templates.append(LicenseTemplate(f"cc-by-{variant}", NOTICE, markup))
    return templates


_NOTICES_AND_TEXTS = (
    LicenseTemplate("mit", NOTICE, f"{_UNDER_THE} MIT {_LICENSE}"),
    LicenseTemplate("mit", FULL_TEXT, _MIT),
    LicenseTemplate(
        "apache-2.0",
        NOTICE,
        f"Apache {_optional('Software')} {_LICENSE} {_version('2.0')}",
    ),
    *_build_text_templates("apache-2.0", _APACHE_HEADER_OPENING, _APACHE_HEADER_ENDING),
    *_build_text_templates("bsd-2-clause", _BSD_2_OPENING, _BSD_ENDING),
    *_build_text_templates("bsd-3-clause", _BSD_3_OPENING, _BSD_ENDING),
    *_build_text_templates("isc", _ISC_OPENING, _ISC_ENDING),
    LicenseTemplate("mpl-2.0", NOTICE, f"Mozilla Public {_LICENSE} {_version('2.0')}"),
    *_build_text_templates("unlicense", _UNLICENSE_OPENING, _UNLICENSE_ENDING),
    LicenseTemplate("cc0-1.0", NOTICE, "CC0 1.0"),
    *_build_gnu_templates(),
    *_build_creative_commons_templates(),
)

CATALOG = (
    *NAME_TEMPLATES,
    *_NOTICES_AND_TEXTS,
    *(
        LicenseTemplate(label, NOTICE, f"SPDX-License-Identifier: {label}")
        for label in sorted(
            {
                template.label
                for template in _NOTICES_AND_TEXTS
                if template.strength > NAME
            }
        )
    ),
    LicenseTemplate("all-rights-reserved", NAME, "All rights reserved"),
)
