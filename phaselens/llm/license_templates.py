"""Text templates for common licenses and license notices, labelled with their SPDX identifiers."""

from itertools import chain, product, starmap
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. A match must include all `required` keywords, which identify the license."""

    license: str
    text: str
    required: str = ""


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_ADVERTISING = """
All advertising materials mentioning features or use of this software must display the following acknowledgement: This
product includes software developed by the organization.
"""

_BSD_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""

# Creative Commons license conditions, keyed by abbreviation.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Maps each Creative Commons version to the name of its jurisdiction-neutral edition.
_CC_EDITIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Maps each GNU license identifier to its license type and version.
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}


def _build_gnu_templates(
    identifier: str, kind: str, version: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    required = f"GNU {kind} {version}"
    notice = f"Licensed under the GNU {kind} Public License, version {version}"
    return (
        LicenseTemplate(f"{identifier}-only", notice, required),
        LicenseTemplate(
            f"{identifier}-or-later",
            _GNU_HEADER.format(kind=kind, version=version),
            f"{required} later",
        ),
    )


def _build_cc_templates(
    conditions: str, version: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    identifier = f"CC-{conditions}-{version}"
    full_name = "-".join(map(_CC_CONDITIONS.get, conditions.split("-")))
    if version < "4.0":
        full_name = full_name.replace("NoDerivatives", "NoDerivs")
    notice = f"Licensed under a Creative Commons {full_name} {version} {_CC_EDITIONS[version]} License"
    short_version = version.removesuffix(".0")
    return (
        LicenseTemplate(
            identifier,
            f"Licensed under CC {conditions} {version}",
            f"CC {conditions} {short_version}",
        ),
        LicenseTemplate(identifier, notice, f"{full_name} {short_version}"),
    )


def _build_spdx_template(identifier: str) -> LicenseTemplate:
    """Build a template for the one-line SPDX tag that source files use in place of a notice."""
    return LicenseTemplate(
        identifier, f"SPDX-License-Identifier: {identifier}", f"SPDX {identifier}"
    )


_NOTICE_TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "Released under the MIT License", "MIT"),
    LicenseTemplate("ISC", _ISC, "fee"),
    LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS),
    LicenseTemplate(
        "BSD-3-Clause", f"{_BSD_CONDITIONS} 3. {_BSD_ENDORSEMENT}", "endorse"
    ),
    LicenseTemplate(
        "BSD-4-Clause",
        f"{_BSD_CONDITIONS} 3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT}",
        "advertising endorse",
    ),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER, "Apache"),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER, "Mozilla"),
    LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered"),
    *chain.from_iterable(
        _build_gnu_templates(identifier, *spec)
        for identifier, spec in _GNU_LICENSES.items()
    ),
    *chain.from_iterable(
        starmap(_build_cc_templates, product(_CC_COMBINATIONS, _CC_EDITIONS))
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
)

TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *map(
        _build_spdx_template,
        dict.fromkeys(template.license for template in _NOTICE_TEMPLATES),
    ),
    # Legacy SPDX tags for GNU licenses omit the "-only" or "-or-later" suffix.
    *map(_build_spdx_template, _GNU_LICENSES),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
