"""Built-in license catalogue: texts of short licenses and headers, one-line notices and digests of long licenses."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from termwatch.llm.execution import literal_table

# License categories, ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Maps each SPDX identifier to its category, followed by the aliases used in license notices.
_LICENSES = {
    "0BSD": ("permissive", "Zero-Clause BSD"),
    "AGPL-3.0": (
        "copyleft",
        "GNU Affero General Public License, version 3",
        "GNU AGPLv3",
        "AGPLv3",
    ),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License, version 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, version 1.3"),
    "GPL-2.0": (
        "copyleft",
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ),
    "ISC": ("permissive",),
    "LGPL-2.1": (
        "copyleft",
        "GNU Lesser General Public License, version 2.1",
        "LGPLv2.1",
    ),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3", "LGPLv3"),
    "LicenseRef-All-Rights-Reserved": ("proprietary",),
    "MIT": ("permissive",),
    "MPL-1.1": (
        "copyleft",
        "Mozilla Public License, version 1.1",
        "Mozilla Public License 1.1",
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
    ),
    "Unlicense": ("public_domain",),
}

# Phrases that introduce a one-line license notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "License:",
)

# Standard license and header texts, without their titles and copyright lines.
_MIT = """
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
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER_INTRO = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
"""
_APACHE_HEADER_BODY = """
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_LICENSE_TEXTS = (
    ("0BSD", _ISC_GRANT + _ISC_DISCLAIMER),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General", 3)),
    ("Apache-2.0", _APACHE_HEADER_INTRO),
    ("Apache-2.0", _APACHE_HEADER_INTRO + _APACHE_HEADER_BODY),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_THIRD_CONDITION + _BSD_DISCLAIMER),
    ("GPL-2.0", _GNU_HEADER.format("General", 2)),
    ("GPL-3.0", _GNU_HEADER.format("General", 3)),
    ("ISC", _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General", 3)),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", _MIT),
    ("MPL-2.0", _MPL_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# Canonical digests of long licenses, as shipped by Debian in /usr/share/common-licenses. Where a license has a second
# digest, it covers the text up to "END OF TERMS AND CONDITIONS", without the appendix on how to apply the license.
_FULL_TEXT_DIGESTS = (
    ("Apache-2.0", "9933ef71419e3300b420750a0db0df3e039a8a615a311b1c6ae6fa93ea8583e3"),
    ("Apache-2.0", "e0ff3ddab972fb7fdc1744bf9521f9268c9632e79150fa74c2c43b108f8722b5"),
    ("CC0-1.0", "b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a"),
    ("GFDL-1.2", "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663"),
    ("GFDL-1.3", "01ec3873ddc8f40c2b3117d3ffe2de0cab035e8aaaa7c2313b9227e86969239b"),
    ("GPL-2.0", "f1a158bcae1cb1ae1aac9fc2747d7a66bd63a4c9b523f323ece91ef501704e35"),
    ("GPL-2.0", "528c6729e129b7ce726bb93f4fddc869b6e8c37e7017441cb6827d1a4985160f"),
    ("GPL-3.0", "dd9a68db066ec99799a081f5ed4b12f40d0c01c19f5d7e220bf37856f13fb631"),
    ("GPL-3.0", "c8cf72524950260bb44abb05578abf47682df215e66cd13fe8e31bbbcb289df7"),
    ("LGPL-2.1", "e5e2e5cd67ccf54320313a1f389251935ab848290e99caef0d9cb3a996791685"),
    ("LGPL-2.1", "f1a17f49391f81a345d7b732a3fd42883522eabdf4d27701a0baf4ff968cda76"),
    ("LGPL-3.0", "b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59"),
    ("MPL-1.1", "a2ec43d59b5e9198586ac168d325661de3404de08d0c5fbf24ed971fafef4a80"),
    ("MPL-2.0", "12e2f9723a39c7068d62673ab4fc24de1dd4bde44c56e64712b2eb6710130e15"),
)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, with one row of `license_id`, `category` and `text` per license text variant."""
    records = (
        {"license_id": spdx_id, "category": _LICENSES[spdx_id][0], "text": text}
        for spdx_id, text in _iter_license_texts()
    )
    return literal_table(
        spark, records, "license_id string, category string, text string"
    )


def known_digests(spark: SparkSession) -> DataFrame:
    """Return the `license_id`, `category` and canonical `digest` of licenses too long to embed in this module."""
    records = (
        {"license_id": spdx_id, "category": _LICENSES[spdx_id][0], "digest": digest}
        for spdx_id, digest in _FULL_TEXT_DIGESTS
    )
    return literal_table(
        spark, records, "license_id string, category string, digest string"
    )


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    for spdx_id, text in _LICENSE_TEXTS:
        for title in (
            "",
            f"{spdx_id} License",
            f"The {spdx_id} License",
            f"The {spdx_id} License ({spdx_id})",
        ):
            yield spdx_id, f"{title}\n{text}"
    for spdx_id, (_, *aliases) in _LICENSES.items():
        for suffix in ("", "-only", "-or-later") if "GPL" in spdx_id else ("",):
            yield spdx_id, f"SPDX-License-Identifier: {spdx_id}{suffix}"
        for notice_parts in product(
            _NOTICE_PREFIXES, ("", "the", "a"), (spdx_id, *aliases), ("", "License")
        ):
            yield spdx_id, " ".join(filter(None, notice_parts))
