"""A built-in catalogue of common licences and standard notices. Use `read_license_catalog` to load others."""

from __future__ import annotations

from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barloom.llm.licenses import CATALOG_SCHEMA, build_license_catalog

# The published licence texts, without titles or copyright lines.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

TEXTS = {
    "Apache-2.0": APACHE_HEADER,
    "BSD-2-Clause": f"{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{BSD_CONDITIONS}\n\n{BSD_ENDORSEMENT}\n\n{BSD_DISCLAIMER}",
    "GPL-2.0-or-later": GPL_HEADER.format(2),
    "GPL-3.0-or-later": GPL_HEADER.format(3),
    "ISC": ISC,
    "MIT": MIT,
    "MPL-2.0": MPL_HEADER,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

OLDER_WORDINGS = {"ISC": ISC.replace("and/or", "and")}

# Catalogue rows for long licences, precomputed with `build_license_catalog` from the texts shipped by Debian. A second
# row for the same licence ends at "END OF TERMS AND CONDITIONS", because the appendix that follows is often omitted.
LONG_TEXTS = [
    (
        "Apache-2.0",
        "apachelicensever",
        8275,
        "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
    ),
    (
        "Apache-2.0",
        "apachelicensever",
        7430,
        "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a",
    ),
    (
        "Artistic-1.0-Perl",
        "theartisticlicen",
        4832,
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    (
        "CC0-1.0",
        "creativecommonsl",
        5588,
        "c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572",
    ),
    (
        "GFDL-1.2",
        "gnufreedocumenta",
        16237,
        "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    ),
    (
        "GFDL-1.3",
        "gnufreedocumenta",
        18252,
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    ),
    (
        "GPL-2.0",
        "gnugeneralpublic",
        14118,
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    ),
    (
        "GPL-2.0",
        "gnugeneralpublic",
        11957,
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ),
    (
        "GPL-3.0",
        "gnugeneralpublic",
        27677,
        "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
    ),
    (
        "GPL-3.0",
        "gnugeneralpublic",
        25684,
        "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0",
    ),
    (
        "LGPL-2.1",
        "gnulessergeneral",
        20780,
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    ),
    (
        "LGPL-2.1",
        "gnulessergeneral",
        19266,
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    (
        "LGPL-3.0",
        "gnulessergeneral",
        5854,
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    (
        "MPL-1.1",
        "mozillapubliclic",
        18631,
        "153e1672c58e64c97d8f31503b21f70d5a17d9f8836faf583a40e8532d3c0487",
    ),
    (
        "MPL-2.0",
        "mozillapubliclic",
        11897,
        "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723",
    ),
]

# Aliases used for each licence in titles and one-line notices, in addition to its SPDX id.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL v3"],
    "ISC": [],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
}

_NOTICE_SUBJECTS = (
    "",
    "This work is ",
    "This project is ",
    "This software is ",
    "This file is ",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")
_NOTICE_ARTICLES = ("", "a ", "the ", "the terms of the ")


def build_short_license_texts() -> list[tuple[str, str]]:
    """Return (id, text) pairs for each short licence, with and without titles, and each alias's standard notices."""
    rows = [*TEXTS.items(), *OLDER_WORDINGS.items()]
    prefixes = [
        "{}{} under {}".format(*parts)
        for parts in product(_NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES)
    ]
    for license_id, aliases in NAMES.items():
        names = [license_id, f"{license_id} License", *aliases]
        rows.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        rows += [(license_id, prefix + name) for prefix in prefixes for name in names]
        if license_id in TEXTS:
            rows += [
                (license_id, f"{article}{name}\n\n{TEXTS[license_id]}")
                for article in ("", "The ")
                for name in names
            ]
    return rows


def build_known_license_catalog(spark: SparkSession) -> DataFrame:
    """Build the catalogue from the short licence texts and the precomputed rows for long licences."""
    short_catalog = build_license_catalog(
        spark.createDataFrame(
            pa.table(
                list(zip(*build_short_license_texts())), names=["license_id", "text"]
            )
        )
    )
    return short_catalog.union(
        spark.createDataFrame(
            pa.table(list(zip(*LONG_TEXTS)), names=short_catalog.columns),
            CATALOG_SCHEMA,
        )
    )
