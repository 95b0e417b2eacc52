"""Default templates for license scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license's text. A match must include all its distinguishing `keywords`."""

    license: str
    text: str
    keywords: str = ""


# SPDX identifier -> (license name as written in a sentence, distinguishing keywords).
_LICENSE_NAMES = {
    "MIT": ("the MIT License", "MIT"),
    "ISC": ("the ISC License", "ISC"),
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache 2"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "BSD 2"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "BSD 3"),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0", "Mozilla 2"),
    "GPL-2.0": ("the GNU General Public License, version 2", "GNU 2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "GNU 3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "Lesser 2 1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "Lesser 3"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "Affero 3"),
    "CC0-1.0": ("CC0 1.0", "CC0"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_STATEMENT_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Standard notices, quoted from their licenses.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
{} as published by the Free Software Foundation, either {} of the License, or (at your option) any
later version."""


def standard_templates() -> list[Template]:
    """Return templates for common notices, one-line statements, SPDX tags and reserved rights."""
    names = [
        (spdx_id, name, keywords)
        for spdx_id, (name, keywords) in _LICENSE_NAMES.items()
    ]
    for code, title in _CREATIVE_COMMONS.items():
        full_name = f"a Creative Commons {title} 4.0 International License"
        names.append((f"CC-{code}-4.0", f"CC {code} 4.0", f"CC {code} 4"))
        names.append((f"CC-{code}-4.0", full_name, f"{title} 4"))
    return [
        Template("MIT", _MIT),
        Template("ISC", _ISC),
        Template("Apache-2.0", _APACHE, "Apache"),
        Template("BSD-2-Clause", _BSD),
        Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
        Template("MPL-2.0", _MOZILLA, "Mozilla"),
        Template("Unlicense", _UNLICENSE),
        Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
        *(
            Template(spdx_id, _GNU.format(*name.split(", ")), keywords)
            for spdx_id, name, keywords in names
            if "GPL" in spdx_id
        ),
        *(
            Template(spdx_id, f"{prefix} {name}", keywords)
            for spdx_id, name, keywords in names
            for prefix in _STATEMENT_PREFIXES
        ),
        *(
            Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
            for spdx_id in dict.fromkeys(spdx_id for spdx_id, _, _ in names)
        ),
    ]
