"""Text templates for detecting common licences: their standard notices and opening passages."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_3 = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission. "
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)

# SPDX identifier -> (GNU licence name, version, release date).
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}
# Creative Commons abbreviation -> full name.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# SPDX identifier -> licence names used in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        spdx: [f"the {name}, version {version}"]
        for spdx, (name, version, _) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{abbreviation}-4.0": [
            f"CC {abbreviation} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        ]
        for abbreviation, full_name in _CREATIVE_COMMONS_LICENSES.items()
    },
}
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

_LICENSE_PASSAGES = (
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-2-Clause", _BSD_2 + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_3),
    ("BSD-3-Clause", _BSD_2 + _BSD_3),
    ("BSD-3-Clause", _BSD_2 + _BSD_3 + _BSD_DISCLAIMER),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    (ALL_RIGHTS_RESERVED, "Copyright (c). All rights reserved."),
)


def standard_templates() -> list[tuple[str, str]]:
    """Return (SPDX identifier, template text) pairs. Each licence has multiple templates."""
    templates = list(_LICENSE_PASSAGES)
    for spdx, names in _LICENSE_NAMES.items():
        templates.append((spdx, f"SPDX-License-Identifier: {spdx}"))
        templates += [
            (spdx, notice.format(name))
            for name in names
            for notice in _NOTICE_TEMPLATES
        ]
    for spdx, (name, version, date) in _GNU_LICENSES.items():
        header = (
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {name} as published by the Free Software Foundation, either version "
            f"{version} of the License, or (at your option) any later version."
        )
        templates += [(spdx, header), (spdx, f"{name} Version {version}, {date}")]
    return templates
