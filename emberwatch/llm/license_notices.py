"""Notices by which texts state their licence, by SPDX name.

``NOTICES`` has the standard wordings that the licences ask for, ``TELLING``
the words that tell near ones apart, ``NAMES`` the ways to name a licence in a
sentence such as "Released under the MIT License".
"""

import re

NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License."
    ),
    "GPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
        "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "GPL-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ),
    "LGPL-2.0": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library "
        "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at "
        "your option) any later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ),
    "LGPL-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
        "your option) any later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ),
    "LGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ),
    "AGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution. Neither the name of the copyright holder nor the names of its contributors may "
        "be used to endorse or promote products derived from this software without specific prior written permission."
    ),
    "BSD-4-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution. All advertising materials mentioning features or use of this software must "
        "display the following acknowledgement: This product includes software developed by the organization. Neither the "
        "name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."
    ),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        'granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE'
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means."
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
        "to this software to the public domain worldwide. This software is distributed without any warranty."
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions: The origin of this software must not "
        "be misrepresented; you must not claim that you wrote the original software."
    ),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
        "execute, and transmit the Software, and to prepare derivative works of the Software"
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0"
    ),
    "EPL-1.0": (
        "All rights reserved. This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License v1.0 which accompanies this distribution, and is available at "
        "http://www.eclipse.org/legal/epl-v10.html"
    ),
}

#: Words that a match must hold, lower-case and without punctuation; near licences lack one of them.
TELLING = {
    "GPL-2.0": ("gnu general", "version 2"),
    "GPL-3.0": ("gnu general", "version 3"),
    "LGPL-2.0": ("library general", "version 2"),
    "LGPL-2.1": ("lesser", "version 2 1"),
    "LGPL-3.0": ("lesser", "version 3"),
    "AGPL-3.0": ("affero", "version 3"),
    "BSD-3-Clause": ("endorse or promote",),
    "BSD-4-Clause": ("advertising materials", "endorse or promote"),
    "ISC": ("provided that the above copyright",),
    "EPL-1.0": ("eclipse public license v1",),
    "EPL-2.0": ("eclipse public license 2",),
}

_LICENSE = "(?: licen[sc]e)?"


def _version(number: str) -> str:
    """Forms such as 2, v2, 2.0 and version 2.0, as words without punctuation."""
    major, _, minor = number.partition(".")
    return rf"(?: version| v)? ?v?{major}{f' {minor}' if minor.strip('0') else '(?: 0)?'}(?! [0-9])"


def _versions(prefix: str, name: str, *numbers: str) -> dict[str, str]:
    """A licence by version; without one it has its bare name."""
    return {prefix: name + _LICENSE} | {f"{prefix}-{number}": name + _LICENSE + _version(number) + _LICENSE for number in numbers}


def _gnu(kind: str, letter: str) -> str:
    published = "(?: as published by the free software foundation(?: either)?(?= version))?"
    return rf"(?:gnu )?(?:{kind}general public licen[sc]e(?: (?:gnu )?{letter}gpl(?![a-z]))?|{letter}gpl){published}"


def _creative_commons() -> dict[str, str]:
    parts = {"BY": "(?:by|attribution)", "NC": "(?:nc|non ?commercial)", "SA": "(?:sa|share ?alike)", "ND": "(?:nd|no ?deriv(?:ative)?s?(?: works)?)"}
    found = {}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        name = "(?:creative commons|cc) " + " ".join(parts[part] for part in kind.split("-"))
        found[f"CC-{kind}"] = name + _LICENSE
        for number in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{kind}-{number}"] = name + _LICENSE + _version(number) + "(?: (?:international|unported|generic))?(?: public)?" + _LICENSE
    return found


#: Patterns of licence names, written in lower-case words without punctuation. The longest match names the licence.
NAMES = {
    name: re.compile(rf"(?:{pattern})(?![^ ])".encode())
    for name, pattern in {
        "MIT": "(?:mit|expat)(?: x11)?(?: (?:licen[sc]e|lizenz))?",
        **_versions("Apache", "(?:apache(?: software)?|asl)", "1.1", "2.0"),
        **_versions("GPL", _gnu("", ""), "1.0", "2.0", "3.0"),
        **_versions("LGPL", _gnu("(?:lesser|library) ", "l"), "2.0", "2.1", "3.0"),
        **_versions("AGPL", _gnu("affero ", "a"), "3.0"),
        **_versions("GFDL", "(?:gnu free documentation|(?:gnu )?fdl|gfdl)", "1.1", "1.2", "1.3"),
        **_versions("MPL", "(?:mozilla public|mpl)", "1.1", "2.0"),
        **_versions("EPL", "(?:eclipse public|epl)", "1.0", "2.0"),
        **_versions("EUPL", "(?:european union public|eupl)", "1.1", "1.2"),
        **_versions("CDDL", "(?:common development and distribution|cddl)", "1.0", "1.1"),
        **_versions("Artistic", "artistic", "1.0", "2.0"),
        "BSD": "bsd(?: style)?" + _LICENSE,
        "BSD-2-Clause": "(?:(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd|freebsd)" + _LICENSE,
        "BSD-3-Clause": "(?:(?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|modified|revised) bsd)" + _LICENSE,
        "0BSD": "(?:0bsd|(?:0|zero) clause bsd|bsd (?:0|zero) clause)" + _LICENSE,
        "ISC": "isc" + _LICENSE,
        "Unlicense": "unlicense" + _LICENSE,
        "Zlib": "zlib(?: libpng)?" + _LICENSE,
        "BSL-1.0": "(?:boost software|boost|bsl)" + _LICENSE + "(?: version)?(?: 1 0)?",
        "WTFPL": "(?:wtfpl|do what the fuck you want to public license)",
        "OFL-1.1": "(?:(?:sil )?open font|(?:sil )?ofl)" + _LICENSE + "(?: version)?(?: 1 1)?",
        "ODbL-1.0": "(?:open (?:data commons open )?database|odbl)" + _LICENSE + "(?: v?1 0)?",
        "CC0-1.0": "(?:creative commons )?(?:cc0|cc zero|zero)(?: v?1 0)?(?: universal)?(?: public domain dedication)?" + _LICENSE,
        **_creative_commons(),
    }.items()
}
