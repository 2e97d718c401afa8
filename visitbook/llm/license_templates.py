"""Text templates for common licences: standard notices, titles, and the full text of short licences."""

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_NO_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular "
    "purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, "
    "indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of "
    "substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any "
    "theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising "
    "in any way out of the use of this software, even if advised of the possibility of such damage."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software."
)
_MIT_DISCLAIMER = (
    'The software is provided "as is", without warranty of any kind, express or implied, including but not limited to '
    "the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the "
    "authors or copyright holders be liable for any claim, damages or other liability, whether in an action of "
    "contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings "
    "in the software."
)
_APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
    "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    '"as is" basis, without warranties or conditions of any kind, either express or implied. See the License for the '
    "specific language governing permissions and limitations under the License."
)
_MOZILLA_NOTICE = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_CC0_TITLE = "CC0 1.0 Universal"
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)


def _build_short_notices(*titles: str) -> list[str]:
    return [
        fmt.format(title)
        for title in titles
        for fmt in ("Licensed under the {}.", "Released under the {}.")
    ]


def _build_gnu_notices(
    variant: str, abbreviation: str, version: str, release_date: str
) -> list[str]:
    title = f"GNU {variant} Public License"
    notice = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version."
    )
    heading = f"{title}, Version {version}, {release_date}"
    return [
        notice,
        heading,
        *_build_short_notices(
            f"{title}, version {version}", f"{abbreviation} {version}"
        ),
    ]


def _build_creative_commons_notices(terms: str, abbreviation: str) -> list[str]:
    notice = f"This work is licensed under a Creative Commons {terms} 4.0 International License."
    return [notice, f"Licensed under CC {abbreviation} 4.0."]


_LICENSE_TEXTS = {
    "AGPL-3.0": _build_gnu_notices("Affero General", "AGPL", "3", "19 November 2007"),
    "Apache-2.0": [
        _APACHE_NOTICE,
        *_build_short_notices("Apache License, Version 2.0"),
    ],
    "BSD-2-Clause": [
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
        *_build_short_notices("BSD 2-Clause License"),
    ],
    "BSD-3-Clause": [
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
        *_build_short_notices("BSD 3-Clause License"),
    ],
    "CC-BY-4.0": _build_creative_commons_notices("Attribution", "BY"),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "Attribution-NonCommercial", "BY-NC"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_notices(
        "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "Attribution-NoDerivatives", "BY-ND"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_notices("Attribution-ShareAlike", "BY-SA"),
    "CC0-1.0": [
        _CC0_TITLE,
        f"{_CC0_TITLE} Public Domain Dedication",
        *_build_short_notices(f"{_CC0_TITLE} License"),
    ],
    "GPL-1.0": _build_gnu_notices("General", "GPL", "1", "February 1989"),
    "GPL-2.0": _build_gnu_notices("General", "GPL", "2", "June 1991"),
    "GPL-3.0": _build_gnu_notices("General", "GPL", "3", "29 June 2007"),
    "ISC": [_ISC_GRANT, *_build_short_notices("ISC License")],
    "LGPL-2.0": [
        text
        for variant in ("Library", "Lesser")
        for text in _build_gnu_notices(f"{variant} General", "LGPL", "2", "June 1991")
    ],
    "LGPL-2.1": _build_gnu_notices("Lesser General", "LGPL", "2.1", "February 1999"),
    "LGPL-3.0": _build_gnu_notices("Lesser General", "LGPL", "3", "29 June 2007"),
    "MIT": [
        _MIT_GRANT,
        f"{_MIT_GRANT} {_MIT_DISCLAIMER}",
        *_build_short_notices("MIT License"),
    ],
    "MPL-1.1": _build_short_notices("Mozilla Public License, Version 1.1"),
    "MPL-2.0": [
        _MOZILLA_NOTICE,
        *_build_short_notices("Mozilla Public License, Version 2.0"),
    ],
    "Unlicense": [_UNLICENSE_GRANT, *_build_short_notices("Unlicense")],
}

# Keywords that identify a licence family.
FAMILY_NAMES = (
    "agpl",
    "apache",
    "bsd",
    "cc",
    "commons",
    "gnu",
    "gpl",
    "lgpl",
    "mozilla",
)

ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# (SPDX identifier, template text) pairs. A licence can have several templates.
TEMPLATES = (
    *(
        (spdx_id, text)
        for spdx_id, texts in _LICENSE_TEXTS.items()
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    (ALL_RIGHTS_RESERVED, "Copyright (c). All rights reserved."),
)
