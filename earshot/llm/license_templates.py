"""Text templates for detecting common licenses, keyed by SPDX identifier."""

# A notice that only reserves rights. Any license granted alongside it takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_TEMPLATES = (
    "{name} Version {version}",
    "Licensed under the {name}, version {version}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version. This program is distributed in the hope that "
    "it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.",
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_TEMPLATES = (
    "Licensed under CC {code} 4.0.",
    "This work is licensed under a Creative Commons {name} 4.0 International License.",
)

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Short notices, standard headers and grant clauses from the full license texts.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ),
    "MIT": (
        "MIT License",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", _BSD_GRANT),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission.",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0 Universal.",),
    **{
        license_id: tuple(
            template.format(name=name, version=version) for template in _GNU_TEMPLATES
        )
        for license_id, (name, version) in _GNU.items()
    },
    **{
        f"CC-{code}-4.0": tuple(
            template.format(code=code, name=name)
            for template in _CREATIVE_COMMONS_TEMPLATES
        )
        for code, name in _CREATIVE_COMMONS.items()
    },
    ALL_RIGHTS_RESERVED: (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
}

# Lowercase stems of legal terms. A line must contain one to count as part of a license header.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "rights",
    "permi",
    "distribut",
    "warrant",
    "conditions",
    "software",
    "public domain",
)
