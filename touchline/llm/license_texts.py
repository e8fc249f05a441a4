"""Standard templates for common licence notices, keyed by SPDX identifier."""

from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class Template(NamedTuple):
    license: str
    text: str


# Lead-in phrases and licence names that are combined into one-line statements ("Released under ...").
_LEAD_INS = ("under", "under the terms of")
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": [
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0"],
}

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

_BSD_NOTICE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

# Only the grant paragraphs of the full notices. Warranty disclaimers are too similar to distinguish licences.
_NOTICES = {
    ALL_RIGHTS_RESERVED: "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_NOTICE,
    "BSD-3-Clause": f"""{_BSD_NOTICE} 3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}


def standard_templates() -> list[Template]:
    """Return templates for each licence's one-line statements, SPDX tag and full notice, if it has one."""
    names = dict(_LICENSE_NAMES)
    notices = dict(_NOTICES)
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        names[spdx_id] = [f"the {name}, version {version}"]
        notices[spdx_id] = _GNU_NOTICE.format(name=name, version=version)
    for variant in _CC_VARIANTS:
        expanded_terms = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version, scope in _CC_VERSIONS.items():
            full_name = f"Creative Commons {expanded_terms} {version} {scope} License"
            names[f"CC-{variant}-{version}"] = [
                f"CC {variant} {version}",
                f"a {full_name}",
                f"the {full_name}",
            ]
    id_name_pairs = [(spdx_id, name) for spdx_id in names for name in names[spdx_id]]
    return [
        *(
            Template(spdx_id, f"{lead_in} {name}")
            for lead_in in _LEAD_INS
            for spdx_id, name in id_name_pairs
        ),
        *(
            Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in names
        ),
        *(Template(spdx_id, text) for spdx_id, text in notices.items()),
    ]
