"""Notices and distinctive passages of common licenses."""

from itertools import product
from typing import NamedTuple

# License categories, ordered from least to most restrictive on reuse.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")


class Template(NamedTuple):
    """Reference text that identifies a license. ``license`` is the SPDX identifier, if any."""

    license: str
    category: str
    text: str


# Phrases that precede the license name in a notice.
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "available under",
    "under a",
    "under the",
    "under the terms of the",
)
# SPDX identifier -> (category, *aliases).
_LICENSE_NAMES = {
    "CC0-1.0": ("public_domain", "CC0", "Creative Commons Zero"),
    "Unlicense": ("public_domain", "Unlicense"),
    "MIT": ("permissive", "MIT License"),
    "ISC": ("permissive", "ISC License"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0",
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License, v. 2.0",
    ),
    "EPL-2.0": ("copyleft", "Eclipse Public License 2.0"),
    "GPL-2.0": (
        "copyleft",
        "GNU General Public License, version 2",
        "GNU GPL v2",
        "GPLv2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GNU General Public License, version 3",
        "GNU GPL v3",
        "GPLv3",
    ),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3", "AGPLv3"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, Version 1.3"),
}
# Creative Commons short name -> (category, full name).
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_GNU_GRANT = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation, either version {} of the License, or (at
    your option) any later version."""
# Grant clauses taken from the license texts and standard file headers.
_PASSAGES = {
    "Unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS}
        3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written
        permission.""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU_GRANT.format("General", "2"),
    "GPL-3.0": _GNU_GRANT.format("General", "3"),
    "LGPL-2.1": _GNU_GRANT.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_GRANT.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_GRANT.format("Affero General", "3"),
}


def standard_templates() -> list[Template]:
    """Build templates for each known license's notices, SPDX tag and grant clause."""
    licenses = dict(_LICENSE_NAMES)
    for (short_name, (category, full_name)), version in product(
        _CREATIVE_COMMONS.items(), ("3.0", "4.0")
    ):
        aliases = (
            f"CC {short_name} {version}",
            f"Creative Commons {full_name} {version}",
        )
        licenses[f"CC-{short_name}-{version}"] = (category, *aliases)

    templates = [Template("All-Rights-Reserved", "reserved", "All rights reserved")]
    for spdx_id, (category, *aliases) in licenses.items():
        texts = [
            f"{prefix} {name}" for prefix, name in product(_NOTICE_PREFIXES, aliases)
        ]
        texts.append(f"SPDX-License-Identifier: {spdx_id}")
        texts += [_PASSAGES[spdx_id]] if spdx_id in _PASSAGES else []
        templates += [Template(spdx_id, category, text) for text in texts]
    return templates
