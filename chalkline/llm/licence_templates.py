"""Default licence notice templates, labelled with their SPDX identifiers."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """A notice text that identifies a licence."""

    licence: str
    family: str
    text: str


# Licence families, ordered from least to most restrictive.
FAMILIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# Maps each SPDX identifier to its family, followed by the names used for it in prose.
_SOFTWARE_LICENCES = {
    "Unlicense": ("public_domain", "the Unlicense"),
    "CC0-1.0": ("public_domain", "CC0 1.0"),
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3", "the GPLv3"),
    "LGPL-2.0": ("copyleft", "the GNU Library General Public License, version 2"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "GFDL-1.2": ("copyleft", "the GNU Free Documentation License, version 1.2"),
    "GFDL-1.3": ("copyleft", "the GNU Free Documentation License, version 1.3"),
}
# Creative Commons variants as (code, family, full name of the terms).
_CC_VARIANTS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "no_derivatives", "Attribution-NoDerivatives"),
    ("BY-NC", "non_commercial", "Attribution-NonCommercial"),
    ("BY-NC-SA", "non_commercial", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "non_commercial", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}
_LICENCE_NAMES = _SOFTWARE_LICENCES | {
    f"CC-{code}-{version}": (
        family,
        f"CC {code} {version}",
        f"a Creative Commons {terms} {version} {scope} License",
    )
    for code, family, terms in _CC_VARIANTS
    for version, scope in _CC_VERSIONS.items()
}
_GRANT_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
# Standard wiki page footers.
_FOOTERS = {
    f"CC-{code}-{version}": f"Text is available under the Creative Commons {terms} {version} License"
    for code, _, terms in _CC_VARIANTS
    for version in _CC_VERSIONS
}

# Headings of licences whose full text may appear without an accompanying notice.
_HEADINGS = {
    "CC0-1.0": "CC0 1.0 Universal",
    "Apache-2.0": "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License, Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3, 3 November 2008",
}

# Grant clauses, as published by each licence's steward.
_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)
_GRANTS = {
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "GPL-2.0": _GNU_GRANT.format("General", 2),
    "GPL-3.0": _GNU_GRANT.format("General", 3),
    "LGPL-2.0": _GNU_GRANT.format("Library General", 2).replace("program", "library"),
    "LGPL-2.1": _GNU_GRANT.format("Lesser General", 2.1).replace("program", "library"),
    "LGPL-3.0": _GNU_GRANT.format("Lesser General", 3),
    "AGPL-3.0": _GNU_GRANT.format("Affero General", 3),
}

# (base, extended) pairs, where the extended licence is the base plus one more clause.
EXTENSIONS = (("BSD-2-Clause", "BSD-3-Clause"),)

TEMPLATES = (
    Template("LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."),
    *(
        Template(licence, _LICENCE_NAMES[licence][0], text)
        for notices in (_GRANTS, _HEADINGS, _FOOTERS)
        for licence, text in notices.items()
    ),
    *(
        Template(licence, family, " ".join(notice_parts))
        for licence, (family, *names) in _LICENCE_NAMES.items()
        for notice_parts in (
            *product(_GRANT_PREFIXES, names),
            ("SPDX-License-Identifier:", licence),
        )
    ),
)

# Licence aliases commonly used in informal notices.
_ALIASES = {
    "CC0-1.0": ("CC0", "Creative Commons Zero"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "Modified BSD", "New BSD", "Revised BSD"),
}
# Licence names that can follow a grant phrase such as "is available under".
NAME_TEMPLATES = tuple(
    Template(licence, family, name)
    for licence, (family, *names) in _LICENCE_NAMES.items()
    for name in (licence, *names, *_ALIASES.get(licence, ()))
)
