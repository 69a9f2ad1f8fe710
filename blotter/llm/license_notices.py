"""License notice templates used to train the classifier and verify its predictions."""

from __future__ import annotations

# Sentence templates that grant a license by name.
_GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Text is available under {}.",
)

# Common names for each license family.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "the MIT licence", "the Expat License"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "the Apache Software License",
    ),
    "BSD": (
        "the BSD License",
        "the 3-Clause BSD License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "ISC": ("the ISC License",),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPLv2",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
    ),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL"),
    "MPL": ("the Mozilla Public License, version 2.0", "the Mozilla Public License"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "the Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial License",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}

# SPDX identifiers for each license family.
_SPDX_IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "MPL": ("MPL-2.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
    "Public License as published by the Free Software Foundation."
)

# Opening text of each license, or of its standard file header.
_HEADERS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction.',
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
    "GPL": (_GNU_HEADER.format(""),),
    "LGPL": (_GNU_HEADER.format("Lesser "), _GNU_HEADER.format("Library ")),
    "AGPL": (_GNU_HEADER.format("Affero "),),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

TEMPLATES = {
    family: (
        *(
            grant.format(name)
            for name in LICENSE_NAMES.get(family, ())
            for grant in _GRANT_TEMPLATES
        ),
        *(
            f"SPDX-License-Identifier: {identifier}"
            for identifier in _SPDX_IDENTIFIERS.get(family, ())
        ),
        *_HEADERS.get(family, ()),
    )
    for family in {**LICENSE_NAMES, **_HEADERS}
}

# Training examples for the unknown class: notices outside the known families, and text that only resembles a notice.
OTHER_NOTICES = (
    *(
        grant.format(name)
        for grant in _GRANT_TEMPLATES
        for name in ("a custom license", "the house rules", "version 2.0")
    ),
    "Licensed under the Eclipse Public License, Version 2.0.",
    "Released under the Artistic License.",
    "SPDX-License-Identifier: Zlib",
)
HARD_NEGATIVES = (
    "The suspect was released under investigation.",
    "Drivers must carry a license, and the general public may ask to see it.",
    "All seats are reserved, and all rights of way remain open.",
    "They studied at MIT and now maintain an Apache server on BSD and GNU systems.",
    "Creative people meet on the commons free of charge.",
    "Permission is granted to leave early, provided that the following work is done.",
    "This program is published by a software foundation.",
)
