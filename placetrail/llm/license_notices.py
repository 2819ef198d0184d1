"""Wording by which published licenses are declared: pairs of SPDX id and notice.

Beside one-line declarations there are the standard file headers and, for the
texts of the licenses themselves, their titles and the clauses that tell them
from their relatives. Notices need five words at least.
"""

from __future__ import annotations

_GNU = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.0", "Lesser General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_GNU_HEADERS = (
    "under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License",
    "under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version}, or (at your option) any later version",
    "under the terms of the GNU {name} Public License as published by the Free Software Foundation, version {version} of the License",
    "under the terms of the GNU {name} Public License version {version} as published by the Free Software Foundation",
    "under the terms of version {version} of the GNU {name} Public License as published by the Free Software Foundation",
)
_CREATIVE_COMMONS = (
    ("CC-BY-4.0", "Attribution"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial"),
    ("CC-BY-ND-4.0", "Attribution-NoDerivatives"),
    ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike"),
    ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives"),
)
_BSD_CLAUSE_2 = "in the documentation and/or other materials provided with the distribution."

NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. The software is provided \"as is\""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("Apache-2.0", "under the Apache 2.0 License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    *((spdx, header.format(name=name, version=version)) for spdx, name, version in _GNU for header in _GNU_HEADERS),
    # The conditions of all BSD licenses begin alike; what follows the second one tells them apart.
    ("BSD-2-Clause", f"{_BSD_CLAUSE_2} This software is provided by"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-2-Clause", "under the 2-Clause BSD License"),
    *(("BSD-3-Clause", f"{_BSD_CLAUSE_2} {mark} Neither the name of") for mark in ("", "3.", "4.", "c.", "iii.")),
    *(("BSD-3-Clause", f"{_BSD_CLAUSE_2} {mark} The name of the author may not be used to endorse") for mark in ("", "3.")),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("BSD-3-Clause", "under the 3-Clause BSD License"),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *((spdx, f"licensed under a Creative Commons {terms} 4.0 International License.") for spdx, terms in _CREATIVE_COMMONS),
    *((spdx, f"Creative Commons {terms} 4.0 International Public License") for spdx, terms in _CREATIVE_COMMONS),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
