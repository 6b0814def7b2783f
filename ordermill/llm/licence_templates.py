"""What licence notices say: the full texts in ``licence_texts`` and the usual short notices.

Words in braces tell one licence from its look-alikes, so a notice must have them as they are.
"""

from __future__ import annotations

from pathlib import Path

TEXTS = Path(__file__).with_name("licence_texts")

#: Full texts that others repeat but for a few words are known by their titles.
TITLES = {
    "GPL-3.0": "{GNU General Public License Version 3}",
    "GFDL-1.2": "{GNU Free Documentation License Version 1.2}",
    "GFDL-1.3": "{GNU Free Documentation License Version 1.3}",
    "CC-BY-SA-3.0": "{Attribution-ShareAlike 3.0 Unported}",
    "CC-BY-SA-4.0": "{Creative Commons Attribution-ShareAlike 4.0 International Public License}",
}

#: What stands before a licence's name.
LEADS = ("{under}", "{under} the", "Licensed {under}", "Licensed {under} the", "Released {under} the", "This work is licensed {under} the")

NAMES = {
    "MIT": ["{MIT License}", "{MIT/X11 License}", "{Expat License}"],
    "Apache-2.0": ["{Apache License}, {Version 2.0}", "{Apache License} {2.0}", "{Apache 2.0 License}", "{Apache Software License}, {Version 2.0}"],
    "BSD-2-Clause": ["{BSD 2-Clause}", "{2-Clause BSD}", "{Simplified BSD}", "{FreeBSD License}"],
    "BSD-3-Clause": ["{BSD 3-Clause}", "{3-Clause BSD}", "{New BSD}", "{Modified BSD}", "{Revised BSD}"],
    "BSD": ["{BSD License}", "{BSD-style license}"],
    "ISC": ["{ISC License}"],
    "Zlib": ["{zlib License}", "{zlib/libpng License}"],
    "Unlicense": ["{the Unlicense}"],
    "BSL-1.0": ["{Boost Software License}"],
    "MPL-1.1": ["{Mozilla Public License} {1.1}"],
    "MPL-2.0": ["{Mozilla Public License} {2.0}", "{MPL 2.0}"],
    "EPL-1.0": ["{Eclipse Public License} {1.0}"],
    "EPL-2.0": ["{Eclipse Public License} {2.0}"],
    "Artistic-1.0-Perl": ["{same terms as Perl}"],
    "Artistic-2.0": ["{Artistic License} {2.0}"],
    "CC0-1.0": ["{CC0 1.0}", "{Creative Commons Zero}", "{Creative Commons CC0}", "{CC0 License}"],
    "GFDL-1.2": ["{GNU Free Documentation License}, {Version 1.2}"],
    "GFDL-1.3": ["{GNU Free Documentation License}, {Version 1.3}"],
}

GNU = {
    "GPL": (["GNU General Public License", "GNU GPL"], ["1", "2", "3"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL"], ["2", "2.1", "3"]),
    "AGPL": (["GNU Affero General Public License", "GNU AGPL"], ["3"]),
}
COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-Non-Commercial-No Derivative Works"],
}

#: Whole notices by licence. The opening words of the BSD licences do not say which one it is.
NOTICES = [
    ("All-rights-reserved", "{All rights reserved}"),
    ("MIT", "{Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files}"),
    ("BSD", "{Redistribution and use in source and binary forms}, with or without modification, are permitted"),
    ("ISC", "{Permission to use, copy, modify, and/or distribute this software for any purpose} with or without fee is hereby granted"),
    ("Apache-2.0", "{Apache License Version 2.0}, January 2004"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}"),
    ("MPL-1.1", "The contents of this file are subject to the {Mozilla Public License} Version {1.1}"),
    ("Unlicense", "This is {free and unencumbered software} released into the public domain"),
    ("BSL-1.0", "Distributed under the {Boost Software License}, Version 1.0"),
    ("AGPL-3.0", "{GNU Affero General Public License Version 3}, 19 November 2007"),
    ("CC0-1.0", "{creativecommons.org/publicdomain/zero/1.0}"),
    ("CC0-1.0", "{under CC0}"),
]


def _gnu() -> list[tuple[str, str]]:
    """Notices of the GNU licences; one without a version allows any."""
    found = []
    for short, (names, versions) in GNU.items():
        first = f"{short}-{versions[0]}.0"
        found += [(f"{first}-or-later", f"{lead} {{{name}}}") for name in [*names, f"the {short}"] for lead in LEADS]
        for version in versions:
            licence = f"{short}-{version if '.' in version else version + '.0'}"
            tails = [f"{{version {version}}}", f"{{v{version}}}", f"{{v {version}}}", f"{{{version}}}"]
            found += [(licence, f"{lead} {{{name}}}, {tail}") for name in names for tail in tails for lead in LEADS]
            found += [(licence, f"{lead} {{version {version}}} of the {{{name}}}") for name in names for lead in LEADS]
            found += [(licence, f"{lead} {{{short} {tail}}}") for tail in (f"version {version}", f"v{version}", version) for lead in LEADS]
            found += [(licence, f"{{under {the}{short}v{version}}}") for the in ("", "the ")]
            for name in names:
                terms = f"under the terms of the {{{name}}} as published by the Free Software Foundation"
                found.append((licence, f"{terms}; {{version {version}}} of the License"))
                found.append((licence, f"you can redistribute it and/or modify it {terms}; either {{version {version}}} of the License, or (at your option) any later version"))
    return found


def _commons() -> list[tuple[str, str]]:
    """Notices of the Creative Commons licences, with and without a version."""
    found = []
    for code, names in COMMONS.items():
        for version in ("", "1.0", "2.0", "2.5", "3.0", "4.0"):
            licence = f"CC-{code}-{version}".rstrip("-")
            found += [(licence, f"{lead} {{{name} {version}}}") for name in [f"CC {code}", *(f"Creative Commons {n}" for n in names)] for lead in LEADS]
            if version:
                found.append((licence, f"{{creativecommons.org/licenses/{code}/{version}}}"))
                found += [(licence, f"{{Creative Commons {name} {version} International Public License}}") for name in names if version == "4.0"]
    return found


def standard_templates() -> list[tuple[str, str]]:
    """(licence, text) of every full text and short notice, licences by SPDX identifier where
    they have one."""
    texts = [(path.stem, path.read_text(encoding="utf-8").translate({123: " ", 125: " "})) for path in sorted(TEXTS.glob("*.txt"))]
    full = [(licence, _titled(text, TITLES[licence]) if licence in TITLES else text) for licence, text in texts]
    named = [(licence, f"{lead} {name}") for licence, names in NAMES.items() for name in names for lead in LEADS]
    notices = [*NOTICES, *named, *_gnu(), *_commons()]
    identifiers = sorted({licence for licence, _ in [*full, *notices]} - {"All-rights-reserved", "BSD"})
    return [*full, *notices, *((licence, f"{{SPDX-License-Identifier: {licence}}}") for licence in identifiers)]


def _titled(text: str, title: str) -> str:
    """``text``, which starts with ``title``, with that title marked."""
    words = title.strip("{}").replace("-", " ").split()
    at = 0
    for word in words:
        at = text.lower().index(word.lower(), at) + len(word)
    return f"{title} {text[at:]}"
