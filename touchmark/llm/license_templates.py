"""Default templates for license scanning.

In a template, ``[...]`` is an optional region and can be nested, ``{a|b c}`` matches one of the listed alternatives,
and ``{name:N}`` matches up to N arbitrary words. Everything else is required. Case and punctuation are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

# Confidence that a license applies, by match type: a mention of its name, a license notice, or its quoted terms.
MENTION, NOTICE, TERMS = 0.4, 0.8, 1.0


class LicenseTemplate(NamedTuple):
    """License text in template markup, with the label and confidence score (0 to 1) assigned to a match."""

    label: str
    score: float
    markup: str


MENTION_TEMPLATES = (
    LicenseTemplate("gpl", MENTION, "GNU General Public License"),
    LicenseTemplate("apache", MENTION, "Apache License"),
    LicenseTemplate("cc-by", MENTION, "CC BY"),
    LicenseTemplate("mit", MENTION, "MIT License"),
)

_LICENSED_UNDER_PREFIX = "{licensed|licenced|released|distributed|available|published} under [the terms of] [{the|a}]"

# Families of licenses whose notices differ only in name and version.
_GNU_LICENSES = (
    ("gpl-2.0", "General", "2 [.0]"),
    ("gpl-3.0", "General", "3 [.0]"),
    ("lgpl-2.1", "Lesser General", "2.1"),
    ("lgpl-3.0", "Lesser General", "3 [.0]"),
    ("agpl-3.0", "Affero General", "3 [.0]"),
)
_CREATIVE_COMMONS = (
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

NOTICE_TEMPLATES = (
    LicenseTemplate("mit", NOTICE, _LICENSED_UNDER_PREFIX + " MIT {License|Licence}"),
    LicenseTemplate(
        "apache-2.0",
        NOTICE,
        _LICENSED_UNDER_PREFIX
        + """ Apache [Software] [License], [Version] 2.0
        [(the "License"); you may not use this {work:2} except in compliance with the License]""",
    ),
    LicenseTemplate(
        "mpl-2.0",
        NOTICE,
        "is subject to the terms of the Mozilla Public License, {v.|version} 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        NOTICE,
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        LicenseTemplate(
            label,
            NOTICE,
            f"""under [the terms of] the GNU {name} Public License [as published by the Free Software Foundation],
            [either] version {version} [of the License] [or (at your option) any later version]""",
        )
        for label, name, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(
            f"{code}-4.0",
            NOTICE,
            f"{_LICENSED_UNDER_PREFIX} {{{code}|Creative Commons {name}}} 4.0 [International] [License]",
        )
        for code, name in _CREATIVE_COMMONS
    ),
)

# Grant clauses of the short permissive licenses, up to the first words of their disclaimers.
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {bullet:1} Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. {bullet:1} Redistributions in binary form
    must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution. """
_BSD_ENDORSEMENT = """{bullet:1} Neither the name of {holder:12} nor the names of {its|their} contributors may be used
    to endorse or promote products derived from this software without specific prior written permission. """
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY {holder:12} "AS IS"'

GRANT_TEMPLATES = (
    LicenseTemplate(
        "mit",
        TERMS,
        """Permission is hereby granted, free of charge, to any person obtaining a copy of {work:12} to deal in the
        {Software|Materials} without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the {Software|Materials}, and to permit persons to whom
        the {Software is|Materials are} furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice [(including the next paragraph)] shall be included in all copies or
        substantial portions of the {Software|Materials}. [THE SOFTWARE IS PROVIDED "AS IS"]""",
    ),
    LicenseTemplate(
        "isc",
        TERMS,
        """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate("bsd-2-clause", TERMS, _BSD_CLAUSES + _BSD_DISCLAIMER),
    LicenseTemplate(
        "bsd-3-clause", TERMS, _BSD_CLAUSES + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
    ),
)

TEMPLATES = MENTION_TEMPLATES + NOTICE_TEMPLATES + GRANT_TEMPLATES
