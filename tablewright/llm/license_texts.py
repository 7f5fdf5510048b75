"""Usual license notices, headers and texts by the license's SPDX name.

Of long licenses the title stands for the text. ``LicenseRef-`` names are for
notices that SPDX has no name for.
"""

_GNU_HEADER = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by "
               "the Free Software Foundation, either version {} of the License, or (at your option) "
               "any later version.")
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu(name: str, version: str, title: str, date: str) -> tuple[str, ...]:
    return (f"licensed under the GNU {name}, version {version}.", _GNU_HEADER.format(name, version),
            f"GNU {title} Version {version}, {date}")


NOTICES = {
    "MIT": (
        "Released under the MIT License.", "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions: The above copyright notice and this
        permission notice shall be included in all copies or substantial portions of the Software."""),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + """ 3. Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior
        written permission.""",
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"),
    "GPL-1.0": _gnu("General Public License", "1", "General Public License", "February 1989"),
    "GPL-2.0": _gnu("General Public License", "2", "General Public License", "June 1991"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                *_gnu("General Public License", "3", "General Public License", "29 June 2007")),
    "LGPL-2.0": _gnu("Library General Public License", "2", "Library General Public License", "June 1991"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "Lesser General Public License",
                     "February 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "Lesser General Public License", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "Affero General Public License",
                     "19 November 2007"),
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "Artistic-1.0": """The intent of this document is to state the conditions under which a Package may be
        copied, such that the Copyright Holder maintains some semblance of artistic control""",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": ("CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal Public Domain Dedication"),
    **{f"CC-{code}-{version}": (
        f"Licensed under CC {code} {version}.",
        f"licensed under a Creative Commons {name} {version} {scope} License",
        f"licensed under the Creative Commons {name} {version} {scope} License")
       for code, name in _CC.items() for version, scope in (("4.0", "International"), ("3.0", "Unported"))},
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}
