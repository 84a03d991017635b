"""Standard texts of common licenses and their notices, as (label, template) pairs.

In a template, `[[...]]` is an optional region and `<<name:n>>` is a wildcard matching 1 to n words.
"""

from importlib.resources import files

# License family names without a version.
LICENSE_KEYWORDS = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_MIT = """
[[Copyright <<holder:12>>]] Permission is hereby granted, free of charge, to any person obtaining a
copy of this software and associated documentation files (the "Software"), to deal in the Software
without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice [[(including the next paragraph)]] shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<holder:12>> BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and [[/or]] distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<holder:12>> DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL <<holder:12>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: [[<<bullet:1>>]] Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
[[<<bullet:1>>]] Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {endorsement} THIS SOFTWARE IS PROVIDED BY <<holder:12>> "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<holder:12>> BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN
IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_NO_ENDORSEMENT = """
[[<<bullet:1>>]] Neither the name of <<holder:12>> nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_GNU_NOTICE = """
[[This <<work:4>> is free software:]] you can redistribute it and/or modify it under the terms of
the GNU {kind} General Public License as published by the Free Software Foundation, [[either]]
version {version} [[of the License]] [[, or (at your option) any later version]]
"""

# (label, GNU license name qualifier, version)
_GNU_VARIANTS = (
    ("gpl-2.0", "", "2"),
    ("gpl-3.0", "", "3"),
    ("lgpl-2.1", "Lesser", "2.1"),
    ("lgpl-3.0", "Lesser", "3"),
    ("agpl-3.0", "Affero", "3"),
)

# Short and long names of the Creative Commons licenses.
_CREATIVE_COMMONS = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

_GRANT = "[[This <<work:3>> is]] [[licensed]] [[released]] [[distributed]] under [[the terms of]]"

NOTICES = (
    ("mit-text", _MIT),
    ("mit-notice", f"{_GRANT} the MIT License"),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD.format(endorsement="")),
    ("bsd-3-clause", _BSD.format(endorsement=_NO_ENDORSEMENT)),
    (
        "apache-2.0",
        f"""{_GRANT} the Apache License, [[Version]] 2.0 [[(the "License"); you may not use this
        <<work:2>> except in compliance with the License]]""",
    ),
    (
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License,
        [[v.]] [[version]] 2.0""",
    ),
    (
        "unlicense-notice",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", "CC0 1.0 [[Universal]]"),
    ("all-rights-reserved", "[[Copyright <<holder:12>>]] All rights reserved"),
    *(
        (label, _GNU_NOTICE.format(kind=kind, version=version))
        for label, kind, version in _GNU_VARIANTS
    ),
    *(
        (label, f"{_GRANT} the GNU {kind} General Public License, version {version}")
        for label, kind, version in _GNU_VARIANTS
    ),
    *(
        (f"cc-{short}-4.0", f"[[{_GRANT} [[a]] [[the]]]] {name} 4.0 [[International]]")
        for short, long in _CREATIVE_COMMONS
        for name in (f"CC {short}", f"Creative Commons {long}")
    ),
)

# Full texts of the long licenses, from the title to the end of the terms, labelled by file name.
FULL_TEXTS = tuple(
    sorted(
        (file.name.replace(".txt", "-text"), file.read_text(encoding="utf-8"))
        for file in files(__package__).joinpath("license_texts").iterdir()
    )
)
