"""Standard notices and texts of common licences, by SPDX identifier.

Each text starts at its first words that never name a work or its owner.  Short licences stand
here in full.  A long one is known by its title and, should that be missing, by its first terms.
"""

from __future__ import annotations


def _gnu_notice(name: str, version: str, work: str = "program") -> str:
    # What follows in practice, an address or a link, differs between files of the same version.
    return (
        f"free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
        f"Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
    )


_GPL, _LESSER, _LIBRARY, _AFFERO = (f"GNU {kind}General Public License" for kind in ("", "Lesser ", "Library ", "Affero "))

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so"
)
_MIT_CONDITION = (
    ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all "
    "copies or substantial portions of the Software"
)
_MIT_DISCLAIMER = (
    '. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)

_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = (
    '. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE."
)

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
_BSD_ADVERTISING = (
    "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the copyright holder. "
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
    "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
    "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _creative_commons(kind: str) -> str:
    return (
        f"Creative Commons {kind} 4.0 International Public License By exercising the Licensed Rights (defined below), You "
        "accept and agree to be bound by the terms and conditions of this"
    )


TEXTS = [
    ("GPL-1.0", _gnu_notice(_GPL, "1")),
    ("GPL-2.0", _gnu_notice(_GPL, "2")),
    ("GPL-3.0", _gnu_notice(_GPL, "3")),
    ("AGPL-3.0", _gnu_notice(_AFFERO, "3")),
    ("LGPL-2.0", _gnu_notice(_LIBRARY, "2", "library")),
    ("LGPL-2.1", _gnu_notice(_LESSER, "2.1", "library")),
    ("LGPL-3.0", _gnu_notice(_LESSER, "3", "library")),
    ("GPL-1.0", f"{_GPL} Version 1, February 1989"),
    ("GPL-2.0", f"{_GPL} Version 2, June 1991"),
    ("GPL-3.0", f"{_GPL} Version 3, 29 June 2007"),
    ("AGPL-3.0", f"{_AFFERO} Version 3, 19 November 2007"),
    ("LGPL-2.0", f"{_LIBRARY} Version 2, June 1991"),
    ("LGPL-2.1", f"{_LESSER} Version 2.1, February 1999"),
    ("LGPL-3.0", f"{_LESSER} Version 3, 29 June 2007"),
    (
        "GPL-2.0",
        "This License applies to any program or other work which contains a notice placed by the copyright holder saying it may "
        "be distributed under the terms of this General Public License.",
    ),
    ("GPL-3.0", f'"This License" refers to version 3 of the {_GPL}. "Copyright" also means copyright-like laws'),
    ("AGPL-3.0", f'"This License" refers to version 3 of the {_AFFERO}. "Copyright" also means copyright-like laws'),
    (
        "LGPL-2.1",
        "This License Agreement applies to any software library or other program which contains a notice placed by the copyright "
        "holder or other authorized party saying it may be distributed under the terms of this Lesser General Public License",
    ),
    (
        "LGPL-3.0",
        f"This version of the {_LESSER} incorporates the terms and conditions of version 3 of the {_GPL}, supplemented by the "
        "additional permissions listed below.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    (
        "Apache-2.0",
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through '
        "9 of this document.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-1.1", "Mozilla Public License Version 1.1 1. Definitions"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    (
        "MPL-2.0",
        '"Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software.',
    ),
    ("MIT", _MIT_GRANT + _MIT_CONDITION + _MIT_DISCLAIMER),
    ("MIT-0", _MIT_GRANT + _MIT_DISCLAIMER),
    ("ISC", _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER),
    ("0BSD", _ISC_GRANT + _ISC_DISCLAIMER),
    ("BSD-2-Clause", _BSD_GRANT + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_GRANT + "3. " + _BSD_NAMES + _BSD_DISCLAIMER),
    ("BSD-4-Clause", _BSD_GRANT + _BSD_ADVERTISING + "4. " + _BSD_NAMES + _BSD_DISCLAIMER),
    ("CC-BY-4.0", _creative_commons("Attribution")),
    ("CC-BY-NC-4.0", _creative_commons("Attribution-NonCommercial")),
    ("CC-BY-SA-4.0", _creative_commons("Attribution-ShareAlike")),
    (
        "CC0-1.0",
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined "
        'below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original work of authorship',
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ),
]
