"""Texts of common software and content licences and of notices that name one.
The key is the licence's short identifier."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: 1. Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic",
                "1.0": "Generic"}


def _gnu(title: str, version: str, date: str) -> tuple[str, ...]:
    """The head of one version of a GNU licence and the notices that name it."""
    return (
        f"GNU {title} Version {version}, {date}",
        f"This work is licensed under the GNU {title}, version {version}.",
        f"Licensed under the GNU {title}, version {version}.",
        f"""This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU {title} as published by the Free Software Foundation, either version {version} of the
        License, or (at your option) any later version.""",
        f"""This program is free software; you can redistribute it and/or modify it under the terms of
        the GNU {title} version {version} as published by the Free Software Foundation.""",
    )


def _any_gnu(title: str) -> tuple[str, ...]:
    """Notices that name a GNU licence, but no version of it."""
    return (
        f"Licensed under the GNU {title}.",
        f"""This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU {title} as published by the Free Software Foundation.""",
    )


LICENSE_TEXTS: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
        FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
        USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
        WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
        AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        _BSD_CONDITIONS,
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ),
    "BSD-4-Clause": (
        f"""{_BSD_CONDITIONS} 3. All advertising materials mentioning features or use of this software
        must display the following acknowledgement: This product includes software developed by the
        organization. 4. Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior
        written permission.""",
    ),
    "0BSD": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
        WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
        AND FITNESS.""",
    ),
    "Zlib": (
        "Licensed under the zlib License.",
        """This software is provided 'as-is', without any express or implied warranty. In no event
        will the authors be held liable for any damages arising from the use of this software.
        Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following
        restrictions: 1. The origin of this software must not be misrepresented; you must not claim
        that you wrote the original software. If you use this software in a product, an
        acknowledgment in the product documentation would be appreciated but is not required. 2.
        Altered source versions must be plainly marked as such, and must not be misrepresented as
        being the original software. 3. This notice may not be removed or altered from any source
        distribution.""",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
        """Permission is hereby granted, free of charge, to any person or organization obtaining a
        copy of the software and accompanying documentation covered by this license (the "Software")
        to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare
        derivative works of the Software, and to permit third-parties to whom the Software is
        furnished to do so, all subject to the following: The copyright notices in the Software and
        this entire statement, including the above license grant, this restriction and the following
        disclaimer, must be included in all copies of the Software, in whole or in part, and all
        derivative works of the Software, unless such copies or derivative works are solely in the
        form of machine-executable object code generated by a source language processor.""",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ),
    "Apache": ("Licensed under the Apache License.",),
    "GPL": _any_gnu("General Public License"),
    "LGPL": _any_gnu("Lesser General Public License"),
    "AGPL": _any_gnu("Affero General Public License"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-1.0": _gnu("General Public License", "1", "February 1989"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-2.0": _gnu("Library General Public License", "2", "June 1991"),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "EPL-2.0": (
        "Licensed under the Eclipse Public License 2.0.",
        """Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS
        ECLIPSE PUBLIC LICENSE""",
        """This program and the accompanying materials are made available under the terms of the
        Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/""",
    ),
    "EPL-1.0": (
        "Licensed under the Eclipse Public License 1.0.",
        """Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS
        ECLIPSE PUBLIC LICENSE""",
        """This program and the accompanying materials are made available under the terms of the
        Eclipse Public License v1.0 which accompanies this distribution, and is available at
        http://www.eclipse.org/legal/epl-v10.html""",
    ),
    "MPL-1.1": (
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the
        "License"); you may not use this file except in compliance with the License. You may obtain
        a copy of the License at http://www.mozilla.org/MPL/""",
    ),
    "CDDL-1.0": (
        """The contents of this file are subject to the terms of the Common Development and
        Distribution License (the "License"). You may not use this file except in compliance with
        the License.""",
    ),
    "OFL-1.1": (
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    ),
    "Artistic": ("Licensed under the Artistic License.",),
    "Artistic-2.0": (
        "Licensed under the Artistic License 2.0.",
    ),
    "WTFPL": (
        "Everyone is permitted to copy and distribute verbatim or modified copies of this license "
        "document, and changing it is allowed as long as the name is changed.",
    ),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    **{f"CC-{kind}-{version}": (
        f"Licensed under CC {kind} {version}.",
        f"This work is licensed under a Creative Commons {title} {version} {scope} License.",
    ) for kind, title in _CREATIVE_COMMONS.items() for version, scope in _CC_VERSIONS.items()},
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright to this work.",
    ),
    "all rights reserved": (
        "All rights reserved.",
    ),
}
