"""Realistic license notices for tests. The copyright holders and projects are fictional."""

LICENSE_HEADERS = {
    "AGPL-3.0": """Copyright (C) 2020 Example Collective. This program is free software: you can redistribute it and/or
        modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version. This program is distributed in the hope
        that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
        FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for more details. You should have
        received a copy of the GNU Affero General Public License along with this program.""",
    "LGPL-3.0": """This file is part of Widget. Widget is free software: you can redistribute it and/or modify it under
        the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version
        3 of the License, or (at your option) any later version. Widget is distributed in the hope that it will be
        useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
        PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details.""",
    "LGPL-2.1": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License,
        or (at your option) any later version. This library is distributed in the hope that it will be useful, but
        WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
        See the GNU Lesser General Public License for more details.""",
    "GPL-2.0": """Gadget is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version.""",
    "BSD-3-Clause": """Copyright (c) 2011, Example Works. All rights reserved. Redistribution and use in source and
        binary forms, with or without modification, are permitted provided that the following conditions are met:
        * Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer. * Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. * Neither the name of Example Works nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED
        BY THE AUTHORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL EXAMPLE
        WORKS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
        BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
        INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
        (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
        POSSIBILITY OF SUCH DAMAGE.""",
    "Apache-2.0": """Copyright 2019 Example Guild. All Rights Reserved. The Guild licenses this file to you under the
        Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License.""",
    "CC-BY-NC-ND-4.0": "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License.",
    "MIT": "// SPDX-License-Identifier: MIT",
    "Proprietary": "(c) 2024 Example Holdings. All rights reserved.",
}

PARAPHRASED_NOTICES = [
    ("AGPL-3.0", "The server is released under the AGPLv3."),
    (
        "Apache-2.0",
        "This project is made available under the terms of the Apache License 2.0.",
    ),
    ("Apache-2.0", "Code is licensed under Apache-2.0, see the file LICENSE."),
    (
        "BSD",
        "All rights reserved. Use of this source code is governed by a BSD-style license.",
    ),
    ("BSD-2-Clause", "Distributed under the Simplified BSD License."),
    ("BSD-3-Clause", "Gizmo is offered under the terms of the 3-clause BSD license."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "CC-BY-SA-3.0",
        "Text is available under the Creative Commons Attribution-Share Alike 3.0 Unported license.",
    ),
    ("CC-BY-4.0", "Photo: A. Example, https://creativecommons.org/licenses/by/4.0/"),
    ("CC-BY-NC-SA-4.0", "Lecture notes, CC BY-NC-SA 4.0."),
    ("CC0-1.0", "The data is dedicated to the public domain under CC0 1.0 Universal."),
    (
        "EPL-2.0",
        "Made available under the terms of the Eclipse Public License v. 2.0 which accompanies this file.",
    ),
    (
        "GPL-2.0",
        "You can redistribute it under the terms of the GNU General Public License version 2 as published.",
    ),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    (
        "GPL-3.0",
        "Share it under the third version of the GNU project's general license.",
    ),
    ("ISC", "This package is ISC licensed."),
    ("LGPL-2.1", "The bindings are licensed under LGPL v2.1 or later."),
    ("MIT", "Thingamajig may be freely distributed under the MIT license."),
    ("MIT", "License: MIT"),
    ("MPL-2.0", "Licensed under the Mozilla Public License Version 2.0."),
]

TEXTS_WITHOUT_NOTICES = [
    "She studied at MIT and holds a driving license.",
    "The Apache River, version 2 of the map, is free for the general public.",
    "Rights of way are reserved for all residents.",
    "The Free Software Foundation published a general statement.",
]
