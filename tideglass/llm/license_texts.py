"""Reference phrases and templates for licence detection."""

# Licence names matched as consecutive words, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licence variants whose notices contain the text of a base licence, mapped to the base label.
VARIANTS = {
    "agpl": "gpl",
    "lgpl": "gpl",
    "cc-by-nc": "cc-by",
    "cc-by-nd": "cc-by",
    "cc-by-sa": "cc-by",
}

# Standard notices and characteristic sentences of widely used public licences, by label.
TEMPLATES = {
    "agpl": ("GNU Affero General Public License", "SPDX-License-Identifier: AGPL"),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied.",
        "you may not use this file except in compliance with the License. You may obtain a copy of"
        " the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer.",
        "SPDX-License-Identifier: BSD",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under the Creative Commons Attribution",
        "Licensed under Creative Commons Attribution",
        "Licensed under CC BY",
    ),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial", "CC BY-NC"),
    "cc-by-nd": ("Creative Commons Attribution-NoDerivatives", "CC BY-ND"),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike", "CC BY-SA"),
    "cc0": ("CC0 1.0 Universal", "CC0 Public Domain Dedication"),
    "gfdl": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU Free Documentation License",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this"
        " program.",
        "Licensed under the GNU General Public License",
        "SPDX-License-Identifier: GPL",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    "lgpl": ("GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
        "Released under the MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "proprietary": ("All rights reserved",),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}
