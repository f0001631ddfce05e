"""Notice templates for detecting common licences."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice template for the licence `label`. A document must match at least the fraction `min_score` of it.

    `mark`, if set, is a required phrase from the template that distinguishes it from related licences.
    """

    label: str
    text: str
    min_score: float = 1.0
    mark: str = ""


# The corpus report counts every occurrence of these three phrases.
COUNTED_PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

# Licence names and identifiers, which require an exact match.
LICENSE_NAME_NOTICES = (
    Notice("agpl", "GNU Affero General Public License"),
    Notice("all-rights-reserved", "All rights reserved"),
    Notice("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Notice("bsd", "SPDX-License-Identifier: BSD"),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by", "Creative Commons Attribution 4.0"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Notice("cc0", "CC0 1.0 Universal"),
    Notice("gpl", "GNU General Public License"),
    Notice("gpl", "SPDX-License-Identifier: GPL"),
    Notice("lgpl", "GNU Lesser General Public License"),
    Notice("mit", "SPDX-License-Identifier: MIT"),
    Notice("mpl-2", "Mozilla Public License Version 2.0"),
)

# Licence grants and standard headers, which use fuzzy matching to tolerate edits.
LICENSE_GRANT_NOTICES = (
    Notice(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
        0.6,
        "Apache",
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met: Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer.",
        0.6,
    ),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        0.6,
        "GNU General Public",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        0.6,
    ),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction, including'
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software, and to permit persons to whom the Software is furnished to do so",
        0.6,
    ),
    Notice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at",
        0.6,
        "Mozilla",
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
        " publish, use, compile, sell, or distribute this software",
        0.6,
    ),
)

DEFAULT_NOTICES = (*COUNTED_PHRASES, *LICENSE_NAME_NOTICES, *LICENSE_GRANT_NOTICES)
