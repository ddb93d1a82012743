"""Names and standard notices used to detect common licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """A text template that identifies a licence. Matching ignores case and punctuation.

    A notice can match with omissions and edits as long as it contains all `key_phrases`. If there are no key phrases,
    the entire `wording` must match.
    """

    name: str
    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# The plain names of the three most common licence families.
FAMILY_NAME_TEMPLATES = (
    LicenceTemplate("mit-name", "mit", "MIT License"),
    LicenceTemplate("apache-name", "apache", "Apache License"),
    LicenceTemplate("gpl-name", "gpl", "General Public License"),
)

# Short names, and SPDX tags as they appear in source files.
OTHER_NAME_TEMPLATES = (
    LicenceTemplate("lgpl-name", "lgpl", "Lesser General Public License"),
    LicenceTemplate("agpl-name", "agpl", "Affero General Public License"),
    LicenceTemplate("mpl-name", "mpl", "Mozilla Public License"),
    LicenceTemplate("epl-name", "epl", "Eclipse Public License"),
    LicenceTemplate("bsd-name", "bsd", "BSD License"),
    LicenceTemplate("isc-name", "isc", "ISC License"),
    LicenceTemplate("cc0-name", "cc0", "CC0 1.0"),
    LicenceTemplate("cc-by-short", "cc-by", "CC BY 4.0"),
    LicenceTemplate("cc-by-name", "cc-by", "Creative Commons Attribution 4.0"),
    LicenceTemplate("cc-by-sa-short", "cc-by-sa", "CC BY-SA"),
    LicenceTemplate(
        "cc-by-sa-name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"
    ),
    LicenceTemplate("cc-by-nc-short", "cc-by-nc", "CC BY-NC"),
    LicenceTemplate(
        "cc-by-nc-name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"
    ),
    LicenceTemplate("cc-by-nd-short", "cc-by-nd", "CC BY-ND"),
    LicenceTemplate("rights-reserved", "all-rights-reserved", "All rights reserved"),
    LicenceTemplate("mit-tag", "mit", "SPDX-License-Identifier: MIT"),
    LicenceTemplate("apache-tag", "apache", "SPDX-License-Identifier: Apache"),
    LicenceTemplate("gpl-tag", "gpl", "SPDX-License-Identifier: GPL"),
    LicenceTemplate("lgpl-tag", "lgpl", "SPDX-License-Identifier: LGPL"),
    LicenceTemplate("agpl-tag", "agpl", "SPDX-License-Identifier: AGPL"),
    LicenceTemplate("mpl-tag", "mpl", "SPDX-License-Identifier: MPL"),
    LicenceTemplate("bsd-tag", "bsd", "SPDX-License-Identifier: BSD"),
)

# The opening sentences of each licence or of its standard file header.
NOTICE_TEMPLATES = (
    LicenceTemplate(
        "mit-notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenceTemplate(
        "apache-notice",
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at",
        ("apache license", "except in compliance"),
    ),
    LicenceTemplate(
        "gpl-notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        ("gnu general public license", "you can redistribute"),
    ),
    LicenceTemplate(
        "bsd-notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met: Redistributions of source code must retain the above copyright notice",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "isc-notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    LicenceTemplate(
        "mpl-notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at",
        ("mozilla public license",),
    ),
    LicenceTemplate(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
        " publish, use, compile, sell, or distribute this software",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = FAMILY_NAME_TEMPLATES + OTHER_NAME_TEMPLATES + NOTICE_TEMPLATES
