"""The licence names and standard notices that documents are scanned for."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence name or notice. Braces mark key phrases that a match must contain verbatim."""

    label: str
    text: str


# Unversioned names of the three most common licences.
COMMON_NAMES = (
    Template("mit", "{MIT License}"),
    Template("apache", "{Apache License}"),
    Template("gpl", "{General Public License}"),
)

# Names and abbreviations of widely used public licences.
OTHER_NAMES = (
    Template("agpl", "{Affero General Public License}"),
    Template("agpl", "{SPDX-License-Identifier: AGPL}"),
    Template("apache", "{Apache Licence}"),
    Template("apache", "{SPDX-License-Identifier: Apache}"),
    Template("apache-2.0", "{Apache License}, Version {2.0}"),
    Template("bsd", "{BSD License}"),
    Template("bsd", "{BSD 2-Clause}"),
    Template("bsd", "{BSD 3-Clause}"),
    Template("cc-by", "{CC BY 3.0}"),
    Template("cc-by", "{CC BY 4.0}"),
    Template("cc-by", "{Creative Commons Attribution 4.0}"),
    Template("cc-by-nc", "{CC BY-NC}"),
    Template("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    Template("cc-by-nd", "{CC BY-ND}"),
    Template("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template("cc0", "{CC0 1.0}"),
    Template("epl", "{Eclipse Public License}"),
    Template("gfdl", "{GNU Free Documentation License}"),
    Template("gpl", "{General Public Licence}"),
    Template("gpl", "{SPDX-License-Identifier: GPL}"),
    Template("gpl-2.0", "{GNU General Public License}, {version 2}"),
    Template("gpl-3.0", "{GNU General Public License}, {version 3}"),
    Template("isc", "{ISC License}"),
    Template("lgpl", "{Lesser General Public License}"),
    Template("lgpl", "{SPDX-License-Identifier: LGPL}"),
    Template("mit", "{MIT Licence}"),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template("mpl", "{Mozilla Public License}"),
    Template("proprietary", "{All rights reserved}"),
)

# Opening text of the notices that these licences ask authors to attach to a work.
NOTICES = (
    Template(
        "apache-2.0",
        "you may not use this file {except in compliance with the License}. You may obtain a copy"
        " of the License at http://www.{apache.org/licenses/LICENSE-2.0}",
    ),
    Template(
        "bsd",
        "{Redistribution and use} in {source and binary forms}, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    *(
        Template(
            f"gpl-{version}.0",
            "This program is {free software}: you can redistribute it and/or modify it under the"
            " terms of the {GNU General Public License} as published by the Free Software"
            f" Foundation, either {{version {version}}} of the License, or (at your option) any"
            " later version",
        )
        for version in (2, 3)
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose"
        " {with or without fee} is hereby granted, provided that the above copyright notice and"
        " this permission notice appear in all copies",
    ),
    Template(
        "mit",
        "{Permission is hereby granted}, {free of charge}, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " {without restriction}, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
)

TEMPLATES = (*COMMON_NAMES, *OTHER_NAMES, *NOTICES)
