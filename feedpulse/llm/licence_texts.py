"""Licence families with the notices that name them, as they appear in public files."""

#: Notices per family: short statements and the opening or central clauses of the licence texts.
NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License. See LICENSE in the project root for license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Released under the Apache License 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "Released under the GNU GPL license.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation.",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Licensed under the 3-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain under CC0 1.0, waiving all copyright.",
    ),
    "proprietary": (
        "All rights reserved. No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Copyright. All rights reserved.",
        "All rights reserved.",
    ),
}

#: Sentences that use the same words without naming a licence.
ORDINARY: tuple[str, ...] = (
    "He renewed his driving licence at the office last week.",
    "You need a fishing license to use this lake in summer.",
    "The bar lost its liquor license after the inspection.",
    "The court heard a copyright dispute between two authors.",
    "Copyright law differs from country to country.",
    "She asked for permission to leave the meeting early.",
    "The teacher gave them permission to use the library.",
    "The car comes with a warranty of five years.",
    "The warranty does not cover damage caused by water.",
    "Police searched the house with a warrant.",
    "The redistribution of land was debated in parliament.",
    "The software license costs forty euros per year and user.",
    "License plates are checked by cameras at the gate.",
    "They licensed the song for an advertisement.",
    "The gnu is a large antelope of the public parks.",
    "The apache helicopter landed with permission of the tower.",
    "A general license to import the goods was granted under the new rules.",
    "This version of the work was released under a different name with permission.",
)

#: Names by which short statements refer to a family.
NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("the MIT License", "the MIT licence", "MIT"),
    "Apache-2.0": ("the Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0"),
    "GPL": ("the GNU GPL", "the GPL", "GPLv2", "GPLv3", "GPL 3.0", "the GNU General Public License"),
    "LGPL": ("the GNU LGPL", "the LGPL", "LGPLv2.1", "LGPLv3"),
    "AGPL": ("the GNU AGPL", "the AGPL", "AGPLv3"),
    "BSD": ("the BSD License", "a BSD license", "BSD-3-Clause"),
    "MPL-2.0": ("the MPL 2.0", "MPL 2.0"),
    "ISC": ("the ISC License",),
    "CC-BY": ("CC BY 4.0", "CC BY 3.0"),
    "CC-BY-SA": ("CC BY-SA 4.0", "CC BY-SA 3.0"),
    "CC-BY-NC": ("CC BY-NC 4.0", "CC BY-NC 3.0"),
    "CC-BY-ND": ("CC BY-ND 4.0", "CC BY-ND 3.0"),
    "public-domain": ("CC0", "CC0 1.0"),
}
VERBS = ("Released", "Licensed", "Distributed", "Available", "Published")


def statements(family: str) -> list[str]:
    """All texts that name a family: its notices, and short statements with each of its names."""
    return [*NOTICES[family], *[f"{verb} under {name}." for name in NAMES.get(family, ()) for verb in VERBS]]


#: Paragraphs with any of these speak of licensing, whether or not they name a known licence.
ANCHORS = ("licen", "copyright", "permission", "warrant", "redistribut", "public domain", "rights reserved")
