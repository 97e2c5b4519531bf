"""Common licence notice templates, and hard negatives with similar wording."""

# Standard one-line notices and the best-known sentences of the licence text, by licence family.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "Released under the Apache 2.0 license.",
        "Distributed under the terms of the Apache License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ],
    "BSD": [
        "Distributed under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "GPL": [
        "Licensed under the GNU General Public License, version 3.",
        "Distributed under the GNU General Public License, version 2.",
        "Released under the GNU GPL.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Distributed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU LGPL.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "Available under CC BY 3.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "Available under CC BY-SA 3.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "Available under CC BY-ND 3.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "Available under CC BY-NC-SA 3.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
    ],
    "public-domain": [
        "Released under CC0 1.0 Universal.",
        "This work has been dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright, all rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ],
}

# Synthetic sentences that share vocabulary with the notices but state none of those licences. Some state other ones.
HARD_NEGATIVES = [
    "Licensed under the Eclipse Public License, version 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Released under the Artistic License.",
    "This work is licensed under the Open Government Licence, version 3.0.",
    "This project is licensed under the terms of the zlib license.",
    "Available under the SIL Open Font License.",
    "SPDX-License-Identifier: ISC",
    "You need a driving license to rent a car, and the bar is licensed to serve wine.",
    "She studied at MIT before she joined the foundation.",
    "Er kam mit dem Zug.",
    "The Apache lived in the south-west long before the web server took their name.",
    "Version 2.0 was released in May, and version 3 or 4.0 will follow later.",
    "The general public may use the library free of charge.",
    "A gnu is a large antelope, and the lesser kudu a small one.",
    "All seats are reserved, and all workers have rights.",
    "The creative team met in the commons to discuss attribution.",
    "Permission to land was granted provided that the weather holds.",
    "Please cc me when the source code of this program is published.",
    "The domain is public knowledge and subject to the following terms.",
    "Mozilla and BSD users can copy this file to any medium.",
    "The host 10.0.2.1 answered 3 of 4 requests.",
    "The weather was fine.",
]
