"""Templates used to train the licence classifier and verify its predictions."""

# Common one-line notices and well-known sentences from the public licence texts, keyed by family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
    ],
    "mit": [
        "Licensed under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ],
    "bsd": [
        "Licensed under the BSD License",
        "Licensed under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "isc": [
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    "gpl": [
        "Licensed under the GNU General Public License",
        "Licensed under the GNU GPL",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License",
        "Licensed under the GNU LGPL",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "agpl": [
        "Licensed under the GNU Affero General Public License",
        "Licensed under the GNU AGPL",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "mpl": [
        "Licensed under the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0",
        "Licensed under CC BY 3.0",
        "Licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "public-domain": [
        "CC0 1.0 Universal Public Domain Dedication",
        "Dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "No part of this publication may be reproduced without the prior written permission of the "
        "publisher",
    ],
}

# Prefixes that can replace "Licensed under", and suffixes that can follow any notice.
GRANT_PHRASE = "Licensed under"
NOTICE_PREFIXES = [
    "Released under",
    "Distributed under",
    "Published under",
    "Available under",
    "This work is licensed under",
    "This project is released under",
    "This file is distributed under the terms of",
    "Text is available under",
]
NOTICE_SUFFIXES = [
    "version 2",
    "version 3",
    "or any later version",
    "See the LICENSE file for details",
    "unless otherwise noted",
    "Copyright (c) the authors",
]

# Templates for licences outside the known families. `*` is a placeholder for any name.
OTHER_LICENSES = [
    "Licensed under the * License",
    "Licensed under the * * License, Version 2.0",
    "Licensed under the * Public License",
    "Licensed under a * Community License Agreement",
    "SPDX-License-Identifier: *",
    "Use of this source code is governed by a * license",
    "Use is subject to the terms of the * end user license agreement",
]

# Sentences that share words with notices but do not grant or reserve any rights.
HARD_NEGATIVES = [
    "She renewed her driving license last week",
    "The restaurant is licensed to sell wine to the general public",
    "He studied at MIT and now writes software",
    "The Apache server was restarted under the new version",
    "A gnu is a large antelope",
    "All seats are reserved, and all rights come with duties",
    "The prisoner was released under the terms of the agreement",
    "Permission is granted for the work on the public road",
    "The debate in the Commons was creative",
    "This program is free of charge for any person",
    "The source code is available in the library",
    "Version 2.0 was published under a new name",
    "Aid was distributed under the supervision of the city",
    "The key is under the mat",
    "Some places are reserved for the authors",
    "Human rights belong to all",
]
