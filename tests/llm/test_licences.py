"""Standard licence texts with their usual line wraps."""

import pytest

from lectern.llm import licences

MIT = """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
GPL_2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""

LGPL = GPL_2.replace("This program", "This library").replace("GNU General", "GNU Lesser General").replace("version 2 ", "version 2.1 ")
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
CC0 = """To the extent possible under law, A. Writer
has waived all copyright and related or neighboring rights to
Some Work. This work is published from: France."""


def commented(text: str, mark: str) -> str:
    return "\n".join(f"{mark} {line}".rstrip() for line in text.split("\n"))


@pytest.mark.parametrize("text, names", [
    (MIT, ["MIT"]), (BSD, ["BSD-3-Clause"]), (GPL, ["GPL-3.0-or-later"]), (GPL_2, ["GPL-2.0-or-later"]),
    (commented(MIT, " *"), ["MIT"]), (commented(BSD, "#"), ["BSD-3-Clause"]), (commented(GPL_2, ";;"), ["GPL-2.0-or-later"]),
    (GPL.replace("\n", " "), ["GPL-3.0-or-later"]), (GPL_2.replace("version 2", "version 3"), ["GPL-3.0-or-later"]),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
     ["GPL-1.0-or-later"]),
    (LGPL, ["LGPL-2.1-or-later"]), (LGPL.replace("version 2.1", "version 3"), ["LGPL-3.0-or-later"]), (LGPL.replace(";", ","), ["LGPL-2.1-or-later"]),
    (GPL.replace("GNU General", "GNU Affero General"), ["AGPL-3.0-or-later"]),
    (ISC, ["ISC"]), (ISC.replace(", provided", ".\n\nProvided"), ["0BSD"]), (commented(MPL, "//"), ["MPL-2.0"]), (CC0.replace("A. Writer", "A Writer"), ["CC0-1.0"]),
    ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.", ["Unlicense"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]), ("The castle is in the public domain.", []),
    (f"{LGPL}\n\n{GPL_2}\n\n{MPL}", ["LGPL-2.1-or-later", "GPL-2.0-or-later", "MPL-2.0"]),
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("A heading\nLicensed under the MIT License\nand more text", ["MIT"]),
    ("Copyright 2020 A. Writer\r\nAll rights\r\nreserved.\r\n\r\nText", ["LicenseRef-all-rights-reserved"]),
    (BSD.replace("Redistribution and", "Copyright 2020 A Writer\nRedistribution and"), ["BSD-3-Clause"])])
def test_wrapped_notices(spark, text, names):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licences.find_licences(docs).first().licences == names
