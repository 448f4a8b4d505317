from landfall.llm.licences import TEMPLATES, scan_licences

#: A small source tree made up for the test.
FILES = [("a/LICENSE", "Released under the MIT License."), ("a/one.py", "x = 1"), ("a/b/two.py", None), ("a/b/c/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
         ("a/b/c/d/three.py", ""), ("a/b/four.py", "code\n# Copyright 2020. All rights reserved.\nmore"), ("z/five.py", "no notice"),
         ("ab/six.py", ""), ("a/b/seven.py", "The licence of a driver is a card with a picture that shows the name"), ("a/one.py", "x = 1"), (None, "MIT License")]


def test_notices_and_inheritance(spark):
    rows = scan_licences(spark.createDataFrame([(*f, 1) for f in FILES], "path string, text string, licence int")).collect()
    assert {r.path: (r.licence, r.declared_in) for r in rows} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/one.py": ("MIT", "a/LICENSE"), "a/b/two.py": ("MIT", "a/LICENSE"),
        "a/b/c/LICENSE.txt": ("Apache-2.0", "a/b/c/LICENSE.txt"), "a/b/c/d/three.py": ("Apache-2.0", "a/b/c/LICENSE.txt"),
        "a/b/four.py": ("Proprietary", "a/b/four.py"), "z/five.py": (None, None), "ab/six.py": (None, None),
        "a/b/seven.py": ("MIT", "a/LICENSE")}
    assert len(rows) == 9
    assert all(r.cosine is None or 0.5 <= r.cosine <= 1.0001 for r in rows)


def test_top_folder_and_no_files(spark):
    files = spark.createDataFrame([("COPYING", "All rights reserved."), ("x/y.txt", "")], "path string, text string")
    assert {r.path: r.declared_in for r in scan_licences(files).collect()} == {"COPYING": "COPYING", "x/y.txt": "COPYING"}
    assert scan_licences(files.limit(0)).count() == 0


def test_each_licence_is_told_from_its_relatives(spark):
    wordings = {notice: name for name, notices in TEMPLATES.items() for notice in notices if "licen" in notice.lower()}
    wordings |= {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "This work is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
                 "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
                 "# Licensed under the GNU General Public License, version 2": "GPL-2.0",
                 "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
                 "Licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
                 "Released under the BSD 2-Clause License": "BSD-2-Clause", "Released under the ISC License": "ISC",
                 "Licensed under CC0 1.0": "CC0-1.0", "Released under the MIT License.": "MIT"}
    # A notice in a subfolder counts before the freer licence file above it.
    files = [("LICENSE", "Released under the MIT License."), *((f"src/{i}.txt", f"text\n{w}\nmore") for i, w in enumerate(wordings))]
    found = {r.path: r.licence for r in scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {w: found[f"src/{i}.txt"] for i, w in enumerate(wordings)} == wordings


def test_long_notices_and_tags(spark):
    # The opening words of well-known licence texts, as files carry them.
    mit = ("MIT License\n\nCopyright (c) 2021 A. Person\n\nPermission is hereby granted, free of charge, to any person obtaining a copy "
           "of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
           "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
           "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
           "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.")
    files = [("m/LICENSE", mit, "MIT"), ("line.c", "/* " + " ".join(mit.split()[8:]) + " */", "MIT"),
             ("other.c", "// SPDX-License-Identifier: WTFPL", None),
             ("a/LICENSE", "Copyright 2020 A. Person\n\nLicensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
              "file except in compliance with the License.\nYou may obtain a copy of the License at the usual place", "Apache-2.0"),
             ("g/COPYING", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n" + "Everyone may copy this document. " * 40, "GPL-3.0")]
    files += [(f"tag{i}.c", f"# SPDX-License-Identifier: {name}\ncode", name) for i, name in enumerate(TEMPLATES)]
    files += [("later.c", "/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0")]
    table = spark.createDataFrame(files, "path string, text string, expected string")
    assert {r.path: r.licence for r in scan_licences(table).collect()} == {path: name for path, _, name in files}
