"""Test license detection. All projects and copyright holders are fictional."""

import math
import random
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    capture_python_plans,
    table,
)
from tests.support import assert_rows_equal
from visitbook.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from visitbook.llm.licenses import UNRECOGNISED, scan_licenses
from visitbook.operators import joins

FILE_SCHEMA = "doc_id long, path string, text string"
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def make_license_text(name, prefix=""):
    longest = max(
        (text for template_name, text in TEMPLATES if template_name == name), key=len
    )
    lines = [
        "Copyright (c) 2019 Example Widgets Ltd.",
        "All rights reserved.",
        "",
        *textwrap.wrap(longest),
    ]
    return "\n".join(prefix + line for line in lines)


def assert_licenses_detected(spark, cases, templates=TEMPLATES):
    """Check scan results against cases of the form (path, text, expected license, expected license path)."""
    result = scan_licenses(
        table(spark, [(n, *case[:2]) for n, case in enumerate(cases)], FILE_SCHEMA),
        templates,
    )
    expected = [
        (
            n,
            name,
            source,
            "none" if name is None else "own" if source == path else "inherited",
        )
        for n, (path, _, name, source) in enumerate(cases)
    ]
    assert_rows_equal(
        result.select("doc_id", "license", "license_path", "origin"), expected
    )


def test_detects_all_templates_and_variants_but_ignores_incidental_mentions(spark):
    notices = [
        *TEMPLATES,
        *[
            (
                name,
                f"{make_license_text(name, '# ')}\n\nimport os\n{generate_text(1, 300)}",
            )
            for name in dict(TEMPLATES)
        ],
        (
            "GPL-3.0",
            "This work is licensed under the GNU General Public License, version 3.",
        ),
        ("GPL-2.0", "// Licenced under GPLv2"),
        ("MIT", f"{generate_text(2, 30_000)}\nReleased under the MIT License."),
        (
            "MIT",
            f"{generate_text(3, 50)}. Released under the MIT License. {generate_text(4, 50)}",
        ),
        (ALL_RIGHTS_RESERVED, "Copyright 2020 Example Widgets. All rights reserved."),
        (None, "She renewed her driving license under the new rules of the county."),
        (None, "He studied copyright law at MIT and later flew an Apache."),
    ]
    assert_licenses_detected(
        spark,
        [
            (f"{n}.py", text, name, name and f"{n}.py")
            for n, (name, text) in enumerate(notices)
        ],
    )


def test_files_inherit_nearest_license_without_python_operators(spark, no_broadcast):
    license_files = {
        "LICENSE": "MIT",
        "a/b/COPYING.txt": "GPL-3.0",
        "a/b/c/d/license.md": "BSD-2-Clause",
    }
    cases = [
        *[
            (path, make_license_text(name), name, path)
            for path, name in license_files.items()
        ],
        ("a/own/LICENSE", "Ask us first.", UNRECOGNISED, "a/own/LICENSE"),
        ("a/own/x.py", "", UNRECOGNISED, "a/own/LICENSE"),
        *[
            (path, "", "MIT", "LICENSE")
            for path in ("x.py", "a/x.py", "a/bc/x.py", "a/license.py", "a/b")
        ],
        *[
            (path, None, "GPL-3.0", "a/b/COPYING.txt")
            for path in ("a/b/x.py", "a/b/c/x.py", "/a//b/./e/x.py")
        ],
        ("a/b/c/d/e/f/x.py", "", "BSD-2-Clause", "a/b/c/d/license.md"),
        ("a/b/y.py", "# SPDX-License-Identifier: MPL-2.0", "MPL-2.0", "a/b/y.py"),
        (None, "no path", None, None),
    ]
    files = table(spark, [(n, *case[:2]) for n, case in enumerate(cases)], FILE_SCHEMA)
    assert_licenses_detected(spark, cases)
    assert capture_python_plans(spark, lambda: scan_licenses(files).collect()) == []


def test_cosine_similarity_matches_reference_and_ties_break_by_name(spark):
    templates = [
        ("B", "license to use use freely"),
        ("A", "license to use use freely"),
        ("C", "license to sell"),
    ]
    notice = "license license to use freely today"

    def compute_tfidf(text):
        doc_freq = Counter(
            term
            for _, template_text in templates
            for term in set(template_text.split())
        )
        term_freq = Counter(text.split())
        return {
            term: (1 + math.log(n)) * math.log1p(3 / max(doc_freq[term], 1))
            for term, n in term_freq.items()
        }

    u = compute_tfidf(notice)
    v = compute_tfidf(templates[0][1])
    cosine = (
        sum(u[term] * v[term] for term in v)
        / math.hypot(*u.values())
        / math.hypot(*v.values())
    )
    result = scan_licenses(
        table(spark, [(1, "x", notice)], FILE_SCHEMA), templates
    ).first()
    assert (result.license, result.cosine) == ("A", pytest.approx(cosine, abs=1e-6))


def test_file_with_unknown_or_negated_license_does_not_inherit(spark):
    notices = {
        "# SPDX-License-Identifier: BUSL-1.1": UNRECOGNISED,
        "// SPDX-License-Identifier: EPL-2.0\n// All rights reserved.": UNRECOGNISED,
        "SPDX-License-Identifier: BSD-4-Clause": UNRECOGNISED,
        "SPDX-License-Identifier: MIT-0": UNRECOGNISED,
        "Licensed under the Apache License, Version 1.1": UNRECOGNISED,
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": UNRECOGNISED,
        "Released under the Example Widgets License.": UNRECOGNISED,
        "This file is not licensed under the MIT License.": UNRECOGNISED,
        "It is no longer released under the MIT License. Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "/* SPDX-License-Identifier: LGPL-2.0 */": "LGPL-2.0",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "SPDX-License-Identifier: GPL-2.0+": "GPL-2.0",
    }
    cases = [
        (f"{n}.py", text, name, f"{n}.py")
        for n, (text, name) in enumerate(notices.items())
    ]
    assert_licenses_detected(
        spark, [("LICENSE", make_license_text("MIT"), "MIT", "LICENSE"), *cases]
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system keeps no licence texts"
)
def test_full_license_texts_match_correct_version_or_are_unrecognised(spark):
    names = {
        "BSD": "BSD-3-Clause",
        **{
            f"{kind}-{n}": f"{kind}-{n}.0"
            for kind in ("GPL", "LGPL")
            for n in (1, 2, 3)
        },
    }
    names |= {name: name for name in dict(TEMPLATES)}
    files = {
        f"{file.name}/LICENSE": file
        for file in SYSTEM_LICENSES_DIR.iterdir()
        if not file.is_symlink()
    }
    cases = [
        (path, file.read_text(), names.get(file.name, UNRECOGNISED), path)
        for path, file in files.items()
    ]
    assert_licenses_detected(spark, cases)


def test_random_file_tree_matches_reference_tfidf_and_inheritance(spark):
    rng = random.Random(0)
    words = generate_text("terms", 14).replace(".", "").split()
    templates = [
        (name, " ".join(["license", *rng.choices(words, k=8)])) for name in "AABBCD"
    ]
    doc_freq = Counter(
        term
        for name, term in {
            (name, term) for name, text in templates for term in text.split()
        }
    )

    def compute_tfidf(text):
        term_freq = Counter(text.split())
        return {
            term: (1 + math.log(n)) * math.log1p(4 / max(doc_freq[term], 1))
            for term, n in term_freq.items()
        }

    def detect_license(text):
        weights, scores = compute_tfidf(text), []
        for name, template in (
            (name, compute_tfidf(template_text)) for name, template_text in templates
        ):
            dot = sum(
                weights.get(term, 0) * weight for term, weight in template.items()
            )
            scores.append(
                (
                    -dot
                    / math.hypot(*template.values())
                    / math.hypot(*weights.values()),
                    name,
                )
            )
        return min(scores)[1] if -min(scores)[0] >= 0.6 else None

    folders = [Path(*rng.choices("abc", k=rng.randint(1, 4))) for _ in range(200)]
    paths = [
        folder / ("LICENSE" if n % 12 == 0 else f"{n}.py")
        for n, folder in enumerate(folders)
    ]
    texts = {path: " ".join(["license", *rng.choices(words, k=7)]) for path in paths}
    cases = []
    for path, text in texts.items():
        ancestor_licenses = [
            folder / "LICENSE" for folder in path.parents if folder / "LICENSE" in texts
        ]
        source = path if detect_license(text) else next(iter(ancestor_licenses), None)
        cases.append(
            (
                str(path),
                text,
                source and (detect_license(texts[source]) or UNRECOGNISED),
                source and str(source),
            )
        )
    assert {name for _, _, name, _ in cases} == {*"ABCD", UNRECOGNISED, None}
    assert_licenses_detected(spark, cases, templates)


def test_detects_licenses_with_skewed_notice_distribution(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 50)
    names = ["BSD-2-Clause" if n % 50 == 0 else "MIT" for n in range(400)]
    texts = [
        f"{make_license_text(name, '# ')}\n\n{generate_text(n, 30)}"
        for n, name in enumerate(names)
    ]
    assert_licenses_detected(
        spark, [(f"{n}.py", text, names[n], f"{n}.py") for n, text in enumerate(texts)]
    )


def test_returns_one_result_per_edge_case_row(spark):
    notice = (None, None, "Released under the MIT License.")
    files = table(
        spark,
        [
            *[(n, "same/path", text) for n, text in enumerate(EDGE_CASE_TEXTS)],
            notice,
            notice,
        ],
        FILE_SCHEMA,
    )
    expected = [
        *[(n, None) for n in range(len(EDGE_CASE_TEXTS))],
        (None, "MIT"),
        (None, "MIT"),
    ]
    assert_rows_equal(scan_licenses(files).select("doc_id", "license"), expected)
    assert_rows_equal(scan_licenses(files.limit(0)), [])
