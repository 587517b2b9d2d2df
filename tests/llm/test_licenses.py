"""Tests for license detection. Copyright holders and surrounding texts are synthetic."""

import textwrap
from pathlib import Path

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.builders import (
    documents,
    prose,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from threadtone.llm import license_catalog as catalog
from threadtone.llm.license_catalog import LicenseText
from threadtone.llm.licenses import scan_licenses

BSD = "\n\n".join(
    [catalog.BSD_CONDITIONS, catalog.BSD_NO_ENDORSEMENT, catalog.BSD_DISCLAIMER]
)
# Location of the published license texts on Debian-based systems, and the license ID of each file.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FILES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def test_detects_license_variants_but_not_modified_terms(spark):
    british_spelling = catalog.MIT.replace("sublicense", "sub-licence").replace(
        " and ", " & "
    )
    bulleted = BSD.replace("1.", "*").replace("2.", "(b)").replace("HOLDER", "OWNER")
    commented = textwrap.indent(
        catalog.APACHE_HEADER.replace("http", "https"), "# ", bool
    )
    full_texts = {
        f"MIT License\r\n\r\nCopyright © 2021 Ida Example\r\n\r\n{british_spelling}": "MIT",
        textwrap.fill(catalog.ISC.upper(), 23): "ISC",
        catalog.ISC.replace("and/or", "and"): "ISC",
        catalog.ISC.replace(catalog.ISC_CONDITION, ""): "0BSD",
        f"(c) 1999, Example Ltd.\nAll rights reserved.\n\n{bulleted}": "BSD-3-Clause",
    }
    embedded_notices = {
        f"# Copyright 2020 Example\n{commented}\n\nimport os": (
            ["Apache-2.0"],
            "permissive",
        ),
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": (
            ["GPL-2.0-or-later"],
            "copyleft",
        ),
        f"{prose(0, 100_000)}\nReleased under the MIT licence!\nLicensed under CC BY-NC 4.0.": (
            ["CC-BY-NC-4.0", "MIT"],
            "restricted",
        ),
        "A poem.\nALL RIGHTS RESERVED": ([catalog.RIGHTS_RESERVED], "proprietary"),
    }
    unmatched = [
        catalog.MIT.replace("free of charge", "for a fee"),
        "It was never released under the MIT License.",
        "Licensed under CC BY-NC 5.0.",
    ]
    texts = [*full_texts, *embedded_notices, *unmatched]
    expected = [
        *(
            (text, [license_id], "permissive", True)
            for text, license_id in full_texts.items()
        ),
        *(
            (text, *license_info, False)
            for text, license_info in embedded_notices.items()
        ),
        *((text, [], None, False) for text in unmatched),
    ]
    assert_rows_equal(
        scan_licenses(documents(spark, enumerate(texts))).drop("doc_id"), expected
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(), reason="this system has no published licence texts"
)
def test_detects_full_text_of_long_licenses_with_or_without_appendix(spark):
    expected = {}
    for filename, license_id in SYSTEM_LICENSE_FILES.items():
        text = (SYSTEM_LICENSE_DIR / filename).read_text(encoding="utf-8")
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        reformatted = "Copyright 2021 Ida Example\r\n" + text.upper().replace(
            "\n", "\r\n"
        )
        expected |= dict.fromkeys([text, terms, reformatted], [license_id])
        expected[f"{text}\nNot for commercial use."] = None
    scanned_df = scan_licenses(documents(spark, enumerate(expected)))
    actual = scanned_df.selectExpr(
        "doc_id", "if(is_license_text, licenses, NULL)"
    ).collect()
    assert dict(actual) == dict(enumerate(expected.values()))


def test_handles_edge_case_rows_with_custom_catalog(spark):
    custom_catalog = [
        LicenseText("House", "restricted", "For our own use."),
        LicenseText("X", "copyleft", "..."),
    ]
    matched, unmatched = [(1, "for our OWN use")] * 2 + [(None, "For our own use")], [
        (1, "other")
    ]
    unmatched += [(2, None), (3, ""), (None, "\n.\n")]
    docs = add_conflicting_columns(documents(spark, matched + unmatched), "licenses")
    actual = [
        row.values()
        for row in check_and_drop_conflicting_columns(
            scan_licenses(docs, custom_catalog)
        )
    ]
    expected = [(*row, ["House"], "restricted", True) for row in matched]
    assert_rows_equal(actual, expected + [(*row, [], None, False) for row in unmatched])
    assert_rows_equal(scan_licenses(documents(spark, {}), custom_catalog), [])
