import hashlib
import textwrap

from starmart.llm import jobs
from starmart.llm.known_licenses import LICENSE_TEXTS, iter_known_license_texts
from starmart.llm.licenses import scan_licenses
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text
from tests.support import (
    create_dataframe,
    sort_rows,
    read_raw_rows,
    collect_sorted_rows,
)


def scan_license_texts(spark, texts, catalogue_df=None) -> list[tuple]:
    result_df = scan_licenses(
        create_dataframe(spark, DOCUMENTS_SCHEMA, enumerate(texts)), catalogue_df
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "doc_id", "licenses", "is_license_text"
        )
    ]


def test_each_built_in_text_matches_its_license(spark):
    license_ids, texts = zip(*iter_known_license_texts())
    assert [licenses for licenses, _ in scan_license_texts(spark, texts)] == [
        [license_id] for license_id in license_ids
    ]


def test_matching_ignores_formatting_copyright_lines_and_spelling_variants(spark):
    # The copyright holders are fictional.
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    uppercase_mit = mit.upper().replace('"', "”")
    variants = [
        f"MIT License\n\nCopyright (c) 2019-2021 Jo Example <jo@example.org>\n\n{mit}",
        f"© Example Ltd.\r\n{uppercase_mit}",
        "Copyright 2020 Example "
        + " ".join(mit.replace("sublicense", "sub-licence").split()),
        "/*\n"
        + textwrap.indent(textwrap.fill(mit.replace(" and ", " & "), 28), " * ")
        + "\n */",
        f"Copyright (C) 1999, Example.\nAll rights reserved.\n\n{bsd.replace('HOLDER', 'OWNER')}",
        textwrap.fill(bsd.replace("1.", "*").replace("2.", "*").replace("3.", "*"), 17),
    ]
    assert (
        scan_license_texts(spark, variants)
        == [(["MIT"], True)] * 4 + [(["BSD-3-Clause"], True)] * 2
    )


def test_detects_embedded_notices_but_not_modified_terms(spark):
    header = textwrap.indent(LICENSE_TEXTS["MPL-2.0"], "# ")
    cases = {
        f"{generate_text(1, 100_000)}\nreleased under the M.I.T. licence": ["MIT"],
        f"{header}\n#\nimport os\n// SPDX-License-Identifier: ISC": ["ISC", "MPL-2.0"],
        "Text.\n(c) 2024 Example. All Rights Reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "Text.\nAll rights reserved.\nLicensed under GPLv2": ["GPL-2.0"],
        LICENSE_TEXTS["MIT"].replace("without\nrestriction", "with restriction"): [],
        "Text.\nLicensed under a GPL 3.0 license": ["GPL-3.0"],
        "Text.\nLicensed under AGPL 3.0 license": ["AGPL-3.0"],
        "Not licensed under the MIT License.": [],
        "Licensed under the Apache License, Version 3.0.": [],
    }
    assert scan_license_texts(spark, cases) == [
        (licenses, False) for licenses in cases.values()
    ]


def test_detects_full_licenses_inside_longer_texts(spark, many_partitions):
    # The source files and their copyright holder are fictional.
    def make_source_file(license_text: str, width: int) -> str:
        wrapped = "\n\n".join(
            textwrap.fill(paragraph, width) for paragraph in license_text.split("\n\n")
        )
        header = f"Copyright 2020 Example.\nAll rights reserved.\n\n{wrapped}"
        return f"#!/bin/sh\n{textwrap.indent(header, '# ')}\nexit 0"

    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-2-Clause"]
    modified_mit = mit.replace("publish", "perform")
    cases = {
        make_source_file(LICENSE_TEXTS[name], width): [name]
        for name in LICENSE_TEXTS
        for width in (18, 80)
    }
    cases |= {
        make_source_file(
            LICENSE_TEXTS["Apache-2.0"].replace("License", "Licence"), 40
        ): ["Apache-2.0"],
        f"{generate_text(1, 100_000)}\n{mit}\n\n{generate_text(2, 50)}\n{bsd}\n{mit}": [
            "BSD-2-Clause",
            "MIT",
        ],
        f"{modified_mit}\n\n{mit}": ["MIT"],
        f"Terms\n{modified_mit}\nEnd": [],
        f"Terms\n{mit[:-20]}": [],
        f"{mit[:60]}\n" * 20_000: [],
    }
    assert scan_license_texts(spark, [*cases, *cases]) == 2 * [
        (licenses, False) for licenses in cases.values()
    ]


def test_custom_catalogue_replaces_built_in_catalogue(spark):
    entries = [
        ("B", "Use freely."),
        ("A", "use, freely"),
        ("Blank", "..."),
        (None, "x"),
        ("N",),
    ]
    catalogue_df = create_dataframe(spark, "license_id string, text string", entries)
    actual = scan_license_texts(
        spark, ["USE FREELY", "", "x", LICENSE_TEXTS["MIT"]], catalogue_df
    )
    assert actual == [(["A"], True), ([], False), ([], False), ([], False)]


def test_handles_null_empty_and_duplicate_rows(spark):
    schema = f"{DOCUMENTS_SCHEMA}, digest int, license_id int, licenses int"
    rows = [(1, None, 1, 1, 1), (2, ""), (3, "A b!"), (3, "A b!"), (None, "A b!")]
    empty_digest, ab_digest = (
        hashlib.sha256(normalized_text).hexdigest() for normalized_text in (b"", b"ab")
    )
    digests = {1: empty_digest, 2: empty_digest, 3: ab_digest, None: ab_digest}
    assert collect_sorted_rows(
        scan_licenses(create_dataframe(spark, schema, rows))
    ) == [(doc_id, [], False, digest) for doc_id, digest in digests.items()]
    assert scan_license_texts(spark, []) == []


def test_detects_sample_notices_without_false_positives(spark, larger_dir):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    expected = [
        (
            row["doc_id"],
            [notices[line] for line in notices.keys() & row["text"].split("\n")],
        )
        for row in read_raw_rows(larger_dir, "documents")
    ]
    assert any(licenses for _, licenses in expected)
    result_df = jobs.find_licenses(spark, larger_dir)
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == sort_rows(expected)
