"""Test license detection. The copyright holders and the "Example" license are fictional."""

import random
import re
import textwrap
from pathlib import Path

import pytest

from barloom.llm import known_licenses as known
from barloom.llm import queries
from barloom.llm.licenses import read_license_catalog, scan_licenses
from tests.llm.corpus import collect_by_id, documents, generate_words
from tests.llm.plain_licenses import canonicalize, reference_license_scan

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_full_license_texts_match_regardless_of_formatting(spark):
    wrapped_mit = "\n".join(
        f" * {line}" for line in textwrap.wrap(known.MIT.upper(), 31)
    )
    bsd_variant = (
        known.TEXTS["BSD-3-Clause"]
        .replace("1.", "(a)")
        .replace("2.", "*")
        .replace("HOLDER ", "OWNER ")
    )
    cases = [
        (
            f"The MIT Licence\r\n\r\nCopyright (c) 2031 Nobody\r\n\r\n{known.MIT}",
            ["MIT"],
            True,
        ),
        (f"/* © Nobody\n{wrapped_mit}\n */", ["MIT"], True),
        (
            f"Copyright 1999, Nobody\nAll rights reserved.\n\n{bsd_variant}",
            ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
            True,
        ),
        (known.MIT.replace("free of charge", "for a fee"), [], False),
        (
            "Prose.\nlicenced under CC BY-NC 4.0\nMore.\nReleased under the MIT License.",
            ["CC-BY-NC-4.0", "MIT"],
            False,
        ),
        (
            f"Prose.\n\n{known.MPL_HEADER}\n\n" + "More prose. " * 200_000,
            ["MPL-2.0"],
            False,
        ),
        ("This is not released under the MIT License.", [], False),
        (None, [], False),
        ("", [], False),
    ]
    result = collect_by_id(
        scan_licenses(
            documents(spark, [text for text, _, _ in cases]),
            known.build_known_license_catalog(spark),
        )
    )
    assert [
        (result[doc_id]["licenses"], result[doc_id]["is_license_text"])
        for doc_id in range(len(cases))
    ] == [case[1:] for case in cases]


def run_license_scan(spark, texts) -> list[tuple[list[str], bool]]:
    result = collect_by_id(
        scan_licenses(documents(spark, texts), known.build_known_license_catalog(spark))
    )
    return [
        (result[doc_id]["licenses"], result[doc_id]["is_license_text"])
        for doc_id in range(len(texts))
    ]


def test_embedded_license_detection_matches_brute_force(spark):
    def build_source_file(license_text: str, comment_prefix: str) -> str:
        lines = f"Copyright (c) 2031 Nobody\n\n{license_text}".split("\n")
        return (
            "\n".join(f"{comment_prefix} {line}" for line in lines)
            + "\nimport os\nprint(os.name)"
        )

    bsd_with_holder = re.sub(
        "(?i)the copyright holders?( or contributors)?",
        "Nobody Inc.",
        known.TEXTS["BSD-3-Clause"],
    )
    cases = {
        f"This tool is free. {known.MIT}": ["MIT"],
        f"It is ours.\n\n{known.MIT}\n\nA part is theirs:\n{known.ISC} Enjoy!": [
            "ISC",
            "MIT",
        ],
        build_source_file(known.MIT, "#"): ["MIT"],
        build_source_file(known.TEXTS["BSD-3-Clause"], "//"): ["BSD-3-Clause"],
        build_source_file(known.APACHE_HEADER, " *"): ["Apache-2.0"],
        "Copyright 2020 Foo. Released under the MIT License.": ["MIT"],
        "Copyright 2020 Foo. All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
        f"Copyright 2020 Foo Inc. {known.ISC}": ["ISC"],
        "Released under the MIT License unless you sell it.": [],
        known.MIT.replace("conditions:", "conditions: Pay us."): [],
        build_source_file(bsd_with_holder, "#"): ["BSD-3-Clause"],
        known.MIT.replace("THE AUTHORS OR", "NOBODY & SONS, OR OTHER"): ["MIT"],
        bsd_with_holder.replace("without specific", "even with"): [],
    }
    rng, catalog = random.Random(0), {}
    for license_id, text in known.build_short_license_texts():
        catalog.setdefault(canonicalize(text), set()).add(license_id)
    fragments = [
        *cases,
        *(text for _, text in rng.sample(known.build_short_license_texts(), 30)),
        *generate_words(rng, 30),
    ]
    mixed_texts = [
        rng.choice([" ", ". ", "\n", "\n\n"]).join(rng.sample(fragments, 4))
        for _ in range(120)
    ]
    actual = run_license_scan(spark, [*cases, *mixed_texts])
    assert [licenses for licenses, _ in actual[: len(cases)]] == list(cases.values())
    assert actual == [
        reference_license_scan(text, catalog) for text in (*cases, *mixed_texts)
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.exists(), reason="this system has no licence texts"
)
def test_long_licenses_match_with_or_without_appendix(spark):
    license_ids_by_file = {
        "Apache-2.0": "Apache-2.0",
        "CC0-1.0": "CC0-1.0",
        "LGPL-3": "LGPL-3.0",
        "MPL-2.0": "MPL-2.0",
    }
    texts = [(SYSTEM_LICENSES / name).read_text() for name in license_ids_by_file]
    gpl_terms = "".join(
        (SYSTEM_LICENSES / "GPL-3")
        .read_text()
        .partition("END OF TERMS AND CONDITIONS")[:2]
    )
    actual = run_license_scan(
        spark,
        [
            *texts,
            f"Read this first.\n{gpl_terms}",
            texts[0].replace("perpetual", "brief"),
        ],
    )
    assert actual[:4] == [
        ([license_id], True) for license_id in license_ids_by_file.values()
    ]
    # The modified Apache text no longer matches the full license, but still contains its notice.
    assert actual[4:] == [(["GPL-3.0"], False), (["Apache-2.0"], False)]


def test_reads_catalog_from_directory_and_handles_edge_cases(
    spark, tmp_path, no_broadcasts
):
    files = {
        "Example-1.0+.txt": "Do as you\nplease.",
        "Twin.txt": "do as you please",
        "Blank.txt": "--",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    catalog_df = read_license_catalog(spark, str(tmp_path))
    docs_df = documents(
        spark, [(1, "Do as you please!"), (1, "Do as you please!"), (None, "--")]
    )
    assert {
        row.doc_id: row.licenses for row in scan_licenses(docs_df, catalog_df).collect()
    } == {1: ["Example-1.0+", "Twin"], None: []}
    assert [
        row.licenses for row in scan_licenses(docs_df, catalog_df.limit(0)).collect()
    ] == [[], []]
    assert scan_licenses(docs_df.limit(0), catalog_df).count() == 0


def test_query_plan_has_no_python_operators(spark, sample_corpus):
    result_df = queries.license_scan(spark, sample_corpus)
    assert result_df.where("n_licenses > 0").count() > 0
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
