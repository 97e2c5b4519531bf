"""Test the licence classifier on notices not seen during training."""

import re

import pytest

from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame
from tillhouse.llm.licence_model import (
    UNKNOWN,
    generate_notice_examples,
    train_licence_model,
)
from tillhouse.llm.licences import scan_licences

# Synthetic sentences written for these tests.
UNSEEN_NOTICES = {
    "This code is licensed under the Apache License, Version 2.0 (the 'License').": "Apache",
    "THE LIBRARY IS RELEASED UNDER THE MIT LICENCE!!": "MIT",
    "Our tools are distributed under the BSD 3-Clause license, see the file.": "BSD",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "It is licensed under the GNU Lesser General Public License version 3 or later.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo by A. Reader, licensed under CC BY 4.0": "CC-BY",
    "Text is available under CC BY-SA 4.0; other terms may apply.": "CC-BY-SA",
    "Licensed | under | CC | BY-NC | 4.0.": "CC-BY-NC",
    "The author has released it into the public domain as free and unencumbered software.": "public-domain",
    "© 2031 Orrovia Press. All Rights Reserved.": "proprietary",
    "Licensed under the Orrovia Community License, Version 2.0.": UNKNOWN,
    "The Apache helicopter was shown to the general public at MIT.": UNKNOWN,
    "Er ist mit dem Hund und mit der Katze mit uns gekommen.": UNKNOWN,
    "All tables are reserved, as are the rights to the film.": UNKNOWN,
    "He was licensed to fish, under the terms of a local permit.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(generate_notice_examples(spark))


def test_held_out_accuracy_exceeds_threshold(model):
    assert model.held_out_accuracy > 0.85


def test_classifies_unseen_notices_standalone_and_embedded_in_text(spark, model):
    texts = [
        template.format(text)
        for template in ("{}", f"{generate_text(1, 80)} {{}} {generate_text(2, 80)}")
        for text in UNSEEN_NOTICES
    ]
    predictions = dict(
        scan_licences(documents(spark, enumerate(texts)), model)
        .select("doc_id", "license")
        .collect()
    )
    assert [predictions[doc_id] for doc_id in range(len(texts))] == [
        *UNSEEN_NOTICES.values()
    ] * 2


def test_prediction_requires_template_match(spark, model):
    docs = documents(spark, [(1, "Apache License, Apache Software")])
    assert scan_licences(docs, model, min_template_share=0).first().license == "Apache"
    assert scan_licences(docs, model).first().license == UNKNOWN


def test_handles_edge_case_rows_and_multiple_notices_without_python_udfs(
    spark, model, capsys
):
    multi_notice_text = f"Released under the MIT License.\n{generate_text(3, 50_000)}\n\nAll rights reserved.\nAll rights reserved."
    rows = [(5, multi_notice_text), (5, multi_notice_text), (None, multi_notice_text)]
    scanned_df = scan_licences(
        with_conflicting_columns(documents(spark, make_edge_case_documents() + rows)),
        model,
    )
    actual = [
        (row.doc_id, *row.licenses, *(notice.paragraph for notice in row.notices))
        for row in scanned_df.collect()
    ]
    expected_notices = [(doc_id, "MIT", "proprietary", 0, 3, 4) for doc_id, _ in rows]
    assert to_multiset(actual) == to_multiset(
        expected_notices + [row[:1] for row in make_edge_case_documents()]
    )
    assert scan_licences(documents(spark, []), model).count() == 0
    scanned_df.explain()
    assert not re.search("Python|InArrow|Pandas", capsys.readouterr().out)


def test_trains_custom_licence_families_without_examples(spark):
    notices = {
        "house": ["Shared under the Orrovia House Terms."],
        "guild": ["For members of the guild only."],
    }
    custom_model = train_licence_model(
        frame(spark, "text string, family string", [(None, None)]), notices
    )
    scanned_df = scan_licences(
        documents(spark, [(1, "It is shared under the Orrovia house terms")]),
        custom_model,
    )
    assert scanned_df.first().license == "house"
