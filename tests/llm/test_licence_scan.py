import textwrap

import pyarrow as pa
import pytest

from motevault.llm import queries
from motevault.llm.licence_scan import fit_licence_model, scan_licences
from motevault.llm.licence_templates import TEMPLATES
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, prose

# Notices whose wording is not in the training data. The copyright holders are fictional.
HELD_OUT_NOTICES = {
    "Widgets is available under the MIT license; see the file for details.": "mit",
    "Copyright 2020 Acme. All rights reserved. Licensed under the Apache License, Version 2.0 "
    '(the "License");': "apache",
    "# Distributed under the terms of the GNU General Public License v2": "gpl",
    " * Covered by the GNU Lesser General Public License, version 2.1 or later.": "lgpl",
    "Our server uses the GNU AFFERO GENERAL PUBLIC LICENSE.": "agpl",
    "Photo: A. Nobody, CC BY-SA 3.0": "cc-by-sa",
    "Text is available under CC BY-NC 2.5 unless noted.": "cc-by-nc",
    "Figure 2 (CC BY 3.0)": "cc-by",
    "The tool ships with a BSD 3-Clause License.": "bsd",
    "© 2019 Acme Ltd. ALL RIGHTS RESERVED": "proprietary",
}
NEGATIVE_EXAMPLES = (
    "Er kam mit der Lizenz und mit dem Hund.",
    "His pilot's license expired, so the general took the public bus.",
    "The album was released under a different name.",
    "Apache Spark version 4.1 is out.",
    "Tables are reserved for all guests; human rights are the topic.",
)


@pytest.fixture(scope="module")
def model(spark):
    background = [
        *(prose(seed) for seed in range(200)),
        *["Released under the MIT License."] * 50,
    ]
    return fit_licence_model(corpus.documents(spark, [*EDGE_CASE_TEXTS, *background]))


def test_classifies_every_template(model):
    expected = [family for family, notices in TEMPLATES.items() for _ in notices]
    notices = pa.array([notice for notices in TEMPLATES.values() for notice in notices])
    assert model.notices(notices)[1].tolist() == expected


def test_finds_held_out_notice_spans_without_false_positives(spark, model):
    texts = [
        f"é😀 {prose(1)}\n{line}\n{prose(2)}"
        for line in [*HELD_OUT_NOTICES, *NEGATIVE_EXAMPLES]
    ]
    rows = collect_sorted_by_id(scan_licences(corpus.documents(spark, texts), model))
    actual = {
        text[notice.start : notice.end]: notice.family
        for row, text in zip(rows, texts, strict=True)
        for notice in row.notices
    }
    assert actual == HELD_OUT_NOTICES


def test_rejects_prediction_without_template_match(model):
    shuffled_keywords = "mozilla mpl mozilla public form subject"
    assert model.notices(pa.array([shuffled_keywords]))[0].size == 0


def test_blank_line_separator_treats_wrapped_notice_as_one_paragraph(spark, model):
    text = "Intro.\n\nThis work is licensed under the GNU\nLesser General Public\nLicense.\n\nEnd."
    (row,) = scan_licences(
        corpus.documents(spark, [text]), model, separator="\n\n"
    ).collect()
    assert [notice[:3] for notice in row.notices] == [("lgpl", 8, len(text) - 6)]


def find_notice_spans(spark, model, texts: list[str]) -> list[list[tuple]]:
    rows = collect_sorted_by_id(scan_licences(corpus.documents(spark, texts), model))
    return [[notice[:3] for notice in row.notices] for row in rows]


def test_query_finds_wrapped_notices_without_title(spark, tmp_path):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        'of this software and associated documentation files (the "Software"), to deal\n'
        "in the Software without restriction, including without limitation the rights"
    )
    bsd = (
        " * Redistribution and use in source and binary forms, with or without\r\n"
        " * modification, are permitted provided that the following conditions\r\n"
        " * are met:"
    )
    rows = corpus.make_document_rows([f"é😀\n{mit}\nEnd.", bsd, *map(prose, range(50))])
    actual = collect_sorted_by_id(
        queries.licence_scan(spark, corpus.write_table(tmp_path, rows))
    )
    assert [row.spans for row in actual[:2]] == [
        f"mit:3:{3 + len(mit)}",
        f"bsd:0:{len(bsd)}",
    ]
    assert not any(row.n_notices for row in actual[2:])


def test_each_template_yields_one_notice_at_any_wrap_width(spark, model):
    wrapped_notices = [
        (family, textwrap.fill(notice, width, break_long_words=False))
        for family, notices in TEMPLATES.items()
        for notice in notices
        for width in (1, 12, 25, 40, 72)
    ]
    actual = find_notice_spans(spark, model, [text for _, text in wrapped_notices])
    assert actual == [[(family, 0, len(text))] for family, text in wrapped_notices]


def test_does_not_merge_complete_notices_on_adjacent_lines(spark, model):
    notices = [(family, notice) for family in TEMPLATES for notice in TEMPLATES[family]]
    expected = {
        f"{first}\n{second}": [
            (first_family, 0, len(first)),
            (second_family, len(first) + 1, len(first + second) + 1),
        ]
        for first_family, first in notices
        for second_family, second in notices
    }
    assert (
        dict(
            zip(expected, find_notice_spans(spark, model, list(expected)), strict=True)
        )
        == expected
    )


def test_ignores_fragments_in_different_documents_or_far_apart(spark, model):
    fragmented_text = (
        f"This work has been\n{prose(1, 200)}\ndedicated to the public domain."
    )
    assert (
        find_notice_spans(
            spark, model, [*["All rights", "reserved."] * 20, fragmented_text]
        )
        == [[]] * 41
    )


def test_query_handles_edge_case_texts_and_scans_entire_long_document(spark, tmp_path):
    long_text = (
        f"All rights reserved.\n{prose(1, 400_000)}\nLicensed under CC BY-NC 4.0."
    )
    rows = corpus.make_document_rows([long_text, *EDGE_CASE_TEXTS])
    long_row, *edge_case_rows = collect_sorted_by_id(
        queries.licence_scan(spark, corpus.write_table(tmp_path, rows))
    )
    assert long_row.families == "cc-by-nc,proprietary"
    assert (
        long_row.spans
        == f"proprietary:0:20,cc-by-nc:{len(long_text) - 28}:{len(long_text)}"
    )
    assert long_row.probability > 0.9
    assert [row[1:] for row in edge_case_rows] == [(0, "", "", None)] * len(
        EDGE_CASE_TEXTS
    )
