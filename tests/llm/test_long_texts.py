"""Texts with very many matches take time in proportion to their length.  All texts are made up."""

import time

from lakeprep.llm import licenses, personal_data

MATCHES = 100_000
SCHEMA = "doc_id long, text string"
SECONDS = 60


def test_very_many_addresses_in_one_text(spark):
    values = [f"10.{i >> 16}.{i >> 8 & 255}.{i & 255}" for i in range(MATCHES)]
    docs = spark.createDataFrame([(1, " ".join(values))], SCHEMA)
    begun = time.monotonic()
    spans = personal_data.find_personal_data(docs).first()["spans"]
    assert time.monotonic() - begun < SECONDS
    assert [s["value"] for s in spans if s["kind"] == "ip"] == values
    assert all(docs_text[s["start"] : s["end"]] == s["value"] for docs_text in [" ".join(values)] for s in spans)


def test_very_many_licence_sentences_in_one_text(spark):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
        "so, subject to the following conditions: "
    )
    notice = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    between = "All rights reserved. " * MATCHES
    docs = spark.createDataFrame([(1, grant + between), (2, grant + between + notice), (3, notice + " " + grant)], SCHEMA)
    begun = time.monotonic()
    found = {r["doc_id"]: r for r in licenses.scan_licences(docs).collect()}
    assert time.monotonic() - begun < SECONDS
    assert found[1]["licences"] == ["LicenseRef-all-rights-reserved"]
    assert found[2]["licences"] == ["MIT", "LicenseRef-all-rights-reserved"]
    assert found[3]["licences"] == []
    assert len(found[2]["sentence_ids"]) == MATCHES + 2
