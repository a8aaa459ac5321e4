"""License notices with changed words, case and surroundings."""

from cartwheel.llm import license_scan


def test_notices(spark):
    texts = {
        1: "Ünder. Licensed under the Apache License, Version 2.0.\nMore text.",
        2: "RELEASED UNDER THE MIT LICENSE! and later: licensed  under CC-BY-NC 4.0",
        3: "Redistribution and use in source and in binary forms, with or without any modification, is permitted provided that the "
           "following conditions are met:",
        4: "Licensed under nothing; the general public may read it.", 5: "Released under", 6: None, 8: "the MIT License.", 9: "", 7: "word " * 5000 + "Licensed under CC BY 4.0",
    }
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, license string")
    rows = license_scan.license_notices(frame).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [
        (1, "Apache-2.0"), (2, "CC-BY-NC-4.0"), (2, "MIT"), (3, "BSD-3-Clause"), (7, "CC-BY-4.0")]
    spans = {(r.doc_id, r.license): texts[r.doc_id].encode()[r.begin:r.end].decode() for r in rows}
    assert spans[1, "Apache-2.0"] == "Licensed under the Apache License, Version 2.0"
    assert spans[2, "MIT"] == "RELEASED UNDER THE MIT LICENSE"
    assert spans[7, "CC-BY-4.0"] == "Licensed under CC BY 4.0"
    assert all(0.8 <= r.coverage <= 1 for r in rows)


def test_empty_table(spark):
    assert license_scan.license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
