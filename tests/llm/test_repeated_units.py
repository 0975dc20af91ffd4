"""Which passages stay and go, and that the offsets fit the original text."""

from __future__ import annotations

from crashlens.llm.repeated_units import remove_repeats

PASSAGE = "This passage of the test has more than ten words in it. It goes on with a second sentence\nand a second line."


def test_first_occurrence_stays(spark):
    rows = [
        (3, f"Own start here. {PASSAGE} Own end."),
        (1, f"Before. {PASSAGE}"),
        (2, f"{PASSAGE.upper().replace(' ', '  ')}\nMore own words."),
        (4, "Yes. It is. No words shared but these."),
        (5, "Yes. It is. Other words altogether."),
        (6, f"{PASSAGE}\nBetween them.\n{PASSAGE}"),
        (7, None), (8, ""), (9, " \n"), (None, f"{PASSAGE}"), (10, "one " * 60000),
        (11, "Twice the very same row with id and text, that is one document."),
        (11, "Twice the very same row with id and text, that is one document."),
    ]
    docs = spark.createDataFrame([(i, t, "u", 1) for i, t in rows], "doc_id long, text string, units string, removed_spans int")
    got = [(r.doc_id, r.text, r.removed_spans, r.units) for r in remove_repeats(docs).collect()]
    texts = {i: t for i, t, _, _ in got}
    originals = dict(rows)
    for i, text, spans, units in got:
        rest = originals[i]
        for start, end in reversed(spans):
            rest = rest[:start] + rest[end:]
        assert text == rest and units == "u"
    assert len(got) == len(rows)
    for same in (1, 4, 5, 7, 8, 9, 10, 11):
        assert texts[same] == originals[same]
    assert texts[3] == "Own start here. Own end."
    assert texts[6].strip() == "Between them."
    assert texts[None] == ""
    assert "second" not in texts[2].lower() and texts[2].endswith("More own words.")
    assert remove_repeats(docs.limit(0)).count() == 0


def test_short_repeated_lines_go(spark):
    footer = "Read on. Next page."
    rows = [
        (1, f"One starts here.\n{footer}\nOne ends."),
        (2, "Two starts here.\n\n...read on, NEXT page\nTwo ends."),
        (3, f"{footer} Three goes on in the same line."),
        (4, f"Four.\n{footer}"),
        (5, "Menu\nFive.\nMenu\n- - -\nFive ends."),
        (6, "- . Six"),
    ]
    got = {r.doc_id: r.text for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {
        1: rows[0][1], 2: "Two starts here.\n\nTwo ends.", 3: rows[2][1], 4: "Four.\n", 5: "Menu\nFive.\n- - -\nFive ends.", 6: "- . Six",
    }
