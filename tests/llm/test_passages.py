"""Benchmark passages and recurring lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from bottega.llm import decontamination, line_templates


def brute_force(text, items, window):
    words, hit, named = decontamination.words(text), set(), set()
    for item, content in items:
        found = decontamination.words(content)
        length = min(window, len(found))
        for start in range(len(found) - length + 1 if length else 0):
            for at in range(len(words) - length + 1):
                if words[at:at + length] == found[start:start + length]:
                    hit |= set(range(at, at + length))
                    named.add(item)
    return len(words), len(hit), sorted(named)


def test_search_equals_brute_force(spark, odd_documents, no_documents):
    items = [(1, "fox jumps over the lazy DOG again and again"), (2, "lazy, dog"), (3, None), (4, "?!"), (5, "farm"),
             (6, "word5 and-5 word6 and-6 word7"), (6, "東京"), (None, "id")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    named = [("" if item is None else str(item), text) for item, text in items]
    rows = odd_documents.filter("length(text) < 1000 or text is null").select(F.struct("doc_id", "text").alias("row"), "text")
    for pass_bytes in (10**6, 20):
        found = decontamination.find_benchmark_words(rows, benchmark, "row", window=4, pass_bytes=pass_bytes).collect()
        assert len(found) == rows.count()
        for row in found:
            assert (row.n_words, row.n_hit, row["items"]) == brute_force(row.row.text, named, 4)
    assert decontamination.find_benchmark_words(no_documents, benchmark).collect() == []
    assert {row.n_hit for row in decontamination.find_benchmark_words(rows, benchmark.limit(0), "row").collect()} == {0}


def test_lines_with_a_shared_template_stay_in_one_document_only(spark):
    notice = "Page {} of this archive was last changed by the {} team and may be copied freely"
    rows = [(1, f"first text here\n{notice.format(12, 'library')}"), (2, f"{notice.format(7, 'museum')}\nsecond text there"),
            (3, "third text\nnobody else has this line of words"), (4, "third text\nnobody else has this line of words"),
            (5, None), (6, ""), (7, "ok yes\nok yes"), (8, "ok yes")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("dropped_lines", F.lit("old"))
    found = {row.doc_id: (row.text, row.dropped_lines) for row in line_templates.drop_recurring_lines(documents).collect()}
    assert found == {key: (text, 0) for key, text in rows} | {2: ("second text there", 1)}


def test_a_passage_inside_longer_lines_stays_in_one_document_only(spark):
    passage = "All parcels leave our store in the north within 2 days. Returns are free for as long as the box is unopened."
    rows = [(1, f"Wooden train. {passage} Red."), (2, f"A doll's house with nine rooms! {passage} It has lights.\nNew."),
            (3, f"Kites.\n{passage}\nFly high."), (4, "Is it. A line  of. short ones")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: (row.text, row.dropped_lines) for row in line_templates.drop_recurring_lines(documents).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("A doll's house with nine rooms! It has lights.\nNew.", 1),
                     3: ("Kites.\nFly high.", 1), 4: (rows[3][1], 0)}


def test_line_templates_on_odd_rows(odd_documents, no_documents):
    found = line_templates.drop_recurring_lines(odd_documents)
    assert found.count() == odd_documents.count()
    assert set(found.columns) == set(odd_documents.columns)
    assert line_templates.drop_recurring_lines(no_documents).collect() == []
