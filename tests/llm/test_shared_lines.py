"""Lines that many documents of a host share. All documents are made up for the test."""

import corpus_pipeline
from eventide.llm.quality import quality_rules


def _line(name: str, words: int = 10) -> str:
    return " ".join(f"{name}w{i}" for i in range(words))


def test_documents_that_share_most_lines_are_counted_apart(spark):
    shared = "\n".join(_line(f"shared{i}") for i in range(20))
    rows = [(f"{shared}\n{_line(f'own{i}')}", "host") for i in range(60)]
    judged = quality_rules(spark.createDataFrame(rows, "text string, source string"), max_documents=50).collect()
    assert {(r.boilerplate_words, r.kept) for r in judged} == {(200, False)}


def test_boilerplate_lines_are_removed_from_kept_documents(spark):
    rows = [(f"Read more\n{_line(f'own{i}', 60)}\n\nread  MORE", "host", 0) for i in range(120)]
    documents = spark.createDataFrame(rows, "text string, source string, n_chars long")
    kept = corpus_pipeline.good_documents(spark, documents, "").collect()
    assert {(r.text, r.n_chars) for r in kept} == {(f"{own}\n", len(own) + 1) for own in (_line(f"own{i}", 60) for i in range(120))}


def test_documents_left_too_short_are_left_out(spark):
    rows = [(f"{_line('shared', 30)}\n{_line(f'own{i}', 40)}", "host") for i in range(12)]
    judged = quality_rules(spark.createDataFrame(rows, "text string, source string"), max_documents=10).collect()
    assert {(r.base_failed, r.kept) for r in judged} == {(False, False)}
