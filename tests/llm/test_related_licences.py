"""Notices of related licences are told apart."""

from eventide.llm.licenses import NOTICES, OTHER_NOTICES, license_spans


def test_each_notice_has_its_own_label_only(spark):
    notices = [*NOTICES.items(), *OTHER_NOTICES]
    notices.append(("cc-by", NOTICES["cc-by"].replace("4.0 International", "3.0 Unported")))
    rows = [(i, f"some words before {notice} and some after") for i, (_, notice) in enumerate(notices)]
    found = {r.doc_id: r for r in license_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (label, _) in enumerate(notices):
        assert set(found[i].labels) - set(found[i].phrase_labels) <= {label} and label in found[i].labels, (label, found[i])
