"""The corpus jobs on a small data folder with odd rows, and on one without rows."""

import tempfile

import pytest

from mediaspend.llm import queries

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, kept string, row long",
    "labels": "doc_id long, quality int, toxic int, source string",
    "embeddings": "vec_id long, embedding array<float>, label int, key string",
}
PROSE = "the old man walked down to the harbour and looked at the boats that came in from the sea . "
# Made-up documents: prose, a Chinese text without blanks, repeated words, empty and missing ones.
DOCUMENTS = [
    (1, PROSE, "en", "a", "x", 0), (2, "这是一个关于海港和渔船的故事" * 5, "zh", None, "x", 0), (3, "buy now " * 40, "en", "a", "x", 0),
    (4, None, None, None, None, None), (5, "", "en", "b", "x", 0), (6, PROSE, "en", "b", "x", 0), (7, "mail me: ann@example.com", "en", "b", "x", 0),
]
ROWS = {"documents": DOCUMENTS, "labels": [(1, 1, 0, "x"), (3, 0, 1, "x"), (9, None, None, None)],
        "embeddings": [(i, [0.1 * i] * 8, i % 2 or None, "x") for i in range(5)] + [(9, None, 1, "x")]}
JOBS = [
    queries.personal_data, queries.source_mixture, queries.packed_sequences, queries.languages, queries.near_duplicate_classes,
    queries.exact_duplicates, queries.quality, queries.language_model_scores, queries.licences, queries.token_counts,
]


@pytest.fixture(scope="module")
def folders(spark):
    made = []
    for rows in (ROWS, {}):
        folder = tempfile.mkdtemp(prefix="corpus-")
        for table, schema in TABLES.items():
            spark.createDataFrame(rows.get(table, []), schema).write.parquet(f"{folder}/{table}.parquet")
        made.append(folder)
    return made


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_document_has_its_row(spark, folders, job):
    assert sorted(r["doc_id"] for r in job(spark, folders[0]).collect()) == [row[0] for row in DOCUMENTS]
    assert job(spark, folders[1]).count() == 0


def test_nothing_is_kept_that_fails_the_base_rules(spark, folders):
    found = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in queries.quality(spark, folders[0]).collect()}
    assert found == {1: (False, True), 6: (False, True), **{i: (True, False) for i in (2, 3, 4, 5, 7)}}


def test_codes_and_filter_audit(spark, folders):
    codes = queries.vector_codes_of_embeddings(spark, folders[0]).collect()
    assert sorted((r["vec_id"], r["code"], r["error"], r["label_error"]) for r in codes) == [(i, f"0{i}" * 4, 0, 0) for i in range(5)]
    assert queries.filter_interactions(spark, folders[0]).select("part").distinct().count() == 3
    for job in (queries.vector_codes_of_embeddings, queries.filter_interactions):
        assert job(spark, folders[1]).count() == 0
