"""Stages of the corpus pipeline on small tables with odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented benchmark items: a long one, a rare short one and an everyday phrase."""
    path = str(tmp_path_factory.mktemp("tables"))
    items = [("a", "How many marbles does the clockmaker keep in the seventh drawer"), ("b", "purple Zanzibar theorem"), ("c", "of the house"), (None, None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (None, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def prose(seed, words=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeilnorst", k=draw.randint(2, 9))) for _ in range(words)) + "."


def documents(spark, texts):
    rows = [(key, text, "en", "s", len(text or "")) for key, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, tables, name, stage):
    assert stage(spark, documents(spark, []), tables).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_clean_rows_without_ids_and_long_texts(spark, tables, name, stage):
    texts = [(None, prose(1)), (None, prose(2)), (1, prose(3)), (2, prose(4, 60_000))]
    kept = stage(spark, documents(spark, texts), tables)
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["1", "2", "None", "None"]


def test_contaminated_documents_go(spark, tables):
    leak = "HOW many marbles does the clockmaker keep in the seventh drawer?"
    texts = [(None, f"{prose(1)} {leak}"), (1, f"{prose(2)} {leak}"), (1, prose(3)), (2, f"{prose(4)} Purple Zanzibar theorem"), (None, None)]
    texts += [(k, f"{prose(k)} of the house") for k in range(10, 15)]
    kept = corpus_pipeline.decontamination(spark, documents(spark, texts), tables).collect()
    assert sorted((str(r.doc_id) for r in kept)) == ["1", "10", "11", "12", "13", "14", "None"]


def test_repeated_rows_leave_one_text(spark, tables):
    docs = documents(spark, [(1, prose(1)), (1, prose(1)), (2, prose(1)), (3, prose(2))])
    kept = corpus_pipeline.repeated_passages(spark, corpus_pipeline.near_duplicates(spark, docs, tables), tables).collect()
    assert {r.text for r in kept} == {prose(1), prose(2)} and 2 not in {r.doc_id for r in kept}
