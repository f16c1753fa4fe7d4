"""Every stage of the corpus pipeline on small made-up documents with repeated ids, nulls and an empty table."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=80):
    return " ".join(f"w{random.Random(seed * 1000 + i).randrange(4000)}" for i in range(words))


ITEM = "A farmer has 12 apples and gives 5 of them to the neighbour , how many apples does the farmer keep for the winter market ?"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Labelled documents, of which those with an insult are toxic, and one benchmark item."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    labelled = [(i, prose(i) + (" you vile scumrat" if i % 4 == 0 else ""), "en", "web", 0) for i in range(400)]
    spark.createDataFrame(labelled, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (None, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


ODD = [(5, prose(900), None, None, None), (5, prose(901), "en", "web", 1), (6, prose(900), "en", "web", 2), (None, prose(902), "de", None, 3),
       (7, None, "en", "web", 4), (8, "", "en", "book", 5), (8, "", "en", "book", 5)]
OWN = {prose(900), prose(901), prose(902), None, ""}


def texts(rows):
    return {r.text for r in rows}


def test_stages_keep_clean_documents_and_their_columns(spark, base):
    docs = spark.createDataFrame([*ODD, (20, prose(903) + " you vile scumrat", "en", "web", 0)], SCHEMA)
    mild = corpus_pipeline.drop_toxic(spark, docs, base)
    assert mild.columns == docs.columns and texts(mild.collect()) == OWN and mild.count() == len(ODD)

    odd = spark.createDataFrame(ODD, SCHEMA)
    single = corpus_pipeline.drop_similar(spark, odd, base)
    assert single.columns == docs.columns and texts(single.collect()) == OWN and single.count() == len(OWN)

    leaked = odd.union(spark.createDataFrame([(30, f"{prose(904, 30)} {ITEM.replace('12', '31')} {prose(905, 30)}", "en", "web", 0)], SCHEMA))
    clean = corpus_pipeline.drop_leaked(spark, leaked, base)
    assert clean.columns == docs.columns and sorted(map(str, clean.collect())) == sorted(map(str, odd.collect()))

    mixed = corpus_pipeline.mix(spark, odd, base)
    assert mixed.columns == docs.columns and texts(mixed.collect()) == OWN
    assert {"doc_id", "start", "n_tokens", "ids_crc32"} <= set(corpus_pipeline.write_ids(spark, odd, base).columns)


def test_stages_take_an_empty_table(spark, base):
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, base).count() == 0


def test_a_long_text_keeps_its_length_in_tokens(spark, base):
    long = spark.createDataFrame([(1, prose(7, 60_000), "en", "web", 0)], SCHEMA)
    assert corpus_pipeline.write_ids(spark, long, base).first().n_tokens > 60_000
