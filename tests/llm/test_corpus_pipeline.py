"""Stages of the corpus pipeline on odd documents: without ids, repeated, or in unknown languages."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import SCHEMA, sentence


def kept(stage, spark, rows, data_dir=""):
    docs = spark.createDataFrame([(text, doc_id, "s", "c") for doc_id, text in rows], SCHEMA)
    return sorted(((r.doc_id, r.text) for r in stage(spark, docs, str(data_dir)).collect()), key=str)


def test_only_the_contaminated_text_of_an_id_goes(spark, tmp_path):
    item = sentence(1, 40)
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, sentence(2)), (None, sentence(3)), (7, sentence(4))]
    rows = [*clean, (None, item), (7, item)]
    assert kept(corpus_pipeline.drop_contaminated, spark, rows, tmp_path) == sorted(clean, key=str)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    copied, unnamed, repeated = sentence(1), sentence(2), sentence(3)
    rows = [(5, copied + " more"), (3, copied), (None, copied + " end"), (3, sentence(4))]
    rows += [(None, unnamed), (None, unnamed + " more"), *[(8, repeated)] * 3]
    found = kept(corpus_pipeline.keep_one_of_near_copies, spark, rows)
    assert len(found) == 4
    assert {(3, copied), (3, sentence(4)), (8, repeated)} < set(found)
    assert [text.startswith(unnamed) for doc_id, text in found if doc_id is None] == [True]


def invented(seed: int, syllables: str) -> str:
    """Words of an invented language, made of its syllables."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(60))


def test_only_documents_in_learned_languages_stay(spark):
    first, second, similar = "ka to mi ru se", "bel dor fin gam hul", "kat tom mir rus sek"
    rows = [(i, invented(i, (first, second)[i % 2]), ("aa", "bb")[i % 2]) for i in range(40)]
    rows += [(50, invented(50, first), None), (51, invented(51, similar), None), (52, "12 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    stage = corpus_pipeline.keep_known_languages
    assert sorted(r.doc_id for r in stage(spark, docs, "").collect()) == [*range(40), 50]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert stage(spark, unlabelled, "").count() == len(rows)
