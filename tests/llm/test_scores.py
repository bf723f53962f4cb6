"""Held-out accuracy of the text classifiers, and their behaviour on odd texts."""

import pytest
from pyspark.sql import functions as F

from vintagelake.llm import compression_quality, toxicity
from vintagelake.llm.tables import held_out, read_corpus


@pytest.mark.parametrize("label, module, score, limit", [("quality", compression_quality, compression_quality.score_quality, 0.3),
                                                         ("toxic", toxicity, toxicity.score_toxicity, 0.5)])
def test_held_out_accuracy(spark, data_dir, label, module, score, limit):
    docs, labels = (read_corpus(spark, f"{data_dir}/sf0.1", t) for t in ("documents", "labels"))
    model = module.train(docs, labels)
    unseen = score(docs, model).join(labels.where(held_out("doc_id")), "doc_id")
    right, falsely = unseen.agg(F.avg(((F.col("score") >= limit) == (F.col(label) == 1)).cast("int")),
                                F.avg(F.when(F.col("toxic") == 0, (F.col("score") >= limit).cast("int")))).first()
    assert right > 0.95
    assert label == "quality" or falsely < 0.02


@pytest.mark.parametrize("module, score", [(compression_quality, compression_quality.score_quality), (toxicity, toxicity.score_toxicity)])
def test_odd_texts_and_missing_labels(spark, documents, module, score):
    docs = documents([None, "", "word " * 20000, (2, "again"), (None, "no id")]).withColumn("score", F.lit("replaced"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = score(docs, module.train(docs, labels)).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
