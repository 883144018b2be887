"""The pipeline over stored tables, with column names that its stages use themselves."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from seclens.llm import lines
from seclens.llm.common import stored

CLASHING = ["_key", "_digest", "removed_lines", "digest", "key", "doc", "gone"]


def test_stages_keep_all_columns(spark, docs):
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long")).withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in CLASHING})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), name)
        kept = docs.collect()
        assert kept and docs.columns[-len(CLASHING):] == CLASHING
        assert all(r[c] == f"{c}{r['doc_id']}" for r in kept for c in CLASHING), name


def test_run_packs_what_the_stages_keep(spark, docs, tmp_path):
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    placed = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert placed and {r["doc_id"] for r in placed} < {r["doc_id"] for r in docs.collect()}
    used = Counter()
    for r in placed:
        used[r["sequence_id"]] += r["length"]
    assert max(used.values()) <= 1024
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_short_lines(spark):
    """Near repeats of a short Chinese sentence go; short numbered steps stay."""
    texts = ["今天天气很好我们一起去公园散步", "今天天气很好我们一起去公园跑步", "Step 1", "Step 2", "今天天气很好我们一起去公园散步吧", "Step 1", "天气", "天空"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(df).collect()}
    assert {i for i, text in found.items() if not text} == {1, 4, 5}
