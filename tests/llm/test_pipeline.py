"""The corpus pipeline from end to end. All texts are made up for these tests."""

import os
import random

import corpus_pipeline
from lacuna.llm.tables import working_tables, written
from lacuna.session import shared_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, kept string"


def write_tables(spark, scratch, docs, items) -> str:
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_take_effect(spark, scratch):
    rng = random.Random(8)

    def words(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))

    clean = [(i, words(120), "en", "ab"[i % 2], None, i, "x") for i in range(40)]
    item = words(30)
    near = [(100 + i, f"{clean[i][1]} {words(3)}", "en", "a", None, i, "x") for i in range(5)]
    odd = [(200, None, None, None, None, None, None), (201, "", "en", "a", 0, 1, "x"), (202, "too short", "en", "b", 9, 1, "x")]
    leaked = (300, f"{words(60)} {item} {words(60)}", "en", "a", None, 7, "x")
    root = write_tables(spark, scratch, [*clean, *near, *odd, leaked, clean[0]], [("q", item), ("none", None)])
    before = set(os.listdir(f"{shared_dir(spark)}/tables")) if os.path.isdir(f"{shared_dir(spark)}/tables") else set()
    found = corpus_pipeline.run(spark, root).collect()
    ids = {r["doc_id"] for r in found}
    assert ids <= {*range(40), 300} and len(ids) > 25
    assert all(item not in r["text"] and r["kept"] == "x" and r["size"] == (7 if r["doc_id"] == 300 else r["doc_id"]) for r in found)
    assert sorted({r["shard"] for r in found}) == list(range(16))
    # One table stays for each stage.
    assert len(set(os.listdir(f"{shared_dir(spark)}/tables")) - before) == len(corpus_pipeline.STAGES)


def test_empty_tables(spark, scratch):
    assert corpus_pipeline.run(spark, write_tables(spark, scratch, [], [])).count() == 0


def test_only_results_outlive_their_block(spark):
    with working_tables(spark):
        gone, kept = written(spark.range(3)), written(spark.range(4), result=True)
        files = [f.removeprefix("file://") for f in gone.inputFiles()]
        assert gone.count() == 3 and all(map(os.path.exists, files))
    assert kept.count() == 4 and not any(map(os.path.exists, files))
