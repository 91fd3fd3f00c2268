"""The corpus pipeline on made-up documents."""

import corpus_pipeline
from lakeprep.session import new_work_dir


def test_each_stage_acts_on_what_the_one_before_kept(spark):
    folder = new_work_dir(spark, "pipeline-test")
    own = [" ".join(f"{w}{i}" for w in "every document has words of its own that no other text repeats".split()) for i in range(6)]
    item = "which of the following planets is the largest one in our solar system today"
    shared = "subscribe to our newsletter to get more of this"
    texts = [own[0], own[0], f"{own[1]}\n{shared}", f"{own[2]}\n{shared}", f"{own[3]}\n{shared}", f"{own[4]} {item}", own[5], None]
    rows = [(i, t, "en", f"s{i}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids", "decoded"]
    found = {r["doc_id"]: r for r in result.collect()}
    assert sorted(found) == [0, 2, 3, 4, 6, 7]
    assert shared in found[2]["text"] and found[3]["text"] == own[2] and found[3]["n_chars"] == len(own[2])
    assert all(r["decoded"] == (r["text"] or "") for r in found.values())
