"""The stages of the corpus pipeline on small made-up documents."""

import numpy as np

import corpus_pipeline as pipeline

rng = np.random.default_rng(3)


def prose(n):
    return " ".join("w%03d" % k for k in rng.integers(0, 400, n))


def test_repeated_and_missing_ids_lose_no_text(spark, tmp_path):
    twice, apart, none = prose(90), [prose(80), prose(80)], [prose(100), prose(70)]
    texts = [(1, twice), (1, twice), (2, apart[0]), (2, apart[1]), (None, none[0]), (None, none[1]), (None, none[1]), (None, "too short")]
    # Copies under several ids: the smallest stays, wherever it stands.
    copied = prose(60)
    texts += [(None, copied), (9, copied), (8, copied)] + [(k, prose(75)) for k in range(100, 130)]
    rows = [(i, t, "en", "s", len(t)) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([("a", prose(20))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in pipeline.STAGES[:4]:
        docs = pipeline.saved(stage(spark, docs, str(tmp_path)), "stage")
    found = sorted(((r.doc_id or 0, r.text) for r in docs.collect()))
    expected = [(1, twice), (2, apart[0]), (2, apart[1]), (0, none[0]), (0, none[1]), (8, copied), *[(i, t) for i, t in texts if i and i >= 100]]
    assert found == sorted(expected)
