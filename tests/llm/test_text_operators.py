"""Operators on small made-up tables against plain Python versions."""

import hashlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import chat, hosts
from storelens.llm.compression import fit_quality, quality_scores
from storelens.llm.contamination import contamination, proximity_matches
from storelens.llm.jaccard import near_duplicates
from storelens.llm.outliers import judge_quality
from storelens.llm.severity import fit_severity, graded_sample, severity
from storelens.llm.sharding import cuts, shard
from storelens.llm.suffixes import suffix_array, without_repeats

rng = np.random.default_rng(5)
WORDS = ["w%03d" % i for i in range(400)]


def prose(n):
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(120).split(), prose(60)
    near = []
    for k in range(12):
        words = list(base)
        for at in rng.choice(120, k % 4, replace=False):
            words[at] = "edit%d" % k
        near.append(" ".join(words))
    odd = [None, "", " \t\n", "one", "ONE", "one two", "aaaa" * 300, prose(3000), "é" * 250, "日本 " * 90]
    return near + [near[0]] * 3 + [prose(40) + " " + passage + " " + prose(30) for _ in range(4)] + odd + [prose(80) for _ in range(10)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, node string").cache()


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_near_duplicates_without_ids_are_compared(spark):
    groups = []
    for _ in range(8):
        words = prose(120).split()
        groups.append([" ".join(words[:k] + ["edit%d" % k] + words[k + 1 :]) for k in (10, 60, 110)])
    rows = [(None, t) for group in groups for t in group] + [(k, group[0] + " more") for k, group in enumerate(groups[:4])]
    # The fifth group's ends resemble each other only by way of texts without ids.
    chain = prose(100).split()
    rows += [(i, " ".join(chain[a : a + 70])) for i, a in ((20, 0), (None, 8), (None, 16), (21, 24))]
    found = Counter(tuple(r) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect())
    assert found == Counter({(None, None): 12, (20, 20): 1, (21, 20): 1, (None, 20): 2} | {(None, k): 3 for k in range(4)} | {(k, k): 1 for k in range(4)})


def test_suffix_array_orders_all_suffixes():
    for text in (b"mississippi", b"aaaa", b"abab" * 20, bytes(rng.integers(0, 3, 400, dtype=np.uint8))):
        assert suffix_array(np.frombuffer(text, np.uint8), len(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages_equal_a_count_of_all_stretches(documents, texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[k : k + 200] for d in data for k in range(len(d) - 199))
    found = {r.doc_id: bytes(r.kept) for r in without_repeats(documents).collect()}
    for i, d in enumerate(data):
        gone = {x for k in range(len(d) - 199) if count[d[k : k + 200]] > 1 for x in range(k, k + 200)}
        assert found[i] == bytes(b for k, b in enumerate(d) if k not in gone), i
    for row in without_repeats(documents, whole_characters=True).collect():
        bytes(row.kept).decode()


def test_repeated_passages_with_repeated_and_missing_ids(spark):
    passage, own = prose(60), [prose(30) for _ in range(4)]
    rows = [(1, prose(70)), (1, f"{own[0]} {passage}"), (None, f"{own[1]} {passage}"), (None, f"{own[2]} {passage}"), (1, own[3])]
    rows += [(2, prose(80))] * 2
    found = Counter((r.doc_id, bytes(r.kept).decode()) for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert sum(found.values()) == len(rows) and found[2, ""] == 2 and found[1, rows[0][1]] == found[1, own[3]] == 1
    assert all(passage[20:] not in text for _, text in found) and sum(doc is None for doc, _ in found) == 2


def test_contamination_finds_test_passages(spark, documents, texts):
    middle = texts[30].split()
    tests = [("a", " ".join(middle[5:30])), ("b", "one"), ("c", None), ("d", "never seen words"), ("e", " ".join(middle[40:48] + ["new"] + middle[48:56]))]
    tests = spark.createDataFrame(tests, "item_id string, text string")
    found = {r.doc_id: r for r in contamination(documents, tests).collect()}
    assert len(found) == len(texts)
    assert (found[30].n_hit, found[30].items, found[30].contaminated) == (25, ["a"], True)
    assert found[texts.index("one")].items == found[texts.index("ONE")].items == ["b"] and found[texts.index(None)].n_words == 0
    assert (30, "e") in {tuple(r) for r in proximity_matches(documents, tests).collect()}


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    tests = spark.createDataFrame([("a", "b c")], "item_id string, text string")
    for result in (near_duplicates(none), without_repeats(none), contamination(none, tests), judge_quality(none), shard(none, 3)):
        assert result.count() == 0


def test_cuts_reach_the_least_capacity():
    for _ in range(50):
        sizes = rng.integers(0, 20, 9)
        best = min(max(sizes[a:b].sum() for a, b in zip((0, *c), (*c, 9))) for c in combinations(range(1, 9), 2))
        found = cuts(sizes, 3)
        assert max(sizes[a:b].sum() for a, b in zip(found[:-1], found[1:])) <= best and found[-1] == 9


def test_shards_keep_copies_and_number_rows(documents):
    rows = shard(documents, 4).toPandas()
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))


def test_rules_and_reputation(spark):
    pages = [(1, "http://A.good.org/en/1?x"), (2, "http://bad.com/x"), (3, None), (4, "nothing"), (5, "http://new.bad.com#t")]
    pages = spark.createDataFrame(pages, "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.com", 0)] * 60 + [("fine.net", 1)] * 60, "host string, good int")
    found = {r.page_id: r for r in hosts.judge_pages(pages, outcomes, ["org/"], ["good.org/en/1"]).collect()}
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("a.good.org", "/en/1", "good.org/en/1", "block")
    assert found[2].verdict == "block" and found[3].host == "" and found[4].verdict == "allow"


def test_transcripts_come_back(spark):
    # A made-up conversation with marks of the template in its texts.
    log = [(1, 0, 0, "user", "delta", "<s>[INST] a"), (1, 1, 1, "assistant", "delta", "no"), (1, 2, 1, "assistant", "regenerate", "</s>"), (1, 3, 1, None, "delta", r"<\s> b"), (2, 0, 0, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq int, turn int, role string, kind string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.rendered(chat.final_messages(events.unionAll(events)))).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "<s>[INST] a"), ("assistant", r"</s><\s> b")]
    assert found[1].loss_text == r"</s><\s> b" and [tuple(t) for t in found[2].turns] == [("", "")]


def test_quality_rules_reject_what_stands_out(spark):
    rows = [(i, prose(100), "en", "s") for i in range(300)] + [(900, " ".join(w + "%%%***" for w in prose(100).split()), "en", "s"), (901, "a b", None, None), (902, None, "en", "s")]
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[i].kept for i in range(300)) and not any(found[i].kept for i in (900, 901, 902))


def test_classifiers_tell_labels_apart(spark):
    good = [prose(80) for _ in range(120)]
    bad = [" ".join(w.upper() + "!!" for w in prose(80).split()) + " nasty vile" for _ in range(120)]
    rows = spark.createDataFrame(list(enumerate(good + bad + [None, ""])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120), int(i >= 120)) for i in range(0, 240, 2)], "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in quality_scores(rows, fit_quality(rows, labels)).collect()}
    assert min(scores[i] for i in range(1, 120, 2)) > max(scores[i] for i in range(121, 240, 2)) and 0 <= scores[240] <= 1
    toxic = {r.doc_id: r for r in severity(rows, fit_severity(*graded_sample(rows, labels))).collect()}
    assert all(toxic[i].toxic == (i >= 120) for i in range(1, 240, 2)) and not toxic[241].toxic


def test_quality_does_not_hang_on_the_order_of_rows(spark):
    texts = [prose(60) if i % 2 else prose(60).upper() for i in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scores = [sorted(quality_scores(rows, fit_quality(given, labels)).collect()) for given in (rows, rows.repartition(7, F.rand(1)))]
    assert scores[0] == scores[1]


def test_classifiers_without_examples_of_both_labels(spark):
    rows = spark.createDataFrame([(i, prose(20)) for i in range(4)], "doc_id long, text string")
    for labels in ([], [(1, 0, 0)], [(1, 1, 1), (2, 1, 1)]):
        labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
        for given in (rows, rows.limit(0)):
            scores = quality_scores(rows, fit_quality(given, labels)).collect()
            grades = severity(rows, fit_severity(*graded_sample(given, labels))).collect()
            assert len(scores) == len(grades) == 4 and all(0 <= r.score <= 1 for r in scores)
        assert severity(rows.limit(0), fit_severity(*graded_sample(rows, labels))).count() == 0


def test_registered_domains(spark):
    names = {"a.b.co.uk": ("b.co.uk", "co.uk"), "x.com": ("x.com", "com"), "www.x.de": ("x.de", "de"), "co.uk": ("co.uk", "co.uk"), "": ("", "")}
    rows = spark.createDataFrame([(n,) for n in names], "host string").select("host", *hosts.registered_domain(F.col("host")))
    assert {r[0]: tuple(r[1:]) for r in rows.collect()} == names


def test_encoder_drops_extra_spaces_like_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    from storelens.llm.pieces import Encoder, model_bytes

    proto = sentencepiece_model_pb2.ModelProto.FromString(model_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    encoder = Encoder(proto.SerializeToString())
    texts = ["a  b", "  a b ", "a", " ", "", "x   y  z"]
    assert [ids for ids, _ in encoder.encode(texts)] == library.encode(texts)


def test_no_shard_stays_empty_beside_a_large_group():
    rng = np.random.default_rng(3)
    for share in (0.05, 0.3, 0.5):
        for at in (0, 300, 999):
            sizes = rng.integers(1, 50, 1000)
            sizes[at] = int(sizes.sum() * share / (1 - share))
            bounds = cuts(sizes, 24)
            totals = np.add.reduceat(sizes, bounds[:-1])
            assert len(bounds) == 25 and (np.diff(bounds) > 0).all()
            others = np.sort(totals)[:-1]
            assert others.max() - others.min() < 0.35 * others.mean()


def test_a_small_source_is_judged_with_its_language(spark):
    """Made-up texts: one of ten rows of a source stands out, however few they are."""
    plain = [(n, " ".join(["plain", "words", "of", "usual", "length"][(n + k) % 5] + str(k) for k in range(40 + n % 7)), "en", "web") for n in range(400)]
    few = [(1000 + n, plain[n][1], "en", "small") for n in range(9)] + [(2000, "# | & < > " * 3 + " ".join(f"{k}$%" for k in range(30)), "en", "small")]
    alone = [(3000, few[-1][1], "en", "single"), (3001, plain[5][1], "en", None)]
    rows = spark.createDataFrame(plain + few + alone, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in judge_quality(rows).collect()}
    assert {k for k, v in kept.items() if not v} == {2000, 3000} and len(kept) == len(plain) + 12
