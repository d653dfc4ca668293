"""Syncmer anchors: free of context, equal for equal texts, and a fair measure of shared text."""

from posrecon.llm.fingerprints import K, anchors, anchors_of, fingerprint, fingerprint_of, likeness, likeness_of
from tests.llm.corpus import frame, words

TEXT = " ".join(words(400, 1))


def test_anchors_do_not_depend_on_what_surrounds_them():
    own = list(zip(*map(list, anchors(TEXT))))
    moved = dict(zip(*map(list, anchors("some other start " + TEXT + " end"))))
    assert len(own) > len(TEXT) / 12
    assert all(moved[at + 17] == value for at, value in own)


def test_likeness_follows_the_shared_part():
    other = " ".join(words(400, 2))
    half = TEXT[:len(TEXT) // 2] + other[:len(TEXT) // 2]
    assert likeness_of(fingerprint_of(TEXT), fingerprint_of(TEXT)) == 1
    assert 0.3 < likeness_of(fingerprint_of(TEXT), fingerprint_of(half)) < 0.7
    assert likeness_of(fingerprint_of(TEXT), fingerprint_of(other)) < 0.1


def test_anchors_are_matched_by_position():
    parts = [" ".join(words(40, i)) for i in range(12)]
    there, back = (fingerprint_of(" ".join(p)) for p in (parts, parts[::-1]))
    assert likeness_of(there, back) < 0.3
    places = dict(zip(*map(list, anchors(TEXT)[::-1])))
    _, hashes, at = anchors_of(fingerprint_of(TEXT))
    assert all(anchors(TEXT)[1][list(anchors(TEXT)[0]).index(p)] == h for h, p in zip(hashes, at)) and set(hashes) <= set(places)


def test_fingerprints_grow_with_the_text():
    sizes = [len(anchors_of(fingerprint_of(" ".join(words(n, 3))))[1]) for n in (100, 1000, 10000, 50000)]
    assert all(2 * a < b for a, b in zip(sizes, sizes[1:])) and sizes[-1] > 500
    passage = " ".join(words(3000, 5))
    texts = [f"{' '.join(words(20000, s))} {passage}" for s in (6, 7)]
    assert 0.05 < likeness_of(*map(fingerprint_of, texts)) < 0.25


def test_short_empty_and_monotonous_texts():
    assert fingerprint_of("") == fingerprint_of(None) == ""
    assert fingerprint_of("a") != fingerprint_of("b") and len(anchors_of(fingerprint_of("a" * K * 100))[1]) == 1
    assert likeness_of("", fingerprint_of("a")) == 0


def test_columns(spark):
    rows = frame(spark, [TEXT, TEXT, None, "é"]).withColumn("f", fingerprint("text"))
    got = rows.withColumn("same", likeness("f", "f")).orderBy("doc_id").collect()
    assert [r["f"] for r in got] == [fingerprint_of(t) for t in (TEXT, TEXT, "", "é")] and {r["same"] for r in got} == {1.0}


def test_fingerprints_hold_every_anchor():
    text = " ".join(words(5000, 4))
    at, hashes = map(list, anchors(text))
    count, kept, places = anchors_of(fingerprint_of(text + " " + text))
    assert count == len(kept) == len(places) and set(hashes) <= set(kept)
    assert set(zip(at, hashes)) >= {(p, h) for p, h in zip(places, kept) if p < len(text) - K}
