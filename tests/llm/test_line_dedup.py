"""Repeated passages are kept once, wherever they stand."""

import pytest

from posrecon.llm.line_dedup import remove_repeated_chunks, runs_of
from tests.llm.corpus import frame, words


def lines(n, seed, size=8):
    w = words(n * size, seed)
    return [" ".join(w[i:i + size]) for i in range(0, len(w), size)]


def test_runs_resist_shifts_and_other_texts_stay_as_they_are(spark):
    own = lines(60, 1)
    texts = ["\n".join(own), "\n".join(["new", "lines"] + own), "", None, "\n\n", "a"]
    docs = frame(spark, texts)
    runs = [{r["key"] for r in got or []} for got, in docs.orderBy("doc_id").select(runs_of("text")).collect()]
    assert runs[0] < runs[1] and len(runs[0]) > 50 and not any(runs[2:])
    assert [r["text"] for r in remove_repeated_chunks(docs).orderBy("doc_id").collect()] == [texts[0], "new\nlines"] + texts[2:]


@pytest.mark.parametrize("n, size", [(2, 27), (4, 13), (8, 7), (3, 49)])
def test_passages_of_short_lines_go_whole(spark, n, size):
    shared = lines(n, 1, size)
    own = [[lines(3, 10 * i), lines(3, 10 * i + 1)] for i in range(1, 9)]
    got = remove_repeated_chunks(frame(spark, ["\n".join(a + shared + b) for a, b in own])).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == ["\n".join(a + (b if i else shared + b)) for i, (a, b) in enumerate(own)]


def test_copies_leave_nothing_and_short_repeats_stay(spark):
    text = "\n\n".join(["", *lines(4, 1, 20), "end", ""])
    line = lines(1, 2, 10)[0]
    got = [r["text"] for r in remove_repeated_chunks(frame(spark, [text, text, "\n".join([line] * 12), line])).orderBy("doc_id").collect()]
    assert got == [text, "", "\n".join([line] * 5), line]


def test_repeated_passages_stay_once(spark):
    long, many = lines(1, 1, 60)[0], lines(30, 2)
    texts = ["\n".join(lines(3, 10) + [long]), "\n".join(lines(2, 11) + [long] + lines(2, 12)), long,
             "\n".join(lines(2, 13) + many), "\n".join(many + lines(2, 14)), None, "", "short\nline", "short"]
    got = {r["doc_id"]: r for r in remove_repeated_chunks(frame(spark, texts)).collect()}
    assert got[0]["text"] == texts[0] and got[3]["text"] == texts[3]
    assert got[1]["text"] == "\n".join(lines(2, 11) + lines(2, 12)) and got[2]["text"] == ""
    assert len(got[4]["text"]) < len(texts[4]) / 2
    assert [got[i]["text"] for i in (5, 6, 7, 8)] == texts[5:]
    assert got[0]["removed_chunks"] == 0 and got[1]["removed_chunks"] == 1


def test_equal_rows_count_as_one_and_empty_tables_work(spark):
    text = "\n".join(lines(5, 1))
    assert {r["text"] for r in remove_repeated_chunks(frame(spark, [text] * 2, ids=[1, 1])).collect()} == {text}
    assert remove_repeated_chunks(frame(spark, [])).count() == 0
