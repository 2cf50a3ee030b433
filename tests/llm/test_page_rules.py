"""Document rules against plain Python counts; all texts are made up for the tests."""

import re
from collections import Counter

import numpy as np

from daylake.llm import page_rules

DOC = "doc_id long, text string, source string, cut string"


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return (len(words), sum(map(len, words)), sum(text.count(s) for s in "#*$%&|<>"), len(lines) - len(set(lines)), len(again),
            len(words) < 50 or 2 * len(again) > len(words))


def test_counts_equal_plain_python(spark):
    g = np.random.default_rng(0)
    texts = [None, "", " \n\t\n ", "a b", "a b c", "a b c a b c", "a a a a", "| % <>\n|% <>\n| % <>", "é\x1c🙂 x\x0by\r\nz\n\nz\nz ", "w " * 3000]
    texts += [" ".join(f"w{i}" for i in g.integers(0, high, 80)) for high in (3, 6, 12, 500)]
    docs = spark.createDataFrame([(i, t, None, "kept as it is") for i, t in enumerate(texts)], DOC)
    found = {r.doc_id: tuple(r[c] for c in [*page_rules.RULES, "base_failed"]) for r in page_rules.judge(docs).collect()}
    assert found == {i: counts(t) for i, t in enumerate(texts)}


def test_lines_that_a_host_repeats_are_cut(spark):
    def own(i, n):
        return " ".join(f"word{i}x{k}" for k in range(n)).translate(str.maketrans("0123456789", "abcdefghij"))

    menu = "Home | News {:02} | Contact " + own("menu", 40)
    rows = [(i, menu.format(i) + "\n" + own(i, 200) + "\n" + menu.upper().format(1), "a", None) for i in range(30)]
    rows += [(100 + i, own(100 + i, 10) + "\n" + menu.format(i), "a", None) for i in range(5)]  # little but the menu
    rows += [(200 + i, menu.format(i) + "\n" + own(200 + i, 80), f"b{i}", None) for i in range(30)]  # on hosts of their own
    rows += [(300 + i, menu.format(i) + "\n" + own(300 + i, 80), None, None) for i in range(12)]
    out = {r.doc_id: r for r in page_rules.judge(spark.createDataFrame(rows, DOC)).collect()}
    assert len(out) == len(rows)
    for i, text, host, _ in rows:
        lines = text.split("\n")
        gone = [] if str(host).startswith("b") else [k for k, line in enumerate(lines) if line.lower().startswith("home")]
        assert out[i].n_cut_lines == len(gone)
        assert out[i].kept_text == "\n".join(line for k, line in enumerate(lines) if k not in gone)
        assert not out[i].base_failed and out[i].kept == (not 100 <= i < 200)


def test_no_documents_give_no_rows(spark):
    assert page_rules.judge(spark.createDataFrame([], DOC)).count() == 0
