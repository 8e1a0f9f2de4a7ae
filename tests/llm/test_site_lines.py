"""Boilerplate lines against counting them page by page."""

import random
from collections import defaultdict

from rowaudit.llm.site_lines import drop_boilerplate


def test_same_lines_as_counting_pages(spark):
    rng = random.Random(2)  # invented pages
    common = [f"menu {i}" for i in range(6)] + ["", "  padded "]
    pages = []
    for i in range(400):
        lines = [rng.choice(common) if rng.random() < 0.3 else f"text {rng.randrange(900)}" for _ in range(rng.randrange(9))]
        pages.append((i, "\n".join(lines), rng.choice(["big", "big", "big", "small", None])))
    pages += [(1000 + i, "copied page\nmenu 0", "big") for i in range(60)] + [(2000, None, "big"), (2001, "menu 0", "alone")]
    texts = defaultdict(set)
    for _, text, site in pages:
        if text is not None:
            texts[site].add(text)

    def kept(text, site):
        def share(line):
            n = sum(line.strip(" ") in [x.strip(" ") for x in t.split("\n")] for t in texts[site])
            return line.strip(" ") != "" and n >= 5 and n > 0.05 * len(texts[site])

        return None if text is None else "\n".join(x for x in text.split("\n") if not share(x))

    df = spark.createDataFrame(pages, "doc_id long, text string, source string").repartition(3)
    got = {r.doc_id: r for r in drop_boilerplate(df, ratio=0.05, least_pages=5).collect()}
    assert {d: got[d].text for d in got} == {d: kept(t, s) for d, t, s in pages}
    assert got[1000].text == "copied page" and got[1000].removed_lines == 1 and got[2001].text == "menu 0"


def test_edited_copies_keep_their_text(spark):
    rng = random.Random(3)  # invented pages

    def content(n):
        return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(n)]

    menu, article = ["home", "about us", "contact"], content(10)
    pages = [(i, "\n".join(menu + content(4)), "site") for i in range(100)]
    for i in range(100, 300):
        edited = list(article)
        edited[rng.randrange(10)] = content(1)[0]
        pages.append((i, "\n".join(menu + edited), "site"))
    df = spark.createDataFrame(pages, "doc_id long, text string, source string").repartition(3)
    got = {r.doc_id: r.text for r in drop_boilerplate(df, ratio=0.1).collect()}
    assert got == {i: text.removeprefix("\n".join(menu) + "\n") for i, text, _ in pages}


def test_no_pages(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert drop_boilerplate(df).collect() == []
