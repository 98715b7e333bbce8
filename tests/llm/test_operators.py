"""Corpus operators on small made-up rows: brute-force results, round trips, odd rows and empty tables."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest

from flowlab.llm import (decontamination, main_text, mixing, near_duplicates, nearest, quality, site_lines, token_counts,
                         token_files, tool_chats)

DOCS = "doc_id long, text string, source string, score double, id long"
RNG = random.Random(5)
WORDS = [f"w{i}" for i in range(400)]


def words(n: int) -> list[str]:
    return [RNG.choice(WORDS) for _ in range(n)]


def docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, f"s{i % 3}", 0.5, 7) for i, t in enumerate(texts)], DOCS)


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    w = (text or "").lower().split()
    return {tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, min(len(w), 1)))}


def test_near_duplicates_equal_brute_force(spark):
    base = words(60)
    texts = [" ".join(base), None, "", "  ", "one two", "One  TWO", " ".join(words(9000))]
    for _ in range(60):  # edited copies, some of them only linked through others
        copy = list(base)
        for at in RNG.sample(range(60), RNG.randint(0, 4)):
            copy[at] = RNG.choice(WORDS)
        texts.append(" ".join(copy))
    texts += [" ".join(words(30)) for _ in range(20)]
    short, footer = words(27), words(8)  # two copies that share each value with a longer, more widespread text
    texts += [" ".join(w) for w in (short, short[:-1] + ["x"], short + footer, *(words(9) + footer for _ in range(10)))]
    sets = [shingles(t, 4) for t in texts]
    names = list(range(len(texts)))
    for _ in names:
        for i in names:
            for j in range(i):
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    names[i] = names[j] = min(names[i], names[j])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs(spark, texts), words=4).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == names
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_items_are_found_in_long_documents(spark):
    item, short = words(40), "too short"
    changed = item[:38] + ["x", "y"]
    texts = [" ".join(words(5000) + item + words(5000)), " ".join(changed), " ".join(item[:20]), None, "", short]
    items = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, short), (3, None)], "item_id long, text string")
    found = decontamination.find_items(docs(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.n_found) for r in found} == {(0, 1, 36), (1, 1, 34), (5, 2, 1)}
    left = decontamination.without_items(docs(spark, texts), items)
    assert left.columns == docs(spark, texts).columns and {r.doc_id for r in left.collect()} == {2, 3, 4}


def test_rows_without_an_id_are_judged_by_their_own_text(spark):
    item = words(40)
    texts = [" ".join(item[:22]), " ".join(item[18:]), " ".join(words(9) + item), None, "clean"]
    rows = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    left = [r.text for r in decontamination.without_items(rows, items).collect()]
    assert sorted(left, key=str) == sorted(texts[:2] + texts[3:], key=str)


def test_mix_comes_near_its_targets(spark):
    rows = docs(spark, [None, ""] + [" ".join(words(RNG.randint(1, 60))) for _ in range(1500)])
    mix = mixing.mix_sources(rows).join(rows.select("doc_id", "source"), "doc_id").collect()
    assert mixing.mix_sources(rows).collect() and len(mix) == 1502
    targets = {r.source: r.target for r in mix}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in mix))
    for source, target in targets.items():
        own = [r for r in mix if r.source == source]
        assert target <= 2 * own[0].source_size == 2 * sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 60
    copies = mixing.mixed_documents(rows).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in copies} == {r.doc_id: r.copies for r in mix if r.copies}


def test_documents_without_words_are_not_taken_more_often_than_others(spark):
    rows = [(i, "" if i % 2 else "w " * 50, "a" if i < 60 else "b") for i in range(400)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.copies for r in mix if r.source_size == 1500} == {2} and max(r.copies for r in mix) == 2


def test_documents_may_have_any_further_columns(spark):
    rows = spark.createDataFrame([(1, "a b c", 1), (2, "a b c", 1)], "doc_id long, text string, copy_id long")
    assert [tuple(r) for r in near_duplicates.without_near_duplicates(rows).collect()] == [(1, "a b c", 1)]


def test_token_files_round_trip(spark, scratch_dir):
    from tokenizers import Tokenizer
    model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "It's  a\n\n test,12 “x”!  ", "a <|endoftext|> b", "中文 ǅ½ é", " ".join(words(9000)), "x"]
    token_files.write_token_files(docs(spark, texts, first=3).repartition(4), model, f"{scratch_dir}/tokens")
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch_dir}/tokens").collect()}
    start = 0
    for i, text in enumerate(texts, 3):
        ids = Tokenizer.from_file(model).encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens, got[i].ids) == (start, len(ids), ids)
        start += len(ids)


def test_blocks_of_any_width_round_trip():
    rng = np.random.default_rng(1)
    for width in range(33):
        for n in (0, 1, 7, 4096, 4097, 9000):
            ids = rng.integers(0, 1 << width, n, dtype=np.uint64).astype(np.uint32)
            assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_quality_is_learned_and_held_out_documents_are_judged(spark):
    texts = [" ".join(words(40)) if i % 3 else " ".join(w + "%%%" for w in words(40)) for i in range(400)] + [None, ""]
    rows = docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (301, None)], "doc_id long, label int")
    scored = quality.score(rows, quality.train(rows, labels)).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in scored if 300 <= r.doc_id < 400)
    assert all(0 <= r.score <= 1 for r in scored)
    assert quality.train(rows, labels.limit(0)).any() is np.False_


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>t</title></head><body><nav><a href=x>Menu</a></nav><div class="cookie-notice">Accept</div>
    <div id=wrap><article><h1>A &amp; B</h1><p>First  <b>bold</b>&nbsp;text.<p>Second<br>line.<script>var a = "</p>";</script>
    <section id="comments"><p>Nice!</p></section></article><aside>Other</aside></div><footer>&copy;</footer></body></html>"""
    assert main_text.extract(page) == "A & B\nFirst bold text.\nSecond line."
    assert [main_text.extract(x) for x in (None, "", "<", "plain &lt;", "<p", "<!-- x")] == ["", "", "<", "plain <", "", ""]


@pytest.mark.parametrize("start, end", [
    ('<article class="post category-search">', "</article>"), ('<main class="with-sidebar search">', "</main>"),
    ('<div id="page" class="no-sidebar">', "</div>"), ('<div class="widget">', "</div>"), ("<form action=x>", "</form>")])
def test_main_text_is_kept_whatever_its_wrapper_is_called(start, end):
    page = f"""<html><body>{start}<div><p>A first paragraph of the story.</p><p>And a second one.</p></div>
    <div class="share">Share</div><form><p>Your mail</p></form>{end}</body></html>"""
    assert main_text.extract(page) == "A first paragraph of the story.\nAnd a second one."


ARTICLE = "<h1>Title</h1><p>A short story.</p>"
COMMENTS = "".join(f"<li><article><p>Reader {i} has a long opinion on this story and on all the others.</p></article></li>" for i in range(12))


@pytest.mark.parametrize("body, text", [
    # comments that are longer than the article, beside it and in it
    (f'<div class="post">{ARTICLE}</div><div class="comments"><ol>{COMMENTS}</ol></div>', "Title\nA short story."),
    (f'<article>{ARTICLE}<div id="comments"><ol>{COMMENTS}</ol></div></article>', "Title\nA short story."),
    (f'<div id="story"><p>A short story.</p></div><ol class="comment-list">{COMMENTS}</ol>', "A short story."),
    # names of several parts
    *[(f'<article class="post comments-open">{ARTICLE}<div class="{name}"><p>Something else.</p></div></article>', "Title\nA short story.")
      for name in ("comment-list", "related-posts", "ad-slot", "cookie-notice", "x sidebar_left")],
    (f'<article>{ARTICLE}<ul><li><a href=a>One</a><li><a href=b>Two</a><li><a href=c>Three</a></ul></article>', "Title\nA short story."),
    # what belongs to the article
    ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> hold.</p></article>", "Let x=1 hold."),
    ("<article><p>Press<button>OK</button>here.</p></article>", "Press here."),
    ('<div><h1>Title</h1><div class="text"><p>A first paragraph.</p><p>And a second one.</p></div></div>', "Title\nA first paragraph.\nAnd a second one."),
    ("<h1>Title</h1><article><p>A short story.</p></article>", "Title\nA short story."),
    ('<article><p>Part one of it.</p></article><div class="ad">Buy!</div><article><p>Part two.</p></article>', "Part one of it.\nPart two."),
])
def test_main_text_is_the_whole_article_and_nothing_else(body, text):
    page = f'<html><body><nav><a href="/">Home</a></nav>{body}<footer>Imprint</footer></body></html>'
    assert main_text.extract(page) == text


def test_site_lines_are_dropped_above_the_ratio(spark):
    rows = [(i, "a" if i < 20 else None, f"menu\nline {i}\n\n menu ", 1) for i in range(24)] + [(90, "a", None, 1)]
    got = site_lines.without_site_lines(spark.createDataFrame(rows, "page_id long, site string, text string, pages int")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"line {i}" if i < 20 else f"menu\nline {i}\nmenu" for i in range(24)} | {90: ""}


def test_lines_of_small_sites_are_dropped_if_on_most_pages(spark):
    rows = [(i, site, f"menu\nline {i}" + "\nhalf" * (i % 2)) for i, site in enumerate(["two"] * 2 + ["four"] * 4 + ["one"])]
    got = site_lines.without_site_lines(spark.createDataFrame(rows, "page_id long, site string, text string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"line {i}" + "\nhalf" * (i % 2) for i in range(6)} | {6: "menu\nline 6"}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-3, 4, 5).astype(float).tolist()) for i in range(700)]
    odd = [(800, None), (801, [1.0, None]), (802, [float("nan")]), (None, [1.0]), (803, []), (804, [2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest(table, table.where("vec_id % 50 = 0"), k=4, scale=1).collect()
    valid = {i: np.pad(v, (0, 5 - len(v))) for i, v in rows + odd[4:]}
    wanted = set()
    for q in range(0, 700, 50):
        best = sorted((-int(valid[q] @ v), i) for i, v in valid.items() if i != q)[:4]
        wanted |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == wanted


def test_large_vectors_are_ranked_exactly(spark):
    vectors = {0: [1, 3], 1: [2 ** 30 + 1, 2], 2: [2 ** 30, 5], 3: [2 ** 31, -2 ** 30], 4: [20000, 1], 5: [-2 ** 30, 2 ** 20]}
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    wanted = set()
    for q, a in vectors.items():
        best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q)[:3]
        wanted |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in nearest.nearest(table, table, k=3, scale=1).collect()} == wanted


def test_token_counts_equal_greedy_matching(spark):
    vocabulary = {bytes([b]) for b in range(256)} | {b" ab", b"abc", b"bcd", b"cde", b"abcdefg", b" abcdx"}

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word = word[max(k for k in range(1, len(word) + 1) if word[:k] in vocabulary):]
            n += 1
        return n
    texts = [None, "", " \n"] + [" ".join("".join(RNG.choices("abcdefgx", k=RNG.randint(1, 12))) for _ in range(20)) for _ in range(50)]
    got = token_counts.count_tokens(docs(spark, texts), vocabulary).collect()
    assert {r.doc_id: (r.n_words, r.n_tokens) for r in got} == {
        i: (len((t or "").split()), sum(greedy(b" " + w.encode()) for w in (t or "").split())) for i, t in enumerate(texts)}


def test_calls_are_linked_checked_and_ordered(spark):
    # chats and tools made up for this test
    messages = spark.createDataFrame([
        (1, 5, "tool", "7 C", None, "a"), (1, 0, "user", "Weather?", None, None),
        (1, 1, "assistant", None, [("a", "weather", '{"days": 2, "city":"Bonn"}'), ("b", "weather", '{"days":"x","q":1}')], None),
        (2, 0, "tool", "?", None, "zz"), (None, None, None, None, None, None),
    ], "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    tools = spark.createDataFrame([("weather", [("city", "string", True), ("days", "integer", False)])],
                                  "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    lines = tool_chats.format_chats(messages, tools).where("conv_id = 1").orderBy("turn", "call", "step", "result_turn").collect()
    assert [json.loads(r.line)["type"] for r in lines] == ["message", "message", "call", "result", "call"]
    assert lines[2].line == '{"arguments":{"city":"Bonn","days":2},"id":"a","name":"weather","type":"call"}'
    assert lines[4].problems == ["missing argument city", "wrong type of argument days", "unexpected argument q", "no result"]
    assert tool_chats.format_chats(messages, tools).where("conv_id = 2").first().problems == ["no call"]


def test_empty_tables_give_empty_results(spark):
    none = docs(spark, ["x"]).limit(0)
    items = none.select("doc_id", "text").withColumnRenamed("doc_id", "item_id")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (near_duplicates.near_duplicates(none), decontamination.find_items(none, items), mixing.mix_sources(none),
                   mixing.mixed_documents(none), nearest.nearest(vectors, vectors),
                   quality.score(none, quality.train(none, none.selectExpr("doc_id", "1 as label")))):
        assert result.count() == 0
