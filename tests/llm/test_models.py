import itertools
import math
import os
import time
import zlib

import numpy as np

from loghaul.llm import html_text, language_model, token_counts, toxicity
from tests.llm.conftest import prose

SCHEMA = "doc_id bigint, text string"


def test_toxicity_separates_held_out_documents(spark, docs, no_docs):
    # Made-up insults, some of them disguised, in half of the made-up texts.
    insults = ["grumf", "Grumf", "GRUMF", "grümf", "zlorpish", "zl0rpish", "zlоrpish"]
    rows, labels = [], []
    for i in range(600):
        words = prose(i, 60).split()
        if i % 2:
            for k in range(5):
                words[k * 11] = insults[(i + k) % len(insults)]
        rows.append((i, " ".join(words)))
        labels.append((i, i % 2))
    found = toxicity.toxicity_scores(spark.createDataFrame(rows, SCHEMA),
                                     spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in found)
    held = [r for r in found if r["held_out"]]
    assert len(held) > 80 and np.mean([r["predicted"] == r["doc_id"] % 2 for r in held]) > 0.97
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.drop_toxic(docs, none).count() == docs.count()
    assert toxicity.toxicity_scores(no_docs, none).count() == 0


def test_exception_phrases_hide_the_word_inside():
    found = toxicity.automaton({" trash ": 3.0, " idiot": 2.0})
    assert toxicity.features("The trash can", found)[1] == 0
    assert toxicity.features("Such trash, 1d10ts!", found)[1] == 5 / 2


def test_signs_stand_for_letters_only_inside_words():
    assert toxicity.folded("Fool! A f!lthy $hip, b00ts at 10:45") == " fool  a filthy ship  boots at 10 45 "


def fewest(word, pieces):
    """Tokens of the best split, trying every split from the right."""
    best = {0: (0.0, 0)}
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(best[end - 1][0] + token_counts.BYTE * size, best[end - 1][1] + size)]
        options += [(best[s][0] + pieces[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in pieces]
        best[end] = max(options, key=lambda o: o[0])
    return best[len(word)][1]


def test_token_counts_equal_a_split_of_every_word(docs, texts, no_docs):
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {r["doc_id"]: r for r in token_counts.token_counts(docs, pieces).collect()}
    for i, text in texts.items():
        words = [w.decode() for w in (text or "").encode().split()]
        if len(words) < 300:
            assert found[i]["n_words"] == len(words)
            assert found[i]["n_tokens"] == sum(fewest("▁" + w, pieces) for w in words)
    assert len(found) == len(texts) and token_counts.token_counts(no_docs, pieces).count() == 0


def test_words_with_one_beginning_share_its_split(monkeypatch):
    # Made-up pieces and words, some with letters that no piece covers.
    pieces = {"a": -3.0, "b": -3.0, "ab": -4.0, "aba": -4.5, "bab": -5.0, "é": -3.0, "babab": -5.5}
    words = sorted({"".join(w) for n in range(1, 7) for w in itertools.product("abé", repeat=n)} | {"ab日", "ab日ab", "xx"})
    for remembered in (token_counts.STEPS, 3):
        monkeypatch.setattr(token_counts, "STEPS", remembered)
        trie = token_counts.WordTrie(pieces)
        assert trie.token_counts(words) == [fewest(w, pieces) for w in words]
        # Nothing is kept for each word.
        assert len(trie.steps) <= min(remembered, 40)
    assert token_counts.WordTrie({}).token_counts(["ab", "é"]) == [2, 2]


def test_language_model_beats_word_frequencies_and_is_normalised(spark, docs, no_docs):
    # Two made-up languages: what comes before a word tells which one it is.
    rows = [(i, " ".join(w + "xy"[i % 2] for w in prose(i, 80).split())) for i in range(500)]
    table = spark.createDataFrame([*rows, (1000, None), (1001, ""), (1002, "ONE  unseen")], SCHEMA)
    found = {r["doc_id"]: r for r in language_model.text_scores(table).collect()}
    learned = [(t or "").lower().split() for i, t in [*rows, (1000, ""), (1001, ""), (1002, "ONE unseen")]
               if zlib.crc32(str(i).encode()) % 7 != 2]
    counts = {}
    for w in (x for t in learned for x in [*t, None]):
        counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, text in rows[:50]:
        row, line = found[i], [*text.lower().split(), None]
        assert (row["n_tokens"], row["n_known"]) == (len(line), sum(w in counts for w in line))
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in line)
        assert row["train_tokens"] == total and abs(row["base_score"] - base) < 1e-6
    held = [r for r in found.values() if r["held_out"] and r["n_tokens"] > 1]
    assert len(held) > 40 and sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert found[1000]["n_tokens"] == found[1001]["n_tokens"] == 1
    assert language_model.text_scores(no_docs).count() == 0 and language_model.text_scores(docs).count() == docs.count()
    table = language_model.train(np.random.default_rng(0).integers(0, 50, (40, 40)).astype(float), steps=50)
    assert np.allclose((10 ** table).sum(1), 1)


def test_language_model_learns_the_order_of_words_beyond_the_frequent_ones(spark):
    # Made-up words, all with one ending and equally frequent; each is followed by a word of its own half.
    rng = np.random.default_rng(0)
    names = [f"w{i}en" for i in range(1200)]
    rows = [(i, " ".join(names[2 * k + i % 2] for k in rng.integers(0, 600, 200))) for i in range(700)]
    found = language_model.text_scores(spark.createDataFrame(rows, SCHEMA)).where("held_out").collect()
    gain = sum(r["score"] - r["base_score"] for r in found) / sum(r["n_tokens"] for r in found)
    assert gain > 0.1  # knowing the half is worth log10(2) a word


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/a">Home, sweet home.</a></li></ul></nav>
<div class="cookie-notice">We use cookies. Many, many cookies.</div><div class="%s"><h1>Title &amp; more</h1>
<p>First&nbsp;line,
 with <b>bold</b><i>est</i> words.<br><p>Short.<p>Fran&ccedil;ais &lt;b&gt; &#233;t&#xE9;, and a <a href="/x">link</a>.</p></div>
<div class="sidebar"><p>Other texts, other places.</p></div><section id="comments"><p>First! I agree, fully.</p></section>
<div><a href="/1">More</a> <a href="/2">links</a></div><footer>&copy; Site. All rights, all wrongs.</footer></body></html>"""
ARTICLE = "Title & more\nFirst line, with boldest words.\nShort.\nFrançais <b> été, and a link."


def test_page_text_is_the_article_alone(spark):
    marked = PAGE.replace('<div class="%s">', "<article>").replace('</p></div>\n<div class="sidebar"', '</p></article>\n<div class="sidebar"')
    rows = [(1, marked), (2, PAGE % "story"), (3, None), (4, ""), (5, "<p>"), (6, marked[:-20]), (7, "Plain text"),
            (8, "<nav>Menu</nav>")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id int, html string"))
    assert found.columns == ["page_id", "text"]
    assert {r["page_id"]: r["text"] for r in found.collect()} == {
        1: ARTICLE, 2: ARTICLE, 3: "", 4: "", 5: "", 6: ARTICLE, 7: "Plain text", 8: ""}


def test_wrappers_with_doubtful_names_keep_their_article():
    body = ("<h1>Storm over the bay</h1><p>The wind rose at noon, and the boats came in.</p>"
            "<p>By night, the harbour was full; nobody slept.</p>")
    text = "Storm over the bay\nThe wind rose at noon, and the boats came in.\nBy night, the harbour was full; nobody slept."
    side = '<div class="sidebar"><p>Other texts, other places.</p></div><footer><p>All rights, all wrongs.</p></footer>'
    for page in (f'<body><div class="page has-sidebar"><article>{body}</article>{side}</div>',
                 f'<body><div class="page has-sidebar"><div class="text">{body}</div>{side}</div>',
                 f'<body><form id="aspnetForm"><div><article>{body}</article></div>{side}</form>',
                 f"<html><head><title>Bay</title><body><article>{body}</article>{side}",
                 f"<head><title>Bay</title><article>{body}</article>{side}",
                 f'<article>{body.replace("<h1>", "<div class=entry-header><h1>").replace("</h1>", "</h1></div>")}</article>'):
        assert html_text.main_text(page) == text, page


def test_containers_are_judged_by_their_text_not_by_article_tags():
    text = ["The wind rose at noon, and the boats came in, one by one, until the last was tied up.",
            "By night, the harbour was full; nobody slept, and the lamps burned until the morning."]
    body = "".join(f"<p>{t}</p>" for t in text)
    cards = '<article class="card"><h2><a href="/1">Next</a></h2><p>More soon.</p></article>' * 3
    assert html_text.main_text(f'<body><div class="text">{body}</div>{cards}') == "\n".join(text)
    tools = '<div class="tools">Print <span>Save</span></div>'
    table = "<table><tr><th>Boat</th><td>Anna</td></tr></table>"
    page = f'<main><div class="top"><h1>Storm</h1><p>Share</p></div>{tools}<div class="text">{body}{table}</div>{tools}</main>'
    assert html_text.main_text(page) == "\n".join(["Storm", *text, "Boat", "Anna"])


def test_articles_keep_all_their_parts_and_lose_comments():
    # Made-up articles and comments.
    text = ["The wind rose at noon, and the boats came in, one by one, until the last was tied up.",
            "By night, the harbour was full; nobody slept, and the lamps burned until the morning."]
    body, end = "".join(f"<p>{t}</p>" for t in text), "<footer>All rights, all wrongs.</footer>"
    said = "<p>I was there that night, and it was something to see, believe me.</p>"
    thread = f'<ol class="thread">{f"<li>{said}</li>" * 9}</ol>'
    signed = f'<ol class="thread">{f"<li><b>Ann</b>{said}</li>" * 9}</ol>'
    short = '<section class="note-end"><p>Short end.</p></section>'
    lead = '<div class="lead">A storm, in short.</div>'
    for page, more in (
            (f'<article><section class="intro">{body}</section>{short}</article>{end}', [*text, "Short end."]),
            (f'<article>{lead}<div class="body">{body}</div></article>{end}', ["A storm, in short.", *text]),
            (f'<div class="story">{lead}<div class="body">{body}</div></div>{end}', ["A storm, in short.", *text]),
            (f"<article><h2>Storm</h2><div>{body}</div></article>{end}", ["Storm", *text]),
            (f'<article>{body}<section id="related-work">{body}</section></article>{end}', text * 2),
            (f'<article>{body}<div class="social-history">{body}</div></article>{end}', text * 2),
            (f"<article>{body}<ul><li>One</li><li>Two</li></ul></article>{end}", [*text, "One", "Two"]),
            (f"<article>{body}</article>{thread}{end}", text),
            (f'<div class="text">{body}</div>{thread}{end}', text),
            (f"<article>{body}{signed}</article>{end}", text)):
        assert html_text.main_text(f"<body><nav><a href='/'>Home</a></nav>{page}") == "\n".join(more), page


def test_deeply_nested_pages_take_linear_time():
    took = []
    for depth in (5_000, 40_000):
        start = time.process_time()
        assert html_text.main_text("<div>" * depth + "Deep text.") == "Deep text."
        took.append(time.process_time() - start)
    assert took[1] < 32 * took[0]  # eight times as deep; quadratic time would be 64 times as long


def test_probabilities_of_all_words_add_up_to_one(spark):
    rows = [(i, " ".join(w + "xy"[i % 2] for w in prose(i, 120).split())) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id int, text string")
    counts = language_model.word_counts(texts).cache()
    context = spark.sparkContext
    known = context.broadcast(language_model.vocabulary(counts))
    before = language_model.places(language_model.pair_counts(texts, known))
    known = context.broadcast(known.value.classed(language_model.grouped(texts, known, before)))
    model = language_model.word_model(texts, known)
    # Shares of all words seen in training within their classes; what is left is for unseen ones.
    share = np.zeros(language_model.CLASSES)
    of_known = dict(zip(known.value.word.tolist(), known.value.of_word.tolist()))
    for r in counts.collect():
        of_word = of_known.get(r["word"], language_model.RARE + r["ending"])
        share[of_word] += (r["n"] + 1) / known.value.mass[of_word]
    used = share > 0
    unseen = 1 / known.value.mass[language_model.RARE:]
    share[language_model.RARE:] += unseen
    assert np.allclose(share[used], 1)
    entries = np.arange(len(model.before))
    assert len(entries) > language_model.CLASSES + 300
    classes = np.arange(language_model.CLASSES)
    for entry in entries[::7]:
        assert abs((10 ** model.log10(np.full(len(classes), entry), classes)).sum() - 1) < 1e-3
