"""Corpus operators on small made-up rows, against plain Python over the same rows."""

import hashlib
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludoframe.llm import near_duplicates
from ludoframe.llm.chat import escape, format_conversations, read_turns, unescape
from ludoframe.llm.decontamination import match_benchmark, n_hit, remove_benchmark_text
from ludoframe.llm.html_text import Page, extract_main_text, learn_weights
from ludoframe.llm.mixing import mix_sources
from ludoframe.llm.near_duplicates import near_duplicate_groups
from ludoframe.llm.personal_data import certain_spans, redact, with_personal_spans
from ludoframe.llm.url_rules import judge_urls
from ludoframe.llm.words import SPACED, Words

WORDS = [f"w{i}" for i in range(400)]
ODD_TEXTS = [None, "", "   \n", "one", "one", "é ü 漢字", "x" * 50_000, "Same same same same same same same", " ".join(WORDS * 20)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")


def _groups(texts):
    sets = []
    for t in texts:
        w = re.findall("[^ \t-\r]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i in range(len(sets)):
            for j in range(i):
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return [(len(s), r) for s, r in zip(sets, root)]


@pytest.mark.parametrize("exact", [False, True])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, exact):
    if exact:  # No set longer than the sample passes a comparison of lowest hashes now.
        monkeypatch.setattr(near_duplicates, "least_shared", lambda percent: near_duplicates.SAMPLE + 1)
    texts = list(ODD_TEXTS)
    for k in range(40):  # near copies with one to nine changed words, most of them linked by way of others
        words = WORDS[:120]
        for j in range(k % 10):
            words = [*words[: (k * 13 + j * 17) % 120], f"new{k}-{j}", *words[(k * 13 + j * 17) % 120 + 1 :]]
        texts.append(" ".join(words))
    texts += [" ".join(WORDS[200 + 3 * k : 260 + 3 * k]) for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, exact=exact).collect()}
    assert got == dict(enumerate(_groups(texts)))


def test_long_words_made_to_clash_are_told_apart():
    # Sums of codes times powers of an odd number are equal for such a word and its counterpart.
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    data = f"{word} {word.translate(str.maketrans('ab', 'ba'))} {word}".encode()
    words = Words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), SPACED)
    spans = words.span_hashes(words.starts, words.ends)
    assert spans[0] == spans[1] and words.hashes[0] == words.hashes[2] != words.hashes[1]


def test_near_duplicates_of_no_rows_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).count() == 0
    rows = near_duplicate_groups(spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")).collect()
    assert {tuple(r) for r in rows} == {(None, 2, None), (3, 2, 3)}


@pytest.mark.parametrize("single", [[], [(11, "One"), (12, "w399"), (13, "w0")]])
def test_benchmark_words_equal_window_search(spark, single):
    items = [(1, " ".join(WORDS[5:30])), (2, "W7 w8!"), (3, None), (None, "w1 w2"), (4, "..."), (10, " ".join(WORDS[10:25])), *single]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [*ODD_TEXTS, "so " + " ".join(WORDS[12:24]).upper() + ", and w7 w8 again", " ".join(WORDS[12:20]), "w7", "w8 one", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)  # neighbours share a block
    match = F.col("benchmark_match")
    got = {r[0]: tuple(r)[1:] for r in match_benchmark(docs, benchmark).select("doc_id", match["n_words"], n_hit(match), match["items"]).collect()}
    split = lambda t: re.findall("[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for item, item_text in items:
            w = split(item_text)
            size = min(10, len(w))
            windows = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if size and item else set()
            for k in range(len(words)):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
        assert got[i] == (len(words), len(hit), sorted(found))
    kept = {r.doc_id: r.text for r in remove_benchmark_text(docs, benchmark, most=0.9).collect()}
    assert kept[len(ODD_TEXTS)] == "so , and  again" and kept[0] is None and kept[5] == ODD_TEXTS[5]


def test_certain_spans_equal_plain_patterns(spark):
    # Made-up contact data, valid and broken.
    texts = [*ODD_TEXTS, "a.b@c.de_x@y.com, +1 (980) 555-6268 and 1.2.3.4.5.6.7.300", "4111 1111 1111 1111 4111-1111-1111-1112", "é 10.0.0.1 é x@y x@y.z.", "9" * 5000, "1 2 " * 3000, "a@b" + ".c" * 20_000]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
        octets = kind == "ip" and all(int(x) <= 255 for x in match.split("."))
        return kind == "email" or octets or (kind == "card" and 12 <= len(digits) <= 19 and luhn) or (kind == "phone" and 9 <= len(digits) <= 15)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in docs.select("text", certain_spans(F.col("text")).alias("spans")).collect():
        expected = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, r.text or "") if valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in r.spans] == expected
    found = with_personal_spans(docs)
    clean = {r[0]: r[1] for r in found.select("doc_id", redact(F.col("text"), F.col("personal_spans"))).collect()}
    assert clean[len(ODD_TEXTS)].startswith("<EMAIL>") and clean[0] is None and clean[3] == "one"


def test_unmarked_phones_and_spelled_addresses_are_found_where_they_are_common(spark):
    # Made-up contact data; a third of the texts has it in marked form, a third unmarked, and a third other numbers.
    texts, secrets = [], {}
    for i in range(600):
        phone, name = f"1 ({200 + i}) 555-{1000 + 7 * i}", f"ann{i}"
        if i % 3 == 0:
            texts.append(f"Ask us +{phone} or {name}@mail.org today")
        elif i % 3 == 1:
            secrets[i] = "Ask us <PHONE> or <EMAIL> today"
            texts.append(f"Ask us {phone} or {name} (at) mail (dot) org today")
        else:
            texts.append(f"Order no. {10**9 + 7919 * i} of 2024-03-{10 + i % 20} 10 for 5 @ 3.{10 + i % 80} or 300.1.2.{100 + i}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r[0]: r[1] for r in with_personal_spans(docs).select("doc_id", redact(F.col("text"), F.col("personal_spans"))).collect()}
    assert {i: clean[i] for i in secrets} == secrets
    assert all(clean[i] == texts[i] for i in range(2, 600, 3))


def test_url_rules_choose_the_longest_fit(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/", "block"), ("b.net", "/x", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    plan = judge_urls(spark.createDataFrame([("http://a.net", 1)], "url string, best int"), rules)
    assert plan.columns == ["url", "best", "host", "path", "rule", "verdict"]
    urls = ["http://WWW.A.net/en/1?q", "http://a.net/de", "ftp://b.net/xyz#t", "http://xb.net", "http://org/", None, "net/", "http://a.net/en/", "http://a.net/en/"]
    got = judge_urls(spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string"), rules)
    found = sorted((r.url or "", r.host, r.path, r.rule, r.verdict) for r in got.collect())
    assert found == sorted(
        [
            ("http://WWW.A.net/en/1?q", "www.a.net", "/en/1", "a.net/en/", "block"), ("http://a.net/de", "a.net", "/de", "net/", "block"),
            ("ftp://b.net/xyz#t", "b.net", "/xyz", "b.net/x", "allow"), ("http://xb.net", "xb.net", "", None, "allow"), ("http://org/", "org", "/", None, "allow"),
            ("", "", "", None, "allow"), ("net/", "", "", None, "allow"), *[("http://a.net/en/", "a.net", "/en/", "a.net/en/", "block")] * 2,
        ],
        key=lambda r: (r[0], r[1]),
    )


def test_mix_meets_its_targets_and_repeats(spark, odd_docs):
    assert mix_sources(odd_docs.where("false")).count() == 0
    assert mix_sources(odd_docs).count() == len(ODD_TEXTS)
    rows = [(i, " ".join(["w"] * (1 + i % 50)), None if i % 10 == 9 else "abc"[(i * i) % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = ({tuple(r) for r in mix_sources(docs).collect()} for _ in range(2))
    assert first == again
    taken, target = {}, {}
    for _, size, source_size, goal, copies in first:
        assert 0 <= copies <= 3
        taken[source_size] = taken.get(source_size, 0) + size * copies
        target[source_size] = goal
    assert all(abs(taken[s] - target[s]) <= 50 for s in taken)
    assert sum(target.values()) == pytest.approx(sum(len(t.split()) for _, t, _ in rows))


def test_mix_draws_preferred_documents_as_often_as_their_odds_say(spark):
    # 600 sources with the same ten documents; those with even numbers are to give half of their words, others all and half again.
    liking = [0.125 * (1 + i % 8) for i in range(10)]
    rows = [(10 * s + i, "w " * 10, f"{s:04}", liking[i]) for s in range(600) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, liking double")
    seen = {}
    for r in mix_sources(docs, weights=(1, 3), preference=F.col("liking")).collect():
        seen.setdefault((r.doc_id // 10 % 2, r.doc_id % 10), []).append(r.copies)
    for odd, total in ((0, 5), (1, 15)):
        price = next(p / 1000 for p in range(100_000) if sum(min(3, p / 1000 * w) for w in liking) >= total)
        for i, w in enumerate(liking):
            assert np.mean(seen[odd, i]) == pytest.approx(min(3, price * w), abs=0.1)
            assert set(seen[odd, i]) <= {int(price * w), min(3, int(price * w) + 1)}


def test_mix_targets_share_again_what_full_sources_leave(spark):
    sizes = [1, 500, 3, 40, 1000, 2, 7, 0, 60]
    docs = spark.createDataFrame([(i, "w " * n, f"s{i}" if i < 8 else None) for i, n in enumerate(sizes)], "doc_id long, text string, source string")
    goals, weights = [0.0] * len(sizes), [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    while True:
        open_ = [i for i, n in enumerate(sizes) if goals[i] < 3 * n]
        price = (sum(sizes) - sum(3 * n for i, n in enumerate(sizes) if i not in open_)) / sum(weights[i] for i in open_)
        goals = [min(3 * n, price * weights[i]) if i in open_ else 3 * n for i, n in enumerate(sizes)]
        if all(price * weights[i] <= 3 * sizes[i] for i in open_):
            break
    assert {r.doc_id: r.target for r in mix_sources(docs).collect()} == pytest.approx(dict(enumerate(goals)))


def test_chat_turns_survive_formatting(spark):
    # Made-up turns that imitate control strings, in and out of order, with gaps.
    texts = ["<|end|>", r"<\|end|> </s>[INST]", r"<\\|turn|>x", "", None, "<<SYS>> [/INST] <s>"]
    turns = [(1, i, "assistant" if i % 3 else "user", t) for i, t in enumerate(texts)] + [(2, None, None, "x"), (None, 0, "user", "y"), (1, 0, "user", "<|end|>")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert frame.where(F.coalesce("text", F.lit("")) != unescape(escape(F.coalesce("text", F.lit(""))))).isEmpty()
    got = {r.conv_id: r for r in format_conversations(frame).select("conv_id", "segments", "formatted", read_turns(F.col("formatted")).alias("turns")).collect()}
    for conv in (1, 2, None):
        expected = [(r or "", t or "") for c, _, r, t in sorted((x for x in turns if x[0] == conv), key=lambda x: (x[1] or 0, x[2] or "", x[3] or "")) if c == conv]
        assert [tuple(t) for t in got[conv].turns] == expected
        assert sum(s.loss for s in got[conv].segments) == sum(r == "assistant" for r, _ in expected)
    assert format_conversations(frame.where("false")).count() == 0


def test_main_text_leaves_out_everything_around_the_article(spark):
    body = "<h1>A &amp; B</h1><p>First  <b>long</b>\nparagraph of many words here.<p class=notice>We use cookies</p><p>Second paragraph &#233; with more words.</p>"
    around = "<body><header>Site name</header><nav><ul><li><a href=/>Home</a></ul></nav><!-- x --><div class='ad'>Buy this</div>{}<div id=comments><p>Nice post!</p></div><form>Name <input></form><aside>More</aside><footer>&copy; me</footer><script>a('<p>x</p>')</script>"
    pages = [(1, around.format(f"<article>{body}</article>")), (2, around.format(f"<div>{body}</div>")), (3, None), (4, ""), (5, "<p"), (6, "<nav>Home</nav>")]
    frame = spark.createDataFrame([(*p, 7) for p in pages], "page_id long, html string, text int")
    got = {r.page_id: r.text for r in extract_main_text(frame, learn_weights(frame)).collect()}
    text = "A & B\n\nFirst long paragraph of many words here.\n\nSecond paragraph é with more words."
    assert got == {1: text, 2: text, 3: "", 4: "", 5: "<p", 6: ""}
    assert hashlib.sha256(got[1].encode()).hexdigest() == hashlib.sha256(text.encode()).hexdigest()


def test_main_text_goes_on_after_a_long_link_list(spark):
    links = "".join(f"<li><a href=/{i}>Another story number {i}</a></li>" for i in range(60))
    body = "<p>A short lead.</p>{}<p>" + "The body has many more words. " * 20 + "</p>"
    pages = [(i, f"<body><nav>Home</nav><{tag}>{body.format(box)}</{tag}><footer>me</footer>") for i, (tag, box) in enumerate([("article", f"<div class=related><ul>{links}</ul></div>"), ("div", f"<aside>{links}</aside>"), ("article", "")])]
    frame = spark.createDataFrame(pages, "page_id long, html string")
    got = {r.text for r in extract_main_text(frame, learn_weights(frame)).collect()}
    assert got == {"A short lead.\n\n" + " ".join(["The body has many more words."] * 20)}


def test_main_text_is_found_inside_marked_wrappers(spark):
    body = "<p>" + "The body has many words. " * 20 + "</p>"
    comments = "<div id=comments>" + "<article class=comment><p>Nice post!</p></article>" * 5 + "</div>"
    wrapped = [
        f"<div class='content with-sidebar'><article>{body}</article>{comments}</div>",
        f"<div class='content with-sidebar'><div>{body}</div><div class=sidebar>More</div></div>",
        f"<form action=/><div>{body}</div><select><option>{'One ' * 300}</select></form>",
        f"<div class='post comments-open'><article>{body}</article></div>",
        f"<div>{body}</div><div id=comments>{'<p>I wrote far more than that.</p>' * 90}</div>",
    ]
    pages = [(i, f"<body><nav>{'<a href=/>Home</a>' * 200}</nav>{page}<footer>me</footer>") for i, page in enumerate(wrapped)]
    frame = spark.createDataFrame(pages, "page_id long, html string")
    got = {r.page_id: r.text for r in extract_main_text(frame, learn_weights(frame)).collect()}
    assert got == dict.fromkeys(range(len(pages)), " ".join(["The body has many words."] * 20))


def test_main_text_keeps_what_stands_at_the_edges_of_an_article(spark):
    top = "<h1>Title</h1><ul><li>One</li><li>Two</li></ul><table><tr><td>1</td><td>2</td></tr></table>"
    end = "<h2>More</h2><ol><li><b>a</b></li><li>b</li></ol>"
    text = "The body has many words. " * 20
    advert = "<span class=advert>Buy <b>now</b></span>"
    pages = [(i, f"<body><nav>Home</nav><{tag}>{top}<p>{text}{advert}</p>{end}<div class=share>Share</div></{tag}><p>Imprint</p><footer>me</footer>") for i, tag in enumerate(["article", "div"])]
    frame = spark.createDataFrame(pages, "page_id long, html string")
    expected = "\n\n".join(["Title", "One", "Two", "1", "2", text.strip(), "More", "a", "b"])
    assert {r.text for r in extract_main_text(frame, learn_weights(frame)).collect()} == {expected}


@pytest.mark.parametrize("piece", ["<p title='>x <p title=\">y ", "<li>word ", "<b>x<p>", '<a b="', "<a b='' ", "</b><i>", "<!-- "])
def test_broken_pages_are_read_in_time_that_follows_their_length(piece):
    times = []
    for size in (50_000, 400_000):
        start = time.process_time()
        Page(piece * (size // len(piece))).main_text({})
        times.append(time.process_time() - start)
    assert times[1] < 30 * max(times[0], 0.02)  # eight times the length; 64 times the time if it were quadratic


def test_ordinary_numbers_stay_beside_real_phones_and_emails(spark):
    # Made-up contact data among made-up sentences with long numbers that are nobody's.
    texts = []
    for i in range(600):
        number = 2_000_000_000 + 7_919 * i
        texts.append(
            [
                f"Call +1 ({200 + i}) 555-{1000 + 7 * i} or write to ann{i}@mail.org today",
                f"The region counted {number} people",
                f"Pages {200 + i % 700} {300 + i % 600} {1000 + i} and 400 were missing",
            ][i % 3]
        )
    texts += [f"Phone: {400 + i} 555 {2000 + i}, ask for Ann" for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r[0]: r[1] for r in with_personal_spans(docs).select("doc_id", redact(F.col("text"), F.col("personal_spans"))).collect()}
    assert [i for i in range(600) if i % 3 and clean[i] != texts[i]] == []
    assert all(clean[i] == "Call <PHONE> or write to <EMAIL> today" for i in range(0, 600, 3))
    assert all(clean[i] == "Phone: <PHONE>, ask for Ann" for i in range(600, 650))
