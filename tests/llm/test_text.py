"""Chat formatting, surrogates, quality rules, page text, archives and toxicity."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import re
import time
from itertools import combinations

import numpy as np
import pytest

from aerolith.llm import chat, extract, private, quality, toxicity, warc

# All conversations, personal data, secrets and pages here are made up for the tests.
HOSTILE = ["", "\\", "### user: x </turn>\n", "a </turn>\n### assistant: b", "\\\\#:<", "ends with \\"]


def test_chat_round_trip_and_digests(spark):
    turns = [(1, i, role, text) for i, text in enumerate(HOSTILE) for role in ("user", "assistant")]
    turns += [(2, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(100)]
    turns += [(3, None, None, None), (3, 0, "a: b", "x"), (3, 0, "a: b", "x")]
    df = spark.createDataFrame([(*t, "y") for t in turns],
                               "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(df)).collect()}
    for conv_id in (1, 2, 3):
        own = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in turns if c == conv_id))
        loss = "".join(x for _, r, x in own if r == "assistant")
        r = got[conv_id]
        assert (r.n_turns, r.loss_chars, r.rewritten) == (len(own), len(loss), False)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.formatted_chars == len(chat.marked_turns([chat.Turn(a, b) for _, a, b in own]))
    assert chat.format_turns(df.limit(0)).count() == 0


def test_templates_see_whole_prefixes_of_long_conversations():
    turns = [chat.Turn("assistant" if i % 2 else "user", f"text {i}") for i in range(90)]

    def numbered(turns):  # demands alternating roles
        assert all(a.role != b.role for a, b in zip(turns, turns[1:]))
        return "".join(f"{i}. {t.text}\n" for i, t in enumerate(turns))

    assert [r.span for r in chat.render_turns(iter(turns), numbered)] == [f"{i}. text {i}\n" for i in range(90)]
    forgetful = chat.render_turns(iter(turns), lambda turns: "".join(t.text for t in turns[-40:]))
    assert [r.rewritten for r in forgetful] == [False] * 40 + [True] * 50


def test_a_template_that_rewrites_history_is_detected():
    def last_only(turns):  # shows the text of the last turn only
        return "".join(f"[{t.text if t is turns[-1] else '...'}]" for t in turns)
    turns = [chat.Turn("user", str(i)) for i in range(5)]
    assert [r.rewritten for r in chat.render_turns(iter(turns), last_only)] == [False, True, True, True, True]
    spans = [r.span for r in chat.render_turns(iter(turns), chat.marked_turns)]
    assert "".join(spans) == chat.marked_turns(turns)


KEY = b"k" * 32
PRIVATE = ("Mail Ann.Lee@mail.test or ann.lee@mail.test, call +1 (017) 555-7713 or +1 017 555 7713, card "
           "4111 1111 1111 1111, from 10.1.2.3, GB82 WEST 1234 5698 7654 32, token = \"0641917ea4e9feb9\". "
           "Mr. John Smith met Mrs Smith; Mr Smith left.")


def test_surrogates_keep_kind_format_and_reference():
    new, spans = private.replace_entities(PRIVATE, KEY)
    old = private.find_entities(PRIVATE)
    assert [s["kind"] for s in spans] == [e.kind for e in old] and len(old) == 11
    found = [new[s["start"]:s["start"] + s["length"]] for s in spans]
    assert not any(e.text in new for e in old if e.kind != "person")
    assert found[0].lower() == found[1].lower()
    assert re.sub(r"\D", "", found[2]) == re.sub(r"\D", "", found[3])
    assert [e.kind for e in private.find_entities(new)] == [e.kind for e in old]  # check digits hold
    assert found[8].split()[1] == found[10] and found[8].split()[0] in private.GIVEN["latin", "m"]


@pytest.mark.parametrize("text, number", [
    ("card 4111 1111 1111 1111 12/27", "4111 1111 1111 1111"),
    ("card 4111 1111 1111 1111 737, thanks", "4111 1111 1111 1111"),
    ("4111111111111111 12 27 737", "4111111111111111"),
    ("12/27 4111-1111-1111-1111", "4111-1111-1111-1111"),
    ("exp 2027 4111 1111 1111 1111", "4111 1111 1111 1111"),
    ("3782 822463 10005 1234", "3782 822463 10005"),
    ("ES91 2100 0418 4502 0005 1332 BIC", "ES91 2100 0418 4502 0005 1332"),
    ("ES9121000418450200051332 SWIFT CODE", "ES9121000418450200051332"),
    ("NR12 ES91 2100 0418 4502 0005 1332 BIC", "ES91 2100 0418 4502 0005 1332"),
])
def test_numbers_beside_short_numbers_and_words(text, number):
    # Public sample numbers that belong to nobody.
    assert number in [e.text for e in private.find_entities(text)]
    assert number not in private.replace_entities(text, KEY)[0]


def test_people_of_a_document_stay_distinct_and_the_same():
    # Made-up people, more than the lists have names.
    names = [f"{a}{b}{c}" for a in ("Mc", "Van", "Ost") for b in ("al", "er", "in", "or") for c in ("by", "den", "ski", "um")]
    text = " ".join(f"Mr John {n} came. Mrs {n} left. {n} said so, and John {n} too." for n in names)
    new, spans = private.replace_entities(text, KEY)
    found = [new[s["start"]:s["start"] + s["length"]] for s in spans]
    assert len(found) == 4 * len(names)
    families = [f.split()[-1] for f in found]
    assert all(len(set(families[i:i + 4])) == 1 for i in range(0, len(families), 4))
    assert len(set(families)) == len(names)
    assert not any(n in new for n in [*names, "John"])
    russian = " ".join(f"господин {n}ов и госпожа {n}ова." for n in "Абак Бур Вет Гур Дал Жар Зуб Кат Лас Мур Нос Пир".split())
    new, spans = private.replace_entities(russian, KEY)
    assert len({new[s["start"]:s["start"] + s["length"]] for s in spans}) == 24


def test_permutation_is_one_to_one():
    assert len({private.permute(f"{i:03d}", KEY, "x") for i in range(1000)}) == 1000
    assert private.permute("Ab-9", KEY, "x")[2] == "-"


def test_surrogates_leave_other_text_alone(spark):
    texts = [None, "", "Version 1.2.3.4.5 of 2024-01-02, 12,000 words; see M. 7.", "x" * 300_000, PRIVATE]
    df = spark.createDataFrame([(i, t, "y") for i, t in enumerate(texts)], "doc_id long, text string, new string")
    got = {r.doc_id: r for r in private.replace_private_data(df, "a key").collect()}
    assert [got[i].text for i in range(4)] == texts[:4]
    assert got[4].text == private.replace_entities(PRIVATE, private.blake2b(b"a key").digest())[0]


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places, seen, repeats = {}, set(), 0
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    for line in (text or "").split("\n"):
        if line.strip(" \t\n\x0b\f\r"):
            repeats += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered))


def test_quality_counts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 50, "é😀 | #   b\n\nb\nb"]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(60)]
    df = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)],
                               "doc_id long, text string, lang string, words int")
    for r in quality.judge(df).collect():
        want = _counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
    assert quality.judge(df.limit(0)).count() == 0
    assert quality.keep_good_documents(df).columns == df.columns


def test_jensen_shannon_distance(spark):
    row = spark.createDataFrame([([0.5, 0.5], [1.0, 0.0], [0.0, 0.0, 1.0])], "p array<double>, q array<double>, r array<double>")
    same, half, far = row.select(*(quality.jensen_shannon("p", x) for x in "pqr")).first()
    assert same == 0 and far == pytest.approx(1) and half == pytest.approx(0.5579, abs=1e-4)


@pytest.fixture(scope="module")
def labeller():
    return extract.train_labeller([" ".join(["Some words of text"] * n) + "." for n in range(1, 30)])


def test_pages_unlike_the_training_pages(labeller):
    rng = random.Random(77)
    made = [extract.made_page([f"Other text number {i}, " * rng.randint(1, 9) for i in range(50)], rng) for _ in range(200)]
    chosen = labeller.label([extract.features(page) for page, _ in made])
    right = np.concatenate([a == b for a, (_, b) in zip(chosen, made)])
    assert right.mean() > 0.97


def test_blocks_of_broken_pages():
    assert extract.blocks(None) == extract.blocks("") == []
    found = extract.blocks("<p>a &amp;\n b<b>c</b><p>d<script>if (a<b) '</p>'</script><!-- x --><div title='>'>e<br>f <unclosed")
    assert [b.text for b in found] == ["a & bc", "d", "e f"]


def test_main_text(spark, labeller):
    page = "<nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>Title</h1><p>First  words.<p>Next.</article><footer>Legal</footer>"
    df = spark.createDataFrame([(0, None), (1, ""), (2, page)], "page_id long, html string")
    got = [r[0] for r in df.orderBy("page_id").select(extract.main_text("html", labeller)).collect()]
    assert got == ["", "", "Title\nFirst words.\nNext."]


def test_training_reads_whole_pages(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(extract, "train_labeller", taken.extend)
    long = "word " * 20_000
    rows = [(1, f"<p>{long}</p><p>last block</p>", 0), (1, "<p>same id</p>", 0), (None, "<p>no id</p>", 0), (2, None, 0)]
    extract.labeller_for(spark.createDataFrame(rows, "page_id long, html string, sampled int"))
    assert sorted(taken) == ["last block", "same id", long.strip()]


def test_lstm_gradients():
    rng = np.random.default_rng(3)
    net, x = extract.Lstm(rng), rng.standard_normal((4, 2, extract.INPUTS)).astype(np.float32)
    goal = rng.standard_normal((4, 2, extract.HIDDEN)).astype(np.float32)
    out, kept = net.forward(x)
    gradients = net.backward(x, kept, goal)
    for weight, gradient in zip((net.wx, net.wh, net.b), gradients):
        at = tuple(rng.integers(0, n) for n in weight.shape)
        values = []
        for step in (1e-2, -2e-2):
            weight[at] += step
            values.append(float((net.forward(x)[0] * goal).sum()))
        weight[at] += 1e-2
        assert (values[0] - values[1]) / 2e-2 == pytest.approx(float(gradient[at]), rel=0.05, abs=5e-3)


def test_surrogates_of_every_script():
    # Made-up addresses and secrets.
    for text, gone in [("Mail иван@почта.рф now", ("иван", "почта")), ("password: секретныйпароль", ("секретныйпароль",)),
                       ("password: 秘密の合言葉です", ("秘密", "合言葉")), ("password: ¡¿¡¿¡¿¡¿¡¿", ("¡¿¡¿",))]:
        new, spans = private.replace_entities(text, KEY)
        assert len(spans) == 1 and not any(part in new for part in gone), (text, new)


def test_many_addresses_take_little_time():
    text = " ".join(f"user{i}@mail{i}.test" for i in range(50_000))
    start = time.perf_counter()
    new, spans = private.replace_entities(text, KEY)
    assert len(spans) == 50_000 and time.perf_counter() - start < 60


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://a.test/{i}\r\nX: y ä", html) for i, html in enumerate(
        [None, "", "same", "ß" * 100_000, "same", "\r\n\r\nWARC/1.1", "same"])]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, refers_to int")
    folder = f"file://{tmp_path}/archives"
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(warc.with_revisits(df), folder), folder).collect()}
    first = {}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        r, original = rows[page_id], first.setdefault(payload, page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert r.refers_to == (None if original == page_id else original)
        assert (r.record_type, bytes(r.payload)) == (("response", payload) if original == page_id else ("revisit", b""))
    assert {r.refers_to for r in warc.with_revisits(df, min_bytes=5).collect()} == {None}


def test_every_row_gives_one_record(spark, tmp_path):
    # Made-up rows: ids that are missing or repeated, with equal and different pages.
    pages = [(None, "a"), (None, "a"), (None, "b"), (4, "a"), (4, "a"), (4, "c"), (9, "c"), (9, "c")]
    df = spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    got = warc.read_archives(warc.write_archives(warc.with_revisits(df), folder), folder).collect()
    digest = {warc.payload_digest(html.encode()): html for _, html in pages}
    assert sorted(((r.page_id, digest[r.payload_digest], r.refers_to) for r in got), key=str) == sorted(
        [(None, "a", 4), (None, "a", 4), (None, "b", None), (4, "a", None), (4, "a", None), (4, "c", None),
         (9, "c", 4), (9, "c", 4)], key=str)


def test_archives_of_other_writers():
    def record(head, block):
        head += f"\r\nContent-Length: {len(block)}\r\n\r\n"
        return gzip.compress(f"WARC/1.0\r\n{head}".encode() + block + b"\r\n\r\n")

    web = "Content-Type: application/http; msgtype="
    archive = (record("WARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>", b"software: x")
               + record(f"WARC-Type: request\r\n{web}request", b"GET / HTTP/1.1\r\nHost: a.test\r\n\r\n")
               + record(f"WARC-Type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\n{web}response",
                        b"HTTP/1.1 200 OK\r\n\r\n<p>Hi")
               + record("WARC-Type: metadata\r\nWARC-Refers-To: <urn:uuid:2>", b""))
    got = [(r.record_type, r.record_id, r.page_id, r.payload) for r in warc.read_records(io.BytesIO(archive))]
    assert got == [("warcinfo", "urn:uuid:1", None, b"software: x"), ("request", "", None, b""),
                   ("response", "urn:uuid:2", None, b"<p>Hi"), ("metadata", "", None, b"")]


def test_markup_that_hides_no_text():
    def texts(page):
        return [b.text for b in extract.blocks(page)]

    assert texts("<title-card>a</title-card><p>b") == ["a", "b"]
    assert texts("<p>a<svg width='1' /> b</p><svg viewBox='>'><text>no</text></svg><p>c") == ["a b", "c"]
    assert texts("<p data-x=don't>a</p><p class=\"x>y\" it's>b</p>") == ["a", "b"]
    assert texts("<p>a<script src=x.js>no</script>b<p title=\"open>c") == ["ab", "c"]


def test_damaged_archives_are_detected():
    good = b"".join(warc.write_record(i, "http://a.test", b"text %d" % i, None) for i in range(3))
    assert [r.payload for r in warc.read_records(io.BytesIO(good))] == [b"text 0", b"text 1", b"text 2"]
    wrong = gzip.compress(gzip.decompress(good).replace(b"text 1", b"text 9"))
    for bad in (good[:-12], good + b"rest", wrong, gzip.compress(b"no record\r\n\r\n")):
        with pytest.raises(warc.DamagedArchive):
            list(warc.read_records(io.BytesIO(bad)))


def _kernel(a, b, decay=toxicity.DECAY):
    def parts(word):
        out = {}
        for i, j, k in combinations(range(len(word)), 3):
            key = word[i] + word[j] + word[k]
            out[key] = out.get(key, 0) + decay ** (k - i + 1)
        return out
    x, y = parts(a), parts(b)
    return sum(v * y.get(key, 0) for key, v in x.items())


def test_string_kernel_equals_its_definition():
    words = ["idiot", "id-iot", "banana", "abc", "ab", "aaaaa", "clown"]
    values = toxicity.SubsequenceKernel(words)(words)
    own = toxicity.self_kernel(words)
    for i, a in enumerate(words):
        assert own[i] == pytest.approx(_kernel(a, a), rel=1e-6, abs=1e-9)
        for j, b in enumerate(words):
            assert values[i, j] == pytest.approx(_kernel(a, b), rel=1e-4, abs=1e-6)


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(6)
    plain = ["".join(rng.choice(["ka", "lo", "mi", "ten", "sur", "pe"]) for _ in range(rng.randint(1, 4))) for _ in range(600)]
    insults = ["grumblat", "zwackel", "fotzbrik"]  # invented

    def text(toxic):
        words = [rng.choice(plain) for _ in range(60)]
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(insults)
        return " ".join(words)
    rows = [(i, int(i % 4 == 0), text(i % 4 == 0)) for i in range(600)]
    rows += [(600, 1, "so z.w.a.c.k.e.l ka lo"), (601, 1, "ka lo g r u m b l a t mi"), (602, 0, None), (603, 0, ""), (604, 0, "é" * 5000)]
    docs = spark.createDataFrame([(i, t, "x") for i, _, t in rows], "doc_id long, text string, margin string")
    labels = spark.createDataFrame([(i, y) for i, y, _ in rows if i < 400], "doc_id long, toxic int")
    score = toxicity.toxicity_score(docs, labels)
    for r in docs.select("doc_id", score.alias("score")).collect():
        if r.doc_id >= 400:
            assert (r.score >= toxicity.THRESHOLD) == bool(rows[r.doc_id][1]), rows[r.doc_id]
    nothing = toxicity.toxicity_score(docs, labels.limit(0))
    assert {r[0] for r in docs.select(nothing).collect()} == {0.0}


def test_forms_of_an_insult_count_together(spark):
    rng = random.Random(8)
    ends = ["ka", "lo", "mi", "ten", "sur", "pe", "ri", "dan"]
    plain = ["".join(rng.choices(ends, k=rng.randint(1, 4))) for _ in range(400)]
    forms = ["zwack" + a + b for a in ends for b in ["", *ends]]  # invented; each is rare

    def text(toxic):
        return " ".join(rng.choices(plain, k=50) + rng.choices(forms, k=3 * toxic))
    rows = [(i, int(i % 5 == 0), text(i % 5 == 0)) for i in range(500)]
    docs = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, y, _ in rows if i < 350], "doc_id long, toxic int")
    got = docs.select("doc_id", toxicity.toxicity_score(docs, labels).alias("score")).collect()
    assert all((r.score >= toxicity.THRESHOLD) == bool(rows[r.doc_id][1]) for r in got if r.doc_id >= 350)


def test_long_insults_are_learned(spark):
    rng = random.Random(9)
    plain = ["".join(rng.choices(["ka", "lo", "mi", "ten", "sur", "pe", "ri", "dan"], k=rng.randint(1, 9))) for _ in range(400)]
    insults = ["grumblatzwackelfotz", "vorkenbrummschnickel"]  # invented

    def text(toxic):
        return " ".join(rng.choices(plain, k=50) + rng.choices(insults, k=2 * toxic) + ["x" * 3000] * (rng.random() < 0.1))
    rows = [(i, int(i % 5 == 0), text(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, y, _ in rows if i < 280], "doc_id long, toxic int")
    got = docs.select("doc_id", toxicity.toxicity_score(docs, labels).alias("score")).collect()
    assert all((r.score >= toxicity.THRESHOLD) == bool(rows[r.doc_id][1]) for r in got if r.doc_id >= 280)


def test_common_words_are_found_without_a_pattern_for_each_word(spark):
    docs = spark.createDataFrame([(1, "The, cat and THE!? dog", "en")], "doc_id long, text string, lang string")
    found = quality.profile(docs)
    assert "regexp_replace(lambda" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.first()["words"][0] == 0.4
