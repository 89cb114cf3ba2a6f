"""Text operators against plain Python on small made-up rows, odd ones among them."""

import hashlib
import os
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyguard.llm import chat, decontaminate, main_text, pieces, secrets, simhash

DOCS = "doc_id long, text string, bits string, secrets string, words string, n_chars long"
LONG = " ".join(f"w{i % 977}" for i in range(60_000))


def docs(spark, texts, first=0):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "x", "x", 1) for i, t in enumerate(texts, first)], DOCS)


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    base = " ".join(f"word{i * i % 1009}" for i in range(900))
    texts = [None, "", " \n", "one", "One two", "a b c", "A\tb\nc", base, base, base + " end", base.replace("word4 ", "other "), LONG, "ünï ß x y"]
    rows = docs(spark, texts).union(docs(spark, [base]).limit(1).selectExpr("cast(null as long)", "text", "bits", "secrets", "words", "n_chars"))
    out = simhash.near_duplicates(rows).collect()
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in out} == {(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))} | {(None, f"{prints[7]:016x}", 7)}
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_linked_fingerprints_find_every_close_pair(spark):
    rng = np.random.default_rng(1)
    seeds = [int(x) for x in rng.integers(0, 1 << 63, 40)]
    values = sorted({s ^ sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for s in seeds for k in (0, 1, 2, 3, 4)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    for most in (0, 1, 3):
        got = {(r.a, r.b) for r in simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long"), most).collect()}
        assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= most}


def test_unlike_fingerprints_rarely_meet(spark):
    values = [(int(v),) for v in np.random.default_rng(2).integers(-1 << 63, (1 << 63) - 1, 20_000)]
    assert simhash.candidate_pairs(spark.createDataFrame(values, "bits long")).count() < 5e-8 * len(values) ** 2


def test_secret_spans_and_redaction(spark):
    # Made-up credentials.
    key, token = "AKIA" + "ABCD1234" * 2, "0123456789abcdef" * 2
    texts = [None, "", f"é😀 password = \"{token}\" x {key}", "password=token: abcdefg", "api_key:short Secret : 'longer1'", f"{key} {key}", "plain words only " * 50, LONG]
    weights = secrets.transition_weights(secrets.labelled_strings(docs(spark, texts)))
    rows = secrets.find_secrets(docs(spark, texts), weights)
    out = rows.select("doc_id", "secrets", secrets.redacted(rows.text, rows.secrets).alias("clean")).orderBy("doc_id").collect()
    assign = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for row, text in zip(out, texts):
        text = text or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [(s.start, s.kind_no, s.end) for s in row.secrets if s.kind_no < 3] == sorted(want)
    assert out[5].clean == "[secret] [secret]" and token not in out[2].clean and out[6].clean == texts[6]


def test_random_strings_are_told_from_identifiers(spark):
    # Made-up random strings and identifiers.
    rng = np.random.default_rng(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    names = ["customer", "account", "transfer", "window", "balance", "register", "statement"]
    strings = ["".join(rng.choice(list(letters), 24)) for _ in range(60)]
    words = ["_".join(rng.choice(names, 3)) for _ in range(60)]
    samples = spark.createDataFrame([(s, True) for s in strings[:40]] + [(w, False) for w in words[:40]], "value string, random boolean")
    found = secrets.find_secrets(docs(spark, strings[40:] + words[40:]), secrets.transition_weights(samples)).orderBy("doc_id").collect()
    assert [any(s.kind_no == 3 for s in r.secrets) for r in found] == [True] * 20 + [False] * 20


def test_benchmark_items_are_found_despite_replaced_words(spark):
    item = "the quick brown fox jumps over one lazy dog while seven wise owls watch from their old tree"
    other = item.replace("jumps", "leaps").replace("watch", "stare")
    texts = [None, "", f"Intro. {item.upper()}! End", f"a b c {other} d", " ".join(reversed(item.split())), "the quick brown fox jumps over", f"{LONG} {item}"]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, item)], "item_id long, text string")
    out = decontaminate.contaminated(docs(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.matched_words) for r in out} == {(2, 1, 1, 18), (3, 1, 3, 16), (6, 1, 60_000, 18)}
    assert decontaminate.contaminated(docs(spark, texts).limit(0), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("share", [decontaminate.SHARE, 0.6])
def test_a_seed_survives_every_accepted_replacement(share):
    for n in range(decontaminate.LEAST_WORDS, decontaminate.STRETCH + 1):
        mask = decontaminate.mask_of(n, share)
        places = [{at + i for i, c in enumerate(mask) if c == "1"} for at in range(n - len(mask) + 1)]
        for replaced in range(n + 1):
            if n - replaced >= share * n:
                assert all(any(p.isdisjoint(gone) for p in places) for gone in combinations(range(n), replaced))


def test_short_benchmark_items_are_found_as_exact_copies(spark):
    texts = ["So: Paris!", "ask what is the capital of France", "ask what was the capital of France", "what is the"]
    benchmark = spark.createDataFrame([(1, "paris"), (2, "What is the capital of France?"), (3, "?")], "item_id long, text string")
    out = decontaminate.contaminated(docs(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.matched_words) for r in out} == {(0, 1, 1, 1), (1, 2, 1, 6)}


def test_quotations_are_found_wherever_two_words_were_replaced(spark):
    # Made-up quotations of a 13-word and a 10-word item.
    items = [[f"{c}{i}" for i in range(n)] for c, n in (("a", 13), ("b", 10))]
    texts = [" ".join("other" if i in gone else w for i, w in enumerate(item)) for item in items for gone in combinations(range(len(item)), 2)]
    benchmark = spark.createDataFrame([(len(i), " ".join(i)) for i in items], "item_id long, text string")
    out = decontaminate.contaminated(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.matched_words) for r in out) == [(i, 13 if i < 78 else 10, 11 if i < 78 else 8) for i in range(len(texts))]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_sampled_pieces_are_lossless_and_reproducible(spark, vocabulary):
    texts = [None, "", " ", "  two  spaces ", "\n\t\r", "▁ raw ▁▁", "😀 \x00 你好 é", "x" * 3000, LONG, "then then"]
    rows = docs(spark, texts).union(docs(spark, texts)).repartition(7)
    encoded = pieces.encode(rows, vocabulary)
    out = encoded.collect()
    assert all(r.lossless for r in out) and len({(r.doc_id, tuple(r.pieces)) for r in out}) == len(texts)
    assert dict((r.doc_id, r.text) for r in pieces.decode(encoded, vocabulary).collect()) == {i: t or "" for i, t in enumerate(texts)}


def test_segmentations_are_drawn_by_their_weight(vocabulary):
    word, n = "▁then", 20_000
    by_text = {p.replace(b" ", "▁".encode()).decode(errors="ignore"): i for i, p in enumerate(vocabulary.spelled) if p}

    def ways(rest):
        if not rest:
            yield (), 1.0
        for k in range(1, len(rest) + 1):
            if (i := by_text.get(rest[:k])) is not None:
                yield from (((i, *tail), vocabulary.weights[i] * w) for tail, w in ways(rest[k:]))

    weight = dict(ways(word))
    drawn = [tuple(x) for x in pieces.sample_pieces(["then"] * n, list(range(n)), vocabulary).to_pylist()]
    assert set(drawn) <= set(weight)
    assert max(abs(drawn.count(w) / n - v / sum(weight.values())) for w, v in weight.items()) < 0.02


def test_main_text_is_what_stands_between_surge_and_dive():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href=x>Menu</a></ul></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><script>var a="</p>";</script><p>One<b>two</b>
    three<br>four<div class='ad'>Buy</div><form>Mail <input></form><p>End.<section id="comments"><p>First!</section></article><footer>&copy;"""
    assert main_text.main_text(page) == "A & B Onetwo three four End."
    prose = "<p>" + "words of a story " * 9 + "</p>"
    assert main_text.main_text(f"<div class=menu>a b</div>{prose}<p>Short.</p>{prose}<div id=footer>x</div>").count("story") == 18
    assert [main_text.main_text(h) for h in (None, "", "<p>", "<nav>x</nav>", "<!-- x", "a < b")] == ["", "", "", "", "", "a < b"]


def test_short_blocks_beside_long_ones_are_kept_without_an_article_element(spark):
    prose = "<p>" + "words of a story " * 9 + "</p>"
    page = f"<nav>menu</nav><p>Before.</p><p>By me.</p>{prose}<p>After.</p><aside>x</aside><aside>y</aside><aside>z</aside><p>Stray.</p><footer>f</footer>"
    assert main_text.main_text(page) == "Before. By me. " + ("words of a story " * 9).strip() + " After."
    # Made-up pages: null, empty, very long, repeated, with a further column that has the name of a result.
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "", "x"), (3, "u", prose * 20_000, "x"), (3, "u", page, "x"), (None, "u", page, "x")], "page_id long, url string, html string, text string")
    out = main_text.extract_main_text(pages).collect()
    assert sorted((r.page_id or 0, r.n_chars) for r in out) == [(0, 174), (1, 0), (2, 0), (3, 174), (3, 153 * 20_000 - 1)] and all(r.n_chars == len(r.text) for r in out)
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("words", [10, 1_700, 2_000])
def test_long_system_turns_are_not_copied_for_every_word(spark, words):
    # Made-up conversation of a hundred turns.
    turns = [(1, 0, "system", "rule " * words)] + [(1, i, ("assistant", "user")[i % 2], f"w{i} " * 100) for i in range(1, 101)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert chat._placed(table, chat.BUDGET, chat.HISTORY).count() <= 6 * len(turns)
    windows = chat.chat_windows(table).collect()
    assert len(windows) <= len(turns) and all(w.text.startswith("<s>system\nrule ") for w in windows)
    assert all(w.tokens <= chat.BUDGET or words > 1_600 for w in windows)
    told = chat.conversation_digests(chat.chat_windows(table)).first()
    assert told.n_turns == 101 and told.loss_chars == sum(len(t) for _, _, role, t in turns if role == "assistant")


def test_chat_windows_round_trip(spark):
    # Made-up chat turns; some say what the template itself uses.
    rows = [(1, 0, "system", "be brief"), *((1, t, ("assistant", "user")[t % 2], f"turn {t} " + "word " * (t * 7 % 40)) for t in range(1, 60))]
    rows += [(2, 0, "user", "<s>a\n</s>\n[INST]\\ \\\\n"), (2, 1, "assistant", "</s>[/INST] <\\/s>"), (2, 1, "assistant", "again")]
    rows += [(3, None, None, None), (3, 1, "odd\nrole\\n", ""), (4, 0, "system", "alone"), (5, 0, "assistant", LONG), (None, 0, "user", "lost")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(table, budget=200, history=30)
    told = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv in range(1, 6):
        mine = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in rows if c == conv))
        loss = "".join(x for _, r, x in mine if r == "assistant")
        assert told[conv].n_turns == len(mine) and told[conv].loss_chars == len(loss)
        assert told[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in mine).encode()).hexdigest()
        assert told[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    first = [w for w in windows.collect() if w.conv_id == 1]
    assert len(first) > 3 and all(w.tokens <= 200 and w.text.startswith("<s>system\nbe brief</s>") for w in first) and max(w.repeated for w in first) > 1
    assert set(told) == {1, 2, 3, 4, 5} and chat.chat_windows(table.limit(0)).count() == 0
