"""Text operators against plain versions of what they compute; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from strata.llm.common import ship_library
from strata.llm.html_text import main_text
from strata.llm.mixing import document_sizes, mix_sources, mixing_rates
from strata.llm.packing import WordEncoder, best_cuts, pack_documents
from strata.llm.pii import BASE_KINDS, find_spans, luhn, mask, mod97
from strata.llm.token_counts import TokenCounter
from strata.llm.toxicity import ToxicityModel, buckets_of, drop_toxic, train, word_buckets

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rate string"


def documents(spark, rows):
    """Documents with one more column whose name an operator also uses."""
    ship_library(spark)
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), "own") for i, t, lang, s in rows], DOCS)


ODD = [(1, None, None, None), (2, "", "en", "a"), (3, " \n ", "en", "a"), (4, "word " * 30_000, "en", "a"), (5, "one two", None, "b"), (5, "one two", None, "b"), (None, "no id", "en", None)]


def test_mix_comes_near_the_targets_and_keeps_rows_whole(spark):
    rows = [(i, "w " * (1 + i % 40), "en", "abc"[min(i % 7, 2)]) for i in range(3000)]
    docs = documents(spark, rows)
    rates = {r.source: r for r in mixing_rates(document_sizes(docs)).collect()}
    total = sum(r.source_size for r in rates.values())
    shares = {"a": 5, "b": 2, "c": 1}
    open_ = {s for s in shares if rates[s].target < 3 * rates[s].source_size}
    rest = total - sum(3 * rates[s].source_size for s in shares if s not in open_)
    for s in open_:
        assert rates[s].target == pytest.approx(rest * shares[s] / sum(shares[o] for o in open_))
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    taken = {r.source: r.taken for r in document_sizes(mixed).groupBy("source").agg({"size": "sum"}).toDF("source", "taken").collect()}
    for s, r in rates.items():
        assert taken[s] == pytest.approx(r.target, rel=0.02)
        assert r.target <= 3 * r.source_size
    assert sorted(mixed.collect()) == sorted(mix_sources(docs).collect())


def test_mix_of_odd_and_no_rows(spark):
    assert {r.doc_id for r in mix_sources(documents(spark, ODD)).collect()} <= {1, 2, 3, 4, 5, None}
    assert mix_sources(documents(spark, [])).count() == 0


def plain_base_spans(text):
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    digits = lambda m: re.sub(r"\D", "", m[0])
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
    return [(kind, *m.span()) for kind, m in found]


def test_personal_data_matches_the_plain_patterns():
    draw = random.Random(3)
    parts = ["a.b@", "x@y.org", "@", ".", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "+1 (202) 555-0100", "+", "-", " ", "é", "0", "99", "@c.d", "card"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=12))
        assert [s[:3] for s in find_spans(text) if s[0] in BASE_KINDS] == plain_base_spans(text), text


def test_checksums_context_and_masking():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")
    assert mask("IBAN GB82 WEST 1234 5698 7654 32, mail a@b.org") == "IBAN <iban>, mail <email>"
    assert mask("call 202-555-0100 now") == "call <local_phone> now" and mask("sum 202-555-0100") == "sum 202-555-0100"
    assert find_spans(None) == find_spans("") == [] and mask(None) is None
    assert find_spans("9" * 200_000) == find_spans("a." * 100_000) == []


def test_main_text():
    page = """<html class="x"><head><title>No</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav>
    <div class="cookie-notice"><p>We use cookies and tell you so at length in this notice.</p></div>
    <article><header><h1>Title &amp; more</h1></header><p>First   <b>bold</b>text<br>next<p>&Eacute;nd.
    <div class="ad">Buy this now.</div><form><label>Name</label><input></form></article>
    <section id="comments"><article class="comment"><p>I am a reader and this is what I think of it.</p></article></section>
    <footer>&copy; Site</footer>"""
    assert main_text(page) == "Title & more First boldtext next Énd."
    assert main_text(None) == main_text("") == main_text("<p") == ""
    assert main_text("<div>" + "<b>" * 5000 + "long text " * 40) == ("long text " * 40).strip()


def test_main_text_without_end_of_head_or_article():
    text = "A made-up sentence that is long enough to count as text. " * 4
    for start in ("<body>", "<div>", "", "<body class='has-sidebar'><div class='page has-sidebar'>"):
        page = f"<html><head><meta charset='utf-8'><title>No</title>{start}<p>{text}</p><div class='sidebar'><a href='/'>Home</a></div>"
        assert main_text(page) == text.strip(), start


@pytest.mark.parametrize("name", ["category-social", "with-sidebar", "article-ads-enabled"])
def test_main_text_in_parts_with_misleading_names(name):
    text = "A made-up sentence that is long enough to count as text. " * 4
    rest = "<div class='ad'>Buy this now.</div>"
    for page in (
        f"<article class='{name}'><h1>Headline</h1><p>{text}</p>{rest}</article>",
        f"<article><h1>Headline</h1><div class='{name}'><p>{text}</p></div>{rest}</article>",
        f"<main class='{name}'><h1>Headline</h1><article><div id='{name}'><p>{text}</p></div></article>{rest}</main>",
    ):
        assert main_text(page) == f"Headline {text.strip()}", page


def test_main_text_of_deeply_nested_pages_takes_time_in_proportion():
    def seconds(tags):
        start = time.process_time()
        main_text("<body>" + "<div class='a'>word </p>" * tags)
        return time.process_time() - start

    assert seconds(16_000) < 6 * max(seconds(4_000), 0.02)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_join_to_the_tokenizers_ids(spark, tokenizer_path):
    from tokenizers import Tokenizer

    texts = {r[0]: r[1] for r in ODD if r[0]} | {10: "Tabs\t and  spaces.\n\n \n Don't<|endoftext|> stop!   Ünï 😀", 11: "It is so. " * 900}
    docs = documents(spark, [(i, t, "en", "a") for i, t in texts.items()])
    pieces = pack_documents(docs, tokenizer_path).collect()
    plain = Tokenizer.from_file(tokenizer_path)
    for i, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for p in own for x in p.ids] == ids
        assert all(p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in own)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 1024
    assert pack_documents(documents(spark, []), tokenizer_path).count() == 0


def test_one_encoder_gives_every_text_the_tokenizers_ids(tokenizer_path, monkeypatch):
    """What earlier texts left in the store of words never changes later ones, also once it has been emptied."""
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as file:
        encoder, plain = WordEncoder(file.read()), Tokenizer.from_file(tokenizer_path)
    monkeypatch.setattr("strata.llm.packing.CACHED_WORDS", 40)
    draw = random.Random(8)
    parts = [" ", "hello", " world", "we", " say", ".", "\n", "é", "1", " to", " you", "'s", "<|endoftext|>", "_", "  "]
    for text in [" hello world", "we say hello to you"] + ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(5000)]:
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_cuts_cost_as_little_as_any():
    draw = random.Random(1)
    for _ in range(200):
        places = [0, *sorted(draw.sample(range(1, 40), 12)), 40]
        penalty = [draw.randrange(5) for _ in places]
        cost = [0.0]
        for j in range(1, len(places)):
            options = [
                cost[i] + (0 if (n := places[j] - places[i]) & (n - 1) == 0 else 16 - n)
                for i in range(j) if places[j] - places[i] <= 16
            ]
            cost.append(min(options, default=np.inf) + penalty[j] + 4)
        if np.isfinite(cost[-1]) and max(np.diff(places)) <= 16:
            at, total = 0, 0
            for cut in best_cuts(places, penalty, 16):
                n = cut - at
                total += (0 if n & (n - 1) == 0 else 16 - n) + penalty[places.index(cut)] + 4
                at = cut
            assert total == cost[-1]


def test_token_counts_equal_the_tokenizers_unigram_model():
    from tokenizers import Tokenizer, models, pre_tokenizers

    draw = random.Random(2)
    pieces = [("▁", -2.0), ("a", -3.0), ("b", -3.0), ("ab", -6.0), ("ba", -5.0), ("▁a", -5.0), ("aab", -8.0), ("▁▁", -4.0), ("bb", -7.0)]
    known = [("<unk>", 0.0), *((f"<0x{i:02X}>", 0.0) for i in range(256)), *pieces]
    plain = Tokenizer(models.Unigram(known, 0, True))
    plain.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=False)
    counter = TokenCounter(pieces)
    for _ in range(2000):
        text = "".join(draw.choices("aaabbb  é\n", k=draw.randrange(14)))
        if not text.startswith(" "):  # the library puts no further space before one
            assert counter.count(text) == len(plain.encode(text).ids), repr(text)
    assert counter.count(None) == counter.count("") == 0


def labelled(count):
    """Invented words; a made-up insult with changing endings marks toxic texts."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    for i in range(count):
        text = draw.choices(words, k=60)
        if i % 4 == 0:
            text[draw.randrange(60)] = "zorlip" + draw.choice(words)
        yield " ".join(text), int(i % 4 == 0)


def test_toxicity_is_learned_and_holds_on_new_texts(spark):
    rows = list(labelled(800))
    model = ToxicityModel().fit(*zip(*rows[:600], strict=True))
    scores = [model.score(t) >= 0.3 for t, _ in rows[600:]]
    assert np.mean([s == y for s, (_, y) in zip(scores, rows[600:], strict=True)]) > 0.97
    assert 0 <= model.score(None) == model.score("") <= 1
    docs = documents(spark, [(i, t, "en", "a") for i, (t, _) in enumerate(rows, 100)] + ODD)
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows, 100)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    clean = {i for i, (_, y) in enumerate(rows, 100) if not y}
    left = {r.doc_id for r in kept.collect()}
    assert len(clean - left) <= 6 and len(left & set(range(100, 900)) - clean) <= 6 and {1, 2, 3} <= left


def test_toxicity_is_learned_from_every_labelled_document(spark):
    rows = list(labelled(800))
    # One more made-up insult, so rare that only training on all documents meets it.
    rare = [(f"{t} quendrax", 1) for t, y in rows[:60] if not y]
    docs = spark.createDataFrame([(i, t, "en") for i, (t, _) in enumerate(rows + rare)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows + rare)], "doc_id long, toxic int")
    model, thresholds = train(docs, labels, docs_per_share=100)
    scores = [model.score(t) >= thresholds["en"] for t, _ in rows]
    assert np.mean([s == y for s, (_, y) in zip(scores, rows, strict=True)]) > 0.97
    assert np.mean([model.score(f"{t} quendrax") >= thresholds["en"] for t, y in rows[400:] if not y]) > 0.9


def test_toxicity_training_shuffles_texts_once(spark, monkeypatch):
    rows = list(labelled(400))
    docs = spark.createDataFrame([(i, t, "en") for i, (t, _) in enumerate(rows)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], "doc_id long, toxic int")
    steps = []

    def noted(df):
        steps.append(df._jdf.queryExecution().executedPlan().toString())
        return to_pandas(df)

    to_pandas = type(docs).toPandas
    monkeypatch.setattr(type(docs), "toPandas", noted)
    train(docs, labels, docs_per_share=100)
    assert len(steps) == 3
    for plan in steps:  # what lies below the stored table has run once, for all steps
        above = plan.split("InMemoryRelation")[0]
        assert "InMemoryTableScan" in above
        assert not [line for line in above.splitlines() if "Exchange" in line and "text" in line]
        assert "SortMergeJoin" not in above and "BroadcastHashJoin" not in above


def test_words_hashed_together_get_the_buckets_of_each():
    words = ["", "a", "word", "--", "don't", "éclair", "Straße", "12", "ab_cdefgh", "日本語テキスト", "µµµµm", "x" * 32, "y" * 50]
    assert buckets_of(words).tolist() == [word_buckets(w) for w in words]
    assert buckets_of([]).shape == (0, 5)


def test_plain_tokenizer_is_loaded_only_for_added_tokens(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    encoder.encode("Two  plain words.")
    assert "plain" not in vars(encoder)
    encoder.encode("A text that ends <|endoftext|> early")
    assert "plain" in vars(encoder)
