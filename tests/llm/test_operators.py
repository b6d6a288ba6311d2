"""The document operators against brute-force versions, on small rows built here."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelscope.llm import bpe, chat, compression, exact_dedup, html, language, mixing, near_dedup, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "red green blue stone river cloud paper glass iron wood salt sand light dark north south east west".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with nulls, repeats, ties, near copies and one long text."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(60)]
    texts += [t.upper() for t in texts[:6]] + [t + " extra" for t in texts[6:20]]
    texts += [None, "", " \t\n", "12 34 !!", " ".join(rng.choices(WORDS, k=5000)), texts[0], texts[0]]
    rows = [(i, t, "en", rng.choice(["a", "b", None]), 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, texts[1], None, "a", 0)], SCHEMA).cache()


def test_exact_copies(docs):
    groups = collections.defaultdict(list)
    for r in docs.collect():
        groups[(r["text"] or "").encode().lower()].append(r["doc_id"])
    found = exact_dedup.exact_copies(docs).collect()
    assert len(found) == docs.count() and sum(r["kept"] for r in found) == len(groups)
    largest = {i: (max((x for x in g if x is not None)), len(g)) for g in groups.values() for i in g if i is not None}
    assert all((r["keep_id"], r["group_size"]) == largest[r["doc_id"]] for r in found if r["doc_id"] is not None)
    assert exact_dedup.without_exact_copies(docs).count() == len(groups)


def test_near_copies(docs):
    rule = near_dedup.Similarity(4, 85)
    rows = [(r["doc_id"], (r["text"] or "").encode().lower().split()) for r in docs.collect() if r["doc_id"] is not None]
    sets = [{tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if w else set() for _, w in rows]
    group = {i: i for i in range(len(rows))}
    for a, b in itertools.combinations(group, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = {k: new if v == old else v for k, v in group.items()}
    least = {g: min(rows[i][0] for i in group if group[i] == g) for g in set(group.values())}
    want = sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in group)
    found = near_dedup.near_copies(docs.where("doc_id is not null"), rule)
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found.collect()) == want


def test_parities_rule_out_no_similar_sets():
    rng, rule = np.random.default_rng(3), near_dedup.Similarity()
    kept = 0
    for size in (1, 5, 63, 64, 65, 900, 5000):
        for changed in range(0, 40, 3):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            b = np.unique(np.concatenate([a[changed * size // 100 :], rng.integers(0, 1 << 63, changed * size // 200, dtype=np.uint64)]))
            near = near_dedup._are_similar(a, b, rule)
            maybe = near_dedup.may_be_similar(near_dedup.parities(a), near_dedup.parities(b), rule)
            assert maybe or not near
            kept += maybe and not near
    assert kept < 20


def test_similar_sets_share_more_signatures_than_they_can_spare():
    rng = np.random.default_rng(6)
    for rule in (near_dedup.Similarity(), near_dedup.Similarity(4, 85)):
        for size in [*range(1, 60), *range(60, 700, 7)]:
            a = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
            most = (100 - rule.percent) * size // 100
            lost = int(rng.integers(0, most + 1))
            new = rng.integers(0, 1 << 64, max(100 * (size - lost) // rule.percent - size, 0), dtype=np.uint64)
            b = np.unique(np.concatenate([rng.permutation(a)[lost:], new]))
            assert near_dedup._are_similar(a, b, rule)
            shared = len(np.intersect1d(near_dedup.signatures(a, rule), near_dedup.signatures(b, rule)))
            assert shared > max(near_dedup.spare_signatures(a, rule), near_dedup.spare_signatures(b, rule))


def test_unrelated_sets_do_not_crowd_under_short_segments():
    """Of 5,000 sets without a common element, more than a hundred used to meet under each segment of one element."""
    rng, rule = np.random.default_rng(7), near_dedup.Similarity()
    sets = [np.unique(rng.integers(0, 1 << 64, 150, dtype=np.uint64)) for _ in range(5000)]
    _, members = np.unique(np.concatenate([near_dedup.signatures(s, rule) for s in sets]), return_counts=True)
    assert members.max() <= near_dedup.CROWD


def test_near_copies_leave_the_crowds_they_can_spare(spark):
    """Class 1 can spare one signature and leaves the larger crowd; the others can spare none."""
    rows = [(s, c, int(c == 1), n) for s, n in ((7, 3), (8, 2)) for c in range(1, n + 1)]
    left = near_dedup._least_crowded(spark.createDataFrame(rows, "signature long, class long, spare long, members long"))
    assert sorted((r["signature"], r["class"], r["members"]) for r in left.collect()) == [(7, 2, 2), (7, 3, 2), (8, 1, 2), (8, 2, 2)]


def test_near_copies_among_texts_with_a_common_passage(spark, monkeypatch):
    """One passage in 2,000 unrelated texts, of which a few have an edited copy."""
    rng = random.Random(8)
    passage = " ".join(rng.choices(WORDS, k=40))
    texts = [f"{' '.join(f'w{rng.randrange(10**6)}' for _ in range(25))} {passage}" for _ in range(2000)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5000 + i, texts[i] + " end") for i in range(0, 2000, 100)]
    compared = []
    real = near_dedup._similar_pairs
    monkeypatch.setattr(near_dedup, "_similar_pairs", lambda pairs, *rest: compared.append(pairs.count()) or real(pairs, *rest))
    found = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found if r["doc_id"] != r["component_id"]} == {(5000 + i, i) for i in range(0, 2000, 100)}
    assert sum(compared) < len(rows)


def test_bpe_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    rng = random.Random(2)
    texts = ["", "  a ", "it's 12½<|endoftext|> x", "日本 \x85\x1c ñ"] + ["".join(rng.choices("abetn '\n.éß日1\xa0", k=40)) for _ in range(500)]
    vocabulary, library = bpe.BpeVocabulary.from_file(path), Tokenizer.from_file(path)
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert vocabulary.decode(ids) == texts


def test_mix_reaches_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    assert sorted(rows, key=str) == sorted(mixing.mix_sources(docs.repartition(3)).collect(), key=str)
    targets = {(r["source_size"], r["target"]) for r in rows}
    assert abs(sum(t for _, t in targets) - 1.5 * sum(r["size"] for r in rows)) < 1e-6


def test_mix_takes_repeated_rows_one_by_one(spark):
    """One source of a single repeated row, one of ordinary texts, one of blanks; odd columns are kept."""
    rows = [(7, "one two three four five six seven eight nine ten", "a")] * 100 + [(100 + i, "word " * (i % 9 + 1), "b") for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, " ", None)], "doc_id long, text string, source string").repartition(5)
    found = mixing.mix_sources(docs).collect()
    assert len(found) == 402 and all(r["taken"] <= 2 * r["size"] for r in found)
    for size, longest in ((1000, 10), (sum(i % 9 + 1 for i in range(300)), 9)):
        source = [r for r in found if r["source_size"] == size]
        assert abs(sum(r["taken"] for r in source) - source[0]["target"]) <= longest
    odd = mixing.mixed(docs.withColumn("a.b", F.lit(1)).withColumn("size", F.lit("x")))
    assert odd.columns == ["doc_id", "text", "source", "a.b", "size"]
    assert odd.where("source = 'a'").count() * 10 == sum(r["taken"] for r in found if r["source_size"] == 1000)


@pytest.mark.parametrize("words", [1, 5, 200])
def test_no_key_bin_holds_much_of_a_source(spark, words):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("word " * words).alias("text"))
    assert mixing._sized(docs, 17).groupBy("bin").count().agg(F.max("count")).first()[0] < 60


def test_quality_measures(docs):
    for r in quality.rate_quality(docs).join(docs.dropDuplicates(["doc_id"]), "doc_id").collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(w), len(covered))
        assert not (r["kept"] and r["base_failed"])


def test_language_of_unseen_words(spark, docs):
    rows = [(i, t, k) for i in range(20) for k, t in (("de", "der graue Stein und das Wasser"), ("en", "the grey stone and the water"))]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([("the waters",), ("das Wassern",), ("12 !",), (None,)], "text string")
    assert [r["lang_pred"] for r in language.identify_language(asked, model).collect()] == ["en", "de", "und", "und"]


def test_scores_are_probabilities(docs):
    found = compression.score_texts(docs, docs).collect()
    assert len(found) == docs.count() and all(r["score"] < 0 and r["n_known"] == r["n_tokens"] for r in found)
    assert compression.score_texts(docs, docs.limit(0)).count() == docs.count()


def _byte_costs(training: list[str], text: str) -> float:
    """Log10 probability of a text by prediction by partial matching, byte by byte."""
    follow = collections.defaultdict(collections.Counter)
    edge = bytes([compression.EDGE])
    for t in training:
        data = edge * 5 + t.encode() + edge
        for i in range(5, len(data)):
            for k in range(6):
                follow[data[i - k : i]][data[i]] += 1
    data, total = edge * 5 + text.encode() + edge, 0.0
    for i in range(5, len(data)):
        ruled_out = {}
        for k in range(5, -1, -1):
            seen = follow.get(data[i - k : i], {})
            left = {b: n for b, n in seen.items() if b not in ruled_out}
            size = sum(left.values()) + len(left)
            if data[i] in left:
                total += math.log10(left[data[i]] / size)
                break
            total += math.log10(len(left) / size) if left else 0
            ruled_out = seen or ruled_out
        else:
            total -= math.log10(256 - len(ruled_out))
    return total


def test_scores_use_every_count_of_the_training_text(spark, monkeypatch):
    """Random letters: over a million different byte strings, nearly all seen once."""
    monkeypatch.setattr(compression, "FREQUENT_WINDOWS", 1000, raising=False)
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=100_000)) for _ in range(4)]
    asked = [texts[0][:3000], "".join(rng.choices("abcdefgh é", k=500)), ""]
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    found = compression.score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), training)
    for r in found.collect():
        assert r["score"] == pytest.approx(_byte_costs(texts, asked[r["doc_id"]]))


def test_toxic_examples(spark):
    rng = random.Random(1)
    # Made-up insults for the test.
    rows = [(i, " ".join(rng.choices(WORDS, k=30)) + (" you awful fool" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.select("doc_id", "text"), table.where("doc_id < 150").select("doc_id", "toxic"))
    rated = toxicity.rate_toxicity(table, model).collect()
    assert all(r["predicted"] == r["toxic"] for r in rated if r["doc_id"] >= 150)


def test_rare_insults_and_exact_neighbours(spark):
    """Made-up insults, each in three toxic examples only; neighbours equal those of all cosines."""
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS, k=20)) + (f" insult{i % 150}x" if i < 600 else ""), int(i < 600)) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    taught = F.expr("doc_id < 450 or doc_id between 600 and 1299")
    model = toxicity.train_toxicity(table.select("doc_id", "text"), table.where(taught).select("doc_id", "toxic"))
    rated = toxicity.rate_toxicity(table.where(~taught), model).collect()
    assert sum(r["predicted"] == r["toxic"] for r in rated) > 0.97 * len(rated)

    def vector(text):
        counts = collections.Counter(w for w in text.split())
        hashes = toxicity._word_hashes(pa.array(list(counts)))[0]
        found = model.words.find(hashes)
        weights = {w: (1 + math.log(n)) * model.value[f] for (w, n), f in zip(counts.items(), found) if f >= 0}
        length = math.sqrt(sum(v * v for v in weights.values()))
        return {w: v / length for w, v in weights.items()}

    examples = {i: vector(rows[i][1]) for i in model.ids.tolist()}
    for i in (455, 599, 1300, 1499):
        text = vector(rows[i][1])
        cosines = {k: sum(v * e.get(w, 0) for w, v in text.items()) for k, e in examples.items()}
        term = model.words.find(toxicity._word_hashes(pa.array(list(text)))[0]).astype(np.int64)
        near, found = model.nearest(term, np.array(list(text.values())))
        assert np.allclose(found, sorted(cosines.values(), reverse=True)[: toxicity.NEIGHBOURS], atol=1e-5)
        assert np.allclose(found, [cosines[k] for k in model.ids[near].tolist()], atol=1e-5)


def test_main_text():
    page = (
        "<body><div class='sidebar'>Links</div><article><h1>Title</h1><p>One &amp; <b>two</b>, three.<p>Four<br>five</article>"
        "<div id=comments><p>Nice article, thanks, really, a lot of words here.</p></div><form>Send</form><footer>End</footer>"
    )
    assert html.main_text(page) == "Title One & two, three. Four five"
    assert html.main_text("") == "" and html.main_text("<p>") == ""


@pytest.mark.parametrize("paragraphs", [1, 10, 30, 100])
@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_main_text_keeps_all_parts_at_any_length(around, paragraphs):
    body = "One, two, three, four, five and six. " * 3
    page = (
        f"<body><div><a href=/>Home</a> <a href=/x>News</a></div><{around}><h1>Title</h1><p>Short lead</p>"
        f"<div class=entry>{f'<p>{body}</p>' * paragraphs}</div><pre>x = 1</pre><ul><li><a href=/y>More</a></ul></{around}>"
    )
    assert html.main_text(page).removesuffix(" More") == " ".join(f"Title Short lead {body * paragraphs} x = 1".split())


def test_main_text_in_divs_without_paragraphs():
    page = "<body><div><a href=/>Home</a> | <a href=/x>News</a></div><div>One, two.</div><div>Three <b>four</b>.</div><div>Five</div>"
    assert html.main_text(page) == "One, two. Three four. Five"


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "page with-comments", "search-result"])
def test_main_text_inside_wrappers_named_after_their_layout(name):
    page = f"<body><div class='{name}'><h2>Stones</h2><p>One stone, two stones.</p><div class='site-footer'><p>Terms</p></div></div></body>"
    assert html.main_text(page) == "Stones One stone, two stones."


def test_main_text_when_a_wrapper_looks_like_a_notice():
    assert html.main_text("<div class='story-alert-box'><h2>Stones</h2><p>One, two.</p></div><footer>Terms</footer>") == "Stones One, two."
    assert html.main_text("<div class='sidebar'><p>One, two.</p></div>") == ""


def test_main_text_with_loose_quotes_and_deep_headers():
    assert html.main_text("<div><p title=it's>First, a part.</p><p title='hidden gems'>Second part.</p></div>") == "First, a part. Second part."
    deep = "<article>" + "<div>" * 12 + "<header><h1>Title</h1></header><p>Body, text.</p>" + "</div>" * 12 + "</article>"
    assert html.main_text(deep) == "Title Body, text."


@pytest.mark.parametrize("broken", ["<p title=\"x ' >", "</b>", "<b>", "<b><p></p>", "<p ", "<script ", "<!", "<i a='", "<div>", "a=\" "])
def test_broken_tags_take_time_in_proportion(broken):
    start = time.process_time()
    html.main_text("<div><p>One, two.</p>" + broken * 40_000)
    assert time.process_time() - start < 3


def test_turn_spans_and_rewritten_history(spark):
    # Made-up turns that imitate control strings.
    turns = [("user", "<|end|>"), ("assistant", "<\\|x"), ("user", ""), ("assistant", "<")]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(2, 0, None, None)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    one = formatted.where("conv_id = 1").first()
    assert chat.parse_turns(one["formatted"]) == turns
    assert [chat.unescape(one["formatted"][s["text_start"] : s["text_end"]]) for s in one["spans"]] == [t for _, t in turns]
    assert chat.turn_spans(turns, lambda ts: f"{len(ts)}" + chat.render_turns(ts))[1] is None


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for run in (exact_dedup.exact_copies, near_dedup.near_copies, mixing.mix_sources, mixing.mixed, quality.rate_quality):
        assert run(none).count() == 0


def test_near_copies_send_each_common_shingle_once():
    sets = [np.array([1, 2, 3, 100 + i]).tobytes() for i in range(50)]
    batches = [pa.record_batch([pa.array(part, pa.binary())], names=["elements"]) for part in (sets[:20], sets[20:])]
    counts = [row for batch in near_dedup.element_uses(iter(batches)) for row in batch.to_pylist()]
    assert {c["element"]: c["uses"] for c in counts} == {1: 50, 2: 50, 3: 50} | {100 + i: 1 for i in range(50)}
    assert len(counts) == 53


def test_shingles_are_counted_only_where_sets_are_filed_under_them(spark, monkeypatch):
    """A passage of 60 shingles in 200 unrelated sets: all that decide the filing prove common, few others are counted."""
    rng, rule, counted = np.random.default_rng(4), near_dedup.Similarity(4, 85), []
    passage = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([passage, rng.integers(0, 1 << 63, 40, dtype=np.uint64)])) for _ in range(200)]
    real = near_dedup.written
    monkeypatch.setattr(near_dedup, "written", lambda df, name: counted.append((name, out := real(df, name))) or out)
    table = spark.createDataFrame([(i, s.tobytes()) for i, s in enumerate(sets)], "class long, elements binary")
    entries = near_dedup.rare_entries(table, rule)
    assert entries.groupBy("class").count().where("count != 16").isEmpty()
    assert entries.groupBy("signature").count().where(f"count > {near_dedup.CROWD}").isEmpty()
    uses = [df for name, df in counted if name == "uses"][-1]
    assert uses.count() < 200 * 40 * 0.6
