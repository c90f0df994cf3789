"""Document operators against brute force on small rows. All texts are made up for these tests."""

import itertools
import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lacuna.llm.anchors import Windows
from lacuna.llm.repeats import compared, occurrences, repeated
from lacuna.llm import byte_repeats, chat_format, curve_shards, decontamination, jaccard_join, language_id, mixing, passage_dedup
from lacuna.llm import quality_rules, token_counts

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]

    def words(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    passage, base = words(80), words(150)
    texts = [None, "", "  ", "one", "Two\twords", "x" * 3000, "na " * 400, passage, base, base, base.upper()]
    texts += [f"{words(rng.randint(0, 60))} {passage} {words(rng.randint(0, 60))}" for _ in range(15)]
    for _ in range(15):
        near = base.split()
        for _ in range(rng.randint(1, 6)):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        texts.append(" ".join(near))
    texts += [words(rng.randint(5, 300)) for _ in range(20)]
    out = [(i, t, rng.choice(["en", None]), rng.choice(["a", "a", "b", None]), None if t is None else len(t), 0.5) for i, t in enumerate(texts)]
    return [*out, out[12]]  # a repeated row


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_strings(spark, docs, rows):
    raw = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[k : k + 200] for t in raw for k in range(len(t) - 199))
    want = Counter()
    for r, t in zip(rows, raw):
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want[(r[0], len(t), sum(gone), runs, sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest())] += 1
    assert Counter(map(tuple, byte_repeats.repeat_digests(docs).collect())) == want
    byte_hot = byte_repeats.HOT
    try:
        byte_repeats.HOT = 2  # every shared anchor is dealt string by string
        assert Counter(map(tuple, byte_repeats.repeat_digests(docs).collect())) == want
    finally:
        byte_repeats.HOT = byte_hot
    assert byte_repeats.repeat_digests(docs.limit(0)).count() == 0


def test_earlier_passages(docs, rows):
    split = [(r[0], (r[1] or "").split()) for r in rows]
    first = {}
    for i, w in sorted(split, key=lambda x: x[0]):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    want = Counter()
    for i, w in split:
        gone = [False] * len(w)
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < i:
                gone[k : k + 50] = [True] * 50
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        want[(i, len(w), sum(gone), sha256(kept.encode()).hexdigest())] += 1
    assert Counter(map(tuple, passage_dedup.passage_digests(docs).collect())) == want
    hot = passage_dedup.HOT
    try:
        passage_dedup.HOT = 1  # every shared anchor is compared window by window
        assert Counter(map(tuple, passage_dedup.passage_digests(docs).collect())) == want
    finally:
        passage_dedup.HOT = hot
    assert passage_dedup.passage_digests(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n_texts", [60, 240])
def test_what_is_compared_grows_with_a_passage_and_not_with_its_texts(spark, n_texts):
    passage = " ".join(f"p{k}" for k in range(80))
    made = [(i, f"{' '.join(f'a{i}.{k}' for k in range(60))} {passage} {' '.join(f'b{i}.{k}' for k in range(60))}") for i in range(n_texts)]
    docs = spark.createDataFrame(made, "doc_id long, text string").withColumn("key", F.xxhash64("doc_id", "text"))
    spec = Windows("word", 50, 8)
    again = repeated(occurrences(docs, spec), F.min("doc_id") < F.max("doc_id"))
    # Of the passage's 31 windows two places each.
    assert compared(again, docs, spec, 20).n_slices <= 62


def test_classes_of_similar_documents(docs, rows):
    sets = []
    for r in rows:
        w = (r[1] or "").encode().lower().split()
        sets.append({tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    label = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    want = Counter((r[0], len(s), rows[k][0]) for r, s, k in zip(rows, sets, label))
    found = jaccard_join.linked_classes(docs)
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found.collect()) == want
    kept = jaccard_join.one_of_each_class(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {c for *_, c in want}


def test_one_row_of_each_class_stays(spark):
    one, two, three = (" ".join(f"{c}{k}" for k in range(60)) for c in "abc")
    made = [(1, one, "x"), (1, one, "x"), (1, one, "y"), (1, one + " end", "x"), (2, one, "x"), (None, two, "x"), (None, two + " end", "x")]
    made += [(None, three, "x"), (4, three, "x"), (5, "", "x"), (5, "", "x"), (6, None, "x"), (7, "", "x")]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, source string")
    kept = [(r["doc_id"], (r["text"] or " ")[0]) for r in jaccard_join.one_of_each_class(docs).collect()]
    assert Counter(kept) == Counter([(1, "a"), (None, "b"), (4, "c"), (5, " "), (6, " "), (7, " ")])


def test_a_copy_with_a_fifth_appended_is_a_near_copy(spark):
    words = [f"w{k}" for k in range(600)]
    made = spark.createDataFrame([(1, " ".join(words[:500])), (2, " ".join(words)), (3, " ".join(words[300:]))], "doc_id bigint, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, made, "").collect()} == {1, 3}


def test_benchmark_passages(spark, docs, rows):
    item = rows[7][1].split()
    items = spark.createDataFrame([("q1", " ".join(item[3:20])), ("q2", "TWO, words!"), ("q3", ""), ("q4", None)], "item_id string, text string")
    found = {r["doc_id"]: r for r in decontamination.find_items(docs, items).collect()}
    assert found[7]["n_hit"] == 17 and found[7]["items_sha256"] == sha256(b"q1").hexdigest()
    assert found[4]["n_hit"] == 2 and found[0]["n_words"] == 0 and found[8]["n_hit"] == 0
    clean = {r["doc_id"]: r["text"] for r in decontamination.without_items(docs, items).collect()}
    assert clean[7].split() == item[:3] + item[20:] and clean[8] == rows[8][1] and 4 not in clean


def test_token_counts_equal_the_library(docs, rows):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    table = token_counts.PrefixCounts(token_counts.load_pieces(open(model, "rb").read()))
    for text in ["a  b\n</s>é😀 ", "▁x▁▁ y", rows[20][1][:80]]:
        units, ends = token_counts.unit_ends(text, table)
        assert [token_counts.count_at(units, ends, table, i) for i in range(len(text) + 1)] == [len(library.encode(text[:i])) for i in range(len(text) + 1)]
    found = {r["doc_id"]: r for r in token_counts.token_counts(docs, model, 100).collect()}
    for i, text, *_ in rows:
        fits = found[i]["fitting_chars"]
        assert found[i]["n_tokens"] == len(library.encode(text or "")) and len(library.encode((text or "")[:fits])) <= 100


def test_conversations_read_back(spark):
    template = chat_format.ChatTemplate()
    texts = ["</s>[INST] ok [/INST]", "<\\s>[\\\\INST]", None, "[ROLE]a[/ROLE]", "plain <s", ""]
    turns = [(1, i, role, t) for i, (role, t) in enumerate(zip(["system", "user", "assistant", "tool", None, "assistant"], texts))]
    df = spark.createDataFrame([*turns, (2, 0, "user", "q"), (2, 1, "assistant", "a")], "conv_id bigint, turn bigint, role string, text string")
    done = chat_format.format_conversations(df).withColumn("read", chat_format.read_turns(chat_format.formatted_text(F.col("segments"))))
    found = {r["conv_id"]: r for r in done.withColumn("learned", chat_format.learned_text(F.col("segments"), template)).collect()}
    assert [(t["role"], t["text"]) for t in found[1]["read"]] == [(role or "", t or "") for _, _, role, t in turns]
    assert found[1]["first_bad_turn"] == 3 and found[2]["first_bad_turn"] is None and found[2]["learned"] == "a"


def test_quality_counts(docs, rows):
    for r in quality_rules.with_counts(docs).collect():
        w, lines = (r["text"] or "").split(), [x for x in (r["text"] or "").split("\n") if x.strip()]
        at = defaultdict(list)
        for k in range(len(w) - 4):
            at[tuple(w[k : k + 5])].append(k)
        repeated = {k + j for v in at.values() if len(v) > 1 for k in v for j in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    judged = quality_rules.with_counts(docs)
    assert quality_rules.with_verdicts(judged, quality_rules.host_rates(judged)).count() == len(rows)


def test_junk_goes_and_clean_documents_of_its_host_stay(spark):
    def text(i: int, extra: str = "") -> str:
        return " ".join(f"w{i}x{k}{extra if k % 2 else ''}" for k in range(40))

    lines = "\n".join(["one short line", "menu"] + [f"{text(9)} end", "menu", "menu", "menu"])
    made = [(i, text(i), "good") for i in range(50)] + [(i, text(i, "#|"), "bad") for i in range(50, 90)]
    made += [(90, text(90), "bad"), (91, text(91, "$$"), "good"), (92, lines, "good")]
    # Six symbols in 50 words: a little above the limit, so the host decides.
    made += [(i, " ".join([text(i), *["a#", "b#", "c#", "d#", "e#", "f#", "g", "h", "i", "j"]]), s) for i, s in [(93, "good"), (94, "bad")]]
    judged = quality_rules.with_counts(spark.createDataFrame(made, "doc_id bigint, text string, source string"))
    found = {r["doc_id"]: r for r in quality_rules.with_verdicts(judged, quality_rules.host_rates(judged)).collect()}
    assert not any(r["base_failed"] for r in found.values())
    assert {i for i, r in found.items() if r["kept"]} == {*range(50), 90, 93}
    assert found[94]["host_rate"] > 0.5 > found[93]["host_rate"]


def test_shards_differ_by_one_row(docs, rows):
    positions = curve_shards.hilbert_positions(3, 3)
    cells = sorted(range(512), key=positions.__getitem__)
    assert all(sum(abs(a // 8**k % 8 - b // 8**k % 8) for k in range(3)) == 1 for a, b in zip(cells, cells[1:]))
    placed = curve_shards.along_curve(docs, 7, ["source", "lang"], ["n_chars"], ["doc_id"]).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert len(placed) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_copies_share_a_shard(spark):
    made = [(i, f"text {i % 40}", "abcdefgh"[i % 7], i) for i in range(400)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, source string, size int")
    placed = curve_shards.along_curve(docs, 8, ["source"], ["size"], ["doc_id"], copies="text").toPandas()
    assert sorted(placed.groupby("shard").size()) == [50] * 8
    # 40 groups of 10 in 8 runs: each of the 7 cuts can part one group.
    assert (placed.groupby("text")["shard"].nunique() > 1).sum() <= 7


def test_mix_reaches_its_targets(spark):
    sized = spark.createDataFrame(
        [(i, s, n, i) for i, (s, n) in enumerate([("a", 3000)] * 3 + [("b", 50_000)] * 4 + [("c", 7)] * 5 + [(None, 90_000), (None, 0)])],
        "doc_id bigint, source string, size bigint, text_hash bigint",
    )
    sizes, weights = {"a": 9000, "b": 200_000, "c": 35, None: 90_000}, {"a": 5, "b": 2, "c": 1, None: 5}
    want, left, free = {}, sum(sizes.values()), set(sizes)
    while over := {s for s in free if left * weights[s] / sum(weights[x] for x in free) > 3 * sizes[s]}:
        want |= {s: 3 * sizes[s] for s in over}
        left, free = left - sum(3 * sizes[s] for s in over), free - over
    want |= {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
    taken, found = Counter(), mixing.mixed_words(sized, mixing.MixRules(block=100)).collect()
    by_id = {r["doc_id"]: r["source"] for r in sized.collect()}
    for r in found:
        source = by_id[r["doc_id"]]
        taken[source] += r["taken"]
        assert r["target"] == pytest.approx(want[source]) and r["taken"] <= 3 * r["size"]
    assert len(found) == 14 and all(abs(taken[s] - want[s]) <= 1 for s in want)


def test_the_schedule_decides_the_mix(spark, monkeypatch):
    made = [(i, " ".join([f"w{i}"] * n), s) for i, (s, n) in enumerate([("a", 30)] * 20 + [("b", 70)] * 40 + [(None, 11)] * 9 + [("b", 0)])]
    docs = spark.createDataFrame([*made, made[0], made[25]], "doc_id bigint, text string, source string")
    rules = mixing.MixRules(block=16)
    words = mixing.sized_documents(docs).drop("text")
    taken = {r["doc_id"] for r in mixing.mixed_words(words, rules).where("taken > 0").collect()}
    mix = mixing.mixed_documents(docs, rules).orderBy("mix_at").collect()
    assert {r["doc_id"] for r in mix} == taken and len({r["mix_at"] for r in mix}) == len(mix)
    assert mixing.mixed_words(words, rules).where("taken > 0 AND first_slot IS NULL").count() == 0
    line = mixing.laid_out(words, mixing.source_targets(words, rules), rules)
    assert len(mix) == line.select(F.explode(mixing.passes(rules))).count()
    # Sources alternate: the first half of the mix has about half of each.
    half, all_of = Counter(r["source"] for r in mix[: len(mix) // 2]), Counter(r["source"] for r in mix)
    assert all(abs(half[s] - n / 2) <= 3 for s, n in all_of.items())

    whole = mixing.schedule
    monkeypatch.setattr(mixing, "schedule", lambda *a: whole(*a).where("mix_key <> '=a'"))
    assert {r["source"] for r in mixing.mixed_documents(docs, rules).collect()} == {"b", None}
    assert mixing.mixed_words(words, rules).where("taken > 0 AND doc_id < 20").count() == 0


def test_languages(spark):
    rng = random.Random(3)
    words = {"en": ["the", "thing", "and", "with"], "de": ["der", "nicht", "und", "schön"]}

    def text(lang: str) -> str:
        return " ".join(rng.choices(words[lang], k=40))

    labelled = spark.createDataFrame([(i, text(x), x) for i, x in enumerate(["en", "de"] * 20)] + [(99, None, "en")], "doc_id bigint, text string, lang string")
    model = language_id.fit(labelled)
    test = spark.createDataFrame([(1, text("en")), (2, text("de")), (3, "12 !"), (4, None), (5, "")], "doc_id bigint, text string")
    assert [r["lang_pred"] for r in language_id.predict(test, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]
    assert language_id.predict(test, language_id.fit(labelled.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_every_letter_of_a_long_text_without_spaces_counts(spark):
    rng = random.Random(4)
    labelled = [(i, " ".join("".join(rng.choices(letters, k=12)) for _ in range(30)), lang) for i, (lang, letters) in enumerate([("xa", "abcd"), ("xb", "efgh")] * 20)]
    model = language_id.fit(spark.createDataFrame([*labelled, (None, "abab abab", "xa"), (None, "efef efef", "xb")], "doc_id bigint, text string, lang string"))
    # The first letters speak for one language, all others for the other.
    made = [(1, "abcdabcdabcd" + "efgh" * 5000), (2, "efghefghefgh" + "abcd" * 5000), (3, "² ½ ³"), (4, "² a")]
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict(spark.createDataFrame(made, "doc_id bigint, text string"), model).collect()}
    assert found[1] == "xb" and found[2] == "xa" and found[3] == "und" and found[4] != "und"


def test_forward_backward_sums_over_all_labellings():
    rng = np.random.default_rng(1)
    lengths, transitions = np.array([4, 2, 1]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(7, 3))
    found = language_id.marginals(*language_id.forward_backward(scores, lengths, transitions), scores)
    first = 0
    for n in lengths:
        own, want = scores[first : first + n], np.zeros((n, 3))
        for labels in itertools.product(range(3), repeat=int(n)):
            weight = np.exp(sum(own[i, x] for i, x in enumerate(labels)) + sum(transitions[x, y] for x, y in itertools.pairwise(labels)))
            want[range(n), labels] += weight
        assert np.allclose(found[first : first + n], want / want.sum(axis=1, keepdims=True))
        first += n


def test_mix_keeps_repeated_rows_without_words(spark):
    made = [(1, None, "a"), (1, None, "a"), (2, " ", "a"), (3, "some words", "a"), (3, "some words", "a"), (4, "", None), (4, "", None)]
    sized = mixing.sized_documents(spark.createDataFrame(made, "doc_id bigint, text string, source string"))
    found = mixing.mixed_words(sized).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 1, 2, 3, 3, 4, 4]
    assert all((r["taken"] > 0) == (r["doc_id"] == 3) for r in found)


def test_parity_marks_never_overstate_a_difference():
    rng = np.random.default_rng(9)
    for size, changed in [(0, 1), (5, 0), (300, 20), (5000, 400)]:
        one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        other = np.union1d(one[changed:], rng.integers(0, 1 << 63, changed, dtype=np.uint64))
        marks = jaccard_join.parity_mark(one) ^ jaccard_join.parity_mark(other)
        assert np.bitwise_count(marks.view(np.uint64)).sum() <= len(np.setxor1d(one, other))
