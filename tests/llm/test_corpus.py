"""The corpus operators on small invented rows: nulls, empty texts, copies, ties and empty tables among them."""

import hashlib
import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import distinct_documents, lines_once
from reelhouse.llm import components as linked
from reelhouse.llm.decontamination import contamination
from reelhouse.llm.language_id import _key, _keys, identify_languages
from reelhouse.llm.line_dedup import deduplicate_lines
from reelhouse.llm import near_dedup
from reelhouse.llm.near_dedup import near_duplicates
from reelhouse.llm.packed_ints import pack, unpack, unpack_block
from reelhouse.llm.packing import Capacity, best_fit, pack_documents
from reelhouse.llm.preference import preference_pairs
from reelhouse.llm.resampling import resample
from reelhouse.llm.sharding import shard_documents
from reelhouse.llm.token_files import token_file_digest
from reelhouse.llm.tokens import encode, load, read_vocabulary
from reelhouse.llm.top_k import LEAF, cover_tree, nearest_by_product, quantized

WORDS = [f"w{i}" for i in range(400)]


def text(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def table(spark, rows):
    """Documents with an extra column named like one of the results."""
    return spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id long, text string, shard int")


ODD = [(1, None), (2, ""), (3, " \n "), (4, "one"), (5, text(5, 3000)), (6, "one"), (7, "Ünï 日本 <|endoftext|>")]


@pytest.mark.parametrize("block", [1024, 4])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    """Also with groups of several blocks, whose members are not all close to the first."""
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    base = text(1, 60).split(" ")
    rows = list(ODD)
    for k in range(12):  # copies with up to three words changed
        copy = list(base)
        for j in range(k % 4):
            copy[10 + 15 * j] = f"x{k}"
        rows.append((100 + k, " ".join(copy)))
    for k in range(14):  # each differs from the next by two words, and the ends have little in common
        rows.append((200 + (k * 5) % 14, " ".join([*base[: 60 - 2 * k], *[f"y{j}" for j in range(2 * k)]])))
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    lead = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    lead[a] = lead[b] = min(lead[a], lead[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), lead[i], lead[i] == i) for i in sets}


def test_distinct_documents_keeps_one_row_of_a_document_delivered_twice(spark):
    rows = [(1, text(1, 40)), (1, text(1, 40)), (2, text(1, 40)), (2, text(1, 40)), (3, "alone"), (4, "an id"), (4, "used twice")]
    got = distinct_documents(spark, table(spark, rows), "").select("doc_id", "text").collect()
    assert sorted(map(tuple, got)) == [rows[0], *rows[4:]]


def test_documents_without_an_id_are_told_apart(spark):
    rows = [(None, text(1, 40)), (7, text(1, 40)), (8, text(1, 40)), (None, text(1, 40)), (None, "of its own\nMenu"), (9, "Menu")]
    docs = table(spark, rows)
    got = sorted((r.component_id == 7, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(False, True)] * 2 + [(True, False)] * 3 + [(True, True)]
    assert sorted(r.text for r in distinct_documents(spark, docs, "").collect()) == sorted([rows[1][1], rows[4][1], "Menu"])
    assert sorted(r.text for r in deduplicate_lines(docs).collect() if "own" in r.text) == ["of its own"]
    bench = spark.createDataFrame([(1, text(1, 40))], "item_id long, text string")
    assert contamination(docs, bench).filter("contaminated").count() == 4


def test_shards_hold_every_row_and_grow_by_moving_into_the_new_one(spark):
    rows = [*ODD, *[(100 + i, f"t{i}") for i in range(200)]]
    got = shard_documents(table(spark, rows)).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _ in rows)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.grown_shard for r in got if r.grown_shard != r.shard} == {8}
    sums = {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == sums


@pytest.mark.parametrize("values", [[], [7], list(range(1000)), [5] * 256 + [2**32 - 1, 0], np.random.default_rng(3).integers(0, 50_000, 3001)])
def test_packed_integers_round_trip(values):
    values = np.array(values, dtype=np.uint32)
    assert (unpack(pack(values)) == values).all()
    if len(values) > 256:
        assert (unpack_block(pack(values), 1) == values[256:512]).all()


def expected_ids(name, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in ODD}


def test_memory_of_token_ids_does_not_grow_with_the_words_seen():
    tokenizer = load(read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    texts = [" ".join(f"w{k:x}" for k in range(n, n + 30_000)) for n in (1 << 20, 1 << 21)]  # no word comes twice
    encode(pa.array(texts[:1]), tokenizer)
    tracemalloc.start()
    try:
        got = encode(pa.array(texts[1:]), tokenizer).ids.tolist()
        assert got == tokenizer.encode(texts[1], add_special_tokens=False).ids
        del got
        assert tracemalloc.get_traced_memory()[0] < 300_000
    finally:
        tracemalloc.stop()


def test_token_file_gives_back_every_id(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got, start = {r.doc_id: r for r in token_file_digest(table(spark, ODD), path).collect()}, 0
    for i, ids in sorted(expected_ids("word_bpe_49k.json", 1).items()):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_packing_places_every_piece_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = pack_documents(table(spark, ODD), path).collect()
    for i, ids in expected_ids("byte_bpe_50k.json", 0).items():
        own = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) and all(r.length == 2048 for r in own[1:])
        assert [r.ids_crc32 for r in own] == [zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in own]
    for sequence in {r.sequence_id for r in got}:
        end = 0
        for r in sorted((r for r in got if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 2048


def test_documents_without_tokens_fill_their_sequences(spark):
    got = pack_documents(table(spark, [(i, "") for i in range(4096)]), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert got.select("sequence_id").distinct().count() == 2


@pytest.mark.parametrize("rule", ["norm", "product"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.sort(np.random.default_rng(1).integers(1, 101, 500))[::-1]
    placed = best_fit(lengths, Capacity(100, 3, 6000 + 4000, rule=rule))
    for sequence in np.unique(placed):
        own = lengths[placed == sequence]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 10_000


def test_nearest_matches_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(700, 8))
    vectors[10] = vectors[20]  # a tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (701, [1.0, None]), (702, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_by_product(df, F.col("vec_id") % 50 == 0).collect()}
    whole = np.floor(256 * vectors).astype(int)
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, scores[i]) for i in best]
    assert len(got) == 70


@pytest.mark.parametrize("spread", [1, 0])
def test_leaves_stay_small_however_far_apart_the_points_are(spread):
    points = spread * np.random.default_rng(4).normal(size=(3000, 64))
    stack, leaves = [cover_tree(points, np.arange(3000))], []
    while stack:
        node = stack.pop()
        assert np.sqrt(((points[node.members] - node.center) ** 2).sum(axis=1)).max() <= node.radius
        stack += node.children
        leaves += [] if node.children else [node.members]
    assert max(map(len, leaves)) <= LEAF and sorted(np.concatenate(leaves)) == list(range(3000))


def test_contamination_marks_shared_windows(spark):
    item, short = text(50, 30), "tiny item"
    rows = [(10, f"a b {item} c"), (11, " ".join(item.split()[:12])), (12, "so Tiny, item it is"), (13, text(51, 100) + " " + " ".join(item.split()[3:16])), *ODD]
    bench = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in contamination(table(spark, rows), bench).collect()}
    digest = lambda ids: hashlib.sha256(ids.encode()).hexdigest()
    assert got[10] == (33, 30, 1, digest("1"), True)
    assert got[11] == (12, 0, 0, digest(""), False)
    assert got[12] == (5, 2, 1, digest("2"), True)
    assert got[13] == (113, 13, 1, digest("1"), True)
    assert got[1] == (0, 0, 0, digest(""), False) and len(got) == len(rows)


def test_contamination_by_long_items_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    long = [str(w) for w in rng.integers(0, 10**6, 60_000)]  # one item of more than 400 kB
    items = {"long": long, **{f"i{k:03}": [str(w) for w in rng.integers(0, 10**6, 3_500)] for k in range(100)}, "short": ["a", "b"]}
    docs = [long[100:160] + ["x"] * 9, long[:12], long[505:518], long[-13:], long, ["y"] * 5 + items["i007"][498:530] + ["a", "b"], ["z", "a", "b", "a"]]
    docs.append([w for k in range(100) for w in items[f"i{k:03}"][k * 30 : k * 30 + 20]])  # parts of more items than are compared at once
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id string, text string")
    got = {r.doc_id: r for r in contamination(table(spark, [(i, " ".join(w)) for i, w in enumerate(docs)]), bench).collect()}
    windows = {k: {tuple(w[i : i + 13]) for i in range(max(1, len(w) - 12))} for k, w in items.items()}
    for i, words in enumerate(docs):
        hit, names = set(), set()
        for n in (2, 13):
            at = {}
            for k in range(len(words) - n + 1):
                at.setdefault(tuple(words[k : k + n]), []).append(k)
            for name, own in windows.items():
                for common in own & at.keys():
                    names.add(name)
                    hit |= {k + j for k in at[common] for j in range(n)}
        assert (got[i].n_words, got[i].n_hit, got[i].n_items) == (len(words), len(hit), len(names))
        assert got[i].items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()


def test_line_dedup_keeps_the_earliest(spark):
    line = "the quick brown fox jumps over it"
    rows = [(1, f"{line}\nown words of the first one"), (2, f"{line}\nshort"), (3, "the quick red fox jumps over it"), (4, "the quick brown fox jumps over"),
            (5, "the quick red cat jumps over us"), (6, None), (7, ""), (8, "short")]
    got = {r.doc_id: r.text for r in deduplicate_lines(table(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "short", 3: "", 4: "", 5: rows[4][1], 6: None, 7: "", 8: ""}


def test_dropped_lines_have_a_kept_neighbour(spark):
    """Lines drift word by word; a line goes exactly if an earlier one that stays is within one word."""
    rng, lines = np.random.default_rng(3), []
    for start in range(6):
        words = [f"s{start}w{k}" for k in range(7)]
        for step in range(12):
            words = list(words)
            at = int(rng.integers(len(words)))
            change = rng.integers(4)
            if change == 0 and len(words) > 5:
                del words[at]
            elif change == 1:
                words.insert(at, f"a{rng.integers(3)}")
            else:
                words[at] = f"c{rng.integers(3)}"
            lines.append(words)
    rng.shuffle(lines := [" ".join(words) for words in lines])

    def close(a, b):
        a, b = sorted([a.split(" "), b.split(" ")], key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    kept = []
    for line in lines:
        if not any(close(line, other) for other in kept):
            kept.append(line)
    got = deduplicate_lines(table(spark, list(enumerate(lines)))).filter("text <> ''").orderBy("doc_id").collect()
    assert [r.text for r in got] == kept


def test_line_dedup_drops_equal_lines_of_any_length(spark):
    # The long line is one word, as its script has no spaces.
    rows = [(1, "Menu\n \n" + "日本語" * 50), (2, "Menu\n \nMenu two\n" + "日本語" * 50), (3, "Menu 2\n\n\nMenu")]
    got = {r.doc_id: (r.text, r.n_dropped) for r in deduplicate_lines(table(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: (" \nMenu two", 2), 3: ("Menu 2\n\n", 1)}


def test_lines_once_drops_documents_of_nothing_but_repeats_and_blank_lines(spark):
    rows = [(1, "Menu\nHome"), (2, "Menu\n\n\nHome"), (3, "\n"), (4, "Menu\nown")]
    docs = table(spark, rows).withColumn("n_chars", F.length("text"))
    assert {r.doc_id: r.text for r in lines_once(spark, docs, "").collect()} == {1: rows[0][1], 3: "\n", 4: "own"}
    other = table(spark, rows).withColumns({"dropped": F.lit("mine"), "dropped_": F.lit(1)})
    assert {(r.doc_id, r.text, r.dropped, r.dropped_) for r in lines_once(spark, other, "").collect()} == {(1, rows[0][1], "mine", 1), (3, "\n", "mine", 1), (4, "own", "mine", 1)}


def test_languages_of_held_out_texts(spark):
    # Two made-up languages with letters of their own.
    say = lambda letters, i: " ".join("".join(np.random.default_rng(i * 99 + k).choice(list(letters), 5)) for k in range(30))
    rows = [(i, say("aeioubdg" if i % 2 else "xyzkéüst", i), "one" if i % 2 else "two", None) for i in range(80)] + [(100, None, "one", 1), (101, "12 !?", None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r for r in identify_languages(df).collect()}
    assert all(got[i].lang_pred == ("one" if i % 2 else "two") and not got[i].rejected for i in range(80))
    assert got[100].lang_pred == got[101].lang_pred == "und" and got[100].rejected
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in got.items())


def test_odd_texts_are_rejected_held_out_or_not(spark):
    # A made-up language, and made-up gibberish in other letters without a label; a single odd text is labelled and held out.
    say = lambda letters, i: " ".join("".join(np.random.default_rng(i * 99 + k).choice(list(letters), 5)) for k in range(30))
    odd = lambda i: say("zyxwvqkj", i)
    rows = [(i, say("aeioubdg", i), "one") for i in range(200)] + [(i, odd(i), "one" if i == 1004 else None) for i in range(1000, 1012)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [i for i in range(1000, 1012) if got[i].held_out] == [1004, 1006, 1010]
    assert {i for i, r in got.items() if r.rejected} == set(range(1000, 1012))


def test_every_letter_group_has_its_own_key(spark):
    letters = "aäæбж日本एक"
    grams = [a + b + c + d for a in letters for b in letters for c in letters for d in letters]
    keyed = spark.createDataFrame([(g,) for g in grams], "gram string").select("gram", _key(F.col("gram"), 4).alias("key")).collect()
    assert len({r.key for r in keyed}) == len(grams)
    assert [r.key for r in keyed] == _keys(np.array([[ord(x) for x in r.gram] for r in keyed])).tolist()


def test_labels_of_held_out_documents_change_nothing(spark):
    # Two made-up languages with letters of their own, and some odd texts.
    say = lambda letters, i: " ".join("".join(np.random.default_rng(i * 99 + k).choice(list(letters), 5)) for k in range(30))
    rows = [(i, say(["xyzkéüst", "aeioubdg"][i % 2], i), "one" if i % 2 else "two") for i in range(300)] + [(i, say("mnpqrlwj", i), None) for i in range(300, 310)]
    hidden = [(i, t, lang if zlib.crc32(str(i).encode()) % 4 != 2 else ["one", None, "new"][i % 3]) for i, t, lang in rows]
    results = [identify_languages(spark.createDataFrame(r, "doc_id long, text string, lang string")).collect() for r in (rows, hidden)]
    assert sorted(results[0]) == sorted(results[1]) and any(r.rejected for r in results[0]) and not all(r.rejected for r in results[0])


def test_weights_are_the_whole_ratio_of_the_models(spark):
    rows = [(i, " ".join(["a b", "c d"][i % 2] for _ in range(10 ** (i // 2)))) for i in range(6)]
    got = {r.doc_id: r.log_weight for r in resample(table(spark, rows), spark.createDataFrame([(4,)], "doc_id long")).collect()}
    # Ten times the text has ten times the evidence, but for the pairs across repetitions.
    assert got[4] / got[2] == pytest.approx(10, rel=0.1) and got[5] / got[3] == pytest.approx(10, rel=0.1) and got[3] < got[2]


def test_similarities_that_sketches_miss_are_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates(table(spark, []), percent=50)


def test_resampling_prefers_texts_like_the_target(spark):
    good = [(i, " ".join(np.random.default_rng(i).choice(WORDS[:50], 40))) for i in range(100)]
    bad = [(i, " ".join(np.random.default_rng(i).choice(WORDS[50:], 40))) for i in range(100, 200)]
    targets = spark.createDataFrame([(i,) for i in range(0, 100, 4)], "doc_id long")
    got = resample(table(spark, good + bad), targets, share=0.5).filter("selected").collect()
    assert len(got) == 100 and sum(r.doc_id < 100 for r in got) >= 98


def test_preference_pairs_share_the_longest_prefix(spark):
    # Chat turns made up for this test.
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "why"), (2, 0, None, None), (3, 0, "user", "alone")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "go"), (2, 0, None, None)]
    side = lambda rows: spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in preference_pairs(side(chosen), side(rejected)).collect()}
    assert set(got) == {1, 2} and got[1].prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert "".join(s.text for s in got[1].chosen) == "<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nwhy<|im_end|>\n"
    assert [s.text for s in got[1].chosen if s.trained] == ["hello<|im_end|>"] and [s.text for s in got[1].rejected if s.trained] == ["go<|im_end|>"]
    assert got[2].chosen == [] and got[2].prompt_turns == 1


def test_empty_tables_give_no_rows(spark):
    none, path = table(spark, []), os.environ["TOKENIZER_DIR"]
    labelled = none.withColumn("lang", F.lit("a"))
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(none), shard_documents(none), token_file_digest(none, f"{path}/word_bpe_49k.json"), pack_documents(none, f"{path}/byte_bpe_50k.json"),
                   nearest_by_product(vectors, F.col("vec_id") % 50 == 0), contamination(none, bench), deduplicate_lines(none), identify_languages(labelled), resample(none, none)):
        assert result.count() == 0


@pytest.mark.parametrize("part", [1000, 1])
def test_components_reach_the_smallest_node(spark, monkeypatch, part):
    """A star, a long chain, a loop and random links, with nodes joined either way."""
    monkeypatch.setattr(linked, "HOT_PART", part)
    links = [(1000, 1001 + i) for i in range(300)] + [(2000 + i, 2001 + i) for i in range(40)] + [(3000, 3000), (3001, 3002), (3002, 3001)]
    links += [tuple(map(int, pair)) for pair in np.random.default_rng(4).integers(0, 200, (120, 2))]
    lead = {node: node for link in links for node in link if link[0] != link[1]}
    for _ in lead:
        for a, b in links:
            if a != b:
                lead[a] = lead[b] = min(lead[a], lead[b])
    got = linked.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(lead.items())
