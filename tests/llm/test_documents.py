"""Mixing, sharding, line removal, quality rules and near duplicates on small made-up texts."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest

from requestscope.llm import jaccard, lines, mixing, quality, sharding

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, size string, doc string"


def table(spark, rows):
    """Documents from (doc_id, text, source); the last two columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "kept", "kept") for i, t, s in rows], SCHEMA)


def filled(sizes, weights, share, most):
    """Targets by sharing the excess again and again."""
    full, targets = set(), {}
    while True:
        left = share * sum(sizes) - sum(most * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = {i: most * sizes[i] if i in full else left * weights[i] / weight for i in range(len(sizes))}
        over = {i for i in targets if i not in full and targets[i] > most * sizes[i]}
        if not over:
            return targets
        full |= over


def test_targets_share_the_excess(spark):
    sizes = [100, 5000, 40, 900, 3000, 10, 700]
    names = ["a", "b", "c", "d", "e", "f", None]
    found = {r["source"]: r["target"] for r in mixing.source_targets(
        spark.createDataFrame(list(zip(names, sizes)), "source string, source_size bigint")).collect()}
    expected = filled(sizes, [5, 2, 1, 5, 2, 1, 5], 1.5, 2)
    assert found == pytest.approx({n: expected[i] for i, n in enumerate(names)})


def test_mix_reaches_targets_and_keeps_columns(spark):
    rng = random.Random(1)
    docs = table(spark, [(i, " ".join("w" * rng.randrange(1, 60)), rng.choice("aaab")) for i in range(600)]
                 + [(None, None, None), (7, "", "b"), (7, "", "b")])
    found = mixing.repetitions(docs).collect()
    assert len(found) == 603 and all(0 <= r["copies"] <= 2 for r in found)
    taken, target = Counter(), {}
    for r in found:
        taken[r["doc"]["source"]] += r["size"] * r["copies"]
        target[r["doc"]["source"]] = r["target"]
    for source in "ab":
        assert taken[source] == pytest.approx(target[source], rel=0.02)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] for r in found)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(2)
    docs = table(spark, [(i, "x" * rng.randrange(400), "a") for i in range(3000)] + [(None, None, None), (3, "é", "a"), (3, "é", "a")])
    placed, slots = sharding.shard_documents(docs)
    rows = placed.collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r)
    assert len(rows) == 3003 and len(by_shard) == 8
    for own in by_shard.values():
        assert sorted(r["position"] for r in own) == list(range(len(own)))
    loads = [sum(r["size"] for r in own) for own in by_shard.values()]
    assert max(loads) - min(loads) < 0.01 * max(loads)
    assert sharding.shard_documents(docs.limit(0))[0].count() == 0

    # One more shard: a new version, in which slots move to the new shard alone.
    grown = sharding.edit_slot_map(sharding.slot_sizes(placed), 9, slots)
    old = {r["virtual_slot"]: r["shard"] for r in slots.collect()}
    new = grown.collect()
    moved = [r for r in new if r["shard"] != old[r["virtual_slot"]]]
    assert {r["version"] for r in new} == {2}
    assert {r["shard"] for r in moved} == {8}
    assert sum(r["bytes"] for r in moved) < 0.12 * sum(r["bytes"] for r in new)


def test_later_runs_edit_the_stored_slot_map(spark, scratch):
    docs = spark.createDataFrame([(i, "w" * (i % 90)) for i in range(2000)], "doc_id long, text string")
    folder = f"{scratch}/maps"
    _, first = sharding.shard_documents(docs, 4, map_folder=folder)
    shard_of = {r["virtual_slot"]: r["shard"] for r in first.collect()}
    more = docs.union(spark.createDataFrame([(5000, "x" * 300), (5001, None)], docs.schema))
    _, second = sharding.shard_documents(docs, 4, map_folder=folder)
    assert {r["virtual_slot"]: r["shard"] for r in second.collect()} == shard_of
    placed, third = sharding.shard_documents(more, 4, map_folder=folder)
    assert [{r["version"] for r in m.collect()} for m in (first, second, third)] == [{1}, {2}, {3}]
    kept = [shard_of[r["virtual_slot"]] == r["shard"] for r in third.collect() if r["virtual_slot"] in shard_of]
    assert sum(kept) >= 0.95 * len(kept) and placed.count() == 2002
    spark.createDataFrame([(9,)], "version int").write.parquet(f"{folder}/000000009-broken")
    os.remove(f"{folder}/000000009-broken/_SUCCESS")  # a run that was interrupted
    assert sharding.latest_slot_map(spark, folder).first()["version"] == 3
    empty, last = sharding.shard_documents(docs.limit(0), 4, map_folder=folder)
    assert empty.count() == last.count() == 0
    assert sharding.shard_documents(docs, 4, map_folder=folder)[1].first()["version"] == 4


def test_lines_of_many_sites_go(spark):
    own = [f"unique words of page {i} and some more of them to read" for i in range(40)]
    rows = [(i, f"All rights reserved\n{own[i]}\n  Seen on nine sites" if i % 20 < 9 else f"All rights reserved \n{own[i]}", f"s{i % 20}")
            for i in range(40)]
    copied = "a whole article that every site prints\nwith a second line of it"
    rows += [(100 + i, copied, f"s{i}") for i in range(20)] + [(200, None, None), (201, "", "s1"), (201, "", "s1")]
    found = {r["doc"]["doc_id"]: r for r in lines.cut_widespread_lines(table(spark, rows)).collect()}
    assert found[0]["clean_text"] == f"{own[0]}\n  Seen on nine sites" and found[0]["n_cut"] == 1
    assert found[15]["clean_text"] == own[15]
    assert found[100]["clean_text"] == copied and found[100]["n_cut"] == 0
    assert found[200]["clean_text"] is None and found[201]["clean_text"] == ""
    assert lines.cut_widespread_lines(table(spark, rows).limit(0)).count() == 0


def test_long_passages_of_two_and_three_sites_stay_in_one_place(spark):
    passages = {k: " ".join(f"p{k}x{i}" for i in range(60)) for k in (1, 2, 3)}
    rows = [(10 * k + i, f"{passages[k]}\nown words {k} {i}\nshort line {k}", f"s{i}") for k in (2, 3) for i in range(k)]
    rows += [(10 + i, f"{passages[1]}\nown words 1 {i}", "s0") for i in range(2)]
    rows += [(40 + i, "Title\n" + " ".join(f"copy{j}" for j in range(60)), f"s{i}") for i in range(2)]
    found = {r["doc"]["doc_id"]: r["clean_text"] for r in lines.cut_widespread_lines(table(spark, rows)).collect()}
    assert found == {i: f"own words {i // 10} {i % 10}\nshort line {i // 10}" if i in (21, 31, 32) else t for i, t, _ in rows}


@pytest.mark.parametrize("sites", [2, 3, 12])
def test_no_paragraph_of_an_article_is_lost(spark, sites):
    article = [" ".join(f"par{p}w{i}" for i in range(55)) for p in range(5)]
    rows = [(i, "\n".join([*article, f"printed by site {i}"]), f"s{i}") for i in range(sites)]
    rows += [(50, rows[0][1], "s7"), (None, "\n".join([article[4], "a row without id"]), "s8")]
    found = [r["clean_text"] for r in lines.cut_widespread_lines(table(spark, rows)).collect()]
    for p, paragraph in enumerate(article):
        # The exact copy of the first text stays one; the last paragraph stays with the row that sorts first.
        assert sum(text.count(paragraph) for text in found) == (2 if p < 4 else 1)
    assert all(any(f"printed by site {i}" in text for text in found) for i in range(sites))


def test_shared_lines_go_whatever_their_share(spark):
    shared = "This notice is on every page of every site and is much longer than the page's own text"
    rows = [(i, f"{shared}\npage {i}", f"s{i}") for i in range(12)] + [(20, shared, "s0")]
    found = {r["doc"]["doc_id"]: r["clean_text"] for r in lines.cut_widespread_lines(table(spark, rows)).collect()}
    assert found == {i: f"page {i}" for i in range(12)} | {20: shared}


def test_sites_near_the_threshold_are_counted_exactly(spark):
    rows = [(1000 * k + i, f"line of {k} sites\n" + f"own text {k} {i} " * 5, f"s{i}") for k in range(6, 15) for i in range(k)]
    found = {r["line"] for r in lines.widespread_lines(table(spark, rows)).collect()}
    assert len(found) == 5  # 10 to 14 sites


def brute_counts(text):
    text = text or ""
    words = text.encode().split()
    grams = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
    spoken = [x for x in text.encode().split(b"\n") if x.split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            len(spoken) - len(set(spoken)), len(covered))


def test_quality_counts_and_limits(spark):
    rng = random.Random(3)
    texts = ["", None, " \n\t ", "a", "a b c a b c", "ñ é x #*\n\nñ é x #*\n \n", "x\n" * 9, "one two\x0bthree\x0c four\r\nfive"]
    usual = [" ".join(rng.choice(["word", "another", "letters", "to", "read"]) + str(rng.randrange(500)) for _ in range(120)) for _ in range(300)]
    texts += usual + [t.replace(" ", "### ") for t in usual[:5]] + ["again and again " * 40, "long " * 60000]
    rows = quality.judge(table(spark, list(zip(range(len(texts)), texts, ["a"] * len(texts))))).collect()
    assert {r["doc"]["doc_id"]: tuple(r["counts"]) for r in rows} == {i: brute_counts(t) for i, t in enumerate(texts)}
    kept = {r["doc"]["doc_id"]: r["kept"] for r in rows}
    assert all(kept[i] for i in range(8, 308))
    assert not any(kept[i] for i in [*range(8), *range(308, 315)])
    assert quality.judge(table(spark, [(1, "a", "b")])).first()["kept"] is False
    assert quality.judge(table(spark, [(1, "a", "b")]).limit(0)).count() == 0


def test_a_large_bad_share_does_not_widen_the_limits(spark):
    rng = random.Random(11)
    texts = [" ".join(f"word{rng.randrange(900)}" for _ in range(120)) for _ in range(300)]
    texts = [t.replace(" ", " ### ") if i % 5 == 0 else t for i, t in enumerate(texts)]
    rows = quality.judge(table(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {r["doc"]["doc_id"] for r in rows if r["kept"]} == {i for i in range(300) if i % 5}


def brute_verdicts(docs, even=200):
    """Verdicts from the definition: quartiles of 0.2 % wide bins, blended by group size."""
    rows = [(lang, source, brute_counts(text)) for text, lang, source in docs]
    fine = [r[2][0] >= 50 and r[2][4] <= 0.5 * r[2][0] for r in rows]
    log = math.log(1.002)

    def quartiles(k, members):
        bins = sorted(math.floor(math.log(c[k] / c[0]) / log) if c[k] else -math.inf for c in members)
        at = [math.exp((bins[math.ceil(q * len(bins)) - 1] + 0.5) * log) for q in (0.25, 0.5, 0.75)]
        return at[1], min(at[1] - at[0], at[2] - at[1]) if k == 1 else at[2] - at[1]

    def blend(n, own, other):
        return [n / (n + even) * a + even / (n + even) * b for a, b in zip(own, other)]

    def usual(lang, source, counts):
        for k, few in ((1, 0), (2, 5), (3, 5), (4, 50)):
            levels = [[r[2] for r, ok in zip(rows, fine) if ok and r[:n] == (lang, source)[:n]] for n in range(3)]
            found = quartiles(k, levels[0])
            for members in levels[1:]:
                found = blend(len(members), quartiles(k, members), found)
            mid, spread = found
            if counts[k] > (mid + 9.5 * spread) * counts[0] + few or k == 1 and counts[k] < (mid - 9.5 * spread) * counts[0]:
                return False
        return True

    return [ok and usual(*r) for r, ok in zip(rows, fine)]


def test_verdicts_follow_each_source(spark):
    rng = random.Random(8)

    def text(symbols):
        return " ".join(rng.choice(["lorem", "ipsum", "dolor", "sit"]) + str(rng.randrange(900)) + "&" * (rng.random() < symbols) for _ in range(150))

    # Half of the texts of "forum" are full of symbols, as is usual there; so is a fifth of "news".
    made = [(text(rng.choice([0.2, 0.5])), "en", "forum") for _ in range(150)] + [(text(0.45 if i % 5 == 0 else 0), "en", "news") for i in range(150)]
    made += [(text(0), "en", f"site{i % 5}") for i in range(500)]
    made += [(text(0), "de", None) for _ in range(20)] + [(text(0.5), None, "forum"), ("short", "fr", "x"), (None, None, None)]
    docs = spark.createDataFrame([(i, *row, 0, "x", "y") for i, row in enumerate(made)],
                                 "doc_id bigint, text string, lang string, source string, n_chars int, size string, doc string")
    runs = [{r["doc"]["doc_id"]: r["kept"] for r in quality.judge(docs.repartition(n)).collect()} for n in (1, 7)]
    assert runs[0] == runs[1] == dict(enumerate(brute_verdicts(made)))
    assert sum(runs[0][i] for i in range(150)) >= 145
    assert [runs[0][150 + i] for i in range(150)] == [i % 5 > 0 for i in range(150)]


def brute_groups(texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    texts, passage = {}, " ".join(f"p{i}" for i in range(60))
    for i in range(260):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(3, 150))]
        if i > 60:  # an edited copy of an earlier text, of one of them above all
            words = texts[rng.choice([5, rng.randrange(i)])].split()
            for _ in range(rng.randrange(0, 7)):
                words[rng.randrange(len(words))] = f"e{rng.randrange(9999)}"
        texts[i] = " ".join(words) + (" " + passage if i % 7 == 0 else "")
    texts |= {300: None, 301: "", 302: " \n", 303: "One two", 304: "one  TWO", 305: "two one", 306: "same " * 50, 307: "same " * 90}
    expected = brute_groups(texts)
    for block in (jaccard.BLOCK_SHINGLES, 2000):  # with and without large groups
        monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
        docs = table(spark, [(i, t, "a") for i, t in texts.items()])
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicate_groups(docs).collect()}
        assert found == expected
    kept = jaccard.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, g) in expected.items() if i == g}
    assert jaccard.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    text = "five words are in here"
    docs = table(spark, [(1, text, "a"), (1, text, "a"), (None, text, "b"), (None, None, None)])
    found = sorted((r["doc_id"] or 0, r["component_id"]) for r in jaccard.near_duplicate_groups(docs).where("n_shingles > 0").collect())
    assert found == [(0, 1), (1, 1), (1, 1)]
    assert sorted(r["text"] or "" for r in jaccard.keep_one_each(docs).collect()) == ["", text]
