import random
import re

from pyspark.sql import functions as F
from tests.llm.rows import ODD, documents, words

from tessera.llm import near_text


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(len(found) - 4, min(len(found), 1)))}


def expected(rows, percent):
    """Smallest id of each row's group, by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return [ids[g] for g in group], len(set(group)), [len(s) for s in sets]


def edited(text, edits, seed):
    rng, parts = random.Random(seed), text.split()
    for _ in range(edits):
        parts[rng.randrange(len(parts))] = f"new{rng.random()}"
    return " ".join(parts)


def near_copies():
    """Texts with edited copies, and one group whose members resemble the original more than each other."""
    rows = []
    for k in range(12):
        base = words(k, 150)
        rows += [(len(rows) + i, edited(base, i, k * 10 + i)) for i in range(6)]
    base = words(99, 300)
    return rows + [(1000 - i, edited(base, 4, i) if i else base) for i in range(60)]


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK", 20)  # so that buckets are cut
    rows = near_copies() + ODD
    groups, count, sizes = expected(rows, 80)
    docs = documents(spark, rows).withColumn("row", F.lit(1)).withColumn("group", F.lit("x"))
    found = near_text.near_duplicates(docs).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1], str(r[2]))
    assert sorted(((r.doc.doc_id, r.n_shingles, r.component_id) for r in found), key=key) == sorted(
        ((i, n, g) for (i, _), n, g in zip(rows, sizes, groups, strict=True)), key=key)
    assert sum(r.kept for r in found) == count


def test_one_row_stays_of_each_group(spark):
    rows = near_copies()[:24] + ODD
    docs = documents(spark, rows)
    kept = near_text.without_near_duplicates(docs)
    assert kept.schema == docs.schema and kept.count() == expected(rows, 80)[1]
    assert near_text.without_near_duplicates(docs.limit(0)).count() == 0


def test_isolated_pairs_at_the_threshold_are_found(spark):
    rows = []
    for k in range(500):
        text = words(k, 184, 9).split()
        rows.append((2 * k, " ".join(text)))
        for place in (20, 60, 100, 140):  # 160 of 200 shingles stay in common
            text[place] = "changed!"
        rows.append((2 * k + 1, " ".join(text)))
    # One pair in 2,700 may share no key and be missed.
    assert 500 <= near_text.without_near_duplicates(documents(spark, rows)).count() <= 501
    miss = lambda percent: 1 - (1 - (1 - (percent / 100) ** 3) ** near_text.band_count(percent)) ** 2
    assert all(miss(percent) <= near_text.MISSED for percent in range(50, 101))
