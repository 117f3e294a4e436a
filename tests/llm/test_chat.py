import random

from pyspark.sql import functions as F

from tessera.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string"


def rendered(turns):
    return "".join(f"<|im_start|>{r or 'user'}\n{t or ''}<|im_end|>\n" for r, t in turns)


def test_only_maximal_conversations_stay(spark):
    # Made-up chats: snapshots of longer ones, equal ones, one long one, nulls.
    rng = random.Random(4)
    full = [[(("user", "assistant")[k % 2], f"{rng.choice('abc')}") for k in range(rng.randint(1, 6))] for _ in range(60)]
    full += [[("user", "long")] + [("user", str(k)) for k in range(700)], [("user", "long")], [(None, None)], [("user", None), (None, "")]]
    full += [c[:n] for c in full[:20] for n in range(1, len(c))]
    kept = {}
    for i, c in enumerate(full):
        if not any(len(o) > len(c) and o[:len(c)] == c or o == c and j < i for j, o in enumerate(full)):
            kept[i] = rendered(c)
    rows = [(i, k, *turn) for i, c in enumerate(full) for k, turn in enumerate(c)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows + rows[:50], SCHEMA).withColumn("number", F.lit(1)).withColumn("part", F.lit("x"))
    found = chat.render(df).orderBy("conv_id", "part").collect()
    texts = {}
    for r in found:
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.rendered
        assert r.turns <= 256
    assert texts == kept


def test_missing_ids_and_no_rows(spark):
    rows = [(None, 1, "user", "b"), (None, 0, "user", "a"), (1, 0, "user", "a"), (2, None, "user", "c")]
    found = chat.render(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.conv_id: r.rendered for r in found} == {None: rendered([("user", "a"), ("user", "b")]), 2: rendered([("user", "c")])}
    assert chat.render(spark.createDataFrame([], SCHEMA)).count() == 0
