"""Small document tables that the tests make up."""

import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("lang", StringType()),
                   StructField("source", StringType()), StructField("n_chars", LongType())])


def documents(spark, rows):
    """A table of (doc_id, text) or longer rows; missing columns are null, n_chars follows the text."""
    full = [(*r, *[None] * (4 - len(r)))[:4] for r in rows]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in full], DOCS)


def words(seed, count, size=6):
    """Made-up text of ``count`` words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, size))) for _ in range(count))


#: Null and empty texts, white space only, ties, repeated rows, a null id and a very long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "One line."), (5, "One line."), (6, "x"), (6, "x"), (None, "No id here"),
       (None, None), (7, "ab" * 30_000), (8, words(1, 20_000)), (9, "É́ ﬁ 漢字 😀\u0000 <|endoftext|>"), (-5, words(2, 40))]
