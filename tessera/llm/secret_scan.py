"""Secrets in texts, told apart by who owns them across the whole corpus.

Patterns find candidates and their positions. The hash of each candidate's value is counted over the corpus by
distinct owner and repository. A value that many repositories of several owners share is a widely copied example. Any
other looks live: a key stays one if it was copied once, or if a single owner has it everywhere. The base patterns'
findings are always reported; long mixed tokens without a telling context only if they look live.

Everything is DataFrame expressions. Only hashes of secrets are shuffled, and texts without candidates take no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import row_number, stored
from tessera.sources.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kind, pattern, group of the value, least length of the value. Spans cover the whole match.
#: Shorter runs can't hold a match of the last three, so their least length is part of the pattern.
KINDS = [
    ("assign", ASSIGN, 2, 12),
    ("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
    ("mixed", "[A-Za-z0-9_-]{24,}", 0, 24),
]
BASE = len(KINDS) - 1

#: A value is an example only if it has more owners and more repositories than these.
MOST_OWNERS, MOST_REPOSITORIES = 2, 9

_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _matches(text: str, kind: int) -> Column:
    """Spans of one kind in a text column, with hashed values. Positions are code points, ends exclusive."""
    _, pattern, group, least = KINDS[kind]
    quoted = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, quoted, F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, quoted, F.lit(group)).alias("value"))

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["gap"])
        end = start + F.length(part["all"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.sha2(part["value"], 256).alias("value"))
        valid = F.length(part["value"]) >= least
        if kind == BASE:
            valid = valid & part["value"].rlike("[A-Z]") & part["value"].rlike("[a-z]") & part["value"].rlike("[0-9]")
        spans = F.when(valid, F.concat(found["spans"], F.array(span))).otherwise(found["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda x: x["spans"])
    return F.when(F.col(text).rlike(pattern), found).otherwise(none)


def _found(docs: DataFrame, doc: Column, text_col: str, owner_col: str, repository_col: str) -> DataFrame:
    """(row, doc, owner, repository, spans), stored; ``spans`` are all candidates by start, then kind.

    Mixed tokens that touch a finding of the base patterns are left out.
    """
    apart = F.filter(_matches("text", BASE), lambda m: ~F.exists(
        F.col("base"), lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    rows = docs.select(row_number().alias("row"), doc.alias("doc"), docs[owner_col].alias("owner"),
                       docs[repository_col].alias("repository"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return stored(rows.withColumn("base", F.concat(*[_matches("text", k) for k in range(BASE)]))
                  .withColumn("spans", F.array_sort(F.concat("base", apart))).drop("text", "base"), "secret_candidates")


def ownership(found: DataFrame) -> DataFrame:
    """(value, owners, repositories): in how many distinct places each hashed value occurs. Null counts as a place."""
    places = found.select("owner", "repository", F.explode("spans.value").alias("value")).distinct()
    return (places.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))


def _judged(found: DataFrame, most_owners: int, most_repositories: int) -> DataFrame:
    """(row, spans) of rows with candidates; ``spans`` are those to report, with ``live`` and the counts."""
    spans = found.select("row", F.explode("spans").alias("span"))
    judged = spans.join(stored(ownership(found), "secret_owners"), F.col("span.value") == F.col("value"))
    live = (F.col("owners") <= most_owners) | (F.col("repositories") <= most_repositories)
    reported = F.struct("span.start", "span.kind", "span.end", live.alias("live"), "owners", "repositories")
    return (judged.where(live | (F.col("span.kind") < BASE)).groupBy("row")
            .agg(F.array_sort(F.collect_list(reported)).alias("spans")))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
         repository_col: str = "doc_id", most_owners: int = MOST_OWNERS,
         most_repositories: int = MOST_REPOSITORIES) -> DataFrame:
    """(id, spans): every row's secrets by start, then kind, as ``start, kind, end, live, owners, repositories``.

    ``kind`` is the position in ``KINDS``. ``live`` says that at most ``most_owners`` owners or at most
    ``most_repositories`` repositories have the value. Null and empty texts have no secrets. Each row is reported, repeated ones too.
    """
    found = _found(docs, docs[id_col], text_col, owner_col, repository_col)
    none = F.array().cast("array<struct<start:int,kind:int,end:int,live:boolean,owners:bigint,repositories:bigint>>")
    return (found.select("row", F.col("doc").alias(id_col)).join(_judged(found, most_owners, most_repositories), "row", "left")
            .select(id_col, F.coalesce("spans", none).alias("spans")))


def redacted(docs: DataFrame, text_col: str = "text", owner_col: str = "source", repository_col: str = "doc_id",
             most_owners: int = MOST_OWNERS, most_repositories: int = MOST_REPOSITORIES, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret that ``scan`` reports replaced by ``mask``; overlapping ones become one mask."""
    found = _found(docs, F.struct(*[docs[c] for c in docs.columns]), text_col, owner_col, repository_col)
    text = F.col("doc")[text_col]

    def cut(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        parts = F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(done["parts"], parts)).otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("spans", start, cut, lambda x: F.concat(
        F.array_join(x["parts"], ""), F.substring(text, x["at"] + 1, F.length(text))))
    doc = F.when(F.col("spans").isNull(), F.col("doc")).otherwise(F.col("doc").withField(text_col, masked))
    changed = (found.where(F.size("spans") > 0).drop("spans").join(_judged(found, most_owners, most_repositories), "row", "left")
               .select(doc.alias("doc")))
    return found.where(F.size("spans") == 0).select("doc").unionAll(changed).select("doc.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts and positions by kind, and how many look live or are copied examples.

    ``owners`` and ``repositories`` say in how many places each of the ``spans`` occurs, in the same order. A document's source counts as its owner, and the document as a repository of that owner.
    """
    found = scan(read_table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind)
    written = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    listed = lambda spans: F.array_join(F.transform(spans, written), ",")
    counted = lambda c: F.array_join(F.transform("spans", lambda s: s[c].cast("string")), ",").alias(c)
    base = F.filter("spans", lambda s: s["kind"] < BASE)
    counts = [of_kind(k).alias(f"n_{KINDS[k][0]}") for k in range(BASE)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), counted("owners"), counted("repositories"), count(lambda s: s["live"]).alias("n_live"),
                        count(lambda s: ~s["live"]).alias("n_examples"))
