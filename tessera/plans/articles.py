"""News-article reliability jobs (tables ``articles`` and ``articles_unlabelled``).

Text, title and author are tokenised into lower-case words and punctuation; a word embedding is
learned per field from both tables (100, 25 and 25 values), and a document's vector is the mean of
its words' vectors. A feed-forward network classifies the joined 150-value vectors.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import unit_interval
from tessera.functions.text import tokens, word_numbers
from tessera.operators import metrics
from tessera.operators.network import fit_network
from tessera.operators.word_vectors import WordVectors, fit_word_vectors
from tessera.session import work_path
from tessera.sources import versioned
from tessera.sources.tables import fingerprint, read_latest, read_table, scratch_table, table_path, write_and_read

FIELD_DIMS = {"text": 100, "title": 25, "author": 25}
HIDDEN_LAYERS = [150, 75, 100]


def field_rows(table: DataFrame, source: str) -> DataFrame:
    """(id, source, field, value) for the text, title and author of every row of one table."""
    parts = [table.select("id", F.lit(source).alias("source"), F.lit(field).alias("field"),
                          F.col(field).cast("string").alias("value")) for field in FIELD_DIMS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def corpus(articles: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """(id, source, field, value): every article's text, title and author, nulls kept."""
    return field_rows(articles, "labelled").unionByName(field_rows(unlabelled, "unlabelled"))


def tokenized(corpus_rows: DataFrame) -> DataFrame:
    """Adds ``tokens`` and ``n_tokens``."""
    return corpus_rows.withColumn("tokens", tokens(F.col("value"))).withColumn("n_tokens", F.size("tokens"))


def fit_embeddings(token_rows: DataFrame, model_dir: str, seed: int = 21, iterations: int = 5,
                   partitions: int | None = None) -> dict[str, WordVectors]:
    """One word embedding per field, every word included; each is saved under ``model_dir/<field>``.

    Words are hashed into a fixed number of buckets, so the model stays small however many there are.

    A field whose embedding is already saved there is loaded instead of fitted again.
    """
    spark = token_rows.sparkSession
    models, numbered = {}, None
    for field, dim in FIELD_DIMS.items():
        found = versioned.committed_attempt(spark, f"{model_dir}/{field}")
        if found is None:
            # Each pass of a fit reads the words again, so they are told apart and numbered once. Texts are dealt evenly, as a pass takes as
            # long as its largest part.
            numbered = numbered or scratch_table(token_rows.select("field", word_numbers(F.col("tokens")).alias("words"))
                                                 .repartition(spark.sparkContext.defaultParallelism), "article_embeddings")
            model = fit_word_vectors(numbered.where(F.col("field") == field).select("words"), dim, seed, iterations, partitions=partitions)
            versioned.save_together(f"{model_dir}/{field}", {"words": model.table(spark)})
            models[field] = model
        else:
            models[field] = WordVectors.of(spark.read.parquet(f"{found}/words"), dim)
    return models


def embed(token_rows: DataFrame, models: dict[str, WordVectors]) -> DataFrame:
    """(id, source, field, vector): mean word vector of each field value; zeros when it has no tokens."""
    parts = [token_rows.where(F.col("field") == field).select("id", "source", "field", model.mean(word_numbers(F.col("tokens"))).alias("vector"))
             for field, model in models.items()]
    return reduce(DataFrame.unionByName, parts)


def with_features(articles: DataFrame, models: dict[str, WordVectors]) -> DataFrame:
    """``articles`` with ``x``: text, title and author vectors end to end, made on the article's own row."""
    parts = [model.mean(word_numbers(tokens(F.col(field)))) for field, model in models.items()]
    return articles.withColumn("x", array_to_vector(F.concat(*parts)))


def train(articles: DataFrame, unlabelled: DataFrame, out_dir: str, seed: int = 21,
          test_share: float = 0.25) -> DataFrame:
    """Fit and save the three embeddings and the classifier; write and return the holdout report."""
    spark = articles.sparkSession
    models = fit_embeddings(tokenized(corpus(articles, unlabelled)), f"{out_dir}/embeddings", seed)
    labelled = with_features(articles, models).select("id", F.col("label").cast("double").alias("label"), "x")
    # Every step of the fit takes as long as its largest part, so articles are dealt evenly.
    labelled = (labelled.withColumn("is_test", unit_interval(seed, F.col("id")) >= 1 - test_share)
                .repartition(spark.sparkContext.defaultParallelism).persist())
    train_rows, test = labelled.where(~F.col("is_test")), labelled.where(F.col("is_test"))
    # A fit that stopped after saving is taken up again, so the report is about the model that scores.
    saved = versioned.committed_attempt(spark, f"{out_dir}/classifier") or versioned.save_model(
        fit_network(train_rows, [sum(FIELD_DIMS.values()), *HIDDEN_LAYERS, 2], seed), f"{out_dir}/classifier")
    r = PipelineModel.load(saved).transform(test).agg(
        F.count(F.lit(1)).alias("n_test"), metrics.accuracy(F.col("label"), F.col("prediction")).alias("accuracy"),
        F.avg("label").alias("share1")).first()
    n_train = train_rows.count()
    labelled.unpersist()
    majority = None if r.share1 is None else max(r.share1, 1 - r.share1)
    report = spark.createDataFrame([(n_train, r.n_test, r.accuracy, majority)],
                                   "n_train bigint, n_test bigint, accuracy double, majority_share double")
    return write_and_read(report, f"{out_dir}/report")


def score(unlabelled: DataFrame, out_dir: str) -> DataFrame:
    """(id, probability, prediction) of every unlabelled article, from the saved models."""
    spark = unlabelled.sparkSession
    models = {f: WordVectors.of(spark.read.parquet(versioned.committed_attempt(spark, f"{out_dir}/embeddings/{f}") + "/words"), dim)
              for f, dim in FIELD_DIMS.items()}
    feats = with_features(unlabelled, models)
    p1 = vector_to_array("probability")[1]
    return PipelineModel.load(versioned.committed_attempt(spark, f"{out_dir}/classifier")).transform(feats).select(
        "id", p1.alias("probability"), (p1 >= 0.5).cast("int").alias("prediction"))


def train_and_score(articles: DataFrame, unlabelled: DataFrame, out_dir: str, seed: int = 21,
                    test_share: float = 0.25) -> tuple[DataFrame, DataFrame]:
    """Fit everything; return (holdout report, scores of unlabelled articles)."""
    report = train(articles, unlabelled, out_dir, seed, test_share)
    return report, score(unlabelled, out_dir)


def model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the models of the current article tables are saved, keyed by a fingerprint of both
    tables: the embeddings, classifier report and scores all come from the same saved models, and
    changed tables lead to a fresh fit."""
    tag = (fingerprint(spark, table_path(data_dir, "articles"))
           + fingerprint(spark, table_path(data_dir, "articles_unlabelled")))
    return work_path(spark, "article_models", tag)


def trained_dir(spark: SparkSession, data_dir: str) -> str:
    """The model folder of the current article tables, with the classifier fitted if needed."""
    out = model_dir(spark, data_dir)
    if read_latest(spark, f"{out}/report") is None:
        train(*_tables(spark, data_dir), out)
    return out


def word_reliability(articles: DataFrame) -> DataFrame:
    """Per word of title or text: unreliable and reliable articles that use it, and the log of their odds ratio."""
    sides = articles.agg(F.count_if(F.col("label") == 1).alias("u"), F.count_if(~F.col("label").eqNullSafe(1)).alias("r")).first()
    used = articles.select("label", F.explode(F.array_distinct(F.concat(tokens(F.col("title")), tokens(F.col("text"))))).alias("token"))
    counts = used.groupBy("token").agg(F.count_if(F.col("label") == 1).alias("n_unreliable"),
                                       F.count_if(~F.col("label").eqNullSafe(1)).alias("n_reliable"))
    odds = lambda n, total: F.log((F.col(n) + 0.5) / (total - F.col(n) + 0.5))
    return counts.withColumn("log_odds", F.round(odds("n_unreliable", sides["u"]) - odds("n_reliable", sides["r"]), 12))


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "articles"), read_table(spark, data_dir, "articles_unlabelled")


def article_telling_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set unreliable articles apart from reliable ones."""
    return word_reliability(read_table(spark, data_dir, "articles"))


def search(documents: DataFrame, searches: DataFrame, k: int = 10, size: int = 2_000_000) -> DataFrame:
    """(search_id, rank, id, score, label): the ``k`` documents that match each search's ``title`` best by BM25, ties to the smaller id.

    ``documents`` has id, label and text; each row is a document of its own, and those without tokens are none. They are dealt out in
    shares of about ``size`` words. All searches meet every share, and only their ``k`` best documents of it go on, so common words never
    make a row for each pair of search and document.
    """
    asked = scratch_table(searches.where("id is not null").select(F.col("id").alias("search_id"), F.explode(tokens(F.col("title"))).alias("token"))
                          .distinct(), "article_search")
    # The length is stored beside the tokens; taken later, it would carry the whole list along with every token.
    docs = scratch_table(documents.select(F.monotonically_increasing_id().alias("doc"), "id", "label", tokens(F.col("text")).alias("tokens"))
                         .withColumn("len", F.size("tokens")).where("len > 0"), "article_search")
    total = docs.agg(F.count(F.lit(1)).alias("n"), F.avg("len").alias("mean")).first()
    held = docs.select("doc", "id", "len", F.explode("tokens").alias("token")).groupBy("doc", "id", "len", "token").agg(F.count(F.lit(1)).alias("f"))
    words = scratch_table(held.groupBy("token").agg(F.count(F.lit(1)).alias("d")).join(asked, "token", "left_semi"), "article_search")
    rarity = F.log(1 + (F.lit(total.n) - F.col("d") + 0.5) / (F.col("d") + 0.5))
    often = 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("len") / F.lit(total.mean or 1.0))

    n_held, parallel = words.agg(F.sum("d")).first()[0] or 0, documents.sparkSession.sparkContext.defaultParallelism
    shares, lots = n_held // size + min(parallel, n_held // 100_000) + 1, asked.count() // size + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    parts = (held.join(words, "token").select("doc", "id", "token", (rarity * often).alias("part"), F.pmod(F.hash("doc"), F.lit(shares)).alias("share"))
             .withColumn("lot", every(lots)))
    wanted = asked.withColumn("lot", F.pmod(F.hash("search_id"), F.lit(lots))).withColumn("share", every(shares))
    kinds = {c: t for c, t in [*asked.dtypes, *docs.dtypes]}
    found = (parts.groupBy("share", "lot").cogroup(wanted.groupBy("share", "lot"))
             .applyInArrow(lambda left, right: _best_matches(left, right, k), f"search_id {kinds['search_id']}, id {kinds['id']}, doc long, score double"))
    order = Window.partitionBy("search_id").orderBy(F.desc("score"), "id", "doc")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(docs.select("doc", "label"), "doc").select("search_id", "rank", "id", "score", "label")


def _best_matches(parts: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """(search_id, id, doc, score): the ``k`` best documents of each search, by what each token adds to a document's score."""
    by_id = [("id", "ascending"), ("doc", "ascending")]
    docs = parts.select(["id", "doc"]).group_by(["id", "doc"]).aggregate([]).sort_by(by_id).combine_chunks()
    parts = parts.sort_by("token")
    words = parts["token"].combine_chunks().dictionary_encode()
    word_starts = np.searchsorted(words.indices.to_numpy(), np.arange(len(words.dictionary) + 1))
    doc, part = pc.index_in(parts["doc"], value_set=docs["doc"]).to_numpy(), parts["part"].to_numpy()
    # Tokens are added in one order everywhere, so equal documents get equal scores.
    asked = asked.sort_by([("search_id", "ascending"), ("token", "ascending")])
    word = pc.fill_null(pc.index_in(asked["token"], value_set=words.dictionary), -1).to_numpy()
    searches = asked["search_id"].combine_chunks().dictionary_encode()
    starts = np.searchsorted(searches.indices.to_numpy(), np.arange(len(searches.dictionary) + 1))
    found_by, found, scores = [np.empty(0, int)], [np.empty(0, int)], [np.empty(0)]
    for search, (start, end) in enumerate(zip(starts, starts[1:])):
        score = np.zeros(docs.num_rows)
        for w in word[start:end]:
            if w >= 0:
                rows = slice(word_starts[w], word_starts[w + 1])
                score[doc[rows]] += part[rows]
        matches = np.flatnonzero(score)
        score = np.round(score[matches], 9)
        if len(matches) > k:
            kept = score >= np.partition(score, -k)[-k]
            matches, score = matches[kept], score[kept]
        best = np.argsort(-score, kind="stable")[:k]  # documents are in the order of their ids
        found_by.append(np.full(len(best), search))
        found.append(matches[best])
        scores.append(score[best])
    rows = docs.take(np.concatenate(found))
    return pa.table({"search_id": searches.dictionary.take(pa.array(np.concatenate(found_by))), "id": rows["id"], "doc": rows["doc"],
                     "score": np.concatenate(scores)})


def article_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every unlabelled article, the ten labelled articles that best match its title, to judge it by known ones."""
    return search(read_table(spark, data_dir, "articles"), read_table(spark, data_dir, "articles_unlabelled"))


def article_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus(*_tables(spark, data_dir))


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenized(corpus(*_tables(spark, data_dir))).select("id", "field", "tokens", "n_tokens")


def article_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article's vector per field, from the embeddings the classifier also uses."""
    token_rows = tokenized(corpus(*_tables(spark, data_dir)))
    models = fit_embeddings(token_rows, f"{model_dir(spark, data_dir)}/embeddings")
    return embed(token_rows, models).select("id", "field", "vector")


def article_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_latest(spark, f"{trained_dir(spark, data_dir)}/report")


def article_score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(read_table(spark, data_dir, "articles_unlabelled"), trained_dir(spark, data_dir))


# DuckDB SQL over the same tables, stating what the corpus query returns.
ARTICLE_CORPUS_SQL = "\nUNION ALL\n".join(
    f"SELECT id, '{source}' AS source, '{field}' AS field, {field} AS value FROM {table}"
    for table, source in [("articles", "labelled"), ("articles_unlabelled", "unlabelled")]
    for field in FIELD_DIMS
)

ARTICLE_TOKENS_SQL = r"""
WITH c AS (
  SELECT id, 'text' AS field, text AS value FROM articles
  UNION ALL SELECT id, 'title', title FROM articles
  UNION ALL SELECT id, 'author', author FROM articles
  UNION ALL SELECT id, 'text', text FROM articles_unlabelled
  UNION ALL SELECT id, 'title', title FROM articles_unlabelled
  UNION ALL SELECT id, 'author', author FROM articles_unlabelled),
t AS (SELECT id, field, coalesce(regexp_extract_all(lower(value), '[\pL\pN]+|[^\pL\pN\s]'), []::VARCHAR[]) AS tokens
      FROM c)
SELECT id, field, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM t
"""

ARTICLE_TELLING_WORDS_SQL = r"""
WITH t AS (
  SELECT DISTINCT id, label, unnest(list_concat(
    coalesce(regexp_extract_all(lower(title), '[\pL\pN]+|[^\pL\pN\s]'), []::VARCHAR[]),
    coalesce(regexp_extract_all(lower(text), '[\pL\pN]+|[^\pL\pN\s]'), []::VARCHAR[]))) AS token
  FROM articles),
n AS (SELECT count(*) FILTER (label = 1) AS u, count(*) FILTER (label <> 1) AS r FROM articles),
c AS (SELECT token, count(*) FILTER (label = 1) AS n_unreliable, count(*) FILTER (label <> 1) AS n_reliable FROM t GROUP BY token)
SELECT c.*, round(ln((n_unreliable + 0.5) / (u - n_unreliable + 0.5)) - ln((n_reliable + 0.5) / (r - n_reliable + 0.5)), 12) AS log_odds
FROM c, n
"""

ARTICLE_SEARCH_SQL = r"""
WITH docs AS (SELECT id, label, regexp_extract_all(lower(text), '[\p{L}\p{N}]+|[^\p{L}\p{N}\s]') AS tokens FROM articles),
held AS (SELECT id, label, len(tokens) AS len, unnest(tokens) AS token FROM docs),
freq AS (SELECT id, label, len, token, count(*) AS f FROM held GROUP BY ALL),
sizes AS (SELECT count(*) AS n, avg(len(tokens)) AS mean FROM docs WHERE len(tokens) > 0),
words AS (SELECT token, count(*) AS d FROM freq GROUP BY token),
asked AS (SELECT DISTINCT id AS search_id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}]+|[^\p{L}\p{N}\s]')) AS token
          FROM articles_unlabelled),
scores AS (
  SELECT search_id, id, label, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / mean)), 9) AS score
  FROM asked JOIN freq USING (token) JOIN words USING (token), sizes GROUP BY ALL)
SELECT search_id, CAST(row_number() OVER (PARTITION BY search_id ORDER BY score DESC, id) AS INT) AS rank, id, score, label
FROM scores QUALIFY rank <= 10
"""
