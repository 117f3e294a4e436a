import pytest
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.plans import articles
from tests.compare import assert_close, assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corpus_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(articles.article_corpus(spark, data_dir), data_dir, articles.ARTICLE_CORPUS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tokens_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(articles.article_tokens(spark, data_dir), data_dir, articles.ARTICLE_TOKENS_SQL)


def test_token_rules(spark):
    df = spark.createDataFrame([("Don't stop, Über 3.5!",), ("  ",), (None,), ("naïve\tcafé 東京 🙂x",)], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got[0] == ["don", "'", "t", "stop", ",", "über", "3", ".", "5", "!"]
    assert got[1] == [] and got[2] == []
    assert got[3] == ["naïve", "café", "東京", "🙂", "x"]


def test_tokens_rejoin_to_text(spark, data_root):
    rows = articles.article_tokens(spark, f"{data_root}/odd").join(
        articles.article_corpus(spark, f"{data_root}/odd"), ["id", "field"])
    bad = rows.where(F.col("value").isNotNull() & (
        F.array_join("tokens", "") != F.regexp_replace(F.lower("value"), r"(?U)\s", "")))
    assert bad.count() == 0
    assert rows.where(F.exists("tokens", lambda t: t.rlike(r"(?U)\s"))).count() == 0


def test_embeddings_laws(spark, data_root):
    emb = articles.article_embeddings(spark, f"{data_root}/sf0.01").cache()
    toks = articles.article_tokens(spark, f"{data_root}/sf0.01")
    dims = {r.field: r.d for r in emb.groupBy("field").agg(F.max(F.size("vector")).alias("d")).collect()}
    assert dims == {"text": 100, "title": 25, "author": 25}
    joined = emb.join(toks, ["id", "field"])
    assert joined.where((F.col("n_tokens") == 0) & F.exists("vector", lambda x: x != 0)).count() == 0
    per = joined.groupBy("field", "tokens").agg(F.countDistinct("vector").alias("k"))
    assert per.where("k > 1").count() == 0
    assert emb.where(F.exists("vector", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))).count() == 0


def test_classifier_and_scores(spark, data_root, tmp_path):
    a = spark.read.parquet(f"{data_root}/sf0.1/articles.parquet")
    u = spark.read.parquet(f"{data_root}/sf0.1/articles_unlabelled.parquet")
    report, scores = articles.train_and_score(a, u, str(tmp_path / "m"))
    r = report.first()
    assert r.n_train + r.n_test == a.count()
    assert r.accuracy > r.majority_share
    s = scores.collect()
    assert sorted(x.id for x in s) == sorted(x.id for x in u.select("id").collect())
    assert all(0 <= x.probability <= 1 and x.prediction == int(x.probability >= 0.5) for x in s)


def test_scores_reuse_saved_models(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    first = sorted(tuple(r) for r in articles.article_score_unlabelled(spark, data_dir).collect())
    again = sorted(tuple(r) for r in articles.article_score_unlabelled(spark, data_dir).collect())
    assert first == again and len(first) == spark.read.parquet(f"{data_dir}/articles_unlabelled.parquet").count()
    report = articles.article_classifier(spark, data_dir).first()
    assert report.n_train + report.n_test == spark.read.parquet(f"{data_dir}/articles.parquet").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_close(articles.article_search(spark, data_dir), data_dir, articles.ARTICLE_SEARCH_SQL)


def test_search_of_odd_articles(spark):
    docs = [(i, f"the {'cat' if i % 3 else 'dog'} {'sat ' * (i % 5)}", i % 2) for i in range(40)] + [(50, None, 0), (51, " ", 0), (52, "RARE the", 1)]
    documents = spark.createDataFrame(docs, "id long, text string, label int")
    asked = spark.createDataFrame([(1, "The rare"), (2, None), (3, "unheard of"), (4, "dog"), (5, "the")], "id long, title string")
    found = articles.search(documents, asked, k=3).orderBy("search_id", "rank").collect()
    assert [r.search_id for r in found] == [1] * 3 + [4] * 3 + [5] * 3
    assert found[0].id == 52 and all(r.id % 3 == 0 for r in found[3:6])
    assert articles.search(documents.limit(0), asked).count() == articles.search(documents, asked.limit(0)).count() == 0


def test_search_over_several_shares(spark):
    """Ranks hold over all shares, among them those of many equal texts."""
    documents = spark.range(300).selectExpr("id", "if(id % 3 = 0, 'red hat', concat('red ', repeat('hat ', int(id % 7)), 'sold')) as text", "int(id % 2) as label")
    asked = spark.createDataFrame([(i, title) for i in range(0, 40, 2) for title in ["Red hat"]] + [(99, "sold")], "id long, title string")
    whole, dealt = (sorted(map(tuple, articles.search(documents, asked, size=size).collect())) for size in (10_000, 50))
    assert dealt == whole and len(whole) == 210
    assert all(r[3] >= after[3] for r, after in zip(whole, whole[1:]) if r[0] == after[0])
