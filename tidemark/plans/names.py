"""Entity resolution for company names: look-alike detection, clusters, review decisions, a match model.

Two names are compared through their *normal form*: Unicode NFKC, case-folded,
white space collapsed and trimmed, then everything but letters, digits and
spaces removed.  Equal normal forms are a 'merge'; normal forms within a
Levenshtein distance of 1 or 2 are queued for 'review'.

Near pairs are found without comparing all pairs: every normal form emits the
strings obtained by deleting up to two of its characters, and two forms within
distance two always share such a string (a substitution is one deletion on
each side).  Joining on hashes of those strings yields every such pair among
the candidates, which the built-in ``levenshtein`` then confirms.  A long form
emits thousands of strings, so only hashes and numbers of forms are moved.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidemark.session import fresh_dir


def normal_form(name: F.Column) -> F.Column:
    """The normal form of each name, computed over Arrow batches in the Python workers."""

    # Defined here so it travels to the workers by value.
    def one(text):
        if text is None:
            return None
        folded = unicodedata.normalize("NFKC", text).casefold()
        collapsed = " ".join(folded.split())
        return "".join(ch for ch in collapsed
                       if ch == " " or unicodedata.category(ch)[0] == "L" or unicodedata.category(ch) == "Nd")

    def batch(names: pd.Series) -> pd.Series:
        return names.map(one)

    return pandas_udf(batch, "string")(name)


def deletion_variants(form: F.Column, max_deletions: int = 2) -> F.Column:
    """Array of the distinct strings left after deleting 0..max_deletions characters of ``form``."""
    n = F.length(form)

    def drop(s, i):
        # delete the i-th character (1-based)
        return F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))

    once = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: drop(form, i))
    out = F.array_union(F.array(form), F.filter(once, lambda s: n > 0))
    if max_deletions >= 2:
        twice = F.flatten(F.transform(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.transform(F.sequence(i, F.greatest(n - 1, i)), lambda j: drop(drop(form, i), j)),
        ))
        out = F.array_union(out, F.filter(twice, lambda s: n > 1))
    return out


def name_forms(names: DataFrame) -> DataFrame:
    """(name, form) for distinct names."""
    return names.select("name").distinct().withColumn("form", normal_form(F.col("name")))


def near_forms(forms: DataFrame) -> DataFrame:
    """(form_a, form_b, distance) for the pairs of distinct forms within a Levenshtein distance of 1 or 2."""
    spark = forms.sparkSession
    folder = fresh_dir(spark, "numbered-forms")
    # Written once, so that every reader sees the same numbers.
    forms.select("form").distinct().withColumn("form_no", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    variants = numbered.repartition(n, "form_no").select(
        "form_no", F.explode(deletion_variants(F.col("form"))).alias("variant")).select(
        "form_no", F.xxhash64("variant").alias("variant"))
    # Forms and names grow with the input and their variants outgrow them by far. Small files may still
    # hold many of them, so no join leaves it to the file size whether a side is broadcast.
    pairs = variants.withColumnRenamed("form_no", "no_a").hint("merge").join(
        variants.withColumnRenamed("form_no", "no_b"), "variant").filter("no_a < no_b").select("no_a", "no_b").distinct()
    return (pairs.join(numbered.select(F.col("form_no").alias("no_a"), F.col("form").alias("form_a")).hint("merge"), "no_a")
            .join(numbered.select(F.col("form_no").alias("no_b"), F.col("form").alias("form_b")).hint("merge"), "no_b")
            .select("form_a", "form_b", F.levenshtein("form_a", "form_b", 2).cast("bigint").alias("distance"))
            .filter(F.col("distance").between(1, 2)))


def name_match_candidates(names: DataFrame) -> DataFrame:
    """(name_a, name_b, distance, decision) for look-alike pairs of distinct names, name_a < name_b."""
    folder = fresh_dir(names.sparkSession, "name-forms")
    name_forms(names).write.parquet(folder)
    forms = names.sparkSession.read.parquet(folder)
    a, b = forms.alias("a"), forms.alias("b")
    merges = a.join(b.hint("merge"), F.col("a.form") == F.col("b.form")).filter(F.col("a.name") < F.col("b.name")).select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
        F.lit(0).cast("bigint").alias("distance"), F.lit("merge").alias("decision"))

    fa = forms.select(F.col("name").alias("n1"), F.col("form").alias("form_a"))
    fb = forms.select(F.col("name").alias("n2"), F.col("form").alias("form_b"))
    reviews = near_forms(forms).join(fa.hint("merge"), "form_a").join(fb.hint("merge"), "form_b").select(
        F.least("n1", "n2").alias("name_a"), F.greatest("n1", "n2").alias("name_b"),
        "distance", F.lit("review").alias("decision"))
    return merges.unionByName(reviews)


def name_clusters(names: DataFrame) -> DataFrame:
    """(name, cluster, size) for names with at least one merge partner.

    Merge links join names with equal normal forms, and equality is transitive,
    so the connected components are exactly the groups of one normal form: an
    aggregation, with no iterative graph search.
    """
    forms = name_forms(names)
    groups = forms.groupBy("form").agg(F.min("name").alias("cluster"), F.count(F.lit(1)).alias("size"))
    return forms.join(groups.filter(F.col("size") >= 2), "form").select(
        "name", "cluster", F.col("size").cast("bigint").alias("size"))


def latest_review_decisions(reviews: DataFrame) -> DataFrame:
    """One current verdict per unordered pair of spellings, and whether its reviews disagree."""
    pairs = reviews.select(
        F.least("name_left", "name_right").alias("name_a"), F.greatest("name_left", "name_right").alias("name_b"),
        "same_entity", "decided_at", "review_id")
    return pairs.groupBy("name_a", "name_b").agg(
        F.max_by(F.struct("same_entity", "decided_at"), F.struct("decided_at", "review_id")).alias("_d"),
        F.count(F.lit(1)).alias("decisions"),
        (F.min(F.col("same_entity").cast("int")) != F.max(F.col("same_entity").cast("int"))).alias("conflicting"),
        F.min("review_id").alias("first_review_id"),
    ).select("name_a", "name_b", F.col("_d.same_entity").alias("same_entity"),
             F.col("_d.decided_at").alias("decided_at"), F.col("decisions").cast("bigint").alias("decisions"),
             F.coalesce("conflicting", F.lit(False)).alias("conflicting"), "first_review_id")


def review_queue(candidates: DataFrame, decisions: DataFrame, spark: SparkSession) -> DataFrame:
    """Near-match pairs no analyst has decided, written as a table below the shared folder."""
    queue = candidates.filter(F.col("decision") == "review").join(
        decisions.select("name_a", "name_b").hint("merge"), ["name_a", "name_b"], "left_anti"
    ).select("name_a", "name_b", "distance")
    folder = fresh_dir(spark, "review-queue")
    queue.write.parquet(folder)
    return spark.read.parquet(folder)


# -- a learned match score ---------------------------------------------------
FEATURES = ["same_form", "form_distance", "text_distance", "token_jaccard", "bigram_jaccard",
            "length_gap", "same_first_token", "contained", "same_initials"]


def _bigrams(s: F.Column) -> F.Column:
    n = F.length(s)
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                                        lambda i: F.substring(s, i, 2)))


def _jaccard(x: F.Column, y: F.Column) -> F.Column:
    union = F.size(F.array_union(x, y))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(x, y)) / union)


def pair_features(pairs: DataFrame) -> DataFrame:
    """Add symmetric similarity features of (name_a, name_b) and a ``features`` vector."""
    from pyspark.ml.feature import VectorAssembler

    fa, fb = normal_form(F.col("name_a")), normal_form(F.col("name_b"))
    df = pairs.withColumn("_fa", fa).withColumn("_fb", fb)
    longest = F.greatest(F.length("_fa"), F.length("_fb"), F.lit(1))
    ta, tb = F.split("_fa", " "), F.split("_fb", " ")

    def initials(t):
        return F.array_join(F.transform(t, lambda w: F.substring(w, 1, 1)), "")

    df = df.select(
        "*",
        (F.col("_fa") == F.col("_fb")).cast("double").alias("same_form"),
        (F.levenshtein("_fa", "_fb") / longest).alias("form_distance"),
        (F.levenshtein(F.lower("name_a"), F.lower("name_b"))
         / F.greatest(F.length("name_a"), F.length("name_b"), F.lit(1))).alias("text_distance"),
        _jaccard(F.array_distinct(ta), F.array_distinct(tb)).alias("token_jaccard"),
        _jaccard(_bigrams(F.col("_fa")), _bigrams(F.col("_fb"))).alias("bigram_jaccard"),
        (F.abs(F.length("_fa") - F.length("_fb")) / longest).alias("length_gap"),
        (F.element_at(ta, 1) == F.element_at(tb, 1)).cast("double").alias("same_first_token"),
        (F.col("_fa").contains(F.col("_fb")) | F.col("_fb").contains(F.col("_fa"))).cast("double").alias("contained"),
        (initials(ta) == initials(tb)).cast("double").alias("same_initials"),
    ).drop("_fa", "_fb")
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def name_match_model(decisions: DataFrame, model_dir: str, holdout_every: int = 5) -> DataFrame:
    """Train a logistic model on the decided pairs outside the hold-out and score every pair.

    The hold-out is the pairs whose first review_id is divisible by
    ``holdout_every``.  The fitted pipeline is saved to ``model_dir`` so new
    pairs can be scored later with ``PipelineModel.load``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.functions import vector_to_array

    labelled = decisions.select(
        "name_a", "name_b", F.col("same_entity").cast("double").alias("label"),
        (F.col("first_review_id") % holdout_every == 0).alias("holdout"))
    data = pair_features(labelled)
    scaler = StandardScaler(inputCol="features", outputCol="scaled")
    lr = LogisticRegression(featuresCol="scaled", labelCol="label", maxIter=100, regParam=0.01)
    model = Pipeline(stages=[scaler, lr]).fit(data.filter(~F.col("holdout")))
    model.write().overwrite().save(model_dir)
    scored = model.transform(data)
    p = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select("name_a", "name_b", p.alias("p_same"), "holdout")


# One current verdict per unordered pair, stated in plain SQL over the raw decisions.
LATEST_REVIEW_DECISIONS_SQL = """
WITH p AS (
    SELECT least(name_left, name_right) AS name_a, greatest(name_left, name_right) AS name_b,
           same_entity, decided_at, review_id
    FROM name_reviews
), r AS (
    SELECT *,
           row_number() OVER (PARTITION BY name_a, name_b ORDER BY decided_at DESC, review_id DESC) AS rn,
           count(*) OVER (PARTITION BY name_a, name_b) AS decisions,
           bool_or(same_entity) OVER (PARTITION BY name_a, name_b)
               AND NOT bool_and(same_entity) OVER (PARTITION BY name_a, name_b) AS conflicting
    FROM p
)
SELECT name_a, name_b, same_entity, decided_at, CAST(decisions AS BIGINT) AS decisions, conflicting
FROM r WHERE rn = 1
"""
