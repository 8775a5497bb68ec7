"""Top-level taxonomy tier suggestions for unclassified domains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.operators.joins import lookup_join
from bidloom.plans.dimension import explode_category_tokens, get_top_tiers
from bidloom.sources.scratch import materialize

# Additive smoothing: the pseudo-count added to every (term, tier) pair.
SMOOTHING = 0.1


def suggest_tiers(source: DataFrame) -> DataFrame:
    """Predict each domain's tier using naive Bayes on its name tokens and listed categories.

    ``subset`` is ``unlabelled`` for domains with no known tier. Labelled domains whose name length is divisible
    by five are held out as ``test``, so accuracy can be measured from the output. The model is a table of term
    counts applied through a join, so the vocabulary size is not capped.
    """
    subset = F.when(F.isnull("known_tier"), "unlabelled").when(
        F.length("domain_name") % 5 == 0, "test"
    )
    domains = (
        get_top_tiers(source)
        .toDF("domain_name", "known_tier")
        .withColumn("subset", subset.otherwise("train"))
    )
    terms = materialize(
        lookup_join(_extract_terms(source), domains, "domain_name"), "terms"
    )
    counts = (
        terms.where("subset = 'train'")
        .groupBy("term", F.col("known_tier").alias("tier"))
        .count()
    )
    counts = materialize(counts, "term-counts")
    vocabulary = counts.select("term").distinct()

    # A tier's baseline score treats every in-vocabulary term as unseen; terms seen in that tier add log-likelihood.
    smoothed_total = (
        F.col("total") + SMOOTHING * vocabulary.select(F.count("*")).scalar()
    )
    tiers = counts.groupBy("tier").agg(
        F.sum("count").alias("total"), F.log(F.max("count")).alias("prior")
    )
    tiers = tiers.withColumn("per_absent_term", F.log(SMOOTHING / smoothed_total))
    return domains.join(_predict_tiers(terms, counts, tiers), "domain_name", "left")


def _predict_tiers(terms: DataFrame, counts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return each domain's ``predicted_tier``, scoring all tiers in a single row to avoid join fan-out."""
    tier_list = tiers.select(
        F.sort_array(
            F.collect_list(F.struct("tier", "prior", "per_absent_term"))
        ).alias("tiers")
    )
    all_tiers = materialize(tier_list, "tiers").scalar()
    gain = F.struct(
        F.expr("int(array_position(tiers.tier, tier) - 1)"),
        F.log1p(F.col("count") / SMOOTHING),
    )
    by_term = (
        counts.withColumn("tiers", all_tiers)
        .select("term", gain.alias("rise"))
        .groupBy("term")
    )
    model = by_term.agg(F.map_from_entries(F.collect_list("rise")).alias("rises"))
    # Repartition first: partial aggregation doesn't shrink lists and would only sort a whole file's terms in memory.
    known_terms = (
        lookup_join(terms, model, "term")
        .select("domain_name", "rises")
        .repartition("domain_name")
    )
    domain_terms = known_terms.groupBy("domain_name").agg(
        F.collect_list("rises").alias("terms")
    )
    gain_sql = "aggregate(terms, 0D, (so_far, rises) -> so_far + coalesce(try_element_at(rises, place), 0D))"
    # Round so that floating-point summation order does not affect tie-breaking.
    score_sql = f"struct(round(t.prior + size(terms) * t.per_absent_term + {gain_sql}, 9) AS score, t.tier AS tier)"
    prediction_sql = (
        f"array_max(transform(tiers, (t, place) -> {score_sql})).tier AS predicted_tier"
    )
    return domain_terms.withColumn("tiers", all_tiers).selectExpr(
        "domain_name", prediction_sql
    )


def _extract_terms(source: DataFrame) -> DataFrame:
    """Return distinct ``(domain_name, term)`` pairs.

    Every domain gets the term ``*``, so it is scored against every tier and counted in its own tier's prior.
    """
    words = F.array_append(
        F.regexp_extract_all(F.lower("domain_name"), F.lit(r"\p{L}+"), 0), "*"
    )
    category_tokens = explode_category_tokens(source).where("metacategory_id != ''")
    categories = category_tokens.select(
        "domain_name", F.concat(F.lit("#"), "metacategory_id").alias("term")
    )
    return categories.union(source.select("domain_name", F.explode(words))).distinct()
