"""Descriptive analysis of the integrated table and the person table:
correlations, rate distributions, occupation groups and status charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlens.codes import status_label
from laborlens.config import materialize
from laborlens.functions.columns import major_group
from laborlens.operators import stats

# Rows of the integrated table used by the wage and rate statistics must
# have all four of these.
COMPLETE_COLUMNS = ["state_unemployment_rate", "a_median", "a_mean", "total_labor_force"]
OCCUPATION_PATTERN = r"^[0-9]{2}-[0-9]{4}"


def complete_rows(integrated: DataFrame) -> DataFrame:
    """Integrated rows with rate, median wage, mean wage and labor force."""
    cond = None
    for c in COMPLETE_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return integrated.filter(cond)


def wage_rate_correlation(integrated: DataFrame) -> DataFrame:
    """Pearson and Spearman of state unemployment rate and median wage."""
    rows = complete_rows(integrated).select("state_unemployment_rate", "a_median")
    return stats.correlations(rows, "state_unemployment_rate", "a_median")


def wage_correlation_matrix(integrated: DataFrame) -> DataFrame:
    """Pearson of every ordered pair of rate, median wage, mean wage, labor force."""
    rows = complete_rows(integrated).select(
        *[F.col(c).cast("double").alias(c) for c in COMPLETE_COLUMNS])
    return stats.correlation_matrix(rows, COMPLETE_COLUMNS)


def rate_histogram(integrated: DataFrame, bins: int = 30) -> DataFrame:
    """State unemployment rates of complete rows in equal-width bins."""
    return stats.histogram(complete_rows(integrated), "state_unemployment_rate", bins)


def rate_density(integrated: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of state unemployment rates of complete rows."""
    return stats.gaussian_kde(complete_rows(integrated), "state_unemployment_rate", points)


def wage_rate_scatter(integrated: DataFrame) -> DataFrame:
    """(median wage, rate) pairs of complete rows."""
    return complete_rows(integrated).select("a_median", "state_unemployment_rate")


def with_major_group(integrated: DataFrame) -> DataFrame:
    """Rows with a well-formed occupation code and their major group."""
    return (integrated.filter(F.col("occ_code").rlike(OCCUPATION_PATTERN))
            .withColumn("major_group", major_group("occ_code")))


def _group_frequencies(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("major_group").agg(F.count(F.lit(1)).alias("row_count"))
    order = Window.orderBy(F.desc("row_count"), F.asc("major_group"))
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def major_group_frequencies(integrated: DataFrame) -> DataFrame:
    """Rows per major group, ranked by rows (ties by group code).

    The ranking window sees one row per major group; two-digit codes bound
    that to a hundred rows.
    """
    return _group_frequencies(with_major_group(integrated))


def top_major_group_wage_boxes(integrated: DataFrame, k: int = 10) -> DataFrame:
    """Median-wage box statistics for the ``k`` largest major groups.

    The two columns needed are checkpointed once, so the integrated table
    is computed a single time for both the ranking and the statistics.
    """
    rows = materialize(with_major_group(integrated).select("major_group", "a_median"))
    top = (_group_frequencies(rows).filter(F.col("rank") <= k)
           .select("major_group", F.col("row_count").alias("n_rows")))
    boxes = stats.box_stats(rows.join(top, "major_group", "left_semi"),
                            "a_median", "major_group")
    return (top.join(boxes, "major_group", "left")
            .select("major_group", "n_rows",
                    F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values"),
                    "q1", "median", "q3", "whisker_low", "whisker_high",
                    F.when(F.col("n_values") > 0, F.col("outlier_count")).alias("outlier_count")))


# ---------------------------------------------------------------- persons

def decode_labels(cleaned: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Cleaned persons with state name and employment-status label."""
    names = (state_codes.select(F.col("state_code").alias("st"), F.col("name").alias("state_name"))
             .dropDuplicates(["st"]))
    return (cleaned.select("st", "esr", "agep", "year").join(names, "st", "left")
            .select("st", "esr", "agep", "year", "state_name",
                    status_label("esr").alias("status_label")))


def status_counts(cleaned: DataFrame) -> DataFrame:
    """Persons per employment status with its label."""
    return (cleaned.groupBy("esr").agg(F.count(F.lit(1)).alias("persons"))
            .select("esr", status_label("esr").alias("label"), "persons"))


def state_status_counts(cleaned: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Persons per (state name, status label), labelled rows only.

    Persons are first counted per (st, esr) code pair, so only that small
    table meets the code table.
    """
    codes = (cleaned.groupBy("st", "esr").agg(F.count(F.lit(1)).alias("n")))
    names = (state_codes.select(F.col("state_code").alias("st"), F.col("name").alias("state_name"))
             .dropDuplicates(["st"]))
    labelled = (codes.join(names, "st", "inner")
                .withColumn("status_label", status_label("esr"))
                .filter(F.col("state_name").isNotNull() & F.col("status_label").isNotNull()))
    return (labelled.groupBy("state_name", "status_label")
            .agg(F.sum("n").cast("long").alias("persons")))


def _labelled_ages(cleaned: DataFrame) -> DataFrame:
    return (cleaned.filter(F.col("agep").isNotNull())
            .select("agep", status_label("esr").alias("status_label"))
            .filter(F.col("status_label").isNotNull()))


def age_histogram_by_status(cleaned: DataFrame, bins: int = 50) -> DataFrame:
    """Age counts per status label on shared equal-width bins."""
    return stats.histogram(_labelled_ages(cleaned), "agep", bins, by="status_label",
                           count_name="persons")


def age_box_by_status(cleaned: DataFrame) -> DataFrame:
    """Age box statistics per status label."""
    b = stats.box_stats(_labelled_ages(cleaned), "agep", "status_label")
    return b.select("status_label", F.col("n_values").cast("long").alias("persons"),
                    "q1", "median", "q3", "whisker_low", "whisker_high", "outlier_count")
